"""Euclidean distances between size-limited blocks of vectors, for use on executors."""

from collections.abc import Iterator

import numpy as np

# Upper bound on the rounding error of a distance computed by matrix product, relative to the squared norms.
_FLOAT64_TOLERANCE = 1e-12
# For squared norms in this range, float32 does not overflow and its underflow error is at most the lower bound.
_FLOAT32_SQUARED_NORM_RANGE = (1e-30, 1e30)
_PAIRS_PER_BATCH = 2**19
# Cost of computing one exact distance, relative to computing one float64 lower bound.
_EXACT_DISTANCE_COST = 64
_KMEANS_ITERATIONS = 6
# Finite substitute for an infinite radius that can be squared without overflow.
_UNBOUNDED = 1e150


def squared_distances(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with a matrix product, which is fast but subject to rounding error."""
    origin = np.median(other_rows[:: max(1, len(other_rows) // 64)], axis=0)
    rows = rows - origin
    other_rows = other_rows - origin
    return (
        _squared_norms(rows)[:, None]
        + _squared_norms(other_rows)
        - 2 * rows @ other_rows.T
    )


def find_nearest_neighbours(
    queries: np.ndarray,
    members: np.ndarray,
    count: int,
    radii: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``count`` nearest members within its search radius.

    Returns query indices, member indices and distances, sorted by query, distance and member. A matrix product
    prunes members that are provably too far away. The remaining distances are computed directly, so identical
    vectors get identical distances. The product uses float32 and falls back to float64 if too few pairs are pruned.
    """
    origin = np.median(members[:: max(1, len(members) // 64)], axis=0)
    centred_members = members - origin
    member_sq_norms = _squared_norms(centred_members)
    member_terms = np.column_stack(
        [-2 * centred_members, (1 - _FLOAT64_TOLERANCE) * member_sq_norms]
    ).T
    float32_terms = _float32_member_terms(centred_members, member_sq_norms)
    limits = np.full(len(queries), np.inf) if radii is None else radii**2
    results = []
    batch_size = max(1, _PAIRS_PER_BATCH // len(members))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        batch_limits = limits[start : start + batch_size]
        centred_batch = batch - origin
        query_sq_norms = np.einsum("ij,ij->i", centred_batch, centred_batch)
        candidate_pairs = _screen(
            centred_batch, query_sq_norms, batch_limits, float32_terms
        )
        if candidate_pairs is None:
            # Lower bounds on the squared distances, omitting the query's squared norm, which is constant per row.
            bounds = (
                np.column_stack([centred_batch, np.ones(len(batch))]) @ member_terms
            )
            if len(members) > count and np.isinf(batch_limits).any():
                approx_top_k = np.argpartition(bounds, count - 1, axis=1)[:, :count]
                batch_limits = np.minimum(
                    batch_limits,
                    _squared_norms(members[approx_top_k] - batch[:, None]).max(axis=1),
                )
            candidate_pairs = np.flatnonzero(
                bounds
                <= (
                    (1 + _FLOAT64_TOLERANCE) * batch_limits
                    - (1 - _FLOAT64_TOLERANCE) * query_sq_norms
                )[:, None]
            )
        query_idx, member_idx = np.divmod(candidate_pairs, len(members))
        distances = np.sqrt(_squared_norms(batch[query_idx] - members[member_idx]))
        order = np.lexsort((member_idx, distances, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < count
        ]
        if radii is not None:
            top_k = top_k[distances[top_k] <= radii[query_idx[top_k] + start]]
        results.append((query_idx[top_k] + start, member_idx[top_k], distances[top_k]))
    return tuple(np.concatenate(parts) for parts in zip(*results))


def find_nearest_centroids(
    rows: np.ndarray, centroids: np.ndarray, rank: int = 0
) -> np.ndarray:
    """Return, for each row, the index of the centroid at the given distance ``rank`` (0 is the nearest)."""
    batch_size = max(1, _PAIRS_PER_BATCH // len(centroids))
    distance_batches = (
        squared_distances(rows[start : start + batch_size], centroids)
        for start in range(0, len(rows), batch_size)
    )
    indices = [
        (
            batch.argpartition(rank, axis=1)[:, rank].copy()
            if rank
            else batch.argmin(axis=1)
        )
        for batch in distance_batches
    ]
    return np.concatenate(indices)


def fit_centroids(sample: np.ndarray, rows_per_centroid: int, seed: int) -> np.ndarray:
    """Fit one k-means centroid per ``rows_per_centroid`` distinct sample rows, independently of row order."""
    sample = np.random.default_rng(seed).permutation(np.unique(sample, axis=0))
    centroids = sample[::rows_per_centroid]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = find_nearest_centroids(sample, centroids)
        _, sizes = np.unique(assignments, return_counts=True)
        centroids = (
            np.add.reduceat(
                sample[assignments.argsort(kind="stable")], sizes.cumsum() - sizes
            )
            / sizes[:, None]
        )
    return centroids


class NeighbourAccumulator:
    """Track each query's ``count`` nearest members seen so far, ordered by distance and then by key."""

    def __init__(self, queries: np.ndarray, count: int, n_keys: int) -> None:
        self.queries = queries
        self.distances = np.full((len(queries), count), np.inf)
        self.keys = np.zeros((len(queries), count, n_keys), np.int64)

    @property
    def radii(self) -> np.ndarray:
        """Each query's search radius: the maximum distance at which a new member can still be a neighbour."""
        return self.distances[:, -1]

    def compare(
        self,
        keys: np.ndarray,
        members: np.ndarray,
        active_idx: np.ndarray | None = None,
    ) -> None:
        """Update the neighbours of the queries in ``active_idx`` (default: all) from a key-sorted block of members."""
        active_idx = np.arange(len(self.queries)) if active_idx is None else active_idx
        _, count, n_keys = self.keys.shape
        query_idx, member_idx, distances = find_nearest_neighbours(
            self.queries[active_idx], members, count, self.radii[active_idx]
        )
        updated_idx = active_idx[np.flatnonzero(np.bincount(query_idx))]
        query_idx = np.concatenate(
            [np.repeat(updated_idx, count), active_idx[query_idx]]
        )
        distances = np.concatenate([self.distances[updated_idx].ravel(), distances])
        keys = np.concatenate(
            [self.keys[updated_idx].reshape(-1, n_keys), keys[member_idx]]
        )
        order = np.lexsort((*keys.T[::-1], distances, query_idx))
        top_k = order[
            query_idx[order].searchsorted(updated_idx)[:, None] + np.arange(count)
        ]
        self.distances[updated_idx], self.keys[updated_idx] = (
            distances[top_k],
            keys[top_k],
        )

    def visits(
        self,
        active_idx: np.ndarray,
        centroids: np.ndarray,
        most: int | None,
        cell_radii: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield Voronoi cells of ``centroids``, each with the queries in ``active_idx`` that still need to probe it.

        Each query first probes its assigned cell, that of its nearest centroid. The other cells follow, nearest
        first, and are pruned using the current search radii. Pruning relies on two bounds: a cell lies entirely
        beyond the hyperplane bisecting its centroid and the assigned centroid, and within its cell radius of its
        own centroid. If ``most`` is set, each query probes at most that many of its nearest cells.
        """
        origin = np.median(centroids, axis=0)
        queries = self.queries[active_idx] - origin
        centroids = centroids - origin
        query_sq_norms = _squared_norms(queries)
        assignments = find_nearest_centroids(queries, centroids)
        assigned_sq_dist = _squared_norms(queries - centroids[assignments])
        max_sq_dist = np.inf
        if most is not None and most < len(centroids):
            max_sq_dist = _squared_norms(
                queries
                - centroids[find_nearest_centroids(queries, centroids, most - 1)]
            )
        for cell in np.flatnonzero(np.bincount(assignments)):
            yield cell, active_idx[assignments == cell]
        tolerance = _FLOAT64_TOLERANCE * (
            query_sq_norms + _squared_norms(centroids).max()
        )
        for cell in _squared_norms(
            centroids - np.median(centroids[assignments[::64]], axis=0)
        ).argsort():
            radii = np.minimum(self.radii[active_idx], _UNBOUNDED) * (1 + 1e-9)
            cell_sq_dist = (
                query_sq_norms
                + _squared_norms(centroids[cell])
                - 2 * (queries @ centroids[cell])
                - tolerance
            )
            centroid_dist = np.sqrt(_squared_norms(centroids - centroids[cell]))[
                assignments
            ]
            needs_probe = (assignments != cell) & (cell_sq_dist <= max_sq_dist)
            needs_probe &= (
                cell_sq_dist - assigned_sq_dist
                <= (2 * centroid_dist + _FLOAT64_TOLERANCE * radii) * radii
            )
            if cell_radii is not None:
                needs_probe &= cell_sq_dist <= (radii + cell_radii[cell]) ** 2
            if needs_probe.any():
                yield cell, active_idx[needs_probe]


def _float32_tolerance(width: int) -> float:
    """Return the float32 equivalent of ``_FLOAT64_TOLERANCE`` for this vector width: twice the worst-case error."""
    return 2 * (width + 4) * float(np.finfo(np.float32).eps)


def _float32_member_terms(
    members: np.ndarray, lengths: np.ndarray
) -> np.ndarray | None:
    """Build the member operand of the product in ``_screen``, or None if the squared norms are too large for float32."""
    if not lengths.max() < _FLOAT32_SQUARED_NORM_RANGE[1]:
        return None
    return (
        np.column_stack(
            [-2 * members, (1 - _float32_tolerance(members.shape[1])) * lengths]
        )
        .astype(np.float32)
        .T
    )


def _screen(
    queries: np.ndarray,
    lengths: np.ndarray,
    limits: np.ndarray,
    member_terms: np.ndarray | None,
) -> np.ndarray | None:
    """Return the flat indices of candidate pairs whose squared distance may be within the query's limit.

    Returns None if the values are too large for float32 or too many candidates remain.
    """
    min_sq_norm, max_sq_norm = _FLOAT32_SQUARED_NORM_RANGE
    if member_terms is None or not (np.maximum(lengths, limits) < max_sq_norm).all():
        return None
    tolerance = _float32_tolerance(queries.shape[1])
    query_terms = np.ones((len(queries), len(member_terms)), np.float32)
    query_terms[:, :-1] = queries
    cutoffs = (
        (1 + tolerance) * limits - (1 - tolerance) * lengths + min_sq_norm
    ).astype(np.float32)
    candidate_pairs = np.flatnonzero(query_terms @ member_terms <= cutoffs[:, None])
    return (
        candidate_pairs
        if len(candidate_pairs) * _EXACT_DISTANCE_COST
        <= len(queries) * member_terms.shape[1]
        else None
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norms along the last axis."""
    return np.square(vectors).sum(axis=-1)
