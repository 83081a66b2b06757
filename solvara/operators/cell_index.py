"""A nearest-neighbour index that stores nearby rows together in blocks, which search tasks read on demand.

K-means centroids partition the space into *regions* and each region into *cells* (after Lu, Shen, Chen and Ooi,
VLDB 2012). The fan-out at each level is about the square root of the total cell count, so both stay small. A
task takes a large group of nearby queries, reads blocks nearest first, tracks each query's best matches, and
prunes every region and cell that falls outside their shrinking search radii.

The number of shuffles is fixed, however many cells are probed. The blocks are stored in the shared checkpoint
directory, so pyarrow must be able to open it on the executors. In high dimensions an exact search still probes
most cells; an approximate search uses probe limits calibrated on a sample.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from solvara.functions import draws
from solvara.functions.arrays import to_list_array, to_matrix
from solvara.functions.distances import (
    NeighbourAccumulator,
    fit_centroids,
    find_nearest_centroids,
    squared_distances,
)
from solvara.functions.draws import SEED
from solvara.operators.layout import LookupTable, get_top_n_per_group
from solvara.operators.ordered import with_running_totals
from solvara.sources.scratch import new_run_dir, store

CELL_ROWS = 2_048
BLOCK_ROWS = 8_192
MIN_CELLS_PER_REGION = 256
QUERY_ROWS = 131_072
_SAMPLE_ROWS_PER_CENTRE = 32
_CALIBRATION_ROWS = 512
_PACKED_COLUMNS = ["keys", "features"]


def extract_keys_and_features(
    rows: pa.Table, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer keys and the ``features`` of the rows as two matrices."""
    return np.column_stack([rows[key].to_numpy() for key in keys]).astype(
        np.int64
    ), to_matrix(rows["features"])


def build_neighbour_table(
    queries: pa.Table, keys: Sequence[str], neighbours: NeighbourAccumulator
) -> pa.Table:
    """Return query keys, rank, neighbour keys and distance for up to k - 1 of k matches, excluding self-matches."""
    query_keys = np.column_stack([queries[key].to_numpy() for key in keys])
    is_valid = np.isfinite(neighbours.distances) & (
        neighbours.keys[:, :, : len(keys)] != query_keys[:, None]
    ).any(axis=2)
    ranks = is_valid.cumsum(axis=1, dtype=np.int32)
    selected = np.nonzero(is_valid & (ranks < ranks.shape[1]))
    match_keys = [
        pa.array(neighbours.keys[*selected, i]).cast(queries[key].type)
        for i, key in enumerate(keys)
    ]
    columns = [
        *queries.select(keys).take(selected[0]),
        ranks[selected],
        *match_keys,
        neighbours.distances[selected],
    ]
    return pa.table(columns, names=list(map(str, range(len(columns)))))


@dataclass(frozen=True)
class ProbeLimits:
    """The maximum number of nearest regions, and of nearest cells per region, that a query probes."""

    regions: int | None = None
    cells: int | None = None


@dataclass(frozen=True)
class StoredCells:
    """Executor-side reader for searching the stored index. An indexed point's last key is its cell ID."""

    folder: str
    region_centres: np.ndarray
    n_keys: int

    def search(
        self, queries: np.ndarray, count: int, probe_limits: ProbeLimits | None
    ) -> NeighbourAccumulator:
        """Find each query's ``count`` nearest neighbours, falling back to exact search if probing finds too few."""
        neighbours = NeighbourAccumulator(queries, count, self.n_keys)
        limits = probe_limits or ProbeLimits()
        for region, query_indices in neighbours.visits(
            np.arange(len(queries)), self.region_centres, limits.regions
        ):
            self.search_region(neighbours, region, query_indices, limits.cells)
        if probe_limits and (incomplete := np.isinf(neighbours.radii)).any():
            exact = self.search(queries[incomplete], count, None)
            neighbours.distances[incomplete], neighbours.keys[incomplete] = (
                exact.distances,
                exact.keys,
            )
        return neighbours

    def search_region(
        self,
        neighbours: NeighbourAccumulator,
        region: int,
        query_indices: np.ndarray,
        max_cells: int | None,
    ) -> None:
        """Search one region's blocks for the given queries, updating ``neighbours`` in place."""
        (fs, root), centroids = self._locate(), self.cell_centres(region)
        extents = np.zeros(len(centroids))
        block_locations = {}
        for block in self._read_region("directory", region).to_pylist():
            extents[block["cell"]] = max(extents[block["cell"]], block["extent"])
            block_locations.setdefault(block["cell"], []).append(
                (block["file_name"], block["row_index"])
            )
        for cell, cell_query_indices in neighbours.visits(
            query_indices, centroids, max_cells, extents
        ):
            for file_name, row_group in block_locations.get(cell, ()):
                with pq.ParquetFile(
                    f"{root}/blocks/{file_name}", filesystem=fs
                ) as file:
                    keys, features = (
                        column[0].as_buffer()
                        for column in file.read_row_group(row_group, _PACKED_COLUMNS)
                    )
                keys = np.frombuffer(keys, np.int64).reshape(-1, self.n_keys)
                neighbours.compare(
                    keys,
                    np.frombuffer(features).reshape(len(keys), -1),
                    cell_query_indices,
                )

    def cell_centres(self, region: int) -> np.ndarray:
        """Return a region's cell centroids. A region too small to have been sampled is a single cell."""
        stored = self._read_region("centres", region)
        return (
            to_matrix(stored.sort_by("cell")["centre"])
            if stored.num_rows
            else self.region_centres[[region]]
        )

    def _read_region(self, table: str, region: int) -> pa.Table:
        fs, root = self._locate()
        path = f"{root}/{table}/region={region}"
        if fs.get_file_info(path).type != FileType.NotFound:
            return pq.read_table(
                path, filesystem=fs, partitioning=None, use_threads=False
            )
        if fs.get_file_info(f"{root}/{table}").type == FileType.NotFound:
            raise FileNotFoundError(
                f"This executor does not see {self.folder}/{table}."
            )
        return pa.table({})

    def _locate(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", self.folder), safe="/:@")
        )


class CellIndex:
    """An index over ``n_points`` materialized points. ``select_candidates`` selects the searchable ones."""

    def __init__(
        self,
        points: DataFrame,
        keys: Sequence[str],
        n_points: int,
        select_candidates: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = points.sparkSession
        self._keys = list(keys)
        self._n_points = n_points
        self._n_groups = max(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(n_points / QUERY_ROWS),
        )
        n_cells = math.ceil(n_points / min(CELL_ROWS, 4 * math.isqrt(n_points)))
        cells_per_region = max(MIN_CELLS_PER_REGION, math.isqrt(n_cells))
        region_centroids = self._fit_regions(
            points, math.ceil(n_cells / cells_per_region)
        )
        self.cells = StoredCells(
            new_run_dir(self._spark, "cells"), region_centroids, len(keys) + 1
        )
        points = points.withColumn("region", _nearest_centroid(region_centroids))
        self._store_cell_centres(points, n_cells, cells_per_region)
        self._placed = self._place(points)
        self._store_blocks(select_candidates(self._placed))

    def nearby_groups(self) -> GroupedData:
        """Split all points into evenly sized groups of consecutive cells, one group per partition."""
        grouped = self._placed.select(*self._keys, "features", "group")
        return grouped.repartitionById(self._n_groups, "group").groupBy("group")

    def reach_for(self, recall: float, count: int) -> ProbeLimits:
        """Return the probe limits that achieve the target ``recall``, calibrated by exact search on a sample."""
        cells = self.cells
        queries = self._sample(self._placed, _CALIBRATION_ROWS, "calibration")

        def search_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            region_ranks = _rank_centroids(queries, cells.region_centres)
            for region in (
                region for batch in batches for region in batch["id"].to_pylist()
            ):
                neighbours = NeighbourAccumulator(queries, count, cells.n_keys)
                cells.search_region(neighbours, region, np.arange(len(queries)), None)
                query, match = np.nonzero(np.isfinite(neighbours.distances))
                cell_rank = _rank_centroids(queries, cells.cell_centres(region))[
                    query, neighbours.keys[query, match, -1]
                ]
                columns = [
                    query,
                    neighbours.distances[query, match],
                    region_ranks[query, region],
                    cell_rank,
                ]
                yield pa.record_batch(
                    columns, names=["query", "distance", "region_place", "cell_place"]
                )

        regions = self._spark.range(
            len(cells.region_centres), numPartitions=len(cells.region_centres)
        )
        matches = regions.mapInArrow(
            search_regions,
            "query BIGINT, distance DOUBLE, region_place BIGINT, cell_place BIGINT",
        )
        ground_truth = (
            get_top_n_per_group(matches, ["query"], matches.columns[1:], count)
            .filter("rank > 1")
            .toArrow()
        )
        region_rank = ground_truth["region_place"].to_numpy()
        cell_rank = ground_truth["cell_place"].to_numpy()
        # Allocate a third of the allowed recall loss to the region limit and the rest to the cell limit.
        max_region_rank = np.quantile(
            region_rank, 1 - (1 - recall) / 3, method="higher"
        )
        reachable_ranks = np.sort(cell_rank[region_rank <= max_region_rank])
        return ProbeLimits(
            int(max_region_rank) + 1,
            int(reachable_ranks[: math.ceil(recall * len(cell_rank))][-1]) + 1,
        )

    def _sample(self, points: DataFrame, size: int, salt: str) -> np.ndarray:
        rand = draws.uniform(salt, *self._keys)
        sample = (
            points.filter(rand < (2 * size + 100) / self._n_points)
            .orderBy(rand, *self._keys)
            .limit(size)
        )
        return to_matrix(sample.select("features").toArrow()["features"])

    def _fit_regions(self, points: DataFrame, n_regions: int) -> np.ndarray:
        sample = self._sample(points, _SAMPLE_ROWS_PER_CENTRE * n_regions, "centres")
        return fit_centroids(sample, _SAMPLE_ROWS_PER_CENTRE, SEED)

    def _store_cell_centres(
        self, points: DataFrame, n_cells: int, cells_per_region: int
    ) -> None:
        def fit_cell_centroids(sample: pa.Table) -> pa.Table:
            centroids = fit_centroids(
                to_matrix(sample["features"]), _SAMPLE_ROWS_PER_CENTRE, SEED
            )
            cell_ids = np.arange(len(centroids))
            return pa.table(
                {
                    "region": sample["region"][: len(centroids)],
                    "cell": cell_ids,
                    "centre": to_list_array(centroids),
                }
            )

        rand = draws.uniform("centres", *self._keys)
        uncapped_sample = points.filter(
            rand < _SAMPLE_ROWS_PER_CENTRE * n_cells / self._n_points
        )
        # Cap the sample so an oversized region gets larger cells, not more cells. These are later split into blocks.
        sample = get_top_n_per_group(
            uncapped_sample,
            ["region"],
            [rand, *self._keys],
            4 * _SAMPLE_ROWS_PER_CENTRE * cells_per_region,
        )
        centroids = sample.groupBy("region").applyInArrow(
            fit_cell_centroids, "region BIGINT, cell BIGINT, centre ARRAY<DOUBLE>"
        )
        centroids.write.partitionBy("region").parquet(f"{self.cells.folder}/centres")

    def _place(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cell``, centroid distance ``to_centre``, ``block`` in the cell and query ``group``."""
        cells, keys = self.cells, self._keys

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centroids = {}
            for batch in batches:
                for region in batch["region"].unique().to_pylist():
                    centroids = (
                        centroids
                        if region in centroids
                        else {region: cells.cell_centres(region)}
                    )
                    rows = batch.filter(batch["region"].to_numpy() == region)
                    features = to_matrix(rows["features"])
                    cell_ids = find_nearest_centroids(features, centroids[region])
                    distances = np.linalg.norm(
                        features - centroids[region][cell_ids], axis=1
                    )
                    yield rows.append_column("cell", cell_ids).append_column(
                        "to_centre", distances
                    )

        salt = draws.choice(
            math.ceil(4 * self._n_groups / len(cells.region_centres)), "share", *keys
        )
        by_region = points.repartition(
            self._n_groups, "region", salt
        ).sortWithinPartitions("region")
        schema = ", ".join(
            [*map(" ".join, points.dtypes), "cell BIGINT", "to_centre DOUBLE"]
        )
        assigned = store(by_region.mapInArrow(assign_cells, schema))
        cell_sizes = with_running_totals(
            assigned.groupBy("region", "cell").count(),
            ["count"],
            [],
            ["region"],
            ["cell"],
        )
        offset_fraction = draws.uniform("place", *keys)
        position = F.col("count_before") + offset_fraction * F.col("count")
        return (
            LookupTable(cell_sizes, ["region", "cell"])
            .join(assigned)
            .select(
                *assigned.columns,
                F.floor(offset_fraction * F.ceil(F.col("count") / BLOCK_ROWS)).alias(
                    "block"
                ),
                (position / F.col("count_total") * self._n_groups)
                .cast("int")
                .alias("group"),
            )
        )

    def _store_blocks(self, candidates: DataFrame) -> None:
        keys, folder = self._keys, self.cells.folder

        def serialize_block(block: pa.Table) -> pa.Table:
            matrices = extract_keys_and_features(
                block.sort_by([(key, "ascending") for key in keys]), [*keys, "cell"]
            )
            packed = {
                name: [matrix.tobytes()]
                for name, matrix in zip(_PACKED_COLUMNS, matrices)
            }
            extent = block["to_centre"].to_numpy().max(keepdims=True)
            return pa.table(
                {
                    "region": block["region"][:1],
                    "cell": block["cell"][:1],
                    "extent": extent,
                    **packed,
                }
            )

        schema = (
            "region BIGINT, cell BIGINT, extent DOUBLE, keys BINARY, features BINARY"
        )
        blocks = candidates.groupBy("region", "cell", "block").applyInArrow(
            serialize_block, schema
        )
        # Write each block as its own row group so it can be read independently.
        blocks.write.option("parquet.block.row.count.limit", 1).parquet(
            f"{folder}/blocks"
        )
        manifest = (
            self._spark.read.schema(schema)
            .parquet(f"{folder}/blocks")
            .select(
                "region", "cell", "extent", "_metadata.file_name", "_metadata.row_index"
            )
        )
        manifest.repartition("region").write.partitionBy("region").parquet(
            f"{folder}/directory"
        )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def assign_centroids(features: pa.Array) -> pa.Array:
        return pa.array(find_nearest_centroids(to_matrix(features), centroids))

    return F.arrow_udf(assign_centroids, "BIGINT")("features")


def _rank_centroids(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the zero-based distance rank of every centroid for each query."""
    return squared_distances(queries, centroids).argsort(axis=1).argsort(axis=1)
