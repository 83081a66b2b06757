"""Euclidean k-nearest-neighbour search, either exact or approximate with a target recall.

Rows have unique integer keys and a ``features`` array. Distances are computed in bounded blocks inside
tasks, and only each block's top matches are kept, so the full cross join is never materialized.

A small dataset is broadcast as a single block. A large one is written once as blocks of nearby rows, which
tasks read on demand; see ``solvara.operators.cell_index``. Both strategies return the same rows.
"""

import logging
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.functions.distances import NeighbourAccumulator
from solvara.operators.cell_index import (
    CellIndex,
    extract_keys_and_features,
    build_neighbour_table,
)
from solvara.operators.layout import get_top_n_per_group

log = logging.getLogger(__name__)

N_NEIGHBOURS = 5
BROADCAST_ROWS = 32_768
_EXACT_SEARCH_WARNING_ROWS = 1_000_000


def nearest_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    n_points: int,
    k: int = N_NEIGHBOURS,
    recall: float | None = None,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each row, excluding the row itself.

    ``points`` must be materialized and have ``n_points`` rows.

    Returns the keys, a 1-based ``rank``, ``neighbour_<key>`` for each key, and the exact ``distance``. Ties
    are broken by lowest key. The search is exact unless ``recall`` sets a target fraction of true
    neighbours to find. In both modes each row gets ``k`` neighbours if that many exist.
    """
    if recall is None and n_points > _EXACT_SEARCH_WARNING_ROWS:
        log.warning(
            "An exact search among %d rows takes nearly quadratic time; consider setting a recall.",
            n_points,
        )
    points = points.select(*keys, "features")
    key_types = [dtype for _, dtype in points.dtypes[:-1]]
    output_cols = [*keys, "rank", *neighbour_keys(keys), "distance"]
    schema = ", ".join(
        map(" ".join, zip(output_cols, [*key_types, "int", *key_types, "double"]))
    )
    # Ties are broken by lowest key, so only the first k + 1 duplicates of a point can be selected as neighbours.
    if n_points <= (BROADCAST_ROWS if recall is None else k + 1):
        candidates = (
            _limit_duplicate_points(points, keys, k + 1)
            .toArrow()
            .sort_by([(key, "ascending") for key in keys])
        )
        broadcast_candidates = points.sparkSession.sparkContext.broadcast(candidates)

        def search_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for queries in map(pa.table, batches):
                nearest = NeighbourAccumulator(
                    extract_keys_and_features(queries, keys)[1], k + 1, len(keys)
                )
                nearest.compare(
                    *extract_keys_and_features(broadcast_candidates.value, keys)
                )
                yield from build_neighbour_table(queries, keys, nearest).rename_columns(
                    output_cols
                ).to_batches()

        return points.mapInArrow(search_broadcast, schema)

    index = CellIndex(
        points,
        keys,
        n_points,
        lambda assigned_df: _limit_duplicate_points(assigned_df, keys, k + 1),
    )
    cells = index.cells
    search_limit = None if recall is None else index.reach_for(recall, k + 1)

    def search_cells(queries: pa.Table) -> pa.Table:
        nearest = cells.search(
            extract_keys_and_features(queries, keys)[1], k + 1, search_limit
        )
        return build_neighbour_table(queries, keys, nearest).rename_columns(output_cols)

    return index.nearby_groups().applyInArrow(search_cells, schema)


def neighbour_keys(keys: Sequence[str]) -> list[str]:
    """Return the output column names for a neighbour's keys."""
    return [f"neighbour_{key}" for key in keys]


def _limit_duplicate_points(
    points: DataFrame, keys: Sequence[str], n: int
) -> DataFrame:
    """Keep the ``n`` rows with the lowest keys for each distinct feature vector."""
    # Grouping by a 128-bit hash is many times faster than sorting by the arrays themselves.
    hash_cols = {
        f"hash{salt}": F.xxhash64(F.lit(salt), "features") for salt in range(2)
    }
    return get_top_n_per_group(
        points.withColumns(hash_cols), list(hash_cols), keys, n
    ).select(*points.columns)
