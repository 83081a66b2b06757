"""Isotonic calibration of scores to observed rates, using the pool adjacent violators algorithm (PAVA).

Adjacent scores with non-increasing rates end up with the same value regardless of merge order. Pooling
therefore runs in stages: on sorted batches within each partition, then per range, then per group. Only pools
are shuffled between stages, and ``n`` scores reduce to roughly ``n ** (1/3)`` pools.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.functions.arrays import count_at_most
from solvara.operators.layout import LookupTable
from solvara.operators.ordered import aggregate_in_ranges


def fit_calibration_maps(scores: DataFrame, group_col: str) -> DataFrame:
    """Fit a non-decreasing least-squares map from ``score`` to the rate of ``label`` 1 for each group.

    Returns one row per pool of scores: the group, ``lowest`` and ``highest`` score, ``n_rows`` and ``rate``.
    """
    aggregates = F.count_if(F.col("label") == 1).alias("n_positive"), F.count(
        "*"
    ).alias("n_rows")
    score_counts = aggregate_in_ranges(
        scores, [group_col], "score", *aggregates
    ).selectExpr(
        group_col,
        "range_no",
        "score AS lowest",
        "score AS highest",
        "n_positive",
        "n_rows",
    )
    schema = ", ".join(map(" ".join, score_counts.dtypes))

    def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _pool_adjacent_violators(pa.table(batch)).to_batches()

    def merge_pools(pools: pa.Table) -> pa.Table:
        return _pool_adjacent_violators(pools.sort_by("lowest"))

    sorted_counts = score_counts.repartition(
        group_col, "range_no"
    ).sortWithinPartitions(group_col, "range_no", "lowest")
    range_pools = (
        sorted_counts.mapInArrow(pool_batches, schema)
        .groupBy(group_col, "range_no")
        .applyInArrow(merge_pools, schema)
    )
    pools = (
        range_pools.withColumn("range_no", F.lit(0))
        .groupBy(group_col)
        .applyInArrow(merge_pools, schema)
    )
    return pools.selectExpr(
        group_col, "lowest", "highest", "n_rows", "n_positive / n_rows AS rate"
    )


def apply_calibration_maps(df: DataFrame, maps: DataFrame, group_col: str) -> DataFrame:
    """Add the ``calibrated`` rate for each row's ``score``, or null if its group has no calibration map.

    Rates are linearly interpolated between pools. Scores outside the fitted range get the nearest pool's rate.
    """
    pools = F.sort_array(F.collect_list(F.struct("lowest", "highest", "rate")))
    lookup = LookupTable(
        maps.groupBy(group_col)
        .agg(pools.alias("pools"))
        .selectExpr("*", "pools.lowest AS starts"),
        [group_col],
    )
    max_pools = lookup.table.agg(F.max(F.size("pools"))).first()[0] or 0
    indexed = lookup.join(df, "left").withColumn(
        "n_begun", count_at_most(F.col("starts"), F.col("score"), max_pools)
    )
    with_bounds = indexed.selectExpr(
        "*", "get(pools, n_begun - 1) AS below", "get(pools, n_begun) AS above"
    )
    calibrated = """
        CASE WHEN below IS NULL THEN above.rate
            WHEN above IS NULL OR score <= below.highest THEN below.rate
            ELSE below.rate + (above.rate - below.rate) * ((score - below.highest) / (above.lowest - below.highest))
        END
    """
    return with_bounds.select(*df.columns, F.expr(calibrated).alias("calibrated"))


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent pools in the same group and range until their rates are strictly increasing."""
    merged = []
    for *key, min_score, max_score, n_positive, n_rows in zip(
        *pools.to_pydict().values()
    ):
        while (
            merged
            and merged[-1][0] == key
            and merged[-1][3] * n_rows >= n_positive * merged[-1][4]
        ):
            _, min_score, _, prev_n_positive, prev_n_rows = merged.pop()
            n_positive = n_positive + prev_n_positive
            n_rows = n_rows + prev_n_rows
        merged.append((key, min_score, max_score, n_positive, n_rows))
    return pa.table(
        list(map(list, zip(*((*key, *stats) for key, *stats in merged)))),
        schema=pools.schema,
    )
