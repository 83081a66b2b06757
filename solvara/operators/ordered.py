"""Exact running totals and order statistics without sorting a whole group in one task.

Values are range-partitioned using sampled boundaries. Running totals are computed within each range in
parallel, and only one subtotal per range is accumulated across ranges. The boundaries only balance the
load; they do not affect the result.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvara.functions import draws
from solvara.operators.layout import get_shuffle_partitions

RANGES_PER_TASK = 4
MAX_RANGES = 16_384
_SAMPLES_PER_RANGE = 16


def _range_count(df: DataFrame) -> int:
    return min(RANGES_PER_TASK * get_shuffle_partitions(df), MAX_RANGES)


def aggregate_in_ranges(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate per group and distinct non-null ``value_col``, adding a ``range_no`` that increases with the value.

    Each range holds about the same number of distinct values. Equal values are aggregated first, so that
    number also bounds a group's rows in any one range, regardless of skew.
    """
    bucketizer = Bucketizer(
        splits=_sample_range_boundaries(df, value_col),
        inputCol=value_col,
        outputCol="range_no",
    )
    bucketed_df = bucketizer.transform(
        df.groupBy(*group_cols, value_col).agg(*agg_exprs)
    )
    # Make range_no non-nullable so a join on it does not repeat the bucket search in an inferred null filter.
    return bucketed_df.withColumn("range_no", F.expr("coalesce(int(range_no), 0)"))


def _sample_range_boundaries(df: DataFrame, value_col: str) -> list[float]:
    """Return evenly spaced quantiles of a distinct-value sample, which takes the min-hash value per hash bucket."""
    n_buckets = _SAMPLES_PER_RANGE * _range_count(df)
    hashed_df = df.selectExpr(
        f"double({value_col}) AS value", f"xxhash64({value_col}) AS hash"
    )
    sample = hashed_df.groupBy(F.expr(f"pmod(hash, {n_buckets})")).agg(
        F.expr("min_by(value, hash) AS value")
    )
    values = sorted(row.value for row in sample.collect())
    # Always split at zero, because Bucketizer requires at least two buckets.
    return np.unique([-np.inf, 0.0, *values[::_SAMPLES_PER_RANGE], np.inf]).tolist()


def sum_before(
    value_col: str, partition_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> Column:
    """Sum a column over the preceding rows of a window partition, returning 0 for the first row."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    group_cols: Sequence[str],
    range_cols: Sequence[str],
    order_cols: Sequence[str | Column],
) -> DataFrame:
    """Add ``<col>_before`` (sum of the group's preceding rows) and ``<col>_total`` for each value column.

    Rows are ordered by ``range_cols`` and then by ``order_cols``, which must break all ties. Group
    and range columns must not be null.
    """
    partition_cols = [*group_cols, *range_cols]
    subtotals = df.groupBy(*partition_cols).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = subtotals.select(
        *partition_cols,
        *(
            sum_before(name, group_cols, range_cols).alias(f"{name}_offset")
            for name in value_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(*group_cols)).alias(f"{name}_total")
            for name in value_cols
        ),
    )
    running_totals = {
        f"{name}_before": F.col(f"{name}_offset")
        + sum_before(name, partition_cols, order_cols)
        for name in value_cols
    }
    return (
        df.join(offsets.hint("merge"), partition_cols)
        .withColumns(running_totals)
        .drop(*(f"{name}_offset" for name in value_cols))
    )


def with_random_positions(
    df: DataFrame,
    keys: Sequence[str],
    purpose: str,
    group_cols: Sequence[str] = (),
    seed: int = draws.SEED,
) -> DataFrame:
    """Add ``group_size`` and each row's 0-based ``position`` in a reproducible random ordering of its group."""
    random_value = draws.uniform(purpose, *keys, seed=seed)
    bucketed_df = df.withColumns(
        {"one": F.lit(1), "range_no": (random_value * _range_count(df)).cast("int")}
    )
    return with_running_totals(
        bucketed_df, ["one"], group_cols, ["range_no"], [random_value, *keys]
    ).select(
        *df.columns,
        F.col("one_before").alias("position"),
        F.col("one_total").alias("group_size"),
    )


def compute_exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of ``value`` per group, returning ``n_values`` and one column per named probability.

    Each quantile is linearly interpolated at position ``probability * (n - 1)`` of the sorted values.
    """
    counts = aggregate_in_ranges(df, group_cols, "value", F.count("*").alias("n"))
    cumulative_counts = with_running_totals(
        counts, ["n"], group_cols, ["range_no"], ["value"]
    )

    def value_at(index: str) -> str:
        return f"max(value) FILTER (WHERE {index} - n_before BETWEEN 0 AND n - 1)"

    def quantile(probability: float) -> Column:
        position = f"({probability}D * (n_total - 1))"
        lower = value_at(f"floor{position}")
        upper = value_at(f"ceil{position}")
        return F.expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor{position})"
        )

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_values"),
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )
