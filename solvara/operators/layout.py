"""Partitioning and join helpers that balance work across tasks, even on skewed data."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvara.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20
LOOKUP_REPLICAS = 128
COPIES_PER_CHUNK = 10_000
VALUES_PER_TASK = 1_500_000
MAX_TRAINING_TASKS = 65_536
SKETCH_SHARES = 512


def use_all_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a file scan by key if it has too few splits to use the cluster; otherwise return it unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > cores:
        return df
    return df.repartition(cores, *keys)


def get_training_partitions(n_rows: int, width: int) -> int:
    """Return the partition count for iterative training on rows of ``width`` values, where tasks run many times."""
    return min(max(2, math.ceil(n_rows * width / VALUES_PER_TASK)), MAX_TRAINING_TASKS)


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Materialize rows with a partitioning and sort order that depend only on their unique keys.

    Spark ML seeds its sampling per partition, so a seeded fit is reproducible only with an identical layout.
    """
    return materialize(df.repartition(tasks, *keys).sortWithinPartitions(*keys))


class LookupTable:
    """A lookup table with one row per key that can be joined to large DataFrames with skewed join keys.

    The table is materialized and its size estimated once. A small table is broadcast. A larger one is replicated
    for a salted join: each input partition joins one replica, which spreads a hot key across many tasks.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> None:
        self.table = materialize(table)
        self._keys = list(keys)
        row_bytes = f"octet_length(string(struct(*))) + {8 * len(table.columns)}"
        self._is_small = (
            self.table.selectExpr(f"sum({row_bytes})").first()[0] or 0
        ) <= broadcast_bytes

    def join(
        self, rows: DataFrame, how: Literal["inner", "left"] = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup table, adding its non-key columns."""
        if self._is_small:
            return rows.join(F.broadcast(self.table), self._keys, how)
        replicas = self.table.withColumn(
            "replica", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_REPLICAS - 1)))
        )
        salted = rows.withColumn("replica", F.spark_partition_id() % LOOKUP_REPLICAS)
        return salted.join(replicas.hint("merge"), [*self._keys, "replica"], how).drop(
            "replica"
        )


def with_sketch_salt(rows: DataFrame) -> DataFrame:
    """Add the salt column ``share`` for two-stage aggregation, so no single task merges every task's sketches."""
    return rows.withColumn("share", F.spark_partition_id() % SKETCH_SHARES)


def get_top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def repeat_rows(
    df: DataFrame, keys: Sequence[str], count_col: str, tasks: int
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, adding a zero-based ``copy_no``.

    A row's copies are split into small chunks that are distributed across ``tasks`` partitions before being
    exploded, so even a single row can be repeated billions of times.
    """
    last_copy_no = F.col(count_col).cast("bigint") - 1
    chunks = (
        df.filter(F.col(count_col) > 0)
        .withColumn(
            "run_start",
            F.explode(F.sequence(F.lit(0), last_copy_no, F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(tasks, *keys, "run_start")
        .sortWithinPartitions(*keys, "run_start")
    )
    copy_numbers = F.sequence(
        "run_start", F.least(F.col("run_start") + (COPIES_PER_CHUNK - 1), last_copy_no)
    )
    return chunks.withColumn("copy_no", F.explode(copy_numbers)).drop("run_start")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
