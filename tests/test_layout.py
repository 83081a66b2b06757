"""Test operators that distribute hot keys across tasks against naive implementations."""

import itertools
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from solvara.operators.layout import (
    COPIES_PER_CHUNK,
    LookupTable,
    repartition_deterministically,
    repeat_rows,
)
from solvara.operators.moments import (
    compute_moments,
    compute_moments_by_group,
    merge_moments,
)
from solvara.operators.ordered import (
    compute_exact_quantiles,
    with_running_totals,
    aggregate_in_ranges,
)
from solvara.operators.statements import with_row_index
from solvara.sources.tables import read_table, create_small_dataframe
from tests.comparing import get_physical_plan


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_lookup_is_broadcast_only_below_threshold(spark, broadcast_bytes):
    df = spark.range(0, 900, 1, 6).selectExpr("id", "if(id % 3 = 0, 0, id % 50) AS key")
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = LookupTable(lookup_df, ["key"], broadcast_bytes).join(df)
    assert sorted(joined_df.collect()) == sorted(
        (key, id, 2 * key) for id, key in df.collect() if key < 40
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == (broadcast_bytes > 0)


def test_repeat_rows_distributes_copies_across_partitions(spark):
    n_copies = 9 * COPIES_PER_CHUNK + 1
    df = create_small_dataframe(
        spark, [(1, n_copies), (2, 0), (3, 1)], "key INT, times INT"
    )
    copies_df = repeat_rows(df, ["key"], "times", tasks=8).withColumn(
        "task", F.spark_partition_id()
    )
    actual_df = copies_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("copy_no"), F.count_distinct("task") > 3
    )
    assert sorted(actual_df.collect()) == [
        (1, n_copies, n_copies, True),
        (3, 1, 1, False),
    ]


def test_row_index_is_contiguous_with_many_duplicates(spark, awkward_dir):
    extracts_df = read_table(spark, awkward_dir, "yearly_ratios")
    copy_index = F.explode(F.sequence(F.lit(0), F.lit(2 * COPIES_PER_CHUNK)))
    df = extracts_df.union(
        extracts_df.filter("year_no = 2 AND id = 20")
        .withColumn("copy", copy_index)
        .drop("copy")
    )
    actual = sorted(with_row_index(df).select("row_index", "year_no", "id").collect())
    assert actual == [
        (index, *key)
        for index, key in enumerate(sorted(df.select("year_no", "id").collect()))
    ]


def test_deterministic_repartition_ignores_input_order_and_partitioning(spark):
    def collect_with_partition_id(df):
        return (
            repartition_deterministically(df, ["id"], 3)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )

    assert collect_with_partition_id(
        spark.range(0, 500, 1, 1)
    ) == collect_with_partition_id(spark.range(499, -1, -1, 7))


def test_ranges_are_balanced_for_skewed_and_clustered_values(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 > 0, 0.5D, 0.5D + id * 1e-15) AS value"
    )
    counts_df = aggregate_in_ranges(df, [], "value", F.count("*").alias("n"))
    sizes = [row["count"] for row in counts_df.groupBy("range_no").count().collect()]
    assert max(sizes) < sum(sizes) / 12


def test_running_totals_and_quantiles_match_full_sort(spark):
    rng = np.random.default_rng(0)
    groups = {
        "hot": rng.standard_cauchy(3000).round(1),
        "tied": np.full(40, -2.0),
        "single": np.array([7.0]),
    }
    df = create_small_dataframe(
        spark,
        [(name, v) for name in groups for v in groups[name]],
        "name STRING, value DOUBLE",
    )

    counts_df = aggregate_in_ranges(
        df.repartition(5), ["name"], "value", F.count("*").alias("n")
    )
    for row in with_running_totals(
        counts_df, ["n"], ["name"], ["range_no"], ["value"]
    ).collect():
        assert (row.n_before, row.n_total) == (
            (groups[row.name] < row.value).sum(),
            len(groups[row.name]),
        )

    probabilities = {"lowest": 0.0, "low": 0.013, "median": 0.5, "highest": 1.0}
    actual = {
        name: stats
        for name, *stats in compute_exact_quantiles(
            df, ["name"], probabilities
        ).collect()
    }
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))]
        )


def test_merged_moments_match_global_moments(spark):
    rng = np.random.default_rng(0)
    values = 1e9 + rng.normal(size=90)
    rows = [
        (part, [value, 0.1, None, value if part else None])
        for part, value in zip(itertools.cycle([0, 1]), values)
    ]
    df = create_small_dataframe(spark, rows, "part INT, ratios ARRAY<DOUBLE>")
    for moments in (
        compute_moments(df, width=4),
        merge_moments(compute_moments_by_group(df, ["part"]).values()),
    ):
        assert moments.n_missing.tolist() == [0, 0, 90, 45]
        assert moments.means[1:3].tolist() == [0.1, 0.0]
        np.testing.assert_allclose(
            moments.deviations,
            [values.std(ddof=1), 0, 0, values[1::2].std(ddof=1)],
            rtol=1e-6,
        )


def test_moments_are_exact_across_full_double_range(spark):
    columns = [
        [1e308, 1.5e308, -3.0],
        [5e-324, 1e-320, 2e-322],
        [1e200, 1.0, -1e200],
        [0.1, 0.1 + 2e-17, 0.0],
    ]
    moments = compute_moments(
        create_small_dataframe(
            spark, zip(np.transpose(columns)), "ratios ARRAY<DOUBLE>"
        ).repartition(2),
        width=4,
    )
    assert moments.means.tolist() == list(map(statistics.mean, columns))
    assert moments.deviations.tolist() == list(map(statistics.stdev, columns))
