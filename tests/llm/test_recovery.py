"""Test that recomputation after executor loss produces identical results."""

import pytest

from solvara.llm import queries


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.simhash_dedup,
        queries.lm_scoring,
        queries.sequence_packing,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, odd_corpus_dir, query):
    result_df = query(spark, odd_corpus_dir)
    expected = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected
