"""Test the shared corpus helpers: size-limited Arrow batches and deterministic id sampling."""

import pyarrow as pa

from solvara.llm.corpus import ARROW_BATCH_BYTES, sample_ids, materialize_text_pass

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_text_pass_limits_arrow_batch_size_and_restores_session_config(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"n_rows": [batch.num_rows], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    original_setting = spark.conf.get(BATCH_SETTING)
    docs = spark.range(0, 2000, numPartitions=1).selectExpr(
        "repeat('word ', 1000) AS text"
    )
    batches = materialize_text_pass(
        docs.mapInArrow(measure_batches, "n_rows BIGINT, n_bytes BIGINT")
    ).collect()
    assert sum(batch.n_rows for batch in batches) == 2000
    assert max(batch.n_bytes for batch in batches) < 1.01 * ARROW_BATCH_BYTES
    assert spark.conf.get(BATCH_SETTING) == original_setting


def test_sample_has_requested_size_and_ignores_partitioning_and_duplicates(spark):
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    first, second = (
        set(sample_ids(df, 40, "test").collect())
        for df in (ids, ids.union(ids).repartition(5))
    )
    assert len(first) == 40 and first == second
