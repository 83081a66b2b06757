"""Shared helpers for streaming jobs: file sources, deduplication, and exactly-once sinks.

A job writes its output to ``<output_dir>/table`` and its checkpoint to ``<output_dir>/progress``. Restarting it
with the same directory resumes from the checkpoint. No job uses a watermark, because late data must never be
dropped; state is therefore kept off-heap in RocksDB, unless the session configures its own state store.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from solvara.operators.layout import get_top_n_per_group
from solvara.schema import TABLES
from solvara.session import temporary_settings
from solvara.sources.upserts import UpsertTable

FILES_PER_BATCH = 1_000

# By default Spark ignores files over a week older than the newest one, which could drop late-arriving files.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunOptions:
    """Trigger and state partitioning options for a streaming job.

    With a trigger ``interval`` such as ``"5 minutes"``, the job runs until stopped; otherwise it processes the
    available data and terminates. ``state_partitions`` (default: the session's shuffle partitions) applies only
    to the first run, because Spark fixes the partition count in the checkpoint.
    """

    interval: str | None = None
    state_partitions: int | None = None


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(TABLES[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, **FILE_SOURCE_OPTIONS
    ).parquet(input_dir)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by id, no matter how late duplicates arrive. Only the ids are kept in state."""

    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        return pa.array(~ids.to_pandas().duplicated())

    # Streaming deduplication has no map-side combine, so all duplicates of a hot key would be
    # shuffled to one task. Only the ids are sent to Python; the other columns stay in the JVM.
    is_first = F.arrow_udf(is_first_in_batch, "BOOLEAN").asNondeterministic()
    return stream.where(is_first(id_column)).dropDuplicates([id_column])


def start_append_query(
    stream: DataFrame, output_dir: str, options: RunOptions
) -> StreamingQuery:
    """Append the stream's rows to the job's table, exactly once."""
    writer = stream.writeStream.format("parquet").option("path", f"{output_dir}/table")
    return _start_query(stream, writer, output_dir, options)


def read_appended(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read all committed micro-batches of an append query."""
    return spark.read.schema(schema).parquet(f"{output_dir}/table")


def start_foreach_batch_query(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    options: RunOptions,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its id. Interrupted batches are replayed."""
    return _start_query(
        stream,
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        output_dir,
        options,
    )


def drain_batch(batch_df: DataFrame) -> None:
    """Write a replayed, already committed micro-batch to the noop sink so the streaming state still advances."""
    batch_df.write.format("noop").mode("append").save()


def upsert_batch(table: UpsertTable, batch_df: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch idempotently, draining it instead if it was already committed."""
    if table.has_batch(batch_id):
        drain_batch(batch_df)
    else:
        table.upsert(batch_df, batch_id)


def start_upsert_query(
    aggregates: DataFrame, keys: Sequence[str], output_dir: str, options: RunOptions
) -> StreamingQuery:
    """Upsert the running aggregates that changed in each micro-batch, matching on ``keys``."""
    table = _open_aggregates_table(aggregates.sparkSession, keys, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(
            table,
            batch_df.withColumn("batch_no", F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    return start_foreach_batch_query(aggregates, write_batch, output_dir, options)


def read_updated(
    spark: SparkSession, keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Read the current aggregates written by ``start_upsert_query``."""
    return _open_aggregates_table(spark, keys, output_dir).read().drop("batch_no")


def _open_aggregates_table(
    spark: SparkSession, keys: Sequence[str], output_dir: str
) -> UpsertTable:
    def get_latest_per_key(df: DataFrame) -> DataFrame:
        return get_top_n_per_group(df, keys, [F.desc("batch_no")], 1).drop("rank")

    return UpsertTable(spark, f"{output_dir}/table", keys, get_latest_per_key)


def _start_query(
    stream: DataFrame, writer: DataStreamWriter, output_dir: str, options: RunOptions
) -> StreamingQuery:
    """Start the query with temporary config overrides. The query keeps a copy, and the session config is restored."""
    conf = stream.sparkSession.conf
    settings = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if conf.get(key, None) is None
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with temporary_settings(stream.sparkSession, settings):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{output_dir}/progress")
            .start()
        )
