"""Exactly-once streaming ingestion of CSV files from a landing directory, tracked in a file ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from solvara.operators.extracts import (
    get_accepted_rows,
    build_file_ledger,
    validate_lines,
    get_rejected_lines,
)
from solvara.session import run_concurrently
from solvara.sources.batches import BatchedTables
from solvara.sources.text_lines import read_lines, with_delivery
from solvara.sources.versions import read_parquet, write_parquet
from solvara.streaming import runner
from solvara.streaming.runner import FILE_SOURCE_OPTIONS, FILES_PER_BATCH, RunOptions

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def start_loading(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    options: RunOptions = RunOptions(),
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start a query that appends each new file to ``statements``, ``quarantine`` (rejected lines) and ``ledger``.

    A file, or a directory of part files, must land atomically. The stream only discovers file paths; each
    micro-batch then reads its new deliveries in full, so part files are never split across batches and files
    whose names are in the ledger are not opened. The three tables are committed atomically per batch, and the
    ledger counts come from the written rows, so the tables are always consistent.
    """
    ingest_tables = _open_ingest_tables(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_ids = ingest_tables.numbers()
        if batch_id in committed_ids:
            return
        if committed_ids:
            batch_df = batch_df.join(
                ingest_tables.read("ledger"), "file_name", "left_anti"
            )
        # Collects at most ``files_per_batch`` paths to the driver.
        delivery_paths = [
            row[1]
            for row in batch_df.groupBy("file_name").agg(F.min("delivery")).collect()
        ]
        if not delivery_paths:
            return
        lines = read_lines(spark, *delivery_paths)
        validated_lines = validate_lines(lines)
        tables = {
            "statements": get_accepted_rows(validated_lines),
            "quarantine": get_rejected_lines(validated_lines),
        }
        with ingest_tables.adding(batch_id) as batch_dir:
            run_concurrently(
                spark,
                lambda name: write_parquet(tables[name], f"{batch_dir}/{name}"),
                tables,
            )
            written_tables = (
                read_parquet(spark, f"{batch_dir}/{name}") for name in tables
            )
            write_parquet(
                build_file_ledger(lines, *written_tables), f"{batch_dir}/ledger"
            )

    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, **FILE_SOURCE_OPTIONS
    )
    files = (
        reader.schema(_BINARY_FILE_SCHEMA)
        .load(landing_dir)
        .select("_metadata.file_path")
    )
    return runner.start_foreach_batch_query(
        with_delivery(files), process_batch, output_dir, options
    )


def read_loaded(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read all committed rows of the ``statements``, ``quarantine`` or ``ledger`` table."""
    return _open_ingest_tables(spark, output_dir).read(table)


def _open_ingest_tables(spark: SparkSession, output_dir: str) -> BatchedTables:
    return BatchedTables(spark, f"{output_dir}/table", reread=["ledger"])
