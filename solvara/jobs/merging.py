"""Upsert new and restated filings into the table of cleaned statements."""

from pyspark.sql import DataFrame, SparkSession

from solvara.operators.filings import (
    extracts_to_versions,
    filings_to_versions,
    merge_versions,
)
from solvara.schema import STATEMENT_KEY
from solvara.sources.upserts import UpsertTable


def merge_into_history(extracts: DataFrame, filings: DataFrame, path: str) -> DataFrame:
    """Upsert filings into the table at ``path``, creating it from the extracts if needed, and return its rows.

    The latest filing takes precedence, so the merge is idempotent and independent of batching
    and order. An interrupted run is safe to retry.
    """
    table = _statement_table(extracts.sparkSession, path)
    if not table.exists():
        table.create(extracts_to_versions(extracts).dropDuplicates(list(STATEMENT_KEY)))
    table.upsert(filings_to_versions(filings))
    return read_merged(extracts.sparkSession, path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the table maintained by ``merge_into_history``."""
    return _statement_table(spark, path).read().drop("filed_at")


def _statement_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, STATEMENT_KEY, merge_versions)
