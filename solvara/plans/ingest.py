"""Ingestion plans: validate and load CSV extracts, clean ratios, and merge filings and outcomes."""

from pyspark.sql import DataFrame, SparkSession

from solvara.jobs.loading import load_lines, write_quarantine
from solvara.jobs.merging import merge_into_history
from solvara.operators.extracts import check_headers, infer_column_types, validate_lines
from solvara.operators.filings import label_filings
from solvara.operators.statements import (
    clean_extracts,
    clean_with_exact_sentinels,
    with_row_index,
)
from solvara.sources.scratch import new_run_dir
from solvara.sources.tables import read_table


def check_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the expected columns to find files that can be unioned by position."""
    return check_headers(read_table(spark, data_dir, "extract_lines"))


def infer_extract_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its lines and flag type conflicts between files."""
    return infer_column_types(read_table(spark, data_dir, "extract_lines"))


def load_yearly_extracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load files with differing schemas into one validated table partitioned by year, and return it."""
    return load_lines(
        read_table(spark, data_dir, "extract_lines"),
        work_dir or new_run_dir(spark, "load"),
    )


def quarantine_extract_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines with their file, line number and rejection reason so the sender can fix them."""
    return write_quarantine(
        validate_lines(read_table(spark, data_dir, "extract_lines")),
        work_dir or new_run_dir(spark, "load"),
    )


def stack_and_number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive row index across all years, since ids repeat between years."""
    return with_row_index(read_table(spark, data_dir, "yearly_ratios"))


def clean_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ratio strings as numbers, converting zeros and unparseable values to null."""
    return clean_extracts(read_table(spark, data_dir, "yearly_ratios")).drop(
        "sector_id"
    )


def clean_ratios_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ratios to single precision, treating only the exact strings ``0`` and ``?`` as null sentinels."""
    return clean_with_exact_sentinels(read_table(spark, data_dir, "yearly_ratios"))


def merge_filings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the cleaned history, upsert each statement's latest filing, and return the merged table."""
    extracts, filings = (
        read_table(spark, data_dir, name) for name in ("yearly_ratios", "filings")
    )
    return merge_into_history(
        extracts, filings, work_dir or new_run_dir(spark, "statements")
    )


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each statement's latest filing to its latest reported outcome to produce new labelled rows."""
    return label_filings(
        read_table(spark, data_dir, "filings"), read_table(spark, data_dir, "outcomes")
    )
