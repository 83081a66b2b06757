"""Ingest CSV files of any layout into one typed table and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession

from solvara.operators.extracts import (
    get_accepted_rows,
    validate_lines,
    get_rejected_lines,
)
from solvara.sources.text_lines import read_lines
from solvara.sources.versions import publish


def load_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read all files in ``input_dir`` and load them with ``load_lines``."""
    return load_lines(read_lines(spark, input_dir), output_dir)


def load_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``statements`` (partitioned by year) and ``quarantine`` tables, and return ``statements``."""
    validated_lines = validate_lines(lines)
    write_quarantine(validated_lines, output_dir)
    return publish(
        get_accepted_rows(validated_lines),
        f"{output_dir}/statements",
        partition_by=["year_no"],
    )


def write_quarantine(validated_lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``quarantine`` table with the lines that failed validation, and return it."""
    return publish(get_rejected_lines(validated_lines), f"{output_dir}/quarantine")
