"""Read delivered text files into a table of ``(file_name, line_no, line_text)``.

Files are deduplicated by name: a name that appears in several subdirectories is read only once. A large
file may be delivered as a ``file_name=<name>`` directory of part files, ordered by name length and then by
name. This matches how Spark writes a sorted table partitioned by ``file_name``.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvara.operators.layout import LookupTable
from solvara.operators.ordered import sum_before
from solvara.sources.scratch import materialize

# Captures the delivery path (a file or a directory of part files) and its file name.
_SOURCE_PATH_PATTERN = r"\A(.*/file_name=(?=[^/]*/[^/]*\z)([^/]*)|.*/([^/]*))"


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read all files under ``paths`` and return their lines with line numbers."""
    text_df = spark.read.text(list(_escape_globs(paths)), recursiveFileLookup=True)
    lines = text_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").alias("line_text"),
    )
    return _number_lines(lines)


def with_delivery(files: DataFrame) -> DataFrame:
    """Add ``delivery`` (the source file or directory of part files) and ``file_name``, parsed from ``file_path``."""
    # Spark percent-encodes paths but not plus signs, which url_decode would turn into spaces.
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    delivery_path, partition_value, basename = (
        F.regexp_extract(path, _SOURCE_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return files.withColumns(
        {"delivery": delivery_path, "file_name": F.concat(partition_value, basename)}
    )


def _escape_globs(paths: Iterable[str]) -> Iterable[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return (re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)


def _number_lines(lines: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file.

    A large file is read in many splits. Lines are numbered within each split and offset by the line
    counts of the preceding splits, which avoids sorting the lines themselves.
    """
    lines = materialize(lines.withColumn("read_no", F.monotonically_increasing_id()))
    file_window = Window.partitionBy("file_name")
    split_key = ["file_path", "file_block_start"]
    n_preceding_lines = sum_before(
        "n_lines", ["file_name"], [F.length("file_path"), *split_key]
    )
    split_offsets = (
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("n_lines"), F.min("read_no").alias("first_read_no"))
        .transform(with_delivery)
        .withColumn("first_delivery", F.min("delivery").over(file_window))
        .filter(F.col("delivery") == F.col("first_delivery"))
        .select(
            *split_key,
            "file_name",
            (n_preceding_lines + 1 - F.col("first_read_no")).alias("offset")
        )
    )
    lines_with_offsets = LookupTable(split_offsets, split_key).join(lines)
    return lines_with_offsets.select(
        "file_name", (F.col("read_no") + F.col("offset")).alias("line_no"), "line_text"
    )
