"""Helpers for reading input tables and building small result DataFrames from fitted statistics."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from solvara.schema import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows (e.g. one per ratio or model), given as sequences or mappings."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
