"""Versioned job outputs that are replaced atomically and never overwritten in place.

Each write goes to a new version directory and becomes visible only once its commit marker is in
``_commits``. A failed job leaves the previous version readable, and a rerun cannot duplicate rows.
Nothing is deleted here: expiring old versions is left to the storage retention policy.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from solvara.session import run_concurrently
from solvara.sources.files import list_names, read_json, write_json

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VersionedOutput:
    """The committed version directories under one output path. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def committed(self) -> dict[int, str]:
        """Map each committed version to its directory, in ascending version order."""
        names = list_names(self.spark, f"{self.path}/_commits")
        return {int(name.partition("-")[0]): f"{self.path}/{name}" for name in names}

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        version_dirs = self.committed()
        if not version_dirs:
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        return version_dirs[max(version_dirs)]

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new directory and commit it as ``version`` (default: the next) if the block succeeds."""
        if version is None:
            version = max(self.committed(), default=-1) + 1
        name = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{name}"
        write_json(self.spark, f"{self.path}/_commits/{name}", {"version": version})


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet directory with a schema sidecar file, so it is readable even when empty."""
    df.write.partitionBy(*partition_by).parquet(path)
    write_json(df.sparkSession, f"{path}/_schema.json", df.schema.jsonValue())


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read directories written by ``write_parquet`` with the same schema, preserving the original column order."""
    schema = StructType.fromJson(read_json(spark, f"{paths[0]}/_schema.json"))
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Atomically replace the table at ``path`` with ``df`` and return the written rows."""
    with VersionedOutput(df.sparkSession, path).writing() as version_dir:
        write_parquet(df, version_dir, partition_by)
    log.info("Published %s", path)
    return read_parquet(df.sparkSession, version_dir)


def publish_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish the tables concurrently, each to ``<output_dir>/<name>``, and return the written tables by name."""
    return dict(
        zip(
            tables,
            run_concurrently(
                spark,
                lambda name: publish(tables[name], f"{output_dir}/{name}"),
                tables,
            ),
        )
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by ``publish``."""
    return read_parquet(spark, VersionedOutput(spark, path).latest())
