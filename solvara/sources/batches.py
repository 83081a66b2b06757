"""Append-only tables written in numbered batches, each committed atomically across all tables."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from solvara.sources.files import exists
from solvara.sources.versions import VersionedOutput, read_parquet, write_parquet

GATHER_EVERY = 64


class BatchedTables:
    """A group of tables stored as one directory per batch, with a Parquet subdirectory per table.

    ``reread`` names the tables that are read on every batch. These are periodically compacted into a
    cumulative snapshot, so that reading them scans a bounded number of directories.
    """

    def __init__(
        self, spark: SparkSession, path: str, reread: Collection[str] = ()
    ) -> None:
        self._spark, self._reread = spark, reread
        self._batches = VersionedOutput(spark, path)

    def numbers(self) -> list[int]:
        """Return the IDs of the committed batches."""
        return list(self._batches.committed())

    @contextmanager
    def adding(self, batch_id: int) -> Iterator[str]:
        """Yield the directory for a batch's tables and commit the batch if the block succeeds."""
        with self._batches.writing(batch_id) as batch_dir:
            yield batch_dir
            if len(self.numbers()) % GATHER_EVERY == GATHER_EVERY - 1:
                for table in self._reread:
                    snapshot = self.read(table).union(
                        read_parquet(self._spark, f"{batch_dir}/{table}")
                    )
                    write_parquet(snapshot, f"{batch_dir}/{table}_so_far")

    def read(self, table: str) -> DataFrame:
        """Read the rows of ``table`` from all committed batches."""
        table_dirs = []
        for batch_dir in reversed(self._batches.committed().values()):
            if table in self._reread and exists(
                self._spark, f"{batch_dir}/{table}_so_far"
            ):
                return read_parquet(
                    self._spark, *table_dirs, f"{batch_dir}/{table}_so_far"
                )
            table_dirs.append(f"{batch_dir}/{table}")
        if not table_dirs:
            raise FileNotFoundError(
                f"No batch has been stored in {self._batches.path} yet."
            )
        return read_parquet(self._spark, *table_dirs)
