"""A keyed Parquet table that supports batch upserts without a full rewrite per batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.sources.versions import VersionedOutput, read_parquet, write_parquet

# Maximum number of changed keys to broadcast, as 8-byte hashes.
BROADCAST_KEYS = 2_000_000


class UpsertTable:
    """A merge-on-read table stored as a snapshot plus subsequent numbered change sets.

    ``merge`` reduces any rows of the table to one row per key, preserving the columns. Merging
    incrementally must give the same result as merging all rows at once, as with latest-per-key or sums.
    After ``compact_after`` change sets, the table is compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 64,
    ) -> None:
        self._spark = spark
        self._keys = keys
        self._merge = merge
        self._compact_after = compact_after
        self._changes = VersionedOutput(spark, f"{path}/changes")
        # Snapshot n includes all change sets with a batch ID below n.
        self._snapshots = VersionedOutput(spark, f"{path}/snapshots")

    def exists(self) -> bool:
        """Return whether any snapshot or change set has been committed."""
        return bool(self._snapshots.committed() or self._changes.committed())

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot of a new table. ``rows`` must contain one row per key."""
        if self.exists():
            raise FileExistsError(
                f"The table of {self._snapshots.path} already holds rows."
            )
        with self._snapshots.writing(0) as snapshot_dir:
            write_parquet(rows, snapshot_dir)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the change set with this batch ID has been applied."""
        return (
            batch_id < max(self._snapshots.committed(), default=0)
            or batch_id in self._changes.committed()
        )

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Apply a change set atomically. Replaying an already applied ``batch_id`` is a no-op."""
        if batch_id is None:
            batch_id = (
                max(
                    self._pending(),
                    default=max(self._snapshots.committed(), default=0) - 1,
                )
                + 1
            )
        if self.has_batch(batch_id):
            return
        with self._changes.writing(batch_id) as batch_dir:
            write_parquet(self._merge(changes), batch_dir)
        if len(self._pending()) >= self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge the pending change sets into a new snapshot."""
        if pending := self._pending():
            with self._snapshots.writing(max(pending) + 1) as snapshot_dir:
                write_parquet(self.read(), snapshot_dir)

    def read(self) -> DataFrame:
        """Return the current rows. Unchanged snapshot rows are not shuffled if the changed keys can be broadcast."""
        snapshots = self._snapshots.committed()
        pending = self._pending(snapshots)
        if not pending:
            return read_parquet(self._spark, self._snapshots.latest())
        changes = read_parquet(self._spark, *pending.values())
        if not snapshots:
            return self._merge(changes)
        snapshot = read_parquet(self._spark, snapshots[max(snapshots)])
        if changes.count() > BROADCAST_KEYS:
            return self._merge(snapshot.unionByName(changes))
        changed_keys = F.broadcast(
            changes.select(F.xxhash64(*self._keys).alias("changed_key"))
        )
        join_condition = F.xxhash64(*self._keys) == F.col("changed_key")
        matched_rows = snapshot.join(changed_keys, join_condition, "left_semi")
        unchanged_rows = snapshot.join(changed_keys, join_condition, "left_anti")
        return unchanged_rows.unionByName(
            self._merge(matched_rows.unionByName(changes))
        )

    def _pending(self, snapshots: dict[int, str] | None = None) -> dict[int, str]:
        min_batch_id = max(
            self._snapshots.committed() if snapshots is None else snapshots, default=0
        )
        return {
            batch_id: batch_dir
            for batch_id, batch_dir in self._changes.committed().items()
            if batch_id >= min_batch_id
        }
