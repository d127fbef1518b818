"""Streaming sinks that write Parquet tables with one folder per micro-batch.

A replayed batch overwrites its own folder, and readers skip uncommitted folders. Combined with the
stream's checkpoint, this provides exactly-once semantics.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.merges import get_latest_per_key
from tillcast.sources import files
from tillcast.sources.tables import write_table

BATCHES_PER_SNAPSHOT = 32
# Use a custom commit marker, since whether Spark writes _SUCCESS depends on the cluster configuration.
_COMMIT_MARKER = "_complete"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table written one micro-batch at a time."""

    spark: SparkSession
    path: str

    def append(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        write_table(rows, self.folder(batch_id), partition_by, replace=True)
        files.touch(self.spark, f"{self.folder(batch_id)}/{_COMMIT_MARKER}")

    def read(self) -> DataFrame:
        return _read_batch_folders(self.spark, self.path, self.complete_folders())

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:010d}"

    def complete_folders(self) -> list[str]:
        """Return committed batch folders, oldest first. Batches run sequentially, so only the last can be incomplete."""
        folders = [
            f"{self.path}/{name}" for name in files.list_names(self.spark, self.path)
        ]
        if folders and not files.exists(self.spark, f"{folders[-1]}/{_COMMIT_MARKER}"):
            return folders[:-1]
        return folders


def latest_batch_wins(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return get_latest_per_key(rows, keys, ["batch_id"])


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, where an upsert only has to write the batch's own rows.

    Each batch appends its changes, and readers merge them with the latest snapshot. Every `snapshot_every` batches,
    the table is compacted into a new snapshot instead, which bounds the read cost. `merge` receives rows that include
    a `batch_id` column and reduces them to one row per key.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    merge: Callable[[DataFrame, Sequence[str]], DataFrame] = latest_batch_wins
    snapshot_every: int = BATCHES_PER_SNAPSHOT

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must contain one row per key."""
        batch_id_col = F.lit(batch_id).cast("bigint")
        rows = rows.withColumn("batch_id", batch_id_col)
        if batch_id % self.snapshot_every:
            self._changes.append(rows, batch_id)
            return
        if previous_folders := self._live_folders(before=batch_id):
            rows = self._merged(
                rows.unionByName(
                    _read_batch_folders(self.spark, self.path, previous_folders)
                )
            )
        self._snapshots.append(rows.withColumn("batch_id", batch_id_col), batch_id)

    def read(self) -> DataFrame:
        folders = self._live_folders()
        df = _read_batch_folders(self.spark, self.path, folders)
        return (self._merged(df) if len(folders) > 1 else df).drop("batch_id")

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/changes")

    @property
    def _snapshots(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/snapshots")

    def _live_folders(self, before: float = float("inf")) -> list[str]:
        latest_snapshot = [
            folder
            for folder in self._snapshots.complete_folders()
            if _parse_batch_id(folder) < before
        ][-1:]
        snapshot_batch_id = (
            _parse_batch_id(latest_snapshot[0]) if latest_snapshot else -1
        )
        return latest_snapshot + [
            folder
            for folder in self._changes.complete_folders()
            if snapshot_batch_id < _parse_batch_id(folder) < before
        ]

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows, self.keys).select(*rows.columns)


def _read_batch_folders(
    spark: SparkSession, path: str, folders: list[str]
) -> DataFrame:
    if not folders:
        raise FileNotFoundError(f"no batch has been written to {path}")
    return spark.read.parquet(*folders)


def _parse_batch_id(folder: str) -> int:
    return int(folder.rpartition("-")[2])
