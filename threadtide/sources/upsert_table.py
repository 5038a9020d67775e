"""A keyed Parquet table with exactly-once batch upserts."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from threadtide import storage
from threadtide.scaling.checkpoints import store

# Every 8th batch compacts the last 8 into one folder, every 64th the last 64, and so on.
COMPACTION_INTERVAL = 8

MergeFunction = Callable[[DataFrame, list[str]], DataFrame]


class _BatchFolder(NamedTuple):
    first: int
    last: int
    name: str


class UpsertTable:
    """A merge-on-read table. Each batch appends an immutable folder named after its batch ID range.

    `merge(rows, keys)` reduces rows with the table's schema to one per key. Its result must not depend
    on batch boundaries, e.g. a sum or the latest record. Write cost scales with the batch size rather
    than the table size, and periodic compaction keeps the folder count low.

    A folder is committed only once Spark writes its `_SUCCESS` marker, so partial writes are never visible.
    Concurrent writers are not supported, and keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        merge: MergeFunction,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.merge = merge

    def _current(self) -> list[_BatchFolder]:
        """Return the committed folders not superseded by a later compaction, newest first."""
        names = storage.list_completed_folders(self.spark, self.path)
        committed_folders = [
            _BatchFolder(*map(int, name.split("-")[:2]), name) for name in names
        ]
        active_folders: list[_BatchFolder] = []
        for folder in sorted(
            committed_folders, key=lambda folder: folder.last, reverse=True
        ):
            if not active_folders or folder.last < active_folders[-1].first:
                active_folders.append(folder)
        return active_folders

    def _rows(self, folders: list[_BatchFolder]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{f.name}" for f in folders)
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 for a new table."""
        return max((folder.last for folder in self._current()), default=-1)

    def superseded(self) -> list[str]:
        """Return the paths of folders superseded by compaction, for a retention policy to delete."""
        active_names = {folder.name for folder in self._current()}
        names = storage.list_completed_folders(self.spark, self.path)
        return [f"{self.path}/{name}" for name in names if name not in active_names]

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert `updates_df` into the table. Batch IDs must increase; an already committed batch is skipped."""
        active_folders = self._current()
        if active_folders and batch_id <= active_folders[0].last:
            return
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * COMPACTION_INTERVAL) == 0:
            compaction_span *= COMPACTION_INTERVAL
        folders_to_compact = [
            folder
            for folder in active_folders
            if folder.first > batch_id - compaction_span
        ]
        rows = (
            updates_df.unionByName(self._rows(folders_to_compact))
            if folders_to_compact
            else updates_df
        )
        self._write(
            rows,
            folders_to_compact[-1].first if folders_to_compact else batch_id,
            batch_id,
        )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the table contents with `rows` as a new batch. Readers see the old data until it is committed."""
        self._write(rows, 0, batch_id)

    def _write(self, rows: DataFrame, first_batch_id: int, last_batch_id: int) -> None:
        folder = f"{self.path}/{first_batch_id:09d}-{last_batch_id:09d}-{uuid.uuid4().hex[:8]}"
        self.merge(rows, self.keys).write.options(
            **storage.SUCCESS_MARKER_OPTIONS
        ).parquet(folder)

    def unmerged(self) -> DataFrame:
        """Read all active folders without merging. This is sufficient when keys are unique across batches."""
        return self._rows(self._current())

    def read(self) -> DataFrame:
        """Return one merged row per key.

        Unchanged rows are not shuffled if the keys updated since the oldest folder fit in a broadcast.
        """
        active_folders = self._current()
        if len(active_folders) <= 1:
            return self._rows(active_folders)
        base_df = self._rows(active_folders[-1:])
        updates_df = self._rows(active_folders[:-1])
        updated_keys = store(updates_df.select(*self.keys).distinct())
        if not updated_keys.fits_broadcast:
            return self.merge(base_df.unionByName(updates_df), self.keys).select(
                *base_df.columns
            )
        matched_df, unmatched_df = (
            base_df.join(broadcast(updated_keys.frame), self.keys, how)
            for how in ("semi", "anti")
        )
        return unmatched_df.select(*base_df.columns).unionByName(
            self.merge(updates_df.unionByName(matched_df), self.keys)
        )
