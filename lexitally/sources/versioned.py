"""Versioned tables that batch and streaming jobs update without overwriting or deleting files."""

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lexitally.session import APPEND_LIMIT, get_limit
from lexitally.sources import filesystem
from lexitally.sources.tables import save_table

_FOLDER_NAME = re.compile(r"(\d+)-(delta|full|since(\d+))-[0-9a-f]+")

# An older folder is compacted only when the newer ones total at least this fraction of its size.
_REWRITE_RATIO = 0.5


class _VersionFolder(NamedTuple):
    version: int
    is_full: bool
    # Number of preceding versions whose deltas were compacted into this folder.
    reach: int
    path: str


class VersionedTable:
    """A table stored as Parquet folders, each holding a full snapshot or a range of deltas.

    A folder is visible only once Spark has marked its write as complete, and every attempt gets a
    new folder. An interrupted write therefore leaves the previous version readable, and writing a
    version is idempotent, which gives a streaming sink exactly-once semantics.

    `merge` combines the rows of several versions into the table's rows, e.g. by summing counts per
    word, and must accept its own output. An append writes only the new rows. Once a read needs
    `compact_after` delta folders, the newest are compacted. An older folder, including a snapshot,
    is compacted with them only if they total at least half its size, so small batches never rewrite
    a large table. Files are sorted by `sort_by` to enable data skipping on that column. Assumes a
    single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        compact_after: int | None = None,
        sort_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._compact_after = compact_after or get_limit(spark, APPEND_LIMIT)
        self._sort_by = sort_by

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next((folder.version for folder in self._finished_folders()), -1)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or at version `as_of` if given."""
        folders = self._needed_folders(as_of)
        df = self._scan(folders)
        return self._merge(df) if folders and not folders[0].is_full else df

    def read_unmerged(self) -> DataFrame:
        """Read the stored rows of the latest version without applying `merge`."""
        return self._scan(self._needed_folders())

    def appended_after(self, version: int) -> DataFrame:
        """Return the rows appended after `version`, for incremental readers."""
        newer_folders = takewhile(
            lambda folder: folder.version > version, self._finished_folders()
        )
        deltas = {
            folder.version: folder
            for folder in newer_folders
            if not folder.is_full and not folder.reach
        }
        return self._scan(list(deltas.values()))

    def append(self, version: int, df: DataFrame) -> None:
        """Append `df` as `version`, unless the table has already reached that version."""
        folders = self._needed_folders()
        if folders and folders[0].version >= version:
            return
        self._write(version, "delta", df)
        if 1 + sum(not folder.is_full for folder in folders) >= self._compact_after:
            self._merge_newest()

    def replace(self, version: int, df: DataFrame) -> None:
        """Write `df` as a full snapshot at `version`, unless the table has already reached that version."""
        if self.version() < version:
            self._write(version, "full", df)

    def compact(self) -> None:
        """Write the latest version as a full snapshot, so that reading it needs no merge."""
        folders = self._needed_folders()
        if folders and not folders[0].is_full:
            self._write(folders[0].version, "full", self.read())

    def obsolete_folders(self, keep_from: int) -> list[str]:
        """List folders not needed by version `keep_from` or later, for a retention job to delete."""
        required = self._needed_folders(keep_from)
        older = (
            folder
            for folder in self._folders()
            if required and folder.version < required[0].version
        )
        retained_versions = {folder.version for folder in required}
        return [
            folder.path for folder in older if folder.version not in retained_versions
        ]

    def _merge_newest(self) -> None:
        selected, selected_bytes = [], 0
        for folder in self._needed_folders():
            folder_bytes = filesystem.size_in_bytes(self._spark, folder.path)
            if (
                len(selected) >= 2 or folder.is_full
            ) and selected_bytes < _REWRITE_RATIO * folder_bytes:
                break
            selected.append(folder)
            selected_bytes += folder_bytes
        if len(selected) >= 2:
            oldest = selected[-1]
            is_full = oldest == self._needed_folders()[-1]
            kind = "full" if is_full else f"since{oldest.version - oldest.reach}"
            self._write(selected[0].version, kind, self._merge(self._scan(selected)))

    def _scan(self, folders: list[_VersionFolder]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(folder.path for folder in folders)
        )

    def _write(self, version: int, kind: str, df: DataFrame) -> None:
        df = df.sortWithinPartitions(self._sort_by) if self._sort_by else df
        save_table(df, f"{self._path}/{version:010d}-{kind}-{uuid.uuid4().hex}")

    def _folders(self) -> list[_VersionFolder]:
        """List all write attempts, ordered by newest version, then by most versions covered."""
        names = filesystem.list_child_names(self._spark, self._path)
        folders = []
        for match in filter(None, map(_FOLDER_NAME.fullmatch, names)):
            version, kind, start_version = match.groups()
            span = int(version) - int(start_version or version)
            folders.append(
                _VersionFolder(
                    int(version), kind == "full", span, f"{self._path}/{match[0]}"
                )
            )
        return sorted(folders, reverse=True)

    def _finished_folders(self) -> Iterator[_VersionFolder]:
        return (
            folder
            for folder in self._folders()
            if filesystem.is_write_complete(self._spark, folder.path)
        )

    def _needed_folders(self, as_of: int | None = None) -> list[_VersionFolder]:
        """Return committed folders that cover each version once, back to the last full snapshot."""
        required: list[_VersionFolder] = []
        for folder in self._folders():
            in_range = as_of is None or folder.version <= as_of
            if in_range and filesystem.is_write_complete(self._spark, folder.path):
                required.append(folder)
                if folder.is_full:
                    break
                as_of = folder.version - folder.reach - 1
        return required
