"""Merge-on-read upserts on plain Parquet: write only the changed rows and read the latest row per key.

Each write goes to a new versioned directory and is committed by an empty marker file in ``_written``.
An interrupted job therefore leaves the table unchanged, and a DataFrame keeps reading the snapshot
it was created from. A table supports one writer at a time: if two writes overlap, only one can commit
the next version, and the other fails.
"""

import logging
import math
import re
import time
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from shelfrank.schemas import TableSpec
from shelfrank.sources.files import Folder, read_folders, write_folder

logger = logging.getLogger(__name__)

# Compact this many directories of the same tier into one, so reading n upserts scans about log(n) directories.
MERGED_AT_ONCE = 8

# How long compacted or replaced directories remain available to existing readers.
RETENTION_SECONDS = 24 * 3600

# Target bucket size for a compacted directory. A single upsert is assumed to be small.
_BUCKET_BYTES = 64 * 2**20

_MARKERS = "_written"
_LABEL = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
_REPLACED, _MERGED = "_replaced", "_merged"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job wrote to the table concurrently. The failed write is not committed."""


def validate_label(label: str) -> str:
    """Check that a batch or delivery label is safe to use in a file name, and return it."""
    if not _LABEL.fullmatch(label):
        raise ValueError(
            f"A label starts with a letter or digit, and may also hold '.', '_' and '-': {label!r}"
        )
    return label


@dataclass(frozen=True, order=True)
class _Write:
    """A committed write that covers versions ``first`` through ``number``, superseding earlier writes in that range."""

    number: int
    first: int
    token: str
    label: str

    @classmethod
    def from_marker(cls, name: str) -> "_Write":
        version, first, token, label = name.split("-", 3)
        return cls(int(version), int(first), token, label)

    @property
    def claim(self) -> str:
        return f"{_MARKERS}/{self.number}"

    @property
    def marker(self) -> str:
        return f"{self.number}-{self.first}-{self.token}-{self.label}"

    @property
    def folder(self) -> str:
        return f"{self.number:012d}-{self.token}"

    @property
    def times_merged(self) -> int:
        return int(math.log(self.number - self.first + 1, MERGED_AT_ONCE))


class KeyedTable:
    """A table with one row per ``spec.key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        if not spec.key:
            raise ValueError(f"The table {spec.name} has no key.")
        self.spark = spark
        self.path = path
        self.spec = spec
        self._folder = Folder(spark, path)
        self._retention_seconds = retention_seconds
        self._own_writes: list[_Write] = []
        self._superseded_at: dict[_Write, float] = {}

    def exists(self) -> bool:
        return bool(self._writes())

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed since the table was last replaced."""
        matching_labels = (
            write.label
            for write in reversed(self._writes())
            if write.label in (label, _REPLACED)
        )
        return next(matching_labels, None) == label

    def folders(self) -> list[str]:
        """Return the active data directories, oldest first. There is only one after ``replace`` or ``compact``."""
        return self._paths(self._current())

    def superseded_folders(self) -> list[str]:
        """Return older directories that are no longer part of the table and are eligible for storage cleanup."""
        active = [write.folder for write in self._current()]
        older = (
            name
            for name in self._folder.names_in()
            if name[0].isdigit() and name < max(active, default="")
        )
        return [f"{self.path}/{name}" for name in sorted(older) if name not in active]

    def read(self, lookup_ids: Collection | None = None) -> DataFrame:
        """Read the current snapshot (empty before the first write), or only the buckets for ``lookup_ids``."""
        active_writes = self._current()
        base_df = self._scan(active_writes[:1], lookup_ids)
        if len(active_writes) <= 1:
            return base_df
        updates_df = self._newest(active_writes[1:], lookup_ids)
        return updates_df.unionByName(
            base_df.join(updates_df, list(self.spec.key), "left_anti")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, _REPLACED, first=0)

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it doesn't exist yet."""
        if not self.exists():
            self.replace(df)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert or update rows by key. The keys in ``df`` must be unique.

        Passing a ``label`` makes the upsert idempotent across retries.
        """
        if label is not None and self.has(validate_label(label)):
            logger.info("%s has already been applied to %s", label, self.spec.name)
            return
        self._merge_small_folders()
        self._write(df, label or "", buckets=1)

    def compact(self) -> None:
        """Compact the table into a single directory that any Parquet reader can read."""
        if len(active_writes := self._current()) > 1:
            self._write(
                self.read().hint("rebalance"), _MERGED, first=0, after=active_writes[-1]
            )

    def expire_own_writes(self) -> None:
        """Drop the labels of this instance's superseded writes, and delete their data after the retention period.

        This limits table growth in long-running streams. Writes from other runs are not affected.
        """
        own_writes = set(self._own_writes)
        now = time.monotonic()
        for write in sorted(own_writes.difference(self._current())):
            if write.label != _REPLACED:
                self._folder.remove(write.claim)
            self._own_writes.remove(write)
            self._superseded_at[write] = now
        for write, superseded_at in list(self._superseded_at.items()):
            if now - superseded_at < self._retention_seconds:
                break
            self._folder.remove(write.folder)
            del self._superseded_at[write]

    def _writes(self) -> list[_Write]:
        return sorted(
            map(
                _Write.from_marker,
                self._folder.names_matching(f"{_MARKERS}/[0-9]*/[0-9]*"),
            )
        )

    def _next_number(self) -> int:
        return max((write.number for write in self._writes()), default=0) + 1

    def _current(self) -> list[_Write]:
        active_writes: list[_Write] = []
        for write in reversed(self._writes()):
            if not active_writes or write.number < active_writes[0].first:
                active_writes.insert(0, write)
        return active_writes

    def _paths(self, writes: list[_Write]) -> list[str]:
        return [f"{self.path}/{write.folder}" for write in writes]

    def _scan(self, writes: list[_Write], lookup_ids: Collection | None) -> DataFrame:
        return read_folders(self.spark, self.spec, self._paths(writes), lookup_ids)

    def _newest(
        self, writes: list[_Write], lookup_ids: Collection | None = None
    ) -> DataFrame:
        df = self._scan(writes, lookup_ids)
        if len(writes) == 1:
            return df
        dedup_window = Window.partitionBy(*self.spec.key).orderBy(desc("_file"))
        return (
            df.withColumn("_file", col("_metadata.file_path"))
            .withColumn("_age", row_number().over(dedup_window))
            .where(col("_age") == 1)
            .drop("_file", "_age")
        )

    def _merge_small_folders(self) -> None:
        while True:
            deltas = self._current()[1:][-MERGED_AT_ONCE:]
            if (
                len(deltas) < MERGED_AT_ONCE
                or deltas[0].times_merged != deltas[-1].times_merged
            ):
                return
            total_bytes = sum(
                Folder(self.spark, path).size() for path in self._paths(deltas)
            )
            merged_df = self._newest(deltas).hint("rebalance")
            self._write(
                merged_df,
                _MERGED,
                deltas[0].first,
                after=deltas[-1],
                buckets=total_bytes // _BUCKET_BYTES + 1,
            )

    def _write(
        self,
        df: DataFrame,
        label: str,
        first: int | None = None,
        after: _Write | None = None,
        buckets: int | None = None,
    ) -> None:
        """Commit a new version. Compactions pass their last input as ``after`` to avoid superseding unread writes."""
        version = after.number + 1 if after else self._next_number()
        write = _Write(
            version, version if first is None else first, uuid.uuid4().hex[:12], label
        )
        write_folder(df, self.spec, f"{self.path}/{write.folder}", buckets)
        if self._next_number() != version or not self._folder.claim(
            write.claim, write.marker
        ):
            raise ConcurrentWriteError(f"{self.path} must have one writer at a time.")
        self._own_writes.append(write)
