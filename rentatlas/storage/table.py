"""Versioned Parquet tables with atomic, retry-safe writes.

Spark's ``overwrite`` mode deletes a table before its replacement is ready, and ``append`` cannot distinguish
a retry from new data. Each write therefore goes to its own version folder, and is committed once Spark writes
the ``_SUCCESS`` marker there::

    <table>/table_version=000001-full/...
    <table>/table_version=000002-append-<label>/...
    <table>/table_version=000003-partitions-<label>/year=2021/month=6/...

Writes never delete files; see :meth:`StoredTable.remove_superseded`.
A table supports one writer at a time and any number of concurrent readers.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentatlas.concurrency import session_setting
from rentatlas.frames import create_small_dataframe
from rentatlas.storage import files
from rentatlas.storage.versions import (
    APPEND,
    FULL,
    LABEL_PATTERN,
    PARTITIONS,
    History,
    Version,
    list_data_files,
    list_data_folders,
)

# With a single writer, a task must first sort all its rows by partition, at many times their Parquet size. With
# concurrent writers it writes rows directly, and only sorts the remainder once it has seen this many partitions.
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = "48"


class _TrackedWrite(NamedTuple):
    columns: set[str]
    remove: Callable[..., bool]


# Version folders created by this process, per table and in write order. Only these are eligible for deletion.
_tracked_writes: dict[str, dict[str, _TrackedWrite]] = defaultdict(dict)


def validate_label(label: str) -> str:
    """Return the label if it is safe to use in a folder name, otherwise raise ``ValueError``."""
    if not re.fullmatch(LABEL_PATTERN, label):
        raise ValueError(
            f"{label!r} must be letters, digits, '_', '.' or '-', starting with a letter or digit"
        )
    return label


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with a declared schema. A write is skipped if its ``label`` (idempotency key) is committed."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def history(self) -> History:
        return History.load(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.history().current)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.history().labels

    def read(self) -> DataFrame:
        """Read the current snapshot of the table.

        Raises ``FileNotFoundError`` if no write has been committed, and ``ValueError`` if the files lack a declared
        column, which Spark would silently read as null.
        """
        history = self.history()
        if not history.current:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return self._read(history)

    def read_or_empty(self) -> DataFrame:
        return self._read(self.history())

    def written_as(self, *labels: str) -> DataFrame:
        """Read the rows written with these labels, regardless of later writes."""
        folders_by_label = self.history().labels
        return self.scan(
            [
                f"{self.path}/{folders_by_label[label]}"
                for label in labels
                if label in folders_by_label
            ]
        )

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in the given version or partition folders."""
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.fieldNames())

    def stored_columns(self) -> set[str]:
        """Return the stored column names, which may include columns outside the declared schema."""
        return self._stored_columns(self.history())

    def current_folders(self) -> list[str]:
        """Return the Parquet folders in the current snapshot, for use by external readers."""
        return self._current_folders(self.history())

    def superseded_folders(self) -> list[str]:
        """Return the folders with stale Parquet files from overwritten or failed writes.

        A retention job can expire those files once running readers have finished. It must keep the ``_SUCCESS``
        markers, which record that a label has been committed.
        """
        history = self.history()
        latest_version = max(
            (Version.of(folder).number for folder in history.current), default=0
        )
        active = {
            f"/{folder}{partition}"
            for folder in history.current
            for partition in history.partitions(folder)
        }
        inactive = (
            (
                folder
                for folder in list_data_folders(self.spark, self.path)
                if folder not in active
            )
            if latest_version
            else ()
        )
        return [
            self.path + folder
            for folder in inactive
            if Version.of(folder.split("/")[1]).number < latest_version
        ]

    def remove_superseded(self, *, keep: int = 0) -> None:
        """Delete superseded files written by this process, except those from its last ``keep`` writes.

        Files from earlier runs are never deleted; :meth:`superseded_folders` lists them. Labels remain committed.
        """
        history = self.history()
        tracked_writes = _tracked_writes[self.path]
        for folder in list(tracked_writes)[: max(len(tracked_writes) - keep, 0)]:
            active_partitions = history.current.get(folder, [])
            if active_partitions is None:
                continue
            if (
                active_partitions
                or folder in history.sources
                or Version.of(folder).label
            ):
                for file in list_data_files(self.spark, f"{self.path}/{folder}"):
                    if f"/{file.path}".rpartition("/")[0] not in active_partitions:
                        tracked_writes[folder].remove(f"/{file.path}")
            else:
                tracked_writes[folder].remove()
            if not active_partitions:
                del tracked_writes[folder]

    def write(
        self, rows: DataFrame, *, overwrite: bool = False, label: str | None = None
    ) -> None:
        """Write ``rows`` as a full snapshot. They may be derived from the table's current contents."""
        require_writable([self], overwrite=overwrite, label=label)
        self._add_version(rows, FULL, label)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` idempotently: each label is committed exactly once."""
        self._add_version(rows, APPEND, label)

    def replace_partitions(self, rows: DataFrame, label: str) -> None:
        """Overwrite the partitions present in ``rows``, leaving the files of other partitions untouched."""
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        self._add_version(rows, PARTITIONS, label)

    def _read(self, history: History) -> DataFrame:
        if missing_cols := set(self.schema.fieldNames()) - self._stored_columns(
            history
        ):
            raise ValueError(
                f"the table at {self.path} lacks the columns {', '.join(sorted(missing_cols))}"
            )
        return self.scan(self._current_folders(history))

    def _current_folders(self, history: History) -> list[str]:
        return [
            f"{self.path}/{folder}{partition}"
            for folder, partitions in history.current.items()
            for partition in partitions or [""]
        ]

    def _stored_columns(self, history: History) -> set[str]:
        """Infer the columns from one file, as all active versions share them. With no files, use the declared ones."""
        for folder in reversed(history.current):
            if folder in _tracked_writes[self.path]:
                return _tracked_writes[self.path][folder].columns
            for file in list_data_files(self.spark, f"{self.path}/{folder}")[:1]:
                partition_cols = {
                    segment.partition("=")[0] for segment in file.path.split("/")[:-1]
                }
                return partition_cols | set(
                    files.read_parquet_column_names(
                        self.spark, f"{self.path}/{folder}/{file.path}"
                    )
                )
        return set(self.schema.fieldNames())

    def _add_version(self, rows: DataFrame, kind: str, label: str | None) -> None:
        history = self.history()
        columns = self.schema.fieldNames()
        if label in history.labels:
            return
        if history.holds_other_files:
            raise FileExistsError(
                f"{self.path} holds files that are not part of a stored table"
            )
        if kind != FULL and (
            mismatched_cols := self._stored_columns(history) ^ set(columns)
        ):
            raise ValueError(
                f"the rows and the table at {self.path} differ in {', '.join(sorted(mismatched_cols))}"
            )
        version = Version(
            history.last_number + 1,
            kind,
            None if label is None else validate_label(label),
        )
        if version.number > 1:
            history.save(version)
        remove = files.reserve_folder(self.spark, f"{self.path}/{version.folder}")
        with session_setting(
            self.spark,
            _MAX_WRITERS_SETTING,
            self.spark.conf.get(_MAX_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS),
        ):
            (
                rows.select(*columns)
                .to(self.schema)
                .write.partitionBy(*self.partition_by)
                .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
                .parquet(f"{self.path}/{version.folder}")
            )
        _tracked_writes[self.path][version.folder] = _TrackedWrite(set(columns), remove)
        if kind == PARTITIONS:
            # Finding the overwritten partitions requires directory listings; save the result so readers can skip them.
            history.add(version)
            history.save()


def require_writable(
    tables: Iterable[StoredTable], *, overwrite: bool, label: str | None
) -> None:
    """Raise ``FileExistsError`` if a write would replace any of the tables and ``overwrite`` is false."""
    for table in tables:
        if not overwrite and table.exists() and (label is None or not table.has(label)):
            raise FileExistsError(
                f"{table.path} already holds a table; ask to overwrite it or choose another output"
            )


def write_and_read_table(
    rows: DataFrame, path: str, *, overwrite: bool = False
) -> DataFrame:
    """Write ``rows`` as the table at ``path`` and read it back."""
    table = StoredTable(rows.sparkSession, path, rows.schema.toNullable())
    table.write(rows, overwrite=overwrite)
    return table.read()
