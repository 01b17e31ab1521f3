"""Version history of a stored table.

The version folders and their ``_SUCCESS`` markers are the source of truth. Scanning them gets slower with every write,
so a writer first records the history and its pending version folder in ``_manifest.json``. Readers then need only
the manifest and one marker. If the manifest is missing or corrupt, they rebuild the same history from the folders.
"""

import json
import re
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from rentatlas.storage import files

FULL = "full"
APPEND = "append"
PARTITIONS = "partitions"
LABEL_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]*"

_VERSION_FOLDER_PATTERN = re.compile(
    rf"table_version=(\d+)-({FULL}|{APPEND}|{PARTITIONS})(?:-({LABEL_PATTERN}))?"
)
_MANIFEST_FILE = "_manifest.json"


class Version(NamedTuple):
    number: int
    kind: str
    label: str | None

    @classmethod
    def of(cls, folder: str) -> "Version":
        number, kind, label = _VERSION_FOLDER_PATTERN.fullmatch(folder).groups()
        return cls(int(number), kind, label)

    @property
    def folder(self) -> str:
        return "-".join(
            filter(None, [f"table_version={self.number:06d}", self.kind, self.label])
        )


@dataclass
class History:
    """The committed versions of a table, identified by folder name.

    ``current`` maps each active version to its remaining partitions, or to ``None`` if the entire version is active.
    ``sources`` lists the latest full write and the appends that followed it.
    """

    spark: SparkSession
    path: str
    last_number: int = 0
    labels: dict[str, str] = field(default_factory=dict)
    current: dict[str, list[str] | None] = field(default_factory=dict)
    sources: list[str] = field(default_factory=list)
    holds_other_files: bool = False

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "History":
        manifest = _read_manifest(spark, f"{path}/{_MANIFEST_FILE}")
        if manifest is None:
            names = [
                name
                for name in files.list_child_names(spark, path)
                if not name.startswith((".", "_"))
            ]
            folders = list(filter(_VERSION_FOLDER_PATTERN.fullmatch, names))
            manifest = {"pending": folders, "holds_other_files": folders != names}
        pending = sorted(
            map(Version.of, manifest.pop("pending")), key=lambda version: version.number
        )
        history = cls(spark, path, **manifest)
        for version in pending:
            history.last_number = version.number
            if files.exists(spark, f"{path}/{version.folder}/_SUCCESS"):
                history.add(version)
        return history

    def save(self, *pending: Version) -> None:
        manifest = {
            name: getattr(self, name)
            for name in ("last_number", "labels", "current", "sources")
        }
        manifest["pending"] = [version.folder for version in pending]
        files.write_text(
            self.spark, f"{self.path}/{_MANIFEST_FILE}", json.dumps(manifest)
        )

    def add(self, version: Version) -> None:
        """Apply a committed version to the history."""
        if version.kind == FULL:
            self.current, self.sources = {}, []
        if version.kind == PARTITIONS:
            replaced = set(self.partitions(version.folder))
            remaining = {
                folder: sorted(set(self.partitions(folder)) - replaced)
                for folder in self.current
            }
            self.current = {
                folder: partitions
                for folder, partitions in remaining.items()
                if partitions
            }
        else:
            self.sources.append(version.folder)
        self.current[version.folder] = None
        self.last_number = version.number
        if version.label:
            self.labels[version.label] = version.folder

    def partitions(self, folder: str) -> list[str]:
        """Return the active partition paths of a version folder, such as ``/year=2021/month=6``."""
        return self.current.get(folder) or list_data_folders(
            self.spark, f"{self.path}/{folder}"
        )


def list_data_files(spark: SparkSession, root: str) -> list[files.FileInfo]:
    """List the data files under ``root``, excluding the hidden and metadata files that Spark ignores."""
    return [
        file
        for file in files.list_files_recursive(spark, root)
        if not re.search(r"(^|/)[._]", file.path)
    ]


def list_data_folders(spark: SparkSession, root: str) -> list[str]:
    return sorted(
        {f"/{file.path}".rpartition("/")[0] for file in list_data_files(spark, root)}
    )


def _read_manifest(spark: SparkSession, path: str) -> dict | None:
    try:
        return (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else None
        )
    except (Py4JJavaError, ValueError):
        return None
