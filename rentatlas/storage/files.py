"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import re
from collections.abc import Callable
from contextlib import closing
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's path relative to the listed folder, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        child.rpartition("/")[2]
        for child in _DirectoryListing(spark, file_system, hadoop_path).texts("getPath")
    )


def list_files_recursive(spark: SparkSession, root: str) -> list[FileInfo]:
    """List all files under ``root``, including hidden files Spark ignores, in a few JVM calls per directory level."""
    file_system, folders = _resolve(spark, root)
    file_infos = []
    for level in count(1):
        entries = _DirectoryListing(spark, file_system, folders)
        folders = entries.take_folders()
        for path, size, modified in zip(
            *map(entries.texts, ("getPath", "getLen", "getModificationTime"))
        ):
            file_infos.append(
                FileInfo("/".join(path.split("/")[-level:]), int(size), int(modified))
            )
        if not len(folders):
            return sorted(file_infos)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, because Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path, excluding the file system root."""
    return _resolve(spark, path)[1].depth()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return _get_java_class(spark, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from a Parquet file's footer."""
    input_file_class = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    input_file = input_file_class.fromPath(
        _resolve(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(
        _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def create_temp_folder(spark: SparkSession, path: str) -> Callable[[], bool]:
    """Create a folder that is deleted on application exit, and return a callback that deletes it earlier.

    Raises ``FileExistsError`` if the path already exists.
    """
    remove = reserve_folder(spark, path)
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return remove


def reserve_folder(spark: SparkSession, path: str) -> Callable[..., bool]:
    """Return a callback that deletes a folder the caller is about to create, or a subpath given as ``/name``.

    This is the library's only way to delete files. Raises ``FileExistsError`` if the path already exists.
    """
    if exists(spark, path):
        raise FileExistsError(path)

    def remove(subpath: str = "") -> bool:
        file_system, hadoop_path = _resolve(spark, path + subpath)
        return file_system.delete(hadoop_path, True)

    return remove


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


class _DirectoryListing:
    """The entries of one or more folders, processed in bulk to avoid a slow Py4J call per entry."""

    def __init__(self, spark: SparkSession, file_system, folders):
        self._spark = spark
        self._iterators, self._collections, self._getters, self._tests = (
            _get_java_class(spark, f"org.apache.commons.collections4.{prefix}Utils")
            for prefix in ("Iterator", "Collection", "Transformer", "Predicate")
        )
        self._statuses = self._iterators.toList(
            self._iterators.getIterator(file_system.listStatus(folders))
        )

    def texts(self, getter: str) -> list[str]:
        values = self._collections.collect(
            self._statuses, self._getters.invokerTransformer(getter)
        )
        joined = _get_java_class(
            self._spark, "org.apache.commons.lang3.StringUtils"
        ).join(values, "\0")
        return joined.split("\0") if joined else []

    def take_folders(self):
        """Remove the folders from this listing and return their paths as a Java array."""
        is_folder = self._tests.invokerPredicate("isDirectory")
        folders = self._collections.select(self._statuses, is_folder)
        self._statuses = self._collections.selectRejected(self._statuses, is_folder)
        paths = self._collections.collect(
            folders, self._getters.invokerTransformer("getPath")
        )
        path_class = _get_java_class(self._spark, "org.apache.hadoop.fs.Path")(
            "/"
        ).getClass()
        return self._iterators.toArray(paths.iterator(), path_class)
