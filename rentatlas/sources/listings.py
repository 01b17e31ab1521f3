"""Read listing snapshots from a tree of Parquet files. The snapshot date is stored only in the top-level folder name."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas import schemas
from rentatlas.frames import create_small_dataframe
from rentatlas.functions.periods import (
    folder_month,
    folder_year,
    is_dated,
    snapshot_date,
)
from rentatlas.sources import LATE_FILE_OPTIONS
from rentatlas.storage import files
from rentatlas.storage.table import write_and_read_table

# Builds a filter predicate from the folder name column.
FolderFilter = Callable[[Column], Column]

# Maps internal column names to those used in the portal's files.
PORTAL_COLUMN_NAMES = {"price_by_area": "priceByArea", "property_type": "propertyType"}

# Counts are 32- or 64-bit integers depending on the writer, and Spark can only widen types on read.
_WIDENED_SCHEMA = schemas.with_field_types(
    schemas.LISTING_FILE, bathrooms=schemas.LONG, rooms=schemas.LONG
)
_FILE_SCHEMA = schemas.record(
    **{
        PORTAL_COLUMN_NAMES.get(field.name, field.name): field.dataType
        for field in _WIDENED_SCHEMA
    }
)
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
_PARTITION_KEY = "folder="

SKIPPED_FILES_SCHEMA = schemas.record(file=schemas.TEXT, reason=schemas.TEXT)

# Spark skips folders that start with an underscore unless they are passed as explicit input paths.
_HIDDEN_FOLDER_PATTERN = re.compile(r"(.*/)?_(?!metadata|common_metadata)[^/=]*(?=/)")

# Glob matching the same folders for streaming reads, excluding those that start with ``_temp``.
_UNDERSCORE_FOLDER_GLOB = "_{[^t]*,t[^e]*,te[^m]*,tem[^p]*}"
_STREAM_GLOB_DEPTH = 4


class ListingTree:
    """A snapshot of the Parquet files under ``root``, listed once and reused across reads.

    Folders may be plain (``2020_08_06_portal``) or Hive-style partitions (``folder=2020_08_06_portal``).
    A file directly under the root uses its file name as ``folder``. Missing columns are read as null.
    If ``only`` is given, just those file paths, relative to the root, are considered.
    """

    def __init__(
        self, spark: SparkSession, root: str, only: Sequence[str] | None = None
    ):
        paths = (
            [file.path for file in files.list_files_recursive(spark, root)]
            if only is None
            else only
        )
        self._spark = spark
        self._reasons = {path: get_skip_reason(path, ".parquet") for path in paths}
        scan_paths = [
            f"/{path}" for path, reason in self._reasons.items() if reason is None
        ]
        if only is None:
            scan_paths = sorted(
                {
                    "",
                    *(
                        match[0]
                        for match in map(_HIDDEN_FOLDER_PATTERN.match, scan_paths)
                        if match
                    ),
                }
            )
        reader = spark.read.schema(_FILE_SCHEMA).options(**_RECURSIVE_READ_OPTIONS)
        self._rows = reader.parquet(
            *(files.escape_glob(root + scan_path) for scan_path in scan_paths)
        )
        self._segment = _first_path_segment(spark, root)

    def skipped_files(self) -> DataFrame:
        """Return the skipped files with the reason for each, excluding marker and checksum files."""
        skipped = [
            (path, reason)
            for path, reason in self._reasons.items()
            if reason not in (None, "marker")
        ]
        return create_small_dataframe(self._spark, skipped, SKIPPED_FILES_SCHEMA)

    def read(self, folder_filter: FolderFilter | None = None) -> DataFrame:
        """Read listings with their top-level ``folder`` name. Files excluded by ``folder_filter`` are not opened."""
        df = (
            self._rows
            if folder_filter is None
            else self._rows.where(folder_filter(_folder_name(self._segment)))
        )
        return _with_folder(df, self._segment)


def read_listing_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read all listings in a :class:`ListingTree` in a single scan."""
    return ListingTree(spark, root).read()


def stream_listing_tree(spark: SparkSession, root: str, **options) -> DataFrame:
    """Stream new listing files with the same schema as :func:`read_listing_tree`.

    A file stream accepts a single glob, so underscore-prefixed folders are only matched up to four levels deep.
    """
    reader = (
        spark.readStream.schema(_FILE_SCHEMA)
        .options(**_RECURSIVE_READ_OPTIONS, **LATE_FILE_OPTIONS)
        .options(**options)
    )
    underscore_globs = ",".join(
        f"{'/*' * level}/{_UNDERSCORE_FOLDER_GLOB}"
        for level in range(_STREAM_GLOB_DEPTH)
    )
    df = reader.parquet(f"{files.escape_glob(root.rstrip('/'))}{{,{underscore_globs}}}")
    return _with_folder(df, _first_path_segment(spark, root))


def get_skip_reason(path: str, suffix: str = "") -> str | None:
    """Return why a file is skipped (``marker``, ``unfinished``, ``hidden_name``, ``other_format``), or ``None``."""
    *folders, file_name = path.split("/")
    if file_name == "_SUCCESS" or file_name.endswith(".crc"):
        return "marker"
    if file_name.endswith("._COPYING_") or any(
        folder.startswith((".", "_temp")) for folder in folders
    ):
        return "unfinished"
    if file_name.startswith((".", "_")):
        return "hidden_name"
    return None if file_name.endswith(suffix) else "other_format"


def _first_path_segment(spark: SparkSession, root: str) -> Column:
    """Extract the first path segment after ``root`` from each row's file URI."""
    path = F.col("_metadata.file_path")
    segment_count = files.depth(spark, root) + 2
    prefix_with_host = F.substring_index(path, "/", segment_count + 2)
    prefix_without_host = F.substring_index(path, "/", segment_count)
    return F.substring_index(
        F.when(path.contains("://"), prefix_with_host).otherwise(prefix_without_host),
        "/",
        -1,
    )


def _with_folder(df: DataFrame, segment: Column) -> DataFrame:
    field_pairs = zip(_FILE_SCHEMA.fieldNames(), schemas.LISTING_FILE, strict=True)
    columns = (
        F.col(source_name).try_cast(field.dataType).alias(field.name)
        for source_name, field in field_pairs
    )
    # Use a generator so the path segment is extracted once instead of being re-evaluated for each use.
    listings = df.select(*columns, F.explode(F.array(segment)).alias("folder"))
    return listings.withColumn("folder", _folder_name(F.col("folder")))


def _folder_name(segment: Column) -> Column:
    name = _percent_decode(segment)
    partition_value = _percent_decode(F.substr(name, F.lit(len(_PARTITION_KEY) + 1)))
    return F.when(name.startswith(_PARTITION_KEY), partition_value).otherwise(name)


def _percent_decode(text: Column) -> Column:
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)


def get_dated_listings(listings: DataFrame) -> DataFrame:
    """Filter to listings in dated folders and derive ``year`` and ``month`` from the folder name.

    Listings without a ``folder`` column are assumed to be dated already and are returned unchanged.
    """
    if "folder" not in listings.columns:
        return listings
    folder = F.col("folder")
    return listings.where(is_dated(folder)).withColumns(
        {"year": folder_year(folder), "month": folder_month(folder)}
    )


def get_listing_observations(listings: DataFrame) -> DataFrame:
    """Return listings whose folder name contains a valid date, with that date as ``seen_on``."""
    return listings.withColumn("seen_on", snapshot_date(F.col("folder"))).where(
        F.col("seen_on").isNotNull()
    )


def find_undated_folders(
    read_listings: Callable[[FolderFilter], DataFrame],
) -> DataFrame:
    """Return the folders that :func:`get_dated_listings` skips, with the number of listings in each."""
    return (
        read_listings(lambda folder: ~is_dated(folder))
        .groupBy("folder")
        .agg(F.count("*").alias("listings"))
    )


def ingest_listing_tree(spark: SparkSession, root: str, report_path: str) -> DataFrame:
    """Read the dated listings under ``root`` and report skipped inputs.

    Undated folders are reported at ``report_path``, and skipped files at ``<report_path>_files``.
    """
    tree = ListingTree(spark, root)
    write_and_read_table(find_undated_folders(tree.read), report_path, overwrite=True)
    write_and_read_table(tree.skipped_files(), f"{report_path}_files", overwrite=True)
    return get_dated_listings(tree.read()).select(
        "folder", *schemas.LISTING_COLUMNS, "year", "month"
    )
