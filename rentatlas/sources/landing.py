"""Read the five job inputs from either raw files or one Parquet table per input.

Both implementations expose the same lazily read DataFrames, so jobs can use them interchangeably.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentatlas import schemas
from rentatlas.sources import documents, incidents
from rentatlas.sources.listings import FolderFilter, ListingTree, stream_listing_tree


class Landing(Protocol):
    """Interface for a landing zone whose DataFrames follow :mod:`rentatlas.schemas`."""

    listings: DataFrame
    incidents: DataFrame
    income_docs: DataFrame
    income_lookup: DataFrame
    rent_lookup: DataFrame

    def listings_in(self, folder_filter: FolderFilter) -> DataFrame:
        """Read listings from folders matching ``folder_filter``, pushing the filter down where possible."""


@dataclass(frozen=True)
class LandingFiles:
    """A landing zone backed by raw source files in five folders under ``root``.

    ``listings`` is a tree of dated Parquet folders and ``incidents`` holds CSV files with a header.
    ``income``, ``income_lookup`` and ``rent_lookup`` hold JSON documents, one per line.

    The tree's file list is cached on first use, so all steps of a job see the same listings as new files arrive.
    """

    spark: SparkSession
    root: str
    csv_options: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def _tree(self) -> ListingTree:
        return ListingTree(self.spark, f"{self.root}/listings")

    @property
    def listings(self) -> DataFrame:
        return self._tree.read()

    def listings_in(self, folder_filter: FolderFilter) -> DataFrame:
        return self._tree.read(folder_filter)

    def skipped_files(self) -> DataFrame:
        """Return the skipped files in the listing tree, with the reason for each."""
        return self._tree.skipped_files()

    @property
    def incidents(self) -> DataFrame:
        return incidents.read_incident_files(
            self.spark, f"{self.root}/incidents", **self.csv_options
        )

    @property
    def income_docs(self) -> DataFrame:
        return documents.read_income_documents(self.spark, f"{self.root}/income")

    @property
    def income_lookup(self) -> DataFrame:
        return documents.read_documents(
            self.spark, f"{self.root}/income_lookup", schemas.INCOME_LOOKUP
        )

    @property
    def rent_lookup(self) -> DataFrame:
        return documents.read_documents(
            self.spark, f"{self.root}/rent_lookup", schemas.RENT_LOOKUP
        )

    def listing_stream(self, **options) -> DataFrame:
        """Stream listings as new files arrive. Options such as ``maxFilesPerTrigger`` are passed to the source."""
        return stream_listing_tree(self.spark, f"{self.root}/listings", **options)

    def incident_stream(self, **options) -> DataFrame:
        """Stream incident reports as new files arrive."""
        return incidents.stream_incident_files(
            self.spark, f"{self.root}/incidents", **{**self.csv_options, **options}
        )


@dataclass(frozen=True)
class LandingTables:
    """A landing zone backed by consolidated tables at ``<data_dir>/<table>.parquet``."""

    spark: SparkSession
    data_dir: str

    @property
    def listings(self) -> DataFrame:
        return self._read("listings", schemas.LISTINGS)

    def listings_in(self, folder_filter: FolderFilter) -> DataFrame:
        return self.listings.where(folder_filter(F.col("folder")))

    @property
    def incidents(self) -> DataFrame:
        return self._read("incidents", schemas.INCIDENTS)

    @property
    def incident_lines(self) -> DataFrame:
        return self._read("incident_lines", schemas.INCIDENT_LINES)

    @property
    def income_docs(self) -> DataFrame:
        return self._read("income_docs", schemas.INCOME_DOCS)

    @property
    def income_lines(self) -> DataFrame:
        return self._read("income_lines", schemas.INCOME_LINES)

    @property
    def income_lookup(self) -> DataFrame:
        return self._read("income_lookup", schemas.INCOME_LOOKUP)

    @property
    def rent_lookup(self) -> DataFrame:
        return self._read("rent_lookup", schemas.RENT_LOOKUP)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")


class LandingWithOverrides:
    """A landing zone in which some inputs are replaced by the given DataFrames."""

    def __init__(self, landing: Landing, **overrides: DataFrame):
        self._landing = landing
        vars(self).update(overrides)

    def __getattr__(self, name: str):
        return getattr(self._landing, name)
