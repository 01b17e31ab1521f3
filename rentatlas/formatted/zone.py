"""The listings and income tables of the formatted zone, either stored or computed on demand from a landing zone."""

from collections.abc import Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas import schemas
from rentatlas.formatted.income_revisions import IncomeFigures
from rentatlas.formatted.reconcile import (
    ListingFormatter,
    place_months,
    reconcile_income,
)
from rentatlas.formatted.summary import summarise_landed
from rentatlas.functions.periods import yearmonth
from rentatlas.sources.landing import LandingWithOverrides, Landing, LandingTables
from rentatlas.storage.scratch import scratch_folder
from rentatlas.storage.table import StoredTable

MONTH_PARTITIONS = ("year", "month")


class FormattedTables(Protocol):
    """Interface for objects that expose the formatted listings and income DataFrames."""

    listings: DataFrame
    income: DataFrame


class FormattedZone:
    """The formatted tables stored under ``root``. Listings are partitioned by year and month.

    Income revisions and a repaired name lookup are stored alongside them, so later loads and rebuilds apply them too.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.listings_table = StoredTable(
            spark, f"{root}/listings", schemas.FORMATTED_LISTINGS, MONTH_PARTITIONS
        )
        self.income_table = StoredTable(
            spark, f"{root}/income", schemas.FORMATTED_INCOME
        )
        self.income_figures = IncomeFigures(spark, f"{root}/income_revisions")
        lookup_schema = schemas.record(schemas.RENT_LOOKUP, is_gained=schemas.BOOLEAN)
        self.repaired_lookup = StoredTable(spark, f"{root}/rent_lookup", lookup_schema)

    def repaired(self, landing: Landing) -> Landing:
        """Return the landing zone with this zone's rent lookup repairs applied, if there are any."""
        if not self.repaired_lookup.exists():
            return landing
        lookup_df = landing.rent_lookup
        added_df = (
            self.repaired_lookup.read()
            .where("is_gained")
            .join(lookup_df, "ne", "left_anti")
            .drop("is_gained")
        )
        return LandingWithOverrides(
            landing, rent_lookup=lookup_df.distinct().unionByName(added_df)
        )

    def revised_income(self, landing: Landing) -> DataFrame:
        """Format the landing zone's income documents and apply the revisions merged into this zone."""
        return reconcile_income(
            landing.income_docs, landing.income_lookup, self.income_figures.revisions()
        )

    @property
    def listings(self) -> DataFrame:
        return self.listings_table.read()

    @property
    def income(self) -> DataFrame:
        return self.income_table.read()


class FormattedView:
    """A non-materialised view of the formatted tables, for reports that read the landing zone directly."""

    def __init__(self, landing: Landing):
        self.landing = landing

    @classmethod
    def of_tables(cls, spark: SparkSession, data_dir: str) -> "FormattedView":
        return cls(LandingTables(spark, data_dir))

    @cached_property
    def formatter(self) -> ListingFormatter:
        return ListingFormatter.of(self.landing)

    @cached_property
    def listings(self) -> DataFrame:
        return self.formatter.format(self.landing.listings)

    @cached_property
    def income(self) -> DataFrame:
        return reconcile_income(self.landing.income_docs, self.landing.income_lookup)

    @property
    def summary(self) -> DataFrame:
        return summarise_landed(self.landing.listings, self.formatter)


def count_place_listings(
    listings_df: DataFrame, place: str, year: int, yearmonths: Sequence[str]
) -> DataFrame:
    """Return a single row with the formatted listing count for a neighbourhood id in the given months of a year."""
    in_months = (F.col("year") == year) & yearmonth(F.col("year"), F.col("month")).isin(
        list(yearmonths)
    )
    return listings_df.where((F.col("id_neighborhood") == place) & in_months).agg(
        F.count("*").alias("listings")
    )


def formatted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build listings with canonical neighbourhoods and monthly incident totals directly from the landing tables."""
    return FormattedView.of_tables(spark, data_dir).listings


def formatted_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the income documents as one row per canonical neighbourhood and year, and return the table."""
    zone = FormattedZone(spark, scratch_folder(spark, "formatted"))
    zone.income_table.write(FormattedView.of_tables(spark, data_dir).income)
    return zone.income


def place_month_count(
    spark: SparkSession,
    data_dir: str,
    place: str = "NB138009",
    year: int = 2020,
    yearmonths: Sequence[str] = ("20208",),
) -> DataFrame:
    """Count one neighbourhood's formatted listings in the given months, as a spot check."""
    landing = LandingTables(spark, data_dir)
    place_filter = F.col("_id") == place
    lookups = landing.income_lookup.where(place_filter), landing.rent_lookup.where(
        place_filter
    )
    formatter = ListingFormatter(place_months(landing.incidents, *lookups))
    # Filter on the folder prefix so Parquet can skip row groups; a filter on the parsed year is not pushed down.
    year_listings_df = landing.listings.where(
        F.col("folder").startswith(f"{year:04d}_")
    )
    return count_place_listings(
        formatter.format(year_listings_df), place, year, yearmonths
    )
