"""Pre-aggregate formatted listings into the sums and counts per month and place that the KPIs need.

Summary size scales with the number of places and months, not listings. Rows are partial aggregates: a place
and month may have several, and merging them gives the exact means.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentatlas.formatted.reconcile import (
    NAME_MONTH_KEY,
    ListingFormatter,
    with_canonical_place,
)
from rentatlas.functions.stats import RunningMeans
from rentatlas.operators.joins import null_safe_join
from rentatlas.sources.listings import get_dated_listings

PLACE_COLUMNS = ("id_neighborhood", "neighborhood", "district", "city")
LISTING_MEANS = RunningMeans("latitude", "longitude", "price")
FACT_MEANS = RunningMeans(*LISTING_MEANS.columns, "incidents")


def summarise(formatted_listings: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate formatted listings into sums and counts by month, place and ``extra_keys``."""
    grouped = formatted_listings.groupBy("year", "month", *PLACE_COLUMNS, *extra_keys)
    return grouped.agg(F.count("*").alias("listings"), *FACT_MEANS.start())


def summarise_landed(listings: DataFrame, formatter: ListingFormatter) -> DataFrame:
    """Compute the summary of ``formatter.format(listings)`` without building the formatted rows.

    Listings are aggregated before the join, so its input has one row per raw place and month, regardless of
    how many listings a place has or how many incident totals they match.
    """
    grouped = get_dated_listings(listings).groupBy(
        *NAME_MONTH_KEY, "district", "municipality"
    )
    aggregated_df = grouped.agg(F.count("*").alias("listings"), *LISTING_MEANS.start())
    joined_df = with_canonical_place(
        null_safe_join(aggregated_df, formatter.place_months, NAME_MONTH_KEY)
    )
    incident_cols = FACT_MEANS.of_copies("incidents", F.col("listings"))
    return joined_df.select(
        "year",
        "month",
        *PLACE_COLUMNS,
        "listings",
        *LISTING_MEANS.schema.fieldNames(),
        *incident_cols
    )
