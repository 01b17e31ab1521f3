"""Track each advertisement's current state and asking price history across snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentatlas.functions.periods import build_arrival_filters
from rentatlas.functions.recode import flag
from rentatlas.operators.winners import min_row_per_key, nulls_last
from rentatlas.schemas import DATE, DOUBLE, INT, LOCAL_TIME, LONG, TEXT, record
from rentatlas.sources.landing import LandingTables
from rentatlas.sources.listings import get_listing_observations
from rentatlas.storage.scratch import materialize, scratch_folder
from rentatlas.storage.table import StoredTable, write_and_read_table

# Bucket by property code range. Codes are issued sequentially, so a batch does not rewrite the buckets of old codes.
_CODES_PER_RANGE = 2**20
_NUM_BUCKETS = 1024


class CurrentListings:
    """A stored table with the latest state of every advertisement, partitioned by property code bucket."""

    _PUBLISHED = record(
        property_code=LONG,
        first_seen=DATE,
        last_seen=DATE,
        price=DOUBLE,
        neighborhood=TEXT,
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark,
            path,
            record(self._PUBLISHED, landed_at=LOCAL_TIME, bucket=INT),
            ("bucket",),
        )

    def merge(self, listings: DataFrame) -> None:
        """Upsert a batch into the affected buckets. The latest snapshot is kept, so batches may arrive out of order."""
        bucket = F.pmod(
            F.expr(f"property_code div {_CODES_PER_RANGE}"), F.lit(_NUM_BUCKETS)
        ).cast("int")
        derived_cols = {
            "first_seen": F.col("seen_on"),
            "last_seen": F.col("seen_on"),
            "bucket": bucket,
        }
        incoming_df = (
            get_listing_observations(listings)
            .withColumns(derived_cols)
            .select(*self.table.schema.fieldNames())
        )
        updates_df = materialize(_get_latest_states(incoming_df), "load")
        affected_buckets = [
            row.bucket for row in updates_df.select("bucket").distinct().collect()
        ]
        merged_df = _get_latest_states(
            self.table.read_or_empty()
            .where(F.col("bucket").isin(affected_buckets))
            .unionByName(updates_df)
        )
        self.table.replace_partitions(
            merged_df.hint("rebalance", "bucket"),
            f"merge-{self.table.history().last_number}",
        )

    def read(self) -> DataFrame:
        return self.table.read_or_empty().select(*self._PUBLISHED.fieldNames())


def _get_latest_states(states: DataFrame) -> DataFrame:
    negated_landed_at = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("landed_at")
    newest_first = [
        -F.unix_date("last_seen"),
        negated_landed_at,
        *nulls_last(-F.col("price"), F.col("neighborhood")),
    ]
    latest_df = min_row_per_key(
        states, ["property_code"], newest_first, F.min("first_seen").alias("earliest")
    )
    return latest_df.withColumn("first_seen", F.col("earliest")).drop("earliest")


def price_versions(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per advertisement and run of consecutive snapshots at the same price.

    Observations are first aggregated to one price per day, so window partitions are bounded by the number of days.
    """
    observations = get_listing_observations(listings.where(F.col("price").isNotNull()))
    daily_prices = observations.groupBy("property_code", "seen_on").agg(
        F.max("price").alias("price")
    )
    property_window = Window.partitionBy("property_code")
    date_window = property_window.orderBy("seen_on")
    flagged_df = daily_prices.withColumn(
        "is_change", flag(~F.col("price").eqNullSafe(F.lag("price").over(date_window)))
    )
    versions = (
        flagged_df.withColumn(
            "version_no", F.sum("is_change").over(date_window).cast("int")
        )
        .groupBy("property_code", "version_no", "price")
        .agg(F.min("seen_on").alias("valid_from"), F.count("*").alias("snapshots"))
    )
    valid_to = (
        F.lead("valid_from")
        .over(property_window.orderBy("version_no"))
        .alias("valid_to")
    )
    return versions.select(
        "property_code", "version_no", "valid_from", valid_to, "price", "snapshots"
    )


def current_listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current advertisements table by upserting one batch per calendar year of arrival."""
    listings = LandingTables(spark, data_dir).listings
    current_listings = CurrentListings(spark, scratch_folder(spark, "current-listings"))
    for year_filter in build_arrival_filters(listings, "year"):
        current_listings.merge(listings.where(year_filter))
    return current_listings.read()


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the asking prices of every advertisement with their validity periods."""
    return write_and_read_table(
        price_versions(LandingTables(spark, data_dir).listings),
        scratch_folder(spark, "price-history"),
    )
