"""Audits that count duplicate and invalid listings, and those dropped or fanned out by the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.formatted.names import get_known_spellings, get_rent_name_mapping
from rentatlas.formatted.reconcile import NAME_MONTH_KEY, ListingFormatter
from rentatlas.functions.periods import folder_month, folder_year, is_dated
from rentatlas.functions.recode import floor_level
from rentatlas.functions.stats import sum_or_zero
from rentatlas.functions.text import is_plain_decimal
from rentatlas.models.dataset import build_dataset_from_landing
from rentatlas.operators.joins import null_safe_join
from rentatlas.schemas import LISTING_COLUMNS
from rentatlas.sources.landing import Landing, LandingTables


def audit_folders(listings: DataFrame) -> DataFrame:
    """Count listings, duplicates and each type of invalid value per folder."""
    listing_counts_df = listings.groupBy("folder", *LISTING_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    invalid_conditions = {
        "no_neighborhood": F.col("neighborhood").isNull(),
        "bad_price": F.col("price").isNull() | (F.col("price") <= 0),
        "bad_size": F.col("size").isNull() | (F.col("size") <= 0),
        "bad_distance": ~is_plain_decimal(F.col("distance")),
    }
    return listing_counts_df.groupBy("folder").agg(
        is_dated(F.col("folder")).alias("dated"),
        F.sum("copies").alias("listings"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        *(
            sum_or_zero(F.when(condition, F.col("copies"))).alias(name)
            for name, condition in invalid_conditions.items()
        ),
    )


def audit_floor_codes(listings: DataFrame) -> DataFrame:
    """Return each raw floor code with its parsed level (null if unparseable) and its listing and property counts."""
    return listings.groupBy(F.col("floor").alias("raw_floor")).agg(
        floor_level(F.col("floor")).alias("floor_level"),
        F.count("*").alias("listings"),
        F.count_distinct("property_code").alias("properties"),
    )


def account_for_listings(landing: Landing) -> DataFrame:
    """Reconcile monthly row counts: landed listings by outcome, and the resulting formatted and model rows.

    A listing's outcome depends only on its folder and neighbourhood name, so listings are pre-aggregated by those.
    """
    formatter = ListingFormatter.of(landing).reusable()
    folder = F.col("folder")
    landed_count = F.col("landed")
    match_count = F.col("matches")
    counts_df = landing.listings.groupBy("folder", "neighborhood").agg(
        F.count("*").alias("landed")
    )
    counts_df = counts_df.withColumns(
        {
            "year": F.when(is_dated(folder), folder_year(folder)),
            "month": F.when(is_dated(folder), folder_month(folder)),
        }
    )
    known_names_df = get_known_spellings(get_rent_name_mapping(landing.rent_lookup))
    fan_out_df = formatter.place_months.groupBy(*NAME_MONTH_KEY).agg(
        F.count("*").alias("matches")
    )
    counts_df = null_safe_join(
        null_safe_join(counts_df, known_names_df, ["neighborhood"], "left"),
        fan_out_df,
        NAME_MONTH_KEY,
        "left",
    )

    outcome = (
        F.when(F.col("year").isNull(), "undated")
        .when(F.col("is_known").isNull(), "unmatched")
        .when(match_count.isNull(), "no_incidents")
        .otherwise("kept")
    )
    monthly_counts_df = counts_df.groupBy("year", "month").agg(
        F.sum(landed_count).alias("landed"),
        *(
            sum_or_zero(F.when(outcome == name, landed_count)).alias(name)
            for name in ("undated", "unmatched", "no_incidents", "kept")
        ),
        sum_or_zero(landed_count * match_count).alias("formatted_rows"),
    )
    model_counts_df = (
        build_dataset_from_landing(landing, formatter)
        .groupBy("year", "month")
        .agg(F.count("*").alias("model_rows"))
    )
    return null_safe_join(
        monthly_counts_df, model_counts_df, ["year", "month"], "left"
    ).fillna({"model_rows": 0})


def landing_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landing folder for duplicates and for missing or invalid values that affect downstream jobs."""
    return audit_folders(LandingTables(spark, data_dir).listings)


def floor_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw floor value is recoded and how many listings have unparseable codes."""
    return audit_floor_codes(LandingTables(spark, data_dir).listings)


def listing_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of listings dropped or fanned out between landing and the modelling dataset."""
    return account_for_listings(LandingTables(spark, data_dir))
