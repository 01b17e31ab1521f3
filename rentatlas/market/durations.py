"""Time on market of advertisements, as a measure of market tightness in each neighbourhood.

A naive median of days listed is biased low because active advertisements are right-censored. The Kaplan-Meier
estimator counts them as at risk only for the period in which they were observed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentatlas.formatted.names import deduplicate_name_ids, get_rent_name_mapping
from rentatlas.operators.joins import join_side_table
from rentatlas.sources.landing import LandingTables
from rentatlas.sources.listings import get_listing_observations
from rentatlas.storage.scratch import checkpointed

# Snapshots are weekly and may miss an advertisement once, so treat it as ended after two weeks without an observation.
ENDED_AFTER_DAYS = 14
HORIZON_DAYS = 30

# Allow for floating-point error: a survival probability of exactly 0.5 may be computed as slightly higher.
_MEDIAN_THRESHOLD = 0.5 + 1e-9


def days_listed(listings: DataFrame, rent_lookup: DataFrame) -> DataFrame:
    """Return total and ended advertisement counts and the estimated ``median_days`` listed per neighbourhood.

    An advertisement is listed from its first to its last snapshot and is assigned to its latest matched
    neighbourhood, with ties broken by the highest id. Snapshots dated after their arrival are invalid and are
    ignored. The median is null if the survival estimate stays above 0.5. ``lasting_share`` estimates the share
    listed for over 30 days.
    """
    neighborhood_window = Window.partitionBy("id_neighborhood")
    at_risk = F.sum("ads").over(neighborhood_window.orderBy(F.desc("days")))
    survival_curve = (
        _count_by_duration(listings, rent_lookup)
        .withColumn("at_risk", at_risk)
        .withColumn(
            "still_up",
            F.product(1 - F.col("ended_ads") / F.col("at_risk")).over(
                neighborhood_window.orderBy("days")
            ),
        )
    )
    days = F.col("days")
    survival_prob = F.col("still_up")
    return survival_curve.groupBy("id_neighborhood").agg(
        F.sum("ads").alias("ads"),
        F.sum("ended_ads").alias("ended_ads"),
        F.min(F.when(survival_prob <= _MEDIAN_THRESHOLD, days)).alias("median_days"),
        F.min(F.when(days <= HORIZON_DAYS, survival_prob).otherwise(1.0)).alias(
            "lasting_share"
        ),
    )


def _count_by_duration(listings: DataFrame, rent_lookup: DataFrame) -> DataFrame:
    """Count advertisements by neighbourhood and days listed, so the date range bounds the rows per neighbourhood."""
    valid_df = get_listing_observations(listings).where(
        F.col("seen_on") <= F.coalesce(F.col("landed_at").cast("date"), "seen_on")
    )
    joined_df = join_side_table(
        valid_df,
        deduplicate_name_ids(get_rent_name_mapping(rent_lookup)),
        ["neighborhood"],
        "left",
    )
    latest_neighborhood = F.max(
        F.when(
            F.col("id_neighborhood").isNotNull(), F.struct("seen_on", "id_neighborhood")
        )
    )
    interval_counts = checkpointed(
        joined_df.groupBy("property_code")
        .agg(
            F.min("seen_on").alias("first_seen"),
            F.max("seen_on").alias("last_seen"),
            latest_neighborhood.alias("place"),
        )
        .groupBy("place.id_neighborhood", "first_seen", "last_seen")
        .agg(F.count("*").alias("ads"))
    )
    latest_snapshot_date = interval_counts.agg(F.max("last_seen")).scalar()
    has_ended = F.datediff(latest_snapshot_date, "last_seen") >= ENDED_AFTER_DAYS
    return (
        interval_counts.where(F.col("id_neighborhood").isNotNull())
        .withColumn("ended_ads", F.when(has_ended, F.col("ads")).otherwise(0))
        .groupBy("id_neighborhood", F.datediff("last_seen", "first_seen").alias("days"))
        .agg(F.sum("ads").alias("ads"), F.sum("ended_ads").alias("ended_ads"))
    )


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long advertisements stay listed in each neighbourhood."""
    landing = LandingTables(spark, data_dir)
    return days_listed(landing.listings, landing.rent_lookup)
