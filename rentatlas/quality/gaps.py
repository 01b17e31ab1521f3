"""Completeness checks for listings dropped because of missing monthly incident totals or model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.formatted.names import deduplicate_name_ids, get_rent_name_mapping
from rentatlas.formatted.reconcile import NAME_MONTH_KEY, reconcile_incidents
from rentatlas.models.dataset import (
    LAST_TRAINING_YEAR,
    split_by_year,
    materialise_dataset,
)
from rentatlas.models.features import find_incomplete_rows
from rentatlas.models.floors import FloorImputer
from rentatlas.operators.joins import null_safe_join
from rentatlas.sources.landing import Landing, LandingTables
from rentatlas.sources.listings import get_dated_listings
from rentatlas.storage.scratch import checkpointed

_PLACE_MONTH_KEY = ["id_neighborhood", "year", "month"]


def months_without_totals(landing: Landing) -> DataFrame:
    """Count listings dropped for lack of an incident total as ``lost_listings``, per neighbourhood and month.

    ``reporting_places`` counts the neighbourhoods that do have a total for the month. If it is 0, the whole month's
    data is missing; otherwise this neighbourhood's reports need to be requested.
    """
    name_counts_df = (
        get_dated_listings(landing.listings)
        .groupBy(*NAME_MONTH_KEY)
        .agg(F.count("*").alias("listings"))
    )
    listing_counts_df = (
        null_safe_join(
            name_counts_df,
            deduplicate_name_ids(get_rent_name_mapping(landing.rent_lookup)),
            ["neighborhood"],
        )
        .groupBy(_PLACE_MONTH_KEY)
        .agg(F.sum("listings").alias("lost_listings"))
    )
    incident_keys_df = checkpointed(
        reconcile_incidents(landing.incidents, landing.income_lookup).select(
            _PLACE_MONTH_KEY
        )
    )
    coverage_df = incident_keys_df.groupBy("year", "month").agg(
        F.count_distinct("id_neighborhood").alias("reporting_places")
    )
    gaps_df = listing_counts_df.join(
        incident_keys_df, _PLACE_MONTH_KEY, "left_anti"
    ).join(coverage_df, ["year", "month"], "left")
    return gaps_df.select(*listing_counts_df.columns, "reporting_places").fillna(
        {"reporting_places": 0}
    )


def missing_inputs(
    dataset: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Count rows excluded for missing values after floor imputation, per year and model feature.

    ``recoverable_rows`` counts rows missing only that feature, which repairing or imputing it would recover.
    """
    train_df, _ = split_by_year(dataset, last_training_year)
    missing_features_df = find_incomplete_rows(
        dataset, FloorImputer.fit(train_df)
    ).withColumn("input_name", F.explode("missing"))
    return missing_features_df.groupBy("year", "input_name").agg(
        F.count("*").alias("missing_rows"),
        F.count_if(F.size("missing") == 1).alias("recoverable_rows"),
    )


def incident_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the neighbourhoods and months that have listings but no incident total."""
    return months_without_totals(LandingTables(spark, data_dir))


def model_input_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing features that cause dataset rows to be excluded from modelling."""
    return missing_inputs(materialise_dataset(spark, data_dir))
