"""Incident rates and top incident types per neighbourhood and year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentatlas.formatted.names import deduplicate_name_ids, get_income_name_mapping
from rentatlas.formatted.reconcile import reconcile_incidents, reconcile_income
from rentatlas.models.dataset import align_income_to_listing_years
from rentatlas.operators.joins import null_safe_join
from rentatlas.sources.incidents import compute_incident_totals
from rentatlas.sources.landing import LandingTables

_PLACE_YEAR_KEY = ["id_neighborhood", "year"]


def compute_incident_rates(
    reconciled_incidents: DataFrame, income: DataFrame
) -> DataFrame:
    """Compute yearly incidents per thousand residents. The rate is null where the population is unknown."""
    yearly_incidents = (
        reconciled_incidents.dropna(subset="year")
        .groupBy(_PLACE_YEAR_KEY)
        .agg(F.sum("incidents").alias("incidents"))
    )
    yearly_population = (
        align_income_to_listing_years(income)
        .groupBy(_PLACE_YEAR_KEY)
        .agg(F.avg("population").alias("population"))
    )
    rate = F.when(
        F.col("population") > 0, 1000.0 * F.col("incidents") / F.col("population")
    )
    return yearly_incidents.join(yearly_population, _PLACE_YEAR_KEY, "left").withColumn(
        "per_thousand", rate
    )


def get_top_incident_types(
    incidents: DataFrame, income_lookup: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` incident codes per neighbourhood and year, with their share of the group's incidents."""
    reported_df = compute_incident_totals(
        incidents, ["neighborhood", "year", "incident_code"]
    )
    reported_df = reported_df.dropna(subset=["year", "incident_code"])
    matched_df = null_safe_join(
        reported_df,
        deduplicate_name_ids(get_income_name_mapping(income_lookup)),
        ["neighborhood"],
    )
    type_counts = matched_df.groupBy(*_PLACE_YEAR_KEY, "incident_code").agg(
        F.sum("incidents").alias("incidents")
    )
    # A rank filter alone lets Spark keep only the top rows of each partition before the shuffle. A windowed
    # sum would shuffle every code of a neighbourhood to one task, so the denominator is a separate aggregate.
    rank = F.row_number().over(
        Window.partitionBy(_PLACE_YEAR_KEY).orderBy(
            F.desc("incidents"), "incident_code"
        )
    )
    top_types = type_counts.withColumn("type_rank", rank).where(
        F.col("type_rank") <= top_n
    )
    totals = type_counts.groupBy(_PLACE_YEAR_KEY).agg(
        F.sum("incidents").alias("all_incidents")
    )
    shares = top_types.join(totals, _PLACE_YEAR_KEY).withColumn(
        "share", F.try_divide("incidents", "all_incidents")
    )
    return shares.select(
        *_PLACE_YEAR_KEY, "type_rank", "incident_code", "incidents", "share"
    )


def incidents_per_thousand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly incidents per thousand residents so that neighbourhoods can be compared."""
    landing = LandingTables(spark, data_dir)
    return compute_incident_rates(
        reconcile_incidents(landing.incidents, landing.income_lookup),
        reconcile_income(landing.income_docs, landing.income_lookup),
    )


def top_incident_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent incident types per neighbourhood and year."""
    landing = LandingTables(spark, data_dir)
    return get_top_incident_types(landing.incidents, landing.income_lookup)
