"""Rent trends and correlations with income and incidents, computed from the star schema's fact tables.

The fact grain is one row per neighbourhood and month, which bounds every window partition in this module.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rentatlas.functions.periods import is_calendar_month, month_ordinal
from rentatlas.functions.stats import correlation
from rentatlas.star.build import StarSchema
from rentatlas.star.dashboard import compute_yearly_income
from rentatlas.star.tables import PLACE, PRICE_INCIDENTS, TABLETIME
from rentatlas.star.zone import Star


def _join_facts_to_calendar(star: Star) -> DataFrame:
    months = (
        star.table(TABLETIME)
        .where(is_calendar_month(F.col("month_numb")))
        .select("yearmonth", "month_numb")
    )
    return star.table(PRICE_INCIDENTS).join(months, "yearmonth")


def _trailing_month_window(max_lag: int, min_lag: int) -> WindowSpec:
    """Return a per-neighbourhood range window from ``max_lag`` to ``min_lag`` calendar months ago.

    Missing months do not extend the frame.
    """
    month_index = month_ordinal(F.col("year_id"), F.col("month_numb"))
    return (
        Window.partitionBy("neighborhood_id")
        .orderBy(month_index)
        .rangeBetween(-max_lag, -min_lag)
    )


def _lag_months(column: str, months: int) -> Column:
    return F.max(column).over(_trailing_month_window(months, months))


def _join_rent_and_income(star: Star) -> DataFrame:
    """Return the mean ``price`` and ``rfd`` per neighbourhood and year, dropping rows where either is missing."""
    join_keys = ["year_id", "neighborhood_id"]
    yearly_rents = (
        star.table(PRICE_INCIDENTS)
        .groupBy(*join_keys)
        .agg(F.avg("price").alias("price"))
    )
    return yearly_rents.join(compute_yearly_income(star), join_keys).dropna(
        subset=["price", "rfd"]
    )


def price_trend(star: Star) -> DataFrame:
    """Compute month-over-month and year-over-year rent ratios and a three-month moving average."""
    return _join_facts_to_calendar(star).select(
        "neighborhood_id",
        "year_id",
        "month_numb",
        "price",
        F.try_divide("price", _lag_months("price", 1)).alias("month_ratio"),
        F.try_divide("price", _lag_months("price", 12)).alias("year_ratio"),
        F.avg("price").over(_trailing_month_window(2, 0)).alias("moving_price"),
    )


def rent_against_incidents(star: Star) -> DataFrame:
    """Correlate rent with same-month and previous-month incidents for each neighbourhood."""
    price = F.col("price")
    facts = _join_facts_to_calendar(star).withColumn(
        "earlier_incidents", _lag_months("incidents", 1)
    )
    return facts.groupBy("neighborhood_id").agg(
        F.regr_count(price, "incidents").alias("pairs"),
        correlation(price, F.col("incidents")).alias("correlation"),
        F.regr_count(price, "earlier_incidents").alias("lagged_pairs"),
        correlation(price, F.col("earlier_incidents")).alias("lagged_correlation"),
    )


def rent_against_income(star: Star) -> DataFrame:
    """Compute the yearly correlation and regression slope of rent against income across neighbourhoods."""
    rent_income_corr = correlation(F.col("price"), F.col("rfd"))
    slope = F.when(rent_income_corr.isNotNull(), F.regr_slope("price", "rfd"))
    by_year = _join_rent_and_income(star).groupBy("year_id")
    return by_year.agg(
        F.count("*").alias("neighborhoods"),
        rent_income_corr.alias("correlation"),
        slope.alias("slope"),
    )


def rent_burden(star: Star) -> DataFrame:
    """Normalise rent to an income index of 100 and rank it in descending order within each city and year."""
    neighborhoods = (
        _join_rent_and_income(star)
        .where(F.col("rfd") > 0)
        .join(star.table(PLACE), "neighborhood_id")
    )
    burden = (100 * F.col("price") / F.col("rfd")).alias("burden")
    rank = F.rank().over(
        Window.partitionBy("city", "year_id").orderBy(F.desc("burden"))
    )
    return neighborhoods.select(
        "year_id", "neighborhood_id", "city", "price", "rfd", burden
    ).withColumn("burden_rank", rank)


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighbourhood's mean rent month over month and year over year."""
    return price_trend(StarSchema.of_tables(spark, data_dir))


def price_incident_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rent with incidents per neighbourhood, with and without a one-month lag."""
    return rent_against_incidents(StarSchema.of_tables(spark, data_dir))


def price_income_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate neighbourhood rents with family income for each year."""
    return rent_against_income(StarSchema.of_tables(spark, data_dir))


def rent_burden_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the neighbourhoods of each city by rent relative to family income."""
    return rent_burden(StarSchema.of_tables(spark, data_dir))
