"""Build the star schema from the formatted tables in a single pass over the listings."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.formatted.summary import FACT_MEANS, PLACE_COLUMNS, summarise
from rentatlas.formatted.zone import FormattedTables, FormattedView
from rentatlas.functions.periods import month_name, yearmonth
from rentatlas.functions.recode import listing_year_of_income
from rentatlas.operators.constraints import ConstraintCheckResult, TableSpec
from rentatlas.star.tables import (
    INCOME,
    PLACE,
    PRICE_INCIDENTS,
    REJECTS_SCHEMA,
    STAR_TABLES,
    TABLETIME,
    YEARS,
)
from rentatlas.storage.scratch import checkpointed, scratch_folder
from rentatlas.storage.table import write_and_read_table

FACT_KEY = ("year_id", "yearmonth", "neighborhood_id")


def fact_key_columns() -> list[Column]:
    """Derive the key columns of the price fact table from formatted listing columns."""
    year = F.col("year")
    key_exprs = (year, yearmonth(year, F.col("month")), F.col("id_neighborhood"))
    return [expr.alias(name) for expr, name in zip(key_exprs, FACT_KEY)]


def year_candidates(listings: DataFrame) -> DataFrame:
    return listings.select(F.col("year").alias("year_id")).distinct()


def month_candidates(listings: DataFrame) -> DataFrame:
    year, month = F.col("year"), F.col("month")
    months = listings.select(year, month).distinct()
    return months.select(
        yearmonth(year, month).alias("yearmonth"),
        month.alias("month_numb"),
        month_name(month).alias("month_name"),
        year.alias("year_id"),
    )


def place_candidates(listings: DataFrame) -> DataFrame:
    return listings.select(*PLACE_COLUMNS).distinct().toDF(*PLACE.schema.fieldNames())


def build_income_candidates(income: DataFrame) -> DataFrame:
    listing_year = listing_year_of_income(F.col("year"))
    return income.select(
        listing_year.alias("year_id"),
        F.col("id_neighborhood").alias("neighborhood_id"),
        "rfd",
    )


def build_place_dimension(listings: DataFrame) -> DataFrame:
    """Build the place dimension from formatted listings or their summary: one row per id that passes the constraints."""
    return ConstraintCheckResult(place_candidates(listings), PLACE).accepted


class StarSchema:
    """The five star schema tables built from a formatted zone, each validated against its constraints.

    The listings are scanned once to build a :mod:`~rentatlas.formatted.summary`, from which every table
    except ``income`` is derived.
    """

    def __init__(self, summary: DataFrame, income: DataFrame):
        self._summary = checkpointed(summary)
        self._income = income
        self._checked: dict[str, ConstraintCheckResult] = {}

    @classmethod
    def of(cls, formatted_tables: FormattedTables) -> "StarSchema":
        return cls(summarise(formatted_tables.listings), formatted_tables.income)

    @classmethod
    def of_tables(cls, spark: SparkSession, data_dir: str) -> "StarSchema":
        view = FormattedView.of_tables(spark, data_dir)
        return cls(view.summary, view.income)

    def candidates(self, spec: TableSpec) -> DataFrame:
        """Return a table's candidate rows before constraint validation."""
        if spec is INCOME:
            return build_income_candidates(self._income)
        builders = {
            YEARS.name: year_candidates,
            TABLETIME.name: month_candidates,
            PLACE.name: place_candidates,
            PRICE_INCIDENTS.name: _build_price_candidates,
        }
        return builders[spec.name](self._summary)

    def table(self, spec: TableSpec) -> DataFrame:
        """Return the rows that satisfy a table's constraints."""
        return self._check(spec).accepted

    def rejects(self) -> DataFrame:
        """Return the rejected rows from all tables, each with the constraint it violates."""
        return union_rejects({spec.name: self._check(spec) for spec in STAR_TABLES})

    def _check(self, spec: TableSpec) -> ConstraintCheckResult:
        if spec.name not in self._checked:
            # The year and month dimensions cover the whole summary, so only income can violate those foreign keys.
            keys_to_check = [
                key
                for key in spec.foreign_keys
                if spec is INCOME or key.parent is PLACE
            ]
            result = ConstraintCheckResult(
                self.candidates(spec),
                replace(spec, foreign_keys=keys_to_check),
                self.table,
            )
            self._checked[spec.name] = result
        return self._checked[spec.name]


def _build_price_candidates(summary: DataFrame) -> DataFrame:
    totals = summary.groupBy(*fact_key_columns()).agg(
        *FACT_MEANS.merge(), F.sum("listings").alias("listings")
    )
    return totals.withColumns(FACT_MEANS.means())


def union_rejects(check_results: Mapping[str, ConstraintCheckResult]) -> DataFrame:
    """Union the rejected rows from several tables, filling missing columns with null."""
    rejected_dfs = (
        result.rejected.withColumn("table_name", F.lit(name))
        for name, result in check_results.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        rejected_dfs,
    ).to(REJECTS_SCHEMA)


def dim_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year dimension: one row per year with a formatted listing."""
    return ConstraintCheckResult(
        year_candidates(FormattedView.of_tables(spark, data_dir).summary), YEARS
    ).accepted


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month dimension, with its string key and month name."""
    months = month_candidates(FormattedView.of_tables(spark, data_dir).summary)
    return ConstraintCheckResult(months, replace(TABLETIME, foreign_keys=())).accepted


def dim_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the place dimension: one name, district and city per neighbourhood id."""
    return build_place_dimension(FormattedView.of_tables(spark, data_dir).summary)


def fact_price_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main fact table: mean rent, coordinates and incident total per neighbourhood and month."""
    return StarSchema.of_tables(spark, data_dir).table(PRICE_INCIDENTS)


def fact_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income index per neighbourhood and listing year, for the places and years that have listings."""
    return StarSchema.of_tables(spark, data_dir).table(INCOME)


def star_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all rows rejected by the star schema's constraints, with the rejection reason."""
    return write_and_read_table(
        StarSchema.of_tables(spark, data_dir).rejects(),
        scratch_folder(spark, "rejects"),
    )
