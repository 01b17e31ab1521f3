"""Dashboard views of the star schema: a denormalized table and a drill-down cube."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.formatted.summary import FACT_MEANS
from rentatlas.star.build import FACT_KEY, StarSchema
from rentatlas.star.tables import INCOME, PLACE, PRICE_INCIDENTS, TABLETIME
from rentatlas.star.zone import Star
from rentatlas.storage.scratch import scratch_folder
from rentatlas.storage.table import write_and_read_table

# Hierarchy levels from coarsest to finest, mapped to the grouping column each level adds.
_PLACE_LEVELS = {
    "city": "city",
    "district": "district_name",
    "neighborhood": "neighborhood_id",
}
_TIME_LEVELS = {"year": "year_id", "month": "yearmonth"}


def compute_yearly_income(star: Star) -> DataFrame:
    """Average the income index per neighborhood and year, as the fact table may have several rows for each."""
    return (
        star.table(INCOME)
        .groupBy("neighborhood_id", "year_id")
        .agg(F.avg("rfd").alias("rfd"))
    )


def denormalize_facts(star: Star) -> DataFrame:
    """Join price facts to the time and place dimensions and the yearly income index (null if unknown)."""
    return (
        star.table(PRICE_INCIDENTS)
        .join(star.table(TABLETIME).drop("year_id"), "yearmonth")
        .join(star.table(PLACE), "neighborhood_id")
        .join(compute_yearly_income(star), ["neighborhood_id", "year_id"], "left")
        .select(
            *FACT_KEY,
            "month_numb",
            "month_name",
            "neighborhood_name",
            "district_name",
            "city",
            *FACT_MEANS.columns,
            "rfd",
        )
    )


def export_dashboard(star: Star, path: str) -> DataFrame:
    """Atomically overwrite the export at ``path``. Readers see the previous version until the write commits."""
    return write_and_read_table(denormalize_facts(star), path, overwrite=True)


def drill_down_cube(star: Star) -> DataFrame:
    """Compute the unweighted mean rent and incidents of the facts for every combination of place and time level."""
    facts_df = star.table(PRICE_INCIDENTS).join(star.table(PLACE), "neighborhood_id")
    place_cols = list(_PLACE_LEVELS.values())
    time_cols = list(_TIME_LEVELS.values())
    groupings = [
        place_cols[:i] + time_cols[:j]
        for i in range(len(place_cols) + 1)
        for j in range(len(time_cols) + 1)
    ]
    cube_df = facts_df.groupingSets(groupings, *place_cols, *time_cols).agg(
        _finest_level(_PLACE_LEVELS).alias("place_level"),
        _finest_level(_TIME_LEVELS).alias("time_level"),
        F.count("*").alias("facts"),
        F.avg("price").alias("price"),
        F.avg("incidents").alias("incidents"),
    )
    return cube_df.select(
        "place_level",
        "time_level",
        *place_cols,
        *time_cols,
        "facts",
        "price",
        "incidents",
    )


def _finest_level(levels: dict[str, str]) -> Column:
    level_exprs = (
        F.when(F.grouping(column) == 0, level)
        for level, column in reversed(levels.items())
    )
    return F.coalesce(*level_exprs, F.lit("all"))


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalized table of rents, incidents and income."""
    return export_dashboard(
        StarSchema.of_tables(spark, data_dir), scratch_folder(spark, "dashboard")
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean rent and incidents at every level of the place and time hierarchies."""
    return drill_down_cube(StarSchema.of_tables(spark, data_dir))
