"""Propagate exported income revisions to the tables used by the dashboard and the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.concurrency import run_concurrently
from rentatlas.formatted.incremental import change_report
from rentatlas.formatted.zone import FormattedView, FormattedZone
from rentatlas.operators.constraints import ConstraintCheckResult
from rentatlas.plans.kpi_job import store_star
from rentatlas.sources.income_lines import ingest_income_lines
from rentatlas.sources.landing import Landing, LandingTables
from rentatlas.star.build import StarSchema, union_rejects, build_income_candidates
from rentatlas.star.tables import INCOME
from rentatlas.star.zone import StarZone
from rentatlas.storage.scratch import scratch_folder


def apply_income_revisions(
    revisions_df: DataFrame, landing: Landing, formatted: FormattedZone, star: StarZone
) -> None:
    """Merge parsed revisions, then rebuild the formatted income table, the income fact table and its rejects.

    Each step is recomputed from the previous one, so the job is idempotent and exports can arrive in any order.
    """
    formatted.income_figures.merge(revisions_df)
    formatted.income_table.write(formatted.revised_income(landing), overwrite=True)
    check_result = ConstraintCheckResult(
        build_income_candidates(formatted.income), INCOME, star.table
    )
    other_rejects_df = star.rejects.read().where(F.col("table_name") != INCOME.name)
    run_concurrently(
        star.spark,
        lambda: star.tables[INCOME.name].write(check_result.accepted, overwrite=True),
        lambda: star.rejects.write(
            other_rejects_df.unionByName(union_rejects({INCOME.name: check_result})),
            overwrite=True,
        ),
    )


def income_revisions_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the income and star tables, then compare the income fact's row count and mean index before and after revisions."""
    landing = LandingTables(spark, data_dir)
    scratch_dir = scratch_folder(spark, "income-job")
    formatted = FormattedZone(spark, f"{scratch_dir}/formatted")
    star = StarZone(spark, f"{scratch_dir}/star")

    def run_initial_load() -> None:
        formatted.income_table.write(FormattedView(landing).income)
        check_results = store_star(
            StarSchema(FormattedView(landing).summary, formatted.income), star
        )
        star.rejects.write(union_rejects(check_results))

    _, exports = run_concurrently(
        spark,
        run_initial_load,
        lambda: ingest_income_lines(landing.income_lines, f"{scratch_dir}/exports"),
    )
    before_df = star.table(INCOME)
    apply_income_revisions(exports.typed(), landing, formatted, star)
    return change_report(
        before_df, star.table(INCOME), ["neighborhood_id", "year_id"], "rfd"
    )
