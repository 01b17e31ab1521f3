"""Run the format, KPI and model jobs as a single named, resumable pipeline."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.formatted.zone import FormattedZone
from rentatlas.models.results import ModelZone
from rentatlas.plans.format_job import run_format_job
from rentatlas.plans.kpi_job import run_kpi_job
from rentatlas.plans.model_job import run_model_job
from rentatlas.schemas import INSTANT, INT, LONG, TEXT, record
from rentatlas.sources.landing import Landing
from rentatlas.star.zone import StarZone
from rentatlas.storage.table import StoredTable, validate_label

logger = logging.getLogger(__name__)

JOBS = ("format", "kpis", "models")


class PipelineRun:
    """A run that writes ``<output>/formatted``, ``star`` and ``models``, logged under ``<output>/runs/<name>``.

    Every table write is labelled with the run name. On restart, outputs with a completed write for
    that label are skipped, and partially written outputs are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: Landing | str,
        output: str,
        name: str,
        *,
        overwrite: bool = False,
    ):
        self.spark = spark
        self.name = validate_label(name)
        formatted_path, star_path, models_path = (
            f"{output}/{zone_name}" for zone_name in ("formatted", "star", "models")
        )
        formatted_zone = FormattedZone(spark, formatted_path)
        self._jobs: dict[str, Callable[[], object]] = {
            "format": lambda: run_format_job(
                spark, landing, formatted_path, overwrite=overwrite, label=name
            ),
            "kpis": lambda: run_kpi_job(
                spark, formatted_path, star_path, overwrite=overwrite, label=name
            ),
            "models": lambda: run_model_job(
                spark, formatted_path, models_path, run_name=name
            ),
        }
        self._outputs: dict[str, dict[str, StoredTable]] = {
            "format": {
                "formatted_listings": formatted_zone.listings_table,
                "formatted_income": formatted_zone.income_table,
            },
            "kpis": StarZone(spark, star_path).tables,
            "models": {"model_metrics": ModelZone(spark, models_path).metrics},
        }
        log_path = f"{output}/runs/{name}"
        self._starts = StoredTable(
            spark,
            f"{log_path}/starts",
            record(attempt=INT, started_at=INSTANT, output_name=TEXT),
        )
        self._finished = StoredTable(
            spark,
            f"{log_path}/finished",
            record(output_name=TEXT, stored_rows=LONG, attempt=INT),
        )

    def start(self, stop_after: str | None = None) -> DataFrame:
        """Run pending jobs up to and including ``stop_after``, and return :meth:`report`."""
        requested_jobs = (
            JOBS if stop_after is None else JOBS[: JOBS.index(stop_after) + 1]
        )
        pending_jobs = [job for job in requested_jobs if not self._finished.has(job)]
        if pending_jobs:
            self._log_start()
        for job in pending_jobs:
            logger.info("run %s: starting the %s job", self.name, job)
            self._jobs[job]()
            self._log_finish(job)
        return self.report()

    def report(self) -> DataFrame:
        """Return each output of the completed jobs with its row count and the attempt that wrote it."""
        return self._finished.read_or_empty()

    def _log_start(self) -> None:
        """Log a new attempt and its missing outputs. An output is attributed to the last attempt that lists it."""
        attempt = 1
        while self._starts.has(f"start-{attempt}"):
            attempt += 1
        missing_outputs = [
            name
            for job in JOBS
            for name, table in self._outputs[job].items()
            if not table.has(self.name)
        ]
        entries_df = self.spark.range(1, numPartitions=1).select(
            F.lit(attempt).alias("attempt"),
            F.current_timestamp().alias("started_at"),
            F.explode_outer(F.lit(missing_outputs).cast("array<string>")).alias(
                "output_name"
            ),
        )
        self._starts.append(entries_df, label=f"start-{attempt}")

    def _log_finish(self, job: str) -> None:
        row_count_dfs = (
            table.written_as(self.name).agg(
                F.lit(name).alias("output_name"), F.count("*").alias("stored_rows")
            )
            for name, table in self._outputs[job].items()
        )
        latest_attempts_df = (
            self._starts.read()
            .groupBy("output_name")
            .agg(F.max("attempt").alias("attempt"))
        )
        self._finished.append(
            reduce(DataFrame.unionByName, row_count_dfs).join(
                latest_attempts_df, "output_name", "left"
            ),
            label=job,
        )


def run_all_zones(
    spark: SparkSession,
    landing: Landing | str,
    output: str,
    run_name: str,
    *,
    overwrite: bool = False,
    stop_after: str | None = None,
) -> DataFrame:
    """Start or resume a :class:`PipelineRun`. Replacing an earlier run's output requires ``overwrite``."""
    return PipelineRun(spark, landing, output, run_name, overwrite=overwrite).start(
        stop_after
    )
