"""Commands for running batch jobs, publishing their results and serving models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentatlas.cli.options import Command, CommandContext
from rentatlas.formatted.incremental import compact_listings, listing_month
from rentatlas.models.dataset import build_dataset
from rentatlas.models.export import export_models
from rentatlas.models.registry import ModelRegistry, RefreshPolicy
from rentatlas.models.regressors import RentModel, get_utc_timestamp
from rentatlas.models.results import ModelZone
from rentatlas.plans.all_zones import run_all_zones
from rentatlas.plans.format_job import run_format_job, skipped_folders_table
from rentatlas.plans.kpi_job import publish_star, run_kpi_job
from rentatlas.plans.model_job import publish_model_results, run_model_job
from rentatlas.plans.refresh_job import IncrementalRefresh
from rentatlas.sources.incident_lines import ingest_incident_lines, read_incident_lines
from rentatlas.star.dashboard import export_dashboard
from rentatlas.storage.table import write_and_read_table


def _run_formatting(call: CommandContext) -> DataFrame:
    """Build the two formatted tables from the landing zone and list skipped folders."""
    run_format_job(
        call.spark, call.landing, call.args.output, overwrite=call.args.overwrite
    )
    return skipped_folders_table(call.spark, call.args.output).read()


def _run_star_build(call: CommandContext) -> DataFrame:
    """Build the star schema from the formatted tables."""
    return run_kpi_job(
        call.spark, call.args.formatted, call.args.output, overwrite=call.args.overwrite
    )


def _run_training(call: CommandContext) -> DataFrame:
    """Train, evaluate and save the four rent models."""
    run_name = call.args.run_name or get_utc_timestamp()
    zone = run_model_job(
        call.spark,
        call.args.formatted,
        call.args.output,
        run_name=run_name,
        seed=call.args.seed,
    )
    return zone.metrics.written_as(run_name)


def _run(call: CommandContext) -> DataFrame:
    """Run the format, kpis and models jobs as one resumable pipeline."""
    options = {"overwrite": call.args.overwrite, "stop_after": call.args.stop_after}
    return run_all_zones(
        call.spark,
        call.landing,
        call.args.output,
        call.args.run_name or get_utc_timestamp(),
        **options
    )


def _run_incremental_load(call: CommandContext) -> DataFrame:
    """Incrementally load new landing files into the formatted tables and star schema, and list skipped files."""
    job = IncrementalRefresh(
        call.spark,
        call.landing,
        call.args.formatted,
        call.args.star,
        overwrite=call.args.overwrite,
    )
    job.run()
    return job.skipped_files.read()


def _run_compaction(call: CommandContext) -> None:
    """Compact small files in the formatted listings table and print the folders whose Parquet files can be expired."""
    print(
        *compact_listings(
            call.spark, call.formatted.listings_table.path, call.args.file_bytes
        ),
        sep="\n"
    )


def _export_models(call: CommandContext) -> None:
    """Export the four models as plain Spark ML pipelines with their imputed datasets, and print the model paths."""
    print(
        *export_models(
            call.dataset, call.args.output, call.args.seed
        ).model_paths.values(),
        sep="\n"
    )


def _parse_annex(call: CommandContext) -> DataFrame:
    """Parse the annex offices' CSV files into typed reports, quarantine malformed lines and count each outcome."""
    lines = read_incident_lines(call.spark, call.args.delivery)
    parsed = ingest_incident_lines(
        lines, call.args.output, overwrite=call.args.overwrite
    )
    return parsed.outcomes().groupBy("outcome").count()


def _publish_star(call: CommandContext) -> DataFrame:
    """Overwrite the star schema in the target database."""
    return publish_star(call.star, call.database)


def _publish_models(call: CommandContext) -> DataFrame:
    """Insert model results that are not yet in the target database."""
    return publish_model_results(ModelZone(call.spark, call.args.models), call.database)


def _run_dashboard_export(call: CommandContext) -> None:
    """Export the star schema as one denormalized table for the dashboard."""
    export_dashboard(call.star, call.args.output)


def _run_scoring(call: CommandContext) -> None:
    """Predict rents for the formatted listings with a saved model."""
    scores = RentModel.load(call.spark, call.args.model).score(
        build_dataset(call.formatted)
    )
    write_and_read_table(scores, call.args.output, overwrite=call.args.overwrite)


def _refresh_model(call: CommandContext) -> DataFrame:
    """Deploy an initial model, or evaluate the deployed model on new months and retrain it if it has degraded."""
    year, month = call.args.through
    dataset = call.dataset.where(listing_month() <= 100 * year + month)
    registry = ModelRegistry(
        call.spark,
        call.args.registry,
        RefreshPolicy(training_months=call.args.training_months),
    )
    registry.deploy(dataset, year, month)
    registry.review(dataset)
    return registry.log.read().orderBy(F.desc("event_no"))


def _roll_back_model(call: CommandContext) -> DataFrame:
    """Roll back the deployed model to its previous version."""
    registry = ModelRegistry(call.spark, call.args.registry)
    registry.roll_back()
    return registry.log.read().orderBy(F.desc("event_no"))


COMMANDS = {
    "format": Command.of(_run_formatting, "--landing --tables --output --overwrite"),
    "kpis": Command.of(_run_star_build, "--formatted --output --overwrite"),
    "models": Command.of(_run_training, "--formatted --output --run-name --seed"),
    "run": Command.of(
        _run, "--landing --tables --output --run-name --overwrite --stop-after"
    ),
    "catch-up": Command.of(
        _run_incremental_load, "--landing --formatted --star --overwrite"
    ),
    "compact": Command.of(_run_compaction, "--formatted --file-bytes"),
    "export-models": Command.of(_export_models, "--formatted --output --seed"),
    "parse-annex": Command.of(_parse_annex, "--delivery --output --overwrite"),
    "publish-star": Command.of(_publish_star, "--star --url --property"),
    "publish-models": Command.of(_publish_models, "--models --url --property"),
    "export": Command.of(_run_dashboard_export, "--star --output"),
    "score": Command.of(_run_scoring, "--formatted --model --output --overwrite"),
    "refresh": Command.of(
        _refresh_model, "--formatted --registry --through --training-months"
    ),
    "roll-back": Command.of(_roll_back_model, "--registry"),
}
