"""Incrementally merge one delivery into a stored table without a full rebuild."""

import posixpath

from pyspark.sql import DataFrame

from rentatlas.cli.options import Command, CommandContext
from rentatlas.formatted.income_revisions import IncomeFigures
from rentatlas.formatted.incremental import add_load, restate_months
from rentatlas.formatted.reconcile import ListingFormatter
from rentatlas.formatted.summary import summarise_landed
from rentatlas.market.advertisements import CurrentListings
from rentatlas.plans.income_job import apply_income_revisions
from rentatlas.plans.refresh_job import refresh_star
from rentatlas.quality.repair import repair_rent_lookup
from rentatlas.sources.incidents import read_incident_files
from rentatlas.sources.income_lines import ingest_income_lines, read_income_lines
from rentatlas.sources.listings import read_listing_tree
from rentatlas.star.build import build_place_dimension
from rentatlas.star.tables import TABLETIME
from rentatlas.star.upserts import PlaceDimension, PriceFact, merge_periods
from rentatlas.star.zone import StarZone
from rentatlas.storage.scratch import checkpointed


def _read_delivered_listings(call: CommandContext) -> DataFrame:
    return read_listing_tree(call.spark, call.args.delivery)


def _append_listings(call: CommandContext) -> None:
    """Append a directory tree of new listings to the formatted table."""
    formatter = ListingFormatter.of(call.formatted.repaired(call.landing))
    add_load(
        call.formatted.listings_table,
        formatter,
        _read_delivered_listings(call),
        call.args.load_no,
    )


def _backfill_incidents(call: CommandContext) -> None:
    """Backfill the formatted months affected by late-arriving reports, which must already be in the landing zone."""
    late_reports = read_incident_files(
        call.spark, call.args.delivery, **call.csv_options
    )
    landing = call.formatted.repaired(call.landing)
    restate_months(
        call.formatted.listings_table,
        landing,
        late_reports,
        f"reports-{call.args.load_no}",
    )


def _income(call: CommandContext) -> DataFrame:
    """Merge exported revisions into the income figures table, initializing it from the landing zone if missing."""
    figures = IncomeFigures(call.spark, f"{call.args.output}/figures")
    if not figures.table.exists():
        figures.create(call.landing.income_docs)
    lines = read_income_lines(call.spark, call.args.delivery)
    parsed = ingest_income_lines(
        lines, f"{call.args.output}/exports/load-{call.args.load_no}", overwrite=True
    )
    figures.merge(parsed.typed())
    return parsed.outcomes().groupBy("outcome").count()


def _apply_income_revisions(call: CommandContext) -> DataFrame:
    """Apply exported income revisions to the formatted income table and the star schema's income fact table."""
    lines = read_income_lines(call.spark, call.args.delivery)
    parsed = ingest_income_lines(
        lines,
        f"{call.args.formatted}/income_exports/{call.args.load_no}",
        overwrite=True,
    )
    apply_income_revisions(parsed.typed(), call.landing, call.formatted, call.star)
    return parsed.outcomes().groupBy("outcome").count()


def _repair_lookup(call: CommandContext) -> DataFrame:
    """Add suggested spellings to the rent lookup, deduplicate it and correct the formatted table."""
    repair_rent_lookup(call.landing, call.formatted)
    return call.formatted.repaired_lookup.read_or_empty().where("is_gained")


def _update_star(call: CommandContext) -> None:
    """Incrementally refresh the whole star schema, reading only new files from the formatted tables."""
    refresh_star(call.formatted, call.star)


def _merge_places(call: CommandContext) -> DataFrame:
    """Upsert places from new listings into a place dimension table."""
    dimension = PlaceDimension(call.spark, call.args.output)
    dimension.merge(
        build_place_dimension(
            summarise_landed(_read_delivered_listings(call), call.formatter)
        )
    )
    return dimension.read().groupBy("outcome").count()


def _merge_facts(call: CommandContext) -> DataFrame:
    """Merge new listings into a monthly rent fact table's running means, and into its time dimension if present."""
    fact = PriceFact(call.spark, call.args.output)
    summary = checkpointed(
        summarise_landed(_read_delivered_listings(call), call.formatter)
    )
    star = StarZone(call.spark, posixpath.dirname(call.args.output.rstrip("/")) or ".")
    if star.tables[TABLETIME.name].exists():
        merge_periods(star, summary)
    fact.merge(summary, f"load-{call.args.load_no}")
    return fact.read().groupBy("outcome").count()


def _upsert_advertisements(call: CommandContext) -> None:
    """Upsert new listings into the table that holds each advertisement's latest state."""
    CurrentListings(call.spark, call.args.output).merge(_read_delivered_listings(call))


COMMANDS = {
    "listings": Command.of(
        _append_listings, "--landing --tables --delivery --load-no --formatted"
    ),
    "incidents": Command.of(
        _backfill_incidents, "--landing --tables --delivery --load-no --formatted"
    ),
    "income": Command.of(_income, "--landing --tables --delivery --load-no --output"),
    "revisions": Command.of(
        _apply_income_revisions,
        "--landing --tables --delivery --load-no --formatted --star",
    ),
    "lookup": Command.of(_repair_lookup, "--landing --tables --formatted"),
    "star": Command.of(_update_star, "--formatted --star"),
    "places": Command.of(_merge_places, "--landing --tables --delivery --output"),
    "facts": Command.of(
        _merge_facts, "--landing --tables --delivery --load-no --output"
    ),
    "advertisements": Command.of(_upsert_advertisements, "--delivery --output"),
}
