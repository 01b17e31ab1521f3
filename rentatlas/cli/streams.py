"""Stream landing files into a table: process available files once, or keep running with --interval."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from rentatlas.cli.options import Command, CommandContext
from rentatlas.formatted.reconcile import ListingFormatter
from rentatlas.formatted.zone import FormattedView, FormattedZone
from rentatlas.streaming.listings import (
    DistinctListings,
    ListingScores,
    start_formatting_stream,
)
from rentatlas.streaming.sinks import StreamConfig
from rentatlas.streaming.totals import IncidentTotals, LandingMonitor, PriceIncidentKpis


def _start_formatting_stream(call: CommandContext, run: StreamConfig) -> StreamingQuery:
    """Append listings to the formatted table."""
    zone = FormattedZone(call.spark, call.args.output)

    def build_formatter() -> ListingFormatter:
        return ListingFormatter.of(zone.repaired(call.landing))

    return start_formatting_stream(
        call.listing_stream,
        build_formatter(),
        zone.listings_table,
        run,
        renew=build_formatter,
    )


def _start_dedup_stream(call: CommandContext, run: StreamConfig) -> StreamingQuery:
    """Deduplicate listings within each month."""
    return DistinctListings(call.spark, call.args.output).start(
        call.listing_stream, run
    )


def _start_scoring_stream(call: CommandContext, run: StreamConfig) -> StreamingQuery:
    """Predict the rent of each listing with a saved model."""
    view = FormattedView(call.landing)
    scores = ListingScores(
        call.spark, call.args.output, call.args.model, view.formatter, view.income
    )
    return scores.start(call.listing_stream, run)


def _start_incident_stream(call: CommandContext, run: StreamConfig) -> StreamingQuery:
    """Aggregate incident reports by neighbourhood and month."""
    totals = IncidentTotals(call.spark, call.args.output, call.landing.income_lookup)
    return totals.start(call.incident_stream, run)


def _start_kpi_stream(call: CommandContext, run: StreamConfig) -> StreamingQuery:
    """Update the monthly rent and incident fact table from the listing and incident streams."""
    landing = call.landing
    kpis = PriceIncidentKpis(
        call.spark, call.args.output, landing.income_lookup, landing.rent_lookup
    )
    return kpis.start(call.listing_stream, call.incident_stream, run)


def _start_monitoring_stream(call: CommandContext, run: StreamConfig) -> StreamingQuery:
    """Track daily counts of incoming listings: total, late, undated and unmatched."""
    monitor = LandingMonitor(call.spark, call.args.output, call.landing.rent_lookup)
    return monitor.start(call.listing_stream, run)


def _make_stream_command(
    start: Callable[[CommandContext, StreamConfig], StreamingQuery],
    extra_options: str = "",
) -> Command:
    def run_stream(call: CommandContext) -> None:
        start(
            call, StreamConfig(call.args.checkpoint, call.args.interval)
        ).awaitTermination()

    return Command(
        start.__doc__,
        f"--landing --output --checkpoint --interval --max-files {extra_options}",
        run_stream,
    )


COMMANDS = {
    "formatted": _make_stream_command(_start_formatting_stream),
    "distinct": _make_stream_command(_start_dedup_stream),
    "scores": _make_stream_command(_start_scoring_stream, "--model"),
    "incidents": _make_stream_command(_start_incident_stream),
    "kpis": _make_stream_command(_start_kpi_stream),
    "monitor": _make_stream_command(_start_monitoring_stream),
}
