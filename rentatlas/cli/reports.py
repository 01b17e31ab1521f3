"""Compute a data-quality, market or model report and store it as a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rentatlas.cli.options import Command, CommandContext
from rentatlas.formatted.reconcile import (
    reconcile_incidents,
    reconcile_income,
    reconcile_listings,
)
from rentatlas.market import (
    advertisements,
    durations,
    incidents,
    prices,
    rent_index,
    segments,
    supply,
    trends,
)
from rentatlas.models import baselines, drift, scoring, selection
from rentatlas.quality import audits, gaps, locate, names
from rentatlas.sources.landing import Landing
from rentatlas.star.dashboard import drill_down_cube
from rentatlas.star.zone import Star
from rentatlas.storage.table import write_and_read_table


def _make_report_command(
    help_text: str, options: str, compute: Callable[[CommandContext], DataFrame]
) -> Command:
    def run_report(ctx: CommandContext) -> DataFrame:
        return write_and_read_table(
            compute(ctx), ctx.args.output, overwrite=ctx.args.overwrite
        )

    return Command(help_text, f"{options} --output --overwrite", run_report)


def _make_landing_report(
    help_text: str, compute: Callable[[Landing], DataFrame]
) -> Command:
    return _make_report_command(
        help_text, "--landing --tables", lambda ctx: compute(ctx.landing)
    )


def _make_listings_report(
    help_text: str, compute: Callable[[DataFrame], DataFrame]
) -> Command:
    return _make_landing_report(help_text, lambda landing: compute(landing.listings))


def _make_listings_lookup_report(
    help_text: str, compute: Callable[[DataFrame, DataFrame], DataFrame]
) -> Command:
    return _make_landing_report(
        help_text, lambda landing: compute(landing.listings, landing.rent_lookup)
    )


def _make_reconciled_report(
    help_text: str, compute: Callable[[DataFrame], DataFrame]
) -> Command:
    return _make_landing_report(
        help_text,
        lambda landing: compute(
            reconcile_listings(landing.listings, landing.rent_lookup)
        ),
    )


def _make_star_report(help_text: str, compute: Callable[[Star], DataFrame]) -> Command:
    return _make_report_command(help_text, "--star", lambda ctx: compute(ctx.star))


def _make_dataset_report(
    help_text: str, compute: Callable[[DataFrame], DataFrame]
) -> Command:
    return _make_report_command(
        help_text, "--formatted", lambda ctx: compute(ctx.dataset)
    )


def _make_holdout_report(
    help_text: str, compute: Callable[[DataFrame, int], DataFrame]
) -> Command:
    options = "--formatted --last-training-year"
    return _make_report_command(
        help_text,
        options,
        lambda ctx: compute(ctx.dataset, ctx.args.last_training_year),
    )


def _make_saved_model_report(
    help_text: str, compute: Callable[[DataFrame, str], DataFrame]
) -> Command:
    return _make_report_command(
        help_text,
        "--formatted --save-to",
        lambda ctx: compute(ctx.dataset, ctx.args.save_to),
    )


def _report_incident_rates(landing: Landing) -> DataFrame:
    totals = reconcile_incidents(landing.incidents, landing.income_lookup)
    return incidents.compute_incident_rates(
        totals, reconcile_income(landing.income_docs, landing.income_lookup)
    )


def _report_incident_types(landing: Landing) -> DataFrame:
    return incidents.get_top_incident_types(landing.incidents, landing.income_lookup)


def _report_segments(star: Star) -> DataFrame:
    return segments.segment_places(segments.place_profiles(star))


_QUALITY_REPORTS = {
    "folders": _make_listings_report(
        "Repeats and unreadable values in each landed folder.", audits.audit_folders
    ),
    "floor-codes": _make_listings_report(
        "How each raw floor value is read, and how often it occurs.",
        audits.audit_floor_codes,
    ),
    "row-accounting": _make_landing_report(
        "Listings lost and multiplied per month.", audits.account_for_listings
    ),
    "unmatched-names": _make_landing_report(
        "Names that the lookups lack, with the rows lost.", names.find_unmatched
    ),
    "name-suggestions": _make_landing_report(
        "The nearest lookup entry for each unmatched name.", names.suggest_matches
    ),
    "lookup-conflicts": _make_landing_report(
        "Names that a lookup lists twice, with the rows added.", names.find_conflicts
    ),
    "alias-groups": _make_landing_report(
        "Neighbourhood ids that shared names tie together.", names.find_alias_groups
    ),
    "locations": _make_listings_lookup_report(
        "The nearest neighbourhood of unmatched listings.", locate.locate_listings
    ),
    "coverage-gaps": _make_landing_report(
        "Places and months with listings but no incidents.", gaps.months_without_totals
    ),
    "input-gaps": _make_holdout_report(
        "Which missing values keep rows from the models.", gaps.missing_inputs
    ),
}

_MARKET_REPORTS = {
    "cube": _make_star_report(
        "Mean rent and incidents at every level of place and time.", drill_down_cube
    ),
    "price-trend": _make_star_report(
        "Rent against the previous month and the previous year.", trends.price_trend
    ),
    "rent-and-income": _make_star_report(
        "How closely rents follow income, per year.", trends.rent_against_income
    ),
    "rent-and-incidents": _make_star_report(
        "Whether rents move with incidents, per place.", trends.rent_against_incidents
    ),
    "rent-burden": _make_star_report(
        "Neighbourhoods ranked by rent relative to income.", trends.rent_burden
    ),
    "segments": _make_star_report(
        "Four market segments by rent, incidents and income.", _report_segments
    ),
    "incident-rates": _make_landing_report(
        "Yearly incidents per thousand residents.", _report_incident_rates
    ),
    "incident-types": _make_landing_report(
        "The three commonest kinds of incident per place and year.",
        _report_incident_types,
    ),
    "map-grid": _make_listings_report(
        "Rents on a map grid, per year.", prices.rent_grid
    ),
    "quantiles": _make_reconciled_report(
        "Approximate rent quantiles per place and year.", prices.rent_quantiles
    ),
    "rent-index": _make_reconciled_report(
        "A monthly rent index, free of the mix of places.",
        rent_index.monthly_rent_index,
    ),
    "size-lines": _make_dataset_report(
        "The price of an extra square metre in each place.", prices.size_price_lines
    ),
    "turnover": _make_listings_lookup_report(
        "Active, new and ending advertisements per month.", supply.turnover
    ),
    "time-on-market": _make_listings_lookup_report(
        "How long advertisements stay listed.", durations.days_listed
    ),
    "dwellings": _make_listings_report(
        "Reposted advertisements linked to one dwelling.", supply.group_dwellings
    ),
    "price-history": _make_listings_report(
        "Asking prices with their periods of validity.", advertisements.price_versions
    ),
}

_MODEL_REPORTS = {
    "baselines": _make_holdout_report(
        "The error of two simple estimates, as a bar to clear.",
        baselines.baseline_metrics,
    ),
    "cross-validation": _make_dataset_report(
        "The four regressors compared on three folds.", selection.cross_validate
    ),
    "backtest": _make_holdout_report(
        "Each regressor's error in every month after training.", selection.backtest
    ),
    "drift": _make_holdout_report(
        "How far each input has moved since training.", drift.input_drift
    ),
    "importances": _make_dataset_report(
        "How much each input matters to the forest.", selection.forest_importances
    ),
    "forest-tuning": _make_saved_model_report(
        "Depths and tree counts compared; the best is saved.", selection.tune_forest
    ),
    "fair-rents": _make_saved_model_report(
        "Asking prices against an estimate that ignores them.", scoring.fair_rents
    ),
}

COMMANDS = _QUALITY_REPORTS | _MARKET_REPORTS | _MODEL_REPORTS
