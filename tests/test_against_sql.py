"""Compare every query that has a SQL equivalent with its DuckDB reference, on sample and edge-case data."""

import pytest

from rentatlas.crosscheck import build_duckdb_sql
from rentatlas.formatted import reconcile, zone
from rentatlas.market import (
    advertisements,
    durations,
    incidents,
    prices,
    supply,
    trends,
)
from rentatlas.models import baselines, dataset, features, floors, split
from rentatlas.plans import income_job
from rentatlas.quality import audits, gaps, locate, names
from rentatlas.sources import incident_lines, income_lines
from rentatlas.star import build, dashboard, upserts
from tests.compare import assert_matches_sql

QUERIES = [
    incident_lines.incident_csv_ingest,
    incident_lines.incident_sources_union,
    income_lines.income_json_ingest,
    reconcile.reconciled_listings,
    reconcile.reconciled_incidents,
    zone.formatted_listings,
    zone.formatted_income,
    zone.place_month_count,
    build.dim_years,
    build.dim_time,
    build.dim_place,
    build.fact_price_incidents,
    build.fact_income,
    build.star_rejects,
    upserts.dim_place_upsert,
    upserts.fact_price_upsert,
    dashboard.dashboard_export,
    dashboard.kpi_cube,
    income_job.income_revisions_to_star,
    dataset.model_dataset,
    split.stable_property_split,
    floors.floor_medians,
    features.floor_imputation,
    features.category_indexes,
    features.feature_vectors,
    baselines.baseline_price_metrics,
    baselines.baseline_neighborhood_report,
    audits.landing_folder_audit,
    audits.floor_code_audit,
    audits.listing_row_accounting,
    names.unmatched_names,
    names.lookup_conflicts,
    names.place_alias_groups,
    locate.locate_unmatched_listings,
    gaps.incident_coverage_gaps,
    gaps.model_input_gaps,
    trends.monthly_price_trend,
    trends.price_income_correlation,
    trends.price_incident_correlation,
    trends.rent_burden_ranking,
    incidents.incidents_per_thousand,
    incidents.top_incident_types,
    prices.price_map_grid,
    prices.neighborhood_size_price_fits,
    supply.monthly_listing_turnover,
    supply.same_dwelling_groups,
    durations.time_on_market,
    advertisements.current_listings_upsert,
    advertisements.listing_price_history,
]


def _name(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", QUERIES, ids=_name)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, query):
    assert_matches_sql(
        spark, query, build_duckdb_sql(query.__name__), sample_dir, awkward_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        features.floor_imputation,
        build.fact_price_incidents,
        supply.monthly_listing_turnover,
        locate.locate_unmatched_listings,
    ],
    ids=_name,
)
def test_query_matches_reference_sql_with_broadcast_joins_disabled(
    spark, awkward_dir, no_broadcasts, query
):
    assert_matches_sql(spark, query, build_duckdb_sql(query.__name__), awkward_dir)
