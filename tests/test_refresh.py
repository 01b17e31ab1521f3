"""Tests for the incremental refresh job, compared with a full rebuild from the landing zone."""

import pytest

from rentatlas.formatted import reconcile
from rentatlas.formatted.zone import FormattedView
from rentatlas.plans import refresh_job
from rentatlas.plans.refresh_job import IncrementalRefresh
from rentatlas.sources.landing import LandingFiles
from tests.builders import (
    frame,
    write_json_lines,
    write_listings_parquet,
    write_lookups,
    write_reports_csv,
    make_listing,
    report,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def test_refresh_with_both_feeds_aggregates_reports_once(spark, tmp_path, monkeypatch):
    root = tmp_path / "landing"
    original_place_months = reconcile.place_months
    calls = []
    job = IncrementalRefresh(
        spark, str(root), f"{tmp_path}/formatted", f"{tmp_path}/star"
    )
    monkeypatch.setattr(
        reconcile,
        "place_months",
        lambda *args: calls.append(args) or original_place_months(*args),
    )
    write_lookups(root)
    write_json_lines(
        root / "income/all.json",
        {"neigh_name ": "birch", "info": [{"year": 2016, "RFD": 70}]},
    )
    for run_number in (1, 2):
        write_listings_parquet(
            root / f"listings/2020_08_06_portal/{run_number}.parquet", make_listing()
        )
        write_reports_csv(root / f"incidents/{run_number}.csv", report(n_incidents="2"))
        job.run()
        assert len(calls) == run_number
    assert collect_sorted_rows(job.formatted.listings, "incidents") == [(4,), (4,)]


@pytest.fixture
def formatting(spark, tmp_path, monkeypatch) -> IncrementalRefresh:
    """Return a refresh job over ``tmp_path`` with the star refresh stubbed out and lookup and income data seeded."""

    def stub_refresh_star(formatted, star, label):
        star.rejects.write(
            frame(spark, star.rejects.schema, []), overwrite=True, label=label
        )

    monkeypatch.setattr(refresh_job, "refresh_star", stub_refresh_star)
    write_lookups(tmp_path)
    write_json_lines(
        tmp_path / "income/all.json",
        {"neigh_name ": "birch", "info": [{"year": 2016, "RFD": 70}]},
    )
    return IncrementalRefresh(
        spark, str(tmp_path), f"{tmp_path}/formatted", f"{tmp_path}/star"
    )


def test_reads_each_report_file_once_and_edge_case_totals_match_full_rebuild(
    spark, tmp_path, formatting, monkeypatch
):
    read_reports = IncrementalRefresh._reports
    read_paths = []
    monkeypatch.setattr(
        IncrementalRefresh,
        "_reports",
        lambda job, paths: read_paths.extend(paths) or read_reports(job, paths),
    )
    for lookup in ("rent_lookup", "income_lookup"):
        write_json_lines(tmp_path / lookup / "unnamed.json", {"_id": "U"})
    listings = [make_listing(neighborhood=name) for name in ("Alder", "Birch", None)]
    write_listings_parquet(tmp_path / "listings/2020_08_06_portal/a.parquet", *listings)
    # The malformed and extreme values are synthetic test data.
    reports = [
        report(),
        report(),
        report(month="08", n_incidents="2.9"),
        report(year="?"),
        {},
    ]
    reports += [
        report(neighborhood=None, n_incidents="many"),
        report(neighborhood="", n_incidents=None),
    ]
    reports += [report(neighborhood="birch", n_incidents="999999999")] * 3
    reports += [
        report(neighborhood="birch", district=None, n_incidents="-700000000")
    ] * 2
    for batch_number, batch in enumerate([reports, [], reports]):
        write_reports_csv(tmp_path / f"incidents/{batch_number}.csv", *batch)
        formatting.run()

    assert read_paths == ["0.csv", "1.csv", "2.csv"]
    totals = collect_sorted_rows(
        formatting.formatted.listings, "id_neighborhood", "incidents"
    )
    assert totals == [("A", 8), ("B", -2_800_000_000), ("B", 5_999_999_994), ("U", 0)]
    assert_same_rows(
        formatting.formatted.listings,
        FormattedView(LandingFiles(spark, str(tmp_path))).listings,
    )


@pytest.mark.parametrize("incidents_first", [True, False])
def test_restates_only_months_with_existing_listings(
    spark, tmp_path, formatting, incidents_first
):
    write_listings_parquet(
        tmp_path / "listings/2020_08_06_portal/a.parquet",
        make_listing(),
        make_listing(neighborhood=None),
    )
    write_reports_csv(tmp_path / "incidents/none.csv")
    formatting.run()
    for folder in ("2020_08_13_portal", "2020_09_03_portal"):
        write_listings_parquet(
            tmp_path / f"listings/{folder}/a.parquet", make_listing(), make_listing()
        )
    write_reports_csv(
        tmp_path / "incidents/late.csv",
        report(),
        report(month="9", n_incidents="3"),
        report(month=None),
    )
    formatting.run(incidents_first=incidents_first)

    history = formatting.formatted.listings_table.history()
    assert history.partitions(history.labels["refresh-2-restated"]) == [
        "/year=2020/month=8"
    ]
    assert (
        collect_sorted_rows(formatting.formatted.listings, "month", "incidents")
        == [(8, 1)] * 3 + [(9, 3)] * 2
    )
