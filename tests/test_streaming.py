"""Tests for streaming restarts, both between file arrivals and after a write whose micro-batch is not yet committed."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from rentatlas.formatted.reconcile import ListingFormatter
from rentatlas.formatted.zone import FormattedView, FormattedZone
from rentatlas.models.regressors import DECISION_TREE
from rentatlas.models.scoring import train_on_history
from rentatlas.sources.landing import LandingFiles
from rentatlas.storage.table import StoredTable
from rentatlas.streaming import sinks
from rentatlas.streaming.listings import (
    DistinctListings,
    ListingScores,
    start_formatting_stream,
)
from rentatlas.streaming.sinks import StreamConfig
from rentatlas.streaming.totals import IncidentTotals, LandingMonitor, PriceIncidentKpis
from tests.builders import (
    make_income_doc,
    write_listings_parquet,
    write_reports_csv,
    landing,
    make_listing,
    report,
)
from tests.compare import assert_same_rows, collect_sorted_rows


class LandingFeed:
    """Test helper that writes input files to a landing folder."""

    def __init__(self, spark, folder):
        self.root, self.deliveries = folder / "landing", 0
        self.files = LandingFiles(spark, str(self.root))
        self.run = StreamConfig(str(folder / "progress"))
        self.output = str(folder / "output")
        for name in ("listings", "incidents"):
            (self.root / name).mkdir(parents=True)

    def listings(self, folder: str, *listings: dict):
        self.deliveries += 1
        write_listings_parquet(
            path := self.root / "listings" / folder / f"{self.deliveries}.parquet",
            *listings,
        )
        return path

    def reports(self, *reports: dict) -> None:
        self.deliveries += 1
        write_reports_csv(self.root / "incidents" / f"{self.deliveries}.csv", *reports)


@pytest.fixture
def feed(spark, tmp_path):
    return LandingFeed(spark, tmp_path)


def run_to_completion(start_query) -> None:
    start_query().awaitTermination()


def crash_and_restart(start_query) -> None:
    """Fail the query right after a table write, then restart it to replay the already written micro-batch."""

    def crash_after(method):
        def wrapper(*args, **kwargs):
            method(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        for name in ("write", "append"):
            patch.setattr(StoredTable, name, crash_after(getattr(StoredTable, name)))
        run_to_completion(start_query)
    run_to_completion(start_query)


@pytest.mark.parametrize("broadcasts", [True, False], ids=["broadcast", "salted"])
def test_formatting_stream_writes_listings_exactly_once_including_late_files(
    spark, feed, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    formatter = ListingFormatter.of(
        landing(spark, incidents=[report(), report(month="9", n_incidents="4")])
    )
    table = FormattedZone(spark, feed.output).listings_table

    def start_query():
        return start_formatting_stream(
            feed.files.listing_stream(maxFilesPerTrigger=2), formatter, table, feed.run
        )

    feed.listings("2020_09_03_portal", make_listing(), make_listing())
    run_to_completion(start_query)
    os.utime(
        feed.listings(
            "2020_8_6_retry", make_listing(), make_listing(neighborhood="unknown")
        ),
        (1e9, 1e9),
    )
    feed.listings("tmp_upload", make_listing())
    feed.listings("2020_09_03_portal", make_listing())
    crash_and_restart(start_query)
    assert collect_sorted_rows(table.read(), "month", "incidents") == [
        (8, 1),
        (9, 4),
        (9, 4),
        (9, 4),
    ]


def test_deduplicates_listings_per_month_without_scanning_table(
    spark, feed, monkeypatch
):
    job = DistinctListings(spark, feed.output)
    monkeypatch.delattr(StoredTable, "scan")

    def start_query():
        return job.start(feed.files.listing_stream(), feed.run)

    feed.listings(
        "2020_08_06_portal",
        make_listing(floor=None),
        make_listing(floor=None, property_code=2),
    )
    run_to_completion(start_query)
    feed.listings("2020_8_13_portal", make_listing(floor=None), make_listing(floor=""))
    feed.listings("2020_09_03_portal", make_listing(floor=None))
    crash_and_restart(start_query)
    feed.listings("2020_09_10_portal", make_listing(floor=None))
    run_to_completion(start_query)
    monkeypatch.undo()
    assert collect_sorted_rows(job.table.read(), "month", "floor") == [
        (8, None),
        (8, ""),
        (9, None),
    ]


def test_streaming_scores_match_batch_and_incomplete_listings_are_quarantined(
    spark, feed, tmp_path
):
    training_rows = [
        make_listing(size=float(size), price=20.0 * size) for size in range(30, 130)
    ]
    view = FormattedView(
        landing(
            spark,
            training_rows,
            [report()],
            [make_income_doc(1, "alder", (2016, 1000, 80.0))],
        )
    )
    model_path = train_on_history(view, DECISION_TREE, f"{tmp_path}/models", 2020)
    job = ListingScores(spark, feed.output, model_path, view.formatter, view.income)

    def start_query():
        return job.start(feed.files.listing_stream(), feed.run)

    feed.listings(
        "2020_08_06_portal",
        make_listing(),
        make_listing(),
        make_listing(property_code=2, size=None),
    )
    crash_and_restart(start_query)
    feed.listings(
        "2020_08_13_portal",
        make_listing(
            property_code=3, size=120.0, price=None, floor=None, status="unseen"
        ),
    )
    run_to_completion(start_query)
    scores_df = job.table.read()
    assert_same_rows(
        scores_df,
        job.score(feed.files.listings)
        .dropna(subset="prediction")
        .select(scores_df.columns),
    )
    expected = [(1, pytest.approx(1000, abs=80))] * 2 + [
        (3, pytest.approx(2400, abs=80))
    ]
    assert collect_sorted_rows(scores_df, "property_code", "prediction") == expected
    assert collect_sorted_rows(job.quarantine.read(), "property_code") == [(2,)]


def test_micro_batch_caches_features_only_for_quarantined_listings(
    spark, feed, tmp_path, monkeypatch
):
    training_rows = [make_listing(size=40.0), make_listing(size=60.0)]
    view = FormattedView(
        landing(
            spark,
            training_rows,
            [report()],
            [make_income_doc(1, "alder", (2016, 1000, 80.0))],
        )
    )
    model_path = train_on_history(view, DECISION_TREE, f"{tmp_path}/models", 2020)
    job = ListingScores(spark, feed.output, model_path, view.formatter, view.income)
    cached_rows = []
    monkeypatch.setattr(
        type(view.income), "persist", lambda df: cached_rows.extend(df.collect()) or df
    )
    feed.listings(
        "2020_08_06_portal",
        make_listing(status="complete"),
        make_listing(status="no size", size=None),
    )
    run_to_completion(lambda: job.start(feed.files.listing_stream(), feed.run))
    assert len(cached_rows) == 2 and "complete" not in str(cached_rows)
    quarantined_df = job.quarantine.read()
    assert_same_rows(
        quarantined_df,
        job.score(feed.files.listings)
        .where("status = 'no size'")
        .select(quarantined_df.columns),
    )


def test_late_reports_update_monthly_totals(spark, feed):
    lookup_df = landing(
        spark,
        income_lookup=[("A", "alder", "x"), ("A", "alder", "x"), ("A", None, "x")],
    ).income_lookup
    job = IncidentTotals(spark, feed.output, lookup_df)

    def start_query():
        return job.start(feed.files.incident_stream(), feed.run)

    feed.reports(
        report(n_incidents="2"),
        report(year="2022", n_incidents="n/a"),
        report(month="?"),
    )
    run_to_completion(start_query)
    feed.reports(report(neighborhood="", month="08", n_incidents="5"))
    crash_and_restart(start_query)
    assert collect_sorted_rows(job.table.read()) == [
        ("A", 2020, 8, 2, 7),
        ("A", 2022, 8, 1, 0),
    ]


def test_processes_backlog_in_bounded_micro_batches_and_expires_old_versions(
    spark, feed, monkeypatch
):
    monkeypatch.setattr(sinks, "VERSIONS_KEPT", 2)
    job = IncidentTotals(spark, feed.output, landing(spark).income_lookup)
    for _ in range(3):
        feed.reports(report())
    job.start(
        feed.files.incident_stream(maxFilesPerTrigger=1), feed.run
    ).awaitTermination()
    assert collect_sorted_rows(job.table.read()) == [("A", 2020, 8, 3, 3)]
    assert job.table.superseded_folders() == [
        f"{feed.output}/table_version=000002-full"
    ]


def test_stream_with_trigger_interval_stays_active_and_processes_new_files(spark, feed):
    job = IncidentTotals(spark, feed.output, landing(spark).income_lookup)
    feed.reports(report(n_incidents="2"))
    query = job.start(
        feed.files.incident_stream(),
        StreamConfig(feed.run.checkpoint, "200 milliseconds"),
    )
    try:
        query.processAllAvailable()
        # Move the file into place atomically so the running stream never reads a partial file.
        write_reports_csv(
            staging_path := feed.root / "upload.csv", report(n_incidents="5")
        )
        staging_path.rename(feed.root / "incidents" / staging_path.name)
        # Wait twice: the first call may return after a trigger that listed the folder just before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
        assert query.isActive and collect_sorted_rows(job.table.read()) == [
            ("A", 2020, 8, 2, 7)
        ]
    finally:
        query.stop()


def test_emits_monthly_kpi_only_when_both_feeds_have_data(spark, feed):
    lookups = landing(spark)
    job = PriceIncidentKpis(
        spark, feed.output, lookups.income_lookup, lookups.rent_lookup
    )

    def start_query():
        return job.start(
            feed.files.listing_stream(), feed.files.incident_stream(), feed.run
        )

    feed.listings(
        "2020_08_06_portal", make_listing(price=100.0), make_listing(price=200.0)
    )
    feed.reports(report(month="9", n_incidents="4"))
    run_to_completion(start_query)
    assert job.table.read().collect() == []
    feed.listings("2020_08_13_retry", make_listing(price=600.0))
    feed.listings("2020_09_03_portal", make_listing(price=None))
    feed.reports(
        report(n_incidents="1"),
        report(n_incidents="2"),
        report(month_name="august", n_incidents="7"),
    )
    crash_and_restart(start_query)
    assert collect_sorted_rows(job.table.read(), "yearmonth", "price", "incidents") == [
        ("20208", 300.0, 5.0),
        ("20209", None, 4.0),
    ]


def test_landing_monitor_counts_listings_by_arrival_date(spark, feed):
    job = LandingMonitor(spark, feed.output, landing(spark).rent_lookup)

    def start_query():
        return job.start(feed.files.listing_stream(), feed.run)

    feed.listings("2020_08_06_portal", make_listing(), make_listing(neighborhood=None))
    run_to_completion(start_query)
    feed.listings("2020_07_30_retry", make_listing())
    feed.listings("tmp_upload", make_listing(landed_at=datetime(2020, 8, 7)))
    crash_and_restart(start_query)
    assert collect_sorted_rows(job.table.read()) == [
        (date(2020, 8, 6), 3, 0, 1, 7, 1),
        (date(2020, 8, 7), 1, 1, 0, None, 0),
    ]
