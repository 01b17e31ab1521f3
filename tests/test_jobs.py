"""End-to-end tests for the jobs and the CLI, from landing files to output tables."""

import random
import shutil
from pathlib import Path

import pytest

from rentatlas.cli import main, reports
from rentatlas.concurrency import parallel_map
from rentatlas.formatted.zone import FormattedZone
from rentatlas.plans.all_zones import run_all_zones
from rentatlas.storage.database import Database
from rentatlas.storage.table import StoredTable
from tests.builders import (
    inject_failure,
    write_json_lines,
    write_listings_parquet,
    write_lookups,
    write_reports_csv,
    landing,
    make_listing,
    report,
)
from tests.compare import assert_same_rows, collect_sorted_rows

LONG_NAME = "x" * 256


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> str:
    """Write two months of landing data for four neighborhoods; one name is null and one is too long to publish."""
    root = tmp_path_factory.mktemp("landing")
    rng = random.Random(8)
    neighborhoods = ("Alder", "Birch", "Long", "Unnamed")
    for month in (8, 9):
        sizes = [
            (neighborhood, rng.uniform(30, 130))
            for neighborhood in neighborhoods
            for _ in range(20)
        ]
        listings = [
            make_listing(neighborhood=neighborhood, size=size, price=20 * size)
            for neighborhood, size in sizes
        ]
        write_listings_parquet(
            root / f"listings/2020_{month}_03_portal/part.parquet",
            *listings,
            make_listing(distance="far"),
        )
        reports = [
            report(neighborhood=neighborhood.lower(), month=str(month))
            for neighborhood in neighborhoods
        ]
        write_reports_csv(root / f"incidents/{month}.csv", *reports)
    write_listings_parquet(root / "listings/tmp_upload/part.parquet", make_listing())
    write_lookups(root)
    for key, raw_name, name in (("L", "Long", LONG_NAME), ("U", "Unnamed", None)):
        write_json_lines(
            root / f"rent_lookup/{key}.json",
            {"_id": key, "ne": raw_name, "ne_re": name},
        )
        write_json_lines(
            root / f"income_lookup/{key}.json",
            {"_id": key, "neighborhood": raw_name.lower()},
        )
    info = [
        {"year": 2015, "pop": 900, "RFD": 70},
        {"year": 2016, "pop": 1000, "RFD": 71.5},
    ]
    write_json_lines(
        root / "income/all.json",
        *(
            {"neigh_name ": neighborhood.lower(), "info": info}
            for neighborhood in neighborhoods
        ),
    )
    return str(root)


@pytest.fixture(scope="module")
def zones(spark, landed, tmp_path_factory) -> str:
    """Return the output path of a run resumed after a pause and again after a partial star schema write."""
    output_dir = str(tmp_path_factory.mktemp("zones"))
    assert (
        run_all_zones(spark, landed, output_dir, "nightly", stop_after="format").count()
        == 2
    )
    original_write = StoredTable.write

    def fail_price_fact_write(table, df, **options):
        original_write(
            table,
            inject_failure(df) if table.path.endswith("price_incidents") else df,
            **options,
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "write", fail_price_fact_write)
        run_all_zones(spark, landed, output_dir, "nightly")
    run_all_zones(spark, landed, output_dir, "nightly")
    return output_dir


def get_file_mtimes(directory: str) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


class TestNamedRun:
    def test_outputs_are_written_once_and_rerun_is_noop(self, spark, landed, zones):
        mtimes_before = get_file_mtimes(zones)
        assert collect_sorted_rows(run_all_zones(spark, landed, zones, "nightly")) == [
            ("formatted_income", 8, 1),
            ("formatted_listings", 162, 1),
            ("income", 3, 2),
            ("model_metrics", 4, 3),
            ("place", 3, 2),
            ("price_incidents", 6, 3),
            ("tabletime", 2, 2),
            ("years", 1, 2),
        ]
        assert get_file_mtimes(zones) == mtimes_before


def test_run_without_income_completes_with_empty_outputs(spark, tmp_path):
    outputs = run_all_zones(
        spark, landing(spark, [make_listing()], [report()]), str(tmp_path), "empty"
    ).collect()
    empty_outputs = {row.output_name for row in outputs if not row.stored_rows}
    assert len(outputs) == 8 and empty_outputs == {
        "formatted_income",
        "income",
        "model_metrics",
    }


class TestCommandLine:
    @pytest.fixture
    def run(self, spark, capsys):
        def run_and_capture(command: str) -> str:
            main(command.split())
            return capsys.readouterr().out.replace(" ", "")

        return run_and_capture

    def test_format_requires_overwrite_flag_to_replace_output(
        self, spark, run, landed, sample_dir, tmp_path
    ):
        run(f"format --landing {sample_dir} --tables --output {tmp_path}")
        with pytest.raises(FileExistsError):
            run(f"format --landing {landed} --output {tmp_path}")
        assert "|tmp_upload|1|" in run(
            f"format --landing {landed} --output {tmp_path} --overwrite"
        )
        assert FormattedZone(spark, str(tmp_path)).listings.count() == 162

    def test_prints_reports_for_completed_runs(self, run, landed, zones):
        assert "|place|3|2|" in run(
            f"run --landing {landed} --output {zones} --run-name nightly"
        )
        metrics = run(
            f"models --formatted {zones}/formatted --output {zones}/models --run-name nightly"
        )
        assert "regression_gbt" in metrics

    def test_publish_and_export_commands(self, spark, run, zones, tmp_path):
        url = Database.embedded(spark).url
        assert "|price_incidents|6|" in run(
            f"publish-star --star {zones}/star --url {url} --property batchsize=50"
        )
        assert "|model_metrics|" in run(
            f"publish-models --models {zones}/models --url {url}"
        )
        run(f"export --star {zones}/star --output {tmp_path}")
        assert spark.read.parquet(str(tmp_path)).count() == 6

    def test_refresh_and_score_commands(self, spark, run, zones, tmp_path):
        refresh_command = f"refresh --formatted {zones}/formatted --registry {tmp_path}/registry --through"
        assert "|2020|8|deployed|" in run(f"{refresh_command} 2020-08")
        (model_path,) = tmp_path.glob("registry/models/*")
        run(
            f"score --formatted {zones}/formatted --model {model_path} --output {tmp_path}/scores"
        )
        assert (
            spark.read.parquet(f"{tmp_path}/scores")
            .where("abs(prediction - price) < 1")
            .count()
            == 160
        )
        assert "|2020|9|" in run(f"{refresh_command} 2020-09")

    def test_formatted_stream_matches_batch_output(
        self, spark, run, landed, zones, tmp_path
    ):
        run(
            f"stream formatted --landing {landed} --output {tmp_path}/formatted --checkpoint {tmp_path}/progress"
        )
        streamed_df, batch_df = (
            FormattedZone(spark, f"{root}/formatted").listings
            for root in (tmp_path, zones)
        )
        assert_same_rows(streamed_df, batch_df)

    def test_other_streams_write_expected_row_counts(
        self, spark, run, landed, zones, tmp_path
    ):
        (model_path,) = Path(zones).glob(
            "models/runs/nightly/models/linear_regression_*"
        )
        expected = {
            "distinct": 162,
            f"scores --model {model_path}": 160,
            "incidents": 8,
            "kpis": 8,
            "monitor": 1,
        }

        def run_and_count_rows(stream: str) -> int:
            stream_dir = tmp_path / stream.split()[0]
            main(
                f"stream {stream} --landing {landed} --output {stream_dir}/table --checkpoint {stream_dir}/progress".split()
            )
            return spark.read.parquet(
                f"{stream_dir}/table/scores"
                if "model" in stream
                else f"{stream_dir}/table"
            ).count()

        assert parallel_map(spark, run_and_count_rows, expected) == list(
            expected.values()
        )

    def test_update_commands_merge_listings_batch(self, spark, run, landed, tmp_path):
        common_args = f"--delivery {landed}/listings --output {tmp_path}"
        assert "|inserted|3|" in run(
            f"update places --landing {landed} {common_args}/places"
        )
        assert "|inserted|8|" in run(
            f"update facts --landing {landed} --load-no 1 {common_args}/facts"
        )
        run(f"update advertisements {common_args}/advertisements")
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/advertisements"), "property_code"
        ) == [(1,)]

    def test_reports_without_tree_training_write_output_tables(
        self, spark, landed, zones, tmp_path
    ):
        option_paths = {
            "--landing": landed,
            "--formatted": f"{zones}/formatted",
            "--star": f"{zones}/star",
            "--save-to": f"{tmp_path}/models",
        }

        def run_report(name: str) -> None:
            report_options = reports.COMMANDS[name].options.split()
            args = (
                f"{option}={path}"
                for option, path in option_paths.items()
                if option in report_options
            )
            main(["report", name, *args, f"--output={tmp_path}/reports/{name}"])

        report_names = set(reports.COMMANDS) - {
            "cross-validation",
            "backtest",
            "importances",
            "forest-tuning",
        }
        parallel_map(spark, run_report, sorted(report_names))
        assert {
            marker.parents[1].name for marker in tmp_path.glob("reports/*/*/_SUCCESS")
        } == report_names
