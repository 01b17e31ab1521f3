"""Check physical plan properties that matter at scale but are not apparent on small datasets."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from rentatlas.formatted.reconcile import reconciled_incidents
from rentatlas.formatted.zone import (
    FormattedView,
    FormattedZone,
    count_place_listings,
    formatted_listings,
)
from rentatlas.market.advertisements import current_listings_upsert
from rentatlas.market.supply import same_dwelling_groups
from rentatlas.models.baselines import model_metrics_history
from rentatlas.models.dataset import model_dataset


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def parse_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_listing_columns(plan: str) -> set[str]:
    (schema,) = [
        schema
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        if "folder:" in schema
    ]
    return {field.split(":")[0] for field in schema.split(",")}


def test_formatted_listings_use_one_broadcast_join_and_no_shuffle(
    spark, sample_dir, capsys
):
    plan = get_query_plan(formatted_listings(spark, sample_dir), capsys)
    assert [
        name
        for name in parse_plan_operators(plan)
        if "Join" in name or name == "Exchange"
    ] == ["BroadcastHashJoin"]
    assert not get_scanned_listing_columns(plan) & {"description", "address", "parking"}


def test_model_dataset_shuffles_once_after_map_side_deduplication(
    spark, sample_dir, capsys
):
    operators = parse_plan_operators(
        get_query_plan(model_dataset(spark, sample_dir), capsys)
    )
    assert (
        operators.count("Exchange") == 1
        and operators[operators.index("Exchange") - 1] == "HashAggregate"
    )


def test_incidents_are_aggregated_before_shuffle_or_join(spark, sample_dir, capsys):
    operators = parse_plan_operators(
        get_query_plan(reconciled_incidents(spark, sample_dir), capsys)
    )
    assert operators[:3] == ["Scan", "HashAggregate", "Exchange"]


def test_kpis_prune_listing_columns_and_aggregate_before_joins(
    spark, sample_dir, capsys
):
    plan = get_query_plan(FormattedView.of_tables(spark, sample_dir).summary, capsys)
    place_columns = {"neighborhood", "district", "municipality"}
    value_columns = {"latitude", "longitude", "price"}
    assert get_scanned_listing_columns(plan) == {
        "folder",
        *place_columns,
        *value_columns,
    }
    assert parse_plan_operators(plan)[:5] == [
        "Scan",
        "Filter",
        "Project",
        "HashAggregate",
        "Exchange",
    ]


def test_listing_count_prunes_partitions_and_pushes_down_neighborhood_filter(
    spark, sample_dir, tmp_path, capsys
):
    zone = FormattedZone(spark, str(tmp_path))
    zone.listings_table.write(formatted_listings(spark, sample_dir))
    plan = get_query_plan(
        count_place_listings(zone.listings, "A", 2020, ["20208"]), capsys
    )
    assert re.search(r"PartitionFilters: .*year.*month", plan)
    assert "EqualTo(id_neighborhood,A)" in plan


@pytest.fixture
def scans_of(spark, sample_dir, capsys, monkeypatch):
    """Return a function that runs a query and lists the file scans for its result, Parquet writes and checkpoints."""

    def collect_file_scans(query) -> list[str]:
        captured_dfs, df_class = [], type(spark.range(0))
        original_parquet = DataFrameWriter.parquet
        original_checkpoint = df_class.checkpoint
        monkeypatch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: captured_dfs.append(writer._df)
            or original_parquet(writer, path),
        )
        monkeypatch.setattr(
            df_class,
            "checkpoint",
            lambda df: captured_dfs.append(df.select("*")) or original_checkpoint(df),
        )
        result = query(spark, sample_dir)
        return [
            section
            for df in [*captured_dfs, result]
            for section in get_query_plan(df, capsys).split("\n\n")
            if "Location" in section
        ]

    return collect_file_scans


@pytest.mark.parametrize("query", [same_dwelling_groups, model_metrics_history])
def test_listings_are_scanned_once(scans_of, query):
    assert sum("/listings.parquet" in scan for scan in scans_of(query)) == 1


def test_upsert_pushes_down_landed_at_filter_for_each_batch(scans_of):
    listing_scans = [
        scan
        for scan in scans_of(current_listings_upsert)
        if "/listings.parquet" in scan
    ]
    assert len(listing_scans) > 1 and all(
        re.search(r"PushedFilters: .*Than\w*\(landed_at", scan)
        for scan in listing_scans
    )
