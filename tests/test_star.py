import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rentatlas.formatted.summary import summarise
from rentatlas.star.build import StarSchema
from rentatlas.star.dashboard import drill_down_cube, export_dashboard
from rentatlas.star.tables import INCOME, PLACE, PRICE_INCIDENTS, TABLETIME
from rentatlas.star.upserts import PlaceDimension, PriceFact
from tests.builders import inject_failure, formatted, make_formatted_row, frame
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def star(spark):
    listings = [
        make_formatted_row(price=100.0, incidents=2),
        make_formatted_row(price=300.0, incidents=4, district="Hill"),
        make_formatted_row(price=None, incidents=6, district=None),
        make_formatted_row(year=2021, month=1),
        make_formatted_row(year=202, month=11),
        make_formatted_row(id_neighborhood="L", neighborhood="x" * 101, month=13),
    ]
    income_keys = [("A", 2016), ("A", 2016), ("A", None), ("A", 2015), ("L", 2017)]
    income = [
        {"id_neighborhood": neighborhood_id, "year": year, "rfd": 80.0}
        for neighborhood_id, year in income_keys
    ]
    return StarSchema.of(formatted(spark, listings, income))


def test_dimensions_are_deduplicated_by_key(star):
    assert collect_sorted_rows(star.table(PLACE)) == [
        ("A", "Alder", "Harbour", "Northam")
    ]
    expected_months = [
        ("202013", 13, None, 2020),
        ("20208", 8, "aug", 2020),
        ("20211", 1, "jan", 2021),
    ]
    assert collect_sorted_rows(star.table(TABLETIME)) == expected_months


def test_facts_average_across_place_name_variants(star):
    assert collect_sorted_rows(
        star.table(PRICE_INCIDENTS).where("year_id = 2020"), "price", "incidents"
    ) == [(200.0, 4.0)]
    assert collect_sorted_rows(star.table(INCOME), "year_id") == [
        (None,),
        (2020,),
        (2020,),
    ]


def test_place_rejection_cascades_to_facts(star):
    assert collect_sorted_rows(
        star.rejects(), "table_name", "reason", "year_id", "neighborhood_id"
    ) == [
        ("income", "no_place", 2021, "L"),
        ("income", "no_year", 2015, "A"),
        ("place", "duplicate_key", None, "A"),
        ("place", "duplicate_key", None, "A"),
        ("place", "too_long", None, "L"),
        ("price_incidents", "no_place", 2020, "L"),
        ("tabletime", "duplicate_key", 202, None),
    ]


def test_dashboard_export_overwrites_previous_export(spark, star, tmp_path):
    assert collect_sorted_rows(
        export_dashboard(star, str(tmp_path)), "year_id", "rfd"
    ) == [(202, None), (2020, 80.0), (2021, None)]
    empty_star = StarSchema.of(formatted(spark))
    assert (
        export_dashboard(empty_star, str(tmp_path)).collect()
        == drill_down_cube(empty_star).collect()
        == []
    )


def test_place_upsert_is_atomic_and_idempotent(spark, tmp_path):
    dimension = PlaceDimension(spark, str(tmp_path))
    dimension.merge(
        frame(
            spark,
            PLACE.schema,
            [("A", "a", "d", "c"), ("B", None, None, None), ("C", "c", "d", "c")],
        )
    )
    incoming_df = frame(
        spark,
        PLACE.schema,
        [("A", "a", None, "c"), ("B", None, None, None), ("D", None, None, None)],
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        dimension.merge(inject_failure(incoming_df))
    assert dimension.read().count() == 3
    dimension.merge(incoming_df)
    merged_rows = collect_sorted_rows(
        dimension.read(), "neighborhood_id", "district_name", "outcome"
    )
    assert merged_rows == [
        ("A", None, "updated"),
        ("B", None, "unchanged"),
        ("C", "d", "kept"),
        ("D", None, "inserted"),
    ]
    dimension.merge(incoming_df)
    assert collect_sorted_rows(
        dimension.read(), "neighborhood_id", "district_name"
    ) == [row[:2] for row in merged_rows]


def test_retried_fact_upsert_does_not_double_count_listings(spark, tmp_path):
    fact = PriceFact(spark, str(tmp_path))
    first_batch = [
        make_formatted_row(price=100.0),
        make_formatted_row(price=200.0),
        make_formatted_row(month=7, price=None),
    ]
    second_batch = [make_formatted_row(price=600.0), make_formatted_row(month=9)]
    fact.merge(summarise(formatted(spark, first_batch).listings), "first")
    for _ in range(2):
        fact.merge(summarise(formatted(spark, second_batch).listings), "second")
    assert collect_sorted_rows(
        fact.read(), "yearmonth", "price", "listings", "outcome"
    ) == [
        ("20207", None, 1, "kept"),
        ("20208", 300.0, 3, "updated"),
        ("20209", 1000.0, 1, "inserted"),
    ]
