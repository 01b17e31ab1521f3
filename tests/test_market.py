"""Check market and data quality reports that have no SQL equivalent against brute-force results."""

import bisect
import random
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentatlas import schemas
from rentatlas.formatted.reconcile import reconciled_listings
from rentatlas.market.advertisements import CurrentListings, price_versions
from rentatlas.market.durations import days_listed
from rentatlas.market.prices import QUANTILES, approx_price_quantiles, rent_quantiles
from rentatlas.market.rent_index import monthly_rent_index
from rentatlas.market.supply import (
    estimate_advertisements_per_period,
    approx_distinct_properties,
    build_monthly_sketches,
)
from rentatlas.quality.names import name_match_suggestions, unmatched_names
from rentatlas.sources.landing import LandingTables
from rentatlas.sources.listings import get_dated_listings
from tests.brute_force import edit_distance
from tests.builders import frame, landing, make_listing
from tests.compare import collect_sorted_rows


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


class TestRentIndex:
    SCHEMA = "id_neighborhood string, year int, month int, price_by_area double"

    def test_matches_full_least_squares_fit(self, spark, data_dir):
        listings = reconciled_listings(spark, data_dir)
        valid_pdf = listings.where(
            "month BETWEEN 1 AND 12 AND price_by_area > 0"
        ).toPandas()
        neighborhood_idx = np.unique(valid_pdf.id_neighborhood, return_inverse=True)[1]
        month_idx = np.unique(
            valid_pdf.year * 12 + valid_pdf.month, return_inverse=True
        )[1]
        design_matrix = np.hstack(
            [
                np.eye(month_idx.max() + 1)[month_idx][:, 1:],
                np.eye(neighborhood_idx.max() + 1)[neighborhood_idx],
            ]
        )
        month_effects = np.linalg.lstsq(design_matrix, np.log(valid_pdf.price_by_area))[
            0
        ][: month_idx.max()]
        index = collect_sorted_rows(monthly_rent_index(listings))
        assert [row[2] for row in index] == list(np.bincount(month_idx))
        assert [row[3] for row in index] == pytest.approx(
            [100, *100 * np.exp(month_effects)], rel=1e-9
        )

    def test_links_months_by_shared_neighborhoods_without_composition_bias(self, spark):
        low_rent_rows = [("cheap", 2020, 12, 10.0), ("cheap", 2021, 1, 11.0)]
        high_rent_rows = [("dear", 2021, 1, 50.0)] * 9 + [("dear", 2021, 3, 100.0)]
        ignored_rows = [
            ("alone", 2021, 2, 7.0),
            ("cheap", 2021, 13, 5.0),
            ("cheap", 2021, 2, 0.0),
        ]
        index = collect_sorted_rows(
            monthly_rent_index(
                frame(spark, self.SCHEMA, low_rent_rows + high_rent_rows + ignored_rows)
            )
        )
        assert [row[3] for row in index] == [
            100,
            pytest.approx(110),
            None,
            pytest.approx(220),
        ]

    def test_supports_large_number_of_months(self, spark):
        rents = [(1600 + n // 12, n % 12 + 1, 10.0 + n % 7) for n in range(4_801)]
        listings = [
            (neighborhood, *period, factor * rent)
            for neighborhood, factor in (("A", 1), ("B", 3))
            for *period, rent in rents
        ]
        index = collect_sorted_rows(
            monthly_rent_index(frame(spark, self.SCHEMA, listings[:-1_000]))
        )
        assert [row[3] for row in index] == pytest.approx(
            [10 * rent for *_, rent in rents]
        )

    def test_handles_empty_and_single_month_input(self, spark):
        assert monthly_rent_index(frame(spark, self.SCHEMA, [])).collect() == []
        assert collect_sorted_rows(
            monthly_rent_index(frame(spark, self.SCHEMA, [("A", 2020, 1, 5.0)]))
        ) == [(2020, 1, 1, 100.0)]


def test_quantiles_are_observed_rents_from_same_neighborhood_and_year(
    spark, sample_dir
):
    rents = defaultdict(set)
    for row in reconciled_listings(spark, sample_dir).dropna(subset="price").collect():
        rents[row.id_neighborhood, row.year].add(row.price)
    quantiles = approx_price_quantiles(spark, sample_dir).collect()
    assert len(quantiles) == len(rents)
    assert all(
        {row[name] for name in QUANTILES} <= rents[row.id_neighborhood, row.year]
        for row in quantiles
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark):
    neighborhood = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.floor(F.log2(F.col("id"))).cast("string")
    )
    price = F.when(
        F.col("id") % 50 != 7, F.pmod(F.xxhash64("id"), F.lit(10_000)).cast("double")
    )
    columns = {"id_neighborhood": neighborhood, "year": F.lit(2020), "price": price}
    listings = spark.range(150_000, numPartitions=6).withColumns(columns)
    priced_pdf = listings.dropna().toArrow().to_pandas()
    rents = {
        name: sorted(group)
        for name, group in priced_pdf.groupby("id_neighborhood").price
    }
    result = rent_quantiles(listings).collect()
    assert {row.id_neighborhood: row.listings for row in result} == {
        name: len(group) for name, group in rents.items()
    }
    for row in result:
        group = rents[row.id_neighborhood]
        for name, probability in QUANTILES.items():
            min_rank = bisect.bisect_left(group, row[name]) + 1
            max_rank = bisect.bisect_right(group, row[name])
            tolerance = 0.002 * len(group) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(group)
                <= max_rank + tolerance
            )


class TestDistinctAdvertisements:
    def test_estimates_are_within_tolerance_per_city_and_period(self, spark, data_dir):
        codes = defaultdict(list)
        listings = get_dated_listings(LandingTables(spark, data_dir).listings)
        for city, year, month, code in listings.select(
            "municipality", "year", "month", "property_code"
        ).collect():
            for period in (
                ("month", year, month),
                ("year", year, None),
                ("all", None, None),
            ):
                codes[(city, *period)].append(code)
        result = approx_distinct_properties(spark, data_dir).collect()
        assert {row[:4]: row.listings for row in result} == {
            key: len(group) for key, group in codes.items()
        }
        assert all(
            row.properties == pytest.approx(len(set(codes[row[:4]])), rel=0.04, abs=2)
            for row in result
        )

    def test_advertisement_is_counted_once_across_months(self, spark):
        listings = spark.range(1_200_000).select(
            (F.col("id") % 400_009).alias("property_code"),
            F.lit("Northam").alias("municipality"),
            F.format_string("2020_%d_x", F.col("id") % 12 + 1).alias("folder"),
        )
        overall = (
            estimate_advertisements_per_period(build_monthly_sketches(listings))
            .where("time_level = 'all'")
            .first()
        )
        assert overall.properties == pytest.approx(400_009, rel=0.04)


def test_late_arriving_snapshot_does_not_overwrite_current_state(spark, tmp_path):
    latest_snapshot = {"folder": "2020_09_03_portal", "landed_at": datetime(2020, 9, 3)}
    batches = [
        [
            make_listing(price=None, **latest_snapshot),
            make_listing(price=900.0, neighborhood=None, **latest_snapshot),
        ],
        [
            make_listing(
                price=5000.0, folder="2020_01_02_retry", landed_at=datetime(2021, 1, 1)
            )
        ],
        [
            make_listing(price=900.0, neighborhood="Birch", **latest_snapshot),
            make_listing(property_code=2, folder="tmp_upload"),
        ],
    ]
    for trial in range(2):
        current_listings = CurrentListings(spark, f"{tmp_path}/{trial}")
        for batch in (
            random.Random(trial).sample(batches, 3) + batches[trial : trial + 1]
        ):
            current_listings.merge(frame(spark, schemas.LISTINGS, batch))
        assert collect_sorted_rows(current_listings.read()) == [
            (1, date(2020, 1, 2), date(2020, 9, 3), 900.0, "Birch")
        ]


def test_reverting_to_previous_price_creates_new_version(spark):
    daily_prices = [
        (1, 900.0),
        (1, 800.0),
        (8, None),
        (15, 900.0),
        (22, 850.0),
        (29, 900.0),
    ]
    listings = frame(
        spark,
        schemas.LISTINGS,
        [
            make_listing(folder=f"2020_1_{day}_x", price=price)
            for day, price in daily_prices
        ],
    )
    assert collect_sorted_rows(price_versions(listings)) == [
        (1, 1, date(2020, 1, 1), date(2020, 1, 22), 900.0, 2),
        (1, 2, date(2020, 1, 22), date(2020, 1, 29), 850.0, 1),
        (1, 3, date(2020, 1, 29), None, 900.0, 1),
    ]


def test_days_listed_treats_active_advertisements_as_censored(spark):
    def make_snapshots(code, *days, neighborhood="Alder"):
        return [
            make_listing(
                property_code=code,
                folder=f"2020_{day}_portal",
                neighborhood=neighborhood,
            )
            for day in days
        ]

    misdated = [make_listing(property_code=9, folder="2031_1_2_portal")]
    renamed = make_snapshots(2, "1_9", neighborhood="Birch") + make_snapshots(
        1, "1_9", neighborhood="unknown"
    )
    delisted = (
        make_snapshots(1, "1_2", "1_9")
        + make_snapshots(2, "1_2", "2_6")
        + make_snapshots(3, "1_2", "1_2", "2_13")
    )
    active = (
        make_snapshots(4, "3_5")
        + make_snapshots(5, "3_5")
        + make_snapshots(6, "3_5")
        + make_snapshots(7, "3_5", neighborhood="Birch")
    )
    tables = landing(
        spark,
        delisted
        + active
        + misdated
        + renamed
        + make_snapshots(8, "1_2", neighborhood="unknown"),
    )
    expected = [("A", 6, 3, 35, pytest.approx(2 / 3)), ("B", 1, 0, None, 1.0)]
    assert (
        collect_sorted_rows(days_listed(tables.listings, tables.rent_lookup))
        == expected
    )


def test_suggests_closest_lookup_name_by_edit_distance(spark, data_dir):
    tables = LandingTables(spark, data_dir)
    rent_lookup = collect_sorted_rows(tables.rent_lookup, "ne", "_id")
    income_lookup = collect_sorted_rows(tables.income_lookup, "neighborhood", "_id")

    def find_closest_match(source, raw_name):
        normalized_name = raw_name.strip(" ").lower()
        lookup = rent_lookup if source == "listings" else income_lookup
        entries = [
            (name.strip(" ").lower(), name, neighborhood_id)
            for name, neighborhood_id in lookup
            if name is not None
        ]
        entries = [
            entry for entry in entries if abs(len(entry[0]) - len(normalized_name)) <= 2
        ]
        candidates = [
            (edit_distance(normalized_name, key), name, neighborhood_id)
            for key, name, neighborhood_id in entries
        ]
        edits, name, neighborhood_id = min(candidates, default=(3, None, None))
        return (name, neighborhood_id, edits) if edits <= 2 else (None, None, None)

    unmatched = [
        row
        for row in collect_sorted_rows(unmatched_names(spark, data_dir))
        if row[1] is not None
    ]
    assert collect_sorted_rows(name_match_suggestions(spark, data_dir)) == [
        (*row, *find_closest_match(*row[:2])) for row in unmatched
    ]
