import math
from datetime import date

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from rentatlas.functions.geo import great_circle_metres
from rentatlas.functions.periods import (
    folder_month,
    folder_year,
    is_dated,
    month_name,
    snapshot_date,
    yearmonth,
)
from rentatlas.functions.recode import flag, floor_level, listing_year_of_income, remap
from rentatlas.functions.stats import (
    RunningMeans,
    correlation,
    regression_metrics,
    sum_or_zero,
)
from rentatlas.functions.text import (
    empty_to_null,
    plain_decimal,
    truncated_decimal,
    without_apostrophes,
)
from tests.builders import frame


def assert_maps(spark, transform, expected: dict, input_type: str = "string") -> None:
    df = frame(
        spark, f"value {input_type}", [(value,) for value in expected]
    ).repartition(1)
    assert dict(df.select("value", transform(F.col("value"))).collect()) == expected


INVALID_DECIMALS = dict.fromkeys(
    [
        "",
        " ",
        "far",
        "1,2",
        "1e3",
        "NaN",
        "3.",
        ".5",
        "2d",
        "7\n",
        "\t7",
        "٣",
        "1234567890",
        None,
    ]
)


def test_plain_decimal_parses_valid_input_and_returns_null_otherwise(spark):
    assert_maps(
        spark,
        plain_decimal,
        {"08": 8.0, " 4 ": 4.0, "+2.5": 2.5, "-0.5": -0.5} | INVALID_DECIMALS,
    )


def test_truncated_decimal_rounds_toward_zero_without_float_error(spark):
    valid_decimals = {
        "3.0": 3,
        " 640.7 ": 640,
        "-1.9": -1,
        "-0.5": 0,
        "0." + "9" * 30: 0,
        "999999999": 999_999_999,
    }
    assert_maps(spark, truncated_decimal, valid_decimals | INVALID_DECIMALS)


def test_floor_levels(spark):
    levels = {
        "1": 3,
        "-1": -1,
        "0": 0,
        "bj": 0,
        "en": 1,
        "st": 2,
        "2.5": 4.5,
        " 3": 5,
        "-0.5": -0.5,
    }
    assert_maps(
        spark, floor_level, levels | dict.fromkeys(["ss", "BJ", "en ", "", None])
    )


def test_income_years_map_to_listing_years_and_unmapped_years_are_unchanged(spark):
    assert_maps(
        spark,
        listing_year_of_income,
        {2015: 2015, 2016: 2020, 2017: 2021, 2020: 2020, None: None},
        "int",
    )


def test_remap_replaces_each_value_once(spark):
    assert_maps(
        spark, lambda value: remap(value, {1: 2, 2: 1}), {1: 2, 2: 1, 3: 3}, "int"
    )


def test_flag_treats_null_as_false(spark):
    assert_maps(spark, flag, {True: 1, False: 0, None: 0}, "boolean")


def test_text_cleaning(spark):
    assert_maps(spark, empty_to_null, {"": None, " ": " ", "a": "a", None: None})
    assert_maps(
        spark, without_apostrophes, {"d'en l'Om": "den lOm", "d’Om": "d’Om", None: None}
    )


def test_parses_year_and_month_from_folder_name(spark):
    def parse_period(folder):
        return F.when(
            is_dated(folder), F.array(folder_year(folder), folder_month(folder))
        )

    dated_folders = {
        "2020_08_06_portal": [2020, 8],
        "2021_9_x": [2021, 9],
        "2020_13_": [2020, 13],
        "2021_00_15_x": [2021, 0],
    }
    assert_maps(
        spark,
        parse_period,
        dated_folders
        | dict.fromkeys(["tmp_upload", "backup_2021_03", "2021_03", "2021_123_x", ""]),
    )


def test_snapshot_date_parses_only_valid_dates(spark):
    valid_dates = {
        "2020_02_29_x": date(2020, 2, 29),
        "2021_9_3_portal": date(2021, 9, 3),
    }
    invalid_dates = dict.fromkeys(
        ["2021_02_29_x", "2020_13_01_x", "2020_08_06", "2020_8_x", "x"]
    )
    assert_maps(spark, snapshot_date, valid_dates | invalid_dates)


def test_month_names_and_keys(spark):
    assert_maps(
        spark,
        month_name,
        {1: "jan", 8: "aug", 12: "dec", 0: None, 13: None, -1: None, None: None},
        "int",
    )
    assert_maps(
        spark,
        lambda month: yearmonth(F.lit(2020), month),
        {8: "20208", 11: "202011", None: None},
        "int",
    )


def test_regression_metrics_match_spark_ml(spark):
    pairs = [(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (99.0, None), (None, 5.0)]
    predictions_df = frame(spark, "label double, prediction double", pairs)
    metrics = predictions_df.agg(
        *regression_metrics(F.col("label"), F.col("prediction"))
    ).first()
    assert tuple(metrics) == pytest.approx((3, 0.915, math.sqrt(17 / 3), 7 / 3))
    for name in ("r2", "rmse", "mae"):
        assert metrics[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(predictions_df.dropna())
        )


def test_degenerate_groups_return_null_instead_of_raising(spark):
    a, b = F.col("a"), F.col("b")
    constant_df = frame(
        spark, "a double, b double", [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (7.0, None)]
    )
    assert constant_df.agg(correlation(a, b), regression_metrics(a, b)[1]).first() == (
        None,
        None,
    )
    assert constant_df.limit(0).agg(
        sum_or_zero(a), *regression_metrics(a, b)
    ).first() == (0, 0, None, None, None)


def test_merged_running_means_are_weighted_by_count(spark):
    means = RunningMeans("price", "size")
    df = frame(
        spark,
        "load int, price double, size double",
        [(1, 1.0, None), (1, 2.0, None), (2, 6.0, None)],
    )
    merged = (
        df.groupBy("load")
        .agg(*means.start())
        .agg(*means.merge())
        .withColumns(means.means())
        .first()
    )
    assert (merged.price, merged["size"]) == (3.0, None)


def test_great_circle_distance_across_the_antimeridian(spark):
    metres = great_circle_metres(*map(F.lit, (0.0, 179.5, 0.0, -179.5)))
    assert spark.range(1).select(metres).first()[0] == pytest.approx(
        6_371_000 * math.pi / 180
    )
