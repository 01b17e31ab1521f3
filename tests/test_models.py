import math
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from rentatlas.functions.text import truncated_decimal
from rentatlas.models import export, registry, scoring
from rentatlas.models.baselines import baseline_price_metrics, model_metrics_history
from rentatlas.models.dataset import materialise_dataset
from rentatlas.models.drift import MONITORED_NUMERIC_COLUMNS, feature_drift, input_drift
from rentatlas.models.features import (
    FeatureEncoder,
    floor_imputation,
    find_incomplete_rows,
)
from rentatlas.models.floors import FloorImputer
from rentatlas.models.regressors import (
    BOOSTED_TREES,
    DECISION_TREE,
    LINEAR,
    RANDOM_FOREST,
    RentModel,
    fit_model,
    build_random_forest,
    get_default_regressors,
    training_set,
)
from rentatlas.models.split import store_split, train_test_split, with_split
from rentatlas.operators import ranks
from rentatlas.schemas import MODEL_DATASET
from tests.builders import make_dataset_row, frame
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def dataset(spark, sample_dir):
    return materialise_dataset(spark, sample_dir)


@pytest.fixture(scope="module")
def usable_rows(spark, sample_dir):
    return floor_imputation(spark, sample_dir).where("usable").collect()


def rows(spark, *row_overrides):
    return frame(
        spark,
        MODEL_DATASET,
        [make_dataset_row(**overrides) for overrides in row_overrides],
    )


def r2(scored_rows) -> float:
    prices, predictions = np.array(
        [(row.price, row.prediction) for row in scored_rows]
    ).T
    return 1 - np.mean((prices - predictions) ** 2) / prices.var()


def filter_split(scored_rows, split_name):
    return [row for row in scored_rows if row.split == split_name]


class TestSplit:
    def test_split_preserves_rows_with_expected_train_ratio(
        self, spark, sample_dir, dataset
    ):
        split_df = train_test_split(spark, sample_dir)
        assert_same_rows(split_df.drop("split"), dataset)
        yearly_counts = split_df.groupBy("year").agg(
            F.count("*").alias("n"),
            F.count_if(F.col("split") == "train").alias("train"),
        )
        for row in yearly_counts.collect():
            assert abs(row.train - 0.7 * row.n) <= 2.5 * math.sqrt(row.n)

    def test_split_depends_on_seed_not_partitioning(self, dataset):
        assert_same_rows(
            with_split(dataset.repartition(7), seed=1), with_split(dataset, seed=1)
        )
        assert (
            with_split(dataset, seed=1).exceptAll(with_split(dataset, seed=2)).count()
            > 0
        )

    def test_split_is_written_once_per_run(self, dataset, tmp_path):
        original_files = store_split(dataset, str(tmp_path), "run").inputFiles()
        assert sorted(
            store_split(dataset.limit(1), str(tmp_path), "run").inputFiles()
        ) == sorted(original_files)


class TestFeatures:
    def test_imputes_floor_by_neighborhood_with_global_fallback(self, spark):
        train_rows = [
            ("A", 2.0),
            ("A", 3.0),
            ("B", -1.0),
            ("B", -2.0),
            ("C", None),
            ("E", 9.0),
        ]
        imputer = FloorImputer.fit(
            rows(
                spark,
                *(
                    {"id_neighborhood": neighborhood, "floor": floor}
                    for neighborhood, floor in train_rows
                ),
            )
        )
        test_rows = [
            ("A", None),
            ("A", 4.5),
            ("B", None),
            ("B", -0.5),
            ("C", None),
            ("D", None),
        ]
        imputed_df = imputer.fill(
            rows(
                spark,
                *(
                    {"id_neighborhood": neighborhood, "floor": floor}
                    for neighborhood, floor in test_rows
                ),
            )
        )
        assert collect_sorted_rows(
            imputed_df, "id_neighborhood", "filled_floor", "floor_source"
        ) == [
            ("A", 3, "neighborhood"),
            ("A", 4, "given"),
            ("B", -2, "neighborhood"),
            ("B", 0, "given"),
            ("C", 2, "overall"),
            ("D", 2, "overall"),
        ]

    def test_incomplete_rows_list_missing_columns(self, spark):
        input_df = rows(
            spark,
            {},
            {"price": None, "distance": "far"},
            {"floor": None, "status": None},
        )
        incomplete_df = find_incomplete_rows(
            input_df, FloorImputer.fit(input_df.limit(0))
        )
        assert collect_sorted_rows(incomplete_df, "missing") == [
            (["floor"],),
            (["price", "distance"],),
        ]

    def test_null_and_unseen_categories_encode_as_zeros(self, spark):
        train_df = rows(
            spark,
            *(
                {"district": district, "status": None}
                for district in ("", "Hill", "Hill", None)
            ),
        )
        encoder, usable_count = FeatureEncoder.fit(train_df, numeric=["size"])
        assert usable_count == 4
        assert encoder.widths == {"district": 2, "neighborhood": 1, "property_type": 1}
        assert collect_sorted_rows(encoder.indexes.frame) == [
            ("district", 0, "Hill"),
            ("district", 1, ""),
            ("neighborhood", 0, "Alder"),
            ("property_type", 0, "flat"),
        ]
        encoded_df = encoder.encode(
            rows(spark, {"district": ""}, {"district": "New", "neighborhood": None})
        )
        vectors = sorted(
            row.features.toArray().tolist() for row in encoded_df.collect()
        )
        assert vectors == [[0, 0, 0, 1, 50], [0, 1, 1, 1, 50]]

    def test_high_cardinality_encoding_with_partitioned_ranking_and_shuffle_join(
        self, spark, no_broadcasts, monkeypatch
    ):
        monkeypatch.setattr(ranks, "ROWS_FOR_ONE_TASK", 10)
        names = [f"{i:03d}" for i in range(300)]
        train_df = rows(
            spark, *({"district": name, "rooms": 0} for name in [*names, "150", None])
        )
        encoder, _ = FeatureEncoder.fit(train_df)
        encoded_rows = encoder.non_zero_entries(
            encoder.encode(train_df), "district", "features"
        ).collect()
        expected_order = ["150", *names[:150], *names[151:], None]
        assert {row.district: row.slots[0] for row in encoded_rows} == {
            name: index for index, name in enumerate(expected_order)
        }
        assert all(
            row.features == Vectors.sparse(row.width, row.slots, row.entries)
            for row in encoded_rows
        )


class TestDrift:
    def test_drift_is_total_variation_distance(self, spark):
        baseline_rows = [{"size": 40.0}, {"size": 60.0}]
        current_rows = [
            {"size": 40.0, "status": None},
            {"size": 900.0, "distance": "far"},
            {"size": None},
            {"size": 60.0},
        ]
        dataset = rows(
            spark,
            *baseline_rows,
            *(
                overrides | {"year": 2021, "district": "New"}
                for overrides in current_rows
            ),
        )
        drifted_df = input_drift(dataset).where("drift > 0")
        expected = [
            ("distance", 4, 0.25),
            ("district", 4, 1.0),
            ("size", 4, 0.5),
            ("status", 4, 0.25),
        ]
        assert (
            collect_sorted_rows(drifted_df, "input_name", "listings", "drift")
            == expected
        )

    def test_matches_pandas_reference_on_edge_cases(self, spark, awkward_dir):
        dataset = materialise_dataset(spark, awkward_dir)
        pdf = dataset.withColumn(
            "distance", truncated_decimal(F.col("distance"))
        ).toPandas()
        baseline_pdf = pdf[pdf.year <= 2020]

        def compute_distribution(subset_pdf, column):
            values = subset_pdf[column]
            if column in MONITORED_NUMERIC_COLUMNS:
                values = (
                    2
                    * (values - baseline_pdf[column].mean())
                    / baseline_pdf[column].std(ddof=0)
                ).round().clip(-6, 6) + 0.0
            return values.astype(str).value_counts(normalize=True)

        result = feature_drift(spark, awkward_dir).collect()
        assert len(result) == pdf[pdf.year > 2020].month.nunique() * (
            4 + len(MONITORED_NUMERIC_COLUMNS)
        )
        for row in result:
            month_pdf = pdf[(pdf.year == row.year) & (pdf.month == row.month)]
            difference = compute_distribution(month_pdf, row.input_name).sub(
                compute_distribution(baseline_pdf, row.input_name), fill_value=0
            )
            assert (row.listings, row.drift) == (
                len(month_pdf),
                pytest.approx(difference.abs().sum() / 2),
            )

    def test_drift_is_maximal_without_training_rows(self, spark):
        assert {
            row.drift for row in input_drift(rows(spark, {"year": 2021})).collect()
        } == {1.0}


class TestLinearModel:
    def test_recovers_linear_relationship_when_other_features_are_constant_or_null(
        self, spark
    ):
        null_categories = dict.fromkeys(
            ["district", "neighborhood", "property_type", "status"]
        )
        points = [
            {"size": float(size), "price": 100.0 + 12 * size, "rfd": 83.9}
            for size in range(30, 90)
        ]
        train_df = rows(spark, *(point | null_categories for point in points))
        model = fit_model(train_df, get_default_regressors()[LINEAR])
        extrapolated_row = model.score(
            rows(spark, {"size": 200.0, "rfd": 83.9})
        ).first()
        assert extrapolated_row.prediction == pytest.approx(2500, rel=1e-4)

    def test_squared_error_matches_least_squares_solution(self, dataset):
        with training_set(dataset) as training_data:
            model = training_data.fit(get_default_regressors()[LINEAR])
            vectors = training_data.vectors.collect()
        features = np.array([row.features.toArray() for row in vectors])
        prices = np.array([row.price for row in vectors])
        centred = features - features.mean(axis=0)
        ols_predictions = (
            centred @ np.linalg.lstsq(centred, prices - prices.mean())[0]
            + prices.mean()
        )
        predictions = (
            features @ model.regressor.coefficients.toArray()
            + model.regressor.intercept
        )
        assert np.sum((predictions - prices) ** 2) == pytest.approx(
            np.sum((ols_predictions - prices) ** 2), rel=1e-6
        )

    @pytest.mark.parametrize("missing", ["price", "floor"])
    def test_fit_raises_without_usable_training_rows(self, spark, missing):
        with pytest.raises(ValueError, match="no training row"):
            fit_model(rows(spark, {missing: None}), get_default_regressors()[LINEAR])


@pytest.mark.parametrize(
    "query, model_type, kind",
    [
        (scoring.price_linear_regression, LINEAR, "LinearRegressionModel"),
        (scoring.price_decision_tree, DECISION_TREE, "DecisionTreeRegressionModel"),
        (scoring.price_random_forest, RANDOM_FOREST, "RandomForestRegressionModel"),
        (scoring.price_boosted_trees, BOOSTED_TREES, "GBTRegressionModel"),
    ],
)
def test_model_is_accurate_on_test_split_and_reproducible_after_reload(
    spark,
    sample_dir,
    dataset,
    usable_rows,
    tmp_path,
    monkeypatch,
    query,
    model_type,
    kind,
):
    monkeypatch.setattr(scoring, "scratch_folder", lambda *_: str(tmp_path))
    result = query(spark, sample_dir)
    assert result.columns == [*dataset.columns, "split", "prediction"]
    scored_rows = result.collect()
    assert len(scored_rows) == len(usable_rows)
    assert r2(filter_split(scored_rows, "test")) > 0.7

    (model_path,) = tmp_path.glob(f"{model_type}_2*")
    assert (model_path / kind).is_dir()
    rescored_df = RentModel.load(spark, str(model_path)).score(with_split(dataset))
    assert_same_rows(rescored_df.where("usable").drop("usable"), result)

    if model_type == DECISION_TREE:
        prices_by_leaf = defaultdict(list)
        for row in filter_split(scored_rows, "train"):
            prices_by_leaf[row.prediction].append(row.price)
        assert {row.prediction for row in scored_rows} == set(prices_by_leaf) and len(
            prices_by_leaf
        ) <= 32
        assert all(
            prediction == pytest.approx(np.mean(prices))
            for prediction, prices in prices_by_leaf.items()
        )


def test_random_forest_is_independent_of_row_order_and_partitioning(dataset):
    train_dfs = (dataset, dataset.orderBy("price").repartition(5))
    original_model, repartitioned_model = (
        fit_model(train_df, build_random_forest(trees=3)) for train_df in train_dfs
    )
    assert_same_rows(original_model.score(dataset), repartitioned_model.score(dataset))


def test_fair_rent_prediction_does_not_leak_asking_price(spark, tmp_path):
    rng = random.Random(5)
    samples = [
        (float(size), rng.uniform(18, 22)) for size in range(30, 130) for _ in range(3)
    ]
    listings = rows(
        spark,
        *(
            {"size": size, "price_by_area": rate, "price": size * rate}
            for size, rate in samples
        ),
    )
    scored_rows = scoring.fair_rents(listings, str(tmp_path)).collect()
    assert len({(row["size"], row.prediction) for row in scored_rows}) == 100
    assert r2(filter_split(scored_rows, "test")) > 0.9
    assert all(
        row.price_ratio == pytest.approx(row.price / row.prediction)
        for row in scored_rows
    )


def test_estimates_fair_rent_for_all_usable_rows(
    spark, sample_dir, dataset, usable_rows
):
    estimates = scoring.fair_rent_estimates(spark, sample_dir)
    assert estimates.columns == [*dataset.columns, "split", "prediction", "price_ratio"]
    assert estimates.dropna(subset="prediction").count() == len(usable_rows)


def test_no_estimates_or_exported_models_without_usable_rows(spark, tmp_path):
    assert (
        scoring.fair_rents(rows(spark, {"price": None}), str(tmp_path)).collect() == []
    )
    assert (
        export.export_models(rows(spark, {"price": None}), str(tmp_path)).model_paths
        == {}
    )


def test_exported_models_are_standard_pipelines_that_score_saved_splits(
    spark, sample_dir, usable_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(export, "scratch_folder", lambda *_: str(tmp_path))
    scored_pdf = export.standalone_models_export(spark, sample_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    errors = test_pdf.filter(like="_prediction").sub(test_pdf.price, axis=0)
    assert (
        len(scored_pdf) == len(usable_rows)
        and list((errors**2).mean() < 0.3 * test_pdf.price.var()) == [True] * 4
    )

    (splits_path,), (model_path,) = tmp_path.glob("sets_*"), tmp_path.glob(
        f"{LINEAR}_2*"
    )
    model = PipelineModel.load(str(model_path))
    assert all(
        type(stage).__module__.startswith("pyspark.ml.") for stage in model.stages
    )
    invalid_categories = {
        "district": F.lit("never seen"),
        "neighborhood": F.lit(""),
        "status": F.lit(None).cast("string"),
    }
    predictions = model.transform(
        spark.read.parquet(f"{splits_path}/split=test").withColumns(invalid_categories)
    ).select("prediction")
    assert np.isfinite(predictions.collect()).sum() == len(test_pdf)


def test_saved_model_reproduces_predictions_on_out_of_time_rows(
    spark, sample_dir, dataset, usable_rows
):
    scored_df = scoring.saved_model_scoring(spark, sample_dir)
    assert_same_rows(scored_df.select(dataset.columns), dataset.where("year > 2020"))
    scored_rows = scored_df.collect()
    assert all(row.prediction == row.prediction_before_save for row in scored_rows)
    assert all(row.scored == (row.prediction is not None) for row in scored_rows)
    assert sum(row.scored for row in scored_rows) == sum(
        row.year > 2020 for row in usable_rows
    )
    assert r2(row for row in scored_rows if row.scored) > 0.7


def test_metrics_history_records_each_run_once_in_order(spark, sample_dir):
    history = model_metrics_history(spark, sample_dir)
    assert [
        run_no
        for _, run_no in collect_sorted_rows(history, "timestamp_column", "run_no")
    ] == [1, 1, 2, 2]
    assert history.select("timestamp_column").distinct().count() == 2
    full_run_metrics = history.where("run_no = 2").drop("run_no", "timestamp_column")
    assert_same_rows(full_run_metrics, baseline_price_metrics(spark, sample_dir))
