import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import functions as F

from rentatlas.concurrency import session_setting
from rentatlas.models import histograms, least_squares, trees
from rentatlas.models.export import export_models
from rentatlas.models.features import FeatureEncoder, is_complete_row
from rentatlas.models.regressors import (
    DENSE_BINS_SETTING,
    LINEAR,
    RentModel,
    fit_model,
    learner,
    build_random_forest,
    get_default_regressors,
    training_set,
)
from rentatlas.schemas import MODEL_DATASET
from tests.builders import make_dataset_row, frame, settings
from tests.compare import assert_same_rows

NUM_ROWS = 3_000


@pytest.fixture(scope="module")
def market(spark):
    """Generate listings whose rent is size times price per area, with offsets for a few of 300 neighbourhoods."""
    rng, listings = random.Random(3), []
    for _ in range(NUM_ROWS):
        place_id = rng.choice([0, 1, None, rng.randrange(300)])
        size = rng.uniform(30, 130)
        rate = rng.uniform(10, 20)
        price = (
            size * rate
            + {0: 900, 1: -200, None: 300}.get(place_id, 0)
            + rng.gauss(0, 20)
        )
        neighborhood = None if place_id is None else f"place {place_id}"
        listings.append(
            make_dataset_row(
                neighborhood=neighborhood, size=size, price_by_area=rate, price=price
            )
        )
    return frame(spark, MODEL_DATASET, listings)


@pytest.fixture(scope="module")
def prepared(spark, market):
    with (
        settings(spark, {DENSE_BINS_SETTING: "0"}),
        training_set(market) as training_data,
    ):
        yield training_data


def collect_predictions(model, features_df) -> np.ndarray:
    return np.array(
        sorted(model.transform(features_df).select("price", "prediction").collect())
    )[:, 1]


def test_cached_rows_store_one_bin_per_input_column_not_per_encoded_feature(prepared):
    blocks = prepared.learner.binned.blocks.collect()
    assert (
        prepared.encoder.widths["neighborhood"] > 250 and not prepared.vectors.is_cached
    )
    assert sum(len(labels) for _, labels, _ in blocks) == NUM_ROWS
    assert sum(array.nbytes for block in blocks for array in block) == 48 * NUM_ROWS


@pytest.mark.parametrize(
    "kind, options",
    [
        (DecisionTreeRegressor, {"maxDepth": 5}),
        (DecisionTreeRegressor, {"maxDepth": 0}),
        (GBTRegressor, {"maxDepth": 2, "maxIter": 7, "stepSize": 0.1}),
        (
            RandomForestRegressor,
            {
                "maxDepth": 3,
                "numTrees": 2,
                "bootstrap": False,
                "featureSubsetStrategy": "all",
            },
        ),
    ],
)
def test_binned_tree_models_match_spark_ml(prepared, monkeypatch, kind, options):
    regressor = kind(labelCol="price", seed=1, **options)
    expected = regressor.fit(prepared.vectors)
    monkeypatch.setattr(kind, "fit", None)
    monkeypatch.setattr(trees, "_CELLS_PER_JOB", 2_000)
    actual = prepared.fit(regressor).regressor
    assert type(actual) is type(expected) and actual.numFeatures == expected.numFeatures
    assert collect_predictions(actual, prepared.vectors) == pytest.approx(
        collect_predictions(expected, prepared.vectors), rel=1e-9
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-9
    )


def test_random_forest_samples_rows_and_features_independently_per_tree(
    spark, market, prepared, tmp_path
):
    model = prepared.fit(build_random_forest())
    path = model.save(str(tmp_path), "forest")
    nodes_df = spark.read.parquet(f"{path}/RandomForestRegressionModel/data").select(
        "nodeData.*"
    )
    roots = nodes_df.where("id = 0").collect()
    assert (
        len({root.prediction for root in roots}) == 20
        and len({root.split.featureIndex for root in roots}) > 2
    )
    assert all(abs(root.rawCount - NUM_ROWS) < 5 * NUM_ROWS**0.5 for root in roots)

    scored_df = RentModel.load(spark, path).score(market)
    assert_same_rows(
        scored_df, fit_model(market.repartition(5), build_random_forest()).score(market)
    )
    prices, predictions = np.array(scored_df.select("price", "prediction").collect()).T
    assert prices.min() <= predictions.min() and predictions.max() <= prices.max()
    assert np.mean((prices - predictions) ** 2) < 0.3 * prices.var()


def test_unsupported_params_fall_back_to_spark_ml(prepared):
    assert (
        prepared.fit(
            DecisionTreeRegressor(labelCol="price", minInstancesPerNode=NUM_ROWS)
        ).regressor.depth
        == 0
    )


def test_fit_on_single_row_with_null_categories_predicts_its_label(spark, prepared):
    null_categories = dict.fromkeys(
        ["district", "neighborhood", "property_type", "status"]
    )
    train_df = frame(
        spark, MODEL_DATASET, [make_dataset_row(price=700.0, **null_categories)]
    )
    assert (
        fit_model(train_df, GBTRegressor(labelCol="price", maxIter=2))
        .score(train_df)
        .first()
        .prediction
        == 700
    )


def test_binned_tree_models_export_as_native_spark_ml_pipelines(
    market, prepared, tmp_path, monkeypatch
):
    for regressor_cls in trees.TREE_MODELS:
        monkeypatch.setattr(regressor_cls, "fit", None)
    exported = export_models(market, str(tmp_path))
    assert len(exported.model_paths) == 4
    for model in map(PipelineModel.load, exported.model_paths.values()):
        assert all(
            type(stage).__module__.startswith("pyspark.ml.") for stage in model.stages
        )
        scored_df = model.transform(exported.sets.where("split = 'test'"))
        prices, predictions = np.array(
            scored_df.select("price", "prediction").collect()
        ).T
        assert np.mean((prices - predictions) ** 2) < 0.3 * prices.var()


def test_least_squares_on_compressed_rows_matches_full_fit(spark, monkeypatch):
    rng = random.Random(5)
    listings = []
    original_fit = LinearRegression.fit
    row_counts = []
    for _ in range(NUM_ROWS):
        place_id = rng.randrange(6)
        size = rng.uniform(30, 130)
        rooms = rng.randrange(1, 6)
        categories = {
            "neighborhood": f"place {place_id}" if place_id else None,
            "status": rng.choice(["good", "renew", None]),
        }
        listings.append(
            make_dataset_row(
                size=size,
                rooms=rooms,
                price=size * (9 + place_id) + rng.gauss(0, 50),
                **categories,
            )
        )
    train_df = frame(spark, MODEL_DATASET, listings).coalesce(2)
    regressor = get_default_regressors()[LINEAR]
    with (
        settings(spark, {DENSE_BINS_SETTING: "0"}),
        training_set(train_df) as training_data,
    ):
        expected = regressor.fit(training_data.vectors)
        monkeypatch.setattr(
            LinearRegression,
            "fit",
            lambda *args: row_counts.append(args[1].count()) or original_fit(*args),
        )
        model = training_data.fit(regressor).regressor
        assert collect_predictions(model, training_data.vectors) == pytest.approx(
            collect_predictions(expected, training_data.vectors), rel=1e-6
        )
    assert len(row_counts) == 1 and row_counts[0] < 100
    assert not model.isSet(model.weightCol) and not regressor.isSet(regressor.weightCol)


def test_trees_and_least_squares_encode_each_row_once_including_nulls_and_duplicates(
    spark,
):
    rows = [
        make_dataset_row(size=float(size), price=20.0 * size) for size in range(30, 70)
    ] * 2
    rows += [
        make_dataset_row(
            id_neighborhood=None, neighborhood=None, status="", floor=None, price=700.0
        )
    ]
    invalid_rows = [make_dataset_row(price=None), make_dataset_row(distance="far"), {}]
    train_df = frame(spark, MODEL_DATASET, rows + invalid_rows)
    encode_counter = spark.sparkContext.accumulator(0)
    encoder, row_count = FeatureEncoder.fit(train_df)
    counting_udf = F.udf(
        lambda: encode_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    valid_df = encoder.prepare(train_df).where(is_complete_row()).where(counting_udf())
    initial_cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with (
        session_setting(spark, DENSE_BINS_SETTING, "0"),
        learner(
            valid_df,
            row_count,
            encoder.vector_stages,
            encoder.widths,
            encoder.number_columns,
        ) as trainer,
    ):
        tree_model = trainer.fit(DecisionTreeRegressor(labelCol="price", maxDepth=0))
        linear_model = trainer.fit(get_default_regressors()[LINEAR])
    assert encode_counter.value == len(rows)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_cached_rdd_ids

    features_df = encoder.encode(train_df).where(is_complete_row())
    prices = sorted(row["price"] for row in rows)
    assert collect_predictions(tree_model, features_df) == pytest.approx(
        np.mean(prices)
    )
    assert collect_predictions(linear_model, features_df) == pytest.approx(
        prices, rel=1e-4
    )


@pytest.mark.parametrize("categories", [1, 7, 500])
def test_compressed_rows_preserve_gram_matrix(spark, monkeypatch, categories):
    def compute_gram_matrix(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        design_matrix = np.hstack(
            [np.eye(categories)[rows[:, 0].astype(int)], rows[:, 1:]]
        )
        return design_matrix.T * weights @ design_matrix

    rng = random.Random(6)
    rows = [
        (i % categories, rng.gauss(80, 20), 2020.0, rng.expovariate(1e-3))
        for i in range(1_001)
    ]
    monkeypatch.setattr(least_squares, "_ROWS_AT_ONCE", 200)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        input_df = frame(
            spark, "place int, size double, year double, price double", rows
        ).coalesce(1)
        compressed = np.array(
            least_squares.compress_training_rows(
                input_df, ["place"], ["size", "year", "price"]
            ).collect()
        )
    np.testing.assert_allclose(
        compute_gram_matrix(compressed[:, :-1], compressed[:, -1]),
        compute_gram_matrix(np.array(rows), np.ones(len(rows))),
        1e-11,
    )
    assert set(compressed[:, 2]) == {2020.0}


def test_histograms_aggregate_per_input_column_and_preserve_sums_when_squares_overflow():
    bin_indices = np.array([[0, 1, 1, 0, 1], [2, 2, 3, 4, 4]], np.uint8)
    labels = np.array([1.0, 2.0, 3.0, 1e200, 5.0])
    first_column_split = (0, 1, 1, 1, 0)
    unreachable_node_split = (0, 0, 1, (1, 3, 4, 2, None), None)
    with np.errstate(over="ignore"):
        (node_stats,) = histograms.totals(
            [(bin_indices, labels, None)] * 2,
            [(first_column_split, None), (unreachable_node_split, None)],
            3,
            5,
        )
    assert node_stats[0].tolist() == [
        [0, 6, 2, 2, 2],
        [0, 20, 4, 6, 10],
        [0, 76, 8, 18, 50],
    ]
    assert node_stats[1].tolist() == [
        [4, 0, 2, 0, 2],
        [2e200, 0, 2, 0, 2e200],
        [np.inf, 0, 2, 0, np.inf],
    ]
    assert not node_stats[2].any()


def test_fitting_nested_forests_together_needs_no_more_passes_than_the_largest(
    prepared, monkeypatch
):
    forests = {}
    original_totals = trees.BinnedRows._totals
    nodes_per_pass = []
    monkeypatch.setattr(
        trees.BinnedRows,
        "_totals",
        lambda *args: nodes_per_pass.append(args[-1]) or original_totals(*args),
    )
    for params in [(1, 4), (3, 2), (3, 4)]:
        nodes_per_pass.clear()
        forests[params] = prepared.fit(build_random_forest(*params)).regressor
    largest_forest_passes = nodes_per_pass.copy()
    nodes_per_pass.clear()
    jointly_fitted = prepared.fit_all(
        {params: build_random_forest(*params) for params in forests}
    )
    assert nodes_per_pass == largest_forest_passes
    for params, expected in forests.items():
        model = jointly_fitted[params].regressor
        assert (model.getMaxDepth(), model.getNumTrees, model.totalNumNodes) == (
            *params,
            expected.totalNumNodes,
        )
        assert collect_predictions(model, prepared.vectors) == pytest.approx(
            collect_predictions(expected, prepared.vectors), rel=1e-12
        )
    assert not prepared.learner.binned.are_nested(
        [build_random_forest(seed=1), build_random_forest(seed=2)]
    )
