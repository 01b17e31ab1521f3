"""Jobs that fit one rent model and return the listings with its predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.concurrency import run_concurrently
from rentatlas.formatted.zone import FormattedTables
from rentatlas.models.dataset import (
    LABEL,
    LAST_TRAINING_YEAR,
    build_dataset,
    split_by_year,
    materialise_dataset,
)
from rentatlas.models.features import NUMERIC_FEATURES
from rentatlas.models.regressors import (
    BOOSTED_TREES,
    DECISION_TREE,
    LINEAR,
    RANDOM_FOREST,
    NothingToLearn,
    RentModel,
    fit_model,
    get_default_regressors,
)
from rentatlas.models.split import DEFAULT_SEED, get_train_test_sets, with_split
from rentatlas.storage.scratch import materialize, scratch_folder
from rentatlas.storage.table import write_and_read_table

# Avoid target leakage: rent per square metre times size equals the rent, so a model using it cannot detect mispricing.
FAIR_RENT_FEATURES = tuple(
    feature for feature in NUMERIC_FEATURES if feature != "price_by_area"
)


def fit_and_score_dataset(
    dataset: DataFrame,
    model_type: str,
    models_folder: str,
    *,
    seed: int = DEFAULT_SEED,
    numeric: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Fit on a random 70% of the dataset, save the model, and return every usable row with its split and prediction.

    If there are no usable training rows, no model is saved and the result is empty.
    """
    split = with_split(dataset, seed)
    try:
        model = fit_model(
            get_train_test_sets(split)[0],
            get_default_regressors(seed)[model_type],
            numeric,
        )
    except NothingToLearn:
        return split.withColumn("prediction", F.lit(None).cast("double")).limit(0)
    model.save(models_folder, model_type)
    return model.score(split).where(F.col("usable")).drop("usable")


def fair_rents(
    dataset: DataFrame, models_folder: str, model_type: str = LINEAR
) -> DataFrame:
    """Predict rents from features such as size and location only; a ``price_ratio`` above 1 means above market."""
    scored = fit_and_score_dataset(
        dataset, model_type, models_folder, numeric=FAIR_RENT_FEATURES
    )
    return scored.withColumn(
        "price_ratio",
        F.when(F.col("prediction") > 0, F.col(LABEL) / F.col("prediction")),
    )


def train_on_history(
    formatted: FormattedTables,
    model_type: str,
    models_folder: str,
    last_training_year: int,
) -> str:
    """Fit a model on all rows up to ``last_training_year``, save it for scoring later listings, and return its path."""
    train = materialize(
        split_by_year(build_dataset(formatted), last_training_year)[0], "train"
    )
    return fit_model(train, get_default_regressors()[model_type]).save(
        models_folder, model_type
    )


def _score_landing_tables(
    spark: SparkSession, data_dir: str, model_type: str
) -> DataFrame:
    return fit_and_score_dataset(
        materialise_dataset(spark, data_dir),
        model_type,
        scratch_folder(spark, "models"),
    )


def price_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rent of every usable row with linear regression."""
    return _score_landing_tables(spark, data_dir, LINEAR)


def price_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rent of every usable row with a decision tree."""
    return _score_landing_tables(spark, data_dir, DECISION_TREE)


def price_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rent of every usable row with a random forest."""
    return _score_landing_tables(spark, data_dir, RANDOM_FOREST)


def price_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rent of every usable row with gradient-boosted trees."""
    return _score_landing_tables(spark, data_dir, BOOSTED_TREES)


def fair_rent_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every usable row with its predicted fair rent and the ratio of asking price to fair rent."""
    return fair_rents(
        materialise_dataset(spark, data_dir), scratch_folder(spark, "models")
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Fit a linear model on the training years, save and reload it, and write its predictions for later years.

    ``prediction_before_save`` lets consumers verify that the saved files reproduce the fitted model. If there are no
    usable training rows, no model is saved and all later rows are written as unscored.
    """
    train, test = split_by_year(
        materialise_dataset(spark, data_dir), last_training_year
    )
    folder = scratch_folder(spark, "scoring")
    prediction_columns = ("prediction", "prediction_before_save")
    try:
        fitted = fit_model(train, get_default_regressors()[LINEAR])
    except NothingToLearn:
        unscored_columns = {"scored": F.lit(False)} | dict.fromkeys(
            prediction_columns, F.lit(None).cast("double")
        )
        return write_and_read_table(
            test.withColumns(unscored_columns), f"{folder}/scores"
        )
    path = fitted.save(f"{folder}/models", LINEAR)
    loaded, _ = run_concurrently(
        spark,
        lambda: RentModel.load(spark, path),
        lambda: write_and_read_table(train, f"{path}/train"),
    )

    scored = fitted.score(
        loaded.score(test, prediction_columns[0]), prediction_columns[1]
    )
    masked_predictions = (
        F.when(F.col("usable"), F.col(name)).alias(name) for name in prediction_columns
    )
    return write_and_read_table(
        scored.select(
            *test.columns, F.col("usable").alias("scored"), *masked_predictions
        ),
        f"{folder}/scores",
    )
