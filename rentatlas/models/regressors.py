"""Fitting, scoring, saving and loading rent models."""

import math
from collections.abc import Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.concurrency import parallel_map, run_concurrently
from rentatlas.models.dataset import LABEL
from rentatlas.models.features import (
    NUMERIC_FEATURES,
    FeatureEncoder,
    has_values,
    is_complete_row,
    fit_assembly_pipeline,
)
from rentatlas.models.least_squares import WEIGHT_COLUMN, compress_training_rows
from rentatlas.models.split import DEFAULT_SEED
from rentatlas.models.trees import BinnedRows, binned_rows, supports_binned_fit
from rentatlas.schemas import MODEL_DATASET
from rentatlas.storage import files
from rentatlas.storage.scratch import materialize

# Model names used in the published result tables.
RANDOM_FOREST = "regression_random_forest"
LINEAR = "linear_regression"
DECISION_TREE = "regression_decision_forest"
BOOSTED_TREES = "regression_gbt"

_MODEL_CLASSES = (
    RandomForestRegressionModel,
    LinearRegressionModel,
    DecisionTreeRegressionModel,
    GBTRegressionModel,
)

# Tree training expands each row to one bin per vector slot, so partitions are kept much smaller than for a scan.
_MAX_ROWS_PER_PARTITION = 200_000
_MIN_ROWS_PER_PARTITION = 5_000

# Limit on rows times vector slots, at four bytes each. Up to this size, Spark ML's built-in trees fit in memory and
# have less startup overhead.
DENSE_BINS_SETTING = "spark.rentatlas.denseTreeBins"
DEFAULT_DENSE_BINS = 2**26


class NothingToLearn(ValueError):
    """Raised when no training row has a price and all numeric features."""


def get_default_regressors(seed: int = DEFAULT_SEED) -> dict[str, Estimator]:
    """Return the four regressors by name, slowest first, so that concurrent fits finish at about the same time."""
    return {
        BOOSTED_TREES: GBTRegressor(
            labelCol=LABEL, maxIter=20, maxDepth=5, stepSize=0.1, seed=seed
        ),
        RANDOM_FOREST: build_random_forest(seed=seed),
        DECISION_TREE: DecisionTreeRegressor(labelCol=LABEL, maxDepth=5, seed=seed),
        # One-hot blocks are collinear, so Spark uses an iterative solver, which may not converge in the default 100
        # iterations. Up to 4,096 features, iterations do not read the data; beyond that each needs a full pass.
        LINEAR: LinearRegression(
            labelCol=LABEL, regParam=0.0, maxIter=2_000, tol=1e-10
        ),
    }


def build_random_forest(
    max_depth: int = 5, trees: int = 20, seed: int = DEFAULT_SEED
) -> Estimator:
    return RandomForestRegressor(
        labelCol=LABEL,
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )


def get_utc_timestamp() -> str:
    """Return the current UTC time as a sortable string of digits, for naming runs and models."""
    return datetime.now(UTC).strftime("%Y%m%d%H%M%S%f")


@dataclass(frozen=True)
class RentModel:
    """A fitted regressor with the floor medians and categories that it was trained with."""

    encoder: FeatureEncoder
    regressor: Model

    def score(self, rows: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Score rows with the modelling dataset's schema, adding the columns described in :func:`score_models`."""
        return score_models({output_column: self}, rows)

    def save(self, folder: str, name: str) -> str:
        """Save the model to ``<folder>/<name>_<timestamp>`` and return that path.

        The regressor and its parameters use Spark ML's format; medians and categories are Parquet tables.
        """
        path = f"{folder}/{name}_{get_utc_timestamp()}"
        regressor_path = f"{path}/{type(self.regressor).__name__}"
        run_concurrently(
            self.encoder.spark,
            lambda: self.regressor.save(regressor_path),
            lambda: self.encoder.save(path),
        )
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RentModel":
        child_names = files.list_child_names(spark, path)
        model_class = next(
            (
                candidate
                for candidate in _MODEL_CLASSES
                if candidate.__name__ in child_names
            ),
            None,
        )
        if model_class is None:
            raise FileNotFoundError(f"no saved rent model at {path}")
        regressor_path = f"{path}/{model_class.__name__}"
        return cls(
            *run_concurrently(
                spark,
                lambda: FeatureEncoder.load(spark, path),
                lambda: model_class.load(regressor_path),
            )
        )


def score_models(models: Mapping[str, RentModel], rows: DataFrame) -> DataFrame:
    """Encode the rows once, then add a prediction column per model, named by its key, and a ``usable`` flag.

    A prediction is null if a numeric feature is missing. Unlike ``usable``, it does not require the label.
    """
    encoder = next(iter(models.values())).encoder
    if any(model.encoder is not encoder for model in models.values()):
        raise ValueError(
            "models that are scored together must come from one training set"
        )
    scored = encoder.encode(rows)
    prediction = F.when(has_values(encoder.numeric_features), F.col("_estimate"))
    for name, model in models.items():
        scored = model.regressor.transform(
            scored, {model.regressor.predictionCol: "_estimate"}
        )
        scored = scored.withColumn(name, prediction).drop("_estimate")
    return scored.select(
        *(name for name in rows.columns if name != "usable"),
        *models,
        is_complete_row().alias("usable"),
    )


@dataclass(frozen=True)
class Learner:
    """Fits regressors to one set of encoded rows. See :func:`learner`."""

    vectors: DataFrame

    def fit(self, regressor: Estimator) -> Model:
        return regressor.fit(self.vectors)

    def fit_all(self, regressors: Sequence[Estimator]) -> list[Model]:
        return parallel_map(self.vectors.sparkSession, self.fit, regressors)


@dataclass(frozen=True)
class CompactTrainer(Learner):
    """Fits trees on binned rows and least squares on weighted rows, to avoid vectorising all of a large dataset."""

    binned: BinnedRows
    stand_ins: DataFrame
    assembly: Transformer

    def fit(self, regressor: Estimator) -> Model:
        if supports_binned_fit(regressor):
            return self.binned.fit(regressor)
        if not _is_least_squares(regressor):
            return super().fit(regressor)
        weighted = self.assembly.transform(materialize(self.stand_ins, "stand-ins"))
        model = regressor.copy().setWeightCol(WEIGHT_COLUMN).fit(weighted)
        model.clear(model.weightCol)
        return model

    def fit_all(self, regressors: Sequence[Estimator]) -> list[Model]:
        return (
            self.binned.fit_nested(regressors)
            if self.binned.are_nested(regressors)
            else super().fit_all(regressors)
        )


@dataclass(frozen=True)
class TrainingSet:
    """The usable training rows, encoded once and reused across fits. See :func:`training_set`."""

    encoder: FeatureEncoder
    learner: Learner
    rows: int

    @property
    def vectors(self) -> DataFrame:
        return self.learner.vectors

    def fit(self, regressor: Estimator) -> RentModel:
        return RentModel(self.encoder, self.learner.fit(regressor))

    def fit_all(
        self, regressors: Mapping[Hashable, Estimator]
    ) -> dict[Hashable, RentModel]:
        fitted = self.learner.fit_all(list(regressors.values()))
        return {
            name: RentModel(self.encoder, model)
            for name, model in zip(regressors, fitted)
        }


@contextmanager
def training_set(
    train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES
) -> Iterator[TrainingSet]:
    """Fit the encoder and yield a cached training set. ``train`` is read several times, so materialise it first."""
    encoder, row_count = _fit_encoder(train, numeric)
    usable = encoder.prepare(train).where(is_complete_row())
    with learner(
        usable, row_count, encoder.vector_stages, encoder.widths, encoder.number_columns
    ) as trainer:
        yield TrainingSet(encoder, trainer, row_count)


@contextmanager
def learner(
    usable: DataFrame,
    rows: int,
    stages: Transformer,
    widths: Mapping[str, int],
    numbers: Sequence[str],
) -> Iterator[Learner]:
    """Yield a trainer whose data stays cached until the context exits.

    Data within the dense bin limit is cached as feature vectors; larger data is binned per input column.
    ``rows`` is the row count of ``usable``. ``stages`` assembles the vectors from one-hot blocks of the given
    ``widths``, followed by the numeric columns in ``numbers``.
    """
    max_dense_bins = int(
        usable.sparkSession.conf.get(DENSE_BINS_SETTING, str(DEFAULT_DENSE_BINS))
    )
    if rows * (sum(widths.values()) + len(numbers)) <= max_dense_bins:
        with cached_vectors(usable, rows, stages) as vectors:
            yield Learner(vectors)
    else:
        encoded = stages.transform(usable)
        index_columns = [f"{name}_index" for name in widths]
        assembly = fit_assembly_pipeline(usable.sparkSession, widths, numbers)
        # Edge sampling, binning and compression each scan these columns. Persist to disk to leave memory for the bins.
        inputs = encoded.select(
            *index_columns, *numbers, LABEL, _row_hash().alias("_hash")
        ).persist(StorageLevel.DISK_ONLY)
        try:
            compressed = compress_training_rows(
                inputs, index_columns, [*numbers, LABEL]
            )
            with binned_rows(inputs, rows, widths, numbers, F.col("_hash")) as binned:
                yield CompactTrainer(
                    encoded.select("features", LABEL), binned, compressed, assembly
                )
        finally:
            inputs.unpersist()


@contextmanager
def cached_vectors(
    usable: DataFrame, rows: int, stages: Transformer
) -> Iterator[DataFrame]:
    """Yield feature vectors and labels, cached until the context exits. ``rows`` is the row count of ``usable``.

    Trees sample by position within a partition, so rows are partitioned and sorted by their hash.
    The same rows and seed then give the same trees regardless of file layout, and a partition lost
    to executor failure is recomputed identically.
    """
    cores = usable.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(rows / _MAX_ROWS_PER_PARTITION),
        min(cores, math.ceil(rows / _MIN_ROWS_PER_PARTITION)),
    )
    partitioned = usable.withColumn("_hash", _row_hash()).repartition(
        num_partitions, "_hash"
    )
    vectors = (
        stages.transform(partitioned.sortWithinPartitions("_hash"))
        .select("features", LABEL)
        .persist()
    )
    try:
        vectors.count()
        yield vectors
    finally:
        vectors.unpersist()


def fit_model(
    train: DataFrame, regressor: Estimator, numeric: Sequence[str] = NUMERIC_FEATURES
) -> RentModel:
    """Fit the feature encoder and one regressor on the same rows."""
    if isinstance(regressor, LinearRegression):
        # Least squares is an order-independent sum over the rows, so no shuffle or cache is needed.
        encoder, _ = _fit_encoder(train, numeric)
        return RentModel(
            encoder,
            regressor.fit(
                encoder.encode(train).where(is_complete_row()).select("features", LABEL)
            ),
        )
    with training_set(train, numeric) as prepared:
        return prepared.fit(regressor)


def _is_least_squares(regressor: Estimator) -> bool:
    ols_params = {
        "featuresCol": "features",
        "labelCol": LABEL,
        "loss": "squaredError",
        "regParam": 0.0,
    }
    return (
        type(regressor) is LinearRegression
        and not regressor.isSet(regressor.weightCol)
        and all(
            regressor.getOrDefault(name) == value for name, value in ols_params.items()
        )
    )


def _row_hash() -> Column:
    return F.xxhash64(*MODEL_DATASET.fieldNames())


def _fit_encoder(
    train: DataFrame, numeric: Sequence[str]
) -> tuple[FeatureEncoder, int]:
    encoder, row_count = FeatureEncoder.fit(train, numeric)
    if row_count == 0:
        raise NothingToLearn("no training row has a price and all numeric features")
    return encoder, row_count
