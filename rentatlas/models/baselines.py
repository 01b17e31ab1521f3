"""Two mean-based rent baselines for benchmarking the trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.functions.stats import RunningMeans
from rentatlas.models.dataset import (
    LABEL,
    LAST_TRAINING_YEAR,
    model_dataset,
    split_by_year,
)
from rentatlas.models.evaluation import (
    model_metrics,
    neighborhood_report,
    report_inputs,
)
from rentatlas.operators.joins import SideTable
from rentatlas.schemas import DOUBLE, INSTANT, INT, LONG, TEXT, record
from rentatlas.storage.scratch import materialize, scratch_folder
from rentatlas.storage.table import StoredTable

NEIGHBORHOOD_MEAN = "neighborhood_mean"
AREA_RATE = "area_rate"
BASELINES = (NEIGHBORHOOD_MEAN, AREA_RATE)

_RENT_MEANS = RunningMeans(LABEL, "price_by_area")


def compute_baseline_predictions(
    dataset: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return the labelled rows after the training years, with a prediction column for each baseline.

    ``neighborhood_mean`` is the neighbourhood's mean training rent. ``area_rate`` is the listing's size times the
    neighbourhood's mean rent per square metre. Missing neighbourhood means fall back to the global training mean.
    """
    train, test = split_by_year(
        dataset.where(F.col(LABEL).isNotNull()), last_training_year
    )
    neighborhood_stats = SideTable(
        train.groupBy("id_neighborhood").agg(*_RENT_MEANS.start())
    )
    global_means = (
        neighborhood_stats.frame.agg(*_RENT_MEANS.merge())
        .withColumns(_RENT_MEANS.means())
        .collect()[0]
    )
    means = {
        name: F.coalesce(neighborhood_mean, F.lit(global_means[name]).cast("double"))
        for name, neighborhood_mean in _RENT_MEANS.means().items()
    }
    return neighborhood_stats.join_to(test, ["id_neighborhood"], "left").select(
        *test.columns,
        means[LABEL].alias(NEIGHBORHOOD_MEAN),
        (F.col("size") * means["price_by_area"]).alias(AREA_RATE),
    )


def baseline_metrics(
    dataset: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Compute R2, RMSE and MAE for both baselines on the rows after the training years."""
    return model_metrics(
        compute_baseline_predictions(dataset, last_training_year), BASELINES
    )


class MetricsHistory:
    """An append-only table of evaluation runs with their insertion timestamps."""

    _SCHEMA = record(
        run_no=INT,
        model_type=TEXT,
        test_rows=LONG,
        r2=DOUBLE,
        rmse=DOUBLE,
        mae=DOUBLE,
        timestamp_column=INSTANT,
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, self._SCHEMA)

    def record(self, run_no: int, metrics: DataFrame) -> None:
        """Append a run idempotently, creating the table if needed. An existing run is left unchanged."""
        run_metrics = metrics.withColumns(
            {"run_no": F.lit(run_no), "timestamp_column": F.current_timestamp()}
        )
        self.table.append(run_metrics, label=f"run-{run_no}")

    def read(self) -> DataFrame:
        return self.table.read()


def baseline_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both baselines as a benchmark for the trained models."""
    return baseline_metrics(model_dataset(spark, data_dir))


def baseline_neighborhood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual rents with area-rate predictions per neighbourhood, in the same format as the model results."""
    predictions = materialize(
        report_inputs(
            compute_baseline_predictions(model_dataset(spark, data_dir)), [AREA_RATE]
        ),
        "estimates",
    )
    return neighborhood_report(predictions, [AREA_RATE]).drop("model_type")


def model_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record baseline metrics for the first six test months and for the full test set, then retry the second run."""
    inputs = model_dataset(spark, data_dir).select(
        "id_neighborhood", "year", "month", "size", *_RENT_MEANS.columns
    )
    predictions = compute_baseline_predictions(materialize(inputs, "dataset"))
    scored = materialize(
        predictions.select("year", "month", LABEL, *BASELINES), "estimates"
    )
    first_half_year = scored.where(
        (F.col("year") == LAST_TRAINING_YEAR + 1) & (F.col("month") <= 6)
    )
    history = MetricsHistory(spark, scratch_folder(spark, "metrics"))
    for run_no, run_df in ((1, first_half_year), (2, scored), (2, scored)):
        history.record(run_no, model_metrics(run_df, BASELINES))
    return history.read()
