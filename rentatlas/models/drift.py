"""Feature drift between the training data and each subsequent month.

Rising prediction error shows that a model has degraded; drift identifies which input changed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.functions.stats import mean_and_stddev, sum_or_zero
from rentatlas.functions.text import truncated_decimal
from rentatlas.models.dataset import (
    LABEL,
    LAST_TRAINING_YEAR,
    split_by_year,
    materialise_dataset,
)
from rentatlas.models.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from rentatlas.operators.joins import null_safe_join
from rentatlas.storage.scratch import checkpointed

# Exclude year and month, which differ from the training data by definition.
MONITORED_NUMERIC_COLUMNS = tuple(
    name for name in (LABEL, *NUMERIC_FEATURES) if name not in ("year", "month")
)

_BINS_PER_STDDEV = 2
_BINS_PER_SIDE = 6


def input_drift(
    dataset: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Compute ``drift`` per input and post-training month: 0 if distributed as in training, 1 if disjoint.

    Drift is the total variation distance: the share of the month's rows that would have to change value to match
    the training distribution. Numeric inputs use bins of half a training standard deviation, and nulls get their
    own bin. Months with few ``listings`` show drift due to sampling noise. ``dataset`` is read twice.
    """
    df = dataset.withColumn("distance", truncated_decimal(F.col("distance")))
    stat_exprs = (mean_and_stddev(F.col(name)) for name in MONITORED_NUMERIC_COLUMNS)
    train_row_count, *train_stats = (
        split_by_year(df, last_training_year)[0].agg(F.count("*"), *stat_exprs).first()
    )

    bin_exprs = {name: F.col(name) for name in CATEGORICAL_FEATURES}
    bin_exprs |= {
        name: _assign_bin(F.col(name), *stats).cast("string")
        for name, stats in zip(MONITORED_NUMERIC_COLUMNS, train_stats)
    }
    binned = df.withColumns(bin_exprs).unpivot(
        ["year", "month"], list(bin_exprs), "input_name", "bin"
    )
    train_counts, test_counts = split_by_year(
        checkpointed(binned.groupBy(binned.columns).count()), last_training_year
    )

    group_keys = ["year", "month", "input_name"]
    train_shares = train_counts.groupBy("input_name", "bin").agg(
        (F.sum("count") / train_row_count).alias("training_share")
    )
    test_counts = test_counts.join(
        test_counts.groupBy(group_keys).agg(F.sum("count").alias("listings")),
        group_keys,
    )
    shares = null_safe_join(
        test_counts, train_shares, ["input_name", "bin"], "left"
    ).fillna({"training_share": 0.0})
    overlap = sum_or_zero(
        F.least(F.col("count") / F.col("listings"), F.col("training_share"))
    )
    return shares.groupBy(*group_keys, "listings").agg(
        F.greatest(1 - overlap, F.lit(0.0)).alias("drift")
    )


def _assign_bin(value: Column, mean: float | None, stddev: float | None) -> Column:
    """Return the bin index, with bin 0 centred on the training mean. Zero-variance inputs use a bin width of 1."""
    bin_width = stddev / _BINS_PER_STDDEV if stddev else 1.0
    bin_index = F.rint((value - (mean or 0.0)) / bin_width)
    return (
        F.when(F.abs(bin_index) > _BINS_PER_SIDE, F.signum(bin_index) * _BINS_PER_SIDE)
        .otherwise(bin_index)
        .cast("int")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift in rent and each model input for every month after the training years."""
    return input_drift(materialise_dataset(spark, data_dir))
