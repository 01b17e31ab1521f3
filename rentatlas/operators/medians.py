"""Exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task's memory. This module first builds a histogram,
which is enough for low-cardinality columns such as floor or rent. If a group still has too many distinct values for
one task, the n histogram entries are globally sorted and split into slices of sqrt(n). Ranking the slices identifies
those containing a median, and only those are ranked by value, so no window processes much more than sqrt(n) rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentatlas.concurrency import get_shuffle_partitions
from rentatlas.operators.joins import null_safe_join
from rentatlas.storage.scratch import checkpointed, materialize

VALUES_PER_TASK = 2_000_000

# Up to this many values, ranking in a single task is faster than slicing.
_MIN_SKEW_THRESHOLD = 100_000


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    median_columns: Mapping[str, str],
    *,
    weight: str | None = None,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute per-group medians for each ``{output name: input column}``, omitting groups with only null values.

    Null values are ignored, an even count averages the two middle values, and a null key forms its own group.
    ``weight`` names a column of positive frequency weights (the number of rows each row represents).
    """
    group_keys = [*keys, "_measure"]
    values = F.posexplode(
        F.array(*(F.col(column).cast("double") for column in median_columns.values()))
    )
    histogram_df = checkpointed(
        df.select(
            *keys,
            (F.col(weight) if weight else F.lit(1)).alias("_rows"),
            values.alias("_measure", "_value"),
        )
        .where(F.col("_value").isNotNull())
        .groupBy(*group_keys, "_value")
        .agg(F.sum("_rows").alias("_rows"))
    )
    distinct_count = histogram_df.count()
    skew_threshold = min(
        max(
            distinct_count / get_shuffle_partitions(df.sparkSession),
            _MIN_SKEW_THRESHOLD,
        ),
        values_per_task,
    )
    if (
        distinct_count <= skew_threshold
        or _get_max_group_size(histogram_df, group_keys) <= skew_threshold
    ):
        ranked_df = _with_ranks(histogram_df, group_keys, "_value")
    else:
        ranked_df = _rank_median_slices(
            histogram_df, group_keys, slice_size=math.isqrt(distinct_count)
        )
    return (
        ranked_df.where(_contains_median())
        .groupBy(*keys)
        .agg(
            *(
                F.avg(F.when(F.col("_measure") == i, F.col("_value"))).alias(name)
                for i, name in enumerate(median_columns)
            )
        )
    )


def _get_max_group_size(histogram_df: DataFrame, group_keys: Sequence[str]) -> int:
    return (
        histogram_df.groupBy(*group_keys)
        .agg(F.count("*").alias("_values"))
        .agg(F.max("_values"))
        .collect()[0][0]
    )


def _count_preceding_rows(group_keys: Sequence[str], order_by: str) -> Column:
    cumulative_window = (
        Window.partitionBy(*group_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_rows").over(cumulative_window) - F.col("_rows")


def _with_ranks(
    counts_df: DataFrame, group_keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add the group's total row count and the number of rows preceding each entry in its group."""
    total = F.sum("_rows").over(Window.partitionBy(*group_keys))
    return counts_df.withColumns(
        {"_before": _count_preceding_rows(group_keys, order_by), "_total": total}
    )


def _contains_median() -> Column:
    """Return a predicate matching the one or two entries that contain a group's middle rows."""
    return (2 * F.col("_before") <= F.col("_total")) & (
        F.col("_total") <= 2 * (F.col("_before") + F.col("_rows"))
    )


def _rank_median_slices(
    histogram_df: DataFrame, group_keys: Sequence[str], slice_size: int
) -> DataFrame:
    # Row IDs increase with the sort order but can change on recomputation, so materialise the slices.
    slice_id = F.expr(f"monotonically_increasing_id() DIV {slice_size}")
    sliced_df = materialize(
        histogram_df.orderBy(*group_keys, "_value").withColumn("_slice", slice_id),
        "median-slices",
    )
    slice_keys = [*group_keys, "_slice"]
    slice_counts_df = sliced_df.groupBy(*slice_keys).agg(F.sum("_rows").alias("_rows"))
    median_slices_df = (
        _with_ranks(slice_counts_df, group_keys, "_slice")
        .where(_contains_median())
        .drop("_rows")
    )
    preceding_count = F.col("_before") + _count_preceding_rows(slice_keys, "_value")
    return null_safe_join(sliced_df, median_slices_df, slice_keys).withColumn(
        "_before", preceding_count
    )
