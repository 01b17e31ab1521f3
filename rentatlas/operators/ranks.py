"""Row numbering for groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentatlas.operators.joins import join_side_table
from rentatlas.storage.scratch import checkpointed

ROWS_FOR_ONE_TASK = 1_000_000


def with_row_index(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[Column],
    at_most: int,
) -> DataFrame:
    """Add a zero-based row index within each group. ``at_most`` is a known upper bound on group size.

    Large groups are range-partitioned, and each partition's indices are offset by the group's rows in earlier partitions.
    """
    if at_most <= ROWS_FOR_ONE_TASK:
        return rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
        )
    partitioned_df = checkpointed(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, preceding_count.alias("_earlier"))
    )
    row_index = (
        F.col("_earlier")
        + F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*order_by))
        - 1
    )
    return (
        join_side_table(partitioned_df, offsets_df, slice_keys)
        .withColumn(name, row_index.cast("int"))
        .drop("_slice", "_earlier")
    )
