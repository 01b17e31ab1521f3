"""Deduplication by key using aggregates, which support map-side combining, unlike window functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(*columns: Column) -> list[Column]:
    """Return sort keys that order each column with nulls last."""
    return [key for column in columns for key in (column.isNull(), column)]


def sort_key(order_by: Sequence[Column]) -> Column:
    """Build a struct that sorts rows lexicographically by the given columns, nulls first."""
    return F.struct(
        *(column.alias(f"key_{position}") for position, column in enumerate(order_by))
    )


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], *aggregates: Column
) -> DataFrame:
    """Return the minimum row per key by ``order_by``, plus any ``aggregates`` over all rows with that key."""
    return _select_row_per_key(df, keys, F.min_by, order_by, aggregates)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], *aggregates: Column
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, plus any ``aggregates`` over all rows with that key."""
    return _select_row_per_key(df, keys, F.max_by, order_by, aggregates)


def _select_row_per_key(df, keys, agg_func, order_by, aggregates) -> DataFrame:
    non_key_columns = [name for name in df.columns if name not in keys]
    if not non_key_columns and not aggregates:
        return df.distinct()
    grouped_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*non_key_columns), sort_key(order_by)).alias("_winner"),
        *aggregates,
    )
    columns = [
        F.col(name) if name in keys else F.col("_winner")[name].alias(name)
        for name in df.columns
    ]
    return grouped_df.select(*columns, *grouped_df.columns[len(keys) + 1 :])
