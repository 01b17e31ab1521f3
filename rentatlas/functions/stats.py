"""Mergeable statistical aggregates that return null instead of raising on degenerate groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentatlas.schemas import DOUBLE, LONG, record

MIN_CORRELATION_PAIRS = 3


def sum_or_zero(column: Column) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def has_multiple_values(column: Column) -> Column:
    """Check whether a group has at least two distinct values, avoiding the floating-point error of a variance test."""
    return F.min(column) < F.max(column)


def mean_and_stddev(column: Column) -> Column:
    """Return a struct of the mean and population standard deviation. The latter is null for a constant column."""
    return F.struct(
        F.avg(column), F.when(has_multiple_values(column), F.stddev_pop(column))
    )


def _mask_incomplete_pairs(a: Column, b: Column) -> tuple[Column, Column]:
    return F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)


def correlation(a: Column, b: Column) -> Column:
    """Compute the Pearson correlation over complete pairs; null for fewer than three pairs or a constant column."""
    a, b = _mask_incomplete_pairs(a, b)
    is_defined = (
        (F.count(a) >= MIN_CORRELATION_PAIRS)
        & has_multiple_values(a)
        & has_multiple_values(b)
    )
    return F.when(
        is_defined, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )


def regression_metrics(label: Column, prediction: Column) -> list[Column]:
    """Compute ``test_rows``, ``r2``, ``rmse`` and ``mae`` in one pass over rows where both values are non-null."""
    label, prediction = _mask_incomplete_pairs(label, prediction)
    error = prediction - label
    mse = F.avg(error * error)
    return [
        F.count(error).alias("test_rows"),
        F.when(
            has_multiple_values(label), 1 - F.try_divide(mse, F.var_pop(label))
        ).alias("r2"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    ]


class RunningMeans:
    """Tracks means as a sum and a count per column, so partial aggregates merge exactly."""

    def __init__(self, *columns: str):
        self.columns = columns
        self.schema = record(
            *(
                record(**{f"{column}_sum": DOUBLE, f"{column}_count": LONG})
                for column in columns
            )
        )

    def start(self) -> list[Column]:
        """Return expressions that compute the partial aggregates from raw rows."""
        return [
            aggregate
            for column in self.columns
            for aggregate in (
                F.sum(F.col(column).cast("double")).alias(f"{column}_sum"),
                F.count(column).alias(f"{column}_count"),
            )
        ]

    @staticmethod
    def of_copies(column: str, count: Column) -> list[Column]:
        """Return the partial aggregate for the current row's non-null value repeated ``count`` times."""
        return [
            (F.col(column).cast("double") * count).alias(f"{column}_sum"),
            count.alias(f"{column}_count"),
        ]

    def merge(self) -> list[Column]:
        """Return expressions that merge partial aggregates into a single partial aggregate."""
        return [F.sum(name).alias(name) for name in self.schema.fieldNames()]

    def means(self) -> dict[str, Column]:
        """Compute each column's mean from a partial aggregate, or null if the column had no values."""
        return {
            column: F.try_divide(f"{column}_sum", f"{column}_count")
            for column in self.columns
        }
