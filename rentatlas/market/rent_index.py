"""A monthly rent index adjusted for changes in the mix of neighbourhoods being advertised.

Log rent per square metre is modelled with neighbourhood and month fixed effects. Demeaning within each
neighbourhood removes its effect and leaves one equation per month. The system is solved with matrix-free
conjugate gradients: each iteration is one Spark pass over the neighbourhood-month pairs that have
listings, and the driver holds only vectors with one value per month.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentatlas.formatted.reconcile import reconciled_listings
from rentatlas.frames import create_small_dataframe
from rentatlas.functions.periods import is_calendar_month
from rentatlas.schemas import DOUBLE, INT, LONG, record
from rentatlas.storage.scratch import checkpointed

_MONTH_KEY = ["year", "month"]
_INDEX_SCHEMA = record(year=INT, month=INT, listings=LONG, rent_index=DOUBLE)

# The fit has converged when no month's mean log-rent residual exceeds this in absolute value.
_TOLERANCE = 1e-12


def monthly_rent_index(reconciled: DataFrame) -> DataFrame:
    """Compute the monthly rent index, with the earliest month as base 100.

    The index is null for months not connected to the base month through a chain of shared neighbourhoods.
    """
    spark = reconciled.sparkSession
    listing_count = F.col("listings")
    neighborhood_months = checkpointed(
        reconciled.where(
            is_calendar_month(F.col("month")) & (F.col("price_by_area") > 0)
        )
        .groupBy("id_neighborhood", "year", "month")
        .agg(
            F.count("*").alias("listings"),
            F.avg(F.log("price_by_area")).alias("log_rent"),
        )
    )
    demeaned_df = neighborhood_months.withColumn(
        "deviation",
        listing_count * (F.col("log_rent") - _weighted_place_mean("log_rent")),
    )
    monthly_totals = sorted(
        demeaned_df.groupBy("year", "month").sum("listings", "deviation").collect()
    )
    if not monthly_totals:
        return create_small_dataframe(spark, [], _INDEX_SCHEMA)

    def sum_neighborhood_means(values: np.ndarray) -> np.ndarray:
        """Average the monthly ``values`` per neighbourhood, then sum the means per month, both weighted by listings."""
        rows = [
            (row.year, row.month, value)
            for row, value in zip(monthly_totals, values.tolist())
        ]
        # Safe to broadcast: years have four digits, so there are at most 120,000 rows.
        joined_df = neighborhood_months.join(
            F.broadcast(
                create_small_dataframe(
                    spark, rows, record(year=INT, month=INT, value=DOUBLE)
                )
            ),
            _MONTH_KEY,
        )
        sums = (
            joined_df.withColumn("share", listing_count * _weighted_place_mean("value"))
            .groupBy(*_MONTH_KEY)
            .sum("share")
        )
        return np.array([total for _, _, total in sorted(sums.collect())])

    counts, deviations = np.array([row[2:] for row in monthly_totals], float).T
    is_connected = np.arange(len(monthly_totals)) == 0
    while (
        not is_connected.all()
        and (
            (is_reachable := sum_neighborhood_means(is_connected * 1.0) > 0)
            != is_connected
        ).any()
    ):
        is_connected = is_reachable
    month_effects = _solve_conjugate_gradient(
        lambda x: counts * x - sum_neighborhood_means(x),
        deviations * is_connected,
        counts,
    )
    index_values = np.where(
        is_connected, 100 * np.exp(month_effects - month_effects[0]), None
    )
    return create_small_dataframe(
        spark,
        [(*row[:3], value) for row, value in zip(monthly_totals, index_values)],
        _INDEX_SCHEMA,
    )


def _weighted_place_mean(value_col: str) -> Column:
    neighborhood_window = Window.partitionBy("id_neighborhood")
    return F.sum(F.col("listings") * F.col(value_col)).over(
        neighborhood_window
    ) / F.sum("listings").over(neighborhood_window)


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) == rhs`` for a symmetric positive semi-definite operator.

    ``scale`` is a diagonal preconditioner: ``scale * x`` should approximate ``matvec(x)``.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / scale
    while np.abs(residual / scale).max() > _TOLERANCE:
        product = matvec(direction)
        scaled_norm_sq = residual @ (residual / scale)
        step_size = scaled_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / scale
            + residual @ (residual / scale) / scaled_norm_sq * direction
        )
    return solution


def rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rent index over all reconciled listings."""
    return monthly_rent_index(reconciled_listings(spark, data_dir))
