"""Compress training data into a few weighted rows with an equivalent least squares objective.

A linear model's squared error depends only on sufficient statistics: the row count, column sums and cross products.
Each task therefore replaces every combination of categories with its mean, and restores the within-group scatter
with two rows per numeric column. All rows contribute to the fit, but only the weighted rows need to be vectorised.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEIGHT_COLUMN = "rows_represented"

_ROWS_AT_ONCE = 200_000


def compress_training_rows(
    rows: DataFrame, index_columns: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Compress null-free training rows into rows weighted by ``WEIGHT_COLUMN``.

    ``index_columns`` hold category indexes. ``numeric_columns`` must include the label.
    """
    projected = rows.select(
        *(F.col(name).cast("double") for name in (*index_columns, *numeric_columns))
    )
    schema = projected.withColumn(WEIGHT_COLUMN, F.lit(1.0)).schema.toNullable()
    return projected.mapInArrow(
        partial(_compress_batches, categorical=len(index_columns)), schema
    )


def _compress_batches(
    batches: Iterable[pa.RecordBatch], categorical: int
) -> Iterator[pa.RecordBatch]:
    def compress(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]
        )
        compressed, weights = _build_weighted_rows(columns, categorical)
        return pa.record_batch(
            [*compressed, weights], names=[*buffer[0].schema.names, WEIGHT_COLUMN]
        )

    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _ROWS_AT_ONCE:
            yield compress(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield compress(buffer)


def _build_weighted_rows(
    columns: np.ndarray, categorical: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the compressed columns and their row weights.

    Weights are whole numbers, so category counts stay exact and constant features stay constant.
    """
    group_ids, num_scatter_rows = np.zeros(columns.shape[1], np.int64), 2 * (
        len(columns) - categorical
    )
    for index in columns[:categorical].astype(np.int64):
        _, group_ids = np.unique(
            group_ids * (index.max() + 1) + index, return_inverse=True
        )
    weights = np.bincount(group_ids).astype(float)
    largest_group = weights.argmax()
    if weights[largest_group] <= num_scatter_rows:
        return columns, np.ones(len(group_ids))

    means = np.array([np.bincount(group_ids, column) / weights for column in columns])
    deviations = columns[categorical:] - means[categorical:].take(group_ids, axis=1)
    # The R factor has the same cross products as the deviations. Applying each offset with both signs preserves sums.
    offsets = np.pad(
        np.linalg.qr(deviations.T, mode="r").T / np.sqrt(2), ((categorical, 0), (0, 0))
    )
    centre = means[:, [largest_group]]
    weights[largest_group] -= num_scatter_rows
    return np.hstack([means, centre + offsets, centre - offsets]), np.append(
        weights, np.ones(num_scatter_rows)
    )
