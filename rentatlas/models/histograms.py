"""Executor-side helpers for :mod:`rentatlas.models.trees`: bin rows and build a histogram per tree node.

Bin ids are numbered consecutively across all features. A route maps rows to the target nodes: it is a node index,
``None`` for a branch with no target node, or ``(feature index, low, high, left route, right route)``. Rows whose
bin id for that feature is between ``low`` and ``high`` inclusive go right.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bin ids with shape (features, rows), the target value of each row, and the hash of each row.
Block = tuple[np.ndarray, np.ndarray, np.ndarray | None]
Route = int | tuple | None

_BLOCK_ROWS = 30_000
_DRAW_BITS = 16


def packed(
    batches: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray], kind: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Bin the features and serialise each block as one binary row. Expects columns ordered as features, label, hash."""

    def serialize_block(buffered_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        *features, labels, hashes = (
            column.to_numpy()
            for column in pa.Table.from_batches(buffered_batches).columns
        )
        bin_ids = np.empty((len(edges), len(labels)), kind)
        bin_offset = 0
        for feature_index, (values, bin_edges) in enumerate(
            zip(features, edges, strict=True)
        ):
            bin_ids[feature_index] = bin_offset + np.searchsorted(bin_edges, values)
            bin_offset += len(bin_edges) + 1
        return pa.record_batch(
            {
                "cells": [bin_ids.tobytes()],
                "labels": [labels.tobytes()],
                "hashes": [hashes.tobytes()],
            }
        )

    buffered_batches, row_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        row_count += len(batch)
        if row_count >= _BLOCK_ROWS:
            yield serialize_block(buffered_batches)
            buffered_batches, row_count = [], 0
    if row_count:
        yield serialize_block(buffered_batches)


def unpacked(row: Sequence[bytes], kind: np.dtype) -> Block:
    bin_ids, labels, hashes = map(np.frombuffer, row, (kind, np.float64, np.uint64))
    return bin_ids.reshape(-1, len(labels)), labels, hashes


def totals(
    blocks: Iterable[Block], trees: Sequence[tuple], nodes: int, width: int
) -> Iterator[np.ndarray]:
    """Yield the label count, sum and sum of squares per node and bin.

    Each tree is a ``(route, bootstrap key)`` pair. A key of ``None`` disables bootstrap sampling.
    """
    counts = np.zeros((nodes, width))
    sums = np.zeros((nodes, width), complex)
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(12)]
    )
    sample_counts_by_draw = np.searchsorted(
        poisson_cdf, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    ).astype(np.uint8)
    for bin_ids, labels, hashes in blocks:
        for route, bootstrap_key in trees:
            sample_counts = (
                None
                if bootstrap_key is None
                else sample_counts_by_draw.take(
                    _draw_from_hashes(hashes, bootstrap_key)
                )
            )
            sampled_indices = (
                np.arange(len(labels))
                if bootstrap_key is None
                else np.flatnonzero(sample_counts > 0)
            )
            rows_by_node = dict(_route_rows_to_leaves(route, bin_ids, sampled_indices))
            if not rows_by_node:
                continue
            row_indices = np.concatenate(list(rows_by_node.values()))
            histogram_size = len(rows_by_node) * width
            node_offsets = np.arange(0, histogram_size, width).repeat(
                [len(node_rows) for node_rows in rows_by_node.values()]
            )
            weights = (
                1.0
                if bootstrap_key is None
                else sample_counts.take(row_indices).astype(float)
            )
            moments = _pack_weighted_moments(labels.take(row_indices), weights)
            block_counts = np.zeros(histogram_size)
            block_sums = np.zeros(histogram_size, complex)
            for feature_bin_ids in bin_ids:
                flat_indices = node_offsets + feature_bin_ids.take(row_indices)
                np.add.at(block_counts, flat_indices, weights)
                np.add.at(block_sums, flat_indices, moments)
            for node, node_counts, node_sums in zip(
                rows_by_node,
                block_counts.reshape(-1, width),
                block_sums.reshape(-1, width),
            ):
                counts[node] += node_counts
                sums[node] += node_sums
    yield np.stack([counts, sums.real, sums.imag], axis=1)


def residuals(
    block: Block, trees: Sequence[tuple[Route, Sequence[float]]], scale: float
) -> Block:
    """Return the block with its labels replaced by residuals: the scaled label minus each tree's prediction."""
    bin_ids = block[0]
    residual_values = scale * block[1]
    for route, node_values in trees:
        for node, row_indices in _route_rows_to_leaves(
            route, bin_ids, np.arange(len(residual_values))
        ):
            residual_values[row_indices] -= node_values[node]
    return bin_ids, residual_values, None


def _draw_from_hashes(hashes: np.ndarray, bootstrap_key: np.uint64) -> np.ndarray:
    return ((hashes * bootstrap_key) >> np.uint64(64 - _DRAW_BITS)).view(np.int64)


def _pack_weighted_moments(
    values: np.ndarray, weights: np.ndarray | float
) -> np.ndarray:
    """Pack each weighted value and weighted square into a complex number so that one addition accumulates both."""
    moments = np.empty(len(values), complex)
    moments.real = weights * values
    moments.imag = moments.real * values
    return moments


def _route_rows_to_leaves(
    route: Route, bin_ids: np.ndarray, row_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(route, int):
        yield route, row_indices
    elif len(row_indices):
        feature_index, low, high, left, right = route
        feature_bin_ids = bin_ids[feature_index].take(row_indices)
        goes_right = (feature_bin_ids >= low) & (feature_bin_ids <= high)
        for branch, mask in ((left, ~goes_right), (right, goes_right)):
            if branch is not None:
                yield from _route_rows_to_leaves(
                    branch, bin_ids, row_indices.compress(mask)
                )
