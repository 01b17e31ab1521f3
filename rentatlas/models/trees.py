"""Histogram-based regression trees for one-hot features, with a per-row cost independent of cardinality.

Spark ML stores and scans a bin for every vector slot of every row, although a one-hot block has at most one slot set.
Here each row has one bin per input column, and each category is still a one-vs-rest split candidate. For each tree
level, one job aggregates all rows by node and bin, and only those histograms leave the executors.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.concurrency import parallel_map
from rentatlas.models import histograms
from rentatlas.models.dataset import LABEL
from rentatlas.models.tree_models import TREE_MODELS, Node, to_spark_model

# Spark ML's defaults: bins per numeric feature, and the approximate sample size for choosing bin edges.
_MAX_BINS = 32
_BIN_EDGE_SAMPLE_SIZE = 10_000

_ROWS_PER_PARTITION = 1_000_000
_CELLS_PER_JOB = 2**19
_MAX_CELLS_PER_MERGE = 2**21

# Each round derives its residuals from the previous round's. Cap the lineage so lost partitions recompute quickly.
_MAX_CHAINED_ROUNDS = 5

_SUPPORTED_PARAMS = {
    "labelCol",
    "seed",
    "maxDepth",
    "numTrees",
    "bootstrap",
    "featureSubsetStrategy",
    "maxIter",
    "stepSize",
}


def supports_binned_fit(regressor: Estimator) -> bool:
    """Return whether this is a tree regressor whose params are all supported by :meth:`BinnedRows.fit`."""
    explicit_params = {
        param.name: regressor.getOrDefault(param)
        for param in regressor.params
        if regressor.isSet(param)
    }
    return (
        type(regressor) in TREE_MODELS
        and explicit_params.keys() <= _SUPPORTED_PARAMS
        and explicit_params.get("labelCol") == LABEL
        and explicit_params.get("featureSubsetStrategy", "all") in ("all", "onethird")
    )


class BinnedRows:
    """Cached blocks of binned training rows.

    ``edges`` holds the bin edges of each input column. ``categorical`` is the number of leading categorical columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD,
        edges: Sequence[np.ndarray],
        categorical: int,
    ):
        self.spark, self.blocks = spark, blocks
        self._edges = edges
        self._categorical = categorical
        self._starts = np.cumsum(
            [0, *(len(column_edges) + 1 for column_edges in edges)]
        ).tolist()
        # Each bin edge is a split candidate. Candidates are ordered by vector slot.
        self._splits = [
            (index, edge)
            for index, column_edges in enumerate(edges)
            for edge in range(len(column_edges))
        ]
        num_one_hot = sum(map(len, edges[:categorical]))
        numeric_slots = (
            num_one_hot + index - categorical for index, _ in self._splits[num_one_hot:]
        )
        self._split_slots = np.array([*range(num_one_hot), *numeric_slots], int)
        self._slots = num_one_hot + len(edges) - categorical

    def fit(self, regressor: Estimator) -> Model:
        """Fit a regressor accepted by :func:`supports_binned_fit` and return the Spark ML model."""
        if isinstance(regressor, GBTRegressor):
            roots, weights = self._boost(regressor)
        else:
            num_trees = (
                regressor.getNumTrees()
                if isinstance(regressor, RandomForestRegressor)
                else 1
            )
            roots = self._grow(self.blocks, regressor, range(num_trees))
            weights = [1.0] * num_trees
        return to_spark_model(self.spark, regressor, roots, weights, self._slots)

    def are_nested(self, regressors: Sequence[Estimator]) -> bool:
        """Return whether the regressors are supported random forests that differ only in depth and number of trees."""
        if not all(
            supports_binned_fit(regressor)
            and isinstance(regressor, RandomForestRegressor)
            for regressor in regressors
        ):
            return False
        return (
            len(
                {
                    (
                        forest.getSeed(),
                        forest.getBootstrap(),
                        self._slots_per_split(forest),
                    )
                    for forest in regressors
                }
            )
            == 1
        )

    def fit_nested(self, forests: Sequence[RandomForestRegressor]) -> list[Model]:
        """Fit forests accepted by :meth:`are_nested`, aggregating shared nodes once. Results match :meth:`fit`.

        A node's row and feature samples are determined by the seed, tree ID and node position. A smaller forest
        therefore equals the first trees of a larger one, truncated to its depth.
        """
        largest = max(forests, key=lambda forest: forest.getNumTrees())
        max_depth = max(forest.getMaxDepth() for forest in forests)
        full_trees = self._grow(
            self.blocks,
            largest.copy().setMaxDepth(max_depth),
            range(largest.getNumTrees()),
        )

        def build_model(forest: RandomForestRegressor) -> Model:
            roots = [
                root.top(forest.getMaxDepth())
                for root in full_trees[: forest.getNumTrees()]
            ]
            return to_spark_model(
                self.spark, forest, roots, [1.0] * len(roots), self._slots
            )

        return parallel_map(self.spark, build_model, forests)

    def _boost(self, regressor: GBTRegressor) -> tuple[list[Node], list[float]]:
        """Fit the first tree to the label and the rest to the negative gradient (twice the residual), like Spark ML."""
        roots, weights, updates, cached = (
            self._grow(self.blocks, regressor, [0]),
            [1.0],
            [],
            [],
        )
        try:
            for iteration in range(1, regressor.getMaxIter()):
                leaves = [node for node in roots[-1].walk() if not node.children]
                updates.append(
                    (
                        _build_route(roots[-1], _index_nodes(leaves)),
                        [2 * weights[-1] * leaf.mean for leaf in leaves],
                    )
                )
                if cached and iteration % _MAX_CHAINED_ROUNDS:
                    gradients = cached[-1].map(
                        partial(histograms.residuals, trees=updates[-1:], scale=1.0)
                    )
                else:
                    gradients = self.blocks.map(
                        partial(histograms.residuals, trees=list(updates), scale=2.0)
                    )
                cached.append(gradients.persist(StorageLevel.MEMORY_AND_DISK))
                roots += self._grow(gradients, regressor, [iteration])
                weights.append(regressor.getStepSize())
                if len(cached) > 1:
                    cached.pop(0).unpersist()
        finally:
            for gradients in cached:
                gradients.unpersist()
        return roots, weights

    def _grow(
        self, blocks: RDD, regressor: Estimator, trees: Sequence[int]
    ) -> list[Node]:
        """Grow one tree per ID in ``trees`` using histogram subtraction.

        Only the smaller sibling is aggregated; the other's histogram is derived by subtracting it from the parent's.
        """
        roots = {tree_id: Node() for tree_id in trees}
        seed = regressor.getSeed() % 2**64
        max_depth = regressor.getMaxDepth()
        bootstrap_keys, subset_size = dict.fromkeys(trees), self._slots_per_split(
            regressor
        )
        if isinstance(regressor, RandomForestRegressor) and regressor.getBootstrap():
            bootstrap_keys = {
                tree_id: np.uint64(np.random.PCG64([seed, tree_id]).random_raw() | 1)
                for tree_id in trees
            }
        pending = [(tree_id, root, None, None) for tree_id, root in roots.items()]

        def process_node(tree_id: int, node: Node, histogram: np.ndarray) -> None:
            node.sums = histogram[:, : self._starts[1]].sum(axis=1)
            if max_depth:
                feature_mask = (
                    np.random.default_rng([seed, tree_id, node.place]).permutation(
                        self._slots
                    )
                    < subset_size
                )
                self._split(node, histogram, feature_mask)
            if node.children and node.place.bit_length() < max_depth:
                pending.append(
                    (
                        tree_id,
                        *sorted(node.children, key=lambda child: child.sums[0]),
                        histogram,
                    )
                )

        nodes_per_job = max(_CELLS_PER_JOB // self._starts[-1], 1)
        while pending:
            batch, pending[-nodes_per_job:] = pending[-nodes_per_job:], []
            node_indexes = _index_nodes([node for _, node, _, _ in batch])
            routes = [
                (_build_route(roots[tree_id], node_indexes), bootstrap_keys[tree_id])
                for tree_id in {tree_id for tree_id, *_ in batch}
            ]
            for (tree_id, node, sibling, parent_histogram), histogram in zip(
                batch, self._totals(blocks, routes, len(batch))
            ):
                process_node(tree_id, node, histogram)
                if sibling:
                    process_node(tree_id, sibling, parent_histogram - histogram)
        return list(roots.values())

    def _slots_per_split(self, regressor: Estimator) -> int:
        strategy = (
            regressor.getFeatureSubsetStrategy()
            if regressor.hasParam("featureSubsetStrategy")
            else "all"
        )
        use_one_third = strategy == "onethird" or (
            strategy == "auto" and regressor.getNumTrees() > 1
        )
        return math.ceil(self._slots / 3) if use_one_third else self._slots

    def _totals(self, blocks: RDD, routes: list[tuple], nodes: int) -> np.ndarray:
        partial_histograms = blocks.mapPartitions(
            partial(
                histograms.totals, trees=routes, nodes=nodes, width=self._starts[-1]
            )
        )
        fan_in = max(_MAX_CELLS_PER_MERGE // (nodes * self._starts[-1]), 2)
        return partial_histograms.treeReduce(
            np.add, max(math.ceil(math.log(blocks.getNumPartitions(), fan_in)), 1)
        )

    def _split(
        self, node: Node, histogram: np.ndarray, feature_mask: np.ndarray
    ) -> None:
        """Apply the split that most reduces squared error, if any, among the features in ``feature_mask``."""
        right_stats_by_column = [
            (
                bins[:, :-1]
                if index < self._categorical
                else bins[:, :0:-1].cumsum(axis=1)[:, ::-1]
            )
            for index, bins in enumerate(
                np.split(histogram, self._starts[1:-1], axis=1)
            )
        ]
        right = np.hstack(right_stats_by_column)
        (candidates,) = np.nonzero(
            (right[0] > 0) & (right[0] < node.sums[0]) & feature_mask[self._split_slots]
        )
        right = right[:, candidates]
        left = node.sums[:, None] - right
        # Compare the square root of the gain to avoid overflow with very large labels.
        sqrt_gains = (
            np.sqrt(left[0] * right[0])
            / node.sums[0]
            * np.abs(left[1] / left[0] - right[1] / right[0])
        )
        # Use tolerances so that floating-point error cannot create a split or break a tie. Ties go to the first slot.
        if not sqrt_gains.max(initial=0) > 1e-12 * abs(node.mean):
            return
        best = int(np.argmax(sqrt_gains >= sqrt_gains.max() * (1 - 1e-10)))
        index, edge = self._splits[candidates[best]]
        bin_index = self._starts[index] + edge
        node.children = Node(2 * node.place, left[:, best].copy()), Node(
            2 * node.place + 1, right[:, best].copy()
        )
        node.gain, node.slot = float(sqrt_gains[best] ** 2), int(
            self._split_slots[candidates[best]]
        )
        if index < self._categorical:
            node.test = index, bin_index, bin_index
        else:
            node.test, node.threshold = (
                index,
                bin_index + 1,
                self._starts[index + 1] - 1,
            ), float(self._edges[index][edge])


@contextmanager
def binned_rows(
    usable: DataFrame,
    rows: int,
    widths: Mapping[str, int],
    numbers: Sequence[str],
    row_hash: Column,
) -> Iterator[BinnedRows]:
    """Yield binned rows, cached until the context exits. ``row_hash`` determines row order and all row sampling.

    ``rows`` is the row count of ``usable``. ``widths`` holds the one-hot vector size for each ``<feature>_index``
    column; an index equal to that size encodes as all zeros.
    """
    spark = usable.sparkSession
    input_columns = [*(f"{name}_index" for name in widths), *numbers]
    projected = usable.select(
        *(F.col(name).cast("double") for name in (*input_columns, LABEL)),
        row_hash.alias("_hash"),
    )
    sample = (
        projected.where(F.pmod("_hash", F.lit(rows)) < _BIN_EDGE_SAMPLE_SIZE)
        .select(*numbers)
        .collect()
    )
    edges = [np.arange(width) + 0.5 for width in widths.values()]
    edges += map(_edges, np.array(sample, float).reshape(-1, len(numbers)).T)
    bin_dtype = np.min_scalar_type(sum(len(column_edges) + 1 for column_edges in edges))

    cores = spark.sparkContext.defaultParallelism
    partitioned = projected.repartition(
        cores * math.ceil(rows / cores / _ROWS_PER_PARTITION), "_hash"
    )
    pack = partial(histograms.packed, edges=edges, kind=bin_dtype)
    packed = partitioned.sortWithinPartitions("_hash").mapInArrow(
        pack, "cells binary, labels binary, hashes binary"
    )
    blocks = packed.rdd.map(partial(histograms.unpacked, kind=bin_dtype)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        blocks.count()
        yield BinnedRows(spark, blocks, edges, len(widths))
    finally:
        blocks.unpersist()


def _edges(numbers: np.ndarray) -> np.ndarray:
    """Return approximately equal-frequency bin edges, placed at midpoints between adjacent distinct values."""
    values, counts = np.unique(numbers, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _MAX_BINS:
        return midpoints
    cumulative_counts, edges = counts.cumsum(), []
    for index, midpoint in enumerate(midpoints):
        target_count = (len(edges) + 1) * len(numbers) / _MAX_BINS
        if abs(cumulative_counts[index] - target_count) < abs(
            cumulative_counts[index + 1] - target_count
        ):
            edges.append(midpoint)
    return np.array(edges)


def _index_nodes(nodes: Sequence[Node]) -> dict[Node, int]:
    return {node: index for index, node in enumerate(nodes)}


def _build_route(node: Node, numbers: Mapping[Node, int]) -> histograms.Route:
    if not node.children:
        return numbers.get(node)
    branches = [_build_route(child, numbers) for child in node.children]
    return None if branches == [None, None] else (*node.test, *branches)
