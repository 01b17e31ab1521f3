"""Grown trees as stock Spark ML models, which score, save and load without this library."""

import json
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rentatlas.concurrency import parallel_map
from rentatlas.frames import create_small_dataframe
from rentatlas.storage.scratch import ScratchFolder

TREE_MODELS = {
    DecisionTreeRegressor: DecisionTreeRegressionModel,
    RandomForestRegressor: RandomForestRegressionModel,
    GBTRegressor: GBTRegressionModel,
}

_SAVED_NODE_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double, "
    "leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"
)


@dataclass(eq=False)
class Node:
    """``sums`` are the count, sum and sum of squares of its labels. The children of place n are 2n and 2n + 1.

    Rows go to the second child if their ``slot`` is above ``threshold``, or is set if it is a one-hot slot without
    one. ``test`` says the same of binned rows, as the start of a route.
    """

    place: int = 1
    sums: np.ndarray | None = None
    children: tuple["Node", ...] = ()
    gain: float = -1.0
    slot: int = -1
    threshold: float | None = None
    test: tuple[int, ...] = ()

    @property
    def mean(self) -> float:
        return float(self.sums[1] / self.sums[0])

    def walk(self) -> Iterator["Node"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def top(self, depth: int) -> "Node":
        """The tree as it was when it had grown to this depth."""
        if not depth:
            return Node(self.place, self.sums)
        return replace(
            self, children=tuple(child.top(depth - 1) for child in self.children)
        )


def to_spark_model(
    spark: SparkSession,
    regressor: Estimator,
    roots: Sequence[Node],
    weights: Sequence[float],
    slots: int,
) -> Model:
    """The kind of model that ``regressor`` fits, with these trees. They are handed over in Spark ML's saved form."""
    kind = TREE_MODELS[type(regressor)]

    def metadata(model_class: type, uid: str, parameters: dict) -> str:
        about = {
            "class": f"org.apache.spark.ml.regression.{model_class.__name__}",
            "uid": uid,
        }
        origin = {"timestamp": int(time.time() * 1000), "sparkVersion": spark.version}
        shape = {"numFeatures": slots, "numTrees": len(roots)}
        return json.dumps(
            about | origin | shape | {"paramMap": parameters, "defaultParamMap": {}}
        )

    settings = {
        parameter.name: value
        for parameter, value in regressor.extractParamMap().items()
    }
    parts = {"metadata": ([(metadata(kind, regressor.uid, settings),)], "value string")}
    if kind is DecisionTreeRegressionModel:
        parts["data"] = _serialize_nodes(roots[0]), _SAVED_NODE_SCHEMA
    else:
        nodes = [
            (number, node)
            for number, root in enumerate(roots)
            for node in _serialize_nodes(root)
        ]
        shared = {
            name: value
            for name, value in settings.items()
            if hasattr(DecisionTreeRegressor, name)
        }
        trees = [
            (
                number,
                metadata(
                    DecisionTreeRegressionModel, f"{regressor.uid}_{number}", shared
                ),
                weight,
            )
            for number, weight in enumerate(weights)
        ]
        parts["data"] = nodes, f"treeID int, nodeData struct<{_SAVED_NODE_SCHEMA}>"
        parts["treesMetadata"] = trees, "treeID int, metadata string, weights double"

    def write(name: str) -> None:
        rows, schema = parts[name]
        writer = (
            create_small_dataframe(spark, rows, StructType.fromDDL(schema))
            .coalesce(1)
            .write
        )
        writer.save(
            f"{folder.path}/{name}", "text" if name == "metadata" else "parquet"
        )

    folder = ScratchFolder(spark, "trees")
    try:
        parallel_map(spark, write, parts)
        return kind.load(folder.path)
    finally:
        folder.remove()


def _serialize_nodes(root: Node) -> list[tuple]:
    ids = {node: number for number, node in enumerate(root.walk())}
    rows = []
    for node, number in ids.items():
        count, _, squares = sums = node.sums.tolist()
        if not node.children:
            split = (-1, [], -1)
        else:
            split = (
                (node.slot, [0.0], 2)
                if node.threshold is None
                else (node.slot, [node.threshold], -1)
            )
        variance = max(squares / count - node.mean * node.mean, 0.0)
        children = [ids[child] for child in node.children] or [-1, -1]
        rows.append(
            (
                number,
                node.mean,
                variance,
                sums,
                round(count),
                node.gain,
                *children,
                split,
            )
        )
    return rows
