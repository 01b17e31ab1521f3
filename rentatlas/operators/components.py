"""Connected components by randomised contraction.

Each iteration maps every node to the node with the smallest hash among itself and its neighbours, then
drops self-loops. This removes a constant fraction of the nodes, even on a long chain, so the number of
iterations is logarithmic and each is cheaper than the last. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (ICDE 2020).

The first iteration uses the smallest node ID instead, which contracts a group from
:func:`link_by_shared_key` in one step, regardless of its size.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentatlas.operators.joins import SideTable, join_side_table
from rentatlas.storage.scratch import materialize


def link_by_shared_key(members: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` connecting ``node`` values that match on all other columns.

    Each node is linked to the smallest node in its group, so a group of n nodes needs only n - 1 edges.
    """
    key_columns = [name for name in members.columns if name != "node"]
    min_nodes = (
        members.groupBy(*key_columns)
        .agg(F.min("node").alias("b"), F.max("node").alias("_last"))
        .where(F.col("b") < F.col("_last"))
        .drop("_last")
    )
    return join_side_table(members, min_nodes, key_columns).select(
        F.col("node").alias("a"), "b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for every node with an edge ``(a, b)`` to another node.

    ``component`` is the smallest node in the component and ``size`` is its node count.
    """
    mappings = []
    for iteration in count():
        edges = materialize(_normalize_edges(edges), "edges")
        mapping = SideTable(_get_min_neighbours(edges, iteration))
        if mappings and mapping.rows == 0:
            break
        mappings.append(mapping)
        edges = _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)

    labels = mappings[0].frame.withColumnsRenamed({"_node": "node", "_into": "_root"})
    for mapping in mappings[1:]:
        labels = _relabel_nodes(labels, "_root", mapping)
        if not mapping.is_broadcast:
            labels = materialize(labels, "labels")
    roots = labels.groupBy("_root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_side_table(labels, roots, ["_root"]).drop("_root")


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``size`` to rows with a ``node`` column; isolated nodes form singleton components."""
    joined = nodes.join(connected_components(edges), "node", "left")
    return joined.withColumns(
        {
            "component": F.coalesce("component", "node"),
            "size": F.coalesce("size", F.lit(1)),
        }
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _get_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def get_priority(column: str) -> Column:
        return F.xxhash64(F.lit(iteration), column) if iteration else F.col(column)

    min_endpoint = F.when(get_priority("a") <= get_priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("_node"), min_endpoint.alias("_into")
        )
        .groupBy("_node")
        .agg(F.min_by("_into", get_priority("_into")).alias("_into"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: SideTable) -> DataFrame:
    joined = mapping.join_to(df.withColumn("_node", F.col(column)), ["_node"], "left")
    return joined.withColumn(column, F.coalesce("_into", "_node")).drop(
        "_node", "_into"
    )
