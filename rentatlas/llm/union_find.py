"""Union-find over a table of parent pointers, implemented entirely with Spark joins.

Each pass hooks every root that has an edge to a smaller root onto the smallest such root, then compresses all paths
by pointer jumping (Shiloach and Vishkin, 1982). The numbers of passes and jumps are both logarithmic. No step
collects a whole component: aggregates combine map-side, and AQE splits joins skewed by a large component's root.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentatlas.llm.corpus import join_summary
from rentatlas.llm.workspace import Workspace


class UnionFind:
    """Disjoint sets of 64-bit node ids. An unseen node is a singleton set.

    The optional ``initial_edges`` must be acyclic. Each ``b`` is assigned one of its ``a`` nodes as its parent.
    """

    def __init__(self, workspace: Workspace, initial_edges: DataFrame | None = None):
        self._workspace = workspace
        self._roots: DataFrame | None = None
        if initial_edges is not None:
            self._hook(initial_edges)

    def find(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Set ``output_col`` to the root of the node in ``node_col``."""
        if self._roots is None:
            return df.withColumn(output_col, F.col(node_col))
        return _follow_pointers(df, node_col, output_col, self._roots)

    def union(self, edges: DataFrame) -> None:
        """Merge the sets containing nodes ``a`` and ``b`` for every edge."""
        while not (
            edges := self._workspace.save(self._between_roots(edges).distinct())
        ).isEmpty():
            self._hook(edges)

    def _between_roots(self, edges: DataFrame) -> DataFrame:
        root_edges = self.find(self.find(edges, "a", "a"), "b", "b").where(
            F.col("a") != F.col("b")
        )
        return root_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )

    def _hook(self, edges: DataFrame) -> None:
        pointers = edges.groupBy(F.col("b").alias("child")).agg(
            F.min("a").alias("parent"), F.lit(False).alias("at_root")
        )
        while True:
            pointers = self._workspace.save(_jump_pointers(_jump_pointers(pointers)))
            if pointers.where(~F.col("at_root")).isEmpty():
                break
        pointers = pointers.select("child", "parent")
        if self._roots is not None:
            pointers = self._workspace.save(
                _follow_pointers(self._roots, "parent", "parent", pointers).unionByName(
                    pointers
                )
            )
        self._roots = pointers


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Point every node at its grandparent and flag the nodes now known to point at a root."""
    return join_summary(
        pointers,
        pointers.toDF("parent", "grandparent", "above_at_root"),
        "parent",
        "left",
    ).select(
        "child",
        F.coalesce("grandparent", "parent").alias("parent"),
        F.coalesce("above_at_root", F.lit(True)).alias("at_root"),
    )


def _follow_pointers(
    df: DataFrame, node_col: str, output_col: str, pointers: DataFrame
) -> DataFrame:
    joined_df = df.join(
        pointers.toDF("pointer_from", "pointer_to"),
        F.col(node_col) == F.col("pointer_from"),
        "left",
    )
    return joined_df.withColumn(output_col, F.coalesce("pointer_to", node_col)).drop(
        "pointer_from", "pointer_to"
    )
