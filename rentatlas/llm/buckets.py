"""Build verified connected components from candidate buckets without enumerating the pairs within a cluster.

Each bucket member is first compared with a single hub, which connects n near-duplicates in n comparisons.
After that, only pairs whose texts are still in different components matter, and these become candidates only if they
pass a cheap prefilter. The resulting components are identical to those of an all-pairs comparison in every bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentatlas.llm.corpus import join_summary
from rentatlas.llm.union_find import UnionFind
from rentatlas.llm.workspace import Workspace

# Large buckets are split into tiles of about this many members per side to distribute comparisons across tasks.
_TILE = 2048

# Computing a sketch costs about as much as one comparison, so it is only worthwhile in buckets of at least this size.
_SKETCH_THRESHOLD = 5

# Approximate maximum size of buckets formed by chance collisions.
_SMALL_BUCKET_THRESHOLD = 32


class Sketch(NamedTuple):
    """A function that sketches ``(node, text)`` rows, and a SQL predicate that always holds for linked texts."""

    summarise: Callable[[DataFrame], DataFrame]
    may_link: str


def find_shared_buckets(postings: DataFrame, min_rows: int = 2) -> DataFrame:
    """Return each ``bucket`` with at least ``min_rows`` rows. These are rare in a corpus of mostly unique texts."""
    return (
        postings.groupBy("bucket")
        .count()
        .where(F.col("count") >= min_rows)
        .select("bucket")
    )


def filter_to_shared_buckets(postings: DataFrame, min_rows: int = 2) -> DataFrame:
    """Filter postings to the buckets returned by :func:`find_shared_buckets`."""
    return join_summary(
        postings, find_shared_buckets(postings, min_rows), "bucket", "left_semi"
    )


def filter_candidate_members(members: DataFrame, may_link: str) -> DataFrame:
    """Drop members of small buckets that have no candidate match in the bucket, as their text is not needed."""
    with_counts = join_summary(members, members.groupBy("bucket").count(), "bucket")
    small_buckets = with_counts.where(F.col("count") <= _SMALL_BUCKET_THRESHOLD)
    join_condition = F.expr(
        f"one.bucket = other.bucket AND one.node != other.node AND ({may_link})"
    )
    candidates = small_buckets.alias("one").join(
        small_buckets.alias("other"), join_condition, "left_semi"
    )
    return candidates.unionByName(
        with_counts.where(F.col("count") > _SMALL_BUCKET_THRESHOLD)
    ).drop("count")


@dataclass(frozen=True)
class CandidateBuckets:
    """Buckets of candidate near-duplicates to verify.

    ``members`` has columns ``(bucket, node, standing)``; the member with the highest ``standing`` is the bucket's hub.
    ``texts`` has columns ``(node, text)``.

    ``is_linked`` is the exact similarity check for two texts. ``may_link`` is a SQL predicate on the members aliased
    ``one`` and ``other``, which every linked pair satisfies in at least one of its buckets.
    """

    members: DataFrame
    texts: DataFrame
    is_linked: Callable[[Column, Column], Column]
    may_link: str = "true"
    sketch: Sketch | None = None

    def components(self, workspace: Workspace) -> UnionFind:
        if self.members.isEmpty():
            return UnionFind(workspace)
        sketches = self._sketches(workspace)
        hub_results = workspace.save(
            self._verified(self._not_ruled_out(self._hub_pairs(), sketches))
        )
        union_find = UnionFind(workspace, hub_results.where("linked"))
        multi_label_members = workspace.save(
            _get_multi_label_members(union_find.find(self.members, "node", "label"))
        )
        if not multi_label_members.isEmpty():
            compared_pairs = hub_results.select(
                F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
            )
            pairs = self._pairs_across(multi_label_members, sketches, workspace).join(
                compared_pairs, ["low", "high"], "left_anti"
            )
            union_find.union(
                hub_results.unionByName(workspace.save(self._verified(pairs))).where(
                    "linked"
                )
            )
        return union_find

    def links(self, workspace: Workspace) -> DataFrame:
        """Return each linked pair ``(a, b)`` once. Unlike the components, the output is quadratic in cluster size."""
        multi_label_members = _get_multi_label_members(
            self.members.withColumn("label", F.col("node"))
        )
        pairs = self._pairs_across(
            multi_label_members, self._sketches(workspace), workspace
        )
        return workspace.save(self._verified(pairs)).where("linked").select("a", "b")

    def _sketches(self, workspace: Workspace) -> DataFrame | None:
        """Compute sketches for texts in sufficiently large buckets, or return ``None`` if no sketch is configured."""
        if not self.sketch:
            return None
        members_to_sketch = filter_to_shared_buckets(self.members, _SKETCH_THRESHOLD)
        return workspace.save(
            self.sketch.summarise(
                self.texts.join(members_to_sketch, "node", "left_semi")
            )
        )

    def _not_ruled_out(self, pairs: DataFrame, sketches: DataFrame | None) -> DataFrame:
        """Filter out pairs whose sketches show that they cannot be linked."""
        if sketches is None:
            return pairs
        for node_col, side in (("a", "one"), ("b", "other")):
            pairs = pairs.join(
                sketches.alias(side), F.col(node_col) == F.col(f"{side}.node"), "left"
            )
        return pairs.where(f"({self.sketch.may_link}) IS NOT FALSE").select("a", "b")

    def _hub_pairs(self) -> DataFrame:
        """Pair each member with the hub of each of its buckets. Hubs are ranked globally, so the pairs are acyclic."""
        member_cols = ["node", *self.members.drop("bucket", "node", "standing").columns]
        hubs = self.members.groupBy("bucket").agg(
            F.max(F.struct("standing", *member_cols)).alias("one")
        )
        pairs = join_summary(
            self.members.select("bucket", F.struct(*member_cols).alias("other")),
            hubs,
            "bucket",
        )
        pairs = pairs.where(f"one.node != other.node AND ({self.may_link})")
        return pairs.select(
            F.col("one.node").alias("a"), F.col("other.node").alias("b")
        ).distinct()

    def _pairs_across(
        self, rows: DataFrame, sketches: DataFrame | None, workspace: Workspace
    ) -> DataFrame:
        """Generate candidate pairs across labels in each bucket. Pairs within its largest label are never generated."""
        conditions = ["other.is_inside OR one.label < other.label", self.may_link]
        if sketches is not None:
            rows = workspace.save(rows.join(sketches, "node", "left"))
            conditions.append(f"({self.sketch.may_link}) IS NOT FALSE")
        minority_rows = rows.where(~F.col("is_inside"))
        left = minority_rows.withColumns(
            {"row": _assign_tile("outsiders"), "column": _explode_tiles("everyone")}
        ).alias("one")
        right = rows.withColumns(
            {"row": _explode_tiles("outsiders"), "column": _assign_tile("everyone")}
        ).alias("other")
        pairs = left.join(right, ["bucket", "row", "column"]).where(
            " AND ".join(f"({cond})" for cond in conditions)
        )
        pair_key = F.least("one.node", "other.node").alias("low"), F.greatest(
            "one.node", "other.node"
        ).alias("high")
        unique_pairs = pairs.groupBy(*pair_key).agg(F.min("one.node").alias("a"))
        return unique_pairs.withColumn(
            "b",
            F.when(F.col("a") == F.col("low"), F.col("high")).otherwise(F.col("low")),
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Evaluate ``is_linked`` for each pair. ``a`` is skewed, so ``b`` is joined last to balance the tasks."""
        for node_col in ("a", "b"):
            pairs = pairs.join(self.texts.toDF(node_col, f"text_{node_col}"), node_col)
        return pairs.select(
            "a", "b", self.is_linked(F.col("text_a"), F.col("text_b")).alias("linked")
        )


def _get_multi_label_members(labelled_members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one label.

    Adds ``is_inside`` (whether the member has the bucket's most frequent label), ``outsiders`` (the number of members
    with any other label) and ``everyone`` (the bucket size).
    """
    label_counts = labelled_members.groupBy("bucket", "label").agg(
        F.count("*").alias("n")
    )
    multi_label_buckets = (
        label_counts.groupBy("bucket")
        .agg(
            F.max(F.struct("n", "label")).alias("largest"), F.sum("n").alias("everyone")
        )
        .withColumn("outsiders", F.col("everyone") - F.col("largest.n"))
        .where(F.col("outsiders") > 0)
    )
    rows = join_summary(labelled_members, multi_label_buckets, "bucket")
    return rows.withColumn("is_inside", F.col("label") == F.col("largest.label")).drop(
        "largest"
    )


def _assign_tile(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.ceil(F.col(count) / _TILE))


def _explode_tiles(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / _TILE) - 1))
