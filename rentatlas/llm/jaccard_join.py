"""Exact Jaccard similarity self-join of documents on their word shingles.

The first pass counts shingles, and the second computes each document's prefix signatures (see :mod:`.shingles`).
Documents with identical shingle sets form one equivalence class. Classes that share a signature and pass the size
and positional filters are then verified against their actual words.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentatlas.llm.batches import (
    lengths_to_offsets,
    to_byte_strings,
    add_package_to_worker_path,
    make_list_array,
    make_struct_array,
    iter_text_slices,
    make_text_udf,
)
from rentatlas.llm.buckets import (
    CandidateBuckets,
    filter_to_shared_buckets,
    filter_candidate_members,
)
from rentatlas.llm.corpus import join_summary, make_temp_column_name, text_or_empty
from rentatlas.llm.shingles import (
    PrefixScheme,
    get_counter_indexes,
    exact_shingles,
    hash_shingles,
)
from rentatlas.llm.workspace import Workspace

_NUM_STRIPES = 1024
_STRIPE_SCHEMA = "stripe long, counts binary"
_PROFILE_SCHEMA = "n_shingles long, digest binary, signatures array<struct<bucket: long, reach: long>>"


class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle. A null text, or one without words, has no shingles and is never linked. Every row is a
    document, even if its id is duplicated or null; a component's id is null only if all of its ids are null.

    ``counters`` is the size of the shingle count table (two bytes per counter), the only data that is broadcast.
    Shingles in at most ``rare_count`` documents are indexed individually. Neither setting affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        shingle_words: int = 5,
        threshold: float = 0.8,
        counters: int = 2**23,
        rare_count: int = 64,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1 or counters < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and shingle_words and counters must be positive"
            )
        self._docs, self._spark = docs, docs.sparkSession
        self._shingle_words = shingle_words
        self._counters = counters
        self._rare_count = rare_count
        self._threshold = Fraction(threshold).limit_denominator(10**6)

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` per row, labelling connected components by smallest id."""
        return self._components().select("doc_id", "n_shingles", "component_id")

    def deduplicated(self) -> DataFrame:
        """Return the first row of each component, ordered by id and then text hash, with all its columns.

        Rows that tie on both are deduplicated to one. Rows without words are all kept.
        """
        rep_col = make_temp_column_name("verdict")
        representatives = (
            self._components()
            .where("is_first")
            .groupBy("doc_id", "text_hash", "n_shingles")
            .count()
        )
        representatives = representatives.select(F.struct("*").alias(rep_col)).hint(
            "shuffle_hash"
        )
        join_condition = F.col("doc_id").eqNullSafe(F.col(rep_col).doc_id) & (
            F.xxhash64("text") == F.col(rep_col).text_hash
        )
        has_duplicates = (F.col(rep_col)["count"] > 1) & (F.col(rep_col).n_shingles > 0)
        retained_docs = self._docs.join(
            representatives.where(~has_duplicates), join_condition, "left_semi"
        )
        if representatives.where(has_duplicates).isEmpty():
            return retained_docs
        return retained_docs.union(
            self._docs.join(representatives.where(has_duplicates), join_condition)
            .dropDuplicates([rep_col])
            .drop(rep_col)
        )

    def links(self) -> tuple[DataFrame, DataFrame]:
        """Return all links ``(class_a, class_b)`` between distinct sets, and ``(doc_id, class_id)`` per row.

        A class contains the documents with the same shingle set and is identified by their smallest id.
        """
        with Workspace(self._spark, "jaccard") as workspace:
            profiles, classes, buckets = self._index(workspace)
            pairs = buckets.links(workspace)
            for side in ("a", "b"):
                pairs = pairs.join(
                    classes.select("node", "first.doc_id").toDF(side, f"id_{side}"),
                    side,
                )
            pairs = pairs.select(
                F.least("id_a", "id_b").alias("class_a"),
                F.greatest("id_a", "id_b").alias("class_b"),
            )
            rows = profiles.join(classes, "digest", "left")
            membership = rows.select(
                "doc_id", F.coalesce("first.doc_id", "doc_id").alias("class_id")
            )
            output_workspace = Workspace(self._spark, "jaccard-links")
            return output_workspace.save(pairs), output_workspace.save(membership)

    def _components(self) -> DataFrame:
        with Workspace(self._spark, "jaccard") as workspace:
            profiles, classes, buckets = self._index(workspace)
            class_roots = buckets.components(workspace).find(
                classes.select("node", "digest", "first"), "node", "root"
            )
            representatives = class_roots.groupBy("root").agg(
                F.min("first").alias("leader")
            )
            labelled_classes = join_summary(
                class_roots, representatives, "root"
            ).select("digest", "leader")
            rows = profiles.join(labelled_classes, "digest", "left").select(
                "doc_id",
                "text_hash",
                "n_shingles",
                F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
                (F.col("leader").isNull() | _matches_document("leader")).alias(
                    "is_first"
                ),
            )
            return Workspace(self._spark, "jaccard-components").save(rows)

    def _index(
        self, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame, CandidateBuckets]:
        """Build a profile per row, a class per distinct non-empty set, and buckets of classes sharing a signature."""
        rows = self._docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            text_or_empty().alias("text"),
        )
        scheme = self._spark.sparkContext.broadcast(self._scheme(rows))
        length = self._shingle_words
        profile_udf = make_text_udf(
            self._spark,
            lambda texts: _compute_profiles(texts, length, scheme.value),
            _PROFILE_SCHEMA,
        )
        profiles = rows.select(
            "doc_id", "text_hash", profile_udf("text").alias("profile")
        )
        profiles = workspace.save(profiles.select("doc_id", "text_hash", "profile.*"))
        scheme.unpersist()

        classes = (
            profiles.where(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(
                F.min(
                    F.struct(
                        F.col("doc_id").isNull().alias("is_unnamed"),
                        "doc_id",
                        "text_hash",
                    )
                ).alias("first"),
                F.count("*").alias("standing"),
                F.first("n_shingles").alias("size"),
                F.first("signatures").alias("signatures"),
            )
        )
        classes = workspace.save(
            classes.withColumn("node", F.monotonically_increasing_id())
        )
        members = workspace.save(
            filter_to_shared_buckets(
                classes.select(F.inline("signatures"), "node", "standing", "size")
            )
        )
        members = workspace.save(filter_candidate_members(members, self._may_link()))

        candidates = (
            classes.join(members.select("node").distinct(), "node")
            .select("node", "first")
            .hint("shuffle_hash")
        )
        texts = workspace.save(
            rows.join(candidates, _matches_document("first"))
            .groupBy("node")
            .agg(F.first("text").alias("text"))
        )
        verify = partial(_verify_pairs, length=length, threshold=self._threshold)
        is_linked = make_text_udf(self._spark, verify, "boolean")
        return (
            profiles,
            classes,
            CandidateBuckets(members, texts, is_linked, self._may_link()),
        )

    def _may_link(self) -> str:
        """Return the positional filter as a SQL predicate.

        The overlap of two sets cannot exceed the number of shingles either has from their first shared signature on.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"least(one.reach, other.reach) * {denominator + numerator} >= (one.size + other.size) * {numerator}"

    def _scheme(self, rows: DataFrame) -> PrefixScheme:
        """Build the prefix scheme from corpus-wide hashed shingle counts, summed across tasks by stripe."""
        add_package_to_worker_path(self._spark)
        stripe_length = -(-self._counters // _NUM_STRIPES)
        count_partition = partial(
            _count_shingles, length=self._shingle_words, stripe_length=stripe_length
        )
        stripes = (
            rows.select("text")
            .mapInArrow(count_partition, _STRIPE_SCHEMA)
            .repartition("stripe")
        )
        totals = stripes.mapInArrow(_sum_stripes, _STRIPE_SCHEMA).toArrow()
        counts = np.zeros((_NUM_STRIPES, stripe_length), np.uint32)
        for stripe, values in _deserialise_stripes(totals):
            counts[stripe] = values

        # Store counts relative to the minimum so that 16 bits suffice for a corpus of any size.
        min_count = int(counts.min())
        median_count = int(np.median(counts[:: _NUM_STRIPES // 16]))
        limits = self._rare_count, median_count + 8 * (
            self._rare_count + int(median_count**0.5)
        )
        counts -= min_count
        relative_counts = (
            np.minimum(counts, 2**16 - 1, out=counts).astype(np.uint16).ravel()
        )
        return PrefixScheme(
            relative_counts,
            (limits[0] - min_count, limits[1] - min_count),
            self._threshold,
        )


def _matches_document(struct_col: str) -> Column:
    return F.expr(
        f"doc_id <=> {struct_col}.doc_id AND text_hash = {struct_col}.text_hash"
    )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], length: int, stripe_length: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_STRIPES * stripe_length, np.uint32)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            shingles = np.concatenate(
                list(hash_shingles(batch["text"][row_slice], length))
            )
            np.add.at(counts, get_counter_indexes(shingles, len(counts)), np.uint32(1))
    yield _serialise_stripes(enumerate(counts.reshape(_NUM_STRIPES, -1)))


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for stripe, values in _deserialise_stripes(batch):
            totals[stripe] = totals.get(stripe, np.int64(0)) + values
    yield _serialise_stripes(
        (stripe, np.minimum(values, 2**32 - 1).astype(np.uint32))
        for stripe, values in totals.items()
    )


def _serialise_stripes(stripes: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    compressor = zstandard.ZstdCompressor(level=1)
    rows = [
        {"stripe": stripe, "counts": compressor.compress(values)}
        for stripe, values in stripes
        if values.any()
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"stripe": pa.int64(), "counts": pa.binary()})
    )


def _deserialise_stripes(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for row in rows.to_pylist():
        yield row["stripe"], np.frombuffer(
            zstandard.decompress(row["counts"]), np.uint32
        )


def _compute_profiles(texts: pa.Array, length: int, scheme: PrefixScheme) -> pa.Array:
    shingle_sets = list(hash_shingles(texts, length))
    buckets, overlap_bounds = zip(*map(scheme.signatures, shingle_sets))
    signatures = make_struct_array(
        bucket=np.concatenate(buckets), reach=np.concatenate(overlap_bounds)
    )
    return make_struct_array(
        n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
        digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        signatures=make_list_array(
            signatures, lengths_to_offsets(list(map(len, buckets)))
        ),
    )


def _verify_pairs(
    ones: pa.Array, others: pa.Array, length: int, threshold: Fraction
) -> pa.Array:
    get_shingles = lru_cache(maxsize=64)(partial(exact_shingles, length=length))
    results = []
    for left, right in zip(
        map(get_shingles, to_byte_strings(ones)),
        map(get_shingles, to_byte_strings(others)),
    ):
        overlap = len(left & right)
        results.append(
            overlap * threshold.denominator
            >= (len(left) + len(right) - overlap) * threshold.numerator
        )
    return pa.array(results, pa.bool_())
