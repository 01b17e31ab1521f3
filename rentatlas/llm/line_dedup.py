"""Exact and near-duplicate line removal across a corpus, using only Spark expressions.

Each distinct line gets a MinHash signature over its character shingles. Lines that share an LSH band are compared
exactly, union-find merges those that meet the similarity threshold, and one line per connected component is kept.
Lines and shingles are identified by 64-bit hashes.
"""

import random
from dataclasses import dataclass
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentatlas.llm.buckets import CandidateBuckets, Sketch, find_shared_buckets
from rentatlas.llm.corpus import join_summary, apply_bloom_filter, make_temp_column_name
from rentatlas.llm.union_find import UnionFind
from rentatlas.llm.workspace import Workspace

# UTF-32 allows direct access to a shingle by offset, whereas UTF-8 needs a scan from the start of the line each time.
_CHARACTER_BYTES = 4

# Shingles per exploded row; must be a power of two. They share one lookup and one update of their line's signature.
_SHINGLES_PER_ROW = 32

# With many more words, the generated join code exceeds the JVM's compilation size limit.
_SKETCH_WORDS = 20


@dataclass(frozen=True)
class LineSimilarity:
    """MinHash LSH settings. Lines link if they share a band and their Jaccard similarity is at least ``threshold``.

    With the defaults, a pair at the threshold shares a band with probability 99.5%, and a pair at 0.9 with 99.998%.
    """

    threshold: float = 0.8
    shingle_length: int = 7
    bands: int = 10
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_length, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and the other settings must be positive"
            )

    def band_keys(self, lines: DataFrame) -> DataFrame:
        """Compute LSH band keys, returning ``(node, copies, length, buckets)`` for ``(node, copies, line)``.

        No shuffle is needed if the input is already partitioned by node.
        """
        encoded_lines = lines.withColumn("wide", F.encode("line", "UTF-32"))
        offsets = F.explode(
            F.sequence(F.lit(1), "last", F.lit(_CHARACTER_BYTES * _SHINGLES_PER_ROW))
        )
        rows = encoded_lines.withColumn(
            "last", self._last_offset(F.col("wide"))
        ).withColumn("offset", offsets)
        minhashes = [f"min(least({permutation}))" for permutation in self._orders()]
        bands = (
            minhashes[start : start + self.band_rows]
            for start in range(0, len(minhashes), self.band_rows)
        )
        keys = (
            f"xxhash64({band_index}, {', '.join(band)})"
            for band_index, band in enumerate(bands)
        )
        return (
            rows.selectExpr("node", "copies", "last", *self._row_hashes())
            .groupBy("node")
            .agg(F.max("copies"), F.max("last"), F.expr(f"array({', '.join(keys)})"))
            .toDF("node", "copies", "length", "buckets")
        )

    def parity_sketch(self) -> Sketch:
        """Build a parity sketch for prefiltering candidate pairs.

        Each shingle flips one bit. Shared shingles cancel out, so the Hamming distance between two sketches is a
        lower bound on the size of the symmetric difference of their shingle sets.
        """
        word_cols = [f"word_{index}" for index in range(_SKETCH_WORDS)]

        def compute_sketches(texts: DataFrame) -> DataFrame:
            shingles = texts.select(
                "node",
                F.explode(F.array_distinct(self._shingles(F.col("text")))).alias(
                    "shingle"
                ),
            )
            by_word = shingles.groupBy(
                "node",
                F.expr(f"pmod(shiftright(shingle, 6), {len(word_cols)})").alias("word"),
            )
            parities = by_word.agg(
                F.count("*").alias("n"),
                F.expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS bits"),
            )
            columns = (
                F.expr(f"bit_or(if(word = {index}, bits, 0)) AS {word}")
                for index, word in enumerate(word_cols)
            )
            return parities.groupBy("node").agg(F.sum("n").alias("size"), *columns)

        # Doubles represent these small integers exactly and avoid the overflow checks of integer addition.
        numerator, denominator = self._share.as_integer_ratio()
        bound_sql = f"* {denominator + numerator} <= (double(one.size) + other.size) * {denominator - numerator}"
        hamming_sql = " + ".join(
            f"double(bit_count(one.{word} ^ other.{word}))" for word in word_cols
        )
        return Sketch(
            compute_sketches,
            f"abs(double(one.size) - other.size) {bound_sql} AND ({hamming_sql}) {bound_sql}",
        )

    def is_linked(self, left: Column, right: Column) -> Column:
        """Check whether the exact Jaccard similarity of two lines meets the threshold.

        The line lengths give an upper bound on the union size, which confirms most links without building the union.
        """
        numerator, denominator = self._share.as_integer_ratio()
        total_shingles = self._positions(left) + self._positions(right)
        left = self._shingles(left)
        right = self._shingles(right)
        overlap = F.size(F.array_intersect(left, right)).cast("long")
        union_size = F.size(F.array_union(left, right)).cast("long")
        return (overlap * (denominator + numerator) >= total_shingles * numerator) | (
            overlap * denominator >= union_size * numerator
        )

    @property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _orders(self) -> list[str]:
        """Return a SQL list of a row's permuted hashes for each value of the MinHash signature.

        XORing a random hash with a fixed mask permutes the shingles. Each row of a band uses different leading bits.
        """
        rng, permutations = random.Random(self.seed), []
        for band, row in product(range(self.bands), range(self.band_rows)):
            shift, mask = 40 * row // self.band_rows, rng.getrandbits(64) - 2**63
            permuted_hashes = (
                f"shiftleft(h{index}, {shift}) ^ {mask}L"
                for index in range(_SHINGLES_PER_ROW)
            )
            permutations.append(", ".join(permuted_hashes))
        return permutations

    def _row_hashes(self) -> list[str]:
        """Return SQL for the shingle hashes starting at ``offset``, padding the row with the last shingle."""
        width = _CHARACTER_BYTES * self.shingle_length
        return [
            f"xxhash64(substring(wide, least(offset | {_CHARACTER_BYTES * index}, last), {width})) AS h{index}"
            for index in range(_SHINGLES_PER_ROW)
        ]

    def _shingles(self, line: Column) -> Column:
        def compute_hashes(encoded_line: Column) -> Column:
            offsets = F.sequence(
                F.lit(1), self._last_offset(encoded_line), F.lit(_CHARACTER_BYTES)
            )
            width = _CHARACTER_BYTES * self.shingle_length
            return F.transform(
                offsets,
                lambda offset: F.xxhash64(F.substring(encoded_line, offset, width)),
            )

        # Bind the encoded line through a single-element array to avoid re-encoding it for every shingle.
        return F.transform(F.array(F.encode(line, "UTF-32")), compute_hashes)[0]

    def _positions(self, line: Column) -> Column:
        return (
            F.greatest(F.length(line).cast("long") - self.shingle_length, F.lit(0)) + 1
        )

    def _last_offset(self, encoded_line: Column) -> Column:
        return (
            F.greatest(
                F.length(encoded_line) - _CHARACTER_BYTES * self.shingle_length,
                F.lit(0),
            )
            + 1
        )


def deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep the first occurrence, by ``doc_id`` and position, in each connected component of similar lines.

    Every row is returned, with ``text`` reduced to its remaining lines and ``n_removed_lines`` added. Lines are split
    on ``\\n`` and compared in full, without normalisation. Blank lines are always kept, and a line shorter than a
    shingle matches only exact duplicates. A null text stays null, and a text with every line removed becomes empty.

    Null ids sort last. Rows with the same id are ordered by text hash. Rows with the same id and text are treated
    as one document and all get the same result.
    """
    spark = docs.sparkSession
    occurrences = _extract_line_occurrences(docs)
    with Workspace(spark, "lines") as workspace:
        distinct_lines = occurrences.groupBy("node").agg(
            F.count("*").alias("copies"), F.first("line").alias("line")
        )
        signatures = workspace.save(similarity.band_keys(distinct_lines))
        # The original of a group of near-duplicates is likely the most frequent line, or else the shortest.
        priority = (F.shiftleft("copies", 20) - F.col("length")).alias("standing")
        postings = signatures.select(
            F.explode("buckets").alias("bucket"), "node", priority
        )
        shared_buckets = workspace.save(find_shared_buckets(postings))
        members = workspace.save(
            join_summary(
                apply_bloom_filter(postings, shared_buckets, "bucket"),
                shared_buckets,
                "bucket",
            )
        )
        candidates = workspace.save(
            _get_candidate_occurrences(
                occurrences, workspace.save(_find_candidate_nodes(signatures, members))
            )
        )
        texts = workspace.save(
            candidates.dropna(subset="line")
            .groupBy("node")
            .agg(F.first("line").alias("text"))
        )
        buckets = CandidateBuckets(
            members, texts, similarity.is_linked, sketch=similarity.parity_sketch()
        )
        components = buckets.components(workspace)
        removals = Workspace(spark, "removed-lines").save(
            _find_lines_to_remove(candidates, components)
        )
    return _remove_lines(docs, removals)


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(_document_key().alias("document"), "text")
    lines = keyed_docs.select(
        "document", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    # Trimming scans the whole line, so check the first character to short-circuit it for nearly all lines.
    has_content = (F.ascii("line") > ord(" ")) | (
        F.btrim("line", F.lit(" \t\v\f\r")) != ""
    )
    return lines.where(has_content).withColumn("node", F.xxhash64("line"))


def _find_candidate_nodes(signatures: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(node, is_member)`` for lines that have exact duplicates or share a band."""
    duplicates = signatures.where(F.col("copies") > 1).select(
        "node", F.lit(False).alias("is_member")
    )
    candidates = duplicates.union(members.select("node", F.lit(True)))
    return candidates.groupBy("node").agg(F.max("is_member").alias("is_member"))


def _get_candidate_occurrences(occurrences: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the occurrences of the given nodes, keeping the line text only for bucket members."""
    matched = join_summary(
        apply_bloom_filter(occurrences, nodes, "node"), nodes, "node"
    )
    return matched.select(
        "node",
        "document",
        "position",
        F.when(F.col("is_member"), F.col("line")).alias("line"),
    )


def _find_lines_to_remove(candidates: DataFrame, components: UnionFind) -> DataFrame:
    """Return ``(document, positions)`` for the lines to remove."""
    occurrences = components.find(
        candidates.select("node", F.struct("document", "position").alias("place")),
        "node",
        "root",
    )
    first_occurrences = occurrences.groupBy("root").agg(F.min("place").alias("first"))
    duplicates = join_summary(occurrences, first_occurrences, "root").where(
        F.col("place") != F.col("first")
    )
    return duplicates.groupBy("place.document").agg(
        F.collect_set("place.position").alias("positions")
    )


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    document_col = make_temp_column_name("document")
    positions_col = make_temp_column_name("positions")
    removals = removals.toDF(document_col, positions_col).hint("shuffle_hash")
    joined = docs.join(removals, _document_key() == F.col(document_col), "left")

    def rebuild_text(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col(positions_col)
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    deduplicated_text = F.transform(F.array(F.split("text", "\n")), rebuild_text)[0]
    output_columns = {
        "text": F.when(F.col(positions_col).isNull(), F.col("text")).otherwise(
            deduplicated_text
        ),
        "n_removed_lines": F.coalesce(F.array_size(positions_col), F.lit(0)).cast(
            "long"
        ),
    }
    return joined.withColumns(output_columns).drop(document_col, positions_col)
