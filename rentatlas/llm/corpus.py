"""Corpus table readers and DataFrame helpers shared by the corpus operators."""

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INPUT_COLUMNS = ("doc_id", "text", "source", "n_chars")

# This many keys per 64-bit word gives the Bloom filter a false positive rate of about 1 in 18.
_KEYS_PER_BLOOM_WORD = 8

# Cap the filter size because it is broadcast. Beyond the cap, more keys only raise the false positive rate.
_MAX_FILTER_WORDS = 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def text_or_empty() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def make_temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int}"


class AliasedDocuments:
    """Documents with passthrough columns given numbered aliases to avoid collisions with an operator's columns."""

    def __init__(self, docs_df: DataFrame):
        self._names = docs_df.columns
        aliases = (
            name if name.lower() in _INPUT_COLUMNS else f"extra_{i}"
            for i, name in enumerate(self._names)
        )
        self.rows = docs_df.toDF(*aliases)

    def restored(self, rows: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the original column names and append ``result_cols``, replacing any columns of the same name."""
        alias_pairs = zip(self.rows.columns, self._names)
        original_cols = (
            F.col(alias).alias(name)
            for alias, name in alias_pairs
            if name.lower() not in result_cols
        )
        return rows.select(*original_cols, *result_cols)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any columns of the same name."""
    temp_col = make_temp_column_name("fields")
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def join_summary(
    rows: DataFrame, summary_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate with one narrow row per integer key, allowing AQE to split skewed keys.

    AQE splits a skewed join only if both sides come directly from a shuffle. Joining on the bitwise complement of
    the key stops Spark from reusing the aggregate's partitioning, which forces that shuffle.
    """
    complement_col = f"{key}_complement"
    keyed_df = (
        summary_df.withColumn(complement_col, F.bitwise_not(key))
        .drop(key)
        .hint("shuffle_hash")
    )
    return rows.join(keyed_df, F.bitwise_not(key) == F.col(complement_col), how).drop(
        complement_col
    )


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` (a 64-bit hash) is in ``keys_df``, plus false positives, without shuffling ``rows``.

    Use this Bloom filter before an exact join to keep most unmatched rows out of the shuffle. ``keys_df`` is read
    twice.
    """
    n_words = min(keys_df.count() // _KEYS_PER_BLOOM_WORD + 1, _MAX_FILTER_WORDS)
    word_index = F.pmod(key, F.lit(n_words))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in (52, 58)
        )
    )
    index_col = make_temp_column_name("word")
    bits_col = make_temp_column_name("bits")
    bloom_df = keys_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(bitmask).alias(bits_col)
    )
    might_contain = (word_index == F.col(index_col)) & (
        bitmask.bitwiseAND(F.bitwise_not(bits_col)) == 0
    )
    return rows.join(F.broadcast(bloom_df), might_contain).drop(index_col, bits_col)


def sample_labelled_texts(
    docs_df: DataFrame, labels: DataFrame, targets: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts, with their 0/1 labels in a ``targets`` array column.

    Labels are sampled by a hash of ``doc_id``, so the result is independent of file layout, and are broadcast to
    avoid shuffling the corpus. Label rows with a null id or target are ignored. When duplicate label rows or
    duplicate texts have conflicting labels, the largest label array is kept.
    """
    sampled_labels_df = (
        labels.dropna(subset=["doc_id", *targets])
        .groupBy("doc_id")
        .agg(
            F.max(F.array(*(F.col(name).cast("int") for name in targets))).alias(
                "targets"
            )
        )
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs_df.select("doc_id", F.struct(*docs_df.columns).alias("row"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "targets")
        .agg(F.min("row").alias("row"))
        .groupBy(F.xxhash64("row.text"))
        .agg(F.min("row").alias("row"), F.max("targets").alias("targets"))
        .select("row.*", "targets")
    )
