"""Queries that run each operator with production settings on the full tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.llm import bpe
from rentatlas.llm.corpus import read_table, get_tokenizer_path
from rentatlas.llm.jaccard_join import JaccardJoin
from rentatlas.llm.line_dedup import deduplicate_lines
from rentatlas.llm.mixing import mix_sources, make_temperature_weights
from rentatlas.llm.quality_classifier import QualityClassifier
from rentatlas.llm.quality_rules import DecisionList
from rentatlas.llm.token_counts import UnigramModel, count_tokens
from rentatlas.llm.token_shards import write_token_shards
from rentatlas.llm.top_k import find_top_k
from rentatlas.llm.toxicity import Examples, ToxicityChain
from rentatlas.storage.scratch import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2

# Weight each source by the square root of its size, which downweights large sources without making the mix uniform.
SOURCE_WEIGHTS = make_temperature_weights(0.5)

MIN_QUALITY_SCORE = 0.3

# Metadata features derived from the text: its size bucket, and whether it mentions a licence or contains a URL.
TEXT_METADATA = (
    "floor(log(4, coalesce(octet_length(text), 0) + 1))",
    "coalesce(contains(text, 'Licen'), false)",
    "coalesce(contains(text, '://'), false)",
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier corpus lines removed."""
    return deduplicate_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_removed_lines"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of documents with Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    ).components()


def train_toxicity_chain(docs: DataFrame, data_dir: str) -> ToxicityChain:
    """Train the classifier chain (severe, repeated and any abuse) on the ``docs`` that have labels in ``data_dir``."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return ToxicityChain.fit(Examples.gather(docs, labels, ["toxic"]).graded("toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction and per-category probabilities."""
    docs = read_table(spark, data_dir, "documents")
    chain = train_toxicity_chain(docs, data_dir)
    return chain.apply(docs, "toxic").select(
        "doc_id", "is_toxic", *reversed(chain.score_columns)
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram token count and the log-probability of its segmentation."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        UnigramModel.load(get_tokenizer_path(PIECE_MODEL)),
    )
    return counts_df.select("doc_id", "source", "lang", "n_tokens", "log_probability")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches for every 50th embedding, by inner product of vectors quantised in steps of 1/256."""

    def quantise(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors_df = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantise)
    )
    matches_df = find_top_k(
        vectors_df.where(F.col("vec_id") % 50 == 0), vectors_df, 5, exclude_self=True
    )
    return matches_df.withColumn("score", F.col("score").try_cast("long"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one epoch of documents in random order, with sources sampled at their target weights."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained with 20% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored_df = QualityClassifier.fit(
        docs, labels.where(~is_held_out), metadata=TEXT_METADATA
    ).apply(docs)
    prediction = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's start offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_folder(spark, "token-shards")
    shards = write_token_shards(
        docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return shards.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics and whether it passes both the base checks and the learned rules."""
    docs = read_table(spark, data_dir, "documents")
    evaluated_df = DecisionList.learn(
        docs, read_table(spark, data_dir, "labels")
    ).apply(docs)
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select(
        "doc_id", *stat_cols, "base_failed", "kept", "broken_rule"
    )
