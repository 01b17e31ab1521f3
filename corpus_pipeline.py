"""Corpus pipeline from raw documents to shuffled token ids: filter, deduplicate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last return the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.llm import bpe
from rentatlas.llm.corpus import AliasedDocuments, read_table, get_tokenizer_path
from rentatlas.llm.jaccard_join import JaccardJoin
from rentatlas.llm.line_dedup import deduplicate_lines
from rentatlas.llm.mixing import mix_sources
from rentatlas.llm.queries import SOURCE_WEIGHTS, WORD_TOKENIZER, train_toxicity_chain
from rentatlas.llm.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept; nothing is dropped if there are no labels."""
    aliased = AliasedDocuments(docs)
    return aliased.restored(
        train_toxicity_chain(docs, sf_dir)
        .apply(aliased.rows, "toxic")
        .where(~F.col("is_toxic"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents that become blank as a result.

    ``n_chars`` is recomputed when lines are removed. Texts that were already null or blank are left unchanged.
    """
    aliased = AliasedDocuments(docs)
    deduped_df = deduplicate_lines(aliased.rows)
    is_unchanged = F.col("n_removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.where(is_unchanged | F.col("text").rlike(r"\S"))
    return aliased.restored(filtered_df.withColumn("n_chars", n_chars))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, plus all documents with no words.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).deduplicated()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Copies keep the original id."""
    aliased = AliasedDocuments(docs)
    return aliased.restored(mix_sources(aliased.rows, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a checksum of the decoded text. A null text produces no ids."""
    return bpe.round_trip(docs, get_tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared workspace."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark, "corpus")
    for _, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir))
    return docs
