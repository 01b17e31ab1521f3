"""Test data and helpers for the corpus tests. All texts, including toxic and malformed ones, are synthetic."""

import random
import string
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.crosscheck import build_duckdb_sql
from tests.builders import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS ",
    "it's 2024,\r\n\r\n  isn't it?!  'LL.  ",
    "e\u0301 é ΟΔΟΣ İß ﬁ 漢字 \U0001f3e0\U0001f3fd \x00\x1c\x85\xa0x \u2003y \u3000 ▁z",
    "a  <|endoftext|> b\n <|startoftext|>c<|ENDOFTEXT|>",
    "# a | b\n# a | b\n\n\n# a | b \n<$%&*>",
    "ab" * 3_000,
    "again and " * 4_000,
]

# Column names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "line",
    "position",
    "positions",
    "copies",
    "first",
    "count",
    "size",
    "a.b",
    "`",
)


def documents(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    ids = ids or range(len(texts))
    sources = sources or ["web"] * len(texts)
    rows = zip(
        ids,
        texts,
        [None] * len(texts),
        sources,
        (None if text is None else len(text) for text in texts),
    )
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of all edge-case texts, a duplicate row and a null-ID row, with conflicting column names."""
    return with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, "one", "no id"],
            [*range(len(EDGE_CASE_TEXTS)), 3, None],
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def make_random_text(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    def make_word(word_id: int) -> str:
        return "".join(
            random.Random(word_id).choices(string.ascii_lowercase, k=3 + word_id % 5)
        )

    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = make_random_text(
            rng, 1 + rng.randrange(2)
        ).split()
    return " ".join(words)


def brute_force_components(items: list, is_linked) -> list[int]:
    """Return the smallest index in each item's connected component, using brute-force pairwise comparison."""
    root_by_node: dict[int, int] = {}
    for root in range(len(items)):
        frontier = [] if root in root_by_node else [root]
        root_by_node.setdefault(root, root)
        for node in frontier:
            unvisited = (
                candidate
                for candidate in range(len(items))
                if candidate not in root_by_node
            )
            neighbors = [
                candidate
                for candidate in unvisited
                if is_linked(items[node], items[candidate])
            ]
            root_by_node |= dict.fromkeys(neighbors, root)
            frontier += neighbors
    return [root_by_node[index] for index in range(len(items))]


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return pa.table(connection.sql(build_duckdb_sql(query_name)))
