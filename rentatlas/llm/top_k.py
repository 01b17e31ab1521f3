"""Exact top-k search by inner product.

Queries and candidates are hash-partitioned into blocks of a fixed target size. Each block pair is searched with one
dual cover-tree traversal, and Spark merges the partial top-k results. No task holds more than one block per side.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentatlas.concurrency import get_shuffle_partitions
from rentatlas.llm.batches import add_package_to_worker_path
from rentatlas.llm.cover_tree import CoverTree, DualTreeSearch

# Products of larger components could overflow a double.
_MAX_COMPONENT_MAGNITUDE = 1e150

_BLOCK_PAIR_KEY = ("query_block", "candidate_block")


def find_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = False,
    block_rows: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ranks start at 1 and ties are broken by
    ascending id. A query gets fewer than ``k`` rows if there are fewer candidates. ``exclude_self`` skips the
    candidate with the query's own id. Scores are doubles, which are exact for integers up to 2**53.

    Rows are dropped if the id or vector is null, or a component is null, non-finite or above 1e150 in magnitude.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    add_package_to_worker_path(queries.sparkSession)
    cleaned_dfs = _clean_embeddings(queries), _clean_embeddings(candidates)
    block_counts = {
        block_col: max(math.ceil(df.count() / block_rows), 1)
        for block_col, df in zip(_BLOCK_PAIR_KEY, cleaned_dfs)
    }
    query_groups, candidate_groups = (
        _replicate_to_block_pairs(df, block_col, block_counts).groupBy(*_BLOCK_PAIR_KEY)
        for block_col, df in zip(_BLOCK_PAIR_KEY, cleaned_dfs)
    )
    partial_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_block_pair(left, right, k, exclude_self),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return partial_top_k.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _clean_embeddings(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_valid = F.forall(
        "embedding", lambda component: F.abs(component) <= _MAX_COMPONENT_MAGNITUDE
    )
    valid_df = typed_df.where(F.col("vec_id").isNotNull() & is_valid)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _replicate_to_block_pairs(
    df: DataFrame, block_col: str, block_counts: dict[str, int]
) -> DataFrame:
    """Hash each row to a block and replicate it once for every block of the other side."""
    (other_block_col,) = block_counts.keys() - {block_col}
    blocked_df = df.withColumn(
        block_col,
        F.pmod(F.xxhash64("vec_id"), F.lit(block_counts[block_col])).cast("int"),
    )
    blocked_df = blocked_df.withColumn(
        other_block_col,
        F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))),
    )
    # Block pairs are small but compute-heavy, so fix the partition count to stop AQE from coalescing by size.
    return blocked_df.repartition(
        get_shuffle_partitions(df.sparkSession), *_BLOCK_PAIR_KEY
    )


def _search_block_pair(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    width = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py()
        for table in (queries, candidates)
    )
    search = DualTreeSearch(
        _tree(queries, width),
        _tree(candidates, width),
        min(k, len(candidates)),
        exclude_self,
    )
    rows, ranks = np.nonzero(search.scores > -np.inf)
    return pa.table(
        {
            "query_id": search.queries.ids[rows],
            "vec_id": search.ids[rows, ranks],
            "score": search.scores[rows, ranks],
        }
    )


def _tree(table: pa.Table, width: int) -> CoverTree:
    points = np.zeros((len(table), width))
    lengths = pc.list_value_length(table["embedding"]).to_numpy()
    points[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        table["embedding"]
    ).to_numpy()
    return CoverTree(table["vec_id"].to_numpy(), points)
