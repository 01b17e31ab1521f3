import math

import numpy as np
import pytest

from rentatlas.llm.cover_tree import CoverTree, DualTreeSearch
from rentatlas.llm.queries import nearest_embeddings
from rentatlas.llm.top_k import find_top_k
from tests.builders import frame
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import run_reference_sql, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(rng, count: int, spread: int) -> np.ndarray:
    centres = np.random.default_rng(0).integers(-100, 100, (20, 6))
    return (
        centres[rng.integers(20, size=count)]
        + rng.integers(-spread, spread + 1, (count, 6))
    ).astype(float)


def brute_force_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    return np.argsort(-queries @ candidates.T, axis=1, kind="stable")[:, :k]


@pytest.mark.parametrize("spread", [0, 3, 100])
def test_dual_tree_search_is_exact_and_prunes_most_pairs_of_clustered_vectors(spread):
    rng = np.random.default_rng(16)
    queries = make_clustered_vectors(rng, 600, spread)
    candidates = make_clustered_vectors(rng, 3_000, spread)
    search = DualTreeSearch(
        CoverTree(np.arange(600), queries),
        CoverTree(np.arange(3_000), candidates),
        4,
        False,
    )
    assert np.array_equal(
        search.ids, brute_force_top_k(queries, candidates, 4)[search.queries.ids]
    )
    assert spread == 100 or search.pairs_scored < 0.4 * 600 * 3_000


def test_every_node_covers_its_points():
    tree = CoverTree(
        np.arange(2_000), make_clustered_vectors(np.random.default_rng(17), 2_000, 20)
    )
    for node, children in enumerate(tree.children):
        members = tree.members(np.array([node]))
        distances = np.linalg.norm(tree.points[members] - tree.centres[node], axis=1)
        assert distances.max() == pytest.approx(tree.radius[node])
        assert tree.is_leaf[node] or np.array_equal(tree.members(children), members)


def test_matches_brute_force_with_small_block_size(spark):
    vectors = make_clustered_vectors(np.random.default_rng(18), 200, 1)
    vectors_df = frame(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    matches = collect_sorted_rows(
        find_top_k(vectors_df, vectors_df, 3, block_rows=50),
        "query_id",
        "rank",
        "vec_id",
    )
    assert [vec_id for *_, vec_id in matches] == brute_force_top_k(
        vectors, vectors, 3
    ).ravel().tolist()


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [5.0, 5.0]),
        (2, [3.0]),
        (3, []),
    ]
    vectors_df = with_conflicting_columns(
        frame(
            spark,
            VECTORS_SCHEMA,
            [*valid_rows, (None, [9.0]), (4, None), (5, [None, 1.0]), (6, [math.nan])],
        )
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert (
        collect_sorted_rows(find_top_k(vectors_df, vectors_df, 5, exclude_self=True))
        == expected
    )
    empty_df = frame(spark, VECTORS_SCHEMA, [])
    assert (
        find_top_k(vectors_df, empty_df, 5).collect()
        == find_top_k(empty_df, vectors_df, 5).collect()
        == []
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
def test_nearest_embeddings_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        nearest_embeddings(spark, data_dir),
        run_reference_sql("nearest_embeddings", data_dir),
    )
