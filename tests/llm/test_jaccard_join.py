import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rentatlas.llm import buckets
from rentatlas.llm.jaccard_join import JaccardJoin
from rentatlas.llm.queries import near_duplicate_components
from rentatlas.llm.shingles import PrefixScheme, exact_shingles, hash_shingles
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_random_text,
    run_reference_sql,
    with_conflicting_columns,
)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
def test_components_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        near_duplicate_components(spark, data_dir),
        run_reference_sql("near_duplicate_components", data_dir),
    )


def test_links_match_brute_force_when_all_shingles_are_frequent(spark, monkeypatch):
    monkeypatch.setattr(buckets, "_TILE", 4)
    rng = random.Random(5)
    originals = [
        make_random_text(rng, num_words, vocabulary=12)
        for num_words in (4, 9, 17, 33, 64, 130)
    ]
    texts = [
        None,
        "",
        *(
            apply_random_edits(rng, text, rng.randrange(4))
            for text in originals
            for _ in range(15)
        ),
    ]
    shingle_sets = [exact_shingles((text or "").encode(), 2) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs = combinations(sorted(set(canonical_ids[2:])), 2)
    links, membership = JaccardJoin(
        documents(spark, texts), shingle_words=2, counters=256, rare_count=1
    ).links()
    assert collect_sorted_rows(links) == [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert collect_sorted_rows(membership) == list(enumerate(canonical_ids))


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = make_random_text(random.Random(6), 100)
    texts = [text, text + " more", text, text, "lone", None, "", ""]
    ids = [None, 7, 4, 4, None, 8, 9, 9]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = JaccardJoin(docs, counters=1_024).deduplicated()
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "lone"),
        (4, text),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    assert_conflicting_columns_preserved(deduplicated_df.collect())


def test_empty_input_returns_no_components(spark):
    assert (
        JaccardJoin(documents(spark, []), counters=1_024).components().collect() == []
    )


@pytest.mark.parametrize("length", [1, 3, 5])
def test_returns_one_hash_per_shingle(length):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected_counts = [len(exact_shingles(text.encode(), length)) for text in texts]
    assert [
        len(hashes) for hashes in hash_shingles(pa.array(texts), length)
    ] == expected_counts


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10)])
@pytest.mark.parametrize("class_limits", [(99, 99), (5, 40), (-1, 99), (-1, -1)])
def test_prefix_filter_keeps_pairs_at_similarity_threshold(threshold, class_limits):
    rng = np.random.default_rng(7)
    scheme = PrefixScheme(
        rng.integers(100, size=512).astype(np.uint16), class_limits, threshold
    )
    for union_size in [*range(1, 140), 1_000]:
        union = rng.integers(-(2**63), 2**63, union_size)
        overlap = -(-union_size * threshold.numerator // threshold.denominator)
        split_index = rng.integers(overlap, union_size + 1)
        shingle_sets = np.sort(union[:split_index]), np.sort(
            np.delete(union, slice(overlap, split_index))
        )
        left_signatures, right_signatures = (
            dict(zip(*scheme.signatures(shingles))) for shingles in shingle_sets
        )
        assert any(
            min(left_signatures[key], right_signatures[key]) >= overlap
            for key in left_signatures.keys() & right_signatures.keys()
        )
        assert union_size < 1_000 or len(left_signatures) < 8 * (union_size - overlap)
