import random

import pytest
from pyspark.sql import functions as F

from rentatlas.llm import buckets, corpus
from rentatlas.llm.line_dedup import LineSimilarity, deduplicate_lines
from rentatlas.llm.union_find import UnionFind
from rentatlas.llm.workspace import Workspace
from tests.builders import frame
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    brute_force_components,
    documents,
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
)


def shingles(line: str) -> set[str]:
    return {line[i : i + 7] for i in range(max(len(line) - 6, 1))}


def brute_force_dedup(texts: list[str | None]) -> list[str | None]:
    doc_lines = [(text or "").split("\n") for text in texts]
    positions = [
        (doc, i)
        for doc, lines in enumerate(doc_lines)
        for i, line in enumerate(lines)
        if line.encode().strip()
    ]
    shingle_sets = [shingles(doc_lines[doc][i]) for doc, i in positions]
    roots = brute_force_components(
        shingle_sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    duplicates = {
        position for node, position in enumerate(positions) if roots[node] != node
    }
    deduplicated = (
        [line for i, line in enumerate(lines) if (doc, i) not in duplicates]
        for doc, lines in enumerate(doc_lines)
    )
    return [
        None if text is None else "\n".join(lines)
        for text, lines in zip(texts, deduplicated)
    ]


def test_matches_brute_force_without_python_udfs(spark, monkeypatch):
    rng, saved_dfs = random.Random(2), []
    chain = [make_random_text(rng, 50)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    original = make_random_text(rng, 40) + " é漢\U0001f3e0"
    lines = [
        *chain,
        *(apply_random_edits(rng, original, rng.randrange(5)) for _ in range(40)),
        *["Log in"] * 30,
        "Log on",
        "",
        " ",
    ]
    lines += [make_random_text(rng, 20) for _ in range(20)]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)),
        *EDGE_CASE_TEXTS,
    ]

    original_save = Workspace.save
    monkeypatch.setattr(
        Workspace,
        "save",
        lambda workspace, df: saved_dfs.append(df) or original_save(workspace, df),
    )
    monkeypatch.setattr(buckets, "_TILE", 4)
    result_df = deduplicate_lines(with_conflicting_columns(documents(spark, texts)))
    rows = sorted(result_df.collect())
    assert [row.text for row in rows] == brute_force_dedup(texts)
    assert rows[-1].n_removed_lines == 1 and rows[0].n_removed_lines == 0
    assert_conflicting_columns_preserved(rows)
    assert not any(
        "Python" in df._jdf.queryExecution().optimizedPlan().toString()
        for df in [*saved_dfs, result_df]
    )


def test_large_groups_need_only_a_few_comparisons_per_line(spark, monkeypatch):
    rng, pair_counts = random.Random(20), []
    original = make_random_text(rng, 80)
    prefix = make_random_text(rng, 60)
    near_duplicates = [
        original,
        original,
        *(apply_random_edits(rng, original, 1) for _ in range(400)),
    ]
    shared_prefix_lines = [f"{prefix} {make_random_text(rng, 15)}" for _ in range(400)]
    original_verified = buckets.CandidateBuckets._verified
    monkeypatch.setattr(
        buckets.CandidateBuckets,
        "_verified",
        lambda *args: pair_counts.append(args[1].count()) or original_verified(*args),
    )
    deduplicated_df = deduplicate_lines(
        documents(spark, near_duplicates + shared_prefix_lines)
    ).where("text != ''")
    assert sorted(row.text for row in deduplicated_df.collect()) == sorted(
        [original, *shared_prefix_lines]
    )
    assert sum(pair_counts) < 4 * 800


def test_pairs_sharing_only_a_prefix_are_pruned_before_exact_comparison(
    spark, monkeypatch
):
    rng, pair_counts = random.Random(22), []
    prefix = make_random_text(rng, 60)
    lines = [f"{prefix} {make_random_text(rng, 15)}" for _ in range(200)]
    original_verified = buckets.CandidateBuckets._verified
    monkeypatch.setattr(
        buckets.CandidateBuckets,
        "_verified",
        lambda *args: pair_counts.append(args[1].count()) or original_verified(*args),
    )
    result_df = deduplicate_lines(
        documents(spark, [*lines, apply_random_edits(rng, lines[7], 1)])
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        enumerate([*lines, ""])
    )
    assert sum(pair_counts) < 20


@pytest.mark.parametrize(
    "max_words, most_others", [(2**20, 1_000), (50, 3_000), (1, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(corpus, "_MAX_FILTER_WORDS", max_words)
    df = spark.range(11_000).withColumn("node", F.xxhash64("id"))
    filtered_df = corpus.apply_bloom_filter(
        df, df.where("id < 1000").select("node"), "node"
    )
    ids = sorted(row.id for row in filtered_df.collect())
    assert filtered_df.columns == df.columns
    assert ids[:1_000] == list(range(1_000)) and len(ids) <= 1_000 + most_others


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    docs = documents(
        spark,
        ["menu\nnull's own", "menu\nfive", "menu\nfive", "five\nsix"],
        [None, 5, 5, 6],
    )
    expected = [
        (None, "null's own", 1),
        (5, "menu\nfive", 0),
        (5, "menu\nfive", 0),
        (6, "six", 1),
    ]
    assert (
        collect_sorted_rows(
            deduplicate_lines(docs), "doc_id", "text", "n_removed_lines"
        )
        == expected
    )


def test_deduplicates_indented_lines_and_preserves_blank_lines(spark):
    docs = documents(spark, ["  indented\n \t\r\n\x01", "  indented\n \t\r\n\x01\nown"])
    assert (
        collect_sorted_rows(deduplicate_lines(docs), "doc_id", "text")[1][1]
        == " \t\r\nown"
    )


def test_jaccard_similarity_is_exact_with_repeated_shingles(spark):
    rng = random.Random(21)
    lines = [
        make_random_text(rng, rng.randrange(10, 40)) * rng.choice([1, 1, 3])
        for _ in range(200)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, rng.randrange(1, 5))) for line in lines
    ]
    pairs += [
        ("-" * 10, "-" * 500),
        ("short", "short"),
        ("short", "shorn"),
        ("\U0001f3e0" * 7, "\U0001f3e0" * 9),
    ]
    pairs_df = frame(
        spark,
        "number int, one string, other string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    result_df = pairs_df.withColumn(
        "linked", LineSimilarity().is_linked(F.col("one"), F.col("other"))
    )
    expected = [
        5 * len(shingles(a) & shingles(b)) >= 4 * len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    assert collect_sorted_rows(result_df, "number", "linked") == list(
        enumerate(expected)
    )
    assert 20 < sum(expected) < 180


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_nearly_all_pairs_at_the_threshold_share_an_lsh_band(spark):
    rng, lines = random.Random(3), []
    while len(lines) < 2_000:
        line = make_random_text(rng, rng.choice([12, 25, 100]))
        edited = apply_random_edits(rng, line, len(line) // 150 + 1)
        if (
            0.8
            <= len(shingles(line) & shingles(edited))
            / len(shingles(line) | shingles(edited))
            < 0.83
        ):
            lines += [line, edited]
    lines_df = frame(spark, "node long, line string", enumerate(lines)).withColumn(
        "copies", F.lit(1)
    )
    keys = [
        set(bands)
        for _, bands in collect_sorted_rows(
            LineSimilarity().band_keys(lines_df), "node", "buckets"
        )
    ]
    assert sum(bool(left & right) for left, right in zip(keys[::2], keys[1::2])) >= 985
    assert not any(left & right for left, right in zip(keys[::2], keys[2::2]))


def test_union_find_resolves_long_chains_and_large_stars_to_min_node_id(spark):
    shuffled = random.Random(4).sample(range(100, 130), 30)
    star_edges = [(999, leaf) for leaf in range(200, 300)]
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled, shuffled[1:]),
        *star_edges,
        (7, 7),
    ]
    with Workspace(spark, "test") as workspace:
        union_find = UnionFind(workspace)
        union_find.union(frame(spark, "a long, b long", edges))
        roots = dict(union_find.find(spark.range(1_000), "id", "root").collect())
    components = [range(61), range(100, 130), [*range(200, 300), 999]]
    assert roots == {node: node for node in range(1_000)} | {
        node: component[0] for component in components for node in component
    }


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        LineSimilarity(threshold=0)
