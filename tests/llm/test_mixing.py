import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentatlas.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    make_temperature_weights,
)
from rentatlas.llm.queries import mixed_documents
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
)

SIZES = {"hot": 6_000, None: 1_000, "small": 100, "single": 1, "unlisted": 50}
WEIGHTS = {"hot": 1, None: 1, "small": 1, "single": 1, "absent": 9}


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, ["text"] * sum(SIZES.values()), sources=list(Counter(SIZES).elements())
    )


@pytest.fixture(scope="module")
def mixed(corpus):
    return mix_sources(corpus, WEIGHTS, epochs=2).collect()


def test_source_proportions_match_weights_regardless_of_size(mixed):
    target = 2 * sum(SIZES.values()) / 4
    expected = dict.fromkeys(
        ["hot", None, "small", "single"],
        pytest.approx(target, abs=4 * math.sqrt(target)),
    )
    assert dict(Counter(row.source for row in mixed)) == expected


def test_copies_follow_the_poisson_distribution_and_are_numbered_from_zero(mixed):
    copy_counts = Counter(row.doc_id for row in mixed)
    rate = 2 * sum(SIZES.values()) / 4 / 6_000
    expected_keys = [
        (doc_id, copy)
        for doc_id in sorted(copy_counts)
        for copy in range(copy_counts[doc_id])
    ]
    assert sorted((row.doc_id, row.copy) for row in mixed) == expected_keys
    observed = Counter(copy_counts[doc_id] for doc_id in range(6_000))
    for count in range(5):
        expected = 6_000 * math.exp(-rate) * rate**count / math.factorial(count)
        assert observed[count] == pytest.approx(expected, abs=4 * math.sqrt(expected))


def test_row_order_is_randomized_across_partitions(mixed):
    keys = [row.shuffle_key for row in mixed]
    assert (
        keys == sorted(keys)
        and min(Counter(row.source for row in mixed[:400]).values()) > 60
    )


def test_result_depends_on_seed_but_not_partitioning(corpus, mixed, no_broadcasts):
    assert mix_sources(corpus.repartition(5), WEIGHTS, epochs=2).collect() == mixed
    assert mix_sources(corpus, WEIGHTS, epochs=2, seed=1).collect() != mixed


def test_sampling_rates_support_a_custom_size_column(spark):
    docs = documents(
        spark,
        ["x" * 90, "x" * 10, None, None],
        sources=["long", "short", "short", "void"],
    )
    rates_df = compute_sampling_rates(
        docs, make_temperature_weights(0), size=F.col("n_chars")
    )
    assert collect_sorted_rows(rates_df, "source", "rate") == [
        ("long", pytest.approx(50 / 90)),
        ("short", 5.0),
        ("void", 0.0),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = mix_sources(
        make_edge_case_documents(spark).withColumn("copy", F.lit("replaced")),
        make_temperature_weights(1),
        epochs=20,
    ).collect()
    assert {(row.doc_id, row.text) for row in rows} == set(
        collect_sorted_rows(make_edge_case_documents(spark), "doc_id", "text")
    )
    assert sum(row.doc_id == 3 and row.copy == 0 for row in rows) == 2
    assert_conflicting_columns_preserved(rows)
    assert (
        mix_sources(documents(spark, []), make_temperature_weights(1)).collect() == []
    )
    assert mix_sources(make_edge_case_documents(spark), {"absent": 1}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(make_edge_case_documents(spark), {"web": -1})


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = (
        mixed_documents(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("- Exchange") == 1 and "Python" not in plan
