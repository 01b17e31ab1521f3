import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentatlas.llm import queries, toxicity
from rentatlas.llm.corpus import sample_labelled_texts, read_table
from rentatlas.llm.learning import SparseRows
from rentatlas.llm.quality_classifier import (
    QualityClassifier,
    compute_loss_gradient,
    compute_margins,
)
from rentatlas.llm.quality_rules import Condition, DecisionList, learn_rules
from rentatlas.llm.toxicity import Examples, ToxicityChain
from tests.builders import frame
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    make_random_text,
    run_reference_sql,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def with_labels(result_df, data_dir: str) -> pd.DataFrame:
    return result_df.join(
        read_table(result_df.sparkSession, data_dir, "labels"), "doc_id"
    ).toPandas()


def test_sample_respects_limit_and_drops_duplicates_and_null_labels(spark):
    docs = documents(spark, ["a", "z", "a", None, "d", "e"], [0, 0, 1, 2, 3, None])
    labels = frame(
        spark,
        "doc_id long, toxic int",
        [(0, 0), (0, 0), (1, 1), (2, 0), (3, None), (None, 1)],
    )
    assert collect_sorted_rows(
        sample_labelled_texts(docs, labels, ["toxic"], 10), "text", "targets"
    ) == [(None, [0]), ("a", [1])]
    assert sample_labelled_texts(docs, labels, ["toxic"], 1).count() == 1


class TestToxicity:
    def test_classifies_held_out_documents(self, spark, larger_dir):
        docs, labels = (
            read_table(spark, larger_dir, name) for name in ("documents", "labels")
        )
        chain = ToxicityChain.fit(
            Examples.gather(docs, labels.where("doc_id % 4 > 0"), ["toxic"]).graded(
                "toxic"
            )
        )
        assert chain.score_columns == ["severe_score", "repeated_score", "toxic_score"]
        flag_rates = (
            with_labels(chain.apply(docs.where("doc_id % 4 = 0")), larger_dir)
            .groupby("toxic")
            .is_toxic.mean()
        )
        assert flag_rates[0] <= 0.02 and flag_rates[1] >= 0.8

    def test_detects_each_category_even_at_end_of_long_text(self, spark):
        # The two abusive words are made up for the test.
        rng = random.Random(12)
        targets = [(n % 5 == 0, n % 7 == 0) for n in range(280)]
        texts = [
            make_random_text(rng, 40, 300) + " grubnik" * insult + " zorgle" * threat
            for insult, threat in targets
        ]
        labels = frame(
            spark,
            "doc_id long, insult boolean, threat boolean",
            zip(range(280), *zip(*targets)),
        )
        chain = ToxicityChain.fit(
            Examples.gather(documents(spark, texts), labels, ["insult", "threat"])
        )
        benign_text = make_random_text(rng, 20_000, 300)
        scored = sorted(
            chain.apply(
                documents(spark, [benign_text, f"{benign_text},“GRUBNIK”!", "Zorgle."])
            ).collect()
        )
        predictions = [
            (row.insult_score > 0.5, row.threat_score > 0.5, row.is_toxic)
            for row in scored
        ]
        assert predictions == [
            (False, False, False),
            (True, False, True),
            (False, True, True),
        ]
        edge_case_rows = chain.apply(make_edge_case_documents(spark)).collect()
        assert (
            not any(row.is_toxic for row in edge_case_rows)
            and edge_case_rows[0].insult_score == edge_case_rows[1].insult_score
        )
        assert_conflicting_columns_preserved(edge_case_rows)

    def test_downstream_classifiers_train_on_out_of_fold_predictions(self, monkeypatch):
        """Each row has a unique term, so a model can only predict a row's label if it was trained on that row."""
        row_ids = np.arange(60)
        target = np.arange(60) % 2
        captured_features = []
        original_fit_link = toxicity._fit_link
        monkeypatch.setattr(
            toxicity,
            "_fit_link",
            lambda *args: captured_features.append(args[2]) or original_fit_link(*args),
        )
        ToxicityChain.fit(
            Examples(
                row_ids,
                SparseRows(row_ids, row_ids, np.ones(60), 60),
                {"first": target, "second": target},
            )
        )
        upstream_scores = captured_features[-1][:, 1]
        assert upstream_scores[target == 1].mean() == pytest.approx(
            upstream_scores[target == 0].mean(), abs=0.01
        )

    def test_flags_nothing_without_labels(self, spark):
        examples = Examples.gather(
            make_edge_case_documents(spark), frame(spark, LABELS_SCHEMA, []), ["toxic"]
        )
        chain = ToxicityChain.fit(examples.graded("toxic"))
        assert chain.apply(make_edge_case_documents(spark)).where("is_toxic").isEmpty()
        assert chain.apply(documents(spark, [])).collect() == []

    def test_scores_all_edge_case_documents(self, spark, odd_corpus):
        scores = queries.toxicity_scores(spark, odd_corpus).toPandas()
        assert (
            scores.toxic_score.between(0, 1).sum()
            == read_table(spark, odd_corpus, "documents").count()
        )


class TestQualityClassifier:
    def test_classifies_held_out_documents_without_label_leakage(
        self, spark, larger_dir, tmp_path
    ):
        scores = queries.quality_scores(spark, larger_dir)
        held_out = with_labels(scores.where("held_out"), larger_dir)
        assert (held_out.predicted == held_out.quality).groupby(
            held_out.quality
        ).mean().min() >= 0.95

        is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
        flipped_quality = F.when(is_held_out, 1 - F.col("quality")).otherwise(
            F.col("quality")
        )
        labels = read_table(spark, larger_dir, "labels").withColumn(
            "quality", flipped_quality
        )
        labels.write.parquet(f"{tmp_path}/labels.parquet")
        text_only_docs = (
            read_table(spark, larger_dir, "documents")
            .select("doc_id", "text")
            .repartition(3)
        )
        text_only_docs.write.parquet(f"{tmp_path}/documents.parquet")
        assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)

    def test_learns_word_and_metadata_feature_interactions(self, spark):
        texts = [f"{word} {n}" for n, word in enumerate(["code", "verse"] * 100)]
        docs = documents(spark, texts, sources=["a", "a", None, None] * 50)
        labels = docs.select(
            "doc_id",
            (F.col("text").contains("code") == F.col("source").isNull()).alias(
                "quality"
            ),
        )
        model = QualityClassifier.fit(
            docs, labels.where("doc_id < 160"), metadata=["source"], steps=200
        )
        scored = (
            model.apply(docs.where("doc_id >= 160")).join(labels, "doc_id").collect()
        )
        assert all((row.score > 0.5) == row.quality for row in scored)
        edge_case_rows = model.apply(make_edge_case_documents(spark)).collect()
        assert (
            all(0 <= row.score <= 1 for row in edge_case_rows)
            and edge_case_rows[0].score == edge_case_rows[1].score
        )
        assert_conflicting_columns_preserved(edge_case_rows)

    def test_margins_match_pairwise_sum_and_gradient_matches_finite_difference(self):
        rng = np.random.default_rng(13)
        parameters = rng.normal(0, 0.5, (7, 4))
        features = rng.normal(size=(3, 7))
        target = np.array([0, 1, 1])
        sparse = SparseRows(*np.nonzero(features[:, :5]), features[:, :5].ravel(), 3)
        dense = features[:, 5:]
        factors = parameters[:, 1:]
        interactions = sum(
            factors[i] @ factors[j] * features[:, i] * features[:, j]
            for i, j in combinations(range(7), 2)
        )
        assert compute_margins(parameters, sparse, dense)[0] == pytest.approx(
            features @ parameters[:, 0] + interactions
        )

        def compute_loss(weights: np.ndarray) -> float:
            return np.logaddexp(
                0, (1 - 2 * target) * compute_margins(weights, sparse, dense)[0]
            ).mean()

        step = rng.normal(0, 1e-6, parameters.shape)
        directional_derivative = (
            compute_loss_gradient(parameters, sparse, dense, target) * step
        ).sum()
        assert compute_loss(parameters + step) - compute_loss(
            parameters - step
        ) == pytest.approx(2 * directional_derivative, rel=1e-5)

    def test_scores_default_to_one_half_without_labels(self, spark):
        model = QualityClassifier.fit(
            make_edge_case_documents(spark), frame(spark, LABELS_SCHEMA, [])
        )
        assert {
            row.score for row in model.apply(make_edge_case_documents(spark)).collect()
        } == {0.5}
        assert model.apply(documents(spark, [])).collect() == []


class TestQualityRules:
    @pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
    def test_base_checks_match_reference_sql(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        results = queries.quality_verdicts(spark, data_dir).toArrow()
        assert_same_rows(
            results.drop_columns(["kept", "broken_rule"]),
            run_reference_sql("base_quality_checks", data_dir),
        )
        assert not any(
            row["kept"] and row["base_failed"] for row in results.to_pylist()
        )

    def test_rules_generalise_to_held_out_documents(self, spark, larger_dir):
        docs, labels = (
            read_table(spark, larger_dir, name) for name in ("documents", "labels")
        )
        rules = DecisionList.learn(docs, labels.where("doc_id % 2 = 0"))
        results = with_labels(
            rules.apply(docs.where("doc_id % 2 = 1")).where("NOT base_failed"),
            larger_dir,
        )
        assert (results.kept == results.quality).groupby(
            results.quality
        ).mean().min() >= 0.9

    def test_recovers_conjunctions_and_prunes_noise(self):
        rng = np.random.default_rng(14)
        examples = pd.DataFrame(rng.random((3_000, 4)), columns=list("abcd"))
        true_labels = (examples.a > 0.6) & (examples.b <= 0.5) | (examples.c > 0.9)
        rules = learn_rules(
            examples.assign(poor=true_labels ^ (rng.random(3_000) < 0.02)),
            min_support=10,
        )
        assert {
            "".join(sorted({condition.measure for condition in rule})) for rule in rules
        } == {"ab", "c"}
        rejected = np.any(
            [
                np.all([condition.holds(examples) for condition in rule], axis=0)
                for rule in rules
            ],
            axis=0,
        )
        assert (rejected == true_labels).mean() > 0.99

    def test_reports_first_matching_rule(self, spark):
        rules = DecisionList(
            (
                (Condition("symbols_per_word", True, 0.5),),
                (Condition("n_words", True, 55),),
            )
        )
        text = make_random_text(random.Random(15), 50)
        results = rules.apply(
            documents(
                spark, [text, f"{text} a b c d e f", f"{text} a b c d e {'#' * 40}"]
            )
        )
        expected = [
            (0, True, None),
            (1, False, "n_words > 55"),
            (2, False, "symbols_per_word > 0.5"),
        ]
        assert collect_sorted_rows(results, "doc_id", "kept", "broken_rule") == expected

    def test_applies_only_base_checks_without_labels(self, spark):
        rules = DecisionList.learn(
            make_edge_case_documents(spark), frame(spark, LABELS_SCHEMA, [])
        )
        assert rules.rules == () and rules.apply(documents(spark, [])).collect() == []
        assert_conflicting_columns_preserved(
            rules.apply(make_edge_case_documents(spark)).collect()
        )
