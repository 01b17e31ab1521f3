"""Interpretable quality rules, learned from labelled documents by sequential covering.

Each rule is grown one condition at a time on two thirds of the examples and pruned on the remaining third. The
examples it covers are removed before the next rule is grown (Fürnkranz and Widmer, "Incremental reduced error
pruning", 1994; Cohen, "Fast effective rule induction", 1995). The final list compiles to one ``CASE`` expression.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentatlas.llm.batches import make_struct_array, make_text_udf
from rentatlas.llm.corpus import (
    sample_labelled_texts,
    text_or_empty,
    with_struct_fields,
)
from rentatlas.llm.text_statistics import COUNTS, RATIOS, count_structure
from rentatlas.llm.words import Words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column] | pd.DataFrame):
        return (operator.gt if self.above else operator.le)(
            features[self.measure], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. A document is rejected by the first rule it fully matches, and kept if none match."""

    rules: tuple[Rule, ...]

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        max_rows: int = 20_000,
        min_support: int = 3,
    ) -> "DecisionList":
        """Learn rules from at most ``max_rows`` labelled documents, where label 0 means low quality.

        Only documents that pass the base checks are used, since the rest are rejected regardless of the rules. Each
        rule must cover at least ``min_support`` low-quality examples. If there are too few, the list is empty.
        """
        sample_df = with_statistics(
            sample_labelled_texts(
                docs.select("doc_id", "text"), labels, [label_col], max_rows
            )
        )
        feature_cols = (
            column.alias(name) for name, column in _build_feature_columns().items()
        )
        is_low_quality = (sample_df.targets[0] == 0).alias("poor")
        examples_df = sample_df.where(~F.col("base_failed")).select(
            "doc_id", is_low_quality, *feature_cols
        )
        return cls(
            learn_rules(
                examples_df.toArrow()
                .sort_by("doc_id")
                .drop_columns("doc_id")
                .to_pandas(),
                min_support,
            )
        )

    def broken_rule(self) -> Column:
        """Build a column describing the first rule that rejects a :func:`with_statistics` row, or null if none does."""
        feature_cols = _build_feature_columns()
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_rule(rule, feature_cols), " and ".join(map(str, rule))
            )
        return case_expr

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the columns of :func:`with_statistics`, ``broken_rule`` and ``kept``.

        Each row is evaluated independently on its full text, so duplicate rows get the same result and ids may be null.
        """
        evaluated_df = with_statistics(docs).withColumn(
            "broken_rule", self.broken_rule()
        )
        return evaluated_df.withColumn(
            "kept", ~F.col("base_failed") & F.col("broken_rule").isNull()
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the structure counts and a ``base_failed`` flag for texts that are too short or too repetitive.

    Null text is treated as empty: its counts are 0 and it fails the base checks.
    """
    counts_udf = make_text_udf(
        docs.sparkSession,
        _compute_structure_counts,
        ", ".join(f"{name} long" for name in COUNTS),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    counts_df = with_struct_fields(docs, counts_udf(text_or_empty()))
    return counts_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def learn_rules(examples: pd.DataFrame, min_support: int) -> tuple[Rule, ...]:
    """Learn rules over the numeric feature columns that predict the boolean ``poor`` column."""
    rules = []
    while examples.poor.sum() >= min_support:
        is_held_out = examples.groupby("poor").cumcount() % 3 == 2
        rule = _prune_rule(_grow(examples[~is_held_out]), examples[is_held_out])
        if not rule:
            break
        is_covered = _matches_rule(rule, examples)
        if (
            examples.poor[is_covered].sum() < min_support
            or _compute_purity(rule, examples) <= 0
        ):
            break
        rules.append(rule)
        examples = examples[~is_covered]
    return tuple(rules)


def _grow(examples: pd.DataFrame) -> Rule:
    rule = ()
    while examples.poor.any() and not examples.poor.all():
        feature_names = examples.columns.drop("poor")
        splits = (
            _find_best_split(examples, name, above)
            for name in feature_names
            for above in (True, False)
        )
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule += (condition,)
        examples = examples[condition.holds(examples)]
    return rule


def _find_best_split(
    examples: pd.DataFrame, feature: str, above: bool
) -> tuple[float, float, Condition | None]:
    """Return ``(gain, margin, condition)`` for the threshold with the highest information gain.

    The margin is the gap between the values on either side of the threshold, relative to the feature's range.
    """
    counts_by_value = (
        examples.groupby(feature)
        .poor.agg(["sum", "size"])
        .sort_index(ascending=not above)
    )
    values = counts_by_value.index.to_numpy(float)
    if len(values) < 2:
        return 0.0, 0.0, None
    n_poor, n_covered = counts_by_value.cumsum().to_numpy()[:-1].T
    gains = n_poor * (
        np.log(np.maximum(n_poor, 1) / n_covered) - np.log(examples.poor.mean())
    )
    best_index = gains.argmax()
    split_bounds = values[best_index : best_index + 2]
    return (
        gains[best_index],
        np.ptp(split_bounds) / np.ptp(values),
        Condition(feature, above, float(split_bounds.mean())),
    )


def _prune_rule(rule: Rule, examples: pd.DataFrame) -> Rule:
    """Return the shortest rule prefix with the highest held-out purity, or an empty rule if that is not positive."""
    best_prefix = max(
        (rule[:end] for end in range(1, len(rule) + 1)),
        key=lambda prefix: _compute_purity(prefix, examples),
        default=(),
    )
    return (
        best_prefix
        if best_prefix and _compute_purity(best_prefix, examples) > 0
        else ()
    )


def _compute_purity(rule: Rule, examples: pd.DataFrame) -> float:
    """Score a rule from -1 (rejects only high-quality examples) to 1 (rejects only low-quality examples)."""
    covered_labels = examples.poor[_matches_rule(rule, examples)]
    return 2 * covered_labels.mean() - 1 if len(covered_labels) else 0.0


def _matches_rule(rule: Rule, features: Mapping[str, Column] | pd.DataFrame):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _build_feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return ratios | {"n_words": F.col("n_words")}


def _compute_structure_counts(texts: pa.Array) -> pa.Array:
    return make_struct_array(**count_structure(texts, Words.of(texts)))
