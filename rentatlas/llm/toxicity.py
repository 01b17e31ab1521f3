"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression model over a text's terms and the probabilities of the preceding categories.
Training uses out-of-fold probabilities, so each model learns how reliable the earlier models are on unseen text.

Term weights are non-negative, and an L1 penalty drives most of them to zero. Toxic content is therefore not diluted
by the benign text around it, and a long benign text does not accumulate a high score by chance.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentatlas.llm.batches import (
    from_utf8_buffer,
    make_struct_array,
    make_text_udf,
    to_utf8_buffer,
)
from rentatlas.llm.corpus import (
    sample_labelled_texts,
    text_or_empty,
    with_struct_fields,
)
from rentatlas.llm.learning import SparseRows, minimise_with_adam, sigmoid
from rentatlas.llm.words import Words, hash_strings
from rentatlas.llm.workspace import Workspace

STEM_LENGTH = 4

# Minimum number of marker word occurrences in a toxic text for each grade, most severe first.
SEVERITY_GRADES = {"severe": 8, "repeated": 3}

# Non-ASCII quotes and punctuation to trim from words.
_TYPOGRAPHIC_MARKS = "¡¿«»‘’‚“”„…–—"

_PUNCTUATION_TO_SPACE = np.array(
    [32 if chr(code) in string.punctuation else code for code in range(256)], np.uint8
)
_TERM_PENALTY = 0.2
_CHAIN_PENALTY = 1.0


@dataclass(frozen=True)
class Examples:
    """Training data: per-text counts of the predictive ``terms`` and one binary target vector per category."""

    terms: np.ndarray
    counts: SparseRows
    targets: dict[str, np.ndarray]

    @classmethod
    def gather(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        *,
        max_rows: int = 20_000,
        max_terms: int = 5_000,
    ) -> "Examples":
        """Sample at most ``max_rows`` labelled texts and keep their ``max_terms`` most predictive terms.

        ``categories`` are columns of ``labels``, in chain order. Rows with a null label are ignored.
        """
        sample = sample_labelled_texts(
            docs.select("doc_id", "text"), labels, categories, max_rows
        )
        count_terms_udf = make_text_udf(
            docs.sparkSession, _count_terms, "array<struct<term: long, uses: long>>"
        )
        with Workspace(docs.sparkSession, "toxicity") as workspace:
            doc_terms = workspace.save(
                sample.select(
                    "doc_id", "targets", count_terms_udf(text_or_empty()).alias("terms")
                )
            )
            labelled = doc_terms.select("doc_id", "targets").toArrow().sort_by("doc_id")
            targets = (
                pc.list_flatten(labelled["targets"])
                .to_numpy()
                .reshape(-1, len(categories))
                .T
            )
            term_counts = doc_terms.select("doc_id", "targets", F.inline("terms"))
            predictive_terms = _select_predictive_terms(
                term_counts, (targets.sum(axis=1) + 1) / (len(labelled) + 2), max_terms
            )
            selected_counts = (
                term_counts.join(F.broadcast(predictive_terms), "term")
                .select("doc_id", "term", "uses")
                .toArrow()
            )
        selected_counts = selected_counts.sort_by(
            [("doc_id", "ascending"), ("term", "ascending")]
        )
        terms, col_indices = np.unique(
            selected_counts["term"].to_numpy(), return_inverse=True
        )
        row_indices = np.searchsorted(
            labelled["doc_id"].to_numpy(), selected_counts["doc_id"].to_numpy()
        )
        counts = SparseRows(
            row_indices, col_indices, selected_counts["uses"].to_numpy(), len(labelled)
        )
        return cls(terms, counts, dict(zip(categories, targets)))

    def graded(self, category: str) -> "Examples":
        """Derive ``SEVERITY_GRADES`` targets from a category's binary labels and prepend them to the chain.

        A marker is a word that occurs in at least three texts, at least 90% of which are in the category.
        """
        target = self.targets[category]
        counts = self.counts
        doc_freq = np.bincount(counts.columns, minlength=len(self.terms))
        positive_doc_freq = np.bincount(
            counts.columns, target[counts.rows], len(self.terms)
        )
        marker_counts = counts @ (
            (self.terms & 1 == 0)
            & (doc_freq >= 3)
            & (positive_doc_freq >= 0.9 * doc_freq)
        )
        grade_targets = {
            grade: target * (marker_counts >= min_count)
            for grade, min_count in SEVERITY_GRADES.items()
        }
        return replace(self, targets=grade_targets | self.targets)


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain. Each category has a weight per term, then the intercept, then a weight per earlier category."""

    terms: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, examples: Examples, num_folds: int = 3) -> "ToxicityChain":
        """Train the chain in the examples' category order. A category with no positive rows flags nothing."""
        evidence = _log_scale_counts(examples.counts)
        fold_ids = np.arange(evidence.height) % num_folds
        chain_features = np.ones((evidence.height, 1))
        weights = {}
        for category, target in examples.targets.items():
            weights[category] = _fit_link(
                evidence, len(examples.terms), chain_features, target, fold_ids >= 0
            )
            if len(weights) < len(examples.targets):
                out_of_fold_probs = np.zeros(evidence.height)
                for fold in range(num_folds):
                    fold_weights = _fit_link(
                        evidence,
                        len(examples.terms),
                        chain_features,
                        target,
                        fold_ids != fold,
                    )
                    out_of_fold_probs[fold_ids == fold] = _predict(
                        evidence, chain_features, fold_weights
                    )[fold_ids == fold]
                chain_features = np.column_stack([chain_features, out_of_fold_probs])
        return cls(examples.terms, weights)

    def probabilities(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words, hashes = _extract_terms(texts)
        col_indices = (
            pd.Index(self.terms)
            .get_indexer(hashes.ravel())
            .reshape(hashes.shape)[:, words.codes]
        )
        term_types, positions = np.nonzero(col_indices >= 0)
        evidence = _log_scale_counts(
            SparseRows.counting(
                words.owners[positions], col_indices[term_types, positions], len(texts)
            )
        )
        chain_features = np.ones((len(texts), 1))
        for category_weights in self.weights.values():
            chain_features = np.column_stack(
                [chain_features, _predict(evidence, chain_features, category_weights)]
            )
        return dict(zip(self.score_columns, chain_features.T[1:]))

    @property
    def score_columns(self) -> list[str]:
        return [f"{category}_score" for category in self.weights]

    def apply(
        self, docs: DataFrame, *toxic_categories: str, threshold: float = 0.5
    ) -> DataFrame:
        """Add a ``<category>_score`` column per category and an ``is_toxic`` flag.

        The flag is set if any of ``toxic_categories`` (all categories by default) scores above ``threshold``.
        Each row is scored independently on its full text, so duplicates get the same scores and ids may be null.
        Null and empty texts score the same as any text with no known terms.
        """
        schema = ", ".join(f"`{name}` double" for name in self.score_columns)
        score_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: make_struct_array(**self.probabilities(texts)),
            schema,
        )
        scored_df = with_struct_fields(docs, score_udf(text_or_empty()))
        max_score = F.array_max(
            F.array(
                *(f"{category}_score" for category in toxic_categories or self.weights)
            )
        )
        return scored_df.withColumn("is_toxic", max_score > threshold)


def _select_predictive_terms(
    uses: DataFrame, base_rates: np.ndarray, max_terms: int
) -> DataFrame:
    """Select the top terms by z-score among those whose positive rate is well above some category's base rate."""
    doc_freq = F.count("*")
    z_scores = []
    for index, rate in enumerate(base_rates.tolist()):
        excess_rate = F.avg(F.col("targets")[index]) - rate
        z_scores.append(
            F.when(
                (doc_freq > 1) & (excess_rate > (1 - rate) / 4),
                excess_rate * F.sqrt(doc_freq / (rate * (1 - rate))),
            )
        )
    term_scores = (
        uses.groupBy("term").agg(F.array_max(F.array(*z_scores)).alias("z")).dropna()
    )
    return term_scores.orderBy(F.desc("z"), "term").limit(max_terms).select("term")


def _fit_link(
    evidence: SparseRows,
    n_terms: int,
    earlier: np.ndarray,
    target: np.ndarray,
    is_used: np.ndarray,
) -> np.ndarray:
    term_doc_matrix = evidence.transposed(n_terms)

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = (_predict(evidence, earlier, weights) - target) * is_used
        l2_gradient = np.append(0, _CHAIN_PENALTY * weights[n_terms + 1 :])
        return np.concatenate(
            [
                term_doc_matrix @ errors + _TERM_PENALTY,
                np.einsum("ij,i", earlier, errors) + l2_gradient,
            ]
        )

    lower_bounds = np.concatenate(
        [np.zeros(n_terms), np.full(earlier.shape[1], -np.inf)]
    )
    return minimise_with_adam(
        gradient, np.zeros(len(lower_bounds)), steps=300, rate=0.4, floor=lower_bounds
    )


def _predict(
    evidence: SparseRows, earlier: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return sigmoid(
        evidence @ weights + np.einsum("ij,j", earlier, weights[-earlier.shape[1] :])
    )


def _log_scale_counts(counts: SparseRows) -> SparseRows:
    return counts.with_values(np.log2(1 + counts.values))


def _extract_terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the tokenised texts and two hashes per vocabulary entry: an even word hash and an odd stem hash."""
    data, offsets = to_utf8_buffer(texts)
    words = Words.of(from_utf8_buffer(_PUNCTUATION_TO_SPACE[data], offsets))
    normalised = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _TYPOGRAPHIC_MARKS))
    stems = pc.utf8_slice_codeunits(normalised, 0, STEM_LENGTH)
    return words, np.stack([hash_strings(normalised) & ~1, hash_strings(stems) | 1])


def _count_terms(texts: pa.Array) -> pa.Array:
    words, hashes = _extract_terms(texts)
    col_indices, terms = pd.factorize(hashes.ravel())
    col_indices = col_indices.reshape(hashes.shape)[:, words.codes]
    counts = SparseRows.counting(
        np.tile(words.owners, 2), col_indices.ravel(), len(texts)
    )
    return counts.per_row(
        make_struct_array(term=terms[counts.columns], uses=counts.values)
    )
