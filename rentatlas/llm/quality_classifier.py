"""A quality classifier: a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a linear weight and a latent vector, and a pairwise interaction is weighted by the dot product of
the two vectors. The interactions sum to half of ``|sum(v x)|^2 - sum(|v|^2 x^2)``, so scoring a text takes time
linear in its number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentatlas.llm.batches import make_list_array, make_struct_array, make_text_udf
from rentatlas.llm.corpus import sample_labelled_texts, text_or_empty
from rentatlas.llm.learning import SparseRows, minimise_with_adam, sigmoid
from rentatlas.llm.text_statistics import RATIOS, count_structure
from rentatlas.llm.words import Words, hash_strings

WORD_SLOTS = 2**14
METADATA_SLOTS = 2**10

_SPARSE_SLOTS = WORD_SLOTS + METADATA_SLOTS
_NUM_STATISTICS = len(RATIOS) + 1
_MAX_Z_SCORE = 6
_BATCH_ROWS = 64
_REG_PARAM = 2e-3


@dataclass(frozen=True)
class QualityClassifier:
    """A trained factorisation machine that scores document quality.

    ``parameters`` has one row per hash slot, one per statistic and one for the bias. Each row holds the linear
    weight followed by the latent vector.
    """

    parameters: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        metadata: Sequence[str] = (),
        max_rows: int = 10_000,
        rank: int = 6,
        steps: int = 400,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on at most ``max_rows`` labelled documents, each reduced to at most one value per hash slot.

        ``metadata`` lists column names or SQL expressions to use as categorical features, with null as its own
        category. Null labels are ignored. If there are no labelled documents, every text scores 0.5.
        """
        tagged_df = docs.select(
            "doc_id", "text", _metadata_slots(metadata).alias("tags")
        )
        features_udf = make_text_udf(
            docs.sparkSession,
            _build_feature_structs,
            "slots array<int>, values array<float>, shape array<double>",
        )
        sample_df = sample_labelled_texts(tagged_df, labels, [label_col], max_rows)
        sample_df = sample_df.withColumns(
            {"target": sample_df.targets[0], "x": features_udf(text_or_empty(), "tags")}
        )
        examples = (
            sample_df.select("doc_id", "target", "x.*").toArrow().sort_by("doc_id")
        )

        param_shape = (_SPARSE_SLOTS + _NUM_STATISTICS + 1, 1 + rank)
        if not len(examples):
            return cls(
                np.zeros(param_shape),
                np.zeros(_NUM_STATISTICS),
                np.ones(_NUM_STATISTICS),
                tuple(metadata),
            )
        statistics = (
            pc.list_flatten(examples["shape"]).to_numpy().reshape(-1, _NUM_STATISTICS)
        )
        centre = statistics.mean(axis=0)
        scale = statistics.std(axis=0) + 0.01
        dense = _standardise(statistics, centre, scale)
        rng = np.random.default_rng(seed)

        def compute_batch_gradient(parameters: np.ndarray) -> np.ndarray:
            indices = rng.integers(len(examples), size=_BATCH_ROWS)
            batch = examples.take(indices)
            sparse = SparseRows.from_lists(batch["slots"], batch["values"])
            return (
                compute_loss_gradient(
                    parameters, sparse, dense[indices], batch["target"].to_numpy()
                )
                + _REG_PARAM * parameters
            )

        return cls(
            minimise_with_adam(
                compute_batch_gradient,
                rng.normal(0, 0.01, param_shape),
                steps,
                rate=0.03,
            ),
            centre,
            scale,
            tuple(metadata),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1.

        The score depends only on a row's full text and metadata, so duplicate rows get the same score and ids may
        be null. Null text is treated as empty.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = make_text_udf(
            docs.sparkSession,
            lambda texts, tags: broadcast_model.value.probabilities(texts, tags),
            "double",
        )
        return docs.withColumn(
            "score", score_udf(text_or_empty(), _metadata_slots(self.metadata))
        )

    def probabilities(self, texts: pa.Array, tags: pa.Array) -> pa.Array:
        sparse, statistics = _extract_features(texts, tags)
        margins, _ = compute_margins(
            self.parameters, sparse, _standardise(statistics, self.centre, self.scale)
        )
        return pa.array(sigmoid(margins))


def compute_margins(
    parameters: np.ndarray, sparse: SparseRows, dense: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log-odds and weighted sum of latent vectors.

    The last rows of ``parameters`` correspond to the dense features.
    """
    n_dense = dense.shape[1]
    weighted_sums = sparse @ parameters + np.einsum(
        "ij,jk", dense, parameters[-n_dense:]
    )
    squared_norms = (parameters[:, 1:] ** 2).sum(axis=1)
    self_interactions = sparse.with_values(sparse.values**2) @ squared_norms + (
        dense**2 * squared_norms[-n_dense:]
    ).sum(axis=1)
    return (
        weighted_sums[:, 0]
        + ((weighted_sums[:, 1:] ** 2).sum(axis=1) - self_interactions) / 2,
        weighted_sums[:, 1:],
    )


def compute_loss_gradient(
    parameters: np.ndarray, sparse: SparseRows, dense: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean logistic loss."""
    margins, factor_sums = compute_margins(parameters, sparse, dense)
    errors = (sigmoid(margins) - target) / len(target)
    sparse_t = sparse.transposed(len(parameters) - dense.shape[1])
    upstream_grads = np.column_stack([errors, errors[:, None] * factor_sums])
    gradient = np.concatenate([sparse_t @ upstream_grads, dense.T @ upstream_grads])
    self_interaction_coefs = np.concatenate(
        [sparse_t.with_values(sparse_t.values**2) @ errors, (dense**2).T @ errors]
    )
    gradient[:, 1:] -= self_interaction_coefs[:, None] * parameters[:, 1:]
    return gradient


def _metadata_slots(metadata: Sequence[str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(index), F.expr(field).cast("string"))
        for index, field in enumerate(metadata)
    )
    return F.array(
        *(WORD_SLOTS + F.pmod(value, F.lit(METADATA_SLOTS)) for value in hashes)
    ).cast("array<long>")


def _extract_features(texts: pa.Array, tags: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return the hashed sparse features and the structure statistics.

    Word features are weighted by the square root of their relative term frequency.
    """
    words = Words.of(texts)
    word_slots = hash_strings(words.vocabulary) % WORD_SLOTS
    row_indices = np.concatenate(
        [words.owners, pc.list_parent_indices(tags).to_numpy()]
    )
    slot_counts = SparseRows.counting(
        row_indices,
        np.concatenate([word_slots[words.codes], tags.flatten()]),
        len(texts),
    )
    frequencies = slot_counts.values / np.where(
        slot_counts.columns < WORD_SLOTS, words.counts[slot_counts.rows], 1
    )

    counts = count_structure(texts, words)
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIOS.values()
    ]
    return slot_counts.with_values(np.sqrt(frequencies)), np.log1p(
        np.column_stack([*ratios, counts["n_words"]])
    )


def _build_feature_structs(texts: pa.Array, tags: pa.Array) -> pa.Array:
    sparse, statistics = _extract_features(texts, tags)
    return make_struct_array(
        slots=sparse.per_row(sparse.columns.astype(np.int32)),
        values=sparse.per_row(sparse.values.astype(np.float32)),
        shape=make_list_array(
            statistics.ravel(), np.arange(len(texts) + 1) * _NUM_STATISTICS
        ),
    )


def _standardise(
    statistics: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    z_scores = np.clip((statistics - centre) / scale, -_MAX_Z_SCORE, _MAX_Z_SCORE)
    return np.column_stack([z_scores, np.ones(len(statistics))])
