"""Mix sources to target weights by Poisson resampling, using only Spark expressions.

A source's sampling rate is its target size divided by its current size. Each document's copy count is drawn from a
Poisson distribution with that mean, by inverse transform sampling on a hash of its id. Documents are sampled
independently, so sources can be arbitrarily large, and task retries are deterministic.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentatlas.concurrency import get_shuffle_partitions
from rentatlas.llm.corpus import AliasedDocuments
from rentatlas.operators.joins import SideTable
from rentatlas.operators.sampling import hash_uniform
from rentatlas.storage.scratch import materialize

Weights = Mapping[str | None, float] | Callable[[Column], Column]

# Larger means are sampled as a sum of equal-mean draws. Up to this mean, the truncated tail mass is below 1e-20.
_MAX_POISSON_MEAN = 8
_POISSON_CDF_TERMS = 48

_COPIES_PER_RUN = 1024


def make_temperature_weights(exponent: float) -> Weights:
    """Return weights proportional to a power of each source's size: 1 keeps the current mix and 0 makes it uniform."""
    return lambda size: F.pow(size, exponent)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Weights,
    *,
    epochs: float = 1.0,
    size: Column | None = None
) -> DataFrame:
    """Return ``(source, size, rate)``, with the rate each source needs to reach its weight. See :func:`mix_sources`."""
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be a finite number that is not negative")
    doc_size = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(doc_size.cast("double")).alias("size")),
        "sources",
    )
    weight = F.when(
        F.col("size") > 0,
        weights(F.col("size")) if callable(weights) else _lookup_source_weight(weights),
    )
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    return sizes.withColumn(
        "rate", F.coalesce(F.try_divide(weight * size_per_weight, "size"), F.lit(0.0))
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0
) -> DataFrame:
    """Resample documents so each ``source`` has its target weight in expectation, then shuffle them globally.

    ``weights`` maps sources to unnormalised weights, or is a function such as :func:`make_temperature_weights`
    returns. Weights apply to the sum of ``size``, such as a token count, or to the row count by default. The expected
    total is ``epochs`` times the current total. The result adds a zero-based ``copy`` index and ``shuffle_key``, by
    which rows and partitions are ordered.

    Null is treated as a regular source. A source with no weight or zero size is dropped, and the weight of a missing
    source is redistributed among the others. A null size counts as 0. Rows with the same id draw the same count,
    and rows with a null id are sampled by text. Texts are unchanged, and empty input gives empty output.
    """
    rates = compute_sampling_rates(docs, weights, epochs=epochs, size=size)
    num_draws = F.greatest(F.ceil(F.col("rate") / _MAX_POISSON_MEAN), F.lit(1))
    distributions = rates.select(
        "source",
        num_draws.alias("parts"),
        _poisson_cdf(F.col("rate") / num_draws).alias("cdf"),
    )
    sampling_key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    aliased_docs = AliasedDocuments(docs)
    with_counts = SideTable(distributions, is_stored=True).join_to(
        aliased_docs.rows.withColumn("identity", sampling_key), ["source"]
    )
    with_counts = with_counts.withColumn("last", _sample_poisson(seed) - 1).drop(
        "parts", "cdf"
    )

    first, last = F.col("first"), F.col("last")
    runs = with_counts.withColumn(
        "first",
        F.explode(
            F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(_COPIES_PER_RUN)))
        ),
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    if not rates.where(F.col("rate") > _COPIES_PER_RUN).isEmpty():
        # A few documents dominate the output, so spread their replication across tasks to avoid skew.
        runs = runs.repartition(num_partitions, "identity", "first")
    copies = runs.withColumn(
        "copy", F.explode(F.sequence(first, F.least(first + _COPIES_PER_RUN - 1, last)))
    )

    # The keys are uniform, so partition boundaries are known without the sampling pass of a global sort.
    keyed_copies = copies.withColumn(
        "shuffle_key", hash_uniform(["identity", "copy"], seed, "order")
    )
    partitioned = keyed_copies.repartitionById(
        num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
    )
    return aliased_docs.restored(
        partitioned.sortWithinPartitions("shuffle_key"), "copy", "shuffle_key"
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite numbers that are not negative")
    case_expr = F.when(F.lit(False), 0.0)
    for source, weight in weights.items():
        case_expr = case_expr.when(F.col("source").eqNullSafe(source), float(weight))
    return case_expr


def _poisson_cdf(mean: Column) -> Column:
    """Return the Poisson CDF at 0, 1, 2, ... as an array, evaluating each value with Horner's method."""

    def evaluate_cdf(num_events: Column) -> Column:
        series = F.aggregate(
            F.sequence(num_events, F.lit(0)),
            F.lit(0.0),
            lambda acc, k: 1 + acc * mean / (k + 1),
        )
        return F.exp(-mean) * series

    return F.transform(
        F.sequence(F.lit(0), F.lit(_POISSON_CDF_TERMS - 1)), evaluate_cdf
    )


def _sample_poisson(seed: int) -> Column:
    draws = F.transform(
        F.sequence(F.lit(1), "parts"),
        lambda index: hash_uniform(["identity", index], seed, "copies"),
    )
    return F.aggregate(
        draws,
        F.lit(0).cast("long"),
        lambda acc, draw: acc + F.size(F.filter("cdf", lambda prob: prob <= draw)),
    )
