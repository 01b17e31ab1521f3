"""Deterministic hash-based sampling that depends only on a row's values and a seed.

``randomSplit`` samples by position within a partition, so a different file layout or a recomputed
shuffle moves rows between splits. Hashing the row is reproducible across runs and clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_RESOLUTION = 2**53


def hash_uniform(columns: Sequence[str | Column], seed: int, salt: str) -> Column:
    """Hash each row to a uniform value in [0, 1). Different salts give independent samples."""
    return (
        F.pmod(
            F.xxhash64(F.lit(salt), F.lit(seed).cast("long"), *columns),
            F.lit(_UNIFORM_RESOLUTION),
        )
        / _UNIFORM_RESOLUTION
    )


def percent_bucket(key: Column) -> Column:
    """Assign a bucket from 0 to 99 using the MD5 of the key as a string, so other tools can reproduce it."""
    return (
        F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("long") % 100
    ).cast("int")
