"""Null-safe equi-joins that handle key skew by broadcasting or salting."""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from rentatlas.concurrency import get_shuffle_partitions
from rentatlas.storage.scratch import checkpointed

BROADCAST_LIMIT_SETTING = "spark.rentatlas.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 16
_WORD_BYTES = 8

# Use enough buckets that salting a hot key's bucket affects few other keys.
_BUCKETS_PER_PARTITION = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, on, how)``, but null keys match. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class SideTable:
    """The smaller side of a join, materialised and measured once to choose a join strategy.

    Spark overestimates the size of an aggregate of a large table, so it would shuffle both sides
    even when one has only a few thousand rows. Measuring first allows a broadcast join, which avoids
    shuffling the large side. Tables over the broadcast limit fall back to a salted shuffle join.
    """

    def __init__(self, df: DataFrame, *, is_stored: bool = False):
        """Set ``is_stored`` to skip checkpointing when ``df`` is read directly from files and is cheap to re-read."""
        self.frame = df if is_stored else checkpointed(df)
        self.rows, size_bytes = self.frame.agg(
            F.count("*"), F.sum(_estimate_row_bytes(df.schema))
        ).collect()[0]
        broadcast_limit = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.is_broadcast = (size_bytes or 0) <= broadcast_limit

    def part(self, condition: Column, *columns: Column) -> "SideTable":
        """Return a filtered and projected copy. A subset is no larger, so the size estimate is reused."""
        subset = copy.copy(self)
        subset.frame = self.frame.where(condition).select(*columns)
        return subset

    def join_to(
        self, large_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Apply :func:`null_safe_join` with ``large_df`` on the left and this table on the right."""
        if self.is_broadcast:
            return null_safe_join(large_df, F.broadcast(self.frame), on, how)
        if large_df.isStreaming:
            return _salted_stream_join(large_df, self.frame, on, how)
        return _salted_join(large_df, self.frame, on, how)


def join_side_table(
    large_df: DataFrame, side_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``large_df`` to a single-use side table; see :class:`SideTable`."""
    return SideTable(side_df).join_to(large_df, on, how)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in Spark's internal format: one word per field, plus variable-length data."""
    length_exprs = [
        f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"
        for field in schema
        if isinstance(field.dataType, (StringType, BinaryType))
        or not isinstance(field.dataType, AtomicType)
    ]
    fixed_bytes = _ROW_OVERHEAD_BYTES + _WORD_BYTES * (len(schema) + len(length_exprs))
    return F.expr(" + ".join([f"{fixed_bytes}L", *length_exprs]))


def _salted_join(
    large_df: DataFrame, side_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with skewed keys salted in proportion to their share of the rows.

    Rows are counted by hash bucket, which is cheap regardless of key cardinality. Only buckets with more rows than
    the average partition are salted. There are fewer such buckets than shuffle partitions, which bounds the size
    of the broadcast bucket list.
    """
    num_partitions = get_shuffle_partitions(large_df.sparkSession)
    join_keys = (F.col(key).try_cast(large_df.schema[key].dataType) for key in on)
    bucket = F.pmod(
        F.xxhash64(*join_keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION)
    )
    large_df, side_df = large_df.withColumn("_bucket", bucket), side_df.withColumn(
        "_bucket", bucket
    )

    bucket_counts_df = checkpointed(
        large_df.groupBy("_bucket").agg(F.count("*").alias("_rows"))
    )
    rows_per_partition = max(
        (bucket_counts_df.agg(F.sum("_rows")).collect()[0][0] or 0) / num_partitions, 1
    )
    salt_counts_df = bucket_counts_df.select(
        "_bucket",
        F.ceil(F.col("_rows") / rows_per_partition).cast("int").alias("_salts"),
    )
    skewed_buckets_df = F.broadcast(salt_counts_df.where(F.col("_salts") > 1))

    num_salts = F.coalesce(F.col("_salts"), F.lit(1))
    large_df = _add_salt(
        large_df.join(skewed_buckets_df, "_bucket", "left"), num_salts
    ).drop("_bucket", "_salts")
    side_df = _explode_salts(
        side_df.join(skewed_buckets_df, "_bucket", "left"), num_salts
    ).drop("_bucket", "_salts")
    return null_safe_join(large_df, side_df, [*on, "_salt"], how).drop("_salt")


def _salted_stream_join(
    large_df: DataFrame, side_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with a fixed number of salts per key, since a stream cannot be counted in advance."""
    num_salts = F.lit(max(int(get_shuffle_partitions(large_df.sparkSession) ** 0.5), 1))
    joined_df = null_safe_join(
        _add_salt(large_df, num_salts),
        _explode_salts(side_df, num_salts),
        [*on, "_salt"],
        how,
    )
    return joined_df.drop("_salt")


def _add_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    # Salt by partition ID: unlike a row hash it can separate exact duplicates, and unlike a random
    # number it is stable across task retries.
    return df.withColumn("_salt", F.spark_partition_id() % num_salts)


def _explode_salts(df: DataFrame, num_salts: Column) -> DataFrame:
    return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
