"""Rent and income lookups that map raw neighbourhood names to canonical ids and names.

Matching is exact and null-safe. A lookup may contain duplicate names, in which case reconciliation
produces one row per lookup row. :mod:`rentatlas.quality.names` reports these duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_rent_name_mapping(rent_lookup: DataFrame) -> DataFrame:
    """Return the rental portal's name mapping as ``(neighborhood, id_neighborhood, canonical_name)``."""
    return _names(rent_lookup, raw="ne", canonical="ne_re")


def get_income_name_mapping(income_lookup: DataFrame) -> DataFrame:
    """Return the name mapping for incident and income data, with the same columns as :func:`get_rent_name_mapping`."""
    return _names(
        income_lookup, raw="neighborhood", canonical="neighborhood_reconciled"
    )


def _names(lookup: DataFrame, raw: str, canonical: str) -> DataFrame:
    return lookup.select(
        F.col(raw).alias("neighborhood"),
        F.col("_id").alias("id_neighborhood"),
        F.col(canonical).alias("canonical_name"),
    )


def deduplicate_name_ids(name_mapping: DataFrame) -> DataFrame:
    """Return distinct (raw name, id) pairs so that duplicate lookup rows do not inflate counts."""
    return name_mapping.select("neighborhood", "id_neighborhood").distinct()


def get_known_spellings(name_mapping: DataFrame) -> DataFrame:
    """Return distinct raw names with an ``is_known`` flag, which is null for unmatched rows after a left join."""
    return name_mapping.select("neighborhood", F.lit(True).alias("is_known")).distinct()


def with_canonical_name(joined_df: DataFrame) -> DataFrame:
    """Replace the raw neighbourhood name with the canonical name in rows already joined to a lookup."""
    return joined_df.withColumn("neighborhood", F.col("canonical_name")).drop(
        "canonical_name"
    )
