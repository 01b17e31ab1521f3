"""Find unmatched names and duplicate join keys in the name lookups, and suggest entries to fix them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.formatted.names import (
    deduplicate_name_ids,
    get_income_name_mapping,
    get_rent_name_mapping,
)
from rentatlas.functions.text import empty_to_null
from rentatlas.operators.components import link_by_shared_key, with_components
from rentatlas.operators.fuzzy import edit_distance_join
from rentatlas.operators.joins import null_safe_join
from rentatlas.operators.winners import min_row_per_key
from rentatlas.sources.landing import Landing, LandingTables
from rentatlas.storage.scratch import checkpointed

SOURCES = ("listings", "incidents", "income")


def _count_rows_by_name(df: DataFrame, name_col: Column) -> DataFrame:
    return df.groupBy(name_col.alias("raw_name")).agg(F.count("*").alias("rows"))


def _count_name_usage(landing: Landing, *sources: str) -> DataFrame:
    """Count rows per source and raw name, returning ``(raw_name, rows, source, lookup_name)``."""
    source_loaders = {
        "listings": lambda: (landing.listings, F.col("neighborhood"), "rent"),
        "incidents": lambda: (
            landing.incidents,
            empty_to_null(F.col("neighborhood")),
            "income",
        ),
        "income": lambda: (landing.income_docs, F.col("neigh_name"), "income"),
    }

    def count_source_names(source: str) -> DataFrame:
        df, name_col, lookup_name = source_loaders[source]()
        return _count_rows_by_name(df, name_col).withColumns(
            {"source": F.lit(source), "lookup_name": F.lit(lookup_name)}
        )

    return reduce(DataFrame.unionByName, map(count_source_names, sources))


def _union_lookups(landing: Landing) -> DataFrame:
    """Union the rent and income lookups as ``(lookup_name, raw_name, id_neighborhood)``."""
    rent_mapping = get_rent_name_mapping(landing.rent_lookup).withColumn(
        "lookup_name", F.lit("rent")
    )
    income_mapping = get_income_name_mapping(landing.income_lookup).withColumn(
        "lookup_name", F.lit("income")
    )
    return rent_mapping.unionByName(income_mapping).select(
        "lookup_name", F.col("neighborhood").alias("raw_name"), "id_neighborhood"
    )


def find_unmatched(landing: Landing, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Return the raw names missing from each source's lookup, with the number of rows dropped per name."""
    name_counts = _count_name_usage(landing, *sources)
    unmatched = null_safe_join(
        name_counts, _union_lookups(landing), ["lookup_name", "raw_name"], "left_anti"
    )
    return unmatched.select(
        "source", "raw_name", F.col("rows").alias("lost_rows"), "lookup_name"
    )


def suggest_matches(
    landing: Landing, max_edits: int = 2, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Suggest the closest lookup entry by edit distance for each unmatched name.

    Matching ignores case and surrounding spaces. The suggestion is null if no entry is within ``max_edits``.
    """

    def normalize_name(column_name: str) -> Column:
        return F.lower(F.trim(column_name))

    join_keys = ["source", "raw_name"]
    unmatched = checkpointed(
        find_unmatched(landing, sources).where(F.col("raw_name").isNotNull())
    )
    lookup_entries = (
        _union_lookups(landing)
        .dropna(subset="raw_name")
        .toDF("suggested_in", "suggested_name", "suggested_id")
    )
    candidates = edit_distance_join(
        unmatched.withColumn("spelling", normalize_name("raw_name")),
        "spelling",
        lookup_entries.withColumn("known_spelling", normalize_name("suggested_name")),
        "known_spelling",
        max_edits,
    )
    candidates = candidates.where(F.col("suggested_in") == F.col("lookup_name"))
    candidates = candidates.select(
        *join_keys, "suggested_name", "suggested_id", "edits"
    )
    best_matches = min_row_per_key(
        candidates,
        join_keys,
        [F.col("edits"), F.col("suggested_name"), F.col("suggested_id")],
    )
    return unmatched.drop("lookup_name").join(best_matches, join_keys, "left")


def find_conflicts(landing: Landing) -> DataFrame:
    """Return the duplicate names in each lookup, with the number of extra rows caused by join fan-out."""
    join_keys = ["lookup_name", "raw_name"]
    duplicates = (
        _union_lookups(landing)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("lookup_rows"),
            F.count_distinct("id_neighborhood").alias("distinct_ids"),
        )
        .where(F.col("lookup_rows") > 1)
    )
    source_row_count = F.coalesce("rows", F.lit(0))
    return null_safe_join(
        duplicates,
        _count_name_usage(landing, "listings", "incidents"),
        join_keys,
        "left",
    ).select(
        *duplicates.columns,
        source_row_count.alias("source_rows"),
        (source_row_count * (F.col("lookup_rows") - 1)).alias("surplus_rows"),
    )


def find_alias_groups(landing: Landing) -> DataFrame:
    """Assign each id to a connected component of ids that share raw names, and count listings per component."""
    name_ids = _union_lookups(landing).select(
        "raw_name", F.col("id_neighborhood").alias("node")
    )
    groups = with_components(
        name_ids.select("node").distinct(), link_by_shared_key(name_ids.dropna())
    )
    groups = checkpointed(
        groups.select("node", "component", "size").toDF(
            "id_neighborhood", "group_id", "group_size"
        )
    )

    portal_names = deduplicate_name_ids(
        get_rent_name_mapping(landing.rent_lookup)
    ).withColumnRenamed("neighborhood", "raw_name")
    name_groups = (
        portal_names.join(groups, "id_neighborhood")
        .select("raw_name", "group_id")
        .distinct()
    )
    listing_counts = (
        _count_rows_by_name(landing.listings, F.col("neighborhood"))
        .join(name_groups, "raw_name")
        .groupBy("group_id")
        .agg(F.sum("rows").alias("group_listings"))
    )
    groups_with_counts = groups.join(listing_counts, "group_id", "left").fillna(
        {"group_listings": 0}
    )
    return groups_with_counts.select(*groups.columns, "group_listings")


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the neighbourhood names that fail reconciliation, with dropped row counts per source."""
    return find_unmatched(LandingTables(spark, data_dir)).drop("lookup_name")


def name_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a lookup entry for each unmatched name, so that rows with misspelt names can be recovered."""
    return suggest_matches(LandingTables(spark, data_dir))


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw names that occur more than once in a lookup, and how many source rows they duplicate."""
    return find_conflicts(LandingTables(spark, data_dir))


def place_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the groups of neighbourhood ids linked by shared raw names, with each group's listing count."""
    return find_alias_groups(LandingTables(spark, data_dir))
