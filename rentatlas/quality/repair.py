"""Repair the portal's name lookup and backfill the stored formatted table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.formatted.incremental import (
    change_report,
    distinct_months,
    listing_month,
    loaded_listings,
    rebuild,
    reformat_months,
)
from rentatlas.formatted.reconcile import ListingFormatter
from rentatlas.formatted.zone import FormattedZone
from rentatlas.quality.names import suggest_matches
from rentatlas.sources.landing import LandingWithOverrides, Landing, LandingTables
from rentatlas.storage.scratch import checkpointed, scratch_folder


def repaired_lookup(landing: Landing) -> DataFrame:
    """Deduplicate the rent lookup and add a row flagged ``is_gained`` for each unmatched name with a fuzzy match."""
    lookup = landing.rent_lookup
    canonical_names = (
        lookup.groupBy("_id", "ne")
        .agg(F.min("ne_re"))
        .toDF("suggested_id", "suggested_name", "ne_re")
    )
    suggestions = suggest_matches(landing, sources=["listings"]).join(
        canonical_names, ["suggested_id", "suggested_name"]
    )
    new_entries = suggestions.select(
        F.col("suggested_id").alias("_id"), F.col("raw_name").alias("ne"), "ne_re"
    )
    existing_entries = lookup.distinct().withColumn("is_gained", F.lit(False))
    return existing_entries.unionByName(
        new_entries.withColumn("is_gained", F.lit(True))
    )


def repair_rent_lookup(landing: Landing, zone: FormattedZone) -> None:
    """Backfill the months where the repair adds or removes rows, then save the lookup for later loads.

    The landing zone's lookup is not modified. All affected months are updated in one atomic write, and a repair
    that fails before saving its lookup is safe to rerun. Nothing is written if no lookup rows change.
    """
    repaired = checkpointed(repaired_lookup(landing))
    table = zone.listings_table
    new_lookup = repaired.drop("is_gained")
    old_lookup = zone.repaired(landing).rent_lookup.select(*new_lookup.columns)
    changed_entries = checkpointed(
        new_lookup.exceptAll(old_lookup)
        .union(old_lookup.exceptAll(new_lookup))
        .distinct()
    )
    if changed_entries.isEmpty():
        return
    affected_listings = ListingFormatter.of(
        LandingWithOverrides(landing, rent_lookup=changed_entries)
    ).format(loaded_listings(table))
    label = f"repair-{table.history().last_number + 1}"
    reformat_months(
        table,
        LandingWithOverrides(landing, rent_lookup=new_lookup),
        distinct_months(affected_listings, listing_month()),
        label,
    )
    zone.repaired_lookup.write(repaired, overwrite=True)


def rent_lookup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the formatted table and repair its lookup.

    Report row counts and mean rent per neighbourhood and month, before and after the repair.
    """
    landing = LandingTables(spark, data_dir)
    zone = FormattedZone(spark, scratch_folder(spark, "repair"))
    rebuild(zone.listings_table, ListingFormatter.of(landing), landing.listings)
    listings_before = zone.listings
    repair_rent_lookup(landing, zone)

    group_keys = ["id_neighborhood", "year", "month"]
    new_entries_landing = LandingWithOverrides(
        landing, rent_lookup=zone.repaired_lookup.read_or_empty().where("is_gained")
    )
    recovered_counts = (
        ListingFormatter.of(new_entries_landing)
        .format(loaded_listings(zone.listings_table))
        .groupBy(*group_keys)
        .count()
    )
    report = change_report(listings_before, zone.listings, group_keys, "price").join(
        recovered_counts, group_keys, "left"
    )
    recovered_rows = F.coalesce("count", F.lit(0)).alias("recovered_rows")
    return report.select(
        *group_keys,
        "rows_before",
        "rows_after",
        recovered_rows,
        "price_before",
        "price_after",
    )
