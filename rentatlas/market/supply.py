"""Rental supply metrics: distinct advertisements and dwellings derived from weekly listing snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentatlas.concurrency import parallel_map
from rentatlas.formatted.names import deduplicate_name_ids, get_rent_name_mapping
from rentatlas.functions.periods import is_calendar_month, month_ordinal
from rentatlas.operators.components import link_by_shared_key, with_components
from rentatlas.operators.joins import join_side_table
from rentatlas.sources.landing import LandingTables
from rentatlas.sources.listings import get_dated_listings
from rentatlas.storage.scratch import materialize, scratch_folder
from rentatlas.storage.table import write_and_read_table

# 2**14 registers: at most about 16 kB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def turnover(listings: DataFrame, rent_lookup: DataFrame) -> DataFrame:
    """Count active, new and ending advertisements per neighbourhood and month.

    Rows with an unmatched neighbourhood still count when determining an advertisement's first and last month.
    """
    dated_listings = get_dated_listings(listings).where(
        is_calendar_month(F.col("month"))
    )
    enriched_listings = join_side_table(
        dated_listings,
        deduplicate_name_ids(get_rent_name_mapping(rent_lookup)),
        ["neighborhood"],
        "left",
    )
    # Deduplicate to one row per advertisement, neighbourhood and month to bound the window partition size.
    monthly_ads = enriched_listings.select(
        "property_code", "id_neighborhood", "year", "month"
    ).distinct()
    period = month_ordinal(F.col("year"), F.col("month"))
    ad_window = Window.partitionBy("property_code")
    first_period = F.min(period).over(ad_window)
    last_period = F.max(period).over(ad_window)
    return (
        monthly_ads.withColumns(
            {"is_new": period == first_period, "is_ending": period == last_period}
        )
        .where(F.col("id_neighborhood").isNotNull())
        .groupBy("id_neighborhood", "year", "month")
        .agg(
            F.count("*").alias("active_ads"),
            F.count_if("is_new").alias("new_ads"),
            F.count_if("is_ending").alias("ending_ads"),
        )
    )


def build_monthly_sketches(listings: DataFrame) -> DataFrame:
    """Compute the listing count and a HyperLogLog sketch of property codes per city and month."""
    return (
        get_dated_listings(listings)
        .groupBy(F.col("municipality").alias("city"), "year", "month")
        .agg(
            F.count("*").alias("listings"),
            F.hll_sketch_agg("property_code", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_advertisements_per_period(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate each city's distinct advertisements by month, by year and overall."""
    time_level = (
        F.when(F.grouping("month") == 0, "month")
        .when(F.grouping("year") == 0, "year")
        .otherwise("all")
    )
    grouped_sketches = sketches.groupingSets(
        [["city", "year", "month"], ["city", "year"], ["city"]], "city", "year", "month"
    )
    return grouped_sketches.agg(
        time_level.alias("time_level"),
        F.sum("listings").alias("listings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("properties"),
    ).select("city", "time_level", "year", "month", "listings", "properties")


def group_dwellings(listings: DataFrame) -> DataFrame:
    """Group advertisements into dwellings using connected components.

    Advertisements are linked, directly or transitively, if they match on coordinates and size, or on address,
    floor and size. Placeholder coordinates (0, 0) are ignored. Each advertisement is returned with its dwelling's
    smallest property code as ``dwelling_id`` and its dwelling's advertisement count as ``ads``.
    """
    match_attributes = listings.select(
        "property_code",
        "latitude",
        "longitude",
        "neighborhood",
        "address",
        "floor",
        "size",
    )
    listings = materialize(match_attributes.distinct(), "dwelling-clues")
    node_id = F.col("property_code").alias("node")
    has_coordinates = (F.col("latitude") != 0) | (F.col("longitude") != 0)
    match_key_dfs = (
        listings.where(has_coordinates)
        .select(node_id, "latitude", "longitude", "size")
        .dropna(),
        listings.select(node_id, "neighborhood", "address", "floor", "size").dropna(),
    )
    coordinate_edges, address_edges = parallel_map(
        listings.sparkSession, link_by_shared_key, match_key_dfs
    )
    dwellings = with_components(
        listings.select(node_id).distinct(), coordinate_edges.unionByName(address_edges)
    )
    return dwellings.select("node", "component", "size").toDF(
        "property_code", "dwelling_id", "ads"
    )


def monthly_listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and ending advertisements per neighbourhood and month."""
    landing = LandingTables(spark, data_dir)
    return turnover(landing.listings, landing.rent_lookup)


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per city and month, then use the sketches to estimate distinct advertisements per period."""
    sketches = write_and_read_table(
        build_monthly_sketches(LandingTables(spark, data_dir).listings),
        scratch_folder(spark, "sketches"),
    )
    return estimate_advertisements_per_period(sketches)


def same_dwelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link advertisements reposted under new codes to one dwelling, so that supply is not overstated."""
    return group_dwellings(LandingTables(spark, data_dir).listings)
