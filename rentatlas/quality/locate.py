"""Infer neighbourhoods from coordinates for listings with a missing or unknown neighbourhood name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.formatted.names import deduplicate_name_ids, get_rent_name_mapping
from rentatlas.operators.joins import SideTable
from rentatlas.operators.medians import compute_exact_medians
from rentatlas.operators.nearest import find_nearest_site
from rentatlas.sources.landing import LandingTables

DEFAULT_MAX_METRES = 2_000.0


def locate_listings(
    listings: DataFrame, rent_lookup: DataFrame, max_metres: float = DEFAULT_MAX_METRES
) -> DataFrame:
    """Find the nearest neighbourhood centre for each distinct coordinate pair among the unmatched listings.

    A centre is the median latitude and longitude of the listings matched to the neighbourhood by name.
    Unlike the mean, the median is robust to outliers such as a few listings at (0, 0).
    """
    name_lookup = SideTable(
        deduplicate_name_ids(get_rent_name_mapping(rent_lookup)).where(
            F.col("neighborhood").isNotNull()
        )
    )
    coord_columns = ["latitude", "longitude"]
    geolocated_df = listings.select("neighborhood", *coord_columns).dropna(
        subset=coord_columns
    )
    centres_df = compute_exact_medians(
        name_lookup.join_to(geolocated_df, ["neighborhood"]),
        ["id_neighborhood"],
        dict(zip(coord_columns, coord_columns)),
    )
    unmatched_df = name_lookup.join_to(geolocated_df, ["neighborhood"], "left_anti")
    points_df = unmatched_df.groupBy(*coord_columns).agg(F.count("*").alias("listings"))
    return find_nearest_site(points_df, centres_df, "id_neighborhood", max_metres)


def locate_unmatched_listings(
    spark: SparkSession, data_dir: str, max_metres: float = DEFAULT_MAX_METRES
) -> DataFrame:
    """Use coordinates to assign a neighbourhood to listings whose neighbourhood name is missing or unknown."""
    landing = LandingTables(spark, data_dir)
    return locate_listings(landing.listings, landing.rent_lookup, max_metres)
