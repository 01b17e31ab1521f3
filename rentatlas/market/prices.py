"""Rent distributions by map grid cell, neighbourhood and property size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas.formatted.reconcile import reconciled_listings
from rentatlas.functions.stats import has_multiple_values
from rentatlas.models.dataset import model_dataset
from rentatlas.operators.medians import compute_exact_medians
from rentatlas.sources.landing import LandingTables
from rentatlas.sources.listings import get_dated_listings

CELLS_PER_DEGREE = 200
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def rent_grid(
    listings: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Compute listing and property counts, exact median rent and mean rent per square metre by grid cell and year."""
    group_cols = ["year", "cell_y", "cell_x"]
    gridded_df = get_dated_listings(
        listings.dropna(subset=["latitude", "longitude", "price"])
    ).withColumns(
        {
            "cell_y": F.floor(F.col("latitude") * cells_per_degree),
            "cell_x": F.floor(F.col("longitude") * cells_per_degree),
        }
    )
    totals = gridded_df.groupBy(group_cols).agg(
        F.count("*").alias("listings"),
        F.count_distinct("property_code").alias("properties"),
        F.avg("price_by_area").alias("price_by_area_mean"),
    )
    medians = compute_exact_medians(gridded_df, group_cols, {"price_median": "price"})
    return totals.join(medians, group_cols).select(
        *group_cols, "listings", "properties", "price_median", "price_by_area_mean"
    )


def rent_quantiles(reconciled: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate rent quartiles and the 95th percentile per neighbourhood and year using fixed-size sketches.

    Each estimate is an observed rent whose rank is off by at most ``rank_error`` times the group's listing count.
    """
    percentiles = F.percentile_approx(
        "price", list(QUANTILES.values()), int(1 / rank_error)
    )
    priced_df = reconciled.where(F.col("price").isNotNull())
    return priced_df.groupBy("id_neighborhood", "year").agg(
        F.count("*").alias("listings"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def size_price_lines(dataset: DataFrame) -> DataFrame:
    """Fit a least-squares regression of rent on size per neighbourhood, using moments that combine map-side."""
    has_size_variance = has_multiple_values(F.col("size"))
    return (
        dataset.dropna(subset=["price", "size"])
        .groupBy("id_neighborhood")
        .agg(
            F.count("*").alias("listings"),
            F.when(has_size_variance, F.regr_slope("price", "size")).alias("slope"),
            F.when(has_size_variance, F.regr_intercept("price", "size")).alias(
                "intercept"
            ),
            F.when(
                has_size_variance & has_multiple_values(F.col("price")),
                F.regr_r2("price", "size"),
            ).alias("r2"),
        )
    )


def price_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly asking rents on a map grid that is finer than neighbourhoods and independent of their names."""
    return rent_grid(LandingTables(spark, data_dir).listings)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rent quantiles per neighbourhood and year in a single pass."""
    return rent_quantiles(reconciled_listings(spark, data_dir))


def neighborhood_size_price_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal rent per square metre in each neighbourhood by regressing rent on size."""
    return size_price_lines(model_dataset(spark, data_dir))
