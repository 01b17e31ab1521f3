"""Nearest-neighbour search within a radius, using an equi-join on spatial grid cells."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentatlas.functions.geo import great_circle_metres, spatial_grid_cell
from rentatlas.operators.joins import join_side_table

_GRID_CELL_COLUMNS = ("_cell_x", "_cell_y", "_cell_z")


def find_nearest_site(
    points_df: DataFrame, sites_df: DataFrame, site_id_column: str, max_metres: float
) -> DataFrame:
    """Return each distinct point with the ID of the nearest site and its distance as ``metres``.

    Both DataFrames must have ``latitude`` and ``longitude``. Ties are broken by the smallest ID, and both new columns
    are null if no site is within ``max_metres``. Each site is indexed in its own cell and the 26 adjacent cells.
    """
    cell = spatial_grid_cell(F.col("latitude"), F.col("longitude"), max_metres + 1)
    cell_offsets = F.explode(
        F.lit(
            [
                list(offset)
                for offset in product((-1, 0, 1), repeat=len(_GRID_CELL_COLUMNS))
            ]
        )
    )
    site_index_df = sites_df.withColumn("_step", cell_offsets).select(
        site_id_column,
        F.col("latitude").alias("_site_latitude"),
        F.col("longitude").alias("_site_longitude"),
        *(
            (cell[axis] + F.col("_step")[axis]).alias(name)
            for axis, name in enumerate(_GRID_CELL_COLUMNS)
        ),
    )
    candidates_df = join_side_table(
        points_df.withColumns(dict(zip(_GRID_CELL_COLUMNS, cell))),
        site_index_df,
        _GRID_CELL_COLUMNS,
        "left",
    )
    coordinates = map(
        F.col, ("latitude", "longitude", "_site_latitude", "_site_longitude")
    )
    candidates_df = candidates_df.withColumn(
        "metres", great_circle_metres(*coordinates)
    )
    nearest_site = F.min(
        F.when(F.col("metres") <= max_metres, F.struct("metres", site_id_column))
    )
    nearest_df = candidates_df.groupBy(*points_df.columns).agg(
        nearest_site.alias("_nearest")
    )
    return nearest_df.select(
        *points_df.columns, f"_nearest.{site_id_column}", "_nearest.metres"
    )
