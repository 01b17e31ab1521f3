"""Distance and spatial grid expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0


def great_circle_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    clamped = F.when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(clamped))


def spatial_grid_cell(
    latitude: Column, longitude: Column, cell_size_metres: float
) -> list[Column]:
    """Return the x, y and z indexes of the cell containing a point in an Earth-centred 3D grid.

    Two points at most ``cell_size_metres`` apart fall in the same or adjacent cells. Unlike a
    latitude/longitude grid, this needs no special handling at the poles or the date line.
    """
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [
        F.floor(component * (EARTH_RADIUS_METRES / cell_size_metres))
        for component in unit_vector
    ]
