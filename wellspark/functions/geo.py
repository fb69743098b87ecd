"""Geospatial column expressions. Latitude and longitude are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000

# The state's bounding box plus a one-degree margin. Coordinates outside it are filing errors.
LATITUDE_RANGE = (36, 42)
LONGITUDE_RANGE = (-110, -101)


def has_valid_coordinates(lat: Column, long: Column) -> Column:
    """Return whether both coordinates are non-null and inside the bounding box. Never returns null."""
    return F.coalesce(
        lat.between(*LATITUDE_RANGE) & long.between(*LONGITUDE_RANGE), F.lit(False)
    )


def haversine_metres(
    delta_lat: Column, delta_long: Column, lat_a: Column, lat_b: Column
) -> Column:
    """Compute the great-circle distance in metres from the coordinate deltas and the two latitudes."""
    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    haversine = (
        F.sin(F.radians(delta_lat) / 2) ** 2
        + cos_lat_product * F.sin(F.radians(delta_long) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(haversine))
