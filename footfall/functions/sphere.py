"""Spherical geometry helpers. Latitudes and longitudes are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    cos,
    degrees,
    floor,
    greatest,
    hypot,
    least,
    lit,
    ln,
    radians,
    sin,
    tan,
)

EARTH_RADIUS_KM = 6371.0

# Beyond the Web Mercator limit (about 85.05 degrees) but short of the poles, where the projection is undefined.
_MAX_TILE_LATITUDE = 89.0


def is_valid_position(lat: Column, lng: Column) -> Column:
    """Check whether both coordinates are in range. Null and NaN are invalid."""
    return (lat.between(-90, 90) & lng.between(-180, 180)).eqNullSafe(True)


def to_unit_vector(lat: Column, lng: Column) -> dict[str, Column]:
    """Convert coordinates to ``x``, ``y`` and ``z`` on the unit sphere, avoiding longitude wraparound."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    return {
        "x": cos(lat_rad) * cos(lng_rad),
        "y": cos(lat_rad) * sin(lng_rad),
        "z": sin(lat_rad),
    }


def to_lat_lng(x: Column, y: Column, z: Column) -> dict[str, Column]:
    """Convert a Cartesian vector, which need not be normalised, to ``lat`` and ``lng``."""
    return {"lat": degrees(atan2(z, hypot(x, y))), "lng": degrees(atan2(y, x))}


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def map_tile(lat: Column, lng: Column, zoom: Column) -> dict[str, Column]:
    """Return the Web Mercator ``tile_x`` and ``tile_y``, clamping out-of-bounds points to the edge tiles."""
    tiles_per_axis = F.pow(lit(2), zoom)
    clamped_lat = _clamp(lat, lit(-_MAX_TILE_LATITUDE), lit(_MAX_TILE_LATITUDE))
    offsets = {
        "tile_x": tiles_per_axis * (lng + 180) / 360,
        "tile_y": tiles_per_axis
        * (1 - ln(tan(radians(45 + clamped_lat / 2))) / math.pi)
        / 2,
    }
    return {
        name: _clamp(floor(offset), lit(0), tiles_per_axis - 1).cast("int")
        for name, offset in offsets.items()
    }


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return least(greatest(value, low), high)
