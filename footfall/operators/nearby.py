"""Radius search over cities that avoids enumerating every pair in a dense cluster.

Cities are 3D points on a sphere, so the date line and the poles need no special handling. Points are
bucketed into small cubes called patches. A patch entirely within a city's radius is matched as a
single unit, and only patches on the boundary are expanded into individual cities.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    transform,
)

from footfall.functions.sphere import chord_length, to_unit_vector
from footfall.operators.joins import salted_join, spread
from footfall.scratch import materialize

_AXES = ("x", "y", "z")
# Below this distance, grid IDs would overflow 64 bits.
MIN_DISTANCE_KM = 0.1


@dataclass(frozen=True)
class Neighbourhoods:
    """The cities within each city's radius, represented as units: whole patches or individual cities.

    ``members`` has ``geoname_id``, ``patch`` and ``units``, the two units that contain the city.
    ``reach`` has ``centre``, ``unit`` and the unit's ``patch``. A centre's units are disjoint and
    together contain exactly the cities within its radius, including the centre itself.
    """

    members: DataFrame
    reach: DataFrame


def find_neighbourhoods(
    cities: DataFrame, distance_km: float, patches_per_reach: int = 4
) -> Neighbourhoods:
    """Find the cities within a great-circle distance of ``distance_km`` from each city.

    If ``patches_per_reach`` is at least 2, all cities in a patch are within that distance of each other.
    """
    if distance_km < MIN_DISTANCE_KM:
        raise ValueError(f"distance_km must be at least {MIN_DISTANCE_KM}")
    grid = _Grid(chord_length(distance_km), patches_per_reach)
    # Materialize so that the non-deterministic point IDs stay stable.
    points = materialize(grid.place(cities))
    bounding_boxes = points.groupBy("cell", "patch").agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    centres = spread(points, "geoname_id").select(
        col("geoname_id").alias("centre"),
        *(col(axis).alias(f"centre_{axis}") for axis in _AXES),
        explode(grid.cells_around(col("cell"))).alias("cell"),
    )
    # Per axis, the larger gap gives the distance to the patch's bounding box, the smaller that to its far side.
    gaps = [
        (col(f"low_{a}") - col(f"centre_{a}"), col(f"centre_{a}") - col(f"high_{a}"))
        for a in _AXES
    ]
    intersects = grid.in_reach(greatest(*gap, lit(0.0)) for gap in gaps)
    is_contained = grid.in_reach(least(*gap) for gap in gaps)
    candidates = materialize(centres.join(bounding_boxes, "cell").filter(intersects))

    contained_patches = candidates.filter(is_contained).select(
        "centre", col("patch").alias("unit"), "patch"
    )
    boundary_points = (
        salted_join(
            candidates.filter(~is_contained),
            points.drop("cell"),
            ["patch"],
            spread_by=["centre"],
        )
        .filter(grid.in_reach(col(axis) - col(f"centre_{axis}") for axis in _AXES))
        .select("centre", col("point").alias("unit"), "patch")
    )
    members = points.select(
        "geoname_id", "patch", array("patch", "point").alias("units")
    )
    return Neighbourhoods(
        members, materialize(contained_patches.union(boundary_points))
    )


class _Grid:
    """A 3D grid of cells as wide as the search radius, each subdivided into patches."""

    def __init__(self, chord: float, patches_per_cell: int):
        self.chord = chord
        self.patches_per_cell = patches_per_cell
        self.patch_width = chord / patches_per_cell
        # Exceeds the number of patches per axis, with padding for the neighbours of the outermost ones.
        self.stride = 2 * math.ceil(1 / self.patch_width) + 5

    def place(self, cities: DataFrame) -> DataFrame:
        """Return each city's coordinates, ``cell``, ``patch`` and a unique ``point`` ID distinct from all patch IDs."""
        indices = [floor(col(axis) / self.patch_width) for axis in _AXES]
        return cities.withColumns(to_unit_vector(col("lat"), col("lng"))).select(
            "geoname_id",
            *_AXES,
            self._number(
                *(floor(index / self.patches_per_cell) for index in indices)
            ).alias("cell"),
            (self._number(*indices) - self.stride**3).alias("patch"),
            monotonically_increasing_id().alias("point"),
        )

    def cells_around(self, cell: Column) -> Column:
        """Return the 27 cells that cover the search radius of any city in ``cell``."""
        offsets = [self._number(*deltas) for deltas in product((-1, 0, 1), repeat=3)]
        return transform(lit(offsets), lambda offset: cell + offset)

    def in_reach(self, deltas: Iterable[Column]) -> Column:
        """Return whether the Euclidean distance given by the per-axis ``deltas`` is within the search radius."""
        return sum(delta * delta for delta in deltas) <= self.chord**2

    def _number(
        self, x: Column | int, y: Column | int, z: Column | int
    ) -> Column | int:
        return (x * self.stride + y) * self.stride + z
