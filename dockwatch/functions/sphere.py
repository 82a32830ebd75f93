"""Distances on the globe and a grid that finds close points.

Points are placed in three dimensions and the grid's cells are cubes, so neither
the date line nor a pole is an edge. Two points closer than a cell's width lie in
the same cell or in touching ones.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockwatch.functions.columns import as_column

EARTH_RADIUS_KM = 6371.0


def _half_chord(latitude, longitude, other_latitude, other_longitude) -> Column:
    """Half the straight line between two points, in units of the radius."""
    a, b = F.radians(as_column(latitude)), F.radians(as_column(other_latitude))
    across = F.pow(F.sin((F.radians(as_column(other_longitude)) - F.radians(as_column(longitude))) / 2), 2)
    squared = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * across
    return F.sqrt(F.least(squared, F.lit(1.0)))


def great_circle_km(latitude, longitude, other_latitude, other_longitude) -> Column:
    """Shortest way over the surface between two points given in degrees."""
    return 2 * EARTH_RADIUS_KM * F.asin(_half_chord(latitude, longitude, other_latitude, other_longitude))


def cell(latitude, longitude, width_km: float) -> Column:
    """The grid cell of a point: a struct of three whole numbers."""
    lat, lon = F.radians(as_column(latitude)), F.radians(as_column(longitude))
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*(F.floor(value * (EARTH_RADIUS_KM / width_km)).cast("long").alias(name) for name, value in place.items()))


def cells_around(middle: Column) -> Column:
    """A cell and the 26 that touch it."""
    move = lambda steps: F.struct(*((middle[name] + step).alias(name) for name, step in zip("xyz", steps)))
    return F.array(*map(move, product((-1, 0, 1), repeat=3)))
