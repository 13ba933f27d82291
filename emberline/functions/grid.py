"""Snapping coordinates to a regular grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell_index(col: Column | str, cells_per_degree: int = 10) -> Column:
    """Integer cell index of a coordinate, rounding half to even.

    ``rint`` rounds exactly like NumPy's ``round`` on ``x * 10``; Spark's
    ``round`` (half up) and ``bround`` on the decimal value disagree with it
    on values near ties.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * float(cells_per_degree)).cast("long")


def cell_coordinate(index: Column | str, cells_per_degree: int = 10) -> Column:
    """Coordinate of a cell's centre from its index."""
    c = F.col(index) if isinstance(index, str) else index
    return c / float(cells_per_degree)


#: Mean radius of the earth in kilometres.
EARTH_RADIUS_KM = 6371.0


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance between two points given in degrees, in kilometres rounded to metres."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    chord = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))), 3)
