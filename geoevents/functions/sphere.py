"""Spherical geometry using 3D Cartesian coordinates.

Locations are converted to x, y and z in kilometres from the earth's centre. The straight-line (chord)
distance between two points increases with their great-circle distance, so searches can compare chords.
This avoids per-pair trigonometry and needs no special handling for the antimeridian or the poles.
"""

import math
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    degrees,
    floor,
    greatest,
    hypot,
    least,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


@cache
def point_in_space(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Convert latitude and longitude to a Cartesian struct of ``x``, ``y`` and ``z``."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_KM
    return struct(
        (xy_radius * cos(lon_rad)).alias("x"),
        (xy_radius * sin(lon_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length. Return infinity for half the circumference or more."""
    if distance_km >= math.pi * EARTH_RADIUS_KM:
        return math.inf
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    sin_half_angle = chord_km / (2 * EARTH_RADIUS_KM)
    return nanvl(asin(sin_half_angle), lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def round_to_metres(distance_km: Column) -> Column:
    """Convert a distance to whole metres, so that rankings don't depend on floating-point noise."""
    return floor(distance_km * 1000 + 0.5)


@cache
def chord(a: str, b: str) -> Column:
    """Return the Euclidean distance between two point columns."""
    return chord_between(col(a), col(b))


def chord_between(a: Column, b: Column) -> Column:
    """Compute :func:`chord` for unnamed point expressions, such as array elements."""
    return _euclidean_norm(a[axis] - b[axis] for axis in AXES)


@cache
def bounding_box(point: str) -> Column:
    """Aggregate a point column into a bounding box struct with ``low`` and ``high`` corners."""
    low, high = (
        struct(*(agg_func(f"{point}.{axis}").alias(axis) for axis in AXES))
        for agg_func in (F.min, F.max)
    )
    return struct(low.alias("low"), high.alias("high"))


@cache
def chord_range(point: str, box: str) -> tuple[Column, Column]:
    """Return the minimum and maximum chord distance from a point to a bounding box."""
    low_offsets = [col(f"{box}.low.{axis}") - col(f"{point}.{axis}") for axis in AXES]
    high_offsets = [col(f"{point}.{axis}") - col(f"{box}.high.{axis}") for axis in AXES]
    min_chord = _euclidean_norm(
        greatest(low, high, lit(0.0)) for low, high in zip(low_offsets, high_offsets)
    )
    max_chord = _euclidean_norm(
        least(low, high) for low, high in zip(low_offsets, high_offsets)
    )
    return min_chord, max_chord


def interpolate_great_circle(
    a: str, b: str, fraction: Column, distance_km: Column | None = None
) -> Column:
    """Interpolate along the great circle from ``a`` (0) to ``b`` (1). A ``fraction`` outside [0, 1] extrapolates.

    Pass a precomputed ``distance_km`` between the endpoints when interpolating many points on one segment.
    """
    distance_km = chord_to_arc_km(chord(a, b)) if distance_km is None else distance_km
    angle = greatest(distance_km / EARTH_RADIUS_KM, lit(1e-9))
    weight_a, weight_b = (sin(t * angle) / sin(angle) for t in (1 - fraction, fraction))
    return struct(
        *(
            (col(f"{a}.{axis}") * weight_a + col(f"{b}.{axis}") * weight_b).alias(axis)
            for axis in AXES
        )
    )


def point_to_lat_lon(point: str) -> Column:
    """Convert a Cartesian point column to a struct of ``latitude`` and ``longitude``."""
    x, y, z = (col(f"{point}.{axis}") for axis in AXES)
    lat_rad = atan2(z, hypot(x, y))
    lon_rad = atan2(y, x)
    return struct(
        degrees(lat_rad).alias("latitude"), degrees(lon_rad).alias("longitude")
    )


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    # x * x would evaluate each offset twice: Spark does no subexpression elimination in join conditions.
    x, y, z = offsets
    return sqrt(x**2 + y**2 + z**2)
