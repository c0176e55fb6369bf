"""Distance joins implemented as equi-joins on voxels, the cells of a 3D grid.

Throughout, a *probe* is a query point with its location in ``origin``; the rows being searched
have theirs in ``point``. Both come from :func:`geoevents.functions.sphere.point_in_space`.
"""

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, greatest, least, lit, sequence

from geoevents.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    chord_to_arc_km,
    chord,
    arc_to_chord_km,
)
from geoevents.operators.joins import join_in_lanes

VOXEL_COLUMNS = tuple(f"voxel_{axis}" for axis in AXES)


@cache
def voxel_of(point: str, side_km: float) -> dict[str, Column]:
    """Return the indices of the voxel containing ``point``, as a mapping for ``withColumns``."""
    return {
        voxel_col: floor(col(f"{point}.{axis}") / side_km)
        for voxel_col, axis in zip(VOXEL_COLUMNS, AXES)
    }


def voxel_id(point: str, side_km: float) -> Column:
    """Return a bigint ID for the voxel containing ``point``. IDs sort by x, then y, then z."""
    voxels_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / side_km) + 2
    if voxels_per_axis**3 >= 2**63:
        raise ValueError(f"voxels of {side_km} km are too many to number")
    x, y, z = voxel_of(point, side_km).values()
    return (x * voxels_per_axis + y) * voxels_per_axis + z


def min_voxel_side(radius_km: float) -> float:
    """Return the smallest voxel side length at which any probe's search area spans at most two voxels per axis."""
    return min(2 * arc_to_chord_km(radius_km), EARTH_RADIUS_KM) * (1 + 1e-9)


def explode_to_nearby_voxels(
    probes: DataFrame, radius_km: float, side_km: float
) -> DataFrame:
    """Replicate each probe to the voxels that cover its search area."""
    chord_radius = arc_to_chord_km(radius_km)
    for voxel_col, axis in zip(VOXEL_COLUMNS, AXES):
        min_index = floor(
            greatest(col(f"origin.{axis}") - chord_radius, lit(-EARTH_RADIUS_KM))
            / side_km
        )
        max_index = floor(
            least(col(f"origin.{axis}") + chord_radius, lit(EARTH_RADIUS_KM)) / side_km
        )
        probes = probes.withColumn(voxel_col, explode(sequence(min_index, max_index)))
    return probes


def join_within_radius(
    probes: DataFrame,
    points: DataFrame,
    radius_km: float,
    group_cols: Sequence[str] = (),
    lane_rows: int | None = None,
    side_km: float | None = None,
) -> DataFrame:
    """Join each probe to every point within the radius that matches on ``group_cols``, and add ``distance_km``.

    Use this when the pairs themselves are needed or when one side has bounded density. In the first
    case, set ``lane_rows`` to salt dense voxels across tasks. For aggregates or nearest neighbours over
    dense points, the ``radius_totals`` and ``nearest`` operators avoid generating all pairs.

    Larger voxels than the default mean less probe replication but more false candidates; they suit sparse points.
    """
    side_km = side_km or min_voxel_side(radius_km)
    voxel_probes = explode_to_nearby_voxels(probes, radius_km, side_km)
    voxel_points = points.withColumns(voxel_of("point", side_km))
    join_keys = [*VOXEL_COLUMNS, *group_cols]
    candidates = (
        join_in_lanes(voxel_probes, voxel_points, join_keys, lane_rows)
        if lane_rows
        else voxel_probes.join(voxel_points, join_keys)
    )
    chord_km = chord("origin", "point")
    return (
        candidates.filter(chord_km <= arc_to_chord_km(radius_km))
        .drop(*VOXEL_COLUMNS)
        .withColumn("distance_km", chord_to_arc_km(chord_km))
    )
