"""Exact aggregates within a radius, without joining a probe to every point in a dense area.

Points are bucketed into voxels. Dense voxels are subdivided recursively, and each child voxel is
summarised by its bounding box and partial aggregates. A search takes one join per level: boxes outside
the radius are pruned, boxes fully inside it contribute their partial aggregates, and only the rest are
expanded. Skewed probes are salted across tasks. Without dense voxels this reduces to a single grid join.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, struct

from geoevents.functions.sphere import (
    chord_to_arc_km,
    bounding_box,
    chord,
    arc_to_chord_km,
    chord_range,
)
from geoevents.operators.joins import SaltedJoinTable
from geoevents.operators.projection import union_all
from geoevents.operators.proximity import (
    VOXEL_COLUMNS,
    explode_to_nearby_voxels,
    min_voxel_side,
    voxel_of,
)
from geoevents.operators.scratch import materialize, materialize_with_metrics

LEAF_POINTS = 1024
PROBES_PER_LANE = 256

# A dense voxel is split into 2**3 parts per axis, unless its side is already under a centimetre.
_SUBDIVISION_BITS = 3
_FINEST_SIDE_KM = 1e-5

Measures = Mapping[str, Callable[[str], Column]]


class _Level(NamedTuple):
    """One level of the voxel tree: points for sparse voxels, and child bounding boxes for dense ones."""

    points: DataFrame
    boxes: DataFrame | None


def aggregate_within_radius(
    probes: DataFrame,
    points: DataFrame,
    radius_km: float,
    measures: Measures,
    groups: Sequence[str] = (),
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Return the aggregated measures and ``nearest_km`` for each probe and group with points within the radius.

    ``probes`` must have an ``origin`` column; its other columns form the key. ``points`` must have a ``point`` column.
    ``measures`` maps columns of ``points`` to aggregate functions that can merge their own partial results,
    such as ``F.sum``. ``groups`` are non-null grouping columns of ``points``. A probe that has
    such a column searches only that group; otherwise it gets a result for each group.
    """
    frontier = _salt_probes(
        explode_to_nearby_voxels(probes, radius_km, min_voxel_side(radius_km)), groups
    )
    return _search(frontier, points, radius_km, measures, groups, leaf_points)


class ProbeIndex:
    """Probes indexed for repeated searches, as in a stream. Voxels are materialized and hot keys counted only once."""

    def __init__(self, probes: DataFrame, radius_km: float, groups: Sequence[str] = ()):
        self._radius_km, self._groups = radius_km, groups
        self._frontier = _salt_probes(
            materialize(
                explode_to_nearby_voxels(probes, radius_km, min_voxel_side(radius_km))
            ),
            groups,
        )

    def totals(
        self, points: DataFrame, measures: Measures, leaf_points: int = LEAF_POINTS
    ) -> DataFrame:
        """Aggregate ``points`` around the indexed probes, as in :func:`aggregate_within_radius`."""
        return _search(
            self._frontier, points, self._radius_km, measures, self._groups, leaf_points
        )


def _salt_probes(probes: DataFrame, groups: Sequence[str]) -> SaltedJoinTable:
    return SaltedJoinTable(
        probes,
        [*VOXEL_COLUMNS, *(name for name in groups if name in probes.columns)],
        PROBES_PER_LANE,
    )


def _search(
    frontier: SaltedJoinTable,
    points: DataFrame,
    radius_km: float,
    measures: Measures,
    groups: Sequence[str],
    leaf_points: int,
) -> DataFrame:
    aggregates = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    key_cols = [
        name
        for name in dict.fromkeys([*frontier.rows.columns, *groups])
        if name not in ("origin", *VOXEL_COLUMNS)
    ]
    is_within_radius = col("near") <= arc_to_chord_km(radius_km)

    partial_results = []
    for level in _levels(
        points, min_voxel_side(radius_km), groups, aggregates, leaf_points
    ):
        partial_results.append(
            frontier.join(level.points)
            .withColumn("near", chord("origin", "point"))
            .filter(is_within_radius)
        )
        if level.boxes is not None:
            min_chord, max_chord = chord_range("origin", "box")
            candidates = (
                frontier.join(level.boxes)
                .withColumns({"near": min_chord, "far": max_chord})
                .filter(is_within_radius)
            )
            # A box fully inside the radius is still expanded if it may contain the nearest point.
            nearest_upper_bound = F.min("far").over(Window.partitionBy(*key_cols))
            is_resolved = (col("far") <= arc_to_chord_km(radius_km)) & (
                col("near") > nearest_upper_bound
            )
            candidates = materialize(
                candidates.select(
                    *key_cols,
                    "origin",
                    "child.*",
                    "near",
                    is_resolved.alias("settled"),
                    *measures
                )
            )
            partial_results.append(candidates.filter("settled"))
            frontier = _salt_probes(
                candidates.filter("not settled").select(
                    *key_cols, "origin", *VOXEL_COLUMNS
                ),
                groups,
            )
    matches = union_all(
        df.select(*key_cols, "near", *measures) for df in partial_results
    )
    return matches.groupBy(*key_cols).agg(
        *aggregates, chord_to_arc_km(F.min("near")).alias("nearest_km")
    )


def _levels(
    points: DataFrame,
    side_km: float,
    groups: Sequence[str],
    aggregates: Sequence[Column],
    leaf_points: int,
) -> list[_Level]:
    key_cols = [*VOXEL_COLUMNS, *groups]
    voxel_aggregates = [
        bounding_box("point").alias("box"),
        count("*").alias("size"),
        *aggregates,
    ]
    parent_indices = {
        voxel_col: shiftright(voxel_col, _SUBDIVISION_BITS)
        for voxel_col in VOXEL_COLUMNS
    }
    points = remaining_points = materialize(points)
    leaves, boxes = [], []
    while True:
        voxel_indices = voxel_of("point", side_km)
        voxel_points = remaining_points.withColumns(voxel_indices)
        voxels, max_point_count = materialize_with_metrics(
            voxel_points.groupBy(*key_cols).agg(*voxel_aggregates), F.max("size")
        )
        boxes.append(
            voxels.withColumns({"child": struct(*VOXEL_COLUMNS), **parent_indices})
        )
        if max_point_count <= leaf_points or side_km < _FINEST_SIDE_KM:
            return list(map(_Level, [*leaves, voxel_points], [*boxes[1:], None]))
        dense_voxels = voxels.filter(col("size") > leaf_points).select(*key_cols)
        leaves.append(voxel_points.join(dense_voxels, key_cols, "left_anti"))
        remaining_points = points.withColumns(voxel_indices).join(
            dense_voxels, key_cols, "left_semi"
        )
        side_km /= 1 << _SUBDIVISION_BITS
