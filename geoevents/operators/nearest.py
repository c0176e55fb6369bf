"""Exact k-nearest-neighbour search at any distance and point density.

Points are sorted along a Z-order curve and packed into a tree whose nodes have equal size at each
level. Each node (a ``run``) has a bounding box. The root holds a bounded number of boxes and is
broadcast, so a probe (query point) finds its few candidate nodes in logarithmic time. Each lower
level takes two joins: the first computes an upper bound on the neighbour distance, and the second
prunes nodes beyond it. A final join fetches the points in the remaining leaves. Nodes are split
by count rather than area, so the tree depth depends only on the number of points.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    expr,
    floor,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from geoevents.functions.sphere import (
    chord_to_arc_km,
    bounding_box,
    chord,
    arc_to_chord_km,
    chord_range,
    round_to_metres,
)
from geoevents.operators.box_tree import (
    CORNER_COLUMNS,
    TIE_MARGIN_KM,
    find_runs,
    build_trees_by_group,
)
from geoevents.operators.chunks import pickle_by_value
from geoevents.operators.concurrency import run_concurrently
from geoevents.operators.joins import join_in_lanes
from geoevents.operators.ordering import assign_row_numbers, top_n_per_group
from geoevents.operators.projection import repartition_for_fanout
from geoevents.operators.scratch import materialize

LEAF_POINTS = 64
# A full root node is about 20 MB when broadcast.
MAX_BRANCHES = 2**17
PROBES_PER_LANE = 1024

# Below the root, a probe is joined to every child of a node it expands, so keep the branching factor low.
_JOINED_BRANCHES = 32
_CURVE_BITS = 30


class NearestIndex:
    """Spatial index for finding the ``k`` nearest points. It is materialized once and can be searched many times.

    Points have ``latitude``, ``longitude`` and ``point``, and are ranked by distance in whole metres,
    then latitude, then longitude. ``groups`` are non-null, low-cardinality columns; each probe gets
    separate results for each group.
    """

    def __init__(
        self,
        points: DataFrame,
        k: int,
        groups: Sequence[str] = (),
        leaf_points: int = LEAF_POINTS,
        max_branches: int = MAX_BRANCHES,
    ):
        self._count = k
        self._groups = groups
        encoded_points = points.withColumn("curve", _z_order())
        sorted_points, point_count = assign_row_numbers(
            encoded_points, [*groups, "curve", "latitude", "longitude"], "place"
        )
        node_sizes = _node_sizes(point_count, max(leaf_points, k), max_branches)
        root, *lower_levels = (
            _build_nodes(sorted_points, groups, parent_size, child_size, k)
            for parent_size, child_size in pairwise(node_sizes)
        )
        root = root.select(
            *groups,
            col("inner_run").alias("run"),
            *(col(name).alias(name) for name in CORNER_COLUMNS),
        )
        spark = points.sparkSession
        root_boxes, *self._levels = run_concurrently(
            spark,
            [root.toArrow, *(partial(materialize, level) for level in lower_levels)],
        )
        self._root = spark.sparkContext.broadcast(
            build_trees_by_group(root_boxes, groups)
        )
        point_struct = struct(*points.drop(*groups).columns)
        self._leaves = sorted_points.select(
            *groups,
            _node_index(node_sizes[-1]).alias("run"),
            point_struct.alias("found"),
        )

    def search(self, probes: DataFrame, radius_km: float = math.inf) -> DataFrame:
        """Return each distinct probe's nearest points, with ``position``, ``distance_km`` and the ``found`` struct."""
        return self._search(
            probes.withColumn("reach", lit(arc_to_chord_km(radius_km))), self._count
        )

    def improve(self, probes: DataFrame) -> DataFrame:
        """Like :meth:`search`, but return only the nearest point in the group given by the probe's own columns.

        Each probe supplies a point from that group as ``known``, which bounds the search radius. Probes that differ
        only in ``known`` are deduplicated.
        """
        search_radius = (F.min(chord("origin", "known")) + TIE_MARGIN_KM).alias("reach")
        return self._search(
            probes.groupBy(*probes.drop("known").columns).agg(search_radius), 1
        )

    def _search(self, probes: DataFrame, k: int) -> DataFrame:
        probe_cols = probes.drop("reach").columns
        key_cols = [
            *probe_cols,
            *(name for name in self._groups if name not in probe_cols),
        ]
        frontier = self._through_root(repartition_for_fanout(probes, *probe_cols))
        for nodes in self._levels:
            frontier = _prune_frontier(
                self._open(
                    _with_search_radius(self._open(frontier, nodes), key_cols), nodes
                ),
                key_cols,
            )

        chord_km = chord("origin", "found.point")
        candidates = self._open(frontier, self._leaves).filter(chord_km <= col("reach"))
        distances = candidates.select(
            *key_cols, "found", chord_to_arc_km(chord_km).alias("distance_km")
        )
        order_by = [
            round_to_metres(col("distance_km")),
            "found.latitude",
            "found.longitude",
        ]
        return top_n_per_group(distances, key_cols, order_by, k)

    def _through_root(self, probes: DataFrame) -> DataFrame:
        """Build the initial frontier by pairing each probe with the root's children that may contain a neighbour."""
        probe_group_cols = [name for name in self._groups if name in probes.columns]
        added_fields = [
            *self._leaves.drop("found", *probe_group_cols).schema,
            probes.schema["reach"],
        ]
        find_nodes = partial(
            pickle_by_value(find_runs), trees=self._root, named=probe_group_cols
        )
        return probes.mapInArrow(
            find_nodes, StructType([*probes.drop("reach").schema, *added_fields])
        )

    def _open(self, frontier: DataFrame, children: DataFrame) -> DataFrame:
        """Join each probe to the children of its frontier nodes, salting to handle skew in dense areas such as towns."""
        return join_in_lanes(
            children, materialize(frontier), ["run", *self._groups], PROBES_PER_LANE
        )


def _with_search_radius(candidates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each probe's nodes, tightening ``reach`` to a radius that its candidate boxes guarantee holds k points."""
    _, max_chord = chord_range("origin", "witnesses")
    # A box without witnesses has a null upper bound, which LEAST ignores.
    return (
        candidates.groupBy(*key_cols, "run")
        .agg(F.min(least("reach", max_chord + TIE_MARGIN_KM)).alias("reach"))
        .withColumn("reach", F.min("reach").over(Window.partitionBy(*key_cols)))
    )


def _prune_frontier(candidates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build the next frontier from the child nodes whose bounding boxes intersect the search radius."""
    min_chord, _ = chord_range("origin", "box")
    return candidates.filter(min_chord <= col("reach")).select(
        *key_cols, "reach", col("inner_run").alias("run")
    )


def _build_nodes(
    sorted_points: DataFrame,
    groups: Sequence[str],
    parent_size: int,
    child_size: int,
    k: int,
) -> DataFrame:
    """Compute each child node's bounding ``box``, and the bounding box of its first ``k`` points as ``witnesses``."""
    witness = when(col("place") % child_size < k, col("point"))
    return (
        sorted_points.withColumn("witness", witness)
        .groupBy(
            *groups,
            _node_index(parent_size).alias("run"),
            _node_index(child_size).alias("inner_run"),
        )
        .agg(
            bounding_box("point").alias("box"),
            when(count("witness") == k, bounding_box("witness")).alias("witnesses"),
        )
    )


def _node_index(node_size: int) -> Column:
    return expr(f"place div {node_size}")


def _node_sizes(point_count: int, leaf_points: int, max_branches: int) -> list[int]:
    """Return the points per node at each level, from root to leaves. The root gets as many children as allowed."""
    leaves_per_branch = math.ceil((point_count // leaf_points + 2) / max_branches)
    depth = math.ceil(math.log(leaves_per_branch, min(max_branches, _JOINED_BRANCHES)))
    branching_factor = math.ceil(leaves_per_branch ** (1 / max(depth, 1)))
    lower_sizes = [
        leaf_points * branching_factor**level for level in range(depth, -1, -1)
    ]
    return [lower_sizes[0] * max_branches, *lower_sizes]


def _z_order() -> Column:
    """Interleave the bits of latitude and longitude. Parsing binary digits as base 4 leaves every other bit free."""
    quantised = (
        floor((col(name) + 180) / 360 * 2**_CURVE_BITS)
        for name in ("latitude", "longitude")
    )
    lat_bits, lon_bits = (
        conv(F.bin(coordinate), 4, 10).cast("bigint") for coordinate in quantised
    )
    return 2 * lat_bits + lon_bits
