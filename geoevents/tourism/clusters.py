"""Exact density-based clustering (DBSCAN) that scales linearly even in dense regions.

Space is partitioned into *blocks* small enough that all points in a block are within the radius of each other
(following Gan and Tao, "DBSCAN revisited", 2015). If a block has enough points, all of them are core points
and no distance computation is needed. Core points in a block share a cluster, so the connectivity graph has one
node per block. In each join, one side has only a few points per block, which bounds the join fan-out.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from geoevents.functions.sphere import (
    bounding_box,
    arc_to_chord_km,
    chord_range,
    point_in_space,
    round_to_metres,
)
from geoevents.operators.components import connected_components, with_component
from geoevents.operators.joins import join_lookup
from geoevents.operators.ordering import top_n_per_group
from geoevents.operators.proximity import join_within_radius, voxel_id
from geoevents.operators.radius_totals import aggregate_within_radius
from geoevents.operators.scratch import materialize, materialize_with_metrics
from geoevents.plans.records import LOCATION_COLUMNS

WALKING_RADIUS_KM = 1.0
MIN_POINTS = 5

# Blocks with more points than this are treated as dense. This affects performance only, not the result.
DENSE_BLOCK_POINTS = 32
# Voxels with more points than this are salted across multiple tasks.
POINTS_PER_SALT_BUCKET = 1024


def cluster_by_density(
    locations_df: DataFrame,
    radius_km: float = WALKING_RADIUS_KM,
    min_points: int = MIN_POINTS,
    crowd_points: int = DENSE_BLOCK_POINTS,
) -> DataFrame:
    """Return each distinct location's ``role`` (core, border or noise) and its cluster's minimum core point and size."""
    side_km = arc_to_chord_km(radius_km) / math.sqrt(3) * (1 - 1e-9)
    indexed_df = locations_df.select(
        *LOCATION_COLUMNS, point_in_space().alias("point")
    ).withColumn("block", voxel_id("point", side_km))
    blocks_df = indexed_df.groupBy("block").agg(
        count("*").alias("block_size"), F.min(_location_hash()).alias("least_lot")
    )
    points_df, max_block_size = materialize_with_metrics(
        join_lookup(indexed_df, blocks_df, ["block"], "inner"), F.max("block_size")
    )

    points_df = materialize(_with_neighbour_count(points_df, radius_km, min_points))
    is_core = col("neighbours") >= min_points
    is_dense = col("block_size") > crowd_points
    core_df = points_df.filter(is_core)

    # Probe from one representative per dense block, chosen by hash. This can only miss edges between two dense blocks.
    edges_df = materialize(
        _find_block_edges(
            core_df.filter(~is_dense | (_location_hash() == col("least_lot"))),
            core_df,
            radius_km,
        )
    )
    components_df = connected_components(edges_df)
    if max_block_size > crowd_points:
        components_df = materialize(components_df)
        dense_edges_df = _find_dense_block_edges(
            with_component(core_df.filter(is_dense), components_df, "block"), radius_km
        )
        if dense_edges_df is not None:
            components_df = connected_components(edges_df.unionByName(dense_edges_df))

    border_df = _find_border_points(
        points_df.filter(~is_core & (col("neighbours") > 1)), core_df, radius_km
    )
    members_df = core_df.select(
        *LOCATION_COLUMNS, "block", lit("core").alias("role")
    ).unionByName(border_df)
    clustered_df = _with_cluster(
        materialize(with_component(members_df, components_df, "block"))
    )
    return (
        points_df.select(*LOCATION_COLUMNS)
        .join(clustered_df, list(LOCATION_COLUMNS), "left")
        .fillna("noise", "role")
    )


def _location_hash() -> Column:
    return xxhash64(*LOCATION_COLUMNS)


def _with_neighbour_count(
    points_df: DataFrame, radius_km: float, min_points: int
) -> DataFrame:
    """Add the count of ``neighbours`` within the radius, or use the block size if it is at least ``min_points``."""
    has_min_points = col("block_size") >= min_points
    sparse_df = points_df.filter(~has_min_points).withColumnRenamed("point", "origin")
    counts_df = (
        join_within_radius(
            sparse_df,
            points_df.select("point"),
            radius_km,
            lane_rows=POINTS_PER_SALT_BUCKET,
            side_km=4 * radius_km,
        )
        .groupBy(*sparse_df.drop("origin").columns)
        .agg(count("*").alias("neighbours"))
        .withColumn("point", point_in_space())
    )
    return (
        points_df.filter(has_min_points)
        .withColumn("neighbours", col("block_size"))
        .unionByName(counts_df)
    )


def _find_block_edges(
    query_points_df: DataFrame, core_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return the block pairs where a query point in one is within the radius of a core point in the other."""
    probes_df = query_points_df.selectExpr("block as own", "point as origin")
    pairs_df = join_within_radius(
        probes_df,
        core_df.select("block", "point"),
        radius_km,
        lane_rows=POINTS_PER_SALT_BUCKET,
    )
    edge_exprs = "least(own, block) as source", "greatest(own, block) as target"
    return pairs_df.filter("own != block").selectExpr(*edge_exprs).distinct()


def _find_dense_block_edges(dense_df: DataFrame, radius_km: float) -> DataFrame | None:
    """Return the exact edges between nearby dense blocks in different components, or None if there are no candidates."""
    boxes_df = dense_df.groupBy("block", "component").agg(
        bounding_box("point").alias("box")
    )
    sources_df = boxes_df.selectExpr(
        "block as source", "component as own", "box.low as origin"
    )
    targets_df = boxes_df.selectExpr(
        "block as target", "component as other", "box.low as point", "box"
    )
    # A bounding box corner is within the radius of all its points, so corners of connected blocks are within three radii.
    nearby_df = join_within_radius(
        sources_df, targets_df, 3.001 * radius_km, lane_rows=POINTS_PER_SALT_BUCKET
    ).filter("own < other")
    candidates_df, candidate_count = materialize_with_metrics(
        nearby_df.select("source", "target", "box"), count("*")
    )
    if not candidate_count:
        return None
    min_chord_km, _ = chord_range("origin", "box")
    probes_df = dense_df.selectExpr(
        *LOCATION_COLUMNS, "block as source", "point as origin"
    ).join(candidates_df, "source")
    points_df = dense_df.selectExpr("block as target", "point").join(
        candidates_df, "target", "left_semi"
    )
    matches_df = aggregate_within_radius(
        probes_df.filter(min_chord_km <= arc_to_chord_km(radius_km)).drop("box"),
        points_df,
        radius_km,
        {},
        ["target"],
    )
    return materialize(matches_df.select("source", "target").distinct())


def _find_border_points(
    non_core_df: DataFrame, core_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return the non-core points within the radius of a core point, each with its nearest core point's block."""
    targets_df = core_df.selectExpr(
        "latitude as core_latitude", "longitude as core_longitude", "block", "point"
    )
    probes_df = non_core_df.selectExpr(*LOCATION_COLUMNS, "point as origin")
    pairs_df = join_within_radius(
        probes_df, targets_df, radius_km, lane_rows=POINTS_PER_SALT_BUCKET
    )
    order_by = [round_to_metres(col("distance_km")), "core_latitude", "core_longitude"]
    return top_n_per_group(pairs_df, LOCATION_COLUMNS, order_by, 1).select(
        *LOCATION_COLUMNS, "block", lit("border").alias("role")
    )


def _with_cluster(members_df: DataFrame) -> DataFrame:
    min_core_point = F.min(when(col("role") == "core", struct(*LOCATION_COLUMNS)))
    clusters_df = members_df.groupBy("component").agg(
        min_core_point.alias("lowest"), count("*").alias("cluster_size")
    )
    return join_lookup(members_df, clusters_df, ["component"], "inner").selectExpr(
        *LOCATION_COLUMNS,
        "role",
        *(f"lowest.{name} as cluster_{name}" for name in LOCATION_COLUMNS),
        "cluster_size",
    )
