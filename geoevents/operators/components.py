"""Connected components by iterative local contraction.

Each task contracts its edges into star graphs using vectorised operations. Stars that share a node
are connected through their roots, and these edges form a much smaller graph for the next iteration.
A long chain or a giant component therefore converges in a few iterations, and a node's edges never
have to be shuffled to a single task. (Based on Lacki, Mirrokni and Wlodarczyk, "Connected components
at scale via local contractions", 2018.)
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lag

from geoevents.operators.chunks import map_chunks
from geoevents.operators.joins import join_lookup
from geoevents.operators.ordering import with_monotonic_id
from geoevents.operators.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges with bigint ``source`` and ``target``.

    The component ID is the ID of one of its nodes. Converges fastest when nearby nodes have similar IDs.
    """
    labels_by_iteration = []
    while True:
        partitioned_edges = edges.select("source", "target").repartitionByRange(
            "source", "target"
        )
        stars = materialize(
            map_chunks(
                partitioned_edges,
                _contract_to_stars,
                "node bigint, root bigint",
                seed=len(labels_by_iteration),
            )
        )
        labels = stars.groupBy("node").agg(F.min("root").alias("component"))
        labels_by_iteration.append(labels)
        root_edges = join_lookup(stars, labels, ["node"], "inner").filter(
            "root != component"
        )
        edges, edge_count = materialize_with_metrics(
            root_edges.selectExpr("component as source", "root as target").distinct(),
            count("*"),
        )
        if not edge_count:
            break
    components = labels_by_iteration.pop()
    for labels in reversed(labels_by_iteration):
        component_mapping = components.selectExpr(
            "node as component", "component as merged"
        )
        components = join_lookup(labels, component_mapping, ["component"]).select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def with_component(nodes: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``. An isolated node is its own component."""
    labelled = join_lookup(
        nodes, components.withColumnRenamed("node", node_col), [node_col]
    )
    return labelled.withColumn("component", coalesce("component", node_col))


def label_adjacent_cells(cells: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Label distinct integer grid cells with a ``component`` shared by directly or transitively adjacent cells.

    Adjacent cells border a common grid line along the last axis, so it is enough to sort the cells
    on each line and link each to its predecessor. This takes one shuffle and no join.
    """
    *partition_axes, sort_axis = axes
    nodes = with_monotonic_id(cells, axes)
    line_cells = nodes.select(*axes, "serial")
    for axis in partition_axes:
        line_cells = line_cells.withColumn(axis, explode(array(axis, col(axis) + 1)))
    line_window = Window.partitionBy(*partition_axes).orderBy(sort_axis, "serial")
    candidate_edges = line_cells.select(
        lag("serial").over(line_window).alias("source"),
        col("serial").alias("target"),
        (col(sort_axis) - lag(sort_axis).over(line_window)).alias("gap"),
    )
    components = connected_components(
        materialize(candidate_edges.filter("gap <= 1").drop("gap"))
    )
    return with_component(nodes, components, "serial").drop("serial")


def _contract_to_stars(edges: pa.Table, seed: int) -> pa.Table:
    """Map each node in ``edges`` to the root of its component."""
    # The root is the node with the smallest hash. This is consistent across tasks and avoids worst-case ID orderings.
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    _, first_indices, ranks = np.unique(
        _bijective_hash(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(nodes))
    pairs = ranks.reshape(2, -1)
    while pairs.size:
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        pairs = parent[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.table({"node": nodes, "root": nodes[parent]})


def _bijective_hash(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit integers without collisions: odd multipliers and a right xor-shift are both invertible."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    mixed = (values.view(np.uint64) + np.uint64(seed + 1)) * multiplier
    return (mixed ^ (mixed >> np.uint64(32))) * multiplier
