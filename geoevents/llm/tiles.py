"""Find connected members of a group without materializing all pairs or loading the group into one task.

The ``family`` column identifies components that are already known to be connected. Each group is partitioned into
blocks of bounded weight, and a *tile* is a pair of blocks. Blocks of the group's largest component are never
compared with each other, so a huge component costs only linear work. Tiles emit only edges that merge components.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from geoevents.operators.joins import join_lookup
from geoevents.operators.scratch import materialize

EDGE_SCHEMA = "source bigint, target bigint"


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign members to comparison tiles, returning ``tile``, ``side``, ``node`` and ``family``.

    The input must be materialized, with columns ``group``, ``node``, ``family`` and ``weight``. Any two members of
    a group that are in different components share exactly one tile in which their sides sum to 0.
    """
    components = members.groupBy("group", "family").agg(F.sum("weight").alias("weight"))
    block_counts = components.groupBy("group").agg(
        F.max(struct("weight", "family"))["family"].alias("main_family"),
        ceil(F.max("weight") / block_weight).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("other_blocks"),
    )
    is_main = col("family") == col("main_family")
    other_blocks = col("other_blocks")
    node_hash = xxhash64("node")
    replicated = join_lookup(
        members, materialize(block_counts.filter(other_blocks > 0)), ["group"], "inner"
    ).select(
        "group",
        "node",
        "family",
        when(is_main, other_blocks + pmod(node_hash, "main_blocks"))
        .otherwise(pmod(node_hash, other_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                other_blocks + when(is_main, 0).otherwise(col("main_blocks")) - 1,
            )
        ).alias("met"),
    )
    return replicated.select(
        xxhash64("group", least("block", "met"), greatest("block", "met")).alias(
            "tile"
        ),
        signum(col("block") - col("met")).cast("int").alias("side"),
        "node",
        "family",
    )


def find_spanning_edges(
    tiles: pa.RecordBatch,
    are_close: Callable[[np.ndarray, np.ndarray], np.ndarray],
    is_confirmed: Callable[[int, int], bool] | None = None,
) -> pa.RecordBatch:
    """Use union-find to select a spanning forest that connects the same components as all edges within the tiles.

    Rows must be sorted by tile. Two rows share an edge if they pass the vectorized ``are_close`` filter and the
    optional ``is_confirmed`` check, which is only called for pairs that are not yet connected.
    """
    tile, side, node, component = (
        tiles[name].to_numpy() for name in ("tile", "side", "node", "family")
    )
    tile_end = np.searchsorted(tile, tile, side="right")
    labels, component = np.unique(component, return_inverse=True)
    parent = np.arange(len(labels))

    def find_root(row: int) -> int:
        current = component[row]
        while parent[current] != current:
            parent[current] = parent[parent[current]]
            current = parent[current]
        return current

    edges, rows, offset = [], np.arange(len(tile)), 1
    while (rows := rows[rows + offset < tile_end[rows]]).size:
        left = rows[
            (side[rows] + side[rows + offset] == 0)
            & (parent[component[rows]] != parent[component[rows + offset]])
        ]
        for row in left[are_close(left, left + offset)].tolist():
            low, high = sorted((find_root(row), find_root(row + offset)))
            if low != high and (
                is_confirmed is None or is_confirmed(row, row + offset)
            ):
                parent[high] = low
                edges.append((row, row + offset))
        offset += 1
    source, target = node[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.record_batch({"source": source, "target": target})
