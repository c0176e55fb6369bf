"""Depth-first ordering of reply trees of any size and depth.

An Euler tour enters and exits each node once. Each step points to its predecessor, so the tour is a linked list
that pointer jumping can rank in a logarithmic number of joins. No two steps share a predecessor, so the join keys
are not skewed. (Based on Tarjan and Vishkin, "An efficient parallel biconnectivity algorithm", 1985.) The tour of
a small tree fits in one array and is built there without any joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from geoevents.operators.joins import join_lookup
from geoevents.operators.ordering import with_running_total_and_lead
from geoevents.operators.projection import union_all
from geoevents.operators.scratch import materialize, materialize_with_metrics

MAX_NODES_PER_ROW = 256


def depth_first_order(
    nodes: DataFrame, max_nodes_per_row: int = MAX_NODES_PER_ROW
) -> DataFrame:
    """Return each ``thread`` and ``node`` with its zero-based pre-order ``position`` and ``depth``.

    The input must be materialized, with a non-null ``thread``, a ``node`` number within that thread, and a
    lower-numbered ``parent`` that is null for the thread's single root. Children are visited in ascending order.
    At most ``max_nodes_per_row`` nodes are collected into one row; this limit does not affect the result.
    """
    lengths = nodes.groupBy("thread").agg((2 * count("*")).alias("walk_length"))
    large_threads, max_length = materialize_with_metrics(
        lengths.filter(col("walk_length") > 2 * max_nodes_per_row), F.max("walk_length")
    )
    results = [_order_in_rows(nodes.join(large_threads, "thread", "left_anti"))]
    if max_length:
        results.append(
            _order_by_pointer_jumping(
                materialize(nodes.join(large_threads, "thread")), max_length
            )
        )
    return union_all(results)


def _order_in_rows(nodes: DataFrame) -> DataFrame:
    """Build each tour in an array. Nodes arrive in ascending order, so each goes just before its parent's exit."""

    def insert_node(acc: Column, member: Column) -> Column:
        pos = coalesce(array_position(acc, 2 * member["parent"] + 1), lit(1)).cast(
            "int"
        )
        return array_insert(
            array_insert(acc, pos, 2 * member["node"] + 1), pos, 2 * member["node"]
        )

    trees = nodes.groupBy("thread").agg(
        sort_array(collect_list(struct("node", "parent"))).alias("members")
    )
    tour = aggregate("members", array().cast("array<bigint>"), insert_node)
    steps = transform(
        tour, lambda step, rank: struct(step.alias("step"), rank.alias("rank"))
    )
    entries = posexplode(F.filter(steps, lambda ranked: ranked["step"] % 2 == 0)).alias(
        "earlier", "entry"
    )
    return trees.select("thread", entries).selectExpr(
        "thread",
        "entry.step div 2 as node",
        "bigint(earlier) as position",
        "2L * earlier - entry.rank as depth",
    )


def _order_by_pointer_jumping(nodes: DataFrame, max_length: int) -> DataFrame:
    steps = materialize(_build_euler_tour(nodes))
    finished = []
    jump_size = 1
    while jump_size < max_length:
        steps = materialize(
            _jump_pointers(steps.filter(col("walk_length") > jump_size))
        )
        jump_size *= 2
        finished.append(steps.filter(col("walk_length") <= jump_size))
    entries = union_all(finished).filter("step % 2 = 0")
    return entries.selectExpr(
        "thread",
        "step div 2 as node",
        "entered - 1 as position",
        "entered - exited - 1 as depth",
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list, where step ``2 * node`` enters a node and ``2 * node + 1`` exits it."""

    def build_step(step_id: Column, predecessor: Column, entered: int) -> Column:
        counts = lit(entered).cast("long").alias("entered"), lit(1 - entered).cast(
            "long"
        ).alias("exited")
        return struct(step_id.alias("step"), predecessor.alias("before"), *counts)

    siblings = nodes.select(
        "*",
        struct("thread", "parent").alias("brood"),
        (-col("node")).alias("backwards"),
    )
    with_prev_sibling = with_running_total_and_lead(
        siblings, "brood", ["backwards"], tally=lit(1), carried=col("node")
    )
    last_children = nodes.groupBy("thread", "parent").agg(
        F.max("node").alias("youngest")
    )
    joined = join_lookup(
        with_prev_sibling,
        last_children.withColumnRenamed("parent", "node"),
        ["thread", "node"],
    )
    entry_id = 2 * col("node")
    entry_step = build_step(
        entry_id, coalesce(2 * col("following") + 1, 2 * col("parent")), entered=1
    )
    exit_step = build_step(
        entry_id + 1, coalesce(2 * col("youngest") + 1, entry_id), entered=0
    )
    return joined.select("thread", "walk_length", inline(array(entry_step, exit_step)))


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, doubling the span of the tour covered by each step's counts."""
    predecessors = steps.selectExpr(
        "thread", "step as before", "struct(before, entered, exited) as far"
    )
    count_exprs = "entered + far.entered as entered", "exited + far.exited as exited"
    joined = steps.join(predecessors, ["thread", "before"])
    updated = joined.selectExpr(
        "thread", "walk_length", "step", "far.before", *count_exprs
    )
    return updated.unionByName(steps.filter("before is null"))
