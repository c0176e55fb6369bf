"""The top level of a nearest-neighbour index: a bounded-size tree of bounding boxes that prunes each probe's search.

Boxes are stored in arrays of shape (corner, axis, box). The four corners are the low and high corners of the box
itself, then those of its witness points, which are NaN if the box has too few witnesses.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from geoevents.functions.sphere import AXES

# Distances are ranked in whole metres, so a point slightly farther away can still tie.
TIE_MARGIN_KM = 0.002

CORNER_COLUMNS = tuple(
    f"{box}.{end}.{axis}"
    for box in ("box", "witnesses")
    for end in ("low", "high")
    for axis in AXES
)

_BRANCHING_FACTOR = 4
_PAIR_BATCH_SIZE = 8192

Tree = list[np.ndarray]


def build_trees_by_group(
    runs: pa.Table, group_columns: Sequence[str]
) -> list[tuple[pa.RecordBatch, Tree]]:
    """Return each group's runs, without :data:`CORNER_COLUMNS`, and the tree of their bounding boxes."""
    groups = [runs.sort_by("run")] if runs.num_rows else []
    for name in group_columns:
        groups = [
            group.filter(pc.equal(group[name], value))
            for group in groups
            for value in group[name].unique()
        ]
    trees = []
    for group in groups:
        (keys,) = group.drop_columns(list(CORNER_COLUMNS)).combine_chunks().to_batches()
        boxes = np.stack([group[name].to_numpy() for name in CORNER_COLUMNS]).reshape(
            4, len(AXES), -1
        )
        trees.append((keys, build_tree(boxes)))
    return trees


def build_tree(boxes: np.ndarray) -> Tree:
    """Return the tree levels from the top down to the leaf ``boxes``, which must be in space-filling curve order."""
    num_boxes = boxes.shape[-1]
    if num_boxes <= _BRANCHING_FACTOR:
        return [boxes]
    starts = np.arange(0, num_boxes, _BRANCHING_FACTOR)
    parents = boxes.take(
        np.minimum(starts + _BRANCHING_FACTOR // 2, num_boxes - 1), axis=-1
    )
    parents[0], parents[1] = np.minimum.reduceat(
        boxes[0], starts, axis=-1
    ), np.maximum.reduceat(boxes[1], starts, axis=-1)
    return [*build_tree(parents), boxes]


def find_runs(
    batches: Iterator[pa.RecordBatch], trees: Broadcast, named: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pair each probe with the runs within its tightened search radius (``reach``), using ``named`` as join keys."""
    for batch in batches:
        for runs, tree in trees.value:
            probes = batch
            for name in named:
                probes = probes.filter(pc.equal(probes[name], runs[name][0]))
            origins = np.stack(
                [
                    probes["origin"].field(axis).to_numpy(zero_copy_only=False)
                    for axis in AXES
                ]
            )
            radii = np.array(probes["reach"], copy=True)
            probe_ids = np.arange(probes.num_rows)
            for matched_probe_ids, leaf_ids in _descend(
                tree, origins, radii, probe_ids, np.zeros_like(probe_ids)
            ):
                left = probes.drop_columns("reach").take(matched_probe_ids)
                right = runs.drop_columns(named).take(leaf_ids)
                columns = [
                    *left.columns,
                    *right.columns,
                    pa.array(radii[matched_probe_ids]),
                ]
                yield pa.record_batch(
                    columns, [*left.column_names, *right.column_names, "reach"]
                )


def _descend(
    tree: Tree,
    origins: np.ndarray,
    radii: np.ndarray,
    probe_ids: np.ndarray,
    parent_ids: np.ndarray,
) -> Iterator:
    """Traverse from (probe, parent box) pairs to the leaves within each search radius, in bounded batches.

    Witness points found along the way tighten ``radii`` in place.
    """
    if not tree:
        yield probe_ids, parent_ids
        return
    level, *lower_levels = tree
    for start in range(0, len(probe_ids), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        child_ids = (
            parent_ids[batch, None] * _BRANCHING_FACTOR + np.arange(_BRANCHING_FACTOR)
        ).ravel()
        exists = child_ids < level.shape[-1]
        batch_probe_ids = probe_ids[batch].repeat(_BRANCHING_FACTOR)[exists]
        child_ids = child_ids[exists]
        low, high, witness_low, witness_high = level.take(
            child_ids, axis=-1
        ) - origins.take(batch_probe_ids, axis=-1)
        upper_bound = np.linalg.norm(np.minimum(witness_low, -witness_high), axis=0)
        np.minimum.at(
            radii,
            batch_probe_ids,
            np.where(np.isnan(upper_bound), np.inf, upper_bound + TIE_MARGIN_KM),
        )
        in_range = (
            np.linalg.norm(np.maximum(np.maximum(low, -high), 0), axis=0)
            <= radii[batch_probe_ids]
        )
        yield from _descend(
            lower_levels, origins, radii, batch_probe_ids[in_range], child_ids[in_range]
        )
