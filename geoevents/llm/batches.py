"""Utilities for rechunking Arrow batches and accessing their underlying buffers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geoevents.operators.projection import repartition_for_fanout


def map_whole_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    """Apply ``work`` to chunks of about ``chunk_bytes``, sorted by a bigint key, without splitting any group.

    This batches many small groups into one call. The caller must ensure that every group is small.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(work, _iter_chunks(batches, key, chunk_bytes))

    return (
        repartition_for_fanout(rows, key)
        .sortWithinPartitions(key)
        .mapInArrow(map_partition, schema)
    )


def binary_array_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data buffer and the value offsets into that view."""
    _, offsets, data = (large_array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offset buffers. Inverse of :func:`binary_array_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], key: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        while buffered.nbytes > chunk_bytes:
            keys = buffered[key].to_numpy()
            end = np.searchsorted(
                keys, keys[len(keys) * chunk_bytes // buffered.nbytes], side="right"
            )
            if end == len(keys):
                break
            yield buffered.slice(0, end)
            buffered = buffered.slice(end)
    if buffered is not None:
        yield buffered
