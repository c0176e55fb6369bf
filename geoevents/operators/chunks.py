"""Run vectorized code inside tasks on bounded-size chunks of each partition."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

CHUNK_ROWS = 2_000_000


def map_chunks(
    df: DataFrame, func: Callable[..., pa.Table], schema: str, **options
) -> DataFrame:
    """Call ``func(chunk, **options)`` on each partition, in Arrow tables of up to about :data:`CHUNK_ROWS` rows.

    This bounds task memory regardless of partition size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += batch.num_rows
            if num_rows >= CHUNK_ROWS:
                yield from func(pa.Table.from_batches(chunk), **options).to_batches()
                chunk, num_rows = [], 0
        if num_rows:
            yield from func(pa.Table.from_batches(chunk), **options).to_batches()

    pickle_by_value(func)
    return df.mapInArrow(process_partition, schema)


def pickle_by_value(func: Callable) -> Callable:
    """Register a function's module for pickling by value, so it can run on executors that lack this package."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func
