"""Replay archived input as it originally arrived, for backfills and job testing."""

import math

from pyspark.sql import DataFrame, SparkSession

from geoevents.operators.scratch import new_scratch_path
from geoevents.session import get_shuffle_partitions
from geoevents.sources.filesystem import NO_FILE_AGE_LIMIT_OPTIONS, Folder, file_count
from geoevents.sources.json_files import unpack_files
from geoevents.sources.tables import SCHEMAS, read_table, table_path

REPLAY_BATCHES = 3

_BYTES_PER_STATE_PARTITION = 2**20


def land_source_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived source files as JSON into the shared scratch directory and return the landing path."""
    landing_dir = new_scratch_path(spark, "landing")
    unpack_files(read_table(spark, data_dir, "source_files"), landing_dir)
    return landing_dir


def stream_table(
    spark: SparkSession, source_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the table's declared schema."""
    reader = spark.readStream.options(
        **NO_FILE_AGE_LIMIT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(SCHEMAS[table_name]).parquet(source_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an entire stored table as a stream of micro-batches.

    The file source cannot split a file across batches. A table with enough files is read in place;
    otherwise it is first copied into smaller files, preserving row order.
    """
    df = read_table(spark, data_dir, table_name)
    source_dir = table_path(data_dir, table_name)
    if file_count(df) < max(num_batches, 2):
        source_dir = new_scratch_path(spark, table_name)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(source_dir)
        df = spark.read.schema(df.schema).parquet(source_dir)
    return stream_table(
        spark, source_dir, table_name, compute_files_per_batch(df, num_batches)
    )


def estimate_state_partitions(
    spark: SparkSession, data_dir: str, table_name: str
) -> int:
    """Estimate a replay's state partition count from the table size, capped at the session's shuffle partitions."""
    num_partitions = (
        Folder(spark, table_path(data_dir, table_name)).size()
        // _BYTES_PER_STATE_PARTITION
        + 1
    )
    return min(num_partitions, get_shuffle_partitions(spark))


def compute_files_per_batch(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> int:
    """Return the number of files per batch that splits the input files into about ``num_batches`` batches."""
    return max(1, math.ceil(file_count(df) / num_batches))
