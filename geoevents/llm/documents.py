"""Helpers for computing narrow tables of document attributes and joining them back to the full rows."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, xxhash64

from geoevents.llm.text import null_to_empty
from geoevents.operators.scratch import new_scratch_path, scratch_scope
from geoevents.session import overriding
from geoevents.sources.filesystem import write_parquet

_LOW_RESOURCE_CONF = {
    # A step's shuffle files are no longer needed once its output table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are stored off-heap, with one copy in the executor and another in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def doc_key(*extra_cols: Column | str) -> Column:
    """Build a composite document key from the ID, a hash of the text and any extra columns.

    The key is a struct, so equality holds even when the ID is null. Rows with the same key are treated as duplicates.
    """
    extra_fields = (
        F.struct(column).alias(f"more_{index}")
        for index, column in enumerate(extra_cols)
    )
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("hash"),
        *extra_fields,
    )


def join_doc_attributes(
    docs: DataFrame, attributes: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join ``attributes``, which must be unique on ``doc_key``, to ``docs``, replacing columns of the same name."""
    key_col = unique_column_name(docs, "doc_key")
    keyed_docs = docs.withColumn(key_col, doc_key() if key is None else key)
    attribute_cols = [column for column in attributes.columns if column != "doc_key"]
    return (
        keyed_docs.drop(*attribute_cols)
        .join(attributes.withColumnRenamed("doc_key", key_col), key_col, how)
        .drop(key_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column. The struct is computed once per row."""
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, explode(array(struct)))
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Apply low-memory settings to steps that write their output, and clean up intermediate files on exit."""
    with scratch_scope(spark), overriding(spark, _LOW_RESOURCE_CONF):
        yield


def stored(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to run eagerly under :func:`frugally` and save its result to shared scratch storage."""

    @wraps(steps)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark, "table")
        with frugally(spark):
            result = steps(df, *args, **kwargs)
            write_parquet(result, path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
