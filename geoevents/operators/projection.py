"""General-purpose DataFrame and column helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoevents.session import get_shuffle_partitions


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once per row and place the columns last.

    Catalyst inlines a projected expression into every filter that uses it, which re-evaluates a regular
    expression or a JSON parse several times. It doesn't inline through a generator, and a single-row
    generator stays within whole-stage codegen. Filters on other columns are still pushed down to the scan.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    replaced_cols = ", ".join(name for name in columns if name in rows.columns)
    return rows.select(
        expr(f"* except ({replaced_cols})" if replaced_cols else "*"),
        inline(array(columns_struct)),
    )


def repartition_for_fanout(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition before a fan-out. The explicit partition count stops Spark from coalescing the small partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *partition_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    return coalesce(
        F.sum(when(condition, col(value) if isinstance(value, str) else value)), lit(0)
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Arrow embeds them in the plan, so no Python worker has to start."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
