"""Ranking and row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from geoevents.operators.scratch import materialize

# monotonically_increasing_id() stores the row number in these low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark also applies this limit before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows, with a 1-based ``position`` as the first column.

    Each task keeps only its own top rows, so the window that numbers them processes at most ``n``.
    """
    position = F.row_number().over(Window.partitionBy(lit(0)).orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def with_monotonic_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a unique ``serial`` that increases in sort order, with gaps. It is materialized to be stable across retries."""
    return materialize(
        df.orderBy(*order_by).withColumn("serial", monotonically_increasing_id())
    )


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with consecutive 0-based row numbers in ``output_col``, and the total row count.

    Rows are range-partitioned and sorted, and each partition is offset by the sizes of those before it.
    Only the partition sizes are collected to the driver.
    """
    indexed = with_monotonic_id(df, order_by)
    partition_id = shiftright("serial", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=0,
        )
    )
    row_number = expr(f"array({', '.join(map(str, offsets))})")[partition_id] + col(
        "serial"
    ) % (1 << _ROW_BITS)
    return indexed.select(*df.columns, row_number.alias(output_col)), sum(
        partition_sizes.values()
    )


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based ``position`` as the first column."""
    numbered, _ = assign_row_numbers(df, order_by, "place")
    return numbered.select(
        (col("place") + 1).cast("int").alias("position"), *df.columns
    )


def with_running_total_and_lead(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    tally: Column,
    carried: Column,
) -> DataFrame:
    """Within each group, add the ``running_total`` of ``tally`` and the next row's ``carried`` value as ``following``.

    A plain window would process a whole group in one task. Instead, groups are range-partitioned into
    evenly sized slices, and results are combined using one summary row per slice. ``order_by`` must be
    unique within a group.
    """
    partitioned = df.withColumns(
        {"tally": tally, "carried": carried}
    ).repartitionByRange(group_col, *order_by)
    sliced = materialize(partitioned.withColumn("slice", spark_partition_id()))
    group_window = Window.partitionBy(group_col).orderBy("slice")
    slice_summaries = (
        sliced.groupBy(group_col, "slice")
        .agg(
            F.sum("tally").alias("tally"),
            F.min(struct(*order_by, "carried"))["carried"].alias("opening"),
        )
        .select(
            group_col,
            "slice",
            (F.sum("tally").over(group_window) - col("tally")).alias("total_before"),
            lead("opening").over(group_window).alias("next_opening"),
        )
    )
    slice_window = Window.partitionBy(group_col, "slice").orderBy(*order_by)
    is_last_in_slice = lead("slice").over(slice_window).isNull()
    return sliced.join(slice_summaries, [group_col, "slice"]).select(
        *df.columns,
        (col("total_before") + F.sum("tally").over(slice_window)).alias(
            "running_total"
        ),
        when(is_last_in_slice, col("next_opening"))
        .otherwise(lead("carried").over(slice_window))
        .alias("following"),
    )
