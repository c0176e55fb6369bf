"""Correlate per-cell record counts between categories."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from geoevents.functions.categories import ANOMALIES, GEOLOGY
from geoevents.functions.grid import CELL
from geoevents.operators.projection import create_literal_df, sum_where
from geoevents.plans.tallies import count_of

_PAIR_COLUMNS = ["geology_category", "anomaly_category"]


def correlate_category_counts(
    cell_counts: DataFrame,
    geology: Sequence[str] = GEOLOGY,
    anomalies: Sequence[str] = ANOMALIES,
) -> DataFrame:
    """Compute the Pearson and Spearman correlations of counts across all cells for each category pair.

    Nearly all cells share a few small pairs of counts, so the cells are aggregated into a histogram
    of those pairs. Ranks are computed on its weighted rows, which avoids sorting the cells.
    """
    pairs = list(product(geology, anomalies))
    observations = (
        struct(lit(first), lit(second), count_of(first), count_of(second))
        for first, second in pairs
    )
    histogram = (
        cell_counts.groupBy(*CELL)
        .agg(array(*observations).alias("observations"))
        .select(inline("observations").alias(*_PAIR_COLUMNS, "x", "y"))
        .groupBy(*_PAIR_COLUMNS, "x", "y")
        .agg(count("*").alias("cells"))
    )
    centred_values = {f"{column}_value": _centred(column) for column in "xy"}
    centred_ranks = {f"{column}_rank": _centred_rank(column) for column in "xy"}
    correlations = (
        histogram.withColumns(centred_values | centred_ranks)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.sum("cells").alias("cell_count"),
            sum_where(expr("x > 0 and y > 0"), "cells").alias("both_count"),
            _correlation(col("x_value"), col("y_value")).alias("pearson"),
            _correlation(col("x_rank"), col("y_rank")).alias("spearman"),
        )
    )
    all_pairs = create_literal_df(
        cell_counts.sparkSession,
        pairs,
        "geology_category string, anomaly_category string",
    )
    return all_pairs.join(correlations, _PAIR_COLUMNS, "left").fillna(
        0, ["cell_count", "both_count"]
    )


def _centred(column: str) -> Column:
    pair_window = Window.partitionBy(*_PAIR_COLUMNS)
    return col(column) - F.sum(col(column) * col("cells")).over(pair_window) / F.sum(
        "cells"
    ).over(pair_window)


def _centred_rank(column: str) -> Column:
    """Return the rank (averaged over ties) minus the mean rank, computed as (cells below - cells above) / 2."""
    rank_window = Window.partitionBy(*_PAIR_COLUMNS).orderBy(column)
    count_below, cumulative_count, total_count = (
        zeroifnull(
            F.sum("cells").over(
                rank_window.rangeBetween(Window.unboundedPreceding, end)
            )
        )
        for end in (-1, Window.currentRow, Window.unboundedFollowing)
    )
    return (count_below - (total_count - cumulative_count)) / 2


def _correlation(x: Column, y: Column) -> Column:
    """Return the weighted correlation aggregate of two centred columns, or null if either is constant."""
    weight = col("cells")
    return try_divide(
        F.sum(weight * x * y), sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
    )
