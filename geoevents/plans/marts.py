"""The four data marts, each a single aggregation over :mod:`geoevents.plans.tallies`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, when

from geoevents.functions.grid import CELL, cell_label
from geoevents.functions.periods import season
from geoevents.functions.ratios import mean_degrees, percentage_change
from geoevents.functions.risk import indices
from geoevents.operators.projection import sum_columns
from geoevents.plans.tallies import GROUP_COUNT_COLUMNS, group_counts

# Maps each mart to its record count column.
RECORD_COUNT_COLUMNS = {
    "region_profile": "event_count",
    "region_comparison": "total_count",
    "geo_heatmap": "event_count",
    "time_trends": "event_count",
}


def region_profile(cell_tallies: DataFrame, summed: bool = False) -> DataFrame:
    """Count records per cell and category. Each row has one category, so its risk index is 100 for hazards, else 0.

    Set ``summed`` to skip the shuffle if the input is already aggregated to one row per cell and category.
    """
    if not summed:
        cell_tallies = cell_tallies.groupBy(
            *CELL, "category_group", "category_name"
        ).agg(*sum_columns("event_count"))
    is_hazard = col("category_group") == "hazard"
    return cell_tallies.select(
        cell_label().alias("region"),
        "category_group",
        "category_name",
        "event_count",
        when(is_hazard, col("event_count")).otherwise(0).alias("hazard_count"),
        when(is_hazard, 100.0).otherwise(0.0).alias("risk_index"),
    )


def region_comparison(cell_tallies: DataFrame) -> DataFrame:
    """Count records per cell, broken down by category group, and add the risk and tourism indices."""
    counts = cell_tallies.groupBy(*CELL).agg(*group_counts())
    return counts.select(
        cell_label().alias("region"), *GROUP_COUNT_COLUMNS
    ).withColumns(indices())


def geo_heatmap(cell_tallies: DataFrame) -> DataFrame:
    """Return the record count and mean coordinates for each cell and category group."""
    event_count = col("event_count")
    return (
        cell_tallies.groupBy(*CELL, "category_group")
        .agg(*sum_columns("event_count", "latitude_sum", "longitude_sum"))
        .select(
            cell_label().alias("geo_hash"),
            mean_degrees(col("latitude_sum"), event_count).alias("latitude"),
            mean_degrees(col("longitude_sum"), event_count).alias("longitude"),
            "category_group",
            event_count,
        )
    )


def time_trends(monthly_counts: DataFrame) -> DataFrame:
    """Count records per month and category, with the change from the latest prior year that has data for that month.

    The window runs after the aggregation, so each window partition has at most one row per year.
    """
    event_count = col("event_count")
    previous_count = lag(event_count).over(
        Window.partitionBy("category_name", "month").orderBy("year")
    )
    return (
        monthly_counts.groupBy("year", "month", "category_name", "category_group")
        .agg(*sum_columns("event_count"))
        .select(
            "year",
            "month",
            season(col("month")).alias("season"),
            "category_name",
            "category_group",
            event_count,
            percentage_change(event_count, previous_count).alias("yoy_change_pct"),
        )
    )
