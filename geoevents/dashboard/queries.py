"""Dashboard queries over a directory of input tables. Single-frame queries compute marts without persisting them."""

from pyspark.sql import DataFrame, SparkSession

from geoevents.dashboard import frames, refresh
from geoevents.plans import marts, tallies
from geoevents.sources.store import Store
from geoevents.sources.tables import read_places
from geoevents.warehouse.build import build_warehouse


def overview_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per category, in descending order, with group and source authority."""
    return frames.build_category_breakdown(
        frames.count_by_category(read_places(spark, data_dir))
    )


def overview_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per category group, in descending order."""
    return frames.build_group_totals(
        frames.count_by_category(read_places(spark, data_dir))
    )


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the heat map's group filter and the trends page's category filter."""
    return frames.build_filter_options(
        _build_heatmap(spark, data_dir), _build_trends(spark, data_dir)
    )


def heatmap_selected_group(
    spark: SparkSession, data_dir: str, group: str = "anomaly"
) -> DataFrame:
    """Return the map points for the selected group."""
    return frames.build_map_points(_build_heatmap(spark, data_dir), group)


def heatmap_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (cell, group) pairs by event count."""
    return frames.top_cells(_build_heatmap(spark, data_dir))


def trends_annual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per year and group since 1950 for each category filter option."""
    return frames.annual_volume(
        frames.expand_category_filters(_build_trends(spark, data_dir))
    )


def trends_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per season and group for each category filter option."""
    return frames.seasonality(
        frames.expand_category_filters(_build_trends(spark, data_dir))
    )


def trends_recent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest year-over-year changes for each category filter option."""
    return frames.recent_changes(
        frames.expand_category_filters(_build_trends(spark, data_dir))
    )


def regions_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells with at least 10 events by descending event count, with their risk and tourism indices."""
    return frames.rank_regions(_build_comparison(spark, data_dir))


def regions_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells and events per risk level, for cells with at least 10 events."""
    return frames.risk_levels(_build_comparison(spark, data_dir))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, write all nine dashboard frames, and return their row and event counts."""
    warehouse = build_warehouse(Store.temporary(spark), read_places(spark, data_dir))
    return refresh.compute_frame_sizes(
        refresh.refresh_dashboard(warehouse, Store.temporary(spark))
    )


def _build_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.geo_heatmap(tallies.to_cell_counts(read_places(spark, data_dir)))


def _build_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.time_trends(tallies.to_month_counts(read_places(spark, data_dir)))


def _build_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.region_comparison(tallies.to_cell_counts(read_places(spark, data_dir)))
