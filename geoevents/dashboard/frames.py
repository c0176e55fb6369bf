"""One function per dashboard chart or table. Each reads a mart, and every sort has a tie-breaker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, isnotnull, lit

from geoevents.functions.categories import GROUPS, category_group, source_authority
from geoevents.functions.periods import FIRST_COVERED_YEAR, season_order
from geoevents.functions.risk import has_min_support, risk_level
from geoevents.operators.ordering import top_n, top_n_per_group, with_position
from geoevents.operators.projection import create_literal_df, sum_columns, union_all
from geoevents.plans.star import Tables

# Sentinel filter options that disable filtering.
ALL_GROUPS = "All Groups"
ALL_CATEGORIES = "All Categories"

# The known groups plus "other".
_GROUP_COUNT = len(GROUPS) + 1


def count_by_category(records: DataFrame) -> DataFrame:
    """Count records per non-null category directly from the raw table."""
    by_category = records.filter("category is not null").groupBy(
        col("category").alias("category_name")
    )
    return by_category.agg(F.count("*").alias("event_count"))


def count_by_category_from_star(star: Tables) -> DataFrame:
    """Compute the equivalent of :func:`count_by_category` from the star schema."""
    counts_df = (
        star["fct_events"].groupBy("category_id").agg(F.count("*").alias("event_count"))
    )
    return counts_df.join(star["dim_category"], "category_id").select(
        "category_name", "event_count"
    )


def build_category_breakdown(counts_df: DataFrame) -> DataFrame:
    """Overview: rank categories by descending event count, with their group and source authority."""
    category_name = col("category_name")
    return with_position(counts_df, [desc("event_count"), category_name]).select(
        "position",
        category_name,
        category_group("category_name").alias("category_group"),
        source_authority("category_name").alias("source_authority"),
        "event_count",
    )


def build_group_totals(counts_df: DataFrame) -> DataFrame:
    """Overview: count records per group, in descending order."""
    totals_df = counts_df.groupBy(
        category_group("category_name").alias("category_group")
    ).agg(*sum_columns("event_count"))
    return top_n(totals_df, [desc("event_count"), "category_group"], _GROUP_COUNT)


def build_filter_options(heatmap: DataFrame, trends: DataFrame) -> DataFrame:
    """Build the options for the heat map's group filter and the trends category filter. Position 0 selects all."""
    groups_df = heatmap.selectExpr(
        "'group' as filter_name", "category_group as choice"
    ).distinct()
    categories_df = trends.selectExpr(
        "'category' as filter_name", "category_name as choice"
    ).distinct()
    select_all_df = create_literal_df(
        heatmap.sparkSession,
        [("group", 0, ALL_GROUPS), ("category", 0, ALL_CATEGORIES)],
        "filter_name string, position int, choice string",
    )
    return union_all(
        [
            select_all_df,
            top_n(groups_df, ["choice"], _GROUP_COUNT),
            with_position(categories_df, ["choice"]),
        ]
    )


def build_map_points(heatmap: DataFrame, group: str = ALL_GROUPS) -> DataFrame:
    """Heat map: return the points for the selected group."""
    return (
        heatmap
        if group == ALL_GROUPS
        else heatmap.filter(col("category_group") == group)
    )


def top_cells(heatmap: DataFrame, count: int = 20) -> DataFrame:
    """Heat map: return the top (cell, group) pairs by event count, regardless of the group filter."""
    return top_n(heatmap, [desc("event_count"), "geo_hash", "category_group"], count)


def filter_trends_by_category(
    trends: DataFrame, category: str = ALL_CATEGORIES
) -> DataFrame:
    """Filter trends by category and record the selection in ``selected_category`` (null means all categories)."""
    if category == ALL_CATEGORIES:
        return trends.withColumn("selected_category", lit(None).cast("string"))
    return trends.filter(col("category_name") == category).withColumn(
        "selected_category", col("category_name")
    )


def expand_category_filters(trends: DataFrame) -> DataFrame:
    """Compute :func:`filter_trends_by_category` for all options. Each row matches two, so the output only doubles."""
    return trends.withColumn(
        "selected_category", explode(array(lit(None), "category_name"))
    )


def annual_volume(chosen: DataFrame, first_year: int = FIRST_COVERED_YEAR) -> DataFrame:
    """Trends: count records per year and group."""
    recent_df = chosen.filter(col("year") >= first_year)
    return recent_df.groupBy("selected_category", "year", "category_group").agg(
        *sum_columns("event_count")
    )


def seasonality(chosen: DataFrame) -> DataFrame:
    """Trends: count records per season and group across all years."""
    totals_df = chosen.groupBy("selected_category", "season", "category_group").agg(
        *sum_columns("event_count")
    )
    sort_key = season_order(col("season")).alias("sort_key")
    return totals_df.select(
        "selected_category", "season", sort_key, "category_group", "event_count"
    )


def recent_changes(
    chosen: DataFrame, first_year: int = 2000, count: int = 100
) -> DataFrame:
    """Trends: return the latest year-over-year changes."""
    changes_df = chosen.filter(
        isnotnull("yoy_change_pct") & (col("year") >= first_year)
    )
    latest_df = top_n_per_group(
        changes_df,
        ["selected_category"],
        [desc("year"), "category_name", "month"],
        count,
    )
    return latest_df.select(
        "selected_category",
        "position",
        "year",
        "month",
        "category_name",
        "event_count",
        "yoy_change_pct",
    )


def rank_regions(comparison: DataFrame) -> DataFrame:
    """Regions: rank the cells that meet minimum support by descending event count."""
    return with_position(
        comparison.filter(has_min_support()), [desc("total_count"), "region"]
    )


def risk_levels(comparison: DataFrame) -> DataFrame:
    """Regions: count cells and records per risk level, for cells that meet minimum support."""
    return (
        comparison.filter(has_min_support())
        .groupBy(risk_level().alias("risk_level"))
        .agg(
            F.count("*").alias("region_count"),
            F.sum("total_count").alias("total_events"),
        )
    )
