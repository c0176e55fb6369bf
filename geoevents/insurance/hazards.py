"""Hazard recurrence statistics and storm outbreak detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    get,
    lit,
    sort_array,
    struct,
    transform,
    unix_date,
    year,
)

from geoevents.functions.categories import HAZARDS
from geoevents.functions.grid import CELL, cell_label
from geoevents.functions.periods import FIRST_COVERED_YEAR, LAST_COVERED_YEAR
from geoevents.functions.ratios import percentage
from geoevents.operators.components import label_adjacent_cells
from geoevents.operators.projection import sum_columns, with_columns_once
from geoevents.plans.records import (
    categorise_records,
    filter_valid_dates,
    filter_year_range,
    assign_cells,
)

STORMS = ("tornadoes", "storm_events")
MIN_OUTBREAK_RECORDS = 3


def compute_recurrence(
    records: DataFrame,
    first_year: int = FIRST_COVERED_YEAR,
    last_year: int = LAST_COVERED_YEAR,
) -> DataFrame:
    """Compute the number of active years and the gaps between event dates per cell and hazard category.

    The distinct dates per group are bounded by the date range (27,759 days by default) regardless of
    record count, so a single shuffle is enough.
    """
    hazards = filter_year_range(
        assign_cells(categorise_records(records, HAZARDS)), first_year, last_year
    )
    cell_events = hazards.groupBy(*CELL, "category_name").agg(
        count("*").alias("event_count"),
        sort_array(collect_set("event_date")).alias("days"),
    )
    gaps = transform("days", lambda day, index: datediff(day, get("days", index - 1)))
    years = array_distinct(transform("days", lambda day: year(day)))
    last_index = array_size("gaps") - 1
    lower_mid_index = (last_index / 2).cast("int")
    return with_columns_once(
        cell_events,
        gaps=sort_array(array_compact(gaps)),
        active_years=array_size(years).cast("bigint"),
    ).select(
        cell_label().alias("region"),
        "category_name",
        "event_count",
        "active_years",
        percentage(col("active_years"), lit(last_year - first_year + 1)).alias(
            "annual_pct"
        ),
        get("gaps", last_index).alias("longest_gap_days"),
        (
            (get("gaps", lower_mid_index) + get("gaps", last_index - lower_mid_index))
            / 2
        ).alias("median_gap_days"),
    )


def detect_outbreaks(
    records: DataFrame, min_records: int = MIN_OUTBREAK_RECORDS
) -> DataFrame:
    """Find outbreaks as connected components, linking storm records at most one cell and one day apart.

    The graph has one node per cell and day rather than per record, so dense cells add no extra edges.
    """
    count_columns = ("event_count", "tornado_count")
    daily_counts = (
        filter_valid_dates(assign_cells(categorise_records(records, STORMS)))
        .groupBy(unix_date("event_date").alias("day"), *CELL)
        .agg(
            count("*").alias("event_count"),
            count_if(col("category") == "tornadoes").alias("tornado_count"),
        )
    )
    component_cells = (
        label_adjacent_cells(daily_counts, ["day", *CELL])
        .groupBy("component", *CELL)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *sum_columns(*count_columns),
        )
    )
    outbreak_start = F.min(struct("first_day", cell_label().alias("region")))
    return (
        component_cells.groupBy("component")
        .agg(
            outbreak_start.alias("start"),
            F.max("last_day").alias("last_day"),
            *sum_columns(*count_columns),
            count("*").alias("cells"),
        )
        .filter(col("event_count") >= min_records)
        .selectExpr(
            "date_from_unix_date(start.first_day) as first_date",
            "start.region as first_region",
            "date_from_unix_date(last_day) as last_date",
            *count_columns,
            "cells as region_count",
        )
    )
