"""Additive counts from which every mart is aggregated.

Each count row represents ``event_count`` records of one category in one grid cell or one month.
It can come from a single raw record or from an aggregate of the star schema, so full builds,
ad hoc runs and streams share one definition of each mart.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from geoevents.functions.categories import GROUPS
from geoevents.functions.grid import CELL, cell_of
from geoevents.functions.keys import category_key, date_key
from geoevents.functions.ratios import exact_degrees
from geoevents.functions.risk import indices, risk_level
from geoevents.operators.projection import sum_where, sum_columns
from geoevents.plans.records import (
    LOCATION_COLUMNS,
    categorise_records,
    filter_valid_dates,
    assign_cells,
)
from geoevents.plans.star import Tables

GROUP_COUNT_COLUMNS = ("total_count", *(f"{group}_count" for group in GROUPS))

_CATEGORY_COLUMNS = ("category_name", "category_group")


def to_cell_counts(records: DataFrame) -> DataFrame:
    """Return one cell count row for each record that has coordinates and a category."""
    coordinate_sums = [
        exact_degrees(name).alias(f"{name}_sum") for name in LOCATION_COLUMNS
    ]
    return assign_cells(categorise_records(records)).select(
        *CELL, *_CATEGORY_COLUMNS, lit(1).alias("event_count"), *coordinate_sums
    )


def to_month_counts(records: DataFrame) -> DataFrame:
    """Return one month count row for each record that has a valid date and a category."""
    return filter_valid_dates(categorise_records(records)).selectExpr(
        "year(event_date) as year",
        "month(event_date) as month",
        *_CATEGORY_COLUMNS,
        "1 as event_count",
    )


def star_to_cell_counts(star: Tables) -> DataFrame:
    """Count events per cell and category. Facts are pre-aggregated so that hot locations do not skew the join."""
    location_counts = (
        _count_facts_by(star, "location_id")
        .join(star["dim_location"], "location_id")
        .withColumns(cell_of())
    )
    coordinate_sums = [
        F.sum(exact_degrees(name) * col("event_count")).alias(f"{name}_sum")
        for name in LOCATION_COLUMNS
    ]
    return _join_category_dimension(
        location_counts.groupBy(*CELL, "category_id").agg(
            *sum_columns("event_count"), *coordinate_sums
        ),
        star,
    )


def star_to_month_counts(
    star: Tables, daily_counts: DataFrame | None = None
) -> DataFrame:
    """Return one month count row per day and category. The date dimension has a bounded year range and is broadcast.

    Pass :func:`~geoevents.plans.star.count_by_category_and_date` of the same records to avoid recounting the facts.
    """
    calendar = broadcast(star["dim_date"].select("date_id", "year", "month"))
    counts = (
        _count_facts_by(star, "date_id")
        if daily_counts is None
        else _with_fact_keys(daily_counts)
    )
    return _join_category_dimension(
        counts.join(calendar, "date_id").drop("date_id"), star
    )


@cache
def count_of(category: str) -> Column:
    """Return an aggregate expression that sums ``event_count`` for one category."""
    return sum_where(col("category_name") == category, "event_count")


@cache
def group_counts() -> list[Column]:
    """Return the aggregate expressions that compute :data:`GROUP_COUNT_COLUMNS` from count rows."""
    group = col("category_group")
    per_group = [
        sum_where(group == name, "event_count").alias(f"{name}_count")
        for name in GROUPS
    ]
    return [F.sum("event_count").alias("total_count"), *per_group]


def count_groups_by_cell(records: DataFrame) -> DataFrame:
    """Compute :data:`GROUP_COUNT_COLUMNS` per cell, the input to most regional analyses."""
    return to_cell_counts(records).groupBy(*CELL).agg(*group_counts())


def score_cells(records: DataFrame) -> DataFrame:
    """Return :func:`count_groups_by_cell` with the risk index, tourism index and ``risk_level`` added."""
    return (
        count_groups_by_cell(records)
        .withColumns(indices())
        .withColumn("risk_level", risk_level())
    )


def _count_facts_by(star: Tables, key: str) -> DataFrame:
    facts = star["fct_events"].filter(f"category_id is not null and {key} is not null")
    return facts.groupBy(key, "category_id").agg(count("*").alias("event_count"))


def _with_fact_keys(daily_counts: DataFrame) -> DataFrame:
    keys = date_key().alias("date_id"), category_key().alias("category_id")
    return filter_valid_dates(categorise_records(daily_counts)).select(
        *keys, "event_count"
    )


def _join_category_dimension(counts: DataFrame, star: Tables) -> DataFrame:
    return counts.join(
        star["dim_category"].select("category_id", *_CATEGORY_COLUMNS), "category_id"
    ).drop("category_id")
