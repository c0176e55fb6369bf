"""Time series per category. Windows run on monthly or daily aggregates, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    lag,
    lead,
    row_number,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from geoevents.functions.grid import CELL, cell_of
from geoevents.functions.periods import FIRST_COVERED_YEAR, LAST_COVERED_YEAR
from geoevents.functions.ratios import percentage_change
from geoevents.operators.projection import repartition_for_fanout, sum_columns
from geoevents.operators.scratch import materialize
from geoevents.plans.records import filter_valid_dates, with_coordinates

BASELINE_DAYS = 365
SPIKE_STDDEVS = 4
MIN_SPIKE_RECORDS = 3


def fill_missing_months(
    month_counts: DataFrame,
    first_year: int = FIRST_COVERED_YEAR,
    last_year: int = LAST_COVERED_YEAR,
) -> DataFrame:
    """Return each category's count, rolling 12-month total and year-over-year change for every month in the range.

    Each month with data is exploded to fill the gap up to the next one, which avoids a calendar table join.
    """
    count = col("event_count")
    month_no = col("month_no")
    month_window = Window.partitionBy("category_name").orderBy(month_no)
    monthly_totals = (
        month_counts.filter(col("year").between(first_year, last_year))
        .groupBy("category_name", expr("year * 12 + month - 1").alias("month_no"))
        .agg(*sum_columns("event_count"))
    )
    start = when(row_number().over(month_window) == 1, first_year * 12).otherwise(
        month_no
    )
    end = lead(month_no, default=(last_year + 1) * 12).over(month_window) - 1
    filled = (
        repartition_for_fanout(monthly_totals, "category_name")
        .withColumn("span", sequence(start, end))
        .withColumn("emitted", explode("span"))
        .selectExpr(
            "category_name",
            "emitted as month_no",
            "if(emitted = month_no, event_count, 0) as event_count",
        )
    )
    rolling_total = when(
        month_no >= first_year * 12 + 11,
        F.sum(count).over(month_window.rowsBetween(-11, 0)),
    )
    return filled.select(
        "category_name",
        (month_no / 12).cast("int").alias("year"),
        (month_no % 12 + 1).alias("month"),
        count,
        rolling_total.alias("rolling_12_count"),
        percentage_change(count, lag(count, 12).over(month_window)).alias(
            "yoy_change_pct"
        ),
    )


def detect_daily_spikes(records: DataFrame) -> DataFrame:
    """Find the days on which a category's count far exceeds its trailing one-year mean, and count the affected cells.

    Detection uses only category and date. Coordinates are parsed and cells counted only for records in a spike.
    """
    day_key = ["category", "date"]
    counts = filter_valid_dates(
        records.filter("category is not null")
        .groupBy(*day_key)
        .agg(F.count("*").alias("event_count"))
    )
    count = col("event_count").cast("decimal(15,0)")
    with_baseline = counts.withColumns(
        {
            "total": _baseline_sum(col("event_count")),
            "squares": _baseline_sum(count * count),
        }
    )

    # count > mean + k * stddev, rearranged to use exact integer arithmetic.
    total = col("total").cast("decimal(15,0)")
    excess = count * BASELINE_DAYS - total
    scaled_variance = col("squares") * BASELINE_DAYS - total * total
    is_spike = (
        (count >= MIN_SPIKE_RECORDS)
        & (excess > 0)
        & (excess * excess > scaled_variance * SPIKE_STDDEVS**2)
    )
    spikes = materialize(
        with_baseline.filter(is_spike).select(
            *day_key, "event_date", "event_count", "total"
        )
    )

    return (
        with_coordinates(records.join(spikes, day_key))
        .withColumns(cell_of())
        .groupBy(
            col("category").alias("category_name"),
            "event_date",
            "event_count",
            (col("total") / BASELINE_DAYS).alias("baseline_mean"),
        )
        .agg(count_distinct(*CELL).alias("region_count"))
    )


def _baseline_sum(value: Column) -> Column:
    """Sum over the baseline days as a difference of cumulative sums; a sliding frame would be recomputed per row."""
    day_window = Window.partitionBy("category").orderBy(unix_date("event_date"))
    sum_before_day, sum_before_baseline = (
        zeroifnull(
            F.sum(value).over(
                day_window.rangeBetween(Window.unboundedPreceding, -days_back)
            )
        )
        for days_back in (1, BASELINE_DAYS + 1)
    )
    return sum_before_day - sum_before_baseline
