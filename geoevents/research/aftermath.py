"""Compare how often anomalies are reported before and after a nearby hazard.

Joining anomalies directly to hazards would cause a row explosion in dense cells. Instead, days are
bucketed into periods, and each cell gets a 64-bit mask per period and hazard category, with a bit set
for each day on which that hazard occurred nearby. An anomaly then needs one lookup and two bit tests.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from geoevents.functions.categories import ANOMALIES, HAZARDS
from geoevents.functions.grid import CELL
from geoevents.operators.neighbours import explode_to_neighbours
from geoevents.operators.projection import create_literal_df, sum_where
from geoevents.plans.records import categorise_records, filter_valid_dates, assign_cells

WEEK_DAYS = 7

# A bitmask covers its period plus a week on either side, and leaves the sign bit unused.
_PERIOD_DAYS = 63 - 2 * WEEK_DAYS
_CELL_PERIOD_KEY = [*CELL, "period"]


def count_anomalies_around_hazards(records: DataFrame) -> DataFrame:
    """Count the reports in the week before and the week after a nearby hazard, per hazard and anomaly category."""
    anomaly_counts = (
        _select_cell_and_day(records, ANOMALIES)
        .groupBy(*CELL, "day", "category_name")
        .count()
        .withColumn("period", _period_index(col("day")))
    )

    def count_with_hazard(hazard: str, week_start: Column) -> Column:
        week_mask = _day_bit(week_start) * (2**WEEK_DAYS - 1)
        return sum_where(col(hazard).bitwiseAND(week_mask) != 0, "count")

    hazard_aggs = (
        struct(
            lit(hazard).alias("hazard_category"),
            F.sum("count").alias("anomaly_count"),
            count_with_hazard(hazard, col("day") - WEEK_DAYS).alias("after_count"),
            count_with_hazard(hazard, col("day") + 1).alias("before_count"),
        )
        for hazard in HAZARDS
    )
    pair_counts = (
        anomaly_counts.join(_build_hazard_bitmasks(records), _CELL_PERIOD_KEY, "left")
        .groupBy(col("category_name").alias("anomaly_category"))
        .agg(array(*hazard_aggs).alias("kinds"))
        .select("anomaly_category", inline("kinds"))
    )
    schema = "hazard_category string, anomaly_category string"
    all_pairs = create_literal_df(
        records.sparkSession, product(HAZARDS, ANOMALIES), schema
    )
    return all_pairs.join(pair_counts, all_pairs.columns, "left").fillna(0)


def _build_hazard_bitmasks(records: DataFrame) -> DataFrame:
    """For each cell and period, build one bitmask per hazard of the days it occurred in that cell or a neighbour."""
    day = col("day")
    periods = sequence(_period_index(day - WEEK_DAYS), _period_index(day + WEEK_DAYS))
    cell_masks = (
        _select_cell_and_day(records, HAZARDS)
        .withColumn("period", explode(periods))
        .groupBy(*_CELL_PERIOD_KEY)
        .agg(
            *(
                bit_or(when(col("category_name") == hazard, _day_bit(day))).alias(
                    hazard
                )
                for hazard in HAZARDS
            )
        )
    )
    return (
        explode_to_neighbours(cell_masks)
        .groupBy(*_CELL_PERIOD_KEY)
        .agg(*(bit_or(hazard).alias(hazard) for hazard in HAZARDS))
    )


def _select_cell_and_day(records: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    with_cells = filter_valid_dates(
        assign_cells(categorise_records(records, categories))
    )
    return with_cells.select(
        *CELL, unix_date("event_date").alias("day"), "category_name"
    )


def _period_index(day: Column) -> Column:
    return floor(day / _PERIOD_DAYS).cast("int")


def _day_bit(day: Column) -> Column:
    """Return the bit that represents ``day`` in the bitmask for the row's ``period``."""
    return call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        day - col("period") * _PERIOD_DAYS + WEEK_DAYS,
    )
