"""Estimate the spatial and temporal coverage of each category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from geoevents.functions.categories import category_group
from geoevents.functions.grid import CELL, cell_of
from geoevents.operators.projection import sum_columns
from geoevents.plans.records import (
    LOCATION_COLUMNS,
    categorise_records,
    filter_valid_dates,
    has_coordinates,
    with_coordinates,
    with_event_date,
)

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def estimate_distinct_coverage(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct locations, cells and days per category, per group and overall.

    Sketches are built once per category, then unioned for the groups and the overall total,
    so a value shared by two categories is counted once.
    """
    sketch_inputs = {
        "location_count": when(has_coordinates(), xxhash64(*LOCATION_COLUMNS)),
        "region_count": when(has_coordinates(), xxhash64(*CELL)),
        "date_count": unix_date("event_date"),
    }
    sketches = (
        hll_sketch_agg(value, _REGISTER_BITS).alias(name)
        for name, value in sketch_inputs.items()
    )
    category = col("category")
    scopes = create_map(
        lit("category"),
        category,
        lit("group"),
        category_group(),
        lit("all"),
        lit("all"),
    )
    return (
        with_event_date(with_coordinates(categorise_records(records)))
        .withColumns(cell_of())
        .groupBy(category)
        .agg(count("*").alias("record_count"), *sketches)
        .select(
            explode(scopes).alias("scope", "scope_name"), "record_count", *sketch_inputs
        )
        .groupBy("scope", "scope_name")
        .agg(
            *sum_columns("record_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def estimate_date_quantiles(
    records: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate event date percentiles per category. Each result is a date observed in that category."""
    quantile_dates = percentile_approx(
        "event_date", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_valid_dates(categorise_records(records))
        .groupBy("category_name")
        .agg(
            count("*").alias("dated_count"),
            map_from_arrays(lit(list(percentiles)), quantile_dates).alias("quantiles"),
        )
        .select("*", explode("quantiles").alias("percent", "event_date"))
        .select("category_name", "percent", "dated_count", "event_date")
    )
