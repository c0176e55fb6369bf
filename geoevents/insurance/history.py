"""Replay historical hazard events against current portfolios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, unix_date, year, zeroifnull

from geoevents.functions.categories import HAZARDS
from geoevents.functions.sphere import point_in_space
from geoevents.insurance.sites import HAZARD_RADIUS_KM
from geoevents.operators.joins import join_in_lanes
from geoevents.operators.projection import sum_columns
from geoevents.operators.radius_totals import aggregate_within_radius
from geoevents.operators.scratch import materialize
from geoevents.plans.records import (
    LOCATION_COLUMNS,
    categorise_records,
    filter_year_range,
    on_globe,
    build_location_probes,
)

YEARS = range(1950, 2026)

_PORTFOLIOS_PER_BUCKET = 64


def find_peak_exposure_days(
    sites: DataFrame,
    records: DataFrame,
    radius_km: float = HAZARD_RADIUS_KM,
    years: range = YEARS,
) -> DataFrame:
    """Find the day with the most insured value near a hazard, and its return period, per portfolio and affected year.

    Sites are aggregated by location and hazards deduplicated by date and location, so co-located rows collapse to one.
    """
    holdings = materialize(
        on_globe(sites.filter("purpose = 'insurance'"))
        .groupBy("portfolio_id", *LOCATION_COLUMNS)
        .agg(
            zeroifnull(F.sum("insured_value")).alias("exposure"),
            count("*").alias("sites"),
        )
    )
    hazards = on_globe(
        filter_year_range(categorise_records(records, HAZARDS), years[0], years[-1])
    )
    hazard_points = (
        hazards.select("event_date", *LOCATION_COLUMNS)
        .distinct()
        .select("event_date", point_in_space().alias("point"))
    )
    hits = materialize(
        aggregate_within_radius(
            build_location_probes(holdings),
            hazard_points,
            radius_km,
            {},
            ["event_date"],
        ).drop("nearest_km")
    )
    peak_day = F.max(
        struct(
            "exposure",
            (-unix_date("event_date")).alias("earliness"),
            "event_date",
            "sites",
        )
    )
    exceedance_count = count("*").over(
        Window.partitionBy("portfolio_id").orderBy(desc("worst.exposure"))
    )
    return (
        join_in_lanes(hits, holdings, LOCATION_COLUMNS, _PORTFOLIOS_PER_BUCKET)
        .groupBy("portfolio_id", "event_date")
        .agg(*sum_columns("exposure", "sites"))
        .groupBy("portfolio_id", year("event_date").alias("year"))
        .agg(count("*").alias("hit_days"), peak_day.alias("worst"))
        .select(
            "portfolio_id",
            "year",
            "hit_days",
            col("worst.event_date").alias("worst_date"),
            col("worst.exposure").alias("worst_exposure"),
            col("worst.sites").alias("worst_sites"),
            (len(years) / exceedance_count).alias("return_period_years"),
        )
    )
