"""Risk scores, portfolio exposure and nearby hazards for user-supplied sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    isnotnull,
    when,
    zeroifnull,
)

from geoevents.functions.categories import HAZARDS
from geoevents.functions.grid import CELL, cell_label, cell_of
from geoevents.functions.ratios import percentage
from geoevents.functions.risk import indices, risk_level
from geoevents.functions.sphere import point_in_space
from geoevents.operators.joins import join_lookup
from geoevents.operators.projection import sum_columns
from geoevents.operators.radius_totals import aggregate_within_radius
from geoevents.plans.records import (
    LOCATION_COLUMNS,
    categorise_records,
    on_globe,
    build_location_probes,
    with_coordinates,
    with_event_date,
)
from geoevents.plans.tallies import GROUP_COUNT_COLUMNS

HAZARD_RADIUS_KM = 20.0


def score_sites_by_region(sites: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Return each site with its cell's counts, indices and risk level. Sites without a location are unrated."""
    site_cells = with_coordinates(sites).withColumns(cell_of()).select("site_id", *CELL)
    return _join_cell_scores(site_cells, cell_counts).select(
        "site_id",
        cell_label().alias("region"),
        *GROUP_COUNT_COLUMNS,
        "risk_index",
        "tourism_index",
        "risk_level"
    )


def compute_portfolio_exposure(sites: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Compute the insured site count, total value and peak single-cell value per portfolio and risk level.

    Sites are pre-aggregated per cell, so large portfolios and dense cells don't skew the join.
    """
    cell_exposure = (
        with_coordinates(sites.filter("purpose = 'insurance'"))
        .withColumns(cell_of())
        .groupBy("portfolio_id", *CELL)
        .agg(
            count("*").alias("site_count"),
            zeroifnull(F.sum("insured_value")).alias("insured_total"),
        )
    )
    total = col("insured_total")
    portfolio_pct = percentage(
        total, F.sum(total).over(Window.partitionBy("portfolio_id"))
    )
    return (
        _join_cell_scores(cell_exposure, cell_counts)
        .groupBy("portfolio_id", "risk_level")
        .agg(
            *sum_columns("site_count", "insured_total"),
            F.max(when(col("has_cell"), total)).alias("peak_cell_value")
        )
        .select(
            "portfolio_id",
            "risk_level",
            "site_count",
            total,
            portfolio_pct.alias("portfolio_pct"),
            "peak_cell_value",
        )
    )


def summarize_nearby_hazards(
    sites: DataFrame, records: DataFrame, radius_km: float = HAZARD_RADIUS_KM
) -> DataFrame:
    """Return the count, category count, nearest distance and latest date of hazards within the radius of each site.

    Only sites with valid coordinates are included. Records are pre-aggregated by location and co-located
    sites share one search, so each side of the search has a single row per location.
    """
    category_bit = coalesce(
        *(when(col("category") == name, 1 << bit) for bit, name in enumerate(HAZARDS))
    )
    hazards = (
        with_event_date(on_globe(categorise_records(records, HAZARDS)))
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            count("*").alias("hazards"),
            bit_or(category_bit).alias("kinds"),
            F.max("event_date").alias("last_date"),
        )
        .withColumn("point", point_in_space())
    )
    aggregations = {"hazards": F.sum, "kinds": bit_or, "last_date": F.max}
    site_locations = on_globe(sites).select("site_id", *LOCATION_COLUMNS)
    nearby_hazards = aggregate_within_radius(
        build_location_probes(site_locations),
        hazards.drop(*LOCATION_COLUMNS),
        radius_km,
        aggregations,
    )
    return join_lookup(site_locations, nearby_hazards, LOCATION_COLUMNS).select(
        "site_id",
        zeroifnull("hazards").alias("hazard_count"),
        bit_count(zeroifnull("kinds")).cast("bigint").alias("category_count"),
        "nearest_km",
        "last_date",
    )


def _join_cell_scores(df: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Add the cell's counts, indices and risk level. Counts are 0 for empty cells and null if ``has_cell`` is false."""
    joined = join_lookup(df, cell_counts, CELL).withColumn(
        "has_cell", isnotnull(CELL[0]) & isnotnull(CELL[1])
    )
    filled = joined.withColumns(
        {name: when(col("has_cell"), zeroifnull(name)) for name in GROUP_COUNT_COLUMNS}
    )
    return filled.withColumns(indices()).withColumn("risk_level", risk_level())
