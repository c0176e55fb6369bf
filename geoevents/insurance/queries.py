"""Risk assessment queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from geoevents.insurance import hazards, history, sites
from geoevents.plans.tallies import count_groups_by_cell
from geoevents.sources.tables import read_places, read_table


def site_region_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assessed site with the risk and tourism profile of its grid cell."""
    return sites.score_sites_by_region(
        read_table(spark, data_dir, "assessed_sites"),
        count_groups_by_cell(read_places(spark, data_dir)),
    )


def site_hazards_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hazards recorded within 20 km of each site, across cell boundaries."""
    return sites.summarize_nearby_hazards(
        read_table(spark, data_dir, "assessed_sites"), read_places(spark, data_dir)
    )


def portfolio_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's insured value and largest single-cell accumulation by risk level."""
    cell_counts = count_groups_by_cell(read_places(spark, data_dir))
    return sites.compute_portfolio_exposure(
        read_table(spark, data_dir, "assessed_sites"), cell_counts
    )


def portfolio_event_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's peak exposure day per year of hazard history, with its return period."""
    return history.find_peak_exposure_days(
        read_table(spark, data_dir, "assessed_sites"), read_places(spark, data_dir)
    )


def hazard_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual frequency and gaps between events per cell and hazard category."""
    return hazards.compute_recurrence(read_places(spark, data_dir))


def storm_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tornado and storm records that are close in space and time into outbreaks."""
    return hazards.detect_outbreaks(read_places(spark, data_dir))
