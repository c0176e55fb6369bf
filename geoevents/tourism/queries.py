"""Tour planning queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from geoevents.plans.tallies import score_cells
from geoevents.sources.tables import read_places, read_table
from geoevents.tourism import clusters, itineraries, landmarks, shortlists


def tour_triple_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that contain all three attraction categories: caves, megalithic sites and thermal springs."""
    return shortlists.find_regions_with_all_attractions(read_places(spark, data_dir))


def risk_tourism_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal regions for low risk, high tourism share and high landmark count."""
    return shortlists.find_pareto_frontier(score_cells(read_places(spark, data_dir)))


def site_nearest_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest landmark locations for each tourism site, with no distance limit."""
    sites = landmarks.select_tourism_sites(
        read_table(spark, data_dir, "assessed_sites")
    )
    return landmarks.find_nearest_landmarks(
        sites, landmarks.get_landmark_locations(read_places(spark, data_dir))
    )


def landmark_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group landmarks into dense, walkable clusters."""
    return clusters.cluster_by_density(
        landmarks.get_landmark_locations(read_places(spark, data_dir))
    )


def tour_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a short round trip from each tourism site via a cave, a megalith and a spring, avoiding high-risk cells."""
    sites = landmarks.select_tourism_sites(
        read_table(spark, data_dir, "assessed_sites")
    )
    return itineraries.plan_round_trips(sites, read_places(spark, data_dir))
