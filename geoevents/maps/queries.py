"""Queries that build map layers from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from geoevents.maps import density, sampling, tiles
from geoevents.sources.tables import read_places


def heatmap_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heat map at three nested zoom levels, including events per unit area."""
    return tiles.aggregate_zoom_levels(read_places(spark, data_dir))


def hazard_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of hazards per cell, weighting nearby events more than distant ones."""
    return density.estimate_hazard_density(read_places(spark, data_dir))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five weighted records per cell and category group so a map can show individual events."""
    return sampling.sample_points(read_places(spark, data_dir))
