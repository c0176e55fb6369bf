"""Approximate profiling queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from geoevents.sketches import coverage, heavy_cells
from geoevents.sources.tables import read_places


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct locations, cells and days per category, per group and overall."""
    return coverage.estimate_distinct_coverage(read_places(spark, data_dir))


def approx_date_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's event date quantiles, which show how recent or historical its source's coverage is."""
    return coverage.estimate_date_quantiles(read_places(spark, data_dir))


def approx_heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that hold at least 0.5% of a category's events."""
    return heavy_cells.find_heavy_hitter_cells(read_places(spark, data_dir))
