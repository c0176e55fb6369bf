"""Regional analyses over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from geoevents.plans import marts, tallies
from geoevents.regions import mixes, neighbourhoods, territories
from geoevents.sources.tables import read_places, read_table


def territory_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hazard, landmark and anomaly counts and the risk and tourism indices for each named territory."""
    return territories.compare_territories(
        read_table(spark, data_dir, "territories"), read_places(spark, data_dir)
    )


def neighbourhood_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the risk and tourism indices over each cell's neighbours to reduce noise in sparse cells."""
    return neighbourhoods.compute_smoothed_indices(
        tallies.count_groups_by_cell(read_places(spark, data_dir))
    )


def hazard_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cells in statistically significant clusters of high or low hazard share."""
    return neighbourhoods.detect_hotspots(
        tallies.count_groups_by_cell(read_places(spark, data_dir))
    )


def high_risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-risk cells into contiguous zones."""
    return neighbourhoods.find_high_risk_zones(
        tallies.score_cells(read_places(spark, data_dir))
    )


def region_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top category and category diversity of each region that meets minimum support."""
    return mixes.compute_category_diversity(
        marts.region_profile(tallies.to_cell_counts(read_places(spark, data_dir)))
    )


def similar_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the top 20 regions by event count, find the five with the most similar category distribution."""
    return mixes.find_similar_regions(
        marts.region_profile(tallies.to_cell_counts(read_places(spark, data_dir)))
    )
