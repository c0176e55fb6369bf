"""Research queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from geoevents.plans import tallies
from geoevents.research import aftermath, colocation, correlation, series
from geoevents.sources.tables import read_places


def geology_anomaly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate geological activity with anomaly reports across cells."""
    return correlation.correlate_category_counts(
        tallies.to_cell_counts(read_places(spark, data_dir))
    )


def category_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category pairs and triples that frequently co-occur in a cell, with their lift."""
    return colocation.find_frequent_itemsets(
        tallies.to_cell_counts(read_places(spark, data_dir))
    )


def anomalies_after_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare anomaly report counts in the week after a nearby hazard with the week before."""
    return aftermath.count_anomalies_around_hazards(read_places(spark, data_dir))


def monthly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series per category, with a rolling 12-month total and year-over-year change."""
    return series.fill_missing_months(
        tallies.to_month_counts(read_places(spark, data_dir))
    )


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a category's event count is far above its trailing one-year baseline."""
    return series.detect_daily_spikes(read_places(spark, data_dir))
