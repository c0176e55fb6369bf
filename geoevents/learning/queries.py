"""ML jobs over a directory of input tables. Each trains on all of its records and returns the model's output."""

from pyspark.sql import DataFrame, SparkSession

from geoevents.learning import archetypes, categories, forecast, outlook, themes
from geoevents.plans import tallies
from geoevents.plans.records import deduplicate_messages
from geoevents.sources.tables import read_places, read_table


def learn_category_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming record's category from its text, to impute or validate the supplied category."""
    model = categories.train_category_model(read_places(spark, data_dir))
    messages = deduplicate_messages(
        read_table(spark, data_dir, "place_feed"), "category", "name", "description"
    )
    return model.predict(
        messages.withColumnRenamed("category", "given_category"),
        ["message_id", "given_category"],
    )


def learn_region_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions that meet the minimum support into five archetypes by category distribution."""
    return archetypes.cluster_regions(
        tallies.to_cell_counts(read_places(spark, data_dir))
    )


def learn_hazard_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cell's hazard probability for 2021 to 2025 from earlier years, and include the observed outcome."""
    return outlook.predict_hazard_probability(read_places(spark, data_dir))


def learn_monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's monthly counts for 2025 from earlier years, and include the actual counts."""
    return forecast.forecast_monthly_counts(
        tallies.to_month_counts(read_places(spark, data_dir))
    )


def learn_report_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring themes from anomaly report descriptions, broken down by region and decade."""
    return themes.extract_report_themes(read_places(spark, data_dir))
