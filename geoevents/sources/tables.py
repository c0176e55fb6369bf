"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

# The six string fields of a record.
FIELDS = ("category", "latitude", "longitude", "name", "description", "date")
RECORD_SCHEMA = ", ".join(f"{field} string" for field in FIELDS)

SCHEMAS = {
    "raw_places": RECORD_SCHEMA,
    "prior_places": RECORD_SCHEMA,
    "source_files": "file_id bigint, release_no int, delivered_at timestamp, content string",
    "place_feed": f"message_id bigint, reported_at timestamp, received_at timestamp, {RECORD_SCHEMA}",
    "place_corrections": f"correction_id bigint, issued_at timestamp, change_kind string, {RECORD_SCHEMA}",
    "assessed_sites": (
        "site_id bigint, portfolio_id bigint, purpose string, latitude string, longitude string, insured_value bigint"
    ),
    "territories": (
        "territory_id bigint, territory_name string, boundary array<struct<latitude: double, longitude: double>>"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the place records of the current release."""
    return read_table(spark, data_dir, "raw_places")
