"""Post-build summary metrics, computed from the written tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from geoevents.operators.projection import sum_where, union_all
from geoevents.plans.marts import RECORD_COUNT_COLUMNS
from geoevents.plans.star import Tables


def count_table_rows(tables: Tables) -> DataFrame:
    """Return each table's row count and, for marts, the total number of records aggregated."""

    def summarize_table(name: str) -> DataFrame:
        total = (
            zeroifnull(F.sum(RECORD_COUNT_COLUMNS[name]))
            if name in RECORD_COUNT_COLUMNS
            else lit(None).cast("bigint")
        )
        return tables[name].select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            total.alias("event_total"),
        )

    return union_all(map(summarize_table, tables))


def summarize_star_schema(star: Tables) -> DataFrame:
    """Count fact rows, distinct events, and non-null and distinct foreign keys per category."""
    category_stats = (
        star["fct_events"]
        .groupBy("category_id")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("event_id").alias("distinct_events"),
            count("location_id").alias("located_rows"),
            count("date_id").alias("dated_rows"),
            count_distinct("location_id").alias("distinct_locations"),
            count_distinct("date_id").alias("distinct_dates"),
        )
    )
    return category_stats.join(star["dim_category"], "category_id", "left").select(
        "category_name", *category_stats.columns[1:]
    )


def summarize_marts(marts: Tables) -> DataFrame:
    """Return the row count and the total and maximum record count per mart and category group.

    The comparison mart has no category groups and is reported under ``all``.
    """

    def select_record_counts(name: str, mart: DataFrame) -> DataFrame:
        group = (
            col("category_group") if "category_group" in mart.columns else lit("all")
        )
        record_count = col(RECORD_COUNT_COLUMNS[name])
        return mart.select(
            lit(name).alias("mart"),
            group.alias("category_group"),
            record_count.alias("n"),
        )

    return (
        union_all(
            select_record_counts(name, marts[name]) for name in RECORD_COUNT_COLUMNS
        )
        .groupBy("mart", "category_group")
        .agg(
            count("*").alias("row_count"),
            F.sum("n").alias("event_total"),
            F.max("n").alias("largest_count"),
        )
    )


def group_totals_by_layer(warehouse: Tables) -> DataFrame:
    """Return record totals per category group in the fact table, the heatmap mart and the trends mart."""
    fact_counts = (
        warehouse["fct_events"]
        .groupBy("category_id")
        .agg(count("*").alias("event_count"))
    )
    layers = {
        "fact_events": fact_counts.join(warehouse["dim_category"], "category_id"),
        "heatmap_events": warehouse["geo_heatmap"],
        "trend_events": warehouse["time_trends"],
    }
    counts = union_all(
        table.select("category_group", "event_count", lit(name).alias("layer"))
        for name, table in layers.items()
    )
    totals = (
        sum_where(col("layer") == name, "event_count").alias(name) for name in layers
    )
    return counts.groupBy("category_group").agg(*totals)
