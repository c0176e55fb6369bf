"""Cross-table checks: referential integrity of new records against existing dimensions, and layer reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from geoevents.operators.projection import sum_where, union_all
from geoevents.plans.marts import RECORD_COUNT_COLUMNS
from geoevents.plans.records import (
    LOCATION_COLUMNS,
    categorise_records,
    filter_valid_dates,
    filter_valid_coordinates,
)
from geoevents.plans.star import Tables


def orphan_keys(records: DataFrame, dimensions: Tables) -> DataFrame:
    """Count the checked records, orphan records and distinct orphan keys per dimension and category."""
    checks = {
        "category": (categorise_records(records), ["category_name"]),
        "location": (filter_valid_coordinates(records), list(LOCATION_COLUMNS)),
        "date": (
            filter_valid_dates(records).withColumnRenamed("event_date", "full_date"),
            ["full_date"],
        ),
    }

    def look_up_keys(dimension: str, df: DataFrame, join_keys: list[str]) -> DataFrame:
        dimension_keys = dimensions[f"dim_{dimension}"].select(
            *join_keys, lit(True).alias("known")
        )
        key_counts = (
            df.groupBy("category", *join_keys)
            .count()
            .join(dimension_keys, join_keys, "left")
        )
        return key_counts.select(
            lit(dimension).alias("dimension"), "category", "count", "known"
        )

    is_orphan = isnull("known")
    return (
        union_all(
            look_up_keys(dimension, *check) for dimension, check in checks.items()
        )
        .groupBy("dimension", col("category").alias("category_name"))
        .agg(
            F.sum("count").alias("checked_records"),
            sum_where(is_orphan, "count").alias("orphan_records"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def reconcile_layers(raw: DataFrame, warehouse: Tables) -> DataFrame:
    """Reconcile each mart's total with the raw and fact row counts, breaking down excluded records by reason."""
    fact_counts = warehouse["fct_events"].selectExpr(
        "count(*) as fact_rows",
        "count_if(category_id is null) as no_category",
        "count_if(category_id is not null and location_id is null) as no_location",
        "count_if(category_id is not null and date_id is null) as no_date",
    )
    mart_counts = (
        struct(
            lit(name).alias("mart"),
            col("no_date" if name == "time_trends" else "no_location").alias("no_key"),
            warehouse[name]
            .select(zeroifnull(F.sum(count_column)))
            .scalar()
            .alias("mart_total"),
        )
        for name, count_column in RECORD_COUNT_COLUMNS.items()
    )
    layer_counts = fact_counts.withColumns(
        {"raw_rows": raw.select(count("*")).scalar(), "marts": array(*mart_counts)}
    )
    return layer_counts.select("*", inline("marts")).selectExpr(
        "mart",
        "raw_rows",
        "fact_rows",
        "no_category",
        "no_key",
        "mart_total",
        "raw_rows = fact_rows and fact_rows = no_category + no_key + mart_total as balanced",
    )
