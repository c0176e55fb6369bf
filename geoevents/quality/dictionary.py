"""Data dictionary for a stored warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from geoevents.operators.projection import union_all
from geoevents.quality.declared import WAREHOUSE_TESTS
from geoevents.sources.store import Snapshot
from geoevents.warehouse.staging import with_staging


def build_data_dictionary(warehouse: Snapshot) -> DataFrame:
    """Return one row per column of each documented table, with its type, descriptions, declared tests and counts.

    Row and null counts are computed in one scan per table.
    """
    tables = with_staging(warehouse)

    def describe_table(name: str, layer: str, description: str) -> DataFrame:
        columns = (
            struct(
                lit(name).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(layer).alias("layer"),
                lit("table" if name in warehouse else "view").alias("materialized"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(description).alias("table_description"),
                lit(warehouse.marks["column_descriptions"][field.name]).alias(
                    "column_description"
                ),
                lit(_get_test_names(name, field.name))
                .cast("array<string>")
                .alias("tests"),
                count("*").alias("row_count"),
                count_if(isnull(field.name)).alias("null_count"),
            )
            for field in tables[name].schema
        )
        return (
            tables[name].agg(array(*columns).alias("entries")).select(inline("entries"))
        )

    return union_all(
        describe_table(name, *metadata)
        for name, metadata in warehouse.marks["table_descriptions"].items()
    )


def _get_test_names(table: str, column: str) -> list[str]:
    return sorted(
        test.name
        for test in WAREHOUSE_TESTS
        if (test.table, test.column) == (table, column)
    )
