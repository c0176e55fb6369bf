"""Find heavy hitters: cells that hold a large share of a category's records.

The grid bounds the key cardinality, so each task's partial aggregate is as compact as a sketch while being exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from geoevents.functions.grid import CELL, cell_label
from geoevents.operators.joins import join_lookup
from geoevents.plans.records import categorise_records, assign_cells

HEAVY_HITTER_DENOMINATOR = 200


def find_heavy_hitter_cells(
    records: DataFrame, denominator: int = HEAVY_HITTER_DENOMINATOR
) -> DataFrame:
    """Return the cells that hold at least ``1 / denominator`` of a category's geolocated records."""
    with_cells = assign_cells(categorise_records(records))
    counts = with_cells.groupBy("category_name", *CELL).agg(
        count("*").alias("estimated_count")
    )
    totals = counts.groupBy("category_name").agg(
        F.sum("estimated_count").alias("category_total")
    )
    return (
        join_lookup(counts, totals, ["category_name"], "inner")
        .filter(col("estimated_count") * denominator >= col("category_total"))
        .select(
            "category_name",
            cell_label().alias("geo_hash"),
            "category_total",
            "estimated_count",
        )
    )
