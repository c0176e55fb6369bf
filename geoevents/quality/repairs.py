"""Suggest fixes to be reviewed manually and issued as corrections. No records are modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    btrim,
    col,
    count,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    struct,
    transform,
    when,
)

from geoevents.functions.categories import KNOWN_CATEGORIES
from geoevents.functions.grid import CELL, cell_label, is_valid_location
from geoevents.operators.scratch import materialize
from geoevents.plans.records import LOCATION_COLUMNS, assign_cells
from geoevents.quality.profiles import find_unknown_categories

MAX_EDIT_DISTANCE = 2

# Minimum ratio of the swapped cell's record count to the original cell's for a location to be flagged.
SWAP_RATIO = 10


def find_misspelled_categories(
    records: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy match unknown categories to known ones by Levenshtein distance, after normalising case and separators."""
    normalised = btrim(
        regexp_replace(lower("category_name"), r"[\s_-]+", "_"), lit("_")
    )
    candidates = transform(
        lit(list(KNOWN_CATEGORIES)),
        lambda category: struct(
            levenshtein(normalised, category).alias("edits"),
            category.alias("suggested_category"),
        ),
    )
    return (
        find_unknown_categories(records)
        .withColumn("closest", array_min(candidates))
        .select(
            "category_name",
            "record_count",
            "closest.suggested_category",
            "closest.edits",
        )
        .filter(col("edits") <= max_edits)
    )


def find_swapped_coordinates(
    records: DataFrame, min_ratio: int = SWAP_RATIO
) -> DataFrame:
    """Find locations whose latitude and longitude appear swapped and would be in range if swapped back.

    The ``reason`` is ``impossible_latitude`` beyond 90 degrees, or otherwise ``busier_mirror`` if the swapped cell has
    at least ``min_ratio`` times as many records. Swapping coordinates swaps a cell's row and column, so cells are
    compared first and only the records in candidate cells are grouped by location.
    """
    with_cells = assign_cells(records).withColumn("impossible", F.abs("latitude") > 90)
    aggregates = count("*").alias("cell_count"), F.max("impossible").alias(
        "any_impossible"
    )
    cells = materialize(with_cells.groupBy(*CELL).agg(*aggregates))
    swapped_columns = dict(zip(CELL, map(col, reversed(CELL))))
    swapped_cells = cells.withColumns(swapped_columns).selectExpr(
        *CELL, "cell_count as swapped_cell_count"
    )
    meets_ratio = col("swapped_cell_count") >= col("cell_count") * min_ratio
    cell_pairs = cells.join(swapped_cells, list(CELL), "left").fillna(
        0, "swapped_cell_count"
    )
    return (
        with_cells.filter(is_valid_location(col("longitude"), col("latitude")))
        .join(
            materialize(cell_pairs.filter(meets_ratio | col("any_impossible"))),
            list(CELL),
        )
        .filter(meets_ratio | col("impossible"))
        .withColumns(swapped_columns)
        .groupBy(
            *LOCATION_COLUMNS,
            "cell_count",
            cell_label().alias("swapped_region"),
            "swapped_cell_count"
        )
        .agg(
            count("*").alias("record_count"),
            when(F.max("impossible"), "impossible_latitude")
            .otherwise("busier_mirror")
            .alias("reason"),
        )
    )
