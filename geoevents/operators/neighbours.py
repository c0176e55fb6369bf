"""Operations on the 3x3 neighbourhood of a grid cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from geoevents.functions.grid import CELL


def explode_to_neighbours(df: DataFrame) -> DataFrame:
    """Replicate each row to its own cell and its eight neighbours. ``is_home`` marks the copy in the original cell."""
    direction = col("direction")
    row, column = CELL
    shifted_cell = {
        row: col(row) + (direction / 3).cast("int") - 1,
        column: col(column) + direction % 3 - 1,
    }
    exploded = df.withColumn("direction", explode(sequence(lit(0), lit(8))))
    return exploded.withColumns({**shifted_cell, "is_home": direction == 4}).drop(
        "direction"
    )


def with_neighbourhood_sums(cells: DataFrame, *measures: str) -> DataFrame:
    """Add ``area_<measure>``, summed over each cell and its neighbours, and the cell count as ``area_cells``.

    ``cells`` must have one row per cell. Each row is replicated to its neighbours, so this takes one
    aggregation and no join.
    """
    centre_values = [
        F.max(when(col("is_home"), col(name))).alias(name)
        for name in cells.columns
        if name not in CELL
    ]
    area_sums = [F.sum(name).alias(f"area_{name}") for name in measures]
    neighbourhoods = explode_to_neighbours(cells).groupBy(*CELL)
    return (
        neighbourhoods.agg(
            *centre_values,
            *area_sums,
            count("*").alias("area_cells"),
            F.max("is_home").alias("is_home"),
        )
        .filter("is_home")
        .drop("is_home")
    )
