"""The 0.2-degree grid. Jobs group and join on integer row and column indices; labels are for output only."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, least, lit, when

CELL_DEGREES = 0.2
CELL = ("cell_row", "cell_column")
TILE = ("tile_row", "tile_column")


@cache
def cell_of(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Return the row and column indices of the cell containing a location, for ``withColumns``."""
    return {
        cell_col: grid_index(col(coord_col))
        for cell_col, coord_col in zip(CELL, (latitude, longitude))
    }


def grid_index(degrees: Column) -> Column:
    """Convert a latitude to a row index or a longitude to a column index.

    Double-precision division is intentional: it matches the published labels, which put latitude 0.6 in row 2.
    """
    return floor(degrees / CELL_DEGREES).cast("int")


def tile_columns(tile_size: Column | int) -> dict[str, Column]:
    """Return the indices of the tile (``tile_size`` cells per side) containing the cell, for ``withColumns``."""
    return {
        tile_col: floor(col(cell_col) / tile_size).cast("int")
        for tile_col, cell_col in zip(TILE, CELL)
    }


@cache
def cell_label() -> Column:
    """The south-west corner of the row's cell as text, such as ``0.6000000000000001:47``."""
    south, west = (_format_degrees(col(cell_col) * CELL_DEGREES) for cell_col in CELL)
    return concat(south, lit(":"), west)


def cell_centre() -> dict[str, Column]:
    """Return the cell's centre coordinates, for ``withColumns``. Latitude is capped at 90 for cells at the pole."""
    latitude, longitude = (
        col(cell_col) * CELL_DEGREES + CELL_DEGREES / 2 for cell_col in CELL
    )
    return {"latitude": least(latitude, lit(90.0)), "longitude": longitude}


def is_valid_location(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def _format_degrees(degrees: Column) -> Column:
    floored = floor(degrees)
    return when(degrees == floored, floored.cast("string")).otherwise(
        degrees.cast("string")
    )
