"""Deterministic stratified sampling of records down to a few weighted points per cell."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from geoevents.functions.grid import CELL, cell_label
from geoevents.operators.ordering import top_n_per_group
from geoevents.plans.records import LOCATION_COLUMNS, categorise_records, assign_cells

SAMPLES_PER_STRATUM = 5

_DISPLAY_COLUMNS = ("category", "name", *LOCATION_COLUMNS)
_STRATUM_COLUMNS = [*CELL, "category_group"]


def sample_points(
    records: DataFrame, sample_size: int = SAMPLES_PER_STRATUM, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` records per cell and category group. Weights sum to the stratum size.

    Records are ranked by a hash that includes their input position, so duplicates are sampled independently. Each
    task keeps only its lowest hashes per stratum, and strata are counted without the records' text columns.
    """
    hashed = records.withColumn(
        "lot", xxhash64(lit(seed), *_row_id_columns(records), *_DISPLAY_COLUMNS)
    )
    stratum_sizes = (
        assign_cells(categorise_records(records))
        .groupBy(*_STRATUM_COLUMNS)
        .agg(count("*").alias("size"))
    )
    return (
        top_n_per_group(
            assign_cells(categorise_records(hashed)),
            _STRATUM_COLUMNS,
            ["lot", *_DISPLAY_COLUMNS],
            sample_size,
        )
        .join(stratum_sizes, _STRATUM_COLUMNS)
        .select(
            cell_label().alias("geo_hash"),
            "category_group",
            col("position").alias("pick_no"),
            (col("size") / least("size", lit(sample_size))).alias("weight"),
            *_DISPLAY_COLUMNS,
        )
    )


def _row_id_columns(records: DataFrame) -> list[Column]:
    """Return columns that identify each row.

    File sources use the file name and row index, which are stable across retries and partitioning. Other sources
    fall back to a monotonically increasing id.
    """
    try:
        records.select("_metadata.row_index")
    except AnalysisException:
        return [monotonically_increasing_id()]
    return [col("_metadata.file_name"), col("_metadata.row_index")]
