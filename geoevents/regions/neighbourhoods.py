"""Spatial analyses over adjacent grid cells. All functions take one row of counts per cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from geoevents.functions.grid import CELL, cell_label
from geoevents.functions.ratios import percentage
from geoevents.functions.risk import HIGH_RISK
from geoevents.operators.components import label_adjacent_cells
from geoevents.operators.joins import join_lookup
from geoevents.operators.neighbours import with_neighbourhood_sums
from geoevents.operators.scratch import materialize, materialize_with_metrics

# The z-score beyond which a cluster is significant at the 5% level.
SIGNIFICANT_Z = 1.96


def compute_smoothed_indices(cells: DataFrame) -> DataFrame:
    """Compute each cell's risk and tourism indices over the cell and its eight neighbours."""
    count_columns = ("total_count", "hazard_count", "landmark_count")
    area_count = col("area_total_count")
    return with_neighbourhood_sums(
        cells.select(*CELL, *count_columns), *count_columns
    ).select(
        cell_label().alias("region"),
        "total_count",
        "area_cells",
        area_count.alias("area_count"),
        percentage(col("area_hazard_count"), area_count).alias("area_risk_index"),
        percentage(col("area_landmark_count"), area_count).alias("area_tourism_index"),
    )


def detect_hotspots(cells: DataFrame) -> DataFrame:
    """Detect hot and cold spots using the Getis-Ord statistic of each cell's hazard share.

    The statistic is undefined (null) if all shares are equal or a neighbourhood contains every cell.
    """
    shares = cells.select(
        *CELL, (col("hazard_count") / col("total_count")).alias("share")
    )
    shares, cell_count, mean, stddev = materialize_with_metrics(
        shares,
        count("*"),
        avg("share"),
        when(F.min("share") < F.max("share"), stddev_pop("share")),
    )
    area_cells = col("area_cells")
    standard_error = stddev * sqrt(
        try_divide(area_cells * (cell_count - area_cells), lit(cell_count - 1))
    )
    z_score = try_divide(col("area_share") - mean * area_cells, standard_error)
    spot_type = (
        when(z_score > SIGNIFICANT_Z, "hot")
        .when(z_score < -SIGNIFICANT_Z, "cold")
        .otherwise("none")
    )
    return with_neighbourhood_sums(shares, "share").select(
        cell_label().alias("region"),
        area_cells,
        z_score.alias("z_score"),
        spot_type.alias("spot"),
    )


def find_high_risk_zones(scores: DataFrame) -> DataFrame:
    """Assign each high-risk cell to a zone: its connected component, identified by the minimum cell label."""
    high_risk_cells = scores.filter(col("risk_level") == HIGH_RISK).select(
        *CELL, cell_label().alias("region"), "hazard_count"
    )
    labelled_cells = materialize(label_adjacent_cells(high_risk_cells, CELL))
    zones = labelled_cells.groupBy("component").agg(
        F.min("region").alias("zone"),
        count("*").alias("zone_cells"),
        F.sum("hazard_count").alias("zone_hazards"),
    )
    return join_lookup(labelled_cells, zones, ["component"], "inner").select(
        "region", "zone", "zone_cells", "zone_hazards"
    )
