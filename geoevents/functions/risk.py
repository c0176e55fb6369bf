"""Risk indices, tourism indices and risk levels for regions."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from geoevents.functions.ratios import percentage

# Minimum number of records required to rate a region.
MIN_SUPPORT = 10

# Risk level labels.
HIGH_RISK = "High Risk (>50%)"
MEDIUM_RISK = "Medium Risk (20-50%)"
LOW_RISK = "Low Risk (<20%)"
UNRATED = "Unrated"


@cache
def indices() -> dict[str, Column]:
    """Return hazard and landmark counts as percentages of ``total_count``, for use with ``withColumns``."""
    total = col("total_count")
    return {
        "risk_index": percentage(col("hazard_count"), total),
        "tourism_index": percentage(col("landmark_count"), total),
    }


def has_min_support() -> Column:
    """Check whether ``total_count`` meets the minimum required for a rating."""
    return col("total_count") >= MIN_SUPPORT


@cache
def risk_level() -> Column:
    """Bucket ``risk_index`` into a risk level. Boundary values fall into the lower level."""
    risk_index = col("risk_index")
    level = (
        when(risk_index > 50, HIGH_RISK)
        .when(risk_index > 20, MEDIUM_RISK)
        .otherwise(LOW_RISK)
    )
    return when(has_min_support(), level).otherwise(UNRATED)
