"""Predict each cell's hazard probability over a multi-year horizon."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, log1p

from geoevents.functions.grid import CELL, cell_label
from geoevents.functions.periods import LAST_COVERED_YEAR
from geoevents.operators.neighbours import with_neighbourhood_sums
from geoevents.operators.scratch import materialize_with_metrics
from geoevents.plans.records import categorise_records, filter_valid_dates, assign_cells

HORIZON_YEARS = 5

_COUNT_FEATURES = ("records", "hazards", "recent_hazards")
_RECENT_YEARS = 15
_REG_PARAM = 0.01


def predict_hazard_probability(
    records: DataFrame,
    first_year: int = LAST_COVERED_YEAR - HORIZON_YEARS + 1,
    horizon: int = HORIZON_YEARS,
) -> DataFrame:
    """Predict the probability of a hazard in the ``horizon`` years from ``first_year``, per cell with earlier records.

    A logistic regression is trained on features as of one horizon earlier and the outcomes that followed, then
    scores features as of ``first_year``. Later records are used only for ``observed``, the evaluation
    label. The records are scanned once; training runs on one materialized row per cell.
    """
    cutoff_years = {"then": first_year - horizon, "now": first_year}
    cell_counts = (
        filter_valid_dates(assign_cells(categorise_records(records)))
        .groupBy(*CELL)
        .agg(
            *(
                expr
                for snapshot, year in cutoff_years.items()
                for expr in _feature_and_label_aggregates(snapshot, year, horizon)
            )
        )
    )
    is_training_example = col("records_then") > 0
    cells, num_examples, num_positives = materialize_with_metrics(
        with_neighbourhood_sums(
            cell_counts,
            *(
                f"{name}_{snapshot}"
                for name in _COUNT_FEATURES
                for snapshot in cutoff_years
            ),
        ).filter("records_now > 0"),
        count_if(is_training_example),
        count_if(is_training_example & col("struck_then")),
    )
    if 0 < num_positives < num_examples:
        estimator = GeneralizedLinearRegression(family="binomial", regParam=_REG_PARAM)
        model = estimator.fit(
            _add_features_as_of(cells.filter(is_training_example), "then").withColumn(
                "label", F.expr("int(struck_then)")
            )
        )
        scored = model.transform(_add_features_as_of(cells, "now"))
    else:
        # A classifier needs both classes, so fall back to a constant probability from Laplace's rule of succession.
        scored = cells.withColumn(
            "prediction", lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select(
        cell_label().alias("region"),
        col("hazards_now").alias("past_hazards"),
        F.round("prediction", 6).alias("probability"),
        col("struck_now").alias("observed"),
    )


def _feature_and_label_aggregates(
    snapshot: str, cutoff_year: int, horizon: int
) -> list[Column]:
    """Build aggregates for a cell's counts before ``cutoff_year`` and whether a hazard followed within the horizon."""
    year = F.year("event_date")
    is_hazard = col("category_group") == "hazard"
    aggregations = {
        "records": count_if(year < cutoff_year),
        "hazards": count_if(is_hazard & (year < cutoff_year)),
        "recent_hazards": count_if(
            is_hazard & year.between(cutoff_year - _RECENT_YEARS, cutoff_year - 1)
        ),
        "struck": bool_or(
            is_hazard & year.between(cutoff_year, cutoff_year + horizon - 1)
        ),
    }
    return [expr.alias(f"{name}_{snapshot}") for name, expr in aggregations.items()]


def _add_features_as_of(cells: DataFrame, snapshot: str) -> DataFrame:
    """Add a ``features`` vector of log-transformed cell and neighbourhood counts for the given snapshot."""
    log_features = {
        f"log_{prefix}{name}": log1p(f"{prefix}{name}_{snapshot}")
        for prefix in ("", "area_")
        for name in _COUNT_FEATURES
    }
    return VectorAssembler(
        inputCols=list(log_features), outputCol="features"
    ).transform(cells.withColumns(log_features))
