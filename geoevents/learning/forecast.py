"""Forecast monthly counts one year ahead from each category's trend and seasonality."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from geoevents.functions.categories import KNOWN_CATEGORIES
from geoevents.functions.periods import FIRST_COVERED_YEAR, LAST_COVERED_YEAR
from geoevents.operators.chunks import pickle_by_value
from geoevents.operators.projection import create_literal_df, sum_columns

# Candidate half-lives, in years, for the exponential decay weights of the trend and seasonal components.
TREND_HALF_LIVES = (16, 8, 4, 2, 1)
SEASON_HALF_LIVES = (64, 8, 1)
BACKTEST_YEARS = 20

_FORECAST_SCHEMA = "category_name string, month int, forecast double, actual_count bigint, last_year_count bigint"


def forecast_monthly_counts(
    monthly_counts: DataFrame,
    year: int = LAST_COVERED_YEAR,
    first_year: int = FIRST_COVERED_YEAR,
) -> DataFrame:
    """Return each known category's monthly ``forecast`` for ``year``, with the actual and prior-year counts.

    Records are pre-aggregated by month, so each category's model is fitted on twelve values
    per year regardless of record count.
    """

    def forecast_category(table: pa.Table) -> pa.Table:
        counts = np.zeros((year - first_year + 1, 12), np.int64)
        counts[table["year"].to_numpy() - first_year, table["month"].to_numpy() - 1] = (
            table["event_count"]
        )
        return pa.table(
            {
                "category_name": pa.repeat(table["category_name"][0], 12),
                "month": np.arange(1, 13, dtype=np.int32),
                "forecast": forecast_next_year(counts[:-1]),
                "actual_count": counts[-1],
                "last_year_count": counts[-2],
            }
        )

    is_known_category = col("category_name").isin(*KNOWN_CATEGORIES)
    filtered_counts = monthly_counts.filter(
        is_known_category & col("year").between(first_year, year)
    )
    category_placeholders = create_literal_df(
        monthly_counts.sparkSession,
        [(name, year, 1, 0) for name in KNOWN_CATEGORIES],
        "category_name string, year int, month int, event_count int",
    )
    return (
        category_placeholders.union(
            filtered_counts.select(category_placeholders.columns)
        )
        .groupBy("category_name", "year", "month")
        .agg(*sum_columns("event_count"))
        .groupBy("category_name")
        .applyInArrow(pickle_by_value(forecast_category), _FORECAST_SCHEMA)
    )


def forecast_next_year(history: np.ndarray) -> np.ndarray:
    """Forecast the next twelve monthly counts from a history with one row per year.

    Rare events need a long half-life to smooth out noise, while frequent ones need a short one to track
    change, so a grid search picks the half-lives with the lowest backtest error over recent years.
    The forecast is the Poisson median, which minimizes absolute error.
    """
    backtest_years = range(max(len(history) - BACKTEST_YEARS, 1), len(history))

    def compute_backtest_error(half_lives: tuple[int, int]) -> float:
        return sum(
            np.square(
                _predict_counts(history[:year], *half_lives) - history[year]
            ).sum()
            for year in backtest_years
        )

    best_half_lives = min(
        product(TREND_HALF_LIVES, SEASON_HALF_LIVES), key=compute_backtest_error
    )
    return np.floor(_predict_counts(history, *best_half_lives) + 1 / 3)


def _predict_counts(
    history: np.ndarray, trend_half_life: int, season_half_life: int
) -> np.ndarray:
    """Extrapolate yearly totals with a weighted least-squares line and split the result by weighted monthly share."""
    ages = np.arange(len(history), 0, -1)
    weights = 0.5 ** (ages / trend_half_life)
    total = np.polyfit(
        ages, history.sum(axis=1), min(len(history) - 1, 1), w=np.sqrt(weights)
    )[-1]
    seasonal = 0.5 ** (ages / season_half_life) @ history + 1
    return max(total, 0) * seasonal / seasonal.sum()
