"""Forecasts of monthly review counts per city."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Candidate weights for the newest month in the level, the trend and the season, and how much of
# the trend is left after each further month.
WEIGHTS = np.array(list(product((0.1, 0.2, 0.35, 0.5, 0.7), (0.0, 0.05, 0.15, 0.3),
                                (0.0, 0.1, 0.25), (0.9, 0.98)))).T
YEAR = 12


def complete_months(reviews: DataFrame) -> DataFrame:
    """``city``, ``month`` (months since year 0) and ``reviews``, without each city's last month.

    The last month with reviews is left out because its reviews are still coming in.
    """
    counts = (reviews.groupBy("city", (F.year("date") * YEAR + F.month("date") - 1).alias("month"))
              .agg(F.count(F.lit(1)).alias("reviews")))
    last = counts.groupBy("city").agg(F.max("month").alias("last"))
    return counts.join(last, "city").filter(F.col("month") < F.col("last")).drop("last")


def smoothed_forecast(counts: np.ndarray, first_month: int, horizon: int) -> np.ndarray:
    """The ``horizon`` values after ``counts``, by seasonal smoothing with a fading trend.

    Works on logarithms, so growth is a steady percentage. All ``WEIGHTS`` run side by side; those
    whose predictions of the next month were best so far make the forecast.
    """
    level_weight, trend_weight, season_weight, fade = WEIGHTS
    values = np.log1p(counts)
    level = np.full(WEIGHTS.shape[1], values[:YEAR].mean())
    trend, error = np.zeros_like(level), np.zeros_like(level)
    season = np.zeros((YEAR, len(level)))
    for month, value in enumerate(values, first_month):
        expected = level + fade * trend
        miss = value - expected - season[month % YEAR]
        level = expected + level_weight * miss
        trend = fade * trend + level_weight * trend_weight * miss
        season[month % YEAR] += season_weight * (1 - level_weight) * miss
        error += miss ** 2
    best = error.argmin()
    ahead = np.arange(1, horizon + 1)
    months = (first_month + len(values) - 1 + ahead) % YEAR
    growth = trend[best] * np.cumsum(fade[best] ** ahead)
    return np.maximum(np.expm1(level[best] + growth + season[months, best]), 0)


def seasonal_average(counts: np.ndarray, horizon: int) -> np.ndarray:
    """The mean of the same calendar month in all earlier years, for ``horizon`` months ahead."""
    return np.array([counts[(len(counts) + i) % YEAR::YEAR].mean() for i in range(horizon)])


def review_volume_forecast(reviews: DataFrame, horizon: int = YEAR) -> DataFrame:
    """Expected reviews of each city in the ``horizon`` months after its last complete month.

    ``reviews`` holds ``city`` and ``date``. Months without reviews count as 0. For cities with at
    least three years of history, ``model_error`` and ``seasonal_error`` are the mean absolute
    errors over the latest year, forecast from the years before it: of this method, and of the
    seasonal average. Otherwise they are null. A city with reviews in a single month has no row.
    """
    def forecast(months: pd.DataFrame) -> pd.DataFrame:
        first, last = int(months["month"].min()), int(months["month"].max())
        counts = np.zeros(last - first + 1)
        counts[months["month"] - first] = months["reviews"]
        errors = [None, None]
        if len(counts) >= 3 * YEAR:
            known, actual = counts[:-YEAR], counts[-YEAR:]
            errors = [float(np.abs(guess - actual).mean()) for guess in
                      (smoothed_forecast(known, first, YEAR), seasonal_average(known, YEAR))]
        ahead = np.arange(last + 1, last + 1 + horizon)
        return pd.DataFrame({"city": months["city"].iloc[0], "month": ahead,
                             "expected_reviews": smoothed_forecast(counts, first, horizon),
                             "model_error": errors[0], "seasonal_error": errors[1]})

    # One row per city and month: a group is as long as the city's history.
    found = complete_months(reviews).groupBy("city").applyInPandas(
        forecast, "city string, month int, expected_reviews double, model_error double, "
                  "seasonal_error double")
    return found.withColumn("month", F.make_date(
        F.floor(F.col("month") / YEAR).cast("int"), F.col("month") % YEAR + 1, F.lit(1)))
