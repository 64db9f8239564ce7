"""Daily revenue forecasts per department that follow the week."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.forecast import Z_95
from shoplens.operators.ranking import attach_scalars

SEASON = 7
HORIZON = 28
#: Days of history that a department needs before a forecast is made.
MIN_HISTORY = 8 * SEASON
#: How fast the level and the weekday factors follow new days; the best pair is chosen per series.
RATES = tuple(product((0.05, 0.1, 0.2, 0.4), (0.02, 0.1, 0.3)))
#: The trend's own rate, and how much of it remains from day to day, so that growth levels off.
TREND_RATE, DAMPING = 0.05, 0.98


def smooth(history: np.ndarray, ahead: int, level_rate: float, season_rate: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Exponential smoothing with a damped trend and a factor for each day of the week.

    Returns the forecast ``ahead`` days on, the errors of each past day's forecast from the day before,
    and how strongly an error moves the level.
    """
    weeks = history[:2 * SEASON].reshape(2, SEASON)
    level, trend = weeks.mean(), 0.0
    factors = np.where(level > 0, weeks.mean(axis=0) / max(level, 1e-9), 1.0)
    errors = np.zeros(len(history))
    for day, value in enumerate(history):
        place = day % SEASON
        expected = level + DAMPING * trend
        errors[day] = value - expected * factors[place]
        new = expected + level_rate * errors[day] / max(factors[place], 0.1)
        trend = DAMPING * trend + TREND_RATE * level_rate * errors[day] / max(factors[place], 0.1)
        level = max(new, 0.0)
        if level > 0:
            factors[place] += season_rate * (value / level - factors[place])
    steps = np.arange(1, ahead + 1)
    growth = trend * DAMPING * (1 - DAMPING ** steps) / (1 - DAMPING)
    return np.maximum(level + growth, 0) * factors[(len(history) + steps - 1) % SEASON], errors[2 * SEASON:], level_rate


def forecast_days(history: np.ndarray, ahead: int = HORIZON) -> np.ndarray:
    """Forecast, lower and upper bound of the next ``ahead`` days, in three rows of whole non-negative numbers."""
    forecast, errors, rate = min((smooth(history, ahead, *rates) for rates in RATES), key=lambda fit: np.abs(fit[1]).sum())
    # Errors of the last weeks tell how far days stray; those of the level add up over the days ahead.
    spread = Z_95 * np.sqrt(np.mean(errors[-MIN_HISTORY:] ** 2) * (1 + rate ** 2 * np.arange(ahead)))
    return np.rint(np.maximum([forecast, forecast - spread, forecast + spread], 0)).astype(np.int64)


def _forecast_series(rows: pd.DataFrame) -> pd.DataFrame:
    """28 days of test and 28 of forecast for one department, whose rows are its days with orders."""
    days = pd.date_range(rows.date.min(), rows.today.iloc[0])
    series = pd.Series(rows.revenue.to_numpy(), pd.DatetimeIndex(rows.date)).reindex(days, fill_value=0).to_numpy(np.float64)
    if len(series) < MIN_HISTORY + HORIZON:
        return pd.DataFrame(columns=["category", "date", "type", "actual", "forecast", "ci_lower", "ci_upper"])
    parts = []
    for kind, history, actual in (("test", series[:-HORIZON], series[-HORIZON:].astype(np.int64)), ("forecast", series, None)):
        forecast, lower, upper = forecast_days(history)
        parts.append(pd.DataFrame({
            "category": rows.category.iloc[0], "date": (days[0] + pd.to_timedelta(np.arange(HORIZON) + len(history), "D")).date,
            "type": kind, "actual": pd.array([None] * HORIZON if actual is None else actual, "Int64"),
            "forecast": forecast, "ci_lower": lower, "ci_upper": upper}))
    return pd.concat(parts, ignore_index=True)


def seasonal_forecast(fact: DataFrame) -> DataFrame:
    """Each department's daily revenue for the next four weeks, and a test of the method on the last four.

    ``type`` is 'test' for days up to the latest order date, forecast from the days before them only, and
    'forecast' for the days after it. About 95 percent of days should lie between the bounds. Departments
    with fewer than eight weeks of history before the test have no rows.

    Spark sums the orders by day; what a task smooths is one row per day of a department.
    """
    daily = fact.groupBy("category", "date").agg(F.sum("amount").alias("revenue"))
    return (attach_scalars(daily, daily.agg(F.max("date").alias("today"))).groupBy("category")
            .applyInPandas(_forecast_series, "category string, date date, type string, actual long, forecast long, ci_lower long, ci_upper long"))
