"""Forecast daily posting counts per class.

A forecast is the class's daily level multiplied by a day-of-week seasonal factor. Both are
estimated from the full history with exponentially decaying weights. Seasonal factors are shared
across classes because small classes have too few postings to estimate their own.
"""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.clean import normalize_missing
from vacantia.operators.trends import daily_by_classification
from vacantia.runtime.scratch import materialize


@dataclass(frozen=True)
class SmoothingSettings:
    """Exponential smoothing half-lives, in days, for the levels and the weekday factors.

    ``prior_postings`` is a per-weekday pseudocount that shrinks factors towards 1 on sparse data.
    """

    level_half_life: float = 14
    weekday_half_life: float = 56
    prior_postings: float = 10


def forecast_postings(
    postings: DataFrame,
    days: int = 14,
    settings: SmoothingSettings = SmoothingSettings(),
) -> DataFrame:
    """Return each class's ``forecast`` for the ``days`` after the latest posting date."""
    return _forecast(_daily_counts(postings), days, 0, settings)


def backtest_forecast(
    postings: DataFrame,
    days: int = 14,
    settings: SmoothingSettings = SmoothingSettings(),
) -> DataFrame:
    """Forecast the latest ``days`` from earlier postings and join the ``actual`` counts."""
    counts = _daily_counts(postings)
    join_keys = ["classification", "posting_date"]
    return (
        _forecast(counts, days, days, settings)
        .join(counts, join_keys, "left")
        .select(*join_keys, F.zeroifnull("count").alias("actual"), "forecast")
    )


def _daily_counts(postings: DataFrame) -> DataFrame:
    normalized = normalize_missing(postings, ["classification"])
    return materialize(daily_by_classification(normalized), "daily-counts")


def _forecast(
    counts: DataFrame, days: int, holdout_days: int, settings: SmoothingSettings
) -> DataFrame:
    # Collects only one row per calendar day.
    daily_totals = dict(counts.groupBy("posting_date").sum("count").collect())
    cutoff_date = max(daily_totals, default=date(2000, 1, 1)) - timedelta(holdout_days)
    factors, weighted_days = _weekly_seasonality(daily_totals, cutoff_date, settings)

    age = F.datediff(F.lit(cutoff_date), "posting_date")
    weighted_count = F.sum(F.col("count") * F.pow(0.5, age / settings.level_half_life))
    return (
        counts.filter(age >= 0)
        .groupBy("classification")
        .agg((weighted_count / weighted_days).alias("level"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
        .withColumn("posting_date", F.date_add(F.lit(cutoff_date), "ahead"))
        .withColumn(
            "forecast",
            F.col("level") * F.get(F.lit(factors), F.weekday("posting_date")),
        )
        .select("classification", "posting_date", "forecast")
    )


def _weekly_seasonality(
    daily_totals: dict[date, int], cutoff_date: date, settings: SmoothingSettings
) -> tuple[list[float], float]:
    """Return the weekday factors (Monday first) and the day count weighted by decay and factor.

    History runs from the first posting to ``cutoff_date``; days without postings count as 0.
    """
    ages = np.arange((cutoff_date - min([*daily_totals, cutoff_date])).days + 1)
    counts = np.array(
        [daily_totals.get(cutoff_date - timedelta(age), 0) for age in ages.tolist()]
    )
    weekdays = (cutoff_date.weekday() - ages) % 7
    weights = 0.5 ** (ages / settings.weekday_half_life)
    # Rescale so the prior is weighed against the effective sample size, not the raw weight sum.
    weights *= weights.sum() / (weights @ weights)
    observed = np.bincount(weekdays, weights * counts, 7)
    expected = np.bincount(weekdays, weights, 7) * np.average(counts, weights=weights)
    factors = (observed + settings.prior_postings) / (
        expected + settings.prior_postings
    )
    return factors.tolist(), float(
        factors[weekdays] @ 0.5 ** (ages / settings.level_half_life)
    )
