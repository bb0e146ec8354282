"""Queries that train models on the curated postings and return predictions."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.models import classification, forecast, salary
from vacantia.queries import inputs


def estimate_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salaries for postings with no disclosed salary and for a labeled holdout set."""
    return salary.estimate_salaries(inputs.stored(spark, data_dir))


def predict_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict classifications for unlabeled postings and for a labeled holdout set."""
    return classification.predict_classification(inputs.stored(spark, data_dir))


def forecast_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each classification's forecast against actual counts for the latest two weeks."""
    return forecast.backtest_forecast(inputs.stored(spark, data_dir))


def upcoming_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast postings per classification for the two weeks after the latest posting date."""
    return forecast.forecast_postings(inputs.stored(spark, data_dir))
