"""Tests that evaluate the models against their baselines on holdout postings."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    posting,
    read_table_records,
    collect_sorted_rows,
    table,
)
from vacantia.board import MISSING_MARKERS
from vacantia.models.classification import predict_classification
from vacantia.models.features import is_held_out
from vacantia.models.forecast import (
    SmoothingSettings,
    backtest_forecast,
    forecast_postings,
)
from vacantia.models.salary import estimate_salaries
from vacantia.queries import inputs, predictions
from vacantia.schemas import CURATED

SYNTHETIC_WORDS = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]


@pytest.fixture(params=["sample_dir", "large_dir"])
def sized_dir(request):
    return request.getfixturevalue(request.param)


def is_holdout_row(row):
    return row["posting_date"] is not None and row["posting_date"].day % 5 == 0


def has_salary(row):
    return 1_000_000 <= row["min_salary"] <= row["max_salary"] and row["avg_salary"] > 0


def has_class(row):
    return row["classification"] not in (None, *MISSING_MARKERS)


def expected_split_rows(split, rows, label_col):
    return [
        (split, r["job_titles"], r["company"], r["posting_date"], r[label_col])
        for r in rows
    ]


def test_salaries_are_estimated_for_holdout_and_undisclosed_rows(spark, data_dir):
    postings = read_table_records(data_dir, "stored_postings")
    result = collect_sorted_rows(predictions.estimate_salaries(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in result],
        expected_split_rows(
            "holdout",
            [r for r in postings if has_salary(r) and is_holdout_row(r)],
            "avg_salary",
        )
        + expected_split_rows(
            "undisclosed", [r for r in postings if r["avg_salary"] == 0], "avg_salary"
        ),
    )
    assert all(0 < row[-1] < math.inf for row in result)


def test_salary_model_outperforms_median_baseline(spark, sized_dir):
    postings = read_table_records(sized_dir, "stored_postings")
    median = statistics.median(
        r["avg_salary"] for r in postings if has_salary(r) and not is_holdout_row(r)
    )
    holdout_df = predictions.estimate_salaries(spark, sized_dir).filter(
        "split = 'holdout'"
    )
    pairs = collect_sorted_rows(holdout_df, "avg_salary", "estimate")
    error = sum(abs(math.log(estimate / actual)) for actual, estimate in pairs)
    assert error <= 0.75 * sum(abs(math.log(median / actual)) for actual, _ in pairs)


def test_holdout_salaries_do_not_leak_into_training(spark, sample_dir):
    postings_df = inputs.stored(spark, sample_dir)
    salary = F.col("avg_salary")
    perturbed_df = postings_df.withColumn(
        "avg_salary", F.when(is_held_out() & (salary > 0), 7).otherwise(salary)
    )
    expected = collect_sorted_rows(estimate_salaries(postings_df).drop("avg_salary"))
    assert_same_rows(estimate_salaries(perturbed_df).drop("avg_salary"), expected)


def test_salary_estimates_do_not_depend_on_partitioning(spark, sample_dir):
    postings_df = inputs.stored(spark, sample_dir)
    assert_same_rows(
        estimate_salaries(postings_df.repartition(3)),
        collect_sorted_rows(estimate_salaries(postings_df)),
    )


def test_salary_model_handles_one_or_zero_training_rows(spark):
    undisclosed_row = posting(
        job_titles=None, company=None, classification=None, avg_salary=0
    )
    training_row = posting(posting_date=None)
    estimates_df = estimate_salaries(
        table(spark, CURATED, [undisclosed_row, training_row])
    )
    assert_same_rows(estimates_df.select("estimate"), [(10_000_000.0,)])
    assert collect_sorted_rows(
        estimate_salaries(table(spark, CURATED, [undisclosed_row])), "estimate"
    ) == [(None,)]


def test_salary_model_uses_full_title_vocabulary_and_does_not_clip_high_salaries(spark):
    rng = random.Random(1)
    salary_by_word = {
        word: int(4e6 * 5 ** rng.random()) for word in SYNTHETIC_WORDS[:6000]
    }
    days = [date(2025, 7, day) for day in range(1, 10)]
    rows = [
        posting(job_titles=word, avg_salary=salary, posting_date=day)
        for word, salary in [*salary_by_word.items(), *[("director", 150_000_000)] * 5]
        for day in days
    ]
    holdout_rows = collect_sorted_rows(
        estimate_salaries(table(spark, CURATED, rows)), "avg_salary", "estimate"
    )
    error = sum(abs(math.log(estimate / actual)) for actual, estimate in holdout_rows)
    median = statistics.median(salary_by_word.values())
    assert error <= 0.3 * sum(
        abs(math.log(median / actual)) for actual, _ in holdout_rows
    )
    assert holdout_rows[-1][1] == pytest.approx(150_000_000, rel=0.25)


def test_classifier_handles_high_cardinality_labels(spark):
    rows = [
        posting(
            job_titles=word,
            classification=word.upper(),
            posting_date=date(2025, 7, day),
        )
        for word in SYNTHETIC_WORDS[:600]
        for day in (2, 3, 4, 5)
    ]
    holdout_df = predict_classification(table(spark, CURATED, rows))
    expected = [(word.upper(),) * 2 for word in SYNTHETIC_WORDS[:600]]
    assert collect_sorted_rows(holdout_df, "classification", "predicted") == expected


def test_classes_are_predicted_for_holdout_and_unlabelled_rows(spark, data_dir):
    postings = read_table_records(data_dir, "stored_postings")
    result = collect_sorted_rows(predictions.predict_classification(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in result],
        expected_split_rows(
            "holdout",
            [r for r in postings if has_class(r) and is_holdout_row(r)],
            "classification",
        )
        + expected_split_rows(
            "unlabelled", [r for r in postings if not has_class(r)], "classification"
        ),
    )
    training_labels = {
        r["classification"] for r in postings if has_class(r) and not is_holdout_row(r)
    }
    assert {row[-1] for row in result} <= training_labels


def test_classifier_outperforms_majority_class_baseline(spark, sized_dir):
    postings = read_table_records(sized_dir, "stored_postings")
    majority_class = statistics.mode(
        r["classification"] for r in postings if not is_holdout_row(r)
    )
    holdout_df = predictions.predict_classification(spark, sized_dir).filter(
        "split = 'holdout'"
    )
    pairs = collect_sorted_rows(holdout_df, "classification", "predicted")
    error_count = sum(actual != predicted for actual, predicted in pairs)
    assert error_count <= 0.5 * sum(actual != majority_class for actual, _ in pairs)


def test_holdout_labels_do_not_leak_into_training(spark):
    holdout_row = posting(classification="Rahasia", posting_date=date(2025, 7, 10))
    empty_text_row = posting(job_titles=None, qualifications="", classification="N/A")
    training_row = posting(job_titles="Koki", qualifications="oven", posting_date=None)
    predictions_df = predict_classification(
        table(spark, CURATED, [holdout_row, empty_text_row, training_row])
    )
    assert collect_sorted_rows(predictions_df, "predicted") == [("Teknologi",)] * 2
    untrained_df = predict_classification(
        table(spark, CURATED, [holdout_row, empty_text_row])
    )
    assert collect_sorted_rows(untrained_df, "predicted") == [(None,)] * 2


def daily_counts(data_dir):
    labelled_rows = filter(has_class, read_table_records(data_dir, "stored_postings"))
    counts = Counter(
        (r["classification"], r["posting_date"])
        for r in labelled_rows
        if r["posting_date"]
    )
    return counts, max(day for _, day in counts) - timedelta(13)


def test_backtest_covers_every_training_class_for_last_two_weeks(spark, data_dir):
    counts, holdout_start = daily_counts(data_dir)
    training_labels = {label for label, day in counts if day < holdout_start}
    expected_keys = [
        (label, holdout_start + timedelta(offset))
        for label in training_labels
        for offset in range(14)
    ]
    result = collect_sorted_rows(predictions.forecast_postings(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in result], [(*key, counts[key]) for key in expected_keys]
    )
    assert all(0 <= row[-1] < math.inf for row in result)


@pytest.mark.parametrize(
    ("folder", "allowed"), [("sample_dir", 1.25), ("large_dir", 0.9)]
)
def test_forecast_error_is_within_allowed_ratio_of_trailing_mean_baseline(
    spark, request, folder, allowed
):
    data_dir = request.getfixturevalue(folder)
    counts, holdout_start = daily_counts(data_dir)
    error = baseline_error = 0
    for label, _, actual, forecast in collect_sorted_rows(
        predictions.forecast_postings(spark, data_dir)
    ):
        trailing_mean = (
            sum(counts[label, holdout_start - timedelta(lag)] for lag in range(1, 29))
            / 28
        )
        error += abs(forecast - actual)
        baseline_error += abs(trailing_mean - actual)
    assert error <= allowed * baseline_error


def test_upcoming_postings_cover_every_class_for_two_weeks(spark, data_dir):
    counts, _ = daily_counts(data_dir)
    last_date = max(day for _, day in counts)
    expected_keys = {
        (label, last_date + timedelta(offset))
        for label, _ in counts
        for offset in range(1, 15)
    }
    result = collect_sorted_rows(predictions.upcoming_postings(spark, data_dir))
    assert_same_rows([row[:-1] for row in result], expected_keys)
    assert all(0 <= row[-1] < math.inf for row in result)


@pytest.mark.parametrize("days", [1, 7, 10])
def test_forecast_matches_observed_level_with_short_history(spark, days):
    rows = [posting(posting_date=date(2025, 6, 1 + day)) for day in range(days)] * 100
    forecast_df = forecast_postings(table(spark, CURATED, rows))
    assert_same_rows(forecast_df.select("forecast"), [(100.0,)] * 14)


def test_forecast_applies_exponential_decay_to_full_history(spark):
    dates = {"Old": date(2025, 1, 1), "New": date(2025, 1, 1) + timedelta(200)}
    rows = [
        posting(classification=label, posting_date=day) for label, day in dates.items()
    ]
    forecast_df = forecast_postings(
        table(spark, CURATED, rows), 1, SmoothingSettings(level_half_life=100)
    )
    forecasts = dict(collect_sorted_rows(forecast_df, "classification", "forecast"))
    assert forecasts["Old"] == pytest.approx(forecasts["New"] / 4)


def make_weekday_postings(num_days):
    dates = [date(2025, 6, 2) + timedelta(offset) for offset in range(num_days)]
    weekday_counts = [50, 50, 50, 50, 50, 5, 5]
    return [
        posting(posting_date=day)
        for day in dates
        for _ in range(weekday_counts[day.weekday()])
    ]


def test_holdout_days_do_not_leak_into_backtest_forecast(spark):
    baseline_rows = make_weekday_postings(42)
    rows_with_spike = baseline_rows + baseline_rows[-1:] * 500
    expected = collect_sorted_rows(
        backtest_forecast(table(spark, CURATED, baseline_rows)).drop("actual")
    )
    assert_same_rows(
        backtest_forecast(table(spark, CURATED, rows_with_spike)).drop("actual"),
        expected,
    )


def test_forecast_captures_weekly_seasonality(spark):
    forecast_rows = collect_sorted_rows(
        forecast_postings(table(spark, CURATED, make_weekday_postings(84)), days=7)
    )
    assert [day for _, day, _ in forecast_rows] == [
        date(2025, 8, 25 + offset) for offset in range(7)
    ]
    assert [forecast for *_, forecast in forecast_rows] == pytest.approx(
        [50] * 5 + [5] * 2, abs=1
    )
