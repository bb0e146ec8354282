"""Skill demand by classification and salary statistics by word."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.money import has_salary_range
from vacantia.functions.text import distinct_words
from vacantia.operators.clean import normalize_missing
from vacantia.operators.medians import mean_and_median
from vacantia.operators.relational import (
    join_lookup,
    filter_not_null,
    top_k_rows,
    total,
)
from vacantia.runtime.scratch import materialize


def skill_demand(postings: DataFrame, k: int = 10, min_lift: int = 2) -> DataFrame:
    """Return the ``k`` most frequent words per classification with lift of at least ``min_lift``.

    ``lift`` is a word's share of postings in the class divided by its share of all classified ones.
    """
    classified = filter_not_null(
        normalize_missing(postings, ["classification"]), "classification"
    )
    class_sizes = classified.groupBy("classification").agg(
        F.count("*").alias("class_size")
    )
    class_sizes = materialize(class_sizes, "class-sizes")
    word_counts = (
        classified.select(
            "classification", F.explode(distinct_words("qualifications")).alias("word")
        )
        .groupBy("classification", "word")
        .agg(F.count("*").alias("postings"))
        .withColumn("holders", F.sum("postings").over(Window.partitionBy("word")))
    )
    # Cast to decimal so the products of counts stay exact at any table size.
    observed = F.col("postings").cast("decimal(18)") * total(
        class_sizes, F.sum("class_size")
    )
    expected = F.col("holders").cast("decimal(18)") * F.col("class_size")
    high_lift = (
        join_lookup(word_counts, class_sizes, ["classification"])
        .filter(observed >= expected * min_lift)
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
    )
    top_words = top_k_rows(
        high_lift, k, [F.desc("postings"), "word"], within=["classification"]
    )
    return top_words.select("classification", "rank", "word", "postings", "lift")


def skill_pay(postings: DataFrame) -> DataFrame:
    """Return the mean and exact median salary per word, over postings with a salary range."""
    word_salaries = postings.filter(has_salary_range()).select(
        F.explode(distinct_words("qualifications")).alias("word"), "avg_salary"
    )
    salary_stats = mean_and_median(word_salaries, "word", "avg_salary")
    return salary_stats.toDF("word", "postings", "mean_salary", "median_salary")
