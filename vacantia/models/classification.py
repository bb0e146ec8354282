"""Naive Bayes classification of postings by title and qualifications.

The model is a table with one row per observed (word, class) pair. Postings are scored by joining
against it, so the model scales to any number of words and classes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.models.features import is_held_out, word_features
from vacantia.operators.clean import normalize_missing
from vacantia.operators.relational import join_lookup, total
from vacantia.runtime.scratch import materialize
from vacantia.schemas import VACANCY_KEY


@dataclass(frozen=True)
class ClassModel:
    """A naive Bayes model: a log ``prior`` per class and an ``evidence`` weight per class word."""

    classes: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, smoothing: float = 0.3) -> "ClassModel":
        """Fit the model from per-class word counts.

        Uses Jelinek-Mercer smoothing, with ``smoothing`` as the weight of the corpus-wide word
        distribution. A word then has the same likelihood in every class it never occurs in, so
        unobserved pairs need no row.
        """
        examples = train_df.select(
            F.col("classification").alias("predicted"), _extract_features()
        )
        classes = examples.groupBy("predicted").agg(
            F.log(F.count("*")).alias("prior"),
            F.sum(F.size("traits")).alias("class_words"),
        )
        classes = materialize(classes, "classes")
        occurrences = examples.select("predicted", F.explode("traits").alias("trait"))
        counts = occurrences.groupBy("trait", "predicted").count()
        corpus_counts = counts.groupBy("trait").agg(F.sum("count").alias("uses"))
        class_freq = F.col("count") / F.col("class_words")
        corpus_freq = F.col("uses") / total(classes, F.sum("class_words"))
        log_ratio = F.log1p(
            (1 - smoothing) * class_freq / (smoothing * corpus_freq)
        ).alias("evidence")
        counts = join_lookup(
            join_lookup(counts, corpus_counts, ["trait"]), classes, ["predicted"]
        )
        weights = counts.select("trait", "predicted", "prior", log_ratio)
        return cls(classes, materialize(weights, "class-evidence"))

    def predict(self, postings: DataFrame) -> DataFrame:
        """Add ``predicted``: the most likely class with a matching word, or the majority class."""
        with_ids = postings.withColumn("posting", F.monotonically_increasing_id())
        with_ids = materialize(with_ids, "unclassified")
        occurrences = with_ids.select(
            "posting", F.explode(_extract_features()).alias("trait")
        )
        # Round so that floating-point summation order cannot affect tie-breaking.
        score = F.round(F.max("prior") + F.sum("evidence"), 9).alias("score")
        predictions = (
            join_lookup(occurrences, self.evidence, ["trait"], "inner")
            .groupBy("posting", "predicted")
            .agg(score)
            .groupBy("posting")
            .agg(_highest("score"))
        )
        predicted = F.coalesce("predicted", total(self.classes, _highest("prior")))
        return with_ids.join(predictions, "posting", "left").select(
            *postings.columns, predicted.alias("predicted")
        )


def predict_classification(postings: DataFrame) -> DataFrame:
    """Predict classes for unlabelled postings and, for evaluation, the holdout set."""
    normalized = normalize_missing(
        postings.withColumn("known", F.col("classification")), ["known"]
    )
    split = F.when(F.isnull("known"), "unlabelled").when(is_held_out(), "holdout")
    postings = normalized.withColumn("split", split)
    model = ClassModel.fit(postings.filter(F.isnull("split")))
    return model.predict(postings.filter(F.isnotnull("split"))).select(
        "split", *VACANCY_KEY, "posting_date", "classification", "predicted"
    )


def _extract_features() -> Column:
    # Titles are short but carry the most signal, so their words get double weight.
    title_features = F.flatten(F.array_repeat(word_features("job_titles"), 2))
    return F.concat(title_features, word_features("qualifications")).alias("traits")


def _highest(score_column: str) -> Column:
    return F.min_by("predicted", F.struct(-F.col(score_column), "predicted")).alias(
        "predicted"
    )
