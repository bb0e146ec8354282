"""Estimate salaries for postings that don't disclose one.

Log salary is modelled as a linear function of title words, class, province and work type. The
coefficients are fitted with Huber loss for robustness to outliers such as annual figures and typos.
Per-company residual premiums are stored in a table, which scales to any number of companies.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.models.features import is_held_out, categorical_features, word_features
from vacantia.operators.relational import join_lookup, filter_not_null
from vacantia.runtime.scratch import materialize
from vacantia.schemas import VACANCY_KEY

# Smaller amounts are in millions or in another currency, which the salary parser doesn't convert.
MIN_PLAUSIBLE_SALARY = 1_000_000


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for the salary model.

    Features are hashed into ``slots`` buckets, and training runs for ``passes`` iterations.
    ``usual_error`` is the Huber threshold on log-salary residuals. ``prior_postings`` regularizes
    each feature and company as if that many extra postings had shown zero effect.
    """

    slots: int = 2**18
    passes: int = 20
    usual_error: float = 0.5
    prior_postings: float = 1.0


@dataclass(frozen=True)
class SalaryModel:
    """Mean log salary, hashed-feature coefficients (``effects``) and per-company premiums."""

    mean: float
    effects: Broadcast
    premiums: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> "SalaryModel | None":
        """Fit on postings with a plausible ``avg_salary``. Return None if there are none."""
        mean = train_df.agg(F.avg(F.log("avg_salary"))).first()[0]
        if mean is None:
            return None
        label = (F.log("avg_salary") - mean).alias("label")
        examples = train_df.select(
            "company", _hash_features(settings.slots).alias("slots"), label
        )
        examples = materialize(examples, "salary-examples")
        coefs_bc = train_df.sparkSession.sparkContext.broadcast(
            _fit_coefficients(examples, settings)
        )

        residual = F.col("error")
        huber_weight = settings.usual_error / F.greatest(
            F.abs(residual), F.lit(settings.usual_error)
        )
        premiums = (
            filter_not_null(examples, "company")
            .withColumn(
                "error", F.col("label") - _linear_predictor(coefs_bc, F.col("slots"))
            )
            .groupBy("company")
            .agg(
                (
                    F.sum(huber_weight * residual)
                    / (F.sum(huber_weight) + settings.prior_postings)
                ).alias("premium")
            )
        )
        return cls(mean, coefs_bc, materialize(premiums, "company-premiums"))

    def estimate(self, postings: DataFrame) -> DataFrame:
        """Add ``estimate`` in rupiah, ignoring the postings' own salary columns."""
        base_log_salary = self.mean + _linear_predictor(
            self.effects, _hash_features(len(self.effects.value))
        )
        return join_lookup(postings, self.premiums, ["company"]).select(
            *postings.columns,
            F.exp(base_log_salary + F.zeroifnull("premium")).alias("estimate"),
        )


def has_plausible_salary() -> Column:
    """Return whether a posting's salary range is usable for training."""
    is_valid_range = F.col("min_salary").between(
        MIN_PLAUSIBLE_SALARY, F.col("max_salary")
    )
    return is_valid_range & (F.col("avg_salary") > 0)


def estimate_salaries(
    postings: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Estimate salaries for postings that disclose none and, for evaluation, the holdout set."""
    is_plausible = has_plausible_salary()
    is_holdout = is_held_out()
    split = F.when(F.col("avg_salary") == 0, "undisclosed").when(
        is_plausible & is_holdout, "holdout"
    )
    scoring_df = filter_not_null(postings.withColumn("split", split), "split")
    model = SalaryModel.fit(postings.filter(is_plausible & ~is_holdout), settings)
    if model is None:
        predictions = scoring_df.withColumn("estimate", F.lit(None).cast("double"))
    else:
        predictions = model.estimate(scoring_df)
    return predictions.select(
        "split", *VACANCY_KEY, "posting_date", "avg_salary", "estimate"
    )


def _hash_features(num_buckets: int) -> Column:
    categories = categorical_features("classification", "prov", "type_work")
    features = F.concat(word_features("job_titles"), categories)
    return F.transform(
        features, lambda feature: F.pmod(F.hash(feature), F.lit(num_buckets))
    )


def _fit_coefficients(examples: DataFrame, settings: TrainingSettings) -> np.ndarray:
    """Run Nesterov accelerated gradient descent with per-bucket step sizes that cannot overshoot.

    No line search is needed, so partition-dependent rounding errors cannot alter step selection.
    """
    coefs = lookahead = np.zeros(settings.slots)
    for iteration in range(settings.passes):
        neg_gradient, curvature = _gradient(examples, lookahead, settings.usual_error)
        step = (neg_gradient - settings.prior_postings * lookahead) / (
            curvature + settings.prior_postings
        )
        coefs, prev_coefs = lookahead + step, coefs
        lookahead = coefs + iteration / (iteration + 3) * (coefs - prev_coefs)
    return coefs


def _gradient(examples: DataFrame, coefs: np.ndarray, huber_delta: float) -> np.ndarray:
    """Return the Huber loss's negative gradient and a curvature bound for each hash bucket."""
    coefs_bc = examples.sparkSession.sparkContext.broadcast(coefs)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        neg_gradient, curvature = np.zeros((2, len(coefs_bc.value)))
        for batch in batches:
            buckets = batch["slots"].flatten().to_numpy()
            sizes = batch["slots"].value_lengths()
            residuals = batch["label"].to_numpy() - _sum_coefficients(
                coefs_bc.value, batch["slots"]
            )
            np.add.at(
                neg_gradient,
                buckets,
                np.repeat(np.clip(residuals, -huber_delta, huber_delta), sizes),
            )
            np.add.at(curvature, buckets, np.repeat(np.array(sizes, float), sizes))
        active = np.flatnonzero(curvature)
        yield pa.record_batch(
            {
                "slot": active,
                "pull": neg_gradient[active],
                "stiffness": curvature[active],
            }
        )

    partial_sums = examples.select("slots", "label").mapInArrow(
        aggregate_partition, "slot BIGINT, pull DOUBLE, stiffness DOUBLE"
    )
    buckets, *sums = (
        partial_sums.groupBy("slot").sum("pull", "stiffness").toArrow().columns
    )
    coefs_bc.destroy()
    gradient_stats = np.zeros((2, len(coefs)))
    gradient_stats[:, buckets] = sums
    return gradient_stats


def _linear_predictor(coefs_bc: Broadcast, buckets: Column) -> Column:
    @F.arrow_udf("double")
    def sum_coefficients_udf(bucket_lists: pa.Array) -> pa.Array:
        return pa.array(_sum_coefficients(coefs_bc.value, bucket_lists))

    return sum_coefficients_udf(buckets)


def _sum_coefficients(coefs: np.ndarray, buckets: pa.ListArray) -> np.ndarray:
    return np.bincount(
        pc.list_parent_indices(buckets), coefs[buckets.flatten()], len(buckets)
    )
