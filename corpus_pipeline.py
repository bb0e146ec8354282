"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory.
All stages but the last preserve their input columns, including any extra ones, and every stage
accepts empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.bpe import encode_texts, read_ranks
from vacantia.llm.corpus import read_corpus, filter_by_ids
from vacantia.llm.decontamination import drop_leaks
from vacantia.llm.importance import resample_by_quality
from vacantia.llm.near_duplicates import drop_near_duplicates
from vacantia.llm.repeated_spans import drop_repeated_spans
from vacantia.runtime.scratch import materialize_and_cleanup, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, dropping null or blank texts and null IDs.

    Rows that share an ID are all kept if any of them is sampled.
    """
    sampled_df = resample_by_quality(docs, read_corpus(spark, sf_dir, "labels")).filter(
        "keep"
    )
    return filter_by_ids(docs, materialize(sampled_df.select("doc_id"), "sampled-ids"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate class. Null IDs are dropped."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans, drop documents left empty, and recompute ``n_chars``."""
    return drop_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null ID."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as ``doc_id, n_tokens, token_ids``. A null text has no tokens."""
    return encode_texts(docs, read_ranks(spark))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_quality),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    return _run_stages(spark, STAGES, sf_dir)


def _run_stages(
    spark: SparkSession, stages: list[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    """Materialize and return the last stage's output, deleting intermediate tables afterwards."""
    if not stages:
        return read_corpus(spark, sf_dir, "documents")
    *upstream, (name, stage) = stages
    return materialize_and_cleanup(
        spark, lambda: stage(spark, _run_stages(spark, upstream, sf_dir), sf_dir), name
    )
