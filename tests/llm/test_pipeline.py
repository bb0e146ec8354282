"""Test the corpus pipeline's stage outputs, empty input handling, and the query CLI."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from vacantia.llm import queries
from vacantia.llm.__main__ import main
from vacantia.llm.corpus import read_corpus
from vacantia.queries.catalog import get_module_queries
from vacantia.runtime.scratch import materialize, get_scratch_root


def test_each_stage_removes_expected_content(spark, corpus_folder, expected_ids):
    passage = generate_text(500, 56)
    benchmark_item = generate_text(501, 16)
    clean = {doc_id: generate_text(doc_id, 160) for doc_id in range(60)}
    # Synthetic low-quality, duplicate and contaminated documents.
    low_quality = {
        doc_id: generate_text(doc_id, 80).upper().replace(" ", "!! ")
        for doc_id in range(60, 70)
    }
    low_quality |= {70: None, 71: ""}
    duplicates = {72: clean[1], 73: replace_random_words(clean[2], 1, 2)}
    repeats = {doc_id: f"{passage} {generate_text(doc_id, 160)}" for doc_id in (74, 75)}
    contaminated = {76: f"{generate_text(76, 160)} {benchmark_item}"}
    texts = clean | low_quality | duplicates | repeats | contaminated
    rows = [*texts.items(), (3, clean[3]), (None, generate_text(77, 160))]
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(0, 70, 2)]
    corpus_dir = corpus_folder(
        documents=rows, labels=labels, benchmark=[(1, benchmark_item)]
    )

    trimmed = repeats | {75: generate_text(75, 160)}
    expected_by_stage = [
        clean | remaining
        for remaining in (
            duplicates | repeats | contaminated,
            repeats | contaminated,
            trimmed | contaminated,
            trimmed,
        )
    ]
    docs = with_conflicting_columns(read_corpus(spark, corpus_dir, "documents"))
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        result_df = materialize(stage(spark, docs, corpus_dir), name)
        assert (
            result_df.dtypes == docs.dtypes
            and dict(collect_sorted_rows(result_df, "doc_id", "text")) == expected
        )
        docs = result_df
    assert docs.filter("n_chars = length(text)").count() == len(expected_by_stage[-1])

    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.iterdir())
    tokens = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "token_ids"
    )
    assert tokens == [
        (doc_id, expected_ids(text)) for doc_id, text in expected_by_stage[-1].items()
    ]
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1


@pytest.mark.parametrize(
    "query", [*get_module_queries(queries).values(), corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, corpus_folder, query):
    assert query(spark, corpus_folder()).collect() == []


def test_cli_runs_query(spark, corpus_folder):
    corpus_dir = corpus_folder(documents=[(1, "Released under the MIT License.")])
    main(
        ["document_licenses", "--data", corpus_dir, "--output", f"{corpus_dir}/result"],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{corpus_dir}/result"), "licenses"
    ) == [(["MIT"],)]
