"""Query results are unchanged when tasks fail after producing output and are retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

import numpy as np
from pyspark import TaskContext

from tests.llm.support import replace_random_words, generate_text
from tests.support import assert_same_rows, collect_sorted_rows
from vacantia.llm import queries
from vacantia.queries.catalog import get_module_queries
from vacantia.runtime.session import build_session


def results_after_failures(folder):
    """Return each query's rows and retry count, failing mapInArrow tasks once after their output."""
    options = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("failing-tasks", "local[2,2]", options) as spark:
        spark.sparkContext.setLogLevel("OFF")
        dataframe_cls = type(spark.range(0))
        retry_count = spark.sparkContext.accumulator(0)
        original_map_in_arrow = dataframe_cls.mapInArrow

        def flaky_map_in_arrow(df, func, schema):
            def fail_once(batches):
                yield from func(batches)
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("This failure is made up for the test.")
                retry_count.add(1)

            return original_map_in_arrow(df, fail_once, schema)

        results = {}
        with patch.object(dataframe_cls, "mapInArrow", flaky_map_in_arrow):
            for name, query in get_module_queries(queries).items():
                retry_count.value = 0
                result_df = query(spark, folder)
                results[name] = (
                    collect_sorted_rows(result_df.mapInArrow(iter, result_df.schema)),
                    retry_count.value,
                )
        return results


def test_task_retries_do_not_drop_or_duplicate_rows(spark, corpus_folder):
    benchmark_text = generate_text(100, 16)
    passage = generate_text(101, 56)
    texts = [generate_text(i, 160) for i in range(30)]
    texts += [
        texts[1],
        replace_random_words(texts[2], 1, 2),
        f"{benchmark_text} {passage}",
        passage,
        None,
    ]
    vectors = np.random.default_rng(0).standard_normal((120, 8)).tolist()
    folder = corpus_folder(
        documents=enumerate(texts),
        labels=[(i, 1, 0) for i in range(10)],
        benchmark=[(1, benchmark_text)],
        embeddings=enumerate(vectors),
        pages=[
            (i, f"https://example.com/{i}", generate_text(i % 7, 200))
            for i in range(20)
        ],
    )
    # Local mode only retries tasks if configured at startup, so that session needs its own process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(results_after_failures, folder)
        baseline = {
            name: collect_sorted_rows(query(spark, folder))
            for name, query in get_module_queries(queries).items()
        }
    for name, expected in baseline.items():
        rows, retry_count = retry_future.result()[name]
        assert rows and retry_count, name
        assert_same_rows(rows, expected)
