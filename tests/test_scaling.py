"""Tests that physical plans suit large and skewed tables, and results don't depend on the plan."""

import re
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SCRAPED_AT,
    assert_matches_sql,
    collect_sorted_rows,
    sighting,
    table,
)
from vacantia.operators import curation, history, relational, reports
from vacantia.operators.medians import mean_and_median
from vacantia.operators.relational import add_row_numbers
from vacantia.operators.selection import Selection, select_postings
from vacantia.plans import maintain
from vacantia.queries import inputs
from vacantia.queries.catalog import all_queries, get_reference_sql
from vacantia.runtime import outputs, partitioning, scratch
from vacantia.runtime.partitioning import rebalance
from vacantia.schemas import STAGING
from vacantia.skills import cooccurrence, index
from vacantia.sources.staging import append_staging, read_staging_day
from vacantia.sources.tables import read_table
from vacantia.streaming import alerts

QUERIES = all_queries()


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that executes a DataFrame and returns its final AQE physical plan."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "backfill_curated",
        "batch_file_audit",
        "filter_kpis",
        "filter_options",
        "recommend_for_searches",
        "salary_history",
        "skill_demand",
        "skill_pay",
        "stream_skill_alerts",
        "upsert_latest_postings",
        "vacancies_by_company",
    ],
)
def test_results_are_the_same_without_broadcasts(spark, sample_dir, as_if_large, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), get_reference_sql(QUERIES[name]), sample_dir
    )


@pytest.mark.parametrize(
    "name", ["recommend_jobs", "recommend_for_searches", "skill_pairs"]
)
def test_vocabulary_too_large_to_broadcast_is_not_truncated(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(cooccurrence, "_LISTED_WORDS", 20)
    monkeypatch.setattr(index, "_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(relational, "_POPULAR_ROWS", 20)
    monkeypatch.setattr(relational, "_POPULAR_KEY_BYTES", 5)
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), get_reference_sql(QUERIES[name]), sample_dir
    )


def test_curation_shuffles_staged_rows_and_stored_keys_once_each(
    spark, sample_dir, plan_of
):
    tables = (
        read(spark, sample_dir)
        for read in (inputs.staged, inputs.geography, inputs.stored)
    )
    plan = plan_of(curation.curate(*tables, null_safe=True))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_min_by" in plan and "BroadcastHashJoin [prov" in plan
    assert "ReadSchema: struct<job_titles:string,company:string>" in plan
    assert not re.search("Python|Arrow|Window", plan)


def test_large_stored_table_adds_no_shuffle(spark, sample_dir, as_if_large, plan_of):
    staged = inputs.staged(spark, sample_dir)
    stored = inputs.stored(spark, sample_dir)
    plan = plan_of(curation.select_new_vacancies(staged, stored))
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2


def test_skew_join_splits_hot_key_across_tasks(spark, as_if_large, plan_of):
    title = F.when(F.col("id") % 3 == 0, "Hot").otherwise(F.col("id").cast("string"))
    staged = spark.range(60_000, numPartitions=8).select(
        F.xxhash64("id"), title.alias("job_titles"), F.lit("PT Alfa").alias("company")
    )
    assert "skew=true" in plan_of(curation.exclude_existing(staged, staged))


def test_selection_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    selection = Selection(["DKI JAKARTA", "UNKNOWN"], salary_low=1)
    selected = select_postings(inputs.stored(spark, sample_dir), selection)
    plan = plan_of(reports.count_by_province(selected))
    assert (
        "In(prov, [DKI JAKARTA,UNKNOWN])" in plan
        and "GreaterThanOrEqual(avg_salary,1)" in plan
    )
    assert (
        "ReadSchema: struct<prov:string,classification:string,avg_salary:int>" in plan
    )


def test_read_staging_day_uses_partition_pruning(spark, odd_dir, tmp_path, plan_of):
    append_staging(inputs.staged(spark, odd_dir), str(tmp_path))
    plan = plan_of(read_staging_day(spark, str(tmp_path), date(2025, 7, 9)))
    assert re.search(r"PartitionFilters: \[.*load_date#\d+ = 2025-07-09", plan)


@pytest.mark.parametrize("name", ["filter_top_companies", "top_paying_groups"])
def test_rankings_apply_group_limit_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, sample_dir))
    )


def record_scratch_tables(monkeypatch, module):
    """Patch `module.materialize` and return a dict that records its input DataFrames by label."""
    materialized = {}

    def materialize_spy(df, label):
        materialized[label] = df
        return scratch.materialize(df, label)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return materialized


def get_shuffle_columns(df, capsys):
    """Return the set of input column names for each shuffle in the DataFrame's plan."""
    capsys.readouterr()
    df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchanges]


@pytest.fixture
def compaction_of(monkeypatch, tmp_path):
    """Return a function that compacts a table and returns the DataFrame passed to the writer."""
    original_replacing = outputs.replacing
    written = []

    def replacing_spy(df, path):
        written.append(df)
        return original_replacing(df, path)

    def compact(staged):
        maintain.compact_staging(staged, str(tmp_path))
        return written[-1]

    monkeypatch.setattr(outputs, "replacing", replacing_spy)
    return compact


def test_compaction_shuffles_full_rows_once(spark, sample_dir, compaction_of, capsys):
    compacted = compaction_of(inputs.staged(spark, sample_dir))
    assert len(get_shuffle_columns(compacted, capsys)) == 1


def test_compaction_writes_each_load_date_from_few_tasks(
    spark, as_if_large, compaction_of
):
    timestamps = [SCRAPED_AT + timedelta(hours=hour) for hour in range(24 * 20)]
    rows = [sighting(scraped_at=ts, load_date=ts.date()) for ts in timestamps]
    compacted = compaction_of(table(spark, STAGING, rows))
    files = set(
        collect_sorted_rows(compacted.select("load_date", F.spark_partition_id()))
    )
    load_dates, partition_ids = map(set, zip(*files))
    assert len(files) < len(load_dates) + len(partition_ids)


def test_compaction_combines_bulk_duplicates_before_shuffle(
    spark, compaction_of, plan_of
):
    plan = plan_of(compaction_of(table(spark, STAGING, map(sighting, range(1500)))))
    assert (
        "partial_min_by" in plan.rpartition("Exchange")[2]
        and "rangepartitioning" not in plan
    )


def test_has_hot_key_flags_only_skewed_keys(spark):
    key_expr = "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key"
    df = spark.range(20_000).selectExpr(key_expr)
    unskewed_df = df.filter(~relational.has_hot_key(df, ["key"]))
    assert 11_900 < unskewed_df.count() == unskewed_df.distinct().count() <= 12_000
    assert unskewed_df.filter(relational.has_hot_key(unskewed_df, ["key"])).isEmpty()


def test_salary_history_uses_one_shuffle(spark, sample_dir, plan_of):
    assert plan_of(QUERIES["salary_history"](spark, sample_dir)).count("Exchange") == 1


def test_salary_history_is_the_same_when_computed_per_day(
    spark, data_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(history, "has_hot_key", lambda df, keys: F.lit(True))
    query = QUERIES["salary_history"]
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


def test_salary_history_processes_only_hot_keys_per_day(spark, monkeypatch):
    materialized = record_scratch_tables(monkeypatch, history)
    rows = [sighting(0, job_titles="Koki"), *map(sighting, range(1, 1500))]
    history.salary_history(table(spark, STAGING, rows))
    assert collect_sorted_rows(materialized["pay-stretches"], "job_titles") == [
        ("Data Engineer",)
    ]


@pytest.mark.parametrize("copies", [2, 300], ids=["usual", "hot"])
def test_salary_history_handles_edge_cases_regardless_of_duplicate_count(spark, copies):
    timestamps = [SCRAPED_AT + timedelta(hours=12 * step) for step in range(5)]
    rows = [
        sighting(1, scraped_at=timestamps[0], salary="1 – 2"),
        sighting(2, scraped_at=timestamps[0], salary="8 – 9"),
        sighting(3, scraped_at=timestamps[1], salary=None),
        sighting(3, scraped_at=timestamps[2], salary=""),
        sighting(4, scraped_at=timestamps[3], salary="1 – 2"),
        sighting(None, scraped_at=timestamps[4], salary="1 – 2"),
        sighting(5, scraped_at=timestamps[4], salary="8 – 9"),
        sighting(6, job_titles=None),
        sighting(7, company=None),
        sighting(8, company="", scraped_at=None),
        sighting(9, company="", scraped_at=timestamps[0], salary="5"),
    ]
    versions = history.salary_history(table(spark, STAGING, rows * copies)).drop(
        "job_titles"
    )
    timestamps = [ts.replace(tzinfo=None) for ts in timestamps]
    assert collect_sorted_rows(versions) == [
        ("", 2, 5, 0, timestamps[0], None),
        ("PT Alfa", 1, 1, 2, timestamps[0], timestamps[1]),
        ("PT Alfa", 2, 0, 0, timestamps[1], timestamps[3]),
        ("PT Alfa", 3, 1, 2, timestamps[3], None),
    ]


def test_recommend_jobs_materializes_one_table_and_shuffles_no_text(
    spark, sample_dir, plan_of, monkeypatch, capsys
):
    materialized = record_scratch_tables(monkeypatch, index)
    recommendations = QUERIES["recommend_jobs"](spark, sample_dir)
    assert list(materialized) == ["vocabulary"]
    assert not {"qualifications", "terms"} & set.union(
        *get_shuffle_columns(recommendations, capsys)
    )
    assert "TakeOrderedAndProject" in plan_of(recommendations)


def test_search_matches_are_limited_to_top_k_before_shuffle(
    spark, sample_dir, plan_of, monkeypatch
):
    materialized = record_scratch_tables(monkeypatch, index)
    QUERIES["recommend_for_searches"](spark, sample_dir)
    plan_after_join = plan_of(materialized["matches"]).split("BroadcastHashJoin [word")[
        0
    ]
    plan_before_limit = re.split("WindowGroupLimit .* Partial", plan_after_join)[1]
    assert "HashAggregate" in plan_before_limit and "Exchange" not in plan_before_limit


def test_search_scoring_parallelism_scales_with_pair_count(
    spark, sample_dir, plan_of, monkeypatch
):
    skill_index = index.SkillIndex.build(inputs.stored(spark, sample_dir))
    searches = read_table(spark, sample_dir, "skill_searches")
    pair_count = skill_index.terms.join(
        skill_index.search_terms(searches), "word"
    ).count()
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", pair_count // 40)
    materialized = record_scratch_tables(monkeypatch, index)
    result = skill_index.recommend_for_searches(searches)
    assert_matches_sql(
        result, get_reference_sql(QUERIES["recommend_for_searches"]), sample_dir
    )
    plan = plan_of(materialized["matches"])
    partition_counts = re.findall(
        r"hashpartitioning\(posting_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 30


@pytest.mark.parametrize("name", ["filter_kpis", "filter_top_companies"])
def test_postings_are_aggregated_before_joining_saved_filters(
    spark, sample_dir, plan_of, name
):
    plan_before_explode = plan_of(QUERIES[name](spark, sample_dir)).split(
        "explode(array(prov"
    )[1]
    assert "HashAggregate" in plan_before_explode.split("FileScan")[0]


def test_exploded_words_are_not_shuffled_with_full_word_list(
    spark, sample_dir, monkeypatch, capsys
):
    monkeypatch.setattr(alerts, "_MOST_BROADCAST_BYTES", 0)
    searches = read_table(spark, sample_dir, "skill_searches")
    matches = alerts.match_searches(inputs.staged(spark, sample_dir), searches)
    word_list_shuffles = [
        columns
        for columns in get_shuffle_columns(matches, capsys)
        if "asked" in columns
    ]
    assert len(word_list_shuffles) == 1 and "word" not in word_list_shuffles[0]


@pytest.mark.parametrize(
    "name",
    ["filtered_postings", "filter_salary_bounds", "forecast_postings", "skill_pairs"],
)
def test_plan_has_no_cross_join(spark, sample_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(QUERIES[name](spark, sample_dir))
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    df = spark.range(5000).selectExpr("id % 3 = 0 AS hot", "hash(id) AS value")
    numbered = collect_sorted_rows(add_row_numbers(df, ["value"], within=["hot"]))
    assert [row_number for *_, row_number in numbered] == [
        *range(1, 3334),
        *range(1, 1668),
    ]


def test_mean_and_median_match_builtin_aggregates(spark):
    df = spark.range(3000).select(
        F.floor(F.sqrt("id")).alias("key"),
        F.expr("shiftright(hash(id), int(sqrt(id)) % 32)").alias("value"),
    )
    df = df.filter(F.col("value") % 7 != 1)
    expected = df.groupBy("key").agg(F.count("*"), F.avg("value"), F.median("value"))
    assert collect_sorted_rows(
        mean_and_median(df, "key", "value")
    ) == collect_sorted_rows(expected)


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_fake_session("yarn", {}))


def test_local_session_reuses_scratch_root(spark):
    assert (
        scratch.get_scratch_root(spark) == scratch.get_scratch_root(spark) is not None
    )


def test_rebalance_splits_hot_key_without_aqe(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = rebalance(
        spark.range(9000).selectExpr("id", "greatest(id, 6000) AS day"), "day"
    )
    assert (
        max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())
        < 3000
    )
