"""Batch jobs for the recommender."""

from pyspark.sql import DataFrame

from vacantia.runtime.outputs import save_table
from vacantia.skills.families import JobFamilies
from vacantia.skills.index import SkillIndex, rejected_searches


def run_saved_searches(
    index: SkillIndex, searches: DataFrame, rejected_path: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` postings per saved search; write blank searches to ``rejected_path``."""
    save_table(rejected_searches(searches), rejected_path)
    return index.recommend_for_searches(searches, k)


def cluster_job_families(
    postings: DataFrame, report_path: str, num_families: int = 16
) -> DataFrame:
    """Return each vacancy's job family, and write a report of family sizes and top terms."""
    model = JobFamilies.learn(postings, num_families)
    save_table(model.profiles(), report_path)
    return model.closeness()
