"""Skill analysis and job recommendation queries over the stored postings' qualifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.text import words
from vacantia.plans.recommend import run_saved_searches, cluster_job_families
from vacantia.queries import inputs
from vacantia.queries.shared_sql import MARKERS_SQL, words_sql
from vacantia.runtime.scratch import create_scratch_folder
from vacantia.skills import cooccurrence, demand, index, related, similar
from vacantia.skills.families import JobFamilies
from vacantia.sources.tables import read_table

EXAMPLE_SKILLS = "Python, SQL, Data Analysis, Machine Learning"

# TF-IDF CTEs: ``documents`` (postings with IDs), ``terms`` (term counts) and ``vocabulary`` (IDF).
_INDEX_SQL = f"""
documents AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM stored_postings),
terms AS MATERIALIZED (
    SELECT id, word, count(*) AS uses
    FROM (SELECT id, unnest({words_sql("qualifications")}) AS word FROM documents)
    GROUP BY id, word
), vocabulary AS MATERIALIZED (
    SELECT word, count(*) AS postings, sum(uses)::BIGINT AS occurrences,
        ln(((SELECT count(*) FROM documents) + 1) / (count(*) + 1)) + 1 AS idf
    FROM terms GROUP BY word
)"""

# Top five documents by TF-IDF cosine similarity for each row of ``searches``.
_BEST_MATCHES_SQL = f"""
WITH {_INDEX_SQL}, offered AS (
    SELECT id, word, uses * idf / sqrt(sum((uses * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM terms JOIN vocabulary USING (word)
), typed AS (
    SELECT search_id, word, sum(idf) AS weight
    FROM (SELECT search_id, unnest({words_sql("skills")}) AS word FROM searches)
    JOIN vocabulary USING (word) GROUP BY search_id, word
), wanted AS (
    SELECT search_id, word, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY search_id)) AS weight
    FROM typed
), scores AS (
    SELECT search_id, id, round(sum(wanted.weight * offered.weight), 4) AS score
    FROM wanted JOIN offered USING (word) GROUP BY search_id, id
)
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY score DESC, job_titles, company)::INT
        AS rank,
    job_titles AS title, company, score
FROM scores JOIN documents USING (id) QUALIFY rank <= 5"""


def skill_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the recommender's index, and return its vocabulary."""
    search_index = index.SkillIndex.build(inputs.stored(spark, data_dir))
    return search_index.save(create_scratch_folder(spark, "skill-index")).vocabulary


SKILL_INDEX_SQL = f"WITH {_INDEX_SQL} SELECT * FROM vocabulary"


def recommend_jobs(
    spark: SparkSession, data_dir: str, skills: str = EXAMPLE_SKILLS
) -> DataFrame:
    """Return the five postings whose qualifications best match a job seeker's skills."""
    return index.recommend_jobs(inputs.stored(spark, data_dir), skills)


RECOMMEND_JOBS_SQL = f"""
WITH searches AS (SELECT 1 AS search_id, '{EXAMPLE_SKILLS}' AS skills)
SELECT rank, title, company, score FROM ({_BEST_MATCHES_SQL})"""


def recommend_for_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five postings for each saved search."""
    search_index = index.SkillIndex.build(inputs.stored(spark, data_dir))
    rejected_path = f"{create_scratch_folder(spark, 'searches')}/refused"
    return run_saved_searches(
        search_index, _read_searches(spark, data_dir), rejected_path
    )


RECOMMEND_FOR_SEARCHES_SQL = f"""
WITH searches AS (FROM skill_searches) SELECT * FROM ({_BEST_MATCHES_SQL})"""


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent high-lift words for each classification."""
    return demand.skill_demand(inputs.stored(spark, data_dir))


SKILL_DEMAND_SQL = f"""
WITH classed AS (
    SELECT classification, list_distinct({words_sql("qualifications")}) AS words,
        count(*) OVER (PARTITION BY classification) AS class_size, count(*) OVER () AS size
    FROM stored_postings WHERE classification NOT IN {MARKERS_SQL}
), counts AS (
    SELECT classification, word, count(*) AS postings, postings * size AS observed,
        sum(postings) OVER (PARTITION BY word) * class_size AS by_chance
    FROM (SELECT *, unnest(words) AS word FROM classed)
    GROUP BY classification, word, class_size, size
)
SELECT classification,
    row_number() OVER (PARTITION BY classification ORDER BY postings DESC, word)::INT AS rank,
    word, postings, observed / by_chance AS lift
FROM counts WHERE observed >= 2 * by_chance QUALIFY rank <= 10"""


def skill_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median salary of the postings that contain each word."""
    return demand.skill_pay(inputs.stored(spark, data_dir))


SKILL_PAY_SQL = f"""
SELECT word, count(*) AS postings, avg(avg_salary) AS mean_salary,
    median(avg_salary::DOUBLE) AS median_salary
FROM (
    SELECT unnest(list_distinct({words_sql("qualifications")})) AS word, avg_salary
    FROM stored_postings WHERE min_salary > 0 AND max_salary > 0
)
GROUP BY word"""


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word pairs that frequently co-occur in qualifications."""
    return cooccurrence.skill_pairs(inputs.stored(spark, data_dir))


SKILL_PAIRS_SQL = f"""
WITH {_INDEX_SQL}, held AS (FROM terms JOIN vocabulary USING (word))
SELECT a.word AS word_a, b.word AS word_b, count(*) AS postings,
    count(*) * (SELECT count(*) FROM documents) / (a.postings * b.postings) AS lift
FROM held a JOIN held b ON a.id = b.id AND a.word < b.word
GROUP BY a.word, b.word, a.postings, b.postings
HAVING count(*) * 100 >= (SELECT count(*) FROM documents)"""


def related_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten related words for each word in the saved searches."""
    search_terms = _read_searches(spark, data_dir).select(
        F.explode(words("skills")).alias("word")
    )
    return related.related_skills(inputs.stored(spark, data_dir), search_terms)


def recommend_by_related_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five related postings per saved search that contain none of its search terms."""
    postings = inputs.stored(spark, data_dir)
    return related.recommend_by_related_skills(
        postings, _read_searches(spark, data_dir)
    )


def similar_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vacancy, return up to five others with highly similar qualifications."""
    return similar.similar_vacancies(inputs.stored(spark, data_dir))


def job_family_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's job family and its cosine similarity to the family's centroid."""
    report_path = f"{create_scratch_folder(spark, 'families')}/profiles"
    return cluster_job_families(inputs.stored(spark, data_dir), report_path)


def job_family_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job family's size, highest-weighted words and most distinctive words."""
    return JobFamilies.learn(inputs.stored(spark, data_dir)).profiles()


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_searches")
