"""Tests that search, nearest neighbours and clustering match brute force on dense vectors."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    posting,
    read_table_records,
    collect_sorted_rows,
    table,
)
from vacantia.operators.neighbours import LshConfig
from vacantia.plans.recommend import run_saved_searches, cluster_job_families
from vacantia.queries import inputs
from vacantia.queries import skills as queries
from vacantia.schemas import CURATED, SKILL_SEARCHES
from vacantia.skills import cooccurrence
from vacantia.skills.index import SkillIndex, recommend_jobs
from vacantia.skills.related import recommend_by_related_skills
from vacantia.skills.similar import similar_vacancies
from vacantia.sources.tables import read_table

SYNTHETIC_WORDS = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]


def words(text):
    return re.findall("[a-z]+", (text or "").lower())


def make_postings(spark, texts):
    rows = [
        posting(job_titles=f"Job {i:04}", qualifications=text)
        for i, text in enumerate(texts)
    ]
    return table(spark, CURATED, rows)


def unit_vectors(term_counts):
    """Return the vocabulary, IDF values and L2-normalized TF-IDF matrix of the documents."""
    doc_freq = Counter(word for counts in term_counts for word in counts)
    idf = np.log((len(term_counts) + 1) / (np.array(list(doc_freq.values())) + 1)) + 1
    matrix = (
        np.array([[counts.get(word, 0) for word in doc_freq] for counts in term_counts])
        * idf
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return list(doc_freq), idf, matrix / np.where(norms > 0, norms, 1)


def dense_vectors(stored):
    """Return the row index by key, unit vectors and vocabulary, skipping vacancies with no words."""
    term_counts = defaultdict(Counter)
    for row in stored:
        if row["job_titles"] is not None and row["company"] is not None:
            term_counts[row["job_titles"], row["company"]].update(
                words(row["qualifications"])
            )
    vocabulary, _, matrix = unit_vectors(list(term_counts.values()))
    row_index = {
        key: i for i, key in enumerate(key for key in term_counts if term_counts[key])
    }
    return row_index, matrix[matrix.any(axis=1)], vocabulary


def neighbour_recall(result, stored):
    """Assert that neighbours are distinct, ranked and correctly scored, then return the recall."""
    row_index, vectors, _ = dense_vectors(stored)
    similarities = np.round(vectors @ vectors.T, 4)
    np.fill_diagonal(similarities, 0)
    top_scores = [
        [score for score in scores if score >= 0.7]
        for scores in np.sort(similarities)[:, -5:]
    ]
    retrieved = defaultdict(dict)
    for title, company, rank, other_title, other_company, score in collect_sorted_rows(
        result
    ):
        i, j = row_index[title, company], row_index[other_title, other_company]
        assert score >= 0.7 and score == pytest.approx(similarities[i, j], abs=1e-9)
        assert all(score <= previous_score for previous_score in retrieved[i].values())
        retrieved[i][j] = score
        assert rank == len(retrieved[i]) <= 5
    hits = sum(
        score >= top_scores[i][0] - 1e-9
        for i in retrieved
        for score in retrieved[i].values()
    )
    return hits / sum(map(len, top_scores))


def test_reloaded_index_matches_reference_sql(spark, odd_dir, tmp_path):
    SkillIndex.build(inputs.stored(spark, odd_dir)).save(str(tmp_path / "index"))
    index = SkillIndex.load(spark, str(tmp_path / "index"))
    rejected_path = str(tmp_path / "refused")
    result = run_saved_searches(
        index, read_table(spark, odd_dir, "skill_searches"), rejected_path
    )
    assert_matches_sql(result, queries.RECOMMEND_FOR_SEARCHES_SQL, odd_dir)
    assert collect_sorted_rows(spark.read.parquet(rejected_path)) == [
        (0, "null"),
        (1, "blank"),
        (2, "blank"),
    ]


def test_saved_weights_are_tf_idf(spark, tmp_path):
    saved_index = SkillIndex.build(make_postings(spark, ["go sql go", "sql", ""])).save(
        str(tmp_path)
    )
    rare_idf = math.log(4 / 2) + 1
    common_idf = math.log(4 / 3) + 1
    expected = [("go", 2 * rare_idf), ("sql", common_idf), ("sql", common_idf)]
    assert_same_rows(saved_index.terms.select("word", "weight"), expected)


def test_recommendations_ignore_case_order_and_unknown_words(spark):
    postings = make_postings(spark, ["python sql", "sql python", "python", "oven"])
    assert collect_sorted_rows(
        recommend_jobs(postings, "SQL; zzz, Python!"), "rank", "title", "score"
    ) == [
        (1, "Job 0000", 1.0),
        (2, "Job 0001", 1.0),
        (3, "Job 0002", 0.6292),
    ]


@pytest.mark.parametrize("skills", ["", " \t\n", None])
def test_blank_skills_are_rejected(spark, skills):
    with pytest.raises(ValueError, match="skill"):
        recommend_jobs(make_postings(spark, ["sql"]), skills)


def test_pairs_are_counted_across_batches_and_word_blocks(
    spark, odd_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "_WORDS_PER_BLOCK", 2)
    assert_matches_sql(
        queries.skill_pairs(spark, odd_dir), queries.SKILL_PAIRS_SQL, odd_dir
    )


def test_related_skills_have_the_highest_mutual_information(spark, data_dir):
    docs = [
        set(words(row["qualifications"]))
        for row in read_table_records(data_dir, "stored_postings")
    ]
    doc_freq = Counter(word for doc in docs for word in doc)
    expected_npmi = defaultdict(dict)
    for search in read_table_records(data_dir, "skill_searches"):
        for word in words(search["skills"]):
            pair_counts = Counter(
                other for doc in docs if word in doc for other in doc - {word}
            )
            for other, pair_count in pair_counts.items():
                lift = pair_count * len(docs) / (doc_freq[word] * doc_freq[other])
                if pair_count >= 3 and lift >= 2:
                    expected_npmi[word][other] = math.log(lift) / math.log(
                        len(docs) / pair_count
                    )
    actual = collect_sorted_rows(queries.related_skills(spark, data_dir))
    for word, _, other, _, npmi in actual:
        assert npmi == pytest.approx(expected_npmi[word][other])
    assert_same_rows(
        [(word, rank, npmi) for word, rank, _, _, npmi in actual],
        [
            (word, rank, npmi)
            for word, scores in expected_npmi.items()
            for rank, npmi in enumerate(sorted(scores.values(), reverse=True)[:10], 1)
        ],
    )


def test_related_skills_match_postings_without_the_search_term(spark):
    corpus = ["python pandas numpy teliti"] * 5 + ["oven dough teliti"] * 20
    postings = make_postings(spark, ["numpy pandas", "numpy teliti", *corpus])
    searches = table(spark, SKILL_SEARCHES, [(1, "Python"), (2, None), (3, "zzz")])
    result = recommend_by_related_skills(postings, searches)
    assert collect_sorted_rows(
        result, "search_id", "rank", "title", "matched_words"
    ) == [
        (1, 1, "Job 0000", "numpy pandas"),
        (1, 2, "Job 0001", "numpy"),
    ]


def test_related_recommendations_have_the_highest_cosine_similarity(spark, data_dir):
    stored = read_table_records(data_dir, "stored_postings")
    vocabulary, idf, vectors = unit_vectors(
        [Counter(words(r["qualifications"])) for r in stored]
    )
    expansion_matrix = np.zeros((len(vocabulary), len(vocabulary)))
    for word, _, other, _, npmi in collect_sorted_rows(
        queries.related_skills(spark, data_dir)
    ):
        expansion_matrix[vocabulary.index(word), vocabulary.index(other)] = npmi

    expected = []
    for search in read_table_records(data_dir, "skill_searches"):
        counts = Counter(words(search["skills"]))
        query_vector = np.array([counts[word] for word in vocabulary]) * idf
        expansion_vector = np.where(
            query_vector > 0, 0, query_vector @ expansion_matrix
        )
        dot_products = (vectors @ expansion_vector)[vectors @ query_vector == 0]
        for rank, dot_product in enumerate(
            sorted(dot_products[dot_products > 0], reverse=True)[:5], 1
        ):
            expected.append(
                (
                    search["search_id"],
                    rank,
                    round(dot_product / np.linalg.norm(expansion_vector), 4),
                )
            )
    result = queries.recommend_by_related_skills(spark, data_dir)
    assert expected
    assert_same_rows(result.select("search_id", "rank", "score"), expected)


def test_related_recommendations_mostly_share_classification_with_direct_matches(
    spark, sample_dir
):
    stored = read_table_records(sample_dir, "stored_postings")
    class_by_vacancy = {
        (row["job_titles"], row["company"]): row["classification"] for row in stored
    }
    classes_by_search = defaultdict(set)
    for search_id, _, *vacancy, _ in collect_sorted_rows(
        queries.recommend_for_searches(spark, sample_dir)
    ):
        classes_by_search[search_id].add(class_by_vacancy[tuple(vacancy)])
    related = queries.recommend_by_related_skills(spark, sample_dir)
    class_matches = [
        class_by_vacancy[title, company] in classes_by_search[search_id]
        for search_id, title, company in collect_sorted_rows(
            related, "search_id", "title", "company"
        )
    ]
    assert len(class_matches) > 300 and np.mean(class_matches) > 0.6


def test_similar_vacancies_recall_is_at_least_90_percent(spark, data_dir):
    result = queries.similar_vacancies(spark, data_dir)
    assert (
        neighbour_recall(result, read_table_records(data_dir, "stored_postings")) >= 0.9
    )


def test_large_cell_is_tiled_without_losing_neighbours(spark):
    rng = random.Random(3)
    near_duplicates = [
        " ".join(rng.sample(SYNTHETIC_WORDS[:12], 8)) for _ in range(150)
    ]
    postings = make_postings(spark, [*near_duplicates, *["one same text"] * 80, ""])
    lsh_config = LshConfig(recall=0.9999, cell_size=8, tile_size=32)
    result = similar_vacancies(postings, hashing=lsh_config)
    assert neighbour_recall(result, postings.toArrow().to_pylist()) == 1


def test_recall_stays_high_with_many_near_duplicates(spark):
    rng = random.Random(4)
    template = SYNTHETIC_WORDS[:30]
    extras = SYNTHETIC_WORDS[30:50]
    near_duplicates = [
        " ".join(rng.sample(template, 29) + rng.sample(extras, 2)) for _ in range(600)
    ]
    unrelated = [" ".join(rng.sample(SYNTHETIC_WORDS[100:400], 9)) for _ in range(1200)]
    postings = make_postings(spark, near_duplicates + unrelated)
    lsh_config = LshConfig(cell_size=16, tile_size=64)
    result = similar_vacancies(postings, hashing=lsh_config)
    assert neighbour_recall(result, postings.toArrow().to_pylist()) >= 0.9


def test_variants_with_unique_token_are_nearest_to_template(spark):
    template = " ".join(SYNTHETIC_WORDS[:80])
    variants = [f"{token} {template}" for token in SYNTHETIC_WORDS[100:16_000:100]]
    postings = make_postings(spark, [*variants, template, template, "nothing shared"])
    assert (
        neighbour_recall(similar_vacancies(postings), postings.toArrow().to_pylist())
        == 1
    )


def test_long_texts_are_compared_without_truncation(spark):
    shared = SYNTHETIC_WORDS[:9000]
    first = SYNTHETIC_WORDS[9000:9500]
    second = SYNTHETIC_WORDS[-500:]
    postings = make_postings(
        spark, [" ".join(shared + first), " ".join(second + shared), "other"]
    )
    assert (
        neighbour_recall(similar_vacancies(postings), postings.toArrow().to_pylist())
        == 1
    )


def test_closeness_and_profiles_match_cluster_centroids(spark, data_dir, tmp_path):
    row_index, vectors, vocabulary = dense_vectors(
        read_table_records(data_dir, "stored_postings")
    )
    members = collect_sorted_rows(
        cluster_job_families(inputs.stored(spark, data_dir), str(tmp_path))
    )
    assert sorted(row_index) == [member[:2] for member in members]
    centroids = np.zeros((16, vectors.shape[1]))
    for title, company, family, _ in members:
        centroids[family] += vectors[row_index[title, company]]
    for title, company, family, similarity in members:
        expected = (
            vectors[row_index[title, company]]
            @ centroids[family]
            / np.linalg.norm(centroids[family])
        )
        assert similarity == pytest.approx(expected)

    profiles = collect_sorted_rows(spark.read.parquet(str(tmp_path)))
    sizes = Counter(family for _, _, family, _ in members)
    assert {family: size for family, size, *_ in profiles} == sizes
    for family, _, top_words, _ in profiles:
        weights = [
            centroids[family, vocabulary.index(word)] for word in top_words.split()
        ]
        assert weights == pytest.approx(
            sorted(filter(None, centroids[family]), reverse=True)[:10]
        )


def test_job_families_are_more_cohesive_than_single_cluster(spark, sample_dir):
    _, vectors, _ = dense_vectors(read_table_records(sample_dir, "stored_postings"))
    similarities = collect_sorted_rows(
        queries.job_family_clusters(spark, sample_dir), "closeness"
    )
    assert np.mean(similarities) >= 1.25 * np.linalg.norm(vectors.mean(axis=0))


def test_single_vacancy_forms_its_own_cluster(spark, tmp_path):
    members = cluster_job_families(make_postings(spark, ["sql", ""]), str(tmp_path))
    assert_same_rows(members.select("job_titles", "closeness"), [("Job 0000", 1.0)])


def test_cluster_profiles_list_top_weighted_words(spark, tmp_path):
    postings = make_postings(spark, ["sql python sql"] * 3 + ["oven dough oven"] * 2)
    cluster_job_families(postings, str(tmp_path))
    report = spark.read.parquet(str(tmp_path))
    assert collect_sorted_rows(report, "vacancies", "heaviest_words") == [
        (2, "oven dough"),
        (3, "sql python"),
    ]


def test_words_common_to_all_clusters_are_not_distinctive(spark, tmp_path):
    texts = ["good good good sql"] * 3 + ["good good good oven"] * 3
    cluster_job_families(make_postings(spark, texts), str(tmp_path))
    report = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "heaviest_words", "distinctive_words"
    )
    assert report == [("good oven", "oven"), ("good sql", "sql")]
