"""Tests that repost and company name groups match a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    read_table_records,
    collect_sorted_rows,
    sighting,
    table,
)
from vacantia.operators import components, entities
from vacantia.operators.components import connected_components
from vacantia.queries import sightings
from vacantia.schemas import STAGING


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            smaller, larger = sorted(
                (component_by_node[src], component_by_node[dst]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def normalize_text(text):
    return re.sub("[^a-z0-9]", "", (text or "").lower())


def expected_reposts(staged_rows):
    match_keys = defaultdict(set)
    keys_by_company = defaultdict(set)
    for row in staged_rows:
        key = row["job_titles"], row["company"]
        if None not in key:
            normalized = {
                "title": normalize_text(key[0]),
                "text": normalize_text(row["qualifications"]),
            }
            match_keys[key] |= {
                match_key for match_key in normalized.items() if match_key[1]
            }
            keys_by_company[normalize_text(key[1])].add(key)
    pairs = (
        pair
        for name, keys in keys_by_company.items()
        if name
        for pair in combinations(keys, 2)
    )
    groups = reference_components(
        match_keys, ((a, b) for a, b in pairs if match_keys[a] & match_keys[b])
    )
    return [(*key, *min(group), len(group)) for key, group in groups.items()]


def are_variants(a, b):
    if a == b or min(len(a), len(b)) < 8:
        return a == b != ""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def expected_companies(staged_rows):
    ids_by_name = defaultdict(set)
    for row in staged_rows:
        if row["company"] is not None:
            ids_by_name[row["company"]].add(row["ingest_id"])
    tokens = {name: re.findall("[a-z0-9]+", name.lower()) for name in ids_by_name}
    normalized = {
        name: "".join(t for t in tokens[name] if t not in ("pt", "cv", "tbk"))
        for name in ids_by_name
    }
    edges = (
        (a, b)
        for a, b in combinations(ids_by_name, 2)
        if are_variants(normalized[a], normalized[b])
    )
    return [
        (
            name,
            min(group, key=lambda variant: (-len(ids_by_name[variant]), variant)),
            len(group),
        )
        for name, group in reference_components(ids_by_name, edges).items()
    ]


def test_repost_groups_match_reference(spark, data_dir):
    expected = expected_reposts(read_table_records(data_dir, "staged_postings"))
    assert_same_rows(sightings.repost_groups(spark, data_dir), expected)


def test_company_name_groups_match_reference(spark, data_dir):
    expected = expected_companies(read_table_records(data_dir, "staged_postings"))
    assert_same_rows(sightings.company_name_groups(spark, data_dir), expected)


def test_long_repost_chain_within_company_forms_one_group(spark, as_if_large):
    rows = [
        sighting(job_titles=f"Job {i}", qualifications=f"text {i + offset}")
        for i in range(400)
        for offset in (0, 1)
    ]
    grouped_df = entities.group_reposts(table(spark, STAGING, rows))
    assert (
        collect_sorted_rows(grouped_df, "group_title", "group_size")
        == [("Job 0", 400)] * 400
    )


def test_fuzzy_matching_allows_one_edit_at_any_position_in_long_names_only(spark):
    long_name = "abcdefghij" * 40
    names = [
        "abcdefg",
        "abcdefgh",
        "xabcdefgh",
        "abcdefghx",
        "abcdefxh",
        "bacdefgh",
        "PTabcdefgh",
    ]
    names += [long_name, long_name[:-1], long_name[:-2] + "yz"]
    rows = [sighting(ingest_id, company=name) for ingest_id, name in enumerate(names)]
    grouped_df = entities.group_company_names(table(spark, STAGING, rows))
    assert_same_rows(grouped_df, expected_companies(rows))
    assert (
        sorted(size for (size,) in collect_sorted_rows(grouped_df, "group_size"))
        == [1] * 4 + [2] * 2 + [4] * 4
    )


GRAPHS = {
    "path": [(node, node + 1) for node in range(3000)],
    "star_and_loop": [(5000, node) for node in range(3000)] + [(-1, -1)],
    "random": list(
        zip(*(random.Random(seed).choices(range(3000), k=1800) for seed in (1, 2)))
    ),
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_merge_across_tasks_and_batches(
    spark, as_if_large, monkeypatch, shape
):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 100)
    edges = GRAPHS[shape]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(table(spark, "a INT, b INT", edges))
    ):
        nodes_by_component[component].add(node)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert all(
        nodes == expected[component] for component, nodes in nodes_by_component.items()
    )
    assert sum(map(len, nodes_by_component.values())) == len(expected)
