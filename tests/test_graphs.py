"""Tests for fuzzy name matching and connected components against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from carbontally.operators.graphs import connected_components
from carbontally.operators.names import find_duplicate_groups
from carbontally.plans.register import duplicate_organizations
from carbontally.schemas import LONG, ORGANIZATIONS, schema
from carbontally.sources.dataset import read_table
from tests.awkward import NOON
from tests.support import create_df, collect_sorted_tuples


def compute_reference_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def is_within_one_edit(shorter, longer):
    if len(shorter) > len(longer):
        shorter, longer = longer, shorter
    first_mismatch = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        longer[first_mismatch + 1 :]
        == shorter[first_mismatch + (len(shorter) == len(longer)) :]
        and len(longer) - len(shorter) <= 1
    )


def compute_expected_groups(names):
    normalized = {
        org_id: re.sub(" +", " ", name.lower()).strip(" ") for org_id, name in names
    }
    named_ids = [org_id for org_id in normalized if normalized[org_id]]
    edges = [
        (left, right)
        for left, right in combinations(named_ids, 2)
        if is_within_one_edit(normalized[left], normalized[right])
    ]
    group_ids = compute_reference_components(normalized, edges)
    group_sizes = Counter(group_ids.values())
    return sorted(
        (org_id, group_ids[org_id], group_sizes[group_ids[org_id]])
        for org_id in normalized
    )


def test_duplicate_groups_match_reference_on_synthetic_names(spark, no_broadcast):
    rng = random.Random(3)
    names = [
        "",
        " ",
        "  ",
        "a",
        "b",
        "\t",
        "ΟΔΟΣ  Nord ",
        "οδος nord",
        "İzmir Un",
        "i̇zmir un",
    ]
    names += ["x😀y", "x😁y", "xy", "swap", "sawp"]
    names += ["".join(rng.choices("abc", k=rng.randint(6, 8))) for _ in range(250)]
    for length in [63, 64, 65, 128, 129, 4095, 4096, 4097, 5000]:
        for edit_position in [0, 1, 62, 63, 64, length // 2, length - 1, length]:
            name = "".join(rng.choices("defghijk", k=length))
            prefix = name[:edit_position]
            suffix = name[edit_position:]
            inserted, num_deleted = rng.choice([("z", 0), ("z", 1), ("", 1), ("zz", 1)])
            names += [name, prefix + inserted + suffix[num_deleted:]]
    rng.shuffle(names)
    rows = [(i - 50, name, NOON) for i, name in enumerate(names)]
    assert collect_sorted_tuples(
        find_duplicate_groups(create_df(spark, rows, ORGANIZATIONS))
    ) == compute_expected_groups([row[:2] for row in rows])


def test_duplicate_groups_match_reference_on_organizations_table(spark, medium_dir):
    names = collect_sorted_tuples(
        read_table(spark, medium_dir, "organizations"),
        "organization_id",
        "organization_name",
    )
    assert collect_sorted_tuples(
        duplicate_organizations(spark, medium_dir)
    ) == compute_expected_groups(names)


def test_many_exact_and_near_duplicates_form_one_group(spark, no_broadcast):
    names = ["Acme"] * 3000 + [f"Acm{chr(0x4E00 + i)}" for i in range(3000)]
    groups_df = find_duplicate_groups(
        create_df(
            spark,
            [(org_id, name, NOON) for org_id, name in enumerate(names)],
            ORGANIZATIONS,
        )
    )
    assert collect_sorted_tuples(
        groups_df.select("group_id", "group_size").distinct()
    ) == [(0, 6000)]


def test_connected_components_on_long_path_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, 1001 + leaf) for leaf in range(50)]
        + [(7000, 7001)]
    )
    actual = dict(
        collect_sorted_tuples(
            connected_components(create_df(spark, edges, schema(left=LONG, right=LONG)))
        )
    )
    expected = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == expected.keys()
    assert (
        len({(actual[node], expected[node]) for node in actual})
        == len(set(actual.values()))
        == 3
    )
