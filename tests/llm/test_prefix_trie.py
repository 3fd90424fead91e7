"""Tests for the prefix trie against an in-memory reference implementation. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from carbontally.llm.prefix_trie import build_prefix_trie, with_ending_digests
from carbontally.llm.sparse_table import SparseTable
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_tuples

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()
TURNS = [
    ("user", "hi there"),
    ("user", " a\tb\nc "),
    ("assistant", "hi there"),
    ("", ""),
    ("use", "rhi there"),
]


def build_reference_trie(conversations):
    """Return the conversation IDs for each prefix and the operator's expected output rows."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaf_counts, saved_tokens, rows = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        ids, child_prefixes = members[prefix], children[prefix]
        word_count = (
            len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        )
        leaf_counts[prefix] = sum(leaf_counts[child] for child in child_prefixes) or 1
        saved_tokens[prefix] = (
            sum(saved_tokens[child] for child in child_prefixes)
            + (len(ids) - 1) * word_count
        )
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = members[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(ending_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                len(child_prefixes),
                leaf_counts[prefix],
                saved_tokens[prefix],
                digest,
            )
        )
        if prefix:
            children[prefix[:-1]].add(prefix)
    return members, sorted(rows, key=lambda row: row[:2])


def create_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return turns_df.withColumns(
        {
            name: lit("extra")
            for name in ("depth", "prefix", "tokens", "row", "leg", "content")
        }
    )


def run_prefix_trie(spark, conversations, **options):
    rows = [
        (conv_id, 2 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    conv_ids_df = spark.createDataFrame(zip(conversations), "conv_id bigint")
    return build_prefix_trie(create_turns_df(spark, rows), conv_ids_df, **options)


@pytest.mark.parametrize("size", [1, 2, 7, 64, 100])
def test_sparse_table_matches_linear_scan(size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 8, size)
    thresholds = rng.integers(0, 3, 500)
    first, last = np.sort(rng.integers(0, size, (2, 500)), axis=0)
    table = SparseTable(values)
    assert table.minimum(first, last).tolist() == [
        values[low : high + 1].min() for low, high in zip(first, last)
    ]
    below_threshold = [np.flatnonzero(values < threshold) for threshold in thresholds]
    assert table.run_end(first, thresholds).tolist() == [
        indices[indices >= low].min(initial=size)
        for indices, low in zip(below_threshold, first)
    ]
    assert table.run_start(last, thresholds).tolist() == [
        indices[indices < end].max(initial=-1) + 1
        for indices, end in zip(below_threshold, last)
    ]


@pytest.mark.parametrize(("leg_turns", "block_legs"), [(128, 4096), (3, 7), (1, 1)])
def test_nodes_and_members_match_reference_trie(
    spark, no_broadcast, leg_turns, block_legs
):
    rng = random.Random(1)
    ids = rng.sample(range(-500, 500), 300)
    conversations = {
        conv_id: rng.choices(TURNS, [9, 3, 1, 1, 1], k=rng.randint(0, 9))
        for conv_id in ids[:200]
    }
    conversations |= dict.fromkeys(ids[200:], TURNS + TURNS[:1])
    members, expected = build_reference_trie(conversations)
    trie = run_prefix_trie(
        spark, conversations, leg_turns=leg_turns, block_legs=block_legs
    )
    assert (
        collect_sorted_tuples(with_ending_digests(trie, ids_per_chunk=16), *COLUMNS)
        == expected
    )

    conv_id_by_rank = dict(collect_sorted_tuples(trie.members, "rank", "conv_id"))
    for conv_id, depth, first, last in collect_sorted_tuples(
        trie.nodes, "conv_id", "depth", "first_rank", "last_rank"
    ):
        assert (
            sorted(conv_id_by_rank[rank] for rank in range(first, last + 1))
            == members[tuple(conversations[conv_id][:depth])]
        )


def test_long_conversations_are_split_into_segments(spark):
    turns_df = spark.range(12_000).selectExpr(
        "id % 2 conv_id", "id DIV 2 turn", "'user' role"
    )
    trie = build_prefix_trie(
        turns_df.withColumn(
            "text", expr("IF(turn = 5000, string(conv_id), 'two words')")
        )
    )
    shared_nodes = [
        (0, depth, 2, 2, 2 * (5001 - max(depth, 1))) for depth in range(5001)
    ]
    diverged_nodes = [
        (conv_id, depth, 1, 1, 0) for conv_id in (0, 1) for depth in range(5001, 6001)
    ]
    assert (
        collect_sorted_tuples(
            trie.nodes, "conv_id", "depth", "n_convs", "n_leaves", "saved_tokens"
        )
        == shared_nodes + diverged_nodes
    )


def test_handles_nulls_duplicates_ties_and_empty_input(spark):
    long_text = generate_text(200_000, "long")
    rows = [
        *[(1, 5, "user", long_text), (1, None, None, None)],
        *[(2, -9, "", ""), (2, 0, "user", long_text), (2, 0, "user", long_text)],
        *[
            (3, 0, "user", "a"),
            (3, 0, "user", "b"),
            (4, 0, "user", "b"),
            (4, 0, "user", "a"),
        ],
        (None, 0, "user", "nobody's"),
    ]
    shared_prefix = [("", ""), ("user", long_text)]
    tied_turns = [("user", "a"), ("user", "b")]
    _, expected = build_reference_trie(
        {
            1: shared_prefix,
            2: [*shared_prefix, ("user", long_text)],
            3: tied_turns,
            4: tied_turns,
        }
    )
    assert (
        collect_sorted_tuples(
            with_ending_digests(build_prefix_trie(create_turns_df(spark, rows))),
            *COLUMNS,
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            with_ending_digests(build_prefix_trie(create_turns_df(spark, [])))
        )
        == []
    )


def test_input_is_evaluated_once(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    turns_df = create_turns_df(spark, [(conv_id, 0, *TURNS[0]) for conv_id in range(7)])
    assert (
        build_prefix_trie(
            turns_df.mapInArrow(count_rows, turns_df.schema)
        ).nodes.count()
        == 2
        and rows_evaluated.value == 7
    )
