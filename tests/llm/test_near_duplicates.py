"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from carbontally.llm import near_duplicates, queries, queries_sql
from carbontally.llm.components import smallest_reachable
from carbontally.llm.near_duplicates import deduplicate_documents, near_duplicate_groups
from carbontally.llm.sketches import shingle_sets, minhash_signatures
from tests.llm.corpus import (
    assert_leading_columns_match_sql,
    documents,
    replace_every_nth_word,
    write_corpus_with_edge_cases,
    generate_text,
    words,
)
from tests.support import collect_sorted_tuples


def generate_similarity_edge_cases() -> list[str]:
    """Generate a transitive chain, near-threshold variants, texts sharing a passage, and threshold boundary pairs."""
    rng = random.Random(2)
    chain_words = words(400, "chain")
    passage = generate_text(60, "passage")
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    variants = []
    for i in range(150):
        tokens = words(100, "family")
        for position in rng.sample(range(100), rng.randint(1, 5)):
            tokens[position] = f"new{i % 40}"
        variants.append(" ".join(tokens))
    shared_passage_texts = [
        f"{passage} {generate_text(rng.randint(5, 25), i)}" for i in range(100)
    ]
    at_threshold = words(104, "at")
    below_threshold = words(104, "below")
    boundary_texts = [
        " ".join(at_threshold),
        " ".join(at_threshold[:79]),
        " ".join(below_threshold),
        " ".join(below_threshold[:78]),
    ]
    return [
        *chain,
        *variants,
        *shared_passage_texts,
        *boundary_texts,
        "ONE two\nthree  four",
        "É",
        "é",
        "two one",
    ]


@pytest.mark.parametrize("size", [6, 40, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    texts = []
    for pair_id in range(300):
        unique_words = [f"{pair_id}w{position}" for position in range(size * 4 // 3)]
        texts += [" ".join(unique_words[:size]), " ".join(unique_words[-size:])]
    signatures = minhash_signatures(*shingle_sets(pa.array(texts), 1), 128)
    intersection_size = 2 * size - size * 4 // 3
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        intersection_size / (size * 4 // 3), abs=0.015
    )


def test_groups_match_brute_force(spark, medium_dir, tmp_path):
    data_dir = write_corpus_with_edge_cases(
        medium_dir, tmp_path, *generate_similarity_edge_cases()
    )
    assert_leading_columns_match_sql(
        queries.near_duplicates(spark, data_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        data_dir,
    )


def test_exact_pass_finds_pairs_missed_by_star_edges(
    spark, no_broadcast, small_dir, tmp_path
):
    data_dir = write_corpus_with_edge_cases(
        small_dir, tmp_path, *generate_similarity_edge_cases()
    )
    star_edges = near_duplicates._star_edges
    with mock.patch.object(
        near_duplicates, "_star_edges", lambda *args: star_edges(*args).limit(0)
    ):
        assert_leading_columns_match_sql(
            queries.near_duplicates(spark, data_dir),
            queries_sql.NEAR_DUPLICATE_GROUPS,
            data_dir,
        )


def test_candidate_count_is_linear_in_document_count(spark):
    template = generate_text(200, "template")
    passage = generate_text(60, "passage")
    texts = [template] * 1000 + [
        replace_every_nth_word(template, 101 + i % 90, i) for i in range(1000)
    ]
    texts += [f"{passage} {generate_text(15, i)}" for i in range(1000)]
    candidate_counts = []
    verify_edges = near_duplicates._confirmed

    def verify_edges_spy(edges, *args):
        candidate_counts.append(edges.count())
        return verify_edges(edges, *args)

    with mock.patch.object(near_duplicates, "_confirmed", verify_edges_spy):
        groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(groups_df, "component_id") == [(0,)] * 2000 + [
        (doc_id,) for doc_id in range(2000, 3000)
    ]
    assert sum(candidate_counts) < 5 * len(texts)


def generate_template_variants(num_variants: int) -> list[str]:
    """Generate variants of one template with six edits each, so most pairs fall just below the similarity threshold."""
    rng, variants = random.Random(7), []
    for i in range(num_variants):
        tokens = words(200, "template")
        for position in rng.sample(range(200), 6):
            tokens[position] = f"new{i}x{position}"
        variants.append(" ".join(tokens))
    return variants


def test_near_threshold_variants_yield_few_candidates_and_no_duplicate_comparisons(
    spark,
):
    texts = generate_template_variants(600)
    compared_pairs = []
    join_row_counts = []
    verify_edges = near_duplicates._confirmed
    prefix_join = near_duplicates._meetings

    def verify_edges_spy(edges, *args):
        compared_pairs.extend(map(frozenset, collect_sorted_tuples(edges)))
        return verify_edges(edges, *args)

    def prefix_join_spy(*args):
        pairs_df = prefix_join(*args)
        join_row_counts.append(pairs_df.count())
        return pairs_df

    with mock.patch.multiple(
        near_duplicates, _confirmed=verify_edges_spy, _meetings=prefix_join_spy
    ):
        groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert (
        len(set(compared_pairs)) == len(compared_pairs) < 10 * len(texts)
        and join_row_counts[0] < len(texts) ** 2 / 2
    )

    shingles = [
        set(zip(*[text.split()[offset:] for offset in range(5)])) for text in texts
    ]
    components = list(range(len(texts)))
    for left, right in combinations(components, 2):
        if 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            min_id, max_id = sorted([components[left], components[right]])
            components = [
                min_id if component == max_id else component for component in components
            ]
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == list(
        enumerate(components)
    )


@pytest.mark.parametrize("links_per_task", [300, 10_000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    path = random.Random(1).sample(range(-200, 300), 500)
    edges = [
        *zip(path, path[1:]),
        *[(5000, leaf) for leaf in range(1000, 1700)],
        (9000, 9001),
        (9001, 9000),
        (9002, 9002),
    ]
    expected = {
        **dict.fromkeys(path, -200),
        **dict.fromkeys([5000, *range(1000, 1700)], 1000),
        9000: 9000,
        9001: 9000,
        9002: 9002,
    }
    components_df = smallest_reachable(
        spark.createDataFrame(edges, "one bigint, other bigint"), links_per_task
    )
    assert collect_sorted_tuples(components_df) == sorted(expected.items())


def test_handles_edge_case_rows(spark):
    text_a = generate_text(50, 1)
    text_b = generate_text(50, 2)
    docs = documents(
        spark,
        [
            (None, text_a),
            (1, None),
            (2, ""),
            (3, text_a),
            (3, text_a),
            (4, text_a.upper()),
            (4, text_b),
            (5, text_b),
        ],
    )
    groups_df = near_duplicate_groups(docs)
    assert collect_sorted_tuples(groups_df) == [
        (None, 46, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 46, 3, True),
        (3, 46, 3, True),
        (4, 46, 3, False),
        (4, 46, 3, False),
        (5, 46, 3, False),
    ]
    deduplicated_docs = deduplicate_documents(docs, groups_df)
    assert deduplicated_docs.columns == docs.columns and collect_sorted_tuples(
        deduplicated_docs, "doc_id", "text"
    ) == [
        (None, text_a),
        (1, None),
        (2, ""),
        (3, text_a),
    ]
