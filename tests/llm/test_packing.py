"""Tests for splitting documents into pieces and packing them into sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from carbontally.llm import queries
from carbontally.llm.bin_search import best_fit_decreasing, improve_packing
from carbontally.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from carbontally.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    WORD_FILE,
    documents,
    write_corpus_with_edge_cases,
    encode_with_reference_tokenizer,
    generate_text,
    read_texts_by_id,
)
from tests.support import collect_sorted_tuples


def run_packing(lengths, capacity):
    initial_bins = best_fit_decreasing(lengths, capacity)
    bins = improve_packing(initial_bins, lengths, capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < sum(lengths[item] for item in items) <= capacity for items in bins)
    return len(initial_bins), len(bins)


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_local_search_uses_one_fewer_bin_than_best_fit():
    assert run_packing([4, 4, 3, 3, 3, 3], 10) == (3, 2)
    assert run_packing([5, 4, 4, 3, 2, 2], 10) == (3, 2)


@pytest.mark.parametrize(
    ("low", "high"), [(800, 2000), (400, 1500), (1, 4096), (1366, 1400), (1, 3)]
)
def test_local_search_never_adds_bins_and_halves_waste_for_medium_lengths(low, high):
    rng = random.Random(low)
    lengths = [rng.randint(low, high) for _ in range(1500)]
    bins_before, bins_after = run_packing(lengths, 4096)
    assert bins_after <= bins_before
    if low in (400, 800):
        lower_bound = sum(lengths) / 4096
        assert bins_after - lower_bound < (bins_before - lower_bound) / 2


def test_pieces_match_reference_tokenizer_and_fill_sequences(
    spark, medium_dir, tmp_path
):
    data_dir = write_corpus_with_edge_cases(
        medium_dir, tmp_path, "a " * 4095, "a " * 4096
    )
    texts, expected = dict(sorted(read_texts_by_id(data_dir).items())), []
    for doc_id, ids in zip(
        texts, encode_with_reference_tokenizer(WORD_FILE, texts.values())
    ):
        ids = np.array([*ids, 1], "<u4")
        pieces = (
            (start, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        )
        expected += [
            (doc_id, start // 4096, start, len(piece), zlib.crc32(piece))
            for start, piece in pieces
        ]
    packed_df = queries.packed_pieces(spark, data_dir)
    assert collect_sorted_tuples(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        validate_and_count_sequences(packed_df, 4096)
        <= sum(row[3] for row in expected) // 4096 + 2
    )


def test_sequences_preserve_tokens_of_null_and_duplicate_rows_across_groups(
    spark, no_broadcast
):
    rows = [(doc_id, generate_text(doc_id % 40, doc_id)) for doc_id in range(300)] + [
        (None, None),
        (5, "twice"),
        (5, "twice"),
    ] * 2
    pieces_df = split_into_pieces(
        documents(spark, rows), Tokenizer.load(WORD_FILE), capacity=32
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", pieces_df.start), capacity=32, group_size=100
    )
    assert (
        packed_df.select("sequence_id")
        .selectExpr("shiftright(sequence_id, 32)")
        .distinct()
        .count()
        > 3
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 32)
    for sequence_id, offset, length, ids in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length", "ids"
    ):
        assert sequences[sequence_id].ids[4 * offset : 4 * (offset + length)] == ids
    expected = sorted(
        token
        for ids in encode_with_reference_tokenizer(
            WORD_FILE, [text for _, text in rows]
        )
        for token in [*ids, 1]
    )
    assert (
        sorted(np.frombuffer(b"".join(row.ids for row in sequences.values()), "<u4"))
        == expected
    )


def test_skewed_doc_ids_are_balanced_across_groups(spark):
    pieces_df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 7, id) AS doc_id", "0 AS piece", "id % 30 + 1 AS length"
    )
    packed_df = pack_pieces(pieces_df, capacity=32, group_size=300)
    group_sizes = collect_sorted_tuples(
        packed_df.selectExpr("shiftright(sequence_id, 32) AS group")
        .groupBy("group")
        .count(),
        "count",
    )
    assert sum(size for (size,) in group_sizes) == 3000 and max(group_sizes) < (400,)


def test_empty_input_produces_no_pieces(spark):
    assert (
        collect_sorted_tuples(
            pack_pieces(
                split_into_pieces(documents(spark, []), Tokenizer.load(WORD_FILE))
            )
        )
        == []
    )


def compute_optimal_bin_count(lengths, capacity):
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin fill) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        transitions = (
            (best[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, fill + size) if fill + size <= capacity else (n + 1, size)
                for (n, fill), size in transitions
            )
        )
    return best[-1][0]


def test_packing_is_near_optimal_for_small_inputs():
    rng = random.Random(6)
    cases = [[rng.randint(15, 55) for _ in range(10)] for _ in range(300)]
    excess_bins = [
        np.subtract(run_packing(lengths, 100), compute_optimal_bin_count(lengths, 100))
        for lengths in cases
    ]
    best_fit_excess, search_excess = np.sum(excess_bins, axis=0)
    assert (
        np.min(excess_bins) == 0
        and np.max(excess_bins) <= 1
        and search_excess <= best_fit_excess / 3
    )


def test_packing_preserves_input_columns_that_collide_with_internal_names(spark):
    extra_columns = dict.fromkeys(["_row", "_group", "____row"], lit("mine"))
    pieces_df = (
        spark.range(5)
        .selectExpr("id doc_id", "0 piece", "id + 1 length")
        .withColumns(extra_columns)
    )
    assert collect_sorted_tuples(
        pack_pieces(pieces_df, 8).drop("sequence_id", "offset")
    ) == collect_sorted_tuples(pieces_df)
