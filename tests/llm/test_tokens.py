"""Tests for token encoding, counting and storage against the reference tokenizer libraries."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest

from carbontally.llm import queries, tokenizer
from carbontally.llm.token_counts import count_tokens
from carbontally.llm.token_files import read_token_files, write_token_files
from carbontally.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    BYTE_FILE,
    EDGE_CASE_TEXTS,
    PIECE_FILE,
    WORD_FILE,
    documents,
    write_corpus_with_edge_cases,
    encode_with_reference_tokenizer,
    generate_text,
    read_texts_by_id,
)
from tests.support import Stop, get_executed_plan, stopping, collect_sorted_tuples

FRAGMENTS = [
    *"aZé9.,!?'<|>_ \t\n\r\x0b\x1c\x00",
    "\u00a0",
    "\u0085",
    "\u2028",
    "\u3000",
    "\u180e",
    "\u0301",
    "à",
    "İ",
    "Σ",
    "я",
    "語",
]
FRAGMENTS += ["'s", "'LL", "  ", "<|endoftext|>", "<|startoftext|>", "Word"]


@pytest.mark.parametrize(
    ("name", "family"),
    [(WORD_FILE, "words"), (BYTE_FILE, "bytes"), (PIECE_FILE, "other")],
)
def test_cached_piece_encoding_matches_full_text_encoding(name, family):
    rng = random.Random(1)
    encoder = Tokenizer.load(name)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    actual = []
    with mock.patch.object(tokenizer, "_REMEMBERED_PIECES", 5000):
        for start in range(0, len(texts), 3000):
            ids, offsets = encoder.encode(
                pa.array(texts)[start : start + 3000], end_id=1
            )
            actual += [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert encoder.family == family and actual == [
        [*ids, 1] for ids in encode_with_reference_tokenizer(name, texts)
    ]


def test_token_counts_match_reference_tokenizer(spark, small_dir, tmp_path):
    data_dir = write_corpus_with_edge_cases(small_dir, tmp_path, " a" * 512, " a" * 513)
    texts = dict(sorted(read_texts_by_id(data_dir).items()))
    counts = map(len, encode_with_reference_tokenizer(BYTE_FILE, texts.values()))
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for (doc_id, text), count in zip(texts.items(), counts)
    ]
    assert (
        collect_sorted_tuples(queries.token_counts(spark, data_dir).drop("cached"))
        == expected
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, no_broadcast, tmp_path
):
    def get_counts_and_cache_size(rows, tokenizer_name=WORD_FILE):
        counts = collect_sorted_tuples(
            count_tokens(
                documents(spark, rows), Tokenizer.load(tokenizer_name), str(tmp_path)
            )
        )
        return counts, sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("tokenizer=*/*.parquet")
        )

    assert get_counts_and_cache_size([]) == ([], 0)
    first_batch = [(1, "red fox"), (2, " red\n fox"), (None, "red"), (3, None), (3, "")]
    assert get_counts_and_cache_size(first_batch) == (
        [
            (None, 3, 1, False),
            (1, 7, 2, False),
            (2, 9, 2, False),
            (3, 0, 0, False),
            (3, 0, 0, False),
        ],
        3,
    )
    assert get_counts_and_cache_size(
        [(5, "red fox"), (5, "red fox"), (6, "a red fox")]
    ) == ([(5, 7, 2, True), (5, 7, 2, True), (6, 9, 3, False)], 4)
    assert get_counts_and_cache_size([(5, "red fox")], PIECE_FILE) == (
        [
            (
                5,
                7,
                len(encode_with_reference_tokenizer(PIECE_FILE, ["red fox"])[0]),
                False,
            )
        ],
        5,
    )


def test_cache_hit_skips_encoding(spark, tmp_path):
    docs_df = documents(spark, [(1, "red fox")])
    encoder = Tokenizer.load(BYTE_FILE)
    count_tokens(docs_df, encoder, str(tmp_path))
    with mock.patch(
        "carbontally.llm.token_counts.per_text", side_effect=AssertionError
    ):
        assert collect_sorted_tuples(
            count_tokens(docs_df, encoder, str(tmp_path)), "n_tokens"
        ) == [(2,)]


def test_token_file_digests_match_reference_tokenizer(spark, small_dir, tmp_path):
    data_dir = write_corpus_with_edge_cases(small_dir, tmp_path)
    texts = dict(sorted(read_texts_by_id(data_dir).items()))
    encoded = [
        np.array([*ids, 1], "<u4")
        for ids in encode_with_reference_tokenizer(WORD_FILE, texts.values())
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for doc_id, offset, ids in zip(texts, offsets, encoded)
    ]
    assert (
        collect_sorted_tuples(queries.token_file_digests(spark, data_dir)) == expected
    )


def test_token_files_are_sorted_striped_and_support_predicate_pushdown(spark, tmp_path):
    rows = [(index * 2, generate_text(60, index)) for index in range(12_000)]
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1500k")
    try:
        write_token_files(
            documents(spark, rows),
            Tokenizer.load(WORD_FILE),
            str(tmp_path / "tokens"),
            stripe_bytes=100_000,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = [orc.ORCFile(file) for file in sorted(tmp_path.glob("tokens/shards/*.orc"))]
    assert (
        len(files) > 1
        and max(file.nstripes for file in files) > 1
        and files[0].row_index_stride == 1000
    )
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == [doc_id for doc_id, _ in rows]

    def look_up_document(doc_id):
        """Return the token IDs of the matching rows and the number of rows scanned."""
        matched_df = read_token_files(spark, str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        ids = [row.ids for row in matched_df.collect()]
        assert f"EqualTo(doc_id,{doc_id})" in get_executed_plan(matched_df)
        plan = matched_df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
        scan = (
            (plan.plan() if plan.nodeName() == "ResultQueryStage" else plan)
            .collectLeaves()
            .head()
        )
        return ids, scan.metrics().apply("numOutputRows").value()

    ids, rows_scanned = look_up_document(9000)
    assert (
        ids == [[*encode_with_reference_tokenizer(WORD_FILE, [rows[4500][1]])[0], 1]]
        and rows_scanned <= 1000
    )
    # Min/max statistics cannot exclude an odd ID between even ones; only the Bloom filter can.
    assert look_up_document(9001) == ([], 0)


def test_write_is_atomic_and_handles_edge_case_rows(spark, tmp_path):
    encoder = Tokenizer.load(WORD_FILE)
    docs_df = documents(spark, [(5, "red fox"), (5, "red fox"), (None, None), (-1, "")])
    with stopping(before_publishing=True), pytest.raises(Stop):
        write_token_files(docs_df, encoder, str(tmp_path / "odd"))
    assert not (tmp_path / "odd").exists()
    write_token_files(docs_df, encoder, str(tmp_path / "odd"))
    assert collect_sorted_tuples(
        read_token_files(spark, str(tmp_path / "odd")).drop("ids")
    ) == [(None, 0, 1), (-1, 1, 1), (5, 2, 3), (5, 5, 3)]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, encoder, str(tmp_path / "odd"))
    write_token_files(documents(spark, []), encoder, str(tmp_path / "none"))
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path / "none"))) == []
