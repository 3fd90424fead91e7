"""Tests for license detection on synthetic documents with injected notices."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from carbontally.llm import licenses, queries, queries_sql
from carbontally.llm.license_templates import NOTICES, Template
from carbontally.llm.licenses import find_license_spans, scan_licenses
from tests.llm.corpus import (
    assert_leading_columns_match_sql,
    documents,
    replace_every_nth_word,
    write_corpus_with_edge_cases,
    generate_text,
)
from tests.support import get_executed_plan, collect_sorted_tuples

MIT_LICENSE_TEXT = max(
    (notice.text for notice in NOTICES if notice.label == "mit"), key=len
)
MIT_LICENSE_WORDS = re.findall(r"\w+", MIT_LICENSE_TEXT)


def test_base_license_positions_match_reference_sql(spark, medium_dir, tmp_path):
    extra_texts = [
        "CC BY",
        "cc by cc-by_CC\x00by cc cc by by",
        "...all\n\nRIGHTS---reserved all rights, all rights reserved",
        "écc by cc byé cc\u00a0by general public licenses ALL RİGHTS RESERVED cc2 by",
        f"{generate_text(30_000, 'far')} General Public License",
    ]
    data_dir = write_corpus_with_edge_cases(medium_dir, tmp_path, *extra_texts)
    labels_df = queries.license_labels(spark, data_dir)
    assert_leading_columns_match_sql(
        labels_df, queries_sql.BASE_LICENSE_POSITIONS, data_dir
    )
    for base_labels, labels, score in collect_sorted_tuples(
        labels_df, "base_labels", "labels", "score"
    ):
        assert set(filter(None, base_labels.split(","))) <= set(
            labels.split(",")
        ) and score == (1.0 if labels else 0.0)


def test_edited_notices_are_merged_across_diagonals_and_verified(spark, no_broadcast):
    num_words = len(MIT_LICENSE_WORDS)
    variants = [
        MIT_LICENSE_TEXT,
        " ".join(
            [
                *MIT_LICENSE_WORDS[:8],
                "really",
                "truly",
                *MIT_LICENSE_WORDS[8:18],
                *MIT_LICENSE_WORDS[19:],
            ]
        ),
        replace_every_nth_word(" ".join(MIT_LICENSE_WORDS), 7),
        f"{MIT_LICENSE_TEXT} {MIT_LICENSE_TEXT}",
        " ".join(MIT_LICENSE_WORDS[: num_words // 2]),
        " ".join(MIT_LICENSE_WORDS[::-1]),
    ]
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(50, doc_id)} {text} {generate_text(50, -doc_id)}")
            for doc_id, text in enumerate(variants)
        ],
    )
    assert collect_sorted_tuples(find_license_spans(docs).drop("base")) == [
        (0, "mit", 50, 50 + num_words, 1.0),
        (1, "mit", 50, 51 + num_words, pytest.approx(1 - 3 / (num_words + 1))),
        (2, "mit", 50, 50 + num_words, pytest.approx(1 - num_words // 7 / num_words)),
        (3, "mit", 50, 50 + num_words, 1.0),
        (3, "mit", 50 + num_words, 50 + 2 * num_words, 1.0),
    ]


def test_matches_notice_across_any_gap_allowed_by_min_score(spark):
    num_words = len(MIT_LICENSE_WORDS)
    variants = [
        [*MIT_LICENSE_WORDS[:14], *["filler"] * gap, *MIT_LICENSE_WORDS[14:]]
        for gap in (5, 12, 13)
    ]
    variants += [
        MIT_LICENSE_WORDS[:10] + MIT_LICENSE_WORDS[18:],
        MIT_LICENSE_WORDS + MIT_LICENSE_WORDS[-9:],
        MIT_LICENSE_WORDS * 2,
    ]
    docs = documents(
        spark,
        [
            (doc_id, " ".join([generate_text(50, 1), *variant, generate_text(50, 2)]))
            for doc_id, variant in enumerate(variants)
        ],
    )
    spans = collect_sorted_tuples(find_license_spans(docs).drop("label", "base"))
    assert spans == [
        (0, 50, 55 + num_words, pytest.approx(num_words / (num_words + 5))),
        (1, 50, 62 + num_words, pytest.approx(num_words / (num_words + 12))),
        (3, 50, 42 + num_words, pytest.approx(1 - 8 / num_words)),
        (4, 50, 50 + num_words, 1.0),
        (5, 50, 50 + num_words, 1.0),
        (5, 50 + num_words, 50 + 2 * num_words, 1.0),
    ]
    lenient_spans = collect_sorted_tuples(
        find_license_spans(docs.where("doc_id IN (2, 5)"), min_score=0.45).drop(
            "label", "base"
        )
    )
    assert lenient_spans == [
        (2, 50, 63 + num_words, pytest.approx(num_words / (num_words + 13))),
        *spans[-2:],
    ]


def test_handles_edge_case_rows_and_custom_templates(spark):
    notice = "Under CC BY-SA. All rights reserved"
    docs = documents(
        spark, [(None, notice), (1, notice), (1, notice), (1, "copyleft"), (2, None)]
    )
    match_fields = (7, 2, 1, 4, "cc-by,reserved", "cc-by,cc-by-sa,reserved", 1.0)
    no_match_fields = (0, None, None, "", "", 0.0)
    assert collect_sorted_tuples(scan_licenses(docs)) == [
        (None, *match_fields),
        (1, 1, *no_match_fields),
        (1, *match_fields),
        (1, *match_fields),
        (2, 0, *no_match_fields),
    ]
    assert collect_sorted_tuples(
        find_license_spans(docs, [Template("own", "Copyleft")])
    ) == [(1, "own", False, 0, 1, 1.0)]
    assert collect_sorted_tuples(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(docs, [Template("none", "...")])


def test_no_python_runs_on_the_executors(spark, small_dir):
    with mock.patch.object(licenses, "stored", lambda df: df):
        plan = get_executed_plan(queries.license_labels(spark, small_dir))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)
