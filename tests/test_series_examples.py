"""Tests for monthly reports against hand-computed results, using rows with ties, zeros and gaps."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import lit
from carbontally.operators.reconcile import topic_against_raw, reconcile_totals_with_raw
from carbontally.schemas import EMISSIONS, ORGANIZATIONS, STORED_TOTALS, TOPIC_MESSAGES
from tests.support import at, create_df, collect_sorted_tuples

INVALID_TOTALS_ROWS = [
    (1, "2024-02", math.nan),
    (1, "2024-13", 7.0),
    (1, "2024-05 ", 7.0),
    (3, "2030-01", math.inf),
]


@pytest.fixture(scope="module")
def totals(spark):
    first_org_rows = [
        (1, "2023-01", -10.0),
        (1, "2023-12", 0.0),
        (1, "2024-01", 30.0),
        (1, "2024-04", 30.0),
    ]
    return create_df(
        spark,
        [
            *first_org_rows,
            (2, "2023-12", -5.0),
            (2, "2024-01", 30.0),
            *INVALID_TOTALS_ROWS,
        ],
        STORED_TOTALS,
    )


@pytest.fixture(scope="module")
def organizations(spark):
    rows = [
        (1, "One", at("2024-01-31 23:59")),
        (3, "Three", at("2024-01-01")),
        (4, "Four", at("2024-03-01")),
    ]
    return create_df(spark, rows, ORGANIZATIONS)


def test_stored_totals_are_reconciled_only_for_months_in_raw_table(spark):
    stored_rows = [
        (1, "2024-01", 10.0005),
        (2, "2024-01", 12.0),
        (3, "2024-01", 8.0),
        (4, "2024-01", 0.0),
        (1, "2020-01", 5.0),
    ]
    raw_rows = [(org_id, org_id, at("2024-01-05"), 10.0) for org_id in (1, 2, 3, 5)] + [
        (9, 1, at("2024-01-20"), 99.0)
    ]
    snapshot_time = lit("2024-01-20").cast("timestamp_ntz")
    result_df = reconcile_totals_with_raw(
        create_df(spark, stored_rows, STORED_TOTALS),
        create_df(spark, raw_rows, EMISSIONS),
        snapshot_time,
    )
    assert collect_sorted_tuples(
        result_df, "organization_id", "difference", "verdict"
    ) == [
        (1, pytest.approx(0.0005), "equal"),
        (2, 2, "too_high"),
        (3, -2, "too_low"),
        (4, 0, "stored_only"),
        (5, -10, "raw_only"),
    ]


def test_topic_and_raw_table_must_match_on_count_and_sum(spark):
    payloads = [
        f'{{"organizationId":{org_id},"value":{value}}}'
        for org_id, value in [(1, 5), (2, 5), (2, 0), (3, 1)]
    ]
    payloads.append('{"organizationId":1,"value":5,"timestamp":null}')
    messages = [
        (0, offset, at("2024-01-10"), payload)
        for offset, payload in enumerate(payloads)
    ] + [(0, 9, at("2024-01-12"), None)]
    raw_rows = [
        (1, 1, at("2024-01-10"), 5.0),
        (2, 2, at("2024-01-11"), 5.0),
        (3, 4, at("2024-01-12"), 2.0),
        (4, 3, at("2024-01-09"), 1.0),
    ]
    result_df = topic_against_raw(
        create_df(spark, messages, TOPIC_MESSAGES),
        create_df(spark, raw_rows, EMISSIONS),
    )
    assert collect_sorted_tuples(result_df.drop("month_key")) == [
        (1, 1, 5, 1, 5, "equal"),
        (2, 2, 5, 1, 5, "differs"),
        (3, 1, 1, 0, 0, "topic_only"),
        (4, 0, 0, 1, 2, "raw_only"),
    ]
