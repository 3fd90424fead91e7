"""Example-based tests of the business rules, using small inputs with hand-computed results."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from carbontally.functions import clock
from carbontally.functions.numbers import floor_div, rate_per_second
from carbontally.operators.load import compute_delivery_progress
from carbontally.operators.messages import decode
from carbontally.operators.offsets import (
    compute_consume_latency,
    compute_consumer_lag,
    find_consumer_rewinds,
    find_offset_gaps,
)
from carbontally.schemas import (
    CONSUMER_COMMITS,
    LOAD_RUNS,
    ORGANIZATIONS,
    SEND_LOG,
    SUBMISSIONS,
    TOPIC_MESSAGES,
)
from tests.awkward import NOON, DST_GAP_TIMESTAMP
from tests.support import at, create_df, collect_sorted_tuples

# Maps each raw JSON value to the value ingest stores, or None if the submission is rejected.
EXPECTED_INGESTED_VALUES = {
    "100": 100,
    '"100"': 100,
    "12.9": 12,
    '"12abc"': 12,
    "-12.9": -12,
    '" 42"': 42,
    '"+7"': 7,
    "1e3": 1000,
    '"1e3"': 1,
    "12345678.5": 12345678,
    "1e21": 1e21,
    **dict.fromkeys(
        ["0", "0.5", "5e-7", '"0x1A"', "null", "true", '""', "{}", "[7,8]"]
    ),
}


def build_reading_json(org_id, value, payload_time=None):
    timestamp_field = f',"timestamp":"{payload_time}"' if payload_time else ""
    return f'{{"organizationId":{org_id},"value":{value}{timestamp_field}}}'


def test_decode_preserves_zero_and_fractional_values(spark):
    payloads = [
        build_reading_json(1, 0),
        build_reading_json('"2"', '"1.5"'),
        build_reading_json(2.9, 1),
        build_reading_json(4294967297, 1),
        build_reading_json(1, '"NaN"'),
    ]
    decoded_df = decode(
        create_df(
            spark,
            [(0, offset, NOON, payload) for offset, payload in enumerate(payloads)],
            TOPIC_MESSAGES,
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            decoded_df, "message_offset", "reason", "organization_id", "emission_value"
        )
    ] == [
        ("ok", 1, 0.0),
        ("ok", 2, 1.5),
        ("ok", 2, 1.0),
        ("bad_organization", None, None),
        ("bad_value", None, None),
    ]


def test_gaps_lag_and_rewinds_count_only_existing_messages(spark):
    messages_df = create_df(
        spark,
        [(0, offset, NOON, None) for offset in [62, 63, 64, 67, 9000]],
        TOPIC_MESSAGES,
    )
    commit_rows = [
        (0, "totals", 9001, at("2024-11-06")),
        (0, "totals", 64, at("2024-11-07")),
        (5, "idle", 1, NOON),
    ]
    commits_df = create_df(spark, commit_rows, CONSUMER_COMMITS)
    assert collect_sorted_tuples(find_offset_gaps(messages_df)) == [
        (0, 65, 66, 2),
        (0, 68, 8999, 8932),
    ]
    lag_df = compute_consumer_lag(messages_df, commits_df)
    assert collect_sorted_tuples(lag_df) == [
        ("idle", 0, None, 9001, 5, NOON),
        ("totals", 0, 64, 9001, 3, NOON),
    ]
    assert collect_sorted_tuples(find_consumer_rewinds(messages_df, commits_df)) == [
        ("totals", 0, at("2024-11-07"), 9001, 64, 3)
    ]


def test_consume_latency_uses_first_commit_past_message_regardless_of_offset_gap(spark):
    def seconds_after_noon(seconds):
        return NOON + timedelta(seconds=seconds)

    messages_df = create_df(
        spark,
        [(0, offset, NOON, None) for offset in [-(2**63), 0, 1, 2**40, 2**62]],
        TOPIC_MESSAGES,
    )
    commit_rows = [
        (0, "totals", 1, seconds_after_noon(2)),
        (0, "totals", 2**41, seconds_after_noon(10)),
        (0, "totals", 0, seconds_after_noon(30)),
        (1, "idle", 9, NOON),
    ]
    actual = collect_sorted_tuples(
        compute_consume_latency(
            messages_df, create_df(spark, commit_rows, CONSUMER_COMMITS)
        ).drop("appended_day")
    )
    assert actual == [("idle", 0, 5, None, None), ("totals", 4, 1, 6.0, 10.0)]


def test_delivery_progress_deduplicates_send_log_rows(spark):
    later_time = at("2024-11-05 12:00:00.4")
    send_rows = [(1, 0, NOON, True, None)] * 2 + [
        (1, 1000, later_time, True, None),
        (1, 1063, NOON, False, ""),
    ]
    progress_df = compute_delivery_progress(
        create_df(spark, [(1, NOON, None, None)], LOAD_RUNS),
        create_df(spark, send_rows, SEND_LOG),
    )
    assert collect_sorted_tuples(progress_df) == [
        (1, 0, 1, 100_000, 1, 0, None),
        (1, 1, 3, 100_000, 2, 1, 5),
    ]


def test_timestamp_and_division_functions_are_exact(spark):
    timestamp = lit(str(DST_GAP_TIMESTAMP)).cast("timestamp_ntz")
    large_int = 2**62 + 1
    result_df = spark.range(1).select(
        clock.epoch_micros(timestamp).alias("micros"),
        clock.time_bucket_start(
            clock.time_bucket(timestamp, clock.MINUTE), clock.MINUTE
        ).alias("minute"),
        clock.parse_iso_millis(clock.format_iso_millis(timestamp)).alias("millis"),
        clock.format_month_number(
            clock.month_number(clock.month_key(timestamp)) + 2
        ).alias("month"),
        floor_div(lit(-large_int), 2).alias("half"),
        rate_per_second(lit(large_int), lit(3 * clock.SECOND)).alias("rate"),
    )
    minute = at("2018-11-04 00:30")
    millis = at("2018-11-04 00:30:00.120")
    assert collect_sorted_tuples(result_df) == [
        (
            1_541_291_400_120_999,
            minute,
            millis,
            "2019-01",
            -large_int // 2,
            large_int // 3,
        )
    ]
