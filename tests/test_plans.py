"""Tests that report query plans prune unused columns and avoid unnecessary shuffles."""

from __future__ import annotations

import re

import pytest
from carbontally.plans import load, register, topic, totals
from carbontally.sources.dataset import read_tables
from carbontally.sources.totals_table import TotalsTable
from tests.support import get_executed_plan


def get_scan_metadata(df, key):
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [scans.apply(i).metadata().apply(key) for i in range(scans.size())]


def test_topic_time_range_is_pushed_down_to_raw_table_scan(spark, small_dir):
    filters = " ".join(
        get_scan_metadata(
            topic.reconcile_topic_with_raw(spark, small_dir), "PushedFilters"
        )
    )
    assert (
        "GreaterThanOrEqual(recorded_at" in filters
        and "LessThanOrEqual(recorded_at" in filters
    )


def test_month_range_reads_partitioned_source_in_place(spark, small_dir, tmp_path):
    TotalsTable(spark, str(tmp_path / "stored_totals.parquet")).start_from(
        *read_tables(spark, small_dir, "stored_totals")
    )
    result_df = totals.org_month_range(spark, str(tmp_path), str(tmp_path / "out"))
    assert result_df.count() > 0 and not (tmp_path / "out").exists()


def test_decoded_messages_are_not_reparsed(spark, small_dir):
    assert "parseJson" not in get_executed_plan(topic.decode_messages(spark, small_dir))


def test_heavy_organizations_decodes_topic_once(spark, small_dir):
    result_df = topic.heavy_organizations(spark, small_dir)
    result_df.collect()
    assert (
        "ReusedExchange"
        in get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    )
