"""Tests that sliding-window totals are complete and are computed without buffering the windows in memory."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from carbontally.functions.clock import HOUR
from carbontally.operators.readings import compute_sliding_totals
from carbontally.schemas import EMISSIONS
from tests.support import at, create_df, get_executed_plan, collect_sorted_tuples

START_TIME = at("1969-12-31")
# Covers readings in the same pane, in adjacent panes, and after gaps just under, equal to and over the window length.
HOUR_OFFSETS = [0, 0, 5, 6, 18, 36, 60, 90, 96, 102, 108, 114, 500]


@pytest.mark.parametrize("steps", [1, 4, 7])
def test_each_reading_is_counted_once_per_window(spark, steps):
    org_hours = [
        (org_id, hour)
        for org_id, hours in [(1, HOUR_OFFSETS), (2, HOUR_OFFSETS[::3])]
        for hour in hours
    ]
    rows = [
        (i, org_id, START_TIME + timedelta(hours=hour), (-2.0) ** i)
        for i, (org_id, hour) in enumerate(org_hours)
    ]
    windows = defaultdict(list)
    for (org_id, hour), (*_, value) in zip(org_hours, rows):
        for pane_offset in range(steps):
            windows[
                org_id, START_TIME + timedelta(hours=6 * (hour // 6 - pane_offset))
            ].append(value)
    non_finite_rows = [(98, 1, START_TIME, math.nan), (99, 3, START_TIME, math.inf)]
    result_df = compute_sliding_totals(
        create_df(spark, rows + non_finite_rows, EMISSIONS), 6 * HOUR, steps
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (*key, len(values), sum(values)) for key, values in windows.items()
    )


def test_no_aggregate_sort_or_shuffle_after_window_generation(spark):
    downstream_plan, generate_node, _ = get_executed_plan(
        compute_sliding_totals(create_df(spark, [(1, 1, START_TIME, 1.0)], EMISSIONS))
    ).partition("Generate")
    assert generate_node and not [
        operator
        for operator in ("Aggregate", "Sort", "Exchange")
        if operator in downstream_plan
    ]
