"""Tests that samples, sketches and generated load events stay within their error bounds."""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import correlation, fmean

import pytest

from carbontally.operators import distributions
from carbontally.operators.load import generate_load_events
from carbontally.operators.readings import draw_audit_sample
from carbontally.plans import load, readings
from carbontally.schemas import EMISSIONS, LOAD_RUNS
from carbontally.sources.dataset import read_table
from tests.awkward import NOON
from tests.support import create_df, read_topic_lines, collect_sorted_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def emissions(spark, data_dir):
    return collect_sorted_tuples(
        read_table(spark, data_dir, "emissions"), *EMISSIONS.names
    )


def test_active_organization_estimates_are_within_five_percent(
    spark, data_dir, emissions
):
    org_ids_by_period = defaultdict(list)
    for _, org_id, recorded_at, _ in emissions:
        for period in (
            f"{recorded_at:%Y-%m-%d}",
            f"{recorded_at:%Y-%m}",
            f"{recorded_at:%Y}",
            "all",
        ):
            org_ids_by_period[period].append(org_id)
    actual = collect_sorted_tuples(
        readings.approx_active_organizations(spark, data_dir)
    )
    assert [row[:2] for row in actual] == sorted(
        (period, len(org_ids)) for period, org_ids in org_ids_by_period.items()
    )
    for period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(org_ids_by_period[period])), rel=0.05, abs=2
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    emissions_df = spark.range(400_000).selectExpr(
        "id % 150000 AS organization_id",
        "timestampadd(DAY, id % 7, TIMESTAMP_NTZ '2024-01-01') AS recorded_at",
    )
    estimates_df = distributions.estimate_active_organizations(
        distributions.build_daily_sketches(emissions_df)
    )
    assert estimates_df.where(
        "period_key = 'all'"
    ).first().organizations == pytest.approx(150_000, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, emissions):
    values_by_month = defaultdict(list)
    for _, _, recorded_at, value in emissions:
        if math.isfinite(value):
            values_by_month[f"{recorded_at:%Y-%m}"].append(value)
    actual = collect_sorted_tuples(readings.approx_value_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (month, pct)
        for month in sorted(values_by_month)
        for pct in (1, 25, 50, 75, 95, 99)
    ]
    for month, percentile, count, estimate in actual:
        sorted_values = sorted(values_by_month[month])
        tolerance = 0.005 * count + 1
        assert (
            count == len(sorted_values)
            and sorted_values[0] <= estimate <= sorted_values[-1]
        )
        min_rank = bisect_left(sorted_values, estimate)
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_audit_sample_is_uniform_weighted_and_deterministic(spark, data_dir, emissions):
    ids_by_org = defaultdict(list)
    for emission_id, org_id, _, _ in emissions:
        ids_by_org[org_id].append(emission_id)
    columns = "organization_id", "draw_no", "emission_id", "weight"
    sample = collect_sorted_tuples(readings.audit_sample(spark, data_dir), *columns)

    sample_sizes = {org_id: min(len(ids), 20) for org_id, ids in ids_by_org.items()}
    assert [row[:2] for row in sample] == [
        (org_id, index + 1)
        for org_id in sorted(sample_sizes)
        for index in range(sample_sizes[org_id])
    ]
    assert [(row[0], row[2]) for row in sample] == sorted(
        {(row[0], row[2]) for row in sample}
    )
    assert all(
        weight == len(ids_by_org[org_id]) / sample_sizes[org_id]
        for org_id, _, _, weight in sample
    )
    relative_ranks = [
        (ids_by_org[org_id].index(sampled_id) + 0.5) / len(ids_by_org[org_id])
        for org_id, _, sampled_id, _ in sample
    ]
    assert fmean(relative_ranks) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(relative_ranks))
    )

    repartitioned_df = read_table(spark, data_dir, "emissions").repartition(
        5, "emission_value"
    )
    assert (
        collect_sorted_tuples(draw_audit_sample(repartitioned_df), *columns) == sample
    )
    assert (
        collect_sorted_tuples(draw_audit_sample(repartitioned_df, seed=1), *columns)
        != sample
    )


def test_load_events_match_run_configuration(spark, data_dir, tmp_path):
    runs_df = read_table(spark, data_dir, "load_runs")
    events = collect_sorted_tuples(
        load.publish_load_events(spark, data_dir, str(tmp_path))
    )
    assert read_topic_lines(tmp_path / "topic") == sorted(event[4] for event in events)
    assert collect_sorted_tuples(generate_load_events(runs_df.repartition(3))) == events

    for run_id, started_at, requested_count, configured_ids in (
        runs_df.toArrow().to_pandas().itertuples(index=False)
    ):
        org_ids = (
            [1, 2, 3]
            if configured_ids is None
            else [int(entry) for entry in configured_ids if not math.isnan(entry)]
        )
        count = (
            (100_000 if math.isnan(requested_count) else max(int(requested_count), 0))
            if org_ids
            else 0
        )
        run_events = [event for event in events if event[0] == run_id]
        assert [event[1] for event in run_events] == list(range(count))
        if not run_events:
            continue
        timestamp = started_at.isoformat(timespec="milliseconds") + "Z"
        for _, _, org_id, value, payload in run_events:
            message = {"organizationId": org_id, "value": value, "timestamp": timestamp}
            assert (
                payload == json.dumps(message, separators=(",", ":"))
                and 0 <= value <= 999
                and org_id in org_ids
            )
        counts_by_org = Counter(event[2] for event in run_events)
        for org_id, weight in Counter(org_ids).items():
            assert counts_by_org[org_id] == pytest.approx(
                count * weight / len(org_ids), abs=3 * math.sqrt(count)
            )
        assert fmean(event[3] for event in run_events) == pytest.approx(
            499.5, abs=2000 / math.sqrt(count)
        )


def test_load_events_round_trip_through_serialization(spark, awkward_dir):
    runs_df = read_table(spark, awkward_dir, "load_runs")
    month_by_run = {
        run_id: f"{started_at:%Y-%m}"
        for run_id, started_at in collect_sorted_tuples(runs_df, "run_id", "started_at")
    }
    values_by_org_month = defaultdict(list)
    for run_id, _, org_id, value, _ in collect_sorted_tuples(
        generate_load_events(runs_df)
    ):
        if org_id < 2**31:
            values_by_org_month[org_id, month_by_run[run_id]].append(value)
    expected = sorted(
        (*key, len(values), sum(values)) for key, values in values_by_org_month.items()
    )
    assert collect_sorted_tuples(load.load_test_totals(spark, awkward_dir)) == expected


def test_load_events_are_uncorrelated_across_runs_and_fields(spark):
    runs_df = create_df(
        spark, [(run_id, NOON, 20_000, [0, 1]) for run_id in range(2)], LOAD_RUNS
    )
    _, _, org_ids, values = zip(
        *collect_sorted_tuples(generate_load_events(runs_df).drop("payload"))
    )
    assert abs(correlation(values[:20000], values[20000:])) < 0.03
    assert abs(correlation(org_ids, values)) < 0.03
