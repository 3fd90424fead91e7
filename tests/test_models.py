"""Tests that evaluate the ML models on held-out data and on data with injected patterns."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from carbontally.models import forecast
from carbontally.models.anomalies import anomalous_months
from carbontally.models.habits import cluster_hourly_profiles
from carbontally.plans import learning
from carbontally.schemas import EMISSIONS, STORED_TOTALS
from carbontally.sources.dataset import read_table
from tests.support import at, create_df, collect_sorted_tuples


def compute_mean_absolute_log_error(rows, column):
    return fmean(
        abs(math.log1p(max(row[column], 0)) - math.log1p(max(row["actual"], 0)))
        for row in rows
    )


def test_forecast_beats_last_total_baseline_on_held_out_month(
    spark, medium_dir, tmp_path
):
    rows = learning.forecast_monthly_totals(spark, medium_dir, str(tmp_path)).collect()
    labeled_rows = [row for row in rows if row.actual is not None]
    assert len(labeled_rows) >= 100 and all(
        0 <= row.forecast < math.inf for row in rows
    )
    assert compute_mean_absolute_log_error(
        labeled_rows, "forecast"
    ) <= 0.95 * compute_mean_absolute_log_error(labeled_rows, "last_total")

    (version_dir,) = tmp_path.glob("version=*")
    assert LinearRegressionModel.load(str(version_dir / "model")).numFeatures == len(
        forecast.FEATURES
    )
    assert json.loads((version_dir / "errors.json").read_text()) == {
        "organizations": len(labeled_rows),
        "forecast_error": pytest.approx(
            compute_mean_absolute_log_error(labeled_rows, "forecast")
        ),
        "baseline_error": pytest.approx(
            compute_mean_absolute_log_error(labeled_rows, "last_total")
        ),
    }


def test_forecast_avoids_data_leakage_and_handles_edge_case_totals(
    spark, awkward_dir, tmp_path
):
    totals_df = read_table(spark, awkward_dir, "stored_totals")
    perturbed_total = when(col("month_key") >= "2024-09", 1e9).otherwise(
        col("total_emissions")
    )
    original, perturbed = (
        dict(
            collect_sorted_tuples(
                forecast.forecast_month(df, "2024-09", str(tmp_path)),
                "organization_id",
                "forecast",
            )
        )
        for df in (totals_df, totals_df.withColumn("total_emissions", perturbed_total))
    )
    assert original == pytest.approx(perturbed, rel=1e-9) and all(
        0 <= total < math.inf for total in original.values()
    )


def test_forecast_without_history_carries_level_forward(spark, tmp_path):
    totals_df = create_df(
        spark,
        [(1, "2024-08", 50.0), (2, "2024-08", -4.0), (3, "2024-07", 9.0)],
        STORED_TOTALS,
    )
    actual = collect_sorted_tuples(
        forecast.forecast_month(totals_df, "2024-09", str(tmp_path))
    )
    assert actual == [(1, 50.0, None, pytest.approx(50.0)), (2, -4.0, None, 0.0)]


def check_clusters(emissions_df, assignments):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for org_id, recorded_at in collect_sorted_tuples(
        emissions_df, "organization_id", "recorded_at"
    ):
        hourly_counts[org_id][recorded_at.hour] += 1
    eligible_ids = sorted(
        org_id for org_id in hourly_counts if hourly_counts[org_id].sum() >= 20
    )
    assert [row[:2] for row in assignments] == [
        (org_id, hourly_counts[org_id].sum()) for org_id in eligible_ids
    ]

    counts = np.array([hourly_counts[org_id] for org_id in eligible_ids])
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def compute_centroid_distances(labels):
        centroids = {
            label: profiles[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_dist = np.linalg.norm(
            profiles - np.array([centroids[label] for label in labels]), axis=1
        )
        return assigned_dist, np.min(
            [
                np.linalg.norm(profiles - centroid, axis=1)
                for centroid in centroids.values()
            ],
            axis=0,
        )

    labels = np.array([row[2] for row in assignments])
    assigned_dist, nearest_dist = compute_centroid_distances(labels)
    baseline_dist, _ = compute_centroid_distances(
        counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    assert set(labels) <= {0, 1, 2, 3}
    assert [row[3] for row in assignments] == pytest.approx(assigned_dist, abs=1e-9)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    assert (assigned_dist**2).sum() <= (baseline_dist**2).sum() + 1e-9
    return labels


def test_clusters_converge_and_are_no_worse_than_time_of_day_baseline(
    spark, medium_dir, tmp_path
):
    assignments = collect_sorted_tuples(
        learning.cluster_reporting_habits(spark, medium_dir, str(tmp_path))
    )
    check_clusters(read_table(spark, medium_dir, "emissions"), assignments)
    centers = json.loads(next(tmp_path.glob("version=*/centers.json")).read_text())
    assert [sum(center) for center in centers.values()] == pytest.approx([1.0] * 4)


@pytest.mark.parametrize("habits", [1, 4])
def test_clusters_separate_hourly_profiles_within_one_six_hour_block(
    spark, tmp_path, habits
):
    rows = [
        (
            org_id * 100 + i,
            org_id,
            at("2018-11-04") + timedelta(hours=org_id % habits),
            math.nan,
        )
        for org_id in range(12)
        for i in range(19 if org_id == 11 else 20)
    ]
    emissions_df = create_df(spark, rows, EMISSIONS)
    assert (
        len(
            set(
                check_clusters(
                    emissions_df,
                    collect_sorted_tuples(
                        cluster_hourly_profiles(emissions_df, str(tmp_path))
                    ),
                )
            )
        )
        == habits
    )


def test_detects_injected_replays_and_load_test_traffic(spark):
    rng, rows, expected = random.Random(5), [], {}
    for org_id in range(150):
        level = rng.uniform(3, 14)
        growth = rng.uniform(-0.03, 0.03)
        amplitude = rng.uniform(0, 0.5)
        phase = rng.random() * 6
        anomalies = dict(
            zip(
                rng.sample(range(44), 3),
                [("doubled", 2), ("doubled", 2), ("inflated", 15)],
            )
        )
        for month in range(46):
            month_key = f"{2021 + month // 12}-{month % 12 + 1:02d}"
            seasonality = amplitude * math.sin(month * math.pi / 6 + phase)
            total = math.exp(level + growth * month + seasonality + rng.gauss(0, 0.06))
            verdict, factor = anomalies.get(
                month, ("normal", 0.3 if month == 45 else 1)
            )
            if rng.random() > 0.1:
                rows.append((org_id, month_key, total * factor))
                expected[org_id, month_key] = verdict
    unscorable_rows = [(0, "2020-01", 0.0), (0, "2020-02", -5.0), (900, "2024-01", 7.0)]
    invalid_rows = [(0, "2020-03", math.nan), (0, "never", 1.0)]

    scored_df = anomalous_months(
        create_df(spark, rows + unscorable_rows + invalid_rows, STORED_TOTALS)
    )
    actual = {
        (org_id, month_key): verdict
        for org_id, month_key, verdict in collect_sorted_tuples(
            scored_df, "organization_id", "month_key", "verdict"
        )
    }
    assert {key: actual[key] for key in actual.keys() - expected.keys()} == {
        row[:2]: "unscored" for row in unscorable_rows
    }
    for verdict, min_recall in [
        ("doubled", 0.95),
        ("inflated", 0.95),
        ("normal", 0.99),
    ]:
        assert (
            fmean(
                actual[key] == verdict for key in expected if expected[key] == verdict
            )
            >= min_recall
        )


def test_few_stored_totals_are_flagged(spark, medium_dir):
    verdict_counts = dict(
        learning.anomalous_months(spark, medium_dir)
        .groupBy("verdict")
        .count()
        .collect()
    )
    assert (
        0
        < verdict_counts["doubled"] + verdict_counts["inflated"]
        < 0.05 * (verdict_counts["normal"] + verdict_counts["undecidable"])
    )


def test_anomalies_injected_into_stored_totals_are_detected_or_marked_undecidable(
    spark, data_root
):
    hash_bucket = pmod(xxhash64("organization_id", "month_key"), lit(100))
    factor = when(hash_bucket == 0, 2).when(hash_bucket == 1, 10).otherwise(1)
    totals_df = read_table(spark, str(data_root / "sf0.1"), "stored_totals")
    scored_df = anomalous_months(
        totals_df.withColumn("total_emissions", col("total_emissions") * factor)
    )
    rows = collect_sorted_tuples(
        scored_df.filter("verdict <> 'unscored' AND month_key < '2024-10'"),
        factor,
        "decidable",
        "verdict",
    )

    def compute_verdict_rate(verdicts, injected_factor, only_decidable=False):
        return fmean(
            verdict in verdicts
            for row_factor, decidable, verdict in rows
            if row_factor == injected_factor and decidable >= only_decidable
        )

    assert (
        compute_verdict_rate(["doubled"], 2, only_decidable=True) > 0.5
        and compute_verdict_rate(["normal"], 2) < 0.08
    )
    assert (
        compute_verdict_rate(["inflated"], 10) > 0.7
        and compute_verdict_rate(["doubled", "inflated"], 1) < 0.015
    )
