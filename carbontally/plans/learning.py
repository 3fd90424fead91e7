"""Queries that fit a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbontally.models import anomalies, forecast, habits
from carbontally.sources.dataset import read_table
from carbontally.sources.scratch import resolve_output_dir


def forecast_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    month_key: str = "2024-09",
) -> DataFrame:
    """Forecast each organization's total for a month that is held out from training."""
    totals = read_table(spark, data_dir, "stored_totals")
    return forecast.forecast_month(
        totals, month_key, resolve_output_dir(spark, out, "forecast")
    )


def cluster_reporting_habits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster organizations by hourly reporting profile, to plan capacity and batch windows."""
    return habits.cluster_hourly_profiles(
        read_table(spark, data_dir, "emissions"),
        resolve_output_dir(spark, out, "habits"),
    )


def anomalous_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored total against its organization's level, trend and seasonality."""
    return anomalies.anomalous_months(read_table(spark, data_dir, "stored_totals"))
