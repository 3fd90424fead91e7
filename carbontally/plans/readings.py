"""Reports on the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbontally.operators import distributions, readings
from carbontally.sources.dataset import read_table
from carbontally.sources.scratch import resolve_output_dir
from carbontally.sources.versions import VersionedDirectory


def _read_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emissions")


def latest_emissions(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the latest readings."""
    return readings.latest(_read_emissions(spark, data_dir), count)


def latest_per_organization(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the latest readings for each organization."""
    return readings.get_latest_per_organization(_read_emissions(spark, data_dir), count)


def per_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per minute over the full history."""
    return readings.count_per_minute(_read_emissions(spark, data_dir))


def recent_minutes(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the ingest rate as reading counts for the most recent non-empty minutes."""
    return readings.get_recent_minutes(_read_emissions(spark, data_dir), count)


def suspected_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely client retries: readings that repeat the same organization and value within ten seconds."""
    return readings.find_suspected_retries(_read_emissions(spark, data_dir))


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of readings, stratified by organization, with sampling weights."""
    return readings.draw_audit_sample(_read_emissions(spark, data_dir), size, seed)


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each organization's readings, such as values sent in the wrong unit."""
    return distributions.find_outlier_readings(_read_emissions(spark, data_dir))


def value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of reading values per organization and year."""
    return distributions.value_percentiles(_read_emissions(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each month's readings."""
    return distributions.approx_value_quantiles(_read_emissions(spark, data_dir))


def approx_active_organizations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the number of active organizations per day, month and year from stored daily sketches."""
    sketches = distributions.build_daily_sketches(_read_emissions(spark, data_dir))
    stored_sketches = VersionedDirectory(
        spark, resolve_output_dir(spark, out, "sketches")
    ).publish_rows(sketches)
    return distributions.estimate_active_organizations(stored_sketches)
