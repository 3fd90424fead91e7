"""Queries that generate load test traffic and report delivery metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbontally.jobs.publish import publish_load
from carbontally.operators import load
from carbontally.schemas import TOTALS_KEY
from carbontally.sources.dataset import read_table, read_tables
from carbontally.sources.quarantine import Quarantine
from carbontally.sources.scratch import resolve_output_dir
from carbontally.sources.topics import FolderTopic
from carbontally.sources.totals_table import TOTALS_WITH_COUNTS_SCHEMA, TotalsTable
from carbontally.streaming.totals import keep_totals

ERRORS_PER_PAGE = 100


def publish_load_events(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = 0
) -> DataFrame:
    """Publish random readings for each load run, bypassing validation and the raw table."""
    output_dir = resolve_output_dir(spark, out, "load")
    runs = read_table(spark, data_dir, "load_runs")
    return publish_load(
        runs, FolderTopic(spark, output_dir / "topic"), output_dir / "journal", seed
    )


def load_test_totals(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = 0
) -> DataFrame:
    """Run the load test: publish the load runs to a topic, consume it, and return what they added to each total."""
    output_dir = resolve_output_dir(spark, out, "load-test")
    topic = FolderTopic(spark, output_dir / "topic")
    totals = TotalsTable(spark, output_dir / "totals", TOTALS_WITH_COUNTS_SCHEMA)
    publish_load(
        read_table(spark, data_dir, "load_runs"), topic, output_dir / "journal", seed
    )
    quarantine = Quarantine(spark, output_dir / "quarantine")
    keep_totals(
        topic.stream(), totals, quarantine, output_dir / "state", "event"
    ).awaitTermination()
    return totals.read().select(*TOTALS_KEY, "messages", "total_emissions")


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's successes, failures, start and end times, throughput and error messages."""
    return load.summarize_deliveries(
        *read_tables(spark, data_dir, "load_runs", "send_log")
    )


def delivery_summary_pages(
    spark: SparkSession, data_dir: str, page_size: int = ERRORS_PER_PAGE
) -> DataFrame:
    """Summarize each run with paginated error messages, to support any number of errors per run."""
    return load.summarize_deliveries(
        *read_tables(spark, data_dir, "load_runs", "send_log"), page_size
    )


def delivery_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative counts and throughput after every 1,000 sends."""
    return load.compute_delivery_progress(
        *read_tables(spark, data_dir, "load_runs", "send_log")
    )


def delivery_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed sends and affected runs per error message."""
    return load.summarize_delivery_errors(read_table(spark, data_dir, "send_log"))


def delivery_outages(
    spark: SparkSession, data_dir: str, least_failures: int = 2
) -> DataFrame:
    """Find sequences of consecutive failed sends within each run."""
    return load.find_delivery_outages(
        read_table(spark, data_dir, "send_log"), least_failures
    )
