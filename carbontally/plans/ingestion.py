"""Queries that ingest submissions into the topic and the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from carbontally.jobs import flow
from carbontally.jobs.ingest import Ingest
from carbontally.operators import submissions
from carbontally.operators.messages import decode
from carbontally.sources.dataset import read_table, read_tables, stream_table
from carbontally.sources.files import SharedPath
from carbontally.sources.raw_table import RawTable
from carbontally.sources.scratch import resolve_output_dir
from carbontally.sources.topics import FolderTopic
from carbontally.streaming.ingest import start_ingest_stream


def _build_ingest(output_dir: SharedPath, data_dir: str) -> Ingest:
    spark = output_dir.spark
    raw_table = RawTable(spark, output_dir / "emissions").start_from(
        read_table(spark, data_dir, "emissions")
    )
    return Ingest(
        spark,
        output_dir / "ingest",
        FolderTopic(spark, output_dir / "topic"),
        raw_table,
    )


def ingest_submissions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish and store the valid submissions, and return the outcome of every submission."""
    ingest = _build_ingest(resolve_output_dir(spark, out, "ingest"), data_dir)
    ingest.run(*read_tables(spark, data_dir, "submissions", "organizations"))
    return ingest.outcomes()


def ingest_submissions_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the submissions as a stream, and compare published and stored counts and totals per organization."""
    output_dir = resolve_output_dir(spark, out, "ingest-stream")
    ingest = _build_ingest(output_dir, data_dir)
    start_ingest_stream(
        stream_table(spark, data_dir, "submissions"),
        lambda: read_table(spark, data_dir, "organizations"),
        ingest,
        output_dir / "state",
    ).awaitTermination()

    def summarize(readings: DataFrame, prefix: str) -> DataFrame:
        return readings.groupBy("organization_id").agg(
            count("*").alias(f"{prefix}_rows"),
            F.sum("emission_value").alias(f"{prefix}_total"),
        )

    published = summarize(decode(ingest.topic.read()), "published")
    stored = summarize(ingest.raw.read(ingest.name), "stored")
    return published.join(stored, "organization_id", "full")


def submissions_to_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from submissions through topic and totals to monthly emissions per organization."""
    return flow.submissions_to_report(
        read_table(spark, data_dir, "submissions"),
        read_table(spark, data_dir, "organizations"),
        resolve_output_dir(spark, out, "flow"),
    )


def topic_round_trip(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the submissions, consume them from saved offsets, and return each message's position in the topic."""
    tables = read_tables(spark, data_dir, "submissions", "organizations")
    return flow.round_trip(*tables, resolve_output_dir(spark, out, "round-trip"))


def rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of submissions that ingest stores or rejects, by reason."""
    return submissions.rejection_rates(
        *read_tables(spark, data_dir, "submissions", "organizations")
    )


def truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported emissions lost because ingest truncates values to integers."""
    return submissions.truncation_loss(
        *read_tables(spark, data_dir, "submissions", "organizations")
    )
