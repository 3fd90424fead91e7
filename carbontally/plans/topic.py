"""Queries for topic contents, missing messages and consumer progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from carbontally.functions.clock import month_key
from carbontally.jobs import publish
from carbontally.operators import messages, offsets, reconcile
from carbontally.sources.dataset import read_table, read_tables
from carbontally.sources.scratch import resolve_output_dir, stored
from carbontally.sources.topics import FolderTopic
from carbontally.sources.versions import VersionedDirectory


def _read_decoded_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    return messages.decode(read_table(spark, data_dir, "topic_messages"), strict)


def decode_messages(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Decode each message into a typed reading with its booking month, or quarantine it with a reason.

    With ``strict``, an invalid message fails the query instead.
    """
    decoded = stored(
        messages.without_valid_payloads(_read_decoded_messages(spark, data_dir, strict))
    )
    VersionedDirectory(
        spark, resolve_output_dir(spark, out, "decode") / "quarantine"
    ).publish_rows(messages.filter_rejected(decoded))
    booking_month = when(col("reason") == messages.OK, month_key("appended_at")).alias(
        "month_key"
    )
    return decoded.select(
        "partition_id",
        "message_offset",
        "reason",
        "organization_id",
        "emission_value",
        booking_month,
    )


def payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payload schemas (keys and types) with message counts and first and last seen times."""
    return messages.summarize_payload_shapes(
        read_table(spark, data_dir, "topic_messages")
    )


def misbooked_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emissions whose booking month differs from their event month."""
    return messages.find_misbooked_months(_read_decoded_messages(spark, data_dir))


def load_traffic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each monthly total into traffic that came through ingest and traffic that bypassed it."""
    return messages.split_totals_by_source(_read_decoded_messages(spark, data_dir))


def redelivered_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much duplicates from producer retries added to each monthly total."""
    return messages.estimate_redelivered_totals(_read_decoded_messages(spark, data_dir))


def heavy_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: organizations that send at least 1% of a month's messages."""
    return messages.find_heavy_hitters(_read_decoded_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic's retained messages."""
    return offsets.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag, in unread messages, per consumer group and partition."""
    return offsets.compute_consumer_lag(
        *read_tables(spark, data_dir, "topic_messages", "consumer_commits")
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer group offset rewinds and count the messages reprocessed after each."""
    return offsets.find_consumer_rewinds(
        *read_tables(spark, data_dir, "topic_messages", "consumer_commits")
    )


def consume_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute append-to-commit latency per consumer group and day."""
    return offsets.compute_consume_latency(
        *read_tables(spark, data_dir, "topic_messages", "consumer_commits")
    )


def reconcile_topic_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two ingest outputs, the topic and the raw table, per organization and month."""
    return reconcile.topic_against_raw(
        *read_tables(spark, data_dir, "topic_messages", "emissions")
    )


def publish_emissions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill a topic from the raw table, one message per reading with its event time."""
    output_dir = resolve_output_dir(spark, out, "backfill")
    emissions = read_table(spark, data_dir, "emissions")
    return publish.backfill_topic(
        emissions, FolderTopic(spark, output_dir / "topic"), output_dir / "journal"
    )


def republish_missing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the raw readings that never reached the topic."""
    output_dir = resolve_output_dir(spark, out, "republish")
    return publish.republish_missing(
        read_table(spark, data_dir, "emissions"),
        read_table(spark, data_dir, "topic_messages"),
        FolderTopic(spark, output_dir / "topic"),
        output_dir / "journal",
    )
