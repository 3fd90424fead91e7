"""Group each organization's readings into upload sessions separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from carbontally.functions.clock import MINUTE, duration, time_bucket
from carbontally.operators.totals import filter_finite_readings
from carbontally.schemas import LONG, DOUBLE, TIMESTAMP_NTZ, schema

SESSION_GAP = 30 * MINUTE
SESSIONS = schema(
    organization_id=LONG,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    readings=LONG,
    total_emissions=DOUBLE,
)


def build_partial_sessions(emissions: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Pre-aggregate readings per time bucket of length ``gap``, within which they always share a session.

    This leaves at most one row per organization and bucket, regardless of volume.
    """
    return (
        filter_finite_readings(emissions)
        .groupBy("organization_id", time_bucket("recorded_at", gap))
        .agg(
            F.min("recorded_at").alias("session_start"),
            F.max("recorded_at").alias("session_end"),
            count("*").alias("readings"),
            F.sum("emission_value").alias("total_emissions"),
        )
        .select(*SESSIONS.names)
    )


def merge_sessions(partial_sessions: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge partial and existing sessions that overlap or are at most ``gap`` microseconds apart."""
    window = Window.partitionBy("organization_id").orderBy("session_start")
    merge_cutoff = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + duration(gap)
    return (
        partial_sessions.withColumn(
            "opens", coalesce(col("session_start") > merge_cutoff, lit(True))
        )
        .withColumn("session", count_if("opens").over(window))
        .groupBy("organization_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("readings").alias("readings"),
            F.sum("total_emissions").alias("total_emissions"),
        )
        .select(*SESSIONS.names)
    )


def find_merge_candidates(
    sessions: DataFrame, partial_sessions: DataFrame, gap: int = SESSION_GAP
) -> DataFrame:
    """Return the sessions within ``gap`` of the time range of their organization's new partial sessions."""
    time_ranges = partial_sessions.groupBy("organization_id").agg(
        (F.min("session_start") - duration(gap)).alias("since"),
        (F.max("session_end") + duration(gap)).alias("until"),
    )
    overlaps_range = (col("session_end") >= col("since")) & (
        col("session_start") <= col("until")
    )
    return (
        sessions.join(time_ranges, "organization_id")
        .filter(overlaps_range)
        .select(*SESSIONS.names)
    )
