"""Reconcile the topic, the raw table and the totals, which are not guaranteed to be consistent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, explode, lit, when

from carbontally.functions.clock import SECOND, epoch_micros
from carbontally.functions.numbers import floor_div, is_finite
from carbontally.operators.joins import lookup_join
from carbontally.operators.messages import decode, filter_from_ingest
from carbontally.operators.totals import (
    aggregate_by_month,
    filter_finite_readings,
    monthly_totals,
)
from carbontally.schemas import EMISSIONS, READING_KEY, TOTALS_KEY
from carbontally.sources.scratch import stored

TOLERANCE = 0.001
# Maximum delay between ingest publishing a reading and storing it.
WRITE_DELAY = 5 * SECOND


def filter_to_topic_span(emissions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the finite readings within the time range that the topic still retains.

    The bounds are collected first, so they are pushed down to the scan as literals and whole files are skipped.
    """
    bounds = messages.agg(
        F.min("appended_at").cast("string"), F.max("appended_at").cast("string")
    ).first()
    start, end = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    return filter_finite_readings(emissions).filter(
        col("recorded_at").between(start, end)
    )


def topic_against_raw(messages: DataFrame, emissions: DataFrame) -> DataFrame:
    """Compare counts and sums of ingest's messages and raw readings per organization and month, adding ``verdict``."""

    def tag_source(rows: DataFrame, time_col: str, in_topic: bool) -> DataFrame:
        return rows.select(
            *READING_KEY, col(time_col).alias("time"), lit(in_topic).alias("in_topic")
        )

    in_topic = col("in_topic")
    value = col("emission_value")
    topic = tag_source(filter_from_ingest(decode(messages)), "appended_at", True)
    raw = tag_source(filter_to_topic_span(emissions, messages), "recorded_at", False)
    comparison = aggregate_by_month(
        topic.unionByName(raw),
        "time",
        ["organization_id"],
        count_if(in_topic).alias("messages"),
        F.sum(when(in_topic, value).otherwise(0.0)).alias("topic_total"),
        count_if(~in_topic).alias("readings"),
        F.sum(when(in_topic, 0.0).otherwise(value)).alias("raw_total"),
    )
    totals_match = F.abs(col("topic_total") - col("raw_total")) <= TOLERANCE
    verdict = (
        when(col("readings") == 0, "topic_only")
        .when(col("messages") == 0, "raw_only")
        .when((col("messages") == col("readings")) & totals_match, "equal")
        .otherwise("differs")
    )
    return comparison.withColumn("verdict", verdict)


def reconcile_totals_with_raw(
    totals: DataFrame, emissions: DataFrame, snapshot_time: Column
) -> DataFrame:
    """Compare a snapshot of the totals with the readings recorded before it, for months that have such readings."""
    recomputed = monthly_totals(emissions.filter(col("recorded_at") < snapshot_time))
    raw = stored(
        recomputed.select(*TOTALS_KEY, col("total_emissions").alias("raw_total"))
    )
    finite_totals = totals.filter(is_finite("total_emissions")).withColumnRenamed(
        "total_emissions", "stored_total"
    )
    comparable = lookup_join(
        finite_totals,
        raw.select("month_key").distinct(),
        ["month_key"],
        "left_semi",
        TOTALS_KEY,
    )
    stored_total = col("stored_total")
    raw_total = col("raw_total")
    difference = col("difference")
    verdict = (
        when(raw_total.isNull(), "stored_only")
        .when(stored_total.isNull(), "raw_only")
        .when(F.abs(difference) <= TOLERANCE, "equal")
        .when(difference > 0, "too_high")
        .otherwise("too_low")
    )
    return (
        comparable.join(raw, TOTALS_KEY, "full")
        .withColumn(
            "difference",
            coalesce(stored_total, lit(0.0)) - coalesce(raw_total, lit(0.0)),
        )
        .withColumn("verdict", verdict)
    )


def with_match_flag(
    rows: DataFrame, earliest: Column, candidates: DataFrame, row_id: list[str]
) -> DataFrame:
    """Add ``matched``: whether ``candidates`` has the same reading within ``WRITE_DELAY`` after ``earliest``.

    ``earliest`` and the candidates' ``micros`` are in epoch microseconds. The interval is one time bucket long,
    so it covers the end of one bucket and the start of the next. Only the last candidate in the first bucket and
    the first candidate in the second matter, so a burst of identical readings never causes join fan-out.
    """
    bucket = col("slot")
    micros = col("micros")
    start = col("_start")
    candidate_bucket = floor_div(micros, WRITE_DELAY)
    bucket_bounds = (
        candidates.select(
            *READING_KEY,
            micros,
            explode(array(candidate_bucket, candidate_bucket - 1)).alias("slot"),
        )
        .groupBy(*READING_KEY, bucket)
        .agg(
            F.max(when(bucket == candidate_bucket, micros)).alias("last_here"),
            F.min(when(bucket != candidate_bucket, micros)).alias("first_after"),
        )
    )
    bucketed = rows.withColumn("_start", earliest).withColumn(
        "slot", floor_div(start, WRITE_DELAY)
    )
    joined = lookup_join(
        bucketed, bucket_bounds, [*READING_KEY, "slot"], "left", row_id
    )
    matched = (col("last_here") >= start) | (col("first_after") <= start + WRITE_DELAY)
    return joined.select(*rows.columns, coalesce(matched, lit(False)).alias("matched"))


def find_unpublished_readings(emissions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the raw readings in the topic's time range for which ingest published no message."""
    published = filter_from_ingest(decode(messages)).select(
        *READING_KEY, epoch_micros("appended_at").alias("micros")
    )
    earliest = epoch_micros("recorded_at") - WRITE_DELAY
    flagged = with_match_flag(
        filter_to_topic_span(emissions, messages), earliest, published, ["emission_id"]
    )
    return flagged.filter(~col("matched")).select(*EMISSIONS.names)
