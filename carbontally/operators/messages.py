"""Decode topic messages and compute traffic metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    octet_length,
    raise_error,
    sha1,
    unhex,
    when,
    window,
)

from carbontally.functions.clock import (
    SECOND,
    epoch_micros,
    from_epoch_micros,
    month_key,
    month_start,
    parse_iso_millis,
)
from carbontally.functions.coercion import parse_strict_double, parse_strict_int32
from carbontally.operators.ordered import first_n_per_group, lag, with_window_columns
from carbontally.operators.totals import aggregate_by_month
from carbontally.operators.wire import (
    with_pushdown_barrier,
    with_shape,
    with_wire_fields,
)
from carbontally.schemas import REJECTED_MESSAGES
from carbontally.sources.scratch import stored

OK = "ok"
REFUSED = "refused"


def decode(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse payloads, adding ``reason`` and, where it is ``ok``, ``organization_id`` and ``emission_value``.

    Invalid messages get ``bad_json``, ``bad_organization`` or ``bad_value``; with ``strict`` they fail
    the job instead. Zeros, negatives and unregistered ids are valid. Also adds ``has_time``, indicating
    whether the payload has a timestamp, and ``time_text``, its raw text.
    """
    fields = with_wire_fields(messages, "payload").withColumns(
        {
            "_organization": parse_strict_int32(
                col("organization_text"), col("organization_is_number")
            ),
            "_value": parse_strict_double(col("value_text"), col("value_is_number")),
        }
    )
    organization = col("_organization")
    value = col("_value")
    rejection_reason = (
        when(~col("is_object"), "bad_json")
        .when(organization.isNull(), "bad_organization")
        .when(value.isNull(), "bad_value")
    )
    is_valid = organization.isNotNull() & value.isNotNull()
    if strict:
        validation_error = raise_error(
            concat_ws(": ", lit("invalid message"), rejection_reason, "payload")
        )
        is_valid = when(is_valid, True).otherwise(validation_error)
    decoded = with_pushdown_barrier(
        fields,
        reason=when(is_valid, OK).otherwise(rejection_reason),
        organization_id=when(is_valid, organization),
        emission_value=when(is_valid, value),
        _has_time=col("has_time"),
    )
    has_time = col("_has_time").alias("has_time")
    return decoded.select(
        *messages.columns,
        "reason",
        "organization_id",
        "emission_value",
        has_time,
        "time_text",
    )


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the messages that contain a valid reading."""
    return decoded.filter(col("reason") == OK)


def filter_rejected(decoded: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return rejected messages with their payload, reason and any ``extra_cols``."""
    return decoded.filter(col("reason") != OK).select(
        *REJECTED_MESSAGES.names, *extra_cols
    )


def without_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out valid payloads and drop raw time fields for caching or storage; only quarantine needs payloads."""
    return decoded.withColumn(
        "payload", when(col("reason") != OK, col("payload"))
    ).drop("has_time", "time_text")


def filter_from_ingest(decoded: DataFrame) -> DataFrame:
    """Return valid messages from ingest, the only producer that sends no timestamp."""
    return filter_valid(decoded).filter(~col("has_time"))


def payload_time() -> Column:
    """Parse a decoded message's payload timestamp, returning null if it is missing or malformed."""
    return parse_iso_millis("time_text")


def event_time() -> Column:
    """Return a decoded message's payload timestamp, falling back to its append time."""
    return coalesce(payload_time(), col("appended_at"))


def aggregate_monthly_totals(
    decoded: DataFrame,
    time_col: Column | str = "appended_at",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum valid readings by organization, month of ``time_col`` and any ``extra_keys``.

    ``late_messages`` counts messages appended after the month they are booked to.
    """
    readings = filter_valid(decoded).withColumn("_booked_month", month_start(time_col))
    return aggregate_by_month(
        readings,
        "_booked_month",
        ["organization_id", *extra_keys],
        F.sum("emission_value").alias("total_emissions"),
        count("*").alias("messages"),
        count_if(month_start("appended_at") > col("_booked_month")).alias(
            "late_messages"
        ),
    )


def apply_organization_allowlist(
    decoded: DataFrame, allowed_ids: Sequence[int]
) -> DataFrame:
    """Mark valid messages as ``refused`` if their organization is not in ``allowed_ids``."""
    is_refused = (col("reason") == OK) & ~col("organization_id").isin(list(allowed_ids))
    return decoded.withColumn(
        "reason", when(is_refused, REFUSED).otherwise(col("reason"))
    )


def find_misbooked_months(decoded: DataFrame) -> DataFrame:
    """Aggregate readings whose append month differs from their event month, per organization and month pair."""
    readings = filter_valid(decoded).withColumns(
        {"booked": month_start("appended_at"), "event": month_start(payload_time())}
    )
    return (
        readings.filter(col("booked") != col("event"))
        .groupBy("organization_id", "booked", "event")
        .agg(
            count("*").alias("messages"),
            F.sum("emission_value").alias("total_emissions"),
        )
        .select(
            "organization_id",
            month_key("booked").alias("booked_month"),
            month_key("event").alias("event_month"),
            "messages",
            "total_emissions",
        )
    )


def split_totals_by_source(decoded: DataFrame) -> DataFrame:
    """Split each monthly total into messages that came through ingest and messages that bypassed it."""
    bypassed_ingest = col("has_time")
    value = col("emission_value")
    return aggregate_by_month(
        filter_valid(decoded),
        "appended_at",
        ["organization_id"],
        count_if(~bypassed_ingest).alias("route_messages"),
        F.sum(when(bypassed_ingest, 0.0).otherwise(value)).alias("route_total"),
        count_if(bypassed_ingest).alias("bypass_messages"),
        F.sum(when(bypassed_ingest, value).otherwise(0.0)).alias("bypass_total"),
    )


def estimate_redelivered_totals(
    decoded: DataFrame, window_micros: int = 10 * SECOND
) -> DataFrame:
    """Estimate how much duplicates from producer retries added to each monthly total.

    Messages have no id, so a valid one counts as a duplicate if its partition received the same payload at most
    ``window_micros`` earlier. Payloads are compared by SHA-1 to avoid shuffling large values.
    """
    messages = filter_valid(decoded).select(
        "partition_id",
        "message_offset",
        unhex(sha1("payload")).alias("content"),
        epoch_micros("appended_at").alias("micros"),
        "organization_id",
        "emission_value",
    )
    order_by = ["micros", "message_offset"]
    with_previous = with_window_columns(
        stored(messages), ["partition_id", "content"], order_by, last=lag("micros")
    )
    return aggregate_by_month(
        with_previous.filter(col("micros") - col("last") <= window_micros),
        from_epoch_micros("micros"),
        ["organization_id"],
        count("*").alias("messages"),
        F.sum("emission_value").alias("total_emissions"),
    )


def find_heavy_hitters(decoded: DataFrame, k: int = 100) -> DataFrame:
    """Find organizations that sent at least ``1 / k`` of a month's valid messages, using exact counts.

    At most ``k`` organizations can qualify per month, so only the top ``k`` are joined to the monthly totals.
    """
    counts = aggregate_by_month(
        filter_valid(decoded),
        "appended_at",
        ["organization_id"],
        count("*").alias("messages"),
    )
    monthly_totals = counts.groupBy("month_key").agg(
        F.sum("messages").alias("month_messages")
    )
    top_k = first_n_per_group(
        counts, ["month_key"], [desc("messages"), "organization_id"], k, "place"
    )
    return (
        top_k.join(monthly_totals, "month_key")
        .filter(col("messages") * k >= col("month_messages"))
        .select("month_key", "organization_id", "messages", "month_messages")
    )


def summarize_payload_shapes(messages: DataFrame) -> DataFrame:
    """Count messages per payload shape (keys and types), with the first and last append times."""
    return (
        with_shape(messages, "payload")
        .groupBy("shape")
        .agg(
            count("*").alias("messages"),
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_at"),
        )
    )


def compute_minute_rates(decoded: DataFrame) -> DataFrame:
    """Count messages, invalid messages and payload bytes per partition and minute, for batch or streaming input."""
    minute = window("appended_at", "1 minute")
    return (
        decoded.groupBy("partition_id", minute)
        .agg(
            count("*").alias("messages"),
            count_if(col("reason") != OK).alias("invalid"),
            F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
        )
        .select(
            "partition_id",
            col("window.start").alias("minute_start"),
            "messages",
            "invalid",
            "payload_bytes",
        )
    )
