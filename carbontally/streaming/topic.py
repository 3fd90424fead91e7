"""Streaming consumers that monitor the topic rather than compute emission totals."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from carbontally.functions.clock import DAY, epoch_micros
from carbontally.functions.numbers import floor_div
from carbontally.operators.messages import (
    decode,
    filter_from_ingest,
    compute_minute_rates,
)
from carbontally.operators.offsets import at_or_after_offsets, collect_group_offsets
from carbontally.operators.reconcile import WRITE_DELAY, with_match_flag
from carbontally.schemas import (
    LONG,
    MESSAGE_KEY,
    READING_KEY,
    DOUBLE,
    TIMESTAMP_NTZ,
    schema,
)
from carbontally.sources.files import SharedPath
from carbontally.sources.keyed import UpsertTable
from carbontally.sources.portions import (
    AppendTable,
    DateIndexedTable,
    BatchId,
    collect_distinct_days,
)
from carbontally.sources.versions import VersionedDirectory
from carbontally.streaming.batches import start_foreach_batch

_log = logging.getLogger(__name__)

_RATES_SCHEMA = schema(
    partition_id=LONG,
    minute_start=TIMESTAMP_NTZ,
    messages=LONG,
    invalid=LONG,
    payload_bytes=LONG,
)
_STORED_READINGS_SCHEMA = schema(
    organization_id=LONG, emission_value=DOUBLE, micros=LONG
)
_UNMATCHED_MESSAGES_SCHEMA = schema(
    partition_id=LONG,
    message_offset=LONG,
    organization_id=LONG,
    emission_value=DOUBLE,
    micros=LONG,
)


def tap(
    messages: DataFrame,
    commits: DataFrame,
    log_table: AppendTable,
    state_dir: str | SharedPath,
    group: str = "tap",
    interval: str | None = None,
) -> StreamingQuery:
    """Copy messages unchanged to ``log_table``, starting at a consumer group's committed offsets, and log the counts.

    The starting offsets are saved on the first run. After that, the group's own checkpoint tracks progress.
    """
    pending_messages = filter_pending_messages(messages, commits, state_dir, group)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if log_table.append(batch_df, batch_id):
            _log.info(
                "%s passed %d messages",
                batch_id,
                log_table.read_portions(batch_id).count(),
            )

    return start_foreach_batch(
        pending_messages,
        group,
        state_dir,
        write_batch,
        [log_table],
        interval,
        cache=False,
    )


def filter_pending_messages(
    messages: DataFrame, commits: DataFrame, state_dir: str | SharedPath, group: str
) -> DataFrame:
    """Return messages at or after the group's committed offsets as of its first run with this ``state_dir``."""
    offsets_dir = VersionedDirectory(
        messages.sparkSession,
        SharedPath(messages.sparkSession, state_dir) / f"{group}-start",
    )
    if not offsets_dir.current():
        offsets_json = json.dumps(list(collect_group_offsets(commits, group).items()))
        offsets_dir.publish(
            lambda staging_dir: (staging_dir / "positions.json").write_text(
                offsets_json
            )
        )
    return messages.filter(
        at_or_after_offsets(
            dict(json.loads((offsets_dir.current() / "positions.json").read_text()))
        )
    )


def print_messages(
    messages: DataFrame, state_dir: str | SharedPath, interval: str | None = None
) -> StreamingQuery:
    """Print each message as an untruncated JSON line, for manually verifying a connection.

    Lines are fetched one partition at a time, so a large batch is slow but needs no extra memory. All output
    goes through a single process; use :func:`tap` for production volumes.
    """

    def print_batch(batch_df: DataFrame, _: BatchId) -> None:
        for (line,) in batch_df.select(to_json(struct("*"))).toLocalIterator():
            print(line)

    return start_foreach_batch(
        messages, "console", state_dir, print_batch, [], interval, cache=False
    )


def open_rate_table(spark: SparkSession, path: str | SharedPath) -> UpsertTable:
    """Open the output table of :func:`start_rates_stream`."""
    return UpsertTable(spark, path, _RATES_SCHEMA, ["partition_id", "minute_start"])


def start_rates_stream(
    messages: DataFrame,
    rate_table: UpsertTable,
    state_dir: str | SharedPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of messages, invalid messages and payload bytes per partition and minute.

    There is no watermark, so a late message still updates its minute. State size grows with elapsed time and
    partition count, not with message volume.
    """
    return start_foreach_batch(
        compute_minute_rates(decode(messages)),
        "rates",
        state_dir,
        rate_table.apply,
        [rate_table],
        interval,
        stateful=True,
    )


def open_unmatched_message_table(
    spark: SparkSession, path: str | SharedPath
) -> UpsertTable:
    """Open the output table of :func:`start_dual_write_monitor`; ``micros`` is the append time in epoch microseconds."""
    return UpsertTable(spark, path, _UNMATCHED_MESSAGES_SCHEMA, MESSAGE_KEY)


def start_dual_write_monitor(
    messages: DataFrame,
    emissions: DataFrame,
    unmatched_table: UpsertTable,
    state_dir: str | SharedPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of messages published by ingest that have no matching raw reading.

    A stream-stream outer join would require a watermark and drop late rows. Instead, an unmatched message is
    recorded immediately and deleted when its reading arrives, however late. Readings seen so far are stored
    in a date-indexed table, and each micro-batch reads only the days that its messages can match.
    """
    spark = messages.sparkSession
    micros = col("micros")
    is_message = col("is_message")
    reading_table = DateIndexedTable(
        spark,
        SharedPath(spark, state_dir) / "dual_writes-seen",
        _STORED_READINGS_SCHEMA,
        floor_div(micros, DAY),
    )
    candidate_days = explode(
        array(reading_table.day, floor_div(micros + WRITE_DELAY, DAY))
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        reading_table.append(batch_df.filter(~is_message), batch_id)
        if unmatched_table.has(batch_id):
            return
        new_messages = batch_df.filter(is_message).select(
            *_UNMATCHED_MESSAGES_SCHEMA.names
        )
        new_readings = reading_table.read_portions(batch_id)
        candidate_readings = reading_table.rows_on(
            collect_distinct_days(new_messages, candidate_days)
        )
        changes = with_match_flag(
            new_messages, micros, candidate_readings, MESSAGE_KEY
        ).filter(~col("matched"))
        if unmatched_table.exists():
            min_micros, max_micros = (
                lit(bound).cast("long")
                for bound in new_readings.agg(F.min(micros), F.max(micros)).first()
            )
            unmatched_messages = unmatched_table.read(
                micros.between(min_micros - WRITE_DELAY, max_micros)
            )
            changes = changes.unionByName(
                with_match_flag(
                    unmatched_messages, micros, new_readings, MESSAGE_KEY
                ).filter("matched")
            )
        unmatched_table.apply(changes, batch_id, live=~col("matched"))

    published_messages = (
        filter_from_ingest(decode(messages))
        .withColumn("micros", epoch_micros("appended_at"))
        .select(*_UNMATCHED_MESSAGES_SCHEMA.names)
    )
    readings = emissions.select(
        *READING_KEY,
        epoch_micros("recorded_at").alias("micros"),
        lit(False).alias("is_message"),
    )
    combined_stream = published_messages.withColumn(
        "is_message", lit(True)
    ).unionByName(readings, allowMissingColumns=True)
    return start_foreach_batch(
        combined_stream,
        "dual_writes",
        state_dir,
        write_batch,
        [unmatched_table, reading_table],
        interval,
    )
