"""Jobs that publish directly to the topic, bypassing ingest. Each uses a write-ahead log to avoid republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carbontally.functions.clock import format_iso_millis
from carbontally.operators.load import generate_load_events
from carbontally.operators.reconcile import find_unpublished_readings
from carbontally.operators.totals import filter_finite_readings
from carbontally.operators.wire import with_payload
from carbontally.schemas import EMISSIONS, LOAD_RUNS, LONG, STRING, schema
from carbontally.sources.files import SharedPath
from carbontally.sources.portions import WriteAheadLog, BatchId
from carbontally.sources.topics import Topic

_SENT_SCHEMA = schema(emission_id=LONG, payload=STRING)
_SEEDED_RUNS_SCHEMA = schema(LOAD_RUNS, seed=LONG)


def backfill_topic(
    emissions: DataFrame, topic: Topic, wal_path: str | SharedPath
) -> DataFrame:
    """Publish each finite reading with its event time, and return all ids and payloads published so far."""
    path = SharedPath(emissions.sparkSession, wal_path)
    wal = WriteAheadLog(
        path, _SENT_SCHEMA, "emission_id", "backfill", topic.publish, [topic]
    )
    wal.commit_new(
        filter_finite_readings(emissions),
        lambda unsent: with_payload(unsent, format_iso_millis("recorded_at")),
    )
    return wal.read()


def republish_missing(
    emissions: DataFrame, messages: DataFrame, topic: Topic, wal_path: str | SharedPath
) -> DataFrame:
    """Publish raw readings missing from the topic, preserving their month, and return all republished so far."""

    def publish_batch(readings: DataFrame, batch_id: BatchId) -> None:
        topic.publish(
            with_payload(readings.withColumnRenamed("recorded_at", "appended_at")),
            batch_id,
        )

    path = SharedPath(emissions.sparkSession, wal_path)
    wal = WriteAheadLog(
        path, EMISSIONS, "emission_id", "republish", publish_batch, [topic]
    )
    wal.commit_new(find_unpublished_readings(emissions, messages))
    return wal.read()


def publish_load(
    runs: DataFrame, topic: Topic, wal_path: str | SharedPath, seed: int = 0
) -> DataFrame:
    """Publish pending load runs, and return the events of all runs, each generated with its run's original seed."""

    def publish_batch(new_runs: DataFrame, batch_id: BatchId) -> None:
        topic.publish(
            generate_load_events(new_runs, col("seed")).select("payload"), batch_id
        )

    wal = WriteAheadLog(
        SharedPath(runs.sparkSession, wal_path),
        _SEEDED_RUNS_SCHEMA,
        "run_id",
        "load",
        publish_batch,
        [topic],
    )
    wal.commit_new(runs.withColumn("seed", lit(seed).cast("long")))
    return generate_load_events(wal.read(), col("seed"))
