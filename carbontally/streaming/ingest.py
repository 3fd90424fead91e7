"""Streaming ingestion and a streaming load generator."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from carbontally.functions.clock import format_iso_millis, utc_now
from carbontally.jobs.ingest import Ingest
from carbontally.operators.load import (
    DEFAULT_ORGANIZATIONS,
    SENDS_PER_BATCH,
    with_random_reading,
)
from carbontally.operators.wire import with_payload
from carbontally.sources.files import SharedPath
from carbontally.sources.portions import BatchId
from carbontally.sources.topics import Topic
from carbontally.streaming.batches import start_foreach_batch


def start_ingest_stream(
    submissions: DataFrame,
    load_organizations: Callable[[], DataFrame],
    ingest: Ingest,
    state_dir: str | SharedPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of submissions, calling ``load_organizations`` to reload the organizations for every batch.

    Each micro-batch runs the batch ingest job. Deduplication uses the journal rather than the state store,
    so duplicates are detected however late they arrive, and even losing the checkpoint does not duplicate data.
    """

    def write_batch(batch_df: DataFrame, _: BatchId) -> None:
        ingest.run(batch_df, load_organizations())

    return start_foreach_batch(
        submissions, ingest.name, state_dir, write_batch, [], interval, cache=False
    )


def start_load_generator(
    spark: SparkSession,
    topic: Topic,
    state_dir: str | SharedPath,
    interval: str,
    messages_per_batch: int = SENDS_PER_BATCH,
    organization_ids: Sequence[int] = DEFAULT_ORGANIZATIONS,
    seed: int = 0,
) -> StreamingQuery:
    """Publish random readings with the current timestamp until the stream is stopped."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", messages_per_batch)
        .load()
    )
    events = with_random_reading(
        rate_stream, lit(list(organization_ids)), seed, "value"
    )
    messages = with_payload(
        events, format_iso_millis(utc_now()), whole_values=True
    ).select("payload")
    return start_foreach_batch(
        messages,
        "load_stream",
        state_dir,
        topic.publish,
        [topic],
        interval,
        cache=False,
    )
