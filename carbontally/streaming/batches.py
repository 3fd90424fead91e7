"""Run streams with ``foreachBatch``, tagging each write to a sink with a sequential output batch ID."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carbontally.sources.files import SharedPath
from carbontally.sources.portions import BatchSink, BatchId, require_uncommitted_batch
from carbontally.sources.row_ranges import BATCH_PART_COLUMN


def trigger(interval: str | None) -> dict:
    """Return trigger options: ``processingTime`` for an interval such as ``"10 seconds"``, else ``availableNow``."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def run_until_idle(*queries: StreamingQuery) -> None:
    """Wait for the queries to process all available data, then stop them all, even if one fails."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def coalesce_if_single_partition(batch_df: DataFrame) -> DataFrame:
    """Coalesce a batch that already has one partition, so Spark knows it can aggregate without a shuffle."""
    return batch_df.coalesce(1) if batch_df.rdd.getNumPartitions() == 1 else batch_df


class _BatchNumberTracker:
    """Assigns output batch numbers: one per micro-batch, unless a ``<micro_batch_id>-<count>`` marker reserves more."""

    def __init__(self, marker_dir: SharedPath):
        self._notes = marker_dir
        self._counts = dict(map(int, name.split("-")) for name in marker_dir.children())

    def first(self, micro_batch_id: int) -> int:
        return micro_batch_id + sum(
            count - 1
            for other_id, count in self._counts.items()
            if other_id < micro_batch_id
        )

    def claim(self, micro_batch_id: int, count: int) -> range:
        """Reserve and return a micro-batch's output batch numbers before any of its parts is written."""
        if micro_batch_id not in self._counts and count > 1:
            (self._notes / f"{micro_batch_id}-{count}").write_text("")
            self._counts[micro_batch_id] = count
        if self._counts.get(micro_batch_id, 1) != count:
            raise ValueError(
                f"batch {micro_batch_id} was begun in {self._counts[micro_batch_id]} parts; resume with the same source"
            )
        return range(self.first(micro_batch_id), self.first(micro_batch_id) + count)


def start_foreach_batch(
    stream_df: DataFrame,
    name: str,
    state_dir: str | SharedPath,
    write_fn: Callable[[DataFrame, BatchId], None],
    sinks: Sequence[BatchSink],
    interval: str | None = None,
    stateful: bool = False,
    cache: bool = True,
    write_parts_fn: Callable[[DataFrame, Sequence[BatchId]], None] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_fn`` for each micro-batch.

    A micro-batch replayed after a restart has the same rows and the same ``BatchId``, which lets sinks
    skip it. The checkpoint location is ``<state_dir>/<name>``, and ``interval`` is passed to :func:`trigger`. Set
    ``stateful`` if ``stream_df`` aggregates or deduplicates, and disable ``cache`` if ``write_fn`` reads its batch
    only once. Multi-part micro-batches, as produced by ``readers.stream_rows``, are passed to ``write_parts_fn``
    instead, with one ``BatchId`` per part.
    """
    checkpoint_dir = SharedPath(stream_df.sparkSession, state_dir) / name
    started_ids = [
        int(filename)
        for filename in (checkpoint_dir / "offsets").children()
        if filename.isdigit()
    ]
    tracker = _BatchNumberTracker(checkpoint_dir / "portions")
    has_parts = write_parts_fn and BATCH_PART_COLUMN in stream_df.columns
    require_uncommitted_batch(
        sinks,
        BatchId(name, tracker.first(max(started_ids, default=-1) + 1)),
        checkpoint_dir,
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if cache or stateful:
            # This only affects the stream's own session. Compressing a batch would take as long as decoding it.
            batch_df.sparkSession.conf.set(
                "spark.sql.inMemoryColumnarStorage.compressed", "false"
            )
            batch_df.persist()
        try:
            if stateful:
                # State is committed only if the batch is fully computed, so materialize it even if all writes are skipped.
                batch_df.count()
            last_part = (
                coalesce_if_single_partition(batch_df)
                .agg(F.max(BATCH_PART_COLUMN))
                .collect()[0][0]
                if has_parts
                else None
            )
            batch_ids = [
                BatchId(name, number)
                for number in tracker.claim(micro_batch_id, (last_part or 0) + 1)
            ]
            if len(batch_ids) > 1:
                write_parts_fn(batch_df, batch_ids)
            else:
                write_fn(batch_df, batch_ids[0])
        finally:
            batch_df.unpersist()

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", str(checkpoint_dir))
        .trigger(**trigger(interval))
        .start()
    )
