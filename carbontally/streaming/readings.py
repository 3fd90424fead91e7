"""Streaming queries over raw readings. None uses a watermark, so backdated readings are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from carbontally.functions.clock import HOUR, epoch_micros, from_epoch_micros
from carbontally.operators.readings import compute_sliding_totals
from carbontally.operators.reconcile import TOLERANCE
from carbontally.operators.series import year_ago_baselines
from carbontally.operators.sessions import (
    SESSION_GAP,
    SESSIONS,
    build_partial_sessions,
    merge_sessions,
    find_merge_candidates,
)
from carbontally.operators.totals import monthly_totals
from carbontally.schemas import (
    LONG,
    DOUBLE,
    STORED_TOTALS,
    TIMESTAMP_NTZ,
    TOTALS_KEY,
    schema,
)
from carbontally.sources.files import SharedPath
from carbontally.sources.keyed import KeyedTable, UpsertTable, open_sum_table
from carbontally.sources.portions import BatchId
from carbontally.streaming.batches import start_foreach_batch

_WINDOWS_SCHEMA = schema(
    organization_id=LONG,
    window_start=TIMESTAMP_NTZ,
    readings=LONG,
    total_emissions=DOUBLE,
)
_ALERTS_SCHEMA = schema(STORED_TOTALS, baseline=DOUBLE, ratio=DOUBLE)


def open_window_table(spark: SparkSession, path: str | SharedPath) -> KeyedTable:
    """Open the output table of :func:`start_sliding_totals_stream`."""
    return open_sum_table(
        spark, path, _WINDOWS_SCHEMA, ["organization_id", "window_start"]
    )


def start_sliding_totals_stream(
    emissions: DataFrame,
    window_table: KeyedTable,
    state_dir: str | SharedPath,
    slide_duration: int = 6 * HOUR,
    slides_per_window: int = 4,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain sliding-window totals per organization, by default over 24-hour windows sliding every six hours.

    There are roughly as many windows as readings and they never close, which would overload the state
    store. Each micro-batch's sums are added to the table instead.
    """

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        window_table.add(
            compute_sliding_totals(batch_df, slide_duration, slides_per_window),
            batch_id,
        )

    return start_foreach_batch(
        emissions,
        "windows",
        state_dir,
        write_batch,
        [window_table],
        interval,
        cache=False,
    )


def open_session_table(spark: SparkSession, path: str | SharedPath) -> UpsertTable:
    """Open the output table of :func:`start_sessions_stream`."""
    return UpsertTable(spark, path, SESSIONS, ["organization_id", "session_start"])


def start_sessions_stream(
    emissions: DataFrame,
    session_table: UpsertTable,
    state_dir: str | SharedPath,
    gap: int = SESSION_GAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain upload sessions per organization, including sessions that are still open.

    Each micro-batch merges its readings with the stored sessions within ``gap`` of them and replaces those
    sessions, so a backdated reading can extend a session or merge two.
    """

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if session_table.has(batch_id):
            return
        if not session_table.exists():
            session_table.apply(
                merge_sessions(build_partial_sessions(batch_df, gap), gap), batch_id
            )
            return
        partial_sessions = build_partial_sessions(batch_df, gap).persist()
        try:
            earliest_start = lit(
                partial_sessions.agg(F.min(epoch_micros("session_start"))).first()[0]
            ).cast("long")
            # session_end never decreases, so this filter cannot drop a session's latest version and expose a stale one.
            recent_sessions = session_table.read(
                col("session_end") >= from_epoch_micros(earliest_start - gap)
            )
            candidates = find_merge_candidates(recent_sessions, partial_sessions, gap)
            merged = merge_sessions(
                partial_sessions.unionByName(candidates), gap
            ).withColumn("live", lit(True))
            session_table.apply(
                merged.unionByName(candidates.withColumn("live", lit(False))),
                batch_id,
                col("live"),
            )
        finally:
            partial_sessions.unpersist()

    return start_foreach_batch(
        emissions,
        "sessions",
        state_dir,
        write_batch,
        [session_table],
        interval,
        cache=False,
    )


def open_alert_table(spark: SparkSession, path: str | SharedPath) -> UpsertTable:
    """Open the output table of :func:`start_overrun_alerts_stream`."""
    return UpsertTable(spark, path, _ALERTS_SCHEMA, TOTALS_KEY)


def start_overrun_alerts_stream(
    emissions: DataFrame,
    stored_totals: DataFrame,
    alert_table: UpsertTable,
    state_dir: str | SharedPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain alerts for monthly totals that exceed the total for the same month of the previous year.

    Running totals are held in the state store, and each micro-batch receives only those that changed. An alert is
    deleted when corrections bring its total back within the baseline.
    """
    total = col("total_emissions")
    baseline = col("baseline")

    def write_batch(updated_totals: DataFrame, batch_id: BatchId) -> None:
        # A micro-batch affects only a few calendar months, so read baselines for just those months.
        months = [
            row.month_key
            for row in updated_totals.select("month_key").distinct().collect()
        ]
        baselines = year_ago_baselines(stored_totals, months)
        totals_with_baseline = updated_totals.join(baselines, TOTALS_KEY).withColumn(
            "ratio", total / baseline
        )
        alert_table.apply(
            totals_with_baseline, batch_id, live=total - baseline > TOLERANCE
        )

    return start_foreach_batch(
        monthly_totals(emissions),
        "overruns",
        state_dir,
        write_batch,
        [alert_table],
        interval,
        stateful=True,
    )
