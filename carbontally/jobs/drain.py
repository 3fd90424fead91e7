"""A batch consumer whose only state is its consumer group's committed offsets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carbontally.functions.clock import utc_now
from carbontally.operators.messages import (
    aggregate_monthly_totals,
    decode,
    filter_rejected,
    without_valid_payloads,
)
from carbontally.operators.offsets import at_or_after_offsets, collect_group_offsets
from carbontally.schemas import CONSUMER_COMMITS
from carbontally.sources.database_tables import DatabaseTotals
from carbontally.sources.existing_tables import ExistingTotals
from carbontally.sources.portions import AppendTable, BatchId, require_uncommitted_batch
from carbontally.sources.scratch import temporarily_stored
from carbontally.sources.topics import FolderTopic
from carbontally.sources.totals_table import TotalsTable

TOTALS_GROUP = "totals"


def drain(
    topic: FolderTopic,
    totals: TotalsTable | DatabaseTotals | ExistingTotals,
    quarantine: AppendTable,
    commits: AppendTable,
    group: str = TOTALS_GROUP,
) -> None:
    """Add messages from the group's committed offsets through the end of the topic to the totals, then commit.

    The end offsets are logged before any output is written. An interrupted run is therefore retried with the same
    messages and batch id, and sinks that have already committed the batch skip it.
    """
    spark = topic.spark
    offset_log = AppendTable(spark, commits.path / "_claims", CONSUMER_COMMITS)
    while True:
        last_batch_id = commits.last_portions().get(group)
        batch_id = BatchId(group, last_batch_id.number + 1 if last_batch_id else 0)
        start_offsets = (
            collect_group_offsets(commits.read_portions(last_batch_id), group)
            if last_batch_id
            else {}
        )
        if not offset_log.has(batch_id):
            require_uncommitted_batch([totals], batch_id, commits.path)
            end_offsets = topic.end_offsets()
            if all(
                end <= start_offsets.get(partition, 0)
                for partition, end in end_offsets.items()
            ):
                return
            offset_log.append(
                _positions_to_commits(spark, end_offsets, group), batch_id
            )

        pending_commit = offset_log.read_portions(batch_id)
        messages = topic.read().filter(
            at_or_after_offsets(start_offsets)
            & ~at_or_after_offsets(collect_group_offsets(pending_commit, group))
        )
        with temporarily_stored(without_valid_payloads(decode(messages))) as decoded:
            quarantine.append(filter_rejected(decoded), batch_id)
            totals.add(aggregate_monthly_totals(decoded), batch_id)
        commits.append(pending_commit.withColumn("committed_at", utc_now()), batch_id)


def _positions_to_commits(
    spark: SparkSession, offsets: Mapping[int, int], group: str
) -> DataFrame:
    values_sql = ", ".join(
        f"({partition}L, :group, {offset}L)" for partition, offset in offsets.items()
    )
    offsets_df = spark.sql(
        f"VALUES {values_sql} AS t(partition_id, consumer_group, next_offset)",
        {"group": group},
    )
    return offsets_df.withColumn("committed_at", utc_now())
