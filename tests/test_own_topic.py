"""Tests that the topic directory persists offsets and timestamps, so the jobs' own runs can be audited."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from carbontally.jobs.drain import drain
from carbontally.jobs.publish import republish_missing
from carbontally.operators.reconcile import topic_against_raw
from carbontally.plans import ingestion, ingestion_sql
from carbontally.plans.common_sql import VALIDATED_SUBMISSIONS
from carbontally.schemas import CONSUMER_COMMITS, STORED_TOTALS, TOPIC_MESSAGES
from carbontally.sources.totals_table import TotalsTable
from tests.awkward import NOON
from tests.compare import assert_matches_sql
from tests.support import (
    Stop,
    create_df,
    append_table_file,
    stopping,
    read_topic_lines,
    collect_sorted_tuples,
)

ACCEPTED_SUBMISSIONS_SQL = f"""
SELECT submission_id, received_at AS appended_at, organization_id, amount AS emission_value
FROM {VALIDATED_SUBMISSIONS} WHERE reason = 'stored'
"""


def readings(spark, values):
    return create_df(
        spark,
        [(0, 0, NOON, f'{{"organizationId":1,"value":{value}}}') for value in values],
        TOPIC_MESSAGES,
    )


def test_new_submissions_get_contiguous_offsets_and_existing_offsets_are_stable(
    spark, small_dir, tmp_path
):
    submissions = pq.read_table(f"{small_dir}/submissions.parquet")
    append_table_file(
        tmp_path, "organizations", pq.read_table(f"{small_dir}/organizations.parquet")
    )
    append_table_file(tmp_path, "submissions", submissions[:400])
    args = (spark, str(tmp_path), str(tmp_path / "out"))
    position_columns = [
        "submission_id",
        "partition_id",
        "message_offset",
    ]
    initial_positions = collect_sorted_tuples(
        ingestion.topic_round_trip(*args), *position_columns
    )
    append_table_file(tmp_path, "submissions", submissions[300:])
    # Inject a failure after each write: five from ingestion and four from the consumer.
    for _ in range(9):
        with stopping(), pytest.raises(Stop):
            ingestion.topic_round_trip(*args)
    result_df = ingestion.topic_round_trip(*args)

    assert_matches_sql(
        result_df.drop("partition_id", "message_offset", "next_offset"),
        ACCEPTED_SUBMISSIONS_SQL,
        small_dir,
    )
    assert set(initial_positions) < set(
        collect_sorted_tuples(result_df, *position_columns)
    )
    positions = collect_sorted_tuples(
        result_df, "partition_id", "message_offset", "next_offset"
    )
    partition_sizes = Counter(partition for partition, _, _ in positions)
    assert positions == [
        (partition, offset, partition_sizes[partition])
        for partition in range(3)
        for offset in range(partition_sizes[partition])
    ]
    assert max(partition_sizes.values()) - min(partition_sizes.values()) <= 1 and len(
        read_topic_lines(tmp_path / "out" / "topic")
    ) == len(positions)

    totals_sql = f"SELECT {', '.join(STORED_TOTALS.names)} FROM ({ingestion_sql.SUBMISSIONS_TO_REPORT})"
    assert_matches_sql(
        TotalsTable(spark, tmp_path / "out" / "totals").read(), totals_sql, small_dir
    )
    audit_dir = max((tmp_path / "out" / "audit").glob("version=*"))
    assert pq.read_table(audit_dir / "lag")["pending"].to_pylist() == [
        0,
        0,
        0,
    ] and not pq.read_table(audit_dir / "gaps")
    assert set(pq.read_table(audit_dir / "agreement")["verdict"].to_pylist()) == {
        "equal"
    }
