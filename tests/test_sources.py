"""Tests for tables, topics, databases and scratch space."""

from __future__ import annotations

import re
import time
from unittest import mock

import pytest
from pyspark.sql.functions import col
from carbontally.operators.messages import decode
from carbontally.schemas import (
    EMISSIONS,
    LONG,
    STORED_TOTALS,
    STRING,
    TOPIC_MESSAGES,
    schema,
)
from carbontally.sources import scratch
from carbontally.sources.dataset import read_table
from carbontally.sources.keyed import ConcurrentModificationError, UpsertTable
from carbontally.sources.portions import (
    AppendTable,
    DateIndexedTable,
    StaleCheckpointError,
    BatchId,
)
from carbontally.sources.totals_table import TotalsTable
from tests.support import (
    Stop,
    at,
    create_df,
    get_executed_plan,
    stopping,
    collect_sorted_tuples,
)

NOTES_SCHEMA = schema(key=LONG, note=STRING)


def wait_until(condition, timeout_seconds=90):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), NOTES_SCHEMA)
    assert collect_sorted_tuples(table.read()) == []
    appended = [
        table.append(create_df(spark, [(1, writer)], NOTES_SCHEMA), BatchId(writer))
        for writer in ("a", "a-1", "a")
    ]
    assert appended == [True, True, False]
    assert collect_sorted_tuples(table.read()) == [
        (1, "a"),
        (1, "a-1"),
    ] and collect_sorted_tuples(table.read("a")) == [(1, "a")]


def test_batch_id_rejects_path_traversal_in_writer_name():
    with pytest.raises(ValueError, match="name"):
        BatchId("../elsewhere")


def test_totals_compaction_preserves_batch_ids_and_bucket_count(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path), buckets=3, fold_after=2)
    for batch_number in [0, 1, 0, 2, 1, 2]:
        changes = [
            (1, "2024-01", 10.0**batch_number),
            (batch_number + 2, "2024-01", 1.0),
        ]
        table.add(create_df(spark, changes, STORED_TOTALS), BatchId("a", batch_number))
    reopened = TotalsTable(spark, str(tmp_path))
    assert len(list(tmp_path.glob("version=*"))) == 2 and reopened.buckets == 3
    assert (
        collect_sorted_tuples(reopened.read_organization(1)) == [(1, "2024-01", 111.0)]
        and reopened.read().count() == 4
    )


def test_deleted_row_stays_deleted_after_compaction_and_can_be_reinserted(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"])
    table.apply(
        create_df(spark, [(1, "old"), (2, "old"), (3, "old")], NOTES_SCHEMA),
        BatchId("a", 0),
    )
    table.apply(
        create_df(spark, [(1, None), (2, "gone")], NOTES_SCHEMA),
        BatchId("a", 1),
        live=col("key") == 1,
    )
    assert collect_sorted_tuples(table.read()) == [(1, None), (3, "old")]
    table.fold()
    table.apply(create_df(spark, [(2, "back")], NOTES_SCHEMA), BatchId("a", 2))
    assert collect_sorted_tuples(table.read()) == [(1, None), (2, "back"), (3, "old")]


def test_small_changes_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"])
    table.apply(
        spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS note"),
        BatchId("a", 0),
    )
    table.fold()
    base_files = set(table.read().inputFiles())
    for batch_number in range(1, 5):
        table.apply(
            create_df(
                spark, [(batch_number, "gone"), (0, str(batch_number))], NOTES_SCHEMA
            ),
            BatchId("a", batch_number),
            col("key") == 0,
        )
        table.fold()
    files = set(table.read().inputFiles())
    assert base_files < files and not any(
        f"{version}/" in file for version in table.unused_versions() for file in files
    )
    assert len(table.unused_versions()) >= 3 and table.has(BatchId("a", 4))
    assert (
        collect_sorted_tuples(table.read().filter("key < 5")) == [(0, "4")]
        and table.read().count() == 20_000 - 4
    )


def test_reads_only_batches_containing_requested_dates(spark, tmp_path):
    for batch_number, days in enumerate([[1, 2], [], [3], [2, 9]]):
        table = DateIndexedTable(spark, str(tmp_path), NOTES_SCHEMA, col("key"))
        table.append(
            create_df(spark, [(day, str(batch_number)) for day in days], NOTES_SCHEMA),
            BatchId("a", batch_number),
        )
    with stopping(before_publishing=True), pytest.raises(Stop):
        table.append(create_df(spark, [(2, "lost")], NOTES_SCHEMA), BatchId("a", 4))
    result_df = table.rows_on({2, 5})
    assert (
        collect_sorted_tuples(result_df) == [(2, "0"), (2, "3")]
        and len({file.split("/")[-2] for file in result_df.inputFiles()}) == 2
    )
    assert collect_sorted_tuples(table.rows_on(set())) == []


def test_batch_without_date_index_raises_instead_of_reading_as_empty(spark, tmp_path):
    AppendTable(spark, str(tmp_path), NOTES_SCHEMA).append(
        create_df(spark, [(1, "a")], NOTES_SCHEMA), BatchId("a")
    )
    with pytest.raises(StaleCheckpointError):
        DateIndexedTable(spark, str(tmp_path), NOTES_SCHEMA, col("key")).rows_on({1})


def test_replace_from_stale_snapshot_is_rejected(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path))
    consumer = TotalsTable(spark, str(tmp_path))
    table.start_from(create_df(spark, [(1, "2024-01", 1.0)], STORED_TOTALS))
    stale_df = table.read()
    consumer.add(create_df(spark, [(1, "2024-01", 10.0)], STORED_TOTALS), BatchId("a"))
    with pytest.raises(ConcurrentModificationError):
        table.replace(stale_df)
    assert collect_sorted_tuples(table.replace(table.read())) == [
        (1, "2024-01", 11.0)
    ] and table.has(BatchId("a"))


def test_change_is_applied_on_top_of_concurrent_replace(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path))
    consumer = TotalsTable(spark, str(tmp_path))
    table.start_from(create_df(spark, [(1, "2024-01", 1.0)], STORED_TOTALS))
    original_writer = consumer._change_writer
    replacements = [create_df(spark, [(1, "2024-01", 2.0)], STORED_TOTALS)]

    def replace_before_write(df):
        if replacements:
            table.replace(replacements.pop())
        return original_writer(df)

    with mock.patch.object(consumer, "_change_writer", replace_before_write):
        consumer.add(
            create_df(spark, [(1, "2024-01", 10.0)], STORED_TOTALS), BatchId("a")
        )
    assert collect_sorted_tuples(table.read()) == [(1, "2024-01", 12.0)]


def test_small_changes_are_merged_without_shuffling_table(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path))
    table.start_from(
        spark.range(50_000).selectExpr(
            "id organization_id", "'2024-01' month_key", "sqrt(id) total_emissions"
        )
    )
    table.add(
        create_df(spark, [(4, "2024-01", 1.0), (-1, "2024-01", 5.0)], STORED_TOTALS),
        BatchId("a"),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        result_df = table.read()
        assert re.search(
            r"Union\n.*BroadcastHashJoin.*LeftAnti", get_executed_plan(result_df)
        )
        assert result_df.count() == 50_001 and collect_sorted_tuples(
            result_df.filter("organization_id IN (-1, 4, 9)"), "total_emissions"
        ) == [(3,), (3,), (5,)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_organization_lookup_scans_one_bucket(spark, small_dir, tmp_path):
    table = TotalsTable(spark, str(tmp_path)).start_from(
        read_table(spark, small_dir, "stored_totals")
    )
    result_df = table.read_organization(1).filter(col("month_key") >= "2024-01")
    scan = result_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert (
        scan.selectedPartitions().totalNumberOfFiles()
        == 1
        < len(table.read().inputFiles())
    )
    assert "GreaterThanOrEqual(month_key,2024-01)" in scan.metadata().apply(
        "PushedFilters"
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_scratch_space_uses_session_configured_directory(spark):
    root = spark.conf.get("spark.checkpoint.dir", None) or str(
        scratch.get_shared_root(spark)
    )
    assert all(
        root.removeprefix("file:") in file
        for file in scratch.stored(spark.range(3)).inputFiles()
    )
