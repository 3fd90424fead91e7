"""Tests for backlog processing, where flushes share Spark jobs but are committed individually."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from carbontally.schemas import LONG, STORED_TOTALS, schema
from carbontally.sources.portions import StaleCheckpointError, BatchId
from carbontally.sources.row_ranges import BATCH_PART_COLUMN, RowRangeDataSource
from carbontally.sources.totals_table import TotalsTable
from tests.support import at, create_df, collect_sorted_tuples

NUMBERED_TOTALS_SCHEMA = schema(STORED_TOTALS, number=LONG)


def is_invalid_message(offset):
    return offset % 7 == 3 or offset in (12, 13, 14)


def messages(offsets):
    """Build synthetic messages for two organizations and two months, with isolated and consecutive invalid payloads."""
    return [
        (
            0,
            n,
            at(f"2024-0{n // 40 % 2 + 1}-15"),
            (
                "{"
                if is_invalid_message(n)
                else f'{{"organizationId":{n % 2},"value":{n}}}'
            ),
        )
        for n in offsets
    ]


def chunk_offsets(offsets, size):
    return [offsets[start : start + size] for start in range(0, len(offsets), size)]


def test_batches_written_by_one_job_become_visible_one_at_a_time(spark, tmp_path):
    table = TotalsTable(spark, tmp_path)
    observed_totals = []
    changes_df = create_df(
        spark,
        [(1, "2024-01", 10.0**number, number) for number in (0, 1, 3)],
        NUMBERED_TOTALS_SCHEMA,
    )
    batch_ids = [BatchId("a", number) for number in range(4)]
    for _ in range(2):
        table.add_each(
            changes_df,
            col("number"),
            batch_ids,
            lambda: observed_totals.extend(
                collect_sorted_tuples(table.read(), "total_emissions")
            ),
        )
    assert observed_totals == [(1.0,), (11.0,), (11.0,), (1011.0,)]
    table.fold()
    assert collect_sorted_tuples(
        table.read_before(batch_ids[1]), "total_emissions"
    ) == [(1.0,)]
    with pytest.raises(StaleCheckpointError):
        table.read_before(BatchId("a", 4))


def test_large_key_set_falls_back_to_month_filter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("carbontally.sources.totals_table._MOST_LISTED_KEYS", 1)
    rows = [
        (org_id, month, 1.0) for org_id in (1, 2) for month in ("2024-01", "2024-02")
    ]
    table = TotalsTable(spark, tmp_path).start_from(
        create_df(spark, rows, STORED_TOTALS)
    )
    assert (
        collect_sorted_tuples(
            table.read_around(create_df(spark, rows[::2], STORED_TOTALS))
        )
        == rows[::2]
    )


def test_batch_parts_are_numbered_across_files_and_tasks(tmp_path):
    (tmp_path / "in").mkdir()
    for name, numbers in (("a", range(70_500)), ("b", range(70_500, 202_500))):
        pq.write_table(pa.table({"number": numbers}), tmp_path / f"in/{name}.parquet")
    path_options = {
        "path": f"file:{tmp_path}/in",
        "log": f"file:{tmp_path}/log",
        "scratch": f"file:{tmp_path}/scratch",
    }
    source = RowRangeDataSource({"rows": "1000", "parts": "200", **path_options})
    reader = source.streamReader(schema(number=LONG, **{BATCH_PART_COLUMN: LONG}))
    batches = []
    task_counts = []
    start = reader.initialOffset()
    while (end := reader.latestOffset()) != start:
        partitions = reader.partitions(start, start := end)
        batches.append(
            pa.Table.from_batches(
                [
                    record_batch
                    for partition in partitions
                    for record_batch in reader.read(partition)
                ]
            )
        )
        task_counts.append(len(partitions))
    assert task_counts == [4, 1, 1, 1] and [len(batch) for batch in batches] == [
        200_000,
        1000,
        1000,
        500,
    ]
    assert pa.concat_tables(batches)["number"].to_pylist() == list(range(202_500))
    assert (
        pa.concat_tables(batches)[BATCH_PART_COLUMN].to_pylist()
        == [n // 1000 for n in range(200_000)] + [0] * 2500
    )
