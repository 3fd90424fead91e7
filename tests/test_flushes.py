"""Tests for streams with row-limited micro-batches and the consumer's per-batch flushes."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from carbontally.schemas import LONG, STORED_TOTALS, TOPIC_MESSAGES, TOTALS_KEY, schema
from carbontally.sources.portions import BatchId
from carbontally.sources.readers import stream_rows
from carbontally.sources.row_ranges import RowRangeDataSource
from carbontally.sources.totals_table import TotalsTable
from carbontally.streaming.batches import (
    run_until_idle,
    start_foreach_batch,
    coalesce_if_single_partition,
)
from tests.awkward import NOON
from tests.support import (
    Stop,
    create_arrow_table,
    create_df,
    get_executed_plan,
    collect_sorted_tuples,
)

NUMBERS_SCHEMA = schema(number=LONG)


def test_batches_span_files_and_row_groups_and_resume_mid_row_group(spark, tmp_path):
    input_dir = tmp_path / "a b"
    batches = []
    failing_batches = [2]
    (input_dir / "_hidden").mkdir(parents=True)

    def write_input_file(name, numbers, mtime):
        pq.write_table(
            create_arrow_table(zip(numbers), NUMBERS_SCHEMA),
            input_dir / name,
            row_group_size=3,
        )
        os.utime(input_dir / name, (mtime, mtime))

    def process_batch(batch_df, batch_id):
        batches.append(
            (batch_id.number, [number for (number,) in collect_sorted_tuples(batch_df)])
        )
        if batch_id.number in failing_batches:
            raise Stop(failing_batches.pop())

    def run_stream(rows_per_batch):
        stream_df = stream_rows(
            spark, input_dir, NUMBERS_SCHEMA, rows_per_batch, tmp_path / "files"
        )
        run_until_idle(
            start_foreach_batch(
                stream_df, "numbers", tmp_path, process_batch, [], "10 milliseconds"
            )
        )

    run_stream(4)
    write_input_file("z.parquet", range(7), 1000)
    write_input_file("y.parquet", [], 1001)
    write_input_file("x.parquet", range(7, 14), 1002)
    write_input_file("_hidden/w.parquet", [99], 1003)
    with pytest.raises(StreamingQueryException):
        run_stream(4)
    # A file discovered later is read later, even if it is older and sorts first by name.
    write_input_file("a.parquet", range(14, 16), 1)
    run_stream(5)
    run_stream(5)
    assert [numbers for _, numbers in batches if numbers] == [
        [0, 1, 2, 3],
        *[[4, 5, 6, 7]] * 2,
        [8, 9, 10, 11, 12],
        [13, 14, 15],
    ]


def test_small_batches_limit_row_group_decoding_and_clean_up_scratch_files(
    tmp_path, monkeypatch
):
    num_rows = 1_000_000
    decoded_counts = []
    iter_batches = pq.ParquetFile.iter_batches
    table = pa.table(
        {
            "unwanted": pa.nulls(num_rows, pa.string()),
            "number": pa.array(range(num_rows), pa.int32()),
        }
    )
    pq.write_table(table, tmp_path / "a.parquet", row_group_size=900_500)

    def spy_iter_batches(*args, **kwargs):
        for batch in iter_batches(*args, **kwargs):
            decoded_counts.append(len(batch))
            yield batch

    monkeypatch.setattr(pq.ParquetFile, "iter_batches", spy_iter_batches)
    path_options = {name: f"file:{tmp_path}/{name}" for name in ("log", "scratch")}
    reader = RowRangeDataSource(
        {"path": f"file:{tmp_path}/a.parquet", "rows": "1000", **path_options}
    ).streamReader(NUMBERS_SCHEMA)
    start = reader.initialOffset()
    numbers = []
    max_copies = 0
    while (end := reader.latestOffset()) != start:
        (partition,) = reader.partitions(start, end)
        numbers += pa.Table.from_batches(reader.read(partition))["number"].to_pylist()
        max_copies = max(max_copies, len(list(tmp_path.glob("scratch/*/*"))))
        reader.commit(start := end)
    assert numbers == list(range(num_rows)) and sum(decoded_counts) < 12 * num_rows
    assert max_copies == 2 and not list(tmp_path.glob("scratch/*"))


def test_stream_resumes_near_end_of_large_row_group(spark, tmp_path):
    messages = [(0, offset, NOON, f"é{offset}") for offset in range(70_005)]
    batches = []
    failing_batches = [0]
    pq.write_table(create_arrow_table(messages, TOPIC_MESSAGES), tmp_path / "a.parquet")

    def process_batch(batch_df, batch_id):
        if batch_id.number in failing_batches:
            raise Stop(failing_batches.pop())
        if batch_id.number:
            batches.append(collect_sorted_tuples(batch_df))

    def run_stream(rows_per_batch):
        stream_df = stream_rows(
            spark,
            tmp_path / "a.parquet",
            TOPIC_MESSAGES,
            rows_per_batch,
            tmp_path / "files",
        )
        run_until_idle(
            start_foreach_batch(
                stream_df, "messages", tmp_path, process_batch, [], "10 milliseconds"
            )
        )

    with pytest.raises(StreamingQueryException):
        run_stream(70_000)
    run_stream(3)
    assert batches == [messages[-5:-2], messages[-2:]]
    assert len(list(tmp_path.glob("files/_copies-*/*/0.parquet"))) == 1


def test_flush_reads_back_only_changed_totals(spark, small_dir, tmp_path):
    table = TotalsTable(spark, tmp_path).start_from(
        spark.read.parquet(f"{small_dir}/stored_totals.parquet")
    )
    result_df = table.read_around(
        create_df(spark, [(1, "2024-01", 0.0)], STORED_TOTALS)
    )
    scan = result_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert (
        scan.selectedPartitions().totalNumberOfFiles()
        == 1
        < len(table.read().inputFiles())
    )
    assert "EqualTo(organization_id,1)" in scan.metadata().apply("PushedFilters")
    assert collect_sorted_tuples(result_df, *TOTALS_KEY) == [(1, "2024-01")]
    assert (
        collect_sorted_tuples(table.read_around(create_df(spark, [], STORED_TOTALS)))
        == []
    )


def test_small_change_is_one_file_visible_to_all_reads_until_compacted_into_buckets(
    spark, tmp_path
):
    table = TotalsTable(spark, tmp_path, buckets=16, fold_after=3)
    changes_df = create_df(
        spark, [(org_id, "2024-01", 1.0) for org_id in range(-100, 100)], STORED_TOTALS
    ).repartition(3)
    table.start_from(changes_df)
    for batch_number, num_unbucketed in enumerate([1, 2, 0]):
        table.add(changes_df, BatchId("a", batch_number))
        files = table.read().inputFiles()
        assert sum("bucket=-1" in file for file in files) == num_unbucketed and len(
            files
        ) <= 16 + (num_unbucketed or 16)
        expected = [(-7, "2024-01", batch_number + 2.0)]
        assert collect_sorted_tuples(table.read_organization(-7)) == expected
        assert (
            collect_sorted_tuples(
                table.read_around(create_df(spark, expected, STORED_TOTALS))
            )
            == expected
        )


def test_large_change_is_written_directly_to_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("carbontally.sources.totals_table._SMALL_CHANGE_BYTES", 1000)
    table = TotalsTable(spark, tmp_path)
    rows = [(org_id, "2024-01", 1.0) for org_id in range(200)]
    table.add(create_df(spark, rows, STORED_TOTALS), BatchId("a", 0))
    table.add(create_df(spark, rows[:5], STORED_TOTALS), BatchId("a", 1))
    assert len(table.read().inputFiles()) == table.buckets + 1
    assert collect_sorted_tuples(table.read_organization(3)) == [(3, "2024-01", 2.0)]


def test_single_partition_batch_avoids_shuffle_and_larger_batch_stays_parallel(spark):
    assert "Exchange" not in get_executed_plan(
        coalesce_if_single_partition(spark.range(0, 9, 1, 1))
        .groupBy(col("id") % 2)
        .count()
    )
    assert (
        coalesce_if_single_partition(spark.range(0, 9, 1, 3)).rdd.getNumPartitions()
        == 3
    )
