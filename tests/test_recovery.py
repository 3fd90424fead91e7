"""Tests that jobs produce correct tables with incremental input and a failure injected after each write."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from carbontally.jobs.totals import catch_up
from carbontally.plans import (
    ingestion,
    ingestion_sql,
    load,
    register,
    streams_sql,
    topic,
    topic_sql,
    totals,
    totals_sql,
)
from carbontally.schemas import TABLES
from carbontally.sources.dataset import read_tables
from carbontally.sources.readers import stream_files
from carbontally.sources.totals_table import TotalsTable
from carbontally.streaming.readings import start_sessions_stream, open_session_table
from tests.awkward import NOON
from tests.compare import assert_matches_sql, run_sql
from tests.support import (
    Stop,
    append_table_file,
    run_with_injected_failures,
    stopping,
    read_topic_lines,
    collect_sorted_tuples,
)


class LateDataFeeder:
    """Populate a data directory, delivering streamed tables in two random halves to simulate late-arriving rows."""

    def __init__(self, source: str, base_dir: Path, *streamed_tables: str):
        self.data = base_dir / "data"
        self.out = base_dir / "out"
        self._rest = {}
        for name in TABLES:
            table = pq.read_table(f"{source}/{name}.parquet")
            if name in streamed_tables:
                shuffled = table.take(
                    random.Random(name).sample(range(len(table)), len(table))
                )
                table, self._rest[name] = (
                    shuffled[: len(table) // 2],
                    shuffled[len(table) // 2 :],
                )
            append_table_file(self.data, name, table)

    def land_rest(self):
        for name, table in self._rest.items():
            append_table_file(self.data, name, table)

    def run(self, spark, query):
        """Run the query on the first halves, then on the full input with a failure injected after each write."""
        query(spark, str(self.data), str(self.out))
        self.land_rest()
        return run_with_injected_failures(
            lambda: query(spark, str(self.data), str(self.out))
        )


def test_sessions_stay_correct_across_batches_and_compactions(
    spark, small_dir, tmp_path
):
    emissions = pq.read_table(f"{small_dir}/emissions.parquet")
    for file_index in range(7):
        append_table_file(
            tmp_path,
            "emissions",
            emissions.take(list(range(file_index, len(emissions), 7))),
        )
    session_table = open_session_table(spark, tmp_path / "sessions")
    session_table.fold_after = 2
    stream_df = stream_files(
        spark, f"{tmp_path}/emissions.parquet", TABLES["emissions"], files_per_batch=1
    )
    start_sessions_stream(
        stream_df, session_table, tmp_path / "state"
    ).awaitTermination()
    assert len(session_table.versions.names()) == 4
    assert_matches_sql(
        session_table.read(), streams_sql.REPORTING_SESSIONS_STREAM, small_dir
    )


def test_batch_ingest_processes_only_new_submissions(spark, small_dir, tmp_path):
    feeder = LateDataFeeder(small_dir, tmp_path, "submissions")
    outcomes_df = feeder.run(spark, ingestion.ingest_submissions)
    expected_sql = (
        f"SELECT * EXCLUDE (emission_id) FROM ({ingestion_sql.INGEST_SUBMISSIONS})"
    )
    assert_matches_sql(outcomes_df.drop("emission_id"), expected_sql, small_dir)

    stored_rows = collect_sorted_tuples(
        outcomes_df.filter("status = 200"),
        "emission_id",
        "organization_id",
        "emission_value",
    )
    assert len({row[0] for row in stored_rows}) == len(stored_rows)
    expected_messages = sorted(
        f'{{"organizationId":{org_id},"value":{int(value)}}}'
        for _, org_id, value in stored_rows
    )
    assert read_topic_lines(feeder.out / "topic") == expected_messages

    assert collect_sorted_tuples(
        ingestion.ingest_submissions(spark, small_dir, str(feeder.out))
    ) == collect_sorted_tuples(outcomes_df)
    assert read_topic_lines(feeder.out / "topic") == expected_messages


def test_end_to_end_pipeline_resumes_from_previous_run(spark, small_dir, tmp_path):
    feeder = LateDataFeeder(small_dir, tmp_path, "submissions")
    ingestion.submissions_to_report(spark, str(feeder.data), str(feeder.out))
    feeder.land_rest()
    for _ in range(2):
        report_df = ingestion.submissions_to_report(
            spark, str(feeder.data), str(feeder.out)
        )
        assert_matches_sql(report_df, ingestion_sql.SUBMISSIONS_TO_REPORT, small_dir)
    files = sorted(report_df.inputFiles())
    row_numbers = [
        number for file in files for number in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_backfill_publishes_each_reading_once(spark, small_dir, tmp_path):
    feeder = LateDataFeeder(small_dir, tmp_path, "emissions")
    assert_matches_sql(
        feeder.run(spark, topic.publish_emissions),
        topic_sql.PUBLISH_EMISSIONS,
        small_dir,
    )
    payloads = run_sql(topic_sql.PUBLISH_EMISSIONS, small_dir)["payload"].to_pylist()
    assert read_topic_lines(feeder.out / "topic") == sorted(payloads)


@pytest.mark.parametrize("query", [topic.republish_missing, load.publish_load_events])
def test_publishing_is_idempotent(spark, small_dir, tmp_path, query):
    published_count = run_with_injected_failures(
        lambda: query(spark, small_dir, str(tmp_path))
    ).count()
    assert (
        query(spark, small_dir, str(tmp_path)).count()
        == len(read_topic_lines(tmp_path / "topic"))
        == published_count
        > 0
    )


def test_resumed_catch_up_applies_once_and_matches_uninterrupted_run(
    spark, small_dir, tmp_path
):
    resumed_df = run_with_injected_failures(
        lambda: totals.additive_upsert(spark, small_dir, str(tmp_path))
    )
    assert_matches_sql(resumed_df, totals_sql.ADDITIVE_UPSERT, small_dir)


def test_incremental_catch_up_matches_single_run(spark, small_dir, tmp_path):
    stored_df, emissions_df = read_tables(
        spark, small_dir, "stored_totals", "emissions"
    )
    table = TotalsTable(spark, str(tmp_path)).start_from(stored_df)
    new_emissions_df = emissions_df.filter(
        f"recorded_at >= TIMESTAMP_NTZ '{totals.COPIED_AT}'"
    )
    for batch_number in [0, 1, 1, 2, 0]:
        catch_up(
            table,
            new_emissions_df.filter(col("emission_id") % 3 == batch_number),
            tmp_path / "_journal",
        )
    assert_matches_sql(
        table.read(),
        f"SELECT * EXCLUDE (outcome) FROM ({totals_sql.ADDITIVE_UPSERT})",
        small_dir,
    )


def test_catch_up_rerun_adds_only_new_readings_and_writes_only_their_keys(
    spark, tmp_path
):
    append_table_file(
        tmp_path, "stored_totals", [(1, "2024-11", 1.0), (2, "2024-11", 2.0)]
    )
    append_table_file(tmp_path, "emissions", [(10, 1, NOON, 10.0), (11, 3, NOON, 30.0)])
    totals.additive_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    existing_files = set(tmp_path.glob("out/totals/**/*.parquet"))
    append_table_file(tmp_path, "emissions", [(5, 2, NOON, 1e6), (12, 4, NOON, 0.0)])
    actual = collect_sorted_tuples(
        totals.additive_upsert(spark, str(tmp_path), str(tmp_path / "out")).drop(
            "month_key"
        )
    )
    assert actual == [
        (1, 11.0, "updated"),
        (2, 1e6 + 2, "updated"),
        (3, 30.0, "inserted"),
        (4, 0.0, "inserted"),
    ]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.glob("out/totals/**/*.parquet")) - existing_files
        )
        == 2
    )


def test_rerun_with_different_seed_returns_originally_published_load_events(
    spark, small_dir, tmp_path
):
    load.publish_load_events(spark, small_dir, str(tmp_path), seed=1)
    rerun_df = load.publish_load_events(spark, small_dir, str(tmp_path), seed=2)
    assert [
        payload for (payload,) in collect_sorted_tuples(rerun_df, "payload")
    ] == read_topic_lines(tmp_path / "topic")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (totals.repair_totals, totals_sql.REPAIR_TOTALS),
        (totals.additive_upsert, totals_sql.ADDITIVE_UPSERT),
    ],
    ids=["repair", "catch_up"],
)
def test_failure_before_publishing_leaves_totals_unchanged(
    spark, small_dir, tmp_path, query, statement
):
    totals.partition_totals_table(spark, small_dir, str(tmp_path))
    with stopping(before_publishing=True), pytest.raises(Stop):
        query(spark, small_dir, str(tmp_path))
    table = TotalsTable(spark, str(tmp_path / "totals"))
    assert_matches_sql(table.read(), totals_sql.PARTITION_TOTALS_TABLE, small_dir)
    assert not list(tmp_path.glob("**/_drafts/*"))
    assert_matches_sql(query(spark, small_dir, str(tmp_path)), statement, small_dir)


@pytest.mark.parametrize(
    "query",
    [
        totals.repair_totals,
        totals.partition_totals_table,
    ],
)
def test_totals_job_is_idempotent(spark, small_dir, tmp_path, query):
    assert collect_sorted_tuples(
        query(spark, small_dir, str(tmp_path))
    ) == collect_sorted_tuples(query(spark, small_dir, str(tmp_path)))


def test_reseeding_inserts_no_rows(spark, small_dir, tmp_path):
    first_df = register.seed_organizations(spark, small_dir, str(tmp_path))
    second_df = register.seed_organizations(spark, small_dir, str(tmp_path))
    assert (
        not first_df.filter("inserted").isEmpty()
        and second_df.filter("inserted").isEmpty()
    )
    assert collect_sorted_tuples(first_df.drop("inserted")) == collect_sorted_tuples(
        second_df.drop("inserted")
    )
