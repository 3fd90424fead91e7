"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import json
import subprocess
import sys
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import carbontally
from carbontally.cli import main
from tests.awkward import NOON
from tests.support import at, append_table_file

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> None:
    main(command.split())


def submit(input_dir, submission_id, body):
    input_dir.mkdir(exist_ok=True)
    record = {
        "submission_id": submission_id,
        "received_at": "2024-05-06T07:08:09",
        "body": json.dumps(body),
    }
    (input_dir / f"{submission_id}.json").write_text(json.dumps(record))


def test_every_command_prints_help(capsys):
    for (
        command
    ) in "seed ingest consume replay extract drain rebuild totals tap load flow query sql".split():
        with pytest.raises(SystemExit, match="0"):
            run(f"{command} --help")
        assert f"usage: carbontally {command}" in capsys.readouterr().out


def test_tap_with_log_reports_message_count(small_dir, tmp_path, capsys):
    source_args = f"--archive {small_dir}/topic_messages.parquet"
    run(
        f"tap {source_args} --log {tmp_path}/log --state {tmp_path}/state --group audit"
    )
    message_count = pq.read_metadata(f"{small_dir}/topic_messages.parquet").num_rows
    assert f"{message_count} messages have passed" in capsys.readouterr().out


def test_tap_prints_all_messages_without_truncation(tmp_path):
    append_table_file(
        tmp_path,
        "topic_messages",
        [(0, offset, NOON, "x" * 30) for offset in range(25)],
    )
    command = f"-m carbontally tap --archive {tmp_path}/topic_messages.parquet --state {tmp_path}/state"
    source_root = Path(carbontally.__file__).parents[1]
    result = subprocess.run(
        [sys.executable, *command.split()],
        cwd=source_root,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0 and result.stdout.count("x" * 30) == 25


def test_flow_prints_report(small_dir, tmp_path, capsys):
    table_args = f"--submissions {small_dir}/submissions.parquet --organizations {small_dir}/organizations.parquet"
    run(f"flow {table_args} --out {tmp_path} --rows 1")
    assert "|2025-01 " in capsys.readouterr().out


def test_parameterized_query_matches_equivalent_sql(small_dir, tmp_path):
    run(
        f"query latest_emissions --data {small_dir} --set count=2 --save {tmp_path}/query"
    )
    statement = "SELECT emission_id FROM emissions ORDER BY recorded_at DESC, emission_id DESC LIMIT 2"
    main(["sql", statement, "--data", small_dir, "--save", f"{tmp_path}/sql"])
    query_ids, sql_ids = (
        pq.read_table(tmp_path / name)["emission_id"].to_pylist()
        for name in ("query", "sql")
    )
    assert query_ids == sql_ids and len(sql_ids) == 2
