"""Test helpers for building small tables, inspecting plans and files, and injecting job failures."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import TypeVar
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbontally.schemas import TABLES
from carbontally.sources.files import SharedPath

at = datetime.fromisoformat
Result = TypeVar("Result")


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def append_table_file(
    data_dir: Path, table_name: str, rows: pa.Table | Iterable[tuple]
) -> None:
    """Write the rows as a new Parquet part file in the table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else create_arrow_table(rows, TABLES[table_name])
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [
        tuple(row.values())
        for row in df.select(*columns or df.columns).toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_topic_lines(topic_dir: Path) -> list[str]:
    """Read a topic directory's part files without Spark and return their lines, sorted."""
    return sorted(
        line
        for file in topic_dir.glob("portion=*/part-*")
        for line in file.read_text().splitlines()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by all tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(False).head().totalShuffleWrite()


class Stop(Exception):
    """Simulates an application crash."""


@contextmanager
def stopping(before_publishing: bool = False) -> Iterator[None]:
    """Fail the job at its first directory commit: just after the rename, or just before if ``before_publishing``."""
    original_new_child = SharedPath.new_child

    @contextmanager
    def failing_new_child(parent_dir: SharedPath, name: str) -> Iterator[SharedPath]:
        with original_new_child(parent_dir, name) as staging_dir:
            yield staging_dir
            if before_publishing:
                raise Stop("stopped by the test")
        raise Stop("stopped by the test")

    with mock.patch.object(SharedPath, "new_child", failing_new_child):
        yield


def run_with_injected_failures(job: Callable[[], Result]) -> Result:
    """Rerun a job until it completes, injecting a failure after each committed write."""
    for failure_count in range(20):
        try:
            with stopping():
                result = job()
            assert failure_count, "the job wrote nothing"
            return result
        except (Stop, StreamingQueryException) as error:
            if "stopped by the test" not in str(error):
                raise
    raise AssertionError("the job keeps repeating its writes")
