"""Append-only tables that are written one named batch at a time.

Parquet has no transactions, so each batch is written to a hidden staging directory and committed with a single
rename. An interrupted job therefore leaves no partial output, and a retried write is skipped because its batch
already exists. A table supports any number of readers, but only one job at a time per writer name.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import groupby
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    format_string,
    regexp_extract,
    url_decode,
)
from pyspark.sql.types import StructType

from carbontally.schemas import STRING, schema
from carbontally.session import get_shuffle_partitions
from carbontally.sources.files import SharedPath
from carbontally.sources.readers import create_empty_df
from carbontally.sources.writers import write_with_metrics

# Partition column used to write several batch directories in a single job.
BATCH_ID_COLUMN = "portion"

_PARTITION_PREFIX = f"{BATCH_ID_COLUMN}="
_RANGES_DIR = "_ranges"
# Allowed batch counts for a compacted range, and the maximum size in bytes worth compacting.
_RANGE_WIDTHS = [10**power for power in range(1, 10)]
_MAX_RANGE_SIZE = 2**30
_BYTES_PER_FILE = 128 * 2**20
_DAYS_PER_BUCKET = 32


@dataclass(frozen=True, order=True)
class BatchId:
    """Identifies a write by its writer name and sequential, zero-based batch number."""

    writer: str
    number: int = 0

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.-]+", self.writer):
            raise ValueError(
                f"a writer's name takes only letters, digits, '_', '.' and '-': {self.writer!r}"
            )

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:010d}"

    @classmethod
    def parse(cls, name: str) -> BatchId:
        writer, _, number = name.rpartition("-")
        return cls(writer, int(number))


@dataclass(frozen=True)
class BatchRange:
    """One writer's batches from ``first`` to ``last``, inclusive. Range widths are powers of ten, and ranges nest."""

    writer: str
    first: int
    last: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.first:010d}-{self.last:010d}"

    @classmethod
    def parse(cls, name: str) -> BatchRange:
        writer, first, last = name.rsplit("-", 2)
        return cls(writer, int(first), int(last))

    @classmethod
    def around(cls, batch_id: BatchId) -> Iterator[BatchRange]:
        """Yield the ranges that could contain the batch, widest first."""
        for width in reversed(_RANGE_WIDTHS):
            first = batch_id.number - batch_id.number % width
            yield cls(batch_id.writer, first, first + width - 1)

    def portions(self) -> list[BatchId]:
        return [
            BatchId(self.writer, number) for number in range(self.first, self.last + 1)
        ]

    def tenths(self) -> list[BatchId] | list[BatchRange]:
        """Return the ten direct children of this range, either subranges or individual batches."""
        width = (self.last - self.first + 1) // 10
        if width == 1:
            return self.portions()
        return [
            BatchRange(self.writer, first, first + width - 1)
            for first in range(self.first, self.last, width)
        ]


def _to_batch_range(segment: BatchId | BatchRange) -> BatchRange:
    return (
        BatchRange(segment.writer, segment.number, segment.number)
        if isinstance(segment, BatchId)
        else segment
    )


class BatchSink(Protocol):
    """A destination that jobs write batches to."""

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the batch has been committed."""


class StaleCheckpointError(RuntimeError):
    """Raised when a job's write-ahead log or checkpoint is behind its outputs."""


def require_uncommitted_batch(
    sinks: Iterable[BatchSink], batch_id: BatchId, state_path: SharedPath
) -> None:
    """Raise if any sink already has a batch that the job considers new, since its rows would be skipped."""
    if any(sink.has(batch_id) for sink in sinks):
        raise StaleCheckpointError(
            f"the outputs already hold {batch_id}, which {state_path} does not know of; "
            "use the state that they were written with, or start new outputs"
        )


def get_uncommitted_batches(
    sink: BatchSink, batch_ids: Sequence[BatchId]
) -> Sequence[BatchId]:
    """Return the batches missing from the sink. Assumes one writer's consecutive batches, committed in order."""
    return batch_ids[
        bisect_left(batch_ids, True, key=lambda batch_id: not sink.has(batch_id)) :
    ]


def partition_by_batch(
    df: DataFrame,
    batch_number: Column,
    batch_ids: Sequence[BatchId],
    columns: StructType,
) -> DataFrame:
    """Filter to the given consecutive batches by ``batch_number`` and repartition by :data:`BATCH_ID_COLUMN`.

    That column is added and holds the batch ID, so each batch goes to one task and produces one file. The partition
    count is set explicitly because the cost depends on the number of files rather than their size.
    """
    first, last = batch_ids[0], batch_ids[-1]
    batch_id_col = format_string(f"{first.writer}-%010d", batch_number).alias(
        BATCH_ID_COLUMN
    )
    batches_df = df.filter(batch_number.between(first.number, last.number)).select(
        *columns.names, batch_id_col
    )
    return batches_df.repartition(
        min(len(batch_ids), get_shuffle_partitions(df.sparkSession)), BATCH_ID_COLUMN
    )


class BatchDirectory:
    """A directory with one ``portion=<batch_id>`` subdirectory per batch."""

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        self.spark = spark
        self.path = SharedPath(spark, path)

    def portions(self, writer: str | None = None) -> list[BatchId]:
        """List all batch IDs, or those of one writer in write order."""
        batch_ids = map(BatchId.parse, self.path.children(_PARTITION_PREFIX))
        return [batch_id for batch_id in batch_ids if writer in (None, batch_id.writer)]

    def folder_of(self, batch_id: BatchId) -> SharedPath:
        return self.path / f"{_PARTITION_PREFIX}{batch_id}"

    def has(self, batch_id: BatchId) -> bool:
        return self.folder_of(batch_id).exists()

    def write_once(self, batch_id: BatchId, write_fn: Callable[[str], None]) -> bool:
        """Write the batch with ``write_fn`` unless it already exists. Return whether it was written."""
        if self.has(batch_id):
            return False
        with self.path.new_child(f"{_PARTITION_PREFIX}{batch_id}") as staging_dir:
            write_fn(str(staging_dir))
        return True

    def write_each(
        self,
        batch_ids: Sequence[BatchId],
        write_fn: Callable[[str], None],
        on_commit: Callable[[], None] = lambda: None,
    ) -> None:
        """Stage new batches with ``write_fn``, partitioned by :data:`BATCH_ID_COLUMN`, then commit each in turn."""
        with self.path.new_children(
            [f"{_PARTITION_PREFIX}{batch_id}" for batch_id in batch_ids], on_commit
        ) as staging_dir:
            write_fn(str(staging_dir))


class AppendTable(BatchDirectory):
    """An append-only table, partitioned by batch and readable by any Parquet reader.

    Streaming writes would leave readers with thousands of tiny directories, so each complete range of 10, 100 or more
    small batches is also compacted into one directory under ``_ranges``, which this class reads instead. The directory
    name identifies the batches it contains, so replayed batches are still skipped. Other readers ignore ``_ranges``
    and keep reading the original batches. An append looks up a few directories by name and lists none, so its cost
    does not grow with the table.

    A segment is either a single batch or a compacted range.
    """

    def __init__(
        self, spark: SparkSession, path: str | SharedPath, columns: StructType
    ):
        super().__init__(spark, path)
        self.columns = columns
        self._ranges = self.path / _RANGES_DIR

    def ranges(self) -> set[BatchRange]:
        return {
            BatchRange.parse(name)
            for name in self._ranges.children()
            if name != "_drafts"
        }

    def portions(self, writer: str | None = None) -> list[BatchId]:
        """List batch IDs in order, optionally for one writer, including those that remain only in a compacted range."""
        compacted_ids = (
            batch_range.portions()
            for batch_range in self.ranges()
            if writer in (None, batch_range.writer)
        )
        return sorted(set(super().portions(writer)).union(*compacted_ids))

    def last_portions(self) -> dict[str, BatchId]:
        """Return each writer's latest batch, which always has its own directory."""
        latest_by_writer = {
            name.rpartition("-")[0]: name
            for name in self.path.children(_PARTITION_PREFIX)
        }
        return {
            writer: BatchId.parse(name) for writer, name in latest_by_writer.items()
        }

    def has(self, batch_id: BatchId) -> bool:
        if super().has(batch_id):
            return True
        return self._ranges.exists() and any(
            self._folder(batch_range).exists()
            for batch_range in BatchRange.around(batch_id)
        )

    def append(self, df: DataFrame, batch_id: BatchId) -> bool:
        """Append the rows unless the batch already exists. Return whether they were appended."""
        appended = self.write_once(
            batch_id,
            lambda staging_dir: self._write(
                df.select(*self.columns.names), staging_dir, batch_id
            ),
        )
        self._merge_up_to(batch_id)
        return appended

    def append_each(
        self, df: DataFrame, batch_number: Column, batch_ids: Sequence[BatchId]
    ) -> None:
        """Append one writer's consecutive batches as :meth:`append` does, splitting the rows by ``batch_number``.

        A single Spark job writes all the batches. Only the widest ranges they complete are compacted.
        """
        if pending_ids := get_uncommitted_batches(self, batch_ids):
            self.write_each(
                pending_ids,
                partition_by_batch(df, batch_number, pending_ids, self.columns)
                .write.partitionBy(BATCH_ID_COLUMN)
                .parquet,
            )
        last_id = batch_ids[-1]
        while last_id.number >= batch_ids[0].number:
            compacted_range = self._merge_up_to(last_id)
            last_id = BatchId(
                last_id.writer,
                (compacted_range.first if compacted_range else last_id.number) - 1,
            )

    def _write(self, df: DataFrame, staging_dir: str, batch_id: BatchId) -> None:
        df.write.parquet(staging_dir)

    def read(self, writer: str | None = None) -> DataFrame:
        """Read all rows, or only those appended by ``writer``."""
        segments = _get_outermost_ranges(self._present(writer))
        return (
            self._scan(segments).select(*self.columns.names)
            if segments
            else create_empty_df(self.spark, self.columns)
        )

    def read_portions(self, *batch_ids: BatchId) -> DataFrame:
        """Read the given batches, scanning as few directories as possible."""
        if not batch_ids:
            return create_empty_df(self.spark, self.columns)
        segments = self._holders(batch_ids)
        requested_ids = set(batch_ids)
        df = self._scan(segments)
        ranges = [segment for segment in segments if isinstance(segment, BatchRange)]
        if excluded_ids := [
            f"'{batch_id}'"
            for batch_range in ranges
            for batch_id in batch_range.portions()
            if batch_id not in requested_ids
        ]:
            df = df.filter(
                f"_portion IS NULL OR _portion NOT IN ({', '.join(excluded_ids)})"
            )
        return df.select(*self.columns.names)

    def unused_folders(self) -> list[SharedPath]:
        """List directories superseded by compaction. They can be deleted once this class is the table's only reader."""
        segments = self._present()
        required_segments = {
            *_get_outermost_ranges(segments),
            *self.last_portions().values(),
        }
        return [
            self._folder(segment)
            for segment in segments
            if segment not in required_segments
        ]

    def _present(self, writer: str | None = None) -> list[BatchId | BatchRange]:
        """List the batches and ranges that have their own directory."""
        segments = [*super().portions(), *sorted(self.ranges(), key=str)]
        return [segment for segment in segments if writer in (None, segment.writer)]

    def _holders(self, batch_ids: Iterable[BatchId]) -> list[BatchId | BatchRange]:
        """Resolve batches to distinct segments: the widest compacted range containing each, or the batch itself."""
        ranges, segments = self.ranges(), []
        for batch_id in sorted(batch_ids):
            previous = segments[-1] if segments else None
            if not (
                isinstance(previous, BatchRange)
                and previous.writer == batch_id.writer
                and batch_id.number <= previous.last
            ):
                segments.append(
                    next(
                        (
                            candidate
                            for candidate in BatchRange.around(batch_id)
                            if candidate in ranges
                        ),
                        batch_id,
                    )
                )
        return segments

    def _folder(self, segment: BatchId | BatchRange) -> SharedPath:
        return (
            self.folder_of(segment)
            if isinstance(segment, BatchId)
            else self._ranges / str(segment)
        )

    def _scan(self, segments: Iterable[BatchId | BatchRange]) -> DataFrame:
        """Read the segments. Rows from a compacted range carry their batch ID in ``_portion``."""
        paths = [str(self._folder(segment)) for segment in segments]
        return self.spark.read.schema(schema(self.columns, _portion=STRING)).parquet(
            *paths
        )

    def _merge_up_to(self, batch_id: BatchId) -> BatchRange | None:
        """Compact and return the widest range that this batch completes and that fits the size limit, if any."""
        for batch_range in (
            candidate
            for candidate in BatchRange.around(batch_id)
            if candidate.last == batch_id.number
        ):
            if self._folder(batch_range).exists():
                return batch_range
            if sizes := self._mergeable(batch_range):
                batch_id_from_path = regexp_extract(
                    url_decode("_metadata.file_path"),
                    f"/{_PARTITION_PREFIX}([^/]+)/[^/]+$",
                    1,
                )
                df = self._scan(sizes).withColumn(
                    "_portion", coalesce("_portion", batch_id_from_path)
                )
                with self._ranges.new_child(str(batch_range)) as staging_dir:
                    df.coalesce(
                        sum(sizes.values()) // _BYTES_PER_FILE + 1
                    ).write.parquet(str(staging_dir))
                return batch_range
        return None

    def _mergeable(self, batch_range: BatchRange) -> dict[BatchId | BatchRange, int]:
        """Map the widest segments within a range to their sizes in bytes.

        Return an empty dict if a batch is missing or the total size exceeds the limit.
        """
        pending = batch_range.tenths()
        sizes = {}
        total_bytes = 0
        while pending and total_bytes <= _MAX_RANGE_SIZE:
            segment = pending.pop()
            if self._folder(segment).exists():
                sizes[segment] = self._folder(segment).size()
                total_bytes += sizes[segment]
            elif isinstance(segment, BatchRange):
                pending += segment.tenths()
            else:
                return {}
        return sizes if total_bytes <= _MAX_RANGE_SIZE else {}


def _get_outermost_ranges(
    segments: Iterable[BatchId | BatchRange],
) -> list[BatchId | BatchRange]:
    """Return the segments that are not contained in any other segment."""
    segments_by_range = {_to_batch_range(segment): segment for segment in segments}
    outermost = []
    for batch_range in sorted(
        segments_by_range, key=lambda r: (r.writer, r.first, -r.last)
    ):
        if (
            not outermost
            or batch_range.writer != outermost[-1].writer
            or batch_range.first > outermost[-1].last
        ):
            outermost.append(batch_range)
    return [segments_by_range[batch_range] for batch_range in outermost]


class DateIndexedTable(AppendTable):
    """An append-only table that indexes batches by day on write, so reads can skip batches for other days.

    ``day`` evaluates to a row's day as an integer. Index entries are empty ``_days/<day>/<batch_id>`` directories,
    created before the batch is committed; an entry for a batch that never commits is harmless. A batch that covers
    most days of a 32-day bucket, such as a bulk load, gets a single entry for that bucket instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | SharedPath,
        columns: StructType,
        day: Column,
    ):
        super().__init__(spark, path, columns)
        self.day = day
        self._notes = self.path / "_days"

    def _write(self, df: DataFrame, staging_dir: str, batch_id: BatchId) -> None:
        self._notes.make_folder()
        metrics = write_with_metrics(
            df,
            lambda observed_df: observed_df.write.parquet(staging_dir),
            days=collect_set(self.day),
        )
        for bucket, days in groupby(sorted(metrics["days"]), _get_day_bucket):
            days = [str(day) for day in days]
            for index_key in [bucket] if 2 * len(days) > _DAYS_PER_BUCKET else days:
                (self._notes / index_key / str(batch_id)).make_folder()

    def append_each(
        self, df: DataFrame, batch_number: Column, batch_ids: Sequence[BatchId]
    ) -> None:
        """Append the batches one at a time, since each batch's days must be indexed."""
        for batch_id in batch_ids:
            self.append(df.filter(batch_number == batch_id.number), batch_id)

    def rows_on(self, days: set[int]) -> DataFrame:
        if not self._notes.exists() and self.last_portions():
            raise StaleCheckpointError(
                f"{self._notes} is missing; copy a table together with its empty folders"
            )
        index_dirs = (
            self._notes / index_key
            for index_key in {*map(str, days), *map(_get_day_bucket, days)}
        )
        indexed_ids = {
            BatchId.parse(name)
            for index_dir in index_dirs
            for name in index_dir.children()
        }
        uncommitted_ids = {
            segment
            for segment in self._holders(indexed_ids)
            if not self._folder(segment).exists()
        }
        return self.read_portions(*indexed_ids - uncommitted_ids).filter(
            self.day.isin(sorted(days))
        )


def _get_day_bucket(day: int) -> str:
    return f"from{day - day % _DAYS_PER_BUCKET}"


def collect_distinct_days(df: DataFrame, day: Column) -> set[int]:
    """Collect the distinct days to the driver, which is safe because calendar days have low cardinality."""
    return {row[0] for row in df.select(day).distinct().collect()}


class WriteAheadLog:
    """Logs a job's result for each ``key`` before writing to any of its ``outputs``.

    Multiple outputs cannot be written atomically, so ``deliver`` derives them from a batch in the log. If a job stops
    between two outputs, the next run writes the rest from the same logged results. If each key always has the same
    ``day``, pass that column to avoid scanning the whole log on every run.
    """

    def __init__(
        self,
        path: SharedPath,
        columns: StructType,
        key: str,
        writer: str,
        deliver: Callable[[DataFrame, BatchId], None],
        outputs: Sequence[BatchSink],
        day: Column | None = None,
    ):
        spark = path.spark
        self.table = (
            AppendTable(spark, path, columns)
            if day is None
            else DateIndexedTable(spark, path, columns, day)
        )
        self.key = key
        self.writer = writer
        self.deliver = deliver
        self.outputs = outputs

    def read(self) -> DataFrame:
        """Read all logged results."""
        return self.table.read()

    def commit_new(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Recover any interrupted run, then transform, log and deliver the rows whose key is not yet logged.

        ``df`` is computed only once.
        """
        last_id = self.table.last_portions().get(self.writer)
        batch_id = BatchId(self.writer, last_id.number + 1 if last_id else 0)
        require_uncommitted_batch(self.outputs, batch_id, self.table.path)
        with ExitStack() as exit_stack:
            if last_id:
                self._finish(last_id)
                df = self._unseen(df, exit_stack)
                if df.isEmpty():
                    return
            self.table.append(transform(df), batch_id)
        self._finish(batch_id)

    def _unseen(self, df: DataFrame, exit_stack: ExitStack) -> DataFrame:
        def persist_until_exit(input_df: DataFrame) -> DataFrame:
            exit_stack.callback(input_df.unpersist)
            return input_df.persist()

        if not isinstance(self.table, DateIndexedTable):
            return persist_until_exit(df.join(self.table.read(), self.key, "left_anti"))
        df = persist_until_exit(df)
        return df.join(
            self.table.rows_on(collect_distinct_days(df, self.table.day)),
            self.key,
            "left_anti",
        )

    def _finish(self, batch_id: BatchId) -> None:
        delivery_marker = self.table.path / "_delivered" / str(batch_id)
        if not delivery_marker.exists():
            self.deliver(self.table.read_portions(batch_id), batch_id)
            delivery_marker.make_folder()
