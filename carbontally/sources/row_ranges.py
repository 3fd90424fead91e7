"""A Parquet streaming source with row-based offsets, so that a micro-batch can end in the middle of a file.

Spark's built-in file source reads whole files. This source logs files in discovery order, which gives every row a
stable row number. An offset is a row number, and a batch is a range of rows for which tasks read only the overlapping
row groups.

A row group can only be decoded from its start, so small batches would decode a large one thousands of times. The first
task that would have to skip many rows caches a copy split into small row groups, and later tasks read from that copy.

A micro-batch has a roughly fixed cost regardless of how few rows it has. Consumers can therefore opt to read a long
backlog several batches at a time, combined as the numbered parts of one micro-batch.

This module is pickled by value for Spark's Python workers, so it imports nothing from this library. The workers open
files through Arrow, which supports local paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import json
import sys
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column holding the zero-based index of the micro-batch part that a row belongs to.
BATCH_PART_COLUMN = "batch_part"

_ROWS_PER_TASK = 500_000
_MULTIPART_ROWS_PER_TASK = 2**16
_ROWS_PER_READ = 4096
_BYTES_PER_READ = 2**20
_MAX_SKIPPED_BATCHES = 16
# Combining batches delays the first one, so a backlog of up to this many batches is read one batch at a time.
_SHORT_BACKLOG_THRESHOLD = 16


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _iter_data_files(
    filesystem: fs.FileSystem, entry: fs.FileInfo
) -> Iterator[fs.FileInfo]:
    """Recursively yield the files at or under ``entry``, skipping names that start with '_' or '.' as Spark does."""
    if entry.is_file:
        yield entry
        return
    for child in filesystem.get_file_info(
        fs.FileSelector(entry.path, allow_not_found=True)
    ):
        if not child.base_name.startswith(("_", ".")):
            yield from _iter_data_files(filesystem, child)


class _FileLog:
    """A log of discovered files, where ``files[i]`` covers the row offsets ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, uri: str):
        self._system, self._folder = _open(uri)
        self._system.create_dir(self._folder)
        self.files: list[str] = []
        self.bounds = [0]
        entries = _iter_data_files(
            self._system, self._system.get_file_info(self._folder)
        )
        for path in sorted(entry.path for entry in entries):
            with self._system.open_input_stream(path) as log_file:
                self._extend(json.loads(log_file.read()))

    def add(self, row_counts: dict[str, int]) -> None:
        """Atomically append files and their row counts to the log."""
        file_name = f"{len(self.files):012d}.json"
        with self._system.open_output_stream(
            f"{self._folder}/_{file_name}"
        ) as staging_file:
            staging_file.write(json.dumps(row_counts).encode())
        self._system.move(f"{self._folder}/_{file_name}", f"{self._folder}/{file_name}")
        self._extend(row_counts)

    def _extend(self, row_counts: dict[str, int]) -> None:
        for path, num_rows in row_counts.items():
            self.files.append(path)
            self.bounds.append(self.bounds[-1] + num_rows)

    def slices(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Yield the index and file-relative row range of each file that overlaps ``[start, end)``."""
        if end > self.bounds[-1]:
            raise RuntimeError(
                f"{self._folder} lacks files that the stream has read; keep it with the checkpoint"
            )
        for file_index in range(
            bisect_right(self.bounds, start) - 1, bisect_right(self.bounds, end - 1)
        ):
            file_start, file_end = self.bounds[file_index : file_index + 2]
            yield file_index, max(start - file_start, 0), min(
                end, file_end
            ) - file_start


def _iter_overlapping_row_groups(
    file: pq.ParquetFile, start: int, end: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the index and group-relative row range of each row group that overlaps ``[start, end)``."""
    for row_group in range(file.num_row_groups):
        if end <= 0:
            return
        num_rows = file.metadata.row_group(row_group).num_rows
        if start < num_rows:
            yield row_group, max(start, 0), min(end, num_rows)
        start, end = start - num_rows, end - num_rows


def _read_row_group_range(
    file: pq.ParquetFile, columns: list[str], row_group: int, start: int, end: int
) -> Iterator[pa.RecordBatch]:
    for batch in file.iter_batches(
        _ROWS_PER_READ, [row_group], columns, use_threads=False
    ):
        if start < len(batch):
            yield batch[max(start, 0) : end].select(columns)
        start, end = start - len(batch), end - len(batch)
        if end <= 0:
            return


def _split_row_group(
    file: pq.ParquetFile, columns: list[str], row_group: int, cache_dir: str
) -> pq.ParquetFile:
    """Return a cached copy of a row group split into small row groups, writing it if it does not exist.

    The write is idempotent: every attempt of every task produces the same file.
    """
    filesystem, cache_dir = _open(cache_dir)
    path = f"{cache_dir}/{row_group}.parquet"
    staging_path = f"{cache_dir}/_{uuid.uuid4().hex}"
    if not filesystem.get_file_info(path).is_file:
        filesystem.create_dir(cache_dir)
        arrow_schema = pa.schema(map(file.schema_arrow.field, columns))
        with pq.ParquetWriter(
            staging_path, arrow_schema, filesystem, write_statistics=False
        ) as writer:
            for batch in _read_row_group_range(
                file, columns, row_group, 0, file.metadata.row_group(row_group).num_rows
            ):
                writer.write_batch(batch)
        filesystem.move(staging_path, path)
    return pq.ParquetFile(path, filesystem=filesystem)


@dataclass(frozen=True)
class _FileSlice:
    """The row range ``[start, end)`` of a file, and the cache directory for its split row groups."""

    path: str
    start: int
    end: int
    copies: str

    def rows(
        self, filesystem: fs.FileSystem, columns: list[str], max_skipped_rows: int
    ) -> Iterator[pa.RecordBatch]:
        with pq.ParquetFile(
            self.path, filesystem=filesystem, buffer_size=_BYTES_PER_READ
        ) as file:
            for row_group, start, end in _iter_overlapping_row_groups(
                file, self.start, self.end
            ):
                if start <= max_skipped_rows:
                    yield from _read_row_group_range(
                        file, columns, row_group, start, end
                    )
                    continue
                with _split_row_group(
                    file, columns, row_group, self.copies
                ) as cached_file:
                    for group_range in _iter_overlapping_row_groups(
                        cached_file, start, end
                    ):
                        yield from _read_row_group_range(
                            cached_file, columns, *group_range
                        )


@dataclass
class _RowRangePartition(InputPartition):
    """One task's file slices, its first row's offset in the micro-batch (``place``), and the rows per part."""

    slices: list[_FileSlice]
    place: int
    part_rows: int | None


class _RowRangeReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str], columns: StructType):
        self._path = options["path"]
        self._log_path = options["log"]
        self._batch_rows = int(options["rows"])
        self._columns = to_arrow_schema(columns)
        self._opened_log: _FileLog | None = None
        self._most_parts = int(options.get("parts", 1))
        self._planned = self.initialOffset()
        self._scratch = options["scratch"]
        self._copies: dict[int, str] = {}

    @property
    def _log(self) -> _FileLog:
        """The file log, opened lazily so that it is not serialized with the reader sent to tasks."""
        self._opened_log = self._opened_log or _FileLog(self._log_path)
        return self._opened_log

    def initialOffset(self) -> dict:
        return {"row": 0}

    def latestOffset(self) -> dict:
        """Return the offset one micro-batch past the last planned offset.

        New files are discovered only when the backlog is smaller than one batch. The offset of a multipart batch
        includes the part size, so a replay produces the same parts even if the options change.
        """
        start = self._planned["row"]
        if self._log.bounds[-1] < start + self._batch_rows:
            self._note_new_files()
        backlog = self._log.bounds[-1] - start
        if (
            self._most_parts > 1
            and backlog > _SHORT_BACKLOG_THRESHOLD * self._batch_rows
        ):
            return {
                "row": start + min(backlog, self._most_parts * self._batch_rows),
                "part_rows": self._batch_rows,
            }
        return (
            {"row": start + min(backlog, self._batch_rows)}
            if backlog
            else self._planned
        )

    def _note_new_files(self) -> None:
        filesystem, root = _open(self._path)
        known_paths = set(self._log.files)
        new_files = [
            file
            for file in _iter_data_files(filesystem, filesystem.get_file_info(root))
            if file.path not in known_paths
        ]
        new_files.sort(key=lambda file: (file.mtime_ns, file.path))
        if new_files:
            self._log.add(
                {
                    file.path: pq.read_metadata(
                        file.path, filesystem=filesystem
                    ).num_rows
                    for file in new_files
                }
            )

    def partitions(self, start: dict, end: dict) -> list[_RowRangePartition]:
        """Plan the input partitions for an offset range.

        Spark also calls this first after a restart, which is how the reader recovers its position.
        """
        self._planned = end
        start_row = start["row"]
        end_row = end["row"]
        rows_per_part = end.get("part_rows")
        rows_per_task = _MULTIPART_ROWS_PER_TASK if rows_per_part else _ROWS_PER_TASK
        task_starts = range(start_row, max(end_row, start_row + 1), rows_per_task)
        slices_by_offset = {
            row - start_row: self._log.slices(row, min(row + rows_per_task, end_row))
            for row in task_starts
        }
        return [
            _RowRangePartition(
                [self._slice(*file_range) for file_range in slices],
                row_offset,
                rows_per_part,
            )
            for row_offset, slices in slices_by_offset.items()
        ]

    def _slice(self, file_index: int, start: int, end: int) -> _FileSlice:
        cache_dir = self._copies.setdefault(
            file_index, f"{self._scratch}/{uuid.uuid4().hex}"
        )
        return _FileSlice(self._log.files[file_index], start, end, cache_dir)

    def read(self, partition: _RowRangePartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _open(self._path)
        typical_read_rows = (
            _MULTIPART_ROWS_PER_TASK
            if partition.part_rows
            else max(self._batch_rows, _ROWS_PER_READ)
        )
        has_parts = self._most_parts > 1
        row_offset = partition.place
        data_columns = self._columns.names[:-1] if has_parts else self._columns.names
        for file_slice in partition.slices:
            for batch in file_slice.rows(
                filesystem, data_columns, _MAX_SKIPPED_BATCHES * typical_read_rows
            ):
                if has_parts:
                    part_indices = np.arange(row_offset, row_offset + len(batch)) // (
                        partition.part_rows or sys.maxsize
                    )
                    batch, row_offset = batch.append_column(
                        BATCH_PART_COLUMN, pa.array(part_indices)
                    ), row_offset + len(batch)
                yield batch.cast(self._columns)

    def commit(self, end: dict) -> None:
        """Delete the row groups that this run cached for files that are now fully processed."""
        for file_index in [
            index for index in self._copies if self._log.bounds[index + 1] <= end["row"]
        ]:
            filesystem, cache_dir = _open(self._copies.pop(file_index))
            if filesystem.get_file_info(cache_dir).type == fs.FileType.Directory:
                filesystem.delete_dir(cache_dir)


class RowRangeDataSource(DataSource):
    """A streaming data source that reads Parquet files by row range.

    Options are ``path`` (the input), ``rows`` (maximum rows per batch), ``log`` (file log directory), ``scratch``
    (row group cache directory) and ``parts`` (maximum batches to combine into one micro-batch). If ``parts`` is
    greater than 1, the schema must end with :data:`BATCH_PART_COLUMN`.
    """

    @classmethod
    def name(cls) -> str:
        return "carbontally_row_ranges"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _RowRangeReader(self.options, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
