"""Merge-on-read upserts for Parquet: changes are written as deltas and merged with a ``groupBy`` at read time."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from carbontally.schemas import LONG, schema
from carbontally.session import fits_broadcast
from carbontally.sources.files import SharedPath
from carbontally.sources.portions import StaleCheckpointError, BatchId, BatchDirectory
from carbontally.sources.readers import create_empty_df
from carbontally.sources.versions import VersionedDirectory

_BASE_BATCH_ID = BatchId("_base")
_MANIFEST_FILE = "_manifest.json"


class ConcurrentModificationError(RuntimeError):
    """Raised when a table has changed since the snapshot that its replacement was derived from."""


class KeyedTable:
    """A table with one row per key, whose write cost scales with the micro-batch size rather than the table size.

    The table consists of a few bases plus the deltas written since the last one, each with unique keys.
    ``merge_exprs`` are the aggregate expressions that combine them. Every ``fold_after`` deltas are compacted into
    a new base, along with earlier bases that are not much larger, so large bases are rarely rewritten. Each base
    starts a new version, whose manifest lists the active bases and the batches they contain.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | SharedPath,
        columns: StructType,
        keys: Sequence[str],
        merge_exprs: Sequence[Column],
        fold_after: int = 20,
    ):
        self.spark = spark
        self.versions = VersionedDirectory(spark, path)
        self.columns = columns
        self.keys = list(keys)
        self.merges = list(merge_exprs)
        self.fold_after = fold_after
        self.properties = self.state().properties
        self._last_read: TableSnapshot | None = None

    def state(self) -> TableSnapshot:
        return TableSnapshot(self.versions)

    def exists(self) -> bool:
        return self.versions.current() is not None

    def last_portion(self, writer: str) -> BatchId | None:
        batch_number = self.state().applied.get(writer)
        return None if batch_number is None else BatchId(writer, batch_number)

    def has(self, batch_id: BatchId) -> bool:
        last_batch = self.last_portion(batch_id.writer)
        return last_batch is not None and last_batch.number >= batch_id.number

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current snapshot. ``predicate`` is applied to the file scan, before the merge."""
        self._last_read = snapshot = self.state()
        return self._live(self._merged(snapshot.bases + snapshot.changes, predicate))

    def read_before(
        self, batch_id: BatchId, predicate: Column | None = None
    ) -> DataFrame:
        """Read the version that ``batch_id`` was added to, excluding that batch and its writer's later ones."""
        snapshot = TableSnapshot(self.versions, batch_id)
        if batch_id not in snapshot.left_out:
            raise StaleCheckpointError(
                f"{self.versions.path} lacks the version that {batch_id} was added to"
            )
        return self._live(self._merged(snapshot.bases + snapshot.changes, predicate))

    def add(self, changes_df: DataFrame, batch_id: BatchId) -> bool:
        """Write the changes as a delta unless the batch was already applied; return whether they were written."""
        if self.has(batch_id):
            return False
        # Retry if a concurrent replace leaves the delta in a superseded version.
        while not self.has(batch_id):
            self._open_version().write_once(
                batch_id,
                self._change_writer(changes_df.select(*self.columns.names)).parquet,
            )
        self.fold_if_due()
        return True

    def replace(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        check: Callable[[DataFrame], None] | None = None,
        based_on: TableSnapshot | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as read back, including any extra columns.

        ``batch_id`` is recorded as applied in the same commit. ``check`` validates the written rows before they are
        published and can raise to abort the commit. The commit also fails if the table has changed since the snapshot
        ``based_on`` (by default, this instance's last :meth:`read`), because ``df`` would silently undo that change.
        """
        version = self._publish(
            df, [], based_on or self._last_read or self.state(), batch_id, check
        )
        self._last_read = None
        return self._read_base(version, df)

    def fold_if_due(self) -> None:
        if len(self.state().changes) >= self.fold_after:
            self.fold()

    def fold(self) -> None:
        """Compact the deltas into a new base, adding the newest bases while each is at most twice the size so far."""
        snapshot = self.state()
        retained_bases = list(snapshot.bases)
        paths_to_compact = list(snapshot.changes)
        total_bytes = sum(path.size() for path in paths_to_compact)
        while retained_bases and retained_bases[-1].size() <= 2 * total_bytes:
            total_bytes += retained_bases[-1].size()
            paths_to_compact.append(retained_bases.pop())
        merged_df = self._merged(paths_to_compact)
        self._publish(
            merged_df if retained_bases else self._live(merged_df),
            retained_bases,
            snapshot,
        )

    def unused_versions(self) -> list[SharedPath]:
        """Return the unreferenced version directories, which can be deleted once their readers have finished."""
        snapshot = self.state()
        referenced = {base.parent.name for base in snapshot.bases}
        return [
            self.versions.path / name
            for name in self.versions.names()[:-1]
            if name not in referenced
        ]

    def _open_version(self) -> BatchDirectory:
        return BatchDirectory(
            self.spark, self.versions.current() or self._publish(None, [], self.state())
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _change_writer(self, changes_df: DataFrame) -> DataFrameWriter:
        return self._writer(changes_df)

    def _scan(
        self, root: SharedPath, paths: list[SharedPath], columns: StructType
    ) -> DataFrame:
        return (
            self.spark.read.schema(columns)
            .option("basePath", str(root))
            .parquet(*map(str, paths))
        )

    def _read_base(self, version: SharedPath, written_df: DataFrame) -> DataFrame:
        base_path = _get_base_path(version)
        return self._scan(base_path, [base_path], written_df.schema).select(
            *written_df.columns
        )

    def _merged(
        self, paths: list[SharedPath], predicate: Column | None = None
    ) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.columns)

        def scan(scan_paths: list[SharedPath]) -> DataFrame:
            df = self._scan(self.versions.path, scan_paths, self.columns)
            return (df if predicate is None else df.filter(predicate)).select(
                *self.columns.names
            )

        def merge(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.keys).agg(*self.merges).select(*self.columns.names)

        all_df = scan(paths)
        if len(paths) == 1:
            return all_df
        if fits_broadcast(all_df):
            return merge(all_df)
        oldest_df = scan(paths[:1])
        newer_df = scan(paths[1:])
        if fits_broadcast(oldest_df) or not fits_broadcast(newer_df):
            return merge(all_df)
        # Few keys have changed, so merge only those and avoid shuffling the rest of the table.
        join_condition = [oldest_df[key].eqNullSafe(newer_df[key]) for key in self.keys]
        merged_df = merge(
            oldest_df.join(newer_df, join_condition, "left_semi").union(newer_df)
        )
        return oldest_df.join(newer_df, join_condition, "left_anti").union(merged_df)

    def _publish(
        self,
        base_df: DataFrame | None,
        older_bases: list[SharedPath],
        based_on: TableSnapshot,
        batch_id: BatchId | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> SharedPath:
        manifest = {
            "older_bases": [base.parent.name for base in older_bases],
            "applied": based_on.applied
            | ({batch_id.writer: batch_id.number} if batch_id else {}),
            "properties": self.properties,
        }

        def write_version(staging_dir: SharedPath) -> None:
            if base_df is not None:
                self._writer(base_df).parquet(str(_get_base_path(staging_dir)))
            if check:
                check(self._read_base(staging_dir, base_df))
            (staging_dir / _MANIFEST_FILE).write_text(json.dumps(manifest))
            if self.state().parts() != based_on.parts():
                raise ConcurrentModificationError(
                    f"{self.versions.path} was changed meanwhile; read it again and repeat"
                )

        return self.versions.publish(write_version)


def _get_base_path(version: SharedPath) -> SharedPath:
    return BatchDirectory(version.spark, version).folder_of(_BASE_BATCH_ID)


class TableSnapshot:
    """The bases and deltas of a table, optionally excluding the batch ``before`` and its writer's later ones."""

    def __init__(self, versions: VersionedDirectory, before: BatchId | None = None):
        self.bases: list[SharedPath] = []
        self.changes: list[SharedPath] = []
        self.left_out: list[BatchId] = []
        self.applied: dict[str, int] = {}
        self.properties: dict = {}
        for version in (versions.path / name for name in reversed(versions.names())):
            manifest = json.loads((version / _MANIFEST_FILE).read_text())
            if before and manifest["applied"].get(before.writer, -1) >= before.number:
                continue
            self.bases = [
                _get_base_path(versions.path / name) for name in manifest["older_bases"]
            ]
            self.applied = manifest["applied"]
            self.properties = manifest["properties"]
            batch_dir = BatchDirectory(versions.spark, version)
            for batch_id in batch_dir.portions():
                if batch_id == _BASE_BATCH_ID:
                    self.bases.append(batch_dir.folder_of(batch_id))
                elif (
                    before
                    and batch_id.writer == before.writer
                    and batch_id.number >= before.number
                ):
                    self.left_out.append(batch_id)
                else:
                    self.changes.append(batch_dir.folder_of(batch_id))
                    self.applied[batch_id.writer] = batch_id.number
            break

    def parts(self) -> list[str]:
        return [str(path) for path in self.bases + self.changes]


def build_sum_merge_exprs(columns: StructType, keys: Sequence[str]) -> list[Column]:
    """Build merge expressions that sum each non-key column."""
    return [F.sum(name).alias(name) for name in columns.names if name not in keys]


def open_sum_table(
    spark: SparkSession,
    path: str | SharedPath,
    columns: StructType,
    keys: Sequence[str],
) -> KeyedTable:
    """Open a keyed table that merges changes by summing the non-key columns."""
    return KeyedTable(spark, path, columns, keys, build_sum_merge_exprs(columns, keys))


class UpsertTable(KeyedTable):
    """A keyed table, written by a single stream, in which each change upserts or deletes the row for its key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | SharedPath,
        columns: StructType,
        keys: Sequence[str],
    ):
        merge_exprs = [
            max_by(name, "revision").alias(name)
            for name in columns.names
            if name not in keys
        ]
        merge_exprs.append(F.max("revision").alias("revision"))
        super().__init__(spark, path, schema(columns, revision=LONG), keys, merge_exprs)

    def apply(
        self, df: DataFrame, batch_id: BatchId, live: Column | bool = True
    ) -> bool:
        """Upsert the rows where ``live`` is true and write tombstones for the rest.

        If a batch has both for the same key, the upsert wins because it gets the higher, odd revision.
        """
        revision = lit(2 * batch_id.number).cast("long") + lit(live).cast("long")
        return self.add(df.withColumn("revision", revision), batch_id)

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(col("revision") % 2 == 1)

    def read(self, predicate: Column | None = None) -> DataFrame:
        return super().read(predicate).drop("revision")
