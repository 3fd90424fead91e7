"""The table of monthly totals, partitioned by organization."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.types import StructType

from carbontally.schemas import INT, LONG, STORED_TOTALS, TOTALS_KEY, schema
from carbontally.session import estimate_size_bytes
from carbontally.sources.files import SharedPath
from carbontally.sources.keyed import KeyedTable, build_sum_merge_exprs
from carbontally.sources.portions import (
    BATCH_ID_COLUMN,
    BatchId,
    partition_by_batch,
    get_uncommitted_batches,
)

TOTALS_WITH_COUNTS_SCHEMA = schema(STORED_TOTALS, messages=LONG, late_messages=LONG)
_BYTES_PER_BUCKET = 2**30
_MIN_BUCKETS = 8
_MAX_BUCKETS = 1024
_BUCKET_COLUMN = "organization_bucket"
_MOST_LISTED_KEYS = 10_000
_MIXED_BUCKET = -1
_SMALL_CHANGE_BYTES = 16 * 2**20


class TotalsTable(KeyedTable):
    """Totals per organization and month, updated with additive deltas.

    A partition per organization would create millions of tiny files. Instead, organizations are hashed into
    ``buckets`` partitions and sorted within each, so reading one organization opens one bucket and skips most of its
    row groups. The bucket count is fixed at table creation and by default is derived from the size of the initial
    totals.

    A small delta would leave a tiny file in every bucket, so it is written as one sorted file to a mixed bucket that
    every read includes. Its rows move to their own buckets when the deltas are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | SharedPath,
        columns: StructType = STORED_TOTALS,
        buckets: int | None = None,
        fold_after: int = 20,
    ):
        super().__init__(
            spark,
            path,
            columns,
            TOTALS_KEY,
            build_sum_merge_exprs(columns, TOTALS_KEY),
            fold_after,
        )
        self._buckets_given = buckets is not None
        self.properties.setdefault("buckets", buckets or _MIN_BUCKETS)

    @property
    def buckets(self) -> int:
        return self.properties["buckets"]

    @property
    def consumer(self) -> str:
        """The name of the stream that updates the table. A new value is persisted with the next version."""
        return self.properties.get("consumer", "totals")

    @consumer.setter
    def consumer(self, name: str) -> None:
        self.properties["consumer"] = name

    def sized_for(self, totals_df: DataFrame) -> TotalsTable:
        """Size a new table at one bucket per gigabyte of ``totals_df``, unless the bucket count was set explicitly."""
        if not self._buckets_given and not self.exists():
            target_buckets = estimate_size_bytes(totals_df) // _BYTES_PER_BUCKET
            self.properties["buckets"] = min(
                max(target_buckets, _MIN_BUCKETS), _MAX_BUCKETS
            )
        return self

    def start_from(self, totals_df: DataFrame) -> TotalsTable:
        """Initialize a new table from a snapshot of the totals. Do nothing if the table already exists."""
        if not self.exists():
            self.sized_for(totals_df).replace(
                totals_df.select(*STORED_TOTALS.names), based_on=self.state()
            )
        return self

    def add_each(
        self,
        deltas_df: DataFrame,
        batch_number: Column,
        batch_ids: Sequence[BatchId],
        on_commit: Callable[[], None] = lambda: None,
    ) -> None:
        """Add small deltas for one writer's consecutive batches as :meth:`add` does, split by ``batch_number``.

        A single Spark job writes all the batches. They are then committed one at a time, in order, with ``on_commit``
        called after each. This does not compact the table, so call :meth:`fold_if_due` afterwards.
        """
        while pending_ids := get_uncommitted_batches(self, batch_ids):
            mixed_bucket_df = partition_by_batch(
                deltas_df, batch_number, pending_ids, self.columns
            ).withColumn(_BUCKET_COLUMN, lit(_MIXED_BUCKET))
            writer = mixed_bucket_df.sortWithinPartitions(
                BATCH_ID_COLUMN, _BUCKET_COLUMN, *TOTALS_KEY
            ).write.partitionBy(BATCH_ID_COLUMN, _BUCKET_COLUMN)
            self._open_version().write_each(pending_ids, writer.parquet, on_commit)

    def _bucket(self, organization_id: Column) -> Column:
        return pmod(F.hash(organization_id.cast("long")), lit(self.buckets))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.withColumn(_BUCKET_COLUMN, self._bucket(col("organization_id")))
            .hint("rebalance", _BUCKET_COLUMN)
            .sortWithinPartitions(_BUCKET_COLUMN, *TOTALS_KEY)
            .write.partitionBy(_BUCKET_COLUMN)
        )

    def _change_writer(self, deltas_df: DataFrame) -> DataFrameWriter:
        if estimate_size_bytes(deltas_df) > _SMALL_CHANGE_BYTES:
            return self._writer(deltas_df)
        mixed_bucket_df = deltas_df.withColumn(
            _BUCKET_COLUMN, lit(_MIXED_BUCKET)
        ).coalesce(1)
        return mixed_bucket_df.sortWithinPartitions(
            _BUCKET_COLUMN, *TOTALS_KEY
        ).write.partitionBy(_BUCKET_COLUMN)

    def _scan(
        self, root: SharedPath, paths: list[SharedPath], columns: StructType
    ) -> DataFrame:
        return super()._scan(root, paths, schema(columns, **{_BUCKET_COLUMN: INT}))

    def read_organization(self, organization_id: int) -> DataFrame:
        """Read one organization's totals, scanning only its bucket and the mixed bucket of recent small deltas."""
        target_id = lit(organization_id)
        bucket_filter = col(_BUCKET_COLUMN).isin(self._bucket(target_id), _MIXED_BUCKET)
        return self.read(bucket_filter & (col("organization_id") == target_id))

    def read_around(
        self, keys_df: DataFrame, before_batch: BatchId | None = None
    ) -> DataFrame:
        """Read the totals needed to join with the organizations and months in ``keys_df``.

        Returns the current totals, or the totals prior to ``before_batch`` if given. Up to 10,000 keys are pushed
        down as scan filters, so only their buckets and pages are read. More keys would touch most pages anyway, so
        their months are read in full.
        """
        read_fn = partial(self.read_before, before_batch) if before_batch else self.read
        key_rows = keys_df.select(
            *TOTALS_KEY, self._bucket(col("organization_id"))
        ).take(_MOST_LISTED_KEYS + 1)
        if len(key_rows) > _MOST_LISTED_KEYS:
            return read_fn(
                col("month_key").isin(
                    [
                        month
                        for (month,) in keys_df.select("month_key").distinct().collect()
                    ]
                )
            )
        if not key_rows:
            return read_fn(lit(False))
        organization_ids, months, buckets = (
            sorted(set(values)) for values in zip(*key_rows)
        )
        organization_filter = expr(
            f"organization_id IN ({', '.join(map(str, organization_ids))})"
        )
        return read_fn(
            col(_BUCKET_COLUMN).isin(*buckets, _MIXED_BUCKET)
            & col("month_key").isin(months)
            & organization_filter
        )
