"""Totals and raw tables backed by a relational database, with exactly-once batch writes."""

from __future__ import annotations

import secrets
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, nullif, sha2, substr, substring

from carbontally.functions.numbers import is_finite
from carbontally.operators.totals import filter_finite_readings
from carbontally.schemas import STORED_TOTALS
from carbontally.sources.database import (
    TIME_AS_TEXT,
    Database,
    Transaction,
    quoted,
    with_retries,
)
from carbontally.sources.portions import BatchId
from carbontally.sources.raw_table import RAW_COLUMNS

EMISSION_COLUMNS = """
    "emission_id" BIGINT NOT NULL,
    "organization_id" BIGINT NOT NULL,
    "recorded_at" TIMESTAMP NOT NULL,
    "emission_value" DOUBLE PRECISION NOT NULL
"""
# Month key characters stored in the VARCHAR column, and the width needed if they are all multi-byte.
_MONTH_KEY_MAX_CHARS = 250
_MONTH_KEY_MAX_BYTES = 4 * _MONTH_KEY_MAX_CHARS
_STAGING_COLUMNS = '"staged_by" VARCHAR(200) NOT NULL, "portion" BIGINT NOT NULL, "attempt" BIGINT NOT NULL'
# Key of the lock row that serializes writers. It is not a valid writer name, so it cannot collide with one.
_LOCK_ROW_KEY = "*"


def build_staging_columns_ddl(columns: str) -> str:
    """Return the column definitions with timestamp types replaced by text."""
    return columns.replace(" TIMESTAMP", f" {TIME_AS_TEXT}")


def build_staged_emission_projection(database: Database) -> str:
    """Return the select list that reads :data:`EMISSION_COLUMNS` from a staging table."""
    return f'"emission_id", "organization_id", {database.as_time("recorded_at")}, "emission_value"'


class StagedTable(ABC):
    """A table that supports exactly-once batch writes from concurrent writers, using standard SQL.

    Tasks write a batch to a staging table in parallel. Rows are tagged with the writer, batch number and a random
    attempt ID to isolate them from other writers and from stragglers of failed attempts. A single transaction then
    advances the writer's row in the applied-batches table by compare-and-set, and merges the staged rows only if
    that succeeds. Retries, replays and duplicate writer instances therefore never see a partially applied batch.

    Missing auxiliary tables are created, with ``columns`` in the staging table and an index that includes
    ``key``. If the target table is ``managed`` by this library, it is created too.
    """

    _forces_staging_index = False

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        columns: str,
        key: str,
        managed: bool = True,
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self._table, self._staging, self._applied = (
            quoted(name + suffix) for suffix in ("", "_staging", "_applied")
        )
        # When writers start concurrently, one creates the tables and the others find them on retry.
        with_retries(lambda: self._set_up(columns, key, managed))

    def _set_up(self, columns: str, key: str, managed: bool) -> None:
        with self.database.transaction(self.spark) as transaction:
            if not managed and not transaction.has_table(self.name):
                raise LookupError(f"the database has no table {self._table}")
            if transaction.has_table(f"{self.name}_applied"):
                return
            if managed:
                transaction.execute(
                    f"CREATE TABLE {self._table} ({columns}, PRIMARY KEY ({key}))"
                )
            transaction.execute(
                f"CREATE TABLE {self._staging} ({_STAGING_COLUMNS}, {build_staging_columns_ddl(columns)})"
            )
            index = quoted(f"{self.name}_staging_key")
            transaction.execute(
                f'CREATE INDEX {index} ON {self._staging} ("staged_by", "portion", "attempt", {key})'
            )
            transaction.execute(
                f'CREATE TABLE {self._applied} ("writer" VARCHAR(200) PRIMARY KEY, "portion" BIGINT NOT NULL)'
            )
            transaction.execute(
                f"INSERT INTO {self._applied} VALUES (?, 0)", _LOCK_ROW_KEY
            )

    def last_portion(self, writer: str) -> BatchId | None:
        with self.database.transaction(self.spark) as transaction:
            batch_number = transaction.number(
                f'SELECT "portion" FROM {self._applied} WHERE "writer" = ?', writer
            )
        return None if batch_number is None else BatchId(writer, batch_number)

    def has(self, batch_id: BatchId) -> bool:
        last_batch = self.last_portion(batch_id.writer)
        return last_batch is not None and last_batch.number >= batch_id.number

    @abstractmethod
    def _merge_staged(self, transaction: Transaction, staged_sql: str) -> None:
        """Merge the rows returned by ``SELECT ... FROM {staged_sql}`` into the target table.

        ``staged_sql`` uses the alias ``s`` and ends in a ``WHERE`` clause that can be extended with ``AND``.
        Implementations must deduplicate, because a retried task may have staged some rows twice.
        """

    def _apply(self, df: DataFrame, batch_id: BatchId) -> bool:
        return with_retries(
            lambda: not self.has(batch_id) and self._attempt(df, batch_id)
        )

    def _attempt(self, df: DataFrame, batch_id: BatchId) -> bool:
        tags = {
            "staged_by": batch_id.writer,
            "portion": batch_id.number,
            "attempt": secrets.randbits(63),
        }
        tagged_df = df.withColumns({name: lit(value) for name, value in tags.items()})
        self.database.append(tagged_df, f"{self.name}_staging")
        # Writer names contain no characters that need escaping.
        attempt_filter = " AND ".join(
            f"s.{quoted(name)} = {value!r}" for name, value in tags.items()
        )
        index_hint = (
            self.database.through_index(f"{self.name}_staging_key")
            if self._forces_staging_index
            else ""
        )
        with self.database.transaction(self.spark) as transaction:
            # Serialize merges, since two that lock the same totals in different orders would deadlock.
            transaction.execute(
                f'UPDATE {self._applied} SET "portion" = "portion" + 1 WHERE "writer" = ?',
                _LOCK_ROW_KEY,
            )
            is_new_batch = self._advance(transaction, batch_id)
            if is_new_batch:
                self._merge_staged(
                    transaction, f"{self._staging} s {index_hint}WHERE {attempt_filter}"
                )
            transaction.execute(
                f'DELETE FROM {self._staging} WHERE "staged_by" = ? AND "portion" <= ?',
                batch_id.writer,
                batch_id.number,
            )
        return is_new_batch

    def _advance(self, transaction: Transaction, batch_id: BatchId) -> bool:
        """Record ``batch_id`` as the writer's last batch if it is the first or newer; return whether it was."""
        writer = batch_id.writer
        batch_number = batch_id.number
        if (
            transaction.number(
                f'SELECT "portion" FROM {self._applied} WHERE "writer" = ?', writer
            )
            is None
        ):
            return (
                transaction.execute(
                    f"INSERT INTO {self._applied} VALUES (?, ?)", writer, batch_number
                )
                == 1
            )
        compare_and_set = f'UPDATE {self._applied} SET "portion" = ? WHERE "writer" = ? AND "portion" < ?'
        return (
            transaction.execute(compare_and_set, batch_number, writer, batch_number)
            == 1
        )


class DatabaseTotals(StagedTable):
    """Totals per organization and month, with the number of ``messages`` aggregated into each.

    Months are keyed by their SHA-256 digest, since databases limit key length and some ignore trailing spaces in
    string comparisons. The original text is also stored, overflowing into ``month_key_rest`` after 250 characters.
    """

    consumer = "totals"

    _KEY = '"organization_id", "month_digest"'

    def __init__(
        self, spark: SparkSession, database: Database, name: str = "monthly_totals"
    ):
        columns = f"""
            "organization_id" BIGINT NOT NULL,
            "month_digest" CHAR(64) NOT NULL,
            "month_key" VARCHAR({_MONTH_KEY_MAX_BYTES}) NOT NULL,
            "month_key_rest" {database.long_text},
            "total_emissions" DOUBLE PRECISION NOT NULL,
            "messages" BIGINT NOT NULL
        """
        super().__init__(spark, database, name, columns, self._KEY)

    def start_from(self, totals_df: DataFrame) -> DatabaseTotals:
        """Seed the table with the finite totals in ``totals_df``. Later calls are no-ops."""
        finite_df = totals_df.filter(is_finite("total_emissions"))
        self.add(
            finite_df.withColumn("messages", lit(0).cast("long")), BatchId("stored")
        )
        return self

    def add(self, increments_df: DataFrame, batch_id: BatchId) -> bool:
        """Increment ``total_emissions`` and ``messages`` per key, with retries; return False if already applied."""
        month_cols = {
            "month_digest": sha2("month_key", 256),
            "month_key": substring("month_key", 1, _MONTH_KEY_MAX_CHARS),
            "month_key_rest": nullif(
                substr("month_key", lit(_MONTH_KEY_MAX_CHARS + 1)), lit("")
            ),
        }
        return self._apply(
            increments_df.select(*STORED_TOTALS.names, "messages").withColumns(
                month_cols
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        df = self.database.read(self.spark, self.name, "organization_id")
        full_key_df = df.withColumn(
            "month_key", concat_ws("", "month_key", "month_key_rest")
        )
        return full_key_df.select(*STORED_TOTALS.names, "messages")

    def _merge_staged(self, transaction: Transaction, staged_sql: str) -> None:
        join_condition = " AND ".join(
            f"s.{column} = t.{column}" for column in self._KEY.split(", ")
        )
        not_matched = (
            f"NOT EXISTS (SELECT 1 FROM {self._table} t WHERE {join_condition})"
        )

        def build_increment(column: str) -> str:
            return f'"{column}" = "{column}" + (SELECT MAX(s."{column}") FROM {staged_sql} AND {join_condition})'

        transaction.execute(
            f"UPDATE {self._table} t SET {build_increment('total_emissions')}, {build_increment('messages')} "
            f"WHERE EXISTS (SELECT 1 FROM {staged_sql} AND {join_condition})"
        )
        transaction.execute(
            f'INSERT INTO {self._table} ({self._KEY}, "month_key", "total_emissions", "messages") '
            f'SELECT {self._KEY}, "month_key", MAX("total_emissions"), MAX("messages") FROM {staged_sql} AND {not_matched} '
            f'GROUP BY {self._KEY}, "month_key"'
        )
        # Not every database can group by long text columns, so set the overflow in a separate update.
        overflow_sql = f'{staged_sql} AND s."month_key_rest" IS NOT NULL'
        if transaction.number(f"SELECT COUNT(*) FROM {overflow_sql}"):
            transaction.execute(
                f'UPDATE {self._table} t SET "month_key_rest" = '
                f'(SELECT s."month_key_rest" FROM {overflow_sql} AND {join_condition} FETCH FIRST 1 ROW ONLY) '
                f"WHERE EXISTS (SELECT 1 FROM {overflow_sql} AND {join_condition})"
            )


class DatabaseRawTable(StagedTable):
    """Database equivalent of :class:`carbontally.sources.raw_table.RawTable`. Each row also stores its ``writer``."""

    assigns_ids = False

    _COLUMNS = f'{EMISSION_COLUMNS}, "source_id" BIGINT, "writer" VARCHAR(200) NOT NULL'

    def __init__(
        self, spark: SparkSession, database: Database, name: str = "emissions"
    ):
        super().__init__(spark, database, name, self._COLUMNS, '"emission_id"')

    def start_from(self, emissions_df: DataFrame) -> DatabaseRawTable:
        """Seed the table with the finite readings in ``emissions_df``. Later calls are no-ops."""
        self.append(
            filter_finite_readings(emissions_df).withColumn(
                "source_id", lit(None).cast("long")
            ),
            BatchId("history"),
        )
        return self

    def append(self, df: DataFrame, batch_id: BatchId) -> bool:
        """Insert the rows, with retries; return False if the batch was already applied."""
        return self._apply(
            df.select(*RAW_COLUMNS.names, lit(batch_id.writer).alias("writer")),
            batch_id,
        )

    def last_id(self) -> int:
        with self.database.transaction(self.spark) as transaction:
            return max(
                transaction.number(f'SELECT MAX("emission_id") FROM {self._table}')
                or 0,
                0,
            )

    def read(self, writer: str | None = None) -> DataFrame:
        non_timestamp_cols = [
            name for name in RAW_COLUMNS.names if name != "recorded_at"
        ]
        df = self.database.read(
            self.spark,
            self.name,
            "emission_id",
            [*non_timestamp_cols, "writer"],
            ["recorded_at"],
        )
        return (df.filter(col("writer") == writer) if writer else df).select(
            *RAW_COLUMNS.names
        )

    def _merge_staged(self, transaction: Transaction, staged_sql: str) -> None:
        transaction.execute(
            f'INSERT INTO {self._table} SELECT {build_staged_emission_projection(self.database)}, "source_id", "writer" '
            f"FROM (SELECT DISTINCT * FROM {staged_sql}) once"
        )
