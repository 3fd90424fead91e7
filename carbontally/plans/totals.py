"""Compute, maintain, list and audit the monthly totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from carbontally.jobs import totals as jobs
from carbontally.operators import reconcile, totals
from carbontally.sources.dataset import read_table, read_tables, get_table_path
from carbontally.sources.scratch import resolve_output_dir
from carbontally.sources.totals_table import TotalsTable

# Default snapshot time of ``stored_totals``.
COPIED_AT = "2024-10-10 00:00:00"
# Default allowlist of organizations that have their own partition.
ADMITTED_ORGANIZATIONS = (1, 2, 3)


def _timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")


def _restore_totals_table(
    spark: SparkSession, data_dir: str, out: str | None
) -> TotalsTable:
    table = TotalsTable(spark, resolve_output_dir(spark, out, "totals") / "totals")
    return table.start_from(read_table(spark, data_dir, "stored_totals"))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organization's monthly totals from the raw readings."""
    return totals.monthly_totals(read_table(spark, data_dir, "emissions"))


def totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all totals, sorted by month descending and then by organization."""
    return totals.sort_for_report(read_table(spark, data_dir, "stored_totals"))


def totals_by_month(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export all totals to files sorted by month descending."""
    return jobs.export_by_month(
        read_table(spark, data_dir, "stored_totals"),
        resolve_output_dir(spark, out, "export"),
    )


def org_month_range(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    organization_id: int = 1,
    first_month: str = "2024-01",
) -> DataFrame:
    """Read one organization's partition of the totals table, from ``first_month`` onward.

    If ``stored_totals`` in ``data_dir`` is a partitioned table, it is read in place. Otherwise a partitioned table
    is built from it, unless ``out`` already contains one.
    """
    table = TotalsTable(spark, get_table_path(data_dir, "stored_totals"))
    if not table.exists():
        table = _restore_totals_table(spark, data_dir, out)
    return table.read_organization(organization_id).filter(
        col("month_key") >= first_month
    )


def partition_totals_table(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Migrate the totals to a table partitioned by organization, keeping every row."""
    table = TotalsTable(
        spark, resolve_output_dir(spark, out, "totals") / "totals", buckets=buckets
    )
    return jobs.migrate_totals(read_table(spark, data_dir, "stored_totals"), table)


def additive_upsert(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    copied_at: str = COPIED_AT,
) -> DataFrame:
    """Restore the totals snapshot and add each raw reading recorded since the snapshot exactly once."""
    readings = read_table(spark, data_dir, "emissions").filter(
        col("recorded_at") >= _timestamp_literal(copied_at)
    )
    output_dir = resolve_output_dir(spark, out, "totals")
    return jobs.catch_up(
        _restore_totals_table(spark, data_dir, str(output_dir)),
        readings,
        output_dir / "journal",
    )


def repair_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the months covered by the raw table with totals recomputed from its readings."""
    return jobs.repair(
        _restore_totals_table(spark, data_dir, out),
        read_table(spark, data_dir, "emissions"),
    )


def partition_admission(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    admitted: Sequence[int] = ADMITTED_ORGANIZATIONS,
) -> DataFrame:
    """Aggregate totals only for organizations that have a partition, and report how much traffic is rejected."""
    messages = read_table(spark, data_dir, "topic_messages")
    return jobs.aggregate_registered_totals(
        messages, admitted, resolve_output_dir(spark, out, "admission")
    )


def orphan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize totals booked to unregistered organizations."""
    return totals.summarize_orphan_totals(
        *read_tables(spark, data_dir, "stored_totals", "organizations")
    )


def reconcile_stored_totals(
    spark: SparkSession, data_dir: str, copied_at: str = COPIED_AT
) -> DataFrame:
    """Reconcile the stored totals with the raw readings up to the snapshot time."""
    return reconcile.reconcile_totals_with_raw(
        read_table(spark, data_dir, "stored_totals"),
        read_table(spark, data_dir, "emissions"),
        _timestamp_literal(copied_at),
    )
