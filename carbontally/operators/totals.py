"""Compute, merge and list the totals per organization and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, desc, lit, when

from carbontally.functions.clock import month_key, month_start
from carbontally.functions.numbers import finite_sum, is_finite
from carbontally.operators.joins import lookup_join
from carbontally.operators.ordered import sort_with_row_numbers
from carbontally.schemas import STORED_TOTALS, TOTALS_KEY


def filter_finite_readings(readings: DataFrame) -> DataFrame:
    """Filter out NaN and infinite values, any one of which would permanently corrupt a total."""
    return readings.filter(is_finite("emission_value"))


def aggregate_by_month(
    rows: DataFrame, time_col: Column | str, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and month, formatting ``month_key`` only once per group."""
    grouped = rows.groupBy(*keys, month_start(time_col).alias("month_key")).agg(
        *aggregates
    )
    return grouped.withColumn("month_key", month_key("month_key"))


def monthly_totals(emissions: DataFrame) -> DataFrame:
    """Count and sum the raw readings per organization and month. Accepts batch or streaming input."""
    return aggregate_by_month(
        filter_finite_readings(emissions),
        "recorded_at",
        ["organization_id"],
        count("*").alias("readings"),
        F.sum("emission_value").alias("total_emissions"),
    )


def with_upsert_outcomes(totals: DataFrame, upserts: DataFrame) -> DataFrame:
    """Add ``outcome``: whether each total was ``kept``, ``updated`` or ``inserted`` by the ``upserts``.

    Each upsert's ``was_stored`` flag indicates whether its key existed before it was applied.
    """
    changed_keys = upserts.groupBy(*TOTALS_KEY).agg(
        bool_and("was_stored").alias("was_stored")
    )
    outcome = (
        when(col("was_stored"), "updated")
        .when(~col("was_stored"), "inserted")
        .otherwise("kept")
    )
    return totals.join(changed_keys, TOTALS_KEY, "left").select(
        *STORED_TOTALS.names, outcome.alias("outcome")
    )


def replace_months(totals: DataFrame, replacements: DataFrame) -> DataFrame:
    """Fully overwrite every month present in ``replacements``, flagging the new rows as ``rebuilt``."""
    months = replacements.select("month_key").distinct()
    unchanged = lookup_join(totals, months, ["month_key"], "left_anti", TOTALS_KEY)
    return unchanged.select(
        *STORED_TOTALS.names, lit(False).alias("rebuilt")
    ).unionByName(replacements.select(*STORED_TOTALS.names, lit(True).alias("rebuilt")))


def sort_for_report(totals: DataFrame) -> DataFrame:
    """Sort by month descending, then by organization, and number the rows in ``row_no``."""
    return sort_with_row_numbers(
        totals, [desc("month_key"), "organization_id"], "row_no"
    )


def rank_months(totals: DataFrame) -> DataFrame:
    """Return each distinct ``month_key`` with its ``month_rank``, where 1 is the latest."""
    return sort_with_row_numbers(
        totals.select("month_key").distinct(), [desc("month_key")], "month_rank"
    )


def summarize_orphan_totals(totals: DataFrame, organizations: DataFrame) -> DataFrame:
    """Summarize the totals for each organization id that is missing from ``organizations``."""
    orphans = lookup_join(
        totals,
        organizations.select("organization_id"),
        ["organization_id"],
        "left_anti",
        TOTALS_KEY,
    )
    return orphans.groupBy("organization_id").agg(
        count("*").alias("months"),
        F.min("month_key").alias("first_month"),
        F.max("month_key").alias("last_month"),
        finite_sum("total_emissions").alias("total_emissions"),
    )
