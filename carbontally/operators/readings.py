"""Reports on the raw readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from carbontally.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    epoch_micros,
    time_bucket_start,
    time_bucket,
)
from carbontally.functions.numbers import finite_sum
from carbontally.operators.ordered import (
    first_n_per_group,
    top_n_rows,
    lag,
    with_window_columns,
)
from carbontally.operators.totals import aggregate_by_month, filter_finite_readings

_READING_COLUMNS = ["emission_id", "recorded_at", "emission_value"]


def latest(emissions: DataFrame, n: int = 5) -> DataFrame:
    """Return the latest ``n`` readings, numbered in ``row_no``, breaking ties by highest id."""
    return top_n_rows(emissions, ["recorded_at", "emission_id"], n)


def get_latest_per_organization(emissions: DataFrame, n: int = 5) -> DataFrame:
    """Return each organization's latest ``n`` readings, numbered in ``row_no``, breaking ties by highest id."""
    newest_first = [desc("recorded_at"), desc("emission_id")]
    latest_readings = first_n_per_group(
        emissions, ["organization_id"], newest_first, n, "row_no"
    )
    return latest_readings.select("organization_id", "row_no", *_READING_COLUMNS)


def count_per_minute(emissions: DataFrame) -> DataFrame:
    """Count the readings per minute, omitting empty minutes."""
    counts = emissions.groupBy(
        time_bucket("recorded_at", MINUTE).alias("minute")
    ).count()
    return counts.select(
        time_bucket_start("minute", MINUTE).alias("minute_start"),
        col("count").alias("readings"),
    )


def get_recent_minutes(emissions: DataFrame, n: int = 5) -> DataFrame:
    """Return reading counts for the latest ``n`` non-empty minutes, which need not be consecutive."""
    return top_n_rows(count_per_minute(emissions), ["minute_start"], n)


def summarize_months(emissions: DataFrame) -> DataFrame:
    """Return each month's reading count, organization count, id range and sum of finite values."""
    per_organization = aggregate_by_month(
        emissions,
        "recorded_at",
        ["organization_id"],
        count("*").alias("readings"),
        F.min("emission_id").alias("first_id"),
        F.max("emission_id").alias("last_id"),
        finite_sum("emission_value").alias("total_emissions"),
    )
    return per_organization.groupBy("month_key").agg(
        F.sum("readings").alias("readings"),
        count("*").alias("organizations"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.sum("total_emissions").alias("total_emissions"),
    )


def find_suspected_retries(
    emissions: DataFrame, max_gap: int = 10 * SECOND
) -> DataFrame:
    """Return readings that follow one with the same organization and value within ``max_gap`` microseconds."""
    readings = filter_finite_readings(emissions).select(
        "emission_id",
        "organization_id",
        "emission_value",
        epoch_micros("recorded_at").alias("micros"),
    )
    with_previous = with_window_columns(
        readings,
        ["organization_id", "emission_value"],
        ["micros", "emission_id"],
        previous_id=lag("emission_id"),
        previous_micros=lag("micros"),
    )
    gap = col("micros") - col("previous_micros")
    return with_previous.filter(gap <= max_gap).select(
        "emission_id",
        "organization_id",
        "emission_value",
        "previous_id",
        (gap / SECOND).alias("gap_seconds"),
    )


def draw_audit_sample(
    emissions: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample each organization's readings uniformly, with weights that sum to its reading count.

    The rows with the lowest id hashes are selected, so the sample is deterministic for a given table and seed.
    """
    hash_order = [xxhash64(lit(seed), "emission_id"), "emission_id"]
    sample = first_n_per_group(
        emissions, ["organization_id"], hash_order, sample_size, "lot"
    )
    population = col("count")
    draw_no = row_number().over(
        Window.partitionBy("organization_id").orderBy("emission_id")
    )
    return (
        sample.withColumn("draw_no", draw_no)
        .join(emissions.groupBy("organization_id").count(), "organization_id")
        .select(
            "organization_id",
            "draw_no",
            *_READING_COLUMNS,
            (population / least(population, lit(sample_size))).alias("weight"),
        )
    )


def compute_pane_totals(emissions: DataFrame, pane_size: int = 6 * HOUR) -> DataFrame:
    """Count and sum each organization's readings per ``pane``, a time bucket of ``pane_size`` microseconds."""
    return (
        filter_finite_readings(emissions)
        .groupBy("organization_id", time_bucket("recorded_at", pane_size).alias("pane"))
        .agg(
            count("*").alias("readings"),
            F.sum("emission_value").alias("total_emissions"),
        )
    )


def compute_sliding_totals(
    emissions: DataFrame, pane_size: int = 6 * HOUR, num_panes: int = 4
) -> DataFrame:
    """Compute totals over sliding windows that start every ``pane_size`` microseconds and span ``num_panes`` panes.

    Readings are pre-aggregated, so even the busiest organization has at most one row per pane. The panes are
    sorted, and each emits the windows in which it is the earliest non-empty pane, adding the following panes that
    fall inside them. Every window is thus emitted once, fully aggregated, and no task buffers its windows in memory.
    """
    window = Window.partitionBy("organization_id").orderBy("pane")
    pane = col("pane")
    first_pane = col("first_pane")
    pane_struct = struct("pane", "readings", "total_emissions")
    next_panes = {
        f"next{offset}": lead(pane_struct, offset).over(window)
        for offset in range(1, num_panes)
    }

    def sum_panes(name: str) -> Column:
        terms = [
            when(row["pane"] < first_pane + num_panes, row[name]).otherwise(0)
            for row in map(col, next_panes)
        ]
        return _pairwise_sum([col(name), *terms]).alias(name)

    return (
        compute_pane_totals(emissions, pane_size)
        .withColumns(
            {
                "earliest": greatest(
                    pane - (num_panes - 1), F.lag(pane).over(window) + 1
                ),
                **next_panes,
            }
        )
        .withColumn("first_pane", explode(sequence("earliest", pane)))
        .select(
            "organization_id",
            time_bucket_start("first_pane", pane_size).alias("window_start"),
            sum_panes("readings"),
            sum_panes("total_emissions"),
        )
    )


def _pairwise_sum(terms: list[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _pairwise_sum(terms[:mid]) + _pairwise_sum(terms[mid:]) if mid else terms[0]
