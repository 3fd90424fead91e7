"""Exact and approximate distribution statistics for emission readings.

Exact statistics use cumulative counts over distinct values, so no task has to hold all of an
organization's readings in memory, as it would with Spark's ``percentile``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    substring,
    when,
    year,
)

from carbontally.functions.clock import day_of, month_key
from carbontally.operators.joins import lookup_join
from carbontally.operators.ordered import group_sum, with_window_columns, running_sum
from carbontally.operators.totals import aggregate_by_month, filter_finite_readings
from carbontally.sources.scratch import stored

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the cumulative count within each group (``last_place``) and the group total (``readings``)."""
    return with_window_columns(
        counts,
        keys,
        order_by,
        last_place=running_sum("count"),
        readings=group_sum("count"),
    )


def value_percentiles(
    emissions: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the min, max, mean and exact nearest-rank percentiles per organization and year."""
    keys = ["organization_id", "report_year"]
    value = col("emission_value")
    counts = (
        filter_finite_readings(emissions)
        .groupBy(
            "organization_id", year(day_of("recorded_at")).alias("report_year"), value
        )
        .count()
    )
    percentiles = [
        F.min(when(col("last_place") * 100 >= col("readings") * percent, value)).alias(
            f"p{percent}"
        )
        for percent in percents
    ]
    return (
        _with_cumulative_counts(counts, keys, ["emission_value"])
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("readings"),
            F.min(value).alias("lowest"),
            *percentiles,
            F.max(value).alias("highest"),
            (F.sum(value * col("count")) / F.sum("count")).alias("mean_value"),
        )
    )


def _lower_median_rows(counts: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the row containing each organization's lower median, at rank ceil(n/2)."""
    cumulative_count = col("last_place")
    total_count = col("readings")
    ranked = _with_cumulative_counts(counts, ["organization_id"], order_by)
    return ranked.filter(
        (cumulative_count * 2 >= total_count)
        & ((cumulative_count - col("count")) * 2 < total_count)
    )


def find_outlier_readings(
    emissions: DataFrame, mad_threshold: float = 10.0
) -> DataFrame:
    """Return readings more than ``mad_threshold`` median absolute deviations from their organization's median."""
    readings = filter_finite_readings(emissions).select(
        "emission_id", "organization_id", "emission_value"
    )
    deviation = F.abs(col("emission_value") - col("median_value"))
    counts = stored(readings.groupBy("organization_id", "emission_value").count())
    medians = stored(
        _lower_median_rows(counts, ["emission_value"]).select(
            "organization_id", col("emission_value").alias("median_value")
        )
    )
    deviations = lookup_join(
        counts,
        medians,
        ["organization_id"],
        "inner",
        ["organization_id", "emission_value"],
    )
    mad_stats = stored(
        _lower_median_rows(
            deviations.withColumn("spread", deviation), ["spread", "emission_value"]
        )
        .filter(col("spread") > 0)
        .select("organization_id", "median_value", "spread")
    )
    return (
        lookup_join(readings, mad_stats, ["organization_id"], "inner", ["emission_id"])
        .filter(deviation > mad_threshold * col("spread"))
        .select(*readings.columns, "median_value", "spread")
    )


def approx_value_quantiles(
    emissions: DataFrame,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate monthly quantiles of all readings, with a relative rank error of at most ``1 / accuracy``."""
    fractions = [percent / 100 for percent in percents]
    monthly_quantiles = aggregate_by_month(
        filter_finite_readings(emissions),
        "recorded_at",
        [],
        count("*").alias("readings"),
        percentile_approx("emission_value", fractions, accuracy).alias("estimates"),
    )
    return monthly_quantiles.select(
        "month_key", "readings", posexplode("estimates")
    ).select(
        "month_key",
        get(lit(list(percents)), col("pos")).alias("pct"),
        "readings",
        col("col").alias("estimate"),
    )


def build_daily_sketches(emissions: DataFrame) -> DataFrame:
    """Compute the reading count and a HyperLogLog sketch of organization ids for each day."""
    return emissions.groupBy(day_of("recorded_at").alias("reading_day")).agg(
        count("*").alias("readings"),
        hll_sketch_agg("organization_id", _SKETCH_BITS).alias("sketch"),
    )


def estimate_active_organizations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct organizations per day, month, year and overall from :func:`build_daily_sketches` output."""
    day = col("reading_day").cast("string")
    periods = array(day, month_key("reading_day"), substring(day, 1, 4), lit("all"))
    return (
        sketches.withColumn("period_key", explode(periods))
        .groupBy("period_key")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("organizations"),
        )
    )
