"""Detect monthly totals that appear doubled by a replay or inflated by load traffic.

Each organization's log totals are modelled with a level, a trend and yearly seasonality. To keep anomalous
months from biasing the fit used to detect them, it is initialized from the median and refitted with
outliers excluded. All windows share the same partitioning, so the table is shuffled only once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    exp,
    greatest,
    lit,
    ln,
    median,
    regr_avgx,
    regr_slope,
    sin,
    when,
)

from carbontally.operators.series import as_series, latest_month
from carbontally.schemas import STORED_TOTALS

_REFIT_ITERATIONS = 2
# Months whose residual exceeds this many sigmas are excluded from the next fit.
_INLIER_SIGMAS = 2.5
# Scales a median absolute deviation to the standard deviation of normal noise.
_MAD_TO_SIGMA = 1.4826
# Noise floor in log units, applied even to a perfectly regular series.
_MIN_SIGMA = 0.03
# Shrinks the seasonal component of short series, where it cannot be distinguished from noise.
_SEASONAL_DAMPING = 1.0
# A total within this many sigmas of twice the expected value may have been doubled.
_DOUBLED_SIGMAS = 2.0
# Anomalies are rare, so "doubled" needs at least this likelihood ratio over "normal".
_DOUBLED_ODDS = 20
# Largest sigma at which a doubling can be distinguished from noise.
_MAX_DECIDABLE_SIGMA = 0.25
_MAX_DOUBLED_RATIO = 2.5


def _per_organization(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("organization_id"))


def _with_robust_sigma(fitted_df: DataFrame) -> DataFrame:
    deviation = F.abs(col("history") - col("expected"))
    return fitted_df.withColumn(
        "spread",
        greatest(_per_organization(median(deviation)) * _MAD_TO_SIGMA, lit(_MIN_SIGMA)),
    )


def _refit_trend_and_seasonality(fitted_df: DataFrame) -> DataFrame:
    """Run one backfitting step on the inlier months, fitting trend and seasonality to each other's residuals."""
    month = col("month")
    inlier_value = col("trusted")
    trend = col("line")
    is_inlier = F.abs(col("history") - col("expected")) <= _INLIER_SIGMAS * col(
        "spread"
    )
    deseasonalized = inlier_value - col("wave")
    slope = coalesce(_per_organization(regr_slope(deseasonalized, month)), lit(0.0))
    mean_month = _per_organization(regr_avgx(deseasonalized, month))

    def fit_fourier_term(basis: Column) -> Column:
        denominator = (
            _per_organization(F.sum(when(inlier_value.isNotNull(), basis * basis)))
            + _SEASONAL_DAMPING
        )
        return (
            basis
            * _per_organization(F.sum((inlier_value - trend) * basis))
            / denominator
        )

    angle = month % 12 * (math.pi / 6)
    return _with_robust_sigma(
        fitted_df.withColumn("trusted", when(is_inlier, col("history")))
        .withColumn(
            "line",
            _per_organization(avg(deseasonalized)) + slope * (month - mean_month),
        )
        .withColumn("wave", fit_fourier_term(sin(angle)) + fit_fourier_term(cos(angle)))
        .withColumn("expected", trend + col("wave"))
    )


def anomalous_months(
    totals: DataFrame, threshold: float = 3.5, min_months: int = 8
) -> DataFrame:
    """Return each total with its ``expected_total``, ``ratio`` to it, ``score``, ``verdict`` and ``decidable`` flag.

    The score is a robust z-score: how many of the organization's sigmas the log total lies above its expected value.
    The verdict is ``inflated`` if the score reaches ``threshold`` and the total is too high even for a doubling, and
    ``doubled`` if the total is far more likely under twice the expected value. It is ``normal`` only if a doubled
    total would rarely be this low, and ``undecidable`` otherwise. ``decidable`` indicates whether the series is regular
    enough to detect a doubling; an organization with only a few readings per month is too noisy.

    Non-positive totals, and organizations with fewer than ``min_months`` months of training history, are
    ``unscored``. The table's latest month is incomplete, so it is scored but excluded from the fit.
    """
    series_df = as_series(totals)
    log_total = when(col("total_emissions") > 0, ln("total_emissions"))
    fitted_df = _with_robust_sigma(
        series_df.withColumn(
            "history", when(col("month") < latest_month(totals), log_total)
        ).withColumns(
            {
                "months": _per_organization(count("history")),
                "expected": _per_organization(median("history")),
                "wave": lit(0.0),
            }
        )
    )
    for _ in range(_REFIT_ITERATIONS):
        fitted_df = _refit_trend_and_seasonality(fitted_df)

    expected = when(col("months") >= min_months, col("expected"))
    score = (log_total - expected) / col("spread")
    sigma = col("spread")
    score_if_doubled = score - math.log(2) / sigma
    exceeds_doubling = (score_if_doubled > _DOUBLED_SIGMAS) & (
        log_total - expected > math.log(_MAX_DOUBLED_RATIO)
    )
    is_decidable = sigma <= _MAX_DECIDABLE_SIGMA
    verdict = (
        when(score.isNull(), "unscored")
        .when((score >= threshold) & exceeds_doubling, "inflated")
        .when(
            is_decidable
            & ((score**2 - score_if_doubled**2) / 2 >= math.log(_DOUBLED_ODDS)),
            "doubled",
        )
        .when((score >= threshold) & ~is_decidable, "inflated")
        .when(score_if_doubled < -_DOUBLED_SIGMAS, "normal")
        .otherwise("undecidable")
    )
    return fitted_df.select(
        *STORED_TOTALS.names,
        exp(expected).alias("expected_total"),
        exp(log_total - expected).alias("ratio"),
        score.alias("score"),
        verdict.alias("verdict"),
        (score.isNotNull() & is_decidable).alias("decidable"),
    )
