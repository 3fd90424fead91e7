"""Forecast each organization's next monthly total from the pooled history of all organizations.

Totals differ by orders of magnitude, so the model works on a log scale. Each forecast starts from the
organization's recent level, and a single global linear regression estimates how short-term changes,
long-term level and seasonality affect the next month.
"""

from __future__ import annotations

import json
import logging
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sin,
    try_divide,
    when,
)

from carbontally.functions.clock import month_number
from carbontally.operators.series import as_series, by_month
from carbontally.sources.files import SharedPath
from carbontally.sources.scratch import stored
from carbontally.sources.versions import VersionedDirectory

_log = logging.getLogger(__name__)

FEATURES = [
    "last",
    "last_3",
    "last_6",
    "last_24",
    "all_time",
    "year_ago",
    "own_season",
    "own_season_now",
    "sine",
    "cosine",
    "sparseness",
]
# Changes beyond this many log units indicate bad data rather than signal, and are clipped.
_MAX_LOG_CHANGE = 1.0
# An organization's own seasonality gets half weight at this many months of history.
_SEASON_PRIOR_MONTHS = 12
_MAX_LOG_TOTAL = 700.0


def to_log_scale(total: Column | str) -> Column:
    """Convert a total to the scale on which errors are measured: ``ln(1 + max(total, 0))``."""
    return log1p(greatest(total, lit(0.0)))


def _clip_log_change(change: Column) -> Column:
    return greatest(
        least(coalesce(change, lit(0.0)), lit(_MAX_LOG_CHANGE)), lit(-_MAX_LOG_CHANGE)
    )


def build_history_features(series_df: DataFrame) -> DataFrame:
    """Build point-in-time features for each month. ``label`` is the log change from ``level`` to the next month."""
    log_total = col("size")
    level = col("level")
    change = col("step")
    year_window = by_month().rangeBetween(-11, 0)
    expanding_window = by_month().rangeBetween(Window.unboundedPreceding, 0)
    n_months = count(log_total).over(year_window)
    trimmed_mean = try_divide(
        F.sum(log_total).over(year_window)
        - F.max(log_total).over(year_window)
        - F.min(log_total).over(year_window),
        n_months - 2,
    )
    levels_df = (
        series_df.withColumn(
            "size", when(col("total_emissions") > 0, to_log_scale("total_emissions"))
        )
        .withColumn(
            "level",
            coalesce(
                when(n_months > 4, trimmed_mean),
                avg(log_total).over(year_window),
                lit(0.0),
            ),
        )
        .withColumn(
            "step", when(log_total.isNotNull(), _clip_log_change(log_total - level))
        )
    )

    def rolling_mean_change(months: int) -> Column:
        return _clip_log_change(
            avg(level + change).over(by_month().rangeBetween(1 - months, 0)) - level
        )

    def month_angle(horizon: int) -> Column:
        return (col("month") + horizon) % 12 * (math.pi / 6)

    def estimate_seasonality(horizon: int) -> Column:
        fourier_terms = [
            F.sum(change * basis(month_angle(0))).over(expanding_window)
            * basis(month_angle(horizon))
            for basis in (sin, cos)
        ]
        return _clip_log_change(
            2
            * (fourier_terms[0] + fourier_terms[1])
            / (count(change).over(expanding_window) + _SEASON_PRIOR_MONTHS)
        )

    next_total = F.max("total_emissions").over(by_month().rangeBetween(1, 1))
    return levels_df.withColumns(
        {
            "last": _clip_log_change(change),
            "last_3": rolling_mean_change(3),
            "last_6": rolling_mean_change(6),
            "last_24": rolling_mean_change(24),
            "all_time": _clip_log_change(
                avg(level + change).over(expanding_window) - level
            ),
            "year_ago": _clip_log_change(
                F.max(change).over(by_month().rangeBetween(-11, -11))
            ),
            "own_season": estimate_seasonality(1),
            "own_season_now": estimate_seasonality(0),
            "sine": sin(month_angle(1)),
            "cosine": cos(month_angle(1)),
            "sparseness": 1 - n_months / 12,
            "label": when(
                next_total.isNotNull(),
                _clip_log_change(to_log_scale(next_total) - level),
            ),
        }
    ).select("organization_id", "month", "total_emissions", "level", "label", *FEATURES)


def train(features_df: DataFrame) -> LinearRegressionModel | None:
    """Fit the regression in a single pass. Return None if there are no consecutive months to train on."""
    training_df = features_df.filter(col("label").isNotNull())
    if training_df.isEmpty():
        return None
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        training_df
    )
    return LinearRegression(solver="normal", regParam=0.001).fit(
        assembled_df.select("features", "label")
    )


def predict_total(model: LinearRegressionModel | None) -> Column:
    """Return the forecast for a row of :func:`build_history_features`, using just its level if there is no model."""
    log_total = col("level")
    if model:
        terms = [
            col(name) * float(weight)
            for name, weight in zip(FEATURES, model.coefficients, strict=True)
        ]
        log_total = sum(terms, log_total + model.intercept)
    return expm1(least(greatest(log_total, lit(0.0)), lit(_MAX_LOG_TOTAL)))


def compute_holdout_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log errors of the forecast and the last-value baseline.

    Rows without an actual total are excluded.
    """

    def mean_abs_log_error(prediction_col: str) -> Column:
        return avg(F.abs(to_log_scale(prediction_col) - to_log_scale("actual")))

    return forecasts_df.filter(col("actual").isNotNull()).agg(
        count("*").alias("organizations"),
        mean_abs_log_error("forecast").alias("forecast_error"),
        mean_abs_log_error("last_total").alias("baseline_error"),
    )


def forecast_month(
    totals: DataFrame, month_key: str, target: str | SharedPath
) -> DataFrame:
    """Forecast ``month_key`` using only earlier months, for organizations that reported in the previous month.

    The ``model``, ``forecasts`` and ``errors.json`` are published as a new version of ``target``.
    """
    spark = totals.sparkSession
    series_df = as_series(totals)
    month = col("month")
    target_month = month_number(lit(month_key))
    features_df = stored(build_history_features(series_df.filter(month < target_month)))
    model = train(features_df)
    actuals_df = series_df.filter(month == target_month).select(
        "organization_id", col("total_emissions").alias("actual")
    )
    forecasts_df = (
        features_df.filter(month == target_month - 1)
        .join(actuals_df, "organization_id", "left")
        .select(
            "organization_id",
            col("total_emissions").alias("last_total"),
            "actual",
            predict_total(model).alias("forecast"),
        )
    )

    def read_forecasts(version_dir: SharedPath) -> DataFrame:
        return spark.read.schema(forecasts_df.schema).parquet(
            str(version_dir / "forecasts")
        )

    def write_artifacts(staging_dir: SharedPath) -> None:
        if model:
            model.write().save(str(staging_dir / "model"))
        forecasts_df.write.parquet(str(staging_dir / "forecasts"))
        errors = compute_holdout_errors(read_forecasts(staging_dir)).first().asDict()
        (staging_dir / "errors.json").write_text(json.dumps(errors))
        _log.info("held-out errors for %s: %s", month_key, errors)

    return read_forecasts(VersionedDirectory(spark, target).publish(write_artifacts))
