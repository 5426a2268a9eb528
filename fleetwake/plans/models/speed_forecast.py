"""Forecast each route's running speed for the next 15 minutes.

A route's typical speed (``usual``) is its mean speed times a fleet-wide hourly factor. The forecast
adjusts it using recent route-level and city-wide deviations from typical speed, which capture the
effects of weather and incidents. A linear regression fits the weights of those deviations.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from fleetwake.config import SLOW_SPEED_KMH, MAX_PLAUSIBLE_KMH, MIN_MOVING_KMH, MINUTE
from fleetwake.functions.clock import instant, period_number
from fleetwake.plans.models.features import hour_slot
from fleetwake.plans.models.quality import EvaluationMetric, mean_absolute_error
from fleetwake.workspace import materialize

_PERIOD_S = 15 * MINUTE
_MIN_PINGS = 5
_LOOKBACK_PERIODS = 4

# Weight of the prior in each smoothed mean, as a pseudo-count of pings.
_PRIOR_PINGS = 20

_DEVIATION_FEATURES = ("route_last", "route_hour", "city_last", "city_hour")

# Shrinks the feature weights on small training sets. Its effect decreases with more examples.
_RIDGE_PENALTY = 8.0


def backtest(
    moving_rows: DataFrame, split_time: datetime | str, report_path: str
) -> tuple[DataFrame, EvaluationMetric]:
    """Train on periods before ``split_time`` and forecast each later one from preceding data."""
    forecasts = _forecast(
        _aggregate_route_periods(moving_rows),
        period_number(instant(split_time), _PERIOD_S),
    )
    metric = mean_absolute_error(
        forecasts, "actual_speed", "forecast_speed", "route_mean"
    )
    metric.report(moving_rows.sparkSession, report_path)
    return (
        forecasts.select("route_id", "time", "actual_speed", "forecast_speed"),
        metric,
    )


def forecast_current_period(moving_rows: DataFrame, now: datetime | str) -> DataFrame:
    """Return each known route's forecast and typical speed for the period containing ``now``.

    Only earlier periods are used for training.
    """
    target_period = period_number(instant(now), _PERIOD_S)
    past_rows = _aggregate_route_periods(moving_rows).filter(
        col("period") < target_period
    )
    target_rows = past_rows.select(
        "route_id", target_period.alias("period"), lit(True).alias("is_example")
    )
    forecasts = _forecast(
        past_rows.unionByName(target_rows.distinct(), allowMissingColumns=True),
        target_period,
    )
    typical_speed = F.round("usual", 3).alias("usual_speed")
    return forecasts.select("route_id", "time", "forecast_speed", typical_speed)


def _aggregate_route_periods(moving_rows: DataFrame) -> DataFrame:
    return (
        moving_rows.filter(col("route_id").isNotNull())
        .groupBy("route_id", period_number("event_time", _PERIOD_S).alias("period"))
        .agg(count("*").alias("pings"), avg("speed").alias("actual_speed"))
        .withColumn("is_example", col("pings") >= _MIN_PINGS)
    )


def _forecast(periods: DataFrame, first_period: Column) -> DataFrame:
    """Fit on examples before ``first_period`` and return the rest with a ``forecast_speed``."""
    periods = materialize(
        periods.withColumn(
            "time", timestamp_seconds(col("period") * _PERIOD_S)
        ).withColumns(
            {"slot": hour_slot("time"), "is_early": col("period") < first_period}
        )
    )
    deviations = materialize(_with_typical_speed(periods))
    examples = materialize(
        deviations.filter("is_example")
        .join(
            _recent_deviation(deviations, ["route_id"], "route"),
            ["route_id", "period"],
            "left",
        )
        .join(_recent_deviation(deviations, [], "city"), "period", "left")
        .fillna(0.0, subset=list(_DEVIATION_FEATURES))
    )
    forecast = col("usual") * (1 + _fit_correction(examples.filter("is_early")))
    clamped = least(greatest(forecast, lit(MIN_MOVING_KMH)), lit(MAX_PLAUSIBLE_KMH))
    return examples.filter("NOT is_early").withColumn(
        "forecast_speed", F.round(clamped, 3)
    )


def _smoothed_mean(value: Column, weight: Column, prior_mean: float) -> Column:
    return (F.sum(value * weight) + prior_mean * _PRIOR_PINGS) / (
        F.sum(weight) + _PRIOR_PINGS
    )


def _with_typical_speed(periods: DataFrame) -> DataFrame:
    """Add typical speed (``usual``), the relative ``deviation`` and the ``route_mean`` baseline."""
    training = periods.filter("is_early")
    speed = col("actual_speed")
    pings = col("pings")
    example_speed = when(col("is_example"), speed)
    global_mean = (
        training.agg(coalesce(avg(example_speed), avg(speed))).first()[0]
        or SLOW_SPEED_KMH
    )
    route_means = training.groupBy("route_id").agg(
        avg(example_speed).alias("route_mean"),
        _smoothed_mean(speed, pings, global_mean).alias("level"),
    )
    slot_factors = (
        training.join(route_means, "route_id")
        .groupBy("slot")
        .agg(_smoothed_mean(speed / col("level"), pings, 1.0).alias("factor"))
    )
    return (
        periods.join(route_means, "route_id", "left")
        .join(slot_factors, "slot", "left")
        .fillna({"route_mean": global_mean, "level": global_mean, "factor": 1.0})
        .withColumn("usual", col("level") * col("factor"))
        .withColumn("deviation", speed / col("usual") - 1)
    )


def _recent_deviation(
    periods: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """For each ``period``, compute the mean deviation over the preceding period and hour."""
    lag = col("age")
    deviation = col("deviation")
    pings = col("pings")
    return (
        periods.withColumn("age", explode(sequence(lit(1), lit(_LOOKBACK_PERIODS))))
        .groupBy(*keys, (col("period") + lag).alias("period"))
        .agg(
            _smoothed_mean(deviation, pings * (lag == 1).cast("int"), 0.0).alias(
                f"{prefix}_last"
            ),
            _smoothed_mean(deviation, pings, 0.0).alias(f"{prefix}_hour"),
        )
    )


def _fit_correction(training: DataFrame) -> Column:
    """Fit a ridge regression on recent deviations and return the predicted deviation column."""
    row_count = training.count()
    if not row_count:
        return lit(0.0)
    estimator = LinearRegression(
        labelCol="deviation", solver="normal", regParam=_RIDGE_PENALTY / row_count
    )
    model = estimator.fit(
        training.withColumn("features", array_to_vector(array(*_DEVIATION_FEATURES)))
    )
    terms = [
        col(name) * float(weight)
        for name, weight in zip(_DEVIATION_FEATURES, model.coefficients)
    ]
    return sum(terms, lit(model.intercept))
