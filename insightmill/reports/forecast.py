"""Forecast daily lookups per method.

Most methods have too little traffic to estimate their own weekly seasonality, so demand is modelled as
the method's level times the seasonality of all traffic. Per-method factors adjust this for each weekday
and for the latest week. They are shrunk towards 1, with the amount of shrinkage estimated from the
overdispersion relative to Poisson noise across all methods (gamma-Poisson empirical Bayes).

The model uses every day since each method's first request, and older days get lower weights. A day's
age is the number of days before the forecast starts, so the most recent day has age 1.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from datetime import date
from statistics import median

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    sign,
    sqrt,
    struct,
    try_divide,
)

from insightmill.operators.execution import (
    Sized,
    checkpointed,
    sized,
    spool_to_dataframe,
)

# A week with this share of the median weekly traffic (e.g. before a launch) gets half the weight.
_LOW_TRAFFIC_SHARE = 0.1
_CALENDAR_SCHEMA = pa.schema(
    {"age": pa.int32(), "weight": pa.float64(), "exposure": pa.list_(pa.float64())}
)


def forecast_demand(
    requests: DataFrame, first_day: date, days: int = 7, half_weight_days: int = 28
) -> DataFrame:
    """Return `(method_name, forecast_day, expected_requests)` for each method seen before `first_day`.

    Requests on or after `first_day` are ignored. A day's weight drops to half at an age of `half_weight_days`.
    """
    daily_demand = checkpointed(
        requests.where(
            f"method_name IS NOT NULL AND requested_at < TIMESTAMP_NTZ '{first_day}'"
        )
        .groupBy(
            "method_name",
            datediff(lit(first_day), col("requested_at").cast("date")).alias("age"),
        )
        .agg(count_distinct("request_id").alias("demand"))
    )
    # Safe to collect: one row per calendar day, regardless of the number of requests and methods.
    daily_totals = dict(daily_demand.groupBy("age").agg(F.sum("demand")).collect())
    weights = _decay_weights(daily_totals, half_weight_days)
    seasonality = _weekday_seasonality(daily_totals, weights)
    calendar = broadcast(
        spool_to_dataframe(
            requests.sparkSession,
            _calendar_rows(weights, seasonality),
            _CALENDAR_SCHEMA,
        )
    )

    weekday_sums_sql = ", ".join(
        f"sum(IF(pmod(-age, 7) = {weekday}, weight * demand, 0))"
        for weekday in range(7)
    )
    weighted_sums = (
        daily_demand.join(calendar, "age")
        .groupBy("method_name")
        .agg(
            expr(f"array({weekday_sums_sql}) AS seen"),
            expr("sum(IF(age <= 7, weight * demand, 0)) AS lately"),
            expr("sum(weight * demand) AS total"),
            expr("max_by(exposure, age) AS exposure"),
        )
    )
    method_stats = weighted_sums.selectExpr(
        "*", "total / aggregate(exposure, 0D, (sum, part) -> sum + part) AS level"
    ).selectExpr(
        "*",
        "zip_with(seen, exposure, (count, part) -> struct(count AS seen, level * part AS expected)) AS weekdays",
    )
    weekday_fit = sized(method_stats, _excess_variance("weekdays"))

    def adjustment_factor(fit: Sized, periods_col: str, index: Column | int) -> Column:
        variance = fit.metrics[periods_col]
        period = col(periods_col)[index]
        return (1 + variance * period["seen"]) / (1 + variance * period["expected"])

    def baseline_demand(weekday: Column | int) -> Column:
        return (
            col("level")
            * lit(seasonality)[weekday]
            * adjustment_factor(weekday_fit, "weekdays", weekday)
        )

    # Compare the latest week with the method's weekday baseline, excluding days before its first request.
    last_week_weights = ((_weekday(age), weights.get(age, 0.0)) for age in range(1, 8))
    last_week_baseline = sum(
        sign(col("exposure")[weekday]) * weight * baseline_demand(weekday)
        for weekday, weight in last_week_weights
    )
    last_week = array(
        struct(col("lately").alias("seen"), last_week_baseline.alias("expected"))
    )
    last_week_fit = sized(
        weekday_fit.rows.withColumn("last_week", last_week),
        _excess_variance("last_week"),
    )

    expected = baseline_demand(col("ahead") % 7) * adjustment_factor(
        last_week_fit, "last_week", 0
    )
    return last_week_fit.rows.withColumn(
        "ahead", explode(lit(list(range(days))))
    ).select(
        "method_name",
        date_add(lit(first_day), "ahead").alias("forecast_day"),
        expected.alias("expected_requests"),
    )


def _weekday(age: int) -> int:
    """Return the weekday index for an age, where 0 is the weekday of the first forecast day."""
    return -age % 7


def _decay_weights(
    daily_totals: Mapping[int, int], half_weight_days: int
) -> dict[int, float]:
    """Return the weight of each age in weeks with traffic, most recent first. Weights never decay to zero."""
    weekly_totals = Counter()
    for age, total in daily_totals.items():
        weekly_totals[(age - 1) // 7] += total
    low_traffic_threshold = _LOW_TRAFFIC_SHARE * median(weekly_totals.values() or [0])
    max_age = max(daily_totals, default=0)
    return {
        age: traffic
        / (traffic + low_traffic_threshold)
        / (1 + (age / half_weight_days) ** 2)
        for week, traffic in sorted(weekly_totals.items())
        for age in range(7 * week + 1, min(7 * week + 7, max_age) + 1)
    }


def _weekday_seasonality(
    daily_totals: Mapping[int, int], weights: Mapping[int, float]
) -> list[float]:
    """Return the weighted mean of total traffic per weekday, using the overall mean for unobserved weekdays."""

    def weighted_mean(ages: list[int]) -> float:
        return sum(weights[age] * daily_totals.get(age, 0) for age in ages) / (
            sum(map(weights.get, ages)) or 1.0
        )

    return [
        weighted_mean(
            [age for age in weights if _weekday(age) == weekday] or list(weights)
        )
        for weekday in range(7)
    ]


def _calendar_rows(
    weights: Mapping[int, float], seasonality: list[float]
) -> Iterator[tuple]:
    """Yield `(age, weight, exposure)` for each age.

    `exposure` is the cumulative weighted seasonality per weekday for a method first seen at that age.
    """
    exposure = [0.0] * 7
    for age, weight in weights.items():
        exposure[_weekday(age)] += weight * seasonality[_weekday(age)]
        yield age, weight, exposure.copy()


def _excess_variance(periods_col: str) -> Column:
    """Estimate overdispersion: the relative variance beyond Poisson noise, minus two standard errors, floored at 0."""

    def sum_over_periods(term: str) -> Column:
        return expr(
            f"sum(aggregate({periods_col}, 0D, (so_far, p) -> so_far + {term}))"
        )

    excess = sum_over_periods("pow(p.seen - p.expected, 2) - p.expected")
    scale = sum_over_periods("pow(p.expected, 2)")
    return greatest(lit(0.0), try_divide(excess - 2 * sqrt(2 * scale), scale)).alias(
        periods_col
    )
