"""Hourly forecast of abandoned carts for the coming week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.funnel import is_abandoned
from cartflow.functions.times import (
    DAY,
    HOUR,
    WEEK,
    hour_of_day,
    hour_start,
    to_micros,
    utc_date,
    weekday,
)
from cartflow.operators.sessions import aggregate_sessions
from cartflow.sources.scratch import materialize

# Weighted percentiles require integer weights. The minimum weight is 1, so no day is excluded.
_FULL_WEIGHT = 1000


def count_abandoned_per_hour(events: DataFrame) -> DataFrame:
    """Count abandoned ``carts`` per clock hour, assigning each cart to the hour of its last event."""
    carts = aggregate_sessions(events).filter(
        is_abandoned() & F.isnotnull("last_event_time")
    )
    return carts.groupBy(hour_start("last_event_time").alias("hour_start")).agg(
        F.count("*").alias("carts")
    )


def forecast_week(
    events: DataFrame, start: datetime, half_life: timedelta = 4 * WEEK
) -> DataFrame:
    """Return a ``forecast`` for each of the 168 hours from ``start``, based on all earlier events.

    The forecast is the weekday's median total times the hour's typical share of a day. Using the median and capping
    shares at their 90th percentile makes it robust to past spikes and outages. A day's weight halves with every
    ``half_life`` from the end of the history. Nearly empty days, caused by incorrect clocks, are downweighted.
    """
    hourly_counts = count_abandoned_per_hour(
        events.filter(F.col("event_timestamp") < F.lit(start))
    )
    calendar_columns = {
        "weekday": weekday("hour_start"),
        "hour": hour_of_day("hour_start"),
    }
    history = hourly_counts.withColumns(
        {"date": F.unix_date(utc_date("hour_start")), **calendar_columns}
    )
    history = materialize(
        history.withColumn("day_total", F.sum("carts").over(Window.partitionBy("date")))
    )

    weighted_percentiles = F.percentile("date", 0.99, F.col("carts")), F.percentile(
        "day_total", 0.5, F.col("carts")
    )
    last_day, median_total = history.agg(*weighted_percentiles).first()
    recency_weight = F.pow(
        0.5, F.greatest(F.lit(last_day) - F.col("date"), F.lit(0)) / (half_life / DAY)
    )
    volume_weight = (
        F.least(4 * F.col("day_total") / F.lit(median_total), F.lit(1.0)) ** 2
    )
    history = history.withColumn(
        "day_weight",
        F.greatest(F.ceil(_FULL_WEIGHT * recency_weight * volume_weight), F.lit(1)),
    )

    day_weight = F.col("day_weight")
    share = F.col("carts") / F.col("day_total")
    days = history.select("weekday", "date", "day_total", day_weight).distinct()
    weekday_totals = days.groupBy("weekday").agg(
        F.percentile("day_total", 0.5, day_weight).alias("usual_total")
    )
    capped_share = F.least(
        share, F.percentile(share, 0.9, day_weight).over(Window.partitionBy("hour"))
    )
    hour_weights = history.withColumn(
        "capped", capped_share * F.col("day_total") * day_weight
    ).groupBy("hour")
    hour_weights = hour_weights.agg(F.sum("capped").alias("weight"))

    hour = F.timestamp_micros(
        F.unix_micros(hour_start(F.lit(start))) + F.col("id") * to_micros(HOUR)
    )
    week = (
        events.sparkSession.range(WEEK // HOUR, numPartitions=1)
        .select(hour.alias("hour_start"))
        .withColumns(calendar_columns)
    )
    expected_carts = (
        F.col("usual_total")
        * F.col("weight")
        / hour_weights.agg(F.sum("weight")).scalar()
    )
    joined = week.join(weekday_totals, "weekday", "left").join(
        hour_weights, "hour", "left"
    )
    return joined.select("hour_start", F.zeroifnull(expected_carts).alias("forecast"))


def with_actuals(forecast: DataFrame, events: DataFrame) -> DataFrame:
    """Add the ``actual`` number of abandoned carts to each hour of a forecast."""
    joined = forecast.join(count_abandoned_per_hour(events), "hour_start", "left")
    return joined.select(
        "hour_start", F.zeroifnull("carts").alias("actual"), "forecast"
    )
