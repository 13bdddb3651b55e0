"""Abandonment trends by date, time of day and cart value."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.ordered import (
    following,
    group_sum,
    running_sum,
    with_window_measures,
)
from cartflow.algorithms.trailing import TrailingAggregate, with_trailing_aggregates
from cartflow.functions.funnel import (
    ADD_TO_CART,
    CHECKOUT_COMPLETE,
    CHECKOUT_START,
    is_abandoned,
    is_converted,
    has_timestamp,
    is_event_type,
    timestamp_if_type,
)
from cartflow.functions.money import sum_amounts, to_money, to_money_or_zero
from cartflow.functions.times import (
    DAY,
    HOUR,
    floor_divide,
    hour_start,
    local_hour_of_week,
    period_number,
    shift_time,
    utc_date,
)
from cartflow.operators.sessions import aggregate_sessions
from cartflow.schemas import CART_KEY


def compute_daily_outcomes(events: DataFrame) -> DataFrame:
    """Aggregate sessions, outcomes and lost value by session start date, with a trailing seven-day abandonment rate."""
    daily_totals = (
        aggregate_sessions(events)
        .filter(F.isnotnull("first_event_time"))
        .groupBy(utc_date("first_event_time").alias("start_date"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(is_abandoned()).alias("abandoned"),
            F.count_if(is_converted()).alias("purchased"),
            to_money_or_zero(
                sum_amounts(F.when(is_abandoned(), F.col("added_amount")))
            ).alias("lost_value"),
        )
    )
    trailing_totals = with_trailing_aggregates(
        daily_totals,
        F.unix_date("start_date"),
        abandoned_7d=TrailingAggregate(F.sum("abandoned"), periods=7),
        sessions_7d=TrailingAggregate(F.sum("sessions"), periods=7),
    )
    return trailing_totals.select(
        *daily_totals.columns,
        (F.col("abandoned") / F.col("sessions")).alias("abandoned_share"),
        (F.col("abandoned_7d") / F.col("sessions_7d")).alias("abandoned_share_7d"),
    )


def compute_weekday_hour_outcomes(events: DataFrame, time_zone: str) -> DataFrame:
    """Compute cart counts and abandonment for all 168 hours of the week in ``time_zone``, by first add-to-cart time."""
    sessions = aggregate_sessions(
        events.filter(is_event_type(ADD_TO_CART, CHECKOUT_COMPLETE)),
        F.min(timestamp_if_type(ADD_TO_CART)).alias("first_add"),
    )
    counts = (
        sessions.filter(F.isnotnull("first_add"))
        .groupBy(local_hour_of_week("first_add", time_zone).alias("slot"))
        .agg(F.count("*").alias("carts"), F.count_if(is_abandoned()).alias("abandoned"))
    )
    hours_of_week = events.sparkSession.range(7 * 24, numPartitions=1).select(
        F.col("id").cast("int").alias("slot")
    )
    return hours_of_week.join(counts, "slot", "left").select(
        (floor_divide(F.col("slot"), 24) + 1).cast("int").alias("local_weekday"),
        (F.col("slot") % 24).alias("local_hour"),
        F.zeroifnull("carts").alias("carts"),
        F.zeroifnull("abandoned").alias("abandoned"),
        (F.col("abandoned") / F.col("carts")).alias("abandoned_share"),
    )


def compute_outcomes_by_decile(events: DataFrame) -> DataFrame:
    """Compute abandonment by decile of add-to-cart value. Equal values share a decile."""
    value_counts = (
        aggregate_sessions(events.filter(is_event_type(ADD_TO_CART, CHECKOUT_COMPLETE)))
        .filter(F.isnotnull(to_money("added_amount")))
        .groupBy(to_money("added_amount").alias("value"))
        .agg(F.count("*").alias("carts"), F.count_if(is_abandoned()).alias("abandoned"))
    )
    ranked = with_window_measures(
        value_counts,
        [],
        ["value"],
        through=running_sum(F.col("carts")),
        total=group_sum(F.col("carts")),
    )
    decile = floor_divide((F.col("through") - F.col("carts")) * 10, F.col("total")) + 1
    return ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.sum("carts").alias("carts"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("abandoned").alias("abandoned"),
        (F.sum("abandoned") / F.sum("carts")).alias("abandoned_share"),
    )


def compute_peak_open_carts(events: DataFrame, lifetime: timedelta = DAY) -> DataFrame:
    """Return each day's peak number of concurrently open carts and the time it was first reached.

    A cart opens at its first add-to-cart event, and closes at the next completed checkout or after ``lifetime``.
    """
    cart_events = events.filter(
        has_timestamp() & is_event_type(ADD_TO_CART, CHECKOUT_COMPLETE)
    ).select(
        *CART_KEY,
        F.col("event_timestamp").alias("at"),
        is_event_type(CHECKOUT_COMPLETE).alias("buys"),
    )
    cart_events = with_window_measures(
        cart_events,
        CART_KEY,
        ["at", "buys"],
        bought_at=following(F.when(F.col("buys"), F.col("at"))),
    )
    opened_at = F.min("at")
    closed_at = F.least(F.min("bought_at"), shift_time(F.min("at"), lifetime))
    endpoints = F.array(
        *(
            F.struct(ts.alias("at"), F.lit(delta).alias("change"))
            for ts, delta in ((opened_at, 1), (closed_at, -1))
        )
    )
    carts = (
        cart_events.filter(~F.col("buys"))
        .groupBy(*CART_KEY)
        .agg(endpoints.alias("ends"))
    )
    net_changes = (
        carts.select(F.inline("ends"))
        .groupBy("at")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("opened"),
        )
    )
    open_counts = with_window_measures(
        net_changes, [], ["at"], open_now=running_sum(F.col("net"))
    ).filter("opened > 0")
    peak = F.min(F.struct((-F.col("open_now")).alias("negated"), "at"))
    return open_counts.groupBy(utc_date("at").alias("open_date")).agg(
        F.sum("opened").alias("opened"),
        (-peak["negated"]).alias("peak_open"),
        peak["at"].alias("peak_at"),
    )


def compute_checkout_failure_alerts(
    events: DataFrame, baseline_hours: int = 168, z_threshold: float = 3.0
) -> DataFrame:
    """Count started and dropped checkouts per hour, and compare the drop-off rate with a trailing baseline.

    ``z_score`` measures the excess in binomial standard deviations; ``alert`` is set at or above ``z_threshold``.
    """
    sessions = aggregate_sessions(
        events.filter(is_event_type(CHECKOUT_START, CHECKOUT_COMPLETE)),
        F.min(timestamp_if_type(CHECKOUT_START)).alias("first_attempt"),
    )
    hourly_counts = (
        sessions.filter(F.isnotnull("first_attempt"))
        .groupBy(hour_start("first_attempt").alias("hour_start"))
        .agg(
            F.count("*").alias("started"), F.count_if(~is_converted()).alias("dropped")
        )
    )
    trailing_counts = with_trailing_aggregates(
        hourly_counts,
        period_number("hour_start", HOUR),
        started_before=TrailingAggregate(F.sum("started"), baseline_hours, lag=1),
        dropped_before=TrailingAggregate(F.sum("dropped"), baseline_hours, lag=1),
    )
    baseline = F.col("dropped_before") / F.col("started_before")
    expected = F.col("started") * baseline
    z_score = F.round(
        F.try_divide(F.col("dropped") - expected, F.sqrt(expected * (1 - baseline))), 6
    )
    return trailing_counts.select(
        *hourly_counts.columns,
        F.round(baseline, 6).alias("baseline"),
        z_score.alias("z_score"),
        (z_score >= z_threshold).eqNullSafe(True).alias("alert"),
    )
