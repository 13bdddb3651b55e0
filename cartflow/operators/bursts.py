"""Gap-based sessionization. A session is split into bursts wherever it is inactive for longer than a given gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.algorithms.asof import join_last
from cartflow.functions.funnel import is_abandoned, has_timestamp
from cartflow.functions.money import to_money
from cartflow.functions.times import to_micros, micros_between, period_number
from cartflow.operators.sessions import roll_up_totals, aggregate_sessions
from cartflow.schemas import CART_KEY


def aggregate_partial_bursts(
    events: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each session over tumbling windows of length ``gap``, which are too short to span two bursts."""
    period = period_number("event_timestamp", gap).alias("period")
    return aggregate_sessions(events, *extra_aggs, keys=[*CART_KEY, period]).drop(
        "period", "added_amount"
    )


def merge_partial_bursts(
    partial_bursts: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge partial bursts that overlap or are within ``gap`` of each other. The result can be merged again."""
    cart_window = Window.partitionBy(*CART_KEY).orderBy("first_event_time")
    previous_end = F.max("last_event_time").over(
        cart_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_bursts.withColumn(
        "resumes", micros_between(previous_end, "first_event_time") > to_micros(gap)
    )
    numbered = flagged.withColumn("burst", F.count_if("resumes").over(cart_window))
    bursts = roll_up_totals(
        numbered, [*CART_KEY, "burst"], F.sum("attempts").alias("attempts"), *extra_aggs
    )
    return bursts.select(*partial_bursts.columns)


def filter_abandoned_bursts(bursts: DataFrame) -> DataFrame:
    """Return abandoned bursts with their cart value. A purchase in another burst does not cancel an abandonment."""
    metric_columns = (
        "first_event_time",
        "last_event_time",
        "item_count",
        to_money("amount").alias("cart_value"),
        "attempts",
    )
    return bursts.filter(is_abandoned()).select(*CART_KEY, *metric_columns)


def abandoned_bursts(events: DataFrame, gap: timedelta) -> DataFrame:
    """Split each session wherever it is inactive for longer than ``gap``, and return the abandoned bursts."""
    return filter_abandoned_bursts(
        merge_partial_bursts(
            aggregate_partial_bursts(events.filter(has_timestamp()), gap), gap
        )
    )


def overtaken_bursts(
    emitted: DataFrame, events: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the current state of bursts that received late events after a stream emitted them.

    ``late_events`` is the burst's event count minus that of its largest emitted part. ``still_abandoned`` is false if
    the late events include a purchase.
    """
    full_bursts = merge_partial_bursts(
        aggregate_partial_bursts(events.filter(has_timestamp()), gap), gap
    )
    full_bursts = full_bursts.withColumn("still_abandoned", is_abandoned())
    full_bursts = full_bursts.select(
        *CART_KEY,
        "first_event_time",
        "last_event_time",
        "item_count",
        "still_abandoned",
    )
    emitted_parts = emitted.select(
        *CART_KEY,
        F.col("first_event_time").alias("part_from"),
        F.col("item_count").alias("part"),
    )
    emitted_parts = join_last(
        emitted_parts,
        full_bursts,
        CART_KEY,
        "part_from",
        "first_event_time",
        same_instant=True,
    )
    late_count = (F.col("item_count") - F.max("part")).alias("late_events")
    return (
        emitted_parts.groupBy(*full_bursts.columns)
        .agg(late_count)
        .filter("late_events > 0")
    )
