"""Session aggregation and abandoned cart detection.

A session is a (session_id, user_id) pair. It is abandoned if it has an add-to-cart event and no completed checkout.
In the published table, ``cart_value`` sums all its events, including views; ``item_count`` counts events;
``first_add_time`` is the time of its first event of any type; and ``minutes_inactive`` is the session duration.
``get_abandoned_carts_by_adds`` and ``find_inactive_carts`` compute the metrics that those names imply.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.joins import covering_ranges, skew_safe_join, unseen
from cartflow.functions.funnel import (
    ADD_TO_CART,
    CHECKOUT_COMPLETE,
    CHECKOUT_START,
    count_events,
    is_abandoned,
    is_converted,
    is_event_type,
    outcome,
    outcome_counts,
    summed_outcome_counts,
    timestamp_if_type,
)
from cartflow.functions.money import percent, sum_amounts, sum_line_amounts, to_money
from cartflow.functions.times import MINUTE, to_micros, micros_between, span_minutes
from cartflow.schemas import CART, CART_KEY, EVENT_KEY
from cartflow.sources.scratch import materialize

# Input columns required to compute session totals.
_TOTALS_INPUT_COLUMNS = [*EVENT_KEY, "price", "quantity"]


def aggregate_sessions(
    events: DataFrame,
    *extra_aggs: Column,
    keys: Sequence[Column | str] = tuple(CART_KEY),
) -> DataFrame:
    """Aggregate events into one row of commonly used totals per session, or per group of ``keys``.

    All totals support partial aggregation, so a session of any size shuffles one row per task. The optimizer
    prunes those that the caller doesn't use.
    """
    return events.groupBy(*keys).agg(
        sum_line_amounts().alias("amount"),
        sum_line_amounts(is_event_type(ADD_TO_CART)).alias("added_amount"),
        F.count("*").alias("item_count"),
        F.min("event_timestamp").alias("first_event_time"),
        F.max("event_timestamp").alias("last_event_time"),
        count_events(CHECKOUT_START).alias("attempts"),
        *outcome_counts(),
        *extra_aggs,
    )


def roll_up_totals(
    totals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up totals to a coarser grain without rescanning the events."""
    return totals.groupBy(*keys).agg(
        sum_amounts("amount").alias("amount"),
        F.sum("item_count").alias("item_count"),
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
        *summed_outcome_counts(),
        *extra_aggs,
    )


def cart_columns() -> list[Column | str]:
    """Return the session total columns, aliased to the names used in published tables."""
    return [
        *CART_KEY,
        to_money("amount").alias("cart_value"),
        "item_count",
        F.col("first_event_time").alias("first_add_time"),
        "last_event_time",
    ]


def session_order() -> Column:
    """Return the sort key for a shopper's sessions: start time (nulls last), then session id."""
    return F.struct(
        F.isnull("first_event_time").alias("timeless"), "first_event_time", "session_id"
    )


def build_session_rollup(events: DataFrame) -> DataFrame:
    """Return one row per session with its value, time span, add and checkout counts, and outcome."""
    return aggregate_sessions(events).select(
        *cart_columns(), "add_count", "checkout_count", outcome().alias("outcome")
    )


def spans_at_least(minutes: float = 0) -> Column:
    """Return a minimum-duration predicate. Zero or less matches all sessions, even those without timestamps."""
    return (
        span_minutes("first_event_time", "last_event_time") >= minutes
        if minutes > 0
        else F.lit(True)
    )


def _published_columns() -> list[Column | str]:
    return [
        *cart_columns(),
        F.round(span_minutes("first_event_time", "last_event_time"), 1).alias(
            "minutes_inactive"
        ),
        F.lit(False).alias("recovery_sent"),
        F.col("last_event_time").alias("abandoned_at"),
    ]


def abandoned_carts(sessions: DataFrame, min_span_minutes: float = 0) -> DataFrame:
    """Convert abandoned sessions from ``aggregate_sessions`` to carts table rows with ``recovery_sent`` false."""
    return sessions.filter(is_abandoned() & spans_at_least(min_span_minutes)).select(
        *_published_columns()
    )


def get_abandoned_carts_by_adds(events: DataFrame) -> DataFrame:
    """Return abandoned carts measured by add-to-cart events only, alongside their value over all events."""
    sessions = aggregate_sessions(
        events,
        F.sum(F.when(is_event_type(ADD_TO_CART), F.col("quantity"))).alias("units"),
        F.min(timestamp_if_type(ADD_TO_CART)).alias("first_add_time"),
    )
    return sessions.filter(is_abandoned()).select(
        *CART_KEY,
        to_money("added_amount").alias("cart_value"),
        to_money("amount").alias("all_events_value"),
        F.col("units").alias("item_count"),
        "first_add_time",
        "last_event_time",
    )


def find_inactive_carts(
    events: DataFrame, as_of: datetime, silence: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return the carts that had been inactive for at least ``silence`` at ``as_of``. Later events are ignored."""
    sessions = aggregate_sessions(
        events.filter(F.col("event_timestamp") <= F.lit(as_of))
    )
    inactive_micros = micros_between("last_event_time", F.lit(as_of))
    return sessions.filter(
        is_abandoned() & (inactive_micros >= to_micros(silence))
    ).select(
        *CART_KEY,
        to_money("amount").alias("cart_value"),
        "item_count",
        "last_event_time",
        (inactive_micros / to_micros(MINUTE)).alias("minutes_silent"),
    )


def count_distinct_sessions(events: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct session ids."""
    return events.agg(F.count_distinct("session_id").alias("total_sessions"))


def build_run_summary(sessions: DataFrame, min_span_minutes: float = 0) -> DataFrame:
    """Summarize the output of ``aggregate_sessions`` in a single row.

    ``total_sessions`` counts session ids, while the outcomes count (session, user) pairs. ``converted`` is total minus
    abandoned, so it includes browse-only sessions and can be negative; ``purchased`` counts actual purchases.
    """
    outcomes = {
        "abandoned": is_abandoned() & spans_at_least(min_span_minutes),
        "purchased": is_converted(),
        "browse_only": ~is_abandoned() & ~is_converted(),
    }
    counts_by_session_id = sessions.groupBy("session_id").agg(
        F.sum("item_count").alias("event_rows"),
        *(F.count_if(condition).alias(name) for name, condition in outcomes.items()),
    )
    totals = counts_by_session_id.agg(
        F.count("*").alias("total_sessions"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("event_rows", *outcomes)),
    )
    return totals.select(
        "event_rows",
        "total_sessions",
        "abandoned",
        (F.col("total_sessions") - F.col("abandoned")).alias("converted"),
        "purchased",
        "browse_only",
        percent(F.col("abandoned"), F.col("total_sessions")).alias("abandonment_rate"),
    )


def merge_carts(
    existing_carts: DataFrame, sessions: DataFrame, min_span_minutes: float = 0
) -> DataFrame:
    """Return the carts table with the output of ``aggregate_sessions`` merged in.

    A purchase deletes its cart. Abandoned sessions are upserted: existing carts keep their sent flag, and new
    carts are pending. All other carts are unchanged.
    """
    return (
        compute_cart_updates(existing_carts, sessions, min_span_minutes)
        .filter("not bought")
        .drop("bought")
    )


def compute_cart_updates(
    existing_carts: DataFrame, sessions: DataFrame, min_span_minutes: float = 0
) -> DataFrame:
    """Merge as in ``merge_carts``, but retain the carts to be deleted, flagged with ``bought``."""
    updates = sessions.filter(
        (is_abandoned() & spans_at_least(min_span_minutes)) | is_converted()
    ).select(
        *CART_KEY,
        is_converted().alias("bought"),
        F.struct(*_published_columns()).alias("fresh"),
    )
    joined = existing_carts.select(
        *CART_KEY, F.struct(*CART.names).alias("stored")
    ).join(updates, CART_KEY, "full")
    updated_cart = F.col("fresh").withField(
        "recovery_sent", F.col("stored.recovery_sent")
    )
    cart = F.when(F.col("stored").isNull(), F.col("fresh")).otherwise(
        F.coalesce(updated_cart, "stored")
    )
    is_purchased = F.col("bought").eqNullSafe(True)
    joined = joined.filter(~is_purchased | F.isnotnull("stored"))
    return joined.select(cart.alias("cart"), is_purchased.alias("bought")).select(
        "cart.*", "bought"
    )


def get_session_events(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the events and columns needed to recompute totals for the session keys in ``sessions``."""
    return skew_safe_join(
        events.select(*_TOTALS_INPUT_COLUMNS),
        materialize(sessions.select(*CART_KEY).distinct()),
        CART_KEY,
        "semi",
    )


def cart_changes(events: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the carts inserted, updated or deleted by cleaned ``incoming`` events, with old and new values.

    Only affected sessions are re-aggregated, so the full history is scanned but not shuffled.
    """
    incoming = materialize(incoming.select(*_TOTALS_INPUT_COLUMNS))
    history = get_session_events(events, incoming)
    new_events = unseen(
        incoming,
        history.filter(covering_ranges(incoming, "event_timestamp")),
        EVENT_KEY,
    )
    combined = history.withColumn("known", F.lit(True)).unionByName(
        new_events.withColumn("known", F.lit(False))
    )

    def build_cart_aggs(prefix: str, condition: Column) -> list[Column]:
        has_add, has_purchase = (
            F.bool_or(condition & is_event_type(event_type))
            for event_type in (ADD_TO_CART, CHECKOUT_COMPLETE)
        )
        return [
            F.when(
                has_add & ~has_purchase, to_money(sum_line_amounts(condition))
            ).alias(f"{prefix}_value"),
            F.when(has_add & ~has_purchase, F.count_if(condition)).alias(
                f"{prefix}_items"
            ),
        ]

    comparison = combined.groupBy(*CART_KEY).agg(
        *build_cart_aggs("old", F.col("known")), *build_cart_aggs("new", F.lit(True))
    )
    change_type = (
        F.when(F.isnull("old_items"), "insert")
        .when(F.isnull("new_items"), "delete")
        .otherwise("update")
    )
    return comparison.filter(~F.col("old_items").eqNullSafe(F.col("new_items"))).select(
        *CART_KEY,
        change_type.alias("change_type"),
        "old_value",
        "new_value",
        "old_items",
        "new_items",
    )
