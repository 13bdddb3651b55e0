"""Performance metrics, purchase attribution and treatment effects for recovery campaigns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cartflow.algorithms.asof import join_last, join_next
from cartflow.algorithms.joins import skew_safe_join
from cartflow.functions.funnel import (
    ADD_TO_CART,
    CHECKOUT_COMPLETE,
    has_timestamp,
    is_event_type,
    timestamp_if_type,
)
from cartflow.functions.money import sum_line_amounts, to_money
from cartflow.functions.rules import DEFAULT_RULES, INITIAL, RecoveryRules
from cartflow.functions.times import HOUR, MINUTE, to_micros, micros_between, shift_time
from cartflow.operators.recovery import aggregate_engagement
from cartflow.operators.sessions import aggregate_sessions
from cartflow.schemas import CART_KEY
from cartflow.sources.scratch import materialize

# Attribution window: how long after a message a purchase can still be attributed to it.
RESPONSE_WINDOW = timedelta(hours=72)


def get_first_messages(ledger: DataFrame) -> DataFrame:
    """Return the ``dispatched_at``, ``segment`` and ``channel`` of the earliest message for each messaged cart."""
    earliest = F.min(F.struct("dispatched_at", "segment", "channel")).alias("earliest")
    return (
        ledger.filter(F.col("step") == INITIAL)
        .groupBy(*CART_KEY)
        .agg(earliest)
        .select(*CART_KEY, "earliest.*")
    )


def get_purchase_times(events: DataFrame, output_col: str) -> DataFrame:
    """Return the ``user_id`` and timestamp (as ``output_col``) of each completed checkout."""
    return events.filter(is_event_type(CHECKOUT_COMPLETE)).select(
        "user_id", F.col("event_timestamp").alias(output_col)
    )


def with_next_purchase(
    df: DataFrame, events: DataFrame, time_col: str, within: timedelta | None = None
) -> DataFrame:
    """Add ``purchased_at``: the shopper's first completed checkout after ``time_col``, in any session."""
    return join_next(
        df,
        get_purchase_times(events, "purchased_at"),
        ["user_id"],
        time_col,
        "purchased_at",
        within,
    )


def _aggregate_results(
    messages: DataFrame,
    group_keys: Sequence[str],
    engagement: DataFrame,
    events: DataFrame,
    window: timedelta,
) -> DataFrame:
    with_engagement = messages.join(aggregate_engagement(engagement), CART_KEY, "left")
    with_engagement = with_engagement.select(
        *CART_KEY, "dispatched_at", *group_keys, "opened", "clicked"
    )
    results = (
        with_next_purchase(with_engagement, events, "dispatched_at", window)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("carts"),
            F.count_if("opened").alias("opened"),
            F.count_if("clicked").alias("clicked"),
            F.count("purchased_at").alias("purchased"),
        )
    )
    rates = {
        "open_share": "opened",
        "click_share": "clicked",
        "purchase_share": "purchased",
    }
    return results.withColumns(
        {
            rate_col: F.col(count_col) / F.col("carts")
            for rate_col, count_col in rates.items()
        }
    )


def compute_campaign_results(
    ledger: DataFrame,
    engagement: DataFrame,
    events: DataFrame,
    window: timedelta = RESPONSE_WINDOW,
) -> DataFrame:
    """Count messaged carts per segment and channel, with their open, click and purchase counts and rates."""
    return _aggregate_results(
        get_first_messages(ledger), ["segment", "channel"], engagement, events, window
    )


def compute_results_by_delay(
    ledger: DataFrame,
    engagement: DataFrame,
    events: DataFrame,
    bucket_minutes: Sequence[int] = (30, 60, 120, 240, 480, 1440),
    window: timedelta = RESPONSE_WINDOW,
) -> DataFrame:
    """Compute campaign metrics bucketed by how long the session had been inactive when its first message was sent.

    ``silent_minutes`` is the bucket's lower bound: 0 or one of ``bucket_minutes``. Carts with no event at or before
    the message are excluded.
    """
    activity = events.select(*CART_KEY, F.col("event_timestamp").alias("seen_at"))
    first_messages = materialize(
        get_first_messages(ledger).select(*CART_KEY, "dispatched_at")
    )
    idle_micros = micros_between(F.max("seen_at"), "dispatched_at")
    bucket = F.greatest(
        F.lit(0),
        *(
            F.when(idle_micros >= to_micros(minutes * MINUTE), minutes)
            for minutes in bucket_minutes
        ),
    )
    messages = (
        skew_safe_join(activity, first_messages, CART_KEY, "inner")
        .filter(F.col("seen_at") <= F.col("dispatched_at"))
        .groupBy(*first_messages.columns)
        .agg(bucket.alias("silent_minutes"))
    )
    return _aggregate_results(messages, ["silent_minutes"], engagement, events, window)


def attribute_purchases(
    events: DataFrame, ledger: DataFrame, window: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Join each purchase to the shopper's last message in the preceding ``window``, if any (last-touch attribution)."""
    sessions = aggregate_sessions(
        events.filter(is_event_type(ADD_TO_CART, CHECKOUT_COMPLETE)),
        F.min(timestamp_if_type(CHECKOUT_COMPLETE)).alias("purchased_at"),
    )
    orders = sessions.filter(F.isnotnull("purchased_at")).select(
        *CART_KEY, "purchased_at", to_money("added_amount").alias("order_value")
    )
    messages = ledger.select(
        "user_id",
        F.col("session_id").alias("action_session_id"),
        "step",
        "segment",
        "channel",
        "dispatched_at",
    )
    return join_last(
        orders, messages, ["user_id"], "purchased_at", "dispatched_at", window
    )


def estimate_messaging_effect(
    events: DataFrame,
    ledger: DataFrame,
    until: datetime,
    evaluation_delay: timedelta = 6 * HOUR,
    window: timedelta = RESPONSE_WINDOW,
    rules: RecoveryRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the difference in purchase rate between messaged and control carts, per value band.

    Each cart is evaluated ``evaluation_delay`` after its first add, provided that is before ``until`` and the shopper
    hasn't purchased since the add. Carts messaged by then are treated and the rest are controls, regardless of later
    messages. Evaluating all carts at the same age keeps quick buyers, who are never messaged, out of the control
    group. Assignment isn't random, so the estimate may include selection bias.
    """
    adds = events.filter(has_timestamp() & is_event_type(ADD_TO_CART)).select(
        *CART_KEY, "event_timestamp", "price", "quantity"
    )
    first_adds = adds.groupBy(*CART_KEY).agg(F.min("event_timestamp").alias("added_at"))
    first_adds = materialize(
        first_adds.withColumn(
            "judged_at", shift_time("added_at", evaluation_delay)
        ).filter(F.col("judged_at") < F.lit(until))
    )
    prior_adds = skew_safe_join(adds, first_adds, CART_KEY, "inner").filter(
        "event_timestamp <= judged_at"
    )
    carts = prior_adds.groupBy(*first_adds.columns).agg(
        to_money(sum_line_amounts()).alias("value")
    )
    carts = carts.join(
        ledger.groupBy(*CART_KEY).agg(F.min("dispatched_at").alias("sent_at")),
        CART_KEY,
        "left",
    )

    purchases = get_purchase_times(events, "bought_at")
    carts = join_next(
        carts,
        purchases,
        ["user_id"],
        "added_at",
        "bought_at",
        evaluation_delay + window,
        same_instant=True,
    )
    band = (
        F.when(F.col("value") > rules.high, "high")
        .when(F.col("value") < rules.low, "low")
        .otherwise("middle")
    )
    eligible = carts.filter("bought_at IS NULL OR bought_at > judged_at")
    eligible = eligible.withColumn(
        "messaged", (F.col("sent_at") <= F.col("judged_at")).eqNullSafe(True)
    )
    return estimate_treatment_effect(
        eligible.groupBy(band.alias("value_band")), "messaged", F.isnotnull("bought_at")
    )


def estimate_treatment_effect(
    carts: GroupedData, treatment_col: str, purchased: Column, *extra_aggs: Column
) -> DataFrame:
    """Count treated and control carts, split by ``treatment_col``, and compute the difference in purchase rates.

    ``effect`` and its ``std_error`` are null where either group is empty.
    """
    groups = {treatment_col: F.col(treatment_col), "controls": ~F.col(treatment_col)}
    counts, rates, variances = [], [], []
    for name, is_member in groups.items():
        counts += F.count_if(is_member).alias(name), F.count_if(
            is_member & purchased
        ).alias(f"{name}_bought")
        rates.append(F.try_divide(f"{name}_bought", name))
        variances.append(F.try_divide(rates[-1] * (1 - rates[-1]), name))
    effect_columns = {
        "effect": rates[0] - rates[1],
        "std_error": F.sqrt(sum(variances)),
    }
    return carts.agg(*counts, *extra_aggs).withColumns(effect_columns)
