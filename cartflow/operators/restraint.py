"""Suppression rules for recovery messages, and checks for unnecessary discounts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.ordered import previous, with_window_measures
from cartflow.algorithms.spacing import throttle_by_key
from cartflow.functions.funnel import CHECKOUT_COMPLETE, is_abandoned, is_event_type
from cartflow.functions.money import sum_line_amounts, to_money
from cartflow.functions.rules import DEFAULT_RULES, ContactLimits, RecoveryRules
from cartflow.functions.times import (
    DAY,
    SECOND,
    to_micros,
    micros_between,
    run_timestamp,
    shift_time,
)
from cartflow.operators.campaigns import with_next_purchase
from cartflow.operators.recovery import (
    CART_SUMMARY_COLUMNS,
    filter_pending_carts,
    sending_priority,
)
from cartflow.operators.sessions import aggregate_sessions
from cartflow.schemas import CART_KEY


def cap_contact_frequency(carts: DataFrame, cooldown: timedelta = DAY) -> DataFrame:
    """Flag whether to ``send`` each timestamped pending cart; ``held_by`` is the sent cart that suppresses it.

    A shopper's sent carts are at least ``cooldown`` apart. Suppressed carts don't reset the cooldown.
    """
    timestamped_carts = filter_pending_carts(carts).filter(F.isnotnull("abandoned_at"))
    should_send = F.col("chosen") == F.col("session_id")
    return throttle_by_key(
        timestamped_carts, "user_id", "abandoned_at", "session_id", cooldown
    ).select(
        *CART_KEY,
        "abandoned_at",
        should_send.alias("send"),
        F.when(~should_send, F.col("chosen")).alias("held_by"),
    )


def assign_holdout(
    carts: DataFrame, share: float = 0.1, salt: str = ContactLimits.salt
) -> DataFrame:
    """Return pending carts with a ``held_out`` flag for shoppers in a deterministic control group."""
    is_held_out = ContactLimits(holdout_share=share, salt=salt).is_held_out()
    return filter_pending_carts(carts).select(
        *CART_KEY, "cart_value", is_held_out.alias("held_out")
    )


def apply_contact_limits(
    pending: DataFrame,
    ledger: DataFrame,
    limits: ContactLimits,
    now: datetime | None = None,
) -> DataFrame:
    """Filter the output of ``filter_pending_carts`` to the carts eligible for a message at ``now``.

    If a cooldown is configured, only each shopper's most valuable cart is kept.
    """
    if limits.holdout_share:
        pending = pending.filter(~limits.is_held_out())
    if not limits.quiet:
        return pending
    top_cart = F.min(
        F.struct(sending_priority().alias("priority"), *CART_SUMMARY_COLUMNS)
    ).alias("cart")
    candidates = pending.groupBy("user_id").agg(top_cart).select("cart.*")
    users_in_cooldown = (
        ledger.filter(
            F.col("dispatched_at") > shift_time(run_timestamp(now), -limits.quiet)
        )
        .select("user_id")
        .distinct()
    )
    return candidates.join(users_in_cooldown, "user_id", "anti").select(
        *CART_SUMMARY_COLUMNS
    )


def find_already_purchased(
    carts: DataFrame, events: DataFrame, rules: RecoveryRules = DEFAULT_RULES
) -> DataFrame:
    """Return pending carts whose shopper has already purchased, with each cart's recovery ``segment``.

    ``bought_in`` is 'same_session' if the cart's session contains a purchase. It is 'later_session' if the
    shopper has only purchased in another session since, which is a weak signal for shared accounts.
    """
    session_purchases = (
        events.filter(is_event_type(CHECKOUT_COMPLETE))
        .groupBy(*CART_KEY)
        .agg(
            F.struct(
                F.lit("same_session").alias("bought_in"),
                F.min("event_timestamp").alias("at"),
            ).alias("own")
        )
    )
    later_purchase = F.struct(
        F.lit("later_session").alias("bought_in"), F.col("purchased_at").alias("at")
    )
    purchase = F.coalesce("own", F.when(F.isnotnull("purchased_at"), later_purchase))
    joined = with_next_purchase(
        filter_pending_carts(carts), events, "abandoned_at"
    ).join(session_purchases, CART_KEY, "left")
    return joined.filter(purchase.isNotNull()).select(
        *CART_KEY,
        "cart_value",
        rules.segment().alias("segment"),
        purchase["bought_in"].alias("bought_in"),
        purchase["at"].alias("purchased_at"),
    )


def find_carts_inflated_by_retries(
    events: DataFrame,
    retry_window: timedelta = SECOND,
    rules: RecoveryRules = DEFAULT_RULES,
) -> DataFrame:
    """Return abandoned carts that contain retries, with their value and segment including and excluding retries.

    A retry follows an event with the same session, type, product, price and quantity by less than ``retry_window``.
    It has a different timestamp, so it survives deduplication and can push a cart over a discount threshold.
    """
    retry_keys = [*CART_KEY, "event_type", "product_id", "price", "quantity"]
    event_time = F.col("event_timestamp")
    lagged = with_window_measures(
        events.select(*retry_keys, event_time),
        retry_keys,
        ["event_timestamp"],
        before=previous(event_time),
    )
    is_retry = (
        micros_between("before", event_time) < to_micros(retry_window)
    ).eqNullSafe(True)
    sessions = aggregate_sessions(
        lagged,
        F.count_if(is_retry).alias("retries"),
        sum_line_amounts(~is_retry).alias("genuine"),
    )
    carts = sessions.filter(is_abandoned() & (F.col("retries") > 0)).select(
        *CART_KEY,
        "retries",
        to_money("amount").alias("cart_value"),
        to_money("genuine").alias("genuine_value"),
    )
    return carts.withColumns(
        {
            "segment": rules.segment(),
            "genuine_segment": rules.segment(of="genuine_value"),
        }
    )
