"""Plans that run the streaming jobs on bounded input. All pending timeouts fire when the input ends."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartflow.schemas import CART_KEY, EVENT
from cartflow.sources.shop import Shop, ShopSource
from cartflow.streaming.abandonment import detect_abandonment, dispatch_on_abandonment
from cartflow.streaming.clock import run_to_completion
from cartflow.streaming.escalation import escalate_unclicked
from cartflow.streaming.landing import clean_stream
from cartflow.streaming.live_tables import (
    maintain_category_funnel,
    maintain_hourly_outcomes,
)
from cartflow.streaming.runner import DRAIN


def stream_clean_events(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Stream events directly from the log into the clean table and return the result."""
    sandbox = Shop.sandbox(spark, "stream-clean")
    clean_stream(
        spark, Shop.of(source).log, sandbox.events, sandbox.checkpoint("clean"), DRAIN
    ).awaitTermination()
    return sandbox.events.read_or_empty(spark).select(*EVENT.names)


def stream_detect_abandoned_carts(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the abandoned carts emitted after 30 minutes of session inactivity."""
    sandbox = Shop.sandbox(spark, "stream-detect")
    checkpoint = sandbox.checkpoint("detect")
    start_query = partial(
        detect_abandonment,
        spark,
        Shop.of(source).events,
        sandbox.bursts,
        checkpoint,
        DRAIN,
        lateness=None,
    )
    run_to_completion(spark, start_query, checkpoint)
    return sandbox.bursts.read_or_empty(spark)


def stream_recovery_dispatch(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Run streaming recovery dispatch on the log and return the outbox, with at most one message per cart."""
    event_log = Shop.of(source).log
    sandbox = Shop.sandbox(spark, "stream-dispatch")
    checkpoint = sandbox.checkpoint("dispatch")
    start_query = partial(
        dispatch_on_abandonment,
        spark,
        event_log,
        sandbox.ledger,
        checkpoint,
        DRAIN,
        lateness=None,
    )
    run_to_completion(spark, start_query, checkpoint)
    return sandbox.ledger.read_or_empty(spark).select(
        *CART_KEY, "abandoned_at", "cart_value", "segment", "channel"
    )


def stream_hourly_outcomes(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Incrementally aggregate sessions, outcomes and lost revenue per clock hour."""
    sandbox = Shop.sandbox(spark, "stream-hourly")
    target = sandbox.hour_outcomes
    checkpoint = sandbox.checkpoint("hourly")
    maintain_hourly_outcomes(
        spark, Shop.of(source).events, target, checkpoint, DRAIN
    ).awaitTermination()
    return target.read_or_empty(spark).drop("lost_amount", "batch_id")


def stream_category_funnel(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Incrementally count cart adds, checkout starts and purchases per category over a one-hour sliding window."""
    shop = Shop.of(source)
    sandbox = Shop.sandbox(spark, "stream-funnel")
    target = sandbox.category_funnel
    checkpoint = sandbox.checkpoint("funnel")
    maintain_category_funnel(
        spark, shop.events, shop.catalog, target, checkpoint, DRAIN
    ).awaitTermination()
    return target.read_or_empty(spark)


def stream_escalate_unclicked(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the push notifications due for emails opened but not clicked within 24 hours of dispatch."""
    shop = Shop.of(source)
    sandbox = Shop.sandbox(spark, "stream-escalate")
    target = sandbox.due_pushes
    checkpoint = sandbox.checkpoint("escalate")
    start_query = partial(
        escalate_unclicked,
        spark,
        shop.ledger,
        shop.engagement,
        target,
        checkpoint,
        DRAIN,
        lateness=None,
    )
    run_to_completion(spark, start_query, checkpoint)
    return target.read_or_empty(spark)
