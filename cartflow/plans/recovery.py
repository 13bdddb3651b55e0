"""Plans for selecting, dispatching and evaluating recovery messages."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.rules import ContactLimits
from cartflow.functions.times import DAY, SECOND
from cartflow.jobs.analysis import publish_carts
from cartflow.jobs.recovery import (
    dispatch,
    escalate,
    mark_dispatched,
    send_pending,
    write_dispatch_log,
)
from cartflow.jobs.stages import run_stages
from cartflow.operators import campaigns, recovery, restraint
from cartflow.schemas import CART_KEY
from cartflow.sources.shop import Shop, ShopSource


def pending_recovery_actions(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the channel and message for each pending cart without sending anything."""
    return recovery.classify_recovery(
        recovery.filter_pending_carts(Shop.of(source).carts.read(spark))
    )


def recovery_summary(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count the emails and push notifications that a recovery run would send."""
    return recovery.summarise_actions(pending_recovery_actions(spark, source))


def recovery_queue(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Rank all pending carts in dispatch order."""
    return recovery.build_recovery_queue(Shop.of(source).carts.read(spark))


def recovery_action_lines(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Write the human-readable dispatch log and return the log line for each pending cart."""
    return write_dispatch_log(
        spark, Shop.of(source).carts, Shop.sandbox(spark, "lines").path("dispatch_log")
    )


def dispatch_recovery_actions(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Run dispatch twice and return the outbox. The first run messages every pending cart; the second is a no-op."""
    sandbox = Shop.sandbox(spark, "dispatch")
    sandbox.carts.replace(Shop.of(source).carts.read(spark))
    for _ in range(2):
        dispatch(spark, sandbox.carts, sandbox.ledger)
    return sandbox.ledger.read_or_empty(spark).select(
        *recovery.CART_SUMMARY_COLUMNS, "segment", "channel", "message"
    )


def mark_carts_sent(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the warehouse carts, with ``recovery_sent`` set on those the ledger records as dispatched."""
    shop = Shop.of(source)
    carts = Shop.sandbox(spark, "mark").carts
    carts.replace(shop.carts.read(spark))
    mark_dispatched(spark, carts, shop.ledger)
    return carts.read(spark)


def dispatch_after_rebuild(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the actions sent when one run stops before marking its carts and the next rebuilds them and completes."""
    shop = Shop.of(source)
    sandbox = Shop.sandbox(spark, "redispatch")
    sandbox.ledger.replace(shop.ledger.read(spark))
    for run_id, job in (("first", send_pending), ("second", dispatch)):
        publish_carts(spark, shop.events, [sandbox.carts])
        job(spark, sandbox.carts, sandbox.ledger, run_id=run_id)
    new_actions = sandbox.ledger.read(spark).filter(
        F.col("run_id").isin("first", "second") & F.isnotnull("message")
    )
    return new_actions.select(
        *CART_KEY, "cart_value", "step", "segment", "channel", "run_id"
    )


def topic_to_recovery_run(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Run all four stages twice, starting from empty tables, and return the outbox. No duplicates are sent."""
    sandbox = Shop.sandbox(spark, "stages").reading_from(Shop.of(source).log)
    for _ in range(2):
        run_stages(spark, sandbox)
    return sandbox.ledger.read_or_empty(spark).select(
        *CART_KEY, "cart_value", "abandoned_at", "segment", "channel"
    )


def checkout_dropoff_actions(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Build support messages for shoppers who started a checkout and never completed it."""
    return recovery.find_checkout_dropoffs(Shop.of(source).events.read(spark))


def classify_by_history(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Assign offers, limiting discounts to returning shoppers and urgency push notifications to new ones."""
    return recovery.classify_by_history(Shop.of(source).events.read(spark))


def escalate_to_push(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Run escalation twice and return the push actions appended to the ledger, one per opened but unclicked email."""
    shop = Shop.of(source)
    ledger = Shop.sandbox(spark, "escalate").ledger
    ledger.replace(shop.ledger.read(spark))
    run_ids = ["trial-escalation-1", "trial-escalation-2"]
    for run_id in run_ids:
        escalate(spark, ledger, shop.engagement, run_id)
    new_actions = ledger.read(spark).filter(F.col("run_id").isin(run_ids))
    return new_actions.select(
        *CART_KEY, "step", "channel", "segment", "emailed_at", "first_opened_at"
    )


def next_recovery_action(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Apply all recovery rules and return the next action due for each abandoned cart."""
    shop = Shop.of(source)
    return recovery.get_next_actions(
        shop.events.read(spark), shop.ledger.read(spark), shop.engagement.read(spark)
    )


def reconcile_sent_flags(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Find carts that were messaged more than once, marked sent without a message, or messaged but not marked."""
    shop = Shop.of(source)
    return recovery.reconcile_flags(shop.carts.read(spark), shop.ledger.read(spark))


def cap_contact_frequency(
    spark: SparkSession, source: ShopSource, quiet: timedelta = DAY
) -> DataFrame:
    """Flag pending carts to send or suppress, allowing at most one message per shopper in any ``quiet`` period."""
    return restraint.cap_contact_frequency(Shop.of(source).carts.read(spark), quiet)


def recovery_holdout_sample(
    spark: SparkSession,
    source: ShopSource,
    share: float = 0.1,
    salt: str = ContactLimits.salt,
) -> DataFrame:
    """Return pending carts, deterministically assigning a ``share`` of shoppers to a holdout control group."""
    return restraint.assign_holdout(Shop.of(source).carts.read(spark), share, salt)


def dispatch_within_limits(
    spark: SparkSession,
    source: ShopSource,
    now: datetime = datetime(2025, 4, 14, tzinfo=UTC),
    quiet: timedelta = DAY,
    holdout_share: float = 0.0,
) -> DataFrame:
    """Return the actions sent for each shopper's highest-value cart, skipping shoppers messaged within ``quiet``."""
    shop = Shop.of(source)
    sandbox = Shop.sandbox(spark, "limited")
    run_id = "trial-within-limits"
    sandbox.carts.replace(shop.carts.read(spark))
    sandbox.ledger.replace(shop.ledger.read(spark))
    dispatch(
        spark,
        sandbox.carts,
        sandbox.ledger,
        limits=ContactLimits(holdout_share, quiet),
        run_id=run_id,
        now=now,
    )
    new_actions = sandbox.ledger.read(spark).filter(F.col("run_id") == run_id)
    return new_actions.select(*CART_KEY, "cart_value", "segment", "channel")


def pending_carts_already_bought(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Find pending carts that need no message because the shopper has purchased since they were published."""
    shop = Shop.of(source)
    return restraint.find_already_purchased(
        shop.carts.read(spark), shop.events.read(spark)
    )


def carts_inflated_by_retries(
    spark: SparkSession, source: ShopSource, within: timedelta = SECOND
) -> DataFrame:
    """Find abandoned carts inflated by duplicate submissions, with the offer they would get after deduplication."""
    return restraint.find_carts_inflated_by_retries(
        Shop.of(source).events.read(spark), within
    )


def recovery_campaign_results(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Aggregate opens, clicks and subsequent purchases by segment and channel."""
    shop = Shop.of(source)
    return campaigns.compute_campaign_results(
        shop.ledger.read(spark), shop.engagement.read(spark), shop.events.read(spark)
    )


def results_by_send_delay(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Aggregate opens, clicks and subsequent purchases by the delay between last activity and dispatch."""
    shop = Shop.of(source)
    return campaigns.compute_results_by_delay(
        shop.ledger.read(spark), shop.engagement.read(spark), shop.events.read(spark)
    )


def attribute_purchases_to_actions(
    spark: SparkSession, source: ShopSource
) -> DataFrame:
    """Attribute each purchase to the last message sent to the shopper in the preceding 72 hours."""
    shop = Shop.of(source)
    return campaigns.attribute_purchases(
        shop.events.read(spark), shop.ledger.read(spark)
    )


def measure_messaging_effect(
    spark: SparkSession,
    source: ShopSource,
    until: datetime = datetime(2025, 4, 11, tzinfo=UTC),
) -> DataFrame:
    """Compare purchase rates between carts messaged within six hours and similar carts that were not."""
    shop = Shop.of(source)
    return campaigns.estimate_messaging_effect(
        shop.events.read(spark), shop.ledger.read(spark), until
    )
