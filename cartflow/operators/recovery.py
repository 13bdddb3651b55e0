"""Recovery message selection and dispatch tracking for abandoned carts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.asof import join_next
from cartflow.algorithms.ordered import row_number, with_window_measures
from cartflow.functions.funnel import (
    CHECKOUT_START,
    is_abandoned,
    is_converted,
    timestamp_if_type,
)
from cartflow.functions.money import to_money
from cartflow.functions.rules import (
    CLICK,
    DEFAULT_RULES,
    DISCOUNT,
    EMAIL,
    ESCALATION,
    INITIAL,
    OPEN,
    PUSH,
    STANDARD,
    TROUBLE,
    RecoveryRules,
    action_line,
    is_initial_email,
    offer_columns,
)
from cartflow.functions.times import DAY, run_timestamp, shift_time
from cartflow.operators.sessions import session_order, aggregate_sessions
from cartflow.schemas import CART_KEY
from cartflow.sources.scratch import materialize

CART_SUMMARY_COLUMNS = [*CART_KEY, "cart_value", "minutes_inactive", "abandoned_at"]


def filter_pending_carts(carts: DataFrame) -> DataFrame:
    """Return the carts still awaiting a recovery message. A null ``recovery_sent`` doesn't count as pending."""
    return carts.filter(~F.col("recovery_sent")).select(*CART_SUMMARY_COLUMNS)


def sending_priority() -> Column:
    """Return a sort key that puts the highest cart value first. Nulls become NaN, which sorts after every number."""
    return F.coalesce(-F.col("cart_value"), F.lit(float("nan")))


def get_top_carts(carts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` carts by descending value, nulls last, whether or not a message was sent."""
    return (
        carts.select(*CART_SUMMARY_COLUMNS)
        .orderBy(sending_priority(), *CART_KEY)
        .limit(top_n)
    )


def build_recovery_queue(carts: DataFrame) -> DataFrame:
    """Assign each pending cart a 1-based ``queue_position`` by descending value, nulls last."""
    pending_carts = filter_pending_carts(carts).withColumn(
        "priority", sending_priority()
    )
    ranked = with_window_measures(
        pending_carts, [], ["priority", *CART_KEY], queue_position=row_number()
    )
    return ranked.select(
        *CART_KEY, "queue_position", "cart_value", "minutes_inactive", "abandoned_at"
    )


def with_offer(carts: DataFrame, segment: Column) -> DataFrame:
    """Add the ``segment`` column and its corresponding ``channel`` and ``message``."""
    return carts.withColumn("segment", segment).withColumns(offer_columns())


def classify_recovery(
    carts: DataFrame, rules: RecoveryRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each cart an offer based on its value."""
    return with_offer(carts, rules.segment())


def summarise_actions(actions: DataFrame) -> DataFrame:
    """Return a single row with action counts by channel and email counts by segment."""
    is_email = F.col("channel") == EMAIL
    return actions.agg(
        F.count("*").alias("total_actions"),
        F.count_if(is_email).alias("emails"),
        F.count_if(F.col("channel") == PUSH).alias("pushes"),
        F.count_if(is_email & (F.col("segment") == DISCOUNT)).alias("discount_emails"),
        F.count_if(is_email & (F.col("segment") == STANDARD)).alias("standard_emails"),
    )


def format_action_lines(actions: DataFrame) -> DataFrame:
    """Format each action as a ``line`` of the dispatch log."""
    return actions.select(*CART_KEY, action_line().alias("line"))


def to_ledger_rows(
    actions: DataFrame, step: str, run_id: str, now: datetime | None = None
) -> DataFrame:
    """Convert actions to ledger rows by adding ``step``, ``run_id`` and ``dispatched_at``."""
    return actions.withColumns(
        {
            "step": F.lit(step),
            "run_id": F.lit(run_id),
            "dispatched_at": run_timestamp(now),
        }
    )


def mark_sent(carts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Update ``recovery_sent`` from false to true for carts that appear in the ledger."""
    messaged_carts = (
        ledger.select(*CART_KEY).distinct().withColumn("messaged", F.lit(True))
    )
    is_sent = F.when(~F.col("recovery_sent") & F.col("messaged"), True).otherwise(
        F.col("recovery_sent")
    )
    return (
        carts.join(messaged_carts, CART_KEY, "left")
        .withColumn("recovery_sent", is_sent)
        .select(*carts.columns)
    )


def reconcile_flags(carts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile ``recovery_sent`` with the ledger's initial dispatches, returning one row per cart and ``problem``."""
    initial_dispatches = (
        ledger.filter(F.col("step") == INITIAL)
        .groupBy(*CART_KEY)
        .agg(
            F.count_distinct("run_id").alias("dispatches"),
            F.min("dispatched_at").alias("first_sent_at"),
            F.max("dispatched_at").alias("last_sent_at"),
        )
    )
    is_marked_sent = F.col("recovery_sent").eqNullSafe(True)
    dispatch_count = F.zeroifnull("dispatches")
    problems = F.array(
        F.when(is_marked_sent & (dispatch_count == 0), "marked_not_sent"),
        F.when(~is_marked_sent & (dispatch_count > 0), "sent_not_marked"),
        F.when(dispatch_count > 1, "sent_again"),
    )
    check_results = carts.join(initial_dispatches, CART_KEY, "left").select(
        *CART_KEY,
        F.explode(problems).alias("problem"),
        dispatch_count.alias("dispatches"),
        "first_sent_at",
        "last_sent_at",
    )
    return check_results.filter(F.col("problem").isNotNull())


def find_checkout_dropoffs(events: DataFrame) -> DataFrame:
    """Return a support offer for each session that started a checkout but never completed one."""
    sessions = aggregate_sessions(
        events, F.max(timestamp_if_type(CHECKOUT_START)).alias("last_attempt_at")
    )
    dropoffs = sessions.filter((F.col("attempts") > 0) & ~is_converted())
    return with_offer(dropoffs, F.lit(TROUBLE)).select(
        *CART_KEY,
        "attempts",
        "last_attempt_at",
        to_money("amount").alias("cart_value"),
        "channel",
        "message",
    )


def _get_carts_with_history(events: DataFrame) -> DataFrame:
    """Return abandoned sessions with ``cart_value`` and ``is_returning``, which is false for a user's first session.

    First sessions are joined back by session rather than by user, so a shared account doesn't become a hot key.
    """
    cart = F.when(
        is_abandoned(), F.struct(to_money("amount").alias("cart_value"), "attempts")
    ).alias("cart")
    sessions = materialize(
        aggregate_sessions(events).select(*CART_KEY, "first_event_time", cart)
    )
    first_sessions = sessions.groupBy("user_id").agg(
        F.min(session_order())["session_id"].alias("session_id"),
        F.lit(True).alias("is_first"),
    )
    carts = sessions.dropna(subset="cart").join(first_sessions, CART_KEY, "left")
    return carts.select(*CART_KEY, "cart.*", F.isnull("is_first").alias("is_returning"))


def classify_by_history(
    events: DataFrame, rules: RecoveryRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each abandoned cart an offer, with discounts only for returning shoppers and nudges only for new ones."""
    offers = with_offer(
        _get_carts_with_history(events), rules.segment(returning=F.col("is_returning"))
    )
    return offers.select(*CART_KEY, "cart_value", "is_returning", "segment", "channel")


def _build_contact_history(ledger: DataFrame, engagement: DataFrame) -> DataFrame:
    """Return one row per messaged cart with its ``first_email``, first open time and ``escalates`` flag."""
    messages = ledger.groupBy(*CART_KEY).agg(
        F.min(F.when(is_initial_email(), F.struct("dispatched_at", "segment"))).alias(
            "first_email"
        ),
        F.bool_or(F.col("step") == ESCALATION).alias("escalated"),
    )
    should_escalate = (
        F.isnotnull("first_email")
        & ~F.col("escalated")
        & F.col("opened")
        & ~F.col("clicked")
    )
    return messages.join(aggregate_engagement(engagement), CART_KEY, "left").withColumn(
        "escalates", should_escalate.eqNullSafe(True)
    )


def aggregate_engagement(engagement: DataFrame) -> DataFrame:
    """Return one row per cart whose message was ``opened`` or ``clicked``, with the first open and click times."""
    is_open = F.col("kind") == OPEN
    is_click = F.col("kind") == CLICK
    return (
        engagement.filter(is_open | is_click)
        .groupBy(*CART_KEY)
        .agg(
            F.bool_or(is_open).alias("opened"),
            F.bool_or(is_click).alias("clicked"),
            F.min(F.when(is_open, F.col("engaged_at"))).alias("first_opened_at"),
            F.min(F.when(is_click, F.col("engaged_at"))).alias("first_clicked_at"),
        )
    )


def escalate_channel(ledger: DataFrame, engagement: DataFrame) -> DataFrame:
    """Repeat the offer as a push action for each cart whose email was opened, never clicked and not yet escalated."""
    due_carts = _build_contact_history(ledger, engagement).filter("escalates")
    offers = with_offer(due_carts, F.col("first_email.segment")).withColumn(
        "channel", F.lit(PUSH)
    )
    emailed_at = F.col("first_email.dispatched_at").alias("emailed_at")
    return offers.select(
        *CART_KEY, "channel", "segment", "message", emailed_at, "first_opened_at"
    )


def find_unclicked_emails(
    emails: DataFrame, engagement: DataFrame, response_window: timedelta = DAY
) -> DataFrame:
    """Find emails that were opened but not clicked within ``response_window`` after ``dispatched_at``."""

    def join_first_engagement(kind: str, df: DataFrame, time_column: str) -> DataFrame:
        engagement_times = engagement.filter(F.col("kind") == kind).select(
            *CART_KEY, F.col("engaged_at").alias(time_column)
        )
        return join_next(
            df,
            engagement_times,
            CART_KEY,
            "dispatched_at",
            time_column,
            within=response_window,
            same_instant=True,
        )

    opened = join_first_engagement(
        OPEN, emails.select(*CART_KEY, "dispatched_at"), "first_opened_at"
    ).dropna()
    unclicked = (
        join_first_engagement(CLICK, opened, "clicked_at")
        .filter(F.isnull("clicked_at"))
        .drop("clicked_at")
    )
    return unclicked.withColumn(
        "push_due_at", shift_time("dispatched_at", response_window)
    )


def get_next_actions(
    events: DataFrame,
    ledger: DataFrame,
    engagement: DataFrame,
    rules: RecoveryRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply all rules to get each abandoned cart's next action, if any: an initial message or a follow-up push."""
    contacts = _build_contact_history(ledger, engagement).select(*CART_KEY, "escalates")
    is_uncontacted = F.isnull("escalates")
    due_carts = (
        _get_carts_with_history(events)
        .join(contacts, CART_KEY, "left")
        .filter(is_uncontacted | F.col("escalates"))
    )
    segment = rules.segment(
        returning=F.col("is_returning"), stalled=F.col("attempts") > 0
    )
    return with_offer(due_carts, F.when(is_uncontacted, segment)).select(
        *CART_KEY,
        "cart_value",
        F.when(is_uncontacted, INITIAL).otherwise(ESCALATION).alias("step"),
        "segment",
        F.coalesce("channel", F.lit(PUSH)).alias("channel"),
    )
