"""Cross-session shopper analytics. Guest and empty ids are treated as regular users, regardless of row count."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.algorithms.asof import join_next
from cartflow.algorithms.components import connect_group_members
from cartflow.algorithms.joins import skew_safe_join
from cartflow.algorithms.ordered import running_sum, with_window_measures
from cartflow.functions.funnel import (
    ADD_TO_CART,
    CHECKOUT_COMPLETE,
    is_abandoned,
    is_converted,
    has_timestamp,
    is_event_type,
    outcome,
    summed_outcome_counts,
    timestamp_if_type,
)
from cartflow.functions.money import sum_amounts, to_money_or_zero
from cartflow.functions.times import (
    HOUR,
    WEEK,
    to_micros,
    micros_between,
    period_number,
    week_start,
)
from cartflow.operators.campaigns import with_next_purchase
from cartflow.operators.sessions import session_order, aggregate_sessions
from cartflow.schemas import CART_KEY
from cartflow.sources.scratch import materialize


def sessionize_visits(
    events: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Split each shopper's events into visits wherever inactivity exceeds ``gap``, regardless of session id.

    Events in the same time bucket of width ``gap`` always belong to one visit, so they are pre-aggregated per bucket.
    This limits skew: a shopper's rows per task depend on the time range rather than on event volume.
    """
    total_aggs = [
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
        F.sum("item_count").alias("item_count"),
        *summed_outcome_counts(),
    ]
    time_bucket = period_number("event_timestamp", gap).alias("cell")
    # Track each session id's previous bucket so it can be counted once per visit without retaining the ids.
    bucket_totals = (
        aggregate_sessions(
            events.filter(has_timestamp()), keys=[*CART_KEY, time_bucket]
        )
        .withColumn(
            "seen_in", F.lag("cell").over(Window.partitionBy(*CART_KEY).orderBy("cell"))
        )
        .groupBy("user_id", "cell", "seen_in")
        .agg(F.count("*").alias("session_ids"), *total_aggs)
    )
    user_window = Window.partitionBy("user_id").orderBy("first_event_time", "seen_in")
    active_until = F.max("last_event_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = (
        micros_between(active_until, "first_event_time") <= to_micros(gap)
    ).eqNullSafe(True)
    numbered = bucket_totals.withColumn(
        "starts_in", F.when(~is_same_visit, F.col("cell"))
    ).withColumns(
        {
            "visit_number": F.count("starts_in").over(user_window),
            "first_cell": F.max("starts_in").over(user_window),
        }
    )
    new_session_count = F.when(F.col("seen_in") >= F.col("first_cell"), 0).otherwise(
        F.col("session_ids")
    )
    return (
        numbered.groupBy("user_id", "visit_number")
        .agg(F.sum(new_session_count).alias("session_ids"), *total_aggs)
        .select(
            "user_id",
            "visit_number",
            F.col("first_event_time").alias("started_at"),
            F.col("last_event_time").alias("ended_at"),
            F.col("item_count").alias("event_count"),
            "session_ids",
            outcome().alias("outcome"),
        )
    )


def build_profiles(events: DataFrame) -> DataFrame:
    """Return one row per shopper with outcome counts, lost value, top category and longest abandonment streak."""
    sessions = aggregate_sessions(events).select(
        "user_id",
        session_order().alias("turn"),
        "last_event_time",
        is_abandoned().cast("int").alias("abandoned"),
        is_converted().cast("int").alias("purchased"),
        F.when(is_abandoned(), F.col("added_amount")).alias("lost"),
    )
    sum_aggs = [
        *(F.sum(name).alias(name) for name in ("abandoned", "purchased")),
        sum_amounts("lost").alias("lost"),
    ]
    # Every purchase starts a new streak.
    streaks = (
        with_window_measures(
            sessions, ["user_id"], ["turn"], streak=running_sum(F.col("purchased"))
        )
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").alias("sessions"),
            F.max("last_event_time").alias("last_seen"),
            *sum_aggs,
        )
    )
    shoppers = streaks.groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"),
        F.max("last_seen").alias("last_seen"),
        F.max("abandoned").alias("longest_streak"),
        *sum_aggs,
    )
    top_categories = (
        events.filter(is_event_type(ADD_TO_CART) & F.isnotnull("category"))
        .groupBy("user_id", "category")
        .count()
        .groupBy("user_id")
        .agg(
            F.min(F.struct((-F.col("count")).alias("negated"), "category"))[
                "category"
            ].alias("top_category")
        )
    )
    return shoppers.join(top_categories, "user_id", "left").select(
        "user_id",
        "sessions",
        "abandoned",
        "purchased",
        to_money_or_zero("lost").alias("lost_value"),
        "last_seen",
        "top_category",
        "longest_streak",
    )


def build_abandoner_cohorts(events: DataFrame) -> DataFrame:
    """Count weekly active and purchasing shoppers, in cohorts defined by the week of their first abandoned cart."""
    user_weeks = (
        aggregate_sessions(events)
        .filter(F.isnotnull("first_event_time"))
        .groupBy("user_id", week_start("first_event_time").alias("week"))
        .agg(
            F.bool_or(is_abandoned()).alias("abandons"),
            F.bool_or(is_converted()).alias("buys"),
        )
    )
    cohort_week = F.min(F.when(F.col("abandons"), F.col("week"))).over(
        Window.partitionBy("user_id")
    )
    cohort_activity = (
        user_weeks.withColumn("cohort_week", cohort_week)
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(
            F.count("*").alias("active_users"), F.count_if("buys").alias("buying_users")
        )
    )
    # All members are active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = (
        F.max("active_users")
        .over(Window.partitionBy("cohort_week"))
        .alias("cohort_users")
    )
    return cohort_activity.select(
        "cohort_week", "weeks_later", cohort_size, "active_users", "buying_users"
    )


def find_items_bought_later(
    events: DataFrame, max_delay: timedelta = WEEK
) -> DataFrame:
    """Match each abandoned cart item to the shopper's first purchase of that product within ``max_delay``, if any.

    Every product added in a session counts as purchased at that session's first completed checkout.
    """
    added_product = F.when(is_event_type(ADD_TO_CART), F.col("product_id")).alias(
        "product_id"
    )
    line_items = aggregate_sessions(
        events,
        F.min(timestamp_if_type(CHECKOUT_COMPLETE)).alias("bought_at"),
        keys=[*CART_KEY, added_product],
    )
    session_window = Window.partitionBy(*CART_KEY)
    items = line_items.select(
        *CART_KEY,
        "product_id",
        F.bool_or(is_converted()).over(session_window).alias("bought"),
        F.min("bought_at").over(session_window).alias("bought_at"),
        F.max("last_event_time").over(session_window).alias("abandoned_at"),
    )
    items = materialize(items.filter(F.isnotnull("product_id")))
    abandoned_items = items.filter(~F.col("bought")).select(
        *CART_KEY, "product_id", "abandoned_at"
    )
    purchases = items.select(
        "user_id", "product_id", F.col("session_id").alias("bought_in"), "bought_at"
    )
    return join_next(
        abandoned_items,
        purchases,
        ["user_id", "product_id"],
        "abandoned_at",
        "bought_at",
        max_delay,
    )


def estimate_time_to_purchase(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier curve of hours from cart abandonment to the shopper's next purchase.

    Carts with no purchase by ``as_of`` are right-censored, so recent carts are not counted as lost.
    """
    observed_events = events.filter(F.col("event_timestamp") < F.lit(as_of))
    carts = (
        aggregate_sessions(observed_events)
        .filter(is_abandoned())
        .select(*CART_KEY, "last_event_time")
    )
    elapsed_micros = micros_between(
        "last_event_time", F.coalesce("purchased_at", F.lit(as_of))
    )
    hourly_counts = (
        with_next_purchase(carts, observed_events, "last_event_time")
        .groupBy(F.floor(elapsed_micros / to_micros(HOUR)).alias("waited_hours"))
        .agg(
            F.count("purchased_at").alias("bought"),
            F.count_if(F.isnull("purchased_at")).alias("censored"),
        )
    )
    # Unpartitioned windows are safe here: there is at most one row per hour of history.
    cumulative_window = Window.orderBy("waited_hours")
    at_risk = F.sum(F.col("bought") + F.col("censored")).over(
        Window.orderBy(F.desc("waited_hours"))
    )
    return hourly_counts.select(
        "waited_hours", at_risk.alias("at_risk"), "bought", "censored"
    ).withColumn(
        "still_lost",
        F.product(1 - F.col("bought") / F.col("at_risk")).over(cumulative_window),
    )


def resolve_shopper_ids(events: DataFrame) -> DataFrame:
    """Assign one ``shopper_id`` to user ids that share sessions, directly or transitively. Empty ids form no links."""
    session_users = materialize(
        events.filter(F.col("user_id") != "").select(*CART_KEY).distinct()
    )
    shared_sessions = (
        session_users.filter(F.col("session_id") != "")
        .groupBy("session_id")
        .count()
        .filter("count > 1")
    )
    components = connect_group_members(
        materialize(
            skew_safe_join(
                session_users, materialize(shared_sessions), ["session_id"], "semi"
            )
        ),
        "session_id",
        "user_id",
    )
    component_sizes = materialize(
        components.groupBy("root").agg((F.count("*") + 1).alias("linked_ids"))
    )
    linked_users = skew_safe_join(components, component_sizes, ["root"]).unionByName(
        component_sizes.withColumn("user_id", F.col("root"))
    )
    return (
        session_users.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("root", "user_id").alias("shopper_id"),
            F.coalesce("linked_ids", F.lit(1)).alias("linked_ids"),
        )
    )
