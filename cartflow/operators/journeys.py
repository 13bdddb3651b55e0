"""Event sequence analysis within sessions: funnels, paths, inactivity gaps and event rates.

Kiosks and bots can produce unbounded sessions, so nothing here sorts a whole session in one task.
Sessions are either split into slices or pre-aggregated to one row per time bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.algorithms.absorption import compute_absorption_probabilities
from cartflow.algorithms.joins import skew_safe_join
from cartflow.algorithms.ordered import (
    SLICE,
    following,
    running_sum,
    with_window_measures,
    with_slices,
)
from cartflow.algorithms.percentiles import exact_percentiles
from cartflow.functions.funnel import (
    ADD_TO_CART,
    CHECKOUT_COMPLETE,
    FUNNEL_STEPS,
    is_abandoned,
    is_converted,
    has_timestamp,
    is_event_type,
    outcome,
    step_name,
    step_number,
    timestamp_if_type,
)
from cartflow.functions.money import to_money
from cartflow.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_number,
    shift_time,
    utc_date,
)
from cartflow.operators.sessions import aggregate_sessions
from cartflow.schemas import CART_KEY
from cartflow.sources.scratch import materialize

_STEP_ORDER = ["event_timestamp", "step"]
_ADD = FUNNEL_STEPS.index(ADD_TO_CART)
_PURCHASE = FUNNEL_STEPS.index(CHECKOUT_COMPLETE)
_FUNNEL_STAGES = ("viewed", "added", "cart_viewed", "checkout_started", "completed")


def _get_funnel_steps(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return timestamped funnel events with their ``step`` number, which also breaks timestamp ties."""
    steps = events.filter(has_timestamp() & is_event_type(*FUNNEL_STEPS))
    return steps.select(
        *CART_KEY, "event_timestamp", step_number().alias("step"), *extra_columns
    )


def _encode_path(digits: Column, *order_by: str) -> Column:
    """Aggregate a group's step ``digits`` into one ordered string, collapsing consecutive duplicates."""
    ordered_digits = F.sort_array(
        F.collect_list(F.struct(*order_by, digits.alias("digits")))
    )["digits"]
    return F.regexp_replace(
        F.array_join(ordered_digits.cast("array<string>"), ""), r"(.)(?=\1)", ""
    )


def _build_partial_paths(events: DataFrame) -> DataFrame:
    """Return the partial path (``piece``) and ``first_view`` timestamp for each slice of each session."""
    return (
        with_slices(_get_funnel_steps(events), CART_KEY, _STEP_ORDER)
        .groupBy(*CART_KEY, SLICE)
        .agg(
            _encode_path(F.col("step"), "event_timestamp").alias("piece"),
            F.min(F.when(F.col("step") == 0, F.col("event_timestamp"))).alias(
                "first_view"
            ),
        )
    )


def compute_ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reached each funnel step after all preceding steps, by date of first page view."""

    def count_completed_steps(start_step: int) -> Column:
        completed = F.lit(len(FUNNEL_STEPS))
        for target_step in reversed(range(start_step, len(FUNNEL_STEPS))):
            pattern = "".join(
                f"[^{step}]*+{step}" for step in range(start_step, target_step + 1)
            )
            completed = F.when(
                F.col("piece").rlike(f"^{pattern}"), completed
            ).otherwise(target_step)
        return completed

    # A later slice's starting step is not known yet, so build a transition table covering every starting step.
    end_states = [
        count_completed_steps(start_step) for start_step in range(len(FUNNEL_STEPS) + 1)
    ]
    transition_table = (
        F.when(F.col(SLICE) == 0, F.array(end_states[0]))
        .otherwise(F.array(*end_states))
        .alias("effect")
    )
    transition_tables = F.sort_array(F.collect_list(F.struct(SLICE, transition_table)))[
        "effect"
    ]
    sessions = (
        _build_partial_paths(events)
        .groupBy(*CART_KEY)
        .agg(
            utc_date(F.min("first_view")).alias("start_date"),
            F.aggregate(
                transition_tables, F.lit(0), lambda state, table: F.get(table, state)
            ).alias("done"),
        )
    )
    return (
        sessions.filter(F.isnotnull("start_date"))
        .groupBy("start_date")
        .agg(
            *(
                F.count_if(F.col("done") > step).alias(name)
                for step, name in enumerate(_FUNNEL_STAGES)
            )
        )
    )


def get_top_paths(
    events: DataFrame, top_n: int = 20, long_path: int = 1_000
) -> DataFrame:
    """Return the most common paths to a purchase and to an abandoned cart, collapsing consecutive duplicate steps.

    No path is truncated or excluded. For paths of more than ``long_path`` steps, only the length is computed at
    first. The full path is assembled only if enough sessions share its length for it to possibly rank in the top N.
    """
    partial_paths = _build_partial_paths(events)
    partial_path = F.col("piece")
    endpoints = F.struct(
        SLICE,
        F.concat(
            F.substring(partial_path, 1, 1), F.substring(partial_path, -1, 1)
        ).alias("ends"),
    )
    slice_boundaries = F.array_join(
        F.sort_array(F.collect_list(endpoints))["ends"], "|"
    )
    length = F.sum(F.length(partial_path)) - F.regexp_count(
        slice_boundaries, F.lit(r"(.)\|\1")
    )
    path_summaries = partial_paths.groupBy(*CART_KEY).agg(
        length.alias("length"),
        F.when(
            length <= long_path,
            _encode_path(
                F.when(F.length(partial_path) <= long_path, partial_path), SLICE
            ),
        ).alias("digits"),
        F.count_if(partial_path.contains(str(_ADD))).alias("add_count"),
        F.count_if(partial_path.contains(str(_PURCHASE))).alias("checkout_count"),
    )
    sessions = path_summaries.filter(is_abandoned() | is_converted()).withColumn(
        "outcome", outcome()
    )
    path_counts = materialize(sessions.groupBy("outcome", "length", "digits").count())

    short_path_counts = path_counts.filter(F.isnotnull("digits"))
    top_paths = _rank_paths(short_path_counts, top_n)
    cutoffs = top_paths.filter(F.col("path_rank") == top_n).select(
        "outcome", "sessions"
    )
    candidates = path_counts.filter(F.isnull("digits")).join(cutoffs, "outcome", "left")
    candidates = candidates.filter(F.col("count") >= F.zeroifnull("sessions")).select(
        "outcome", "length"
    )
    if not candidates.isEmpty():
        long_sessions = skew_safe_join(
            sessions.select(*CART_KEY, *candidates.columns),
            candidates,
            candidates.columns,
            "semi",
        )
        full_paths = (
            partial_paths.join(long_sessions, CART_KEY)
            .groupBy(*long_sessions.columns)
            .agg(_encode_path(partial_path, SLICE).alias("digits"))
        )
        top_paths = _rank_paths(
            short_path_counts.unionByName(
                full_paths.groupBy("outcome", "length", "digits").count()
            ),
            top_n,
        )
    totals = path_counts.groupBy("outcome").agg(F.sum("count").alias("total"))
    return top_paths.join(totals, "outcome").select(
        *top_paths.columns, (F.col("sessions") / F.col("total")).alias("share")
    )


def _rank_paths(path_counts: DataFrame, top_n: int) -> DataFrame:
    step_names = F.transform(
        F.split("digits", ""), lambda digit: step_name(digit.cast("int"))
    )
    paths = path_counts.select(
        "outcome",
        F.array_join(step_names, ">").alias("path"),
        F.col("count").alias("sessions"),
    )
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("outcome").orderBy(F.desc("sessions"), "path")
    )
    return paths.select("outcome", rank.alias("path_rank"), "path", "sessions").filter(
        F.col("path_rank") <= top_n
    )


def compute_transitions(events: DataFrame) -> DataFrame:
    """Compute the frequency and duration in seconds of transitions from each funnel step to the next step or 'exit'."""
    transitions = with_window_measures(
        _get_funnel_steps(events),
        CART_KEY,
        _STEP_ORDER,
        next=following(F.struct(*_STEP_ORDER)),
    )
    seconds = micros_between("event_timestamp", "next.event_timestamp") / to_micros(
        SECOND
    )
    transition_key = ["step", "next_step"]
    duration_counts = materialize(
        transitions.groupBy(
            "step", F.col("next.step").alias("next_step"), seconds.alias("seconds")
        ).count()
    )
    totals = duration_counts.groupBy(*transition_key).agg(
        F.sum("count").alias("transitions")
    )
    percentiles = exact_percentiles(
        duration_counts,
        transition_key,
        "seconds",
        "count",
        {"median_seconds": 50, "p90_seconds": 90},
    )
    return totals.join(percentiles, transition_key, "left").select(
        step_name(F.col("step")).alias("from_type"),
        F.coalesce(step_name(F.col("next_step")), F.lit("exit")).alias("to_type"),
        "transitions",
        (
            F.col("transitions") / F.sum("transitions").over(Window.partitionBy("step"))
        ).alias("share"),
        "median_seconds",
        "p90_seconds",
    )


def compute_purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute the purchase probability for each step and product, using a Markov chain of the observed transitions."""
    steps = _get_funnel_steps(
        events.filter(F.isnotnull("product_id") | is_event_type(CHECKOUT_COMPLETE)),
        "product_id",
    )
    transitions = with_window_measures(
        steps, CART_KEY, _STEP_ORDER, next=following(F.struct("step", "product_id"))
    )

    def encode_state(step: Column, product_id: Column) -> Column:
        """Concatenate the step digit and product id. Return null for a purchase."""
        return F.when(step != _PURCHASE, F.concat(step.cast("string"), product_id))

    grouped_transitions = transitions.filter(F.col("step") != _PURCHASE).groupBy(
        encode_state(F.col("step"), F.col("product_id")).alias("state"),
        encode_state(F.col("next.step"), F.col("next.product_id")).alias("target"),
        F.col("next.step").eqNullSafe(_PURCHASE).alias("succeeds"),
    )
    return compute_absorption_probabilities(grouped_transitions.count()).select(
        step_name(F.substring("state", 1, 1).cast("int")).alias("event_type"),
        F.substr("state", F.lit(2)).alias("product_id"),
        "moves",
        F.col("chance").alias("purchase_chance"),
    )


def sweep_inactivity_thresholds(
    events: DataFrame, threshold_minutes: Sequence[int] = (5, 15, 30, 60, 240, 1440)
) -> DataFrame:
    """Count the carts each inactivity threshold would flag as abandoned, and how many of those were later purchased."""
    # A gap long enough to flag a cart can't fit inside a bucket the size of the smallest threshold, so a session
    # needs only one row per bucket, regardless of its event count.
    bucket = period_number("event_timestamp", min(threshold_minutes) * MINUTE).alias(
        "cell"
    )
    buckets = aggregate_sessions(
        events.filter(has_timestamp()),
        F.min(timestamp_if_type(ADD_TO_CART)).alias("first_add"),
        F.max(timestamp_if_type(CHECKOUT_COMPLETE)).alias("last_checkout"),
        keys=[*CART_KEY, bucket],
    )
    cart_window = Window.partitionBy(*CART_KEY).orderBy("cell")
    preceding_window = cart_window.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn(
        "buys",
        (F.col("last_checkout") >= F.min("first_add").over(cart_window)).eqNullSafe(
            True
        ),
    )
    was_open = F.min("first_add").over(preceding_window).isNotNull() & ~F.bool_or(
        "buys"
    ).over(preceding_window)
    inactivity_gap = F.when(
        was_open,
        micros_between(F.lag("last_event_time").over(cart_window), "first_event_time"),
    )
    carts = (
        buckets.withColumn("silence", inactivity_gap)
        .groupBy(*CART_KEY)
        .agg(
            F.count("first_add").alias("adds"),
            F.bool_or("buys").alias("bought"),
            F.max("silence").alias("longest"),
        )
        .filter("adds > 0")
    )

    def evaluate_threshold(minutes: int) -> Column:
        false_positives = F.count_if(
            F.col("bought") & (F.col("longest") >= to_micros(minutes * MINUTE))
        )
        flagged = F.count_if(~F.col("bought")) + false_positives
        return F.struct(
            F.lit(minutes).alias("threshold_minutes"),
            F.count("*").alias("carts"),
            flagged.alias("flagged"),
            false_positives.alias("false_alarms"),
            F.try_divide(false_positives, flagged).alias("false_alarm_share"),
        )

    return carts.agg(
        F.array(*map(evaluate_threshold, threshold_minutes)).alias("verdicts")
    ).select(F.inline("verdicts"))


def detect_automated_sessions(
    events: DataFrame, min_events: int = 20, window_duration: timedelta = MINUTE
) -> DataFrame:
    """Find likely bot sessions: those with at least ``min_events`` events in a sliding window of ``window_duration``."""
    sessions = aggregate_sessions(events).filter(F.col("item_count") >= min_events)
    candidates = materialize(
        sessions.select(
            *CART_KEY,
            F.col("item_count").alias("event_count"),
            is_abandoned().alias("is_abandoned"),
            to_money("amount").alias("cart_value"),
        )
    )
    event_times = events.filter(has_timestamp()).select(*CART_KEY, "event_timestamp")
    candidate_events = skew_safe_join(
        event_times, candidates.select(*CART_KEY), CART_KEY, "semi"
    )

    # An event enters the sliding window once the start passes ``time - window_duration``, and exits after ``time``.
    window_entry = F.struct(
        shift_time("event_timestamp", -window_duration).alias("at"),
        F.lit(1).alias("change"),
    )
    window_exit = F.struct(
        F.col("event_timestamp").alias("at"), F.lit(-1).alias("change")
    )
    count_deltas = materialize(
        candidate_events.select(*CART_KEY, F.inline(F.array(window_entry, window_exit)))
        .groupBy(*CART_KEY, "at")
        .agg(
            F.sum("change").alias("net"),
            F.bool_or(F.col("change") < 0).alias("is_event"),
        )
    )
    window_starts = with_window_measures(
        count_deltas, CART_KEY, ["at"], afterwards=running_sum(F.col("net"))
    ).filter("is_event")
    busiest = F.min(
        F.struct((F.col("net") - F.col("afterwards")).alias("negated"), "at")
    )
    peaks = window_starts.groupBy(*CART_KEY).agg(
        (-busiest["negated"]).alias("peak_events"), busiest["at"].alias("peak_from")
    )
    return peaks.filter(F.col("peak_events") >= min_events).join(candidates, CART_KEY)
