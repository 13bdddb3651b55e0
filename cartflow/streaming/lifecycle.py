"""Emit a state change when a cart is opened, abandoned, resumed or purchased, based on broker timestamps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.functions.funnel import outcome_counts
from cartflow.functions.times import to_micros
from cartflow.operators.cleaning import has_keys, parse_events, drop_missing_keys
from cartflow.operators.landing import to_raw
from cartflow.operators.lifecycle import COUNT_COLUMNS, compute_state_changes
from cartflow.schemas import CART_KEY, EVENT_KEY
from cartflow.sources.event_log import EventLog
from cartflow.sources.scratch import materialize_with_metrics
from cartflow.sources.tables import CartChangesTable
from cartflow.streaming.abandonment import GAP
from cartflow.streaming.clock import (
    ARRIVAL_COLUMN,
    END_OF_INPUT,
    save_pending_rows,
    with_end_signal,
    with_pending_rows,
)
from cartflow.streaming.runner import EVERY_30_SECONDS, start_stateful


def announce_cart_changes(
    spark: SparkSession,
    source: EventLog,
    target: CartChangesTable,
    checkpoint: str,
    trigger: str = EVERY_30_SECONDS,
    quiet: timedelta = GAP,
    lateness: timedelta = timedelta(0),
) -> StreamingQuery:
    """Append each cart state change once broker time has passed it by ``lateness``.

    An event's arrival time is that of its first record. The state store holds that time per event and three counts
    per cart. Arrivals within the last ``quiet`` interval are buffered separately, so batches never scan history.

    ``lateness`` allows for log partitions being consumed at different rates. Records later than that are still
    counted, but do not retract changes that were already emitted.
    """
    records = parse_events(to_raw(source.read_stream(spark)), EVENT_KEY)
    # Records with missing keys collapse into one null-key event, which only advances the watermark.
    keys = (F.when(has_keys(), F.col(name)).alias(name) for name in EVENT_KEY)
    records = records.select(
        *keys, F.unix_micros("kafka_timestamp").alias(ARRIVAL_COLUMN)
    )
    arrival_aggs = F.min(ARRIVAL_COLUMN).alias("first_arrived"), F.max(
        ARRIVAL_COLUMN
    ).alias(ARRIVAL_COLUMN)
    events = records.groupBy(*EVENT_KEY).agg(
        *arrival_aggs, (F.count("*") == 1).alias("is_new")
    )
    carts = drop_missing_keys(records).dropDuplicates(EVENT_KEY).groupBy(*CART_KEY)
    carts = carts.agg(F.count("*").alias("item_count"), *outcome_counts())
    updates = with_end_signal(
        events.unionByName(carts, allowMissingColumns=True), checkpoint
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        arrival_time = F.col(ARRIVAL_COLUMN)
        is_buffered = F.col("waited")
        state_df, metrics = materialize_with_metrics(
            with_pending_rows(
                batch.withColumn("waited", F.lit(False)), checkpoint, batch_id
            ),
            before=F.max(F.when(is_buffered, arrival_time)),
            now=F.max(F.nullif(arrival_time, F.lit(END_OF_INPUT))),
            ended=F.max(arrival_time) == END_OF_INPUT,
        )
        if metrics["now"] is None:
            save_pending_rows(state_df, checkpoint, batch_id)
            return
        prev_watermark = (
            -END_OF_INPUT // 2
            if metrics["before"] is None
            else metrics["before"] - to_micros(lateness)
        )
        watermark = metrics["now"] - (0 if metrics["ended"] else to_micros(lateness))

        arrival_counts = _aggregate_by_timestamp(
            state_df, prev_watermark - to_micros(quiet)
        )
        change_time = F.col("at")
        # More records with the latest timestamp may still arrive, unless the input has ended.
        is_final = (change_time < watermark) | (
            F.lit(metrics["ended"]) & (F.col("state") != "abandoned")
        )
        changes = compute_state_changes(arrival_counts, quiet).filter(
            is_final & ((change_time >= prev_watermark) | F.col("is_new"))
        )
        target.insert_missing(
            changes.withColumn("changed_at", F.timestamp_micros(change_time))
        )
        save_pending_rows(
            _prune_state(state_df, watermark - to_micros(quiet), metrics["now"]),
            checkpoint,
            batch_id,
        )

    return start_stateful(
        updates, process_batch, checkpoint, trigger, "update", skip_empty=False
    )


def _aggregate_by_timestamp(state_df: DataFrame, cutoff: int) -> DataFrame:
    """Count events that are new or arrived at or after ``cutoff``, per cart and arrival time.

    The remainder of each cart's totals is returned in a row with a null arrival time.
    """
    recent = drop_missing_keys(state_df).filter(
        (F.col("first_arrived") >= cutoff) | F.col("is_new")
    )
    recent = recent.groupBy(*EVENT_KEY, "first_arrived").agg(
        F.bool_or("is_new").alias("is_new")
    )
    arrival_counts = recent.groupBy(
        *CART_KEY, F.col("first_arrived").alias(ARRIVAL_COLUMN)
    )
    arrival_counts = arrival_counts.agg(
        F.count("*").alias("item_count"),
        *outcome_counts(),
        F.bool_or("is_new").alias("is_new"),
    )
    negated_counts = arrival_counts.select(
        *CART_KEY, *(-F.col(name) for name in COUNT_COLUMNS)
    )
    prior_totals = (
        _get_cart_totals(state_df)
        .union(negated_counts)
        .groupBy(*CART_KEY)
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )
    return arrival_counts.unionByName(prior_totals, allowMissingColumns=True)


def _get_cart_totals(state_df: DataFrame) -> DataFrame:
    return (
        state_df.dropna(subset="item_count")
        .groupBy(*CART_KEY)
        .agg(*(F.max(name).alias(name) for name in COUNT_COLUMNS))
    )


def _prune_state(state_df: DataFrame, cutoff: int, now: int) -> DataFrame:
    """Keep records that arrived at or after ``cutoff``, which always include the latest, and their carts' totals."""
    recent = (
        state_df.dropna(subset="first_arrived")
        .filter(F.col(ARRIVAL_COLUMN) >= cutoff)
        .withColumn("is_new", F.lit(False))
    )
    totals = (
        _get_cart_totals(state_df)
        .join(recent.select(*CART_KEY).distinct(), CART_KEY)
        .withColumn(ARRIVAL_COLUMN, F.lit(now))
    )
    return recent.unionByName(totals, allowMissingColumns=True).withColumn(
        "waited", F.lit(True)
    )
