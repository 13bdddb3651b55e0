"""Streaming escalation: emit a push for each email that was opened but not clicked within the wait period.

A stream-stream join would pair every email with every open for the same cart in a single task. Its watermarks would
also drop late clicks, and stall after a restart while either stream is idle. Instead, rows from both streams are
appended to a journal, and each micro-batch evaluates the carts whose wait period has just expired.
"""

from __future__ import annotations

import json
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.algorithms.joins import skew_safe_join
from cartflow.functions.rules import CLICK, EMAIL, OPEN, is_initial_email
from cartflow.functions.times import DAY, HOUR, to_micros, week_start
from cartflow.operators.recovery import find_unclicked_emails
from cartflow.schemas import CART_KEY
from cartflow.sources import files
from cartflow.sources.scratch import materialize
from cartflow.sources.tables import (
    ContactJournal,
    DuePushesTable,
    EngagementTable,
    RecoveryLedger,
)
from cartflow.streaming.clock import read_end_signals
from cartflow.streaming.runner import EVERY_30_SECONDS, start

_END = "end"
# Sentinel in epoch microseconds, outside the range of real timestamps whether positive or negated.
_FOREVER_MICROS = to_micros(DAY * 365 * 100_000)


def escalate_unclicked(
    spark: SparkSession,
    ledger: RecoveryLedger,
    engagement: EngagementTable,
    target: DuePushesTable,
    checkpoint: str,
    trigger: str = EVERY_30_SECONDS,
    wait: timedelta = DAY,
    lateness: timedelta | None = HOUR,
) -> StreamingQuery:
    """Append each email opened but not clicked within ``wait``, once both streams are ``lateness`` past that deadline.

    Late rows are never dropped: they cause their cart to be re-evaluated, but cannot retract a push. If ``lateness``
    is None, wait periods expire only at the end of the input.
    """
    journal = ContactJournal(f"{checkpoint}/journal")
    emails = ledger.read_stream(spark).filter(is_initial_email())
    engagement_events = (
        engagement.read_stream(spark).filter(F.col("kind").isin(OPEN, CLICK)).dropna()
    )
    signals = (
        emails.select(
            *CART_KEY, F.lit(EMAIL).alias("kind"), F.col("dispatched_at").alias("at")
        )
        .unionByName(engagement_events.withColumnRenamed("engaged_at", "at"))
        .unionByName(
            read_end_signals(spark, checkpoint).select(F.lit(_END).alias("kind")),
            allowMissingColumns=True,
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch.distinct())
        prev_watermark, watermark = _advance_watermark(
            new_events, f"{checkpoint}/progress", batch_id, wait, lateness
        )
        journal.append(new_events.dropna().withColumn("week_start", week_start("at")))
        if watermark == -_FOREVER_MICROS:
            return

        def read_with_lookback(start_micros: int) -> DataFrame:
            cutoff = _timestamp_literal(start_micros - to_micros(wait))
            return journal.read(spark).filter(
                (F.col("week_start") >= week_start(cutoff)) & (F.col("at") >= cutoff)
            )

        is_wait_expired = (F.col("kind") == EMAIL) & (
            F.col("at") < _timestamp_literal(watermark - to_micros(wait))
        )
        late_events = new_events.filter(
            F.col("at") < _timestamp_literal(prev_watermark)
        )
        candidates = materialize(
            read_with_lookback(prev_watermark)
            .filter(is_wait_expired)
            .drop("week_start")
            .unionByName(late_events)
        )
        min_time = candidates.agg(F.min(F.unix_micros("at"))).first()[0]
        if min_time is not None:
            history = skew_safe_join(
                read_with_lookback(min_time),
                candidates.select(*CART_KEY).distinct(),
                CART_KEY,
                "semi",
            )
            due_emails = history.filter(is_wait_expired).withColumnRenamed(
                "at", "dispatched_at"
            )
            target.insert_missing(
                find_unclicked_emails(
                    due_emails.distinct(),
                    history.withColumnRenamed("at", "engaged_at"),
                    wait,
                )
            )

    return start(signals, process_batch, checkpoint, trigger)


def _timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _advance_watermark(
    batch: DataFrame,
    progress_dir: str,
    batch_id: int,
    wait: timedelta,
    lateness: timedelta | None,
) -> tuple[int, int]:
    """Save each stream's event-time progress and return the combined watermark before and after this batch.

    Email timestamps come from the shop's clock, so their maximum is used. Engagement timestamps come from many
    device clocks, so no single one is trusted: progress is a percentile of the per-cart maximums. A single-cart batch
    is capped by the previous estimate. Timestamps more than ``wait`` after the latest email are ignored.

    Each batch writes its own progress file, so a replay starts from the same state as the original attempt.
    """
    spark = batch.sparkSession
    kind = F.col("kind")
    event_time = F.unix_micros("at")
    prev_progress = (
        json.loads(files.read_text(spark, f"{progress_dir}/{batch_id - 1}"))
        if batch_id
        else [-_FOREVER_MICROS] * 3
    )
    email_time, engagement_time, last_estimate = prev_progress
    batch_email_time = batch.agg(
        F.max(F.when(kind == _END, _FOREVER_MICROS).when(kind == EMAIL, event_time))
    ).first()[0]
    email_time = (
        email_time if batch_email_time is None else max(email_time, batch_email_time)
    )
    valid_engagement = batch.filter(
        kind.isin(OPEN, CLICK) & (event_time <= email_time + to_micros(wait))
    )
    latest_per_cart = valid_engagement.groupBy(*CART_KEY).agg(
        F.max(event_time).alias("time")
    )
    cart_count, percentiles = latest_per_cart.agg(
        F.count("*"), F.percentile_approx("time", [0.5, 0.9])
    ).first()
    if cart_count:
        estimate = percentiles[cart_count >= 20]
        engagement_time = max(
            engagement_time,
            estimate if cart_count > 1 else min(estimate, last_estimate),
        )
        last_estimate = estimate
    progress = [
        email_time,
        _FOREVER_MICROS if email_time == _FOREVER_MICROS else engagement_time,
        last_estimate,
    ]
    files.write_text(spark, f"{progress_dir}/{batch_id}", json.dumps(progress))

    def to_watermark(stream_time: int) -> int:
        if abs(stream_time) == _FOREVER_MICROS:
            return stream_time
        return (
            -_FOREVER_MICROS if lateness is None else stream_time - to_micros(lateness)
        )

    return to_watermark(min(prev_progress[:2])), to_watermark(min(progress[:2]))
