"""Real-time abandonment detection: emit a cart after an inactivity timeout.

Events are grouped into bursts by event time, and bursts time out by arrival time. Emitted carts can't be retracted:
an event that arrives after its burst has closed starts a new burst, and ``store_late_bursts`` counts these late
events. The batch analysis remains the source of truth for which carts were ultimately abandoned.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.algorithms.joins import skew_safe_join
from cartflow.functions.funnel import has_timestamp
from cartflow.functions.rules import (
    DEFAULT_RULES,
    INITIAL,
    ContactLimits,
    RecoveryRules,
)
from cartflow.jobs.recovery import record_actions
from cartflow.operators.bursts import (
    abandoned_bursts,
    filter_abandoned_bursts,
    aggregate_partial_bursts,
    merge_partial_bursts,
    overtaken_bursts,
)
from cartflow.operators.cleaning import deduplicate, parse_events, drop_missing_keys
from cartflow.operators.landing import to_raw
from cartflow.operators.recovery import with_offer
from cartflow.schemas import CART_KEY, EVENT, EVENT_KEY
from cartflow.sources.event_log import EventLog
from cartflow.sources.scratch import materialize, materialize_with_metrics
from cartflow.sources.tables import (
    BurstsTable,
    CleanTable,
    ProcessedEventsTable,
    RecoveryLedger,
    LateBurstsTable,
)
from cartflow.streaming.clock import (
    ARRIVAL_COLUMN,
    is_wait_expired,
    save_pending_rows,
    with_end_signal,
    with_pending_rows,
)
from cartflow.streaming.runner import EVERY_30_SECONDS, start

log = logging.getLogger(__name__)

GAP = timedelta(minutes=30)
LATENESS = timedelta(minutes=10)


def detect_abandonment(
    spark: SparkSession,
    source: CleanTable,
    target: BurstsTable,
    checkpoint: str,
    trigger: str = EVERY_30_SECONDS,
    gap: timedelta = GAP,
    lateness: timedelta | None = LATENESS,
) -> StreamingQuery:
    """Append each abandoned burst ``gap`` plus ``lateness`` after its last event arrives, and evict it from state.

    State holds only the aggregates of open bursts, so a session takes one row regardless of its event count.
    """
    arrival_time = F.unix_micros("processed_at").alias(ARRIVAL_COLUMN)
    events_df = (
        source.read_stream(spark)
        .filter(has_timestamp())
        .select(*EVENT_KEY, "price", "quantity", arrival_time)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_arrival = F.max(ARRIVAL_COLUMN)
        partial_bursts_df = with_pending_rows(
            aggregate_partial_bursts(batch_df, gap, max_arrival.alias(ARRIVAL_COLUMN)),
            checkpoint,
            batch_id,
        )
        bursts_df, metrics = materialize_with_metrics(
            merge_partial_bursts(
                partial_bursts_df, gap, max_arrival.alias(ARRIVAL_COLUMN)
            ),
            now=max_arrival,
        )
        is_expired = is_wait_expired(metrics["now"], gap, lateness)
        abandoned_df = filter_abandoned_bursts(bursts_df.filter(is_expired))
        if not abandoned_df.isEmpty():
            target.append(target.missing(abandoned_df).hint("rebalance"))
        save_pending_rows(bursts_df.filter(~is_expired), checkpoint, batch_id)

    return start(
        with_end_signal(events_df, checkpoint), process_batch, checkpoint, trigger
    )


def store_late_bursts(
    spark: SparkSession,
    source: CleanTable,
    emitted_bursts: BurstsTable,
    target: LateBurstsTable,
    gap: timedelta = GAP,
) -> int:
    """Write the bursts that were emitted prematurely, and return their total number of late events.

    A high count suggests increasing the allowed lateness.
    """
    target.replace(
        overtaken_bursts(emitted_bursts.read_or_empty(spark), source.read(spark), gap)
    )
    burst_count, late_event_count = (
        target.read(spark).agg(F.count("*"), F.zeroifnull(F.sum("late_events"))).first()
    )
    log.info(
        "%d events came too late for %d bursts in %s",
        late_event_count,
        burst_count,
        emitted_bursts.location,
    )
    return late_event_count


def dispatch_on_abandonment(
    spark: SparkSession,
    source: EventLog,
    outbox: RecoveryLedger,
    checkpoint: str,
    trigger: str = EVERY_30_SECONDS,
    gap: timedelta = GAP,
    lateness: timedelta | None = LATENESS,
    rules: RecoveryRules = DEFAULT_RULES,
    holdout_share: float = 0.0,
) -> StreamingQuery:
    """Stream the event log and write one outbox message per cart, for its earliest abandoned burst.

    A burst's events are buffered until none has arrived for ``gap`` plus ``lateness``. After that only their keys are
    retained, in a table sorted by event time, so a redelivered add-to-cart event is deduplicated however late it is.

    Carts already in the outbox are skipped, whether they were written by a replayed micro-batch or a batch run.
    So are carts in the holdout group, which matches that of a batch run with the same ``holdout_share``.
    """
    processed_events = ProcessedEventsTable(f"{checkpoint}/judged")
    events_df = drop_missing_keys(
        parse_events(to_raw(source.read_stream(spark)))
    ).filter(has_timestamp())
    events_df = events_df.filter(~ContactLimits(holdout_share).is_held_out())
    events_df = events_df.select(
        *EVENT.names, F.unix_micros("kafka_timestamp").alias(ARRIVAL_COLUMN)
    )

    def dispatch_actions(closed_df: DataFrame) -> None:
        earliest_burst = F.min(
            F.struct(
                F.col("last_event_time").alias("abandoned_at"), "cart_value", "attempts"
            )
        )
        bursts_df = abandoned_bursts(deduplicate(closed_df), gap)
        carts_df = (
            bursts_df.groupBy(*CART_KEY)
            .agg(earliest_burst.alias("burst"))
            .select(*CART_KEY, "burst.*")
        )
        record_actions(
            with_offer(
                outbox.missing(carts_df), rules.segment(stalled=F.col("attempts") > 0)
            ),
            outbox,
            INITIAL,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = processed_events.missing(
            batch_df, among=F.col("batch_id") < batch_id
        )
        pending_df, metrics = materialize_with_metrics(
            with_pending_rows(new_events_df, checkpoint, batch_id),
            now=F.max(ARRIVAL_COLUMN),
        )
        is_expired = is_wait_expired(metrics["now"], gap, lateness)
        if not pending_df.filter(is_expired).isEmpty():
            closed_df, pending_df = _split_closed_and_open(
                drop_missing_keys(pending_df), gap, is_expired
            )
            dispatch_actions(closed_df)
            keys_df = closed_df.select(*EVENT_KEY, F.lit(batch_id).alias("batch_id"))
            processed_events.append(
                keys_df.repartitionByRange("event_timestamp", *CART_KEY)
            )
        save_pending_rows(pending_df, checkpoint, batch_id)

    return start(
        with_end_signal(events_df, checkpoint), process_batch, checkpoint, trigger
    )


def _split_closed_and_open(
    events_df: DataFrame, gap: timedelta, is_expired: Column
) -> tuple[DataFrame, DataFrame]:
    """Split each session's events at the start of its first open burst, returning the earlier events and the rest."""
    max_arrival = F.max(ARRIVAL_COLUMN).alias(ARRIVAL_COLUMN)
    open_bursts_by_cart = (
        merge_partial_bursts(
            aggregate_partial_bursts(events_df, gap, max_arrival), gap, max_arrival
        )
        .filter(~is_expired)
        .groupBy(*CART_KEY)
    )
    joined_df = skew_safe_join(
        events_df,
        materialize(
            open_bursts_by_cart.agg(F.min("first_event_time").alias("open_from"))
        ),
        CART_KEY,
    )
    is_open = (F.col("event_timestamp") >= F.col("open_from")).eqNullSafe(True)
    return joined_df.filter(~is_open), joined_df.filter(is_open).select(
        *events_df.columns
    )
