"""Tables that are updated incrementally from the stream of clean events.

Each micro-batch writes only the rows it changes, and replays are idempotent. The clean table must be
append-only: rebuilding it would redeliver all of its events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.algorithms.joins import skew_safe_join
from cartflow.functions.funnel import (
    ADD_TO_CART,
    CHECKOUT_COMPLETE,
    CHECKOUT_START,
    count_events,
    is_abandoned,
    is_converted,
    has_timestamp,
    is_event_type,
)
from cartflow.functions.money import (
    line_amount,
    sum_amounts,
    sum_line_amounts,
    to_money_or_zero,
)
from cartflow.functions.times import (
    HOUR,
    hour_start,
    to_micros,
    period_number,
    period_start,
)
from cartflow.operators.sessions import cart_columns, aggregate_sessions
from cartflow.sources.scratch import materialize
from cartflow.sources.tables import (
    CategoryFunnelTable,
    CleanTable,
    HourOutcomesTable,
    LiveCartsTable,
    ProductCatalog,
)
from cartflow.streaming.runner import EVERY_30_SECONDS, start_stateful

_SESSION_SUM_COLUMNS = ("item_count", "add_count", "checkout_count")
_HOURLY_SUM_COLUMNS = ("total_sessions", "abandoned_sessions", "converted_sessions")


def maintain_carts(
    spark: SparkSession,
    source: CleanTable,
    target: LiveCartsTable,
    checkpoint: str,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Upsert abandoned carts and delete purchased ones, so that the table matches a batch rebuild.

    Late events are never dropped, so the state store retains a few aggregates for every session indefinitely.
    """
    sessions = aggregate_sessions(source.read_stream(spark))
    carts = sessions.filter("add_count > 0").select(
        *cart_columns(), is_converted().alias("bought")
    )
    return start_stateful(
        carts,
        lambda batch, _: target.upsert(batch, F.col("bought")),
        checkpoint,
        trigger,
        "update",
    )


def maintain_hourly_outcomes(
    spark: SparkSession,
    source: CleanTable,
    target: HourOutcomesTable,
    checkpoint: str,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Maintain exact hourly session counts, outcomes and lost revenue. A late purchase corrects its hour's totals.

    The state store holds totals per session and hour, but Spark can't chain another aggregation in update mode.
    Instead, each batch computes deltas in session outcomes and adds them to the stored hourly rows. Each row records
    the last batch ID applied to it, and a new checkpoint rebuilds the table from scratch.
    """
    events = source.read_stream(spark).filter(has_timestamp())
    event_metrics = events.select(
        hour_start("event_timestamp").alias("hour_start"),
        "session_id",
        F.lit(1).alias("item_count"),
        is_event_type(ADD_TO_CART).cast("int").alias("add_count"),
        is_event_type(CHECKOUT_COMPLETE).cast("int").alias("checkout_count"),
        line_amount().alias("amount"),
    )
    sum_exprs = [
        *(F.sum(name).alias(name) for name in _SESSION_SUM_COLUMNS),
        sum_amounts("amount").alias("amount"),
    ]
    totals = event_metrics.groupBy("hour_start", "session_id").agg(*sum_exprs)
    updates = totals.withColumn("is_total", F.lit(True)).unionByName(
        event_metrics.withColumn("is_total", F.lit(False))
    )

    def apply_deltas(deltas: DataFrame, batch_id: int) -> None:
        if batch_id:
            existing = target.read_or_empty(deltas.sparkSession).join(
                deltas, "hour_start", "semi"
            )
            already_applied = existing.filter(F.col("batch_id") == batch_id)
            deltas = deltas.unionByName(existing.select(*deltas.columns)).join(
                already_applied, "hour_start", "anti"
            )
        hourly_totals = deltas.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in _HOURLY_SUM_COLUMNS),
            sum_amounts("lost_amount").alias("lost_amount"),
            to_money_or_zero(sum_amounts("lost_amount")).alias("revenue_lost"),
            F.lit(batch_id).alias("batch_id"),
        )
        if batch_id:
            target.upsert(hourly_totals)
        else:
            target.replace(hourly_totals)

    return start_stateful(
        updates,
        apply_deltas,
        checkpoint,
        trigger,
        "update",
        condense=_compute_hourly_deltas,
    )


def _compute_hourly_deltas(batch: DataFrame) -> DataFrame:
    """Return per-hour deltas: the updated sessions' outcomes after this batch minus their outcomes before it."""

    def build_snapshot(sign: int, event_weight: int) -> Column:
        weight = F.when(F.col("is_total"), 1).otherwise(event_weight)
        counts = (
            F.sum(F.col(name) * weight).alias(name) for name in _SESSION_SUM_COLUMNS
        )
        return F.struct(
            F.lit(sign).alias("sign"),
            *counts,
            sum_amounts("amount", weight).alias("amount"),
        )

    sessions = batch.groupBy("hour_start", "session_id").agg(
        F.array(build_snapshot(1, 0), build_snapshot(-1, -1)).alias("sides")
    )
    snapshots = sessions.select("hour_start", F.inline("sides")).filter(
        "item_count > 0"
    )
    sign = F.col("sign")
    return snapshots.groupBy("hour_start").agg(
        F.sum(sign).alias("total_sessions"),
        F.sum(sign * is_abandoned().cast("int")).alias("abandoned_sessions"),
        F.sum(sign * is_converted().cast("int")).alias("converted_sessions"),
        sum_amounts(F.when(is_abandoned(), F.col("amount")), sign).alias("lost_amount"),
    )


def maintain_category_funnel(
    spark: SparkSession,
    source: CleanTable,
    catalog: ProductCatalog,
    target: CategoryFunnelTable,
    checkpoint: str,
    trigger: str = EVERY_30_SECONDS,
    length: timedelta = HOUR,
    slide: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Maintain counts of cart adds, checkout starts and purchases per catalog category over sliding windows.

    Windows never expire. State is one row per window and category, so it grows with time, not event volume. The
    catalog is snapshotted at startup, so it can be replaced while the query runs; a restart picks up the new version.
    """
    events = source.read_stream(spark).filter(
        has_timestamp() & is_event_type(ADD_TO_CART, CHECKOUT_START, CHECKOUT_COMPLETE)
    )
    categories = materialize(catalog.read(spark).select("product_id", "category"))
    last_window = period_number("event_timestamp", slide)
    offset_micros = F.pmod(F.unix_micros("event_timestamp"), to_micros(slide))
    first_window = (
        last_window - F.ceil((to_micros(length) - offset_micros) / to_micros(slide)) + 1
    )
    funnel = (
        skew_safe_join(events.drop("category"), categories, ["product_id"])
        .withColumn(
            "window",
            F.explode(
                F.when(
                    first_window <= last_window, F.sequence(first_window, last_window)
                )
            ),
        )
        .groupBy(period_start(F.col("window"), slide).alias("window_start"), "category")
        .agg(
            count_events(ADD_TO_CART).alias("adds"),
            count_events(CHECKOUT_START).alias("checkout_starts"),
            count_events(CHECKOUT_COMPLETE).alias("checkouts"),
            to_money_or_zero(sum_line_amounts(is_event_type(ADD_TO_CART))).alias(
                "added_value"
            ),
        )
    )
    return start_stateful(
        funnel, lambda batch, _: target.upsert(batch), checkpoint, trigger, "update"
    )
