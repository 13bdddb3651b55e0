"""Analysis stage: aggregate the clean table and publish the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartflow.algorithms.joins import skew_safe_join
from cartflow.functions.funnel import summed_outcome_counts
from cartflow.functions.money import sum_amounts
from cartflow.jobs.cleaning import merge_new_events
from cartflow.operators.hourly import event_hour, hourly_stats, session_hours
from cartflow.operators.recovery import mark_sent
from cartflow.operators.sessions import (
    abandoned_carts,
    compute_cart_updates,
    get_session_events,
    merge_carts,
    roll_up_totals,
    build_run_summary,
    aggregate_sessions,
)
from cartflow.operators.sketches import daily_audience
from cartflow.schemas import CART_KEY
from cartflow.sources.scratch import materialize, materialize_with_metrics
from cartflow.sources.table import Table
from cartflow.sources.tables import (
    CartsTable,
    CleanTable,
    DailyAudienceTable,
    HourlyTable,
    RecoveryLedger,
    SessionHoursTable,
)

log = logging.getLogger(__name__)


def publish(df: DataFrame, targets: Sequence[Table]) -> int:
    """Overwrite every target with ``df``, verify that their row counts match, and return the row count.

    The result is computed once and written to the first target, normally the lake, then copied to the others.
    """
    spark = df.sparkSession
    primary, *replicas = targets
    row_count = _replace_and_count(primary, df)
    snapshot_df = primary.read(spark)
    for replica in replicas:
        replica.replace(snapshot_df)
        if (replica_count := replica.read(spark).count()) != row_count:
            raise RuntimeError(
                f"{replica.location} holds {replica_count} rows, but {row_count} were published"
            )
    log.info(
        "published %d rows to %s",
        row_count,
        ", ".join(target.location for target in targets),
    )
    return row_count


def _replace_and_count(table: Table, df: DataFrame) -> int:
    """Overwrite a table and return its row count. Named tables are read back, as connectors may not report metrics."""
    if not table.is_folder:
        table.replace(df)
        return table.read(df.sparkSession).count()
    observation = Observation()
    table.replace(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def _build_carts(
    sessions_df: DataFrame, min_span_minutes: float, ledger: RecoveryLedger | None
) -> DataFrame:
    carts_df = abandoned_carts(sessions_df, min_span_minutes)
    spark = sessions_df.sparkSession
    return (
        mark_sent(carts_df, ledger.read(spark))
        if ledger and ledger.exists(spark)
        else carts_df
    )


def publish_carts(
    spark: SparkSession,
    clean: CleanTable,
    targets: Sequence[CartsTable],
    min_span_minutes: float = 0,
    ledger: RecoveryLedger | None = None,
) -> int:
    """Rebuild the abandoned carts and return the row count. Sent flags are restored from ``ledger``, if given."""
    return publish(
        _build_carts(aggregate_sessions(clean.read(spark)), min_span_minutes, ledger),
        targets,
    )


def publish_hourly(
    spark: SparkSession, clean: CleanTable, targets: Sequence[HourlyTable]
) -> int:
    """Rebuild the hourly statistics and return the row count."""
    return publish(hourly_stats(session_hours(clean.read(spark))), targets)


def run_analysis(
    spark: SparkSession,
    clean: CleanTable,
    cart_targets: Sequence[CartsTable],
    hourly_targets: Sequence[HourlyTable],
    min_span_minutes: float = 0,
    ledger: RecoveryLedger | None = None,
) -> DataFrame:
    """Publish carts and hourly statistics, and return a single-row run summary.

    The clean table is scanned once and pre-aggregated by session and hour. All three outputs derive from that result.
    """
    totals_df = aggregate_sessions(clean.read(spark), keys=[*CART_KEY, event_hour()])
    totals_df = materialize(totals_df.drop("added_amount", "attempts"))
    sessions_df = roll_up_totals(totals_df, CART_KEY)

    cart_count = publish(
        _build_carts(sessions_df, min_span_minutes, ledger), cart_targets
    )
    hour_count = publish(
        hourly_stats(roll_up_totals(totals_df, ["session_id", "hour"])), hourly_targets
    )
    summary_df = materialize(
        build_run_summary(sessions_df, min_span_minutes).withColumn(
            "hourly_rows", F.lit(hour_count).cast("long")
        )
    )
    summary = summary_df.first()
    if summary.abandoned != cart_count:
        raise RuntimeError(
            f"{cart_count} carts were published, but {summary.abandoned} sessions are abandoned"
        )
    log.info("analysed %s: %s", clean.location, summary.asDict())
    return summary_df


def upsert_carts(
    spark: SparkSession,
    clean: CleanTable,
    carts: CartsTable,
    min_span_minutes: float = 0,
) -> None:
    """Upsert the clean table's sessions into the carts table, preserving sent flags and carts that have no events."""
    sessions_df = aggregate_sessions(clean.read(spark))
    carts.rewrite(
        spark,
        lambda existing_df: merge_carts(existing_df, sessions_df, min_span_minutes),
    )


def refresh_carts(
    affected_df: DataFrame,
    clean: CleanTable,
    targets: Sequence[CartsTable],
    min_span_minutes: float = 0,
) -> None:
    """Upsert carts incrementally. Unlike ``upsert_carts``, only the sessions in ``affected_df`` are re-aggregated."""
    spark = affected_df.sparkSession
    sessions_df = materialize(
        aggregate_sessions(get_session_events(clean.read(spark), affected_df))
    )
    for target in targets:
        existing_df = skew_safe_join(
            target.read_or_empty(spark), sessions_df.select(*CART_KEY), CART_KEY, "semi"
        )
        target.upsert(
            compute_cart_updates(existing_df, sessions_df, min_span_minutes),
            delete=F.col("bought"),
        )


def refresh_hourly(
    raw_df: DataFrame,
    clean: CleanTable,
    totals: SessionHoursTable,
    targets: Sequence[HourlyTable],
) -> int:
    """Merge the newly landed records in ``raw_df`` into the clean table, then update the hourly statistics."""
    merge_new_events(raw_df, clean)
    return update_hourly(raw_df.sparkSession, clean, totals, targets)


def update_hourly(
    spark: SparkSession,
    clean: CleanTable,
    totals: SessionHoursTable,
    targets: Sequence[HourlyTable],
) -> int:
    """Incrementally update ``totals`` with events processed since the last run, then publish the hourly statistics.

    File statistics let the scan skip events before the high-water mark, and only the affected totals are written.
    Each step is atomic, so a rerun never double-counts. If the stored and new event counts don't reconcile with the
    clean table, for example after it is rebuilt, the totals are fully recomputed.
    """
    events_df = clean.read(spark)
    existing_df = totals.read_or_empty(spark)
    max_processed_at = F.max("processed_at").alias("counted")
    existing_count, high_water_mark = existing_df.agg(
        F.sum("item_count"), F.max(F.unix_micros("counted"))
    ).first()
    if existing_count:
        new_events_df = events_df.filter(
            F.col("processed_at") > F.timestamp_micros(F.lit(high_water_mark))
        )
        increment_df, metrics = materialize_with_metrics(
            session_hours(new_events_df, max_processed_at).to(totals.schema),
            events=F.sum("item_count"),
        )
    if (
        not existing_count
        or existing_count + (metrics["events"] or 0) != events_df.count()
    ):
        totals.replace(session_hours(events_df, max_processed_at))
    elif metrics["events"]:
        affected_df = skew_safe_join(
            existing_df,
            materialize(increment_df.select("session_id").distinct()),
            ["session_id"],
            "semi",
        )
        sums = (
            sum_amounts("amount").alias("amount"),
            F.sum("item_count").alias("item_count"),
            *summed_outcome_counts(),
        )
        totals.upsert(
            affected_df.unionByName(increment_df)
            .groupBy(*totals.key)
            .agg(*sums, F.max("counted").alias("counted"))
        )
    return publish(hourly_stats(totals.read(spark)), targets)


def store_daily_audience(
    spark: SparkSession, clean: CleanTable, audience: DailyAudienceTable
) -> None:
    """Store daily sketches of cart abandoners, to estimate distinct users over any window without scanning events."""
    audience.replace(daily_audience(clean.read(spark)))
