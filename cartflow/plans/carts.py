"""Queries and reports for abandoned carts and hourly statistics."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.jobs.analysis import (
    publish_carts,
    publish_hourly,
    refresh_hourly,
    run_analysis,
    update_hourly,
    upsert_carts,
)
from cartflow.jobs.stages import catch_up
from cartflow.operators import hourly, sessions
from cartflow.operators.cleaning import clean_events
from cartflow.operators.recovery import get_top_carts
from cartflow.sources.scratch import materialize
from cartflow.sources.shop import Shop, ShopSource


def session_rollup(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return one row per session with its value, time span, add and checkout counts, and outcome."""
    return sessions.build_session_rollup(Shop.of(source).events.read(spark))


def distinct_sessions(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count distinct session ids."""
    return sessions.count_distinct_sessions(Shop.of(source).events.read(spark))


def publish_abandoned_carts(
    spark: SparkSession, source: ShopSource, min_span_minutes: float = 0.0
) -> DataFrame:
    """Publish abandoned carts to the lake and the warehouse; return the warehouse copy."""
    sandbox = Shop.sandbox(spark, "carts")
    publish_carts(
        spark,
        Shop.of(source).events,
        [sandbox.lake_carts, sandbox.carts],
        min_span_minutes,
    )
    return sandbox.carts.read(spark)


def abandoned_carts_min_span(
    spark: SparkSession, source: ShopSource, min_span_minutes: float = 30.0
) -> DataFrame:
    """Return abandoned carts whose session lasted at least ``min_span_minutes``."""
    return sessions.abandoned_carts(
        sessions.aggregate_sessions(Shop.of(source).events.read(spark)),
        min_span_minutes,
    )


def abandoned_carts_adds_only(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return abandoned carts valued by add-to-cart events only."""
    return sessions.get_abandoned_carts_by_adds(Shop.of(source).events.read(spark))


def inactive_carts_as_of(
    spark: SparkSession,
    source: ShopSource,
    as_of: datetime = datetime(2025, 4, 1, 20, tzinfo=UTC),
    silence: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return the carts that had been inactive for at least ``silence`` at ``as_of``."""
    return sessions.find_inactive_carts(
        Shop.of(source).events.read(spark), as_of, silence
    )


def upsert_published_carts(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the warehouse carts after upserting sessions from the clean table, preserving sent flags."""
    shop = Shop.of(source)
    carts = Shop.sandbox(spark, "upsert").carts
    carts.replace(shop.carts.read(spark))
    upsert_carts(spark, shop.events, carts)
    return carts.read(spark)


def refresh_touched_carts(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the published carts after an incremental refresh from the raw table.

    Only affected sessions are recomputed, but the result matches a full rebuild.
    """
    shop = Shop.of(source)
    sandbox = Shop.sandbox(spark, "refresh")
    sandbox.events.replace(shop.events.read(spark))
    publish_carts(spark, sandbox.events, [sandbox.lake_carts, sandbox.carts])
    catch_up(shop.raw.read(spark), sandbox)
    return sandbox.carts.read(spark)


def cart_changes_from_late_events(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the carts inserted, updated or deleted by new and late-arriving events in the raw table."""
    shop = Shop.of(source)
    return sessions.cart_changes(
        shop.events.read(spark), clean_events(shop.raw.read(spark))
    )


def top_abandoned_carts(
    spark: SparkSession, source: ShopSource, count: int = 10
) -> DataFrame:
    """Return the ``count`` most valuable carts in the warehouse."""
    return get_top_carts(Shop.of(source).carts.read(spark), count)


def sessions_by_hour(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count distinct sessions by hour of day."""
    return hourly.count_sessions_by_hour(Shop.of(source).events.read(spark))


def abandoned_by_hour(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Aggregate abandoned sessions and lost revenue by hour of day."""
    return hourly.aggregate_abandoned_by_hour(Shop.of(source).events.read(spark))


def converted_by_hour(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count sessions with a purchase by hour of day."""
    return hourly.count_converted_by_hour(Shop.of(source).events.read(spark))


def publish_hourly_stats(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Publish outcomes by hour of day to the lake and the warehouse; return the warehouse copy."""
    sandbox = Shop.sandbox(spark, "hourly")
    publish_hourly(spark, Shop.of(source).events, [sandbox.lake_hourly, sandbox.hourly])
    return sandbox.hourly.read(spark).orderBy("hour")


def refresh_hourly_stats(
    spark: SparkSession, source: ShopSource, second_from: date = date(2025, 4, 17)
) -> DataFrame:
    """Return snapshots of the warehouse hourly table after the initial load and each of two incremental refreshes."""
    shop = Shop.of(source)
    sandbox = Shop.sandbox(spark, "refresh-hourly")
    tables = (
        sandbox.events,
        sandbox.session_hours,
        [sandbox.lake_hourly, sandbox.hourly],
    )

    def take_snapshot(refresh_number: int) -> DataFrame:
        return materialize(
            sandbox.hourly.read(spark).select(
                F.lit(refresh_number).alias("refresh_number"), "*"
            )
        )

    sandbox.events.replace(shop.events.read(spark))
    update_hourly(spark, *tables)
    snapshots = take_snapshot(0)
    is_second_batch = F.col("ingestion_date") >= second_from
    for refresh_number, batch_filter in enumerate(
        (~is_second_batch, is_second_batch), 1
    ):
        refresh_hourly(shop.raw.read(spark).filter(batch_filter), *tables)
        snapshots = snapshots.union(take_snapshot(refresh_number))
    return snapshots


def hourly_breakdown_report(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Report abandonment by hour of day from the published warehouse table."""
    return hourly.build_hourly_report(publish_hourly_stats(spark, source))


def analysis_run_summary(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Run the full analysis stage with a single scan of the clean table, and return its totals."""
    sandbox = Shop.sandbox(spark, "analysis")
    targets = [sandbox.lake_carts, sandbox.carts], [sandbox.lake_hourly, sandbox.hourly]
    return run_analysis(spark, Shop.of(source).events, *targets)
