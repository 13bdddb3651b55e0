"""Data quality checks for the event feed and pipeline tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import quality, sketches
from cartflow.sources.shop import Shop, ShopSource


def stage_row_counts(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Report the row count and freshness of each pipeline stage's table."""
    shop = Shop.of(source)
    return quality.compute_table_stats(
        {
            "cart_topic": (shop.log.read(spark), "record_timestamp"),
            "cart_raw": (shop.raw.read(spark), "ingestion_timestamp"),
            "cart_events": (shop.events.read(spark), "processed_at"),
            "published_carts": (shop.carts.read(spark), "abandoned_at"),
            "recovery_ledger": (shop.ledger.read(spark), "dispatched_at"),
        }
    )


def lost_offset_ranges(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Find the log offset ranges missing from the raw table."""
    return quality.find_missing_offset_ranges(Shop.of(source).raw.read(spark))


def arrival_delay_report(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Report event-to-broker and broker-to-lake latency by hour."""
    return quality.compute_arrival_delays(Shop.of(source).raw.read(spark))


def sender_clock_errors(
    spark: SparkSession,
    source: ShopSource,
    tolerance: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Detect sessions with clock skew, which can place their events in the wrong hourly bucket."""
    return quality.detect_clock_skew(Shop.of(source).raw.read(spark), tolerance)


def payload_schema_drift(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Profile the fields and JSON types in raw payloads to detect schema drift."""
    return quality.profile_payload_fields(Shop.of(source).raw.read(spark))


def event_quality_checks(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count the data quality defects that remain after cleaning."""
    shop = Shop.of(source)
    return quality.count_event_defects(
        shop.events.read(spark), shop.catalog.read(spark)
    )


def dedup_product_collisions(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Find collisions where distinct events are dropped because the deduplication key omits the product."""
    return quality.find_product_collisions(Shop.of(source).raw.read(spark))


def approx_heavy_ids(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Find approximate heavy hitters in the feed, such as shared accounts, stuck sessions and popular products."""
    return sketches.find_heavy_hitters(Shop.of(source).events.read(spark))
