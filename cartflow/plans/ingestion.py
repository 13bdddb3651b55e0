"""Ingestion plans: event landing, cleaning and raw table maintenance."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.algorithms.joins import null_safe_anti_join
from cartflow.jobs.cleaning import (
    merge_new_events,
    quarantine_rejects,
    rebuild_clean_table,
)
from cartflow.jobs.maintenance import backfill_raw, replay_events, replay_repaired
from cartflow.operators import cleaning
from cartflow.operators.landing import to_raw
from cartflow.schemas import EVENT, POSITION_KEY
from cartflow.sources.shop import Shop, ShopSource
from cartflow.streaming.landing import land_stream
from cartflow.streaming.runner import DRAIN


def land_event_stream(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Ingest every event log record, unmodified, into a raw table partitioned by ingestion date."""
    sandbox = Shop.sandbox(spark, "land")
    land_stream(
        spark, Shop.of(source).log, sandbox.raw, sandbox.checkpoint("land"), DRAIN
    ).awaitTermination()
    return sandbox.raw.read_or_empty(spark)


def backfill_raw_from_topic(
    spark: SparkSession,
    source: ShopSource,
    now: datetime = datetime(2025, 4, 24, 6, tzinfo=UTC),
) -> DataFrame:
    """Return the log records backfilled into the raw table. The backfill runs twice to exercise idempotency."""
    shop = Shop.of(source)
    raw_table = Shop.sandbox(spark, "backfill").raw
    raw_table.replace(shop.raw.read(spark))
    for _ in range(2):
        backfill_raw(spark, shop.log, raw_table, now)
    ingested_now = F.col("ingestion_timestamp") == F.lit(now)
    return null_safe_anti_join(
        raw_table.read(spark).filter(ingested_now),
        shop.raw.read(spark).filter(ingested_now),
        POSITION_KEY,
    )


def replay_events_to_topic(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Replay the stored events into a new log and return each payload with its parsed fields."""
    event_log = Shop.sandbox(spark, "replay").log
    replay_events(spark, Shop.of(source).events, event_log)
    return cleaning.parse_events(to_raw(event_log.read(spark))).select(
        *EVENT.names, F.col("raw_event").alias("payload")
    )


def parse_raw_events(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Parse each raw record into nine typed columns, with nulls for unparseable values."""
    return cleaning.parse_events(Shop.of(source).raw.read(spark)).select(
        *POSITION_KEY, *EVENT.names
    )


def cleaning_audit(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count the raw rows dropped by the null-key filter and by deduplication."""
    return cleaning.audit_cleaning(Shop.of(source).raw.read(spark))


def rebuild_clean_events(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Rebuild the clean table from the raw table and return the result."""
    clean_table = Shop.sandbox(spark, "clean").events
    rebuild_clean_table(spark, Shop.of(source).raw, clean_table)
    return clean_table.read(spark)


def merge_new_clean_events(
    spark: SparkSession,
    source: ShopSource,
    now: datetime = datetime(2025, 4, 19, 6, tzinfo=UTC),
) -> DataFrame:
    """Merge new events from the raw table into a copy of the clean table and return the result."""
    shop = Shop.of(source)
    clean_table = Shop.sandbox(spark, "merge").events
    clean_table.replace(shop.events.read(spark))
    merge_new_events(shop.raw.read(spark), clean_table, now)
    return clean_table.read(spark)


def quarantine_rejected_records(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Quarantine the raw records that fail cleaning and return them with their rejection reasons."""
    quarantine_table = Shop.sandbox(spark, "quarantine").quarantine
    quarantine_rejects(spark, Shop.of(source).raw, quarantine_table)
    return quarantine_table.read(spark)


def replay_repaired_records(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Repair rejected records where possible, replay them into a new log and return the parsed events."""
    shop = Shop.of(source)
    sandbox = Shop.sandbox(spark, "repair")
    quarantine_rejects(spark, shop.raw, sandbox.quarantine)
    replay_repaired(spark, sandbox.quarantine, shop.events, sandbox.log)
    return cleaning.parse_events(to_raw(sandbox.log.read(spark))).select(*EVENT.names)
