"""Cleaning stage: parse, validate and deduplicate raw records into the clean table."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartflow.operators.cleaning import (
    clean_events,
    deduplicate_with_counts,
    has_keys,
    parse_events,
    rejected_records,
    drop_missing_keys,
    stamp_processed,
)
from cartflow.schemas import CART_KEY
from cartflow.sources.tables import CleanTable, QuarantineTable, RawTable

log = logging.getLogger(__name__)


def rebuild_clean_table(
    spark: SparkSession, raw: RawTable, clean: CleanTable, now: datetime | None = None
) -> dict[str, int]:
    """Rebuild the clean table from the full raw table, and return the row count after each step.

    Counts are collected as observed metrics in the write tasks, so the raw table is scanned and parsed only once, and
    rows recomputed after an executor failure aren't double-counted.
    """
    observation = Observation()
    copies = F.col("copies")
    events_df = deduplicate_with_counts(parse_events(raw.read(spark))).observe(
        observation,
        F.zeroifnull(F.sum(copies)).alias("rows_read"),
        F.zeroifnull(F.sum(copies)).alias("rows_parsed"),
        F.zeroifnull(F.sum(F.when(has_keys(), copies))).alias("rows_with_keys"),
        F.count_if(has_keys()).alias("rows_after_dedup"),
    )
    clean.replace(stamp_processed(drop_missing_keys(events_df), now))
    metrics = observation.get
    log.info("rebuilt %s: %s", clean.location, metrics)
    return metrics


def merge_new_events(
    raw_df: DataFrame, clean: CleanTable, now: datetime | None = None
) -> None:
    """Clean ``raw_df`` and insert the events not yet in the table, however late. Existing events are not updated."""
    new_events_df = clean.missing(clean_events(raw_df))
    # Range partitioning confines outlier and null timestamps to the first and last files, so later merges skip the rest.
    clean.append(
        stamp_processed(
            new_events_df.repartitionByRange("event_timestamp", *CART_KEY), now
        )
    )


def quarantine_rejects(
    spark: SparkSession, raw: RawTable, quarantine: QuarantineTable
) -> None:
    """Overwrite the quarantine table with the raw records rejected by cleaning, so that producers can be fixed."""
    quarantine.replace(rejected_records(raw.read(spark)).hint("rebalance"))
