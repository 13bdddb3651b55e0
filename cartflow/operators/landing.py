"""Transformations for ingesting the event log into the raw table and encoding events for the log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.payloads import encode_event, payload_text
from cartflow.functions.times import run_timestamp, utc_date

RAW_LAYER = "bronze"


def to_raw(records: DataFrame) -> DataFrame:
    """Select each log record's offset, partition, unparsed payload text and broker timestamp."""
    return records.select(
        "record_offset",
        "record_partition",
        payload_text().alias("raw_event"),
        F.col("record_timestamp").alias("kafka_timestamp"),
    )


def with_ingestion_metadata(raw: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the ingestion timestamp, layer and ingestion date columns."""
    ingested_at = run_timestamp(now)
    return raw.withColumns(
        {
            "ingestion_timestamp": ingested_at,
            "layer": F.lit(RAW_LAYER),
            "ingestion_date": utc_date(ingested_at),
        }
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a binary ``record_value`` for publishing to the log."""
    return events.select(encode_event().cast("binary").alias("record_value"))
