"""Parse raw payloads into typed, deduplicated events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.payloads import (
    PAYLOAD_FIELDS,
    event_price,
    event_time,
    payload_schema,
    parse_with_envelope,
    unwrap_envelope,
)
from cartflow.functions.times import run_timestamp
from cartflow.schemas import EVENT, EVENT_KEY, POSITION_KEY

CLEAN_LAYER = "silver"
REQUIRED_KEYS = ("user_id", "session_id", "event_type")

_NON_KEY_COLUMNS = [name for name in EVENT.names if name not in EVENT_KEY]
_COLUMN_PARSERS = {"event_timestamp": event_time, "price": event_price}


def parse_payloads(raw: DataFrame, schema: str) -> DataFrame:
    """Parse ``raw_event`` with ``schema`` into ``body``, which is null unless the payload is one complete JSON object."""
    # Using explode makes Spark parse the payload once. A plain projection would be inlined into every later filter.
    parsed = raw.withColumn(
        "body", F.explode(F.array(parse_with_envelope(F.col("raw_event"), schema)))
    )
    return parsed.withColumn("body", unwrap_envelope("body"))


def parse_events(
    raw: DataFrame, columns: Sequence[str] = tuple(EVENT.names)
) -> DataFrame:
    """Extract the event ``columns`` from ``raw_event`` and add ``is_object``. Never drops or fails on a malformed row.

    Missing or wrongly typed fields are null. All fields are null if the payload isn't a complete JSON object.
    """

    def parse_column(name: str) -> Column:
        field = F.col("body")[PAYLOAD_FIELDS[name]]
        return (
            _COLUMN_PARSERS[name](field, F.col("raw_event"))
            if name in _COLUMN_PARSERS
            else field
        )

    return parse_payloads(raw, payload_schema(columns)).select(
        *raw.columns,
        *(parse_column(name).alias(name) for name in columns),
        F.col("body").isNotNull().alias("is_object"),
    )


def has_keys(keys: Sequence[str] = REQUIRED_KEYS) -> Column:
    """Return a condition that is true when all ``keys`` are non-null. Empty strings are accepted."""
    return reduce(and_, (F.col(name).isNotNull() for name in keys))


def drop_missing_keys(
    events: DataFrame, keys: Sequence[str] = REQUIRED_KEYS
) -> DataFrame:
    """Drop events with a null in any of ``keys``: by default the user ID, session ID and event type."""
    return events.filter(has_keys(keys))


def deduplicate(events: DataFrame, keys: Sequence[str] = tuple(EVENT_KEY)) -> DataFrame:
    """Keep the first event per key, ordered by its product columns with nulls last so the result is deterministic.

    Implemented as an aggregation, so it combines duplicates before the shuffle and also works on streams.
    """
    return deduplicate_with_counts(events, keys).drop("copies")


def deduplicate_with_counts(
    events: DataFrame, keys: Sequence[str] = tuple(EVENT_KEY)
) -> DataFrame:
    """Like ``deduplicate``, but also add ``copies``: the number of input rows for each key."""
    sort_key = F.struct(
        *(
            field
            for name in _NON_KEY_COLUMNS
            for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
        )
    )
    # Spark uses a sort-based aggregate here. With the timestamp first, most comparisons only compare two numbers.
    group_keys = sorted(keys, key=lambda name: name != "event_timestamp")
    deduplicated = events.groupBy(*group_keys).agg(
        F.min(sort_key).alias("survivor"), F.count("*").alias("copies")
    )
    columns = [*EVENT.names, *(name for name in keys if name not in EVENT.names)]
    return deduplicated.select(
        *(name if name in keys else f"survivor.{name}" for name in columns), "copies"
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Parse raw events, drop those with missing keys and deduplicate the rest."""
    return deduplicate(drop_missing_keys(parse_events(raw)))


def stamp_processed(events: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the ``layer`` and ``processed_at`` (run timestamp) metadata columns."""
    return events.withColumns(
        {"layer": F.lit(CLEAN_LAYER), "processed_at": run_timestamp(now)}
    )


def audit_cleaning(raw: DataFrame) -> DataFrame:
    """Return a one-row reconciliation of retained, null-key and duplicate row counts, computed in a single pass."""
    key_counts = parse_events(raw, EVENT_KEY).groupBy(*EVENT_KEY).count()
    counts = key_counts.agg(
        F.zeroifnull(F.sum("count")).alias("rows_read"),
        F.zeroifnull(F.sum("count")).alias("rows_parsed"),
        F.zeroifnull(F.sum(F.when(has_keys(), F.col("count")))).alias("rows_with_keys"),
        F.count_if(has_keys()).alias("rows_after_dedup"),
    )
    return counts.withColumns(
        {
            "dropped_null_keys": F.col("rows_parsed") - F.col("rows_with_keys"),
            "dropped_duplicates": F.col("rows_with_keys") - F.col("rows_after_dedup"),
        }
    )


def rejected_records(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail the required-key check, each with the first ``reason`` that applies."""
    reason = F.when(
        F.col("raw_event").isNull() | F.col("raw_event").rlike(r"\A[ \t\r\n]*\z"),
        "empty",
    )
    reason = reason.when(~F.col("is_object"), "not_an_object")
    for name in REQUIRED_KEYS:
        reason = reason.when(F.col(name).isNull(), f"no_{name}")
    return (
        parse_events(raw, REQUIRED_KEYS)
        .filter(~has_keys())
        .select(*POSITION_KEY, "raw_event", reason.alias("reason"))
    )
