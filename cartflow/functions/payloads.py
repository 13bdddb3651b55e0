"""Parsing and serialization for the wire format: one UTF-8 JSON object per event."""

from __future__ import annotations

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartflow.schemas import EVENT

# Maps each event column to its JSON field name.
PAYLOAD_FIELDS = {name: name for name in EVENT.names} | {"event_timestamp": "timestamp"}

_READ_OPTIONS = {"allowSingleQuotes": "false"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

# Randomly generated per process so that it cannot collide with a field name in a payload.
_ENVELOPE_KEY = f"body_{token_hex(12)}"

_JSON_STRING = r'(?s)"(?:[^"\\]++|\\.)*+"?'
_DATE = r"(?:\d{4}|[+-]\d{4,6})-\d\d-\d\d"
_FULL_TIMESTAMP = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_SHORT_TIMESTAMP = rf"\A({_DATE})(?:[T ](\d\d:\d\d)(?::(\d\d(?:[.,]\d+)?))?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
_EPOCH_SECONDS = r"\A-?\d{1,13}\z"
_MAX_EPOCH_SECONDS = 2**63 // 10**6


def payload_text() -> Column:
    """Decode a log record's value as UTF-8, replacing invalid byte sequences with U+FFFD."""
    return F.make_valid_utf8(F.col("record_value").cast("string"))


def parse_with_envelope(payload: Column, schema: str) -> Column:
    """Parse a payload with ``schema`` inside a validation envelope. Use ``unwrap_envelope`` to extract the result.

    On its own, ``from_json`` ignores trailing text and can't distinguish ``{}`` from malformed input. The payload is
    therefore parsed as the first entry of a map whose second entry is a sentinel. A payload that injects entries or
    closes the map early displaces the sentinel.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_ENVELOPE_KEY}":{{"":'),
        payload,
        F.lit(f',"{_ENVELOPE_KEY}":null}}}}'),
    )
    return F.from_json(
        wrapped, f"{_ENVELOPE_KEY} map<string, {schema}>", _READ_OPTIONS
    )[_ENVELOPE_KEY]


def unwrap_envelope(envelope: Column | str) -> Column:
    """Return the parsed payload if it is exactly one complete JSON value of the expected type, otherwise null."""
    return F.when(
        F.get(F.map_keys(envelope), 1) == _ENVELOPE_KEY,
        F.get(F.map_values(envelope), 0),
    )


def extract_json_strings(payload: Column | str) -> Column:
    """Extract and unescape all complete JSON string literals from arbitrary text, scanning left to right."""
    literals = F.regexp_extract_all(payload, F.lit(_JSON_STRING), 0)
    return F.array_compact(
        F.transform(literals, lambda text: F.get_json_object(text, "$"))
    )


def payload_schema(columns: Sequence[str]) -> str:
    """Build the DDL schema for the given event columns. The timestamp stays a string for ``event_time`` to parse."""
    types = {field.name: field.dataType.simpleString() for field in EVENT} | {
        "event_timestamp": "string"
    }
    return (
        "struct<"
        + ",".join(f"{PAYLOAD_FIELDS[name]}:{types[name]}" for name in columns)
        + ">"
    )


def _parse_field_as(payload: Column, field_name: str, data_type: str) -> Column:
    """Re-parse one field as another type, to disambiguate rare values whose JSON type matters."""
    return F.from_json(payload, f"{field_name} {data_type}", _READ_OPTIONS)[field_name]


def event_time(text: Column, payload: Column) -> Column:
    """Parse the timestamp field as ISO-8601 (UTC unless it has an offset) or epoch seconds.

    Spark's built-in parser would also accept a time-only string and resolve it against the current date, making
    rebuilds non-deterministic.
    """

    def extract(group: int, default: str) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, _SHORT_TIMESTAMP, group), F.lit("")),
            F.lit(default),
        )

    seconds = F.translate(extract(3, "00"), ",", ".")
    normalized = F.concat(
        extract(1, ""),
        F.lit("T"),
        extract(2, "00:00"),
        F.lit(":"),
        seconds,
        extract(4, "Z"),
    )
    is_epoch = text.rlike(_EPOCH_SECONDS) & (
        F.abs(text.try_cast("long")) <= _MAX_EPOCH_SECONDS
    )
    # Fast path: detect the most common producer format without a regex.
    is_canonical = (
        text.startswith("20")
        & (F.substring(text, 20, 1) == ".")
        & (F.substring(text, 27, 7) == "+00:00")
    )
    return (
        F.when(
            is_canonical | text.rlike(_FULL_TIMESTAMP), text.try_cast("timestamp_ltz")
        )
        .when(
            is_epoch, F.timestamp_seconds(_parse_field_as(payload, "timestamp", "long"))
        )
        .when(text.rlike(_SHORT_TIMESTAMP), normalized.try_cast("timestamp_ltz"))
    )


def event_price(number: Column, payload: Column) -> Column:
    """Return the parsed price, or null for strings such as "+INF" that Spark would coerce to infinity."""
    is_inf_string = F.abs(number).eqNullSafe(float("inf")) & _parse_field_as(
        payload, "price", "string"
    ).rlike(r"\A\+|INF")
    return F.when(is_inf_string, None).otherwise(number)


def encode_event() -> Column:
    """Serialize the nine event columns to JSON, preserving null fields and microsecond precision."""
    return F.to_json(
        F.struct(*(F.col(name).alias(field) for name, field in PAYLOAD_FIELDS.items())),
        _WRITE_OPTIONS,
    )
