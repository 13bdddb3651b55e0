"""Recover quarantined events whose payloads are malformed but unambiguous."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.operators.cleaning import (
    deduplicate,
    parse_payloads,
    parse_events,
    drop_missing_keys,
)
from cartflow.schemas import EVENT

# Maps incorrect field names sent by producers to their canonical event columns.
FIELD_ALIASES = {"userId": "user_id", "sid": "session_id", "qty": "quantity"}


def repair_events(
    rejected: DataFrame, aliases: Mapping[str, str] = FIELD_ALIASES
) -> DataFrame:
    """Recover and deduplicate events from rejected records that are wrapped in an array or use aliased field names.

    Canonical field names take precedence over aliases. Truncated payloads are not repaired.
    """
    payloads = rejected.select("raw_event")
    is_array = F.col("raw_event").rlike(r"\A\s*\[")
    elements = F.explode(
        F.when(is_array, F.col("body")).otherwise(F.array("raw_event"))
    ).alias("raw_event")
    events = parse_events(parse_payloads(payloads, "array<string>").select(elements))

    alias_fields = ",".join(
        f"`{alias}`:{EVENT[name].dataType.simpleString()}"
        for alias, name in aliases.items()
    )
    repaired_columns = (
        F.coalesce(
            name, *(F.col("body")[alias] for alias in aliases if aliases[alias] == name)
        ).alias(name)
        for name in EVENT.names
    )
    return deduplicate(
        drop_missing_keys(
            parse_payloads(events, f"struct<{alias_fields}>").select(*repaired_columns)
        )
    )
