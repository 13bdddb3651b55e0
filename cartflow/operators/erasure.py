"""Find and filter out the rows of shoppers who requested erasure (right to be forgotten)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartflow.algorithms.joins import skew_safe_join, estimated_bytes
from cartflow.functions.payloads import extract_json_strings
from cartflow.operators.cleaning import parse_events
from cartflow.sources.scratch import materialize, materialize_with_metrics


def get_requested_ids(requests: DataFrame) -> DataFrame:
    """Materialize and return the distinct ``user_id`` values to erase. Null and empty IDs are ignored."""
    return materialize(
        requests.select("user_id").filter(F.col("user_id") != "").distinct()
    )


def holds_shoppers(rows: DataFrame, ids: DataFrame, size: int | None = None) -> bool:
    """Return whether ``without_shoppers`` would remove any row. Stops at the first match."""
    if "user_id" not in rows.columns:
        candidate_ids = F.when(
            F.isnull("user_id"), extract_json_strings("raw_event")
        ).otherwise(F.array("user_id"))
        rows = parse_events(rows, ["user_id"]).withColumn(
            "user_id", F.explode(candidate_ids)
        )
    return not skew_safe_join(rows, ids, ["user_id"], "semi", size=size).isEmpty()


def without_shoppers(
    rows: DataFrame,
    ids: DataFrame,
    size: int | None = None,
    report: Observation | None = None,
) -> DataFrame:
    """Remove rows matching ``ids`` (from ``get_requested_ids``) by ``user_id``, or ``raw_event`` if that column is absent.

    A payload with no parsable user ID (truncated, wrapped or with a misnamed field) matches any ID that it contains
    as a complete JSON string. ``size`` is the ``estimated_bytes`` of ``ids``, if known. The number of dropped rows is
    recorded as the ``removed`` metric of ``report`` when the result is written.
    """
    with_user_id = rows
    should_erase = F.isnotnull("_requested")
    if "user_id" not in rows.columns:
        with_user_id = _flag_id_mentions(rows, ids, size)
        should_erase = should_erase | F.isnotnull("_mentioned")
    flagged = skew_safe_join(
        with_user_id, ids.withColumn("_requested", F.lit(True)), ["user_id"], size=size
    )
    if report is not None:
        flagged = flagged.observe(report, F.count_if(should_erase).alias("removed"))
    return flagged.filter(~should_erase).select(*rows.columns)


def _flag_id_mentions(raw: DataFrame, ids: DataFrame, size: int | None) -> DataFrame:
    """Parse each payload's ``user_id``, and set ``_mentioned`` on payloads that have none but contain one of ``ids``."""
    parsed = parse_events(raw, ["user_id"]).withColumn(
        "digest", F.when(F.isnull("user_id"), F.sha2("raw_event", 256))
    )
    mentions = parsed.dropna(subset="digest").select(
        "digest", F.explode(extract_json_strings("raw_event")).alias("user_id")
    )
    digests = (
        skew_safe_join(mentions, ids, ["user_id"], "semi", size=size)
        .select("digest")
        .distinct()
    )
    matched_digests, metrics = materialize_with_metrics(
        digests, size=estimated_bytes(digests)
    )
    return skew_safe_join(
        parsed,
        matched_digests.withColumn("_mentioned", F.lit(True)),
        ["digest"],
        size=metrics["size"],
    )
