"""Data quality checks on the event feed: missing records, late arrivals, and what cleaning misses or drops."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.joins import skew_safe_join
from cartflow.algorithms.ordered import previous, with_window_measures
from cartflow.algorithms.percentiles import exact_percentiles
from cartflow.functions.funnel import FUNNEL_STEPS, has_timestamp, is_event_type
from cartflow.functions.money import is_finite
from cartflow.functions.payloads import PAYLOAD_FIELDS
from cartflow.functions.times import SECOND, hour_start, to_micros, micros_between
from cartflow.operators.cleaning import parse_payloads, parse_events, drop_missing_keys
from cartflow.schemas import CART_KEY, EVENT_KEY, POSITION_KEY
from cartflow.sources.scratch import materialize


def compute_table_stats(
    tables: Mapping[str, tuple[DataFrame, str | None]],
) -> DataFrame:
    """Compute row count and freshness for each named table, given its DataFrame and optional timestamp column."""
    table_stats = (
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (
                F.max(time_column) if time_column else F.lit(None).cast("timestamp")
            ).alias("latest_time"),
        )
        for name, (df, time_column) in tables.items()
    )
    return reduce(DataFrame.unionByName, table_stats)


def find_missing_offset_ranges(raw: DataFrame) -> DataFrame:
    """Find offset ranges that were never ingested, with the broker timestamps before and after each gap.

    Offsets are packed into 64-bit masks on the map side, so only one row per 64 records is shuffled.
    """
    bitmasks = raw.groupBy(
        "record_partition", F.col("record_offset").bitwiseAND(~63).alias("base")
    ).agg(F.bit_or(F.expr("shiftleft(1L, int(record_offset & 63))")).alias("landed"))

    def make_range(first: Column | int, last: Column | int) -> Column:
        return F.struct(
            (F.col("base") + first).alias("first"), (F.col("base") + last).alias("last")
        )

    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.bit_get("landed", bit) == 1
    )
    mask_ranges = F.when(F.col("landed") == -1, F.array(make_range(0, 63))).otherwise(
        F.transform(set_bits, lambda bit: make_range(bit, bit))
    )
    ranges = bitmasks.select("record_partition", F.inline(mask_ranges))
    gaps = with_window_measures(
        ranges, ["record_partition"], ["first"], before=previous(F.col("last"))
    ).filter("first - before > 1")

    def get_timestamp_at(offset_column: str) -> Column:
        return F.min(
            F.when(
                F.col("record_offset") == F.col(offset_column), F.col("kafka_timestamp")
            )
        )

    gap_boundaries = materialize(
        gaps.withColumn("record_offset", F.explode(F.array("before", "first")))
    )
    timestamped_gaps = (
        skew_safe_join(
            raw.select(*POSITION_KEY, "kafka_timestamp"),
            gap_boundaries,
            POSITION_KEY,
            "inner",
        )
        .groupBy("record_partition", "before", "first")
        .agg(
            get_timestamp_at("before").alias("time_before"),
            get_timestamp_at("first").alias("time_after"),
        )
    )
    return timestamped_gaps.select(
        "record_partition",
        (F.col("before") + 1).alias("first_missing"),
        (F.col("first") - 1).alias("last_missing"),
        (F.col("first") - F.col("before") - 1).alias("missing"),
        "time_before",
        "time_after",
    )


def compute_arrival_delays(
    raw: DataFrame, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute event-to-broker and broker-to-ingestion latency in seconds, per hour of broker time."""
    delays = parse_events(raw, ["event_timestamp"]).select(
        hour_start("kafka_timestamp").alias("hour_start"),
        (
            micros_between("event_timestamp", "kafka_timestamp") / to_micros(SECOND)
        ).alias("delay"),
        (
            micros_between("kafka_timestamp", "ingestion_timestamp") / to_micros(SECOND)
        ).alias("landing"),
    )
    delay_counts = materialize(
        delays.groupBy("hour_start", "delay").agg(
            F.count("*").alias("n"), F.max("landing").alias("landing")
        )
    )

    def count_records(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    totals = delay_counts.groupBy("hour_start").agg(
        F.sum("n").alias("records"),
        count_records(F.col("delay").isNotNull()).alias("timed"),
        count_records(F.col("delay") > late_threshold.total_seconds()).alias("late"),
        F.max("landing").alias("max_landing_delay"),
    )
    percentiles = exact_percentiles(
        delay_counts,
        ["hour_start"],
        "delay",
        "n",
        {"median_delay": 50, "p95_delay": 95},
    )
    return totals.join(percentiles, "hour_start", "left").select(
        "hour_start",
        "records",
        "timed",
        "late",
        "median_delay",
        "p95_delay",
        "max_landing_delay",
    )


def detect_clock_skew(
    raw: DataFrame, tolerance: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find sessions whose client clock is off by more than ``tolerance``, which puts their events in the wrong hour.

    ``seconds_ahead`` comes from the record with the lowest event-to-broker delay, and is negative for a slow clock. A
    slow clock produces a steady delay, which distinguishes it from an offline device flushing its backlog at once.
    """
    delay = micros_between("event_timestamp", "kafka_timestamp")
    sessions = (
        parse_events(raw, [*CART_KEY, "event_timestamp"])
        .dropna(subset=[*CART_KEY, "event_timestamp"])
        .groupBy(*CART_KEY)
        .agg(
            F.count("*").alias("records"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.min(delay).alias("least_delay"),
            (F.max(delay) - F.min(delay)).alias("delay_spread"),
            micros_between(F.min("kafka_timestamp"), F.max("kafka_timestamp")).alias(
                "arrival_spread"
            ),
        )
    )
    min_delay = F.col("least_delay")
    is_fast = min_delay < -to_micros(tolerance)
    is_slow = (min_delay > to_micros(tolerance)) & (
        F.col("delay_spread") * 2 < F.col("arrival_spread")
    )
    seconds_ahead = (-min_delay / to_micros(SECOND)).alias("seconds_ahead")
    return sessions.filter(is_fast | is_slow).select(
        *CART_KEY, "records", "first_seen", seconds_ahead
    )


def _json_type(text: Column) -> Column:
    """Infer a JSON value's type from the first character of its text. Strings must be prefixed with ``s``."""
    types_by_prefix = {
        "s": "string",
        "t": "boolean",
        "f": "boolean",
        "{": "object",
        "[": "array",
    }
    type_matches = (
        F.when(text.startswith(prefix), type_name)
        for prefix, type_name in types_by_prefix.items()
    )
    return F.coalesce(*type_matches, F.when(text.isNull(), "null").otherwise("number"))


def profile_payload_fields(raw: DataFrame) -> DataFrame:
    """Profile top-level payload fields by JSON type: frequency, first and last seen, and whether cleaning reads them."""
    # Parsed as text, "12" and 12 are indistinguishable, so first prefix every string, including keys, with "s".
    prefixed = raw.withColumn(
        "raw_event", F.regexp_replace("raw_event", r'"((?:[^"\\]++|\\.)*+")', '"s$1')
    )

    def describe_field(entry: Column) -> Column:
        name = F.substr(entry["key"], F.lit(2))
        return F.struct(
            name.alias("member_name"), _json_type(entry["value"]).alias("json_type")
        )

    # Most payloads share a few schemas, so count by schema before exploding into fields.
    type_prefixes = F.transform_values(
        "body",
        lambda _, text: F.when(text < ":", "0").otherwise(F.substring(text, 1, 1)),
    )
    schema_counts = materialize(
        parse_payloads(prefixed, "map<string,string>")
        .filter(F.col("body").isNotNull())
        .groupBy(F.map_entries(type_prefixes).alias("shape"))
        .agg(
            F.count("*").alias("n"),
            F.min("kafka_timestamp").alias("since"),
            F.max("kafka_timestamp").alias("until"),
        )
    )
    return (
        schema_counts.select(
            F.inline(F.array_distinct(F.transform("shape", describe_field))),
            "n",
            "since",
            "until",
        )
        .groupBy("member_name", "json_type")
        .agg(
            F.sum("n").alias("records"),
            F.min("since").alias("first_seen"),
            F.max("until").alias("last_seen"),
        )
        .select(
            "member_name",
            "json_type",
            "records",
            (F.col("records") / schema_counts.agg(F.sum("n")).scalar()).alias("share"),
            "first_seen",
            "last_seen",
            F.col("member_name").isin(*PAYLOAD_FIELDS.values()).alias("in_schema"),
        )
    )


def count_event_defects(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the cleaned events failing each check that cleaning doesn't enforce. An event can fail several checks."""
    checks = {
        "empty_id": (F.col("user_id") == "") | (F.col("session_id") == ""),
        "unknown_type": ~is_event_type(*FUNNEL_STEPS),
        "no_time": ~has_timestamp(),
        "future_time": F.col("event_timestamp") > F.col("processed_at"),
        "bad_price": F.col("price").isNull()
        | ~is_finite("price")
        | (F.col("price") <= 0),
        "bad_quantity": F.col("quantity").isNull() | (F.col("quantity") < 1),
        "unlisted_product": F.col("listed").isNull(),
    }
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("events", *checks)]
    listed_products = catalog.select("product_id", F.lit(True).alias("listed"))
    totals = (
        skew_safe_join(
            events.drop("product_name", "category"), listed_products, ["product_id"]
        )
        .groupBy(*CART_KEY)
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .groupBy("session_id")
        .agg(*sums, F.when(F.count("*") > 1, F.sum("events")).alias("shared_session"))
        .agg(*sums, F.zeroifnull(F.sum("shared_session")).alias("shared_session"))
    )
    return totals.unpivot(
        "events", [*checks, "shared_session"], "check_name", "failed"
    ).select(
        "check_name",
        "failed",
        F.coalesce(F.try_divide("failed", "events"), F.lit(0.0)).alias("share"),
    )


def find_product_collisions(raw: DataFrame) -> DataFrame:
    """Find event keys shared by different products. Deduplication ignores the product, so it keeps only one."""
    events = drop_missing_keys(parse_events(raw, [*EVENT_KEY, "product_id"]))
    products_by_key = events.groupBy(*EVENT_KEY).agg(
        F.sort_array(F.collect_set("product_id")).alias("product_ids"),
        F.count("*").alias("records"),
    )
    return products_by_key.filter(F.size("product_ids") > 1)
