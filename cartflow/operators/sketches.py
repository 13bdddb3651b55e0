"""Approximate dashboard metrics from fixed-size sketches, computed in a single scan with minimal shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.trailing import TrailingAggregate, with_trailing_aggregates
from cartflow.functions.funnel import ADD_TO_CART, is_abandoned, is_event_type
from cartflow.functions.money import is_finite
from cartflow.functions.times import utc_date, week_start
from cartflow.operators.hourly import event_hour
from cartflow.operators.sessions import aggregate_sessions

# 2**14 registers: at most 16 KB, and a standard error of 0.8%.
_REGISTER_BITS = 14
# Sketches are merged in this many groups first, so that no task has to merge one from every file.
_MERGE_GROUPS = 256


def _distinct_sketch(column: str, condition: Column | None = None) -> Column:
    """Aggregate an id column into a HyperLogLog sketch. Ids are hashed first because the sketch skips empty strings."""
    hashed = F.xxhash64(column)
    return F.hll_sketch_agg(
        hashed if condition is None else F.when(condition, hashed), _REGISTER_BITS
    )


def estimate_hourly_audience(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct sessions, shoppers and add-to-cart sessions by hour of day."""
    return events.groupBy(event_hour()).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_estimate(_distinct_sketch("session_id")).alias("sessions"),
        F.hll_sketch_estimate(_distinct_sketch("user_id")).alias("users"),
        F.hll_sketch_estimate(
            _distinct_sketch("session_id", is_event_type(ADD_TO_CART))
        ).alias("carting_sessions"),
    )


def daily_audience(events: DataFrame) -> DataFrame:
    """Return each day's abandoned cart count and a mergeable sketch of those carts' shoppers."""
    carts = aggregate_sessions(events).filter(
        is_abandoned() & F.isnotnull("last_event_time")
    )
    return carts.groupBy(utc_date("last_event_time").alias("abandoned_date")).agg(
        F.count("*").alias("carts"), _distinct_sketch("user_id").alias("users_sketch")
    )


def estimate_rolling_audience(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct abandoners over trailing windows for each date, using only ``daily_audience`` output."""
    windows = {
        f"users_{days}d": TrailingAggregate(F.hll_union_agg("users_sketch"), days)
        for days in window_days
    }
    merged = with_trailing_aggregates(
        daily_sketches, F.unix_date("abandoned_date"), **windows
    )
    return merged.select(
        "abandoned_date",
        "carts",
        *(F.hll_sketch_estimate(name).alias(name) for name in windows),
    )


def estimate_weekly_value_percentiles(
    carts: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate cart value percentiles per week, with a relative rank error of at most ``rank_error``."""
    values = F.percentile_approx(
        "cart_value", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    weekly_stats = (
        carts.filter(is_finite("cart_value"))
        .groupBy(week_start("abandoned_at").alias("week_start"))
        .agg(
            F.count("*").alias("carts"),
            F.lit(list(percentiles)).alias("pct"),
            values.alias("cart_value"),
        )
    )
    exploded = weekly_stats.select(
        "week_start", "carts", F.inline(F.arrays_zip("pct", "cart_value"))
    )
    return exploded.select("week_start", "pct", "carts", "cart_value")


def find_heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "session_id", "product_id"),
    min_share: float = 0.003,
    max_error: float = 0.0005,
) -> DataFrame:
    """Return the ids whose estimated share of all rows is at least ``min_share``, accurate to within ``max_error``."""
    # A frequent-items sketch with m counters has an error bound of 3.5 / m of its row count.
    num_counters = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    partial_sketches = events.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("total_rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", F.col(name), F.lit(num_counters)
            ).alias(name)
            for name in columns
        ),
    )

    def estimate_top_k(name: str) -> Column:
        merged = F.call_function(
            "approx_top_k_combine", F.col(name), F.lit(num_counters)
        )
        return F.call_function("approx_top_k_estimate", merged, F.lit(top_k)).alias(
            name
        )

    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    estimates = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("total_rows").alias("total_rows"), *map(estimate_top_k, columns)
    )
    candidates = estimates.unpivot(
        "total_rows", list(columns), "id_column", "ids"
    ).select("*", F.inline("ids"))
    return candidates.filter(
        F.isnotnull("item") & (F.col("count") >= F.col("total_rows") * min_share)
    ).select(
        "id_column",
        F.col("item").alias("id_value"),
        F.col("count").alias("estimated_rows"),
        "total_rows",
    )
