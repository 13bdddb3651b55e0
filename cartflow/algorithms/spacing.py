"""Throttle rows per key so that the selected rows are a minimum interval apart.

The first row is selected, then the first row at least that interval later, and so on. Each selection depends on the
previous one, so no window function can express it. Small groups are scanned sequentially. In large groups, each
row points to the next eligible row, and the chain from the first row is resolved by pointer jumping.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.asof import join_last, join_next
from cartflow.algorithms.joins import skew_safe_join
from cartflow.functions.times import to_micros, micros_between, shift_time
from cartflow.sources.scratch import materialize


def throttle_by_key(
    df: DataFrame,
    key_col: str,
    time_col: str,
    item_col: str,
    min_gap: timedelta,
    max_sequential_rows: int = 10_000,
) -> DataFrame:
    """Return the key, time and item columns plus ``chosen``, the latest selected item at or before each row.

    ``item_col`` must be unique within a key and breaks timestamp ties. All three columns must be non-null. Groups
    larger than ``max_sequential_rows`` are never collected into a single task.
    """
    if min_gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    df = df.select(
        F.col(key_col).alias("key"),
        F.col(time_col).alias("time"),
        F.col(item_col).alias("item"),
    )
    hot_keys = materialize(
        df.groupBy("key")
        .count()
        .filter(F.col("count") > max_sequential_rows)
        .select("key")
    )
    if hot_keys.isEmpty():
        throttled = _throttle_sequentially(df, min_gap)
    else:
        small_groups, large_groups = (
            skew_safe_join(df, hot_keys, ["key"], how) for how in ("anti", "semi")
        )
        throttled = _throttle_sequentially(small_groups, min_gap).unionByName(
            _throttle_by_pointer_jumping(large_groups, min_gap)
        )
    return throttled.select("key", "time", "item", "chosen").toDF(
        key_col, time_col, item_col, "chosen"
    )


def _throttle_sequentially(df: DataFrame, min_gap: timedelta) -> DataFrame:
    def append_if_eligible(acc: Column, row: Column) -> Column:
        gap_elapsed = micros_between(
            F.element_at(acc, -1)["time"], row["time"]
        ) >= to_micros(min_gap)
        return F.when(gap_elapsed, F.concat(acc, F.array(row))).otherwise(acc)

    def with_selected_item(row: Column) -> Column:
        return row.withField(
            "chosen",
            F.array_max(F.filter("chain", lambda selected: selected <= row))["item"],
        )

    groups = df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("time", "item"))).alias("rows")
    )
    # Exploding a one-element array stops the optimizer from inlining the aggregate into the per-row transform below.
    groups_with_chain = groups.withColumn(
        "chain",
        F.explode(
            F.array(F.aggregate("rows", F.slice("rows", 1, 1), append_if_eligible))
        ),
    )
    return groups_with_chain.select(
        "key", F.inline(F.transform("rows", with_selected_item))
    )


def _throttle_by_pointer_jumping(df: DataFrame, min_gap: timedelta) -> DataFrame:
    candidates = materialize(
        df.groupBy("key", "time").agg(F.min("item").alias("chosen"))
    )
    cooldowns = candidates.select(
        "key", "time", shift_time("time", min_gap).alias("free_at")
    )
    targets = candidates.select("key", F.col("time").alias("target"))
    pointers = join_next(
        cooldowns, targets, ["key"], "free_at", "target", same_instant=True
    )
    pointers = materialize(pointers.drop("free_at").dropna())

    # After n iterations, the chain holds the first 2**n selected rows and each pointer spans 2**n steps.
    chain = candidates.groupBy("key").agg(F.min("time").alias("time"))
    while not pointers.isEmpty():
        chain = materialize(
            chain.union(chain.join(pointers, ["key", "time"]).select("key", "target"))
        )
        first_hops = pointers.withColumnRenamed("target", "via")
        pointers = materialize(
            skew_safe_join(
                first_hops,
                pointers.withColumnRenamed("time", "via"),
                ["key", "via"],
                "inner",
            ).drop("via")
        )

    selected = candidates.join(chain, ["key", "time"], "semi").withColumnRenamed(
        "time", "chosen_at"
    )
    return join_last(
        df, selected, ["key"], "time", "chosen_at", same_instant=True
    ).drop("chosen_at")
