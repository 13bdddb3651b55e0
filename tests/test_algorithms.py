"""Test the distributed algorithms against brute-force implementations on skewed data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartflow.algorithms.absorption import compute_absorption_probabilities
from cartflow.algorithms.asof import join_last, join_next
from cartflow.algorithms.components import connect_group_members
from cartflow.algorithms.itemsets import find_frequent_itemsets
from cartflow.algorithms.joins import (
    broadcast_if_small,
    covering_ranges,
    skew_safe_join,
    unseen,
)
from cartflow.algorithms.ordered import (
    SLICE,
    following,
    group_sum,
    previous,
    row_number,
    running_sum,
    with_window_measures,
    with_slices,
)
from cartflow.algorithms.percentiles import exact_percentiles
from cartflow.algorithms.spacing import throttle_by_key
from cartflow.algorithms.trailing import TrailingAggregate, with_trailing_aggregates
from cartflow.session import configured
from tests.support import at, values

KEYS = ["hot", "hot", "hot", "", "a", "b", None]


def test_window_measures_match_brute_force(spark):
    rng = Random(1)
    # Non-null marks are sparse so that the nearest one is often several slices away.
    rows = [
        (n, rng.choice(KEYS), rng.randint(-5, 5), n if n % 97 == 0 else None)
        for n in range(900)
    ]
    result_df = with_window_measures(
        spark.createDataFrame(rows, "turn int, key string, weight int, mark int"),
        ["key"],
        ["turn"],
        place=row_number(),
        so_far=running_sum(F.col("weight")),
        total=group_sum(F.col("weight")),
        before=previous(F.col("mark")),
        after=following(F.col("mark")),
    )

    def compute_expected(turn, key):
        group = [row for row in rows if row[1] == key]
        prefix_weights = [
            weight for other_turn, _, weight, _ in group if other_turn <= turn
        ]
        marks = [row[3] for row in group if row[3] is not None]
        before = [mark for mark in marks if mark < turn]
        after = [mark for mark in marks if mark > turn]
        total = sum(row[2] for row in group)
        return (
            len(prefix_weights),
            sum(prefix_weights),
            total,
            max(before, default=None),
            min(after, default=None),
        )

    assert values(result_df) == [(*row, *compute_expected(*row[:2])) for row in rows]


def test_global_window_orders_nulls_first_and_nan_last(spark):
    numbers = [None, -math.inf, *map(float, range(200)), math.inf, math.nan]
    df = spark.createDataFrame(
        list(enumerate(numbers, 1)), "expected long, number double"
    )
    assert with_window_measures(df, [], ["number"], place=row_number()).filter(
        "place = expected"
    ).count() == len(numbers)


def test_hot_key_is_split_into_small_ordered_slices(spark):
    df = spark.range(300_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000)
    )
    slices_df = (
        with_slices(df, ["key"], ["id"])
        .groupBy("key", SLICE)
        .agg(F.min("id"), F.max("id"), F.count("*"))
    )
    hot_slices = values(slices_df.filter("key = -1"))
    assert max(size for *_, size in hot_slices) < 300_000 / 8
    assert all(
        earlier[3] < later[2] for earlier, later in zip(hot_slices, hot_slices[1:])
    )
    assert slices_df.filter(f"key >= 0 and {SLICE} > 0").isEmpty()


@pytest.mark.parametrize("same_instant", [False, True])
@pytest.mark.parametrize(("join", "sign"), [(join_next, 1), (join_last, -1)])
def test_asof_join_finds_nearest_row_within_tolerance(spark, join, sign, same_instant):
    rng, tolerance = Random(2), timedelta(minutes=2)

    def generate_rows(count):
        return [
            (n, rng.choice(KEYS), rng.choice([None, *map(at, range(40))]))
            for n in range(count)
        ]

    left_rows = generate_rows(250)
    right_rows = generate_rows(80)

    def find_nearest(key, time):
        candidates = [
            (n, ts)
            for n, right_key, ts in right_rows
            if key is not None and right_key == key and ts and time
        ]
        gaps = [
            (sign * (ts - time), n, ts)
            for n, ts in candidates
            if same_instant or ts != time
        ]
        return min(
            (gap for gap in gaps if timedelta(0) <= gap[0] <= tolerance),
            default=(None,) * 3,
        )[1:]

    left_df = spark.createDataFrame(left_rows, "id int, key string, time timestamp")
    right_df = spark.createDataFrame(
        right_rows * 2, "other int, key string, seen timestamp"
    )
    result_df = join(
        left_df, right_df, ["key"], "time", "seen", tolerance, same_instant
    )
    assert values(result_df) == [(*row, *find_nearest(*row[1:])) for row in left_rows]


def test_exact_percentiles_use_nearest_rank(spark):
    rng = Random(3)
    rows = [("hot", rng.randrange(300)) for _ in range(1000)] + [
        ("one", 7),
        ("two", 1),
        ("two", 2),
        ("none", None),
    ]
    counts_df = (
        spark.createDataFrame(rows, "key string, value int")
        .groupBy("key", "value")
        .count()
    )
    hot_values = sorted(value for key, value in rows if key == "hot")
    result_df = exact_percentiles(
        counts_df, ["key"], "value", "count", {"median": 50, "p95": 95}
    )
    assert values(result_df) == [
        ("hot", hot_values[499], hot_values[949]),
        ("one", 7, 7),
        ("two", 1, 2),
    ]


def test_trailing_aggregates_skip_missing_periods(spark):
    periods = [-9, -8, -1, 0, 1, 5, 6, 7, 8, 13, 40]
    series_df = spark.createDataFrame([(period,) for period in periods], "period long")
    result_df = with_trailing_aggregates(
        series_df,
        F.col("period"),
        week=TrailingAggregate(F.count("*"), 7),
        before=TrailingAggregate(F.count("*"), 7, 1),
    )

    def count_between(low, high):
        return sum(low <= period <= high for period in periods)

    assert values(result_df) == [
        (now, count_between(now - 6, now), count_between(now - 7, now - 1))
        for now in periods
    ]


def test_connected_components_span_long_chains_and_hubs(spark):
    rng = Random(4)
    chain = rng.sample(range(100, 140), 40)
    rows = [(f"link{n}", member) for n in range(39) for member in chain[n : n + 2]]
    rows += [("hub", member) for member in range(200, 300)] + [
        ("alone", 1),
        ("pair", 2),
        ("pair", 3),
        ("pair", 3),
    ]
    result_df = connect_group_members(
        spark.createDataFrame(rows, "club string, member int"), "club", "member"
    )
    assert values(result_df) == [
        (3, 2),
        *((n, 100) for n in range(101, 140)),
        *((n, 200) for n in range(201, 300)),
    ]


@pytest.mark.parametrize(
    "walk_up_to", [10_000, 60], ids=["walking", "pointer-doubling"]
)
def test_throttle_by_key_matches_greedy_scan(spark, walk_up_to):
    rng, min_gap = Random(5), timedelta(minutes=10)
    rows = sorted(
        (rng.choice(KEYS[:-1]), at(rng.randrange(140)), f"i{n:03}") for n in range(200)
    )
    expected, last_accepted = [], {}
    for key, time, item in rows:
        if key not in last_accepted or time - last_accepted[key][0] >= min_gap:
            last_accepted[key] = time, item
        expected.append((key, time, item, last_accepted[key][1]))
    df = spark.createDataFrame(rows, "owner string, seen timestamp, name string")
    assert (
        values(throttle_by_key(df, "owner", "seen", "name", min_gap, walk_up_to))
        == expected
    )


@pytest.mark.parametrize("needed", [1, 4, 70])
def test_frequent_itemsets_match_brute_force(spark, needed):
    rng = Random(10)
    baskets = [
        sorted(rng.sample(["", *"abcdefg"], rng.choice([0, 1, 2, 3, 4, 4])))
        for _ in range(600)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 5)
        for subset in combinations(basket, size)
    )
    result_df = find_frequent_itemsets(
        spark.createDataFrame(enumerate(baskets), "id long, items array<string>"),
        needed,
    )
    assert values(result_df) == sorted(
        (list(subset), count) for subset, count in counts.items() if count >= needed
    )


def _solve_success_probabilities(transitions):
    states = sorted({state for state, *_ in transitions})
    coefficients = np.zeros((len(states), len(states)))
    success_counts = defaultdict(float)
    for state, target, succeeds, count in transitions:
        coefficients[states.index(state), states.index(state)] += count
        if target is not None:
            coefficients[states.index(state), states.index(target)] -= count
        success_counts[state] += count * succeeds
    return dict(
        zip(
            states,
            np.linalg.solve(coefficients, [success_counts[state] for state in states]),
        )
    )


def _collect_success_probabilities(spark, transitions):
    transitions_df = spark.createDataFrame(
        transitions, "state string, target string, succeeds boolean, count long"
    )
    return dict(
        values(compute_absorption_probabilities(transitions_df), "state", "chance")
    )


def test_absorption_converges_when_cycle_repeats_for_million_steps(spark):
    transitions = [
        ("a", "b", False, 10**6),
        ("b", "a", False, 10**6),
        ("a", "c0", False, 1),
        ("b", None, False, 2),
    ]
    transitions += [(f"c{n}", f"c{n + 1}", False, 1) for n in range(300)] + [
        ("c300", None, True, 1)
    ]
    transitions += [
        ("lost", "doomed", False, 5),
        ("doomed", "lost", False, 5),
        ("doomed", None, False, 1),
    ]
    probabilities = _collect_success_probabilities(spark, transitions)
    assert probabilities == pytest.approx(
        _solve_success_probabilities(transitions), abs=1e-8
    )
    assert probabilities["lost"] == probabilities["doomed"] == 0


def test_absorption_converges_with_self_loops_and_branching(spark):
    rng = Random(6)
    transitions = [
        (f"s{n}", f"s{target}", False, 1)
        for n in range(12)
        for target in rng.sample(range(12), 3)
    ]
    transitions += [
        (f"s{n}", None, succeeds, rng.randint(200, 900))
        for n in range(12)
        for succeeds in (True, False)
    ]
    assert _collect_success_probabilities(spark, transitions) == pytest.approx(
        _solve_success_probabilities(transitions), abs=1e-9
    )


def test_absorption_converges_with_bot_cycle(spark):
    transitions = [
        (f"loop{n}", f"loop{(n + 1) % 4}", False, 10**5) for n in range(4)
    ] + [("loop0", "s0", False, 1)]
    transitions += [
        (f"s{n}", None, succeeds, n + 1 + succeeds)
        for n in range(20)
        for succeeds in (True, False)
    ]
    assert _collect_success_probabilities(spark, transitions) == pytest.approx(
        _solve_success_probabilities(transitions), abs=1e-9
    )


def test_absorption_converges_when_bot_and_shoppers_share_states(spark):
    rng = Random(7)
    transitions = [
        (f"s{n}", f"s{(n + step) % 5}", False, 10**6)
        for n in range(5)
        for step in (1, 2)
    ]
    transitions += [
        (f"s{n}", f"s{target}", False, 2)
        for n in range(30)
        for target in rng.sample(range(5, 30), 2)
    ]
    transitions += [(f"s{n}", None, n % 3 == 0, 30) for n in range(30)] + [
        ("s9", "s0", False, 5)
    ]
    assert _collect_success_probabilities(spark, transitions) == pytest.approx(
        _solve_success_probabilities(transitions), abs=1e-8
    )
    assert _collect_success_probabilities(spark, []) == {}


def test_broadcasts_only_within_size_limit(spark):
    df = spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert broadcast_if_small(df, max_bytes=50_000) is df
    assert broadcast_if_small(df, max_bytes=500_000) is not df


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_safe_join_matches_plain_join_above_broadcast_limit(spark, how):
    rng = Random(9)
    keys = [rng.choice([*KEYS, f"rare{n}"]) for n in range(3_000)]
    df = spark.createDataFrame(zip(keys, range(3_000)), "key string, id int")
    lookup_keys = {"unused", *keys[::2]} - {"a"}
    lookup_df = spark.createDataFrame(
        [(key, f"name of {key}") for key in lookup_keys], "key string, name string"
    )
    assert values(skew_safe_join(df, lookup_df, ["key"], how, max_bytes=0)) == values(
        df.join(lookup_df, "key", how)
    )
    assert skew_safe_join(df.limit(0), lookup_df, ["key"], how, max_bytes=0).isEmpty()


def test_skew_safe_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(90_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = skew_safe_join(df, lookup_df, ["key"], "inner", max_bytes=0)
        partition_sizes = [
            size
            for (size,) in values(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 4


@pytest.mark.parametrize("max_bytes", [0, 10_000], ids=["shuffled", "broadcast"])
def test_unseen_treats_null_keys_as_equal(spark, max_bytes):
    batch_df = spark.createDataFrame(
        [("a", None), ("a", 1), ("b", None), (None, 2)], "name string, number int"
    )
    history_df = spark.createDataFrame(
        [("a", None), ("a", None), (None, 2), ("b", 0)], batch_df.schema
    )
    assert values(unseen(batch_df, history_df, batch_df.columns, max_bytes)) == [
        ("a", 1),
        ("b", None),
    ]


def test_covering_ranges_match_all_values_with_few_false_positives(spark):
    history_df = spark.createDataFrame(
        [(None,), *((at(days=day),) for day in range(1000))], "seen timestamp"
    )
    batch_times = [None, *(at(days=day) for day in [*range(0, 60, 2), 500, 999])]
    batch_df = spark.createDataFrame(
        [(time,) for time in batch_times], "seen timestamp"
    )
    matched_times = {
        time for (time,) in values(history_df.filter(covering_ranges(batch_df, "seen")))
    }
    assert set(batch_times) <= matched_times and len(matched_times) < 60
    assert history_df.filter(covering_ranges(batch_df.limit(0), "seen")).isEmpty()
