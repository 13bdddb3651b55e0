"""Test analytics code paths that only outlier sessions reach, and results that can't be expressed in SQL."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from cartflow import schemas
from cartflow.functions.funnel import FUNNEL_STEPS
from cartflow.operators.baskets import find_abandoned_itemsets, find_product_pairs
from cartflow.operators.journeys import detect_automated_sessions, get_top_paths
from cartflow.operators.trends import compute_weekday_hour_outcomes
from cartflow.plans import journeys, journeys_sql
from cartflow.sources.shop import Shop
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    frame,
    collect_rows,
    run_sql,
    values,
)


def make_add_to_cart_df(spark, baskets):
    rows = (
        make_event(f"s{basket_id}", "add_to_cart", at(position), product_id=product)
        for basket_id, basket in enumerate(baskets)
        for position, product in enumerate(basket)
    )
    return frame(spark, schemas.CLEAN_EVENT, rows)


@pytest.mark.parametrize("set_aside", [3, 1000])
def test_pair_counts_are_exact_with_large_baskets(spark, set_aside):
    rng = Random(7)
    products = [f"p{n:03}" for n in range(120)]
    sizes = [120, 100, 90, 70, 50, 40, 33, *(rng.randint(1, 6) for _ in range(150))]
    baskets = [sorted(rng.sample(products, size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    result_df = find_product_pairs(
        make_add_to_cart_df(spark, baskets), set_aside=set_aside
    )
    expected = sorted(
        (*pair, count, count) for pair, count in counts.items() if count >= 3
    )
    assert (
        values(result_df, "product_a", "product_b", "baskets", "abandoned_baskets")
        == expected
    )


def test_full_catalog_basket_avoids_pair_explosion(spark):
    # Enumerating this basket's pairs would produce over a billion rows.
    events_df = make_add_to_cart_df(
        spark, [[f"p{n}" for n in range(50_000)], ["p1", "p2"], ["p1", "p2"]]
    )
    assert values(
        find_product_pairs(events_df), "product_a", "product_b", "baskets"
    ) == [("p1", "p2", 3)]
    assert values(find_abandoned_itemsets(events_df), "product_ids", "baskets") == [
        (["p1", "p2"], 3)
    ]


def test_itemsets_handle_basket_with_thousands_of_frequent_products(spark):
    products = [f"p{n:04}" for n in range(4_000)]
    pairs = [products[n : n + 2] for n in range(0, 4_000, 2)]
    result_df = find_abandoned_itemsets(
        make_add_to_cart_df(spark, [products, *pairs, *pairs])
    )
    assert values(result_df, "product_ids", "baskets") == [(pair, 3) for pair in pairs]


def test_itemset_min_support_is_exact_and_inclusive(spark):
    events_df = make_add_to_cart_df(
        spark, [["a", "b"]] * 7 + [["c", "d"]] * 6 + [["e"]] * 87
    )
    assert values(find_abandoned_itemsets(events_df, min_share=0.07)) == [
        (["a", "b"], 2, 7, 0.07)
    ]


def test_top_paths_ranking_includes_long_paths(spark, awkward_shop):
    result_df = get_top_paths(Shop(awkward_shop).events.read(spark), long_path=2)
    assert_same_rows(
        collect_rows(result_df),
        run_sql(awkward_shop, journeys_sql.TOP_PATHS).to_pylist(),
    )


def test_bot_detection_window_end_is_exclusive(spark):
    rows = [
        make_event("fast", "page_view", at(seconds=second))
        for second in (0, 30, 59.999999)
    ]
    rows += [
        make_event("slow", "page_view", at(seconds=second)) for second in (0, 30, 60)
    ]
    result_df = detect_automated_sessions(
        frame(spark, schemas.CLEAN_EVENT, rows), min_events=3
    )
    assert values(result_df, "session_id", "peak_events", "peak_from") == [
        ("fast", 3, at(0))
    ]


def test_local_hours_follow_daylight_saving(spark):
    # Berlin skips from 02:00 to 03:00 at 01:00 UTC on Sunday 30 March 2025.
    dst_start = at(days=27, hours=-9)
    rows = [
        make_event("before", "add_to_cart", dst_start.replace(hour=0, minute=59)),
        make_event("after", "add_to_cart", dst_start),
    ]
    result_df = compute_weekday_hour_outcomes(
        frame(spark, schemas.CLEAN_EVENT, rows), "Europe/Berlin"
    )
    assert values(result_df.filter("carts > 0"), "local_weekday", "local_hour") == [
        (7, 1),
        (7, 3),
    ]


def test_purchase_probabilities_match_markov_chain_solution(spark, awkward_shop):
    sessions = defaultdict(list)
    for row in generate_edge_case_tables()["cart_events"]:
        event_type = row["event_type"]
        time = row["event_timestamp"]
        if time and (
            event_type == FUNNEL_STEPS[-1]
            or event_type in FUNNEL_STEPS
            and row["product_id"] is not None
        ):
            sessions[row["session_id"], row["user_id"]].append(
                (time, FUNNEL_STEPS.index(event_type), (event_type, row["product_id"]))
            )
    transitions = []
    for steps in sessions.values():
        path = [state for *_, state in sorted(steps)]
        transitions += [
            (state, target)
            for state, target in zip(path, [*path[1:], None])
            if state[0] != FUNNEL_STEPS[-1]
        ]

    counts = Counter(state for state, _ in transitions)
    state_index = {state: i for i, state in enumerate(sorted(counts))}
    coefficients = np.diag([float(counts[state]) for state in state_index])
    purchase_counts = np.zeros(len(state_index))
    for state, target in transitions:
        if target in state_index:
            coefficients[state_index[state], state_index[target]] -= 1
        elif target:
            purchase_counts[state_index[state]] += 1
    probabilities = np.linalg.solve(coefficients, purchase_counts)
    expected = [
        (*state, counts[state], pytest.approx(probabilities[i], abs=1e-10))
        for state, i in state_index.items()
    ]
    assert values(journeys.purchase_chance_by_step(spark, awkward_shop)) == expected
