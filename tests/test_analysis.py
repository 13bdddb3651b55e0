"""Test session, cart and hourly aggregations against hand-computed results."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cartflow import schemas
from cartflow.functions.money import percent
from cartflow.jobs.analysis import run_analysis, upsert_carts
from cartflow.operators import hourly
from cartflow.operators.bursts import abandoned_bursts
from cartflow.operators.sessions import (
    abandoned_carts,
    get_abandoned_carts_by_adds,
    find_inactive_carts,
    build_run_summary,
    build_session_rollup,
    aggregate_sessions,
)
from tests.support import (
    assert_same_rows,
    at,
    cart,
    make_event,
    frame,
    collect_rows,
    values,
)


@pytest.fixture
def events(spark):
    rows = [
        make_event("s1", "page_view", at(0), "u1", price=40.0),
        make_event("s1", "add_to_cart", at(0, seconds=9), "u1", price=40.0, quantity=2),
        make_event("s2", "add_to_cart", at(5, seconds=0.9), "u2"),
        make_event("s2", "checkout_start", at(35, seconds=0.1), "u2"),
        make_event("s3", "add_to_cart", at(59, seconds=59), "u3", price=50.0),
        make_event("s3", "checkout_complete", at(60, seconds=1), "u3", price=50.0),
        make_event("s4", "page_view", at(70), "u4", price=15.0),
        make_event("s5", "add_to_cart", at(80), "u1", price=100.0),
        make_event("s6", "add_to_cart", at(90), "u5", price=30.0),
        make_event("s7", "add_to_cart", at(15, days=1), "u6", price=29.99),
        make_event("s8", "add_to_cart", at(120), "u7", price=None),
        make_event("s9", "add_to_cart", None, "u8", price=100.01),
    ]
    return frame(spark, schemas.CLEAN_EVENT, rows)


def test_carts_include_all_events_and_truncate_timestamps_to_seconds(events):
    carts_df = abandoned_carts(aggregate_sessions(events))
    assert values(
        carts_df, "session_id", "cart_value", "item_count", "minutes_inactive"
    ) == [
        ("s1", 120.0, 2, 0.2),
        ("s2", 20.0, 2, 30.0),
        ("s5", 100.0, 1, 0.0),
        ("s6", 30.0, 1, 0.0),
        ("s7", 29.99, 1, 0.0),
        ("s8", None, 1, 0.0),
        ("s9", 100.01, 1, None),
    ]


@pytest.mark.parametrize(
    ("minutes", "count"), [(-5, 7), (0, 7), (0.15, 2), (30, 1), (30.01, 0)]
)
def test_min_duration_is_inclusive_and_disabled_at_zero(events, minutes, count):
    assert abandoned_carts(aggregate_sessions(events), minutes).count() == count


def test_cart_value_by_adds_ignores_page_views(events):
    cart_df = get_abandoned_carts_by_adds(events).filter("session_id = 's1'")
    assert values(cart_df) == [
        ("s1", "u1", 80.0, 120.0, 2, at(seconds=9), at(seconds=9))
    ]


def test_inactive_carts_ignore_purchases_after_as_of_time(events):
    inactive_df = find_inactive_carts(
        events, as_of=at(60), silence=timedelta(seconds=1)
    )
    assert values(inactive_df, "session_id") == [("s1",), ("s2",), ("s3",)]


def test_hourly_stats_combine_dates_and_classify_sessions_per_hour(events):
    assert [
        tuple(row.values())
        for row in collect_rows(hourly.hourly_stats(hourly.session_hours(events)))
    ] == [
        (None, 1, 0, 0, 0.0, 0.0),
        (10, 4, 4, 0, 100.0, 219.99),
        (11, 4, 2, 1, 50.0, 130.0),
        (12, 1, 1, 0, 100.0, 0.0),
    ]


def test_hourly_stats_match_joined_aggregates(events):
    joined_df = (
        hourly.count_sessions_by_hour(events)
        .join(hourly.aggregate_abandoned_by_hour(events), "hour", "left")
        .join(hourly.count_converted_by_hour(events), "hour", "left")
        .fillna(0, ["abandoned_sessions", "converted_sessions", "revenue_lost"])
    )
    assert values(
        hourly.hourly_stats(hourly.session_hours(events)), *joined_df.columns
    ) == values(joined_df)


def test_analysis_publishes_same_rows_to_lake_and_warehouse(spark, shop, events):
    shop.events.replace(events)
    shop.carts.replace(frame(spark, schemas.CART, [cart("stale")]))
    summary_df = run_analysis(
        spark,
        shop.events,
        [shop.lake_carts, shop.carts],
        [shop.lake_hourly, shop.hourly],
    )
    assert values(summary_df) == [(12, 9, 7, 2, 1, 1, 77.78, 4)]
    for table in (shop.lake_carts, shop.carts):
        assert_same_rows(
            collect_rows(table.read(spark)),
            collect_rows(abandoned_carts(aggregate_sessions(events))),
        )
    for table in (shop.lake_hourly, shop.hourly):
        assert collect_rows(table.read(spark)) == collect_rows(
            hourly.hourly_stats(hourly.session_hours(events))
        )


def test_shared_session_id_can_make_converted_count_negative(spark):
    events_df = frame(
        spark,
        schemas.CLEAN_EVENT,
        [make_event("s", "add_to_cart", user=user) for user in "ab"],
    )
    assert values(
        build_run_summary(aggregate_sessions(events_df)),
        "total_sessions",
        "abandoned",
        "converted",
    ) == [(1, 2, -1)]


def test_money_is_summed_exactly_and_rounded_half_up(spark):
    cases = {
        "half": ([1.005], 1.01),
        "negative half": ([-1.005], -1.01),
        "rounded once": ([0.004, 0.004], 0.01),
        "cancelling": ([1e15, 0.01, -1e15], 0.01),
        "huge": ([1e15, 1e15], 2e15),
        "beyond any decimal": ([1e23, 5.0], 1e23),
        "large and exact": ([12_345_678_901.235, 0.01], 12_345_678_901.25),
        "just below half": ([0.0049996], 0.0),
        "just below half, twice": ([0.0024999999, 0.0025], 0.0),
        "partly usable": ([math.nan, math.inf, None, 2.0], 2.0),
        "unusable": ([math.nan, -math.inf], None),
    }
    rows = [
        make_event(name, "add_to_cart", price=price)
        for name, (prices, _) in cases.items()
        for price in prices
    ]
    actual = values(
        build_session_rollup(frame(spark, schemas.CLEAN_EVENT, rows)),
        "session_id",
        "cart_value",
    )
    assert dict(actual) == {name: total for name, (_, total) in cases.items()}


def test_percentages_round_half_up_and_handle_zero_denominator(spark):
    half_up = percent(F.lit(1), F.lit(32))
    zero_total = percent(F.lit(0), F.lit(0))
    result_df = spark.range(1).select(half_up.alias("half"), zero_total.alias("none"))
    assert values(result_df) == [(3.13, 0.0)]


def test_inactivity_equal_to_gap_does_not_split_burst(spark):
    steps = [
        ("add_to_cart", at(0)),
        ("page_view", at(30)),
        ("checkout_complete", at(60, microseconds=1)),
    ]
    events_df = frame(
        spark, schemas.CLEAN_EVENT, [make_event("s", *step) for step in steps]
    )
    assert values(
        abandoned_bursts(events_df, timedelta(minutes=30)),
        "last_event_time",
        "item_count",
    ) == [(at(30), 2)]


def test_upsert_preserves_flags_deletes_converted_carts_and_is_idempotent(
    spark, shop, events
):
    shop.events.replace(events.filter("session_id <= 's5'"))
    existing = [
        cart("s1", 1.0, None, "u1"),
        cart("s2", 1.0, True, "u2"),
        cart("s3", user="u3"),
        cart("s4", user="u4"),
    ]
    shop.carts.replace(frame(spark, schemas.CART, existing))
    for _ in range(2):
        upsert_carts(spark, shop.events, shop.carts)
        merged = values(
            shop.carts.read(spark), "session_id", "cart_value", "recovery_sent"
        )
        assert merged == [
            ("s1", 120.0, None),
            ("s2", 20.0, True),
            ("s4", 50.0, False),
            ("s5", 100.0, False),
        ]
