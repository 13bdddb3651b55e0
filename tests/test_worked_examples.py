"""Test each report against small datasets with hand-calculated results, including its boundary conditions."""

import math
from datetime import date

import pytest

from cartflow.plans import (
    carts,
    journeys,
    products,
    quality,
    recovery,
    shoppers,
    trends,
)
from tests.support import (
    at,
    cart,
    make_event,
    make_raw_record,
    message,
    payload,
    make_log_record,
    touch,
    values,
    write_shop,
)

VIEW = "page_view"
ADD = "add_to_cart"
LOOK = "cart_view"
START = "checkout_start"
BUY = "checkout_complete"
MONDAY = date(2025, 3, 3)
NEXT_MONDAY = date(2025, 3, 10)


@pytest.fixture
def answer(spark, tmp_path_factory):
    def run_query(query, cart_events=(), settings=None, **tables):
        shop = write_shop(
            tmp_path_factory.mktemp("example"), cart_events=cart_events, **tables
        )
        return values(query(spark, shop, **settings or {}))

    return run_query


def product(name, category=None, list_price=None):
    return {
        "product_id": name,
        "product_name": name.upper(),
        "category": category,
        "list_price": list_price,
    }


def test_dropoff_actions_cover_all_incomplete_checkouts_regardless_of_value(answer):
    events = [
        make_event("twice", START, at(1)),
        make_event("twice", START, at(5), price=500.0),
        make_event("timeless", START, None),
    ]
    events += [
        make_event("paid first", BUY, at(0)),
        make_event("paid first", START, at(9)),
        make_event("never started", ADD),
    ]
    assert answer(recovery.checkout_dropoff_actions, events) == [
        ("timeless", "u", 1, None, 10.0, "email", "Having trouble?"),
        ("twice", "u", 2, at(5), 510.0, "email", "Having trouble?"),
    ]


def test_classification_assigns_discount_to_returning_shoppers_and_push_to_new_shoppers(
    answer,
):
    events = [
        make_event("a1", VIEW, at(0), "a"),
        make_event("a2", ADD, at(1), "a", price=100.01),
        make_event("a0", ADD, None, "a"),
    ]
    events += [
        make_event("b1", ADD, at(0), "b", price=200.0),
        make_event("b2", ADD, at(0), "b", price=100.0),
    ]
    events += [
        make_event("c1", ADD, at(0), "c", price=29.99),
        make_event("d1", ADD, at(0), "d", price=None),
    ]
    assert answer(recovery.classify_by_history, events) == [
        ("a0", "a", 10.0, True, "standard", "email"),
        ("a2", "a", 100.01, True, "discount", "email"),
        ("b1", "b", 200.0, False, "standard", "email"),
        ("b2", "b", 100.0, True, "standard", "email"),
        ("c1", "c", 29.99, False, "urgency", "push"),
        ("d1", "d", None, False, "standard", "email"),
    ]


@pytest.mark.parametrize("order", [1, -1])
def test_recovery_queue_sorts_by_value_with_null_and_nan_last_regardless_of_input_order(
    answer, order
):
    published_carts = [
        cart("e", math.nan),
        cart("d", None),
        cart("c", -1.0),
        cart("b", 5.0),
        cart("a", 5.0),
    ]
    published_carts += [cart("sent", 9.0, True), cart("unknown", 9.0, None)]
    queue = answer(recovery.recovery_queue, published_carts=published_carts[::order])
    assert [(row[0], row[2]) for row in queue] == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("d", 4),
        ("e", 5),
    ]


@pytest.mark.parametrize("repeats", [1, 2])
def test_next_action_uses_first_matching_rule_and_ignores_duplicates(answer, repeats):
    events = [
        make_event("first", ADD, at(0)),
        make_event("rich", ADD, at(1), price=150.0),
        make_event("stuck", START, at(3)),
    ]
    events += [
        make_event(session_id, ADD, at(2), price=150.0)
        for session_id in ("stuck", "opened", "clicked", "pushed", "silent")
    ]
    ledger = [
        *map(message, ("opened", "clicked", "pushed", "silent")),
        message("pushed", step="escalation"),
    ]
    engagements = [
        *(touch(session_id, "open") for session_id in ("opened", "clicked", "pushed")),
        touch("clicked", "click", None),
    ]
    tables = {
        "recovery_ledger": ledger * repeats,
        "recovery_engagement": engagements * repeats,
    }
    assert answer(recovery.next_recovery_action, events, **tables) == [
        ("first", "u", 10.0, "initial", "urgency", "push"),
        ("opened", "u", 150.0, "escalation", None, "push"),
        ("rich", "u", 150.0, "initial", "discount", "email"),
        ("stuck", "u", 160.0, "initial", "trouble", "email"),
    ]


def test_reconciles_sent_flags_against_initial_message_runs(answer):
    published_carts = [
        cart("sound", sent=True),
        cart("only escalated", sent=True),
        cart("twice", sent=None),
        cart("pending"),
    ]
    ledger = [message("sound")] * 2 + [
        message("only escalated", step="escalation"),
        message("no cart"),
    ]
    ledger += [message("twice"), message("twice", at(60), run_id="later")]
    assert answer(
        recovery.reconcile_sent_flags,
        published_carts=published_carts,
        recovery_ledger=ledger,
    ) == [
        ("only escalated", "u", "marked_not_sent", 0, None, None),
        ("twice", "u", "sent_again", 2, at(0), at(60)),
        ("twice", "u", "sent_not_marked", 2, at(0), at(60)),
    ]


def test_suppressed_carts_do_not_reset_frequency_cap(answer):
    published_carts = [
        cart(f"h{hours}", abandoned_at=at(hours=hours)) for hours in (0, 23, 24, 47)
    ] + [cart("timeless")]
    actual = [
        (row[0], *row[3:])
        for row in answer(
            recovery.cap_contact_frequency, published_carts=published_carts
        )
    ]
    assert actual == [
        ("h0", True, None),
        ("h23", False, "h0"),
        ("h24", True, None),
        ("h47", False, "h24"),
    ]


@pytest.mark.parametrize("repeats", [1, 2])
def test_campaign_results_count_each_cart_once_by_first_message(answer, repeats):
    ledger = [
        message("a", user="a"),
        message("a", at(9), "a", segment="discount"),
        message("b", user="b"),
    ]
    engagements = [
        touch("a", "open", user="a"),
        touch("b", "click", user="b"),
        touch("b", "OPEN", user="b"),
    ]
    events = [
        make_event("x", BUY, at(hours=72), "a"),
        make_event("y", BUY, at(0), "b"),
        make_event("y", BUY, at(1, hours=72), "b"),
    ]
    tables = {
        "recovery_ledger": ledger * repeats,
        "recovery_engagement": engagements * repeats,
    }
    actual = answer(recovery.recovery_campaign_results, events, **tables)
    assert actual == [("standard", "email", 2, 1, 1, 1, 0.5, 0.5, 0.5)]


def test_send_delay_is_measured_from_last_event_before_message(answer):
    events = [
        make_event("quick", ADD, at(0)),
        make_event("quick", VIEW, at(31)),
        make_event("slow", ADD, at(0), "v"),
    ]
    events += [make_event("slow", BUY, at(90), "v")]
    ledger = [message("quick", at(60)), message("slow", at(60), "v"), message("unseen")]
    actual = answer(recovery.results_by_send_delay, events, recovery_ledger=ledger)
    assert actual == [(0, 1, 0, 0, 0, 0.0, 0.0, 0.0), (60, 1, 0, 0, 1, 0.0, 0.0, 1.0)]


def test_attributes_purchase_to_latest_message_in_prior_three_days(answer):
    ledger = [message("older", at(-5)), message("b"), message("a"), message("a")]
    purchase_times = {
        "in time": at(hours=72),
        "too late": at(hours=72, microseconds=1),
        "with it": at(0),
    }
    events = [
        *(
            make_event(session_id, BUY, time)
            for session_id, time in purchase_times.items()
        ),
        make_event("in time", ADD, quantity=3),
    ]
    actual = answer(
        recovery.attribute_purchases_to_actions, events, recovery_ledger=ledger
    )
    expected = [
        ("in time", 30.0, "a"),
        ("too late", None, None),
        ("with it", None, "older"),
    ]
    assert [(row[0], row[3], row[4]) for row in actual] == expected


def test_messaging_effect_compares_messaged_and_unmessaged_carts_at_six_hours(answer):
    events = [make_event(user, ADD, at(0), user, price=50.0) for user in "abcde"] + [
        make_event("f", ADD, at(0), "f")
    ]
    events += [make_event("a", ADD, at(hours=7), "a", price=500.0)]
    events += [
        make_event("x", BUY, at(hours=hours), user)
        for user, hours in (("a", 78), ("c", 78.1), ("e", 6))
    ]
    ledger = [
        message(user, at(hours=hours), user)
        for user, hours in (("a", 6), ("b", 1), ("c", 6.1), ("e", 1))
    ]
    assert answer(
        recovery.measure_messaging_effect, events, recovery_ledger=ledger
    ) == [
        ("low", 0, 0, 1, 0, None, None),
        ("middle", 2, 1, 2, 0, 0.5, math.sqrt(0.125)),
    ]


def test_late_events_insert_update_and_delete_carts(answer):
    existing_events = [
        make_event(session_id, ADD, None)
        for session_id in ("bought", "grows", "resent")
    ]
    late_events = [
        make_event("bought", BUY),
        make_event("grows", LOOK),
        make_event("resent", ADD, None, price=99.0),
        make_event("new", ADD),
    ]
    raw_records = [
        make_raw_record(offset, payload(event))
        for offset, event in enumerate(late_events * 2)
    ]
    assert answer(
        carts.cart_changes_from_late_events, existing_events, cart_raw=raw_records
    ) == [
        ("bought", "u", "delete", 10.0, None, 1, None),
        ("grows", "u", "update", 10.0, 20.0, 1, 2),
        ("new", "u", "insert", None, 10.0, None, 1),
    ]


def test_counts_distinct_session_ids_regardless_of_user(answer):
    events = [
        make_event("shared", ADD, user="a"),
        make_event("shared", BUY, user="b"),
        make_event("S", ADD),
        make_event("s", VIEW, None),
    ]
    assert answer(carts.distinct_sessions, events) == [(3,)]
    assert answer(carts.hourly_breakdown_report, events) == [
        (10, 2, 1, 50.0, 10.0),
        (None, 1, 0, 0.0, 0.0),
    ]


def test_stage_row_counts_include_empty_tables(answer):
    tables = {
        "cart_topic": [make_log_record(1, "x", at(5)), make_log_record(2, None)],
        "published_carts": [cart("timeless")],
    }
    assert answer(
        quality.stage_row_counts, recovery_ledger=[message("s")] * 2, **tables
    ) == [
        ("cart_events", 0, None),
        ("cart_raw", 0, None),
        ("cart_topic", 2, at(5)),
        ("published_carts", 1, None),
        ("recovery_ledger", 2, at(0)),
    ]


def test_finds_missing_offset_ranges_per_partition(answer):
    raw_records = [
        make_raw_record(offset, None, at(offset)) for offset in (62, 63, 64, 66, 200)
    ]
    raw_records += [
        make_raw_record(66, "again", at(999)),
        make_raw_record(65, "elsewhere", partition=1),
    ]
    actual = answer(quality.lost_offset_ranges, cart_raw=raw_records)
    assert actual == [
        (0, 65, 65, 1, at(64), at(66)),
        (0, 67, 199, 133, at(66), at(200)),
    ]


def test_arrival_delay_percentiles_are_exact_and_include_negative_delays(answer):
    raw_records = [
        make_raw_record(0, payload(make_event("s", VIEW, at(seconds=-delay))))
        for delay in (-5, 1, 600, 600.5)
    ]
    actual = answer(
        quality.arrival_delay_report,
        cart_raw=[*raw_records, make_raw_record(1, "junk", at(59), delay=42)],
    )
    assert actual == [(at(0), 5, 4, 1, 1.0, 600.5, 42.0)]


def test_event_can_fail_multiple_quality_checks(answer):
    events = [
        make_event("fine", ADD),
        make_event("", "ADD", None, price=0.0, quantity=0, product_id=None),
    ]
    events += [
        make_event("shared", VIEW, at(1), "a", processed_at=at(0)),
        make_event("shared", VIEW, user="b", price=math.nan),
    ]
    actual = answer(
        quality.event_quality_checks, events, product_catalog=[product("p")]
    )
    single_failure_checks = [
        "bad_quantity",
        "empty_id",
        "future_time",
        "no_time",
        "unknown_type",
        "unlisted_product",
    ]
    expected = [
        ("bad_price", 2, 0.5),
        ("shared_session", 2, 0.5),
        *((check, 1, 0.25) for check in single_failure_checks),
    ]
    assert actual == sorted(expected)


def test_dedup_collisions_report_distinct_products_and_ignore_redeliveries(answer):
    events = [
        make_event("two", ADD, None, product_id=product_id)
        for product_id in ("b", "a", "a", None)
    ] + [make_event("resent", ADD)] * 2
    raw_records = [
        make_raw_record(offset, payload(event)) for offset, event in enumerate(events)
    ]
    assert answer(quality.dedup_product_collisions, cart_raw=raw_records) == [
        ("u", "two", ADD, None, ["a", "b"], 4)
    ]


def test_cart_contents_are_sorted_by_amount_and_use_current_catalog_names(answer):
    events = [
        make_event("s", ADD, at(0), quantity=3),
        make_event("s", ADD, at(1), quantity=-1),
        make_event("s", VIEW, product_id="v"),
    ]
    events += [
        make_event("s", ADD, at(2), product_id="unlisted", price=25.0),
        make_event("bare", ADD, product_id=None),
    ]
    events += [make_event("paid", ADD), make_event("paid", BUY)]
    empty_cart, populated_cart = answer(
        products.abandoned_cart_contents, events, product_catalog=[product("p")]
    )
    assert empty_cart == ("bare", "u", 0, []) and populated_cart[:3] == ("s", "u", 2)
    assert [tuple(item.values()) for item in populated_cart[3]] == [
        ("unlisted", None, 1, 25.0),
        ("p", "P", 2, 20.0),
    ]


def test_product_losses_count_distinct_sessions_for_listed_and_unlisted_products(
    answer,
):
    events = [
        make_event("left", step, at(i)) for i, step in enumerate([VIEW, VIEW, ADD, ADD])
    ]
    events += [make_event("paid", ADD), make_event("paid", BUY, product_id="unlisted")]
    assert answer(
        products.product_losses,
        events,
        product_catalog=[product("p", "Kitchen"), product("idle")],
    ) == [
        ("idle", "IDLE", None, 0, 0, 0, 0.0, None),
        ("p", "P", "Kitchen", 1, 2, 1, 20.0, 0.5),
        ("unlisted", None, None, 0, 0, 0, 0.0, None),
    ]


def test_top_lost_products_returns_three_per_week_and_breaks_ties_by_id(answer):
    prices = {"a": 5.0, "b": 9.0, "c": 5.0, "d": 5.0, "unlisted": 99.0}
    events = [
        make_event(product_id, ADD, product_id=product_id, price=price)
        for product_id, price in prices.items()
    ]
    events += [make_event("later", ADD, at(days=7), product_id="d")]
    assert answer(
        products.top_lost_products, events, product_catalog=map(product, "abcd")
    ) == [
        (MONDAY, None, 1, "b", 9.0, 1),
        (MONDAY, None, 2, "a", 5.0, 1),
        (MONDAY, None, 3, "c", 5.0, 1),
        (NEXT_MONDAY, None, 1, "d", 10.0, 1),
    ]


def test_lost_value_cube_counts_distinct_carts_and_separates_nulls_from_subtotals(
    answer,
):
    events = [
        make_event("s", ADD, at(0)),
        make_event("s", ADD, at(1), category=None, price=1.0),
        make_event("s", LOOK, at(2)),
    ]
    week_step_groups = {
        0: (MONDAY, LOOK),
        1: (MONDAY, None),
        2: (None, LOOK),
        3: (None, None),
    }
    category_groups = [(0, "Kitchen", 10.0), (0, None, 1.0), (4, None, 11.0)]
    expected = {
        (category_bit + dim_bits, category, *dims, 1, lost_value)
        for category_bit, category, lost_value in category_groups
        for dim_bits, dims in week_step_groups.items()
    }
    actual = answer(products.lost_value_breakdown, events)
    assert len(actual) == 12 and set(actual) == expected


def test_price_offsets_are_floored_using_integer_cents(answer):
    events = [
        make_event(f"s{i}", ADD, price=price)
        for i, price in enumerate([9.95, 10.0, 10.09, 10.095, 0.004])
    ]
    tables = {
        "cart_events": [*events, make_event("s1", BUY)],
        "product_catalog": [product("p", list_price=10.0)],
    }
    actual = answer(products.outcomes_by_price_offset, **tables)
    assert actual == [(None, -1, 1, 1, 1.0), (None, 0, 2, 1, 0.5), (None, 1, 1, 1, 1.0)]


def test_name_history_is_contiguous_and_reused_name_starts_new_version(answer):
    name_observations = [
        (0, "Mug"),
        (1, "Mug"),
        (2, "Cup"),
        (2, "Mug"),
        (3, None),
        (4, "Mug"),
    ]
    events = [
        make_event(f"s{i}", VIEW, at(minute), product_name=name)
        for i, (minute, name) in enumerate(name_observations)
    ]
    assert answer(products.product_name_history, events) == [
        ("p", 1, "Mug", at(0), at(2), 2),
        ("p", 2, "Cup", at(2), at(4), 1),
        ("p", 3, "Mug", at(4), None, 1),
    ]


def test_visits_span_sessions_and_include_all_timestamped_events(answer):
    after_timeout = at(90, microseconds=1)
    events = [
        make_event("a", VIEW, at(0)),
        make_event("b", ADD, at(30)),
        make_event("a", VIEW, at(60)),
        make_event("a", BUY, after_timeout),
    ]
    assert answer(
        shoppers.visits_by_inactivity_gap, [*events, make_event("a", ADD, None)]
    ) == [
        ("u", 1, at(0), at(60), 3, 2, "abandoned"),
        ("u", 2, after_timeout, after_timeout, 1, 1, "purchased"),
    ]


def test_abandonment_streak_resets_only_on_purchase(answer):
    steps = [ADD, BUY, ADD, VIEW, ADD]
    events = [
        make_event(f"s{i}", step, at(i), category="ab"[i < 3])
        for i, step in enumerate(steps)
    ]
    events += [
        make_event("a timeless one", ADD, None, category="a"),
        make_event("s", VIEW, None, "browser"),
    ]
    assert answer(shoppers.shopper_profiles, events) == [
        ("browser", 1, 0, 0, 0.0, None, None, 0),
        ("u", 6, 4, 1, 40.0, at(4), "a", 3),
    ]


def test_all_cohort_members_are_active_in_week_zero(answer):
    events = [
        make_event("a0", VIEW, at(days=-7), "a"),
        make_event("a1", ADD, at(0), "a"),
        make_event("a2", BUY, at(days=14), "a"),
    ]
    events += [
        make_event("b1", ADD, at(days=6), "b"),
        make_event("c1", BUY, at(0), "c"),
    ]
    assert answer(shoppers.abandoner_cohorts, events) == [
        (MONDAY, 0, 2, 2, 0),
        (MONDAY, 2, 2, 1, 1),
    ]


def test_abandoned_item_matches_first_purchase_by_same_shopper_within_seven_days(
    answer,
):
    events = [
        make_event("left", ADD, at(-1), product_id="a"),
        make_event("left", ADD, at(0), product_id="b"),
    ]
    for product_id, purchased_at in (
        ("a", at(days=7)),
        ("b", at(days=7, microseconds=1)),
    ):
        events += [
            make_event(f"buys {product_id}", ADD, None, product_id=product_id),
            make_event(f"buys {product_id}", BUY, purchased_at),
        ]
    assert answer(shoppers.abandoned_items_bought_later, events) == [
        ("left", "u", "a", at(0), "buys a", at(days=7)),
        ("left", "u", "b", at(0), None, None),
    ]


def test_censored_carts_leave_risk_set_without_lowering_survival_curve(answer):
    events = [
        make_event(user, ADD, at(hours=hours), user)
        for user, hours in (("a", 0), ("b", 8), ("c", 0), ("d", 0))
    ]
    events += [
        make_event("x", BUY, at(hours=hours), user)
        for user, hours in (("a", 1.9), ("c", 3), ("d", 10))
    ]
    assert answer(shoppers.time_to_purchase_curve, events, {"as_of": at(hours=10)}) == [
        (1, 4, 1, 0, 0.75),
        (2, 3, 0, 1, 0.75),
        (3, 2, 1, 0, 0.375),
        (10, 1, 0, 1, 0.375),
    ]


def test_links_shopper_ids_transitively_and_ignores_empty_ids(answer):
    pairs = [
        ("s1", "c"),
        ("s1", "b"),
        ("s2", "b"),
        ("s2", "a"),
        ("s2", ""),
        ("s3", ""),
        ("s3", "d"),
    ]
    pairs += [("", "d"), ("", "a")]
    actual = answer(
        shoppers.link_shopper_ids,
        [make_event(session_id, VIEW, user=user) for session_id, user in pairs],
    )
    assert actual == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


def test_rolling_abandonment_rate_covers_seven_calendar_days(answer):
    events = [
        make_event("a", ADD, at(0)),
        make_event("a", VIEW, at(days=1)),
        make_event("b", BUY, at(days=6)),
    ]
    assert answer(
        trends.daily_outcome_trend,
        [*events, make_event("c", VIEW, at(days=7)), make_event("d", ADD, None)],
    ) == [
        (MONDAY, 1, 1, 0, 10.0, 1.0, 1.0),
        (date(2025, 3, 9), 1, 0, 1, 0.0, 0.0, 0.5),
        (NEXT_MONDAY, 1, 0, 0, 0.0, 0.0, 0.0),
    ]


def test_equal_values_share_a_decile(answer):
    events = [
        make_event(f"s{i}", ADD, price=price)
        for i, price in enumerate([1.0, 2.0, 2.0, 9.0, None])
    ]
    actual = answer(trends.outcomes_by_value_decile, [*events, make_event("s1", BUY)])
    assert actual == [
        (1, 1, 1.0, 1.0, 1, 1.0),
        (3, 2, 2.0, 2.0, 1, 0.5),
        (8, 1, 9.0, 9.0, 1, 1.0),
    ]


def test_peak_open_carts_treats_close_time_as_exclusive(answer):
    open_times = {"a": at(0), "b": at(10), "c": at(20), "d": at(days=1)}
    events = [
        make_event(session_id, ADD, opened_at)
        for session_id, opened_at in open_times.items()
    ]
    events += [make_event("b", BUY, at(20)), make_event("c", BUY, at(5))]
    assert answer(trends.peak_open_carts, events) == [
        (MONDAY, 3, 2, at(10)),
        (date(2025, 3, 4), 1, 2, at(days=1)),
    ]


def test_failure_alert_baseline_uses_prior_week_and_excludes_current_hour(answer):
    events = [
        make_event("paid", START),
        make_event("paid", BUY, None),
        make_event("left", START),
        make_event("z", START, at(hours=337)),
    ]
    events += [make_event(f"s{i}", START, at(hours=168)) for i in range(9)]
    assert answer(trends.checkout_failure_alerts, events) == [
        (at(0), 2, 1, None, None, False),
        (at(hours=168), 9, 9, 0.5, 3.0, True),
        (at(hours=337), 1, 1, None, None, False),
    ]


def make_session_events(session_id, *steps, minutes=1):
    return [
        make_event(session_id, step, at(i * minutes)) for i, step in enumerate(steps)
    ]


def test_funnel_stops_at_skipped_or_out_of_order_step(answer):
    events = make_session_events(
        "tied", VIEW, ADD, LOOK, START, BUY, minutes=0
    ) + make_session_events("skips", VIEW, ADD, START, BUY)
    events += make_session_events("backwards", ADD, VIEW) + make_session_events(
        "no view", ADD
    )
    assert answer(journeys.ordered_funnel, events) == [(MONDAY, 3, 2, 1, 1, 1)]


def test_transition_probabilities_sum_to_one_per_step(answer):
    events = (
        make_session_events("a", VIEW, ADD)
        + make_session_events("b", VIEW, ADD, minutes=2)
        + make_session_events("c", VIEW, "other", ADD)
        + make_session_events("d", VIEW)
    )
    assert answer(journeys.event_transitions, events) == [
        (ADD, "exit", 3, 1.0, None, None),
        (VIEW, ADD, 3, 0.75, 120.0, 120.0),
        (VIEW, "exit", 1, 0.25, None, None),
    ]


def test_session_paths_collapse_consecutive_duplicate_steps(answer):
    events = (
        make_session_events("a", VIEW, VIEW, ADD)
        + make_session_events("b", VIEW, ADD)
        + make_session_events("c", ADD, VIEW)
        + make_session_events("d", ADD)
    )
    assert answer(
        journeys.top_session_paths,
        events + make_session_events("e", BUY) + make_session_events("f", VIEW),
    ) == [
        ("abandoned", 1, "page_view>add_to_cart", 2, 0.5),
        ("abandoned", 2, "add_to_cart", 1, 0.25),
        ("abandoned", 3, "add_to_cart>page_view", 1, 0.25),
        ("purchased", 1, "checkout_complete", 1, 1.0),
    ]


def test_unpurchased_carts_are_flagged_at_every_inactivity_threshold(answer):
    actual = answer(
        journeys.silence_threshold_sweep,
        make_session_events("slow", ADD, VIEW, BUY, minutes=15)
        + make_session_events("gone", BUY, ADD),
    )
    longer_threshold_rows = [(minutes, 2, 1, 0, 0.0) for minutes in (30, 60, 240, 1440)]
    assert actual == [(5, 2, 2, 1, 0.5), (15, 2, 2, 1, 0.5), *longer_threshold_rows]
