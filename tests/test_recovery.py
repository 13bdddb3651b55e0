"""Tests for cart recovery rules and idempotent message dispatch."""

import math
from pathlib import Path

from pyspark.sql import functions as F

from cartflow import schemas
from cartflow.functions.rules import ContactLimits, RecoveryRules
from cartflow.functions.times import DAY
from cartflow.jobs.analysis import publish_carts
from cartflow.jobs.recovery import (
    dispatch,
    escalate,
    mark_dispatched,
    send_pending,
    write_dispatch_log,
)
from cartflow.operators.recovery import classify_recovery, get_top_carts
from cartflow.operators.restraint import (
    find_already_purchased,
    assign_holdout,
    find_carts_inflated_by_retries,
)
from tests.support import (
    at,
    cart,
    make_event,
    frame,
    message,
    collect_rows,
    touch,
    values,
)


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_standard_segment_includes_both_thresholds(spark):
    values_by_segment = {
        "discount": [100.01, math.inf],
        "standard": [100.0, 30.0, None, math.nan],
        "urgency": [29.99, 0.0, -1.0],
    }
    carts_df = frame(
        spark,
        schemas.CART,
        [
            cart(segment, value)
            for segment in values_by_segment
            for value in values_by_segment[segment]
        ],
    )
    assert values(
        classify_recovery(carts_df)
        .select("session_id", "segment", "channel", "message")
        .distinct()
    ) == [
        ("discount", "discount", "email", "10% discount — complete your order"),
        ("standard", "standard", "email", "You left something behind"),
        ("urgency", "urgency", "push", "Your cart is waiting — items selling fast!"),
    ]


def test_thresholds_are_configurable(spark):
    carts_df = frame(spark, schemas.CART, [cart("a", 60.0), cart("b", 35.0)])
    assert values(
        classify_recovery(carts_df, RecoveryRules(high=50, low=40)), "segment"
    ) == [("discount",), ("urgency",)]


def test_top_carts_are_sorted_with_null_and_nan_values_last(spark):
    carts = [
        cart("e", math.nan),
        cart("d", None),
        cart("c", -1.0),
        cart("b", 5.0),
        cart("a", 5.0),
    ]
    top_carts = collect_rows(get_top_carts(frame(spark, schemas.CART, carts), 4))
    assert [row["session_id"] for row in top_carts] == ["a", "b", "c", "d"]


def test_dispatch_sends_and_marks_pending_carts_and_rerun_is_noop(spark, shop):
    carts = [
        cart("high", 120.0),
        cart("low", 5.0),
        cart("sent", sent=True),
        cart("unknown", sent=None),
    ]
    shop.carts.replace(frame(spark, schemas.CART, carts))
    report = dispatch(spark, shop.carts, shop.ledger, run_id="one", now=at(1))
    assert report == {
        "total_actions": 2,
        "emails": 1,
        "pushes": 1,
        "discount_emails": 1,
        "standard_emails": 0,
    }
    sent_messages = values(
        shop.ledger.read(spark), "session_id", "step", "run_id", "dispatched_at"
    )
    assert sent_messages == [
        ("high", "initial", "one", at(1)),
        ("low", "initial", "one", at(1)),
    ]
    sent_flags = values(shop.carts.read(spark), "session_id", "recovery_sent")
    assert sent_flags == [
        ("high", True),
        ("low", True),
        ("sent", True),
        ("unknown", None),
    ]

    mtimes_before = get_file_mtimes(shop.root)
    assert dispatch(spark, shop.carts, shop.ledger) == dict.fromkeys(report, 0)
    assert get_file_mtimes(shop.root) == mtimes_before


def test_interrupted_dispatch_and_cart_rebuild_send_no_duplicates(spark, shop):
    shop.events.replace(
        frame(
            spark,
            schemas.CLEAN_EVENT,
            [make_event(session_id, "add_to_cart") for session_id in ("new", "old")],
        )
    )
    shop.ledger.replace(
        frame(spark, schemas.ACTION, [message("old", step="escalation")] * 2)
    )
    for run_id, job in (("stops", send_pending), ("completes", dispatch)):
        publish_carts(spark, shop.events, [shop.carts])
        job(spark, shop.carts, shop.ledger, run_id=run_id)
    assert values(shop.ledger.read(spark), "session_id", "run_id") == [
        ("new", "stops"),
        *[("old", "earlier")] * 2,
    ]
    assert values(shop.carts.read(spark), "recovery_sent") == [(True,), (True,)]


def test_cart_added_between_sending_and_marking_stays_pending(spark, shop):
    shop.carts.replace(frame(spark, schemas.CART, [cart("early")]))
    send_pending(spark, shop.carts, shop.ledger)
    shop.carts.append(frame(spark, schemas.CART, [cart("late")]))
    mark_dispatched(spark, shop.carts, shop.ledger)
    assert values(shop.carts.read(spark), "session_id", "recovery_sent") == [
        ("early", True),
        ("late", False),
    ]


def test_escalation_is_idempotent_and_limited_to_opened_unclicked_emails(spark, shop):
    sent_messages = [
        message("opened", segment="discount"),
        message("clicked"),
        message("ignored"),
    ]
    sent_messages += [message("push", channel="push")]
    engagements = [
        touch("opened", "open", None),
        touch("clicked", "open"),
        touch("clicked", "click"),
        touch("push", "open"),
    ]
    shop.ledger.replace(frame(spark, schemas.ACTION, sent_messages))
    shop.engagement.replace(
        frame(
            spark,
            schemas.ENGAGEMENT,
            [*engagements, touch("ignored", "OPEN"), touch(None, "click")],
        )
    )
    assert [
        escalate(spark, shop.ledger, shop.engagement)["pushes"] for _ in range(2)
    ] == [1, 0]
    pushes = values(
        shop.ledger.read(spark).filter("step = 'escalation'"),
        "session_id",
        "channel",
        "message",
    )
    assert pushes == [("opened", "push", "10% discount — complete your order")]


def test_dispatch_log_pads_amounts_without_truncating_them(spark, shop):
    carts = [
        cart("a", 1234567.895, user="0123456789"),
        cart("b", 1.005, user="\U0001f34b" * 9),
    ]
    carts += [cart("c", None, user="")]
    shop.carts.replace(frame(spark, schemas.CART, carts))
    write_dispatch_log(spark, shop.carts, shop.path("lines"))
    log_text = "".join(
        part_file.read_text(encoding="utf-8")
        for part_file in Path(shop.path("lines")).glob("part-*")
    )
    assert sorted(log_text.splitlines()) == [
        '[recovery] $1.01     → push   "Your cart is waiting — items selling fast!"  user='
        + "\U0001f34b" * 8,
        '[recovery] $1234567.90 → email  "10% discount — complete your order"  user=01234567',
        '[recovery] $null     → email  "You left something behind"  user=',
    ]


def test_holdout_is_deterministic_fraction_of_shoppers(spark):
    num_users = 3_000
    carts_df = frame(
        spark,
        schemas.CART,
        [cart(f"s{n}", user=f"user-{n % num_users}") for n in range(2 * num_users)],
    )

    def get_holdout_users(df, **kwargs):
        return {
            user_id
            for (user_id,) in values(
                assign_holdout(df, **kwargs).filter("held_out"), "user_id"
            )
        }

    default_holdout = get_holdout_users(carts_df)
    assert abs(len(default_holdout) - num_users / 10) <= 1.2 * math.sqrt(num_users) + 1
    assert (
        assign_holdout(carts_df).select("user_id", "held_out").distinct().count()
        == num_users
    )
    assert get_holdout_users(carts_df.filter(F.col("user_id") < "user-2")) == {
        user_id for user_id in default_holdout if user_id < "user-2"
    }
    assert default_holdout < get_holdout_users(carts_df, share=0.2)
    assert default_holdout != get_holdout_users(carts_df, salt="another trial")


def test_frequency_cap_sends_one_message_per_period_highest_value_cart_first(
    spark, shop
):
    carts = [
        cart("best", 90.0),
        cart("unknown", math.nan),
        cart("second", 10.0),
        cart("theirs", user="other"),
    ]
    shop.carts.replace(frame(spark, schemas.CART, carts))
    for now in (at(0), at(hours=24, microseconds=-1), at(hours=24)):
        dispatch(
            spark, shop.carts, shop.ledger, limits=ContactLimits(quiet=DAY), now=now
        )
    sent_messages = values(shop.ledger.read(spark), "dispatched_at", "session_id")
    assert sent_messages == [
        (at(0), "best"),
        (at(0), "theirs"),
        (at(hours=24), "second"),
    ]
    assert values(shop.carts.read(spark).filter("not recovery_sent"), "session_id") == [
        ("unknown",)
    ]


def test_dispatch_leaves_exactly_the_control_group_pending(spark, shop):
    carts_df = frame(
        spark, schemas.CART, [cart("s", user=f"user-{n}") for n in range(100)]
    )
    shop.carts.replace(carts_df)
    dispatch(spark, shop.carts, shop.ledger, limits=ContactLimits(holdout_share=0.3))
    pending_users = values(
        shop.carts.read(spark).filter("not recovery_sent"), "user_id"
    )
    assert pending_users and pending_users == values(
        assign_holdout(carts_df, 0.3).filter("held_out"), "user_id"
    )

    mtimes_before = get_file_mtimes(shop.root)
    dispatch(spark, shop.carts, shop.ledger, limits=ContactLimits(holdout_share=0.3))
    assert get_file_mtimes(shop.root) == mtimes_before


def test_detects_carts_inflated_into_discount_segment_by_retries(spark):
    def make_add_events(session_id, *seconds):
        return [
            make_event(session_id, "add_to_cart", at(seconds=second), price=60.0)
            for second in seconds
        ]

    events = (
        make_add_events("retried", 0, 0.4, 1.3)
        + make_add_events("meant it", 0, 1)
        + make_add_events("two products", 0)
    )
    events += [
        make_event(
            "two products", "add_to_cart", at(seconds=0.1), price=60.0, product_id="q"
        )
    ]
    inflated_df = find_carts_inflated_by_retries(
        frame(spark, schemas.CLEAN_EVENT, events)
    )
    assert values(inflated_df) == [
        ("retried", "u", 2, 180.0, 60.0, "discount", "standard")
    ]


def test_purchase_in_another_session_counts_only_after_abandonment(spark):
    carts = [
        cart(session_id, abandoned_at=at(minutes))
        for session_id, minutes in (("paid", 20), ("before", 0), ("after", 10))
    ]
    events_df = frame(
        spark, schemas.CLEAN_EVENT, [make_event("paid", "checkout_complete", at(10))]
    )
    purchased_df = find_already_purchased(frame(spark, schemas.CART, carts), events_df)
    assert values(purchased_df, "session_id", "bought_in") == [
        ("before", "later_session"),
        ("paid", "same_session"),
    ]
