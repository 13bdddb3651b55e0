"""Tests for incremental updates, repair of quarantined events and clock skew detection."""

import pytest

from cartflow import schemas
from cartflow.jobs.analysis import publish_carts, refresh_hourly
from cartflow.jobs.cleaning import merge_new_events, quarantine_rejects
from cartflow.jobs.maintenance import replay_repaired
from cartflow.jobs.recovery import dispatch
from cartflow.jobs.stages import catch_up, run_stages
from cartflow.operators.cleaning import stamp_processed
from cartflow.operators.hourly import hourly_stats, session_hours
from cartflow.operators.quality import detect_clock_skew
from cartflow.operators.repair import repair_events
from tests.support import (
    at,
    append_parquet_file,
    make_event,
    frame,
    make_raw_record,
    payload,
    make_raw_df,
    make_log_record,
    count_physical_rows,
    values,
)


def test_catch_up_after_interruption_updates_only_affected_carts_and_preserves_flags(
    spark, shop
):
    existing_events = [
        make_event(session_id, "add_to_cart")
        for session_id in ("grows", "bought", "untouched")
    ]
    shop.events.replace(frame(spark, schemas.CLEAN_EVENT, existing_events))
    publish_carts(spark, shop.events, [shop.lake_carts, shop.carts])
    dispatch(spark, shop.carts, shop.ledger)

    incoming_events = [
        existing_events[0],
        make_event("grows", "cart_view"),
        make_event("bought", "checkout_complete"),
        make_event("new", "add_to_cart"),
    ]
    raw_df = make_raw_df(spark, [*map(payload, incoming_events), None])
    merge_new_events(raw_df, shop.events)
    catch_up(raw_df, shop)
    carts = values(shop.carts.read(spark), "session_id", "item_count", "recovery_sent")
    assert carts == [("grows", 2, True), ("new", 1, False), ("untouched", 1, True)]
    assert values(shop.lake_carts.read(spark), "session_id", "item_count") == [
        cart[:2] for cart in carts
    ]


def test_repair_explodes_arrays_resolves_aliases_and_skips_unrecoverable_payloads(
    spark,
):
    def make_add_payload(session_id):
        return payload(make_event(session_id, "add_to_cart", quantity=3))

    # Deliberately malformed payloads.
    payloads = [
        f' [{make_add_payload("first")}, 7, null, {make_add_payload("second").replace("user_id", "userId")}]',
        f'[{make_add_payload("first")}]',
        make_add_payload("renamed")
        .replace("session_id", "sid")
        .replace("quantity", "qty"),
        make_add_payload("proper").replace('"user_id"', '"sid": "alias", "userId"'),
        f'[{make_add_payload("unclosed")}',
        make_add_payload("truncated")[:-1],
        make_add_payload("unknown alias").replace("user_id", "who"),
        "[]",
        None,
    ]
    actual = values(
        repair_events(make_raw_df(spark, payloads)),
        "session_id",
        "user_id",
        "quantity",
        "event_timestamp",
    )
    assert actual == [
        (session_id, "u", 3, at(0))
        for session_id in ("first", "proper", "renamed", "second")
    ]


def test_repaired_event_survives_rebuild_and_is_replayed_once(spark, shop):
    append_parquet_file(
        shop.log.location,
        schemas.LOG_RECORD,
        [make_log_record(0, f'[{payload(make_event("wrapped", "add_to_cart"))}]')],
    )
    for _ in range(2):
        run_stages(spark, shop, ["land", "clean"])
        quarantine_rejects(spark, shop.raw, shop.quarantine)
        replay_repaired(spark, shop.quarantine, shop.events, shop.log)
    assert values(shop.events.read(spark), "session_id") == [("wrapped",)]
    assert shop.log.read(spark).count() == 2


def test_clock_skew_detection_distinguishes_slow_clock_from_offline_device(spark):
    # (event time, broker time) pairs for each session, in minutes.
    sessions = {
        "fast": [(60, 0)],
        "slow": [(0, 120), (5, 125.1)],
        "offline": [(0, 120), (5, 120)],
        "right": [(0, 0.1)],
    }
    rows = [
        make_raw_record(
            0,
            payload(make_event(session_id, "page_view", at(event_minute))),
            at(broker_minute),
        )
        for session_id, times in sessions.items()
        for event_minute, broker_minute in times
    ]
    actual = values(
        detect_clock_skew(frame(spark, schemas.RAW_RECORD, rows)),
        "session_id",
        "seconds_ahead",
    )
    assert dict(actual) == pytest.approx({"fast": 3600, "slow": -7200})


def test_catch_up_from_empty_tables_respects_min_span(spark, shop):
    events = [
        make_event("brief", "add_to_cart"),
        make_event("long", "add_to_cart"),
        make_event("long", "cart_view", at(5)),
    ]
    catch_up(make_raw_df(spark, map(payload, events)), shop, min_span_minutes=5)
    assert values(shop.carts.read(spark), "session_id") == [("long",)]


def test_hourly_refresh_writes_only_affected_totals_and_is_idempotent_across_rebuilds(
    spark, shop
):
    def refresh_and_verify(*events):
        refresh_hourly(
            make_raw_df(spark, map(payload, events)),
            shop.events,
            shop.session_hours,
            [shop.hourly],
        )
        assert values(shop.hourly.read(spark)) == values(
            hourly_stats(session_hours(shop.events.read(spark)))
        )
        return values(shop.hourly.read(spark))

    assert refresh_and_verify(
        *(make_event(f"s{n}", "add_to_cart") for n in range(100))
    ) == [(10, 100, 100, 0, 100.0, 1000.0)]
    incoming_events = [
        make_event("s0", "checkout_complete", at(days=1)),
        make_event("s1", "add_to_cart", price=99.0),
        make_event("s2", "", None),
    ]
    expected = [(10, 100, 99, 1, 99.0, 990.0), (None, 1, 0, 0, 0.0, 0.0)]
    # Simulate a run that was interrupted right after merging the new events.
    merge_new_events(make_raw_df(spark, map(payload, incoming_events)), shop.events)
    assert (
        refresh_and_verify(*incoming_events)
        == refresh_and_verify(*incoming_events)
        == expected
    )
    assert count_physical_rows(shop.session_hours.location) == 103

    shop.events.rewrite(spark, stamp_processed)
    assert refresh_and_verify() == expected
