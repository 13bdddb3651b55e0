"""Tests for streaming queries under restarts, batch replays, late data and clock skew."""

import json
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from cartflow import schemas
from cartflow.jobs.cleaning import merge_new_events
from cartflow.jobs.maintenance import backfill_raw, compact_raw
from cartflow.operators.restraint import assign_holdout
from cartflow.operators.sessions import abandoned_carts, aggregate_sessions
from cartflow.plans.realtime_sql import ABANDONED_BURSTS
from cartflow.sources.tables import CleanTable
from cartflow.streaming.abandonment import (
    detect_abandonment,
    dispatch_on_abandonment,
    store_late_bursts,
)
from cartflow.streaming.clock import run_to_completion
from cartflow.streaming.escalation import escalate_unclicked
from cartflow.streaming.landing import clean_stream, land_stream
from cartflow.streaming.lifecycle import announce_cart_changes
from cartflow.streaming.live_tables import (
    maintain_carts,
    maintain_category_funnel,
    maintain_hourly_outcomes,
)
from cartflow.streaming.runner import DRAIN
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    cart,
    append_parquet_file,
    make_event,
    frame,
    message,
    payload,
    make_raw_df,
    make_log_record,
    count_physical_rows,
    collect_rows,
    run_sql,
    touch,
    values,
)


def crash_before_batch_commit(start_query):
    """Fail the query after a non-empty batch is written but before it is committed, so the next run replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, sink):
        def write_then_fail(batch_df, batch_id):
            batch_df = batch_df.checkpoint()
            sink(batch_df, batch_id)
            if not batch_df.isEmpty():
                raise RuntimeError("stopped on purpose")

        return original_foreach_batch(writer, write_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        start_query().awaitTermination()


def append_log_records(shop, first_offset, *events, taken=None):
    records = (
        make_log_record(
            first_offset + n,
            payload(row),
            taken or row["processed_at"],
            partition=n % 2,
        )
        for n, row in enumerate(events)
    )
    append_parquet_file(shop.log.location, schemas.LOG_RECORD, records)


def append_clean_events(shop, *events):
    append_parquet_file(shop.events.location, schemas.CLEAN_EVENT, events)


def test_ingestion_is_exactly_once_across_crash_backfill_and_checkpoint_loss(
    spark, shop
):
    def append_at_offsets(*offsets):
        append_parquet_file(
            shop.log.location,
            schemas.LOG_RECORD,
            [make_log_record(offset, "same payload") for offset in offsets],
        )

    start_query = partial(
        land_stream, spark, shop.log, shop.raw, shop.checkpoint("land"), DRAIN
    )
    append_at_offsets(1, 2)
    crash_before_batch_commit(start_query)
    append_at_offsets(5)
    start_query().awaitTermination()
    append_at_offsets(6)
    backfill_raw(spark, shop.log, shop.raw)
    compact_raw(spark, shop.raw)
    append_at_offsets(7)
    land_stream(
        spark, shop.log, shop.raw, shop.checkpoint("another"), DRAIN
    ).awaitTermination()
    assert values(shop.raw.read(spark), "record_offset") == [
        (1,),
        (2,),
        (5,),
        (6,),
        (7,),
    ]


def test_ingestion_with_processing_time_trigger_runs_until_stopped(spark, shop):
    append_log_records(shop, 0, make_event("a", "page_view"))
    query = land_stream(
        spark,
        shop.log,
        shop.raw,
        shop.checkpoint("land"),
        "100 milliseconds",
        now=at(hours=13.9),
    )
    try:
        query.processAllAvailable()
        append_log_records(shop, 1, make_event("b", "page_view"))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert (
        values(shop.raw.read(spark), "ingestion_date", "layer")
        == [(at().date(), "bronze")] * 2
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_clean_stream_deduplicates_regardless_of_lateness(spark, shop):
    start_query = partial(
        clean_stream, spark, shop.log, shop.events, shop.checkpoint("clean"), DRAIN
    )
    initial_events = [make_event("a", "add_to_cart"), make_event("timeless", "", None)]
    append_log_records(shop, 0, *initial_events)
    crash_before_batch_commit(start_query)
    append_log_records(
        shop,
        10,
        *initial_events,
        make_event("ancient", "page_view", at(days=-5000)),
        taken=at(days=400),
    )
    start_query().awaitTermination()
    assert values(shop.events.read(spark), "session_id") == [
        ("a",),
        ("ancient",),
        ("timeless",),
    ]


def test_inactive_carts_are_emitted_once_despite_clock_skew(spark, shop):
    checkpoint = shop.checkpoint("detect")
    start_query = partial(
        detect_abandonment, spark, shop.events, shop.bursts, checkpoint, DRAIN
    )

    def read_emitted_carts():
        return values(shop.bursts.read_or_empty(spark), "session_id", "item_count")

    future_event = make_event(
        "wrong clock", "add_to_cart", at(days=365), processed_at=at(0)
    )
    append_clean_events(
        shop,
        make_event("leaves", "add_to_cart", at(0)),
        make_event("buys", "add_to_cart", at(0)),
        future_event,
    )
    start_query().awaitTermination()
    assert read_emitted_carts() == []

    late_event = make_event("leaves", "page_view", at(15), processed_at=at(20))
    append_clean_events(
        shop,
        make_event("buys", "checkout_complete", at(20)),
        late_event,
        make_event("still here", "add_to_cart", at(56)),
    )
    crash_before_batch_commit(start_query)
    start_query().awaitTermination()
    assert read_emitted_carts() == [("wrong clock", 1)]

    append_clean_events(shop, make_event("newcomer", "page_view", at(61)))
    start_query().awaitTermination()
    assert read_emitted_carts() == [("leaves", 2), ("wrong clock", 1)]
    assert values(spark.read.parquet(f"{checkpoint}/waiting/0"), "session_id") == [
        ("newcomer",),
        ("still here",),
    ]

    # An event whose arrival time is far behind the watermark must not be dropped.
    append_clean_events(shop, make_event("overlooked", "add_to_cart", at(days=-9)))
    run_to_completion(spark, start_query, checkpoint)
    assert read_emitted_carts() == [
        ("leaves", 2),
        ("overlooked", 1),
        ("still here", 1),
        ("wrong clock", 1),
    ]


def test_late_events_for_emitted_bursts_are_stored_and_counted(spark, shop):
    checkpoint = shop.checkpoint("detect")
    start_query = partial(
        detect_abandonment, spark, shop.events, shop.bursts, checkpoint, DRAIN
    )
    append_clean_events(
        shop,
        *(
            make_event(session_id, "add_to_cart")
            for session_id in ("paid", "grew", "final")
        ),
        make_event("x", "page_view", at(99)),
    )
    start_query().awaitTermination()
    late_events = [
        ("paid", "checkout_complete", at(5)),
        ("grew", "add_to_cart", at(-5)),
        ("final", "page_view", at(31)),
    ]
    append_clean_events(
        shop, *(make_event(*row, processed_at=at(100)) for row in late_events)
    )
    run_to_completion(spark, start_query, checkpoint)
    assert (
        store_late_bursts(spark, shop.events, shop.bursts, shop.overtaken_bursts) == 2
    )
    expected = [
        ("grew", "u", at(-5), at(0), 2, True, 1),
        ("paid", "u", at(0), at(5), 2, False, 1),
    ]
    assert values(shop.overtaken_bursts.read(spark)) == expected


def test_multi_batch_backlog_drops_no_carts_with_default_lateness(
    spark, shop, medium_shop
):
    events = pq.read_table(f"{medium_shop}/cart_events.parquet").to_pylist()
    checkpoint = shop.checkpoint("detect")
    for i in range(6):
        append_clean_events(
            shop, *events[i * len(events) // 6 : (i + 1) * len(events) // 6]
        )
    source = CleanTable(shop.events.location, options={"maxFilesPerTrigger": "1"})
    run_to_completion(
        spark,
        partial(detect_abandonment, spark, source, shop.bursts, checkpoint, DRAIN),
        checkpoint,
    )
    assert_same_rows(
        collect_rows(shop.bursts.read(spark)),
        run_sql(medium_shop, ABANDONED_BURSTS).to_pylist(),
    )


def test_duplicate_add_after_finalized_purchase_sends_no_message(spark, shop):
    checkpoint = shop.checkpoint("dispatch")
    add_event = make_event("paid", "add_to_cart", at(0))
    start_query = partial(
        dispatch_on_abandonment, spark, shop.log, shop.ledger, checkpoint, DRAIN
    )
    append_log_records(
        shop,
        0,
        add_event,
        make_event("paid", "checkout_complete", at(5)),
        make_event("other", "page_view", at(100)),
    )
    crash_before_batch_commit(start_query)
    append_log_records(
        shop,
        10,
        add_event,
        make_event("was offline", "add_to_cart", at(days=-8)),
        taken=at(200),
    )
    run_to_completion(spark, start_query, checkpoint)
    assert values(shop.ledger.read(spark), "session_id") == [("was offline",)]


def test_cart_changes_are_emitted_once_as_log_time_advances(spark, shop):
    checkpoint = shop.checkpoint("lifecycle")
    start_query = partial(
        announce_cart_changes, spark, shop.log, shop.cart_changes, checkpoint, DRAIN
    )
    add_event = make_event("s", "add_to_cart", None)
    purchase_event = make_event("paid at once", "checkout_complete")
    append_log_records(
        shop,
        0,
        make_event("s", "page_view"),
        add_event,
        purchase_event,
        make_event("paid at once", "add_to_cart"),
        taken=at(0),
    )
    append_parquet_file(
        shop.log.location, schemas.LOG_RECORD, [make_log_record(9, "junk", at(31))]
    )
    crash_before_batch_commit(start_query)
    initial_changes = [
        ("s", "u", at(0), "opened", 2),
        ("s", "u", at(30), "abandoned", 2),
    ]
    assert values(shop.cart_changes.read(spark)) == initial_changes

    append_log_records(shop, 10, add_event, taken=at(40))
    append_log_records(shop, 20, make_event("s", "cart_view"), taken=at(100))
    start_query().awaitTermination()
    append_log_records(shop, 30, make_event("s", "checkout_start"), taken=at(100))
    append_log_records(shop, 40, make_event("s", "checkout_complete"), taken=at(130))
    run_to_completion(spark, start_query, checkpoint)
    later_changes = [
        ("s", "u", at(100), "resumed", 4),
        ("s", "u", at(130), "bought", 5),
    ]
    assert values(shop.cart_changes.read(spark)) == initial_changes + later_changes


def test_lifecycle_stream_evicts_inactive_carts_regardless_of_batch_frequency(
    spark, shop
):
    checkpoint = shop.checkpoint("lifecycle")
    for i in range(3):
        append_log_records(shop, i, make_event(f"s{i}", "add_to_cart", at(20 * i)))
        announce_cart_changes(
            spark, shop.log, shop.cart_changes, checkpoint, DRAIN
        ).awaitTermination()
    assert set(values(spark.read.parquet(f"{checkpoint}/waiting/0"), "session_id")) == {
        ("s1",),
        ("s2",),
    }


def test_streams_handle_empty_source_catalog_replacement_and_millisecond_timestamps(
    spark, shop
):
    def replace_catalog(category):
        shop.catalog.replace(
            frame(spark, schemas.PRODUCT, [{"product_id": "p", "category": category}])
        )

    shop.events.replace(frame(spark, schemas.CLEAN_EVENT, []))
    replace_catalog("old")
    streams = {
        "bursts": partial(
            detect_abandonment, spark, shop.events, lateness=timedelta(0)
        ),
        "live_carts": partial(maintain_carts, spark, shop.events),
        "hour_outcomes": partial(maintain_hourly_outcomes, spark, shop.events),
        "category_funnel": partial(
            maintain_category_funnel, spark, shop.events, shop.catalog
        ),
    }
    queries = [
        start_query(getattr(shop, name), shop.checkpoint(name), "100 milliseconds")
        for name, start_query in streams.items()
    ]
    try:
        for query in queries:
            query.processAllAvailable()
        # The second timestamp is in milliseconds, so it parses as the year 57140.
        for hour, timestamp in enumerate([1_741_000_000, 1_741_000_000_000]):
            event = {
                "user_id": "u",
                "session_id": f"s{hour}",
                "event_type": "add_to_cart",
                "timestamp": timestamp,
            }
            merge_new_events(
                make_raw_df(spark, [json.dumps(event)]), shop.events, now=at(hours=hour)
            )
            for query in queries:
                query.processAllAvailable()
            replace_catalog("new")
    finally:
        for query in queries:
            query.stop()
    assert [getattr(shop, name).read(spark).count() for name in streams] == [1, 2, 2, 8]


def test_live_carts_batch_writes_only_changed_rows(spark, shop):
    start_query = partial(
        maintain_carts,
        spark,
        shop.events,
        shop.live_carts,
        shop.checkpoint("carts"),
        DRAIN,
    )
    append_clean_events(
        shop, *(make_event(f"s{n}", "add_to_cart") for n in range(20_000))
    )
    start_query().awaitTermination()
    original_files = shop.live_carts.read(spark).inputFiles()
    append_clean_events(
        shop,
        *(
            make_event(f"s{n}", "cart_view" if n % 2 else "checkout_complete")
            for n in range(10)
        ),
    )
    start_query().awaitTermination()
    live_df = shop.live_carts.read(spark)
    assert (
        set(original_files) < set(live_df.inputFiles())
        and count_physical_rows(shop.live_carts.location) == 20_010
    )
    assert values(live_df.groupBy("item_count").count()) == [(1, 19_990), (2, 5)]


def test_sends_one_message_per_cart_despite_duplicates_replays_and_later_bursts(
    spark, shop
):
    checkpoint = shop.checkpoint("dispatch")
    start_query = partial(
        dispatch_on_abandonment, spark, shop.log, shop.ledger, checkpoint, DRAIN
    )
    add_event = make_event("s", "add_to_cart", at(0), product_id="a", price=20.0)
    append_log_records(
        shop,
        0,
        add_event | {"product_id": "b", "price": 500.0},
        make_event("stuck", "add_to_cart", at(0)),
    )
    start_query().awaitTermination()
    append_log_records(
        shop,
        10,
        add_event,
        add_event,
        make_event("stuck", "checkout_start", at(1)),
        make_event("s", "add_to_cart", at(90)),
    )
    crash_before_batch_commit(start_query)
    run_to_completion(spark, start_query, checkpoint)
    sent_messages = values(
        shop.ledger.read(spark), "session_id", "abandoned_at", "cart_value", "segment"
    )
    assert sent_messages == [
        ("s", at(0), 20.0, "urgency"),
        ("stuck", at(1), 20.0, "trouble"),
    ]


def test_streaming_holdout_group_matches_batch(spark, shop):
    users = [f"user-{n}" for n in range(40)]
    checkpoint = shop.checkpoint("dispatch")
    visits = (("add_to_cart", at(0)), ("page_view", at(90)))
    append_log_records(
        shop,
        0,
        *(
            make_event("s", event_type, event_time, user)
            for user in users
            for event_type, event_time in visits
        ),
    )
    dispatch_on_abandonment(
        spark, shop.log, shop.ledger, checkpoint, DRAIN, holdout_share=0.5
    ).awaitTermination()
    carts_df = assign_holdout(
        frame(spark, schemas.CART, [cart("s", user=user) for user in users]), 0.5
    )
    messaged_users = values(shop.ledger.read(spark), "user_id")
    assert 0 < len(messaged_users) < 40 and messaged_users == values(
        carts_df.filter("not held_out"), "user_id"
    )


def test_purchase_deletes_live_cart_and_replay_is_idempotent(spark, shop):
    start_query = partial(
        maintain_carts,
        spark,
        shop.events,
        shop.live_carts,
        shop.checkpoint("carts"),
        DRAIN,
    )
    append_clean_events(
        shop,
        make_event("a", "add_to_cart"),
        make_event("paid first", "checkout_complete"),
    )
    crash_before_batch_commit(start_query)
    append_clean_events(
        shop,
        make_event("a", "page_view", None),
        make_event("paid first", "add_to_cart"),
    )
    start_query().awaitTermination()
    assert values(
        shop.live_carts.read(spark), "session_id", "cart_value", "item_count"
    ) == [("a", 20.0, 2)]
    append_clean_events(shop, make_event("a", "checkout_complete", at(days=-100)))
    start_query().awaitTermination()
    assert shop.live_carts.read(spark).isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_live_carts_match_full_rebuild_regardless_of_batch_boundaries(spark, shop):
    events = generate_edge_case_tables()["cart_events"]
    for i in range(3):
        append_clean_events(shop, *events[i::3])
    source = CleanTable(shop.events.location, options={"maxFilesPerTrigger": "1"})
    maintain_carts(
        spark, source, shop.live_carts, shop.checkpoint("carts"), DRAIN
    ).awaitTermination()
    live_df = shop.live_carts.read(spark)
    assert values(live_df) == values(
        abandoned_carts(aggregate_sessions(shop.events.read(spark))), *live_df.columns
    )
    assert len(live_df.inputFiles()) == 3


def test_late_purchase_updates_hourly_outcomes(spark, shop):
    start_query = partial(
        maintain_hourly_outcomes,
        spark,
        shop.events,
        shop.hour_outcomes,
        shop.checkpoint("hours"),
        DRAIN,
    )
    append_clean_events(
        shop,
        make_event("a", "add_to_cart"),
        make_event("b", "add_to_cart", price=7.0),
        make_event("a", "add_to_cart", at(60)),
    )
    crash_before_batch_commit(start_query)
    append_clean_events(
        shop,
        make_event("a", "checkout_complete", at(59), "another user"),
        make_event("b", "add_to_cart", at(1), price=7.0),
    )
    start_query().awaitTermination()

    def read_hourly_outcomes():
        return values(shop.hour_outcomes.read(spark).drop("lost_amount", "batch_id"))

    assert read_hourly_outcomes() == [(at(0), 2, 1, 1, 14.0), (at(60), 1, 1, 0, 10.0)]

    append_clean_events(
        shop,
        make_event("c", "add_to_cart", price=0.005),
        make_event("a", "checkout_complete", at(61)),
    )
    crash_before_batch_commit(start_query)
    start_query().awaitTermination()
    expected = [(at(0), 3, 2, 1, 14.01), (at(60), 1, 0, 1, 0.0)]
    assert read_hourly_outcomes() == expected
    maintain_hourly_outcomes(
        spark, shop.events, shop.hour_outcomes, shop.checkpoint("new"), DRAIN
    ).awaitTermination()
    assert read_hourly_outcomes() == expected


def test_event_is_counted_once_in_each_of_four_sliding_windows(spark, shop):
    append_parquet_file(
        shop.catalog.location,
        schemas.PRODUCT,
        [{"product_id": "listed", "category": None}],
    )
    target = shop.category_funnel
    start_query = partial(
        maintain_category_funnel,
        spark,
        shop.events,
        shop.catalog,
        target,
        shop.checkpoint("f"),
        DRAIN,
    )
    append_clean_events(
        shop, make_event("a", "add_to_cart", at(15), product_id="listed")
    )
    crash_before_batch_commit(start_query)
    append_clean_events(shop, make_event("b", "add_to_cart", at(14), product_id=None))
    start_query().awaitTermination()
    expected_adds = {-45: 1, -30: 2, -15: 2, 0: 2, 15: 1}
    assert values(target.read(spark), "window_start", "category", "adds") == [
        (at(n), None, expected_adds[n]) for n in expected_adds
    ]


def test_push_escalation_waits_for_slower_stream(spark, shop):
    checkpoint = shop.checkpoint("escalate")
    zero_lateness = timedelta(0)
    tables = shop.ledger, shop.engagement, shop.due_pushes
    start_query = partial(
        escalate_unclicked, spark, *tables, checkpoint, DRAIN, lateness=zero_lateness
    )
    emails = [
        message("opened"),
        message("opened"),
        message("clicked"),
        message("recent", at(days=3)),
    ]
    append_parquet_file(shop.ledger.location, schemas.ACTION, emails)
    opens = [touch(session_id, "open", at(5)) for session_id in ("opened", "clicked")]
    append_parquet_file(shop.engagement.location, schemas.ENGAGEMENT, opens)
    start_query().awaitTermination()
    assert shop.due_pushes.read_or_empty(spark).isEmpty()

    clicks = [
        touch("clicked", "click", at(hours=24)),
        touch("opened", "click", at(1, hours=24)),
    ]
    append_parquet_file(
        shop.engagement.location,
        schemas.ENGAGEMENT,
        [*clicks, touch("recent", "open", at(1, days=3))],
    )
    crash_before_batch_commit(start_query)
    assert values(shop.due_pushes.read(spark)) == [
        ("opened", "u", at(0), at(5), at(hours=24))
    ]
    run_to_completion(spark, start_query, checkpoint)
    assert values(shop.due_pushes.read(spark), "session_id") == [
        ("opened",),
        ("recent",),
    ]


def test_late_arriving_open_still_triggers_push(spark, shop):
    tables = shop.ledger, shop.engagement, shop.due_pushes
    start_query = partial(
        escalate_unclicked, spark, *tables, shop.checkpoint("escalate"), DRAIN
    )
    append_parquet_file(
        shop.ledger.location,
        schemas.ACTION,
        [message("slow"), message("recent", at(days=30))],
    )
    append_parquet_file(
        shop.engagement.location,
        schemas.ENGAGEMENT,
        [touch(session_id, "open", at(days=29)) for session_id in "ab"],
    )
    start_query().awaitTermination()
    opens = [
        touch("slow", "open", at(hours=23)),
        touch("recent", "open", at(1, days=30)),
    ]
    append_parquet_file(shop.engagement.location, schemas.ENGAGEMENT, opens)
    start_query().awaitTermination()
    assert values(shop.due_pushes.read(spark), "session_id") == [("slow",)]


@pytest.mark.parametrize(
    "ahead", [timedelta(days=2), timedelta(days=365)], ids=["days", "year"]
)
def test_single_future_timestamp_does_not_trigger_push_for_clicked_email(
    spark, shop, ahead
):
    tables = shop.ledger, shop.engagement, shop.due_pushes
    start_query = partial(
        escalate_unclicked, spark, *tables, shop.checkpoint("escalate"), DRAIN
    )
    append_parquet_file(
        shop.ledger.location,
        schemas.ACTION,
        [message("clicks"), message("recent", at(days=3))],
    )
    opens = [
        touch("clicks", "open", at(5)),
        touch("wrong clock", "open", at(0) + ahead),
    ]
    for engagement_events in (opens, [touch("clicks", "click", at(6))]):
        append_parquet_file(
            shop.engagement.location, schemas.ENGAGEMENT, engagement_events
        )
        start_query().awaitTermination()
    assert shop.due_pushes.read_or_empty(spark).isEmpty()


def test_streams_can_be_chained_through_partitioned_clean_table(spark, shop):
    append_log_records(
        shop, 0, make_event("a", "add_to_cart"), make_event("a", "", at(1))
    )
    clean_stream(
        spark, shop.log, shop.events, shop.checkpoint("clean"), DRAIN
    ).awaitTermination()
    maintain_carts(
        spark, shop.events, shop.live_carts, shop.checkpoint("carts"), DRAIN
    ).awaitTermination()
    assert values(
        shop.live_carts.read(spark), "session_id", "item_count", "last_event_time"
    ) == [("a", 2, at(1))]
