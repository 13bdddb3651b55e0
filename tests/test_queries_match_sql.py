"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from cartflow.plans import (
    carts,
    carts_sql,
    ingestion,
    ingestion_sql,
    journeys,
    journeys_sql,
    products,
    products_sql,
    quality,
    quality_sql,
    realtime,
    realtime_sql,
    recovery,
    recovery_sql,
    shoppers,
    shoppers_sql,
    trends,
    trends_sql,
)
from cartflow.schemas import EVENT_KEY
from cartflow.sources.shop import Shop
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    SHOP_TABLES,
    assert_same_rows,
    append_parquet_file,
    collect_rows,
    run_sql,
)

SQL_BY_QUERY = {
    ingestion.land_event_stream: ingestion_sql.LANDED_RECORDS,
    ingestion.replay_events_to_topic: ingestion_sql.REPLAYED_EVENTS,
    ingestion.rebuild_clean_events: ingestion_sql.REBUILT_EVENTS,
    ingestion.backfill_raw_from_topic: ingestion_sql.BACKFILLED_RECORDS,
    ingestion.parse_raw_events: ingestion_sql.PARSED_EVENTS,
    ingestion.cleaning_audit: ingestion_sql.CLEANING_AUDIT,
    ingestion.merge_new_clean_events: ingestion_sql.MERGED_EVENTS,
    ingestion.quarantine_rejected_records: ingestion_sql.REJECTED_RECORDS,
    ingestion.replay_repaired_records: ingestion_sql.REPAIRED_EVENTS,
    quality.stage_row_counts: quality_sql.STAGE_ROW_COUNTS,
    quality.lost_offset_ranges: quality_sql.MISSING_OFFSET_RANGES,
    quality.arrival_delay_report: quality_sql.ARRIVAL_DELAYS,
    quality.sender_clock_errors: quality_sql.CLOCK_SKEW,
    quality.payload_schema_drift: quality_sql.PAYLOAD_FIELDS,
    quality.event_quality_checks: quality_sql.EVENT_CHECKS,
    quality.dedup_product_collisions: quality_sql.PRODUCT_COLLISIONS,
    carts.session_rollup: carts_sql.SESSION_ROLLUP,
    carts.distinct_sessions: carts_sql.DISTINCT_SESSIONS,
    carts.publish_abandoned_carts: carts_sql.ABANDONED_CARTS,
    carts.abandoned_carts_min_span: carts_sql.HALF_HOUR_CARTS,
    carts.abandoned_carts_adds_only: carts_sql.CARTS_BY_ADDS,
    carts.inactive_carts_as_of: carts_sql.INACTIVE_CARTS,
    carts.upsert_published_carts: carts_sql.UPSERTED_CARTS,
    carts.refresh_touched_carts: carts_sql.CAUGHT_UP_CARTS,
    carts.cart_changes_from_late_events: carts_sql.CART_CHANGES,
    carts.top_abandoned_carts: carts_sql.TOP_CARTS,
    carts.sessions_by_hour: carts_sql.SESSIONS_BY_HOUR,
    carts.abandoned_by_hour: carts_sql.ABANDONED_BY_HOUR,
    carts.converted_by_hour: carts_sql.CONVERTED_BY_HOUR,
    carts.publish_hourly_stats: carts_sql.HOURLY_STATS,
    carts.refresh_hourly_stats: carts_sql.REFRESHED_HOURLY_STATS,
    carts.hourly_breakdown_report: carts_sql.HOURLY_REPORT,
    carts.analysis_run_summary: carts_sql.RUN_SUMMARY,
    recovery.pending_recovery_actions: recovery_sql.PENDING_ACTIONS,
    recovery.recovery_summary: recovery_sql.ACTION_COUNTS,
    recovery.recovery_queue: recovery_sql.SENDING_ORDER,
    recovery.recovery_action_lines: recovery_sql.ACTION_LINES,
    recovery.dispatch_recovery_actions: recovery_sql.PENDING_ACTIONS,
    recovery.mark_carts_sent: recovery_sql.MARKED_CARTS,
    recovery.dispatch_after_rebuild: recovery_sql.UNMESSAGED_CART_ACTIONS,
    recovery.topic_to_recovery_run: recovery_sql.ACTIONS_FROM_LOG,
    recovery.checkout_dropoff_actions: recovery_sql.CHECKOUT_DROPOFFS,
    recovery.classify_by_history: recovery_sql.OFFERS_BY_HISTORY,
    recovery.escalate_to_push: recovery_sql.ESCALATIONS,
    recovery.next_recovery_action: recovery_sql.NEXT_ACTIONS,
    recovery.reconcile_sent_flags: recovery_sql.FLAG_MISMATCHES,
    recovery.cap_contact_frequency: recovery_sql.FREQUENCY_CAPPED_CONTACTS,
    recovery.dispatch_within_limits: recovery_sql.TOP_CART_PER_ELIGIBLE_SHOPPER,
    recovery.pending_carts_already_bought: recovery_sql.ALREADY_PURCHASED,
    recovery.carts_inflated_by_retries: recovery_sql.CARTS_WITH_RETRIES,
    recovery.recovery_campaign_results: recovery_sql.CAMPAIGN_RESULTS,
    recovery.results_by_send_delay: recovery_sql.RESULTS_BY_DELAY,
    recovery.attribute_purchases_to_actions: recovery_sql.ATTRIBUTED_PURCHASES,
    recovery.measure_messaging_effect: recovery_sql.MESSAGING_EFFECT,
    journeys.ordered_funnel: journeys_sql.ORDERED_FUNNEL,
    journeys.event_transitions: journeys_sql.TRANSITIONS,
    journeys.top_session_paths: journeys_sql.TOP_PATHS,
    journeys.silence_threshold_sweep: journeys_sql.INACTIVITY_THRESHOLD_SWEEP,
    journeys.automated_sessions: journeys_sql.AUTOMATED_SESSIONS,
    trends.daily_outcome_trend: trends_sql.DAILY_OUTCOMES,
    trends.local_weekday_hour_outcomes: trends_sql.BERLIN_WEEK_OUTCOMES,
    trends.outcomes_by_value_decile: trends_sql.DECILE_OUTCOMES,
    trends.peak_open_carts: trends_sql.PEAK_OPEN_CARTS,
    trends.checkout_failure_alerts: trends_sql.CHECKOUT_ALERTS,
    products.abandoned_cart_contents: products_sql.CART_CONTENTS,
    products.product_losses: products_sql.PRODUCT_LOSSES,
    products.top_lost_products: products_sql.TOP_LOST_PRODUCTS,
    products.lost_value_breakdown: products_sql.LOST_VALUE_CUBE,
    products.outcomes_by_price_offset: products_sql.PRICE_OFFSET_OUTCOMES,
    products.product_name_history: products_sql.NAME_HISTORY,
    products.carted_product_pairs: products_sql.PRODUCT_PAIRS,
    products.frequent_abandoned_bundles: products_sql.ABANDONED_ITEMSETS,
    shoppers.visits_by_inactivity_gap: shoppers_sql.VISITS,
    shoppers.shopper_profiles: shoppers_sql.PROFILES,
    shoppers.abandoner_cohorts: shoppers_sql.ABANDONER_COHORTS,
    shoppers.abandoned_items_bought_later: shoppers_sql.ITEMS_BOUGHT_LATER,
    shoppers.time_to_purchase_curve: shoppers_sql.TIME_TO_PURCHASE,
    shoppers.link_shopper_ids: shoppers_sql.LINKED_IDS,
    realtime.stream_clean_events: realtime_sql.EVENTS_FROM_LOG,
    realtime.stream_detect_abandoned_carts: realtime_sql.ABANDONED_BURSTS,
    realtime.stream_recovery_dispatch: realtime_sql.FIRST_BURST_ACTIONS,
    realtime.stream_hourly_outcomes: realtime_sql.CLOCK_HOUR_OUTCOMES,
    realtime.stream_category_funnel: realtime_sql.SLIDING_CATEGORY_FUNNEL,
    realtime.stream_escalate_unclicked: realtime_sql.DUE_PUSHES,
}

# Columns whose values depend on the wall clock or on JSON serialisation details.
EXCLUDED_COLUMNS = {
    ingestion.land_event_stream: ["ingestion_timestamp", "ingestion_date"],
    ingestion.replay_events_to_topic: ["payload"],
    ingestion.rebuild_clean_events: ["processed_at"],
}

STREAMING_QUERIES = [query for query in SQL_BY_QUERY if "stream" in query.__name__]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, any_shop, query):
    result_df = query(spark, any_shop).drop(*EXCLUDED_COLUMNS.get(query, []))
    expected = run_sql(any_shop, SQL_BY_QUERY[query])
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), expected.to_pylist())


@pytest.fixture(scope="module")
def trickling_shop(awkward_shop, tmp_path_factory):
    """Return the edge-case shop split into three micro-batches, each with part of every session and hour."""
    data_dir = tmp_path_factory.mktemp("trickling")
    rows_by_table = generate_edge_case_tables()
    table_configs = {}
    for name in ("cart_topic", "cart_events", "recovery_ledger", "recovery_engagement"):
        for batch_index in range(3):
            append_parquet_file(
                data_dir / name, SHOP_TABLES[name], rows_by_table[name][batch_index::3]
            )
        table_configs[name] = {
            "location": str(data_dir / name),
            "options": {"maxFilesPerTrigger": "1"},
        }
    return Shop(awkward_shop, table_configs)


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=lambda query: query.__name__)
def test_stream_matches_sql_across_micro_batches(spark, trickling_shop, query):
    expected = run_sql(trickling_shop.root, SQL_BY_QUERY[query])
    # Compare only keys for cleaning: when records share a key, deduplication keeps the one from the earliest micro-batch.
    columns = (
        EVENT_KEY if query is realtime.stream_clean_events else expected.column_names
    )
    assert_same_rows(
        collect_rows(query(spark, trickling_shop).select(*columns)),
        expected.select(columns).to_pylist(),
    )
