"""Tests that queries handle the full range of timestamps accepted by the parser."""

import json
from itertools import product

import pytest

from cartflow import schemas
from cartflow.cli import named_queries
from cartflow.functions.funnel import FUNNEL_STEPS
from cartflow.jobs.stages import run_stages
from cartflow.operators.quality import compute_arrival_delays
from cartflow.sources.shop import Shop
from tests.support import (
    START,
    append_parquet_file,
    make_raw_df,
    make_log_record,
    touch,
    values,
    write_shop,
)

MAX_EPOCH_SECONDS = 2**63 // 10**6

# Queries that add to, subtract or round producer-supplied timestamps.
TIME_ARITHMETIC_QUERIES = """
arrival_delay_report sender_clock_errors inactive_carts_as_of cap_contact_frequency carts_inflated_by_retries
results_by_send_delay measure_messaging_effect event_transitions silence_threshold_sweep automated_sessions
daily_outcome_trend local_weekday_hour_outcomes peak_open_carts checkout_failure_alerts top_lost_products
visits_by_inactivity_gap abandoner_cohorts abandoned_items_bought_later time_to_purchase_curve
stream_detect_abandoned_carts stream_hourly_outcomes stream_category_funnel forecast_abandoned_carts
""".split()


@pytest.fixture(scope="module")
def extreme_shop(spark, tmp_path_factory):
    shop = Shop(write_shop(tmp_path_factory.mktemp("extreme")))
    timestamps = [-MAX_EPOCH_SECONDS, 1_741_000_000, MAX_EPOCH_SECONDS]
    timestamps_by_session = {
        "early": timestamps[:1],
        "late": timestamps[2:],
        "both": timestamps,
        "bought": timestamps,
    }
    payloads = [
        json.dumps(
            {
                "user_id": "u",
                "session_id": session_id,
                "product_id": "p",
                "event_type": step,
                "timestamp": timestamp,
            }
        )
        for session_id, session_timestamps in timestamps_by_session.items()
        for step, timestamp in product(
            FUNNEL_STEPS if session_id == "bought" else FUNNEL_STEPS[:-1],
            session_timestamps,
        )
    ]
    append_parquet_file(
        shop.log.location,
        schemas.LOG_RECORD,
        [make_log_record(offset, payload) for offset, payload in enumerate(payloads)],
    )
    append_parquet_file(
        shop.engagement.location, schemas.ENGAGEMENT, [touch("both", "open")]
    )
    shop.raw.replace(shop.raw.read(spark))
    run_stages(spark, shop)
    assert shop.events.read(spark).dropna(subset="event_timestamp").count() == len(
        payloads
    )
    return shop


@pytest.mark.parametrize("name", TIME_ARITHMETIC_QUERIES)
def test_query_handles_min_and_max_timestamps(spark, extreme_shop, name):
    named_queries()[name](spark, extreme_shop).write.format("noop").mode(
        "overwrite"
    ).save()


def test_delay_that_overflows_microseconds_is_still_counted(spark):
    delays_df = compute_arrival_delays(
        make_raw_df(spark, [f'{{"timestamp": {-MAX_EPOCH_SECONDS}}}'])
    )
    assert values(delays_df, "timed", "late", "median_delay") == [
        (1, 1, pytest.approx(MAX_EPOCH_SECONDS + START.timestamp()))
    ]
