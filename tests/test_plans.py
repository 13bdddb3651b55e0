"""Tests for scans and shuffles in the core queries, which determine cost at scale but are not visible in results."""

import re

import pytest
from pyspark.sql import functions as F

from cartflow import schemas
from cartflow.operators.baskets import build_baskets
from cartflow.operators.cleaning import clean_events
from cartflow.operators.hourly import hourly_stats, session_hours
from cartflow.plans import carts, journeys, predictions, products, recovery, trends
from cartflow.sources.shop import Shop
from cartflow.sources.table import Table
from tests.support import make_event, frame


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan):
    """Return the physical plan's operator names from the scan upwards, excluding projections."""
    return re.findall(r"^\(\d+\) (?!Project)(\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct(<.*>)", plan)))
    )


def test_cart_query_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, small_shop, plan_of
):
    plan = plan_of(carts.abandoned_carts_min_span(spark, small_shop))
    assert get_scanned_columns(plan) == {*schemas.EVENT_KEY, "price", "quantity"}
    assert steps(plan)[:4] == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]
    assert steps(plan).count("Exchange") == 1


def test_hourly_stats_use_single_scan_and_no_join(spark, small_shop, plan_of):
    plan = plan_of(hourly_stats(session_hours(Shop(small_shop).events.read(spark))))
    assert (
        steps(plan).count("Scan") == 1 and "Join" not in plan and "Expand" not in plan
    )


def test_cleaning_parses_payload_once_and_partially_deduplicates_before_single_shuffle(
    spark, small_shop, plan_of
):
    plan = plan_of(clean_events(Shop(small_shop).raw.read(spark)))
    assert get_scanned_columns(plan) == {"raw_event"}
    assert plan.count("from_json(StructField(body") == 1
    assert steps(plan).count("Exchange") == 1 and "partial_min" in plan


def test_timestamp_and_sent_flag_filters_are_pushed_down(spark, small_shop, plan_of):
    assert "LessThanOrEqual(event_timestamp" in plan_of(
        carts.inactive_carts_as_of(spark, small_shop)
    )
    assert "Not(EqualTo(recovery_sent,true))" in plan_of(
        recovery.recovery_summary(spark, small_shop)
    )


def test_top_carts_query_avoids_global_sort(spark, small_shop, plan_of):
    assert (
        steps(plan_of(carts.top_abandoned_carts(spark, small_shop)))[-1]
        == "TakeOrderedAndProject"
    )


def test_event_type_filter_prunes_partitions_when_null_partition_exists(
    spark, shop, plan_of
):
    shop.events.replace(
        frame(
            spark,
            schemas.CLEAN_EVENT,
            [make_event("s", event_type) for event_type in ("add_to_cart", "")],
        )
    )
    type_partition_filters, null_partition_filters = re.findall(
        r"PartitionFilters: (.*)", plan_of(build_baskets(shop.events.read(spark)))
    )
    assert (
        "IN (add_to_cart,checkout_complete)" in type_partition_filters
        and "isnull(event_type" in null_partition_filters
    )


@pytest.mark.parametrize(
    "query",
    [
        recovery.classify_by_history,
        recovery.next_recovery_action,
        recovery.recovery_queue,
        recovery.carts_inflated_by_retries,
        journeys.ordered_funnel,
        journeys.event_transitions,
        journeys.top_session_paths,
        trends.peak_open_carts,
        products.product_name_history,
        predictions.estimate_discount_uplift,
    ],
    ids=lambda query: query.__name__,
)
def test_large_table_is_scanned_once(spark, small_shop, monkeypatch, query):
    table = (
        Shop(small_shop).carts
        if query is recovery.recovery_queue
        else Shop(small_shop).events
    )
    row_count = table.read(spark).count()
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Table.read
    count_rows_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_and_count(self, session):
        return (
            original_read(self, session).filter(count_rows_udf())
            if self == table
            else original_read(self, session)
        )

    monkeypatch.setattr(Table, "read", read_and_count)
    query(spark, small_shop).write.format("noop").mode("overwrite").save()
    assert rows_read.value == row_count
