"""Tests for model quality on held-out data, temporal leakage, and edge-case or missing history."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import islice
from random import Random

import numpy as np
import pytest

from cartflow import schemas
from cartflow.models import uplift
from cartflow.models.recommendations import recommend
from cartflow.models.segments import segment
from cartflow.plans import predictions, predictions_sql
from cartflow.sources.shop import Shop
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    frame,
    message,
    collect_rows,
    run_sql,
    values,
    write_shop,
)

MARCH_24, MARCH_31, APRIL_7 = (
    datetime(2025, *month_day, tzinfo=UTC) for month_day in ((3, 24), (3, 31), (4, 7))
)
BEHAVIOUR_COLUMNS = ["sessions", "views", "adds", "checkout_starts", "checkouts"]
GROUND_TRUTH_SQL = {
    predictions.predict_abandonment: predictions_sql.LATER_CART_OUTCOMES,
    predictions.predict_message_click: predictions_sql.LATER_MESSAGE_CLICKS,
    predictions.segment_shoppers: predictions_sql.SHOPPER_BEHAVIOUR,
    predictions.forecast_abandoned_carts: predictions_sql.ABANDONED_IN_FORECAST_WEEK,
}


def area_under_curve(scores, labels):
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


@pytest.mark.parametrize("query", GROUND_TRUTH_SQL, ids=lambda query: query.__name__)
def test_ground_truth_columns_match_sql(spark, any_shop, query):
    expected = run_sql(any_shop, GROUND_TRUTH_SQL[query])
    assert_same_rows(
        collect_rows(query(spark, any_shop).select(*expected.column_names)),
        expected.to_pylist(),
    )


def test_abandonment_risk_meets_auc_and_calibration_thresholds(spark, medium_shop):
    scored_pdf = (
        predictions.predict_abandonment(spark, medium_shop).toArrow().to_pandas()
    )
    expected_pdf = (
        run_sql(medium_shop, predictions_sql.LATER_CART_OUTCOMES)
        .drop_columns("first_add_at")
        .to_pandas()
    )
    assert (
        len(scored_pdf)
        == len(expected_pdf)
        == len(scored_pdf.merge(expected_pdf))
        >= 900
    )
    assert area_under_curve(scored_pdf.risk, scored_pdf.abandoned) >= 0.62
    assert abs(scored_pdf.risk.mean() - scored_pdf.abandoned.mean()) <= 0.08


def test_abandonment_risk_ignores_events_with_future_or_null_timestamps(
    spark, awkward_shop, tmp_path
):
    tables = generate_edge_case_tables()
    tables["cart_events"] = [
        row
        for row in tables["cart_events"]
        if (row["event_timestamp"] or APRIL_7) < APRIL_7
    ]
    columns = ("session_id", "user_id", "first_add_at", "risk")
    full_scores = values(predictions.predict_abandonment(spark, awkward_shop), *columns)
    truncated_scores = values(
        predictions.predict_abandonment(spark, write_shop(tmp_path, **tables)), *columns
    )
    assert truncated_scores and all(0 <= risk <= 1 for *_, risk in full_scores)
    assert truncated_scores == [
        (*row[:3], pytest.approx(row[3], abs=1e-9))
        for row in full_scores
        if row[2] < APRIL_7
    ]


def test_click_probability_meets_auc_and_calibration_thresholds(spark, medium_shop):
    scored_pdf = (
        predictions.predict_message_click(spark, medium_shop).toArrow().to_pandas()
    )
    assert len(scored_pdf) >= 500 and not scored_pdf.duplicated(schemas.CART_KEY).any()
    assert area_under_curve(scored_pdf.click_chance, scored_pdf.clicked) >= 0.63
    assert abs(scored_pdf.click_chance.mean() - scored_pdf.clicked.mean()) <= 0.08


def test_click_probability_ignores_engagement_with_future_or_null_timestamps(
    spark, awkward_shop, tmp_path
):
    tables = generate_edge_case_tables()
    past_engagement = [
        row
        for row in tables["recovery_engagement"]
        if (row["engaged_at"] or MARCH_24) < MARCH_24
    ]
    shops = awkward_shop, write_shop(
        tmp_path, **tables | {"recovery_engagement": past_engagement}
    )
    full_scores, truncated_scores = (
        values(predictions.predict_message_click(spark, shop).drop("clicked"))
        for shop in shops
    )
    assert full_scores and truncated_scores == [
        (*row[:-1], pytest.approx(row[-1], abs=1e-9)) for row in full_scores
    ]


def test_click_probability_defaults_to_half_without_history(spark, tmp_path):
    shop = write_shop(
        tmp_path, recovery_ledger=[message("s", MARCH_31, segment="never seen")]
    )
    assert values(predictions.predict_message_click(spark, shop), "click_chance") == [
        (pytest.approx(0.5),)
    ]


def load_interactions(data_dir, later):
    products_by_user = defaultdict(set)
    for row in run_sql(data_dir, predictions_sql.PRODUCT_INTERACTIONS).to_pylist():
        if row["later"] == later:
            products_by_user[row["user_id"]].add(row["product_id"])
    return products_by_user


def test_recommendations_outperform_popularity_baseline(spark, large_shop):
    train_items = load_interactions(large_shop, later=False)
    test_items = load_interactions(large_shop, later=True)
    recommendations = defaultdict(list)
    for user, rank, product, _ in values(
        predictions.recommend_recovery_products(spark, large_shop)
    ):
        recommendations[user].append(product)
        assert rank == len(recommendations[user])
    assert {
        user: len(set(recommendations[user]) - train_items[user])
        for user in recommendations
    } == dict.fromkeys(train_items, 10)

    popularity = Counter(
        product for products in train_items.values() for product in products
    )
    popular_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline_hits = sum(
        not test_items[user].isdisjoint(
            take_unseen_products(popular_products, train_items[user])
        )
        for user in train_items
    )
    assert (
        sum(
            not test_items[user].isdisjoint(recommendations[user])
            for user in train_items
        )
        > 1.1 * baseline_hits
    )


def take_unseen_products(products, seen_products, count=10):
    return islice(
        (product for product in products if product not in seen_products), count
    )


def test_top_k_recommendations_are_prefix_of_full_ranking(spark, awkward_shop):
    shop = Shop(awkward_shop)
    train_items = load_interactions(awkward_shop, later=False)
    events_df = shop.events.read(spark)
    catalog_df = shop.catalog.read(spark)
    full_ranking, top_k = (
        values(recommend(events_df, catalog_df, MARCH_31, count)) for count in (99, 2)
    )
    unseen_counts = Counter(
        {user: 10 - len(seen_products) for user, seen_products in train_items.items()}
    )
    assert Counter(user for user, *_ in full_ranking) == unseen_counts
    assert top_k == [row for row in full_ranking if row[1] <= 2]


@pytest.mark.parametrize("data_dir", ["small_shop", "large_shop"])
def test_segments_explain_most_of_the_variance(spark, request, data_dir):
    shoppers_pdf = (
        predictions.segment_shoppers(spark, request.getfixturevalue(data_dir))
        .toArrow()
        .to_pandas()
    )
    features = np.log1p(shoppers_pdf[BEHAVIOUR_COLUMNS])
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(shoppers_pdf.segment_id).transform("mean")
    assert set(shoppers_pdf.segment_id) == set(range(5))
    assert shoppers_pdf.groupby(BEHAVIOUR_COLUMNS).segment_id.nunique().max() == 1
    assert (residuals**2).sum().sum() <= 0.4 * (features**2).sum().sum()


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, kinds):
    views_by_user = {
        f"{profile}-{suffix}": profile + 1
        for profile in range(kinds)
        for suffix in "ab"
    }
    events = [
        make_event("s", "page_view", at(n), user)
        for user in views_by_user
        for n in range(views_by_user[user])
    ]
    assignments = values(
        segment(frame(spark, schemas.CLEAN_EVENT, events)), "segment_id"
    )
    assert len(assignments) == 2 * kinds and {
        segment_id for (segment_id,) in assignments
    } == set(range(min(kinds, 5)))


def test_forecast_outperforms_mean_baseline(spark, large_shop):
    forecast_pdf = (
        predictions.forecast_abandoned_carts(spark, large_shop).toArrow().to_pandas()
    )
    baseline = run_sql(large_shop, predictions_sql.MEAN_ABANDONED_PER_HOUR)["carts"][
        0
    ].as_py()
    expected_total = sum(
        run_sql(large_shop, predictions_sql.ABANDONED_IN_FORECAST_WEEK)[
            "actual"
        ].to_pylist()
    )
    assert len(forecast_pdf) == 168 and forecast_pdf.actual.sum() == expected_total
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() <= 0.7 * (
        baseline - forecast_pdf.actual
    ).abs().sum()


def test_forecast_ignores_events_in_forecast_week(spark, awkward_shop, tmp_path):
    past_events = [
        row
        for row in generate_edge_case_tables()["cart_events"]
        if (row["event_timestamp"] or APRIL_7) < APRIL_7
    ]
    shops = awkward_shop, write_shop(tmp_path, cart_events=past_events)
    full_forecast, truncated_forecast = (
        values(predictions.forecast_abandoned_carts(spark, shop).drop("actual"))
        for shop in shops
    )
    assert all(
        math.isfinite(cart_count) and cart_count >= 0 for _, cart_count in full_forecast
    )
    assert truncated_forecast == [
        (hour, pytest.approx(cart_count)) for hour, cart_count in full_forecast
    ]


def test_forecast_uses_history_regardless_of_age(spark, medium_shop):
    start_dates = APRIL_7, APRIL_7.replace(month=9)
    forecast_dfs = (
        predictions.forecast_abandoned_carts(spark, medium_shop, start_date)
        for start_date in start_dates
    )
    april_total, september_total = (
        sum(cart_count for (cart_count,) in values(df, "forecast"))
        for df in forecast_dfs
    )
    assert september_total == pytest.approx(april_total, rel=0.15) and april_total > 0


def test_uplift_detects_treatment_effect_limited_to_high_value_carts(spark, tmp_path):
    rng, events, ledger = Random(8), [], []
    for i in range(6_000):
        shopper_id = f"n{i}"
        is_high_value = i % 2
        is_discounted = i // 2 % 2
        events.append(
            make_event(
                shopper_id,
                "add_to_cart",
                at(0),
                shopper_id,
                price=200.0 if is_high_value else 15.0,
                processed_at=at(days=9),
            )
        )
        ledger.append(
            message(
                shopper_id,
                at(60),
                shopper_id,
                segment="discount" if is_discounted else "standard",
            )
        )
        if rng.random() < ((0.1 + 0.3 * is_discounted) if is_high_value else 0.5):
            events.append(
                make_event(
                    f"{shopper_id} again", "checkout_complete", at(days=1), shopper_id
                )
            )
    events.append(make_event("too recent", "add_to_cart", at(days=8), price=15.0))
    ledger += [message("too recent", at(1, days=8)), message("no events")]
    events += [
        make_event(f"waiting {price}", "add_to_cart", at(days=8), price=price)
        for price in (15.0, 200.0)
    ]

    shop = write_shop(tmp_path, cart_events=events, recovery_ledger=ledger)
    scored_df = predictions.estimate_discount_uplift(spark, shop)
    unlabelled_rows = values(
        scored_df.where("purchased is null"), "session_id", "offer_discount"
    )
    assert unlabelled_rows == [
        ("too recent", False),
        ("waiting 15.0", False),
        ("waiting 200.0", True),
    ]
    scored_pdf = scored_df.toArrow().to_pandas()
    means_by_value = scored_pdf.groupby("cart_value")[
        ["uplift", "offer_discount"]
    ].mean()
    assert len(scored_pdf) == 6_003 and list(means_by_value.uplift) == pytest.approx(
        [0, 0.3], abs=0.05
    )
    assert list(means_by_value.offer_discount) == [0, 1]

    validation_rows = values(
        uplift.validate(scored_df),
        "offer_discount",
        "predicted_uplift",
        "effect",
        "std_error",
    )
    assert len(validation_rows) == 2 and all(
        abs(predicted - observed) < 3 * std_error
        for _, predicted, observed, std_error in validation_rows
    )
