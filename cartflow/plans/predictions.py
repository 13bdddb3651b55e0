"""Plans that train models on historical data and score later data."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.models import (
    abandonment,
    clicks,
    forecast,
    recommendations,
    segments,
    uplift,
)
from cartflow.schemas import CART_KEY
from cartflow.sources.scratch import new_scratch_path, materialize
from cartflow.sources.shop import Shop, ShopSource


def predict_abandonment(
    spark: SparkSession,
    source: ShopSource,
    cut: datetime = datetime(2025, 3, 31, tzinfo=UTC),
) -> DataFrame:
    """Return the predicted abandonment risk and actual outcome for each first add-to-cart at or after ``cut``."""
    shop = Shop.of(source)
    model_path = new_scratch_path(spark, "risk-model")
    carts = materialize(
        abandonment.build_first_add_snapshots(
            shop.events.read(spark), shop.catalog.read(spark)
        )
    )
    abandonment.train(carts, cut, model_path)
    scored = abandonment.score(
        carts.filter(F.col("first_add_at") >= F.lit(cut)), model_path
    )
    return scored.select(*CART_KEY, "first_add_at", "abandoned", "risk")


def predict_message_click(
    spark: SparkSession,
    source: ShopSource,
    cut: datetime = datetime(2025, 3, 24, tzinfo=UTC),
) -> DataFrame:
    """Return the predicted click probability and actual outcome for each message sent at or after ``cut``."""
    shop = Shop.of(source)
    model_path = new_scratch_path(spark, "click-model")
    messages = materialize(
        clicks.label_messages(shop.ledger.read(spark), shop.engagement.read(spark))
    )
    clicks.train(messages, cut, model_path)
    scored = clicks.score(
        messages.filter(F.col("dispatched_at") >= F.lit(cut)), model_path
    )
    return scored.select(
        *CART_KEY, "segment", "channel", "dispatched_at", "clicked", "click_chance"
    )


def recommend_recovery_products(
    spark: SparkSession,
    source: ShopSource,
    cut: datetime = datetime(2025, 3, 31, tzinfo=UTC),
) -> DataFrame:
    """Recommend ten unseen products per shopper, based on view and add-to-cart events before ``cut``."""
    shop = Shop.of(source)
    return recommendations.recommend(
        shop.events.read(spark), shop.catalog.read(spark), cut
    )


def segment_shoppers(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Cluster shoppers into five behavioural segments."""
    return segments.segment(Shop.of(source).events.read(spark))


def forecast_abandoned_carts(
    spark: SparkSession,
    source: ShopSource,
    start: datetime = datetime(2025, 4, 7, tzinfo=UTC),
    half_life: timedelta = timedelta(weeks=4),
) -> DataFrame:
    """Return forecast and actual hourly abandoned cart counts for the week beginning at ``start``."""
    events = Shop.of(source).events.read(spark)
    return forecast.with_actuals(
        forecast.forecast_week(events, start, half_life), events
    )


def estimate_discount_uplift(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Estimate a discount's purchase probability uplift and profitability for each open cart, messaged or not."""
    shop = Shop.of(source)
    model_path = new_scratch_path(spark, "uplift-model")
    carts = materialize(
        uplift.get_open_carts_at_decision(
            shop.ledger.read(spark), shop.events.read(spark)
        )
    )
    uplift.train(carts, model_path)
    return uplift.with_uplift(carts, model_path).drop("stalled", "last_bought")


def validate_discount_uplift(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compare predicted and observed uplift on shoppers held out from training."""
    return uplift.validate(estimate_discount_uplift(spark, source))
