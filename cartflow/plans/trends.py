"""Plans for analysing abandonment over time and by cart value."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cartflow.jobs.analysis import store_daily_audience
from cartflow.operators import sketches, trends
from cartflow.sources.shop import Shop, ShopSource


def daily_outcome_trend(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute abandonment and lost value by calendar day, with a trailing seven-day rate."""
    return trends.compute_daily_outcomes(Shop.of(source).events.read(spark))


def local_weekday_hour_outcomes(
    spark: SparkSession, source: ShopSource, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Compute abandonment by weekday and hour in the shop's local time zone."""
    return trends.compute_weekday_hour_outcomes(
        Shop.of(source).events.read(spark), zone
    )


def outcomes_by_value_decile(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute abandonment by cart value decile."""
    return trends.compute_outcomes_by_decile(Shop.of(source).events.read(spark))


def peak_open_carts(
    spark: SparkSession, source: ShopSource, lifetime: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute the peak number of concurrently open carts for each day."""
    return trends.compute_peak_open_carts(Shop.of(source).events.read(spark), lifetime)


def checkout_failure_alerts(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Flag hours with an unusually high rate of checkouts that were started but never completed."""
    return trends.compute_checkout_failure_alerts(Shop.of(source).events.read(spark))


def approx_hourly_sessions(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Estimate distinct session and shopper counts by hour of day."""
    return sketches.estimate_hourly_audience(Shop.of(source).events.read(spark))


def approx_rolling_abandoners(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Estimate the recovery audience over rolling 1-, 7- and 28-day windows from stored daily sketches."""
    audience = Shop.sandbox(spark, "audience").daily_audience
    store_daily_audience(spark, Shop.of(source).events, audience)
    return sketches.estimate_rolling_audience(audience.read(spark))


def approx_cart_value_percentiles(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Estimate weekly percentiles of abandoned cart value."""
    return sketches.estimate_weekly_value_percentiles(Shop.of(source).carts.read(spark))
