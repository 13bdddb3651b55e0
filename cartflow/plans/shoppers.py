"""Plans for analysing shopper behaviour across sessions."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import shoppers
from cartflow.sources.shop import Shop, ShopSource


def visits_by_inactivity_gap(
    spark: SparkSession, source: ShopSource, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each shopper's events into visits with outcomes, splitting on inactivity longer than ``gap``."""
    return shoppers.sessionize_visits(Shop.of(source).events.read(spark), gap)


def shopper_profiles(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Build one recovery profile per shopper to identify repeat abandoners."""
    return shoppers.build_profiles(Shop.of(source).events.read(spark))


def abandoner_cohorts(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count returning and purchasing shoppers by cohort and weeks since their first abandoned cart."""
    return shoppers.build_abandoner_cohorts(Shop.of(source).events.read(spark))


def abandoned_items_bought_later(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Match each abandoned item to the shopper's next purchase of it within a week, if any."""
    return shoppers.find_items_bought_later(Shop.of(source).events.read(spark))


def time_to_purchase_curve(
    spark: SparkSession,
    source: ShopSource,
    as_of: datetime = datetime(2025, 4, 14, tzinfo=UTC),
) -> DataFrame:
    """Estimate the survival curve from abandonment to next purchase, censoring unconverted carts at ``as_of``."""
    return shoppers.estimate_time_to_purchase(Shop.of(source).events.read(spark), as_of)


def link_shopper_ids(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Resolve user ids linked by shared sessions to a single shopper id."""
    return shoppers.resolve_shopper_ids(Shop.of(source).events.read(spark))
