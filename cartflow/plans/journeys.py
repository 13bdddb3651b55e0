"""Plans for analysing shopper behaviour within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import journeys
from cartflow.sources.shop import Shop, ShopSource


def ordered_funnel(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count the sessions that reach each funnel step, by day."""
    return journeys.compute_ordered_funnel(Shop.of(source).events.read(spark))


def event_transitions(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute transition frequencies, exit rates and time to the next event for each step."""
    return journeys.compute_transitions(Shop.of(source).events.read(spark))


def top_session_paths(
    spark: SparkSession, source: ShopSource, count: int = 20
) -> DataFrame:
    """Return the ``count`` most frequent session paths for each outcome, abandoned or purchased."""
    return journeys.get_top_paths(Shop.of(source).events.read(spark), count)


def purchase_chance_by_step(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute the probability of an eventual purchase for each product and step."""
    return journeys.compute_purchase_probabilities(Shop.of(source).events.read(spark))


def silence_threshold_sweep(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compare inactivity thresholds for cart abandonment by their false positives."""
    return journeys.sweep_inactivity_thresholds(Shop.of(source).events.read(spark))


def automated_sessions(
    spark: SparkSession, source: ShopSource, min_events: int = 20
) -> DataFrame:
    """Detect likely bot sessions with at least ``min_events`` events within one minute."""
    return journeys.detect_automated_sessions(
        Shop.of(source).events.read(spark), min_events
    )
