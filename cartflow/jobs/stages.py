"""The four pipeline stages from the event log to the recovery outbox. Each reads the previous stage's output."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cartflow.functions.rules import (
    DEFAULT_RULES,
    NO_LIMITS,
    ContactLimits,
    RecoveryRules,
)
from cartflow.jobs.analysis import refresh_carts, run_analysis
from cartflow.jobs.cleaning import merge_new_events, rebuild_clean_table
from cartflow.jobs.recovery import dispatch
from cartflow.operators.cleaning import parse_events
from cartflow.schemas import CART_KEY
from cartflow.sources.shop import Shop
from cartflow.streaming.landing import land_stream
from cartflow.streaming.runner import DRAIN

STAGES = ("land", "clean", "analyse", "recover")


def run_stages(
    spark: SparkSession,
    shop: Shop,
    stages: Collection[str] = STAGES,
    min_span_minutes: float = 0,
    rules: RecoveryRules = DEFAULT_RULES,
    limits: ContactLimits = NO_LIMITS,
) -> None:
    """Run the selected stages (all by default) in pipeline order. A rerun lands and sends only new data."""
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
    if "land" in stages:
        land_stream(
            spark, shop.log, shop.raw, shop.checkpoint("land"), DRAIN
        ).awaitTermination()
    if "clean" in stages:
        rebuild_clean_table(spark, shop.raw, shop.events)
    if "analyse" in stages:
        targets = [shop.lake_carts, shop.carts], [shop.lake_hourly, shop.hourly]
        run_analysis(spark, shop.events, *targets, min_span_minutes, shop.ledger)
    if "recover" in stages:
        dispatch(spark, shop.carts, shop.ledger, rules, limits)


def catch_up(records: DataFrame, shop: Shop, min_span_minutes: float = 0) -> None:
    """Incrementally update the clean table and the carts from recent raw ``records``.

    The cart keys to refresh come from the input records rather than the rows the merge inserted, so the next run
    recovers from a failure between the two steps. Hourly statistics are not updated until the next full analysis.
    """
    merge_new_events(records, shop.events)
    refresh_carts(
        parse_events(records, CART_KEY),
        shop.events,
        [shop.lake_carts, shop.carts],
        min_span_minutes,
    )
