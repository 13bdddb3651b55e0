"""Funnel steps and the expressions that classify a session as abandoned or converted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types emitted by producers, in funnel order.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
CART_VIEW = "cart_view"
CHECKOUT_START = "checkout_start"
CHECKOUT_COMPLETE = "checkout_complete"
FUNNEL_STEPS = (PAGE_VIEW, ADD_TO_CART, CART_VIEW, CHECKOUT_START, CHECKOUT_COMPLETE)


def is_event_type(*event_types: str) -> Column:
    """Return whether the event has one of the given types (case-sensitive)."""
    return F.col("event_type").isin(*event_types)


def has_timestamp() -> Column:
    """Return whether the event timestamp is non-null."""
    return F.col("event_timestamp").isNotNull()


def step_number() -> Column:
    """Return the event type's zero-based index in ``FUNNEL_STEPS``, or null for other types."""
    return F.coalesce(
        *(F.when(is_event_type(step), index) for index, step in enumerate(FUNNEL_STEPS))
    )


def step_name(index: Column) -> Column:
    """Return the event type at the given funnel index. Inverse of ``step_number``."""
    return F.get(F.lit(list(FUNNEL_STEPS)), index)


def timestamp_if_type(event_type: str) -> Column:
    """Return the event timestamp if the event has the given type, otherwise null."""
    return F.when(is_event_type(event_type), F.col("event_timestamp"))


def count_events(event_type: str) -> Column:
    """Count the events of the given type in each group."""
    return F.count_if(is_event_type(event_type))


def outcome_counts() -> list[Column]:
    """Return the ``add_count`` and ``checkout_count`` aggregates required by the predicates below."""
    return [
        count_events(ADD_TO_CART).alias("add_count"),
        count_events(CHECKOUT_COMPLETE).alias("checkout_count"),
    ]


def summed_outcome_counts() -> list[Column]:
    """Return aggregates that roll up ``outcome_counts`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("add_count", "checkout_count")]


def is_converted() -> Column:
    """Return whether there is a completed checkout, with or without an add-to-cart event."""
    return F.col("checkout_count") > 0


def is_abandoned() -> Column:
    """Return whether there is an add-to-cart event and no completed checkout, regardless of event order."""
    return (F.col("add_count") > 0) & ~is_converted()


def outcome() -> Column:
    """Classify the outcome as 'purchased', 'abandoned' or 'browse_only'."""
    return (
        F.when(is_converted(), "purchased")
        .when(is_abandoned(), "abandoned")
        .otherwise("browse_only")
    )
