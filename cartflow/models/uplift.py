"""Uplift model that estimates the effect of a discount on each cart, trained on past discount experiments.

A single model (an S-learner) predicts a purchase from the cart features, the discount and their interactions. Uplift
is the difference between its predictions for the same cart with and without a discount. This is a causal effect only
to the extent that past discounts were assigned at random, or depended only on the features used here.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.asof import join_last
from cartflow.algorithms.joins import skew_safe_join
from cartflow.functions.funnel import (
    ADD_TO_CART,
    CHECKOUT_COMPLETE,
    CHECKOUT_START,
    is_abandoned,
    is_event_type,
)
from cartflow.functions.money import to_money_or_zero
from cartflow.functions.rules import DISCOUNT, ContactLimits
from cartflow.functions.times import HOUR, to_micros, micros_between, shift_time
from cartflow.models import logistic
from cartflow.operators.campaigns import (
    RESPONSE_WINDOW,
    estimate_treatment_effect,
    get_first_messages,
    get_purchase_times,
    with_next_purchase,
)
from cartflow.operators.sessions import aggregate_sessions
from cartflow.schemas import CART_KEY, EVENT_KEY
from cartflow.sources.scratch import materialize, materialize_with_metrics

# Shoppers whose carts are excluded from training and used for validation.
_VALIDATION_HOLDOUT = ContactLimits(holdout_share=0.2, salt="uplift-validation")


def get_open_carts_at_decision(
    ledger: DataFrame, events: DataFrame, window: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Return a point-in-time snapshot of each cart that was open at its offer decision time, ``decided_at``.

    For a messaged cart, this is the ``dispatched_at`` of its first message. For any other cart it is now, defined as
    the latest ``processed_at``. ``purchased`` indicates whether the shopper bought within ``window``. It is null
    until the window has elapsed, since counting only the early buyers would bias the model.
    """
    funnel_events = events.filter(
        is_event_type(ADD_TO_CART, CHECKOUT_START, CHECKOUT_COMPLETE)
    )
    funnel_events = funnel_events.select(
        *EVENT_KEY, "price", "quantity", "processed_at"
    )
    funnel_events, metrics = materialize_with_metrics(
        funnel_events, now=F.max(F.unix_micros("processed_at"))
    )
    now = F.timestamp_micros(F.lit(metrics["now"]).cast("long"))

    messages = (
        get_first_messages(ledger)
        .withColumn("discounted", F.col("segment") == DISCOUNT)
        .drop("segment", "channel")
    )
    prior_events = skew_safe_join(
        funnel_events, materialize(messages), CART_KEY
    ).withColumn("decided_at", F.coalesce("dispatched_at", now))
    prior_events = prior_events.filter(
        "dispatched_at IS NULL OR event_timestamp < dispatched_at"
    )
    carts = aggregate_sessions(prior_events, keys=[*messages.columns, "decided_at"])
    carts = carts.filter(is_abandoned()).select(
        *messages.columns,
        "decided_at",
        to_money_or_zero("added_amount").alias("cart_value"),
        (F.col("attempts") > 0).alias("stalled"),
        _VALIDATION_HOLDOUT.is_held_out().alias("held_out"),
    )
    carts = join_last(
        carts,
        get_purchase_times(funnel_events, "last_bought"),
        ["user_id"],
        "decided_at",
        "last_bought",
    )
    purchased = F.when(
        shift_time("dispatched_at", window) <= now, F.isnotnull("purchased_at")
    )
    outcomes = with_next_purchase(carts, funnel_events, "decided_at", window)
    return outcomes.withColumn("purchased", purchased).drop("purchased_at")


def _feature_columns(discounted: Column) -> dict[str, Column]:
    hours_since_purchase = micros_between("last_bought", "decided_at") / to_micros(HOUR)
    features = {
        "value": F.least(F.log1p(F.greatest("cart_value", F.lit(0.0))), F.lit(8.0)) - 4,
        "stalled": F.col("stalled").cast("double"),
        "customer": F.isnotnull("last_bought").cast("double"),
        # Stays close to 1 for shared accounts with frequent purchases.
        "just_bought": F.zeroifnull(F.exp(-hours_since_purchase / 24)),
    }
    treated = discounted.cast("double")
    return {
        **features,
        "discount": treated,
        **{f"discount_{name}": treated * feature for name, feature in features.items()},
    }


def train(carts: DataFrame, model_path: str) -> None:
    """Train on ``get_open_carts_at_decision`` output and save the model to ``model_path``, which must not already exist.

    Held-out carts and carts with an unknown outcome are excluded.
    """
    training_data = carts.filter(F.isnotnull("purchased") & ~F.col("held_out"))
    logistic.fit(
        training_data,
        F.col("purchased"),
        _feature_columns(F.col("discounted")),
        penalty=0.002,
    ).save(model_path)


def with_uplift(carts: DataFrame, model_path: str, discount: float = 0.1) -> DataFrame:
    """Add purchase probabilities with and without a discount, their difference (``uplift``) and ``offer_discount``.

    A discount is offered only if the incremental revenue exceeds its cost on purchases that would have happened anyway.
    """
    model = PipelineModel.load(model_path)
    carts = logistic.with_probability(
        carts, model, _feature_columns(F.lit(False)), "chance_without"
    )
    carts = logistic.with_probability(
        carts, model, _feature_columns(F.lit(True)), "chance_with"
    )
    p_treated = F.col("chance_with")
    p_control = F.col("chance_without")
    return carts.withColumns(
        {
            "uplift": p_treated - p_control,
            "offer_discount": p_treated * (1 - discount) > p_control,
        }
    )


def validate(scored: DataFrame) -> DataFrame:
    """Compare predicted uplift with the observed ``effect`` on held-out carts, grouped by ``offer_discount``."""
    holdout_groups = scored.filter(
        F.col("held_out") & F.isnotnull("purchased")
    ).groupBy("offer_discount")
    return estimate_treatment_effect(
        holdout_groups,
        "discounted",
        F.col("purchased"),
        F.avg("uplift").alias("predicted_uplift"),
    )
