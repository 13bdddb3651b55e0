"""Predict cart abandonment risk at the time of the first add-to-cart event."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.joins import skew_safe_join
from cartflow.algorithms.ordered import running_sum, with_window_measures
from cartflow.functions.funnel import (
    ADD_TO_CART,
    CHECKOUT_COMPLETE,
    PAGE_VIEW,
    is_converted,
    has_timestamp,
    is_event_type,
    timestamp_if_type,
)
from cartflow.functions.money import is_finite
from cartflow.functions.times import SECOND, to_micros, micros_between
from cartflow.models import logistic
from cartflow.operators.sessions import aggregate_sessions
from cartflow.schemas import CART_KEY


def build_first_add_snapshots(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per session with a timestamped add-to-cart: its state as of ``first_add_at`` and its outcome.

    Only ``abandoned`` and ``bought_at`` use later data. No feature reads them, which avoids target leakage.
    """
    line_item = F.struct(
        F.col("event_timestamp").alias("at"), "product_id", "price", "quantity"
    )
    sessions = aggregate_sessions(
        events.filter(is_event_type(PAGE_VIEW, ADD_TO_CART, CHECKOUT_COMPLETE)),
        F.min(F.when(has_timestamp() & is_event_type(ADD_TO_CART), line_item)).alias(
            "line"
        ),
        F.min(timestamp_if_type(PAGE_VIEW)).alias("first_view"),
        F.min(timestamp_if_type(CHECKOUT_COMPLETE)).alias("bought_at"),
    )
    # Each session contributes up to two events to the user's history: its first add-to-cart and its purchase.
    add_event = F.struct(F.col("line.at").alias("at"), F.lit(True).alias("is_add"))
    purchase_event = F.struct(
        F.col("bought_at").alias("at"), F.lit(False).alias("is_add")
    )
    timeline = sessions.select(
        *CART_KEY,
        F.inline(F.array(add_event, purchase_event)),
        "line.product_id",
        "line.price",
        "line.quantity",
        F.greatest(
            micros_between("first_view", "line.at") / to_micros(SECOND), F.lit(0.0)
        ).alias("seconds_browsed"),
        (~is_converted()).alias("abandoned"),
        "bought_at",
    )
    history = with_window_measures(
        timeline.filter(F.isnotnull("at")),
        ["user_id"],
        ["at", "is_add", "session_id"],
        carts_so_far=running_sum(F.col("is_add").cast("int")),
        purchases_so_far=running_sum((~F.col("is_add")).cast("int")),
    )
    carts = (
        history.filter("is_add").drop("is_add").withColumnRenamed("at", "first_add_at")
    )
    return skew_safe_join(
        carts, catalog.select("product_id", "category", "list_price"), ["product_id"]
    )


def _feature_columns() -> dict[str, Column]:
    def safe_log(col_name: str) -> Column:
        return F.when(is_finite(col_name), F.log(col_name))

    def clip(value: Column, low: float, high: float) -> Column:
        return F.when(value < low, low).when(value > high, high).otherwise(value)

    log_value = safe_log("price") + safe_log("quantity")
    log_markup = safe_log("price") - safe_log("list_price")
    return {
        "value": clip(log_value, 0, 7),
        "no_value": log_value.isNull().cast("double"),
        "markup": clip(log_markup, -0.15, 0.15),
        "no_markup": log_markup.isNull().cast("double"),
        "category": F.col("category"),
        "browsing": clip(F.log1p("seconds_browsed"), 0, 7),
        "returning": (F.col("carts_so_far") > 1).cast("double"),
        "carts": clip(F.log("carts_so_far"), 0, 4),
        "buying_rate": clip(
            F.col("purchases_so_far") / (F.col("carts_so_far") + 1), 0, 1
        ),
    }


def train(carts: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Train on ``build_first_add_snapshots`` output, using only carts and purchases before ``cutoff``.

    The model is saved to ``model_path``, which must not already exist.
    """
    purchased_before_cutoff = (F.col("bought_at") < F.lit(cutoff)).eqNullSafe(True)
    logistic.fit(
        carts.filter(F.col("first_add_at") < F.lit(cutoff)),
        ~purchased_before_cutoff,
        _feature_columns(),
    ).save(model_path)


def score(carts: DataFrame, model_path: str) -> DataFrame:
    """Add a ``risk`` column to ``build_first_add_snapshots`` output, using the model saved at ``model_path``."""
    return logistic.with_probability(
        carts, PipelineModel.load(model_path), _feature_columns(), "risk"
    )
