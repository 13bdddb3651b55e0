"""Click probability model for recovery messages, using the features the sender controls: offer, channel and time."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.times import floor_divide, hour_of_day, weekday
from cartflow.models import logistic
from cartflow.operators.campaigns import get_first_messages
from cartflow.operators.recovery import aggregate_engagement
from cartflow.schemas import CART_KEY


def label_messages(ledger: DataFrame, engagement: DataFrame) -> DataFrame:
    """Return the first message for each cart, labelled with ``clicked`` and ``first_clicked_at``."""
    clicks = aggregate_engagement(engagement).select(
        *CART_KEY, "clicked", "first_clicked_at"
    )
    return (
        get_first_messages(ledger)
        .join(clicks, CART_KEY, "left")
        .fillna({"clicked": False})
    )


def _feature_columns() -> dict[str, Column]:
    # Bucket the hour at several granularities so the model can rely on the coarser buckets when data is sparse.
    hour_buckets = {
        f"{hours}_hours": floor_divide(hour_of_day("dispatched_at"), hours)
        for hours in (2, 3, 6)
    }
    return {
        "segment": F.col("segment"),
        "channel": F.col("channel"),
        "weekend": weekday("dispatched_at") >= 5,
        **{name: bucket.cast("string") for name, bucket in hour_buckets.items()},
    }


def train(messages: DataFrame, until: datetime, model_path: str) -> None:
    """Train on ``label_messages`` output and save the model to ``model_path``, which must not already exist.

    Only messages and clicks before ``until`` are used.
    """
    clicked_before_cutoff = (F.col("first_clicked_at") < F.lit(until)).eqNullSafe(True)
    training_data = messages.filter(F.col("dispatched_at") < F.lit(until))
    logistic.fit(
        training_data, clicked_before_cutoff, _feature_columns(), penalty=0.02
    ).save(model_path)


def score(messages: DataFrame, model_path: str) -> DataFrame:
    """Add ``click_chance`` to sent or planned messages using the model saved at ``model_path``."""
    return logistic.with_probability(
        messages, PipelineModel.load(model_path), _feature_columns(), "click_chance"
    )
