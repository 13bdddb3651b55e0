"""Behavioural segmentation of shoppers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.ordered import row_number, with_window_measures
from cartflow.functions.funnel import (
    ADD_TO_CART,
    CHECKOUT_COMPLETE,
    CHECKOUT_START,
    PAGE_VIEW,
    count_events,
)
from cartflow.schemas import CART_KEY
from cartflow.sources.scratch import materialize

_COUNTED_EVENT_TYPES = {
    "views": PAGE_VIEW,
    "adds": ADD_TO_CART,
    "checkout_starts": CHECKOUT_START,
    "checkouts": CHECKOUT_COMPLETE,
}
_BEHAVIOUR_COLUMNS = ["sessions", *_COUNTED_EVENT_TYPES]


def aggregate_behaviour(events: DataFrame) -> DataFrame:
    """Count each shopper's sessions, views, adds, checkout starts and completed checkouts."""
    sessions = events.groupBy(*CART_KEY).agg(
        *(
            count_events(event_type).alias(name)
            for name, event_type in _COUNTED_EVENT_TYPES.items()
        )
    )
    sums = (F.sum(name).alias(name) for name in _COUNTED_EVENT_TYPES)
    return sessions.groupBy("user_id").agg(F.count("*").alias("sessions"), *sums)


def segment(events: DataFrame, num_segments: int = 5, restarts: int = 3) -> DataFrame:
    """Return ``aggregate_behaviour`` output with a ``segment_id`` assigned by k-means on standardised log counts.

    Many shoppers have identical counts, so the model is fitted to the distinct points, weighted by shopper count.
    This gives the same clustering from a training set that barely grows with traffic.
    """
    shoppers = materialize(aggregate_behaviour(events))
    log_counts = [F.log1p(name) for name in _BEHAVIOUR_COLUMNS]
    means, stddevs = shoppers.agg(
        F.array(*map(F.avg, log_counts)), F.array(*map(F.stddev_pop, log_counts))
    ).first()
    points = materialize(shoppers.groupBy(*_BEHAVIOUR_COLUMNS).count())
    if points.count() <= num_segments:
        numbered = with_window_measures(
            points.drop("count"), [], _BEHAVIOUR_COLUMNS, place=row_number()
        )
        segment_id = (F.col("place") - 1).cast("int").alias("segment_id")
        return shoppers.join(F.broadcast(numbered), _BEHAVIOUR_COLUMNS).select(
            *shoppers.columns, segment_id
        )

    scales = [1 / stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]
    scaled = (
        (log_count - mean) * scale
        for log_count, mean, scale in zip(log_counts, means, scales)
    )
    features = array_to_vector(F.array(*scaled))
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment_id",
        initSteps=3,
        maxIter=30,
    )
    models = (
        kmeans.setSeed(seed).fit(points.withColumn("features", features))
        for seed in range(restarts)
    )
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(shoppers.withColumn("features", features)).drop(
        "features"
    )
