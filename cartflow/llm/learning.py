"""Shared utilities for trained operators: bounded training samples and an optimiser."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.columns import text_or_empty
from cartflow.sources.scratch import materialize

Weights = dict[str, np.ndarray]


def deterministic_sample(
    df: DataFrame, key: str, max_rows: int, of: int | None = None
) -> DataFrame:
    """Return a reproducible sample of at most ``max_rows`` rows. Pass the total row count as ``of`` if it is known.

    A filter on the key hash keeps roughly ``max_rows`` rows, so only those are sorted to enforce the limit.
    """
    key_hash = F.xxhash64(key)
    total_rows = of or df.count() or 1
    return (
        df.filter(F.pmod(key_hash, F.lit(total_rows)) < max_rows)
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    likeness: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 ``label``. Null labels are ignored, and conflicting labels resolve to 1. Examples
    are deduplicated by label and ``likeness`` key, keeping the smallest id, so that duplicates don't bias training.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    sampled_labels = F.broadcast(
        deterministic_sample(valid_labels, "doc_id", max_examples)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    duplicate_groups = examples.withColumn("likeness", likeness("text")).groupBy(
        "likeness", "label"
    )
    return duplicate_groups.agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    ).select("first.*", "label")


def collect_within_budget(
    sample: DataFrame, key: str, size: Column, max_bytes: int
) -> pa.Table:
    """Collect as many whole rows of a sample as fit in ``max_bytes``, ordered by key hash."""
    ranked = materialize(sample.withColumn("_rank", F.xxhash64(key)))
    rank_sizes = sorted(ranked.groupBy("_rank").agg(F.sum(size)).collect())
    num_selected = sum(
        total <= max_bytes for total in accumulate(row[1] for row in rank_sizes)
    )
    within_budget = (
        F.col("_rank") <= rank_sizes[num_selected - 1][0]
        if num_selected
        else F.lit(False)
    )
    return ranked.filter(within_budget).toArrow().sort_by("_rank").drop_columns("_rank")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def random_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Sample LeCun normal initial weights, which keep outputs at about the same scale as inputs."""
    return rng.normal(0, shape[-2] ** -0.5, shape)


class Adam:
    """Adam optimiser with decoupled weight decay. The learning rate decays linearly to zero over ``steps`` updates."""

    def __init__(self, weights: Weights, rate: float, decay: float, steps: int):
        self.weights = weights
        self.rate = rate
        self.decay = decay
        self.steps = steps
        self.taken = 0
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def update(self, gradients: Weights) -> None:
        learning_rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient * gradient - self.squares[name])
            first_moment = self.means[name] / (1 - 0.9**self.taken)
            second_moment = self.squares[name] / (1 - 0.99**self.taken)
            self.weights[name] -= learning_rate * (
                first_moment / (np.sqrt(second_moment) + 1e-8)
                + self.decay * self.weights[name]
            )
