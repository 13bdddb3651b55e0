"""Exact percentiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.ordered import group_sum, running_sum, with_window_measures


def exact_percentiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one row per group that has non-null values, with a column for each entry in ``percentiles``.

    ``value_counts`` has one row per group and value, with its frequency; null values are ignored. Uses the
    nearest-rank method: percentile p of n values is the value at ascending rank ceil(p * n / 100). Spark's built-in
    exact percentile would hold all of a group's values in one task's memory.
    """
    non_null_counts = value_counts.filter(F.col(value_col).isNotNull())
    weight = F.col(count_col)
    ranked = with_window_measures(
        non_null_counts,
        keys,
        [value_col],
        _rank=running_sum(weight),
        _size=group_sum(weight),
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(
                F.when(
                    F.col("_rank") * 100 >= F.col("_size") * percentile,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
