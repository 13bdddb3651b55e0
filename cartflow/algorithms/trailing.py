"""Trailing window aggregates over a time series."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.times import floor_divide


class TrailingAggregate(NamedTuple):
    """An aggregate over ``periods`` consecutive periods, ending ``lag`` periods before the current row."""

    aggregate: Column
    periods: int
    lag: int = 0


def with_trailing_aggregates(
    series: DataFrame, period: Column, /, **specs: TrailingAggregate
) -> DataFrame:
    """Add trailing aggregates to a series with one row per integer ``period``. Missing periods count as empty.

    The series is partitioned into blocks the size of the longest lookback, and each row is replicated into the
    next block, so no window partition holds more than two blocks of rows.
    """
    block = floor_divide(
        period, max(spec.periods + spec.lag for spec in specs.values())
    )
    replicated = series.withColumns({"_period": period, "_home": block})
    replicated = replicated.withColumn(
        "_block", F.explode(F.array("_home", F.col("_home") + 1))
    )
    block_window = Window.partitionBy("_block").orderBy("_period")
    aggregates = {
        name: aggregate.over(block_window.rangeBetween(1 - periods - lag, -lag))
        for name, (aggregate, periods, lag) in specs.items()
    }
    return (
        replicated.withColumns(aggregates)
        .filter(F.col("_block") == F.col("_home"))
        .drop("_period", "_home", "_block")
    )
