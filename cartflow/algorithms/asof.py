"""As-of joins: match each row to the nearest earlier or later row with the same key in another table.

A range join would pair every row of a key with every candidate. Instead, both tables are unioned into one timeline
and a window function finds the nearest candidate, so the cost is one sort regardless of the rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.ordered import following, previous, with_window_measures
from cartflow.functions.times import to_micros, micros_between


def join_next(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    time: str,
    other_time: str,
    within: timedelta | None = None,
    same_instant: bool = False,
) -> DataFrame:
    """Forward as-of join: add the columns of the earliest later row in ``others``, at most ``within`` later.

    Unmatched rows get nulls. Timestamp ties resolve to the smallest row, ordered by the remaining columns.
    Equal timestamps match only if ``same_instant`` is true. Null keys and timestamps never match.
    """
    return _asof_join(
        rows, others, keys, time, other_time, within, same_instant, forward=True
    )


def join_last(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    time: str,
    other_time: str,
    within: timedelta | None = None,
    same_instant: bool = False,
) -> DataFrame:
    """Backward as-of join: like ``join_next``, but match the latest earlier row in ``others``."""
    return _asof_join(
        rows, others, keys, time, other_time, within, same_instant, forward=False
    )


def _asof_join(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    time: str,
    other_time: str,
    within: timedelta | None,
    same_instant: bool,
    forward: bool,
) -> DataFrame:
    right_cols = [name for name in others.columns if name not in keys]
    # On equal timestamps, sort the candidate before or after the left rows to include or exclude exact matches.
    tiebreaker = 1 if forward == same_instant else -1
    candidates = (
        others.dropna(subset=[*keys, other_time])
        .groupBy(*keys, F.col(other_time).alias("_at"))
        .agg(
            F.min(F.struct(*right_cols)).alias("_candidate"),
            F.lit(tiebreaker).alias("_side"),
        )
    )
    # The row hash lets rows with the same key and timestamp be split across slices.
    left_rows = rows.withColumns(
        {"_at": F.col(time), "_side": F.lit(0), "_spread": F.hash(*rows.columns)}
    )
    timeline = left_rows.unionByName(candidates, allowMissingColumns=True)

    nearest = (following if forward else previous)(F.col("_candidate"))
    matched = with_window_measures(
        timeline, keys, ["_at", "_side", "_spread"], _match=nearest
    ).filter(F.col("_side") == 0)
    gap_micros = F.abs(micros_between(time, F.col("_match")[other_time]))
    within_tolerance = (
        gap_micros.isNotNull() if within is None else gap_micros <= to_micros(within)
    )
    return matched.select(
        *rows.columns,
        *(
            F.when(within_tolerance, F.col("_match")[name]).alias(name)
            for name in right_cols
        ),
    )
