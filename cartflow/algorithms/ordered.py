"""Window functions that stay parallel under heavy key skew.

``Window.partitionBy(key)`` sorts each key in a single task, which fails for hot keys such as a shared guest account
or a session that never ends. Instead, large groups are range-partitioned into *slices* by sort key. The window runs
within each slice, and a small carry table with one row per slice supplies the contribution of the other slices.

Sampling only determines the slice boundaries. Results are exact for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.algorithms.joins import BROADCAST_BYTES, pin_for_join, estimated_bytes
from cartflow.session import get_shuffle_partitions
from cartflow.sources.scratch import materialize_with_metrics

SLICE = "_slice"

_SLICES_PER_TASK = 4
_ROWS_PER_SLICE = 500_000
_SAMPLES_PER_SLICE = 16
# Caps the size of the sample, the slice boundaries and the carry table, regardless of input size.
_MAX_SLICES = 100_000


class WindowFrames:
    """Window specs for the given partition and order columns."""

    def __init__(self, group: Sequence[str], order_by: Sequence[str]):
        self.whole = Window.partitionBy(*group)
        self.through = self.whole.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        self.before = self.whole.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        # Spark rescans an unbounded following frame for every row, so use a preceding frame in reverse order.
        self.after = self.whole.orderBy(*map(F.desc, order_by)).rowsBetween(
            Window.unboundedPreceding, -1
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so that it can be computed per slice."""

    inside: Callable[
        [WindowFrames], Column
    ]  # Partial result within the row's own slice.
    summary: Callable[
        [Column], Column
    ]  # Per-slice aggregate, given each row's sort key.
    carried: Callable[
        [str, WindowFrames], Column
    ]  # Contribution of the other slices, given the summary column.
    combine: Callable[[Column, Column], Column]


def _add_carry(inside: Column, carried: Column) -> Column:
    return inside + F.coalesce(carried, F.lit(0))


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null value within the group, including the current row."""
    return WindowMeasure(
        inside=lambda frames: F.sum(value).over(frames.through),
        summary=lambda sort_key: F.sum(value),
        carried=lambda summary_col, frames: F.sum(summary_col).over(frames.before),
        combine=_add_carry,
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a long."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum of a non-null value over the whole group."""
    return WindowMeasure(
        inside=lambda frames: F.sum(value).over(frames.whole),
        summary=lambda sort_key: F.sum(value),
        carried=lambda summary_col, frames: F.sum(summary_col).over(frames.whole),
        combine=lambda inside, carried: F.coalesce(carried, inside),
    )


def previous(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return WindowMeasure(
        inside=lambda frames: F.last(value, ignorenulls=True).over(frames.before),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carried=lambda summary_col, frames: F.last(summary_col, ignorenulls=True).over(
            frames.before
        ),
        combine=F.coalesce,
    )


def following(value: Column) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    return WindowMeasure(
        inside=lambda frames: F.last(value, ignorenulls=True).over(frames.after),
        summary=lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        carried=lambda summary_col, frames: F.last(summary_col, ignorenulls=True).over(
            frames.after
        ),
        combine=F.coalesce,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure, partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

    Without keys, the whole input is one group. ``order_by`` should be unique within a group, since ties can't be
    split across slices. ``df`` is computed once, materialized and shuffled once, so pass only the required columns.
    """
    df, boundaries = _pin_and_find_boundaries(df, keys, order_by)
    frames = WindowFrames([*keys, SLICE], order_by)
    partial_results = {
        name: measure.inside(frames) for name, measure in measures.items()
    }
    if boundaries is None:
        return df.withColumn(SLICE, F.lit(0)).withColumns(partial_results).drop(SLICE)

    sort_key = F.struct(*order_by)
    cross_slice_frames = WindowFrames(["_group", *keys], [SLICE])
    slice_id = F.struct(*keys, SLICE)
    carry_table = (
        boundaries.assign(df, "inner")
        .groupBy("_group", *keys, SLICE)
        .agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            slice_id.alias("_slice_id"),
            *(
                measure.carried(name, cross_slice_frames).alias(f"_carried_{name}")
                for name, measure in measures.items()
            ),
        )
    )
    sliced = boundaries.assign(df, "left").withColumns(partial_results)
    return sliced.join(
        pin_for_join(carry_table), slice_id == F.col("_slice_id"), "left"
    ).select(
        *df.columns,
        *(
            measure.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``SLICE`` column, non-decreasing in each group's sort order, for use outside window functions."""
    df, boundaries = _pin_and_find_boundaries(df, keys, order_by)
    return (
        df.withColumn(SLICE, F.lit(0))
        if boundaries is None
        else boundaries.assign(df, "left").drop("_group")
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """The ordered sort keys at which a new slice starts, for each large group."""

    points: DataFrame
    most: int
    group: Column
    position: Column

    def assign(self, df: DataFrame, how: str) -> DataFrame:
        """Assign each row a slice index by binary search. An inner join keeps only the rows of large groups."""
        df = df.withColumn(SLICE, F.lit(0)).join(
            self.points, self.group == F.col("_group"), how
        )
        for bit in reversed(range(self.most.bit_length())):
            reached_boundary = (
                F.try_element_at("_cuts", F.col(SLICE) + (1 << bit)) <= self.position
            )
            df = df.withColumn(
                SLICE, F.col(SLICE) + F.when(reached_boundary, 1 << bit).otherwise(0)
            )
        return df.drop("_cuts")


def _pin_and_find_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, _SliceBoundaries | None]:
    """Return the materialized input and slice boundaries for groups that would fill much of a task, if any."""
    df, metrics = materialize_with_metrics(df, total=F.count("*"))
    row_count = metrics["total"]
    if row_count <= _SAMPLES_PER_SLICE:
        return df, None
    num_slices = min(
        _MAX_SLICES,
        max(
            get_shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK,
            row_count // _ROWS_PER_SLICE,
        ),
    )
    group_hash = F.xxhash64(F.lit(0), *keys)
    sort_key = F.struct(*order_by)
    sample = df.sample(
        fraction=min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )
    sorted_samples = F.sort_array(F.collect_list(sort_key))
    split_points = F.filter(
        sorted_samples, lambda _, index: (index > 0) & (index % _SAMPLES_PER_SLICE == 0)
    )
    large_groups = (
        sample.groupBy(group_hash.alias("_group"))
        .agg(split_points.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )
    # Materialize so that every pass and every retried task uses the same boundaries.
    boundaries, metrics = materialize_with_metrics(
        large_groups, most=F.max(F.size("_cuts")), size=estimated_bytes(large_groups)
    )
    if metrics["most"] is None:
        return df, None
    boundaries = (
        F.broadcast(boundaries) if metrics["size"] <= BROADCAST_BYTES else boundaries
    )
    return df, _SliceBoundaries(boundaries, metrics["most"], group_hash, sort_key)
