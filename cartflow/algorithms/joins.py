"""Join helpers that avoid shuffling the large side where possible, and otherwise salt it to mitigate skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.session import get_shuffle_partitions
from cartflow.sources.scratch import materialize_with_metrics

BROADCAST_BYTES = 64 << 20
_BYTES_PER_VALUE = 16

# A key with at least this fraction of the rows is hot. Detection returns at most 1 / _HOT_KEY_FRACTION keys.
_HOT_KEY_FRACTION = 0.001
# Hot keys can't be detected in advance for a stream, so every key gets this many salt buckets.
_STREAM_SALTS = 32

_TIME_CELL_BITS = 32  # 2**32 microseconds is about 72 minutes.
_INTEGER_CELL_BITS = 20
_MAX_CELLS = 50_000
_MAX_RANGES = 16
_MAX_IDS = 256
_MAX_ID_BYTES = 1024


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits in ``max_bytes``; otherwise the join shuffles.

    Adaptive query execution would make the same choice, but only after starting to shuffle the large side.
    """
    return F.broadcast(rows) if _estimate_size(rows) <= max_bytes else rows


def pin_for_join(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Like ``broadcast_if_small``, but materialize the DataFrame and estimate its size in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, size=estimated_bytes(rows))
    return F.broadcast(materialized) if metrics["size"] <= max_bytes else materialized


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_bytes: int = BROADCAST_BYTES,
    size: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a stored or materialized ``lookup`` table with few rows per key.

    The lookup table is broadcast if it fits. Otherwise both sides are shuffled, with hot keys salted across all
    tasks and their lookup rows replicated for each salt. ``how`` is left, inner, semi or anti. Pass the lookup
    table's ``estimated_bytes`` as ``size`` if it is already known.
    """
    if (_estimate_size(lookup) if size is None else size) <= max_bytes:
        return rows.join(F.broadcast(lookup), list(keys), how)
    if rows.isStreaming:
        num_salts = F.lit(_STREAM_SALTS)
    else:
        key_hash = F.xxhash64(*keys)
        hot_key_hashes = (
            rows.select(key_hash.alias("key"))
            .freqItems(["key"], _HOT_KEY_FRACTION)
            .first()[0]
        )
        num_salts = F.when(
            key_hash.isin(hot_key_hashes), get_shuffle_partitions(rows.sparkSession)
        ).otherwise(1)
    # The salt is a deterministic function of the row, so retried tasks partition their rows the same way.
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def estimated_bytes(rows: DataFrame) -> Column:
    """Return an aggregate estimating in-memory size in bytes. Nested values are sized by their string form."""
    variable_width_cols = (
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    )
    byte_lengths = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in variable_width_cols
    )
    return F.coalesce(
        F.sum(sum(byte_lengths, F.lit(_BYTES_PER_VALUE * len(rows.columns)))), F.lit(0)
    )


def _estimate_size(rows: DataFrame) -> int:
    return rows.agg(estimated_bytes(rows)).first()[0]


def unseen(
    batch: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of a materialized ``batch`` whose key isn't in ``history``, using null-safe equality.

    A plain anti-join would shuffle all of history, so it is first filtered to the batch's keys if those are small
    enough to broadcast.
    """
    return null_safe_anti_join(
        batch, _known_keys(batch, history, keys, max_bytes), keys
    )


def filter_seen(
    batch: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of a materialized ``batch`` whose key is in ``history`` (the complement of ``unseen``)."""
    return _filter_by_keys(
        batch, _known_keys(batch, history, keys, max_bytes), keys, "semi"
    )


def _known_keys(
    batch: DataFrame, history: DataFrame, keys: Sequence[str], max_bytes: int
) -> DataFrame:
    history_keys = history.select(*keys)
    batch_keys = batch.select(*keys)
    if _estimate_size(batch_keys) <= max_bytes:
        history_keys = _filter_by_keys(
            history_keys, F.broadcast(batch_keys), keys, "semi"
        )
    return history_keys.distinct()


def null_safe_anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key isn't in ``others``, using null-safe equality."""
    return _filter_by_keys(rows, others, keys, "anti")


def _filter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = others.select(*(F.col(name).alias(f"_other_{name}") for name in keys))
    return rows.join(
        other_keys,
        reduce(
            and_, (F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in keys)
        ),
        how,
    )


def covering_ranges(rows: DataFrame, column: str) -> Column:
    """Build a data-skipping predicate from a few ranges covering all values of a timestamp or integer column.

    With a single min/max range, one outlier from a bad clock would be enough to defeat file skipping.
    """
    is_timestamp = dict(rows.dtypes)[column] == "timestamp"
    numeric_value = F.unix_micros(column) if is_timestamp else F.col(column)
    bucket = F.shiftright(
        numeric_value, _TIME_CELL_BITS if is_timestamp else _INTEGER_CELL_BITS
    )
    buckets = (
        rows.groupBy(bucket)
        .agg(F.min(numeric_value).alias("low"), F.max(numeric_value).alias("high"))
        .take(_MAX_CELLS + 1)
    )
    if len(buckets) > _MAX_CELLS:
        return F.lit(True)

    ranges = sorted((row.low, row.high) for row in buckets if row.low is not None)
    split_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )[: _MAX_RANGES - 1]
    predicate = F.isnull(column) if len(ranges) < len(buckets) else F.lit(False)
    for start, end in pairwise(sorted({0, *split_indices, len(ranges)})):
        bounds = F.lit(ranges[start][0]), F.lit(ranges[end - 1][1])
        predicate |= F.col(column).between(
            *(map(F.timestamp_micros, bounds) if is_timestamp else bounds)
        )
    return predicate


def covering_ids(rows: DataFrame, column: str) -> Column:
    """Like ``covering_ranges``, but enumerate the values, since string IDs are too scattered for ranges.

    The predicate is always true if there are too many IDs, or if any ID is null, too long or invalid UTF-8.
    """
    id_col = F.col(column)
    valid_id = F.when(
        (F.octet_length(id_col) <= _MAX_ID_BYTES) & F.is_valid_utf8(id_col), id_col
    )
    ids = [row[0] for row in rows.select(valid_id).distinct().take(_MAX_IDS + 1)]
    if len(ids) > _MAX_IDS or None in ids:
        return F.lit(True)
    # The IN list is fast to evaluate per row, but Parquet skips pages only for individual equality predicates.
    return id_col.isin(ids) & _any_of([id_col == id_value for id_value in ids])


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, since a long chain would overflow the stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
