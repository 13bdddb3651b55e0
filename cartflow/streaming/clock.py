"""Arrival-time timeouts and pending-row state for streaming jobs.

Abandonment is the absence of events, so detecting it requires a timeout. Timeouts use *arrival* time, which producers
don't control and which is only compared with other arrival times. Neither clock skew nor a backlog of old events can
therefore make a row late. Unlike a watermark, this never drops rows, however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.functions.times import to_micros
from cartflow.sources import files

# The arrival time column, in epoch microseconds, and the sentinel value that marks the end of the input.
ARRIVAL_COLUMN = "arrived"
END_OF_INPUT = 2**63 - 1


def _end_signal_path(checkpoint: str) -> str:
    return f"{checkpoint}/end-of-input"


def read_end_signals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return a stream that stays empty until ``run_to_completion`` signals the end of the input."""
    files.make_folder(spark, _end_signal_path(checkpoint))
    return spark.readStream.schema("id long").parquet(_end_signal_path(checkpoint))


def with_end_signal(df: DataFrame, checkpoint: str) -> DataFrame:
    """Union the stream with its end-of-input sentinel row: arrival time ``END_OF_INPUT``, all other columns null."""
    signals_df = read_end_signals(df.sparkSession, checkpoint).select(
        F.lit(END_OF_INPUT).alias(ARRIVAL_COLUMN)
    )
    return df.unionByName(signals_df, allowMissingColumns=True)


def is_wait_expired(
    now_micros: int | None, timeout: timedelta, lateness: timedelta | None
) -> Column:
    """Return whether a row arrived more than ``timeout`` plus ``lateness`` before ``now_micros``.

    If ``lateness`` is None, rows expire only at the end of the input.
    """
    if now_micros is None or now_micros == END_OF_INPUT or lateness is None:
        return F.lit(now_micros == END_OF_INPUT)
    return F.col(ARRIVAL_COLUMN) < now_micros - to_micros(timeout + lateness)


def _pending_rows_path(checkpoint: str, batch_id: int) -> str:
    """Return a batch's state path, alternating between two directories so that a replay reads the same prior state."""
    return f"{checkpoint}/waiting/{batch_id % 2}"


def with_pending_rows(df: DataFrame, checkpoint: str, batch_id: int) -> DataFrame:
    """Union a micro-batch with the pending rows saved by the previous one."""
    if not batch_id:
        return df
    return df.union(
        df.sparkSession.read.schema(df.schema).parquet(
            _pending_rows_path(checkpoint, batch_id - 1)
        )
    )


def save_pending_rows(df: DataFrame, checkpoint: str, batch_id: int) -> None:
    """Save pending rows for the next micro-batch. Every batch must call this; unsaved rows are dropped from state."""
    df.filter(F.col(ARRIVAL_COLUMN) < END_OF_INPUT).write.mode("overwrite").parquet(
        _pending_rows_path(checkpoint, batch_id)
    )


def run_to_completion(
    spark: SparkSession, start_query: Callable[[], StreamingQuery], checkpoint: str
) -> None:
    """Drain a stream whose input is complete, then signal the end of the input to flush all pending rows.

    ``start_query`` must start the stream with the ``DRAIN`` trigger.
    """
    start_query().awaitTermination()
    spark.range(1, numPartitions=1).write.mode("append").parquet(
        _end_signal_path(checkpoint)
    )
    start_query().awaitTermination()
