"""Shared helpers for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartflow.session import configured
from cartflow.sources.scratch import materialize

# A trigger is either a processing-time interval (run until stopped) or DRAIN (process available data, then stop).
EVERY_30_SECONDS = "30 seconds"
DRAIN = "drain"

Sink = Callable[[DataFrame, int], None]

_STATE_STORE_SETTINGS = {
    # Keep state in RocksDB instead of on the JVM heap, and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    df: DataFrame,
    sink: Sink,
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``sink``. A restart may replay the last batch."""
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    return (
        writer.trigger(availableNow=True)
        if trigger == DRAIN
        else writer.trigger(processingTime=trigger)
    ).start()


def start_stateful(
    df: DataFrame,
    sink: Sink,
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
    condense: Callable[[DataFrame], DataFrame] | None = None,
    skip_empty: bool = True,
) -> StreamingQuery:
    """Like ``start``, but for a stateful query. ``sink`` can safely read each batch more than once.

    Each batch is materialized once, after ``condense`` (if given) has reduced it to what the sink needs.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        output = materialize(condense(batch) if condense else batch)
        # Spark disables AQE for stateful queries. The stateful work is done by now, and sinks need AQE to size files.
        with configured(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            if not (skip_empty and output.isEmpty()):
                sink(output, batch_id)

    # A query copies the session config at startup. Apply defaults only where the caller hasn't set a value.
    spark = df.sparkSession
    defaults = {
        name: value
        for name, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with configured(spark, defaults):
        return start(df, process_batch, checkpoint, trigger, output_mode)
