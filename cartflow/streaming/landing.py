"""Streaming ingestion from the event log into the raw table, or directly into the clean table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartflow.jobs.cleaning import merge_new_events
from cartflow.operators.landing import with_ingestion_metadata, to_raw
from cartflow.sources.event_log import EventLog, get_first_offsets, find_next_offsets
from cartflow.sources.tables import CleanTable, RawTable
from cartflow.streaming.runner import EVERY_30_SECONDS, start


def land_stream(
    spark: SparkSession,
    source: EventLog,
    target: RawTable,
    checkpoint: str,
    trigger: str = EVERY_30_SECONDS,
    now: datetime | None = None,
) -> StreamingQuery:
    """Append log records to the raw table unmodified, exactly once per partition and offset.

    A batch whose offsets all follow those stored by earlier runs is appended directly. Other batches are deduplicated
    against the table, which handles replays after a crash, backfills and lost checkpoints. Spark's built-in file sink
    isn't used, because its metadata log would hide backfilled and compacted files from readers.

    Each log partition's next offset is looked up in the table when its first record arrives, scanning only from that
    record's offset. This lets a restart skip historical data using file statistics.
    """
    target_existed = target.exists(spark)
    next_offsets = {}

    def is_after_stored_offsets(batch: DataFrame) -> bool:
        first_offsets = get_first_offsets(batch)
        if uncached := {
            partition: offset
            for partition, offset in first_offsets.items()
            if partition not in next_offsets
        }:
            next_offsets.update(find_next_offsets(target.read(spark), uncached))
        return all(
            offset >= next_offsets[partition]
            for partition, offset in first_offsets.items()
        )

    def write_batch(batch: DataFrame, _: int) -> None:
        if not target_existed or is_after_stored_offsets(batch):
            target.append(batch)
        else:
            target.insert_missing(batch)

    return start(
        with_ingestion_metadata(to_raw(source.read_stream(spark)), now),
        write_batch,
        checkpoint,
        trigger,
    )


def clean_stream(
    spark: SparkSession,
    source: EventLog,
    target: CleanTable,
    checkpoint: str,
    trigger: str = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Parse, validate and deduplicate log records into the clean table.

    Events are deduplicated against the target table itself, so late events are never dropped, duplicates are
    detected however late they arrive, and there is no streaming state to grow.
    """
    records = to_raw(source.read_stream(spark))
    return start(
        records, lambda batch, _: merge_new_events(batch, target), checkpoint, trigger
    )
