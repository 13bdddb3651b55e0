"""Maintenance jobs for the event log, raw table and ledger: replay, repair, backfill and compaction."""

from __future__ import annotations

import logging
import math
from datetime import date, datetime
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators.landing import encode_events, with_ingestion_metadata, to_raw
from cartflow.operators.repair import repair_events
from cartflow.schemas import POSITION_KEY
from cartflow.sources.event_log import EventLog
from cartflow.sources.files import list_children
from cartflow.sources.tables import (
    CleanTable,
    RecoveryLedger,
    QuarantineTable,
    RawTable,
)

log = logging.getLogger(__name__)


def replay_events(spark: SparkSession, clean: CleanTable, target: EventLog) -> None:
    """Publish every stored event to a log in the wire format, for a backfill or a new consumer."""
    target.publish(encode_events(clean.read(spark)))


def replay_repaired(
    spark: SparkSession,
    quarantine: QuarantineTable,
    clean: CleanTable,
    target: EventLog,
) -> None:
    """Repair quarantined events where possible, and republish those missing from the clean table.

    They are written to the log rather than directly to the clean table, so that they survive its next rebuild.
    """
    target.publish(encode_events(clean.missing(repair_events(quarantine.read(spark)))))


def backfill_raw(
    spark: SparkSession, source: EventLog, raw: RawTable, now: datetime | None = None
) -> None:
    """Insert log records missing from the raw table. Matching is by log position only, so resent payloads are kept."""
    raw.insert_missing(with_ingestion_metadata(to_raw(source.read(spark)), now))


def count_raw_files(
    spark: SparkSession, raw: RawTable, before: date | None = None
) -> DataFrame:
    """Return the raw table's data file count (``files``) and size (``bytes``) per ``ingestion_date`` partition.

    No files are opened. If ``before`` is given, only earlier partitions are listed.
    """
    split_paths = {
        path: path.rpartition("/ingestion_date=")
        for path in list_children(spark, raw.location)
    }
    paths = [
        path
        for path, (_, sep, day) in split_paths.items()
        if sep and (before is None or day < str(before))
    ]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    day = (
        F.regexp_extract("path", r"/ingestion_date=([^/]+)/[^/]+$", 1)
        .cast("date")
        .alias("ingestion_date")
    )
    return files_df.groupBy(day).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact_raw(
    spark: SparkSession,
    raw: RawTable,
    target_bytes: int = 256 << 20,
    before: date | None = None,
) -> list[date]:
    """Compact partitions that have more files than needed at ``target_bytes`` per file, and return their dates.

    While the landing stream is running, set ``before`` to today to skip the partition it is writing to.
    """
    if raw.format == "delta" or not raw.is_folder:
        raise ValueError(f"a {raw.format} table manages its own files")
    raw.finish_rewrite(spark)
    target_counts = {
        day: math.ceil(size_bytes / target_bytes)
        for day, file_count, size_bytes in sorted(
            count_raw_files(spark, raw, before).collect()
        )
        if file_count > math.ceil(size_bytes / target_bytes)
    }
    if not target_counts:
        return []
    *offsets, total_files = accumulate(target_counts.values(), initial=0)
    layout = pa.table(
        {
            "ingestion_date": list(target_counts),
            "first_file": offsets,
            "files": list(target_counts.values()),
        }
    )

    def repartition_by_output_file(df: DataFrame) -> DataFrame:
        # Salt the hash with the row's index in its source file, so that duplicate records don't cause skew.
        hashed_df = df.withColumn(
            "hash", F.xxhash64(*POSITION_KEY, "_metadata.row_index")
        )
        file_id = (F.col("first_file") + F.pmod("hash", "files")).cast("int")
        return hashed_df.join(
            spark.createDataFrame(layout), "ingestion_date"
        ).repartitionById(total_files, file_id)

    raw.rewrite(
        spark,
        lambda df: df,
        partitions=list(target_counts),
        arrange=repartition_by_output_file,
    )
    log.info(
        "compacted %d days of %s into %d files",
        len(target_counts),
        raw.location,
        total_files,
    )
    return list(target_counts)


def compact_ledger(spark: SparkSession, ledger: RecoveryLedger) -> None:
    """Compact the small files that each run and micro-batch appends to the ledger, range-partitioning by session.

    Streams that read the ledger will reprocess all of its rows afterwards. The escalation stream ignores duplicates.
    """
    ledger.rewrite(
        spark,
        lambda df: df,
        arrange=lambda df: df.repartitionByRange(*ledger.key, "dispatched_at"),
    )
