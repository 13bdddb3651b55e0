"""Tests for data skipping when small batches are processed against large historical tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow import schemas
from cartflow.jobs.analysis import refresh_hourly, update_hourly
from cartflow.jobs.maintenance import compact_ledger
from cartflow.session import configured
from cartflow.sources.event_log import FileLog
from cartflow.streaming.landing import land_stream
from cartflow.streaming.runner import DRAIN
from tests.support import (
    START,
    append_parquet_file,
    make_event,
    frame,
    make_raw_record,
    message,
    payload,
    make_raw_df,
    make_log_record,
    values,
    work_done,
)

TIMESTAMP_TYPE_CONFIG = "spark.sql.parquet.outputTimestampType"


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by Parquet scans. The DataFrame must already have been collected."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def make_messages_df(session_ids_df: DataFrame) -> DataFrame:
    default_columns = {
        name: F.lit(value)
        for name, value in message("").items()
        if name != "session_id"
    }
    return session_ids_df.toDF("session_id").withColumns(default_columns)


def test_compacted_ledger_lookup_reads_one_page_per_cart(spark, shop):
    shop.ledger.append(
        make_messages_df(spark.range(600_000).selectExpr("md5(string(id))"))
    )
    compact_ledger(spark, shop.ledger)
    lookup_df = spark.range(-1, 1).selectExpr(
        "id", "md5(string(id)) AS session_id", "'u' AS user_id"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        for result_df, expected_id in (shop.ledger.missing(lookup_df), -1), (
            shop.ledger.present(lookup_df),
            0,
        ):
            assert [row.id for row in result_df.collect()] == [expected_id]
            assert 0 < count_scanned_rows(result_df) <= 60_000


@pytest.mark.parametrize(
    "session, count",
    [
        ("string(id)", 0),
        ("string(id)", 256),
        ("string(id)", 257),
        ('repeat("é\'", id)', 2),
        ("repeat('long', id * 1000)", 2),
        ("string(nullif(id, 0))", 2),
        ("concat(string(unhex('ff')), id)", 2),
    ],
)
def test_ledger_lookup_handles_edge_case_ids_and_batch_sizes(
    spark, shop, session, count
):
    sent_df = make_messages_df(spark.range(count, numPartitions=1).selectExpr(session))
    shop.ledger.append(sent_df)
    lookup_df = sent_df.union(sent_df.withColumn("user_id", F.lit("other")))
    assert values(shop.ledger.missing(lookup_df), "user_id") == [("other",)] * count


def test_restarted_landing_skips_old_pages_and_deduplicates_every_partition(
    spark, shop
):
    partition_dir = Path(shop.raw.location, f"ingestion_date={START.date()}")
    append_parquet_file(
        partition_dir,
        schemas.RAW_RECORD,
        [make_raw_record(offset, "old") for offset in range(1000)],
    )
    # Deliberately corrupt the file so that reading its offsets fails, leaving the footer statistics intact.
    with next(partition_dir.iterdir()).open("r+b") as old_file:
        old_file.seek(4)
        old_file.write(b"\xff" * 1000)
    append_parquet_file(
        partition_dir,
        schemas.RAW_RECORD,
        [make_raw_record(1000, "stored"), make_raw_record(2000, "stored", partition=1)],
    )

    for partition_offsets in (
        [(0, 1001)],
        [(1, 2000), (1, 2001), (2, 3000)],
        [(0, 1000), (0, 1002)],
    ):
        append_parquet_file(
            shop.log.location,
            schemas.LOG_RECORD,
            [
                make_log_record(offset, "new", partition=partition)
                for partition, offset in partition_offsets
            ],
        )
    rate_limited_log = FileLog(shop.log.location, options={"maxFilesPerTrigger": "1"})
    land_stream(
        spark, rate_limited_log, shop.raw, shop.checkpoint("land"), DRAIN
    ).awaitTermination()
    recent_records = values(
        shop.raw.read(spark).filter("record_offset >= 1000"),
        "record_offset",
        "raw_event",
    )
    assert recent_records == [
        (1000, "stored"),
        (1001, "new"),
        (1002, "new"),
        (2000, "stored"),
        (2001, "new"),
        (3000, "new"),
    ]


@pytest.fixture
def untuned(spark):
    """Simulate a caller-provided SparkSession that uses Spark's default Parquet timestamp type."""
    session = spark.newSession()
    session.conf.unset(TIMESTAMP_TYPE_CONFIG)
    return session


def test_refresh_in_untuned_session_skips_history_and_handles_duplicates_and_null_timestamps(
    untuned, shop
):
    first_event = make_event("old", "add_to_cart")
    null_timestamp_event = make_event("old", "page_view", None)
    history_df = untuned.range(200_000, numPartitions=1).crossJoin(
        frame(untuned, schemas.CLEAN_EVENT, [first_event])
    )
    history_df = history_df.withColumn(
        "event_timestamp", F.expr("timestamp_micros(unix_micros(event_timestamp) + id)")
    )
    shop.events.replace(
        history_df.drop("id").union(
            frame(untuned, schemas.CLEAN_EVENT, [null_timestamp_event])
        )
    )
    tables = shop.events, shop.session_hours, [shop.hourly]
    update_hourly(untuned, *tables)

    incoming_events = [
        first_event,
        null_timestamp_event,
        make_event("new", "add_to_cart"),
        make_event("new", "page_view", None),
        make_event(None, "page_view"),
    ]
    with work_done(untuned) as metrics:
        refresh_hourly(
            make_raw_df(untuned, [*map(payload, incoming_events * 2), None]), *tables
        )
    assert values(shop.hourly.read(untuned)) == [
        (10, 2, 2, 0, 100.0, 2_000_010.0),
        (None, 2, 0, 0, 0.0, 0.0),
    ]
    # Allow for the row count that validates the totals (it reads no columns), plus one page for the key lookup.
    assert metrics["read"] < 230_000
    assert untuned.conf.get(TIMESTAMP_TYPE_CONFIG, None) is None


def test_explicit_parquet_timestamp_type_is_preserved(untuned, shop):
    untuned.conf.set(TIMESTAMP_TYPE_CONFIG, "INT96")
    shop.events.replace(
        frame(untuned, schemas.CLEAN_EVENT, [make_event("s", "page_view")])
    )
    parquet_schema = pq.read_metadata(
        next(Path(shop.events.location).rglob("part-*.parquet"))
    ).schema
    assert (
        parquet_schema.column(
            parquet_schema.names.index("event_timestamp")
        ).physical_type
        == "INT96"
    )
    assert untuned.conf.get(TIMESTAMP_TYPE_CONFIG, None) == "INT96"
