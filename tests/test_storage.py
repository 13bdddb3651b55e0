"""Tests for tables, the event log and maintenance jobs, with a focus on crash recovery."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartflow import schemas
from cartflow.jobs.analysis import publish
from cartflow.jobs.maintenance import (
    backfill_raw,
    compact_raw,
    count_raw_files,
    replay_events,
)
from cartflow.jobs.recovery import dispatch, mark_dispatched
from cartflow.sources.event_log import KafkaLog, from_kafka_columns
from cartflow.sources.scratch import get_scratch_root
from cartflow.sources.table import Table
from cartflow.sources.tables import CartsTable, CleanTable
from tests.support import (
    START,
    at,
    cart,
    append_parquet_file,
    make_event,
    frame,
    make_raw_record,
    message,
    make_log_record,
    count_physical_rows,
    values,
)


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_while_overwriting():
    """Fail the next overwrite after the old rows are deleted and only one new row is written."""
    original_overwrite = Table._overwrite

    def failing_overwrite(table, df, scope):
        original_overwrite(table, df.limit(1), scope)
        raise SimulatedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Table, "_overwrite", failing_overwrite)
        yield


@contextmanager
def stopped_before_the_marker():
    """Fail the next write after its rows are stored but before its commit marker is created."""

    def raise_failure(*_):
        raise SimulatedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr("cartflow.sources.files.touch", raise_failure)
        yield


def test_interrupted_update_preserves_carts_and_completes_on_rerun(spark, shop):
    shop.carts.replace(frame(spark, schemas.CART, map(cart, "abc")))
    shop.ledger.replace(frame(spark, schemas.ACTION, [message("a")]))
    with stopped_before_the_marker():
        mark_dispatched(spark, shop.carts, shop.ledger)
    assert values(shop.carts.read(spark), "recovery_sent") == [(False,)] * 3
    assert mark_dispatched(spark, shop.carts, shop.ledger) == 1
    with stopped_while_overwriting():
        shop.carts.compact(spark)
    assert values(shop.carts.read(spark), "session_id", "recovery_sent") == [
        ("a", True),
        ("b", False),
        ("c", False),
    ]

    shop.ledger.append(frame(spark, schemas.ACTION, [message("b")]))
    assert mark_dispatched(spark, shop.carts, shop.ledger) == 1
    shop.carts.compact(spark)
    for df in (shop.carts.read(spark), spark.read.parquet(shop.carts.location)):
        assert values(df, "session_id", "recovery_sent") == [
            ("a", True),
            ("b", True),
            ("c", False),
        ]


def test_dispatch_with_no_new_actions_completes_interrupted_update(spark, shop):
    shop.carts.replace(frame(spark, schemas.CART, map(cart, "abc")))
    with stopped_before_the_marker():
        dispatch(spark, shop.carts, shop.ledger)
    assert dispatch(spark, shop.carts, shop.ledger)["total_actions"] == 0
    with stopped_while_overwriting():
        shop.carts.compact(spark)
    dispatch(spark, shop.carts, shop.ledger)
    assert (
        values(spark.read.parquet(shop.carts.location), "recovery_sent")
        == [(True,)] * 3
    )


def test_failed_replace_preserves_existing_rows_and_cleans_up_staging(spark, shop):
    rows_by_table = {
        "events": [make_event("a", "page_view"), make_event("b", "")],
        "carts": [cart("a")],
        "hourly": [{"hour": 3}],
    }
    for name, rows in rows_by_table.items():
        table = getattr(shop, name)
        original_df = frame(spark, table.schema, rows)
        table.replace(original_df)
        with pytest.raises(Exception, match="disk full"):
            table.replace(
                original_df.withColumn(
                    original_df.columns[0], F.raise_error("disk full")
                )
            )
        assert values(table.read(spark)) == values(original_df)
        assert not list(Path(f"{table.location}.staging").rglob("*.parquet"))
        table.replace(original_df.union(original_df))
        assert values(table.read(spark)) == values(original_df.union(original_df))


def test_staging_failure_leaves_table_unchanged(spark, shop):
    shop.carts.replace(frame(spark, schemas.CART, map(cart, "ab")))
    with pytest.raises(Exception, match="lost executor"):
        shop.carts.rewrite(
            spark,
            lambda df: df.withColumn("cart_value", F.raise_error("lost executor")),
        )
    shop.carts.append(frame(spark, schemas.CART, [cart("c")]))
    assert values(shop.carts.read(spark), "session_id", "cart_value") == [
        ("a", 50.0),
        ("b", 50.0),
        ("c", 50.0),
    ]


def test_successful_rewrite_cleans_up_staging(spark, shop):
    shop.carts.replace(frame(spark, schemas.CART, [cart("a")]))
    shop.carts.rewrite(spark, lambda df: df)
    assert list(Path(f"{shop.carts.location}.staging").iterdir()) == []


@pytest.mark.parametrize("kind", ["parquet", "catalog"])
def test_upsert_inserts_updates_deletes_and_allows_reinserting_deleted_key(
    spark, shop, kind
):
    table = CartsTable(
        "upserted_carts" if kind == "catalog" else shop.path("carts"), kind
    )

    def upsert_and_read(**cart_values):
        table.upsert(
            frame(spark, schemas.CART, (cart(*row) for row in cart_values.items())),
            delete=F.isnull("cart_value"),
        )
        return dict(values(table.read(spark), "session_id", "cart_value"))

    assert upsert_and_read(a=1.0, b=1.0, c=1.0, gone=None) == {"a": 1, "b": 1, "c": 1}
    assert upsert_and_read(b=None, c=2.0, d=1.0) == {"a": 1, "c": 2, "d": 1}
    assert upsert_and_read(c=None, d=3.0, never=None) == {"a": 1, "d": 3}
    table.append(frame(spark, schemas.CART, [cart("b", 4.0)]))
    assert values(table.read(spark), "session_id", "cart_value") == [
        ("a", 1),
        ("b", 4),
        ("d", 3),
    ]


def test_change_sets_are_compacted_at_threshold(spark, shop, monkeypatch):
    monkeypatch.setattr("cartflow.sources.keyed_table._FEW_CHANGE_SETS", 2)
    for value in (1.0, 2.0, 3.0):
        shop.carts.upsert(frame(spark, schemas.CART, [cart("a", value)]))
    assert values(spark.read.parquet(shop.carts.location), "cart_value") == [(3.0,)]
    assert count_physical_rows(shop.carts.location) == 1


def test_mark_dispatched_writes_only_changed_rows(spark, shop):
    shop.carts.replace(
        frame(spark, schemas.CART, (cart(f"s{n}") for n in range(20_000)))
    )
    shop.ledger.replace(
        frame(spark, schemas.ACTION, [message(f"s{n % 10}") for n in range(30)])
    )
    original_files = set(Path(shop.carts.location).iterdir())
    assert [mark_dispatched(spark, shop.carts, shop.ledger) for _ in range(2)] == [
        10,
        0,
    ]
    assert (
        all(path.exists() for path in original_files)
        and count_physical_rows(shop.carts.location) == 20_010
    )
    assert values(shop.carts.read(spark).groupBy("recovery_sent").count()) == [
        (False, 19_990),
        (True, 10),
    ]


@pytest.fixture
def scattered_raw(spark, shop):
    rows = [
        make_raw_record(offset, f"record {offset}", at(days=offset % 3))
        for offset in range(90)
    ]
    shop.raw.replace(frame(spark, schemas.RAW_RECORD, rows + rows[:9]).repartition(4))
    return values(shop.raw.read(spark))


def test_compaction_preserves_rows_and_skips_active_partition(
    spark, shop, scattered_raw
):
    assert compact_raw(spark, shop.raw, before=date(2025, 3, 5)) == [
        date(2025, 3, 3),
        date(2025, 3, 4),
    ]
    assert [
        file_count for _, file_count, _ in values(count_raw_files(spark, shop.raw))
    ] == [1, 1, 4]
    assert compact_raw(spark, shop.raw, before=date(2025, 3, 5)) == []

    partition_bytes = values(count_raw_files(spark, shop.raw))[-1][2]
    assert compact_raw(spark, shop.raw, target_bytes=partition_bytes // 2 + 1) == [
        date(2025, 3, 5)
    ]
    assert [
        file_count for _, file_count, _ in values(count_raw_files(spark, shop.raw))
    ] == [1, 1, 2]
    assert values(shop.raw.read(spark)) == scattered_raw


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, shop, scattered_raw
):
    with stopped_while_overwriting():
        compact_raw(spark, shop.raw, before=date(2025, 3, 5))
    assert values(shop.raw.read(spark)) == scattered_raw
    compact_raw(spark, shop.raw)
    assert values(spark.read.parquet(shop.raw.location)) == scattered_raw
    assert [
        file_count for _, file_count, _ in values(count_raw_files(spark, shop.raw))
    ] == [1, 1, 1]


def test_append_to_active_partition_does_not_affect_pending_compaction(
    spark, shop, scattered_raw
):
    def append_raw_record(offset, day):
        shop.raw.append(
            frame(
                spark,
                schemas.RAW_RECORD,
                [make_raw_record(offset, "new", at(days=day))],
            )
        )

    with stopped_while_overwriting():
        compact_raw(spark, shop.raw, before=date(2025, 3, 5))
    compaction_files = set(Path(shop.raw.location).glob("*=2025-03-0[34]/*"))
    append_raw_record(100, day=2)
    assert set(Path(shop.raw.location).glob("*=2025-03-0[34]/*")) == compaction_files
    append_raw_record(101, day=0)
    stored_rows = values(spark.read.parquet(shop.raw.location))
    assert stored_rows[:-2] == scattered_raw and [
        offset for offset, *_ in stored_rows[-2:]
    ] == [100, 101]


def test_uncommitted_task_output_is_not_published_by_next_write(spark, shop):
    shop.ledger.append(frame(spark, schemas.ACTION, [message("earlier")]))
    # Spark keeps a completed task's output here until its job commits.
    task_output_dir = (
        f"{shop.ledger.location}/_temporary/0/task_202503031000_0001_m_000000"
    )
    append_parquet_file(task_output_dir, schemas.ACTION, [message("cut off")])
    shop.ledger.insert_missing(frame(spark, schemas.ACTION, [message("cut off")]))
    assert values(shop.ledger.read(spark), "session_id") == [("cut off",), ("earlier",)]


def test_event_types_unsafe_for_partition_paths_are_preserved(spark, shop):
    # These event types are deliberately problematic as partition directory names.
    event_types = sorted(
        [
            "",
            " padded ",
            "..",
            "a/b=c%20",
            "x" * 400,
            "ü中",
            "a\0b",
            "__HIVE_DEFAULT_PARTITION__",
            "fine",
        ]
    )
    events_df = frame(
        spark,
        schemas.CLEAN_EVENT,
        [make_event("s", event_type) for event_type in event_types],
    )
    for _ in range(2):
        shop.events.insert_missing(events_df)
    assert values(shop.events.read(spark), "event_type") == [
        (event_type,) for event_type in event_types
    ]


def test_backfill_matches_on_partition_and_offset_and_keeps_existing_duplicates(
    spark, shop
):
    shop.raw.replace(frame(spark, schemas.RAW_RECORD, [make_raw_record(7, "old")] * 2))
    shop.log.append(
        frame(
            spark,
            schemas.LOG_RECORD,
            [
                make_log_record(7, "x"),
                make_log_record(7, "x", partition=1),
                make_log_record(3, "old"),
            ],
        )
    )
    for _ in range(2):
        backfill_raw(spark, shop.log, shop.raw)
    stored_rows = values(shop.raw.read(spark), *schemas.POSITION_KEY, "raw_event")
    assert stored_rows == [(0, 3, "old"), (0, 7, "old"), (0, 7, "old"), (1, 7, "x")]


def test_second_replay_continues_from_latest_offsets(spark, shop):
    shop.events.replace(
        frame(
            spark,
            schemas.CLEAN_EVENT,
            [make_event(f"s{n}", "page_view") for n in range(20)],
        )
    )
    for _ in range(2):
        replay_events(spark, shop.events, shop.log)
    offsets_df = (
        shop.log.read(spark)
        .groupBy("record_partition")
        .agg(F.sort_array(F.collect_list("record_offset")))
    )
    partition_offsets = [offsets for _, offsets in offsets_df.collect()]
    assert sum(map(len, partition_offsets)) == 40 and all(
        offsets == list(range(len(offsets))) for offsets in partition_offsets
    )


@pytest.mark.parametrize("kind", ["catalog", "orc"])
def test_warehouse_supports_other_storage_formats(spark, shop, kind):
    warehouse = CartsTable(
        "warehouse_carts" if kind == "catalog" else shop.path("carts"), kind
    )
    assert not warehouse.exists(spark)
    assert (
        publish(
            frame(spark, schemas.CART, map(cart, "ab")), [shop.lake_carts, warehouse]
        )
        == 2
    )
    assert dispatch(spark, warehouse, shop.ledger)["total_actions"] == 2
    assert values(warehouse.read(spark), "session_id", "recovery_sent") == [
        ("a", True),
        ("b", True),
    ]


def test_replace_overwrites_catalog_table_schema(spark):
    spark.range(3).write.saveAsTable("outdated_carts")
    CartsTable("outdated_carts", "catalog").replace(
        frame(spark, schemas.CART, [cart("a")])
    )
    assert spark.table("outdated_carts").columns == schemas.CART.names


def test_replace_rejects_missing_schema_column(spark, shop):
    with pytest.raises(Exception, match="cart_value"):
        shop.carts.replace(frame(spark, schemas.CART, [cart("a")]).drop("cart_value"))


def test_single_file_table_supports_read_but_not_append(spark, tmp_path):
    append_parquet_file(tmp_path, schemas.CART, [cart("a")])
    carts = CartsTable(str(next(tmp_path.iterdir())))
    with pytest.raises(ValueError, match="must be a folder"):
        carts.append(carts.read(spark))
    assert carts.read(spark).count() == 1


@pytest.fixture
def writes(monkeypatch):
    """Record DataFrameWriter calls to test connectors that aren't installed."""
    calls = {}

    def make_recorder(name):
        return (
            lambda writer, *args, **options: calls.update({name: options or args})
            or writer
        )

    for name in ("format", "mode", "options", "partitionBy", "save"):
        monkeypatch.setattr(DataFrameWriter, name, make_recorder(name))
    return calls


def test_table_name_is_passed_as_writer_option(spark, writes):
    CartsTable("shop.carts", "bigquery", {"temporaryGcsBucket": "staging"}).replace(
        frame(spark, schemas.CART, [])
    )
    options = {"temporaryGcsBucket": "staging", "table": "shop.carts"}
    assert writes == {
        "format": ("bigquery",),
        "mode": ("overwrite",),
        "options": options,
        "save": (None,),
    }


def test_jdbc_overwrite_truncates_instead_of_dropping_table(spark, writes):
    CartsTable("shop.carts", "jdbc")._overwrite(
        frame(spark, schemas.CART, []), "replaces-table"
    )
    assert writes["options"] == {"dbtable": "shop.carts", "truncate": "true"}


def test_replace_overwrites_delta_table_schema(spark, shop, writes):
    CleanTable(shop.path("events"), "delta").replace(
        frame(spark, schemas.CLEAN_EVENT, [])
    )
    assert writes["options"]["overwriteSchema"] == "true" and writes["partitionBy"] == (
        "event_type",
    )


def test_kafka_reads_from_earliest_offset_and_writes_without_keys(spark, writes):
    log = KafkaLog("broker:9092", "events", {"maxOffsetsPerTrigger": "1000"})
    assert log.read_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
        "maxOffsetsPerTrigger": "1000",
    }
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = from_kafka_columns(
        spark.createDataFrame([(None, b"{}", "events", 2, 9, START)], kafka_schema)
    )
    assert values(records_df) == [(9, 2, b"{}", START)]
    log.publish(records_df)
    assert writes["format"] == ("kafka",) and writes["options"]["topic"] == "events"


def test_scratch_root_requires_shared_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
