"""Helpers for building test data and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartflow import schemas

SHOP_TABLES = {
    "cart_topic": schemas.LOG_RECORD,
    "cart_raw": schemas.RAW_RECORD,
    "cart_events": schemas.CLEAN_EVENT,
    "published_carts": schemas.CART,
    "recovery_ledger": StructType(
        [field for field in schemas.ACTION if field not in schemas.ACTION_DETAILS]
    ),
    "recovery_engagement": schemas.ENGAGEMENT,
    "product_catalog": schemas.PRODUCT,
    "erasure_requests": schemas.ERASURE_REQUEST,
}

START = datetime(2025, 3, 3, 10, tzinfo=UTC)


def at(minutes: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from Monday 3 March 2025, 10:00 UTC."""
    return START + timedelta(minutes=minutes, **more)


def make_event(
    session: str,
    event_type: str,
    time: datetime | None = START,
    user: str = "u",
    **fields,
) -> dict:
    return {
        "user_id": user,
        "session_id": session,
        "product_id": "p",
        "product_name": "Mug",
        "category": "Kitchen",
        "price": 10.0,
        "quantity": 1,
        "event_type": event_type,
        "event_timestamp": time,
        "layer": "silver",
        "processed_at": time or START,
        **fields,
    }


def cart(
    session: str,
    value: float | None = 50.0,
    sent: bool | None = False,
    user: str = "u",
    **fields,
) -> dict:
    cart_fields = {"cart_value": value, "item_count": 1, "recovery_sent": sent}
    return {"session_id": session, "user_id": user, **cart_fields, **fields}


def message(session: str, time: datetime = START, user: str = "u", **fields) -> dict:
    defaults = {
        "step": "initial",
        "segment": "standard",
        "channel": "email",
        "run_id": "earlier",
    }
    return {
        "session_id": session,
        "user_id": user,
        "dispatched_at": time,
        **defaults,
        **fields,
    }


def touch(
    session: str | None,
    kind: str | None,
    time: datetime | None = START,
    user: str | None = "u",
) -> dict:
    return {"session_id": session, "user_id": user, "kind": kind, "engaged_at": time}


def payload(row: Mapping) -> str:
    """Serialize an event to JSON in the producer's format."""
    fields = {
        name: row[name] for name in schemas.EVENT.names if name != "event_timestamp"
    }
    return json.dumps(
        {
            **fields,
            "timestamp": row["event_timestamp"] and row["event_timestamp"].isoformat(),
        }
    )


def make_log_record(
    offset: int,
    text: str | bytes | None,
    timestamp: datetime = START,
    partition: int = 0,
) -> dict:
    value = text.encode() if isinstance(text, str) else text
    return {
        "record_offset": offset,
        "record_partition": partition,
        "record_value": value,
        "record_timestamp": timestamp,
    }


def make_raw_record(
    offset: int,
    text: str | None,
    timestamp: datetime = START,
    partition: int = 0,
    delay: float = 5,
) -> dict:
    ingested_at = timestamp + timedelta(seconds=delay)
    return {
        "record_offset": offset,
        "record_partition": partition,
        "raw_event": text,
        "kafka_timestamp": timestamp,
        "ingestion_timestamp": ingested_at,
        "layer": "bronze",
        "ingestion_date": ingested_at.date(),
    }


def frame(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_raw_df(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    return frame(
        spark,
        schemas.RAW_RECORD,
        (make_raw_record(offset, text) for offset, text in enumerate(payloads)),
    )


def append_parquet_file(
    directory: Path | str, schema: StructType, rows: Iterable[Mapping]
) -> None:
    """Write the rows to a new Parquet file in the directory."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"delivery-{len(list(directory.iterdir())):03}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), directory / filename
    )


def count_physical_rows(directory: Path | str) -> int:
    """Count the rows in all Parquet part files under a directory, including rows not visible to readers."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows ``read`` and ``written`` by the block's Spark jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics.update(read=stage.inputRecords(), written=stage.outputRecords())


def write_shop(directory: Path, **tables: list[dict]) -> str:
    """Write a shop's input tables as Parquet. Omitted tables are written empty."""
    for name, schema in SHOP_TABLES.items():
        append_parquet_file(directory / f"{name}.parquet", schema, tables.get(name, []))
    return str(directory)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps converted to UTC."""
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = [
        tuple(row.values()) for row in collect_rows(df.select(*(columns or df.columns)))
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SHOP_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that rows match in any order, counting duplicates. Doubles are compared to 12 significant digits."""
    actual_counts, expected_counts = (
        Counter(_normalize_value(row) for row in rows) for rows in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, Mapping):
        return tuple((name, _normalize_value(item)) for name, item in value.items())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list)
        else _to_utc(value)
    )
