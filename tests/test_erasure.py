"""Tests for user data erasure. The malformed payloads are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation

from cartflow import schemas
from cartflow.algorithms.joins import BROADCAST_BYTES
from cartflow.jobs.erasure import erase_users
from cartflow.operators.erasure import (
    holds_shoppers,
    get_requested_ids,
    without_shoppers,
)
from tests.support import (
    at,
    cart,
    append_parquet_file,
    make_event,
    frame,
    make_raw_record,
    message,
    payload,
    make_raw_df,
    touch,
    values,
    work_done,
)
from tests.test_storage import stopped_while_overwriting


def make_erasure_requests_df(spark, *user_ids):
    return frame(
        spark, schemas.ERASURE_REQUEST, [{"user_id": user_id} for user_id in user_ids]
    )


def test_erasure_matches_user_id_and_falls_back_to_any_complete_json_string(spark):
    erased_payloads = [
        '{"user_id": "zoë"}',
        '{"user_id": 17}',
        '{"user_id": "zo\\u00eb", "sess',
    ]
    erased_payloads += ['[{"who": "zoë"}]', '{"zoë": 1}']
    retained_payloads = [
        '{"user_id": "other", "note": "zoë"}',
        '{"user_id": "zoë',
        '["ZOË", " zoë", 17]',
        '["a \\"zoë\\""]',
    ]
    retained_payloads += ['{"user_id": ""}', '"x" zoë "y"', None, None]
    retained_df = without_shoppers(
        make_raw_df(spark, erased_payloads + retained_payloads),
        get_requested_ids(make_erasure_requests_df(spark, "zoë", "17", "17", "", None)),
    )
    assert [
        raw_event for _, raw_event in values(retained_df, "record_offset", "raw_event")
    ] == retained_payloads


def test_rerunning_interrupted_erasure_removes_user_from_all_files(spark, shop):
    user_ids = ["forget-me", "stays", "stays"]
    events = [
        make_event("shared", "add_to_cart", at(n), user_id)
        for n, user_id in enumerate(user_ids)
    ]
    shop.raw.replace(
        frame(
            spark,
            schemas.RAW_RECORD,
            [make_raw_record(7, payload(row)) for row in events * 2],
        )
    )
    shop.events.replace(frame(spark, schemas.CLEAN_EVENT, events))
    shop.engagement.replace(
        frame(
            spark,
            schemas.ENGAGEMENT,
            [touch("shared", "open", user=user_id) for user_id in [*user_ids, None]],
        )
    )
    # Cover data that is invisible to readers: a deleted cart, an uncommitted file, and an interrupted rewrite's staging copy.
    shop.carts.replace(
        frame(
            spark,
            schemas.CART,
            [cart("shared", user=user_id) for user_id in user_ids[:2]],
        )
    )
    deletes_df = frame(
        spark, schemas.CART, [cart("shared", sent=True, user="forget-me")]
    )
    shop.carts.upsert(deletes_df, delete=deletes_df.recovery_sent)
    shop.ledger.replace(frame(spark, schemas.ACTION, [message("shared", user="stays")]))
    append_parquet_file(
        f"{shop.ledger.location}/_temporary/0",
        schemas.ACTION,
        [message("shared", user="forget-me")],
    )
    with stopped_while_overwriting():
        shop.engagement.rewrite(spark, lambda df: df)

    requests_df = make_erasure_requests_df(spark, "forget-me")
    with stopped_while_overwriting():
        erase_users(requests_df, shop.personal_tables)
    removed_counts = erase_users(requests_df, shop.personal_tables)
    assert {name: count for name, count in removed_counts.items() if count} == {
        "cart_events": 1,
        "recovery_engagement": 1,
    }
    assert [
        shop.personal_tables[name].read(spark).count() for name in removed_counts
    ] == [4, 2, 1, 1, 3]
    parquet_files = (
        path for path in Path(shop.root).rglob("*.parquet") if path.is_file()
    )
    assert not [
        path
        for path in parquet_files
        if "forget-me" in str(pq.ParquetFile(path).read().to_pylist())
    ]
    assert Path(shop.raw.location, "ingestion_date=2025-03-03").is_dir()
    assert not any(erase_users(requests_df, shop.personal_tables).values())


def test_erasure_stages_and_copies_table_without_extra_scan_for_counts(spark, shop):
    users_df = spark.range(100_000, numPartitions=1).selectExpr(
        "string(id % 100) AS user_id"
    )
    shop.engagement.replace(users_df.to(schemas.ENGAGEMENT))
    with work_done(spark) as first_run_metrics:
        assert erase_users(
            make_erasure_requests_df(spark, "7"), shop.personal_tables
        ) == {"recovery_engagement": 1000}
    assert 199_000 <= first_run_metrics["read"] < 210_000
    with work_done(spark) as rerun_metrics:
        assert erase_users(
            make_erasure_requests_df(spark, "7"), shop.personal_tables
        ) == {"recovery_engagement": 0}
    assert rerun_metrics["read"] <= 100_000 and rerun_metrics["written"] == 0


@pytest.mark.parametrize(
    "size", [0, BROADCAST_BYTES + 1], ids=["broadcast", "shuffled"]
)
def test_removed_payload_matching_multiple_ids_is_counted_once(spark, size):
    erased_payloads = [
        '{"user_id": "a"}',
        '["a", "b", "a"]',
        '{"user_id": "b", "sess',
    ] * 2
    retained_payloads = [
        '{"user_id": "c", "note": "a"}',
        '{"user_id": null}',
        '{"user_id": ""}',
        "",
        None,
    ] * 2
    requested_ids = get_requested_ids(
        make_erasure_requests_df(spark, "a", "a", "b", "", None)
    )
    observation = Observation()
    retained_df = without_shoppers(
        make_raw_df(spark, erased_payloads + retained_payloads),
        requested_ids,
        size,
        observation,
    )
    assert [
        raw_event for _, raw_event in values(retained_df, "record_offset", "raw_event")
    ] == retained_payloads
    assert observation.get == {"removed": len(erased_payloads)}
    assert holds_shoppers(
        make_raw_df(spark, [*retained_payloads, erased_payloads[2]]),
        requested_ids,
        size,
    )
    assert not holds_shoppers(
        make_raw_df(spark, retained_payloads), requested_ids, size
    )


def test_stale_staging_dir_is_rewritten_only_if_it_may_contain_erased_rows(spark, shop):
    shop.engagement.replace(frame(spark, schemas.ENGAGEMENT, []))
    staging_dir = Path(f"{shop.engagement.location}.staging")
    append_parquet_file(
        staging_dir / "unaffected/rows",
        schemas.ENGAGEMENT,
        [touch("s", "open", user=None)],
    )
    append_parquet_file(
        staging_dir / "killed/rows/_temporary/0",
        schemas.ENGAGEMENT,
        [touch("s", "open", user="forget-me")],
    )
    unaffected_files = set(staging_dir.glob("unaffected/rows/*"))
    assert erase_users(
        make_erasure_requests_df(spark, "forget-me", None), shop.personal_tables
    ) == {"recovery_engagement": 0}
    assert set(staging_dir.glob("unaffected/rows/*")) == unaffected_files
    assert not (staging_dir / "killed/rows/_temporary").exists()
