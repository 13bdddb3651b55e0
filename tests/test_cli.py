"""Test the CLI end to end, from log ingestion to reports."""

import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from cartflow import schemas
from cartflow.cli import JOBS, STREAMS, main, named_queries
from cartflow.functions.times import DAY
from cartflow.jobs.cleaning import merge_new_events
from cartflow.jobs.stages import run_stages
from cartflow.sources.shop import Shop
from cartflow.sources.tables import CartsTable, CleanTable
from tests.support import (
    at,
    append_parquet_file,
    make_event,
    frame,
    payload,
    make_raw_df,
    make_log_record,
    touch,
    values,
)


@pytest.fixture
def live_shop(spark, shop):
    payloads = [
        payload(make_event("left", "add_to_cart", price=60.0)),
        payload(make_event("paid", "checkout_complete")),
        "junk",
    ]
    append_parquet_file(
        shop.log.location,
        schemas.LOG_RECORD,
        [make_log_record(offset, text) for offset, text in enumerate(payloads)],
    )
    append_parquet_file(
        shop.engagement.location, schemas.ENGAGEMENT, [touch("left", "open")]
    )
    append_parquet_file(shop.catalog.location, schemas.PRODUCT, [{"product_id": "p"}])
    append_parquet_file(
        shop.erasure_requests.location,
        schemas.ERASURE_REQUEST,
        [{"user_id": "someone else"}],
    )
    return shop


def test_selected_stages_publish_to_configured_warehouse(
    spark, live_shop, tmp_path, capsys
):
    warehouse = CartsTable(str(tmp_path / "elsewhere"), "orc")
    config_path = tmp_path / "shop.toml"
    config_path.write_text(
        f'[tables.published_carts]\nlocation = "{warehouse.location}"\nformat = "orc"\n'
    )
    common_args = [live_shop.root, "--config", str(config_path)]

    main(["run", *common_args, "--stage", "clean", "--stage", "land"])
    assert live_shop.events.read(spark).count() == 2 and not warehouse.exists(spark)
    main(
        [
            "run",
            *common_args,
            "--stage",
            "analyse",
            "--stage",
            "recover",
            "--high",
            "50",
        ]
    )
    main(["run", *common_args, "--stage", "analyse"])
    assert values(live_shop.ledger.read(spark), "session_id", "segment") == [
        ("left", "discount")
    ]
    assert values(warehouse.read(spark), "session_id", "recovery_sent") == [
        ("left", True)
    ]

    for report, expected_output in (
        ("top-carts", "|left "),
        ("hourly", "|50.0 "),
        ("counts", "elsewhere"),
    ):
        main(["report", report, *common_args])
        assert expected_output in capsys.readouterr().out


def test_all_jobs_and_streams_run_on_same_shop(spark, live_shop):
    main(["run", live_shop.root])
    for job in JOBS:
        main(["job", job, live_shop.root])
    for stream in STREAMS:
        main(["stream", stream, live_shop.root, "--trigger", "drain"])
    assert (
        live_shop.raw.read(spark).count() == 5
        and live_shop.events.read(spark).count() == 2
    )
    assert values(live_shop.ledger.read(spark), "session_id", "step") == [
        ("left", "escalation"),
        ("left", "initial"),
    ]
    for table in (live_shop.live_carts, live_shop.quarantine, live_shop.hour_outcomes):
        assert table.read(spark).count() == 1
    assert values(live_shop.cart_changes.read(spark), "state") == [
        ("abandoned",),
        ("opened",),
    ]

    merge_new_events(
        make_raw_df(spark, [payload(make_event("later", "page_view"))]),
        live_shop.events,
        datetime.now(UTC) + DAY,
    )
    main(["stream", "detect", live_shop.root, "--trigger", "drain"])
    assert live_shop.bursts.read(spark).count() == 1


def test_query_writes_all_rows(spark, small_shop, tmp_path):
    main(
        [
            "query",
            "local_weekday_hour_outcomes",
            small_shop,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 168


def test_query_accepts_parameters_and_table_overrides(spark, shop, tmp_path):
    events_table = CleanTable(str(tmp_path / "elsewhere"), "orc")
    config_path = tmp_path / "shop.toml"
    config_path.write_text(
        f'[tables.cart_events]\nlocation = "{events_table.location}"\nformat = "orc"\n'
    )
    events_table.replace(
        frame(
            spark,
            schemas.CLEAN_EVENT,
            [make_event("old", "add_to_cart"), make_event("new", "add_to_cart", at(8))],
        )
    )
    command = [
        "query",
        "inactive_carts_as_of",
        shop.root,
        "--config",
        str(config_path),
        "--output",
        shop.path("result"),
    ]

    main([*command, "--set", "as_of=2025-03-03T10:10", "--set", "silence=5"])
    assert values(
        spark.read.parquet(shop.path("result")), "session_id", "minutes_silent"
    ) == [("old", 10.0)]
    with pytest.raises(SystemExit, match="as_of, silence"):
        main([*command, "--set", "patience=5"])


def test_spark_settings_are_loaded_from_config_file(spark, shop, tmp_path):
    config_path = tmp_path / "shop.toml"
    config_path.write_text(
        '[spark]\nhadoop.fs.example.retries = 3\n"spark.example.enabled" = true\n'
    )
    shop.carts.replace(frame(spark, schemas.CART, []))
    main(["report", "top-carts", shop.root, "--config", str(config_path)])
    assert spark.conf.get("spark.hadoop.fs.example.retries") == "3"
    assert spark.conf.get("spark.example.enabled") == "true"


def test_rejects_unknown_stage(spark, shop):
    with pytest.raises(ValueError, match="polish"):
        run_stages(spark, shop, ["polish"])


def test_rejects_unknown_table_name():
    with pytest.raises(ValueError, match="publishd_carts"):
        Shop("anywhere", {"publishd_carts": {"format": "orc"}})


def test_docs_list_all_queries_jobs_and_streams():
    root = Path(__file__).parents[1]
    query_docs, readme = (
        (root / name).read_text(encoding="utf-8")
        for name in ("docs/queries.md", "README.md")
    )
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(named_queries())
    assert set(re.findall(r"`job ([\w-]+)`", readme)) == set(JOBS)
    assert set(re.findall(r"`stream ([\w-]+)`", readme)) == set(STREAMS)
