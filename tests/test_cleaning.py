"""Test parsing, key validation and deduplication. The malformed payloads are synthetic."""

import json
import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from cartflow import schemas
from cartflow.jobs.cleaning import (
    merge_new_events,
    quarantine_rejects,
    rebuild_clean_table,
)
from cartflow.operators.cleaning import (
    clean_events,
    deduplicate,
    parse_events,
    rejected_records,
)
from cartflow.operators.landing import encode_events, to_raw
from cartflow.operators.quality import profile_payload_fields
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_event,
    frame,
    make_raw_record,
    payload,
    make_raw_df,
    make_log_record,
    collect_rows,
    values,
)


def parse_field_cases(spark, field, cases, column=None):
    raw_df = make_raw_df(
        spark, [f'{{"{field}": {text}, "session_id": "kept"}}' for text in cases]
    )
    rows = values(parse_events(raw_df), "record_offset", "session_id", column or field)
    assert {session_id for _, session_id, _ in rows} == {"kept"}
    return dict(zip(cases, (value for *_, value in rows)))


def test_parses_timestamps_from_iso_strings_or_epoch_seconds(spark):
    cases = {
        '"2025-03-03T10:00:00.000001+00:00"': at(microseconds=1),
        '"2025-03-03T10:00:00.1234567Z"': at(microseconds=123456),
        '"2025-03-03T12:00:00+02:00"': START,
        '"2025-03-03T04:30:00-0530"': START,
        '"2025-03-03T11:00+01"': START,
        '"2025-03-03T10:00:00"': START,
        '"2025-03-03 10:00:00,5"': at(milliseconds=500),
        '"2025-03-03"': at(hours=-10),
        "1740996000": START,
        "-1": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    cases |= dict.fromkeys(
        [
            '"1740996000"',
            "1740996000.5",
            "9" * 13,
            "9" * 30,
            '"10:00:00"',
            '"2025-02-30"',
        ]
    )
    cases |= dict.fromkeys(
        ['"2025-03-03T25:00:00Z"', '"now"', '""', "true", "null", "{}", "[1]"]
    )
    assert parse_field_cases(spark, "timestamp", cases, "event_timestamp") == cases


def test_parses_prices_from_json_numbers(spark):
    cases = {
        "12": 12.0,
        "1.5": 1.5,
        "-2e1": -20.0,
        "1e999": math.inf,
        '"Infinity"': math.inf,
        '"-Infinity"': -math.inf,
    }
    cases |= dict.fromkeys(
        [
            '"1.5"',
            '"12,50 €"',
            '"+INF"',
            '"-INF"',
            '""',
            "true",
            '[1, {"a": 2}]',
            "null",
        ]
    )
    actual = parse_field_cases(spark, "price", [*cases, '"NaN"'])
    assert math.isnan(actual.pop('"NaN"'))
    assert actual == cases


def test_parses_quantities_as_32_bit_integers(spark):
    cases = {"3": 3, "-1": -1, "2147483647": 2**31 - 1} | dict.fromkeys(
        ["2147483648", "2.5", "2.0", '"2"', "{}"]
    )
    assert parse_field_cases(spark, "quantity", cases) == cases


def test_string_fields_serialize_other_types_as_json(spark):
    cases = {'""': "", '" a "': " a ", '"\\u00e9\\""': 'é"'}
    cases |= {"17": "17", "true": "true", "[1, 2]": "[1,2]", "null": None}
    assert parse_field_cases(spark, "user_id", cases) == cases


def test_parses_fields_only_from_complete_json_objects(spark):
    valid = json.dumps(
        {
            "user_id": "é",
            "app": {"tags": [1, {"user_id": 2}]},
            "price": 1.5,
            "event_type": "x",
        }
    )
    malformed = [valid[:length] for length in range(len(valid))]
    malformed += [
        None,
        f"[{valid}]",
        f"{valid} x",
        valid * 2,
        valid + "}",
        valid.replace('"', "'"),
        "null",
        "7",
    ]
    result_df = parse_events(make_raw_df(spark, [*malformed, f" \n{valid}\t"]))
    assert result_df.count() == len(malformed) + 1
    assert values(
        result_df.dropna("all", subset=schemas.EVENT.names), "record_offset", "user_id"
    ) == [(len(malformed), "é")]


def test_rejected_records_get_first_matching_reason(spark):
    cases = {
        None: "empty",
        " \t\r\n": "empty",
        " ": "not_an_object",
        "[]": "not_an_object",
        '{"user_id": "u"': "not_an_object",
        "{}": "no_user_id",
        '{"User_id": "u", "session_id": "s", "event_type": "t"}': "no_user_id",
        '{"user_id": 1, "session_id": null}': "no_session_id",
        '{"user_id": "", "session_id": ""}': "no_event_type",
    }
    accepted = '{"user_id": "", "session_id": 5, "event_type": "", "price": "x"}'
    assert (
        dict(
            values(
                rejected_records(make_raw_df(spark, [*cases, accepted])),
                "raw_event",
                "reason",
            )
        )
        == cases
    )


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    records_df = frame(
        spark,
        schemas.LOG_RECORD,
        [
            make_log_record(0, b" a\xffb "),
            make_log_record(1, b""),
            make_log_record(2, None),
        ],
    )
    assert values(to_raw(records_df), "record_offset", "raw_event") == [
        (0, " a�b "),
        (1, ""),
        (2, None),
    ]


def test_events_round_trip_through_encoding_and_cleaning(spark):
    rows = [
        make_event(
            "s",
            "add_to_cart",
            at(microseconds=1),
            product_name='"\\ \n \U0001f34b',
            price=0.1 + 0.2,
        ),
        make_event("", "", None, "", product_id=None, price=math.nan, quantity=None),
        make_event("s", "page_view", datetime(1, 1, 1, tzinfo=UTC), price=-math.inf),
    ]
    events_df = frame(spark, schemas.EVENT, rows)
    raw_df = encode_events(events_df).select(
        F.col("record_value").cast("string").alias("raw_event")
    )
    assert_same_rows(collect_rows(clean_events(raw_df)), collect_rows(events_df))
    assert {tuple(json.loads(text)) for (text,) in values(raw_df)} == {
        (*schemas.EVENT.names[:-1], "timestamp")
    }


@pytest.mark.parametrize("step", [1, -1])
def test_deduplicate_keeps_same_row_regardless_of_input_order(spark, step):
    rows = [
        make_event("a", "add_to_cart", product_id=None, price=1.0),
        make_event("a", "add_to_cart", product_id="p2", price=2.0),
        make_event("a", "add_to_cart", product_id="p1", price=None, quantity=1),
        make_event("a", "add_to_cart", product_id="p1", price=math.nan, quantity=2),
        make_event("b", "add_to_cart", None, price=math.nan, quantity=3),
        make_event("b", "add_to_cart", None, price=math.inf, quantity=4),
        make_event("b", "add_to_cart", at(microseconds=1), quantity=5),
    ]
    deduplicated_df = deduplicate(frame(spark, schemas.EVENT, rows[::step] * 2))
    assert values(deduplicated_df, "session_id", "quantity") == [
        ("a", 2),
        ("b", 4),
        ("b", 5),
    ]


def test_rebuild_reports_row_counts_and_removes_stale_partitions(spark, shop):
    shop.events.replace(
        frame(spark, schemas.CLEAN_EVENT, [make_event("old", "stale_type")])
    )
    payloads = [
        payload(make_event("s", event_type))
        for event_type in ("add_to_cart", "add_to_cart", "", "007")
    ]
    shop.raw.replace(make_raw_df(spark, [*payloads, "junk"]))
    metrics = rebuild_clean_table(spark, shop.raw, shop.events, now=at(5))
    assert metrics == {
        "rows_read": 5,
        "rows_parsed": 5,
        "rows_with_keys": 4,
        "rows_after_dedup": 3,
    }
    stored = values(shop.events.read(spark), "event_type", "processed_at")
    assert stored == [("", at(5)), ("007", at(5)), ("add_to_cart", at(5))]


@pytest.mark.parametrize("texts", [[], ["junk", "junk"]], ids=["empty", "only-junk"])
def test_rebuild_reports_row_counts_without_valid_records(spark, shop, texts):
    shop.raw.replace(make_raw_df(spark, texts))
    metrics = rebuild_clean_table(spark, shop.raw, shop.events)
    assert metrics == {
        "rows_read": len(texts),
        "rows_parsed": len(texts),
        "rows_with_keys": 0,
        "rows_after_dedup": 0,
    }
    assert shop.events.read(spark).isEmpty()


def test_merge_is_idempotent_after_full_or_partial_run(spark, shop):
    shop.events.replace(
        frame(spark, schemas.CLEAN_EVENT, [make_event("kept", "", None, price=1.0)])
    )
    payloads = [
        payload(make_event(session_id, "", time))
        for session_id, time in (("kept", None), ("new", None), ("late", at(days=-900)))
    ]
    for batch in (payloads[:2], payloads, payloads):
        merge_new_events(make_raw_df(spark, batch), shop.events)
    assert values(shop.events.read(spark), "session_id", "price") == [
        ("kept", 1.0),
        ("late", 10.0),
        ("new", 10.0),
    ]


def test_quarantine_preserves_duplicates_and_is_idempotent(spark, shop):
    shop.raw.replace(frame(spark, schemas.RAW_RECORD, [make_raw_record(1, "junk")] * 2))
    for _ in range(2):
        quarantine_rejects(spark, shop.raw, shop.quarantine)
    assert values(shop.quarantine.read(spark)) == [(0, 1, "junk", "not_an_object")] * 2


def test_profiling_detects_json_types_of_ambiguous_values(spark):
    text = r'{"a": "12", "b": 1e400, "c": "{\"", "d": {"x": 1, "x": 2}, "\"": "", "": null, "e": ["s"], "f": false}'
    raw_df = make_raw_df(spark, [text, "{}", text[:-1]])
    json_types = {
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "object",
        "e": "array",
        "f": "boolean",
    }
    expected = sorted(
        (name, json_type, 0.5)
        for name, json_type in (json_types | {'"': "string", "": "null"}).items()
    )
    assert (
        values(profile_payload_fields(raw_df), "member_name", "json_type", "share")
        == expected
    )


def test_rejects_payloads_that_escape_json_wrapper(spark):
    valid = payload(make_event("s", "add_to_cart"))
    suffixes = [
        ',"x":1',
        ',"closed":true} junk',
        ',"":null',
        ',"x":null}}',
        '},"x":{"y":1',
        f",{valid}",
        "}}",
        " junk",
    ]
    raw_df = make_raw_df(
        spark,
        [
            *(valid + suffix for suffix in suffixes),
            f'7,"body":{valid}',
            f'null,"":{valid}',
        ],
    )
    assert set(values(parse_events(raw_df), *schemas.EVENT.names)) == {(None,) * 9}
    assert values(rejected_records(raw_df), "reason") == [("not_an_object",)] * 10
