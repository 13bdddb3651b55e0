"""All addresses and numbers in this module are synthetic test data or published examples."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartflow.llm import queries
from cartflow.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    find_spans,
    redact,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, values

PII_FRAGMENTS = [
    *"a_@@..--+ ()é09",
    "@b.c",
    "255",
    "256",
    "1.2.3.",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
    "007",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_spans(text, 0.5) if span.base
    ] == brute_force.find_base_pii_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "pay to GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("pay to GB83 WEST 1234 5698 7654 32 NOW", []),
        ("card 4111 1111 1111 1111 1229", [("card", "4111 1111 1111 1111")]),
        ("card 4111 1111 1111 1112", []),
        ("rows 4111 1111 1111 1111 1229", []),
        (
            "+1 (555) 010-0199 4111111111111111",
            [("phone", "+1 (555) 010-0199"), ("card", "4111111111111111")],
        ),
        ("call (555) 010-0199", [("phone", "(555) 010-0199")]),
        ("part 555-010-0199", []),
        ("call about order 555-010-0199", []),
        ("call +1 (555) 010-0199", [("phone", "+1 (555) 010-0199")]),
        ("Telefon: 030 23125042", [("phone", "030 23125042")]),
        ("SSN 219-09-9999", [("ssn", "219-09-9999")]),
        ("SSN 666-09-9999", []),
        (
            "from 2001:db8::8a2e:370:7334 at 12:30:45, x[1::2]",
            [("ip", "2001:db8::8a2e:370:7334")],
        ),
        ("version 192.0.2.1 or 192.0.2.256", [("ip", "192.0.2.1")]),
    ],
)
def test_additional_spans_are_validated_by_checksum_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_spans(text, 0.5)
    ] == expected


def test_context_words_raise_or_lower_score():
    assert [
        find_spans(f"{word} 192.0.2.1", 0.5)[0].score
        for word in ("version", "at", "server")
    ] == [0.25, 0.6, 0.95]


@pytest.mark.parametrize(
    "unit", [*"a10:(", "1.", "1 ", "+1", "a@", " @b.c", "a@b.c ", "AB12", "0.0.0.0"]
)
def test_adversarial_text_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans("+1.1.1." + unit * (200_000 // len(unit)), 0.5)
    assert time.process_time() - start_time < 5


def test_redact_replaces_pii_spans_and_preserves_other_text(spark):
    long_text = generate_text(0, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "\N{GRINNING FACE} jo@example.com",
        "4111111111111111@example.com!",
        long_text + " 192.0.2.1",
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts), "spans")
    expected = [
        *EDGE_CASE_TEXTS,
        "\N{GRINNING FACE} [EMAIL]",
        "[EMAIL]!",
        long_text + " [IP]",
    ]
    assert values(redact(docs_df.union(docs_df)), "doc_id", "text") == [
        row for row in enumerate(expected) for _ in range(2)
    ]
    pii_rows = collect_rows(find_personal_data(docs_df).orderBy("doc_id"))
    spans = [[tuple(span.values())[:3] for span in row["spans"]] for row in pii_rows]
    assert spans[:-1] == [[]] * len(EDGE_CASE_TEXTS) + [
        [("email", 2, 16)],
        [("email", 0, 28), ("card", 0, 16)],
    ]
    assert find_personal_data(redact(make_documents_df(spark, []))).collect() == []


def test_spans_match_reference_on_sample_corpus(spark, medium_shop):
    results_by_id = {
        doc_id: rest
        for doc_id, *rest in values(queries.personal_data_spans(spark, medium_shop))
    }
    for doc in read_parquet_rows(medium_shop, "documents"):
        *summary, spans_csv = results_by_id.pop(doc["doc_id"])
        base_spans = brute_force.find_base_pii_spans(doc["text"])
        formatted_spans, kinds = [":".join(map(str, span)) for span in base_spans], [
            span[0] for span in base_spans
        ]
        assert summary == [
            *map(kinds.count, BASE_KINDS),
            brute_force.sha256(",".join(formatted_spans)),
        ]
        assert [
            span for span in spans_csv.split(",") if span in formatted_spans
        ] == formatted_spans
        # In this corpus, every additional span is one the base patterns missed because of an adjacent number.
        for kind, start, end in (
            span.split(":")
            for span in set(spans_csv.split(",")) - {"", *formatted_spans}
        ):
            assert brute_force.find_base_pii_spans(
                doc["text"][int(start) : int(end)]
            ) == [(kind, 0, int(end) - int(start))]
    assert not results_by_id
