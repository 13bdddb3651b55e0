"""Tests for chat formatting. All chat turns and attachment URIs here are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from cartflow.llm import chat
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    uses_python_udf,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, values

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def generate_adversarial_text(seed: int) -> str:
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.ROLE,
        chat.CONTENT,
        *"<[\\|/>\n$ ",
        "\\\\",
        "s>",
        "INST]",
        "\N{GRINNING FACE}",
    ]
    return "".join(random.Random(seed).choices(fragments, k=seed % 12))


def compute_reference_digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in sorted(
        conversations.items(), key=lambda item: (item[0] is None, item[0])
    ):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


def test_escape_removes_control_strings_and_is_reversible(spark):
    texts = table(
        spark,
        "text string",
        [
            ("a < b [c] \\n | <p>",),
            *((generate_adversarial_text(seed),) for seed in range(3000)),
        ],
    )
    result = texts.withColumn("safe", chat.escape(F.col("text"))).withColumn(
        "back", chat.unescape(F.col("safe"))
    )
    for text, escaped, unescaped in values(result):
        assert unescaped == text and not any(
            control in escaped for control in chat.CONTROL_STRINGS
        )
        assert escaped == text or not text.startswith("a <")


def test_turns_and_loss_text_round_trip_with_adversarial_input(spark):
    rows = [
        (
            i // 4,
            i % 4,
            ["user", "assistant", generate_adversarial_text(i + 1)][i % 3],
            generate_adversarial_text(i),
        )
        for i in range(400)
    ]
    rows += [
        (200, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (201, 1, "user", "b"),
        (201, 1, "user", "a"),
        (201, 1, "user", "a"),
        (201, None, None, "last"),
    ]
    rows += [
        (None, 0, "assistant", "lost"),
        *((202, i // 2, "assistant", generate_adversarial_text(i)) for i in range(900)),
    ]
    turns = with_conflicting_columns(
        table(spark, TURN_SCHEMA, rows), "parts", "segment", "number", "formatted"
    )
    formatted = chat.format_conversations(chat.with_text_parts(turns), max_turns=50)
    assert values(formatted.filter("NOT complete"), "conv_id", "segment") == [
        (202, i) for i in range(18)
    ]
    audited = chat.audit_conversations(formatted)
    assert values(audited, *DIGEST_COLUMNS) == compute_reference_digests(
        rows
    ) and not uses_python_udf(audited)


def test_attachment_placeholders_preserve_order_and_are_excluded_from_loss(spark):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"text": "Hear <|audio|>?"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "text", "text": "Yes."},
    ]
    unknown_size_parts = [
        {"type": "image"},
        {"type": "video", "uri": "cat.mp4"},
        {"type": "audio", "seconds": float("inf")},
        None,
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (2, 0, "user", unknown_size_parts),
        (2, 1, "user", None),
    ]
    turns = table(
        spark,
        f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>",
        rows,
    )
    first, second = collect_rows(
        chat.format_conversations(turns, learn_to_stop=True).orderBy("conv_id")
    )

    text = first["formatted"]
    assert text == (
        "<|role|>user<|content|><|image|>\nHear <\\|audio|>?\n<|audio|></s>"
        "<|role|>assistant<|content|><|document|>\nYes.</s>"
    )
    attachments = [
        (entry["turn"], entry["uri"], entry["tokens"]) for entry in first["attachments"]
    ]
    assert attachments == [(0, "cat.png", 3), (0, "purr.wav", 38), (1, "cats.pdf", 512)]
    assert all(
        text.startswith(f"<|{entry['kind']}|>", entry["start"])
        for entry in first["attachments"]
    )
    assert [
        text[span["start"] :][: span["length"]] for span in first["loss_spans"]
    ] == ["Yes.", "</s>"]
    assert first["n_tokens"] == 2 * 4 + 3 + 3 + (3 + 38 + 512)
    token_counts = [(entry["kind"], entry["tokens"]) for entry in second["attachments"]]
    assert token_counts == [("image", 1), ("attachment", 1), ("audio", 1)]


def test_empty_input_returns_no_conversations(spark):
    assert (
        chat.audit_conversations(
            chat.format_conversations(
                chat.with_text_parts(table(spark, TURN_SCHEMA, []))
            )
        ).count()
        == 0
    )


def test_sample_conversations_round_trip(spark, medium_shop):
    turns = chat.with_text_parts(
        spark.read.parquet(f"{medium_shop}/conversations.parquet")
    )
    expected = compute_reference_digests(
        row.values() for row in read_parquet_rows(medium_shop, "conversations")
    )
    assert (
        values(
            chat.audit_conversations(chat.format_conversations(turns)), *DIGEST_COLUMNS
        )
        == expected
    )
