"""Render conversations with text, images, audio and documents as training text with a loss mask.

A turn is rendered as ``<|role|>ROLE<|content|>PARTS</s>``, with a newline between parts. An attachment is replaced
by a placeholder such as ``<|image|>`` and is listed with its offset and expanded token count.

Control strings in the input are escaped by inserting a backslash after their first character, even if they
already have backslashes there. This prevents input text from injecting a turn and keeps the escaping reversible.

This module uses only built-in DataFrame functions.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.algorithms.joins import pin_for_join
from cartflow.algorithms.ordered import row_number, with_window_measures
from cartflow.llm.columns import count_words, text_or_empty

# ``type`` is text, image, audio or document. Fields that don't apply to a type are null.
PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

ROLE = "<|role|>"
CONTENT = "<|content|>"
END = "</s>"

# This template's own markers, plus the other special tokens reserved by tokenizers that use its end marker.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

_PIECE_SCHEMA = "struct<kind: string, text: string, tokens: long, uri: string>"
_SEGMENT_KEY = ["conv_id", "segment", "complete"]
_TURN_ORDER = ["unnumbered", "turn", "role", "parts"]


def _control_start_pattern(backslashes: str) -> str:
    return "|".join(
        f"{re.escape(text[0])}(?={backslashes}{re.escape(text[1:])})"
        for text in CONTROL_STRINGS
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _control_start_pattern(r"\\*+"), r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, "(" + _control_start_pattern(r"\\++") + r")\\", "$1")


class PartVisitor(ABC):
    """Defines a column expression per part type. ``visit`` dispatches on the type for each row."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating a null type as text."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .when(part_type == "document", self.document(part))
            .otherwise(self.other(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...

    @abstractmethod
    def other(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartRenderer(PartVisitor):
    """Renders a part as an output piece with its token count.

    An attachment of unknown size or type counts as one token. Text is counted in words unless ``text_tokens``
    is given.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256
    text_tokens: Callable[[Column], Column] = count_words

    def text(self, part: Column) -> Column:
        text = F.coalesce(part["text"], F.lit(""))
        return _make_piece("text", escape(text), self.text_tokens(text))

    def image(self, part: Column) -> Column:
        n_cols, n_rows = (
            F.ceil(F.greatest(part[dim], F.lit(0)) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self._placeholder("image", part, n_cols * n_rows)

    def audio(self, part: Column) -> Column:
        return self._placeholder(
            "audio",
            part,
            F.ceil(part["seconds"] * self.tokens_per_second).try_cast("int"),
        )

    def document(self, part: Column) -> Column:
        return self._placeholder(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def other(self, part: Column) -> Column:
        return self._placeholder("attachment", part, F.lit(1))

    @staticmethod
    def _placeholder(kind: str, part: Column, n_tokens: Column) -> Column:
        return _make_piece(
            kind, F.lit(f"<|{kind}|>"), F.greatest(n_tokens, F.lit(1)), part["uri"]
        )


def _make_piece(
    kind: str, text: Column, n_tokens: Column, uri: Column | None = None
) -> Column:
    return F.struct(F.lit(kind), text, n_tokens, F.lit(uri)).cast(_PIECE_SCHEMA)


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` in a single text part."""
    part = F.struct(F.lit("text"), text_or_empty(), *[F.lit(None)] * 5).cast(
        PART_SCHEMA
    )
    return turns.withColumn("parts", F.array(part))


def format_conversations(
    turns: DataFrame,
    renderer: PartRenderer = PartRenderer(),
    learn_to_stop: bool = False,
    max_turns: int = 1000,
) -> DataFrame:
    """Render turns with ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``PART_SCHEMA``.

    Returns ``conv_id``, ``segment``, ``complete``, the text ``formatted``, ``loss_spans``, ``attachments`` in
    placeholder order, and ``n_tokens`` with attachments expanded. Offsets are zero-based, in code points. The loss
    mask covers the assistant's text, and also its end markers if ``learn_to_stop`` is set.

    Each conversation is one row, with segment 0 and ``complete`` true. One with more than ``max_turns`` turns is
    split across rows so that no task holds all of it; concatenating its segments in order gives the full text.

    Null turn numbers sort last, and ties are broken by role and content. Duplicate rows are kept as repeated turns.
    A null role, text or parts array is treated as empty, and turns with a null ``conv_id`` form one conversation.
    """
    role = text_or_empty("role").alias("role")
    normalized = turns.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", role, "parts"
    )
    turn_window = Window.partitionBy(*_SEGMENT_KEY).orderBy(*_TURN_ORDER)
    numbered = _split_into_segments(normalized, max_turns).withColumn(
        "number", F.row_number().over(turn_window)
    )
    pieces = numbered.select(
        *_SEGMENT_KEY,
        "number",
        "turn",
        "role",
        F.posexplode(_render_turn(renderer)).alias("at", "piece"),
    )
    pieces = (
        pieces.select("*", "piece.*")
        .drop("piece")
        .withColumn("length", F.length("text").cast("long"))
    )
    running_window = (
        Window.partitionBy(*_SEGMENT_KEY)
        .orderBy("number", "at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    pieces = pieces.withColumn(
        "start", F.sum("length").over(running_window) - F.col("length")
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("start", *fields)))
        )

    kind = F.col("kind")
    in_loss_mask = (F.col("role") == "assistant") & kind.isin(
        ["text", "end"] if learn_to_stop else ["text"]
    )
    return pieces.groupBy(*_SEGMENT_KEY).agg(
        F.array_join(collect_sorted(F.lit(True), "text")["text"], "").alias(
            "formatted"
        ),
        collect_sorted(in_loss_mask & (F.col("length") > 0), "length").alias(
            "loss_spans"
        ),
        collect_sorted(
            ~kind.isin("markup", "text", "end"), "turn", "kind", "uri", "tokens"
        ).alias("attachments"),
        F.sum("tokens").alias("n_tokens"),
    )


def _split_into_segments(df: DataFrame, max_turns: int) -> DataFrame:
    single_segment_cols = {"segment": F.lit(0).cast("long"), "complete": F.lit(True)}
    turn_counts = df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = pin_for_join(
        turn_counts.filter(F.col("count") > max_turns).select("long_id")
    )
    if not long_ids.count():
        return df.withColumns(single_segment_cols)
    short, long = (
        df.join(long_ids, F.col("conv_id").eqNullSafe(F.col("long_id")), how)
        for how in ("anti", "semi")
    )
    long = with_window_measures(long, ["conv_id"], _TURN_ORDER, number=row_number())
    long = long.withColumns(
        {"segment": F.expr(f"(number - 1) DIV {max_turns}"), "complete": F.lit(False)}
    )
    return short.withColumns(single_segment_cols).unionByName(long.drop("number"))


def _render_turn(renderer: PartRenderer) -> Column:
    """Render a turn as an array of pieces: the header, the newline-separated parts, and the end marker."""
    role = F.col("role")
    header = _make_piece(
        "markup",
        F.concat(F.lit(ROLE), escape(role), F.lit(CONTENT)),
        renderer.text_tokens(role) + 2,
    )

    def render_with_separator(part: Column, index: Column) -> Column:
        separator = F.array_repeat(
            _make_piece("markup", F.lit("\n"), F.lit(1)), (index > 0).cast("int")
        )
        return F.concat(separator, F.array(renderer.visit(part)))

    body = F.flatten(F.transform(F.coalesce("parts", F.array()), render_with_separator))
    return F.concat(
        F.array(header), body, F.array(_make_piece("end", F.lit(END), F.lit(1)))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with its unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, CONTENT, 1), F.lit(len(ROLE) + 1))
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, CONTENT, -1)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(END)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by the loss mask."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse each formatted conversation and compute checksums for reconciliation with its source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; ``loss_sha256`` hashes the text
    covered by the loss mask. Hashing needs the full text, so only this step reassembles segmented conversations.
    """
    parsed = formatted.withColumn("turns", parse_turns(F.col("formatted")))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    texts = {
        "transcript": F.array_join(lines, ""),
        "learned": extract_loss_text(F.col("formatted"), F.col("loss_spans")),
    }
    counts = {
        "n_turns": F.size("turns"),
        "formatted_chars": F.length("formatted"),
        "n_tokens": F.col("n_tokens"),
    }
    counts["n_attachments"] = F.size("attachments")
    parsed = parsed.withColumns(
        texts | {name: count.cast("long") for name, count in counts.items()}
    )
    segments = parsed.filter("NOT complete")
    sorted_segments = F.sort_array(F.collect_list(F.struct("segment", *texts)))
    reassembled = segments.groupBy("conv_id").agg(
        *(F.array_join(sorted_segments[name], "").alias(name) for name in texts),
        *(F.sum(name).alias(name) for name in counts),
    )
    return reassembled.unionByName(
        parsed.filter("complete").select(reassembled.columns)
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
        "n_attachments",
    )
