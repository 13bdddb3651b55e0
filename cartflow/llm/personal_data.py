"""Detect and redact personally identifiable information (PII) in text.

A regular expression finds candidate spans, a validator checks them (by checksum, where applicable), and context
words raise or lower their scores. The four *base* recognisers are precise enough to apply regardless of context.
The others add a span only if its score meets the threshold, which avoids false positives such as order numbers
matching as phone numbers. Every pattern runs in linear time, even on adversarial input.
"""

from __future__ import annotations

import ipaddress
import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.columns import text_or_empty

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")

# Context words that raise the score for each kind of PII, in English, German, Spanish and French.
_POSITIVE_CONTEXT = {
    "email": "email mail contact correo courriel",
    "ip": "ip ipv address host server client adresse dirección",
    "card": "card credit debit visa mastercard amex karte kreditkarte tarjeta carte",
    "phone": "phone telephone tel call mobile cell fax telefon handy teléfono móvil téléphone portable",
    "iban": "iban account bank transfer konto cuenta compte",
    "ssn": "ssn social security taxpayer",
}
# Context words that suggest a number is not PII.
_NEGATIVE_CONTEXT = frozenset(
    "version build release order invoice serial isbn sku tracking".split()
)

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CONTEXT_WEIGHT = 0.35

# Every recogniser requires a match for this pattern, so other texts are skipped without conversion to Python.
_PREFILTER_PATTERN = "[0-9@]|:[A-Fa-f]*:"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NOT_DIGITS = re.compile("[^0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")

CharRange = tuple[int, int]


class Span(NamedTuple):
    """A detected PII span. ``start`` and ``end`` are code point offsets, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the ISO 7064 mod-97 checksum of an IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    # Matches with fewer than three groups are usually code, such as a slice or a namespaced identifier.
    return sum(map(bool, text.split(":"))) >= 3


def _card_validator(min_digits: int) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(
        digits := _NOT_DIGITS.sub("", text)
    ) <= 19 and passes_luhn(digits)


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(_NOT_DIGITS.sub("", text)) <= max_digits


def _is_iban(text: str) -> bool:
    iban = text.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod_97(iban)


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _regex_matcher(pattern: str) -> Callable[[str], Iterable[CharRange]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _group_prefix_matcher(pattern: str) -> Callable[[str], Iterable[CharRange]]:
    """Build a matcher that yields each match followed by its space-delimited prefixes, longest first.

    Trailing groups may belong to the text that follows rather than to the value itself.
    """
    find_matches = _regex_matcher(pattern)

    def iter_candidates(text: str) -> Iterator[CharRange]:
        for start, end in find_matches(text):
            while end > start:
                yield start, end
                end = text.rfind(" ", start, end)

    return iter_candidates


def _find_emails(text: str) -> Iterator[CharRange]:
    """Yield email ranges, matching the domain before the local part to avoid quadratic scans of long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


@dataclass(frozen=True)
class Recogniser:
    kind: str
    propose: Callable[[str], Iterable[CharRange]]
    confirm: Callable[[str], bool]
    score: float
    base: bool = False


RECOGNISERS = (
    Recogniser("email", _find_emails, bool, 0.9, base=True),
    Recogniser(
        "ip",
        _regex_matcher(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        base=True,
    ),
    Recogniser(
        "card",
        _regex_matcher(r"[0-9](?:[ -]?[0-9])++"),
        _card_validator(14),
        0.7,
        base=True,
    ),
    Recogniser(
        "phone",
        _regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        _digit_count_validator(10, 15),
        0.7,
        base=True,
    ),
    Recogniser(
        "ip",
        _regex_matcher(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
    ),
    # Card and phone numbers adjacent to other digits, which the base patterns would include in the match.
    Recogniser(
        "card",
        _regex_matcher(r"[3-6](?<![\w.].)[0-9]{14,15}(?!\w)"),
        _card_validator(15),
        0.55,
    ),
    Recogniser(
        "phone",
        _regex_matcher(
            r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?!\w)"
        ),
        bool,
        0.6,
    ),
    # As above, for card numbers written in groups or with only 13 digits.
    Recogniser(
        "card",
        _group_prefix_matcher(r"[2-6](?<![\w.].)[0-9]{3}(?:[ -]?[0-9]){9,15}(?!\w)"),
        _card_validator(13),
        0.4,
    ),
    # Phone numbers without a country code: North American ones, and those with a leading zero.
    Recogniser(
        "phone",
        _regex_matcher(
            r"[(0-9](?<![\w+].)(?:\d{3}\) ?|\d{2}[ .-])\d{3}[ .-]\d{4}(?!\w)"
        ),
        bool,
        0.4,
    ),
    Recogniser(
        "phone",
        _regex_matcher(r"0(?<![\w+.].)[1-9](?:[ ./-]?[0-9]){7,10}(?!\w)"),
        _digit_count_validator(9, 12),
        0.2,
    ),
    Recogniser(
        "iban",
        _group_prefix_matcher(r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}(?!\w)"),
        _is_iban,
        0.85,
    ),
    Recogniser(
        "ssn",
        _regex_matcher(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.4,
    ),
)


def find_spans(text: str, threshold: float) -> list[Span]:
    """Return PII spans sorted by start, then kind, skipping any that overlap an accepted span of the same kind."""
    spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    for recogniser in RECOGNISERS:
        existing = spans_by_kind[recogniser.kind]
        added = []
        for start, end in recogniser.propose(text):
            next_idx = bisect_right(existing, start, key=lambda span: span.end)
            overlaps = (
                next_idx < len(existing) and existing[next_idx].start < end
            ) or (added and added[-1].end > start)
            if not overlaps and recogniser.confirm(text[start:end]):
                score = _score_with_context(recogniser, text, start, end)
                if recogniser.base or score >= threshold:
                    added.append(
                        Span(recogniser.kind, start, end, score, recogniser.base)
                    )
        spans_by_kind[recogniser.kind] = sorted(existing + added)
    return sorted(
        (span for spans in spans_by_kind.values() for span in spans),
        key=lambda span: span.start,
    )


def _score_with_context(
    recogniser: Recogniser, text: str, start: int, end: int
) -> float:
    context = f"{text[max(start - _CONTEXT_BEFORE, 0) : start]} {text[end : end + _CONTEXT_AFTER]}"
    words = set(_LETTERS.findall(context.lower()))
    polarity = bool(
        words.intersection(_POSITIVE_CONTEXT[recogniser.kind].split())
    ) - bool(words & _NEGATIVE_CONTEXT)
    return round(min(max(recogniser.score + polarity * _CONTEXT_WEIGHT, 0.0), 1.0), 2)


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row_idx in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        yield row_idx, texts[row_idx].as_py()


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add or overwrite the ``spans`` column, which lists every ``Span`` found in the full ``text``.

    A null or empty text has no spans. Spans of different kinds may overlap. Rows are processed independently,
    without a shuffle.
    """
    fields = zip(
        Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())
    )
    result_type = pa.list_(pa.struct(list(fields)))

    @F.arrow_udf(
        "array<struct<kind: string, start: long, end: long, score: double, base: boolean>>"
    )
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row_idx: find_spans(text, threshold)
            for row_idx, text in _iter_candidate_texts(texts)
        }
        return pa.array(
            [spans_by_row.get(row_idx, []) for row_idx in range(len(texts))],
            result_type,
        )

    return docs.withColumn("spans", detect_spans(text_or_empty()))


def redact(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace PII in ``text`` with a placeholder such as ``[EMAIL]``. Other text and nulls are preserved.

    Overlapping spans are merged into one placeholder, named after the first span's kind.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row_idx: _redact_spans(text, spans)
            for row_idx, text in _iter_candidate_texts(texts)
            if (spans := find_spans(text, threshold))
        }
        return pa.array(
            [redacted_by_row.get(row_idx) for row_idx in range(len(texts))], pa.string()
        )

    return docs.withColumn("text", F.coalesce(redact_texts(text_or_empty()), "text"))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
