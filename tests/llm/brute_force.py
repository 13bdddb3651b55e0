"""Brute-force reference implementations used to verify the operators' results."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_LOWER))
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def near_duplicate_groups(
    texts: Mapping[int, str | None],
) -> list[tuple[int, int, int, bool]]:
    """Cluster documents by exact Jaccard similarity and return (ID, shingle count, component, is kept) tuples."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    parent = {}

    def find_root(doc_id: int) -> int:
        while doc_id in parent:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ) and find_root(doc_id) != find_root(other_id):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parent[max_root] = min_root
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (doc_id, len(doc_shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, doc_shingles in shingle_sets.items()
    )


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find emails, IP addresses, card numbers and international phone numbers using simple regexes."""

    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character in string.digits]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(float, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k_inner_products(
    vectors: Sequence[tuple[int, Sequence[int]]],
    queries: Iterable[tuple[int, Sequence[int]]],
    k: int,
) -> list[tuple[int, int, int, int]]:
    """Return (query ID, rank, candidate ID, score) for each query's top ``k`` candidates by inner product."""
    results = []
    for query_id, query in queries:
        candidates = (
            (vector_id, vector[: len(query)])
            for vector_id, vector in vectors
            if vector_id != query_id
        )
        ranked = sorted(
            (-math.sumprod(query[: len(vector)], vector), vector_id)
            for vector_id, vector in candidates
        )
        results += [
            (query_id, rank, vector_id, -neg_score)
            for rank, (neg_score, vector_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)
