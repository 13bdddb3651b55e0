"""Tokenize batches of texts into a flat array of token ids with per-text offsets."""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from cartflow.llm.arrays import from_lists, lengths_to_offsets, to_lists

_WORDS_PER_LINE = 256
_WORDS_PER_CALL = 16 * _WORDS_PER_LINE
_CACHE_BYTES = 32 << 20

# A plain word is one or more Latin-1 letters with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,!?;:"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"


def encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each text as a whole. Works with any tokenizer."""
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return _flatten_token_ids(encodings), lengths_to_offsets(
        [len(encoding) for encoding in encodings]
    )


class WordCache:
    """Cache of token ids by word, for tokenizers that split on whitespace and discard it.

    The cache is cleared once it exceeds ``max_bytes``.
    """

    def __init__(self, tokenizer: Tokenizer, max_bytes: int = _CACHE_BYTES):
        self.encoder = WordEncoder(tokenizer)
        self.max_bytes = max_bytes
        self.known = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if sum(words.nbytes + ids.nbytes for words, ids in self.known) > self.max_bytes:
            self.known.clear()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids, word_offsets = from_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.asarray(word_lists.offsets)]

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        cached_words = pa.chunked_array(
            [words for words, _ in self.known], unique_words.type
        )
        positions = np.asarray(pc.index_in(cached_words, unique_words).fill_null(-1))
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = self.encoder.takes_shortcut(unique_words.take(misses))
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            cached_words
        ) + np.arange(len(misses))
        for indices, encode in (misses[is_plain], self.encoder.encode_plain), (
            misses[~is_plain],
            self.encoder.encode_any,
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                words = unique_words.take(indices[start : start + _WORDS_PER_CALL])
                self.known.append((words, encode(words)))
        return pa.concat_arrays([ids for _, ids in self.known]).take(cache_indices)


class WordEncoder:
    """Encodes individual words as token ids, batching them into lines to amortise the tokenizer's call overhead.

    Normalisation and offset tracking take half of a tokenizer's time. A fast path skips both for plain words, provided
    the tokenizer only lowercases them and marks end-of-word tokens. This is checked on sample words at construction.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.bare = Tokenizer(tokenizer.model)
        self.bare.pre_tokenizer = tokenizer.pre_tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.has_shortcut = self._passes_trial()

    def takes_shortcut(self, words: pa.Array) -> np.ndarray:
        return (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
            & self.has_shortcut
        )

    def encode_plain(self, words: pa.Array) -> pa.ListArray:
        ids = _flatten_token_ids(
            self.bare.encode_batch_fast(
                _join_into_lines(pc.utf8_lower(words)), add_special_tokens=False
            )
        )
        # The tokenizer treats trailing punctuation as a second word.
        ends_per_word = np.where(pc.utf8_is_alpha(words), 1, 2)
        end_offsets = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        return to_lists(
            ids, end_offsets.take(lengths_to_offsets(ends_per_word), mode="clip")
        )

    def encode_any(self, words: pa.Array) -> pa.ListArray:
        word_starts = lengths_to_offsets(np.asarray(pc.utf8_length(words)) + 1)
        encodings = self.tokenizer.encode_batch(
            _join_into_lines(words), add_special_tokens=False
        )
        spans = chain.from_iterable(
            chain.from_iterable(encoding.offsets for encoding in encodings)
        )
        line_starts = np.repeat(
            word_starts[:-1:_WORDS_PER_LINE], [len(encoding) for encoding in encodings]
        )
        token_starts = np.fromiter(spans, np.int64)[::2] + line_starts
        return to_lists(
            _flatten_token_ids(encodings), np.searchsorted(token_starts, word_starts)
        )

    def _passes_trial(self) -> bool:
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        if any(set(token) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens):
            return False
        sample_words = pa.array(
            [
                _LETTERS + _PUNCTUATION,
                *(
                    letter + punct
                    for letter in _LETTERS
                    for punct in ("", *_PUNCTUATION)
                ),
            ]
        )
        return self.encode_plain(sample_words).equals(self.encode_any(sample_words))


def _join_into_lines(words: pa.Array) -> list[str]:
    line_offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
    return pc.binary_join(
        to_lists(words, line_offsets), pa.scalar(" ", words.type)
    ).to_pylist()


def _flatten_token_ids(encodings: Sequence[Encoding]) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
    )
