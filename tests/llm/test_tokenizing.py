"""The text fragments in this module are synthetic test data."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from cartflow.llm.packing import word_tokenizer_file
from cartflow.llm.tokenizing import WordCache, encode_texts

TEXT_FRAGMENTS = [
    *"aJÉßÿ×µİΣж字7.,!?;:'-  \t\n\0",
    *("the", "Word", "'s", "<|endoftext|>", "</w>"),
    *("\N{COMBINING CARON}", "\N{COMBINING ACUTE ACCENT}", "\N{NO-BREAK SPACE}"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=8,
)


def assert_same_token_ids(cache: WordCache, texts: list[str]) -> None:
    actual = cache.encode(pa.array(texts))
    expected = encode_texts(cache.encoder.tokenizer, pa.array(texts))
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]


@pytest.fixture(scope="module")
def small_cache() -> WordCache:
    return WordCache(Tokenizer.from_file(word_tokenizer_file()), max_bytes=2000)


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS)
def test_word_cache_matches_full_text_encoding_across_evictions(small_cache, texts):
    assert_same_token_ids(small_cache, texts)


def test_only_plain_words_use_fast_path(small_cache):
    words = pa.array(
        ["word", "Été?!", "it's", "a.b", "...", "", "J\N{COMBINING CARON}"]
    )
    assert (
        small_cache.encoder.takes_shortcut(words).tolist() == [True, True] + [False] * 5
    )


@pytest.mark.parametrize(
    "change",
    [
        pytest.param(
            lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
            id="keeps case",
        ),
        pytest.param(
            lambda tokenizer: tokenizer.add_tokens(["ordly"]),
            id="has a plain added token",
        ),
        pytest.param(
            lambda tokenizer: setattr(
                tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
            ),
            id="keeps marks",
        ),
        pytest.param(
            lambda tokenizer: setattr(
                tokenizer, "model", models.WordLevel({"?": 0, "a": 1}, "?")
            ),
            id="marks no ends",
        ),
    ],
)
def test_fast_path_is_disabled_for_incompatible_tokenizer(change):
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    change(tokenizer)
    cache = WordCache(tokenizer)
    assert not cache.encoder.has_shortcut
    assert_same_token_ids(cache, ["A Lordly word, a lordly Word!", ""])
