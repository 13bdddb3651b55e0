import os
import zlib
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartflow.llm import queries
from cartflow.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    iter_packing_patterns,
    pack_pieces,
    word_tokenizer_file,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, values


def compute_reference_chunks(
    texts: dict, tokenizer_path: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return sorted(chunks)


def sequence_lengths(packed_df, capacity: int) -> list[int]:
    totals = []
    for _, chunks in groupby(
        values(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
    ):
        totals.append(0)
        for _, offset, length in chunks:
            assert offset == totals[-1]
            totals[-1] += length
    assert max(totals) <= capacity
    return totals


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, name, by_word):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(0, 30_000)]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    chunks_df = tokenize_and_split(
        with_conflicting_columns(make_documents_df(spark, texts), "ids", "piece"),
        tokenizer_path,
        1,
        64,
        by_word,
    )
    assert values(chunks_df) == compute_reference_chunks(
        dict(enumerate(texts)), tokenizer_path, 64
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_sequence_has_minimum_slack_given_longest_remaining_chunk(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in iter_packing_patterns(Counter(lengths), 20):
        for _ in range(repeats):
            longest, *rest = sorted(remaining.elements(), reverse=True)
            sums = (
                longest + sum(subset)
                for count in range(len(rest) + 1)
                for subset in combinations(rest, count)
            )
            assert pattern <= remaining and sum(pattern.elements()) == max(
                total for total in sums if total <= 20
            )
            remaining -= pattern
    assert not remaining


def test_minimum_slack_beats_first_fit_with_skewed_lengths_and_duplicate_rows(spark):
    # First-fit decreasing would pack 5 and 4 together and need more than two sequences per six chunks.
    rows = [
        (doc_id % 50, length) for doc_id, length in enumerate([5, 4, 3, 3, 3, 2] * 400)
    ]
    chunks_df = with_conflicting_columns(
        table(spark, "doc_id long, length int", rows),
        "offset",
        "number",
        "first",
        "turn",
    )
    packed_df = pack_pieces(chunks_df, 10)
    assert sequence_lengths(packed_df, 10) == [10] * 800
    assert values(packed_df, "doc_id", "length") == sorted(rows)
    columns = ["doc_id", "length", "sequence_id", "offset"]
    assert values(pack_pieces(chunks_df.repartition(5), 10), *columns) == values(
        packed_df, *columns
    )


def test_chunks_round_trip_through_assembled_sequences(spark):
    texts = [None, *(generate_text(seed, seed) for seed in range(40))]
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, texts), word_tokenizer_file(), 1, 50, by_word=True
        ),
        50,
    )
    actual = [
        (
            chunk["doc_id"],
            chunk["piece"],
            row["ids"][4 * chunk["offset"] : 4 * (chunk["offset"] + chunk["length"])],
        )
        for row in collect_rows(assemble_sequences(packed_df))
        for chunk in row["pieces"]
    ]
    expected = compute_reference_chunks(
        dict(enumerate(texts)), word_tokenizer_file(), 50
    )
    assert sorted(actual) == [(row[0], row[1], row[4]) for row in expected]


def test_packing_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert queries.build_packing_plan(make_documents_df(spark, [])).count() == 0
    assert values(
        queries.build_packing_plan(make_documents_df(spark, [None, ""])),
        "length",
        "offset",
    ) == [(1, 0), (1, 1)]
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(table(spark, "length long", [(11,)]), 10)


def test_sample_corpus_packs_into_minimum_number_of_sequences(spark, medium_shop):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(medium_shop, "documents")
    }
    packed_df = queries.packed_pieces(spark, medium_shop)
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in compute_reference_chunks(texts, word_tokenizer_file(), 4096)
    ]
    assert (
        values(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    lengths = sequence_lengths(packed_df, 4096)
    assert len(lengths) == -(-sum(lengths) // 4096)
