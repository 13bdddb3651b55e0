import numpy as np
import pyarrow as pa
import pytest

from cartflow.llm import hyperminhash, queries
from cartflow.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_near_duplicate,
    generate_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import values


def make_word_sequence(prefix: object, start: int, end: int) -> str:
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


def compute_sketches(texts: list[str]) -> np.ndarray:
    return hyperminhash.build_sketches(*hyperminhash.shingle_sets(pa.array(texts), 5))


@pytest.mark.parametrize("size", [3, 12, 90, 1500])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(size):
    registers = compute_sketches(
        [
            make_word_sequence(pair, 0, 4 + count)
            for pair in range(300)
            for count in (size, size * 4 // 3)
        ]
    )
    keys = hyperminhash.band_keys(registers, hyperminhash.choose_band_width(0.75, 1e-5))
    assert (keys[::2] == keys[1::2]).any(axis=1).all() and not (
        keys[2::2] == keys[:-2:2]
    ).any()
    sizes = np.tile([size, size * 4 // 3], 300)
    indices = np.arange(600)
    estimates = hyperminhash.estimate_jaccard(
        registers, sizes, indices[::2], indices[1::2]
    ).diagonal()
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.min(estimates) >= hyperminhash.min_candidate_estimate(0.75)


def test_disjoint_sets_have_expected_number_of_register_collisions():
    registers = compute_sketches(
        [make_word_sequence(prefix, 0, 804) for prefix in range(300)]
    )
    collisions = [
        ((registers[i + 1 :] == sketch) & (sketch != 0)).sum(axis=1)
        for i, sketch in enumerate(registers)
    ]
    expected = hyperminhash.expected_collisions(np.array([800]), np.array([800])).item()
    assert np.concatenate(collisions).mean() == pytest.approx(expected, rel=0.1)


def test_groups_match_brute_force_pairwise_comparison(spark):
    original = generate_text(1, 150)
    template = generate_text(2, 60)
    long_text = generate_text(3, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        make_near_duplicate(long_text, 0, 900),
        long_text[:150_000] + generate_text(4, 20_000),
    ]
    # Exact duplicates, variants on both sides of the similarity threshold, and texts that only share a template.
    texts += [generate_text(5)] * 300 + [
        make_near_duplicate(original, seed, 1 + seed % 6) for seed in range(250)
    ]
    texts += [
        f"{template} {generate_text(seed, 4 + seed % 40)}" for seed in range(100, 350)
    ]
    # A transitive chain whose endpoints share no shingles, and pairs at and just below the threshold.
    texts += [
        make_word_sequence("chain", start, start + 60) for start in range(0, 200, 7)
    ]
    texts += [
        make_word_sequence("at", 0, 79),
        make_word_sequence("at", 0, 104),
        make_word_sequence("below", 0, 78),
        make_word_sequence("below", 0, 104),
    ]
    texts += [
        make_word_sequence("tiny", 0, 7),
        make_word_sequence("tiny", 0, 8),
        "É a b c d e",
        "é a b c d e",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "kept", "leader", "bucket"
    )
    groups_df = group_near_duplicates(docs_df, block_shingles=20_000)
    assert values(groups_df) == brute_force.near_duplicate_groups(
        dict(enumerate(texts))
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    rows = [
        (5, text),
        (5, text),
        (9, text),
        (9, text),
        (3, other_text),
        (None, other_text),
        (7, None),
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df, group_near_duplicates(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (3, other_text),
        (5, text),
        (7, None),
        (8, None),
        (None, other_text),
    ]


def test_deduplication_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert drop_near_duplicates(docs_df, group_near_duplicates(docs_df)).count() == 0


def test_groups_match_brute_force_on_sample_corpus(spark, medium_shop):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(medium_shop, "documents")
    }
    assert values(
        queries.near_duplicate_groups(spark, medium_shop)
    ) == brute_force.near_duplicate_groups(texts)
