from collections import Counter, defaultdict

import numpy as np
import pytest

from cartflow.llm import mixing, queries
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, values

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def make_numbered_words(doc_id: int, count: int) -> str:
    return " ".join(f"{doc_id}é{i}" for i in range(count))


def test_word_budget_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, None: 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert mixing.allocate_word_budget(sizes, weights, 600, 2) == {
        "a": 20,
        "b": 200,
        "c": 380,
        "d": 0,
        None: 0,
    }
    assert mixing.allocate_word_budget(sizes, weights, 16, 2) == {
        "a": 10,
        "b": 4,
        "c": 2,
        "d": 0,
        None: 0,
    }
    assert sum(mixing.allocate_word_budget(sizes, weights, 9999, 2).values()) == 2000


@pytest.mark.parametrize("size", [0, 1, 2, 7, 64, 1000])
def test_permute_returns_valid_permutation_for_each_key(size):
    indices = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    perm_a, perm_b = (
        mixing.permute(indices, sizes, np.full(size + 1, key, np.uint64)).tolist()
        for key in (11, 99)
    )
    assert sorted(perm_a) == sorted(perm_b) == indices.tolist() and perm_a[-1] == size
    assert size < 7 or perm_a != perm_b != sorted(perm_b)


def test_shard_counts_are_multinomial_sum_to_quotas_and_agree_across_tasks():
    def allocate_blocks(shard_range: range) -> list:
        draws = mixing.allocate_blocks_to_shards(
            range(5000), shard_range, np.zeros(4, np.int64), quotas, 100, seed=3
        )
        return [
            (shard, offsets.tolist(), counts.tolist())
            for shard, offsets, counts in draws
        ]

    quotas = np.array([350_000, 0, 149_990, 3])
    allocations = allocate_blocks(range(5000))
    counts = np.array([row[2] for row in allocations])
    assert (counts.sum(axis=0) == quotas).all() and (
        counts[:-1].sum(axis=1) == 100
    ).all()
    assert [row[1] for row in allocations[1:]] == counts.cumsum(axis=0)[:-1].tolist()
    assert counts[:, 0].var() == pytest.approx(100 * 0.7 * 0.3, rel=0.15)
    assert allocate_blocks(range(1234, 1400)) == allocations[1234:1400]


def test_mix_meets_targets_with_contiguous_slots_and_no_repeats_within_epoch(spark):
    sources = ["hot", "hot", "hot", "small", None]
    rows = [
        (i, sources[i % 5], make_numbered_words(i, 1 + i * 7 % 40)) for i in range(300)
    ]
    rows += [
        (300, "hot", make_numbered_words(300, 3000)),
        (301, "small", None),
        (302, "wordless", " "),
        rows[0],
        rows[0],
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "size", "stretches", "document", "epoch"
    )
    sizes_df = mixing.compute_document_sizes(docs_df)
    sizes = mixing.collect_source_sizes(sizes_df)
    assert list(sizes) == ["hot", "small", "wordless", None]
    targets = {"hot": 2001, "small": 2 * sizes["small"], None: sizes[None] + 5}
    mixture = mixing.Mixture(sizes, targets, block_words=16, shard_blocks=10)
    mixed_df = mixing.mix_sources(sizes_df, mixture)

    slot_sizes = Counter()
    for shard, slot, offset, length in values(
        mixed_df, "shard", "slot", "offset", "length"
    ):
        assert offset == slot_sizes[shard, slot]
        slot_sizes[shard, slot] += length
    assert list(slot_sizes) == [divmod(i, 10) for i in range(len(slot_sizes))]
    assert (
        max(slot_sizes.values()) == 16
        and sum(n_words < 16 for n_words in slot_sizes.values()) <= 5
    )

    word_counts_by_source = defaultdict(Counter)
    words_per_doc = Counter()
    for row in collect_rows(mixing.mixed_documents(docs_df, mixed_df)):
        word_counts_by_source[row["source"]].update(row["text"].split())
        words_per_doc[row["doc_id"]] += len(row["text"].split())
    assert {
        source: counts.total() for source, counts in word_counts_by_source.items()
    } == targets
    assert [set(word_counts_by_source[source].values()) for source in targets] == [
        {1},
        {2},
        {1, 2},
    ]
    sampled_counts = values(
        mixing.words_taken(sizes_df, mixed_df, mixture), "doc_id", "taken"
    )
    assert sampled_counts == [(doc_id, words_per_doc[doc_id]) for doc_id in range(303)]
    assert values(
        mixing.mix_sources(
            mixing.compute_document_sizes(docs_df.repartition(7)), mixture
        )
    ) == values(mixed_df)


@pytest.mark.parametrize("texts", [[], [None, ""], EDGE_CASE_TEXTS])
def test_mix_handles_edge_case_and_null_texts(spark, texts):
    sizes_df = mixing.compute_document_sizes(
        table(
            spark, DOCUMENT_SCHEMA, ((i, "web", text) for i, text in enumerate(texts))
        )
    )
    mixture = queries.build_default_mixture(sizes_df)
    sizes = [len(brute_force.words(text)) for text in texts]
    actual = values(
        mixing.words_taken(sizes_df, mixing.mix_sources(sizes_df, mixture), mixture),
        "doc_id",
        "size",
        "taken",
    )
    assert [row[1] for row in actual] == sizes and sum(
        row[2] for row in actual
    ) == round(1.5 * sum(sizes))


def test_mixed_word_counts_match_source_targets_on_sample_corpus(spark, medium_shop):
    sizes = {
        row["doc_id"]: len(brute_force.words(row["text"]))
        for row in read_parquet_rows(medium_shop, "documents")
    }
    rows = collect_rows(queries.mixed_word_counts(spark, medium_shop))
    sampled_counts = Counter()
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    for row in rows:
        assert row["taken"] <= 2 * row["size"]
        sampled_counts[row["source"], row["target"]] += row["taken"]
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_counts.items()
    )
    assert sum(target for _, target in sampled_counts) == pytest.approx(
        1.5 * sum(sizes.values())
    )
