"""The insults in this module are synthetic test data."""

import random
import zlib

import numpy as np
import pytest

from cartflow.llm import queries
from cartflow.llm.arrays import lengths_to_offsets
from cartflow.llm.block_max import BlockMaxIndex
from cartflow.llm.learning import sigmoid
from cartflow.llm.toxicity import fit_logistic_curve, fit_toxicity_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_near_duplicate,
    make_labels_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, values

INSULTS = ["grobnik", "grobnikest", "snarfhead", "zlotchy", "zlotchface"]


def generate_toxic_text(seed: int, n_words: int = 80) -> str:
    return f"{generate_text(seed, n_words)} {' '.join(random.Random(seed).choices(INSULTS, k=3))}!"


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_block_max_index_returns_exact_top_k_including_ties(block_size):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < 0.1) / 7
    rows, terms = np.nonzero(vectors)
    index = BlockMaxIndex(
        terms,
        vectors[rows, terms],
        lengths_to_offsets(np.count_nonzero(vectors, axis=1)),
        30,
        block_size,
    )
    for query in vectors[:100]:
        scores = (vectors @ query).round(9)
        expected_ids = [
            i for i in np.argsort(-scores, kind="stable")[:7] if scores[i] > 0
        ]
        actual_ids, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], 7
        )
        assert (
            actual_ids.tolist() == expected_ids
            and actual_scores.tolist() == scores[expected_ids].tolist()
        )


def test_calibration_recovers_true_logistic_parameters():
    rng = np.random.default_rng(0)
    votes = rng.random(50_000)
    labels = rng.random(50_000) < sigmoid(6 * votes - 4)
    assert fit_logistic_curve(votes, labels) == pytest.approx((6, -4), abs=0.15)


def test_detects_toxicity_at_any_position_and_is_robust_to_near_duplicate_examples(
    spark,
):
    duplicated_text = "quince medlar damson " + generate_text(999, 200)
    texts = [
        generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed)
        for seed in range(400)
    ]
    texts += [
        make_near_duplicate(duplicated_text, seed, 1) + " snarfhead"
        for seed in range(30)
    ] + [None, "unlabelled"]
    labels = [int(seed % 5 == 0) for seed in range(400)] + [1] * 30 + [0, None]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts), "terms")
    model = fit_toxicity_model(docs_df.union(docs_df), make_labels_df(spark, labels))

    toxic = [
        generate_toxic_text(1000),
        generate_toxic_text(1001, 50_000),
        "\N{LEFT DOUBLE QUOTATION MARK}ZLOTCHY grobnikish fellow",
    ]
    clean = [generate_text(1002), *EDGE_CASE_TEXTS, "quince medlar damson"]
    scored_rows = collect_rows(
        model.score(
            with_conflicting_columns(make_documents_df(spark, toxic + clean), "score")
        ).orderBy("doc_id")
    )
    assert [row["score"] > 0.5 for row in scored_rows] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert (
        max(row["score"] for row in scored_rows[len(toxic) : -1]) < 0.05
        and scored_rows[-1]["score"] < queries.TOXICITY_THRESHOLD
    )
    for row in scored_rows[: len(toxic)]:
        assert [labels[neighbour["doc_id"]] for neighbour in row["nearest"]] == [
            1,
            1,
            1,
        ]
        assert all(
            any(insult.startswith(term.rstrip("*")) for insult in INSULTS)
            for term in row["terms"]
        )


@pytest.mark.parametrize(
    "texts, marks", [([], []), (["a", None], []), (["a", None], [0, 0])]
)
def test_scores_are_zero_without_toxic_examples(spark, texts, marks):
    docs_df = make_documents_df(spark, texts)
    assert values(
        fit_toxicity_model(docs_df, make_labels_df(spark, marks)).score(docs_df),
        "score",
    ) == [(0.0,)] * len(texts)


def test_held_out_precision_and_recall_on_sample_corpus(spark, large_shop):
    predictions = values(
        queries.toxicity_scores(spark, large_shop), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in predictions
    )
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(large_shop, "labels")
    }
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in predictions
        if held_out and doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.88 * (
        true_positives + pairs.count((1, 0))
    ) and true_positives >= 0.95 * (true_positives + pairs.count((0, 1)))
