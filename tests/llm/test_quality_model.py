import zlib

import pytest

from cartflow.llm import queries
from cartflow.llm.quality_model import PASSAGE_WORDS, fit_quality_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import values


def generate_passages(seed: int, count: int, spoiled: int | None = None) -> str:
    passages = [generate_text(1000 * seed + i, PASSAGE_WORDS) for i in range(count)]
    return " ".join(
        passage.replace(" ", "$$$ ") if i == spoiled else passage
        for i, passage in enumerate(passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_passages(
            seed, 2 + seed % 9, None if seed % 2 else seed % (2 + seed % 9)
        )
        for seed in range(300)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, None, "unlabelled"])
    )
    return fit_quality_model(
        docs_df.union(docs_df),
        make_labels_df(spark, [*(seed % 2 for seed in range(300)), 0, None]),
    )


def test_attention_identifies_low_quality_passage_in_long_unseen_text(spark, model):
    texts = [
        generate_passages(900, 60),
        generate_passages(901, 60, spoiled=59),
        generate_passages(902, 60, spoiled=17),
    ]
    clean, noisy_end, noisy_middle = values(
        model.score(make_documents_df(spark, texts)),
        "doc_id",
        "score",
        "n_passages",
        "key_passage",
    )
    assert clean[1] > 0.9 and noisy_end[1] < 0.1 and noisy_middle[1] < 0.1
    assert (noisy_end[2:], noisy_middle[2:]) == ((60, 59), (60, 17))


def test_edge_case_scores_are_valid_and_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 300_000)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts + texts[::-1]), "score"
    )
    scores = [score for _, score in values(model.score(docs_df), "doc_id", "score")]
    assert (
        scores == scores[::-1]
        and scores[0] == scores[1]
        and all(0 <= score <= 1 for score in scores)
    )
    assert model.score(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("marks, max_bytes", [([], 1000), ([1], 0)])
def test_scores_are_neutral_without_training_examples(spark, marks, max_bytes):
    docs_df = make_documents_df(spark, ["some text", None])
    model = fit_quality_model(
        docs_df, make_labels_df(spark, marks), max_bytes=max_bytes
    )
    assert values(model.score(docs_df), "score") == [(0.5,), (0.5,)]


def test_held_out_accuracy_on_sample_corpus(spark, medium_shop):
    predictions = values(
        queries.quality_scores(spark, medium_shop), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _ in predictions
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(medium_shop, "labels")
    }
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted in predictions
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
