"""Score toxicity with a k-nearest-neighbour classifier and report the nearest labelled examples as evidence.

Texts are TF-IDF vectors over the words and stems associated with toxic labels. Without this feature selection (Yang
and Pedersen, 1997), a long text would dilute a few abusive words, and its neighbours would match only on topic.
A final wildcard term matches every word, which distinguishes an isolated term in a long text from sustained abuse.

Neighbours are found by exact cosine similarity and combined in a similarity-weighted vote. A logistic curve, fitted
on examples held out from feature selection, calibrates the vote to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.arrays import (
    to_utf8_buffer,
    iter_text_chunks,
    from_lists,
    lengths_to_offsets,
    parent_indices,
    to_blobs,
    to_lists,
)
from cartflow.llm.block_max import BlockMaxIndex
from cartflow.llm.columns import text_or_empty, with_struct_fields
from cartflow.llm.hyperminhash import shingle_sets
from cartflow.llm.learning import (
    collect_within_budget,
    sample_labelled_documents,
    sigmoid,
)
from cartflow.sources.scratch import materialize_with_metrics

_CHUNK_BYTES = 4 << 20
_STEM_LENGTHS = range(3, 8)
_MAX_TERM_BYTES = 100
_MIN_ODDS_RATIO = 4
# Prior weight for "not toxic", so that a few distant neighbours cannot determine the score.
_SMOOTHING = 0.5
_MIN_EVIDENCE = 3
_PREDICTION_SCHEMA = "score double, terms array<string>, nearest array<struct<doc_id: long, cosine: double, label: double>>"


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct alphanumeric words, and the row index and word index of each occurrence."""
    data, offsets = to_utf8_buffer(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\p{L}\p{N}\p{M}]", " "
        )
    )
    translation_table = bytes(
        code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
    )
    cleaned = to_blobs(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets
    ).view(pa.string())
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(cleaned))
    words = word_lists.flatten().dictionary_encode()
    return (
        words.dictionary,
        np.asarray(word_lists.value_parent_indices()),
        np.asarray(words.indices),
    )


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return all words followed by their prefix stems of each length (e.g. ``idio*``), null if a word is too short."""
    lengths, terms = pc.utf8_length(words), [words]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        terms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return pa.concat_arrays(terms)


def _reshape_by_word(term_ids: pa.Array) -> np.ndarray:
    """Reshape term ids in ``_extract_terms`` order into one row per word, replacing nulls with -1."""
    return (
        np.asarray(term_ids.fill_null(-1)).reshape(1 + len(_STEM_LENGTHS), -1).T.copy()
    )


def _count_row_term_pairs(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, term id) pairs and their counts, ignoring term id -1."""
    pairs, counts = np.unique(
        (rows << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the vocabulary terms in each text, returning term ids, counts and per-text offsets into both.

    Texts with at least one match also get the wildcard term, which matches every word and has id ``len(vocabulary)``.
    """
    unique_words, word_rows, word_ids = _tokenize(texts)
    terms_by_word = _reshape_by_word(
        pc.index_in(_extract_terms(unique_words), vocabulary)
    )
    in_vocabulary = (terms_by_word >= 0).any(axis=1)[word_ids]
    rows, terms, counts = _count_row_term_pairs(
        word_rows[in_vocabulary, None], terms_by_word[word_ids[in_vocabulary]]
    )
    sizes = np.bincount(rows, minlength=len(texts))
    ends = np.cumsum(sizes)[sizes > 0]
    word_counts = np.bincount(word_rows)[sizes > 0]
    return (
        np.insert(terms, ends, len(vocabulary)),
        np.insert(counts, ends, word_counts),
        lengths_to_offsets(sizes + (sizes > 0)),
    )


def compute_normalized_tfidf(
    terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Compute TF-IDF weights with logarithmic term frequency, L2-normalised per text."""
    weights = np.log1p(counts) * idf[terms]
    rows = parent_indices(np.diff(offsets))
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: pa.Array
    rarity: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -math.inf

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1), the highest-weighted ``terms`` and the ``nearest`` examples.

        These overwrite existing columns of the same names and depend only on the full ``text``. A text with no
        vocabulary terms, including an empty or null one, has no neighbours and is scored as a vote of zero. Ties
        between neighbours go to the smaller id. No shuffle is required.
        """

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._judge(chunk) for chunk in iter_text_chunks(texts, _CHUNK_BYTES)]
            )

        return with_struct_fields(docs, predict(text_or_empty()))

    def vote(self, example_indices: np.ndarray, cosines: np.ndarray) -> float:
        weights = cosines**2
        return (
            weights
            @ self.example_labels[example_indices]
            / (weights.sum() + _SMOOTHING)
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        terms, counts, offsets = count_terms(texts, self.vocabulary)
        weights = compute_normalized_tfidf(terms, counts, offsets, self.rarity)
        votes = np.zeros(len(texts))
        cosines = np.zeros((len(texts), _MIN_EVIDENCE))
        nearest, top_terms = np.full((2, len(texts), _MIN_EVIDENCE), -1)
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            example_indices, similarities = self.index.nearest(
                terms[row_slice], weights[row_slice], self.neighbours
            )
            votes[row] = self.vote(example_indices, similarities)
            ranked_terms = terms[row_slice][
                np.argsort(-weights[row_slice][:-1], kind="stable")
            ]
            for output, values in (
                (nearest, example_indices),
                (cosines, similarities),
                (top_terms, ranked_terms),
            ):
                output[row, : len(values)] = values[:_MIN_EVIDENCE]

        has_neighbour = nearest >= 0
        has_term = top_terms >= 0
        evidence = [
            self.example_ids[nearest[has_neighbour]],
            cosines[has_neighbour],
            self.example_labels[nearest[has_neighbour]],
        ]
        evidence = pa.StructArray.from_arrays(evidence, ["doc_id", "cosine", "label"])
        columns = [
            sigmoid(self.slope * votes + self.intercept),
            to_lists(
                self.vocabulary.take(top_terms[has_term]),
                lengths_to_offsets(has_term.sum(axis=1)),
            ),
            to_lists(evidence, lengths_to_offsets(has_neighbour.sum(axis=1))),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "terms", "nearest"])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    num_neighbours: int = 15,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit the model on a sample of up to ``max_examples`` labelled documents whose vectors fit in ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). Document frequencies are computed over all ``docs``.
    If there are no toxic examples, the model scores every text 0.
    """
    sample = sample_labelled_documents(
        docs, labels, max_examples, likeness=F.arrow_udf(_min_shingle, "long")
    )
    sample = sample.withColumn("calibrates", F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    in_selection_set = ~F.col("calibrates")
    toxic_count = F.count_if(in_selection_set & (F.col("label") >= 0.5))
    sample, totals = materialize_with_metrics(
        sample, examples=F.count_if(in_selection_set), toxic=toxic_count
    )
    vocabulary, shrinkage = _select_terms(
        sample.filter(in_selection_set), totals["examples"], totals["toxic"], max_terms
    )
    weighted_idf = _compute_idf(docs, vocabulary) * np.append(shrinkage, 1)

    @F.arrow_udf("terms array<long>, counts array<long>")
    def vectorize(texts: pa.Array) -> pa.Array:
        chunk_counts = (
            count_terms(chunk, vocabulary)
            for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
        )
        lists = (
            [to_lists(terms, offsets), to_lists(counts, offsets)]
            for terms, counts, offsets in chunk_counts
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(pair, ["terms", "counts"]) for pair in lists]
        )

    vectors = with_struct_fields(sample, vectorize("text")).drop("text")
    examples = collect_within_budget(
        vectors, "doc_id", 16 * F.size("terms"), max_bytes
    ).sort_by("doc_id")
    terms, offsets = from_lists(examples["terms"])
    weights = compute_normalized_tfidf(
        terms, from_lists(examples["counts"])[0], offsets, weighted_idf
    )
    index = BlockMaxIndex(terms, weights, offsets, len(weighted_idf))
    example_ids = np.asarray(examples["doc_id"])
    example_labels = np.asarray(examples["label"])
    model = ToxicityModel(
        vocabulary, weighted_idf, index, example_ids, example_labels, num_neighbours
    )
    if not example_labels.any():
        return model

    in_calibration_set = np.asarray(examples["calibrates"])
    votes = np.zeros(len(example_ids))
    for row, (start, end) in enumerate(pairwise(offsets)):
        if in_calibration_set[row] and end > start:
            nearest, cosines = index.nearest(
                terms[start:end], weights[start:end], num_neighbours + 1
            )
            non_self = np.flatnonzero(nearest != row)[:num_neighbours]
            votes[row] = model.vote(nearest[non_self], cosines[non_self])
    slope, intercept = fit_logistic_curve(
        votes[in_calibration_set], example_labels[in_calibration_set]
    )
    return replace(model, slope=slope, intercept=intercept)


def _min_shingle(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which near-duplicates usually share.

    Without deduplicating the examples, every word of a heavily duplicated text would appear predictive.
    """
    shingles = (shingle_sets(chunk, 5) for chunk in iter_text_chunks(texts))
    min_hashes = [
        np.append(hashes.view(np.int64), 0)[offsets[:-1]] * (np.diff(offsets) > 0)
        for hashes, offsets in shingles
    ]
    return pa.array(np.concatenate(min_hashes))


def _select_terms(
    examples: DataFrame, num_examples: int, num_toxic: int, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Select the terms strongly overrepresented in toxic examples, ordered by descending G-test statistic.

    Also return shrinkage factors that downweight terms near the threshold, where some pass by chance.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_toxic in (False, True):
                for texts in iter_text_chunks(
                    batch["text"].filter(pc.equal(batch["toxic"], is_toxic)),
                    2 * _CHUNK_BYTES,
                ):
                    unique_words, rows, word_ids = _tokenize(texts)
                    rows, word_ids, _ = _count_row_term_pairs(rows, word_ids)
                    terms = _extract_terms(unique_words).dictionary_encode()
                    doc_freq = np.bincount(
                        _count_row_term_pairs(
                            rows[:, None], _reshape_by_word(terms.indices)[word_ids]
                        )[1]
                    )
                    yield pa.record_batch(
                        [terms.dictionary, doc_freq * is_toxic, doc_freq],
                        ["term", "hits", "holders"],
                    )

    def x_log_x(count: Column | int) -> Column:
        return F.lit(count) * F.log(F.greatest(F.lit(count), F.lit(1)))

    labelled_texts = examples.select("text", (F.col("label") >= 0.5).alias("toxic"))
    terms = labelled_texts.mapInArrow(
        count_doc_freqs, "term string, hits long, holders long"
    )
    terms = terms.filter(F.octet_length("term").between(1, _MAX_TERM_BYTES)).groupBy(
        "term"
    )
    terms = terms.agg(F.sum("hits").alias("hits"), F.sum("holders").alias("holders"))
    toxic_freq = F.col("hits")
    doc_freq = F.col("holders")
    num_clean = num_examples - num_toxic
    cells = (
        toxic_freq,
        doc_freq - toxic_freq,
        num_toxic - toxic_freq,
        num_clean - doc_freq + toxic_freq,
    )
    marginals = doc_freq, num_examples - doc_freq, num_toxic, num_clean
    g_statistic = 2 * (
        sum(map(x_log_x, (*cells, num_examples))) - sum(map(x_log_x, marginals))
    )
    has_high_odds_ratio = cells[0] * cells[3] > _MIN_ODDS_RATIO * cells[1] * cells[2]
    # Raise the threshold with the sample size, since more examples mean more terms that could pass by chance.
    threshold = 2 * math.log(max(num_examples, 2))
    significant_terms = terms.filter(
        has_high_odds_ratio & (g_statistic > threshold)
    ).select("term", g_statistic.alias("strength"))
    top_terms = significant_terms.orderBy(F.desc("strength"), "term").take(max_terms)
    return pa.array([row.term for row in top_terms], pa.string()), np.array(
        [1 - threshold / row.strength for row in top_terms]
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each term. The last entry is the wildcard term, counted as present in all texts."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            doc_freq[-1] += batch.num_rows
            for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                doc_freq += np.bincount(
                    count_terms(texts, vocabulary)[0], minlength=len(doc_freq)
                )
        yield pa.record_batch(
            [np.flatnonzero(doc_freq), doc_freq[doc_freq > 0]], ["term", "holders"]
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    totals = np.zeros(len(vocabulary) + 1)
    for term, count in partial_counts.groupBy("term").sum("holders").collect():
        totals[term] = count
    return 1 + np.log((1 + totals[-1]) / (1 + totals))


def fit_logistic_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method, as in Platt scaling.

    Two pseudo-observations, at votes 0 and 1, keep the curve finite and increasing even with very few real examples.
    """
    inputs = np.column_stack([np.append(votes, [0, 1]), np.ones(len(votes) + 2)])
    targets = np.append(labels, [0.1, 0.9])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
        coefficients -= step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
