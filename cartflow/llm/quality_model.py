"""A quality classifier that learns passage importance from document-level labels.

Uses attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018). Each passage of a document is
encoded, the encodings are pooled with gated attention, and the pooled vector is scored. A single low-quality
passage can therefore determine the score of a long document, where mean pooling would dilute it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.arrays import (
    GOLDEN_GAMMA,
    WordSpans,
    iter_text_chunks,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    to_blobs,
)
from cartflow.llm.columns import text_or_empty, with_struct_fields
from cartflow.llm.learning import (
    Adam,
    Weights,
    collect_within_budget,
    sample_labelled_documents,
    random_matrix,
    sigmoid,
)

PASSAGE_WORDS = 48

# ASCII character classes. Two additional classes cover the remaining ASCII characters and all non-ASCII ones.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".",
    ",;:",
    "!?",
    "'\"-",
    "()[]{}<>",
    "|/\\",
)
_WORD_LENGTH_BINS = (2, 3, 4, 5, 7, 10, 15, 25)
_WORD_BUCKETS = 32
_NUM_FEATURES = (
    len(_CHARACTER_CLASSES) + 2 + len(_WORD_LENGTH_BINS) + 1 + _WORD_BUCKETS + 4
)

_HIDDEN, _ATTENTION = 24, 12
_STEPS, _BATCH, _LONG_BAG = 800, 64, 128


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words; return their features and offsets.

    The features are the distributions of character classes, word lengths and hashed words, three repetition
    ratios, and the passage length. A text with no words yields a single all-zero passage.
    """
    words = WordSpans.of(texts)
    word_counts = np.diff(words.offsets)
    hashes = words.hashes()
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    doc_idx = parent_indices(word_counts)
    passage_idx = (
        offsets[doc_idx]
        + concat_ranges(0, word_counts)
        * passage_counts[doc_idx]
        // word_counts[doc_idx]
    )
    num_passages = offsets[-1]
    passage_lengths = np.bincount(passage_idx, minlength=num_passages)

    def compute_distribution(
        passage_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    def compute_word_ratio(passage_ids: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, minlength=num_passages) / np.maximum(
            passage_lengths, 1
        )

    def compute_duplicate_ratio(keys: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        index_bits = int(num_passages).bit_length()
        packed_keys = np.sort(
            mix64(keys + group_ids.astype(np.uint64)) >> index_bits << index_bits
            | passage_idx.astype(np.uint64)
        )
        return compute_word_ratio(
            (
                packed_keys[~run_starts(packed_keys >> index_bits)]
                & ((1 << index_bits) - 1)
            ).astype(np.int64)
        )

    # Include the whitespace character after each word so that newlines are counted.
    span_lengths = words.ends - words.starts + 1
    char_classes = _character_class_table()[
        words.data[concat_ranges(words.starts, span_lengths)]
    ]
    prev_hashes = np.where(run_starts(doc_idx), 0, np.roll(hashes, 1))
    trigram_hashes = hashes + GOLDEN_GAMMA * (
        prev_hashes
        + GOLDEN_GAMMA * np.where(run_starts(doc_idx), 0, np.roll(prev_hashes, 1))
    )
    columns = (
        compute_distribution(
            np.repeat(passage_idx, span_lengths),
            char_classes,
            len(_CHARACTER_CLASSES) + 2,
        ),
        compute_distribution(
            passage_idx,
            np.digitize(span_lengths - 1, _WORD_LENGTH_BINS),
            len(_WORD_LENGTH_BINS) + 1,
        ),
        compute_distribution(
            passage_idx, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        compute_word_ratio(passage_idx[hashes == prev_hashes]),
        compute_duplicate_ratio(hashes, passage_idx),
        compute_duplicate_ratio(trigram_hashes, doc_idx),
        passage_lengths / PASSAGE_WORDS,
    )
    return np.sqrt(np.column_stack(columns)).astype(np.float32), offsets


def _character_class_table() -> np.ndarray:
    table = np.repeat(np.array([0, 1], np.uint8), 128) + len(_CHARACTER_CLASSES)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        table[list(characters.encode())] = class_id
    return table


class AttentionPass:
    """A forward pass of the network over the passages of a batch of documents."""

    def __init__(self, weights: Weights, features: np.ndarray, offsets: np.ndarray):
        self.weights, self.features = weights, features
        self.firsts = offsets[:-1]
        self.document = parent_indices(np.diff(offsets))
        self.encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        attention_logits = (self.content * self.gate) @ weights["attention"]
        exp_logits = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, self.firsts)[self.document]
        )
        self.attention = (
            exp_logits / np.add.reduceat(exp_logits, self.firsts)[self.document]
        )
        self.pooled = np.add.reduceat(self.attention * self.encoded, self.firsts)
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])[
            :, 0
        ]

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss with respect to the weights."""
        weights = self.weights
        grad_output = ((self.scores - labels) / len(labels))[:, None]
        grad_pooled = (grad_output @ weights["output"].T)[self.document]
        grad_attention_logits = self.attention * (
            grad_pooled * (self.encoded - self.pooled[self.document])
        ).sum(axis=1, keepdims=True)
        grad_gated = grad_attention_logits @ weights["attention"].T
        grad_content = grad_gated * self.gate * (1 - self.content**2)
        grad_gate = grad_gated * self.content * self.gate * (1 - self.gate)
        grad_encoded = (
            self.attention * grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        grad_encoded *= 1 - self.encoded**2
        return {
            "encoder": self.features.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "attention": (self.content * self.gate).T @ grad_attention_logits,
            "output": self.pooled.T @ grad_output,
            "output_bias": grad_output.sum(axis=0),
        }


def starting_weights(rng: np.random.Generator) -> Weights:
    return {
        "encoder": random_matrix(rng, _NUM_FEATURES, _HIDDEN),
        "encoder_bias": np.zeros(_HIDDEN),
        "content": random_matrix(rng, _HIDDEN, _ATTENTION),
        "gate": random_matrix(rng, _HIDDEN, _ATTENTION),
        "attention": random_matrix(rng, _ATTENTION, 1),
        "output": np.zeros((_HIDDEN, 1)),
        "output_bias": np.zeros(1),
    }


@dataclass(frozen=True)
class QualityModel:
    weights: Weights
    centre: np.ndarray
    scale: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite ``score`` (the probability of label 1), ``n_passages`` and ``key_passage``.

        ``key_passage`` is the zero-based index of the passage with the highest attention weight; ties go to the
        first. Results depend only on the full ``text``, with null treated as empty. No shuffle is required.
        """

        @F.arrow_udf("score double, n_passages long, key_passage long")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._judge(chunk) for chunk in iter_text_chunks(texts)]
            )

        return with_struct_fields(docs, score_texts(text_or_empty()))

    def _judge(self, texts: pa.Array) -> pa.Array:
        features, offsets = extract_passage_features(texts)
        forward = AttentionPass(
            self.weights, (features - self.centre) / self.scale, offsets
        )
        key_passages = (
            np.lexsort((-forward.attention[:, 0].round(9), forward.document))[
                forward.firsts
            ]
            - forward.firsts
        )
        # Round off floating-point noise in the matrix products, which varies with the batch a row falls in.
        columns = [forward.scores.round(9), np.diff(offsets), key_passages]
        return pa.StructArray.from_arrays(
            columns, ["score", "n_passages", "key_passage"]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 48 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of at most ``max_examples`` full documents, with features capped at ``max_bytes`` in total.

    ``labels`` has columns ``doc_id`` and ``label`` (0 or 1). With no labels, the model scores every text 0.5.
    """

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_blobs(*extract_passage_features(chunk))
                for chunk in iter_text_chunks(texts)
            ]
        )

    sample_df = sample_labelled_documents(docs, labels, max_examples).select(
        "doc_id", "label", extract_features("text").alias("passages")
    )
    examples = collect_within_budget(
        sample_df, "doc_id", F.length("passages"), max_bytes
    )
    rng = np.random.default_rng(seed)
    weights = starting_weights(rng)
    if not examples.num_rows:
        return QualityModel(weights, np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES))

    bags = [
        np.frombuffer(blob, np.float32).reshape(-1, _NUM_FEATURES)
        for blob in examples["passages"].to_pylist()
    ]
    targets = np.asarray(examples["label"])
    all_features = np.concatenate(bags)
    # Add a constant to the scale so that standardisation doesn't amplify noise in low-variance features.
    centre = all_features.mean(axis=0, dtype=np.float64)
    scale = all_features.std(axis=0) + 0.2
    optimiser = Adam(weights, rate=0.02, decay=0.1, steps=_STEPS)
    # Downsample very long documents so that they don't dominate training.
    sampling_weights = np.minimum(1, _LONG_BAG / np.array([len(bag) for bag in bags]))
    for batch_indices in rng.choice(
        len(bags),
        (_STEPS, min(_BATCH, len(bags))),
        p=sampling_weights / sampling_weights.sum(),
    ):
        batch = [bags[i] for i in batch_indices]
        features = (np.concatenate(batch) - centre) / scale
        offsets = lengths_to_offsets([len(bag) for bag in batch])
        optimiser.update(
            AttentionPass(weights, features, offsets).gradients(targets[batch_indices])
        )
    return QualityModel(weights, centre, scale)
