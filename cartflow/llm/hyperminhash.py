"""Vectorised shingling and HyperMinHash sketching (Yu and Weber, 2020) for batches of texts.

Each shingle is hashed to one of 256 buckets, and each bucket stores its minimum hash in a compact floating-point
encoding: a leading-zero count and ten mantissa bits. The sketch is a quarter of the size of a plain MinHash. The
trade-off is that different minima can collide in a register, which the similarity estimate corrects for.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartflow.llm.arrays import (
    GOLDEN_GAMMA,
    WordSpans,
    list_sums,
    mix64,
    lengths_to_offsets,
    intersection_sizes,
    parent_indices,
    concat_ranges,
    run_starts,
)

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_FRACTION_BITS = 53

NUM_BUCKETS = 1 << _BUCKET_BITS


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes, with per-text offsets.

    ASCII letters are lower-cased. A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
    """
    words = WordSpans.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padding = shingle_words - 1
    padded_offsets = lengths_to_offsets(word_counts + padding)
    padded_hashes = np.zeros(padded_offsets[-1] + padding, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded_hashes[shift : shift + len(rolling_hashes)]
        )

    window_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    hashes = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], window_counts)])
    offsets = lengths_to_offsets(window_counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    distinct_mask = run_starts(hashes) | run_starts(parent_indices(window_counts))
    return hashes[distinct_mask], lengths_to_offsets(list_sums(distinct_mask, offsets))


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of 16-bit registers per sorted shingle set. Zero marks an empty bucket."""
    register_indices = parent_indices(np.diff(offsets)) * NUM_BUCKETS + (
        hashes >> (64 - _BUCKET_BITS)
    ).astype(np.int64)
    is_bucket_min = run_starts(register_indices)
    remaining_bits = hashes[is_bucket_min] << _BUCKET_BITS >> (64 - _FRACTION_BITS) | 1
    fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int64)
    registers = np.zeros((len(offsets) - 1) * NUM_BUCKETS, np.uint16)
    registers[register_indices[is_bucket_min]] = (
        _FRACTION_BITS - exponent + 1
    ) << _MANTISSA_BITS | mantissa
    return registers.reshape(-1, NUM_BUCKETS)


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the widest LSH band, in registers, with a false negative rate within ``max_miss_rate`` at the threshold."""
    valid_widths = (
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= max_miss_rate
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one row of 64-bit LSH keys per sketch, with a key for each band of ``width`` registers.

    Sketches are densified first (Shrivastava, 2017): each empty bucket copies the first non-empty bucket in its own
    fixed pseudorandom probe order. Otherwise all short texts would collide on their empty bands.
    """
    values = registers.astype(np.uint64) | np.arange(NUM_BUCKETS, dtype=np.uint64) << 16
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        source_buckets = probes[buckets]
        is_occupied = registers[rows, source_buckets] != 0
        values[rows[is_occupied], buckets[is_occupied]] = values[
            rows[is_occupied], source_buckets[is_occupied]
        ]
        rows = rows[~is_occupied]
        buckets = buckets[~is_occupied]

    num_bands = NUM_BUCKETS // width
    positional_hashes = mix64(
        values + np.arange(NUM_BUCKETS, dtype=np.uint64) * GOLDEN_GAMMA
    )[:, : num_bands * width]
    return positional_hashes.reshape(-1, num_bands, width).sum(axis=2).view(np.int64)


_DENSIFICATION_ORDER = (
    mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(NUM_BUCKETS, NUM_BUCKETS)
    .argsort(axis=0)
    .astype(np.uint8)
)


def estimate_jaccard(
    registers: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of each ``left`` row to each ``right`` row, correcting for expected collisions.

    Every row must appear on at least one side, and no set may be empty.
    """
    rows, buckets = np.nonzero(registers)
    match_counts = intersection_sizes(
        buckets << 16 | registers[rows, buckets], rows, left, right
    )
    empty_mask = (registers == 0).astype(np.float32)
    return (match_counts - expected_collisions(sizes[left], sizes[right])) / (
        NUM_BUCKETS - empty_mask[left] @ empty_mask[right].T
    )


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets, for each pair of sizes.

    A bucket's minimum has density ``a * exp(-a * x)``, with ``a`` shingles per bucket. For each leading-zero count,
    the product of the two densities is integrated and multiplied by the width of one mantissa step.
    """
    left_rate = left_sizes[:, None] / NUM_BUCKETS
    right_rate = right_sizes[:, None] / NUM_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, 33)
    left_survival = np.exp(-left_rate * lower_bounds)
    right_survival = np.exp(-right_rate * lower_bounds)
    integral = (left_survival * lower_bounds) @ right_survival.T - (
        left_survival**2 * lower_bounds
    ) @ (right_survival**2).T
    return (
        integral
        / (1 / left_rate + 1 / right_rate.T)
        * (NUM_BUCKETS / (1 << _MANTISSA_BITS))
    )


def min_candidate_estimate(threshold: float) -> float:
    """Return the lowest estimate that warrants an exact comparison: five standard errors below the threshold."""
    return (
        threshold
        - 5 * math.sqrt(threshold * (1 - threshold) / NUM_BUCKETS)
        - 1 / NUM_BUCKETS
    )
