"""NumPy and Arrow helpers for vectorized processing of row batches within a task.

Variable-length lists are stored as one flat array plus *offsets*: list ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to zero."""
    prefix_sums = np.cumsum(values)
    prefix_sums = np.concatenate((np.zeros(1, prefix_sums.dtype), prefix_sums))
    return prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def intersection_sizes(
    values: np.ndarray, set_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the ``left`` and ``right`` sets, given each value's set ID.

    Only values that occur in multiple sets can contribute. They form the columns of a binary incidence matrix,
    built in chunks of a few million cells, so that one matrix product per chunk covers all pairs.
    """
    order = np.argsort(values)
    is_first = run_starts(values[order])
    shared = ~(is_first & np.roll(is_first, -1))
    rows = set_ids[order[shared]]
    columns = np.cumsum(is_first[shared]) - 1
    n_cols = np.count_nonzero(is_first[shared])
    n_rows = 1 + max(left.max(), right.max())
    counts = np.zeros((len(left), len(right)))
    chunk_size = (1 << 22) // n_rows
    for start in range(0, n_cols, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((n_rows, min(chunk_size, n_cols - start)), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, which must not contain nulls."""
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(
        np.asarray(pc.list_value_length(lists))
    )


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list of numbers or matrix rows as raw bytes."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_chunks(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Yield chunks of about ``max_bytes`` to bound task memory. Texts are never split; nulls become empty strings."""
    texts = texts.fill_null("")
    byte_offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts)))
    starts = np.flatnonzero(run_starts(byte_offsets[:-1] // max_bytes))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the texts, each followed by a space, and their offsets."""
    padded = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(padded)))
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts. ``offsets`` maps each text to its range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        data, text_offsets = to_utf8_buffer(texts)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * concat_ranges(
            0, chunk_counts
        )
        remaining_bytes = (np.repeat(self.ends, chunk_counts) - chunk_starts).astype(
            np.uint64
        )
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return list_sums(
            mix64(chunks + remaining_bytes * GOLDEN_GAMMA),
            lengths_to_offsets(chunk_counts),
        )
