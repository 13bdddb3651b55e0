"""Pack documents into training sequences with little padding, splitting only those longer than a sequence.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999). Each sequence starts with the longest remaining piece,
and a subset-sum search over the remaining lengths selects the pieces that best fill it. Pieces of equal length are
interchangeable, so the search runs on the corpus's length histogram, whose size is bounded by the sequence length,
and each packing pattern is reused while enough pieces remain. Spark then assigns row numbers within each length
and joins the pieces to the placement plan. The result is equivalent to packing the whole corpus globally.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartflow.algorithms.joins import pin_for_join
from cartflow.algorithms.ordered import row_number, with_window_measures
from cartflow.llm.arrays import (
    iter_text_chunks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_blobs,
)
from cartflow.llm.columns import text_or_empty
from cartflow.llm.tokenizing import WordCache, encode_texts

SEQUENCE_TOKENS = 4096

_HASHED_TYPES = ("int", "bigint", "string", "binary")


def word_tokenizer_file() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split documents longer than ``capacity`` into pieces.

    Returns ``doc_id``, ``piece``, ``start`` (token offset), ``length`` and ``ids`` (little-endian 32-bit).
    A null or empty text yields one piece containing only the EOS token. Duplicate rows each get their own pieces.

    ``by_word`` caches each word's tokens per task, which is several times faster. Use it only with tokenizers
    that split on whitespace and discard it. The tokenizer file does not need to exist on executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        encode = (
            WordCache(tokenizer).encode if by_word else partial(encode_texts, tokenizer)
        )
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(
                batch["text"], 4 << 20 if by_word else 256 << 10
            ):
                ids, offsets = encode(texts)
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // capacity)
                row_idx = parent_indices(piece_counts)
                piece_idx = concat_ranges(0, piece_counts)
                lengths = np.minimum(
                    token_counts[row_idx] - piece_idx * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + row_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": lengths,
                        "ids": to_blobs(
                            np.insert(ids, offsets[1:], eos_id),
                            lengths_to_offsets(lengths),
                        ),
                    }
                )
                row_offset += len(texts)

    input_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return input_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece, overwriting existing columns with those names.

    Every ``length`` must be between 1 and ``capacity``. Offsets are contiguous from 0. Pieces of equal length are
    ordered by a hash of their ids and texts, so the result is deterministic. Duplicate rows are placed separately.
    """
    input_df = pieces.drop("sequence_id", "offset")
    sort_key = F.xxhash64(
        *(
            input_df[i]
            for i, (_, dtype) in enumerate(input_df.dtypes)
            if dtype in _HASHED_TYPES
        )
    )
    keyed_df = input_df.select(
        F.col("length").cast("long"), sort_key.alias("turn"), F.struct("*").alias("row")
    )
    numbered_df = with_window_measures(
        keyed_df, ["length"], ["turn"], number=row_number()
    )
    length_counts = dict(
        numbered_df.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    plan_df = pieces.sparkSession.createDataFrame(
        _plan_placements(length_counts, capacity)
    )
    packed_df = numbered_df.join(pin_for_join(plan_df), "length").filter(
        F.col("number").between(F.col("first"), F.col("last"))
    )
    return packed_df.select(
        "row.*",
        F.expr("first_sequence + (number - first) DIV per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (number - first) % per_sequence * length").alias(
            "offset"
        ),
    )


def _plan_placements(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Map pieces ``first`` to ``last`` of each length to consecutive sequences, ``per_sequence`` at a time."""
    rows = []
    placed_counts = Counter()
    sequence_id = 0
    for pattern, repeats in iter_packing_patterns(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    placed_counts[length] + 1,
                    placed_counts[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            placed_counts[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    column_names = [
        "length",
        "first",
        "last",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T.copy()),
        column_names,
    )


def iter_packing_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Pack a length histogram, yielding each pattern of lengths and the number of sequences that use it."""
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = _best_subset_sum(remaining, capacity - longest) + Counter([longest])
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _best_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of lengths with the largest sum not exceeding ``capacity``.

    ``reachable`` is a bitset in which bit ``s`` is set if some subset sums to ``s``. Long pieces are tried first
    and the search stops at an exact fit, which saves short pieces for filling gaps.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        if length > capacity:
            continue
        if reachable >> capacity:
            break
        # Binary splitting: groups of 1, 2, 4, ... can represent any number of pieces.
        available = min(count, capacity // length)
        group_size = 1
        while available:
            group_size = min(group_size, available)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            available = available - group_size
            group_size = 2 * group_size

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the ordered ``pieces`` needed for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
    )
