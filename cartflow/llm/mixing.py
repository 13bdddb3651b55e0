"""Mix sources to target weights, as shuffled shards of fixed-length blocks.

The words of each source are concatenated and split into blocks. Every output shard draws its per-source block counts
from a multinomial. A source's draws are numbered across all shards, and a keyed permutation maps draw ``j`` of an
epoch to a block, so each epoch samples without replacement. Each task derives its slots from the seed alone. Slots
are then joined to blocks by index, so a large source can't skew the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.algorithms.joins import pin_for_join
from cartflow.algorithms.ordered import running_sum, with_window_measures
from cartflow.llm.arrays import (
    GOLDEN_GAMMA,
    WordSpans,
    iter_text_chunks,
    mix64,
    parent_indices,
    concat_ranges,
)
from cartflow.llm.columns import WORD_PATTERN, text_or_empty
from cartflow.session import get_shuffle_partitions
from cartflow.sources.scratch import materialize

Source = str | None

_FAN_OUT = 64
_FEISTEL_ROUNDS = 6


def _row_key() -> Column:
    """Return a hash key that distinguishes rows by id, source and text."""
    return F.xxhash64(
        F.isnull("doc_id"), "doc_id", F.isnull("source"), "source", text_or_empty()
    ).alias("row_key")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialise ``doc_id``, ``source``, ``row_key`` and ``size`` in words for each document. Null text has size 0.

    Rows are deduplicated on id, source and text. Null is treated as a source of its own.
    """

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.diff(WordSpans.of(chunk).offsets)
                    for chunk in iter_text_chunks(texts)
                ]
            )
        )

    size = count_words(text_or_empty()).alias("size")
    return materialize(
        docs.select(
            "doc_id", F.col("source").cast("string"), _row_key(), size
        ).distinct()
    )


def collect_source_sizes(
    doc_sizes: DataFrame, max_sources: int = 100_000
) -> dict[Source, int]:
    """Collect word counts per source, sorted by name with null last. Raise if there are more than ``max_sources``."""
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(max_sources + 1).collect()
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them, or raise max_sources"
        )
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))


def allocate_word_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate a word budget by weight, capping each source at ``max_epochs`` and redistributing the excess.

    Sources without a weight get zero. If every source reaches its cap, the remaining budget is left unallocated.
    """
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            remaining_budget * shares[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source], remaining_budget, remaining_weight = (
            float(target),
            remaining_budget - target,
            remaining_weight - shares[source],
        )
    return targets


@dataclass(frozen=True)
class Mixture:
    """Mixture specification: available and target word counts per source, plus the block and shard layout."""

    sizes: Mapping[Source, int]
    targets: Mapping[Source, float]
    block_words: int = 2048
    shard_blocks: int = 4096
    seed: int = 0

    def sources(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``source`` with its index (``stream``), ``source_size`` and ``target``."""
        columns = {
            "source": pa.array(list(self.sizes), pa.string()),
            "stream": pa.array(range(len(self.sizes)), pa.int64()),
            "source_size": pa.array(list(self.sizes.values()), pa.int64()),
            "target": pa.array(
                [self.targets.get(source, 0.0) for source in self.sizes], pa.float64()
            ),
        }
        return spark.createDataFrame(pa.table(columns))


def mix_sources(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Sample the mixture, returning one row per document span in each shard slot.

    A span covers ``length`` words from word ``start`` of its document and begins at ``offset`` in the slot. Each source
    contributes exactly its target, rounded to a whole word; only the last block of an epoch may be partial. Documents
    without words are excluded. The result depends on the seed, but not on row order or partitioning.
    """
    spans = _cut_into_blocks(
        _with_sources(doc_sizes, mixture).filter("size > 0"), mixture
    )
    sampled_spans = spans.join(
        _assign_slots(doc_sizes.sparkSession, mixture), ["stream", "block"]
    ).filter("offset < filled")
    length = F.least(
        F.col("size") - F.col("start"), F.col("filled") - F.col("offset")
    ).alias("length")
    return sampled_spans.select(
        "shard",
        "slot",
        "offset",
        "source",
        "epoch",
        "doc_id",
        "row_key",
        "size",
        "start",
        length,
    )


def _with_sources(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    sources = pin_for_join(
        mixture.sources(doc_sizes.sparkSession).withColumnRenamed("source", "name")
    )
    return doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )


def _cut_into_blocks(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    with_sort_key = doc_sizes.drop("source_size", "target").withColumn(
        "turn", F.xxhash64(F.lit(mixture.seed), "row_key")
    )
    with_offsets = with_window_measures(
        with_sort_key, ["stream"], ["turn", "doc_id"], end=running_sum(F.col("size"))
    )
    block_words = mixture.block_words
    doc_blocks = with_offsets.withColumn(
        "block",
        F.explode(
            F.expr(
                f"sequence((end - size) DIV {block_words}, (end - 1) DIV {block_words})"
            )
        ),
    )
    block_start_in_doc = F.col("block") * block_words - (F.col("end") - F.col("size"))
    return doc_blocks.withColumns(
        {
            "start": F.greatest(block_start_in_doc, F.lit(0)),
            "offset": F.greatest(-block_start_in_doc, F.lit(0)),
        }
    )


def _assign_slots(spark: SparkSession, mixture: Mixture) -> DataFrame:
    """Assign a ``stream``, ``block`` and word count (``filled``) to each ``slot`` of each ``shard``."""
    block_words = mixture.block_words
    blocks_per_shard = mixture.shard_blocks
    seed = mixture.seed
    sizes = np.array([max(size, 1) for size in mixture.sizes.values()], np.int64)
    targets = [
        round(mixture.targets.get(source, 0)) if size else 0
        for source, size in mixture.sizes.items()
    ]
    targets = np.array(targets, np.int64)
    blocks_per_epoch = -(-sizes // block_words)
    quotas = targets // sizes * blocks_per_epoch - (-(targets % sizes) // block_words)
    num_shards = -(-int(quotas.sum()) // blocks_per_shard)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_shards = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, prior_counts, counts in allocate_blocks_to_shards(
                range(num_shards),
                batch_shards,
                np.zeros_like(quotas),
                quotas,
                blocks_per_shard,
                seed,
            ):
                stream = parent_indices(counts)
                epoch, index = np.divmod(
                    concat_ranges(prior_counts, counts), blocks_per_epoch[stream]
                )
                key = mix64(
                    mix64(stream.astype(np.uint64) + GOLDEN_GAMMA)
                    + (epoch + (seed << 32)).astype(np.uint64)
                )
                remaining_words = (
                    np.minimum(sizes[stream], targets[stream] - epoch * sizes[stream])
                    - index * block_words
                )
                yield pa.record_batch(
                    {
                        "shard": np.full(len(stream), shard),
                        "slot": np.random.default_rng([seed, shard]).permutation(
                            len(stream)
                        ),
                        "stream": stream,
                        "epoch": epoch,
                        # Keep a source's partial block last, so that the word counts of earlier draws add up exactly.
                        "block": permute(index, sizes[stream] // block_words, key),
                        "filled": np.minimum(remaining_words, block_words),
                    }
                )

    shard_ids = spark.range(
        num_shards, numPartitions=max(1, min(num_shards, get_shuffle_partitions(spark)))
    )
    slots = shard_ids.mapInArrow(
        generate_slots,
        "shard long, slot long, stream long, epoch long, block long, filled long",
    )
    # Force a sort-merge join: Spark would otherwise estimate one row per shard and broadcast the slots.
    return slots.hint("merge")


def allocate_blocks_to_shards(
    shards: range,
    requested_shards: range,
    prior_counts: np.ndarray,
    quotas: np.ndarray,
    blocks_per_shard: int,
    seed: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each requested shard's index, the per-source block counts of all earlier shards, and its own counts.

    Quotas are split recursively across ranges of shards. Only ranges that contain a requested shard are expanded,
    so all tasks agree on the allocation without computing it in full.
    """
    if len(shards) == 1:
        yield shards.start, prior_counts, quotas
        return
    rng = np.random.default_rng([seed, shards.start, shards.stop])
    step = 1
    while step * _FAN_OUT < len(shards):
        step *= _FAN_OUT
    for start in range(shards.start, min(shards.stop, requested_shards.stop), step):
        subrange = range(start, min(start + step, shards.stop))
        counts = np.zeros_like(quotas)
        num_slots = min(len(subrange) * blocks_per_shard, quotas.sum())
        # Resample any draws that exceed a source's quota.
        while unfilled_slots := num_slots - counts.sum():
            remaining_quotas = quotas - counts
            counts += np.minimum(
                rng.multinomial(
                    unfilled_slots, remaining_quotas / remaining_quotas.sum()
                ),
                remaining_quotas,
            )
        if subrange.stop > requested_shards.start:
            yield from allocate_blocks_to_shards(
                subrange, requested_shards, prior_counts, counts, blocks_per_shard, seed
            )
        prior_counts = prior_counts + counts
        quotas = quotas - counts


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Apply the permutation defined by ``key`` to indices below ``size``, leaving other indices unchanged.

    Uses cycle walking: a Feistel network over a range up to four times as large is reapplied until the result is in range.
    """
    result = index.astype(np.uint64)
    pending = np.flatnonzero(index < size)
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = result[pending] >> bits
        low = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            high, low = low, high ^ (
                mix64(low * GOLDEN_GAMMA + key[pending] + np.uint64(round_index)) & mask
            )
        result[pending] = high << bits | low
        pending = pending[result[pending] >= size[pending]]
    return result.astype(np.int64)


def words_taken(
    doc_sizes: DataFrame, sampled_spans: DataFrame, mixture: Mixture
) -> DataFrame:
    """Return each document's ``size`` and sampled word count (``taken``), with its ``source_size`` and source ``target``."""
    sampled_counts = sampled_spans.groupBy(
        F.struct("doc_id", "row_key").alias("document")
    ).agg(F.sum("length").alias("taken"))
    doc_stats = _with_sources(doc_sizes, mixture).join(
        sampled_counts, F.struct("doc_id", "row_key") == F.col("document"), "left"
    )
    return doc_stats.fillna(0, "taken").select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mixed_documents(docs: DataFrame, sampled_spans: DataFrame) -> DataFrame:
    """Return each document once per epoch in which it is sampled, with ``text`` trimmed to the sampled spans.

    Text is only trimmed in a source's final, partial epoch. Non-adjacent spans are joined with a newline.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "length")))
    doc_epochs = sampled_spans.groupBy(
        F.struct("doc_id", "row_key").alias("document"), "epoch"
    )
    doc_epochs = doc_epochs.agg(
        F.when(F.sum("length") < F.max("size"), sorted_spans).alias("stretches")
    )
    rows = docs.select(
        F.struct("doc_id", _row_key()).alias("document"), F.struct("*").alias("row")
    )
    rows = rows.dropDuplicates(["document"]).join(doc_epochs, "document")

    @F.arrow_udf("string")
    def extract_excerpts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and _extract_excerpt(text, spans) for text, spans in pairs],
            pa.string(),
        )

    # Only send texts that need trimming to the Python UDF.
    trimmed_text = extract_excerpts(
        F.when(F.isnotnull("stretches"), text_or_empty("row.text")), "stretches"
    )
    return rows.select(
        F.col("row")
        .withField("text", F.coalesce(trimmed_text, "row.text"))
        .alias("row")
    ).select("row.*")


def _extract_excerpt(text: str, spans: list[dict[str, int]]) -> str:
    word_bounds = [word.span() for word in re.finditer(WORD_PATTERN, text)]
    starts = {span["start"] for span in spans}
    ends = {span["start"] + span["length"] for span in spans}
    merged_spans = zip(sorted(starts - ends), sorted(ends - starts))
    return "\n".join(
        text[word_bounds[start][0] : word_bounds[end - 1][1]]
        for start, end in merged_spans
    )
