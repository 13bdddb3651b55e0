"""Group exact and near-duplicate documents, and keep one document per group.

1. Documents with identical shingle sets are collapsed to a single representative.
2. Representatives that share a band of their HyperMinHash sketches fall in the same LSH bucket. Its most central
   member is its *leader*, and the members of all a leader's buckets form a *candidate cluster*.
3. Each member is compared with its leader, which links most near duplicates with one comparison each.
4. If a cluster still contains several groups, members of different groups are compared pairwise.
   Every pair in a bucket is therefore compared, pruned by a bound, or already connected.

Comparisons run in *tiles*: two blocks of bounded size in one task. Pairs are filtered by their sketches and then
verified on the full shingle sets, and a tile returns only the links that merge two groups, never all its pairs. Joins
on a potentially hot key are skewed on one side only and end in a checkpoint or a shuffle, which lets adaptive query
execution split the skewed partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.algorithms.components import connected_components
from cartflow.algorithms.joins import pin_for_join
from cartflow.llm import hyperminhash
from cartflow.llm.arrays import (
    iter_text_chunks,
    from_lists,
    intersection_sizes,
    concat_ranges,
    to_blobs,
    to_lists,
)
from cartflow.llm.columns import text_or_empty
from cartflow.session import get_shuffle_partitions
from cartflow.sources.scratch import materialize, materialize_with_metrics

_TILE_KEY = ["leader", "left", "right"]
# Per-row overhead added to the shingle count when sizing blocks. Bounds the number of pairs in a tile of short texts.
_ROW_WEIGHT = 512
_PRUNING_THRESHOLD = 64


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    max_miss_rate: float = 1e-5,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. The LSH false
    negative rate is at most ``max_miss_rate`` at the threshold, and far lower for more similar pairs.
    ``component_id`` is the smallest id in the connected component, and identifies the document to keep.

    Rows with null text or no words are never linked. Neither are rows with a null id, which are kept and have no
    component. Rows that share an id share a component. ``block_shingles`` bounds memory without affecting the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(str(threshold)).limit_denominator(1_000_000)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = materialize(
        _sketch_documents(
            texts,
            shingle_words,
            hyperminhash.choose_band_width(threshold, max_miss_rate),
        )
    )
    by_fingerprint = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "fingerprint", "n_shingles"
    )
    representatives = materialize(
        by_fingerprint.agg(
            F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")
        )
    )
    exact_matches = sketches.join(
        representatives.select("fingerprint", F.col("doc_id").alias("original")),
        "fingerprint",
    )
    links = exact_matches.select("doc_id", "original")

    clusters, metrics = materialize_with_metrics(
        _build_candidate_clusters(representatives, min_similarity), members=F.count("*")
    )
    if metrics["members"]:
        candidate_ids = pin_for_join(
            clusters.select(
                F.explode(F.array("leader", "doc_id")).alias("doc_id")
            ).distinct()
        )
        shingle_sets = materialize(
            _shingle_documents(
                texts.join(candidate_ids, "doc_id", "semi").distinct(), shingle_words
            )
        )
        groups = materialize(
            connected_components(
                _verify_candidates(
                    _leader_tiles(clusters, block_shingles),
                    shingle_sets,
                    min_similarity,
                )
            )
        )
        remaining_tiles = _remaining_tiles(
            clusters, groups, shingle_sets, min_similarity, block_shingles
        )
        links = links.union(groups).union(
            materialize(
                _verify_candidates(remaining_tiles, shingle_sets, min_similarity)
            )
        )

    doc_components = sketches.join(
        connected_components(links).toDF("doc_id", "root"), "doc_id", "left"
    )
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return doc_components.select(
        "doc_id", "n_shingles", component_id, F.isnull("root").alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``groups``. For duplicate ids, keep the text that sorts first."""
    flagged_ids = (
        groups.dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
        .filter("count > 1 OR NOT kept")
    )
    flagged_ids = pin_for_join(flagged_ids.select("doc_id", "kept"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(flagged_ids, "doc_id", "anti")
    duplicate_ids = flagged_ids.filter("kept")
    if duplicate_ids.count():
        duplicates_by_id = rows.join(duplicate_ids, "doc_id", "semi").groupBy("doc_id")
        deduplicated = deduplicated.union(
            duplicates_by_id.agg(F.min_by("row", text_or_empty("row.text")))
        )
    return deduplicated.select("row.*")


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple]:
    """Yield the document ids, shingle hashes, offsets and sketch registers for each chunk of rows."""
    for batch in batches:
        row_offset = 0
        for texts in iter_text_chunks(batch["text"]):
            hashes, offsets = hyperminhash.shingle_sets(texts, shingle_words)
            yield batch["doc_id"].slice(
                row_offset, len(texts)
            ), hashes, offsets, hyperminhash.build_sketches(hashes, offsets)
            row_offset += len(texts)


def _sketch_documents(
    texts: DataFrame, shingle_words: int, band_width: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, offsets, registers in _iter_shingle_sets(
            batches, shingle_words
        ):
            keys = hyperminhash.band_keys(registers, band_width)
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "n_shingles": np.diff(offsets),
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "bands": to_lists(
                        keys.ravel(), np.arange(len(ids) + 1) * keys.shape[1]
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, bands array<long>",
    )


def _shingle_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, offsets, registers in _iter_shingle_sets(
            batches, shingle_words
        ):
            columns = [
                ids,
                to_blobs(registers, np.arange(len(ids) + 1)),
                to_lists(hashes.view(np.int64), offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "registers", "shingles"])

    return texts.mapInArrow(
        shingle_batches, "doc_id long, registers binary, shingles array<long>"
    ).filter("size(shingles) > 0")


def _meets_threshold(
    intersection_size: Column, union_size: Column, min_similarity: Fraction
) -> Column:
    return (
        intersection_size * min_similarity.denominator
        >= union_size * min_similarity.numerator
    )


def _build_candidate_clusters(
    representatives: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return each ``leader`` with the ``doc_id`` and ``n_shingles`` of every other member of its buckets.

    A bucket's leader is the member with the largest total bucket size, typically an unedited original or a bare template.
    """
    size = F.col("n_shingles")
    # Skip sets so small that one extra shingle falls below the threshold: they can only have exact duplicates.
    eligible = representatives.filter(_meets_threshold(size, size + 1, min_similarity))
    members = eligible.select("doc_id", size, F.explode("bands").alias("bucket"))
    shared_buckets = pin_for_join(members.groupBy("bucket").count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize(
        members.join(shared_buckets, "bucket").select(
            "bucket", "doc_id", size, centrality.alias("centrality")
        )
    )
    leaders = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("centrality"), "doc_id"))["doc_id"].alias("leader")
    )
    candidate_pairs = members.join(pin_for_join(leaders), "bucket").filter(
        "doc_id <> leader"
    )
    return candidate_pairs.select("leader", "doc_id", size).distinct()


def _block_count(condition: Column, block_shingles: int, for_speed: Column) -> Column:
    """Build an aggregate for the number of blocks matching rows need to fit in memory, at least ``for_speed`` for parallelism."""
    weight = F.sum(F.when(condition, F.col("n_shingles") + _ROW_WEIGHT))
    return F.greatest(F.ceil(weight / block_shingles), F.ceil(for_speed))


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks_col)


def _leader_tiles(clusters: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles with a leader on the left and one block of its cluster on the right."""
    # Use small blocks, since each extra block only replicates the leader.
    num_blocks = _block_count(F.lit(True), block_shingles, for_speed=F.count("*") / 32)
    block_counts = pin_for_join(
        clusters.groupBy("leader").agg(num_blocks.alias("blocks"))
    )
    members = clusters.join(block_counts, "leader").select(
        "leader", "doc_id", _assign_block("blocks").alias("right")
    )
    leaders = block_counts.select(
        "leader", "leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    on_left = F.col("doc_id") == F.col("leader")
    return members.union(leaders).withColumns(
        {"left": F.lit(-1), "on_left": on_left, "group": F.col("doc_id")}
    )


def _remaining_tiles(
    clusters: DataFrame,
    groups: DataFrame,
    shingle_sets: DataFrame,
    min_similarity: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Build tiles that compare each member outside its leader's group (``stray``) with the rest of its cluster.

    Blocks of these unmatched members are numbered first. Blocks of the leader's group are never paired with each other.
    """
    members = clusters.join(groups.toDF("doc_id", "root"), "doc_id", "left")
    members = members.join(groups.toDF("leader", "leaders_root"), "leader", "left")
    group = F.coalesce("root", "doc_id")
    leader_group = F.coalesce("leaders_root", "leader")
    members = members.withColumns(
        {"group": group, "centre": leader_group, "stray": group != leader_group}
    )
    members = _prune_candidates(
        _merge_candidate_clusters(materialize(members.drop("root", "leaders_root"))),
        shingle_sets,
        min_similarity,
    )

    def count_blocks(condition: Column) -> Column:
        parallelism_cap = math.sqrt(get_shuffle_partitions(shingle_sets.sparkSession))
        return _block_count(
            condition,
            block_shingles,
            for_speed=F.least(
                F.sqrt(F.count_if(condition)) / 4, F.lit(parallelism_cap)
            ),
        )

    block_counts = members.groupBy("leader").agg(
        count_blocks(F.col("stray")).alias("strays"),
        count_blocks(~F.col("stray")).alias("settled"),
        (F.min("group") < F.max("group")).alias("divided"),
    )
    members = members.join(pin_for_join(block_counts.filter("divided")), "leader")
    block = F.when(F.col("stray"), _assign_block("strays")).otherwise(
        F.col("strays") + _assign_block("settled")
    )
    num_paired_blocks = F.col("strays") + F.when(
        F.col("stray"), F.col("settled")
    ).otherwise(0)
    replicated = members.select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)).alias("partner"),
    )
    left = F.least("block", "partner").alias("left")
    right = F.greatest("block", "partner").alias("right")
    return replicated.select(
        "leader",
        "doc_id",
        right,
        left,
        (F.col("block") <= F.col("partner")).alias("on_left"),
        "group",
    )


def _merge_candidate_clusters(members: DataFrame) -> DataFrame:
    """Merge clusters whose leaders are in the same group, if they overlap enough to reduce the number of comparisons."""
    num_pairs = F.count_if("stray").cast("double") * F.count("*")
    separate_costs = (
        members.groupBy("centre", "leader").agg(num_pairs.alias("saved")).drop("leader")
    )
    negated_merged_costs = (
        members.drop("leader").distinct().groupBy("centre").agg(-num_pairs)
    )
    savings = (
        separate_costs.union(negated_merged_costs)
        .groupBy("centre")
        .agg(F.sum("saved").alias("saved"))
        .filter("saved > 0")
    )
    leader = F.when(F.col("saved") > 0, F.col("centre")).otherwise(F.col("leader"))
    merged = members.join(pin_for_join(savings), "centre", "left").withColumn(
        "leader", leader
    )
    return materialize(merged.drop("centre", "saved").distinct())


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Prune clusters with many unmatched members, which arise when many texts quote the same passage.

    Shingles unique to one document across these clusters add to every union but no intersection, which gives an upper
    bound on similarity. Members that can't reach the threshold even with their cluster's best-case match are dropped.
    """
    unmatched_counts = members.filter("stray").groupBy("leader").count()
    large_clusters = pin_for_join(
        unmatched_counts.filter(F.col("count") > _PRUNING_THRESHOLD).select("leader")
    )
    if not large_clusters.count():
        return members
    candidates = members.join(large_clusters, "leader", "semi")
    candidate_sets = shingle_sets.join(
        pin_for_join(candidates.select("doc_id").distinct()), "doc_id", "semi"
    )
    by_shingle = candidate_sets.select(
        "doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    ).filter("holders = 1")
    candidates = candidates.join(
        unique_shingles.groupBy("doc_id").agg(F.count("*").alias("own")),
        "doc_id",
        "left",
    )
    candidates = materialize(candidates.fillna(0, "own"))
    candidates = candidates.join(
        pin_for_join(candidates.groupBy("leader").agg(F.min("own").alias("fewest"))),
        "leader",
    )
    size = F.col("n_shingles")
    viable_candidates = candidates.filter(
        _meets_threshold(size - F.col("own"), size + F.col("fewest"), min_similarity)
    )
    return members.join(large_clusters, "leader", "anti").unionByName(
        viable_candidates.drop("own", "fewest")
    )


def _verify_candidates(
    tiles: DataFrame, shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Verify the candidate pairs in each tile and return the confirmed links as pairs of group ids."""
    tile_rows = shingle_sets.join(pin_for_join(tiles), "doc_id").repartition(
        get_shuffle_partitions(shingle_sets.sparkSession), *_TILE_KEY
    )
    return tile_rows.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: _find_tile_links(tile, min_similarity), "one long, other long"
    )


def _find_tile_links(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    hashes, offsets = from_lists(tile["shingles"])
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint16
    ).reshape(tile.num_rows, -1)
    sizes = np.diff(offsets)
    groups = np.asarray(tile["group"]).copy()
    on_left = np.asarray(tile["on_left"])
    left = np.flatnonzero(on_left)
    right = left if tile["left"][0] == tile["right"][0] else np.flatnonzero(~on_left)
    links = []

    if len(left) and len(right):
        estimates = hyperminhash.estimate_jaccard(registers, sizes, left, right)
        is_candidate = estimates >= hyperminhash.min_candidate_estimate(
            float(min_similarity)
        )
        is_candidate &= groups[left, None] != groups[right]
        left = left[is_candidate.any(axis=1)]
        right = right[is_candidate.any(axis=0)]
    if len(left) and len(right):
        rows = np.union1d(left, right)
        shared_counts = intersection_sizes(
            hashes[concat_ranges(offsets[rows], sizes[rows])],
            np.repeat(rows, sizes[rows]),
            left,
            right,
        )
        for row, is_match in zip(
            left,
            _meets_threshold(
                shared_counts,
                sizes[left, None] + sizes[right] - shared_counts,
                min_similarity,
            ),
        ):
            for group in set(groups[right[is_match & (groups[right] != groups[row])]]):
                links.append((groups[row], group))
                groups[groups == group] = groups[row]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T.copy()), ["one", "other"]
    )
