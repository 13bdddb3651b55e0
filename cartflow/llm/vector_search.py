"""Exact top-k search by integer inner product, over a pivot-distance index (iDistance; Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are sorted by distance and
partitioned into *annuli* of bounded size, so a skewed pivot or heavily duplicated vector is spread over many tasks.
Queries are keyed and partitioned the same way, into blocks.

Since ``2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2``, a vector can only beat a query's k-th best score if it lies within
the query's *search radius*. By the triangle inequality, its distance to a pivot then differs from the query's by at
most that radius. Each block first searches its home annulus to get an initial radius per query, and is then joined
only to the annuli in range. Within an annulus the search expands ring by ring, tightening the radii as it goes.
Each query also tracks the id of its k-th best match, so only the first few duplicates of a vector are returned.

The choice of pivots affects only pruning, never the result. Uniformly distributed high-dimensional vectors allow
little pruning; the search then costs one matrix product per block and annulus.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.algorithms.joins import pin_for_join
from cartflow.algorithms.ordered import row_number, with_window_measures
from cartflow.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from cartflow.llm.columns import with_struct_fields
from cartflow.llm.learning import deterministic_sample
from cartflow.session import get_shuffle_partitions
from cartflow.sources.scratch import materialize

_ANNULUS_SCHEMA = "pivot long, part long, inner double, outer double, top_square double, members binary"
_RING_SIZE = 512
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Rows with a null id or vector are dropped, as are vectors with a null or non-finite component.
    """
    all_finite = F.forall(
        "embedding",
        lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)),
    )
    vector = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)
    ).alias("vector")
    return embeddings.filter(F.isnotnull("vec_id") & all_finite).select(
        F.col("vec_id").cast("long"), vector
    )


@dataclass(frozen=True)
class PivotIndex:
    """``annuli`` has a row per annulus: ``pivot``, ``part``, ``inner`` and ``outer`` radius, and packed ``members``."""

    pivots: np.ndarray
    annuli: DataFrame


def build_index(
    vectors: DataFrame,
    annulus_size: int = 8192,
    max_pivots: int = 1024,
    sample_size: int = 20_000,
) -> PivotIndex:
    """Index every row of ``vec_id`` and integer ``vector``. Shorter vectors are zero-padded.

    Pivots are the k-means centroids of a sample of at most ``sample_size`` vectors.
    """
    vectors = vectors.select("vec_id", "vector")
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = _to_matrix(
        deterministic_sample(vectors, "vec_id", sample_size, of=count).toArrow()[
            "vector"
        ],
        width or 1,
    )
    pivots = _fit_centroids(
        sample.astype(np.float64), min(max_pivots, math.ceil(math.sqrt(count) / 8))
    )
    return PivotIndex(pivots, materialize(_build_annuli(vectors, pivots, annulus_size)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width``. Truncated components would only multiply zeros."""
    values, offsets = from_lists(vectors)
    lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(points)[:, None]
            - 2 * (points @ pivots.T)
            + _squared_norms(pivots),
            0,
        )
    )


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=np.float64).sum(axis=-1)


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = np.unique(sample[:count], axis=0)
    for _ in range(8):
        chunks = np.array_split(sample, -(-len(sample) // 2048))
        nearest = np.concatenate(
            [_pairwise_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        centroids = np.array(
            [sample[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)]
        )
    return centroids


def _pack(ids: np.ndarray, matrix: np.ndarray, **extra_arrays: np.ndarray) -> bytes:
    """Serialize the arrays to ``.npz`` bytes, downcasting ``matrix`` to the narrowest integer type that fits."""
    buffer = io.BytesIO()
    max_magnitude = max(int(matrix.max()), -int(matrix.min()) - 1)
    np.savez(
        buffer,
        ids=ids,
        matrix=matrix.astype(np.min_scalar_type(-max_magnitude - 1)),
        **extra_arrays,
    )
    return buffer.getvalue()


def _unpack(packed: pa.Scalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(packed.as_py())))


def _build_annuli(vectors: DataFrame, pivots: np.ndarray, size: int) -> DataFrame:
    @F.arrow_udf("pivot long, distance double")
    def assign_pivot(batch: pa.Array) -> pa.Array:
        matrix = _to_matrix(batch, pivots.shape[1])
        nearest = _pairwise_distances(matrix, pivots).argmin(axis=1)
        return pa.StructArray.from_arrays(
            [nearest, np.sqrt(_squared_norms(matrix - pivots[nearest]))],
            ["pivot", "distance"],
        )

    def pack_annulus(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        matrix = _to_matrix(rows["vector"], pivots.shape[1])
        distances = np.asarray(rows["distance"])
        annulus = rows.select(["pivot", "part"]).slice(0, 1).to_pylist()[0]
        annulus |= {
            "inner": distances[0],
            "outer": distances[-1],
            "top_square": _squared_norms(matrix).max(),
        }
        annulus["members"] = _pack(
            np.asarray(rows["vec_id"]), matrix, distances=distances
        )
        return pa.Table.from_pylist([annulus])

    ranked = with_window_measures(
        with_struct_fields(vectors, assign_pivot("vector")),
        ["pivot"],
        ["distance", "vec_id"],
        number=row_number(),
    )
    grouped = ranked.withColumn("part", F.expr(f"(number - 1) DIV {size}")).groupBy(
        "pivot", "part"
    )
    return grouped.applyInArrow(pack_annulus, _ANNULUS_SCHEMA)


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    exclude_own: bool = True,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    ``queries`` has ``vec_id`` and ``vector``. A query with fewer than ``k`` candidates returns all of them, if any.
    Ties go to the smaller id. ``exclude_own`` excludes indexed rows with the query's id. Queries are deduplicated,
    but indexed rows are not. Scores are clamped to the int64 range.
    """
    candidates = find_candidates(index, queries, k, exclude_own, block_size)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def find_candidates(
    index: PivotIndex, queries: DataFrame, k: int, exclude_own: bool, block_size: int
) -> DataFrame:
    """Return ``query_id``, ``vec_id`` and ``score`` for the top ``k`` matches per query and annulus.

    Matches that rank below the k-th best in the query's home annulus are pruned.
    """
    pivots = index.pivots
    annulus_metadata = pin_for_join(index.annuli.drop("members"))
    max_sq_norms = np.zeros(len(pivots))
    for pivot, sq_norm in annulus_metadata.groupBy("pivot").max("top_square").collect():
        max_sq_norms[pivot] = sq_norm

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, annulus, pivot in _unpack_batches(batches):
            members, scores = _search_annulus(
                block, annulus, pivots[pivot], k, exclude_own
            )
            block["floors"], block["floor_ids"] = (
                scores[:, -1],
                np.append(annulus["ids"], _HIGHEST)[members[:, -1]],
            )
            search_radii = _search_radius(
                _squared_norms(block["matrix"])[:, None],
                max_sq_norms,
                block["floors"][:, None],
                _squared_norms(pivots),
            )
            distances = _pairwise_distances(block["matrix"], pivots)
            lower_bounds = (distances - search_radii).min(axis=0)
            upper_bounds = (distances + search_radii).max(axis=0)
            yield pa.record_batch(
                {
                    "queries": [_pack(**block)],
                    "lows": [lower_bounds],
                    "highs": [upper_bounds],
                }
            )

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, annulus, pivot in _unpack_batches(batches):
            members, scores = _search_annulus(
                block, annulus, pivots[pivot], k, exclude_own
            )
            query_rows, ranks = np.nonzero(members >= 0)
            columns = [
                block["ids"][query_rows],
                annulus["ids"][members[query_rows, ranks]],
                scores[query_rows, ranks],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    blocks = materialize(
        _build_annuli(queries.select("vec_id", "vector").distinct(), pivots, block_size)
    )
    bounded_blocks = _join_annuli(_assign_home_annuli(blocks, annulus_metadata), index)
    bounded_blocks = materialize(
        bounded_blocks.mapInArrow(
            compute_bounds, "queries binary, lows array<double>, highs array<double>"
        )
    )
    search_ranges = bounded_blocks.select(
        "queries", F.posexplode(F.arrays_zip("lows", "highs")).alias("pivot", "wanted")
    )
    probes = search_ranges.join(annulus_metadata, "pivot").filter(
        "inner <= wanted.highs AND outer >= wanted.lows"
    )
    return _join_annuli(probes, index).mapInArrow(
        emit_candidates, "query_id long, vec_id long, score long"
    )


def _assign_home_annuli(blocks: DataFrame, annulus_metadata: DataFrame) -> DataFrame:
    """Assign each block to its pivot's annulus with the closest radius, or to a default one if the pivot has none."""
    mid_radius = (F.col("inner") + F.col("outer")) / 2
    blocks = blocks.select("pivot", "part", mid_radius, "members").toDF(
        "pivot", "block", "radius", "queries"
    )
    closest_part = F.min(F.struct(F.abs(mid_radius - F.col("radius")), "part"))[
        "part"
    ].alias("part")
    assignments = (
        blocks.drop("queries")
        .join(annulus_metadata, "pivot")
        .groupBy("pivot", "block")
        .agg(closest_part)
    )
    pivot = F.when(
        F.isnull("part"), annulus_metadata.agg(F.min("pivot")).scalar()
    ).otherwise(F.col("pivot"))
    return (
        blocks.join(assignments, ["pivot", "block"], "left")
        .withColumn("pivot", pivot)
        .fillna(0, "part")
    )


def _join_annuli(probes: DataFrame, index: PivotIndex) -> DataFrame:
    """Join query blocks to their annuli.

    The search is compute-heavy for its data size, so an explicit partition count prevents AQE from coalescing.
    """
    join_keys = ["pivot", "part"]
    num_partitions = get_shuffle_partitions(probes.sparkSession)
    probes = probes.select(F.col("pivot").cast("long"), "part", "queries").repartition(
        num_partitions, *join_keys
    )
    return probes.join(index.annuli.hint("merge"), join_keys).select(
        "queries", "members", "pivot"
    )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, dict, int]]:
    for batch in batches:
        for queries, members, pivot in zip(*batch.columns):
            yield _unpack(queries), _unpack(members), pivot.as_py()


def _search_radius(
    query_sq_norm: np.ndarray,
    top_square: np.ndarray,
    min_score: np.ndarray,
    pivot_sq_norm: np.ndarray,
) -> np.ndarray:
    """Return the maximum distance from a query at which a vector can score ``min_score``, plus a rounding tolerance."""
    tolerance = 1e-5 * np.sqrt(query_sq_norm + top_square + pivot_sq_norm)
    return (
        np.sqrt(
            np.maximum(
                query_sq_norm
                + top_square
                - 2.0 * np.where(min_score == _LOWEST, -np.inf, min_score),
                0,
            )
        )
        + tolerance
    )


def _search_annulus(
    block: dict, annulus: dict, pivot: np.ndarray, k: int, exclude_own: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` annulus members that meet each query's threshold in ``floors``.

    A member that ties the threshold qualifies only if its id is at most the query's entry in ``floor_ids``.
    Unfilled slots hold index -1 and the threshold score.
    """
    queries = block["matrix"]
    radii = annulus["distances"]
    ids = annulus["ids"]
    query_sq_norms = _squared_norms(queries)
    query_radii = np.sqrt(_squared_norms(queries - pivot))
    members = np.full((len(queries), k), -1)
    scores = np.tile(block.get("floors", np.full(len(queries), _LOWEST))[:, None], k)
    # Rank members by id to break ties. The last entry is for the sentinel index -1.
    id_ranks = np.append(np.argsort(np.argsort(ids, kind="stable")), len(ids))
    threshold_id_ranks = np.searchsorted(
        np.sort(ids), block.get("floor_ids", _HIGHEST), "right"
    )

    starts = np.arange(0, len(ids), _RING_SIZE)
    for start in starts[np.argsort(np.abs(radii[starts] - np.median(query_radii)))]:
        ring = slice(start, min(start + _RING_SIZE, len(ids)))
        min_distances = np.maximum(
            radii[ring][0] - query_radii, query_radii - radii[ring][-1]
        )
        search_radii = _search_radius(
            query_sq_norms,
            _squared_norms(annulus["matrix"][ring]).max(),
            scores[:, -1],
            _squared_norms(pivot),
        )
        active = np.flatnonzero(min_distances <= search_radii)
        if not len(active):
            continue
        products = _inner_products(queries[active], annulus["matrix"][ring])
        kth_scores = scores[active, -1:]
        kth_id_ranks = np.where(
            members[:, -1] < 0, threshold_id_ranks, id_ranks[members[:, -1]]
        )[active, None]
        is_better = (products > kth_scores) | (
            (products == kth_scores) & (id_ranks[ring] < kth_id_ranks)
        )
        if exclude_own:
            is_better &= block["ids"][active, None] != ids[ring]
        rows, columns = np.nonzero(is_better)
        query_rows = np.append(np.repeat(np.arange(len(active)), k), rows)
        candidates = np.append(members[active], start + columns)
        candidate_scores = np.append(scores[active], products[rows, columns])
        top_k = np.lexsort((id_ranks[candidates], ~candidate_scores, query_rows))[
            lengths_to_offsets(np.bincount(query_rows))[:-1, None] + np.arange(k)
        ]
        members[active], scores[active] = candidates[top_k], candidate_scores[top_k]
    return members, scores


def _inner_products(queries: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Compute exact inner products, in float64 if every partial sum fits, otherwise in arbitrary-precision integers."""
    if _squared_norms(queries).max() * _squared_norms(members).max() < 2.0**104:
        return (queries.astype(np.float64) @ members.astype(np.float64).T).astype(
            np.int64
        )
    return np.clip(
        queries.astype(object) @ members.astype(object).T, _LOWEST, _HIGHEST
    ).astype(np.int64)
