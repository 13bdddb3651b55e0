import math

import numpy as np
import pytest

from cartflow.llm import queries, vector_search
from cartflow.llm.vector_search import build_index, find_candidates, quantise, search
from tests.llm.brute_force import top_k_inner_products
from tests.llm.samples import read_parquet_rows, table, with_conflicting_columns
from tests.support import values

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def test_quantise_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (None, [1.0]),
        (6, []),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, "vec_id long, embedding array<float>", rows), "vector"
    )
    assert values(quantise(embeddings_df, 64)) == [(1, [32, -1]), (6, [])]


def test_overflowing_scores_are_clamped_to_int64_range(spark):
    vectors_df = quantise(
        table(
            spark,
            "vec_id long, embedding array<float>",
            [(0, [3e38]), (1, [-3e38]), (2, [1.0])],
        ),
        64,
    )
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id = 0"), k=2)
    assert values(result_df) == [(0, 1, 2, 2**63 - 1), (0, 2, 1, -(2**63))]


def test_search_matches_brute_force_with_clusters_duplicates_ties_and_mixed_dimensions(
    spark,
):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-300, 300, (12, 4))
    points = (
        centroids[rng.integers(12, size=1500)] + rng.integers(-4, 5, (1500, 4))
    ).tolist()
    points += [points[0]] * 700 + [
        [0, 0, 0, 0],
        [],
        [7],
        [40_000, -40_000, 1, 1],
        [2**30 + 1, 2**30, 0, 0],
    ]
    rows = list(zip(rng.permutation(len(points)).tolist(), points))
    query_rows = rows[::37] + rows[-5:]
    index = build_index(
        with_conflicting_columns(
            table(spark, VECTOR_SCHEMA, rows + rows[1:3]), "pivot", "distance"
        ),
        annulus_size=100,
    )
    result_df = search(
        index,
        table(spark, VECTOR_SCHEMA, query_rows + query_rows[:2]),
        k=7,
        block_size=8,
    )
    assert values(result_df) == top_k_inner_products(rows + rows[1:3], query_rows, 7)


def test_only_first_k_duplicates_of_a_vector_become_candidates(spark):
    vectors_df = table(
        spark, VECTOR_SCHEMA, [(vec_id, [3, -1]) for vec_id in range(1000)]
    )
    candidates_df = find_candidates(
        build_index(vectors_df, annulus_size=50),
        vectors_df.filter("vec_id IN (1, 900)"),
        3,
        True,
        8,
    )
    assert values(candidates_df, "query_id", "vec_id") == [
        (1, 0),
        (1, 2),
        (1, 3),
        (900, 0),
        (900, 1),
        (900, 2),
    ]


def test_annulus_search_skips_inner_products_for_pruned_vectors(monkeypatch):
    angles = np.linspace(0, 3, 20_000)
    points = np.round(1e6 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    annulus = {
        "ids": np.arange(20_000),
        "matrix": points,
        "distances": np.linalg.norm(points - points[0], axis=1),
    }
    query_block = {"ids": np.array([9000]), "matrix": points[[9000]]}
    scored_counts = []
    monkeypatch.setattr(
        vector_search,
        "_inner_products",
        lambda a, b: scored_counts.append(len(b)) or a @ b.T,
    )
    neighbours, _ = vector_search._search_annulus(
        query_block, annulus, points[0].astype(float), 5, exclude_own=False
    )
    assert (
        neighbours[0].tolist()
        == np.argsort(-points @ points[9000], kind="stable")[:5].tolist()
    )
    assert sum(scored_counts) <= 0.1 * len(points)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1])], [(0, [1, 2]), (1, [-3, 1]), (2, [1, 2])]]
)
def test_search_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = table(spark, VECTOR_SCHEMA, rows)
    assert values(
        search(build_index(vectors_df), vectors_df, k=20)
    ) == top_k_inner_products(rows, rows, 20)


def test_nearest_vectors_match_brute_force_on_sample_embeddings(spark, medium_shop):
    embeddings = read_parquet_rows(medium_shop, "embeddings")
    rows = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    expected = top_k_inner_products(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert values(queries.nearest_vectors(spark, medium_shop)) == expected
