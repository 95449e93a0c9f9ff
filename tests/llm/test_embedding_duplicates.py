"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np

from tests.llm.corpora import reference_connected_components
from tests.support.comparison import assert_same_rows, values
from tillhouse.llm.embedding_duplicates import SearchConfig, embedding_duplicates
from tillhouse.llm.multi_index import MultiIndex, l2_normalize


def embeddings(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return df.withColumns(dict.fromkeys(["copies", "cells", "kept"], df.vec_id))


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def exact_adjacency_matrix(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(3_000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors, rng.uniform(0.89, 0.92, (3_000, 1))),
        ]
    )
    config = SearchConfig(sample_values=64 * 1_500)
    result = embedding_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), config
    )
    actual = np.array(values(result, "vec_id", "n_links"))[:, 1]
    expected = exact_adjacency_matrix(vectors).sum(1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 3_000


def test_large_dense_cluster_matches_brute_force_with_small_tiles(spark):
    rng = np.random.default_rng(1)
    background = l2_normalize(rng.normal(size=(1_000, 33)))
    cluster = rotate_vectors(
        rng, background[[0] * 400], rng.uniform(0.985, 1, (400, 1))
    )
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[[0] * 100], 3 * background[1:20]])
    )
    result = embedding_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), SearchConfig(tile_vectors=100)
    )
    adjacency = exact_adjacency_matrix(vectors)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), components[n], components[n] == n)
        for n in range(len(vectors))
    ]
    assert values(result, "vec_id", "n_links", "component_id", "kept") == expected


def test_tiled_search_matches_untiled_search(spark):
    rng = np.random.default_rng(3)
    centre = l2_normalize(rng.normal(size=(1, 16)))
    cluster = rotate_vectors(
        rng, centre[[0] * 900], 1 - rng.exponential(0.02, (900, 1))
    )
    source_df = embeddings(
        spark, enumerate(np.vstack([cluster, cluster[:50]]).tolist())
    )
    tiled_df, untiled_df = (
        embedding_duplicates(source_df, SearchConfig(tile_vectors=size))
        for size in (16, 10**4)
    )
    assert_same_rows(tiled_df, untiled_df)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [-1.0, -1.0]),
    ]
    edge_case_rows = [
        (20, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (30, [2.0]),
        (31, [5.0]),
        (40, [1.0, 1.0, 0.0]),
    ]
    result = embedding_duplicates(
        embeddings(spark, [*enumerate(invalid_vectors), *valid_rows, *edge_case_rows])
    )
    assert values(result, "vec_id", "n_links", "component_id") == [
        (None, 0, None),
        *((vec_id, 0, vec_id) for vec_id in range(12)),
        *[(20, 2, 20), (20, 2, 20), (21, 2, 20), (22, 2, 20), (23, 0, 23)],
        *[(30, 1, 30), (31, 1, 30), (40, 0, 40)],
    ]
    assert embedding_duplicates(embeddings(spark, [])).isEmpty()


def test_multi_index_traversal_matches_full_distance_sort():
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(300, 9)))
    index = MultiIndex.fit(vectors, side=7)
    centroids = np.array(
        [[*left, *right] for left in index.codebooks[0] for right in index.codebooks[1]]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for num_cells in (1, 5, 49):
        assert (
            index.nearest_cells(vectors, num_cells) == cells_by_distance[:, :num_cells]
        ).all()
    ranks = cells_by_distance[0].argsort()[cells_by_distance[:, 0]] + 1
    assert (index.visits_needed(vectors[0], vectors) == ranks).all()
