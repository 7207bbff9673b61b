"""Tests for Hamming and inner-product nearest neighbor search against brute-force results."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from draftlens.llm import queries
from draftlens.llm.centroids import CentroidGraph, fit_balanced_centroids, unit_rows
from draftlens.llm.hamming import find_nearest_codes, binarize_embeddings
from draftlens.llm.posting_lists import (
    PruningConfig,
    build_index,
    calibrate_pruning,
    find_nearest_vectors,
)
from tests.llm.corpora import with_clashing_columns

CODES_SCHEMA = "vec_id long, code binary"
VECTORS_SCHEMA = "vec_id long, embedding array<double>"
NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [NAN, 1.0],
    [INFINITY, 1.0],
    [-INFINITY, 1.0],
]


def ranking(rows, query_rows, k, distance_fn):
    results = []
    for query_id, query in query_rows:
        top_k = sorted(
            {
                (distance_fn(query, value), vec_id)
                for vec_id, value in rows
                if vec_id != query_id
            }
        )[:k]
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(results)


def hamming(left, right):
    return (int.from_bytes(left) ^ int.from_bytes(right)).bit_count()


def negated_product(left, right):
    total = 0.0
    for x, y in zip(left, right):
        total -= x * y
    return total


def make_clustered_vectors(n_vectors, seed, dimension=16):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(30, dimension))
    return centroids[rng.zipf(1.5, n_vectors) % 30] + rng.normal(
        scale=0.3, size=(n_vectors, dimension)
    )


@pytest.mark.parametrize(
    ("size", "rows", "block"), [(1, 600, 10**6), (8, 1500, 100), (17, 300, 10**6)]
)
def test_hamming_search_is_exact_with_many_duplicate_codes(spark, size, rows, block):
    rng = random.Random(size)
    codes = [
        (vec_id, rng.randbytes(size) if vec_id % 3 else b"\xa5" * size)
        for vec_id in range(rows)
    ]
    query_rows = codes[::13]
    codes_df, queries_df = (
        spark.createDataFrame(records, CODES_SCHEMA) for records in (codes, query_rows)
    )
    neighbors_df = find_nearest_codes(codes_df, queries_df, 7, block, block)
    assert sorted(neighbors_df.collect()) == ranking(codes, query_rows, 7, hamming)


def test_hamming_search_handles_invalid_duplicate_and_fewer_than_k_codes(spark):
    valid_rows = [
        (1, b"\x00\x00"),
        (2, b"\xff\xff"),
        (3, b"\x00\x01"),
        (3, b"\x00\x01"),
        (3, b"\x07\x00"),
    ]
    codes_df = spark.createDataFrame(
        [*valid_rows, (None, b"ab"), (4, None), (5, b""), (6, b"abc")], CODES_SCHEMA
    )
    codes_df = with_clashing_columns(codes_df, "query", "cell", "hits", "distance")
    assert sorted(find_nearest_codes(codes_df, codes_df, 9).collect()) == ranking(
        valid_rows, set(valid_rows), 9, hamming
    )


def test_binarize_embeddings_packs_sign_bits_and_drops_invalid_vectors(spark):
    vectors = [
        [1.0, -2.0, 0.0, 0.5, -1.0, -1.0, -1.0, 3.0, 4.0],
        [-1.0],
        *INVALID_VECTORS,
    ]
    codes_df = binarize_embeddings(
        spark.createDataFrame(enumerate(vectors), VECTORS_SCHEMA)
    )
    assert codes_df.collect() == [(0, b"\x91\x80"), (1, b"\0")]


def test_recall_and_exact_scores_on_full_table(spark, large_season):
    table = pq.read_table(f"{large_season}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    neighbors = (
        queries.nearest_embeddings(spark, large_season)
        .orderBy("query_id", "rank")
        .toPandas()
    )
    assert list(neighbors.query_id) == list(
        np.repeat(np.arange(0, len(vectors), 20), 20)
    )
    assert neighbors.groupby("query_id").score.is_monotonic_decreasing.all()
    np.testing.assert_allclose(
        neighbors.score, scores[neighbors.query_id, neighbors.vec_id], rtol=1e-12
    )
    assert (
        neighbors.score >= np.sort(scores)[neighbors.query_id, -20] - 1e-12
    ).mean() >= 0.9


def test_pruning_maintains_recall_on_clustered_vectors_with_varying_norms(spark):
    scales = np.random.default_rng(1).uniform(0.5, 2, (4000, 1))
    rows = list(enumerate((make_clustered_vectors(4000, 1) * scales).tolist()))
    index = build_index(spark.createDataFrame(rows, VECTORS_SCHEMA), list_size=40)
    query_rows = rows[::40]
    pruning = calibrate_pruning(
        index, spark.createDataFrame(rows[1::20], VECTORS_SCHEMA), 10
    )
    neighbors = find_nearest_vectors(
        index, spark.createDataFrame(query_rows, VECTORS_SCHEMA), 10, pruning
    ).collect()
    ground_truth = {
        (row[0], row[2]) for row in ranking(rows, query_rows, 10, negated_product)
    }
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbors}
    ) >= 0.9 * len(ground_truth)
    assert pruning.width < len(index.graph.centroids)
    replica_stats_df = index.postings.select(F.size("lists").alias("n")).agg(
        F.count("*"), F.min("n"), F.max("n")
    )
    assert replica_stats_df.first() == (4000, 1, 4)


def test_exhaustive_search_in_small_blocks_is_exact_with_many_duplicate_vectors(spark):
    vectors = make_clustered_vectors(900, 2)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = build_index(spark.createDataFrame(rows, VECTORS_SCHEMA))
    queries_df = spark.createDataFrame(rows[::10], VECTORS_SCHEMA)
    neighbors_df = find_nearest_vectors(
        index, queries_df, 5, PruningConfig(99, INFINITY), 50, 40
    )
    neighbors_df = neighbors_df.withColumn("score", -F.col("score"))
    assert sorted(neighbors_df.collect()) == ranking(
        rows, rows[::10], 5, negated_product
    )


def test_vector_search_handles_invalid_duplicate_and_fewer_than_k_vectors(spark):
    valid_rows = [(100 + n, [np.cos(n).item(), np.sin(n).item()]) for n in range(40)]
    invalid_rows = [
        *enumerate(INVALID_VECTORS),
        (None, [1.0, 1.0]),
        (50, [1.0, 2.0, 3.0]),
    ]
    vectors_df = spark.createDataFrame(valid_rows * 2 + invalid_rows, VECTORS_SCHEMA)
    vectors_df = with_clashing_columns(vectors_df, "lists", "query", "score")
    neighbors_df = find_nearest_vectors(
        build_index(vectors_df, list_size=8), vectors_df, 50, PruningConfig(1, 1.0)
    )
    neighbors_df = neighbors_df.withColumn("score", -F.col("score"))
    assert sorted(neighbors_df.collect()) == ranking(
        valid_rows, valid_rows, 50, negated_product
    )


def test_posting_lists_are_balanced_despite_skewed_clusters():
    unit_vectors = unit_rows(make_clustered_vectors(6000, 3))
    list_sizes = np.bincount(
        (unit_vectors @ fit_balanced_centroids(unit_vectors, 60).T).argmax(axis=1)
    )
    assert list_sizes.max() < 2.5 * list_sizes.mean()


def test_graph_search_finds_nearest_centroids():
    centroids, query_vectors = map(
        unit_rows, np.random.default_rng(1).normal(size=(2, 1500, 12))
    )
    centroid_ids, distances = CentroidGraph.over(centroids).search(query_vectors, 16)
    assert (
        centroid_ids[:, 0] == (query_vectors @ centroids.T).argmax(axis=1)
    ).mean() > 0.98
    assert (np.diff(distances) >= 0).all() and all(
        len(set(row)) == 16 for row in centroid_ids
    )
