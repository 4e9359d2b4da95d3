"""Tests for top-k inner product search, using brute-force search as the reference."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.builders import (
    row_multiset,
    apply_column_function,
    create_df,
    collect_sorted,
    get_physical_plan,
)
from wirehouse.llm import mtree, vector_search
from wirehouse.llm.mtree import NO_SCORE_THRESHOLD, TopKResults, MTree, MetricSpace
from wirehouse.llm.vector_search import quantize, top_inner_products
from wirehouse.schemas import DOUBLE, LONG, struct

VECTOR_SCHEMA = struct(vec_id=LONG, embedding=ArrayType(LONG), cell=LONG, score=LONG)


def make_clustered_vectors(count: int, scale: int = 1) -> np.ndarray:
    rng = np.random.default_rng(count)
    centroids = rng.integers(-100, 100, (20, 6))
    return scale * centroids[rng.integers(20, size=count)] + rng.integers(
        -2, 3, (count, 6)
    )


def brute_force_top_k(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = enumerate((vectors @ vectors[query_id]).tolist())
    return sorted(
        (pair for pair in scores if pair[0] != query_id), key=lambda pair: -pair[1]
    )[:k]


def run_search(vectors: np.ndarray, query_ids: np.ndarray, k: int) -> TopKResults:
    space = MetricSpace(float((vectors**2).sum(axis=1).max()))
    tree = MTree.build(space, np.arange(len(vectors)), vectors, leaf_entries=16)
    hits = TopKResults(
        query_ids, np.full(len(query_ids), NO_SCORE_THRESHOLD), k, skip_own_id=True
    )
    MTree.from_bytes(tree.to_bytes()).search(space, vectors[query_ids], hits)
    return hits


@pytest.mark.parametrize(
    "vectors",
    [
        make_clustered_vectors(2000),
        make_clustered_vectors(300, 10**7),
        make_clustered_vectors(3),
        np.zeros((99, 2), int),
        make_clustered_vectors(500) % 2,
    ],
    ids=["clusters", "beyond doubles", "fewer than k", "zeros", "ties"],
)
def test_mtree_search_matches_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(mtree, "_MAX_PENDING_HITS", 100)
    query_ids = np.arange(0, len(vectors), 7)
    expected = [
        (index, *hit)
        for index, query_id in enumerate(query_ids)
        for hit in brute_force_top_k(vectors, query_id, 5)
    ]
    assert (
        list(zip(*run_search(vectors, query_ids, 5).best().tolist(), strict=True))
        == expected
    )


def test_pruning_skips_most_inner_products_for_clustered_vectors():
    vectors = make_clustered_vectors(5000)
    assert run_search(vectors, np.array([0]), 5).products_computed < len(vectors) / 4


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    quantized = apply_column_function(
        spark, lambda vector: quantize(vector, 64), vectors, ArrayType(DOUBLE)
    )
    assert quantized == [[32, -1], [], None, None, None, None]


def test_search_across_multiple_trees_and_blocks_matches_brute_force(spark):
    vectors = np.vstack(
        [
            make_clustered_vectors(400),
            np.tile([50, 0, 0, 0, 0, 0], (200, 1)),
            np.zeros((1, 6), int),
        ]
    )
    rows = [
        {"vec_id": i, "embedding": np.trim_zeros(v, "b").tolist()}
        for i, v in enumerate(vectors)
    ]
    rows += [rows[0], {"vec_id": None, "embedding": [999]}, {"vec_id": 700}]
    vectors_df = create_df(
        spark, [*rows, {"vec_id": 710, "embedding": [999, None]}], VECTOR_SCHEMA
    )
    size_options = {"vectors_per_tree": 40, "queries_per_block": 8, "leaf_entries": 8}
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k=50, **size_options
    )
    assert row_multiset(result_df, "query_id", "rank", "vec_id", "score") == {
        (query_id, rank, *hit): 1
        for query_id in range(0, len(vectors), 10)
        for rank, hit in enumerate(brute_force_top_k(vectors, query_id, 50), 1)
    }
    assert top_inner_products(vectors_df, vectors_df.limit(0), k=5).isEmpty()


def test_excess_duplicate_vectors_are_pruned_before_shuffle(spark, capsys):
    rows = (
        {"vec_id": vec_id, "embedding": [min(vec_id, 2), 1]} for vec_id in range(1_000)
    )
    vectors_df = (
        create_df(spark, rows, VECTOR_SCHEMA)
        .select("vec_id", "embedding")
        .toDF("id", "vector")
    )
    candidates_df = vector_search._prune_duplicate_vectors(vectors_df, k=3)
    assert collect_sorted(candidates_df, "id") == [0, 1, 2, 3, 4, 5]
    assert "row_number(), 4, Partial" in get_physical_plan(candidates_df, capsys)
