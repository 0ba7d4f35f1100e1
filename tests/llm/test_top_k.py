"""Tests for top-k search with the threshold algorithm, checked against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import embeddings, run_reference_sql
from tidebook.llm import queries
from tidebook.llm.top_k import SortedLists, _search, top_inner_products
from tidebook.llm.vectors import quantize

MATRICES = arrays(
    np.int64,
    st.tuples(st.integers(1, 60), st.integers(1, 4)),
    elements=st.integers(-3, 3),
)


@settings(deadline=None)
@given(MATRICES, st.integers(1, 5))
def test_search_matches_brute_force(vectors, k):
    indices, scores, _ = SortedLists.of(vectors).search(
        vectors[0], k, np.arange(len(vectors)) == 0
    )
    expected = sorted(
        (-vector @ vectors[0], row) for row, vector in enumerate(vectors) if row
    )[:k]
    assert list(zip(-scores, indices, strict=True)) == expected


def test_search_terminates_early_at_threshold():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    *_, depth = SortedLists.of(vectors).search(
        np.array([5, -3]), 10, np.zeros(len(vectors), bool)
    )
    assert depth < len(vectors) / 10


def test_search_prunes_shards_by_norm_bound():
    high_norm_shard = {
        "vec_id": np.array([1, 2]),
        "vector": np.array([[30, 40], [40, 30]]),
        "longest": 50.0,
    }
    result = _search(
        pa.table({"vec_id": [0], "vector": [[1, 1]]}),
        iter([high_norm_shard, {"longest": 49.0}]),
        k=2,
    )
    assert result.to_pydict() == {
        "query_id": [0, 0],
        "vec_id": [1, 2],
        "score": [70, 70],
    }


def test_sharded_search_handles_ties_and_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    valid = dict(enumerate((rng.integers(-2, 3, (90, 3)) / 4).tolist(), -5))
    valid |= {100: [0, 0, 0], 101: [], 102: [1], 103: [-0.0001, 0, 0, 9]}
    invalid = [
        (200, None),
        (201, [1, None, 1]),
        (202, [math.nan] * 3),
        (203, [1, -math.inf, 1]),
        (None, [9, 9, 9]),
    ]
    vectors = quantize(
        embeddings(spark, [*valid.items(), *invalid, (102, [1]), (102, [2])])
    )

    def score(a, b):
        return sum(
            math.floor(1024 * x) * math.floor(1024 * y)
            for x, y in zip(valid[a], valid[b], strict=False)
        )

    expected = [
        (query, rank, neighbor, score(query, neighbor))
        for query in valid
        for rank, neighbor in enumerate(
            sorted(valid.keys() - {query}, key=lambda c: (-score(query, c), c))[:10], 1
        )
    ]
    assert (
        rows(top_inner_products(vectors, vectors, shard_rows=20, block_components=160))
        == expected
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    pair_df = quantize(embeddings(spark, [(1, [1]), (2, [-1])]))
    empty_df = quantize(embeddings(spark, []))
    assert rows(top_inner_products(pair_df, pair_df, shard_rows=1)) == [
        (1, 1, 2, -(1024**2)),
        (2, 1, 1, -(1024**2)),
    ]
    assert (
        rows(top_inner_products(pair_df, empty_df))
        == rows(top_inner_products(empty_df, pair_df))
        == []
    )


def test_raises_on_int64_overflow(spark):
    large_vectors = quantize(embeddings(spark, [(1, [1e9]), (2, [1e9])]))
    with pytest.raises(Exception, match="exceed 64 bits"):
        top_inner_products(large_vectors, large_vectors).collect()
    with pytest.raises(Exception, match="exceed 64 bits"):
        quantize(embeddings(spark, [(1, [1e30])]))


def test_nearest_embeddings_matches_reference_sql(spark, small_dir):
    expected = run_reference_sql("nearest_embeddings", small_dir)
    assert_same_rows(queries.nearest_embeddings(spark, small_dir).toArrow(), expected)
