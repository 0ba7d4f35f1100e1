"""Tests comparing cover tree search and hard negative mining with brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.helpers import rows
from tests.llm.corpora import MANY_PARTITIONS, embeddings
from tidebook.llm.cover_tree import CoverTree, RangeQueries
from tidebook.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tidebook.llm.vectors import TopKAccumulator, quantize

MATRICES = arrays(
    np.int64,
    st.tuples(st.integers(1, 80), st.integers(1, 3)),
    elements=st.integers(-4, 4),
)


def search_cover_tree(vectors, queries, low, high, k, leaf_rows):
    """Return the top-k `(query, row, score)` matches in the score window and the number of dot products verified."""
    range_queries = RangeQueries(
        queries, np.full(len(queries), low), np.full(len(queries), high)
    )
    top_k = TopKAccumulator.empty(len(queries), k)
    query_indices = np.arange(len(queries))
    ids = np.arange(len(vectors))
    tree = CoverTree.of(vectors, leaf_rows)
    assert sorted(tree.leaves) == list(ids)
    n_verified = tree.search(
        vectors,
        ids,
        range_queries,
        query_indices,
        lambda _, candidates: candidates >= 0,
        top_k,
    )
    return list(zip(*top_k.found(), strict=True)), n_verified


def search_brute_force(vectors, queries, low, high, k):
    def select_top_k(scores):
        return sorted(
            (row for row, score in enumerate(scores) if low <= score <= high),
            key=lambda r: -scores[r],
        )[:k]

    return [
        (n, row, scores[row])
        for n, scores in enumerate(queries @ vectors.T)
        for row in select_top_k(scores)
    ]


def mine_brute_force(labelled_vectors, anchor_stride):
    def score(a, b):
        pairs = zip(labelled_vectors[a][0], labelled_vectors[b][0], strict=False)
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in pairs)

    expected = []
    for anchor in (
        vec_id for vec_id in labelled_vectors if vec_id % anchor_stride == 0
    ):
        ranked = sorted(
            (-score(anchor, other), other)
            for other in labelled_vectors
            if other != anchor
        )
        positives = [
            (other, -sort_key)
            for sort_key, other in ranked
            if labelled_vectors[other][1] == labelled_vectors[anchor][1]
        ]
        negatives = [
            (other, -sort_key)
            for sort_key, other in ranked
            if labelled_vectors[other][1] != labelled_vectors[anchor][1]
        ]
        for positive, pos_score in positives[:5]:
            in_window = [
                (other, neg_score)
                for other, neg_score in negatives
                if 50 * pos_score <= 100 * neg_score <= 95 * pos_score
            ]
            expected += [
                (anchor, positive, rank, other, pos_score, neg_score)
                for rank, (other, neg_score) in enumerate(in_window[:3], 1)
            ]
    return sorted(expected)


@settings(deadline=None, max_examples=300)
@given(
    MATRICES,
    st.integers(-20, 20),
    st.integers(0, 30),
    st.integers(1, 4),
    st.sampled_from([1, 10**8]),
)
def test_cover_tree_search_matches_brute_force(vectors, low, width, k, scale):
    vectors, low, high = vectors * scale, low * scale**2, (low + width) * scale**2
    assert search_cover_tree(vectors, vectors[:5], low, high, k, leaf_rows=1)[
        0
    ] == search_brute_force(vectors, vectors[:5], low, high, k)


def test_cover_tree_search_prunes_clusters_outside_score_window():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-200, 200, (100, 16)).repeat(40, axis=0) + rng.integers(
        -4, 5, (4000, 16)
    )
    matches, n_verified = search_cover_tree(
        vectors, vectors[::400], 50_000, 90_000, 3, leaf_rows=8
    )
    assert matches == search_brute_force(vectors, vectors[::400], 50_000, 90_000, 3)
    assert n_verified < 0.1 * 10 * len(vectors)


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(shard_rows=25, leaf_rows=2, block_components=150)],
)
def test_mining_handles_ties_skew_and_edge_case_rows(spark, spark_settings, mining):
    spark_settings(MANY_PARTITIONS)
    rng = np.random.default_rng(1)
    vectors = [*(rng.integers(-4, 5, (150, 3)) / 4).tolist(), *[[0.5, 0.25, 1]] * 80]
    labelled_vectors = {
        n: (vector, int(rng.integers(4))) for n, vector in enumerate(vectors, -9)
    }
    labelled_vectors |= {
        300: ([0, 0, 0], 1),
        303: ([], 1),
        306: ([1], 2),
        309: ([1, 0, 0, 9], 77),
    }
    labelled_vectors |= {312: ([1, 1, 1], 88), 315: ([-1, -1, -1], 88)}
    invalid_rows = [
        (600, None, 1),
        (603, [1, None], 1),
        (606, [math.nan], 1),
        (609, [math.inf], 1),
        (612, [1], None),
    ]
    valid_rows = [(vec_id, *row) for vec_id, row in labelled_vectors.items()]
    candidates = quantize(
        embeddings(
            spark, [*valid_rows, *valid_rows[:9], *invalid_rows, (None, [1], 1)]
        ),
        256,
        "label",
    )
    triples_df = mine_hard_negatives(
        candidates.filter("vec_id % 3 = 0"), candidates, mining
    )
    assert rows(triples_df) == mine_brute_force(labelled_vectors, 3)


def test_empty_input_or_single_label_yields_no_triples(spark):
    for input_rows in ([], [(1, [1], 0), (2, [1], 0), (3, [0.75], 0)]):
        candidates = quantize(embeddings(spark, input_rows), 256, "label")
        assert rows(mine_hard_negatives(candidates, candidates)) == []
