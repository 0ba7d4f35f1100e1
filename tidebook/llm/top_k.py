"""Exact top-k search by integer inner product, with Fagin's threshold algorithm (Fagin, Lotem and Naor, 2003)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.vectors import (
    BLOCK_COMPONENTS,
    LOWEST,
    TopKAccumulator,
    Shard,
    align_for_exact_products,
    to_matrix,
    row_norms,
    search_in_blocks,
    store_shards,
)

SHARD_ROWS = 8192
# The product of two norms is widened by this factor, far more than rounding can take from it.
NORM_TOLERANCE_FACTOR = 1 + 1e-9


class SortedLists(NamedTuple):
    """A shard's vectors in the order of their ids, and its rows sorted by each dimension."""

    vectors: np.ndarray
    # Indexed by direction (0 for the highest value first, 1 for the lowest), then by dimension, then by depth.
    lists: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> SortedLists:
        """Sort the rows of a matrix by every one of its columns."""
        ascending = np.argsort(vectors.T, axis=1)
        return cls(vectors, np.stack([ascending[:, ::-1], ascending]))

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray, floor: int = LOWEST
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """The best `k` rows outside the mask `excluded`, their scores, and how deep the lists had to be read.

        All lists are read side by side from the end that favours the query, and each row met is scored in full. A row
        not yet met scores at most the threshold: the query times the values at the current depth. The search stops
        once that is below the `k`-th score, or the `floor` that other shards have set. On a tie it goes on, as an unmet
        row may have the smaller id.
        """
        dimensions = np.flatnonzero(query) if query.any() else np.zeros(1, int)
        directions = (query[dimensions] < 0).astype(int)
        is_met, depth = excluded.copy(), 0
        rows = scores = np.zeros(0, np.int64)
        while not is_met.all():
            heads = self.lists[directions, dimensions, depth : 2 * depth + k]
            depth += heads.shape[1]
            was_met = is_met.copy()
            is_met[heads] = True
            fresh = np.flatnonzero(is_met & ~was_met)
            rows = np.concatenate([rows, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ query])
            if len(rows) > k:
                is_contender = scores >= np.partition(scores, -k)[-k]
                rows = rows[is_contender]
                scores = scores[is_contender]
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            threshold = self.vectors[heads[:, -1], dimensions] @ query[dimensions]
            if threshold < floor or (len(rows) == k and threshold < scores[-1]):
                break
        return rows, scores, depth


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Each query's `k` best candidates, or all if fewer: `query_id`, `rank` from 1, `vec_id` and `score`.

    Both inputs are shaped as `quantize` returns them, and other columns are ignored. A candidate with the query's own
    id is left out, ties go to the smaller id, and a shorter vector is padded with zeros. If either input is empty, so
    is the result. Scores that might not fit in a long are an error.

    Candidates are stored once, in shards of falling norm, and are not shuffled. A query carries its `k`-th score from
    shard to shard, and skips those whose longest vector can't reach it.
    """

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )

    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    ordered = candidates.select(
        "vec_id", "vector", squared_norm.alias("norm")
    ).sortWithinPartitions(F.desc("norm"))
    shards = store_shards(
        ordered.drop("norm"),
        lambda vectors: {"longest": row_norms(vectors).max()},
        shard_rows,
    )
    search = partial(_search, k=k)
    returns = "query_id long, vec_id long, score long"
    return search_in_blocks(
        queries.select("vec_id", "vector"),
        shards,
        search,
        returns,
        best,
        block_components,
    )


def _search(block: pa.Table, shards: Iterator[Shard], k: int) -> pa.RecordBatch:
    query_ids = block["vec_id"].to_numpy()
    matrix = to_matrix(block["vector"].combine_chunks())
    leaders = TopKAccumulator.empty(len(block), k)
    norms = row_norms(matrix) * NORM_TOLERANCE_FACTOR
    for shard in shards:
        floors = leaders.floors(np.arange(len(block)))
        if not len(hopeful := np.flatnonzero(norms * shard["longest"] >= floors)):
            continue
        by_id = np.argsort(shard["vec_id"])
        ids, (queries, vectors) = shard["vec_id"][by_id], align_for_exact_products(
            matrix, shard["vector"][by_id]
        )
        lists, found = SortedLists.of(vectors), []
        for n in hopeful:
            rows, scores, _ = lists.search(
                queries[n], k, ids == query_ids[n], floors[n]
            )
            found.append(
                np.stack([np.full(len(rows), n), ids[rows], scores.astype(np.int64)])
            )
        leaders.offer(*np.hstack(found))
    searches, ids, scores = leaders.found()
    return pa.record_batch(
        {"query_id": query_ids[searches], "vec_id": ids, "score": scores}
    )
