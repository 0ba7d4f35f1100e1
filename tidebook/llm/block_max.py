"""Exact nearest-neighbour search on sparse non-negative vectors with a block-max index (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidebook.llm.batches import lengths_to_offsets, ranges
from tidebook.llm.terms import SparseRows
from tidebook.llm.vectors import TopKAccumulator

BLOCK_ROWS = 256
# Terms in more than this fraction of rows are stored densely, as a matrix multiply is faster than scanning postings.
DENSE_LIST_THRESHOLD = 1 / 24
# Inner products are rounded to multiples of this step, so that equal scores tie regardless of summation order.
QUANTIZATION_STEP = 2.0**-40
# Block maxima are stored as float32, so upper bounds are inflated by far more than the rounding error.
BOUND_SLACK = 1 + 1e-5
QUERY_BATCH_SIZE = 256


class PostingBlock(NamedTuple):
    """Postings for a block of `rows`. `seats` indexes into `rows`; `starts` holds each sparse term's posting offset."""

    rows: np.ndarray
    full_lists: np.ndarray
    starts: np.ndarray
    seats: np.ndarray
    weights: np.ndarray


class BlockMaxIndex(NamedTuple):
    """An inverted index partitioned into blocks of rows, with each term's maximum weight per block."""

    block_max: np.ndarray
    # Each term's index into the dense posting lists, or -1 for a sparse term.
    full_places: np.ndarray
    blocks: list[PostingBlock]

    def nearest(self, queries: SparseRows, k: int) -> SparseRows:
        """Return each query's top `k` rows by positive inner product, highest first; ties go to earlier rows.

        Block maxima give an upper bound on every score in a block. Each query scans its highest-bound block first,
        then only blocks whose bound reaches its current `k`-th score. Queries that scan the same block are batched.
        """
        top_k = TopKAccumulator.empty(queries.height, k)
        for start in range(0, queries.height, QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            self._search(
                queries.rows(batch.start, batch.stop),
                TopKAccumulator(top_k.scores[batch], top_k.ids[batch]),
                k,
            )
        query_ids, rows, scores = top_k.found()
        return SparseRows(
            lengths_to_offsets(np.bincount(query_ids, minlength=queries.height)),
            rows,
            scores * QUANTIZATION_STEP,
        )

    def _search(self, queries: SparseRows, top_k: TopKAccumulator, k: int) -> None:
        if not self.blocks:
            return
        query_ids = np.arange(queries.height)
        dense_idx = self.full_places[queries.columns]
        dense = (
            queries._replace(columns=dense_idx)
            .only(dense_idx >= 0)
            .dense(len(self.blocks[0].full_lists))
        )
        sparse = queries.only(dense_idx < 0)
        non_empty = np.flatnonzero(np.diff(queries.bounds))
        upper_bounds = np.zeros((queries.height, len(self.blocks)))
        term_bounds = self.block_max[queries.columns] * queries.weights[:, None].astype(
            np.float32
        )
        upper_bounds[non_empty] = np.add.reduceat(
            term_bounds, queries.bounds[non_empty], dtype=float
        ) * (BOUND_SLACK / QUANTIZATION_STEP)
        is_best_block = (
            np.arange(len(self.blocks)) == upper_bounds.argmax(axis=1)[:, None]
        )
        for scan_mask in (is_best_block, ~is_best_block):
            for block_id, (rows, *_) in enumerate(self.blocks):
                thresholds = np.maximum(top_k.floors(query_ids), 1)
                active = np.flatnonzero(
                    scan_mask[:, block_id] & (upper_bounds[:, block_id] >= thresholds)
                )
                if len(active):
                    scores = np.rint(
                        self._products(dense[active], sparse.take(active), block_id)
                        / QUANTIZATION_STEP
                    ).astype(np.int64)
                    block_k = min(k, len(rows))
                    thresholds = np.maximum(
                        thresholds[active],
                        np.partition(scores, -block_k, axis=1)[:, -block_k],
                    )
                    query_idx, row_idx = np.nonzero(scores >= thresholds[:, None])
                    top_k.offer(
                        active[query_idx], rows[row_idx], scores[query_idx, row_idx]
                    )

    def _products(
        self, dense: np.ndarray, sparse: SparseRows, block_id: int
    ) -> np.ndarray:
        _, dense_lists, starts, row_idx, weights = self.blocks[block_id]
        products = dense @ dense_lists
        lengths = starts[sparse.columns + 1] - starts[sparse.columns]
        postings = ranges(starts[sparse.columns], lengths)
        flat_idx = (
            np.repeat(sparse.owners() * products.shape[1], lengths) + row_idx[postings]
        )
        term_products = np.repeat(sparse.weights, lengths) * weights[postings]
        return products + np.bincount(flat_idx, term_products, products.size).reshape(
            products.shape
        )


def build_index(
    vectors: SparseRows, width: int, block_rows: int = BLOCK_ROWS
) -> BlockMaxIndex:
    """Build a block-max index over vectors of `width` terms, one block at a time."""
    row_order = _order_by_similarity(vectors, width)
    is_dense = np.bincount(vectors.columns, minlength=width) > max(
        DENSE_LIST_THRESHOLD * len(row_order), block_rows / 8
    )
    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1).astype(np.int32)
    row_blocks = [
        row_order[start : start + block_rows]
        for start in range(0, len(row_order), block_rows)
    ]
    block_max = np.zeros((width, len(row_blocks)), np.float32)
    blocks = []
    for block_id, rows in enumerate(row_blocks):
        _, terms, weights = block = vectors.take(rows)
        np.maximum.at(block_max[:, block_id], terms, weights.astype(np.float32))
        dense_lists = (
            block._replace(columns=dense_idx[terms])
            .only(is_dense[terms])
            .dense(is_dense.sum())
            .T
        )
        sparse = block.only(~is_dense[terms])
        starts = lengths_to_offsets(np.bincount(sparse.columns, minlength=width))
        term_order = np.argsort(sparse.columns)
        row_idx = sparse.owners()[term_order].astype(np.int32)
        blocks.append(
            PostingBlock(
                rows,
                dense_lists,
                starts.astype(np.int32),
                row_idx,
                sparse.weights[term_order],
            )
        )
    return BlockMaxIndex(block_max, dense_idx, blocks)


def _order_by_similarity(vectors: SparseRows, width: int) -> np.ndarray:
    """Return non-empty row indices, ordered so that similar rows share a block and its bounds stay tight.

    Rows are grouped by their dominant term: the one that contributes most to their similarity to other rows, such as
    their language's most frequent word. Groups are sorted by that term's maximum weight.
    """
    offsets, terms, weights = vectors
    non_empty = np.flatnonzero(np.diff(offsets))
    max_weights = np.zeros(width)
    totals = np.bincount(terms, weights, width)
    np.maximum.at(max_weights, terms, weights)
    row_spans = (slice(offsets[row], offsets[row + 1]) for row in non_empty)
    dominant = np.fromiter(
        (
            span.start + np.argmax(weights[span] * totals[terms[span]])
            for span in row_spans
        ),
        int,
    )
    return non_empty[
        np.lexsort((weights[dominant], terms[dominant], max_weights[terms[dominant]]))
    ]
