"""A cover tree (Beygelzimer, Kakade and Langford, 2006) for maximum inner product search within a score range.

An extra dimension gives all vectors the same norm without changing their inner products with a query. They then lie on
a sphere, where the score depends only on the angle to the query. Each node covers the vectors within an angular radius
of its centre that shrinks at each level, so the centre's score gives upper and lower bounds for the whole subtree.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tidebook.llm.vectors import TopKAccumulator, align_for_exact_products, row_norms

# The covering radius at level `n` is `pi / LEVEL_RATIO**n`.
LEVEL_RATIO = 1.3
LEAF_ROWS = 32
# Angular tolerance, far larger than the floating-point error, so that rounding never makes a bound too tight.
ANGLE_SLACK = 1e-5


class RangeQueries(NamedTuple):
    """Top-k queries for rows whose inner product with `vectors` is between `low` and `high`, inclusive."""

    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


class CoverTree(NamedTuple):
    """A cover tree with its nodes stored in breadth-first order, starting at the root.

    The children of node `n` are `child_bounds[n]:child_bounds[n + 1]`. Subtrees too small to be worth pruning become
    its leaves, `leaves[leaf_bounds[n]:leaf_bounds[n + 1]]`. Centres and leaves are row indices of the indexed matrix.
    """

    centres: np.ndarray
    radii: np.ndarray
    child_bounds: np.ndarray
    leaf_bounds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> CoverTree:
        """Build a tree over the rows of a matrix, which must have at least one row."""
        points = _project_to_unit_sphere(vectors)
        nodes = [np.arange(len(points))]
        radii = []
        child_bounds = [1]
        leaves = []
        for members in nodes:
            radius = _cosines_to_angles(points[members] @ points[members[0]]).max()
            assignments = (
                _assign_to_centres(points[members], radius)
                if radius > ANGLE_SLACK
                else np.arange(len(members))
            )
            cluster_sizes = np.bincount(assignments)
            for centre in np.flatnonzero(cluster_sizes > leaf_rows):
                cluster = np.flatnonzero(assignments == centre)
                nodes.append(members[[centre, *cluster[cluster != centre]]])
            radii.append(radius)
            child_bounds.append(len(nodes))
            leaves.append(members[cluster_sizes[assignments] <= leaf_rows])
        centres = [members[0] for members in nodes]
        leaf_bounds = np.cumsum([0, *map(len, leaves)])
        return cls(
            *map(np.array, (centres, radii, child_bounds)),
            leaf_bounds,
            np.concatenate(leaves),
        )

    def search(
        self,
        vectors: np.ndarray,
        ids: np.ndarray,
        queries: RangeQueries,
        query_ids: np.ndarray,
        is_eligible: Callable[[np.ndarray, np.ndarray], np.ndarray],
        top_k: TopKAccumulator,
    ) -> int:
        """Update `top_k` with the candidate rows for `query_ids` and return the number of query-row pairs scored.

        Queries share one best-first traversal. A query prunes any node whose bounds lie outside its score range or
        below its current k-th score. `is_eligible(query_ids, rows)` can exclude individual query-row pairs.
        """
        query_vectors, row_vectors = align_for_exact_products(
            queries.vectors[query_ids], vectors
        )
        low = queries.low[query_ids]
        high = queries.high[query_ids]
        max_scores = row_norms(queries.vectors[query_ids]) * row_norms(vectors).max()
        heap, n_scored = [], 0

        def enqueue(nodes: np.ndarray, active: np.ndarray) -> None:
            scale = np.maximum(max_scores[active], 1)
            angles = _cosines_to_angles(
                row_vectors[self.centres[nodes]] @ query_vectors[active].T / scale
            )
            radii = self.radii[nodes, None] + ANGLE_SLACK
            upper_bounds = np.cos(np.maximum(angles - radii, 0)) + ANGLE_SLACK
            lower_bounds = np.cos(np.minimum(angles + radii, np.pi)) - ANGLE_SLACK
            for node, upper, lower in zip(
                nodes, upper_bounds, lower_bounds, strict=True
            ):
                overlaps = (lower * scale <= high[active]) & (
                    upper * scale >= low[active]
                )
                if overlaps.any():
                    heapq.heappush(
                        heap,
                        (
                            -upper[overlaps].max(),
                            node,
                            active[overlaps],
                            (upper * scale)[overlaps],
                        ),
                    )

        enqueue(np.zeros(1, int), np.arange(len(query_ids)))
        while heap:
            _, node, active, upper_bounds = heapq.heappop(heap)
            active = active[upper_bounds >= top_k.floors(query_ids[active])]
            rows = self.leaves[self.leaf_bounds[node] : self.leaf_bounds[node + 1]]
            scores = (query_vectors[active] @ row_vectors[rows].T).astype(np.int64)
            thresholds = np.maximum(low[active], top_k.floors(query_ids[active]))
            query_idx, row_idx = np.nonzero(
                (scores >= thresholds[:, None]) & (scores <= high[active, None])
            )
            eligible = is_eligible(query_ids[active[query_idx]], rows[row_idx])
            query_idx = query_idx[eligible]
            row_idx = row_idx[eligible]
            top_k.offer(
                query_ids[active[query_idx]],
                ids[rows[row_idx]],
                scores[query_idx, row_idx],
            )
            n_scored += scores.size
            enqueue(
                np.arange(self.child_bounds[node], self.child_bounds[node + 1]), active
            )
        return n_scored


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / max(row_norms(vectors).max(), 1)
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - row_norms(scaled) ** 2, 0))])


def _assign_to_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to its nearest centre at the first level whose covering radius is below `radius`.

    Centres are chosen by farthest-first traversal, starting with the first point, until every point is covered. This
    also keeps the centres further apart than the level's radius.
    """
    level = np.floor(np.log(np.pi / radius) / np.log(LEVEL_RATIO) + 0.01) + 1
    min_cosine = np.cos(np.pi / LEVEL_RATIO**level)
    assignments = np.zeros(len(points), int)
    best_cosines = points @ points[0]
    while best_cosines[centre := best_cosines.argmin()] < min_cosine:
        cosines = points @ points[centre]
        assignments[cosines > best_cosines] = centre
        np.maximum(best_cosines, cosines, out=best_cosines)
    return assignments
