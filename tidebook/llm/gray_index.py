"""Link 64-bit fingerprints within a small Hamming distance, using a hierarchical index in Gray code order.

Neighbours in Gray order share most of their leading bits. Each index node covers a contiguous range of that order and
stores a `mask` of the bits common to the whole range, with their values in `pattern`. The bits in which two nodes
differ under both masks give a lower bound on the distance between their descendants. That bound never decreases with
depth, so a node pair is pruned with all its descendants as soon as it exceeds the limit (Tang et al., EDBT 2015).

The index is built twice, once with each half of the bits leading. At distance `d`, one half differs in at most
`d // 2` bits, so each copy can prune at that tighter limit on its leading half without missing any links.

Spark traverses the levels above the pages with joins; a task traverses the levels within a page pair. Page size is
bounded regardless of skew in the fingerprints, and nothing is collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.operators.graph import find_component_roots
from tidebook.operators.joins import lookup
from tidebook.sources.scratch import materialize

PAGE_SIZE = 4096
FAN_OUT = 32
HALF_WIDTH_BITS = 32
BATCHES_PER_CHUNK = 100
PAIRS_PER_STEP = 16_384


def find_near_links(
    fingerprints: DataFrame,
    max_distance: int,
    page_size: int = PAGE_SIZE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return `(source, target)` links on distinct `bits` with the same connectivity as all pairs within `max_distance`.

    Each page pair emits only a spanning forest of its matches, so a large near-duplicate cluster produces few links.
    """
    pages = materialize(_pages(fingerprints, page_size))
    max_partition_id, max_page_idx = (
        pages.agg(F.max("part"), F.max("place")).fillna(0).first()
    )
    pages = pages.withColumn(
        "node", F.col("part").cast("long") * (max_page_idx + 1) + F.col("place")
    )
    pairs = _find_candidate_page_pairs(
        pages, (max_partition_id + 1) * (max_page_idx + 1), max_distance, fan_out
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            pages.selectExpr(f"node AS {side}", f"codes AS {side}_codes"),
            side,
            "inner",
        )
    return pairs.mapInArrow(
        partial(_link_pages, max_distance=max_distance), "source long, target long"
    )


def gray_rank(code: Column) -> Column:
    """Return the rank of `code` in the reflected Gray sequence, with the sign bit flipped for signed ordering."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


def _pages(fingerprints: DataFrame, page_size: int) -> DataFrame:
    rotated = F.shiftleft("bits", HALF_WIDTH_BITS).bitwiseOR(
        F.shiftrightunsigned("bits", HALF_WIDTH_BITS)
    )
    return (
        fingerprints.select("bits", F.explode(F.lit([False, True])).alias("turned"))
        .select(
            "turned",
            F.when(F.col("turned"), rotated).otherwise(F.col("bits")).alias("code"),
        )
        .withColumn("rank", gray_rank(F.col("code")))
        .orderBy("turned", "rank")
        .mapInArrow(
            partial(_split_into_pages, page_size=page_size),
            "turned boolean, place long, mask long, pattern long, codes binary",
        )
        .withColumn("part", F.spark_partition_id())
    )


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    page_offset = 0
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(chunk)
        rotation_flags = table["turned"].to_numpy()
        codes = table["code"].to_numpy()
        for is_rotated in np.unique(rotation_flags):
            pages = list(
                _split_on_highest_bit(codes[rotation_flags == is_rotated], page_size)
            )
            masks = np.array([~np.bitwise_or.reduce(page ^ page[0]) for page in pages])
            yield pa.record_batch(
                {
                    "turned": np.full(len(pages), is_rotated),
                    "place": page_offset + np.arange(len(pages)),
                    "mask": masks,
                    "pattern": masks & np.array([page[0] for page in pages]),
                    "codes": [page.tobytes() for page in pages],
                }
            )
            page_offset += len(pages)


def _split_on_highest_bit(codes: np.ndarray, page_size: int) -> Iterator[np.ndarray]:
    """Recursively split codes into pages where the highest varying bit flips, maximising each side's shared bits."""
    if len(codes) <= page_size:
        yield codes
        return
    split_idx = np.argmax((codes[1:] ^ codes[:-1]).view(np.uint64)) + 1
    yield from _split_on_highest_bit(codes[:split_idx], page_size)
    yield from _split_on_highest_bit(codes[split_idx:], page_size)


def _find_candidate_page_pairs(
    pages: DataFrame, width: int, max_distance: int, fan_out: int
) -> DataFrame:
    """Return the page pairs `a <= b` that the upper index levels cannot prune. Page ids must be below `width`."""
    nodes, levels = pages, []
    while width > 1:
        nodes = materialize(
            nodes.selectExpr(
                "turned",
                f"node div {fan_out} AS node",
                "struct(node, mask, pattern) AS child",
            )
            .groupBy("turned", "node")
            .agg(
                F.expr(
                    "bit_and(child.mask) & ~(bit_and(child.pattern) ^ bit_or(child.pattern)) AS mask"
                ),
                F.expr("bit_and(child.pattern) AS pattern"),
                F.collect_list("child").alias("children"),
            )
        )
        levels.append(nodes)
        width = -(-width // fan_out)

    diff_bits = F.expr("(x.pattern ^ y.pattern) & x.mask & y.mask")
    is_candidate = (F.bit_count(diff_bits) <= max_distance) & (
        F.bit_count(F.shiftrightunsigned(diff_bits, HALF_WIDTH_BITS))
        <= max_distance // 2
    )
    pairs = nodes.selectExpr("turned", "node AS a", "node AS b")
    for level in reversed(levels):
        pairs = (
            pairs.join(
                level.selectExpr("turned", "node AS a", "children AS under_a"),
                ["turned", "a"],
            )
            .join(
                level.selectExpr("turned", "node AS b", "children AS under_b"),
                ["turned", "b"],
            )
            .selectExpr("turned", "under_b", "explode(under_a) AS x")
            .selectExpr("turned", "x", "explode(under_b) AS y")
            .filter(F.expr("x.node <= y.node") & is_candidate)
            .selectExpr("turned", "x.node AS a", "y.node AS b")
        )
    return pairs


def _link_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_rotated, *pages in zip(
            batch["turned"], batch["a_codes"], batch["b_codes"], strict=True
        ):
            links = spanning_links(
                *(np.frombuffer(page.as_py(), np.uint64) for page in pages),
                max_distance,
            )
            if is_rotated.as_py():
                links = links << HALF_WIDTH_BITS | links >> HALF_WIDTH_BITS
            if links.size:
                yield pa.record_batch(
                    list(links.view(np.int64)), names=["source", "target"]
                )


def spanning_links(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a spanning forest of the matches between two pages (or a page and itself) as a 2 x n array of codes."""
    is_same_page = left[0] == right[0]
    codes = left if is_same_page else np.concatenate([left, right])
    roots = np.arange(len(codes))
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)

    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (a_masks, a_patterns), (b_masks, b_patterns) = (
            left_levels[level],
            right_levels[level],
        )
        is_valid = (a <= b if is_same_page else a < len(a_masks)) & (b < len(b_masks))
        a, b = a[is_valid], b[is_valid]
        diff_bits = (a_patterns[a] ^ b_patterns[b]) & a_masks[a] & b_masks[b]
        is_candidate = np.bitwise_count(diff_bits) <= max_distance
        is_candidate &= (
            np.bitwise_count(diff_bits >> HALF_WIDTH_BITS) <= max_distance // 2
        )
        a = a[is_candidate, None]
        b = b[is_candidate, None]
        if level == 0:
            edges = np.hstack([a, b + len(codes) - len(right)]).T
            roots = find_component_roots(len(codes), roots[edges])[roots]
            continue
        for start in range(0, len(a), PAIRS_PER_STEP):
            batch = slice(start, start + PAIRS_PER_STEP)
            stack.append(
                (
                    level - 1,
                    (2 * a[batch] + [0, 0, 1, 1]).ravel(),
                    (2 * b[batch] + [0, 1, 0, 1]).ravel(),
                )
            )

    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    return np.stack([codes[non_roots], codes[roots[non_roots]]])


def _build_tree_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the masks and patterns for each level of a binary tree over a page, from the leaves up to the root."""
    levels = [(~np.zeros_like(codes), codes)]
    for _ in range(height):
        masks, patterns = levels[-1]
        left = np.arange(0, len(masks), 2)
        right = np.minimum(left + 1, len(masks) - 1)
        levels.append(
            (
                masks[left] & masks[right] & ~(patterns[left] ^ patterns[right]),
                patterns[left],
            )
        )
    return levels
