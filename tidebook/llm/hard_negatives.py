"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Candidates are split into shards, each stored with a cover tree index. The shards are searched twice: first for each
anchor's top-k rows with the same label, then for the top-k rows with other labels in each positive's score window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.cover_tree import LEAF_ROWS, CoverTree, RangeQueries
from tidebook.llm.vectors import (
    BLOCK_COMPONENTS,
    HIGHEST,
    LOWEST,
    SHARD_ROWS,
    TopKAccumulator,
    Shard,
    to_matrix,
    search_in_blocks,
    store_shards,
)

# Number of queries per tree traversal. Bounds the size of the score matrix at each node.
SEARCH_BATCH_SIZE = 1024
SEARCH_RESULT_SCHEMA = "anchor_id long, window_id long, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: positives per anchor, negatives per positive, and the score window for negatives."""

    positives: int = 5
    negatives: int = 3
    # Score range for negatives, in percent of the positive's score. Lower is too easy; higher is likely mislabelled.
    window_percent: tuple[int, int] = (50, 95)
    # The remaining settings limit memory usage and do not affect the results.
    shard_rows: int = SHARD_ROWS
    leaf_rows: int = LEAF_ROWS
    block_components: int = BLOCK_COMPONENTS


def mine_hard_negatives(
    anchors: DataFrame, candidates: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `negative_id`) triplets with `rank`, `positive_score` and `negative_score`.

    Both inputs must have the schema returned by `quantize(embeddings, scale, "label")`, with integer labels; see that
    function for how nulls and duplicate ids are handled. Scores are exact inner products with the anchor, with ties
    broken by the smaller id. An anchor is never its own positive. Empty inputs produce no rows, nor do positives that
    score below zero or have no negative in their window. Shorter vectors are zero-padded; other columns are ignored.
    """
    shards = _build_index(candidates, config)
    anchors = anchors.select("vec_id", F.col("label").cast("long"), "vector")

    def search_top_k(queries_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        search_fn = partial(_search, k=k, same_label=same_label)
        rank_fn = partial(_rank_top_k, k=k)
        return search_in_blocks(
            queries_df,
            shards,
            search_fn,
            SEARCH_RESULT_SCHEMA,
            rank_fn,
            config.block_components,
        )

    unbounded_windows = F.array(_score_window(F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
    positives = search_top_k(
        anchors.withColumn("windows", unbounded_windows),
        config.positives,
        same_label=True,
    )

    low, high = (
        F.col("score").cast("decimal(19,0)") * percent / 100
        for percent in config.window_percent
    )
    windows = F.collect_list(
        _score_window(F.col("vec_id"), F.ceil(low), F.floor(high))
    ).alias("windows")
    queries_df = anchors.join(
        positives.groupBy("anchor_id").agg(windows).toDF("vec_id", "windows"), "vec_id"
    )
    negatives = search_top_k(queries_df, config.negatives, same_label=False)

    positive_pairs = positives.selectExpr(
        "anchor_id", "vec_id AS window_id", "score AS positive_score"
    )
    return negatives.join(positive_pairs, ["anchor_id", "window_id"]).selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _score_window(window_id: Column, low: Column, high: Column) -> Column:
    return F.struct(window_id, low, high).cast("struct<id:long,low:long,high:long>")


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    )
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def _build_index(candidates: DataFrame, config: MiningConfig) -> DataFrame:
    """Build indexed shards, sorted by label so searches for positives skip most. A large label spans many shards."""
    vectors_df = candidates.select("vec_id", F.col("label").cast("long"), "vector")
    sorted_df = vectors_df.repartitionByRange("label", "vec_id").sortWithinPartitions(
        "label", "vec_id"
    )
    return store_shards(
        sorted_df,
        lambda vectors: CoverTree.of(vectors, config.leaf_rows)._asdict(),
        config.shard_rows,
    )


def _search(
    block: pa.Table, shards: Iterator[Shard], k: int, same_label: bool
) -> pa.RecordBatch:
    window_lists = block["windows"].combine_chunks()
    anchor_indices = pc.list_parent_indices(window_lists).to_numpy()
    window_ids, low, high = (
        field.to_numpy() for field in window_lists.flatten().flatten()
    )
    anchor_ids, anchor_labels = (
        block[name].to_numpy()[anchor_indices] for name in ("vec_id", "label")
    )
    queries = RangeQueries(
        to_matrix(block["vector"].combine_chunks())[anchor_indices], low, high
    )
    top_k = TopKAccumulator.empty(len(anchor_indices), k)

    def search_shard(
        tree: CoverTree, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray
    ) -> None:
        def is_eligible(query_idx: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return ((anchor_labels[query_idx] == labels[rows]) == same_label) & (
                anchor_ids[query_idx] != ids[rows]
            )

        label_in_shard = np.isin(anchor_labels, labels)
        active_queries = np.flatnonzero(
            label_in_shard
            if same_label
            else ~label_in_shard | (labels[0] != labels[-1])
        )
        for start in range(0, len(active_queries), SEARCH_BATCH_SIZE):
            tree.search(
                vectors,
                ids,
                queries,
                active_queries[start : start + SEARCH_BATCH_SIZE],
                is_eligible,
                top_k,
            )

    for shard in shards:
        search_shard(
            CoverTree(*map(shard.get, CoverTree._fields)),
            shard["vector"],
            shard["vec_id"],
            shard["label"],
        )
    query_idx, ids, scores = top_k.found()
    return pa.record_batch(
        {
            "anchor_id": anchor_ids[query_idx],
            "window_id": window_ids[query_idx],
            "vec_id": ids,
            "score": scores,
        }
    )
