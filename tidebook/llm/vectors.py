"""Exact search over integer vectors: candidates are stored once in shards, which are scanned for each query block.

Query blocks are bounded in size, so they can be broadcast. Each task scans its shards sequentially and keeps a running
top-k per query, so later shards start with a score threshold and the task emits only `k` rows per query.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.session import map_concurrently
from tidebook.sources.scratch import materialize, new_scratch_path

SHARD_ROWS = 4096
# Approximate number of vector components per query block (16 MB).
BLOCK_COMPONENTS = 2_000_000
LOWEST, HIGHEST = -(2**63), 2**63 - 1

# A shard holds its integer columns, the `vector` matrix and any index arrays.
Shard = Mapping[str, np.ndarray]


class TopKAccumulator(NamedTuple):
    """Running top-k rows per search, ranked by score with ties going to the smaller id. Empty slots score `LOWEST`."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def empty(cls, n_searches: int, k: int) -> TopKAccumulator:
        """Create an accumulator with `k` empty slots per search."""
        return cls(
            np.full((n_searches, k), LOWEST), np.zeros((n_searches, k), np.int64)
        )

    def floors(self, search_indices: np.ndarray) -> np.ndarray:
        """Return the minimum score a row needs to be eligible for the top k of each given search."""
        return self.scores[search_indices, -1]

    def offer(
        self, search_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored rows into their respective searches, keeping the top k of each."""
        k = self.scores.shape[1]
        affected = np.unique(search_indices)
        search_indices = np.append(search_indices, np.repeat(affected, k))
        ids = np.append(ids, self.ids[affected])
        scores = np.append(scores, self.scores[affected])
        order = np.lexsort((ids, ~scores, search_indices))
        top_k = order[
            np.searchsorted(search_indices[order], affected)[:, None] + np.arange(k)
        ]
        self.ids[affected], self.scores[affected] = ids[top_k], scores[top_k]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the search index, id and score of every filled slot."""
        is_filled = self.scores > LOWEST
        return np.nonzero(is_filled)[0], self.ids[is_filled], self.scores[is_filled]


def quantize(embeddings: DataFrame, scale: int = 1024, *attributes: str) -> DataFrame:
    """Quantize each `embedding` to an integer `vector` as `floor(scale * x)`, keeping `vec_id` and `attributes`.

    Rows are dropped if the id, embedding or an attribute is null, or a component is null or non-finite. Duplicate ids
    keep the row that sorts first. A component that overflows a long raises an error. Other columns are ignored.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = F.raise_error(
            "components may exceed 64 bits; quantize with a smaller scale"
        )
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            overflow_error
        )

    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = embeddings.dropna(subset=["vec_id", *attributes]).filter(is_finite)
    row = F.struct(
        F.transform("embedding", quantize_component).alias("vector"), *attributes
    )
    deduplicated_df = valid_df.groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    ).agg(F.min(row).alias("row"))
    return materialize(deduplicated_df.select("vec_id", "row.*"))


def store_shards(
    df: DataFrame, index_fn: Callable[[np.ndarray], Shard], shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Split each partition into shards of at most `shard_rows` rows and store each, with its index, as one blob."""

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                np.linspace(0, len(batch), -(-len(batch) // shard_rows) + 1, dtype=int)
            ):
                shard, buffer = batch[start:stop], io.BytesIO()
                vectors = to_matrix(shard["vector"])
                arrays = {
                    name: shard[name].to_numpy()
                    for name in shard.column_names
                    if name != "vector"
                }
                min_dtype = np.min_scalar_type(min(vectors.min(), ~vectors.max(), -1))
                np.savez(
                    buffer,
                    vector=vectors.astype(min_dtype),
                    **arrays,
                    **index_fn(vectors),
                )
                yield pa.record_batch({"shard": [buffer.getvalue()]})

    return materialize(df.mapInArrow(serialize_shards, "shard binary"))


def search_in_blocks(
    queries: DataFrame,
    shards: DataFrame,
    search_fn: Callable[[pa.Table, Iterator[Shard]], pa.RecordBatch],
    result_schema: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Run `search_fn` for each block of `queries` against each task's `shards` and return the combined results.

    Queries are hash-partitioned into blocks by `vec_id`. Each block's results are reduced with `reduce_fn` and written
    before its broadcast is destroyed. The shards are only scanned, never shuffled.
    """
    spark = queries.sparkSession
    n_blocks = (
        queries.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    ) // block_components + 1
    blocks_path = new_scratch_path(spark)
    results_path = new_scratch_path(spark)
    blocks_df = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
    )
    blocks_df.hint("rebalance", "block").write.parquet(blocks_path, partitionBy="block")
    staged_df = spark.read.schema(blocks_df.schema).parquet(blocks_path)

    def search_block(block_id: int) -> DataFrame:
        broadcast_block = spark.sparkContext.broadcast(
            staged_df.filter(F.col("block") == block_id).toArrow()
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            serialized_shards = (
                value.as_py() for batch in batches for value in batch["shard"]
            )
            yield search_fn(
                broadcast_block.value,
                (dict(np.load(io.BytesIO(value))) for value in serialized_shards),
            )

        result_df = reduce_fn(shards.mapInArrow(search_partition, result_schema))
        result_df.write.parquet(f"{results_path}/{block_id}")
        broadcast_block.destroy()
        return result_df

    first_result_df, *_ = map_concurrently(spark, search_block, range(n_blocks))
    return spark.read.schema(first_result_df.schema).parquet(f"{results_path}/*")


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with at least one column."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row of a matrix."""
    return np.linalg.norm(vectors.astype(float), axis=1)


def align_for_exact_products(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate both matrices to a common width and cast to the fastest dtype that keeps all inner products exact."""
    width = min(queries.shape[1], candidates.shape[1])
    queries = queries[:, :width]
    candidates = candidates[:, :width]
    bound = (
        np.abs(queries, dtype=float)
        @ np.abs(candidates, dtype=float).max(axis=0, initial=0)
    ).max(initial=0)
    if bound >= 2.0**63 - 2.0**20:
        raise OverflowError(
            "inner products may exceed 64 bits; quantize with a smaller scale"
        )
    dtype = np.float64 if bound < 2.0**52 else np.int64
    return queries.astype(dtype), candidates.astype(dtype)
