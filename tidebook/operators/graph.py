"""Graph algorithms that traverse paths of any length in a logarithmic number of passes.

Each pass is materialized to the shared directory, which truncates the lineage and limits recomputation after an
executor loss to one pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.operators.joins import lookup
from tidebook.operators.rows import union_all
from tidebook.sources.scratch import materialize

# Maximum number of Arrow batches a task holds in memory: two million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 200
JUMPS_PER_PASS = 3


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Label each `node` of undirected `(source, target)` edges with its `component`, identified by one of its nodes.

    Nodes are strings or numbers; a self-loop only declares the node. In each pass, every task contracts its edges into
    local components. Local components that share a node form the next, smaller graph, which excludes completed
    components. Edges are partitioned by the endpoint with the higher hash, and a local component is labelled with its
    lowest-hash node, so each pass does at least one step of randomised contraction (Bögeholz, Brand and Todor, 2020):
    the graph shrinks by a constant factor regardless of topology. The edges of a high-degree node are split across
    tasks like any skewed partition.
    """
    levels = []
    while True:
        local_components = materialize(
            _contract_locally(edges, len(levels), batches_per_chunk)
        )
        labels = local_components.groupBy("node").agg(F.min("piece").alias("component"))
        levels.append(labels)
        overlaps = lookup(local_components, labels, "node", "inner").filter(
            "piece != component"
        )
        edges = materialize(
            overlaps.selectExpr("piece AS source", "component AS target").distinct()
        )
        if edges.isEmpty():
            break

    components = levels.pop()
    for labels in reversed(levels):
        parent_labels = components.selectExpr(
            "node AS component", "component AS merged_into"
        )
        components = lookup(labels, parent_labels, "component").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return components


def _contract_locally(edges: DataFrame, seed: int, batches_per_chunk: int) -> DataFrame:
    ranked_df = edges.selectExpr(
        "source",
        "target",
        f"xxhash64({seed}, source) AS source_rank",
        f"xxhash64({seed}, target) AS target_rank",
    )
    rebalanced_df = ranked_df.withColumn(
        "home", F.greatest("source_rank", "target_rank")
    ).hint("rebalance", "home")
    node_type = edges.schema["source"].dataType.simpleString()
    return rebalanced_df.mapInArrow(
        partial(_find_local_components, batches_per_chunk=batches_per_chunk),
        f"node {node_type}, piece {node_type}",
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch], batches_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, label every node with the lowest-ranked node it is connected to within the chunk."""
    while chunk := list(islice(batches, batches_per_chunk)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pc.dictionary_encode(
            pa.concat_arrays(edges["source"].chunks + edges["target"].chunks)
        )
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [edges["source_rank"].to_numpy(), edges["target_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        roots = find_component_roots(
            len(nodes), np.argsort(rank_order)[codes].reshape(2, -1)
        )
        yield pa.record_batch({"node": nodes, "piece": nodes.take(roots)})


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the lowest connected node for each node in `range(num_nodes)`. `edges` is a 2 x N array of endpoints."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Add the terminal node (`chain_end`) and the distance to it (`hops`) to `(node, target)` edges, one per node.

    Both are null if the chain leads into a cycle. Each pass does several rounds of pointer jumping: an unresolved node
    advances by the distance already covered by the node it points to, which multiplies the distances. Among the nodes
    that lead to a terminal node, the closest unresolved one always resolves in the next pass, so only cycles remain
    once a pass resolves nothing.
    """
    unresolved_df = materialize(
        edges.selectExpr("*", "target AS reached", "1L AS hops", "false AS is_finished")
    )
    resolved_dfs = []
    while True:
        pointers_df = union_all([*resolved_dfs, unresolved_df]).selectExpr(
            "node AS reached",
            "reached AS next_reached",
            "hops AS next_hops",
            "is_finished AS next_is_finished",
        )
        state_df = unresolved_df
        for _ in range(JUMPS_PER_PASS):
            state_df = lookup(state_df, pointers_df, "reached").selectExpr(
                "node",
                "target",
                "coalesce(next_reached, reached) AS reached",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_is_finished, true) AS is_finished",
            )
        state_df = materialize(state_df)
        resolved_dfs.append(state_df.filter("is_finished"))
        unresolved_df = state_df.filter("NOT is_finished")
        any_resolved, all_resolved = state_df.agg(
            F.bool_or("is_finished"), F.bool_and("is_finished")
        ).first()
        if all_resolved or not any_resolved:
            chains_df = union_all(resolved_dfs).selectExpr(
                "node", "target", "reached AS chain_end", "int(hops) AS hops"
            )
            return union_all([chains_df, unresolved_df.select("node", "target")])


# `_find_local_components` runs on executors. Pickle it by value so they don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
