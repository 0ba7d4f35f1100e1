"""Build a dataset's Merkle manifest, with an inclusion proof for every row, using a butterfly exchange.

Each source's leaves form a tree, and the sources' subroots form a top-level tree. A tree's leaves are split into
aligned parts, each of which hashes its own subtree. In round `r`, parts whose indices differ only in digit `r` (in base
`fanout`) exchange their current roots, and each computes the common parent independently. After the last round every
part has the tree's root and the full sibling path to it, so no top-down pass is needed.

Texts are read once and never shuffled. No task holds more than one part's digests, regardless of source size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.logic import column_named
from tidebook.llm.documents import unique_column_name
from tidebook.llm.expressions import let
from tidebook.operators.joins import lookup
from tidebook.operators.rows import union_all
from tidebook.sources.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# One entry per level from leaf to root, holding the concatenated digests of the left and right siblings.
PROOF_TYPE = "array<struct<before:string,after:string>>"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: `fanout` consecutive nodes per parent. The part height, `part_levels`, does not affect digests."""

    fanout: int = 3
    part_levels: int = 5

    def __post_init__(self):
        if self.fanout < 2 or self.part_levels < 1:
            raise ValueError(
                "a tree needs a fanout of at least 2, and parts of at least one level"
            )

    @property
    def part_leaves(self) -> int:
        """The number of leaves in a full part."""
        return self.fanout**self.part_levels

    def spans(self, n_leaves: int) -> list[int]:
        """Return the leaf count of a full node at each level below the root of a tree with `n_leaves` leaves."""
        return [
            span
            for level in range(n_leaves.bit_length())
            if (span := self.fanout**level) < n_leaves
        ]


def leaf_digest(*fields: Column) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<UTF-8 byte length>:<text>`, or as `-` if null."""
    texts = (field.cast("string") for field in fields)
    return _digest(
        *(
            F.coalesce(
                F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")
            )
            for t in texts
        )
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. It equals the dataset's root only if the leaf is in the dataset."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step.before, node, step.after)
    )


def compute_document_leaves(
    docs: DataFrame, *extra_cols: Column, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return each row's `doc_id`, `source` and `leaf` digest of the full `fields` values, followed by `extra_cols`."""
    leaf = leaf_digest(*map(column_named, fields)).alias("leaf")
    return docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), leaf, *extra_cols
    )


def build_manifest(leaves: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """Add the source's `subroot`, the dataset's `root` and a `proof` to each row from `compute_document_leaves`.

    A source's leaves are ordered by `doc_id` (nulls last), then by digest; duplicate rows each get a leaf. Sources are
    ordered by their UTF-8 bytes (nulls first). An incomplete final sibling group is hashed normally, but a tree with a
    single leaf or subroot uses it as the root. Existing columns with these three names are replaced. Empty input
    produces empty output.
    """
    row = F.struct(*map(column_named, leaves.drop("subroot", "root", "proof").columns))
    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), "doc_id")
    # The prefix reserves the empty string as the key for the null source, so it sorts first.
    tree_key = F.coalesce(F.concat(F.lit("/"), "source"), F.lit(""))
    indexed_df = _place(
        leaves.select(
            tree_key.alias("tree"), sort_key.alias("order"), "leaf", row.alias("row")
        ),
        shape,
    )
    parts = _compute_root_paths(indexed_df, shape)

    subroots = parts.filter("part = 0").selectExpr(
        "'' AS tree", "tree AS order", "node AS leaf", "tree AS row"
    )
    indexed_subroots = _place(subroots, shape)
    subroot_proofs = _build_proofs(
        indexed_subroots, _compute_root_paths(indexed_subroots, shape), shape
    )
    parts_with_root = lookup(
        parts,
        subroot_proofs.selectExpr("row AS tree", "node AS root", "proof AS top"),
        "tree",
    )
    proofs = _build_proofs(
        indexed_df,
        parts_with_root.withColumn("path", F.concat("path", "top")).drop("top"),
        shape,
    )
    return proofs.select("row.*", F.col("node").alias("subroot"), "root", "proof")


def verify_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Add a `verified` flag: whether a proof in `manifest` links the row's current content to the trusted `root`.

    The manifest itself need not be trusted. Any subset of a dataset can be verified independently.
    """
    leaf_col = unique_column_name(docs, "leaf")
    flag_col = unique_column_name(docs, "proven")
    valid_df = manifest.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == root
    ).select(F.col("leaf").alias(leaf_col))
    verified_leaves = valid_df.distinct().withColumn(flag_col, F.lit(True))
    joined_df = lookup(
        docs.withColumn(leaf_col, leaf_digest(*map(column_named, fields))),
        verified_leaves,
        leaf_col,
    )
    return joined_df.withColumn("verified", F.isnotnull(flag_col)).drop(
        leaf_col, flag_col
    )


def diff_manifests(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each `source` and `doc_id` that differs between two manifests, with `change`: added, removed or edited.

    Unlike inclusion proofs, this also detects missing rows. Sources with matching subroots are skipped without
    comparing their leaves. Null sources and ids are treated as regular keys, a change in a row's duplicate count is
    reported as edited, and an empty manifest is treated as missing every row. Other columns are ignored.
    """
    tagged_dfs = (
        manifest.select(
            F.struct("source").alias("tree"),
            "subroot",
            "doc_id",
            "leaf",
            F.lit(is_new).alias("is_new"),
        )
        for manifest, is_new in ((before, False), (after, True))
    )
    union_df = union_all(tagged_dfs)
    counts = (F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new"))
    changed_trees = (
        union_df.groupBy("tree", "subroot")
        .agg(*counts)
        .filter("old != new")
        .select("tree")
        .distinct()
    )
    leaf_counts = (
        lookup(union_df, changed_trees, "tree", "left_semi")
        .groupBy("tree", "doc_id", "leaf")
        .agg(*counts)
    )
    change = F.expr(
        """CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(new) = 0 THEN 'removed'
                            WHEN any(old != new) THEN 'edited' END AS change"""
    )
    return (
        leaf_counts.groupBy("tree.source", "doc_id")
        .agg(change)
        .filter("change IS NOT NULL")
    )


def _digest(*texts: Column) -> Column:
    return F.sha2(F.concat_ws("", *texts), 256)


def _place(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Add each leaf's zero-based index (`place`) within its `tree`, its `part`, and the tree's `n_leaves`.

    Range partitioning spreads a large tree across tasks, and only the partition sizes are summed per tree. The
    materialized row ids allow identical rows to be split across partitions and are stable across task retries.
    """
    sort_cols = ("tree", "order", "leaf", "serial")
    leaves_with_ids = materialize(
        leaves.withColumn("serial", F.monotonically_increasing_id())
    )
    sorted_df = (
        leaves_with_ids.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("order")
    )
    id_cols = {
        "serial": F.monotonically_increasing_id(),
        "piece": F.spark_partition_id(),
    }
    sorted_df = materialize(sorted_df.withColumns(id_cols))

    window = Window.partitionBy("tree")
    partition_stats = sorted_df.groupBy("tree", "piece").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    offset = F.sum("size").over(window.orderBy("piece")) - F.col("last") - 1
    n_leaves = F.sum("size").over(window)
    offsets = materialize(
        partition_stats.select(
            "tree", "piece", offset.alias("shift"), n_leaves.alias("n_leaves")
        )
    )
    indexed_df = sorted_df.join(offsets, ["tree", "piece"]).withColumn(
        "place", F.col("serial") + F.col("shift")
    )
    return indexed_df.selectExpr(
        "tree",
        "n_leaves",
        "place",
        f"place div {shape.part_leaves} AS part",
        "leaf",
        "row",
    )


def _build_subtrees(
    indexed_df: DataFrame, shape: TreeShape, *extra_cols: str
) -> DataFrame:
    """Return each part's sorted `members` and the `levels` of its subtree, from leaves to root."""

    def add_parent_level(levels: Column, _: Column) -> Column:
        nodes = F.element_at(levels, -1)
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(shape.fanout))
        return F.concat(
            levels,
            F.array(
                F.transform(
                    starts, lambda pos: _digest(F.slice(nodes, pos, shape.fanout))
                )
            ),
        )

    members = F.sort_array(
        F.collect_list(F.struct("place", "leaf", *extra_cols))
    ).alias("members")
    # Repartition first so that map-side aggregation does not build lists that would only spill.
    parts = (
        indexed_df.repartition("tree", "part")
        .groupBy("tree", "part", "n_leaves")
        .agg(members)
    )
    return parts.withColumn(
        "levels",
        F.aggregate(
            _part_level_spans(shape), F.array("members.leaf"), add_parent_level
        ),
    )


def _part_level_spans(shape: TreeShape) -> Column:
    """Return the leaves per node at each level of a part. A tree smaller than one part has fewer levels."""
    return F.filter(
        F.lit(shape.spans(shape.part_leaves)), lambda span: span < F.col("n_leaves")
    )


def _compute_root_paths(indexed_df: DataFrame, shape: TreeShape) -> DataFrame:
    """Return each `tree` and `part` with the tree's root as `node` and the sibling `path` from the part to the root.

    Each tree is padded to a power of the fanout with parts whose node is initially null. These relay their neighbours'
    ancestor digests, so in every round each part has an exchange partner in every sibling subtree.
    """
    max_leaves = indexed_df.agg(F.max("n_leaves")).first()[0] or 0
    strides = shape.spans(-(-max_leaves // shape.part_leaves))
    roots = _build_subtrees(indexed_df, shape).select(
        "tree", "part", "n_leaves", F.element_at("levels", -1)[0].alias("node")
    )

    n_parts = F.expr(f"(n_leaves - 1) div {shape.part_leaves} + 1")
    width = F.array_min(
        F.filter(
            F.lit([1, *(s * shape.fanout for s in strides)]),
            lambda power: power >= n_parts,
        )
    )
    parts = roots.select(
        "*", F.explode(F.sequence("part", width - 1, n_parts)).alias("seat")
    ).select(
        "tree",
        n_parts.alias("n_parts"),
        F.col("seat").alias("part"),
        F.expr("if(seat = part, node, NULL) AS node"),
        F.array().cast(PROOF_TYPE).alias("path"),
    )
    for stride in strides:
        parts = _exchange_sibling_roots(parts, stride, shape.fanout)
    return materialize(parts.filter("part < n_parts").drop("n_parts"))


def _exchange_sibling_roots(parts: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Run one exchange round between parts that are `stride` apart. Trees already at their root are unchanged."""
    sibling_window = Window.partitionBy("tree", "first_partner").orderBy("part")
    before = F.concat_ws(
        "", *(F.lag("node", n).over(sibling_window) for n in reversed(range(1, fanout)))
    )
    after = F.concat_ws(
        "", *(F.lead("node", n).over(sibling_window) for n in range(1, fanout))
    )
    keyed_df = parts.withColumn(
        "first_partner", F.expr(f"part - (part div {stride}) % {fanout} * {stride}")
    )
    siblings_df = keyed_df.withColumns({"before": before, "after": after})
    children = F.concat_ws("", "before", "node", "after")
    has_parent = (F.col("n_parts") > stride) & (children != "")
    return siblings_df.withColumns(
        {
            "node": F.when(has_parent, _digest(children)).otherwise(F.col("node")),
            "path": F.when(
                has_parent, F.concat("path", F.array(F.struct("before", "after")))
            ).otherwise(F.col("path")),
        }
    ).select(*parts.columns)


def _build_proofs(
    indexed_df: DataFrame, parts: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return each leaf's `row` and `proof`: its sibling path within its part, followed by the part's `path`."""

    def build_proof_step(leaf_idx: Column, span: Column, nodes: Column) -> Column:
        def get_siblings(node_idx: Column) -> Column:
            n_before = node_idx % shape.fanout
            before = F.slice(nodes, node_idx - n_before + 1, n_before)
            after = F.slice(nodes, node_idx + 2, shape.fanout - 1 - n_before)
            return F.struct(
                F.concat_ws("", before).alias("before"),
                F.concat_ws("", after).alias("after"),
            )

        return let(F.floor(leaf_idx / span).cast("int"), get_siblings)

    def add_proof_steps(member: Column, leaf_idx: Column) -> Column:
        steps = F.transform(
            _part_level_spans(shape),
            lambda span, level: build_proof_step(
                leaf_idx, span, F.col("levels")[level]
            ),
        )
        return F.struct(member.row.alias("row"), steps.alias("steps"))

    subtrees = _build_subtrees(indexed_df, shape, "row").join(parts, ["tree", "part"])
    members = subtrees.select(
        *parts.columns, F.inline(F.transform("members", add_proof_steps))
    )
    return members.withColumn("proof", F.concat("steps", "path").cast(PROOF_TYPE))
