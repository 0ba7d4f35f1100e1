"""Tests comparing the butterfly-built Merkle manifest with a level-by-level reference implementation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_by_key, make_df, rows
from tests.llm.corpora import MANY_PARTITIONS, edge_case_rows
from tests.llm.plain_merkle import hash_leaf, build_reference_manifest
from tidebook.llm import queries
from tidebook.llm.documents import read_table
from tidebook.llm.merkle import (
    LEAF_FIELDS,
    TreeShape,
    build_manifest,
    compute_document_leaves,
    diff_manifests,
    verify_documents,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def corpus(spark, records):
    docs = make_df(
        spark,
        SCHEMA,
        (dict(zip(LEAF_FIELDS, record, strict=True)) for record in records),
    )
    return docs.withColumns(
        {
            name: F.lit(name)
            for name in ("leaf", "root", "tree", "part", "proven", "verified")
        }
    )


def collect_manifest(spark, records, shape=TreeShape()):
    manifest_rows = build_manifest(
        compute_document_leaves(corpus(spark, records).repartition(5)), shape
    ).collect()
    return Counter((*row[:5], tuple(map(tuple, row.proof))) for row in manifest_rows)


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(3, 1), TreeShape(2, 2), TreeShape(4, 1)], ids=str
)
def test_proofs_match_reference_for_incomplete_trees_and_edge_case_rows(
    spark, spark_settings, shape
):
    spark_settings(MANY_PARTITIONS)
    sizes = {
        None: 4,
        "": 1,
        "B": 2,
        "a": 3,
        "a/": 9,
        "é": 10,
        "￿": 27,
        "😀": 28,
        "most": 82,
        "hot": 260,
    }
    records = [
        (7 * n - 50, source, "en", n, f"text {n}")
        for source, size in sizes.items()
        for n in range(size)
    ]
    records += [
        (doc_id, "odd", None, None, text) for doc_id, text in edge_case_rows("é\n😀")
    ]
    records += [(1, "copies", "-", 0, "1:-")] * 100
    assert collect_manifest(spark, records, shape) == Counter(
        build_reference_manifest(records, shape.fanout)
    )


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    record = (1, "only", None, 0, "")
    assert collect_manifest(spark, [record]) == {
        (1, "only", *[hash_leaf(*record)] * 3, ()): 1
    }
    assert collect_manifest(spark, []) == {}


def test_only_unchanged_rows_verify_even_with_forged_manifest(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    manifest = queries.dataset_manifest(spark, small_dir)
    ((root,),) = rows(manifest.select("root").distinct())
    edited_df = docs.withColumn(
        "text", F.expr("if(doc_id = 5, text || ' ', text)")
    ).withColumn("leaf", F.lit("clash"))
    forged_manifest = manifest.unionByName(
        build_manifest(compute_document_leaves(edited_df))
    )
    result_df = verify_documents(edited_df, forged_manifest, root)
    assert result_df.columns == [*edited_df.columns, "verified"]
    assert collect_by_key(result_df, "doc_id", "verified") == {
        doc_id: doc_id != 5 for (doc_id,) in rows(docs, "doc_id")
    }


def test_diff_manifests_reports_added_removed_and_edited_documents(spark):
    def make_manifest_df(doc_rows):
        reference = build_reference_manifest(
            [(doc_id, source, "en", 1, text) for doc_id, source, text in doc_rows], 3
        )
        records = (
            dict(zip(("doc_id", "source", "leaf", "subroot"), row[:4], strict=True))
            for row in reference
        )
        return make_df(
            spark,
            "doc_id long, source string, leaf string, subroot string, tree int, change int",
            records,
        )

    unchanged = [(1, "still", "a"), (1, "still", "a"), (2, None, ""), (3, "web", None)]
    before = make_manifest_df(
        [
            *unchanged,
            (4, None, "gone"),
            (5, "web", "long " * 50_000),
            (6, "web", "twice"),
            (7, "old", "x"),
        ]
    )
    after = make_manifest_df(
        [
            *unchanged,
            (None, "web", "new"),
            (5, "web", "long"),
            *[(6, "web", "twice")] * 2,
            (7, "", "x"),
        ]
    )
    assert rows(diff_manifests(before, after), "source", "doc_id", "change") == [
        (None, 4, "removed"),
        ("", 7, "added"),
        ("old", 7, "removed"),
        ("web", None, "added"),
        ("web", 5, "edited"),
        ("web", 6, "edited"),
    ]
    assert rows(diff_manifests(after, after)) == []
    assert rows(diff_manifests(before, after.limit(0)), "change") == [("removed",)] * 7
