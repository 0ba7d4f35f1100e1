"""Tests for the pipeline from raw documents to a training mix. The toxic text and email address are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import make_df, rows
from tests.llm.corpora import documents, edge_case_rows, random_text
from tidebook.llm.documents import read_table
from tidebook.sources.scratch import materialize

BENCHMARK_ITEM = random_text("benchmark item", 20)
TOXIC_IDS = set(range(0, 200, 5))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        (n, random_text(n, 60, 300) + " numbskull" * (n in TOXIC_IDS))
        for n in range(200)
    ]
    texts += [
        (300, texts[1][1].upper()),
        (301, f"{random_text(301, 40)} {BENCHMARK_ITEM}"),
        (302, "write to jo@example.com today"),
    ]
    docs = documents(spark, texts + edge_case_rows("a harmless note"))
    source = F.when(F.col("doc_id") % 10 < 8, "large").when(
        F.col("doc_id") % 10 == 8, "small"
    )
    docs.withColumns(
        {"source": source, "n_chars": F.lit(None).cast("long")}
    ).write.parquet(f"{path}/documents.parquet")
    labels = ({"doc_id": n, "toxic": int(n in TOXIC_IDS)} for n in range(150))
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    make_df(
        spark, "item_id long, text string", [{"item_id": 1, "text": BENCHMARK_ITEM}]
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_applies_only_its_expected_changes(spark, folder):
    docs = read_table(spark, folder, "documents")
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    *filtered_dfs, masked_df, mix_df = results
    assert all(result.dtypes == docs.dtypes for result in (*filtered_dfs, masked_df))

    dropped_ids = [
        [
            doc_id
            for (doc_id,) in rows(
                filtered_dfs[n].exceptAll(filtered_dfs[n + 1]), "doc_id"
            )
        ]
        for n in range(3)
    ]
    assert dropped_ids == [
        sorted(TOXIC_IDS),
        [None, None, 300, 9001, 9002, 9004],
        [301],
    ]
    changed_df = masked_df.join(
        filtered_dfs[-1], ["doc_id", "text"], "left_anti"
    ).filter("text IS NOT NULL")
    assert rows(changed_df, "doc_id", "text", "n_chars") == [
        (302, "write to [EMAIL] today", 22)
    ]

    counts_before, counts_after = (
        dict(result.groupBy("source").count().collect())
        for result in (masked_df, mix_df)
    )
    assert (
        counts_after["large"] < counts_before["large"]
        and counts_after["small"] > counts_before["small"]
    )
    corpus_pipeline.main([folder, f"{folder}/mix"])
    assert rows(spark.read.parquet(f"{folder}/mix"), "position", "doc_id") == rows(
        mix_df, "position", "doc_id"
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    empty_df = read_table(spark, folder, "documents").filter("doc_id < 0")
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, folder).collect() == []
