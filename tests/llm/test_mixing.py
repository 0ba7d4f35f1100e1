"""Tests for the fair schedule and the assignment of documents to its slots."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    MANY_PARTITIONS,
    documents,
    edge_case_rows,
    get_physical_plan,
)
from tidebook.llm.mixing import (
    build_fair_schedule,
    mix_sources,
    compute_temperature_weights,
)

WEIGHTS = {"web": 50, "books": 30, "code": 15, None: 5, "spam": 0}


@pytest.fixture
def docs(spark):
    source_expr = """CASE WHEN id < 900 THEN 'web' WHEN id < 1000 THEN 'books' WHEN id < 1225 THEN 'code'
                     WHEN id < 1229 THEN 'spam' WHEN id < 1230 THEN 'unlisted' END AS source"""
    df = spark.range(1239).selectExpr("id AS doc_id", source_expr)
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_schedule_keeps_each_source_within_one_block_of_its_share(weights):
    period = sum(weights)
    schedule = build_fair_schedule(weights)
    assert sorted(slot for slots in schedule for slot in slots) == list(range(period))
    for weight, slots in zip(weights, schedule, strict=True):
        assert all(
            abs(sum(slot < t for slot in slots) * period - weight * t) < period
            for t in range(period + 1)
        )


def test_mix_preserves_weights_at_every_slot(spark_settings, docs):
    spark_settings(MANY_PARTITIONS)
    mix_df = mix_sources(docs, WEIGHTS, block_docs=4)
    assert "Python" not in get_physical_plan(mix_df)
    all_rows = mix_df.collect()
    mixed_rows = sorted(
        (row for row in all_rows if row.in_mix), key=lambda row: row.position
    )
    assert [row.position for row in mixed_rows] == list(range(1240))
    assert all(
        row.release <= row.slot == row.position // 4 < row.deadline
        for row in mixed_rows
    )
    source_counts = Counter()
    for n, row in enumerate(mixed_rows, 1):
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[source] - n * weight / 100) < 4
            for source, weight in WEIGHTS.items()
        )

    assert sorted(row.doc_id for row in all_rows if not row.epoch) == list(range(1239))
    assert {row.source for row in all_rows if row.slot is None} == {"spam", "unlisted"}
    assert set(
        Counter(row.doc_id for row in mixed_rows if row.source == "books").values()
    ) == {3, 4}
    assert {row.key for row in all_rows} == {"key"}


def test_order_depends_on_seed_not_partitioning(docs):
    def collect_order(df, seed):
        return rows(
            mix_sources(df, WEIGHTS, n_blocks=20, seed=seed).filter("in_mix"),
            "position",
            "doc_id",
        )

    baseline = collect_order(docs, 0)
    assert len(baseline) == 160
    assert collect_order(docs.repartition(5), 0) == baseline != collect_order(docs, 1)


def test_temperature_weights_are_square_roots_of_source_sizes(docs):
    expected = {"web": 30, "code": 15, "books": 10, None: 3, "spam": 2, "unlisted": 1}
    assert compute_temperature_weights(docs, least=1) == expected


def test_thirty_thousand_sources_stay_within_one_block_of_their_share(
    spark, monkeypatch
):
    monkeypatch.setattr("tidebook.llm.mixing.PIECE_SLOTS", 20_000)
    df = spark.range(129_000).selectExpr(
        "id AS doc_id", "string(if(id < 100000, id div 100, id)) AS source"
    )
    weights = compute_temperature_weights(df)
    assert (len(weights), weights["0"]) == (30_000, 10 * weights["100000"])
    source_counts = dict(
        mix_sources(df, weights).filter("in_mix").groupBy("source").count().collect()
    )
    docs_per_weight = 129_000 / sum(weights.values())
    assert all(
        abs(source_counts.get(source, 0) - weight * docs_per_weight) < 8
        for source, weight in weights.items()
    )


def test_skewed_doc_ids_are_numbered_across_multiple_tasks(spark, spark_settings):
    spark_settings(MANY_PARTITIONS)
    skewed_df = spark.range(1200).selectExpr(
        "CASE WHEN id < 400 THEN NULL WHEN id < 1000 THEN 7 ELSE id END AS doc_id",
        "'web' AS source",
        "if(id < 500, string(id), 'repeated') AS text",
    )
    mix_df = mix_sources(skewed_df, {"web": 1}, max_shard_rows=100).withColumn(
        "task", F.spark_partition_id()
    )
    sharded_rows = rows(mix_df, "position", "doc_id", "text", "task")
    assert [row[:3] for row in sharded_rows] == rows(
        mix_sources(skewed_df, {"web": 1}), "position", "doc_id", "text"
    )
    assert (
        len(
            {
                task
                for _, doc_id, text, task in sharded_rows
                if (doc_id, text) == (7, "repeated")
            }
        )
        > 1
    )
    assert len({task for _, doc_id, _, task in sharded_rows if doc_id is None}) > 1


def test_handles_edge_case_rows_and_empty_input(spark):
    df = documents(spark, edge_case_rows("text")).withColumn(
        "source", F.lit(None).cast("string")
    )
    assert rows(
        mix_sources(df, compute_temperature_weights(df)), "position", "epoch"
    ) == [(n, 0) for n in range(8)]
    assert (
        mix_sources(df.limit(0), compute_temperature_weights(df.limit(0))).count() == 0
    )


def test_fine_grained_weights_match_sequential_reference_scheduler(docs):
    weights = {"books": 141_421_356, "code": 271_828_183, "web": 1_000_000_007}
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    source_counts, expected = Counter(), []
    for slot in range(300):
        released = (
            source
            for source in shares
            if source_counts[source] // shares[source] <= slot
        )
        source = min(
            released,
            key=lambda name: (
                math.ceil((source_counts[name] + 1) / shares[name]),
                name,
            ),
        )
        expected.append((slot, source, source_counts[source]))
        source_counts[source] += 1
    mix_df = mix_sources(docs, weights, block_docs=1, n_blocks=300).filter("in_mix")
    assert rows(mix_df, "slot", "source", "block") == expected
