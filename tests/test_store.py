"""Tests for the table store, scratch storage and lookup files."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import RULES, make_df, opened_paths, rows, stopping_before_commit
from tidebook.operators.spans import ValueRanges
from tidebook.sources import key_index, lookups
from tidebook.sources.files import Folder
from tidebook.sources.scratch import materialize, get_shared_root


def test_failed_write_preserves_rows_and_state(spark, store):
    store.table("t").replace(spark.range(3), {"step": 1})
    with pytest.raises(Exception, match="broken"):
        store.table("t").replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), id) AS id"),
            {"step": 2},
        )
    with stopping_before_commit("t"):
        store.table("t").append(spark.range(9), {"step": 3})
    assert rows(store.read("t")) == [(0,), (1,), (2,)]
    assert store.table("t").state == {"step": 1}


def test_reader_keeps_snapshot_after_overwrite(spark, store):
    snapshot_df = store.save("t", spark.range(2))
    store.save("t", snapshot_df.selectExpr("id + 10 AS id"))
    assert (rows(snapshot_df), rows(store.read("t"))) == ([(0,), (1,)], [(10,), (11,)])


def test_rejects_concurrent_writer(spark, store):
    first_writer = store.table("t")
    second_writer = store.table("t")
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert store.read("t").count() == 1


def test_resolves_latest_version(store):
    for version in range(1, 20):
        store.table("t").record({"version": version})
        assert store.table("t").state == {"version": version}
    with pytest.raises(FileNotFoundError):
        store.read("t")


def test_merge_rewrites_only_affected_partitions(spark, store):
    def merge_and_count_replaced_files(*ids):
        table.merge(
            make_df(
                spark,
                "id bigint, value string",
                ({"id": n, "value": "new"} for n in ids),
            ),
            ["id"],
        )
        return len(original_files - set(table.read().inputFiles()))

    table = store.table("t", "tens", F.floor(F.col("id") / 10))
    table.replace(spark.range(200).selectExpr("id", "'old' AS value"))
    original_files = set(table.read().inputFiles())
    assert [
        merge_and_count_replaced_files(5, -1),
        merge_and_count_replaced_files(5, 25),
        merge_and_count_replaced_files(),
    ] == [1, 2, 2]
    assert rows(store.read("t").groupBy("value").count()) == [("new", 3), ("old", 198)]
    assert (store.read("t").columns, len(table.partitions())) == (["id", "value"], 21)


def test_merge_into_unpartitioned_table_creates_no_duplicates(spark, store):
    store.save("t", spark.range(4))
    table = store.table("t", "half", F.col("id") % 2)
    table.merge(spark.range(3, 5), ["id"])
    assert (rows(table.read()), table.partitions()) == (list(zip(range(5))), ["0", "1"])


def test_schema_evolution_allows_new_columns_and_type_changes(spark, store):
    table = store.table("t")
    table.append(
        make_df(
            spark, "id int, code bigint, size int", [{"id": 1, "code": 7, "size": 1}]
        )
    )
    table.append(make_df(spark, "id int, `a.b c` string", [{"id": 2, "a.b c": "x"}]))
    table.append(
        make_df(
            spark,
            "id int, code string, size double",
            [{"id": 3, "code": "n/a", "size": 0.5}],
        )
    )
    assert rows(store.read("t")) == [
        (1, "7", 1.0, None),
        (2, None, None, "x"),
        (3, "n/a", 0.5, None),
    ]


def test_append_new_skips_existing_keys_in_partitioned_table(spark, store):
    def make_daily_df(start, end):
        return spark.range(start, end).selectExpr(
            "date_add(date '2025-01-01', int(id div 2)) AS day", "id"
        )

    table = store.table("t", partition_by="day")
    table.append_new(make_daily_df(0, 0), ["id"])
    table.append_new(make_daily_df(0, 3), ["id"])
    version = table.version
    table.append_new(make_daily_df(1, 5), ["id"])
    assert rows(table.appended_since(version), "id") == [(3,), (4,)]
    assert rows(table.read(["2025-01-02"])) == [
        (date(2025, 1, 2), 2),
        (date(2025, 1, 2), 3),
    ]
    assert store.read("t").count() == 5


def test_commit_lists_one_path_per_append_regardless_of_partition_count(spark, store):
    table = store.table("t", "day", F.col("id"))
    for _ in range(3):
        table.append(spark.range(10))
    assert (
        len(
            json.loads(max(Path(table.path, "commits").glob("*.json")).read_text())[
                "paths"
            ]
        )
        == 3
    )
    assert rows(table.read(["7", "no such day"])) == [(7,)] * 3


def test_merge_moves_key_reading_only_old_and_new_partitions(spark, store):
    def merge(*updates):
        with opened_paths() as opened:
            batch_df = make_df(
                spark,
                "id bigint, week bigint",
                ({"id": key, "week": week} for key, week in updates),
            )
            store.table("t", "week").merge(batch_df, ["id"])
        return {path.partition("/")[2] for _, path in opened} - {""}

    store.table("t", "week", indexed_keys=["id"]).replace(
        spark.range(50).selectExpr("id", "id div 10 AS week")
    )
    with stopping_before_commit("t"):
        merge((5, 2))
    assert merge((5, 3), (99, 7)) == {"week=0", "week=3"}
    assert merge((5, 4)) == {"week=3", "week=4"}
    assert rows(store.read("t")) == sorted(
        ({n: n // 10 for n in range(50)} | {5: 4, 99: 7}).items()
    )


def test_append_new_deduplicates_across_failed_commit_and_index_rebuild(
    spark, store, monkeypatch
):
    def append(*keys):
        batch_df = make_df(
            spark, "a string, b string", ({"a": a, "b": b} for a, b in keys)
        )
        store.table("t").append_new(batch_df, ["a", "b"])

    monkeypatch.setattr(key_index, "MAX_ADDITIONS", 2)
    first = [("x", None), ("x", "null")]
    second = [(None, "x"), ('x","y', None)]
    third = [("x", "y")]
    append(*first)
    append(*first, *third)
    with stopping_before_commit("t"):
        append(*second)
    append(*first, *second, *third)
    assert Counter(rows(store.read("t"))) == Counter(first + second + third)


def test_hashed_table_repartitions_when_partition_size_is_exceeded(
    spark, store, monkeypatch
):
    store.hashed_table("t", ["id"]).merge(spark.range(300), ["id"])
    assert len(store.table("t").partitions()) == 16
    monkeypatch.setattr(
        "tidebook.sources.store.HASH_PARTITION_BYTES", store.table("t").size() // 32
    )
    store.hashed_table("t", ["id"]).merge(
        spark.range(299, 301), ["id"], keys_move=False
    )
    assert 48 < len(store.table("t").partitions()) <= 64
    assert rows(store.read("t")) == list(zip(range(301)))


def test_appends_are_compacted_and_pruned_by_value_range_without_listing(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tidebook.sources.store.FOLD_WRITES", 2)
    for n in range(5):
        table = store.table("t", "half", F.col("id") % 2)
        table.append(
            spark.range(10 * n, 10 * n + 4),
            spans=[ValueRanges("id", [(10 * n, 10 * n + 3)])],
        )
        table.fold(appends=2)
    with opened_paths() as opened, mock.patch.object(Folder, "names", None):
        assert rows(
            store.table("t").read(["1"], ValueRanges("id", [(4, 9), (41, 99)]))
        ) == [(41,), (43,)]
        assert len(opened) == 1
        assert store.read("t").count() == 20
        assert len(opened) == 1 + 2


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs://x/"}, sparkContext=context
            )
        )
        == "hdfs://x"
    )


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse_dir(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", "")
    with mock.patch.object(spark.sparkContext, "getCheckpointDir", lambda: None):
        assert get_shared_root(session).startswith(
            spark.conf.get("spark.sql.warehouse.dir")
        )
        assert materialize(session.range(3)).count() == 3


def test_lookups_round_trip_and_existing_files_override_rules(spark, tmp_path):
    rules = replace(RULES, industry_points={'Food, "fresh"': 7})
    (tmp_path / "generic_domains.csv").write_text("domain\nmail.example\n")
    assert lookups.apply_lookups(spark, str(tmp_path), rules) == replace(
        rules, generic_domains=("mail.example",)
    )
    assert "2024-11-28,Thanksgiving" in Path(tmp_path, "holidays.csv").read_text()


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("account_segment,segment_score\nSMB,\n", "empty cell"),
        ("account_segment,segment_score\na,1\nb,2\nc,3\n", "more than 2 rows"),
        ("segment_score,account_segment\n1,2\n", "segment_points.csv"),
    ],
)
def test_rejects_invalid_lookups(spark, tmp_path, monkeypatch, content, complaint):
    monkeypatch.setattr(lookups, "MAX_LOOKUP_ROWS", 2)
    (tmp_path / "segment_points.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        lookups.apply_lookups(spark, str(tmp_path), RULES, ["segment_points"])


def test_seeded_lookup_can_be_edited_in_place(spark, tmp_path):
    lookups.seed_lookups(spark, str(tmp_path), RULES)
    (tmp_path / "segment_points.csv").write_text(
        "account_segment,segment_score\nSMB,9\n"
    )
    assert lookups.apply_lookups(spark, str(tmp_path), RULES).segment_points == {
        "SMB": 9
    }
