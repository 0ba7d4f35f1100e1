"""Tests for CDC replication from a change log that arrives incrementally and out of order."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tests.change_log import (
    BIGINT,
    TEXT,
    THINGS_REPLICA,
    change,
    commit,
    relation_message,
)
from tests.helpers import (
    at,
    collect_by_key,
    make_df,
    opened_paths,
    make_page,
    make_pages_df,
    rows,
    stopping_before_commit,
)
from tidebook.connectors.bookkeeping import QUARANTINE_TABLE
from tidebook.replication.handover import bootstrap_replica, replicate_from_table
from tidebook.replication.replicas import (
    REPORT_TABLE,
    Publication,
    Replica,
    compact_replicas,
    profile_replicas,
    replicate,
    raise_on_replication_errors,
)
from tidebook.replication.values import to_spark_type


@pytest.fixture
def land(spark, store):
    """Return a function that adds a new run's pages, runs replication and returns the replica DataFrame."""
    pages = []

    def ingest_run(*messages, snapshot=(), replica=THINGS_REPLICA):
        run = len(pages) + 1
        pages.extend(
            [
                make_page("app_db", "changes", list(messages), run),
                make_page("app_db", "things_snapshot", [*snapshot], run),
            ]
        )
        raise_on_replication_errors(
            replicate(make_pages_df(spark, pages), store, Publication.of(replica))
        )
        return replica.read(store)

    return ingest_run


def test_changes_apply_only_after_commit_and_stale_updates_do_not_undo_deletes(
    land, store
):
    snapshot = [
        {"id": "1", "name": "old"},
        {"id": "1", "name": "start"},
        {"name": "no id"},
    ]
    uncommitted = [
        relation_message(1),
        change(30, 3, "D", 1, None),
        change(40, 4, "I", 9, "never committed"),
    ]
    assert rows(land(*uncommitted, snapshot=snapshot)) == [(1, "start", 0)]
    with stopping_before_commit("things"):
        land(commit(31, 3))
    assert rows(land(snapshot=[{"id": "5", "name": "too late"}])) == []
    assert THINGS_REPLICA.table(store).state["commit_lsn"] == 31
    stale = [
        change(20, 2, "U", 1, "stale"),
        change(21, 2, "U", 2, "unknown id"),
        commit(22, 2),
    ]
    assert rows(land(*stale, *uncommitted)) == [(2, "unknown id", 21)]
    assert rows(land(change(50, 5, "I", 1, None), commit(51, 5))) == [
        (1, None, 50),
        (2, "unknown id", 21),
    ]


def test_first_batch_recovers_from_failure_before_table_definitions_commit(land):
    with stopping_before_commit("table-definitions"):
        land(relation_message(1), change(2, 1, "I", 1, "kept"), commit(3, 1))
    assert rows(land()) == [(1, "kept", 2)]


def test_late_table_definition_corrects_already_applied_changes(land):
    assert rows(
        land(relation_message(1), change(10, 1, "I", 7, 8, 0.5), commit(11, 1))
    ) == [(7, "8", 10)]
    corrected_df = land(
        relation_message(5, name="things", label=TEXT, id=BIGINT, score=701)
    )
    assert rows(corrected_df, "id", "name", "label", "score") == [(8, None, "7", 0.5)]


def test_values_are_cast_by_type_and_invalid_changes_are_quarantined(land, store):
    column_types = {
        "id": BIGINT,
        "on": 16,
        "price": 1700,
        "day": 1082,
        "seen": 1184,
        "badge": 17,
    }
    replica_df = land(
        relation_message(1, **column_types),
        change(
            2,
            1,
            "I",
            1,
            "t",
            "19.99",
            "2025-05-06",
            "2025-05-01 11:30:00+02",
            "\\x00ff",
        ),
        change(3, 1, "I", 2, "yes", "1e30", "soon", "10:00", "\\xzz"),
        change(4, 1, "U", 1, ...),
        change(5, 1, "I", "not a number"),
        {"lsn": 6, "xid": 1, "op": "Y"},
        {"lsn": 7, "xid": 1, "op": "T", "relation_id": 1},
        commit(8, 1),
    )
    assert rows(replica_df, *column_types) == [
        (
            1,
            True,
            Decimal("19.99"),
            date(2025, 5, 6),
            at("2025-05-01T09:30"),
            b"\x00\xff",
        ),
        (2, None, None, None, None, None),
    ]
    assert rows(THINGS_REPLICA.rejects(store).read(), "reason") == [
        ("cell not sent",),
        ("null key",),
    ]
    assert rows(store.read(QUARANTINE_TABLE), "reason") == [("unknown operation",)]


def test_allowlist_excludes_unlisted_columns(land):
    messages = [relation_message(1), change(2, 1, "I", 2, "secret"), commit(3, 1)]
    replica_df = land(
        *messages,
        snapshot=[{"id": 1, "name": "secret"}],
        replica=replace(THINGS_REPLICA, allowed_columns=())
    )
    assert rows(replica_df) == [(1, 0), (2, 2)]


def test_insert_only_table_keeps_duplicate_ids_but_deduplicates_redelivered_messages(
    land,
):
    insert_only_replica = Replica("things", insert_only=True)
    first_batch = [
        relation_message(1),
        change(2, 1, "I", 1, "a"),
        change(3, 1, "D", 1, None),
        commit(4, 1),
    ]
    land(*first_batch, *first_batch, replica=insert_only_replica)
    replica_df = land(
        *first_batch,
        change(5, 2, "I", 1, "b"),
        commit(6, 2),
        replica=insert_only_replica
    )
    assert collect_by_key(replica_df, "lsn", "id", "name") == {2: (1, "a"), 5: (1, "b")}


def test_tables_in_log_are_replicated_or_reported_as_errors(spark, store):
    stock_change = partial(change, table="../stock")
    messages = [
        relation_message(
            1,
            "../stock",
            ("site", "part.no"),
            site=TEXT,
            **{"part.no": 23, "position": 1700}
        ),
        relation_message(2, "keyless"),
        relation_message(3, "_internal", ("id",)),
        *(
            stock_change(4, 1, "U", "a", 1, "2.50"),
            stock_change(5, 1, "I", "b", 1, None),
            stock_change(6, 1, "D", "a", 2, None),
        ),
        stock_change(7, 1, "I", "c", None, 1),
        commit(8, 1),
    ]
    snapshot = [
        {"site": "a", "part.no": str(number), "position": "1"} for number in (1, 2, 3)
    ]
    pages = [
        make_page("app_db", "changes", messages),
        make_page("app_db", "../stock_snapshot", snapshot),
    ]
    errors = replicate(make_pages_df(spark, pages), store)
    assert errors == {"keyless": "it has no key and is not declared insert-only"}
    assert collect_by_key(
        store.read(REPORT_TABLE), "table_name", "problem"
    ) == errors | {"../stock": None}

    pages.append(
        make_page(
            "app_db", "changes", [stock_change(9, 2, "U", "a", 3, 4), commit(10, 2)], 2
        )
    )
    assert replicate(
        make_pages_df(spark, pages), store, Publication(("../stock", "typo"))
    ).keys() == {"typo"}
    assert rows(Replica("../stock").read(store)) == [
        ("a", 1, Decimal("2.5"), 4),
        ("a", 3, 4, 9),
        ("b", 1, None, 5),
    ]
    assert rows(profile_replicas(store).drop("table_name")) == [
        ("part.no", True, 3, 3, 2, 5),
        ("position", False, 3, 2, 2, Decimal("6.5")),
        ("site", True, 3, 3, 2, None),
    ]


def test_source_columns_colliding_with_metadata_columns_are_renamed(spark, store):
    messages = [
        relation_message(
            1, key=("lsn",), lsn=BIGINT, op=TEXT, op_=TEXT, _is_deleted=16
        ),
        change(2, 1, "I", 7, "D", "underscored", "t"),
        commit(3, 1),
    ]
    pages = [
        make_page("app_db", "changes", messages),
        make_page("app_db", "things_snapshot", [{"lsn": 8, "op": "first"}]),
    ]
    assert replicate(make_pages_df(spark, pages), store) == {}
    pages.append(
        make_page(
            "app_db",
            "changes",
            [change(4, 2, "I", 9, None, None, "f"), commit(5, 2)],
            2,
        )
    )
    assert replicate(make_pages_df(spark, pages), store) == {}
    assert rows(
        Replica("things").read(store), "lsn_", "op_", "op__", "_is_deleted_", "lsn"
    ) == [
        (7, "D", "underscored", True, 2),
        (8, "first", None, None, 0),
        (9, None, None, False, 4),
    ]
    column_stats = collect_by_key(
        profile_replicas(store), "column_name", "is_key", "filled_rows"
    )
    assert column_stats == {
        "lsn": (True, 3),
        "op": (False, 2),
        "op_": (False, 1),
        "_is_deleted": (False, 2),
    }


def test_small_batch_rewrites_no_files_until_compaction(land, store):
    first_batch = [relation_message(1), change(2, 1, "U", 1, "first"), commit(3, 1)]
    land(*first_batch, snapshot=[{"id": n} for n in range(50)])
    original_files = set(THINGS_REPLICA.table(store).read().inputFiles())
    conflicting_change = change(2, 1, "U", 1, "a later copy")
    before_compaction = rows(
        land(
            conflicting_change,
            change(4, 2, "U", 2, "second"),
            change(5, 2, "D", 0, None),
            commit(6, 2),
        )
    )
    assert (len(before_compaction), before_compaction[:2]) == (
        49,
        [(1, "first", 2), (2, "second", 4)],
    )
    assert original_files < set(THINGS_REPLICA.table(store).read().inputFiles())
    assert THINGS_REPLICA.table(store).read(["false"]).count() == 2
    compact_replicas(store)
    assert (
        rows(THINGS_REPLICA.read(store)),
        THINGS_REPLICA.table(store).partitions(),
    ) == (before_compaction, ["true"])


def test_late_pages_of_loaded_run_are_applied(spark, store):
    pages = [
        make_page(
            "app_db", "changes", [relation_message(1), change(2, 1, "I", 1, "waiting")]
        ),
        make_page("app_db", "things_snapshot", [{"id": 7}]),
        make_page("app_db", "changes", [commit(3, 1)]),
        make_page("app_db", "things_snapshot", [{"id": 8}]),
    ]
    for page_count, expected_ids in ((2, [7]), (3, [1, 7]), (4, [1, 7, 8])):
        replicate(
            make_pages_df(spark, pages[:page_count]),
            store,
            Publication.of(THINGS_REPLICA),
        )
        assert rows(THINGS_REPLICA.read(store), "id") == list(zip(expected_ids))


def test_late_pages_are_applied_after_earlier_pages_are_purged(spark, store):
    initial_pages = [
        make_page("app_db", "changes", [relation_message(1)]),
        make_page("app_db", "changes", [change(2, 1, "I", 1, "waiting")]),
    ]
    initial_pages.append(make_page("app_db", "things_snapshot", [{"id": 7}]))
    late_pages = [
        make_page("app_db", "changes", [commit(3, 1)]),
        make_page("app_db", "things_snapshot", [{"id": 8}]),
    ]
    for pages_df in (
        make_pages_df(spark, initial_pages),
        make_pages_df(spark, late_pages, first_id=3),
    ):
        replicate(pages_df, store, Publication.of(THINGS_REPLICA))
    assert rows(THINGS_REPLICA.read(store), "id") == [(1,), (7,), (8,)]


def test_paths_opened_per_batch_do_not_grow_with_history(spark, store):
    def count_paths_opened_by_batch(n):
        """Replicate batch n, which commits the previous batch's transaction and opens two more (one never commits)."""
        lsn, xid = 10 * n, 10 * n
        messages = [
            relation_message(lsn),
            commit(lsn + 1, xid - 10),
            change(lsn + 2, xid, "I", n, "spans two batches"),
        ]
        messages.append(change(lsn + 3, xid + 1, "I", -n, "abandoned"))
        with opened_paths() as opened:
            replicate(
                make_pages_df(spark, [make_page("app_db", "changes", messages, n)], n),
                store,
                Publication.of(THINGS_REPLICA),
            )
        return len([table for table, _ in opened if table != "loaded-pages"])

    _, second_count, *later_counts = map(count_paths_opened_by_batch, range(1, 6))
    assert max(later_counts) <= second_count
    assert rows(THINGS_REPLICA.read(store), "id") == [(1,), (2,), (3,), (4,)]


def test_conflicting_message_rebuilds_only_affected_table(spark, store):
    relations = [
        relation_message(1, key=("id",)),
        relation_message(2, "others", ("id",)),
    ]
    changes = [
        change(3, 1, "I", 1, "later copy"),
        commit(4, 1),
        change(5, 2, "I", 1, "x", table="others"),
    ]
    replicate(
        make_pages_df(
            spark,
            [make_page("app_db", "changes", [*relations, *changes, commit(6, 2)], 2)],
            1,
        ),
        store,
    )
    original_files = set(Replica("others").table(store).read().inputFiles())
    assert (
        replicate(
            make_pages_df(
                spark,
                [make_page("app_db", "changes", [change(3, 1, "I", 2, "first copy")])],
            ),
            store,
        )
        == {}
    )
    assert rows(Replica("things").read(store)) == [(2, "first copy", 3)]
    assert original_files == set(Replica("others").table(store).read().inputFiles())


def test_bootstrap_plus_remaining_log_matches_full_replay(spark, store):
    columns = {"id": BIGINT, "label": TEXT, "visits": 23}
    first_batch = [
        relation_message(1, key=("id",), **columns),
        *(change(2 + n, 1, "I", n, "secret", n) for n in (1, 2, 3)),
        change(6, 2, "U", 1, "logged before the hand-over", 10),
        *(commit(7, 1), commit(8, 2)),
    ]
    second_batch = [
        relation_message(9, key=("id",), **columns, score=701),
        change(10, 3, "D", 2, None, None, None),
    ]
    second_batch += [change(11, 3, "U", 4, "unknown id", None, 0.5), commit(12, 3)]
    pages = make_pages_df(
        spark,
        [
            make_page("app_db", "changes", first_batch),
            make_page("app_db", "changes", second_batch, 2),
        ],
    )
    source_records = [
        {"id": n, "label": "secret", "visits": n} for n in (1, 2, 3, None)
    ]
    source_df = make_df(spark, "id bigint, label string, visits int", source_records)

    bootstrap_args = ("things", ["id"], 7, ["visits", "score"], {"visits": "long"})
    initial_df = replicate_from_table(
        source_df, pages.filter("page_id = 0"), store, *bootstrap_args
    )
    assert rows(initial_df) == [(1, 10, 6), (2, 2, None), (3, 3, None)]
    replica = bootstrap_replica(
        source_df.filter("raise_error('read twice') IS NULL"), store, *bootstrap_args
    )
    raise_on_replication_errors(replicate(pages, store))
    raise_on_replication_errors(replicate(pages, store.area("replayed")))
    compared_columns = ("id", "visits", "score")
    replayed_df = replica.read(store.area("replayed"))
    assert (
        rows(replica.read(store), *compared_columns)
        == rows(replayed_df, *compared_columns)
        == [(1, 10, None), (3, 3, None), (4, None, 0.5)]
    )
    assert dict(replica.read(store).dtypes) == {
        "id": "bigint",
        "visits": "bigint",
        "score": "double",
        "lsn": "bigint",
    }
    with pytest.raises(ValueError, match="lacks the key column uuid"):
        bootstrap_replica(source_df, store, "things", ["uuid"], 7)


def test_numeric_type_modifiers_map_to_spark_types():
    modifiers = (655366, -1, (100 << 16) + 4)
    assert [to_spark_type(1700, modifier) for modifier in modifiers] == [
        "decimal(10,2)",
        "decimal(38,9)",
        "string",
    ]
