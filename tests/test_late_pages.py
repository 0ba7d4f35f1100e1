"""Tests for pages that arrive after their run was loaded and its other pages purged. Malformed pages are synthetic."""

from datetime import timedelta

import pytest

from tests.helpers import (
    at,
    collect_by_key,
    opened_paths,
    make_page,
    make_pages_df,
    rows,
    run_time,
    stopping_before_commit,
)
from tidebook.connectors.bookkeeping import RunLog
from tidebook.connectors.support import (
    NON_EMPTY_LIST_LOAD,
    KEYLESS_LOAD,
    SUPPORT,
    keyless_items,
)
from tidebook.connectors.sync import Connector, TableLoad, WriteMode, Resource, sync

NEW_YEAR = at("2025-01-01")
LOADS_WITHOUT_CURSORS = {
    "merged": TableLoad(WriteMode.MERGE),
    "appended": TableLoad(WriteMode.APPEND),
    "logged": TableLoad(WriteMode.APPEND, keyless_items, keys=()),
    "replaced": TableLoad(WriteMode.REPLACE),
    "keyless": KEYLESS_LOAD,
}


def make_connector(loads):
    return Connector(
        "support", {name: Resource((load,)) for name, load in loads.items()}
    )


def make_timestamped_item(item_id, day, status="open"):
    time = NEW_YEAR + timedelta(days=day)
    return {
        "id": item_id,
        "status": status,
        "updated_at": time.isoformat(),
        "timestamp": int(time.timestamp()),
    }


def test_interrupted_late_sync_matches_full_sync_for_tables_without_cursor(
    spark, store
):
    on_time = [
        (1, [{"id": 1, "v": "a"}]),
        (2, [{"id": 1, "v": "b"}, {"id": 2, "v": "c"}]),
    ]
    late = [
        (1, [{"id": 2, "v": "d"}, {"id": 3, "v": "e"}]),
        (2, [{"id": 1, "v": "f", "extra": 1}]),
        (2, "<html>"),
    ]
    pages = make_pages_df(
        spark,
        [
            make_page("support", name, items, run)
            for run, items in on_time + late
            for name in LOADS_WITHOUT_CURSORS
        ],
    )
    is_late = pages.page_id >= len(on_time) * len(LOADS_WITHOUT_CURSORS)
    connector = make_connector(LOADS_WITHOUT_CURSORS)
    full_store = store.area("whole")
    incremental_store = store.area("pieced")
    sync(pages, connector, full_store)
    sync(pages.filter(~is_late), connector, incremental_store)
    with stopping_before_commit("run-log"):
        sync(pages.filter(is_late), connector, incremental_store)
    sync(pages.filter(is_late), connector, incremental_store)
    for name in (*LOADS_WITHOUT_CURSORS, "quarantined-pages", "run-log"):
        assert rows(
            incremental_store.read(name), *full_store.read(name).columns
        ) == rows(full_store.read(name)), name
    assert collect_by_key(incremental_store.read("appended"), "id", "v") == {
        "1": "a",
        "2": "d",
        "3": "e",
    }


def test_replace_mode_uses_latest_run_with_usable_data(spark, store):
    connector = make_connector(
        {
            "outdated": TableLoad(WriteMode.REPLACE),
            "broken": TableLoad(WriteMode.REPLACE),
            "empty": NON_EMPTY_LIST_LOAD,
        }
    )
    second_run = {"outdated": [{"id": "second"}], "broken": "<html>", "empty": []}
    pages = [make_page("support", name, [{"id": "first"}]) for name in second_run]
    pages += [
        make_page("support", name, items, 2) for name, items in second_run.items()
    ]
    sync(make_pages_df(spark, pages), connector, store)
    late_pages = [
        make_page("support", name, [{"id": "late"}], 1 if name == "outdated" else 2)
        for name in second_run
    ]
    sync(make_pages_df(spark, late_pages, first_id=10), connector, store)
    assert [rows(store.read(name), "id") for name in second_run] == [
        [("second",)],
        [("late",)],
        [("late",)],
    ]


@pytest.mark.parametrize("runs_per_commit", [None, 1])
def test_late_rows_are_filtered_by_starting_watermark_of_their_run(
    spark, store, runs_per_commit
):
    def sync_runs(runs, first_id):
        pages = [
            make_page("support", name, items, run)
            for run, items in runs
            for name in ("tickets", "ticket_events")
        ]
        sync(make_pages_df(spark, pages, first_id), SUPPORT, store, runs_per_commit)

    sync_runs(
        [
            (1, [make_timestamped_item("a", 10)]),
            (2, [make_timestamped_item("b", 20)]),
            (4, [make_timestamped_item("c", 30, "solved")]),
        ],
        0,
    )
    second_run_items = [
        make_timestamped_item("a", 5, "stale"),
        make_timestamped_item("at the mark", 10),
        make_timestamped_item("c", 15, "new"),
    ]
    # All pages of the third run arrive late.
    sync_runs(
        [
            (2, second_run_items),
            (
                3,
                [
                    make_timestamped_item("below the mark", 19),
                    make_timestamped_item("ahead", 40),
                ],
            ),
        ],
        10,
    )

    expected_statuses = dict.fromkeys(("a", "b", "at the mark", "ahead"), "open")
    assert collect_by_key(
        store.read("tickets"), "id", "status"
    ) == expected_statuses | {"c": "solved"}
    assert collect_by_key(
        store.read("ticket_events"), "id", "status"
    ) == expected_statuses | {"c": "new"}
    assert collect_by_key(store.read("tickets"), "id", "first_run_at")["c"] == run_time(
        2
    )
    assert store.table("tickets").time_in_state("cursor") == NEW_YEAR + timedelta(
        days=40
    )
    assert RunLog(store).marks["tickets"] == run_time(4)


def test_replay_updates_watermarks_used_to_filter_late_rows(spark, store):
    def make_events_page(run, *items):
        return make_page("support", "ticket_events", list(items), run)

    pages = [
        make_events_page(1, make_timestamped_item("a", 10)),
        make_events_page(2, make_timestamped_item("b", 30)),
        make_events_page(1, make_timestamped_item("replayed", 20)),
    ]
    sync(make_pages_df(spark, pages[:2]), SUPPORT, store)
    sync(make_pages_df(spark, pages), SUPPORT, store)
    sync(
        make_pages_df(
            spark,
            [
                make_events_page(
                    2,
                    make_timestamped_item("below", 15),
                    make_timestamped_item("above", 25),
                )
            ],
            first_id=3,
        ),
        SUPPORT,
        store,
    )
    assert rows(store.read("ticket_events"), "id") == [
        ("a",),
        ("above",),
        ("b",),
        ("replayed",),
    ]


def test_unpartitioned_merge_reads_only_files_with_matching_keys(spark, store):
    table = store.table("log", indexed_keys=["id"])
    for start in (0, 10, 20):
        table.append(spark.range(start, start + 10).selectExpr("id", "'old' AS v"))
    with opened_paths() as opened:
        table.merge(spark.range(15, 36, 20).selectExpr("id", "'new' AS v"), ["id"])
    assert {path.split("-")[1] for _, path in opened} == {"2", "4"}
    assert collect_by_key(table.read(), "id", "v") == dict.fromkeys(
        range(30), "old"
    ) | {15: "new", 35: "new"}
    table.append_new(spark.range(14, 37).selectExpr("id", "'again' AS v"), ["id"])
    assert rows(table.read(), "id") == [(n,) for n in range(37)]
