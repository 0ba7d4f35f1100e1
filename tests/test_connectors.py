"""Tests for connector loads: cursors, merges, quarantine and restarts. The malformed pages are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    NOW,
    at,
    collect_by_key,
    opened_paths,
    make_page,
    make_pages_df,
    rows,
    run_time,
    stopping_before_commit,
)
from tidebook import Extract
from tidebook.connectors import crm, runner, ticket_fields
from tidebook.connectors.billing import billing_connector
from tidebook.connectors.bookkeeping import QUARANTINE_TABLE, RunLog
from tidebook.connectors.evolution import profile_columns, load_with_schema_evolution
from tidebook.connectors.support import KEYLESS_RESOURCES, SUPPORT, VOICE_AND_LISTS
from tidebook.connectors.sync import (
    Connector,
    TableLoad,
    WriteMode,
    Resource,
    union_stored_resources,
    sync,
)
from tidebook.connectors.telemetry import TELEMETRY
from tidebook.operators.fields import (
    MAX_COLUMNS,
    OTHER_FIELDS_COLUMN,
    FieldColumnMapping,
    column_name,
)
from tidebook.operators.series import collect_distinct_timestamps

JANUARY_EPOCH_SECONDS = int(at("2025-01-01").timestamp())


def company(company_id, **properties):
    return {"id": company_id, "properties": properties}


def test_incremental_sync_with_restart_matches_batch_sync(spark, odd_dir, store):
    pages = Extract(spark, odd_dir).pages()
    pages = pages.filter(
        F.col("run_at") <= collect_distinct_timestamps(pages, "run_at")[2]
    )
    batch_store = store.area("at_once")
    incremental_store = store.area("stepwise")
    sync(pages, SUPPORT, batch_store)
    with stopping_before_commit("ticket_events", after=1):
        sync(pages, SUPPORT, incremental_store, runs_per_commit=1)
    sync(pages, SUPPORT, incremental_store, runs_per_commit=1)

    columns = dict.fromkeys(
        ("id", "status", "assignee_id", "tags", "cursor_at", "run_at", "first_run_at"),
        "string",
    )
    assert rows(union_stored_resources(SUPPORT, incremental_store, columns)) == rows(
        union_stored_resources(SUPPORT, batch_store, columns)
    )
    assert rows(incremental_store.read(QUARANTINE_TABLE)) == rows(
        batch_store.read(QUARANTINE_TABLE)
    )
    assert rows(RunLog(incremental_store).read()) == rows(RunLog(batch_store).read())
    assert (
        incremental_store.table("chats").state["cursor"]
        == batch_store.table("chats").state["cursor"]
    )

    version = incremental_store.table("tickets").version
    sync(pages, SUPPORT, incremental_store)
    assert incremental_store.table("tickets").version == version


def test_crm_upsert_replaces_whole_row_and_handles_archive_and_restore(spark, store):
    pages = [
        make_page(
            "crm",
            "companies",
            [
                company(1, name="A", city="Oslo"),
                company(2, name="B"),
                company(3, name="C"),
            ],
        ),
        make_page(
            "crm",
            "companies",
            [company("2", name="B"), company(1, name="A")],
            2,
            archived=True,
        ),
        make_page("crm", "companies", "<html>", 2),
        make_page(
            "crm",
            "companies",
            [company(1, name="A2", Name="upper"), {"properties": {"id": 4}}],
            3,
        ),
    ]
    sync(make_pages_df(spark, pages), crm.CRM_OBJECTS, store, runs_per_commit=2)
    capitalized_column = column_name(("Name",), [])
    assert rows(
        store.read("companies"),
        "id",
        "name",
        capitalized_column,
        "city",
        "is_deleted",
        "first_run_at",
        "run_at",
    ) == [
        ("1", "A2", "upper", None, False, run_time(1), run_time(3)),
        ("2", "B", None, None, True, run_time(1), run_time(2)),
        ("3", "C", None, None, False, run_time(1), run_time(1)),
    ]
    assert rows(store.read(QUARANTINE_TABLE), "reason", "content") == [
        ("item without id", '{"properties":{"id":4}}'),
        ("not one JSON object", "<html>"),
    ]


def test_table_added_to_connector_is_backfilled(spark, store):
    stage_entry_dates = {
        "hs_v2_date_entered_won": "2025-01-01T00:00:00Z",
        "hs_v2_date_entered_odd stage": "soon",
    }
    pages = [
        make_page("crm", "deals", [company(1, **stage_entry_dates)]),
        make_page("crm", "deals", [company(1, hs_v2_date_entered_won=None)], 2),
    ]
    for connector in (crm.CRM_OBJECTS, crm.CRM):
        sync(make_pages_df(spark, pages), connector, store)
    assert rows(store.read("deal_stage_timing"), "stage", "entered_at") == [
        ("odd stage", None),
        ("won", at("2025-01-01")),
    ]


def test_billing_appends_from_inclusive_cursor_and_replaces_other_resources(
    spark, store
):
    def make_event(event_id, offset_seconds, status="first"):
        return {
            "id": event_id,
            "created": JANUARY_EPOCH_SECONDS + offset_seconds,
            "status": status,
            "data": {"object": {"id": "ch"}},
        }

    pages = [
        make_page(
            "billing",
            "Event",
            [
                make_event("a", 10),
                make_event("ancient", -(10**9)),
                make_event("future", 10**9),
            ],
        ),
        make_page(
            "billing",
            "Event",
            [
                make_event("a", 10, "again"),
                make_event("tied", 10),
                make_event("straggler", 9),
            ],
            2,
        ),
        make_page("billing", "Price", [make_event("old", 0)]),
        make_page(
            "billing", "Price", [make_event("new", 0), make_event("new", 0, "last")], 2
        ),
        make_page("billing", "Price", None, 3),
        make_page("billing", "Coupon", [make_event("withdrawn", 0)]),
        make_page("billing", "Coupon", [], 2),
    ]
    sync(make_pages_df(spark, pages), billing_connector(NOW), store, runs_per_commit=1)
    assert rows(store.read("Event"), "id", "status", "data__object__id") == [
        ("a", "first", "ch"),
        ("tied", "first", "ch"),
    ]
    assert store.table("Event").time_in_state("cursor") == at("2025-01-01T00:00:10")
    assert rows(store.read("Price"), "id", "status") == [("new", "last")]
    assert store.read("Coupon").count() == 0


def test_tickets_store_lists_as_json_and_drop_duplicate_fields_column(spark, store):
    fields = [{"id": 1, "value": None}]
    ticket = {
        "id": 7,
        "tags": ["a"],
        "custom_fields": fields,
        "fields": fields,
        "updated_at": "2025-01-01T00:00:00Z",
    }
    sync(
        make_pages_df(
            spark, [make_page("support", "tickets", [ticket | {"due_at": ""}])]
        ),
        SUPPORT,
        store,
    )
    tickets_df = store.read("tickets")
    assert "fields" not in tickets_df.columns
    assert rows(tickets_df, "tags", "custom_fields", "updated_at", "due_at") == [
        ('["a"]', '[{"id":1,"value":null}]', at("2025-01-01"), None)
    ]


def test_resource_name_cannot_cause_path_traversal(spark, store, tmp_path):
    sync(
        make_pages_df(
            spark,
            [
                make_page("support", "../x", [{"id": 1}]),
                make_page("support", "run-log", [{"id": 2}]),
            ],
        ),
        SUPPORT,
        store,
    )
    assert rows(union_stored_resources(SUPPORT, store, {"id": "string"})) == [
        ("../x", "1"),
        ("run-log", "2"),
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["a store"]


def test_telemetry_maps_columns_per_page_and_uses_exclusive_cursor(spark, store):
    def make_export_page(columns, results, run):
        return make_page(
            "telemetry",
            "events",
            json.dumps({"columns": columns, "results": results}),
            run,
        )

    noon = "2025-01-01T12:00:00Z"
    later = "2025-01-01T12:00:01Z"
    pages = [
        make_export_page(
            ["uuid", "timestamp", "event"],
            [["a", noon, ""], [None, "2026-01-01T00:00:00Z", "x"], ["b", "?", "x"]],
            1,
        ),
        make_export_page(
            ["timestamp", "uuid"], [[noon, "tied"], [later, "c"], [later, "a"]], 2
        ),
    ]
    sync(make_pages_df(spark, pages), TELEMETRY, store)
    assert rows(store.read("events"), "uuid", "event_name", "run_at") == [
        ("a", "", run_time(1)),
        ("c", None, run_time(2)),
    ]


def test_web_events_are_partitioned_by_event_type(spark, store):
    event_types = ["seen", "a b", "a/b", "été", None, "seen"]
    events = [
        {"id": n, "eventType": event_type, "occurredAt": "2025-01-01T00:00:00Z"}
        for n, event_type in enumerate(event_types)
    ]
    retyped_events = [events[0] | {"eventType": "other"}]
    pages = make_pages_df(
        spark,
        [
            make_page("crm", "web_events", events),
            make_page("crm", "web_events", retyped_events, 2),
        ],
    )
    sync(pages, crm.CRM, store, runs_per_commit=1)
    table = store.table("web_events")
    assert collect_by_key(table.read(), "id", "route") == {
        str(n): f"contact_events_{event_type}"
        for n, event_type in enumerate(event_types)
    }
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 5


def test_properties_are_cast_to_catalog_types(spark):
    catalog = [
        {"name": n, "type": t}
        for n, t in [
            ("seats", "string"),
            ("seats", "number"),
            ("hs_x", "bool"),
            ("vip", "bool"),
        ]
    ]
    deals = [
        company(1, seats="2.5", vip="TRUE", hs_x="true"),
        company(2, seats="n/a", vip="yes"),
    ]
    pages = make_pages_df(
        spark,
        [
            make_page("crm", "deal_properties", catalog),
            make_page("crm", "deals", deals),
        ],
    )
    items = crm.crm_items(pages, "deals")
    types = crm.property_catalog(pages)
    assert rows(crm.extract_typed_properties(items, types, wanted=[])) == [
        ("1", 2.5, True),
        ("2", None, None),
    ]
    assert crm.extract_typed_properties(
        items, types, wanted=["hs_x"], include_custom=False
    ).columns == ["id", "hs_x"]
    with pytest.raises(ValueError, match="no amount"):
        crm.extract_typed_properties(items, types, wanted=["amount"])


def test_custom_fields_use_first_seen_names(spark):
    def make_field(field_id, title, *options):
        return {
            "id": field_id,
            "title": title,
            "custom_field_options": [{"value": v, "name": n} for v, n in options],
        }

    values = ["a", "zzz", ["b", "zzz"], [], False, 0, "0", "", None]
    tickets = [
        {"id": n, "custom_fields": [{"id": 1, "value": value}]}
        for n, value in enumerate(values)
    ]
    tickets += [
        {
            "id": "more",
            "custom_fields": [{"id": "2", "value": 2.0}, {"id": 9, "value": "a"}],
        },
        {"id": "none"},
    ]
    pages = [
        make_page(
            "support",
            "ticket_fields",
            [make_field(1, "Area", ("a", "Draft"), ("a", "A")), make_field(2, "area")],
        ),
        make_page(
            "support",
            "ticket_fields",
            [make_field(1, "Renamed", ("a", "New A"), ("b", "B"))],
            2,
        ),
        make_page("support", "tickets", tickets),
    ]
    labels = ticket_fields.field_labels(make_pages_df(spark, pages))
    assert rows(labels) == [
        ("1", "a", "Area", "A"),
        ("1", "b", "Area", "B"),
        ("2", None, "area", None),
    ]
    pivoted_df = ticket_fields.pivot_entries(
        ticket_fields.field_entries(make_pages_df(spark, pages), labels), labels
    )
    actual = collect_by_key(pivoted_df, "ticket_id", "Area", "area_", "custom_fields")
    assert [actual[str(n)][0] for n in range(len(values))] == [
        "A",
        None,
        "B|zzz",
        "",
        "false",
        "0",
        None,
        "",
        None,
    ]
    unknown_entry = {
        "entry_position": 1,
        "ticket_id": "more",
        "field_id": "9",
        "field_value": "a",
    }
    assert (actual["more"], actual["none"]) == (
        (None, "2.0", [unknown_entry]),
        (None, None, []),
    )
    capped_df = ticket_fields.pivot_entries(
        ticket_fields.field_entries(make_pages_df(spark, pages), labels), labels, 1
    )
    assert rows(
        capped_df.filter("ticket_id = 'more'"), "custom_fields.field_value"
    ) == [(["2.0", "a"],)]


def test_readded_column_is_null_for_existing_rows(spark, store):
    runs = [
        [company(1, a="x", b="y")],
        [company(2, a="z", c=None)],
        [company(3, a="w", b="back")],
    ]
    pages = [
        make_page("crm", "companies", items, run) for run, items in enumerate(runs, 1)
    ]
    for landed_pages in (pages[:2], pages):
        tables = load_with_schema_evolution(
            make_pages_df(spark, landed_pages), "companies", store
        )
    assert rows(tables["add"].read()) == [
        ("1", "x", "y", None),
        ("2", "z", None, None),
        ("3", "w", "back", None),
    ]
    assert rows(tables["sync"].read()) == [
        ("1", "x", None),
        ("2", "z", None),
        ("3", "w", "back"),
    ]


def test_late_page_restores_column_dropped_by_incomplete_run(spark, store):
    arrivals = [
        (1, company(1, a="x", b="y")),
        (2, company(2, a="z")),
        (2, company(3, b="late")),
    ]
    pages = [make_page("crm", "companies", [item], run) for run, item in arrivals]
    assert load_with_schema_evolution(
        make_pages_df(spark, pages[:2]), "companies", store
    )["sync"].schema.names == ["id", "a"]
    for table in load_with_schema_evolution(
        make_pages_df(spark, pages), "companies", store
    ).values():
        assert rows(table.read()) == [
            ("1", "x", "y"),
            ("2", "z", None),
            ("3", None, "late"),
        ]


def test_connector_failure_does_not_block_other_connectors(spark, store, monkeypatch):
    monkeypatch.setattr(
        runner,
        "SUPPORT",
        replace(
            SUPPORT, other=Resource((TableLoad(WriteMode.REPLACE, keys=("absent",)),))
        ),
    )
    pages = make_pages_df(
        spark,
        [
            make_page("support", "groups", [{"id": 1}]),
            make_page("crm", "owners", [{"id": 1}]),
        ],
    )
    outcomes = runner.run_connectors(pages, store, NOW, ["support", "crm"])
    assert [(outcome.connector, outcome.succeeded) for outcome in outcomes] == [
        ("support", False),
        ("crm", True),
    ]
    assert collect_by_key(
        store.read(runner.OUTCOMES_TABLE), "connector", "succeeded"
    ) == {"support": False, "crm": True}
    assert store.area("crm").read("owners").count() == 1
    with pytest.raises(ValueError, match="unknown connector fax"):
        runner.run_connectors(pages, store, NOW, ["fax"])


@pytest.mark.parametrize(
    ("connector", "resource", "field"),
    [
        (crm.CRM_OBJECTS, "companies", "name"),
        (billing_connector(NOW), "Event", "status"),
        (SUPPORT, "tickets", "status"),
        (TELEMETRY, "persons", "name"),
    ],
)
def test_field_case_collision_preserves_values_for_any_commit_size(
    spark, store, connector, resource, field
):
    timestamps = {
        "created": JANUARY_EPOCH_SECONDS,
        "updated_at": "2025-01-01T00:00:00Z",
    }
    runs = [
        [{"id": 1, field.title(): "stray"}],
        [{"id": 2, field: "b", field.title(): "B"}, {"id": 3, field: "c"}],
    ]
    pages = [
        make_page(connector.name, resource, [item | timestamps for item in run], n)
        for n, run in enumerate(runs, 1)
    ]
    batch_store = store.area("at_once")
    incremental_store = store.area("stepwise")
    sync(make_pages_df(spark, pages), connector, batch_store)
    sync(make_pages_df(spark, pages), connector, incremental_store, runs_per_commit=1)
    stored_df = union_stored_resources(
        connector, batch_store, {"id": "string", field: "string"}
    )
    assert collect_by_key(stored_df, "id", field) == {"1": None, "2": "b", "3": "c"}
    assert sorted(incremental_store.read(resource).dtypes) == sorted(
        batch_store.read(resource).dtypes
    )
    assert rows(
        incremental_store.read(resource), *batch_store.read(resource).columns
    ) == rows(batch_store.read(resource))


def test_free_form_metadata_is_stored_in_one_json_column(spark, store):
    events = [
        {
            "id": n,
            "created": JANUARY_EPOCH_SECONDS,
            "data": {"object": {"metadata": {f"k{n}": n}}},
        }
        for n in range(5001)
    ]
    sync(
        make_pages_df(spark, [make_page("billing", "Event", events)]),
        billing_connector(NOW),
        store,
    )
    metadata_by_id = collect_by_key(store.read("Event"), "id", "data__object__metadata")
    assert (len(metadata_by_id), metadata_by_id["7"]) == (len(events), '{"k7":7}')


def test_late_page_is_replayed_in_run_order(spark, store):
    def make_event_page(event_id, offset_seconds, run):
        return make_page(
            "billing",
            "Event",
            [{"id": event_id, "created": JANUARY_EPOCH_SECONDS + offset_seconds}],
            run,
        )

    pages = [
        make_event_page("first", 1, 1),
        make_event_page("overtaken", 5, 2),
        make_event_page("late", 9, 1),
    ]
    connector = billing_connector(NOW)
    sync(make_pages_df(spark, pages[:2]), connector, store)
    sync(make_pages_df(spark, pages), connector, store)
    assert rows(store.read("Event"), "id") == [("first",), ("late",)]
    assert collect_by_key(RunLog(store).read(), "run_at", "pages") == {
        run_time(1): 2,
        run_time(2): 1,
    }


def test_backfill_recovers_late_events_in_requested_range(spark, store):
    def make_event_page(event_id, day, run):
        return make_page(
            "billing",
            "Event",
            [{"id": event_id, "created": int(at(day).timestamp())}],
            run,
        )

    events = [
        ("old", "2020-01-01", 1),
        ("at the end", "2021-01-01", 1),
        ("b", "2020-06-01", 2),
        ("a", "2020-03-01", 3),
    ]
    pages = make_pages_df(spark, [make_event_page(*event) for event in events])
    plan = runner.LoadPlan(at("2020-01-01"), at("2021-01-01"))
    runner.run_connectors(pages, store, NOW, ["billing"], plan)
    backfilled_df = runner.backfill_range(pages, store, plan, ["billing"])
    assert rows(backfilled_df, "id") == [("a",), ("b",), ("old",)]
    assert rows(runner.backfill_range(pages, store, plan, ["billing"])) == rows(
        backfilled_df
    )
    assert rows(store.area("billing").read("Event"), "id") == [("b",), ("old",)]


def test_declared_list_keys_and_single_item_pages(spark, store):
    labels = {
        "object_type": "contact",
        "name": "status",
        "options": [{"value": "NEW", "label": "New"}],
    }
    history = [
        {
            "id": 1,
            "propertiesWithHistory": {"status": [{"value": "NEW"}, {"value": "new"}]},
        }
    ]
    pages = make_pages_df(
        spark,
        [
            make_page("support", "job_status", '{"job_statuses": [{"id": 1}]}'),
            make_page("support", "job_status", [{"id": "under the wrong key"}]),
            make_page("crm", "property_labels", json.dumps(labels)),
            make_page("crm", "property_labels", "[]"),
            *(make_page("crm", "contact_changes", history, run) for run in (1, 2)),
            make_page("crm", "company_changes", history),
        ],
    )
    sync(pages, SUPPORT.extended(VOICE_AND_LISTS.resources), store.area("support"))
    assert rows(store.area("support").read("job_status"), "id") == [("1",)]
    assert rows(store.area("support").read(QUARANTINE_TABLE), "reason") == [
        ("no item list",)
    ]
    sync(pages, crm.build_history_connector(["contact"]), store, runs_per_commit=1)
    actual = rows(
        crm.labelled_history(store),
        "object_type",
        "new_value",
        "times_fetched",
        "value_label",
    )
    assert actual == [("contact", "NEW", 2, "New"), ("contact", "new", 2, None)]
    assert rows(store.read(QUARANTINE_TABLE), "content") == [("[]",)]


def test_schema_includes_properties_only_in_superseded_items(spark, store):
    runs = [
        [company(1, a="x", b="y")],
        [company(2, a="old", b="old", c="old"), company(2, a="z")],
    ]
    pages = make_pages_df(
        spark,
        [
            make_page("crm", "companies", items, run)
            for run, items in enumerate(runs, 1)
        ],
    )
    for table in load_with_schema_evolution(pages, "companies", store).values():
        assert rows(table.read(), "id", "a", "b", "c") == [
            ("1", "x", "y", None),
            ("2", "z", None, None),
        ]


def test_custom_fields_preserve_number_formatting(spark):
    raw_values = [
        "12345678.9",
        "0.0005",
        "19.90",
        "-1E+3",
        '[1.50, "a\\"1.0,", 2]',
        '{"n": 1.50}',
        '"2.50"',
    ]
    entries = [f'{{"id": 9, "value": {value}}}' for value in raw_values]
    entries += [f'{{"id": 1, "value": {value} }}' for value in ("1.50", "1.5", "0.00")]
    fields = [
        {
            "id": 1,
            "title": "Size",
            "custom_field_options": [{"value": "1.50", "name": "Large"}],
        }
    ]
    body = '{"tickets": [{"id": 1, "custom_fields": [' + ", ".join(entries) + "]}]}"
    pages = make_pages_df(
        spark,
        [
            make_page("support", "tickets", body),
            make_page("support", "ticket_fields", fields),
        ],
    )
    resolved_df = ticket_fields.field_entries(pages, ticket_fields.field_labels(pages))
    actual = collect_by_key(resolved_df, "entry_position", "field_value")
    assert list(actual.values()) == [
        *raw_values[:4],
        '1.50|a"1.0,|2',
        '{"n":1.50}',
        "2.50",
        "Large",
        None,
        "0.00",
    ]


def test_assumed_property_type_is_logged_and_catalog_takes_precedence(spark, caplog):
    items = crm.crm_items(
        make_pages_df(
            spark, [make_page("crm", "deals", [company(1, seats="2", vip="true")])]
        ),
        "deals",
    )
    typed_df = crm.extract_typed_properties(
        items, {"seats": "string"}, [], assumed_types={"seats": "number", "vip": "bool"}
    )
    assert rows(typed_df) == [("1", "2", True)]
    assert caplog.messages == ["the property catalog has no vip; reading it as bool"]


def test_late_page_for_purged_run_is_loaded_and_logged(spark, store, caplog):
    def make_crm_pages(item_id, run=1):
        event = {"id": item_id, "occurredAt": f"2025-01-0{run}T00:00:00Z"}
        return [
            make_page("crm", "companies", [company(item_id)], run),
            make_page("crm", "web_events", [event], run),
        ]

    sync(
        make_pages_df(spark, make_crm_pages("a") + make_crm_pages("b")), crm.CRM, store
    )
    pages_after_purge = make_pages_df(
        spark, make_crm_pages("late") + make_crm_pages("next", 2), first_id=4
    )
    for _ in range(2):
        sync(pages_after_purge, crm.CRM, store)
    assert caplog.text.count("late pages of web_events without a replay") == 1
    assert rows(store.read("companies"), "id") == [("a",), ("b",), ("late",), ("next",)]
    assert rows(store.read("web_events"), "id") == [
        ("a",),
        ("b",),
        ("late",),
        ("next",),
    ]
    assert rows(RunLog(store).read().filter("resource = 'companies'"), "pages") == [
        (1,),
        (3,),
    ]


def test_page_arriving_between_failure_and_restart_is_loaded(spark, store):
    pages = [make_page("crm", "owners", [{"id": owner_id}]) for owner_id in "ab"]
    with stopping_before_commit("run-log"):
        sync(make_pages_df(spark, pages[:1]), crm.CRM_OBJECTS, store)
    sync(make_pages_df(spark, pages), crm.CRM_OBJECTS, store)
    assert rows(store.read("owners"), "id") == [("a",), ("b",)]
    assert rows(RunLog(store).read(), "pages") == [(2,)]


def test_properties_beyond_column_limit_round_trip(spark, store):
    first_props = {f"p{n}": str(n) for n in range(5001)} | {
        "P1": "upper",
        "z.`q` ~/": "odd",
        "": "nameless",
    }
    second_props = {
        "p0": "again",
        "p999": "again",
        "brand new": "x",
        "zone": "eu",
        "unset": None,
    }
    pages = [
        make_page("crm", "contacts", [company(1, **first_props)]),
        make_page("crm", "contacts", [company(2, **second_props)], 2),
    ]
    sync(make_pages_df(spark, pages), crm.CRM_OBJECTS, store, runs_per_commit=1)
    expected = [
        (key, *pair)
        for key, props in (("1", first_props), ("2", second_props))
        for pair in props.items()
        if pair[1]
    ]
    assert rows(crm.read_stored_properties(store, "contacts").drop("run_at")) == sorted(
        expected
    )
    assert len(store.table("contacts").state["columns"]) == MAX_COLUMNS
    for name in ("P1", "p999", "never sent"):
        property_df = crm.read_stored_property(store, "contacts", name)
        assert collect_by_key(property_df, "id", "value") == {
            "1": first_props.get(name),
            "2": second_props.get(name),
        }
    assert rows(
        union_stored_resources(crm.CRM_OBJECTS, store, {"zone": "string"}), "zone"
    ) == [(None,), ("eu",)]


def test_nested_overflow_field_paths_do_not_collide(spark, store):
    load = TableLoad(
        WriteMode.REPLACE,
        fields=FieldColumnMapping(depth=2, omit=("id",), max_columns=1),
    )
    items = [
        {"id": 1, "size": 1, "a": {"b": 2, "c": {"d": 3}}, "a/b": 4},
        {"id": 2, "size": 5},
    ]
    sync(
        make_pages_df(spark, [make_page("billing", "Price", items)]),
        Connector("billing", {}, Resource((load,))),
        store,
    )
    assert collect_by_key(store.read("Price"), "size", OTHER_FIELDS_COLUMN) == {
        1: [("a/b", "2"), ("a/c", '{"d":3}'), ("a~1b", "4")],
        5: [],
    }


def test_schema_evolution_applies_to_overflow_properties(spark, store):
    runs = [[company(1, a="x", b="y", c="z")], [company(2, a="x", c=None)]]
    pages = make_pages_df(
        spark,
        [
            make_page("crm", "companies", items, run)
            for run, items in enumerate(runs, 1)
        ],
    )
    tables = load_with_schema_evolution(
        pages,
        "companies",
        store,
        properties=FieldColumnMapping(as_text=True, max_columns=1),
    )
    assert rows(profile_columns(tables["add"])) == [
        ("a", 2, 2, 1),
        ("b", 2, 1, 1),
        ("c", 2, 1, 1),
    ]
    assert rows(profile_columns(tables["sync"])) == [("a", 2, 2, 1), ("c", 2, 1, 1)]


def test_small_upsert_reads_and_rewrites_only_affected_partitions(spark, store):
    runs = [
        [{"id": n, "name": "old"} for n in range(400)],
        [{"id": n, "name": "new"} for n in (7, 8, 400)],
    ]
    pages = [
        make_page("telemetry", "persons", items, run)
        for run, items in enumerate(runs, 1)
    ]
    sync(make_pages_df(spark, pages[:1]), TELEMETRY, store)
    files_before = set(store.read("persons").inputFiles())
    with opened_paths() as opened:
        sync(make_pages_df(spark, pages), TELEMETRY, store)
    read_paths = [path for table, path in opened if table == "persons"]
    assert (
        len(files_before) == 16
        and len(files_before - set(store.read("persons").inputFiles()))
        == len(read_paths)
        <= 3
    )
    assert all("/key_hash" in path for path in read_paths)
    assert rows(store.read("persons").groupBy("name", "first_run_at").count()) == [
        ("new", run_time(1), 2),
        ("new", run_time(2), 1),
        ("old", run_time(1), 398),
    ]


def test_sync_handles_single_objects_keyless_items_and_empty_runs(spark, store):
    pages = [
        make_page("support", "settings", '{"settings": {"name": "voice"}}'),
        make_page("support", "settings", '{"settings": 7}', 2),
        make_page("support", "tags", [{"name": "vip"}, {"name": "vip"}]),
        make_page("support", "agents_activity", [{"name": "left"}]),
        make_page("support", "agents_activity", [], 2),
        make_page(
            "support", "job_status", '{"job_statuses": [{"id": 1, "name": "kept"}]}'
        ),
        make_page("support", "job_status", '{"job_statuses": []}', 2),
        make_page("support", "job_status", '{"job_statuses": {"id": 2}}', 2),
    ]
    connector = KEYLESS_RESOURCES.extended(VOICE_AND_LISTS.resources)
    sync(make_pages_df(spark, pages), connector, store)
    actual = rows(union_stored_resources(connector, store, {"name": "string"}))
    assert actual == [
        ("job_status", "kept"),
        ("settings", "voice"),
        ("tags", "vip"),
        ("tags", "vip"),
    ]
    assert rows(store.read(QUARANTINE_TABLE), "page_id") == [(1,), (7,)]
