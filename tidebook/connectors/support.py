"""Support connector: incremental loads of tickets, chats, ticket events and calls; full refresh of list resources."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.connectors.sync import (
    Connector,
    TableLoad,
    WriteMode,
    Resource,
    item_rows,
)
from tidebook.functions import payload
from tidebook.operators.cursors import Cursor
from tidebook.operators.fields import FieldColumnMapping
from tidebook.sources.pages import ARRIVAL_ORDER

TICKET_DATES = ("created_at", "updated_at", "due_at")
CURSOR = Cursor("cursor_at", datetime(2000, 1, 1, tzinfo=UTC))
# A ticket's `fields` is omitted because it duplicates `custom_fields`.
TICKET_FIELDS = FieldColumnMapping(omit=("id", "fields", *TICKET_DATES))


def tickets(items: DataFrame) -> DataFrame:
    """Parse each ticket's three timestamps, treating blanks as null. Tags and custom fields remain JSON."""
    item = F.col("item")
    timestamps = {name: payload.extract_timestamp(item, name) for name in TICKET_DATES}
    return item_rows(
        items, cursor_at=timestamps["updated_at"], **timestamps, fields=item
    )


def ticket_events(items: DataFrame) -> DataFrame:
    """Return ticket events with the cursor parsed from epoch seconds."""
    return item_rows(
        items,
        cursor_at=payload.extract_epoch_timestamp(F.col("item"), "timestamp"),
        fields=F.col("item"),
    )


def chats(items: DataFrame) -> DataFrame:
    """Return chats with the cursor taken from `update_timestamp`, falling back to `updated_timestamp`."""
    item = F.col("item")
    updated_at = F.coalesce(
        payload.extract_timestamp(item, "update_timestamp"),
        payload.extract_timestamp(item, "updated_timestamp"),
    )
    return item_rows(items, cursor_at=updated_at, fields=item)


def voice_records(items: DataFrame) -> DataFrame:
    """Return calls or call legs with `updated_at` parsed."""
    updated_at = payload.extract_timestamp(F.col("item"), "updated_at")
    return item_rows(
        items, cursor_at=updated_at, updated_at=updated_at, fields=F.col("item")
    )


def keyless_items(items: DataFrame) -> DataFrame:
    """Select all fields and the arrival order columns for a resource that has no id."""
    return items.select(F.col("item").alias("fields"), *ARRIVAL_ORDER)


NON_EMPTY_LIST_LOAD = TableLoad(WriteMode.REPLACE, needs_items=True)
KEYLESS_LOAD = TableLoad(
    WriteMode.REPLACE, keyless_items, keys=(), fields=FieldColumnMapping()
)
VOICE_LOAD = TableLoad(
    WriteMode.MERGE,
    voice_records,
    cursor=CURSOR,
    fields=FieldColumnMapping(omit=("id", "updated_at")),
)

SUPPORT = Connector(
    "support",
    {
        "tickets": Resource(
            (TableLoad(WriteMode.MERGE, tickets, cursor=CURSOR, fields=TICKET_FIELDS),)
        ),
        "ticket_events": Resource(
            (TableLoad(WriteMode.APPEND, ticket_events, cursor=CURSOR),)
        ),
        "chats": Resource((TableLoad(WriteMode.MERGE, chats, cursor=CURSOR),)),
    },
    other=Resource((TableLoad(WriteMode.REPLACE),)),
)

# Resources whose items are nested under a key that differs from the resource name.
VOICE_AND_LISTS = Connector(
    "support",
    {
        "calls_incremental": Resource((VOICE_LOAD,), list_key="calls"),
        "legs_incremental": Resource((VOICE_LOAD,), list_key="legs"),
        "custom_agent_roles": Resource((NON_EMPTY_LIST_LOAD,), list_key="custom_roles"),
        "dynamic_content": Resource((NON_EMPTY_LIST_LOAD,), list_key="items"),
        "job_status": Resource((NON_EMPTY_LIST_LOAD,), list_key="job_statuses"),
    },
)

# Snapshots of the account's current state. These endpoints return a single object or a list without ids.
KEYLESS_RESOURCES = Connector(
    "support",
    dict.fromkeys(
        ("agents_activity", "current_queue_activity", "settings", "tags"),
        Resource((KEYLESS_LOAD,), id_field=None, may_be_single=True),
    ),
)
