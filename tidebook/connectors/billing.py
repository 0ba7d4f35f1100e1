"""Billing connector: mutable resources are overwritten on each run, and immutable resources are appended."""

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

IMMUTABLE_RESOURCES = ("Event", "BalanceTransaction")
BILLING_START = datetime(2023, 1, 1, tzinfo=UTC)
# These objects have dynamic keys (user-defined, or the names of changed fields), so they are not flattened to columns.
DYNAMIC_KEY_OBJECTS = ("metadata", "previous_attributes")
FLATTENED_FIELDS = FieldColumnMapping(
    depth=4, omit=("id", "created"), open_ended=DYNAMIC_KEY_OBJECTS
)


def objects(items: DataFrame) -> DataFrame:
    """Parse billing objects, extracting the amount and converting the creation time from epoch seconds."""
    item = F.col("item")
    amount = payload.extract_typed(item, "amount", data_type="bigint")
    return item_rows(
        items,
        created_at=payload.extract_epoch_timestamp(item, "created"),
        amount_cents=amount,
        fields=item,
    )


def billing_connector(end: datetime, start: datetime = BILLING_START) -> Connector:
    """Build the connector for billing objects created from `start` (inclusive) to `end` (exclusive)."""
    append_load = TableLoad(
        WriteMode.APPEND,
        objects,
        cursor=Cursor("created_at", start, end),
        fields=FLATTENED_FIELDS,
    )
    replace_load = TableLoad(
        WriteMode.REPLACE,
        objects,
        cursor=Cursor("created_at", start, end, advances=False),
        fields=FLATTENED_FIELDS,
    )
    return Connector(
        "billing",
        dict.fromkeys(IMMUTABLE_RESOURCES, Resource((append_load,))),
        other=Resource((replace_load,)),
    )
