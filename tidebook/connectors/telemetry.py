"""Product telemetry connector: appends events incrementally and upserts persons, flags, cohorts, etc. by id."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.connectors.sync import Connector, TableLoad, WriteMode, Resource
from tidebook.functions import payload
from tidebook.functions.text import convert_text
from tidebook.operators.cursors import Cursor
from tidebook.sources.pages import ARRIVAL_ORDER

# Maps each target column to its source name in the export and its data type.
EVENT_COLUMNS = {
    "uuid": ("uuid", "string"),
    "event_name": ("event", "string"),
    "distinct_id": ("distinct_id", "string"),
    "person_id": ("person_id", "string"),
    "properties": ("properties", "string"),
    "occurred_at": ("timestamp", "timestamp"),
    "created_at": ("created_at", "timestamp"),
    "elements_chain": ("elements_chain", "string"),
    "session_id": ("session_id", "string"),
}
EVENT_CURSOR = Cursor("occurred_at", datetime(2024, 1, 1, tzinfo=UTC), inclusive=False)


def events(items: DataFrame) -> DataFrame:
    """Parse events from value arrays, matching values by position to their page's column names."""

    def get_value(source_name: str) -> Column:
        return F.get(
            "values", (F.array_position("value_names", source_name) - 1).cast("int")
        )

    values_df = items.withColumn(
        "values", payload.extract(F.col("item"), (), "array<string>")
    )
    columns = (
        convert_text(get_value(source_name), data_type).alias(column)
        for column, (source_name, data_type) in EVENT_COLUMNS.items()
    )
    return values_df.select(*columns, *ARRIVAL_ORDER).filter("uuid IS NOT NULL")


TELEMETRY = Connector(
    "telemetry",
    {
        "events": Resource(
            (TableLoad(WriteMode.APPEND, events, keys=("uuid",), cursor=EVENT_CURSOR),),
            id_field=None,
        )
    },
    other=Resource((TableLoad(WriteMode.MERGE),)),
)
