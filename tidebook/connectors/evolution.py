"""Load extracts with changing properties into tables that support schema evolution."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.connectors.arrivals import PageLedgerDiff
from tidebook.connectors.crm import crm_items
from tidebook.connectors.sync import item_rows
from tidebook.functions import payload
from tidebook.operators.fields import OTHER_FIELDS_COLUMN, FieldColumnMapping
from tidebook.operators.joins import lookup
from tidebook.operators.merge import SCHEMA_MODES, upsert
from tidebook.operators.rows import create_literal_df
from tidebook.operators.series import collect_distinct_timestamps
from tidebook.session import map_concurrently
from tidebook.sources.pages import latest_arrival, filter_pages
from tidebook.sources.scratch import cached
from tidebook.sources.store import Store, Table

PROPERTY_FIELDS = FieldColumnMapping(as_text=True)
PROFILE_COLUMNS = {
    "column_name": "string",
    **dict.fromkeys(("table_rows", "filled_rows", "distinct_values"), "bigint"),
}


def load_with_schema_evolution(
    pages: DataFrame,
    resource: str,
    store: Store,
    modes: Sequence[str] = SCHEMA_MODES,
    properties: FieldColumnMapping = PROPERTY_FIELDS,
) -> dict[str, Table]:
    """Merge a CRM resource run by run into one table per schema mode, with a string column per property.

    Mode 'add' keeps every column ever seen. Mode 'sync' matches the latest extract's schema and permanently drops
    columns absent from all its items. Loaded runs are skipped; a late-arriving page for one triggers a full reload.
    """
    tables = {mode: store.table(mode) for mode in modes}
    for mode, table in tables.items():
        ledger_diff = PageLedgerDiff(
            filter_pages(pages, "crm", resource), store.table(f"{mode}-pages")
        )
        reset_state = partial(table.record, {"run_at": None, "columns": {}})
        ledger_diff.replay_if_late(table, table.time_in_state("run_at"), reset_state)
    watermarks = {mode: table.time_in_state("run_at") for mode, table in tables.items()}
    if all(watermarks.values()):
        pages = pages.filter(F.col("run_at") > min(watermarks.values()))
    rows = item_rows(
        crm_items(pages, resource),
        fields=payload.extract(F.col("item"), ("properties",), "variant"),
    )

    with cached(rows):
        run_times = collect_distinct_timestamps(rows, "run_at")

        def load_pending_runs(mode: str) -> None:
            for run_at in run_times:
                if not watermarks[mode] or run_at > watermarks[mode]:
                    _merge_run(
                        tables[mode],
                        rows.filter(F.col("run_at") == run_at),
                        run_at,
                        mode,
                        properties,
                    )

        map_concurrently(store.spark, load_pending_runs, modes)
    return tables


def _merge_run(
    table: Table,
    extract_df: DataFrame,
    run_at: datetime,
    mode: str,
    properties: FieldColumnMapping,
) -> None:
    latest_df = latest_arrival(extract_df).select("id", "fields")
    batch, columns = properties.spread(
        latest_df, extract_df, table.state.get("columns", {})
    )
    state = {"run_at": run_at.isoformat(), "columns": columns}

    def upsert_batch(
        target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        if mode == "sync" and OTHER_FIELDS_COLUMN in target_df.columns:
            target_df = _drop_removed_fields(target_df, extract_df)
        return upsert(target_df, source_df, keys, mode)

    if table.time_in_state("run_at"):
        table.merge(batch, ["id"], state, upsert_batch)
    else:
        table.replace(batch, state)


def _drop_removed_fields(target_df: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Drop properties absent from the extract from the overflow map, as 'sync' mode does for regular columns."""
    extract_keys = extract_df.select(
        F.explode(F.map_keys(payload.members(F.col("fields")))).alias("key")
    ).distinct()
    entries = lookup(
        target_df.select("id", F.explode(OTHER_FIELDS_COLUMN)),
        extract_keys,
        "key",
        "left_semi",
    )
    retained_df = entries.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias(
            OTHER_FIELDS_COLUMN
        )
    )
    return target_df.drop(OTHER_FIELDS_COLUMN).join(retained_df, "id", "left")


def profile_columns(table: Table) -> DataFrame:
    """Return the total, non-null and distinct counts for each property of a schema-evolving table."""
    if not table.exists:
        return create_literal_df(table.spark, PROFILE_COLUMNS)
    rows = table.read()
    by_field = PROPERTY_FIELDS.values(rows, table.state["columns"]).groupBy(
        "field_name"
    )
    metrics = (
        F.lit(rows.count()).cast("bigint"),
        F.count("field_value"),
        F.count_distinct("field_value"),
    )
    return by_field.agg(*metrics).toDF(*PROFILE_COLUMNS)
