"""Queries that load raw API pages into tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.connectors import crm, ticket_fields
from tidebook.connectors.billing import billing_connector
from tidebook.connectors.evolution import profile_columns, load_with_schema_evolution
from tidebook.connectors.runner import (
    LoadPlan,
    backfill_range,
    read_loaded_runs,
    run_connectors,
)
from tidebook.connectors.support import SUPPORT
from tidebook.connectors.sync import Connector, union_stored_resources, sync
from tidebook.connectors.telemetry import EVENT_COLUMNS, TELEMETRY
from tidebook.operators.rows import union_all, conform_to_schema
from tidebook.queries.options import SAMPLE_OPTIONS, Options
from tidebook.sources.raw import Extract

BACKFILL_PLAN = LoadPlan(
    start=datetime(2022, 10, 1, tzinfo=UTC), end=datetime(2025, 6, 20, tzinfo=UTC)
)

# Custom deal properties and their catalog types, used as a fallback if their catalog page is missing.
CUSTOM_DEAL_PROPERTIES = {
    "is_renewal": "bool",
    "seat_estimate": "number",
    "desk_phone": "string",
}
DEAL_PROPERTY_COLUMNS = {
    "id": "string",
    "dealname": "string",
    "dealstage": "string",
    "amount": "double",
    "closedate": "timestamp",
    "hs_deal_stage_probability": "double",
    "is_renewal": "boolean",
    "seat_estimate": "double",
    "desk_phone": "string",
}


def _sync_and_read(
    spark: SparkSession,
    data_dir: str,
    options: Options,
    connector: Connector,
    columns: Mapping[str, str],
) -> DataFrame:
    store = options.store(spark, connector.name)
    sync(Extract(spark, data_dir).pages(), connector, store)
    return union_stored_resources(connector, store, columns)


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def connectors_run_all(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Run all five connectors, each into its own directory, and return a load summary per resource and run."""
    store = options.store(spark, "connectors")
    run_connectors(Extract(spark, data_dir).pages(), store, options.rules.as_of)
    return read_loaded_runs(store)


def connector_range_backfill(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Backfill timestamped resources for a fixed range, including old and late-arriving records; return stored rows."""
    return backfill_range(
        Extract(spark, data_dir).pages(),
        options.store(spark, "connector_backfill"),
        BACKFILL_PLAN,
    )


def crm_connector_sync(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Upsert the company, contact, deal and owner tables, soft-deleting archived records; return all stored rows."""
    columns = _string_columns(
        "id", "name", "dealname", "email", "lifecyclestage", "dealstage"
    )
    columns |= {"field_count": "int", "is_deleted": "boolean", "run_at": "timestamp"}
    return _sync_and_read(
        spark, data_dir, options, crm.CRM_OBJECTS, columns
    ).selectExpr(
        "resource",
        "id",
        "CASE resource WHEN 'companies' THEN name WHEN 'deals' THEN dealname ELSE email END AS label",
        "CASE resource WHEN 'companies' THEN lifecyclestage WHEN 'deals' THEN dealstage END AS stage",
        "field_count",
        "is_deleted",
        "run_at AS last_run_at",
    )


def billing_connector_sync(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Overwrite mutable billing resources and incrementally append immutable ones; return the stored rows."""
    columns = {
        "id": "string",
        "created_at": "timestamp",
        "status": "string",
        "amount_cents": "bigint",
    }
    return _sync_and_read(
        spark,
        data_dir,
        options,
        billing_connector(options.rules.as_of),
        columns | {"run_at": "timestamp"},
    )


def support_connector_sync(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Incrementally load tickets, chats and ticket events and overwrite the list resources; return the stored rows."""
    columns = {
        "id": "string",
        "cursor_at": "timestamp",
        "status": "string",
        "run_at": "timestamp",
    }
    return _sync_and_read(spark, data_dir, options, SUPPORT, columns)


def telemetry_connector_sync(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Append the exported product events that are newer than the stored cursor; return the stored events."""
    columns = {name: data_type for name, (_, data_type) in EVENT_COLUMNS.items()} | {
        "run_at": "timestamp"
    }
    return _sync_and_read(
        spark, data_dir, options, TELEMETRY.only("events"), columns
    ).drop("resource")


def telemetry_metadata_merge(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Upsert the person, feature flag and cohort tables; return each record with its first and last run time."""
    columns = {
        "id": "string",
        "name": "string",
        "first_run_at": "timestamp",
        "run_at": "timestamp",
    }
    merged = _sync_and_read(
        spark, data_dir, options, TELEMETRY.without("events"), columns
    )
    return merged.withColumnRenamed("run_at", "last_run_at")


def crm_web_event_routing(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Incrementally append web events to one directory per event type; return all stored events."""
    columns = _string_columns("id", "route", "event_type", "contact_id") | {
        "occurred_at": "timestamp"
    }
    return _sync_and_read(
        spark, data_dir, options, crm.CRM.only("web_events"), columns
    ).drop("resource")


def crm_stage_timing(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Sync and return deal stage entry times, unpivoted from the CRM's per-stage properties."""
    columns = _string_columns("deal_id", "stage") | {"entered_at": "timestamp"}
    return _sync_and_read(spark, data_dir, options, crm.CRM_STAGE_TIMING, columns).drop(
        "resource"
    )


def crm_typed_properties(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each deal's standard and custom properties, cast from strings to their CRM catalog types."""
    pages = Extract(spark, data_dir).pages()
    deals = crm.crm_items(pages, "deals")
    catalog = crm.property_catalog(pages)
    typed_deals = crm.extract_typed_properties(
        deals, catalog, assumed_types=CUSTOM_DEAL_PROPERTIES
    )
    return conform_to_schema(typed_deals, DEAL_PROPERTY_COLUMNS)


def crm_associations(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each CRM company's current deal and contact associations."""
    return crm.company_associations(Extract(spark, data_dir).pages())


def crm_property_history(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Flatten the CRM's nested history into one row per deal property change."""
    return crm.property_history(
        crm.crm_items(Extract(spark, data_dir).pages(), "deal_changes")
    )


def ticket_field_labels(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the first-seen ticket field titles and option labels, so that a rename doesn't break reports."""
    return ticket_fields.field_labels(Extract(spark, data_dir).pages())


def ticket_custom_fields(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return ticket custom field entries with stable titles and labels. Also writes a table pivoted by field."""
    pages = Extract(spark, data_dir).pages()
    store = options.store(spark, "ticket_fields")
    labels = store.save("labels", ticket_fields.field_labels(pages))
    entries = store.save("entries", ticket_fields.field_entries(pages, labels))
    store.table("tickets").replace(ticket_fields.pivot_entries(entries, labels))
    return entries.filter("entry_position IS NOT NULL").drop("is_known")


def schema_evolution_load(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Load the company extracts in additive and latest-schema evolution modes, and profile both tables."""
    pages = Extract(spark, data_dir).pages().filter("NOT archived")
    tables = load_with_schema_evolution(
        pages, "companies", options.store(spark, "evolving_companies")
    )
    return union_all(
        profile_columns(tables[mode]).select(F.lit(mode).alias("load_mode"), "*")
        for mode in tables
    )
