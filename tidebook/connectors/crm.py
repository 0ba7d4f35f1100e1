"""CRM connector for objects, associations, property history and web events."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.connectors.sync import (
    Connector,
    TableLoad,
    WriteMode,
    Resource,
    item_rows,
    union_stored_resources,
)
from tidebook.functions import payload
from tidebook.functions.logic import first_match
from tidebook.functions.text import convert_text, folder_name, to_folder_name
from tidebook.operators.cursors import Cursor
from tidebook.operators.fields import (
    MAX_COLUMNS,
    OTHER_FIELDS_COLUMN,
    FieldColumnMapping,
    assign_column_names,
)
from tidebook.operators.graph import resolve_chains
from tidebook.operators.joins import lookup
from tidebook.operators.rows import collect_bounded, create_literal_df
from tidebook.sources.pages import (
    ARRIVAL_ORDER,
    ROOT_JSON_PATH,
    latest_arrival,
    parse_page_items,
    filter_pages,
    parse_typed_items,
    extract_item_ids,
)
from tidebook.sources.store import Store

logger = logging.getLogger(__name__)

OBJECT_RESOURCES = ("companies", "contacts", "deals", "owners")
# The history of each of these object types lands as the resource `<type>_changes`.
HISTORY_OBJECT_TYPES = ("company", "contact", "deal")
LABELS_RESOURCE = "property_labels"
OPTIONS_TYPE = "array<struct<value:string,label:string>>"

# Prefix of the CRM's built-in properties; all other properties are treated as custom.
BUILT_IN_PREFIX = "hs_"
STAGE_ENTRY_PREFIX = "hs_v2_date_entered_"
MERGED_IDS_PROPERTY = "hs_merged_object_ids"
DEAL_PROPERTIES = (
    "dealname",
    "dealstage",
    "amount",
    "closedate",
    "hs_deal_stage_probability",
)
# Maps catalog property types to Spark types; unlisted types remain strings.
PROPERTY_TYPES = {"number": "double", "datetime": "timestamp", "bool": "boolean"}

PROPERTY_CHANGE_KEY = (
    "deal_id",
    "property_name",
    "changed_at",
    "new_value",
    "source_type",
)
WEB_EVENTS_START = datetime(2024, 2, 10, tzinfo=UTC)
WEB_EVENT_ROUTE_PREFIX = "contact_events_"


def crm_items(pages: DataFrame, resource: str) -> DataFrame:
    """Return a resource's active and archived items, excluding those without an ID."""
    return extract_item_ids(parse_page_items(filter_pages(pages, "crm", resource)))


def objects(items: DataFrame) -> DataFrame:
    """Parse CRM objects, taking fields from `properties` if present, otherwise from the item. Archived ones are soft-deleted."""
    item = F.col("item")
    properties = payload.extract(item, ("properties",), "variant")
    fields = F.when(payload.is_object(item, "properties"), properties).otherwise(item)
    non_null_values = F.filter(
        F.map_values(payload.members(fields)), lambda value: ~F.is_variant_null(value)
    )
    return item_rows(
        items,
        fields=fields,
        field_count=F.size(non_null_values),
        is_deleted=F.col("archived"),
    )


def _get_latest_objects(pages: DataFrame, resource: str, fields_ddl: str) -> DataFrame:
    return latest_arrival(
        parse_typed_items(pages, "crm", resource, f"id: string, {fields_ddl}").filter(
            "id IS NOT NULL"
        )
    )


def company_associations(pages: DataFrame) -> DataFrame:
    """Return the distinct associations in each company's latest record."""
    associations_ddl = (
        "associations: map<string, struct<results: array<struct<id: string>>>>"
    )
    associations_df = _get_latest_objects(
        pages, "companies", associations_ddl
    ).selectExpr("id", "explode(associations) AS (kind, listed)")
    associated_ids = F.array_distinct(F.array_compact("listed.results.id"))
    return associations_df.select("id", "kind", F.explode(associated_ids)).toDF(
        "company_id", "kind", "associated_id"
    )


def property_changes(items: DataFrame, id_column: str = "deal_id") -> DataFrame:
    """Explode each item's property history into one row per change, with the item ID in `id_column`."""
    history_schema = (
        "map<string,array<struct<value:string,timestamp:string,sourceType:string>>>"
    )
    history = payload.extract(F.col("item"), ("propertiesWithHistory",), history_schema)
    history_df = items.select(
        "id", *ARRIVAL_ORDER, F.explode(history).alias("property_name", "entries")
    )
    return history_df.select("*", F.inline("entries")).select(
        F.col("id").alias(id_column),
        "property_name",
        convert_text(F.col("timestamp"), "timestamp").alias("changed_at"),
        F.col("value").alias("new_value"),
        F.col("sourceType").alias("source_type"),
        *ARRIVAL_ORDER,
    )


def property_history(deal_changes: DataFrame) -> DataFrame:
    """Deduplicate deal property changes and count how many times each was fetched."""
    return (
        property_changes(deal_changes)
        .groupBy(*PROPERTY_CHANGE_KEY)
        .agg(F.count("*").alias("times_fetched"))
    )


def property_labels(items: DataFrame) -> DataFrame:
    """Return one row per label page, with the object type, property name and labelled `options`."""
    item = F.col("item")
    options = payload.extract(item, ("options",), OPTIONS_TYPE)
    labels_df = item_rows(
        items, object_type=payload.text(item, "object_type"), options=options
    )
    return labels_df.withColumnRenamed("id", "property_name")


def build_history_connector(
    object_types: Sequence[str] = HISTORY_OBJECT_TYPES,
) -> Connector:
    """Build a connector that appends every fetched change to one table per object type and keeps the latest labels."""
    parse_changes = partial(property_changes, id_column="object_id")
    history_resources = {
        f"{name}_changes": Resource(
            (
                TableLoad(
                    WriteMode.APPEND, parse_changes, keys=(), table=f"{name}-history"
                ),
            )
        )
        for name in object_types
    }
    labels_load = TableLoad(
        WriteMode.REPLACE, property_labels, keys=("object_type", "property_name")
    )
    return Connector(
        "crm",
        {
            **history_resources,
            LABELS_RESOURCE: Resource((labels_load,), "name", ROOT_JSON_PATH),
        },
    )


def labelled_history(
    store: Store, object_types: Sequence[str] = HISTORY_OBJECT_TYPES
) -> DataFrame:
    """Return the distinct changes stored by the history connector, with their fetch counts and value labels."""
    connector = build_history_connector(object_types)
    column_types = dict.fromkeys(("object_id", *PROPERTY_CHANGE_KEY[1:]), "string") | {
        "changed_at": "timestamp"
    }
    changes_df = (
        union_stored_resources(connector.without(LABELS_RESOURCE), store, column_types)
        .groupBy(
            F.regexp_replace("resource", "_changes$", "").alias("object_type"),
            *column_types,
        )
        .agg(F.count("*").alias("times_fetched"))
    )
    column_types = {
        "object_type": "string",
        "property_name": "string",
        "options": OPTIONS_TYPE,
    }
    join_key = F.struct("object_type", "property_name", "new_value").alias("option")
    labels_df = (
        union_stored_resources(connector.only(LABELS_RESOURCE), store, column_types)
        .selectExpr("*", "inline(options) AS (new_value, label)")
        .filter("new_value IS NOT NULL")
        .groupBy(join_key)
        .agg(F.max("label").alias("value_label"))
    )
    return lookup(changes_df.select("*", join_key), labels_df, "option").drop("option")


def stage_entries(deals: DataFrame) -> DataFrame:
    """Unpivot the CRM's per-stage entry date properties into one row per deal record and entered stage."""
    properties = payload.extract(F.col("item"), ("properties",), "map<string,string>")
    properties_df = deals.select("id", *ARRIVAL_ORDER, F.explode(properties))
    return properties_df.filter(
        F.col("key").startswith(STAGE_ENTRY_PREFIX) & F.isnotnull("value")
    ).select(
        F.col("id").alias("deal_id"),
        F.substr("key", F.lit(len(STAGE_ENTRY_PREFIX) + 1)).alias("stage"),
        convert_text(F.col("value"), "timestamp").alias("entered_at"),
        *ARRIVAL_ORDER,
    )


def web_events(items: DataFrame) -> DataFrame:
    """Parse web events, deriving a `route` from the event type and a path-safe `route_folder` for partitioning."""
    item = F.col("item")
    event_type = payload.text(item, "eventType")
    route = F.concat(
        F.lit(WEB_EVENT_ROUTE_PREFIX), F.coalesce(event_type, F.lit("None"))
    )
    return item_rows(
        items,
        route=route,
        event_type=event_type,
        contact_id=payload.text(item, "objectId"),
        occurred_at=payload.extract_timestamp(item, "occurredAt"),
        route_folder=folder_name(route),
    )


def property_catalog(
    pages: DataFrame, resource: str = "deal_properties"
) -> dict[str, str]:
    """Return a mapping from property name to its latest type in the landed catalog."""
    items = parse_typed_items(
        pages, "crm", resource, "name: string, type: string"
    ).filter("name IS NOT NULL")
    rows = collect_bounded(
        latest_arrival(items, ["name"]).select("name", "type"), "catalog properties"
    )
    return dict(sorted(map(tuple, rows)))


def extract_typed_properties(
    items: DataFrame,
    catalog: Mapping[str, str],
    wanted: Iterable[str] = DEAL_PROPERTIES,
    include_custom: bool = True,
    assumed_types: Mapping[str, str] | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Return each object's latest `wanted` and custom properties as columns cast to their catalog types.

    Raises ValueError if a `wanted` property is missing from the catalog, since that is more likely a typo than an
    all-null column. A custom property missing from the catalog is still returned, with a warning, if `assumed_types`
    gives its type. Custom properties beyond `max_columns` overflow into `OTHER_FIELDS_COLUMN`, a map from property name
    to a VARIANT of its catalog type.
    """
    names, overflow_names = list(wanted), []
    if unknown_names := [name for name in names if name not in catalog]:
        raise ValueError(f"the property catalog has no {', '.join(unknown_names)}")
    if include_custom:
        fallback_types = {
            name: property_type
            for name, property_type in (assumed_types or {}).items()
            if name not in catalog
        }
        for name, property_type in fallback_types.items():
            logger.warning(
                "the property catalog has no %s; reading it as %s", name, property_type
            )
        catalog = {**catalog, **fallback_types}
        custom_names = [
            name
            for name in catalog
            if not name.startswith(BUILT_IN_PREFIX) and name not in names
        ]
        custom_names.sort(
            key=lambda name: (
                name not in (assumed_types or ()),
                name != name.lower(),
                name,
            )
        )
        names, overflow_names = (
            names + custom_names[:max_columns],
            custom_names[max_columns:],
        )
    column_names = assign_column_names(
        {name: name for name in names}, ["id", OTHER_FIELDS_COLUMN]
    )
    data_types = {name: PROPERTY_TYPES.get(catalog[name], "string") for name in names}
    select_exprs = [
        payload.extract_typed(
            F.col("item"), "properties", n, data_type=data_types[n]
        ).alias(column_names[n])
        for n in names
    ]
    if overflow_names:
        select_exprs.append(
            _cast_property_map({name: catalog[name] for name in overflow_names}).alias(
                OTHER_FIELDS_COLUMN
            )
        )
    return latest_arrival(items).select("id", *select_exprs)


def _cast_property_map(catalog: Mapping[str, str]) -> Column:
    def cast_value(name: Column, value: Column) -> Column:
        cases = (
            (
                name.isin([n for n in catalog if catalog[n] == property_type]),
                convert_text(value, data_type).cast("variant"),
            )
            for property_type, data_type in PROPERTY_TYPES.items()
        )
        return first_match(*cases, default=value.cast("variant"))

    properties = payload.extract(F.col("item"), ("properties",), "map<string,string>")
    return F.transform_values(
        F.map_filter(properties, lambda name, _: name.isin(list(catalog))), cast_value
    )


def read_stored_properties(store: Store, resource: str) -> DataFrame:
    """Read a resource's non-null properties in long format: `id`, latest `run_at`, `property_name`, `property_value`.

    Supports any number of properties. Names are returned as the CRM sent them, whether or not they are stored in a
    dedicated column.
    """
    column_types = {
        "id": "string",
        "run_at": "timestamp",
        "property_name": "string",
        "property_value": "string",
    }
    table = OBJECTS_LOAD.open(store, to_folder_name(resource))
    if not table.exists:
        return create_literal_df(store.spark, column_types)
    properties_df = OBJECTS_LOAD.fields.values(
        table.read(), table.state["columns"], "id", "run_at"
    )
    return properties_df.toDF(*column_types).filter("property_value IS NOT NULL")


def read_stored_property(store: Store, resource: str, name: str) -> DataFrame:
    """Return each stored object's `id` and its `value` for one property (null if unset), reading only those columns."""
    table = OBJECTS_LOAD.open(store, to_folder_name(resource))
    objects_df = table.read()
    return objects_df.select(
        "id",
        OBJECTS_LOAD.fields.value_of(objects_df, table.state["columns"], name).alias(
            "value"
        ),
    )


def resolve_company_merges(pages: DataFrame) -> DataFrame:
    """Map each merged company's `old_id` to its direct merge target and the `surviving_id` that ends the merge chain.

    Chains that lead into a cycle have no `surviving_id`. Calling this function triggers Spark jobs.
    """
    latest_df = _get_latest_objects(
        pages, "companies", f"properties: struct<{MERGED_IDS_PROPERTY}: string>"
    )
    merged_ids_df = latest_df.selectExpr(
        "id", f"explode(split(properties.{MERGED_IDS_PROPERTY}, ';')) AS node"
    )
    edges_df = (
        merged_ids_df.filter("node NOT IN ('', id)")
        .groupBy("node")
        .agg(F.min("id").alias("target"))
    )
    return resolve_chains(edges_df).toDF(
        "old_id", "absorbed_by", "surviving_id", "hops"
    )


OBJECTS_LOAD = TableLoad(
    WriteMode.MERGE, objects, fields=FieldColumnMapping(as_text=True, omit=("id",))
)
STAGE_TIMING_LOAD = TableLoad(
    WriteMode.MERGE, stage_entries, keys=("deal_id", "stage"), table="deal_stage_timing"
)
PROPERTY_HISTORY_LOAD = TableLoad(
    WriteMode.APPEND, property_changes, keys=PROPERTY_CHANGE_KEY
)
WEB_EVENTS_LOAD = TableLoad(
    WriteMode.APPEND,
    web_events,
    cursor=Cursor("occurred_at", WEB_EVENTS_START),
    partition_by="route_folder",
)

CRM = Connector(
    "crm",
    {
        "deals": Resource((OBJECTS_LOAD, STAGE_TIMING_LOAD)),
        "deal_changes": Resource((PROPERTY_HISTORY_LOAD,)),
        "deal_properties": Resource((TableLoad(WriteMode.MERGE),), id_field="name"),
        "web_events": Resource((WEB_EVENTS_LOAD,)),
    },
    other=Resource((OBJECTS_LOAD,)),
)
CRM_OBJECTS = Connector(
    "crm", dict.fromkeys(OBJECT_RESOURCES, Resource((OBJECTS_LOAD,)))
)
CRM_STAGE_TIMING = Connector("crm", {"deals": Resource((STAGE_TIMING_LOAD,))})
