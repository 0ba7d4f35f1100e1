"""Parsers for API response pages landed by the connectors: one row per page, with the JSON body as a string.

A page is valid if its body is a single JSON object with an array of items under the connector's list key.
`parse_page_items` returns each item as a VARIANT exposing all fields; `parse_typed_items` reads only known fields.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions import payload
from tidebook.functions.logic import first_match, quoted, translate
from tidebook.operators.rows import get_first_per_key, get_latest_per_key

# Items are ordered by run, then page, then position within the page.
ARRIVAL_ORDER = ("run_at", "page_id", "position")
# JSON key of each connector's item array. Support pages use the resource name, and the change log has its own key.
LIST_KEYS = {
    "crm": "results",
    "telemetry": "results",
    "billing": "data",
    "app_db": "rows",
}
CHANGE_LOG = ("app_db", "changes")
LOG_LIST_KEY = "messages"
END_SENTINEL = "end of page"
# Use as a resource's list key to treat each page as a single item rather than a list of items.
ROOT_JSON_PATH = "$"


def filter_pages(pages: DataFrame, connector: str, *resources: str) -> DataFrame:
    """Filter pages by connector and, optionally, by resource."""
    connector_pages = pages.filter(F.col("connector") == connector)
    return (
        connector_pages.filter(F.col("resource").isin(*resources))
        if resources
        else connector_pages
    )


def _get_list_key() -> Column:
    connector = F.col("connector")
    resource = F.col("resource")
    log_connector, log_resource = CHANGE_LOG
    return first_match(
        (connector == "support", resource),
        ((connector == log_connector) & (resource == log_resource), LOG_LIST_KEY),
        default=translate(connector, LIST_KEYS),
    )


def _wrap_body_with_sentinel() -> Column:
    """Parse the body inside an array ending in a sentinel to detect trailing content, which Spark would ignore."""
    return F.try_parse_json(F.concat(F.lit("["), "body", F.lit(f',"{END_SENTINEL}"]')))


def _has_end_sentinel(wrapped: Column) -> Column:
    return F.try_variant_get(wrapped, "$[1]", "string") == END_SENTINEL


def _items(wrapped: Column, key: Column, items_type: str) -> Column:
    """Extract the items under `key`. A JSON path avoids copying the page, but some keys require a map lookup."""
    by_path = F.try_variant_get(wrapped, F.concat(F.lit("$[0]."), key), items_type)
    by_key = F.try_element_at(
        F.try_variant_get(wrapped, "$[0]", "map<string,variant>"), key
    )
    is_simple_key = key.rlike(rf"\A{payload.SIMPLE_NAME_PATTERN.pattern}\z")
    return F.when(
        _has_end_sentinel(wrapped),
        F.when(is_simple_key, by_path).otherwise(
            payload.extract(by_key, (), items_type)
        ),
    )


def _page_as_item(wrapped: Column) -> Column:
    return F.array(F.try_variant_get(wrapped, "$[0]", "variant"))


def _extract_header(wrapped: Column) -> Column:
    """Extract the page metadata, or null if the body is not a single JSON object."""
    return F.when(
        _has_end_sentinel(wrapped),
        F.try_variant_get(wrapped, "$[0]", "struct<columns: array<string>>"),
    )


def _explode_entries(
    parsed_df: DataFrame, header: Column, *page_columns: str
) -> DataFrame:
    """Explode `_items` into rows, setting `problem` for invalid pages, whose `_items` is null."""
    error_reason = first_match(
        (F.isnotnull("_items"), None),
        (_get_list_key().isNull(), "unknown connector"),
        (F.isnull("body"), "no body"),
        (header.isNull(), "not one JSON object"),
        default="no item list",
    )
    flagged_df = parsed_df.withColumns(
        {"problem": error_reason, "body": F.expr("if(_items IS NULL, body, NULL)")}
    )
    return flagged_df.selectExpr(
        *page_columns, "problem", "posexplode_outer(_items) AS (position, item)"
    )


def parse_page_entries(
    pages: DataFrame,
    list_keys: Mapping[str, str] | None = None,
    single_item_resources: Collection[str] = (),
) -> DataFrame:
    """Parse pages into one row per `item`, plus one row with a null `position` for each invalid or empty page.

    Invalid pages have a `problem` and retain their `body`. Pages with positional rows list their column names in
    `columns`, which is returned as `value_names`. `list_keys` overrides the default list key per resource. For
    `single_item_resources`, a single object under the key is also accepted as an item.
    """
    wrapped = F.col("_framed")
    key_override = translate(F.col("resource"), list_keys or {})
    key = F.coalesce(key_override, _get_list_key())
    item_array = _items(wrapped, key, "array<variant>")
    if single_item_resources:
        value = _items(wrapped, key, "variant")
        item_array = F.coalesce(
            item_array,
            F.when(
                F.col("resource").isin(*single_item_resources)
                & payload.is_object(value),
                F.array(value),
            ),
        )
    items = F.when(
        key_override == ROOT_JSON_PATH,
        F.when(_extract_header(wrapped).isNotNull(), _page_as_item(wrapped)),
    ).otherwise(item_array)
    parsed_columns = {
        "_items": items,
        "value_names": _extract_header(wrapped)["columns"],
    }
    parsed_df = pages.withColumn("_framed", _wrap_body_with_sentinel()).withColumns(
        parsed_columns
    )
    return _explode_entries(
        parsed_df, _extract_header(wrapped), *pages.columns, "value_names"
    )


def parse_typed_entries(
    pages: DataFrame, connector: str, resource: str, fields_ddl: str
) -> DataFrame:
    """Parse one resource like `parse_page_entries`, with each `item` as a struct of `fields_ddl` (string leaf fields).

    This is several times cheaper when the schema is known: pages are parsed directly into columns, falling back to
    VARIANT only on a schema mismatch.
    """
    key = (
        LOG_LIST_KEY
        if (connector, resource) == CHANGE_LOG
        else LIST_KEYS.get(connector, resource)
    )
    items_type = f"array<struct<{fields_ddl}>>"
    typed_body = F.from_json(
        F.concat(F.lit('{"values":['), "body", F.lit('],"is_whole":true}')),
        f"values array<struct<{quoted(key)}: {items_type}>>, is_whole boolean, misfit string",
        {
            "columnNameOfCorruptRecord": "misfit",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    matches_schema = F.expr(
        "_direct.misfit IS NULL AND _direct.is_whole AND size(_direct.values) = 1"
    )
    items = F.when(matches_schema, F.get("_direct.values", 0)[key]).otherwise(
        _items(_wrap_body_with_sentinel(), F.lit(key), items_type)
    )
    parsed_df = (
        filter_pages(pages, connector, resource)
        .withColumn("_direct", typed_body)
        .withColumn("_items", items)
    )
    return _explode_entries(
        parsed_df, _extract_header(_wrap_body_with_sentinel()), *pages.columns
    )


def parse_typed_items(
    pages: DataFrame, connector: str, resource: str, fields_ddl: str
) -> DataFrame:
    """Return a resource's item fields and arrival order columns. A valid empty page yields one row of null fields."""
    # Filtering on `problem` alone would push the predicate below the parse, so each page would be parsed twice.
    valid_df = parse_typed_entries(pages, connector, resource, fields_ddl).filter(
        "position IS NOT NULL OR problem IS NULL"
    )
    return valid_df.select("item.*", *ARRIVAL_ORDER)


def parse_page_items(pages: DataFrame) -> DataFrame:
    """Parse valid pages into one row per `item`, with its `position` within the page."""
    return filter_item_entries(parse_page_entries(pages))


def filter_item_entries(entries: DataFrame) -> DataFrame:
    """Filter the output of `parse_page_entries` to item rows, dropping invalid and empty pages."""
    return entries.filter("position IS NOT NULL").drop("body", "problem")


def extract_item_ids(items: DataFrame, id_field: str = "id") -> DataFrame:
    """Extract `id_field` into the string column `id` and drop items without an ID."""
    return items.withColumn("id", payload.text(F.col("item"), id_field)).filter(
        "id IS NOT NULL"
    )


def latest_arrival(rows: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Deduplicate by key, keeping the latest row in arrival order."""
    return get_latest_per_key(rows, keys, ARRIVAL_ORDER)


def earliest_arrival(rows: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Deduplicate by key, keeping the earliest row in arrival order."""
    return get_first_per_key(rows, keys, ARRIVAL_ORDER)


def summarize_runs(entries: DataFrame) -> DataFrame:
    """Aggregate the output of `parse_page_entries` into ingestion metrics per connector, resource and run."""
    is_first_in_page = F.coalesce("position", F.lit(0)) == 0
    return entries.groupBy("connector", "resource", "run_at").agg(
        F.count_if(is_first_in_page).alias("pages"),
        F.count("problem").alias("bad_pages"),
        F.count_if(F.isnull("position") & F.isnull("problem")).alias("empty_pages"),
        F.count("position").alias("item_count"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def build_quarantine_rows(
    rows: DataFrame, reason: Column, content: Column
) -> DataFrame:
    """Return rows with a non-null `reason` in the quarantine table schema, keyed by `page_id` and `position`."""
    flagged_df = rows.select(
        "resource", *ARRIVAL_ORDER, reason.alias("reason"), content.alias("content")
    )
    return flagged_df.filter("reason IS NOT NULL")
