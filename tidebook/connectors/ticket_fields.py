"""Resolve ticket custom fields to titles and labels that remain stable when the support team renames them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions import payload
from tidebook.functions.logic import any_of, first_match, null_as_false
from tidebook.operators.fields import MAX_COLUMNS, assign_column_names
from tidebook.operators.joins import lookup
from tidebook.operators.rows import get_first_per_key
from tidebook.sources.pages import (
    ARRIVAL_ORDER,
    earliest_arrival,
    latest_arrival,
    parse_typed_items,
)

FIELD_DEFINITION_SCHEMA = "id: string, title: string, custom_field_options: array<struct<value: string, name: string>>"
LIST_SEPARATOR = "|"
# JSON values that mean "no selection" rather than an option code. Numeric zero counts as unset too.
UNSET_VALUES = {
    "boolean": ("false",),
    "number": ("0",),
    "string": ("",),
    "object": ("{}",),
}
UNKNOWN_FIELDS_COLUMN = "custom_fields"

# Spark's JSON parsers normalize decimals (19.90 to 19.9), so convert them to sentinel-prefixed strings before parsing.
NUMBER_SENTINEL = "﷐"
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*+)"
_FRACTION_PREFIX_PATTERN = (
    rf"""(?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|{_INTEGER_PATTERN}(?![.eE0-9]))*+"""
)
NEXT_FRACTION_PATTERN = rf"\G({_FRACTION_PREFIX_PATTERN})({_INTEGER_PATTERN}(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,\]}}])"


def field_labels(pages: DataFrame) -> DataFrame:
    """Return the first-seen title and label per field and historical option. A field without options gets one row."""
    versions = parse_typed_items(
        pages, "support", "ticket_fields", FIELD_DEFINITION_SCHEMA
    ).filter("id IS NOT NULL")
    options = versions.select(
        "id",
        *ARRIVAL_ORDER,
        F.posexplode("custom_field_options").alias("place", "option"),
    )
    valid_options = options.select("*", "option.*").filter("value IS NOT NULL")
    labels = get_first_per_key(
        valid_options, ["id", "value"], [*ARRIVAL_ORDER, F.desc("place")]
    ).select("id", "value", "name")
    titles = earliest_arrival(versions).select("id", "title")
    return titles.join(labels, "id", "left").selectExpr(
        "id AS field_id", "value AS option_value", "title", "name AS option_label"
    )


def _strip_number_sentinels(text: Column) -> Column:
    """Remove sentinels from a scalar value or nested JSON text, restoring decimals to their original format."""
    return F.regexp_replace(
        text, f'^{NUMBER_SENTINEL}|"{NUMBER_SENTINEL}([^"]*)"', "$1"
    )


def _resolve_option_labels(
    encoded_text: Column, json_type: Column, labels: Column
) -> Column:
    """Replace option codes with their `labels`, given a field's sentinel-encoded text and JSON type."""
    text = _strip_number_sentinels(encoded_text)
    codes = F.transform(
        F.from_json(encoded_text, "array<string>"), _strip_number_sentinels
    )
    resolved_labels = F.transform(
        codes,
        lambda code: F.when(F.map_contains_key(labels, code), labels[code]).otherwise(
            code
        ),
    )
    is_unset = any_of(
        (json_type == type_name) & text.isin(*unset_values)
        for type_name, unset_values in UNSET_VALUES.items()
    )
    is_zero = encoded_text.rlike(f"^{NUMBER_SENTINEL}[-0.]+($|[eE])")
    return first_match(
        (json_type == "array", F.array_join(resolved_labels, LIST_SEPARATOR)),
        ((F.size(labels) > 0) & ~is_unset & ~is_zero, labels[text]),
        default=text,
    )


def field_entries(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per custom field entry of each ticket's latest version, resolved against `field_labels`.

    An unknown code in a list is kept; an unknown single code becomes null. A ticket without entries has one row
    with a null `entry_position`.
    """
    options = F.collect_list(
        F.when(F.isnotnull("option_value"), F.struct("option_value", "option_label"))
    )
    fields = labels.groupBy("field_id", "title").agg(
        F.map_from_entries(options).alias("labels")
    )
    encoded_pages = pages.withColumn(
        "body",
        F.regexp_replace("body", NEXT_FRACTION_PATTERN, f'$1"{NUMBER_SENTINEL}$2"'),
    )
    tickets = parse_typed_items(
        encoded_pages, "support", "tickets", "id: string, custom_fields: array<string>"
    )
    entries = (
        latest_arrival(tickets.filter("id IS NOT NULL"))
        .selectExpr(
            "id AS ticket_id",
            "posexplode_outer(custom_fields) AS (entry_position, entry)",
        )
        .selectExpr("*", "json_tuple(entry, 'id', 'value') AS (field_id, text)")
        .withColumns(
            {
                name: _strip_number_sentinels(F.col(name))
                for name in ("ticket_id", "field_id")
            }
        )
    )
    json_type = payload.json_kind(
        payload.extract(F.try_parse_json("entry"), ("value",), "variant")
    )
    return lookup(entries, fields, "field_id").select(
        "ticket_id",
        "entry_position",
        "field_id",
        F.col("title").alias("column_name"),
        _resolve_option_labels(F.col("text"), json_type, F.col("labels")).alias(
            "field_value"
        ),
        F.isnotnull("labels").alias("is_known"),
    )


def pivot_entries(
    entries: DataFrame, labels: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Pivot entries to one row per ticket, with a column for each of the first `max_columns` known fields by id.

    Entries of all other fields, known or not, are collected into an array column.
    """
    titles = labels.select("field_id", F.coalesce("title", "field_id")).distinct()
    pivot_titles = dict(titles.orderBy("field_id").take(max_columns))
    columns = assign_column_names(pivot_titles, ("ticket_id", UNKNOWN_FIELDS_COLUMN))
    pivot_columns = (
        F.max_by(
            "field_value",
            F.when(F.col("field_id") == field_id, F.col("entry_position")),
        ).alias(column)
        for field_id, column in columns.items()
    )
    is_overflow = F.isnotnull("entry_position") & ~null_as_false(
        F.col("field_id").isin(list(columns))
    )
    overflow_entries = F.collect_list(
        F.when(
            is_overflow,
            F.struct("entry_position", "ticket_id", "field_id", "field_value"),
        )
    )
    return entries.groupBy("ticket_id").agg(
        *pivot_columns, F.sort_array(overflow_entries).alias(UNKNOWN_FIELDS_COLUMN)
    )
