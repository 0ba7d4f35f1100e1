"""Column functions for parsed JSON (Spark VARIANT). Missing fields and failed casts return null instead of raising."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.functions.logic import translate
from tidebook.functions.text import convert_text

SIMPLE_NAME_PATTERN = re.compile(r"[A-Za-z0-9_]+")
# Inclusive bounds, in epoch seconds, of the years 1 to 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
# Maps each type that Spark infers for a variant to its JSON type.
JSON_KINDS = {
    "ARRAY": "array",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "OBJECT": "object",
    "STRING": "string",
}


def extract(variant: Column, path: tuple[str, ...], data_type: str) -> Column:
    """Extract the field at `path` as `data_type`. Field names are matched exactly and may contain any character."""
    if all(SIMPLE_NAME_PATTERN.fullmatch(name) for name in path):
        return F.try_variant_get(
            variant, "".join(("$", *(f".{name}" for name in path))), data_type
        )
    return extract(
        F.try_element_at(members(variant), F.lit(path[0])), path[1:], data_type
    )


def text(variant: Column, *path: str) -> Column:
    """Extract a field as a string. JSON strings are unquoted; other values are serialized as JSON."""
    return extract(variant, path, "string")


def extract_typed(variant: Column, *path: str, data_type: str) -> Column:
    """Extract a field and cast it via string, so 12 and "12" are equivalent and 1.5 is rejected as an integer."""
    return convert_text(text(variant, *path), data_type)


def extract_timestamp(variant: Column, *path: str) -> Column:
    """Parse an ISO-8601 string field as a timestamp."""
    return extract_typed(variant, *path, data_type="timestamp")


def extract_epoch_timestamp(variant: Column, *path: str) -> Column:
    """Parse a field of integer epoch seconds as a timestamp."""
    seconds = extract_typed(variant, *path, data_type="bigint")
    return F.when(seconds.between(*EPOCH_RANGE), F.timestamp_seconds(seconds))


def members(variant: Column, *path: str) -> Column:
    """Extract a JSON object as a map of field name to value, or null if it is not an object."""
    return extract(variant, path, "map<string,variant>")


def is_object(variant: Column, *path: str) -> Column:
    """Check whether a field is a JSON object, without copying its contents."""
    return extract(variant, path, "struct<>").isNotNull()


def json_kind(variant: Column) -> Column:
    """Return the JSON type: 'array', 'boolean', 'number', 'object' or 'string', or null for a JSON null."""
    return translate(
        F.substring(F.schema_of_variant(variant), 1, 3),
        {name[:3]: json_type for name, json_type in JSON_KINDS.items()},
    )
