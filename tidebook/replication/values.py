"""Convert the positional text cells of a change record to named, typed columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidebook.functions.logic import any_of, column_named, first_match, null_as_false
from tidebook.functions.text import convert_text
from tidebook.operators.rows import create_literal_df
from tidebook.replication.messages import RELATION_SCHEMA_COLUMNS, committed_changes
from tidebook.sources.pages import ARRIVAL_ORDER, build_quarantine_rows

# PostgreSQL type OIDs with a Spark equivalent. Text, time, JSON and all other types remain strings.
TYPES_BY_ID = {
    16: "boolean",
    17: "binary",
    20: "bigint",
    21: "smallint",
    23: "int",
    701: "double",
    1082: "date",
    1114: "timestamp_ntz",
    1184: "timestamp",
}
NUMERIC_TYPE_ID = 1700
UNCONSTRAINED_NUMERIC = "decimal(38,9)"
MAX_PRECISION = 38
# Names reserved for the metadata columns of changes and replicas.
RESERVED_COLUMNS = {
    "lsn",
    "op",
    "deleted_ts",
    "_is_deleted",
    "_is_folded",
    "_origin",
    "_place",
    "_rejection",
}


def stored_name(name: str) -> str:
    """Return a source column's name in a replica. `op` becomes `op_`, and `op_` becomes `op__` to avoid a collision."""
    return f"{name}_" if name.lower().rstrip("_") in RESERVED_COLUMNS else name


def to_source_name(name: str) -> str:
    """Return a replica column's name in the source; the inverse of `stored_name`."""
    return (
        name.removesuffix("_") if name.lower().rstrip("_") in RESERVED_COLUMNS else name
    )


def to_spark_type(type_id: int | None, type_modifier: int | None) -> str:
    """Map a PostgreSQL type to a Spark type. A numeric's modifier is encoded as `(precision << 16) + scale + 4`."""
    if type_id != NUMERIC_TYPE_ID:
        return TYPES_BY_ID.get(type_id, "string")
    if type_modifier is None or type_modifier < 4:
        return UNCONSTRAINED_NUMERIC
    precision, scale = divmod(type_modifier - 4, 1 << 16)
    return (
        f"decimal({precision},{scale})"
        if 0 < precision <= MAX_PRECISION and scale <= precision
        else "string"
    )


def cast_text_value(text: Column, target_type: str) -> Column:
    """Cast a value in PostgreSQL text format to `target_type`, returning null if the cast fails."""
    if target_type == "boolean":
        return F.when(text.isin("t", "f"), text == "t")
    if target_type == "binary":
        return F.when(
            F.length(text) % 2 == 0,
            F.try_to_binary(F.substr(text, F.lit(3)), F.lit("hex")),
        )
    return convert_text(text, target_type)


def retyped(value: Column, source_type: str, target_type: str) -> Column:
    """Cast a value to `target_type` via string, returning null if the cast fails."""
    return (
        value
        if source_type == target_type
        else value.cast("string").try_cast(target_type)
    )


def get_column_types(schemas: Sequence[Row]) -> dict[str, str]:
    """Map the `stored_name` of every column in a table's schema history to its latest Spark type."""
    columns = (
        column
        for schema in schemas
        for column in schema.columns or ()
        if column and column.name is not None
    )
    return {
        stored_name(column.name): to_spark_type(column.type_id, column.atttypmod)
        for column in columns
    }


def get_key_columns(schemas: Sequence[Row]) -> list[str]:
    """Return the primary key columns of a table's latest schema."""
    columns = (
        column for schema in schemas[-1:] for column in schema.columns or () if column
    )
    return [
        stored_name(column.name)
        for column in columns
        if column.part_of_pkey and column.name is not None
    ]


def build_typed_changes(
    messages_df: DataFrame,
    schemas: Sequence[Row],
    key_types: Mapping[str, str],
    allowed_columns: Collection[str] | None = None,
    type_overrides: Mapping[str, str] | None = None,
    committed_after: int | None = None,
) -> DataFrame:
    """Return a table's committed changes, with every column in its `schemas` cast to its latest type.

    `key_types` maps the key columns to their types. A change with a null key column, or with a cell that the database
    didn't send, is marked as rejected (see `get_rejected_changes`). The columns `lsn`, `op` and, for deletes,
    `deleted_ts` are added. Source columns use their `stored_name` in both the output and the arguments. Transactions
    committed at or before the LSN `committed_after` are excluded.
    """
    column_types = dict(key_types)
    column_positions = defaultdict(lambda: defaultdict(list))
    for schema in schemas:
        for position, column_def in enumerate(schema.columns or ()):
            name = column_def and column_def.name and stored_name(column_def.name)
            if name is not None and (
                name in key_types or allowed_columns is None or name in allowed_columns
            ):
                column_types[name] = to_spark_type(
                    column_def.type_id, column_def.atttypmod
                )
                column_positions[name][position, column_types[name]].append(
                    schema.layout_from
                )
    column_types = {
        name: (type_overrides or {}).get(name, source_type)
        for name, source_type in column_types.items()
    }

    def decode_cell(position: int, source_type: str, target_type: str) -> Column:
        cell = F.get("cells", position)
        value = cast_text_value(
            F.when(cell["col_data_category"] == "t", cell["col_data"]), source_type
        )
        return retyped(value, source_type, target_type)

    def build_column(name: str) -> Column:
        cases = [
            (
                F.col("layout_from").isin(*schema_lsns),
                decode_cell(*position_and_type, column_types[name]),
            )
            for position_and_type, schema_lsns in column_positions[name].items()
        ]
        return first_match(*cases).cast(column_types[name]).alias(name)

    has_unsent_cell = F.exists(
        "cells", lambda cell: ~null_as_false(cell["col_data_category"].isin("t", "n"))
    )
    schemas_df = create_literal_df(
        messages_df.sparkSession,
        RELATION_SCHEMA_COLUMNS,
        (row.asDict(True).values() for row in schemas),
    )
    changes_df = committed_changes(messages_df, F.broadcast(schemas_df))
    if committed_after is not None:
        changes_df = changes_df.filter(F.col("commit_lsn") > committed_after)
    typed_df = changes_df.select(
        *map(build_column, column_types),
        "lsn",
        "op",
        F.expr("if(op = 'D', commit_ts, NULL) AS deleted_ts"),
        F.struct(
            F.col("relation_name").alias("resource"), *ARRIVAL_ORDER, "cells"
        ).alias("_origin"),
        F.when(has_unsent_cell, "cell not sent").alias("_rejection"),
    )
    has_null_key = any_of(column_named(name).isNull() for name in key_types)
    return typed_df.withColumn(
        "_rejection", F.coalesce("_rejection", F.when(has_null_key, "null key"))
    )


def get_accepted_changes(typed_df: DataFrame) -> DataFrame:
    """Return the changes from `build_typed_changes` that can be applied."""
    return typed_df.filter("_rejection IS NULL").drop("_origin", "_rejection")


def get_rejected_changes(typed_df: DataFrame) -> DataFrame:
    """Return the rejected changes from `build_typed_changes`, using the quarantine table schema."""
    return build_quarantine_rows(
        typed_df.select("_origin.*", "_rejection"),
        F.col("_rejection"),
        F.to_json("cells"),
    )
