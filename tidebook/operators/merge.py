"""Upserts and schema evolution for merging a new batch into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tidebook.functions.logic import all_of, column_named

SCHEMA_MODES = ("add", "sync")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`. The join is null-safe, so key columns may be null."""
    return _filter_by_keys(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not exist in `right`. The join is null-safe."""
    return _filter_by_keys(left, right, keys, "left_anti")


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right.select(*keys).toDF(*(f"_other_{i}" for i in range(len(keys))))
    return left.join(
        right_keys_df, all_of(map(F.equal_null, keys, right_keys_df.columns)), how
    )


def union_with_schema_evolution(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Union `stored` and `batch` by name, keeping the columns of both.

    A column whose type changed is cast to string, unless both types are numeric, in which case Spark widens it.
    """
    stored_types = {column.name: column.dataType for column in stored.schema}
    string_casts = {
        column.name: column_named(column.name).cast("string")
        for column in batch.schema
        if _has_type_conflict(
            stored_types.get(column.name, column.dataType), column.dataType
        )
    }
    return stored.withColumns(string_casts).unionByName(
        batch.withColumns(string_casts), allowMissingColumns=True
    )


def _has_type_conflict(old: DataType, new: DataType) -> bool:
    return old.typeName() != new.typeName() and not (
        isinstance(old, NumericType) and isinstance(new, NumericType)
    )


def upsert(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], schema_mode: str = "add"
) -> DataFrame:
    """Upsert a batch with unique keys into `stored`; a batch row fully replaces the matching stored row.

    Both schema modes add the batch's new columns, which are null in existing rows. 'sync' also drops columns that are
    missing from the batch.
    """
    if schema_mode not in SCHEMA_MODES:
        raise ValueError(
            f"unknown schema mode {schema_mode!r}; choose from {SCHEMA_MODES}"
        )
    merged_df = union_with_schema_evolution(anti_join(stored, batch, keys), batch)
    return (
        merged_df.select(*map(column_named, batch.columns))
        if schema_mode == "sync"
        else merged_df
    )
