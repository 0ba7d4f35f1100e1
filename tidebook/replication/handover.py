"""Bootstrap a replica from an existing table instead of from snapshot pages."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from tidebook.functions.logic import all_of, column_named
from tidebook.replication.replicas import (
    Publication,
    Replica,
    replicate,
    raise_on_replication_errors,
)
from tidebook.replication.values import retyped, stored_name
from tidebook.sources.store import Store


def bootstrap_replica(
    source_df: DataFrame,
    store: Store,
    table_name: str,
    key_columns: Sequence[str],
    snapshot_lsn: int,
    allowed_columns: Collection[str] | None = None,
    type_overrides: Mapping[str, str] | None = None,
) -> Replica:
    """Store `source_df`, which holds every transaction committed up to `snapshot_lsn`, as a replica's initial snapshot.

    Subsequent replication of `table_name` into `store` applies only the transactions committed after that LSN, even if
    their changes were logged before it. It keeps `key_columns` and `allowed_columns` (default all), including columns
    added later, and casts columns according to `type_overrides`. A table without key columns is insert-only.

    Rows with a null in any key column are dropped, and rows unchanged since the snapshot have a null `lsn`.
    `source_df` is read only once: calling again with the same settings is a no-op, while different settings
    reinitialize the replica.
    """
    overrides = {
        column: DataType.fromDDL(dtype).simpleString()
        for column, dtype in (type_overrides or {}).items()
    }
    column_types = {
        column: overrides.get(column, source_type)
        for column, source_type in source_df.dtypes
    }
    if missing_keys := [column for column in key_columns if column not in column_types]:
        raise ValueError(
            f"the source of {table_name} lacks the key column {', '.join(missing_keys)}"
        )
    settings = {
        "key": {stored_name(column): column_types[column] for column in key_columns},
        "insert_only": not key_columns,
        "allowed_columns": (
            None
            if allowed_columns is None
            else sorted(map(stored_name, allowed_columns))
        ),
        "type_overrides": {
            stored_name(column): dtype for column, dtype in overrides.items()
        },
        "committed_after": snapshot_lsn,
    }
    snapshot = Replica(table_name).snapshot(store)
    if snapshot.state.get("handover") != settings:
        columns = (
            retyped(column_named(column), source_type, column_types[column]).alias(
                stored_name(column)
            )
            for column, source_type in source_df.dtypes
            if column in key_columns
            or allowed_columns is None
            or column in allowed_columns
        )
        valid_df = source_df.select(*columns).filter(
            all_of(column_named(column).isNotNull() for column in settings["key"])
        )
        snapshot.replace(
            valid_df.selectExpr("*", "bigint(NULL) AS lsn", "false AS _is_deleted"),
            {"handover": settings},
        )
    return Replica(table_name)


def replicate_from_table(
    source_df: DataFrame,
    pages_df: DataFrame,
    store: Store,
    table_name: str,
    key_columns: Sequence[str],
    snapshot_lsn: int,
    allowed_columns: Collection[str] | None = None,
    type_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Bootstrap the replica if needed, apply any pending log pages, and return the replica's rows."""
    replica = bootstrap_replica(
        source_df,
        store,
        table_name,
        key_columns,
        snapshot_lsn,
        allowed_columns,
        type_overrides,
    )
    raise_on_replication_errors(replicate(pages_df, store, Publication.of(replica)))
    return replica.read(store)
