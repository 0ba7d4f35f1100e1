"""Ingest full source-system exports into flat raw tables, without deduplication, trimming or case normalization."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import period_start
from tidebook.operators.nested import SEPARATOR, explode_to_child_table, flatten_structs
from tidebook.operators.rows import union_all
from tidebook.session import map_concurrently
from tidebook.sources.exports import read_export
from tidebook.sources.raw import (
    LOAD_TIMESTAMP_COLUMN,
    RAW_TABLES,
    Extract,
    get_id_column,
)
from tidebook.sources.store import Store, Table

# Array columns to explode into a child table, `<table>__<column>`, mapped to the child's foreign key column.
CHILD_TABLES = {"support_tickets": {"tags": "ticket_id"}}
# Incremental refreshes read only recent rows from these tables, so they are partitioned by month of the given column.
MONTHLY_PARTITIONED_TABLES = {
    "product_events": "occurred_at",
    "crm_engagements": "created_at",
}


def raw_table(store: Store, name: str) -> Table:
    """Return the named raw table. Every load overwrites it, so reducing the file count is not worth a shuffle."""
    if name in MONTHLY_PARTITIONED_TABLES:
        return store.table(
            name,
            "month",
            period_start(MONTHLY_PARTITIONED_TABLES[name], "month"),
            rebalance=False,
        )
    return store.table(name)


def ingest_exports(
    export_dir: str, store: Store, loaded_at: datetime, json_lines: bool = False
) -> list[str]:
    """Overwrite each raw table from its JSON export, with `loaded_at` as load timestamp, and return the table names.

    If an export cannot be read, its table keeps the previous load and the error is raised after the others finish.
    """
    dfs_by_table = {}
    for name in RAW_TABLES:
        df = flatten_structs(read_export(store.spark, export_dir, name, json_lines))
        array_columns = CHILD_TABLES.get(name, {})
        dfs_by_table[name] = df.drop(*array_columns)
        for column, parent_key in array_columns.items():
            dfs_by_table[name + SEPARATOR + column] = explode_to_child_table(
                df, get_id_column(name), column, parent_key
            )

    def load_table(name: str) -> None:
        raw_table(store, name).replace(
            dfs_by_table[name].withColumn(LOAD_TIMESTAMP_COLUMN, F.lit(loaded_at))
        )

    map_concurrently(store.spark, load_table, dfs_by_table)
    return list(dfs_by_table)


def ingest_extract(extract: Extract, store: Store) -> None:
    """Overwrite each raw table from a Parquet extract, preserving the extract's load timestamps."""
    map_concurrently(
        store.spark,
        lambda name: raw_table(store, name).replace(extract.read(name)),
        RAW_TABLES,
    )


def profile_loaded_tables(
    read_table: Callable[[str], DataFrame], table_names: Iterable[str]
) -> DataFrame:
    """Count each table's rows, distinct ids, null cells and string characters, for reconciliation with the source."""

    def profile_table(name: str) -> DataFrame:
        df = read_table(name).drop(LOAD_TIMESTAMP_COLUMN)
        null_count_expr = " + ".join(
            f"bigint({column} IS NULL)" for column in df.columns
        )
        char_count_expr = " + ".join(
            f"coalesce(length({column}), 0L)"
            for column, dtype in df.dtypes
            if dtype == "string"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {df.columns[0]}) AS distinct_ids",
            f"coalesce(sum({null_count_expr}), 0) AS null_cells",
            f"coalesce(sum({char_count_expr}), 0) AS text_chars",
        )

    return union_all(map(profile_table, table_names))
