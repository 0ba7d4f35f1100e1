"""Helpers for building test inputs and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tidebook import Rules, Warehouse
from tidebook.operators.nested import flatten_structs
from tidebook.sources.raw import PAGES_TABLE, RAW_TABLES, get_id_column, get_raw_schema
from tidebook.sources.store import Table


def at(timestamp):
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


NOW = at("2025-06-30T07:00")
RULES = Rules(as_of=NOW)
REQUIRED_TIMESTAMP_COLUMNS = (
    "createdate",
    "created_at",
    "created",
    "occurred_at",
    "loaded_at",
)


def make_df(spark, schema, records):
    """Build a DataFrame from dicts. Columns missing from a record are null."""
    records_json = json.dumps(list(records), default=lambda value: value.isoformat())
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), f"array<struct<{schema}>>"))
    )


def raw_table(spark, table, records):
    """Build a raw table DataFrame with default ids and required timestamps."""
    defaults = dict.fromkeys(REQUIRED_TIMESTAMP_COLUMNS, NOW)
    full_records = (
        {get_id_column(table): f"{table}-{n}", **defaults, **record}
        for n, record in enumerate(records)
    )
    return make_df(spark, get_raw_schema(table), full_records)


def make_warehouse(spark, rules=RULES, **tables):
    """Build a warehouse from the given raw records. All other tables are empty."""
    return Warehouse(
        lambda table: flatten_structs(raw_table(spark, table, tables.get(table, []))),
        rules,
    )


def subscription(workspace_id, dollars=10, quantity=1, status="active", **overrides):
    cents = int(Decimal(str(dollars)) * 100)
    foreign_keys = {
        "metadata": {"workspace_id": workspace_id},
        "customer_id": workspace_id,
    }
    return {
        **foreign_keys,
        "unit_amount": cents,
        "quantity": quantity,
        "status": status,
        **overrides,
    }


def make_paying_warehouse(spark, monthly_dollars, first_month=(2024, 1), rules=RULES):
    """Build a warehouse with one workspace per name, each paying the listed amounts in consecutive months."""
    invoices = []
    for name, amounts in monthly_dollars.items():
        for offset, dollars in enumerate(amounts):
            year, month = divmod(first_month[0] * 12 + first_month[1] - 1 + offset, 12)
            created = at(f"{year}-{month + 1:02d}-15")
            if dollars is not None:
                invoices.append(
                    {
                        "subscription_id": name,
                        "status": "paid",
                        "amount_paid": dollars * 100,
                        "created": created,
                    }
                )
    return make_warehouse(
        spark,
        rules,
        app_workspaces=[{"id": name} for name in monthly_dollars],
        billing_subscriptions=[
            subscription(name, 100, id=name) for name in monthly_dollars
        ],
        billing_invoices=invoices,
    )


def run_time(run):
    return at(f"2025-05-{run:02d}T00:00")


def make_page(connector, resource, items, run=1, **overrides):
    """Build a landed page record containing `items`. A string or None is used directly as the body."""
    items_keys = {
        "billing": "data",
        "support": resource,
        "app_db": "messages" if resource == "changes" else "rows",
    }
    body = (
        json.dumps({items_keys.get(connector, "results"): items})
        if isinstance(items, list)
        else items
    )
    return {
        "connector": connector,
        "resource": resource,
        "run_at": run_time(run),
        "body": body,
        **overrides,
    }


def make_pages_df(spark, pages, first_id=0):
    defaults = {"archived": False, "fetched_at": NOW}
    records = (
        {"page_id": page_id, **defaults, **page}
        for page_id, page in enumerate(pages, first_id)
    )
    return make_df(spark, get_raw_schema(PAGES_TABLE), records)


def rows(df, *columns):
    """Collect rows as tuples with UTC timestamps, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_by_key(df, key, *columns):
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    records = rows(df, key, *columns)
    assert len(records) == len({row[0] for row in records}), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in records}


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in (*RAW_TABLES, PAGES_TABLE):
        connection.sql(f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'")
    return connection


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same rows in any order, with a tolerance for floating-point columns."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    float_columns = [column.name for column in actual.schema if column.type == "double"]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    def split_rows(table):
        records = table.to_pylist()
        return sorted(
            (
                (
                    tuple(_normalize_value(row[n]) for n in exact_columns),
                    [row[n] for n in float_columns],
                )
                for row in records
            ),
            key=repr,
        )

    actual_rows = split_rows(actual)
    expected_rows = split_rows(expected)
    assert Counter(key for key, _ in actual_rows) == Counter(
        key for key, _ in expected_rows
    )
    for (key, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        for name, a, b in zip(
            float_columns, actual_floats, expected_floats, strict=True
        ):
            assert (
                a is b
                if None in (a, b)
                else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            ), (key, name)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value.normalize() if isinstance(value, Decimal) else value


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(table_name, after=0):
    """Allow `after` commits to the table, then inject and expect a failure between writing and publishing files."""
    original_publish = Table._publish
    remaining_commits = [None] * after

    def publish_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            if not remaining_commits:
                raise SimulatedJobFailure("stopped for the test")
            remaining_commits.pop()
        original_publish(table, *args)

    with mock.patch.object(Table, "_publish", publish_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def opened_paths():
    """Yield a list that records the table name and path of every data directory opened inside the block."""
    original_files, opened = Table._files, []

    def record_and_open(table, schema, paths):
        opened.extend((table.path.rpartition("/")[2], path) for path in paths)
        return original_files(table, schema, paths)

    with mock.patch.object(Table, "_files", record_and_open):
        yield opened


@contextmanager
def written_plans():
    """Yield a dict that records the physical plan of the last write to each table inside the block."""
    original_parquet = DataFrameWriter.parquet
    plans = {}

    def record_and_write(writer, path, **options):
        plans[Path(path).parents[1].name] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_parquet(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans
