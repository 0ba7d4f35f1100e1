"""The four manually maintained lookup tables, stored as CSV with headers so they can be edited without a release."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators.rows import collect_bounded
from tidebook.rules import Rules
from tidebook.session import map_concurrently
from tidebook.sources.files import Folder

# Each lookup maps to the `Rules` field of the same name. Its first column is the key.
LOOKUP_COLUMNS = {
    "generic_domains": {"domain": "string"},
    "industry_points": {"industry": "string", "industry_score": "int"},
    "segment_points": {"account_segment": "string", "segment_score": "int"},
    "holidays": {"holiday_date": "date", "holiday_name": "string"},
}
# Lookups are inlined into query plans as literals, so their size is limited.
MAX_LOOKUP_ROWS = 10_000


def read_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.csv`, failing if the header or any value does not match the schema."""
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in LOOKUP_COLUMNS[name].items()
    )
    return spark.read.csv(
        f"{folder}/{name}.csv",
        schema,
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
    )


def seed_lookups(
    spark: SparkSession,
    folder: str,
    rules: Rules,
    names: Iterable[str] = tuple(LOOKUP_COLUMNS),
) -> None:
    """Create any missing lookup files from the values in `rules`."""
    lookup_dir = Folder(spark, folder)
    for name in names:
        if not lookup_dir.has(f"{name}.csv"):
            entries = getattr(rules, name)
            rows = entries.items() if isinstance(entries, Mapping) else zip(entries)
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="\n").writerows(
                [LOOKUP_COLUMNS[name], *rows]
            )
            lookup_dir.create_text(f"{name}.csv", buffer.getvalue())


def apply_lookups(
    spark: SparkSession,
    folder: str,
    rules: Rules,
    names: Iterable[str] = tuple(LOOKUP_COLUMNS),
) -> Rules:
    """Return a copy of `rules` with the named lookups loaded from `folder`, seeding missing files from `rules`."""

    def load_entries(name: str) -> tuple | dict:
        rows = collect_bounded(
            read_lookup(spark, folder, name), f"rows in lookup {name}", MAX_LOOKUP_ROWS
        )
        if any(None in tuple(row) for row in rows):
            raise ValueError(f"lookup {name} has an empty cell")
        return (
            tuple(row[0] for row in rows)
            if len(LOOKUP_COLUMNS[name]) == 1
            else dict(map(tuple, rows))
        )

    names = tuple(names)
    seed_lookups(spark, folder, rules, names)
    return replace(
        rules,
        **dict(zip(names, map_concurrently(spark, load_entries, names), strict=True)),
    )
