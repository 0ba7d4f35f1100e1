"""DataFrame helpers for deduplication, ranking, unions and schema alignment."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

MAX_COLLECTED_ROWS = 100_000


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`.

    Spark plans a rank filtered to 1 as a window group limit that also runs before the shuffle. A hot key therefore
    shuffles only one row per input partition to the task that does the final ranking.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the greatest `order_by` values. Nulls rank last."""
    return get_first_per_key(df, keys, [F.desc_nulls_last(name) for name in order_by])


def get_top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `sort_position`. Only those rows are moved to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("sort_position", F.row_number().over(Window.orderBy(*order_by)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in `schema` (name to type), filling any that `df` lacks with null."""
    existing = set(df.columns)
    return df.select(
        *(
            (F.col(name) if name in existing else F.lit(None))
            .try_cast(dtype)
            .alias(name)
            for name, dtype in schema.items()
        )
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect metadata, such as run times or column names. Raise rather than truncate if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[Any]] = ()
) -> DataFrame:
    """Create a small config or metadata DataFrame as a literal in the query plan, so it needs no Python worker."""
    records = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows],
        default=lambda v: v.isoformat(),
    )
    fields = ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records), f"array<struct<{fields}>>"))
    )
