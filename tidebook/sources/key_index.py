"""Bucketed key index for locating a batch's existing rows without shuffling the stored table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_BUCKETS = 8
# Spark's default limit on the bucket count. Once it is reached, buckets grow larger instead.
MAX_BUCKETS = 100_000
KEYS_PER_BUCKET = 4_000_000
# Each append adds a file per bucket and leaves stale entries for rewritten rows until the index is rebuilt.
MAX_ADDITIONS = 100
# Up to this many keys are looked up with an IN filter, which enables bucket pruning and Parquet page skipping.
SMALL_KEY_SET_LIMIT = 200


def serialize_key(keys: Sequence[str]) -> Column:
    """Serialize key columns to a non-null JSON string that is unchanged if a numeric column becomes a string."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in keys)))


@dataclass(frozen=True)
class KeyIndex:
    """An index mapping each `key` to the `folder` its row was written to, stored in `name` under the table's `root`.

    The index is append-only. An entry is valid only while its folder belongs to the table, so uncommitted or
    superseded writes need no rollback.
    """

    name: str
    keys: list[str]
    buckets: int
    entries: int = 0
    additions: int = 0

    @classmethod
    def build(cls, root: str, keys: Sequence[str], entries: DataFrame) -> KeyIndex:
        """Build a new index, deriving the bucket count from the number of initial `entries`."""
        entry_count = entries.count()
        num_buckets = min(max(MIN_BUCKETS, entry_count // KEYS_PER_BUCKET), MAX_BUCKETS)
        return cls(f"keys/{uuid.uuid4().hex}", list(keys), num_buckets).add(
            root, entries, entry_count
        )

    def serves(self, keys: Sequence[str]) -> bool:
        """Return whether the index is built on `keys` and is within its bucket capacity and append limit."""
        has_capacity = (
            self.entries < 4 * KEYS_PER_BUCKET * self.buckets
            or self.buckets == MAX_BUCKETS
        )
        return (
            self.keys == list(keys) and has_capacity and self.additions < MAX_ADDITIONS
        )

    def add(self, root: str, entries: DataFrame, entry_count: int) -> KeyIndex:
        """Append `entries` as one sorted file per bucket and return the updated index."""
        with self._declared(entries.sparkSession, root) as table:
            entries.repartition(self.buckets, "key").write.insertInto(table)
        return replace(
            self, entries=self.entries + entry_count, additions=self.additions + 1
        )

    def find(self, root: str, batch_df: DataFrame) -> DataFrame:
        """Return the entries matching the keys of a cached batch. Only the batch is broadcast or shuffled."""
        spark = batch_df.sparkSession
        keys_df = batch_df.select(serialize_key(self.keys).alias("key"))
        with self._declared(spark, root) as table:
            entries = spark.table(table)
        key_count, min_key, max_key = keys_df.agg(
            F.count("*"), F.min("key"), F.max("key")
        ).first()
        if key_count <= SMALL_KEY_SET_LIMIT:
            return entries.filter(
                F.col("key").isin([key for (key,) in keys_df.collect()])
            )
        return entries.filter(F.col("key").between(min_key, max_key)).join(
            keys_df, "key", "left_semi"
        )

    @contextmanager
    def _declared(self, spark: SparkSession, root: str) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark reads bucketing metadata only from the catalog. Dropping an external table preserves its files.
        """
        table = f"key_index_{uuid.uuid4().hex}"
        location = f"{root}/{self.name}".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""
            CREATE TABLE {table} (key STRING, folder STRING) USING parquet
            CLUSTERED BY (key) SORTED BY (key) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )
        try:
            yield table
        finally:
            spark.sql(f"DROP TABLE {table}")
