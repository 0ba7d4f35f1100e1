"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Here each write goes to its own
directory and is then published by a small numbered commit file, which lists the table's active paths along with the
job's checkpoint (`state`). A job that fails at any point leaves the previous version and its checkpoint intact.

The unit of change is a partition, or the whole table if it is unpartitioned. Files are never deleted. Concurrency is
optimistic: if two writers start from the same version, the second to commit gets a `FileExistsError` and has no effect.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from itertools import chain, count
from posixpath import dirname
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tidebook.functions.logic import quoted
from tidebook.operators.merge import (
    union_with_schema_evolution,
    upsert,
    semi_join,
    anti_join,
)
from tidebook.operators.rows import collect_bounded, create_literal_df
from tidebook.operators.spans import Bounds, ValueRanges, merge_ranges
from tidebook.session import configure_session
from tidebook.sources.files import Folder
from tidebook.sources.key_index import KeyIndex, serialize_key
from tidebook.sources.scratch import cached

WRITE_COLUMN = "_write"
# Every table version is retained, and Snappy, Spark's default, compresses ids and hashes poorly.
COMPRESSION = "zstd"
# Compaction fan-in: this many writes at one level are compacted into a single write at the next.
FOLD_WRITES = 16
# A hash-partitioned table uses the smallest of these partition counts that keeps partitions under the size below.
HASH_PARTITIONS = (16, 64, 256, 1024, 4096, 16384, 65536)
HASH_PARTITION_BYTES = 128 * 2**20

State = Mapping[str, Any]
TransformFn = Callable[[DataFrame], DataFrame]
MergeFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class WriteMetadata:
    """A write's partitions and value ranges. `folds` is its compaction level, which is set only for appends."""

    partitions: list[str] = field(default_factory=list)
    spans: dict[str, Bounds] = field(default_factory=dict)
    folds: int | None = None


@dataclass(frozen=True)
class Commit:
    """One table version. `paths` are relative to `data` and point to whole writes or their still-active partitions."""

    schema: dict | None = None
    paths: list[str] = field(default_factory=list)
    state: dict[str, Any] = field(default_factory=dict)
    partition_by: str | None = None
    writes: dict[str, WriteMetadata] = field(default_factory=dict)
    index: KeyIndex | None = None


class Table:
    """A snapshot of a table as of when it was opened, plus any writes made through this instance.

    `partition_by` names a non-null column whose values are safe as directory names: dates, numbers or plain words. With
    `partition_value`, that column is derived for partitioning only and hidden from readers. With `indexed_keys`, the
    `KeyIndex` used by merges and keyed appends is maintained from the first write instead of being built lazily. Each
    write accepts a `state` to commit with its rows; existing entries that it omits are preserved.

    Rows are shuffled by partition to avoid small files. Columns defined in `formulas` are computed from the other
    columns after the shuffle, which reduces shuffle size. With `rebalance=False` there is no shuffle, and each task
    writes a file to every partition it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        indexed_keys: Sequence[str] = (),
        formulas: Mapping[str, Column] | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._derived = (
            {} if partition_value is None else {partition_by: partition_value}
        )
        self._indexed_keys = indexed_keys
        self._formulas = dict(formulas or {})
        self._rebalance = rebalance
        self._folder = Folder(spark, self.path)
        self._data = f"{self.path}/data"
        self.version = self._newest_version()
        self._current = self._read_commit(self.version)

    @property
    def exists(self) -> bool:
        """Whether anything, even an empty batch, has been written."""
        return self._current.schema is not None

    @property
    def state(self) -> State:
        """The checkpoint state that jobs committed with their writes."""
        return self._current.state

    @property
    def schema(self) -> StructType:
        """The table schema, which is empty before the first write."""
        return (
            StructType.fromJson(self._current.schema) if self.exists else StructType()
        )

    def time_in_state(self, key: str) -> datetime | None:
        """Parse the ISO-8601 timestamp stored in the state under `key`, or return None if it is unset."""
        return datetime.fromisoformat(self.state[key]) if self.state.get(key) else None

    def first_state(self, predicate: Callable[[State], bool], since: int = 1) -> State:
        """Return the earliest state that satisfies `predicate`, starting from version `since`.

        This is a binary search: the predicate must stay true once satisfied, and must be true of the current state.
        """
        version = bisect_left(
            range(self.version),
            True,
            since,
            key=lambda v: predicate(self._read_commit(v).state),
        )
        return self._read_commit(version).state

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as sorted strings."""
        return sorted(
            {
                _parse_partition_value(folder)
                for folder in self._folders()
                if dirname(folder)
            }
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df` as strings."""
        values_df = (
            df.withColumns(self._derived)
            .select(F.col(self.partition_by).cast("string"))
            .distinct()
        )
        return [
            value for (value,) in collect_bounded(values_df, "partitions in one batch")
        ]

    def size(self, partitions: Collection[str] | None = None) -> int:
        """Return the size in bytes of the table's files, optionally limited to `partitions`."""
        return sum(
            self._folder.size(f"data/{path}") for path in self._select(partitions)
        )

    def read(
        self, partitions: Collection[str] | None = None, near: ValueRanges | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to `partitions` (values as strings) and the value ranges in `near`."""
        df = self._scan(self._select(partitions, near))
        return df.filter(near.condition()) if near else df

    def appended_since(self, version: int) -> DataFrame:
        """Return the rows added after `version`. Assumes there have been only appends since, and no compaction."""
        return self._scan(
            set(self._current.paths) - set(self._read_commit(version).paths)
        )

    def locate(self, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the `key` (from `serialize_key`) and `folder` of each stored row whose key is in a cached batch."""
        self._current = replace(
            self._current, index=self._index_on(keys, self._current)
        )
        active_df = create_literal_df(
            self.spark, {"folder": "string"}, zip(self._folders())
        )
        return self._current.index.find(self.path, batch_df).join(
            F.broadcast(active_df), "folder", "left_semi"
        )

    def replace(self, df: DataFrame, state: State | None = None) -> None:
        """Overwrite the table with `df`."""
        self._write(df, (), state, WriteMetadata())

    def append(
        self,
        df: DataFrame,
        state: State | None = None,
        spans: Iterable[ValueRanges] = (),
    ) -> None:
        """Append `df`, recording its value ranges (`spans`) for data skipping. New columns are null in older rows."""
        metadata = WriteMetadata(
            spans={ranges.column: ranges.bounds for ranges in spans}, folds=0
        )
        if self.exists:
            self._rewrite(
                (),
                lambda existing_df: union_with_schema_evolution(existing_df, df),
                state,
                metadata,
            )
        else:
            self._write(df, (), state, metadata)

    def append_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        state: State | None = None,
        growing: str | None = None,
    ) -> None:
        """Append the rows of `df` (unique by `keys`) whose key is not yet in the table, so replays are idempotent.

        Keys are looked up in the table's index. If `growing` names a monotonically increasing numeric key column, such
        as a log position, no index is needed: only rows within the batch's value ranges are read.
        """
        if not self.exists:
            self.replace(df, state)
            return
        with cached(df) as batch_df:
            if growing:
                ranges = ValueRanges.of(batch_df, growing)
                existing_df = semi_join(self.read(near=ranges), batch_df, keys)
                self.append(anti_join(batch_df, existing_df, keys), state, [ranges])
            else:
                existing_df = self.locate(batch_df, keys).selectExpr("key AS _held")
                self.append(
                    batch_df.join(
                        existing_df, serialize_key(keys) == F.col("_held"), "left_anti"
                    ),
                    state,
                )
        self.fold()

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        state: State | None = None,
        merge_fn: MergeFn = upsert,
        keys_move: bool = True,
    ) -> None:
        """Merge `df` (unique by `keys`) into its target partitions and the partitions that currently contain its keys.

        `merge_fn(existing_df, batch_df, keys)` returns the new contents of those partitions; the default is an upsert.
        No other partition is read. If the key determines the partition, pass `keys_move=False` to skip the key lookup.
        An unpartitioned table is merged with `amend` if it has `indexed_keys`, and is fully rewritten otherwise.
        """
        if not self.exists:
            self.replace(df, state)
        elif self._indexed_keys and not (
            self.partition_by or self._current.partition_by
        ):
            self.amend(df, keys, state, merge_fn)
        elif not self.partition_by or self.partition_by != self._current.partition_by:
            self.replace(merge_fn(self.read(), df, keys), state)
        else:
            with cached(df) as batch_df:
                affected_partitions = self.partitions_of(batch_df)
                if keys_move:
                    affected_partitions += map(
                        _parse_partition_value, self._holding(batch_df, keys)
                    )
                self.update(
                    affected_partitions,
                    lambda existing_df: merge_fn(existing_df, batch_df, keys),
                    state,
                )

    def amend(
        self,
        df: DataFrame,
        keys: Sequence[str],
        state: State | None = None,
        merge_fn: MergeFn = upsert,
    ) -> None:
        """Merge `df` into an append-oriented table, rewriting only the directories that contain matching keys."""
        if not self.exists:
            self.replace(df, state)
            return
        with cached(df) as batch_df:
            matched_folders = self._holding(batch_df, keys)
            levels = {
                self._current.writes[_parse_write_id(folder)].folds
                for folder in matched_folders
            }
            metadata = WriteMetadata(
                folds=None if None in levels else max(levels, default=0)
            )
            self._rewrite(
                matched_folders,
                lambda existing_df: merge_fn(existing_df, batch_df, keys),
                state,
                metadata,
            )
        self.fold()

    def update(
        self,
        partitions: Collection[str] | None,
        transform: TransformFn,
        state: State | None = None,
        near: ValueRanges | None = None,
    ) -> None:
        """Rewrite the directories that `read` would scan by applying `transform`. Rows may move to any partition."""
        self._rewrite(self._select(partitions, near), transform, state, WriteMetadata())

    def fold(self, appends: int = FOLD_WRITES) -> None:
        """Compact recent appends into one write once their count reaches `appends`, to limit the directory count."""
        for level in count():
            eligible = {
                write_id: meta
                for write_id, meta in self._current.writes.items()
                if meta.folds == level
            }
            if len(eligible) < (FOLD_WRITES if level else appends):
                return
            columns = set.intersection(*(set(meta.spans) for meta in eligible.values()))
            ranges = {
                name: merge_ranges(
                    chain(*(meta.spans[name] for meta in eligible.values()))
                )
                for name in columns
            }
            paths = [
                path
                for path in self._current.paths
                if _parse_write_id(path) in eligible
            ]
            self._rewrite(
                paths, lambda df: df, None, WriteMetadata(spans=ranges, folds=level + 1)
            )

    def record(self, state: State) -> None:
        """Commit a state update without changing any rows."""
        self._publish(self._current, state)

    def _holding(self, batch_df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Return the directories that contain any key from a cached batch."""
        rows = collect_bounded(
            self.locate(batch_df, keys).select("folder").distinct(),
            "folders with a batch's keys",
        )
        return [folder for (folder,) in rows]

    def _folders(self, paths: Iterable[str] | None = None) -> set[str]:
        """Return the leaf directories of the given active paths, or of all active paths by default."""

        def list_subdirs(path: str) -> list[str]:
            return (
                []
                if dirname(path)
                else [
                    f"{path}/{name}" for name in self._current.writes[path].partitions
                ]
            )

        return {
            f
            for path in (self._current.paths if paths is None else paths)
            for f in list_subdirs(path) or [path]
        }

    def _select(
        self, partitions: Collection[str] | None, near: ValueRanges | None = None
    ) -> Collection[str]:
        paths, writes = self._current.paths, self._current.writes
        if near:
            paths = [
                path
                for path in paths
                if near.overlaps(writes[_parse_write_id(path)].spans.get(near.column))
            ]
        if partitions is None:
            return paths
        partition_values = set(partitions)
        return {
            folder
            for folder in self._folders(paths)
            if _parse_partition_value(folder) in partition_values
        }

    def _rewrite(
        self,
        replaced_paths: Collection[str],
        transform: TransformFn,
        state: State | None,
        metadata: WriteMetadata,
    ) -> None:
        """Rewrite `replaced_paths` with `transform`, or the whole table if it drops a column or changes its type."""
        paths = set(self._current.paths)
        df = transform(self._scan(replaced_paths))
        parent_paths = paths & set(map(dirname, replaced_paths))
        retained_paths = ((paths - parent_paths) | self._folders(parent_paths)) - set(
            replaced_paths
        )
        new_types = dict(df.dtypes)
        if any(
            new_types.get(column.name) != column.dataType.simpleString()
            for column in self.schema
        ):
            df = transform(self.read())
            retained_paths = ()
            metadata = WriteMetadata()
        self._write(df, retained_paths, state, metadata)

    def _files(self, schema: StructType, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{path}" for path in sorted(paths)))

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._files(self.schema, paths).selectExpr(
            *map(quoted, self.schema.names)
        )

    def _write(
        self,
        df: DataFrame,
        retained_paths: Collection[str],
        state: State | None,
        metadata: WriteMetadata,
    ) -> None:
        write_id = f"{WRITE_COLUMN}=version-{self.version + 1}-{uuid.uuid4().hex}"
        output_df = df.withColumns(self._derived)
        if (
            self._rebalance
            and self.partition_by
            and output_df.schema[self.partition_by].dataType != BooleanType()
        ):
            # Rebalance so that tasks don't each write a file to every partition. Large partitions still span tasks.
            output_df = output_df.hint("rebalance", self.partition_by).withColumns(
                self._formulas
            )
        output_df.write.parquet(
            f"{self._data}/{write_id}",
            partitionBy=self.partition_by,
            compression=COMPRESSION,
        )

        metadata = replace(
            metadata,
            partitions=self._list_partitions(write_id) if self.partition_by else [],
        )
        added_paths = [write_id] if metadata.partitions or not self.partition_by else []
        paths = sorted([*retained_paths, *added_paths])
        all_writes = self._current.writes | {write_id: metadata}
        active_writes = {
            active_id: all_writes[active_id]
            for active_id in map(_parse_write_id, paths)
        }
        commit = Commit(
            df.schema.jsonValue(), paths, {}, self.partition_by, active_writes
        )
        index = self._current.index if retained_paths else None
        if keys := self._indexed_keys or (index and index.keys):
            commit = replace(
                commit,
                index=self._index_on(keys, replace(commit, index=index), added_paths),
            )
        self._publish(commit, state)

    def _index_on(
        self, keys: Sequence[str], commit: Commit, unindexed_paths: Sequence[str] = ()
    ) -> KeyIndex:
        """Return the commit's index extended with `unindexed_paths`, or build one if none is usable for `keys`."""

        def build_entries(paths: Sequence[str]) -> DataFrame:
            folder = F.regexp_extract(
                "_metadata.file_path", f".*/({WRITE_COLUMN}=.*)/", 1
            )
            df = self._files(StructType.fromJson(commit.schema), paths)
            return df.select(serialize_key(keys).alias("key"), folder.alias("folder"))

        if not (commit.index and commit.index.serves(keys)):
            return KeyIndex.build(self.path, keys, build_entries(commit.paths))
        if not unindexed_paths:
            return commit.index
        entries_df = build_entries(unindexed_paths)
        return (
            commit.index.add(self.path, entries_df, n_entries)
            if (n_entries := entries_df.count())
            else commit.index
        )

    def _list_partitions(self, write_id: str) -> list[str]:
        return self._folder.names(f"data/{write_id}/*=*")

    def _publish(self, commit: Commit, state: State | None) -> None:
        commit = replace(commit, state={**self.state, **(state or {})})
        self._folder.create_text(
            _get_commit_path(self.version + 1), json.dumps(asdict(commit))
        )
        self.version += 1
        self._current = commit

    def _read_commit(self, version: int) -> Commit:
        if not version:
            return Commit()
        payload = json.loads(self._folder.read_text(_get_commit_path(version)))
        metadata = payload.get("writes", {})
        index = payload.get("index")
        writes = {
            name: (
                WriteMetadata(**metadata[name])
                if name in metadata
                else WriteMetadata(self._list_partitions(name))
            )
            for name in dict.fromkeys(map(_parse_write_id, payload["paths"]))
        }
        return Commit(
            **payload | {"writes": writes, "index": index and KeyIndex(**index)}
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, stride = 0, 1
        while stride:
            if self._folder.has(_get_commit_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def _get_commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _parse_write_id(path: str) -> str:
    return path.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class Store:
    """A directory of tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        indexed_keys: Sequence[str] = (),
        formulas: Mapping[str, Column] | None = None,
        rebalance: bool = True,
    ) -> Table:
        """Open the named table, which need not exist yet."""
        path = f"{self.path}/{name}"
        return Table(
            self.spark,
            path,
            partition_by,
            partition_value,
            indexed_keys,
            formulas,
            rebalance,
        )

    def hashed_table(
        self, name: str, keys: Sequence[str], expected_bytes: int = 0
    ) -> Table:
        """Open a table hash-partitioned by `keys`, so that a merge rewrites at most one partition per row.

        The partition count is based on the table's size or `expected_bytes`, whichever is larger. When the table
        outgrows that count, the next merge rewrites it once into four times as many partitions.
        """
        table = self.table(name)
        partitions = table.partitions()
        estimated_bytes = max(
            expected_bytes, table.size(partitions[:1]) * len(partitions)
        )
        min_partitions = max(
            estimated_bytes / HASH_PARTITION_BYTES,
            1 + max(map(int, partitions), default=0),
        )
        modulus = next(
            (n for n in HASH_PARTITIONS if n >= min_partitions), HASH_PARTITIONS[-1]
        )
        return self.table(
            name,
            f"key_hash_of_{modulus}_",
            F.pmod(F.xxhash64(serialize_key(keys)), F.lit(modulus)),
        )

    def area(self, name: str) -> Store:
        """Return a store rooted at the subdirectory `name`."""
        return Store(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()
