"""Incrementally update stored replicas from landed snapshot and change log pages.

Landed messages are first added to a stored log, which buffers changes indefinitely until their commit arrives. A
replica then appends the row images of the transactions that the new messages belong to, so cost scales with batch size
rather than replica size. Reads keep the highest LSN per key (merge-on-read), and deletes leave a tombstone, so
out-of-order and duplicate messages are harmless. `compact_replicas` periodically compacts the appended images.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField

from tidebook.connectors.arrivals import LEDGER_TABLE, PageLedgerDiff, get_run_resources
from tidebook.connectors.bookkeeping import QUARANTINE_KEY, RunLog, collect_runs
from tidebook.functions.logic import all_of, column_named, quoted
from tidebook.functions.text import to_folder_name
from tidebook.operators.merge import union_with_schema_evolution, semi_join, anti_join
from tidebook.operators.rows import get_latest_per_key, create_literal_df, union_all
from tidebook.replication.log import ChangeLog
from tidebook.replication.messages import CONNECTOR, parse_log_entries
from tidebook.replication.values import (
    get_accepted_changes,
    get_column_types,
    cast_text_value,
    get_key_columns,
    get_rejected_changes,
    to_source_name,
    build_typed_changes,
)
from tidebook.session import map_concurrently, run_concurrently
from tidebook.sources.pages import ARRIVAL_ORDER, filter_pages, parse_typed_entries
from tidebook.sources.scratch import cached
from tidebook.sources.store import State, Store, Table

logger = logging.getLogger(__name__)

REPORT_TABLE = "replication-report"
PROFILE_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "is_key": "boolean",
    **dict.fromkeys(("table_rows", "filled_rows", "distinct_values"), "bigint"),
    "value_total": "decimal(38,2)",
}


@dataclass(frozen=True)
class Replica:
    """An application table to replicate. Unspecified settings are inferred from the log's relation messages.

    `key` maps the key columns to their types. An `insert_only` table needs no key, as its rows are never merged.
    `snapshot_columns` gives the column types of its snapshot, which lands as the resource `<name>_snapshot`.
    `allowed_columns` is an allowlist of non-key columns. A source column whose name collides with a reserved column,
    such as `lsn` or `op`, gets a trailing underscore. `type_overrides` and `committed_after` are set when bootstrapping
    from an existing table; see `tidebook.replication.handover`.
    """

    name: str
    key: Mapping[str, str] | None = None
    insert_only: bool = False
    snapshot_columns: Mapping[str, str] | None = None
    allowed_columns: Collection[str] | None = None
    type_overrides: Mapping[str, str] | None = None
    committed_after: int | None = None

    @property
    def snapshot_resource(self) -> str:
        """The name of the resource that holds the initial snapshot."""
        return f"{self.name}_snapshot"

    def described_by(self, schemas: Sequence[Row]) -> Replica:
        """Return a copy with any unspecified key and snapshot columns inferred from the table's schemas."""
        if self.insert_only:
            return replace(self, key={})
        column_types = get_column_types(schemas)
        key_types = self.key or {
            name: column_types[name] for name in get_key_columns(schemas)
        }
        if not key_types:
            raise ValueError(
                "it has no key and is not declared insert-only"
                if schemas
                else "it is not in the log"
            )
        return replace(
            self, key=key_types, snapshot_columns=self.snapshot_columns or column_types
        )

    def table(self, store: Store) -> Table:
        """Return the table of row images. Images appended since the last compaction are in a separate partition."""
        return store.table(to_folder_name(self.name), partition_by="_is_folded")

    def rejects(self, store: Store) -> Table:
        """Return the quarantine table for committed changes that couldn't be applied."""
        return store.table(f"{to_folder_name(self.name)}-rejected")

    def snapshot(self, store: Store) -> Table:
        """Return the initial snapshot table, which holds the rows that predate the log."""
        return store.table(f"{to_folder_name(self.name)}-snapshot")

    def read(self, store: Store) -> DataFrame:
        """Return the replica's current rows, each with the `lsn` of its latest change."""
        return (
            _resolve_row_images(self.table(store))
            .filter("NOT _is_deleted")
            .drop("_is_deleted")
        )


@dataclass(frozen=True)
class Publication:
    """The `tables` to replicate (default: all in the log). `declared` lists only those that need explicit settings."""

    tables: tuple[str, ...] = ()
    declared: tuple[Replica, ...] = ()

    @classmethod
    def of(cls, *replicas: Replica) -> Publication:
        """Create a publication of exactly these replicas."""
        return cls(tuple(replica.name for replica in replicas), replicas)

    def replicas(self, log_tables: Collection[str]) -> list[Replica]:
        """Return the selected replicas, given the names of the tables defined in the log."""
        declared_by_name = {replica.name: replica for replica in self.declared}
        return [
            declared_by_name.get(name) or Replica(name)
            for name in self.tables or sorted(log_tables)
        ]


SEATS = Replica(
    "seats",
    key={"id": "bigint"},
    snapshot_columns={
        "workspace_id": "string",
        "seat_role": "string",
        "is_active": "boolean",
        "login_count": "int",
        "price": "decimal(10,2)",
        "renews_on": "date",
        "last_seen_at": "timestamp",
        "badge": "binary",
        "prefs": "string",
    },
)
AUDIT_LOG = Replica("audit_log", insert_only=True)
ALL_TABLES = Publication(declared=(AUDIT_LOG,))


def replicate(
    pages_df: DataFrame, store: Store, publication: Publication = ALL_TABLES
) -> dict[str, str]:
    """Update the replicas in `store` with the pages that have landed since the last call, including late arrivals.

    Returns an error message for each selected table that failed to replicate. One failure doesn't stop other tables.
    """
    pages_df = filter_pages(pages_df, CONNECTOR)
    ledger_diff = PageLedgerDiff(pages_df, store.table(LEDGER_TABLE))
    with cached(parse_log_entries(ledger_diff.unseen())) as entries_df:
        runs, _ = run_concurrently(
            store.spark,
            lambda: collect_runs(entries_df),
            lambda: ChangeLog(store).add(entries_df),
        )
    late_resources = get_run_resources(ledger_diff.late(ledger_diff.newest_known))
    errors, _ = run_concurrently(
        store.spark,
        lambda: apply_log(pages_df, store, publication, stale_snapshots=late_resources),
        lambda: RunLog(store).add(runs, ledger_diff.version),
    )
    ledger_diff.note()
    return errors


def apply_log(
    snapshot_pages_df: DataFrame,
    store: Store,
    publication: Publication,
    stale_snapshots: Collection[str] = (),
) -> dict[str, str]:
    """Apply the stored log to the replicas. Per-table errors are logged, stored and returned."""
    change_log = ChangeLog(store)
    schemas_by_table = change_log.layouts()

    def try_sync_replica(replica: Replica) -> tuple[str, str | None]:
        schemas = schemas_by_table.get(replica.name, [])
        try:
            snapshot = replica.snapshot(store)
            replica = replace(
                replica, **snapshot.state.get("handover", {})
            ).described_by(schemas)
            needs_snapshot_load = (
                not snapshot.exists or replica.snapshot_resource in stale_snapshots
            )
            if (
                needs_snapshot_load
                and replica.snapshot_columns
                and replica.committed_after is None
            ):
                _upsert_snapshot(
                    snapshot, parse_snapshot_rows(snapshot_pages_df, replica), replica
                )
            _apply_pending_changes(change_log, store, replica, schemas)
        except Exception as exc:
            logger.exception("table %s could not be replicated", replica.name)
            return replica.name, str(exc)
        return replica.name, None

    results = dict(
        map_concurrently(
            store.spark, try_sync_replica, publication.replicas(schemas_by_table)
        )
    )
    report = store.table(REPORT_TABLE)
    if (merged_results := report.state.get("tables", {}) | results) != report.state.get(
        "tables"
    ):
        report_df = create_literal_df(
            store.spark,
            {"table_name": "string", "problem": "string"},
            merged_results.items(),
        )
        report.replace(report_df, {"tables": merged_results})
    return {name: error for name, error in results.items() if error is not None}


def raise_on_replication_errors(errors: Mapping[str, str]) -> None:
    """Raise if `replicate` or `apply_log` returned any errors."""
    if errors:
        raise RuntimeError(
            "; ".join(
                f"{name} was not replicated: {error}" for name, error in errors.items()
            )
        )


def list_stored_replicas(store: Store) -> list[Replica]:
    """Return the replicas in `store` whose last sync succeeded."""
    return [
        Replica(name)
        for name, error in store.table(REPORT_TABLE).state.get("tables", {}).items()
        if not error
    ]


def compact_replicas(store: Store) -> None:
    """Compact each keyed replica that has new row images, so that they no longer have to be merged on read."""
    for table in (replica.table(store) for replica in list_stored_replicas(store)):
        if table.state["key"] and "false" in table.partitions():
            table.replace(
                _resolve_row_images(table).withColumn("_is_folded", F.lit(True))
            )


def profile_replicas(store: Store) -> DataFrame:
    """Profile each column in each stored replica's latest schema, for reconciliation with the source database."""
    schemas_by_table = ChangeLog(store).layouts()

    def profile_replica(replica: Replica) -> DataFrame:
        df = replica.read(store)
        schemas = schemas_by_table[replica.name]

        def build_column_stats(field: StructField) -> list:
            column = column_named(field.name)
            is_exact_numeric = isinstance(field.dataType, IntegralType | DecimalType)
            total = (
                F.try_sum(column.try_cast("decimal(38,9)"))
                if is_exact_numeric
                else F.lit(None)
            )
            metadata = map(
                F.lit,
                (
                    replica.name,
                    to_source_name(field.name),
                    field.name in get_key_columns(schemas),
                ),
            )
            return [
                *metadata,
                F.count("*"),
                F.count(column),
                F.count_distinct(column),
                total.cast("decimal(38,2)"),
            ]

        column_stats = (
            F.struct(*build_column_stats(df.schema[name]))
            for name in get_column_types(schemas[-1:])
            if name in df.columns
        )
        return (
            df.agg(F.array(*column_stats).alias("figures"))
            .select(F.inline("figures"))
            .toDF(*PROFILE_COLUMNS)
        )

    replicas_with_schema = (
        replica
        for replica in list_stored_replicas(store)
        if get_column_types(schemas_by_table.get(replica.name, [])[-1:])
    )
    return union_all(
        [
            create_literal_df(store.spark, PROFILE_COLUMNS),
            *map(profile_replica, replicas_with_schema),
        ]
    )


def parse_snapshot_rows(pages_df: DataFrame, replica: Replica) -> DataFrame:
    """Parse a table's snapshot into typed rows at LSN 0, with their arrival order in `_origin`. Drops null keys."""
    allowed_columns = replica.allowed_columns
    column_types = {
        **replica.key,
        **{
            name: dtype
            for name, dtype in replica.snapshot_columns.items()
            if allowed_columns is None or name in allowed_columns
        },
    }
    fields_ddl = ", ".join(
        f"{quoted(to_source_name(name))} string" for name in column_types
    )
    entries_df = parse_typed_entries(
        pages_df, CONNECTOR, replica.snapshot_resource, fields_ddl
    )
    typed_columns = {
        name: cast_text_value(F.col("item")[to_source_name(name)], dtype).alias(name)
        for name, dtype in column_types.items()
    }
    key_columns = [typed_columns[name] for name in replica.key]
    valid_df = entries_df.filter(
        F.isnotnull("position") & all_of(map(F.isnotnull, key_columns))
    )
    metadata_columns = (
        F.struct(*ARRIVAL_ORDER).alias("_origin"),
        F.expr("0L AS lsn"),
        F.expr("false AS _is_deleted"),
    )
    return valid_df.select(*typed_columns.values(), *metadata_columns)


def _upsert_snapshot(snapshot: Table, df: DataFrame, replica: Replica) -> None:
    """Keep the latest row per key. Stored rows are merged in because their source pages may have been purged."""
    df = union_with_schema_evolution(snapshot.read(), df) if snapshot.exists else df
    snapshot.replace(
        get_latest_per_key(df, [*map(quoted, replica.key)] or ["_origin"], ["_origin"])
    )


def _apply_pending_changes(
    change_log: ChangeLog, store: Store, replica: Replica, schemas: Sequence[Row]
) -> None:
    """Apply the changes added to the log since the replica's last checkpoint.

    This is usually incremental, covering only transactions with a new message: those newly committed, and those that a
    late-arriving message completes. If previously applied changes have been invalidated, for example because their
    schema version changed or an earlier duplicate replaced a message, the replica is rebuilt from the snapshot and the
    full log.
    """
    table = replica.table(store)
    applied_version = table.state.get("log_version", 0)
    applied_lsn = table.state.get("commit_lsn", 0)

    def get_dependency_state(up_to_lsn: int) -> State:
        return {
            "key": list(replica.key),
            "definitions": _serialize_schemas_up_to(schemas, up_to_lsn),
            "log_revision": change_log.revision(schemas),
            "snapshot_version": replica.snapshot(store).version,
        }

    column_types = get_column_types(schemas)
    is_incremental = table.state.get(
        "types", {}
    ).items() <= column_types.items() and all(
        table.state.get(name) == value
        for name, value in get_dependency_state(applied_lsn).items()
    )
    if is_incremental and applied_version == change_log.version:
        return
    target_lsn = change_log.last_commit_lsn
    state = {
        "log_version": change_log.version,
        "commit_lsn": target_lsn,
        "types": column_types,
        **get_dependency_state(target_lsn),
    }
    pending_df = (
        change_log.transactions_since(applied_version)
        if is_incremental
        else change_log.read()
    )
    column_settings = (replica.key, replica.allowed_columns, replica.type_overrides)
    with cached(
        build_typed_changes(
            pending_df, schemas, *column_settings, replica.committed_after
        )
    ) as changes_df:
        accepted_df = (
            get_accepted_changes(changes_df).filter("op = 'I'")
            if replica.insert_only
            else get_accepted_changes(changes_df)
        )
        images_df = accepted_df.withColumn("_is_deleted", F.expr("op = 'D'")).drop(
            "op", "deleted_ts"
        )
        if is_incremental:
            replica.rejects(store).append_new(
                get_rejected_changes(changes_df), QUARANTINE_KEY, growing="page_id"
            )
            table.append_new(
                images_df.withColumn("_is_folded", F.lit(False)),
                ["lsn"],
                state,
                growing="lsn",
            )
        else:
            replica.rejects(store).replace(get_rejected_changes(changes_df))
            if (snapshot := replica.snapshot(store)).exists:
                images_df = union_with_schema_evolution(
                    snapshot.read().drop("_origin"), images_df
                )
            table.replace(
                _get_latest_images(images_df, list(replica.key)).withColumn(
                    "_is_folded", F.lit(True)
                ),
                state,
            )


def _resolve_row_images(table: Table) -> DataFrame:
    """Return the latest row image per key. Compacted rows are compared only if their key has an uncompacted image."""
    key_columns = [quoted(name) for name in table.state.get("key", ())]
    if not key_columns or "false" not in table.partitions():
        return table.read().drop("_is_folded")
    compacted_df, appended_df = (
        table.read([partition]).drop("_is_folded") for partition in ("true", "false")
    )
    candidates_df = semi_join(compacted_df, appended_df, key_columns).unionByName(
        appended_df
    )
    return anti_join(compacted_df, appended_df, key_columns).unionByName(
        get_latest_per_key(candidates_df, key_columns, ["lsn"])
    )


def _get_latest_images(images_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return (
        get_latest_per_key(images_df, [quoted(name) for name in key_columns], ["lsn"])
        if key_columns
        else images_df
    )


def _serialize_schemas_up_to(schemas: Sequence[Row], lsn: int) -> str:
    """Serialize the schema history up to `lsn` as JSON, so that it can be stored and compared."""
    return json.dumps(
        [
            (
                schema.relation_id,
                schema.layout_from,
                min(schema.layout_to or lsn, lsn),
                schema.columns,
            )
            for schema in schemas
            if schema.layout_from < lsn
        ]
    )
