"""Queries for the application database's change data capture (CDC) log and replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators.rows import conform_to_schema
from tidebook.queries.options import SAMPLE_OPTIONS, Options
from tidebook.replication import messages, values
from tidebook.replication.log import ChangeLog
from tidebook.replication.replicas import (
    AUDIT_LOG,
    SEATS,
    Publication,
    replicate,
    raise_on_replication_errors,
)
from tidebook.sources.pages import CHANGE_LOG, filter_pages
from tidebook.sources.raw import Extract
from tidebook.sources.scratch import cached
from tidebook.sources.store import Store

SEAT_COLUMNS = {
    **SEATS.key,
    **SEATS.snapshot_columns,
    "score": "double",
    "lsn": "bigint",
}
AUDIT_COLUMNS = {
    "lsn": "bigint",
    "id": "bigint",
    "workspace_id": "string",
    "verb": "string",
    "severity": "smallint",
    "logged_at": "timestamp_ntz",
    "local_time": "string",
}


def _ingest_change_log(pages: DataFrame, store: Store) -> ChangeLog:
    """The whole log, stored; bad pages and unknown operations go to the quarantine."""
    change_log = ChangeLog(store)
    with cached(
        messages.parse_log_entries(filter_pages(pages, *CHANGE_LOG))
    ) as entries:
        change_log.add(entries)
    return change_log


def cdc_committed_changes(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return committed inserts, updates and deletes with their table name and commit metadata."""
    changes = _ingest_change_log(
        Extract(spark, data_dir).pages(), options.store(spark, "change_log")
    ).committed_changes()
    return changes.select(
        "lsn", "xid", "op", "relation_name", "commit_lsn", "commit_ts"
    )


def cdc_typed_rows(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return committed `seats` changes as typed rows, handling schema evolution. Also writes the rejected rows."""
    store = options.store(spark, "change_log")
    change_log = _ingest_change_log(Extract(spark, data_dir).pages(), store)
    typed_changes = values.build_typed_changes(
        change_log.read(), change_log.layouts().get(SEATS.name, []), SEATS.key
    )
    SEATS.rejects(store).replace(values.get_rejected_changes(typed_changes))
    return conform_to_schema(
        values.get_accepted_changes(typed_changes),
        SEAT_COLUMNS | {"op": "string", "deleted_ts": "timestamp"},
    )


def cdc_replication_job(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Load the initial `seats` snapshot, apply all committed changes and return the stored replica."""
    store = options.store(spark, "seats_replica")
    raise_on_replication_errors(
        replicate(Extract(spark, data_dir).pages(), store, Publication.of(SEATS))
    )
    return conform_to_schema(SEATS.read(store), SEAT_COLUMNS)


def cdc_append_only(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Replicate the insert-only `audit_log` by appending its committed inserts, and return the stored replica."""
    store = options.store(spark, "audit_log_replica")
    raise_on_replication_errors(
        replicate(Extract(spark, data_dir).pages(), store, Publication.of(AUDIT_LOG))
    )
    return conform_to_schema(AUDIT_LOG.read(store), AUDIT_COLUMNS)
