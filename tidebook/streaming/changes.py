"""Maintain replicas of application tables from a stream of change data capture (CDC) log pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidebook.replication.log import ChangeLog
from tidebook.replication.messages import LOG_RESOURCE, parse_log_entries
from tidebook.replication.replicas import (
    ALL_TABLES,
    Publication,
    apply_log,
    raise_on_replication_errors,
)
from tidebook.sources.pages import CHANGE_LOG, filter_pages
from tidebook.sources.scratch import cached
from tidebook.sources.store import Store
from tidebook.streaming.runtime import run_stream


def stream_changes(
    stream_df: DataFrame,
    snapshot_pages_df: DataFrame,
    store: Store,
    publication: Publication = ALL_TABLES,
    trigger_interval: str | None = None,
) -> None:
    """Bootstrap each replica once from its snapshot in `snapshot_pages_df`, then apply log pages as they arrive.

    A change, its commit and its table's schema may arrive in different micro-batches, out of order and more than once.
    A table that fails to replicate is reported and retried with each batch; if it is still failing when the stream
    ends, an error is raised.
    """

    def apply_batch(pages_df: DataFrame) -> None:
        with cached(parse_log_entries(pages_df)) as entries_df:
            ChangeLog(store).add(entries_df)
        apply_log(snapshot_pages_df, store, publication)

    run_stream(
        filter_pages(stream_df, *CHANGE_LOG),
        store,
        LOG_RESOURCE,
        lambda df, _: apply_batch(df),
        trigger_interval,
    )
    if not ChangeLog(store).version:
        # No log pages have arrived yet, so apply an empty batch to bootstrap the replicas from their snapshots.
        apply_batch(snapshot_pages_df.limit(0))
    raise_on_replication_errors(apply_log(snapshot_pages_df, store, publication))
