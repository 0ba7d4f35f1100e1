"""Maintain the sales activity table from a stream of engagements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidebook.jobs.refresh import merge_activities
from tidebook.sources.scratch import cached
from tidebook.sources.store import Store
from tidebook.streaming.runtime import run_stream

ACTIVITIES_TABLE = "sales_activities"


def stream_activities(
    stream_df: DataFrame,
    companies_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> None:
    """Merge each micro-batch into `sales_activities`. Companies are read once, when the stream starts."""
    with cached(companies_df) as lookup_df:
        run_stream(
            stream_df,
            store,
            ACTIVITIES_TABLE,
            lambda df, _: merge_activities(df, lookup_df, store),
            trigger_interval,
        )
