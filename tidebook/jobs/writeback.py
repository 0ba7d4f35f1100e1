"""Write-back (reverse ETL) job: send pending updates to the CRM and record the outcome of each request."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.sources.scratch import cached
from tidebook.sources.store import Store, Table
from tidebook.writeback.delivery import DeliveryPolicy, Sender, deliver_requests
from tidebook.writeback.requests import REQUEST_KEY, record_sent, get_unsent_requests

SENT_TABLE = "sent"
OUTCOMES_TABLE = "outcomes"
BATCHES_TABLE = "instalments"

REQUESTS_PER_BATCH = 100_000


def dry_run(requests_df: DataFrame, store: Store) -> DataFrame:
    """Return the requests that `write_back` would send, without sending or recording anything."""
    return get_unsent_requests(requests_df, store.table(SENT_TABLE))


def write_back(
    requests_df: DataFrame,
    store: Store,
    send: Sender,
    as_of: datetime,
    policy: DeliveryPolicy | None = None,
    requests_per_instalment: int = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Deliver the requests that changed since they were last sent, and return this run's stored outcomes.

    Requests are sent in batches and outcomes are committed after each, so a restart resends at most one batch.
    Only delivered requests are recorded as sent; the rest are retried on the next run.
    """
    outcomes_table = store.table(OUTCOMES_TABLE)
    sent_table = store.table(SENT_TABLE)
    _record_deliveries(outcomes_table, sent_table)
    start_version = outcomes_table.version
    for batch_df in iter_request_batches(
        get_unsent_requests(requests_df, sent_table), store, requests_per_instalment
    ):
        outcomes_table.append(
            deliver_requests(batch_df, send, policy or DeliveryPolicy()).withColumn(
                "run_at", F.lit(as_of)
            )
        )
    _record_deliveries(outcomes_table, sent_table)
    return outcomes_table.appended_since(start_version)


def iter_request_batches(
    requests_df: DataFrame, store: Store, batch_size: int
) -> Iterator[DataFrame]:
    """Write the requests to a queue table and iterate over them in one or more batches of about `batch_size` rows."""
    with cached(requests_df) as pending_df:
        num_batches = math.ceil(pending_df.count() / batch_size) or 1
        queue_table = store.table(
            BATCHES_TABLE,
            "instalment",
            F.pmod(F.xxhash64(*REQUEST_KEY), F.lit(num_batches)),
        )
        queue_table.replace(pending_df)
    return (queue_table.read([str(batch_id)]) for batch_id in range(num_batches))


def _record_deliveries(outcomes_table: Table, sent_table: Table) -> None:
    """Update the sent table from the stored outcomes, including any left unrecorded by an interrupted run."""
    recorded_version = sent_table.state.get("outcomes_version", 0)
    if recorded_version < outcomes_table.version:
        delivered_df = outcomes_table.appended_since(recorded_version).filter(
            "outcome = 'sent'"
        )
        record_sent(
            delivered_df, sent_table, {"outcomes_version": outcomes_table.version}
        )
