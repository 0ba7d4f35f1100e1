"""Deliver requests through a sender on the executors, retrying when the CRM rate-limits them.

The library makes no network calls itself. A sender is any picklable function that takes a batch of requests and returns
their responses in the same order. If Spark retries a lost task, its requests are sent again, which is safe for updates
and associations because they are idempotent.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

TOO_MANY_REQUESTS = 429
OUTCOME_BY_STATUS = {
    200: "sent",
    204: "sent",
    404: "not_found",
    TOO_MANY_REQUESTS: "gave_up",
}
OUTCOMES = ("sent", "not_found", "gave_up", "failed")

REQUEST_FIELDS = ("kind", "object_id", "method", "path", "body")
OUTCOME_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in REQUEST_FIELDS),
        ("attempts", pa.int32()),
        ("last_status", pa.int32()),
        ("outcome", pa.string()),
        ("error", pa.string()),
        ("record_id", pa.string()),
    ]
)


@dataclass(frozen=True)
class Request:
    """A single CRM API request. `attempt` starts at 1."""

    kind: str
    object_id: str
    method: str
    path: str
    body: str | None
    attempt: int = 1


@dataclass(frozen=True)
class Response:
    """A CRM API response: the status code, plus an optional retry delay in seconds and an optional record id.

    If no response was received, only `error` is set.
    """

    status: int | None
    retry_after: float | None = None
    error: str | None = None
    record_id: str | None = None


Sender = Callable[[Sequence[Request]], Sequence[Response]]


@dataclass(frozen=True)
class DeliveryPolicy:
    """Batching, retry and rate limit settings. `senders` caps concurrent tasks and defaults to one per core."""

    batch_size: int = 20
    patch_attempts: int = 3
    default_wait_seconds: float = 2.0
    senders: int | None = None
    # Each sender waits this long after every call.
    pause_seconds: float = 0

    def may_repeat(self, request: Request) -> bool:
        """Return whether the request can be retried after this attempt. PUT and POST requests are never retried."""
        return request.method == "PATCH" and request.attempt < self.patch_attempts


def _call_sender(
    sender: Sender, requests: Sequence[Request]
) -> list[tuple[Request, Response]]:
    """Call the sender and pair each request with its response.

    If the sender raises on a batch of several requests, any of them may have reached the CRM, so the call counts as an
    attempt for each. They are then retried individually to isolate the failing request.
    """
    try:
        return list(zip(requests, sender(requests), strict=True))
    except Exception as error:
        if len(requests) == 1:
            return [
                (requests[0], Response(None, error=f"{type(error).__name__}: {error}"))
            ]
        return [
            _call_sender(sender, [replace(request, attempt=request.attempt + 1)])[0]
            for request in requests
        ]


def send_batch(
    requests: Sequence[Request],
    sender: Sender,
    policy: DeliveryPolicy,
    sleep: Callable[[float], None] = time.sleep,
) -> Iterator[tuple[Request, Response]]:
    """Send the requests and yield the final attempt of each with its response.

    Throttled requests are retried after a shared backoff. A request on its last attempt is sent alone, so that an
    exception caused by another request can't consume that attempt.
    """

    def send_and_pause(batch: Sequence[Request]) -> list[tuple[Request, Response]]:
        results = _call_sender(sender, batch)
        if policy.pause_seconds:
            sleep(policy.pause_seconds)
        return results

    while requests:
        retryable = [request for request in requests if policy.may_repeat(request)]
        batches = [
            retryable,
            *([request] for request in requests if not policy.may_repeat(request)),
        ]
        requests, delays = [], []
        for request, response in (
            result for batch in batches if batch for result in send_and_pause(batch)
        ):
            if response.status == TOO_MANY_REQUESTS and policy.may_repeat(request):
                requests.append(replace(request, attempt=request.attempt + 1))
                delays.append(
                    policy.default_wait_seconds
                    if response.retry_after is None
                    else response.retry_after
                )
            else:
                yield request, response
        if any(delays):
            sleep(max(delays))


def _build_outcome_row(request: Request, response: Response) -> dict:
    return {
        **vars(request),
        "attempts": request.attempt,
        "last_status": response.status,
        "outcome": OUTCOME_BY_STATUS.get(response.status, "failed"),
        "error": response.error,
        "record_id": None if response.record_id is None else str(response.record_id),
    }


def deliver_requests(
    requests_df: DataFrame, sender: Sender, policy: DeliveryPolicy
) -> DataFrame:
    """Return one outcome row per request. Every action on the result sends the requests, so write it exactly once."""

    def deliver_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending = [Request(**fields) for fields in batch.to_pylist()]
            chunks = (
                pending[start : start + policy.batch_size]
                for start in range(0, len(pending), policy.batch_size)
            )
            outcomes = [
                _build_outcome_row(*result)
                for chunk in chunks
                for result in send_batch(chunk, sender, policy)
            ]
            yield pa.RecordBatch.from_pylist(outcomes, OUTCOME_SCHEMA)

    n_partitions = (
        policy.senders or requests_df.sparkSession.sparkContext.defaultParallelism
    )
    sorted_df = requests_df.repartition(
        n_partitions, "kind", "object_id"
    ).sortWithinPartitions("kind", F.desc("urgency"))
    return sorted_df.select(*REQUEST_FIELDS).mapInArrow(
        deliver_partition, from_arrow_schema(OUTCOME_SCHEMA)
    )


# This module runs on executors. Pickle it by value so that they don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
