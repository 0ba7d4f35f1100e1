"""Tests for write-back requests, retries and delivery tracking. CRM responses are stubbed; no network is used."""

from collections import Counter
from decimal import Decimal

from tests.helpers import (
    NOW,
    collect_by_key,
    make_df,
    rows,
    stopping_before_commit,
    subscription,
    make_warehouse,
)
from tidebook.jobs.writeback import OUTCOMES_TABLE, SENT_TABLE, dry_run, write_back
from tidebook.writeback.delivery import DeliveryPolicy, Request, Response, send_batch
from tidebook.writeback.requests import build_requests


def make_requests_df(spark, bodies):
    records = (
        {
            "kind": "company",
            "object_id": i,
            "method": "PATCH",
            "path": f"/{i}",
            "body": b,
        }
        for i, b in bodies.items()
    )
    return make_df(
        spark,
        "kind string, object_id string, method string, path string, body string, urgency double",
        records,
    )


def test_builds_company_request_body(spark):
    warehouse = make_warehouse(
        spark,
        crm_companies=[
            {"hs_object_id": "123456789", "name": 'Café "A/B"'},
            {"hs_object_id": "12345678"},
        ],
        app_workspaces=[
            {"id": w, "hubspot_company_id": "123456789"} for w in ("w1", "w2")
        ],
        billing_subscriptions=[
            subscription("w1", Decimal("7.25")),
            subscription("w2", 999),
        ],
    )
    expected_body = (
        '{"properties":{"name":"Café \\"A/B\\"","domain":null,"mrr":"7.25","arr":"87.0","account_segment":"SMB",'
        '"health_status":"At Risk","health_reason":"Low Engagement","subscription_status":"active",'
        '"is_ready_for_upsell":"false","is_churning_soon":"0"}}'
    )
    assert rows(build_requests(warehouse, ["company"]), "path", "body") == [
        ("/companies/123456789", expected_body)
    ]


def test_retries_rate_limited_requests_with_backoff():
    responses = {
        "recovers": [Response(429, 5), Response(200)],
        "throttled": [Response(429)] * 3,
        "link": [Response(429, 60)],
        "missing": [Response(404)],
    }
    requests = [
        Request("k", name, "PUT" if name == "link" else "PATCH", "/", None)
        for name in responses
    ]
    delays = []

    def send(batch):
        return [responses[request.object_id][request.attempt - 1] for request in batch]

    results = send_batch(requests, send, DeliveryPolicy(), delays.append)
    assert {
        request.object_id: (request.attempt, response.status)
        for request, response in results
    } == {
        "recovers": (2, 200),
        "throttled": (3, 429),
        "link": (1, 429),
        "missing": (1, 404),
    }
    assert delays == [5, 2]


def test_send_batch_isolates_exceptions_counts_attempts_and_never_retries_put():
    names = (
        "PUT a",
        "PUT crashes",
        "PUT b",
        "PATCH a",
        "PATCH crashes",
        "PATCH throttled",
    )
    attempts = Counter()

    def send(batch):
        attempts.update(request.object_id for request in batch)
        if any("crashes" in request.object_id for request in batch):
            raise ConnectionError
        return [
            Response(429 if "throttled" in request.object_id else 200, 0)
            for request in batch
        ]

    results = list(
        send_batch(
            [Request("k", name, name.split()[0], "/", None) for name in names],
            send,
            DeliveryPolicy(),
        )
    )
    assert {request.object_id: request.attempt for request, _ in results} == attempts
    statuses = {request.object_id: response.status for request, response in results}
    expected = [(1, 200), (1, None), (1, 200), (2, 200), (2, None), (3, 429)]
    assert [(attempts[name], statuses[name]) for name in names] == expected


def test_batch_size_is_limited_to_twenty_requests(spark, store):
    requests_df = make_requests_df(spark, {str(n): "{}" for n in range(45)})

    def respond_with_batch_size(batch):
        return [Response(len(batch))] * len(batch)

    outcomes_df = write_back(
        requests_df, store, respond_with_batch_size, NOW, DeliveryPolicy(senders=1)
    )
    assert rows(outcomes_df.groupBy("last_status").count()) == [(5, 5), (20, 40)]


def test_resends_only_undelivered_and_changed_requests(spark, store):
    def send(batch):
        return [
            Response(500 if request.object_id == "broken" else 204) for request in batch
        ]

    bodies = {"same": "1", "bodiless": None, "edited": "1", "broken": "1"}
    assert dry_run(make_requests_df(spark, bodies), store).count() == 4
    assert not store.table(SENT_TABLE).exists and not store.table(OUTCOMES_TABLE).exists

    with stopping_before_commit(SENT_TABLE):
        write_back(make_requests_df(spark, bodies), store, send, NOW)
    updated_df = make_requests_df(spark, bodies | {"edited": "2", "added": "1"})
    outcomes_df = write_back(updated_df, store, send, NOW)
    assert collect_by_key(outcomes_df, "object_id", "outcome") == {
        "edited": "sent",
        "added": "sent",
        "broken": "failed",
    }
    assert store.read(OUTCOMES_TABLE).count() == 7
    assert rows(dry_run(updated_df, store), "object_id") == [("broken",)]
    reverted_df = dry_run(make_requests_df(spark, bodies), store)
    assert collect_by_key(reverted_df, "object_id", "change_type") == {
        "edited": "changed",
        "broken": "new",
    }


def test_restart_skips_already_delivered_chunks(spark, store):
    requests_df = make_requests_df(spark, {str(n): "{}" for n in range(30)})

    def send(batch):
        return [Response(200)] * len(batch)

    with stopping_before_commit(OUTCOMES_TABLE, after=2):
        write_back(requests_df, store, send, NOW, requests_per_instalment=10)
    assert 0 < write_back(requests_df, store, send, NOW).count() < 30
    assert rows(store.read(OUTCOMES_TABLE), "object_id") == rows(
        requests_df, "object_id"
    )
