"""Tests for migrating records to a new CRM and help desk. API responses and personal data are synthetic."""

import json

from tests.helpers import (
    at,
    collect_by_key,
    rows,
    stopping_before_commit,
    make_warehouse,
)
from tidebook.jobs.migration import migrate
from tidebook.jobs.writeback import OUTCOMES_TABLE
from tidebook.writeback.delivery import DeliveryPolicy, Request, Response, send_batch


def test_migration_creates_records_once_and_remaps_company_references(spark, store):
    def fake_send(requests):
        (request,) = requests
        status = {"refused": 400, "known": 409, "crashes": None}.get(
            request.object_id, 201
        )
        return [
            Response(
                int(status),
                record_id=(
                    None if request.object_id == "unnamed" else f"{request.kind}-7"
                ),
            )
        ]

    warehouse = make_warehouse(
        spark,
        crm_companies=[
            {"hs_object_id": "acme", "name": "Acme", "industry": "retail"},
            {"hs_object_id": "known"},
        ],
        crm_contacts=[
            {
                "hs_object_id": "known",
                "associated_company_id": "known",
                "email": "old@acme.example",
            },
            {
                "hs_object_id": "known",
                "associated_company_id": "acme",
                "lastmodifieddate": at("2025-01-01"),
            },
        ],
        crm_deals=[
            {
                "hs_object_id": "refused",
                "associated_company_id": "acme",
                "amount": 12.5,
                "closedate": at("2025-02-03"),
            },
            {"hs_object_id": "crashes", "associated_company_id": "known"},
        ],
        support_tickets=[
            {"id": "t", "status": "deleted", "requester_email": "a@acme.example"},
            {"id": "unnamed"},
        ],
        app_workspaces=[{"id": "w", "hubspot_company_id": "acme"}],
        billing_subscriptions=[
            {"id": "s", "metadata": {"hubspot_company_id": "acme", "workspace_id": "w"}}
        ],
    )
    with stopping_before_commit(OUTCOMES_TABLE, after=1):
        migrate(warehouse, store, fake_send, senders=2)
    assert rows(migrate(warehouse, store, fake_send, senders=2)) == [
        ("company", "acme", "created", "company-7", "RETAIL", None, False),
        ("company", "known", "failed", "known", "COMPUTER_SOFTWARE", None, False),
        ("contact", "known", "existing", "contact-7", None, "company-7", True),
        (
            "deal",
            "crashes",
            "failed",
            "crashes",
            "appointmentscheduled",
            "known",
            False,
        ),
        (
            "deal",
            "refused",
            "failed",
            "refused",
            "appointmentscheduled",
            "company-7",
            True,
        ),
        ("subscription", "s", None, "s", None, "company-7", True),
        ("ticket", "t", "created", "ticket-7", "new", None, False),
        ("ticket", "unnamed", "failed", "unnamed", "new", None, False),
        ("workspace", "w", None, "w", None, "company-7", True),
    ]

    sent_df = store.read(OUTCOMES_TABLE).selectExpr(
        "path || '/' || object_id AS request", "body"
    )
    bodies = {
        request: json.loads(body)
        for request, body in collect_by_key(sent_df, "request", "body").items()
    }
    deal = {"dealstage": "appointmentscheduled", "pipeline": "default"}
    assert bodies["/deals/crashes"] == {"properties": deal}
    assert bodies["/deals/refused"] == {
        "properties": deal
        | {"amount": "12.5", "closedate": "2025-02-03T00:00:00.000Z"},
        "associations": [{"to": {"id": "company-7"}, "type": "company"}],
    }
    ticket = {
        "requester": {"email": "a@acme.example"},
        "status": "new",
        "priority": "normal",
    }
    assert bodies["/tickets/t"] == {"ticket": ticket}

    contacts = store.read("crm_contacts")
    assert contacts.columns == warehouse.raw("crm_contacts").columns
    assert rows(contacts, "hs_object_id", "associated_company_id", "email") == [
        ("contact-7", "company-7", None),
        ("contact-7", "known", "old@acme.example"),
    ]
    assert rows(
        store.read("billing_subscriptions"), "id", "metadata__hubspot_company_id"
    ) == [("s", "company-7")]


def test_create_requests_are_sent_individually_with_delay_and_never_retried():
    requests = [Request("deal", str(n), "POST", "/deals", "{}") for n in range(3)]
    batch_sizes = []
    delays = []

    def respond_with_429(batch):
        batch_sizes.append(len(batch))
        return [Response(429)] * len(batch)

    results = list(
        send_batch(
            requests, respond_with_429, DeliveryPolicy(pause_seconds=0.2), delays.append
        )
    )
    assert ([request for request, _ in results], batch_sizes, delays) == (
        requests,
        [1] * 3,
        [0.2] * 3,
    )
