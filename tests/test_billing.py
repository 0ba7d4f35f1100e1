"""Tests for subscriptions, seat utilization and payments using hand-written data."""

from datetime import timedelta

from tests.helpers import NOW, at, collect_by_key, rows, subscription, make_warehouse
from tidebook.models.billing import reconcile_invoices, unmatched_payments


def test_mrr_uses_latest_subscription(spark):
    subscriptions = [
        subscription("renewed", 99, id="z", created=at("2024-01-01")),
        subscription("renewed", 5, id="a"),
        subscription("renewed", "12.50", quantity=2, id="b"),
        subscription("overdue", status="past_due", cancel_at_period_end="YES"),
        subscription("gone", status="canceled", cancel_at_period_end=" true"),
        subscription("seatless", quantity=None),
        subscription("refunded", -5),
        subscription(None),
    ]
    summary_df = make_warehouse(
        spark, billing_subscriptions=subscriptions
    ).billing_summary
    assert collect_by_key(
        summary_df,
        "workspace_id",
        "active_mrr",
        "total_mrr",
        "is_payment_failing",
        "is_churning_soon",
    ) == {
        "renewed": (25, 25, 0, 0),
        "overdue": (0, 10, 1, 1),
        "gone": (0, 0, 0, 0),
        "seatless": (None, None, 0, 0),
        "refunded": (0, 0, 0, 0),
    }


def test_unpaid_trial_is_at_risk_in_last_three_days(spark):
    days_left = {"over": -1, "today": 0, "soon": 3, "later": 4, "paid": 1}
    trials = [
        subscription(name, status="trialing", trial_end=NOW + timedelta(days=days))
        for name, days in days_left.items()
    ]
    payments = [
        {"customer_id": "paid", "status": "succeeded"},
        {"customer_id": "soon", "status": "failed"},
    ]
    summary_df = make_warehouse(
        spark, billing_subscriptions=trials, billing_payments=payments
    ).billing_summary
    assert rows(summary_df.filter("is_trial_at_risk"), "workspace_id") == [
        ("soon",),
        ("today",),
    ]


def test_seat_utilization_thresholds(spark):
    expected = {
        (9, 10): (0.9, True, False),
        (3, 10): (0.3, False, False),
        (2, 10): (0.2, False, True),
        (0, 1): (0.0, False, False),
        (5, 0): (0.0, False, False),
        (5, None): (0.0, False, False),
    }
    warehouse = make_warehouse(
        spark,
        billing_subscriptions=[
            subscription(str(case), quantity=case[1]) for case in expected
        ],
        app_users=[
            {"workspace_id": str(case)} for case in expected for _ in range(case[0])
        ],
    )
    signal_columns = ("seat_utilization", "is_ready_for_upsell", "is_downsell_risk")
    assert collect_by_key(
        warehouse.seat_utilization, "workspace_id", *signal_columns
    ) == {str(k): v for k, v in expected.items()}


def test_worst_payment_failure_returns_one_row_per_workspace(spark):
    failures = [
        ("i1", "expired_card"),
        ("i2", "insufficient_funds"),
        ("i2", "FRAUDULENT"),
        ("lost", "stolen_card"),
    ]
    warehouse = make_warehouse(
        spark,
        billing_subscriptions=[subscription("w", id="s1"), subscription("w", id="s2")],
        billing_invoices=[
            {"id": "i1", "subscription_id": "s1"},
            {"id": "i2", "subscription_id": "s2"},
        ],
        billing_payments=[
            {"invoice_id": invoice, "failure_code": code}
            for invoice, code in [*failures, ("i1", None)]
        ],
    )
    assert rows(warehouse.worst_payment_failure) == [("w", "funds_issue", 3, NOW)]


def test_reconciliation_findings(spark):
    charges = [
        ("exact", 100),
        ("short", 60),
        ("twice", 100),
        ("twice", 100),
        ("unknown", 1),
        (None, 2),
    ]
    payments = [
        {"invoice_id": invoice, "amount": cents, "status": "succeeded"}
        for invoice, cents in charges
    ]
    payments += [
        {
            "invoice_id": "exact",
            "status": "failed",
            "failure_code": "x",
            "created": at("2025-01-01"),
        },
        {"invoice_id": "short", "status": "failed", "failure_code": "x"},
    ]
    invoices = [
        {"id": name, "amount_paid": 100} for name in ("exact", "short", "twice", "none")
    ]
    warehouse = make_warehouse(
        spark, billing_invoices=invoices, billing_payments=payments
    )
    reconciled_df = reconcile_invoices(warehouse.invoices, warehouse.payments)
    assert collect_by_key(reconciled_df, "invoice_id", "finding", "was_recovered") == {
        "exact": ("matched", True),
        "short": ("short", False),
        "twice": ("over", False),
        "none": ("no_payment", False),
    }
    assert rows(
        unmatched_payments(warehouse.invoices, warehouse.payments), "invoice_id"
    ) == [(None,), ("unknown",)]
