"""Tests for account segmentation, ICP fit, health, leads and deals using hand-written data."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

from tests.helpers import (
    NOW,
    RULES,
    at,
    collect_by_key,
    make_df,
    rows,
    subscription,
    make_warehouse,
)
from tidebook.models.leads import pql_signals
from tidebook.models.product import GIT_CONNECTED, SPRINT_STARTED


def make_account_tables(*names):
    """Build one workspace and one user per name, using the name as the workspace and company ID."""
    return {
        "app_workspaces": [{"id": name, "hubspot_company_id": name} for name in names],
        "app_users": [{"workspace_id": name, "email": f"{name}@x"} for name in names],
    }


def test_segment_and_score_thresholds(spark):
    expected = {
        "4166.67": ("Enterprise", 65),
        "4166.66": ("Mid-Market", 45),
        "1000.01": ("Mid-Market", 45),
        "1000": ("Mid-Market", 35),
        "833.34": ("Mid-Market", 35),
        "833.33": ("SMB", 20),
        "500.01": ("SMB", 20),
        "500": ("SMB", 10),
        "0": ("Trial/Free", 10),
    }
    warehouse = make_warehouse(
        spark,
        **make_account_tables(*expected),
        billing_subscriptions=[subscription(mrr, mrr) for mrr in expected],
    )
    assert (
        collect_by_key(
            warehouse.scored_accounts, "workspace_id", "account_segment", "icp_score"
        )
        == expected
    )


def test_industry_matching_is_case_sensitive(spark):
    companies = [
        {"hs_object_id": industry, "industry": industry}
        for industry in ("Fintech", "FinTech", "Healthcare")
    ]
    scored_df = make_warehouse(spark, crm_companies=companies).scored_accounts
    assert collect_by_key(scored_df, "company_id", "icp_score", "icp_tier") == {
        "Fintech": (45, "Medium Fit"),
        "FinTech": (10, "Low Fit"),
        "Healthcare": (25, "Low Fit"),
    }


def test_health_reason_precedence(spark):
    statuses = {"left": "canceled", "overdue": "past_due"}
    open_tickets = {"left": 6, "overdue": 6, "swamped": 6, "fine": 5}
    names = ("left", "overdue", "swamped", "quiet", "growing", "fine")
    last_event_at = {
        "quiet": NOW - timedelta(days=30, seconds=1),
        "growing": NOW,
        "fine": NOW - timedelta(days=30),
    }
    warehouse = make_warehouse(
        spark,
        **make_account_tables(*names),
        crm_companies=[{"hs_object_id": "prospect"}],
        billing_subscriptions=[
            subscription(
                name, status=statuses.get(name, "active"), cancel_at_period_end="1"
            )
            for name in names
        ],
        support_tickets=[
            {"requester_email": f"{name}@X", "status": "open"}
            for name, count in open_tickets.items()
            for _ in range(count)
        ],
        product_events=[
            {"workspace_id": name, "occurred_at": time}
            for name, time in last_event_at.items()
        ],
        crm_deals=[
            {"associated_company_id": name, "dealstage": "contractsent"}
            for name in ("growing", "quiet")
        ],
    )
    assert collect_by_key(
        warehouse.account_dimension,
        "company_id",
        "health_reason",
        "health_status",
        "mrr_at_risk",
    ) == {
        "prospect": ("Not a Customer", "Not a Customer", 0),
        "left": ("Churned", "Churned", 0),
        "overdue": ("Payment Failing", "At Risk", 10),
        "swamped": ("Support Critical", "At Risk", 10),
        "quiet": ("Low Engagement", "At Risk", 10),
        "growing": ("Expansion Target", "Healthy", 0),
        "fine": ("Healthy", "Healthy", 0),
    }
    assert collect_by_key(
        warehouse.health_signal_vote, "workspace_id", "signal_count", "health_status"
    ) == {
        "left": (2, "Churned"),
        "overdue": (3, "At Risk"),
        "swamped": (2, "At Risk"),
        **dict.fromkeys(["quiet", "growing", "fine"], (1, "Healthy")),
    }


def test_ticket_counts_once_per_account_matching_requester_email(spark):
    opened_at = at("2025-01-01T10:59")
    warehouse = make_warehouse(
        spark,
        app_workspaces=[{"id": "w1"}, {"id": "w2"}],
        app_users=[
            {"workspace_id": workspace, "email": "a@x"}
            for workspace in ("w1", "w1", "w2")
        ],
        support_tickets=[
            {
                "requester_email": "A@x",
                "created_at": opened_at,
                "solved_at": opened_at + timedelta(minutes=2),
            },
            {
                "requester_email": "a@x",
                "created_at": opened_at,
                "solved_at": opened_at - timedelta(days=1),
            },
            {"requester_email": "stranger@x"},
        ],
    )
    assert rows(warehouse.support_summary, "total_tickets", "avg_resolution_hours") == [
        (2, 1.0),
        (2, 1.0),
    ]


def test_intent_thresholds(spark):
    cases = {
        "hot": (50, GIT_CONNECTED),
        "git": (49, GIT_CONNECTED),
        "warm": (10, SPRINT_STARTED),
        "few": (9, SPRINT_STARTED),
    }
    events = [
        {"workspace_id": name, "event_name": event}
        for name, (count, event) in cases.items()
        for _ in range(count)
    ]
    intent_df = make_warehouse(
        spark, **make_account_tables(*cases), product_events=events
    ).pql_intent
    assert collect_by_key(intent_df, "workspace_id", "intent_tier") == {
        "hot": "HOT",
        "git": "COLD",
        "warm": "WARM",
        "few": "COLD",
    }


def test_pql_priorities_and_recommended_actions(spark):
    expected = [
        ("COLD", "High Fit", False, "INCUBATE", 7, "Automated Nurture Sequence"),
        ("COLD", "Low Fit", True, "MONITOR", 6, "Automated Nurture Sequence"),
        ("COLD", "Medium Fit", True, "INCUBATE", 7, "High-Priority CS Recovery"),
        ("HOT", "High Fit", True, "MUST WIN", 1, "Immediate Executive Outreach"),
        ("HOT", "Low Fit", False, "NOTIFY", 3, "Sales Qualification Call"),
        ("HOT", "Medium Fit", True, "ACTIVE", 2, "Sales Qualification Call"),
        ("WARM", "High Fit", False, "HIGH POTENTIAL", 4, "Personalized Demo Invite"),
        ("WARM", "High Fit", True, "HIGH POTENTIAL", 4, "High-Priority CS Recovery"),
        ("WARM", "Low Fit", False, "MONITOR", 6, "Automated Nurture Sequence"),
        ("WARM", "Medium Fit", False, "NURTURE", 5, "Automated Nurture Sequence"),
    ]
    leads = (
        {
            "intent_tier": row[0],
            "icp_tier": row[1],
            "is_trial_expired_no_convert": row[2],
        }
        for row in expected
    )
    schema = "intent_tier string, icp_tier string, is_trial_expired_no_convert boolean"
    assert rows(pql_signals(make_df(spark, schema, leads))) == expected


def test_weekly_usage_starts_on_monday_and_deduplicates_events(spark):
    timestamps = [
        "2025-06-02T00:00",
        "2025-06-02T09:00",
        "2025-06-08T23:59:59",
        "2025-06-09T00:00",
    ]
    events = [
        {
            "id": ts,
            "workspace_id": "w",
            "event_name": "task_completed",
            "occurred_at": at(ts),
        }
        for ts in timestamps
    ]
    usage_df = make_warehouse(
        spark, product_events=[*events, *events, {"event_name": "task_completed"}]
    ).weekly_feature_usage
    assert rows(
        usage_df,
        "feature_category",
        "usage_week",
        "total_events",
        "active_days",
        "account_id",
    ) == [
        ("Core Features", date(2025, 6, 2), 3, 2, None),
        ("Core Features", date(2025, 6, 9), 1, 1, None),
    ]


def test_deal_age_buckets(spark):
    deals = [
        {"dealstage": "contractsent", "createdate": NOW - timedelta(days=age)}
        for age in (30, 31, 90, 91)
    ]
    deals += [{"createdate": NOW - timedelta(days=91)}]
    assert rows(
        make_warehouse(spark, crm_deals=deals).deals_enriched,
        "days_open",
        "deal_age_bucket",
        "is_stale",
    ) == [
        (None, "90+ days (Stale)", None),
        (30, "0-30 days", False),
        (31, "31-60 days", False),
        (90, "61-90 days", False),
        (91, "90+ days (Stale)", True),
    ]


def test_deal_probability_scale_is_configurable(spark):
    deals = [{"amount": 1000.01, "hs_deal_stage_probability": 0.25}]
    for scale, expected_amount in ((100, "2.500025"), (1, "250.0025")):
        enriched_df = make_warehouse(
            spark, replace(RULES, probability_scale=scale), crm_deals=deals
        ).deals_enriched
        assert rows(enriched_df, "weighted_amount") == [(Decimal(expected_amount),)]
