"""Tests for named queries on a fictional dataset small enough to verify by hand."""

from datetime import date
from hashlib import md5

import pytest

from tests.helpers import (
    NOW,
    at,
    collect_by_key,
    make_page,
    make_pages_df,
    raw_table,
    rows,
    run_time,
    subscription,
)
from tidebook.models.product import GIT_CONNECTED, SPRINT_STARTED
from tidebook.queries.registry import discover_queries
from tidebook.sources.raw import PAGES_TABLE, RAW_TABLES

# Acme has an idle paid workspace and an active trial. Bolt has no workspace, and the third company has null attributes.
ACME = "111111111"
BOLT = "222222222"
BLANK = "333333333"


def make_records(columns, *values):
    """Build row dicts from space-separated column names, parsing date and timestamp strings."""

    def parse_value(value):
        return (
            at(value) if isinstance(value, str) and value.startswith("2025-") else value
        )

    return [
        dict(zip(columns.split(), map(parse_value, row), strict=True)) for row in values
    ]


TABLES = {
    "crm_companies": make_records(
        "hs_object_id name domain lifecyclestage utm_source utm_campaign createdate",
        (
            ACME,
            "Acme",
            "acme.example",
            "customer",
            "None",
            "spring",
            "2025-06-20T23:00",
        ),
        (BOLT, "Bolt", None, "opportunity", None, None, "2025-05-31"),
        (BLANK, None, None, None, None, None, NOW),
    ),
    "app_workspaces": make_records(
        "id hubspot_company_id created_at trial_ended_at converted_at",
        ("w1", ACME, "2025-01-05T23:00", "2025-02-01", "2025-02-01"),
        ("w2", ACME, "2025-06-18", "2025-07-02", None),
        ("w3", None, "2025-05-18", "2025-06-01", None),
    ),
    "app_users": make_records(
        "id workspace_id role email activated_at last_seen_at",
        ("u1", "w1", "owner", "ann@acme.example", NOW, NOW),
        ("u2", "w2", "owner", "Bob@acme.example", None, "2025-05-31T06:59"),
        ("u3", "gone", "owner", "cy@acme.example", NOW, "2025-05-31T07:00"),
        ("u4", "w3", "owner", "dee@other.example", None, None),
    ),
    "crm_contacts": make_records(
        "hs_object_id email associated_company_id",
        ("901", "bob@acme.example", None),
        ("902", "CY@acme.example", None),
        ("903", "ann@acme.example", ACME),
        ("contact_4", "dee@other.example", None),
    ),
    "billing_subscriptions": [
        subscription(
            "w1",
            100,
            id="s1",
            trial_end=at("2025-02-01"),
            current_period_start=at("2025-06-01"),
        ),
        subscription(
            "w2",
            10,
            4,
            "trialing",
            id="s2",
            trial_end=at("2025-07-02"),
            cancel_at_period_end="YES",
        ),
        subscription("w3", 5, 1, "canceled", id="s3", trial_end=at("2025-06-01")),
        subscription("lost", 7, 2, "past_due", id="s4"),
    ],
    "billing_invoices": make_records(
        "id subscription_id status amount_paid created",
        ("i1", "s1", "paid", 10_000, "2025-04-15"),
        ("i2", "s1", "paid", 15_000, "2025-05-15"),
        ("i3", "s1", "paid", 12_000, "2025-06-15"),
        ("i4", "s3", "paid", 500, "2025-04-15"),
        ("i5", None, "open", 900, "2025-05-15"),
    ),
    "billing_payments": make_records(
        "invoice_id customer_id status created",
        ("i1", "w1", "succeeded", "2025-04-15"),
        *[("I1", "w2", "failed", "2025-06-20")] * 2,
    ),
    "crm_deals": make_records(
        "hs_object_id associated_company_id dealstage amount hs_deal_stage_probability createdate closedate",
        ("d1", ACME, "closedwon", 1000, 1, "2025-01-01T23:00", "2025-01-11"),
        ("d2", ACME, "closedwon", None, 1, "2025-03-01", "2025-02-01"),
        ("d3", BOLT, "contractsent", 200, 0.5, "2025-03-31", None),
        ("d4", "merged", None, 50, None, NOW, None),
    ),
    "crm_engagements": make_records(
        "associated_company_id engagement_type",
        (ACME, "CALL"),
        (ACME, "call"),
        (BLANK, "EMAIL"),
        (None, "CALL"),
    ),
    "product_events": make_records(
        "workspace_id event_name",
        ("w2", GIT_CONNECTED),
        ("w2", SPRINT_STARTED),
        *[("w2", None)] * 8,
    ),
}

# Day of May -> (deal stage, amount, close date, Acme's lifecycle stage). Both records are missing on May 6.
EXTRACTS = {
    1: ("a", "100", "2025-07-01T23:00:00Z", "marketingqualifiedlead"),
    3: ("b", None, "2025-07-01T23:00:00Z", "lead"),
    10: ("a", "80", "2025-07-04T01:00:00Z", "customer"),
}


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("business")
    for table in RAW_TABLES:
        raw_table(spark, table, TABLES.get(table, [])).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    pages = [make_page("crm", "deals", [], 6), make_page("crm", "companies", [], 6)]
    for day, (stage, amount, closedate, lifecycle) in EXTRACTS.items():
        deal = {
            "id": "d",
            "properties": {
                "dealstage": stage,
                "amount": amount,
                "closedate": closedate,
            },
        }
        company = {"id": ACME, "properties": {"lifecyclestage": lifecycle}}
        pages += [
            make_page("crm", "deals", [deal], day),
            make_page("crm", "companies", [company], day),
        ]
    make_pages_df(spark, pages).write.parquet(f"{data_dir}/{PAGES_TABLE}.parquet")
    return lambda name: discover_queries()[name](spark, str(data_dir))


def get_chart_values(dashboard_df):
    """Map each (chart, metric) to its (label, value) pairs, ordered by sort position."""
    series = {}
    for chart, metric, _, label, value in rows(
        dashboard_df, "chart", "metric", "sort_position", "label", "metric_value"
    ):
        series.setdefault((chart, metric), []).append((label, value))
    return series


def test_lead_funnel_uses_first_workspace_metrics(query):
    columns = "is_customer is_sql_or_beyond is_mql_or_beyond is_pql current_mrr subscription_status lead_age_days"
    assert collect_by_key(query("lead_funnel"), "company_id", *columns.split()) == {
        ACME: (True, True, True, False, 100, "active", 10),
        BOLT: (False, True, True, False, 0, None, 30),
        BLANK: (None, None, None, False, 0, None, 0),
    }


def test_attribution_repeats_company_won_revenue_per_workspace(query):
    columns = "company_id workspace_id acquisition_channel mrr lifetime_revenue won_deals_count account_created_at"
    assert rows(query("first_touch_attribution"), *columns.split()) == [
        (ACME, "w1", "None", 100, 1000, 2, date(2025, 1, 5)),
        (ACME, "w2", "None", 40, 1000, 2, date(2025, 6, 18)),
        (BOLT, None, None, 0, 0, 0, None),
        (BLANK, None, None, 0, 0, 0, None),
    ]


def test_trial_conversion_flags_converted_at_risk_and_expired_trials(query):
    columns = "is_converted time_to_convert_days trial_days_remaining is_trial_at_risk is_expired_unconverted"
    assert collect_by_key(
        query("trial_conversion"), "workspace_id", *columns.split()
    ) == {
        "w1": (True, -47, -149, False, False),
        "w2": (False, None, 2, True, False),
        "w3": (False, None, -29, False, True),
    }


def test_subscription_facts_reports_arr_only_for_active_subscriptions(query):
    columns = "company_name arr_amount seat_utilization_pct is_ready_for_upsell is_downsell_risk is_churning_soon"
    assert collect_by_key(
        query("subscription_facts"), "workspace_id", *columns.split(), "is_past_due"
    ) == {
        "w1": ("Acme", 1200, 100, True, False, 0, False),
        "w2": ("Acme", 0, 25, False, True, 1, False),
        "w3": (None, 0, 100, True, False, 0, False),
        "lost": (None, 0, 0, False, True, 0, True),
    }


def test_crm_summary_aggregates_matched_and_unmatched_companies(query):
    columns = """total_deals open_deals_count stale_deals_count lifetime_revenue last_won_at avg_days_to_close_won
                 weighted_open_value total_activities call_count"""
    assert collect_by_key(query("crm_summary"), "company_id", *columns.split()) == {
        ACME: (2, 0, 0, 1000, at("2025-02-01"), 10, 0, 2, 1),
        BOLT: (1, 1, 1, 0, None, None, 1, 0, 0),
        BLANK: (0, 0, 0, 0, None, None, 0, 1, 0),
        "merged": (1, 0, 0, 0, None, None, 0, 0, 0),
    }


def test_arr_movements_are_signed(query):
    columns = (
        "company_name month_date arr_movement_type previous_arr arr_amount current_arr"
    )
    assert rows(query("arr_movements"), *columns.split()) == [
        (None, date(2025, 4, 1), "new", 0, 60, 60),
        (None, date(2025, 5, 1), "churn", 60, -60, 0),
        ("Acme", date(2025, 4, 1), "new", 0, 1200, 1200),
        ("Acme", date(2025, 5, 1), "expansion", 1200, 600, 1800),
        ("Acme", date(2025, 6, 1), "contraction", 1800, -360, 1440),
    ]


def test_activation_counts_users_per_account_and_milestones_per_workspace(query):
    columns = "total_users activated_users active_users_last_30d is_pql is_converted is_trial_expired_no_convert"
    assert rows(query("product_activation"), "workspace_id", *columns.split()) == [
        *[(None, 0, 0, 0, False, False, False)] * 2,
        ("w1", 3, 2, 2, False, True, False),
        ("w2", 3, 2, 2, True, False, False),
        ("w3", 1, 0, 0, False, False, True),
    ]


def test_deal_facts_joins_first_workspace_of_company(query):
    columns = """weighted_amount days_to_close company_name account_segment account_current_mrr account_health_status
                 avg_won_days_to_close"""
    assert collect_by_key(query("deal_facts"), "deal_id", *columns.split()) == {
        "d1": (10, 10, "Acme", "SMB", 100, "At Risk", 10),
        "d2": (0, None, "Acme", "SMB", 100, "At Risk", 10),
        "d3": (1, None, "Bolt", "Trial/Free", 0, "Not a Customer", 10),
        "d4": (0, None, None, None, None, None, 10),
    }


def test_contact_and_association_sync_feeds(query):
    assert rows(
        query("contact_sync_feed"), "contact_id", "email", "workspace_id", "intent_tier"
    ) == [("901", "Bob@acme.example", "w2", "WARM")]
    assert rows(query("association_sync_feed")) == [
        ("bob@acme.example", "901", ACME, "direct_match"),
        ("cy@acme.example", "902", ACME, "domain_match"),
    ]


def test_orphan_references_are_case_sensitive_and_exclude_nulls(query):
    assert rows(query("orphan_references")) == [
        ("app_users.workspace_id", "gone", 1),
        ("billing_payments.invoice_id", "I1", 2),
        ("billing_subscriptions.metadata.workspace_id", "lost", 1),
        ("crm_deals.associated_company_id", "merged", 1),
    ]


def test_time_in_stage_accumulates_across_history_gaps(query):
    columns = "valid_from stage days_in_version is_current total_days_in_stage"
    assert rows(query("time_in_stage").filter("entity = 'deal'"), *columns.split()) == [
        (run_time(1), "a", 2, False, 53),
        (run_time(3), "b", 3, False, 3),
        (run_time(10), "a", 51, True, 53),
    ]


def test_forecast_revisions_count_amount_set_to_null(query):
    columns = "last_stage amount_change amount_revisions slip_days closedate_revisions"
    assert rows(query("deal_forecast_revisions"), *columns.split()) == [
        ("a", -20, 2, 3, 1)
    ]


def test_skipped_and_out_of_order_lead_stages_have_null_duration(query):
    assert rows(query("lead_conversion_times")) == [
        (
            ACME,
            "None",
            "spring",
            run_time(3),
            run_time(1),
            None,
            run_time(10),
            None,
            None,
            None,
            7,
        )
    ]


def test_executive_dashboard(query):
    assert get_chart_values(query("executive_dashboard")) == {
        ("total_mrr", "mrr"): [("all", 140)],
        ("mrr_at_risk", "mrr_at_risk"): [("all", 100)],
        ("mrr_by_segment", "mrr"): [("SMB", 140), ("Trial/Free", 0)],
        ("health_distribution", "accounts"): [
            ("At Risk", 1),
            ("Churned", 1),
            ("Healthy", 1),
        ],
        ("health_distribution", "at_risk_accounts"): [
            ("At Risk", 1),
            ("Churned", 0),
            ("Healthy", 0),
        ],
    }


def test_customer_success_dashboard(query):
    series = get_chart_values(query("customer_success_dashboard"))
    assert series["risk_reasons", "at_risk_accounts"] == [
        ("Low Engagement", 1),
        ("Churned", 0),
        ("Healthy", 0),
    ]
    acme_id, unlinked_id = (md5(key.encode()).hexdigest() for key in (ACME, "w3"))
    other_accounts = sorted([(f"{acme_id}|Healthy", 40), (f"{unlinked_id}|Churned", 0)])
    assert series["at_risk_accounts", "mrr"] == [
        (f"{acme_id}|Low Engagement", 100),
        *other_accounts,
    ]


def test_finance_dashboard(query):
    months = ("2025-04-01", "2025-05-01", "2025-06-01")
    expected = {
        ("mrr_movements", "new_mrr"): (105, 0, 0),
        ("mrr_movements", "expansion_mrr"): (0, 50, 0),
        ("mrr_movements", "contraction_mrr"): (0, 0, 30),
        ("mrr_movements", "churned_mrr"): (0, 5, 0),
        ("retention_trend", "nrr_pct"): (None, 145, 80),
        ("retention_trend", "grr_pct"): (None, 95, 80),
    }
    expected_by_month = {
        key: list(zip(months, values, strict=True)) for key, values in expected.items()
    }
    assert get_chart_values(query("finance_dashboard")) == expected_by_month


def test_product_dashboard(query):
    assert get_chart_values(query("product_dashboard")) == {
        ("activation_funnel", "total_users"): [("all", 7)],
        ("activation_funnel", "activated_users"): [("all", 4)],
        ("intent_tiers", "workspaces"): [("COLD", 1), ("WARM", 1)],
        ("trials_at_risk", "trials"): [("w2", 1), ("w1", 1), ("w3", 1)],
        ("trials_at_risk", "at_risk_trials"): [("w2", 1), ("w1", 0), ("w3", 0)],
    }


def test_sales_dashboard(query):
    assert get_chart_values(query("sales_dashboard")) == {
        ("by_stage", "weighted_amount"): [
            ("closedwon", 10),
            ("contractsent", 1),
            ("(none)", 0),
        ],
        ("by_segment", "deal_amount"): [
            ("SMB", 1000),
            ("Trial/Free", 200),
            ("(none)", 50),
        ],
        ("by_segment", "weighted_amount"): [
            ("SMB", 10),
            ("Trial/Free", 1),
            ("(none)", 0),
        ],
        ("by_segment", "win_rate"): [("SMB", 1), ("Trial/Free", 0), ("(none)", 0)],
        ("stale_deals", "stale_deals"): [("d3", 1), ("d1", 0), ("d2", 0), ("d4", 0)],
    }
