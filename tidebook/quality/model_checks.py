"""Data quality checks for the staging and intermediate models, after deduplication and joins."""

from __future__ import annotations

from tidebook.models.accounts import SEGMENTS
from tidebook.models.identity import MATCH_METHODS
from tidebook.models.leads import PRIORITY_MATRIX
from tidebook.quality.checks import WARN, accepted_values, not_null, unique
from tidebook.quality.source_checks import ACCEPTED_VALUES

# Maps query names to warehouse model names, for models that are reported under their query name.
WAREHOUSE_NAMES = {
    "stage_contacts": "contacts",
    "stage_tickets": "tickets",
    "stage_subscriptions": "subscriptions",
    "icp_score": "scored_accounts",
}

MODEL_KEYS = {
    "stage_contacts": "contact_id",
    "stage_tickets": "ticket_id",
    "stage_subscriptions": "subscription_id",
    "user_identity": "user_id",
    "crm_summary": "company_id",
    "deals_enriched": "deal_id",
    "billing_summary": "workspace_id",
    "product_summary": "workspace_id",
    "account_spine": "account_id",
    "support_summary": "account_id",
    "icp_score": "account_id",
}

REQUIRED_COLUMNS = {
    "stage_contacts": ("email",),
    "stage_tickets": ("ticket_status",),
    "stage_subscriptions": ("seats_purchased", "is_cancel_at_period_end"),
    "user_identity": ("normalized_email",),
    "billing_summary": ("active_mrr", "total_mrr"),
    "crm_summary": (
        "open_deals_count",
        "won_deals_count",
        "stale_deals_count",
        "lifetime_revenue",
        "weighted_open_value",
        "total_activities",
    ),
    "product_summary": (
        "total_product_events",
        "total_users",
        "activated_users",
        "activation_rate",
    ),
    "support_summary": ("total_tickets", "open_tickets", "high_priority_tickets"),
    "deals_enriched": ("deal_amount",),
}

MODEL_CHECKS = (
    *(
        build_check(model, key)
        for model, key in MODEL_KEYS.items()
        for build_check in (unique, not_null)
    ),
    *(
        not_null(model, column)
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    accepted_values(
        "stage_tickets", "ticket_status", ACCEPTED_VALUES["support_tickets", "status"]
    ),
    accepted_values(
        "stage_tickets", "priority", ACCEPTED_VALUES["support_tickets", "priority"]
    ),
    accepted_values(
        "stage_subscriptions",
        "subscription_status",
        ACCEPTED_VALUES["billing_subscriptions", "status"],
        WARN,
    ),
    accepted_values("user_identity", "match_method", MATCH_METHODS),
    accepted_values("icp_score", "account_segment", SEGMENTS),
    accepted_values("icp_score", "icp_tier", list(PRIORITY_MATRIX["HOT"])),
)
