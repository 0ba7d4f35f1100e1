"""Build the feeds of records to sync to the CRM. Each feed has one row per CRM object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.models.identity import filter_primary_rows
from tidebook.operators.joins import lookup
from tidebook.operators.rows import get_first_per_key
from tidebook.rules import Rules

# Placeholder ids don't exist in the live CRM: company ids up to this length, and contact ids with this prefix.
PLACEHOLDER_COMPANY_ID_LENGTH = 8
PLACEHOLDER_CONTACT_PREFIX = "contact_"

SIGNAL_COLUMNS = (
    "intent_tier",
    "icp_tier",
    "gtm_priority",
    "gtm_priority_rank",
    "recommended_action",
)


def build_company_feed(health_df: DataFrame, rules: Rules) -> DataFrame:
    """Return revenue, health and seat metrics for each non-placeholder company, taken from its primary workspace."""
    return filter_primary_rows(
        health_df.filter(F.length("company_id") > PLACEHOLDER_COMPANY_ID_LENGTH)
    ).select(
        "company_id",
        "workspace_name",
        "domain",
        "mrr",
        "arr",
        "account_segment",
        "health_status",
        "health_reason",
        "subscription_status",
        "seats_purchased",
        "seats_used",
        "seat_utilization",
        "is_ready_for_upsell",
        "is_churning_soon",
        F.lit(rules.as_of).alias("last_updated_at"),
    )


def _exclude_placeholder_contacts(identity_df: DataFrame) -> DataFrame:
    return identity_df.filter(
        ~F.col("contact_id").startswith(PLACEHOLDER_CONTACT_PREFIX)
    )


def build_contact_feed(identity_df: DataFrame, signals_df: DataFrame) -> DataFrame:
    """Return lead signals for owners of hot and warm workspaces, keeping the highest-priority lead per contact."""
    owners_df = _exclude_placeholder_contacts(identity_df).filter("user_role = 'owner'")
    high_intent_df = signals_df.filter("intent_tier IN ('HOT', 'WARM')").select(
        "workspace_id", *SIGNAL_COLUMNS
    )
    leads_df = lookup(owners_df, high_intent_df, "workspace_id", "inner")
    return get_first_per_key(
        leads_df, ["contact_id"], ["gtm_priority_rank", "user_id"]
    ).select("contact_id", "email", "workspace_id", *SIGNAL_COLUMNS)


def build_link_feed(identity_df: DataFrame) -> DataFrame:
    """Return contacts that have no company in the CRM, along with the company matched by identity resolution."""
    pending_df = _exclude_placeholder_contacts(identity_df).filter("is_link_pending")
    return get_first_per_key(pending_df, ["normalized_email"], ["user_id"]).selectExpr(
        "normalized_email",
        "contact_id",
        "stitched_company_id AS company_id",
        "match_method",
    )
