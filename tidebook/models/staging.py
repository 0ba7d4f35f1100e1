"""Staging models: standardize raw column names and types, convert money to dollars and keep one row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.logic import null_as_false
from tidebook.functions.money import cents_to_dollars
from tidebook.operators.rows import get_latest_per_key

# String values treated as true in the billing export's cancel flag.
TRUTHY_STRINGS = ("true", "1", "yes")

# Versions are ordered by timestamp; the other columns are tie-breakers that make deduplication deterministic.
CONTACT_VERSION_ORDER = (
    "lastmodifieddate",
    "createdate",
    "associated_company_id",
    "firstname",
    "lastname",
    "email",
    "jobtitle",
    "hs_lead_status",
    "linkedin_url",
    "is_enriched",
)
TICKET_VERSION_ORDER = (
    "updated_at",
    "solved_at",
    "status",
    "priority",
    "requester_email",
    "assignee_id",
    "subject",
    "created_at",
)


def companies(raw: DataFrame) -> DataFrame:
    """Stage CRM companies."""
    return raw.selectExpr(
        "hs_object_id AS company_id",
        "name AS company_name",
        "domain",
        "industry",
        "employee_count",
        "lifecyclestage AS lifecycle_stage",
        "hs_lead_status AS lead_status",
        "hubspot_owner_id AS owner_id",
        "utm_source",
        "utm_campaign",
        "createdate AS created_at",
        "hs_lastmodifieddate AS updated_at",
    )


def contacts(raw: DataFrame) -> DataFrame:
    """Stage the latest version of each CRM contact."""
    return get_latest_per_key(raw, ["hs_object_id"], CONTACT_VERSION_ORDER).selectExpr(
        "hs_object_id AS contact_id",
        "associated_company_id AS company_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "email",
        "lower(trim(email)) AS normalized_email",
        "jobtitle AS job_title",
        "hs_lead_status AS lead_status",
        "linkedin_url",
        "is_enriched",
        "createdate AS created_at",
        "lastmodifieddate AS updated_at",
    )


def deals(raw: DataFrame) -> DataFrame:
    """Stage sales deals. `closed_at` is the expected close date while a deal is open."""
    return raw.selectExpr(
        "hs_object_id AS deal_id",
        "associated_company_id AS company_id",
        "dealname AS deal_name",
        "pipeline",
        "dealstage AS deal_stage",
        "amount",
        "hs_deal_stage_probability AS probability",
        "createdate AS created_at",
        "closedate AS closed_at",
    )


def engagements(raw: DataFrame) -> DataFrame:
    """Stage logged calls, emails and meetings."""
    return raw.selectExpr(
        "hs_engagement_id AS engagement_id",
        "associated_company_id AS company_id",
        "owner_id",
        "engagement_type",
        "created_at",
    )


def workspaces(raw: DataFrame) -> DataFrame:
    """Stage workspaces (teams using the product) with their foreign keys to the CRM and billing."""
    return raw.selectExpr(
        "id AS workspace_id",
        "hubspot_company_id AS company_id",
        "stripe_customer_id AS customer_id",
        "name AS workspace_name",
        "plan",
        "seat_limit",
        "created_at",
        "trial_started_at",
        "trial_ended_at",
        "converted_at",
    )


def users(raw: DataFrame) -> DataFrame:
    """Stage product users, including deleted users."""
    return raw.selectExpr(
        "id AS user_id",
        "workspace_id",
        "email",
        "lower(trim(email)) AS normalized_email",
        "role AS user_role",
        "created_at",
        "invited_at",
        "activated_at",
        "last_seen_at",
    )


def events(raw: DataFrame) -> DataFrame:
    """Stage product events without deduplicating; an event delivered twice appears as two identical rows."""
    return raw.selectExpr(
        "id AS event_id",
        "workspace_id",
        "user_id",
        "event_name",
        "occurred_at",
        "loaded_at",
    )


def subscriptions(raw: DataFrame) -> DataFrame:
    """Stage subscriptions with the workspace and company ids from their billing metadata."""
    return raw.select(
        F.expr("id AS subscription_id"),
        "customer_id",
        F.expr("metadata__workspace_id AS workspace_id"),
        F.expr("metadata__hubspot_company_id AS company_id"),
        F.expr("status AS subscription_status"),
        "plan_id",
        cents_to_dollars("unit_amount").alias("unit_amount"),
        F.expr("quantity AS seats_purchased"),
        null_as_false(F.lower("cancel_at_period_end").isin(*TRUTHY_STRINGS)).alias(
            "is_cancel_at_period_end"
        ),
        F.expr("created AS created_at"),
        F.expr("current_period_start AS current_period_start_at"),
        F.expr("current_period_end AS current_period_end_at"),
        F.expr("trial_end AS trial_end_at"),
    )


def invoices(raw: DataFrame) -> DataFrame:
    """Stage invoices."""
    return raw.select(
        F.expr("id AS invoice_id"),
        "subscription_id",
        "customer_id",
        F.expr("status AS invoice_status"),
        "billing_reason",
        *(
            cents_to_dollars(name).alias(name)
            for name in ("amount_due", "amount_paid", "amount_remaining")
        ),
        F.expr("created AS created_at"),
        "due_date",
        "paid_at",
        "period_start",
        "period_end",
    )


def payments(raw: DataFrame) -> DataFrame:
    """Stage invoice payment attempts."""
    return raw.select(
        F.expr("id AS payment_id"),
        "invoice_id",
        "customer_id",
        F.expr("status AS payment_status"),
        "failure_code",
        cents_to_dollars("amount").alias("amount"),
        "currency",
        F.expr("created AS created_at"),
    )


def tickets(raw: DataFrame) -> DataFrame:
    """Stage the latest version of each support ticket."""
    return get_latest_per_key(raw, ["id"], TICKET_VERSION_ORDER).selectExpr(
        "id AS ticket_id",
        "requester_email",
        "lower(requester_email) AS normalized_email",
        "assignee_id",
        "subject",
        "status AS ticket_status",
        "priority",
        "created_at",
        "updated_at",
        "solved_at",
    )
