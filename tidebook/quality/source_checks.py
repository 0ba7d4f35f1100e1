"""Raw table checks: key uniqueness, required columns, accepted values and referential integrity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.models.sales import ENGAGEMENT_TYPES
from tidebook.operators.rows import union_all
from tidebook.quality.checks import ERROR, WARN, accepted_values, not_null, unique
from tidebook.sources.raw import RAW_TABLES, get_id_column

# These tables hold multiple versions of a record, so duplicate ids are expected.
VERSIONED_TABLES = ("crm_contacts", "support_tickets")

REQUIRED_COLUMNS = {
    "crm_companies": ("domain", "name"),
    "crm_contacts": ("email",),
    "crm_deals": ("dealstage",),
    "app_workspaces": ("name",),
    "app_users": ("workspace_id", "email", "role"),
    "product_events": ("event_name",),
    "billing_subscriptions": ("quantity", "metadata__workspace_id"),
    "support_tickets": ("requester_email", "status"),
}

# The values that each source system documents for its enum columns.
ACCEPTED_VALUES = {
    ("crm_companies", "lifecyclestage"): (
        "subscriber",
        "lead",
        "marketingqualifiedlead",
        "salesqualifiedlead",
        "opportunity",
        "customer",
        "evangelist",
        "other",
    ),
    ("crm_companies", "hs_lead_status"): (
        "NEW",
        "OPEN",
        "IN_PROGRESS",
        "ATTEMPTED_TO_CONTACT",
        "CONNECTED",
        "BAD_TIMING",
        "UNQUALIFIED",
    ),
    ("crm_engagements", "engagement_type"): ENGAGEMENT_TYPES,
    ("app_users", "role"): ("admin", "member", "viewer", "billing", "owner"),
    ("billing_subscriptions", "status"): (
        "active",
        "trialing",
        "past_due",
        "canceled",
        "incomplete",
        "incomplete_expired",
        "unpaid",
    ),
    ("billing_invoices", "status"): ("draft", "open", "paid", "uncollectible", "void"),
    ("billing_payments", "status"): (
        "requires_payment_method",
        "requires_confirmation",
        "requires_action",
        "processing",
        "succeeded",
        "canceled",
        "failed",
    ),
    ("support_tickets", "status"): (
        "new",
        "open",
        "pending",
        "hold",
        "solved",
        "closed",
        "deleted",
    ),
    ("support_tickets", "priority"): ("urgent", "high", "normal", "low"),
}

# The foreign key columns that reference each parent table's id.
FOREIGN_KEYS = {
    "crm_companies": (
        "crm_contacts.associated_company_id",
        "crm_deals.associated_company_id",
        "crm_engagements.associated_company_id",
        "app_workspaces.hubspot_company_id",
    ),
    "app_workspaces": (
        "app_users.workspace_id",
        "product_events.workspace_id",
        "billing_subscriptions.metadata.workspace_id",
    ),
    "app_users": ("product_events.user_id",),
    "billing_subscriptions": ("billing_invoices.subscription_id",),
    "billing_invoices": ("billing_payments.invoice_id",),
}

SOURCE_CHECKS = (
    *(
        unique(table, get_id_column(table))
        for table in RAW_TABLES
        if table not in VERSIONED_TABLES
    ),
    unique("account_spine", "account_id"),
    *(
        not_null(table, column)
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    # The billing system adds statuses without notice, so an unknown status is only a warning.
    *(
        accepted_values(
            table, column, values, WARN if table.startswith("billing_") else ERROR
        )
        for (table, column), values in ACCEPTED_VALUES.items()
    ),
)


def orphan_references(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Return each non-null foreign key value missing from its parent table, with its child row count.

    Keys are aggregated before the anti join, so it processes each key once regardless of how many rows share it.
    """

    def count_rows_by_key(child_column: str) -> DataFrame:
        table, *path = child_column.split(".")
        keys_df = (
            read_raw(table)
            .select(F.lit(child_column), "__".join(path))
            .toDF("child_column", "missing_key")
        )
        return (
            keys_df.dropna()
            .groupBy(*keys_df.columns)
            .agg(F.count("*").alias("child_rows"))
        )

    return union_all(
        union_all(map(count_rows_by_key, child_columns)).join(
            read_raw(parent).select(F.col(get_id_column(parent)).alias("missing_key")),
            "missing_key",
            "left_anti",
        )
        for parent, child_columns in FOREIGN_KEYS.items()
    ).select("child_column", "missing_key", "child_rows")
