"""Schemas and readers for the raw tables of the four source systems: CRM, application, billing and support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators.nested import flatten_structs
from tidebook.session import configure_session

LOAD_TIMESTAMP_COLUMN = "loaded_at"

# Source system export schemas. The first column is the record ID; `loaded_at` is added at load time.
EXPORT_SCHEMAS = {
    "crm_companies": """
        hs_object_id string, name string, domain string, industry string, employee_count int, lifecyclestage string,
        hs_lead_status string, hubspot_owner_id string, utm_source string, utm_campaign string, createdate timestamp,
        hs_lastmodifieddate timestamp""",
    "crm_contacts": """
        hs_object_id string, associated_company_id string, firstname string, lastname string, email string,
        jobtitle string, hs_lead_status string, linkedin_url string, is_enriched boolean, createdate timestamp,
        lastmodifieddate timestamp""",
    "crm_deals": """
        hs_object_id string, associated_company_id string, dealname string, pipeline string, dealstage string,
        amount decimal(18,2), hs_deal_stage_probability decimal(5,2), createdate timestamp, closedate timestamp""",
    "crm_engagements": """
        hs_engagement_id string, associated_company_id string, owner_id string, engagement_type string,
        created_at timestamp""",
    "app_workspaces": """
        id string, hubspot_company_id string, stripe_customer_id string, name string, plan string, seat_limit int,
        owner_user_id string, created_at timestamp, trial_started_at timestamp, trial_ended_at timestamp,
        converted_at timestamp""",
    "app_users": """
        id string, workspace_id string, email string, role string, created_at timestamp, invited_at timestamp,
        activated_at timestamp, last_seen_at timestamp, is_deleted boolean""",
    "product_events": """
        id string, workspace_id string, user_id string, event_name string, properties string, occurred_at timestamp""",
    "billing_subscriptions": """
        id string, customer_id string, metadata struct<workspace_id: string, hubspot_company_id: string>,
        status string, plan_id string, unit_amount bigint, quantity int, currency string, cancel_at_period_end string,
        created timestamp, current_period_start timestamp, current_period_end timestamp, trial_end timestamp,
        canceled_at timestamp""",
    "billing_invoices": """
        id string, subscription_id string, customer_id string, status string, billing_reason string, amount_due bigint,
        amount_paid bigint, amount_remaining bigint, currency string, created timestamp, due_date timestamp,
        paid_at timestamp, period_start timestamp, period_end timestamp""",
    "billing_payments": """
        id string, invoice_id string, customer_id string, status string, failure_code string, amount bigint,
        currency string, created timestamp""",
    "support_tickets": """
        id string, requester_email string, assignee_id string, subject string, status string, priority string,
        tags array<string>, satisfaction_rating string, created_at timestamp, updated_at timestamp,
        first_reply_at timestamp, solved_at timestamp""",
}
RAW_TABLES = tuple(EXPORT_SCHEMAS)

PAGES_TABLE = "landed_pages"
PAGES_SCHEMA = """
    page_id bigint, connector string, resource string, archived boolean, run_at timestamp, fetched_at timestamp,
    body string"""


def get_raw_schema(table: str) -> str:
    """Return the DDL schema of a loaded raw table or the landed pages table."""
    return (
        PAGES_SCHEMA
        if table == PAGES_TABLE
        else f"{EXPORT_SCHEMAS[table]}, {LOAD_TIMESTAMP_COLUMN} timestamp"
    )


def get_id_column(table: str) -> str:
    """Return the name of a raw table's record ID column."""
    return EXPORT_SCHEMAS[table].split()[0]


class Extract:
    """Reader for a directory containing one Parquet file or dataset, `<table>.parquet`, per raw table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")

    def read_nested(self, table: str) -> DataFrame:
        """Read a table as stored, preserving nested structs."""
        return self.spark.read.schema(get_raw_schema(table)).parquet(
            f"{self.path}/{table}.parquet"
        )

    def read(self, table: str) -> DataFrame:
        """Read a table and flatten its structs to the schema that the ingestion job writes and the models read."""
        return flatten_structs(self.read_nested(table))

    def pages(self) -> DataFrame:
        """Read the API response pages landed by the connectors."""
        return self.read_nested(PAGES_TABLE)
