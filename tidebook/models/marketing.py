"""The marketing funnel and first-touch attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import days_between
from tidebook.operators.joins import lookup
from tidebook.rules import Rules

# The lifecycle stages that count as having reached each funnel step.
CUSTOMER_STAGES = ("customer",)
SALES_QUALIFIED_STAGES = ("salesqualifiedlead", "opportunity", *CUSTOMER_STAGES)
MARKETING_QUALIFIED_STAGES = ("marketingqualifiedlead", *SALES_QUALIFIED_STAGES)


def funnel_positions(companies: DataFrame, rules: Rules) -> DataFrame:
    """Add funnel step flags and lead age to each company. A null stage produces null flags."""
    stage = F.col("lifecycle_stage")
    leads = companies.withColumnsRenamed(
        {"created_at": "became_lead_at", "updated_at": "last_crm_activity_at"}
    )
    return leads.withColumns(
        {
            "account_id": F.md5("company_id"),
            "is_customer": stage.isin(*CUSTOMER_STAGES),
            "is_sql_or_beyond": stage.isin(*SALES_QUALIFIED_STAGES),
            "is_mql_or_beyond": stage.isin(*MARKETING_QUALIFIED_STAGES),
            "lead_age_days": days_between("became_lead_at", F.lit(rules.today)),
        }
    )


def lead_funnel(
    positions: DataFrame,
    account_mapping: DataFrame,
    product_metrics: DataFrame,
    current_revenue: DataFrame,
) -> DataFrame:
    """Enrich `funnel_positions` with the product usage and revenue of each company's primary workspace."""
    usage = product_metrics.selectExpr(
        "workspace_id", "is_pql", "total_product_events AS product_events_count"
    )
    revenue = current_revenue.selectExpr(
        "workspace_id", "total_mrr AS current_mrr", "subscription_status"
    )
    primary_workspaces = account_mapping.groupBy("account_id").agg(
        F.min("workspace_id").alias("workspace_id")
    )
    metrics = (
        primary_workspaces.join(usage, "workspace_id", "left")
        .join(revenue, "workspace_id", "left")
        .drop("workspace_id")
    )
    joined = positions.join(metrics, "account_id", "left")
    return joined.fillna({"is_pql": False, "product_events_count": 0, "current_mrr": 0})


def first_touch_attribution(
    scored_accounts: DataFrame, deal_totals: DataFrame
) -> DataFrame:
    """Attribute recurring and won revenue to the first-touch channel for each account row that has a company."""
    joined = lookup(
        scored_accounts.filter("company_id IS NOT NULL"), deal_totals, "company_id"
    )
    return joined.fillna(0, ["lifetime_revenue", "won_deals_count"]).selectExpr(
        "account_id",
        "workspace_id",
        "company_id",
        "workspace_name",
        "company_name",
        "utm_source AS acquisition_channel",
        "utm_campaign AS first_touch_campaign",
        "mrr",
        "lifetime_revenue",
        "won_deals_count",
        "to_date(workspace_created_at) AS account_created_at",
    )
