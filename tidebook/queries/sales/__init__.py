"""Queries for deals, sales activity and the marketing funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.queries.options import SAMPLE_OPTIONS, Options


def crm_summary(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return deals and sales engagements aggregated to one row per company."""
    return options.warehouse(spark, data_dir).crm_summary


def deals_enriched(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each deal's weighted amount, outcome, cycle time and age."""
    return options.warehouse(spark, data_dir).deals_enriched.drop(
        "deal_name", "pipeline", "created_at", "closed_at"
    )


def deal_facts(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return deals with their account's segment, MRR and health, and the average days to close for won deals."""
    return options.warehouse(spark, data_dir).deal_facts.select(
        "deal_id",
        "deal_stage",
        "deal_amount",
        "weighted_amount",
        "is_won",
        "is_stale",
        "days_to_close",
        "deal_age_bucket",
        "account_id",
        "company_name",
        "account_segment",
        "account_current_mrr",
        "account_health_status",
        "avg_won_days_to_close",
    )


def sales_activities(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return every sales call, email and meeting with its account."""
    return options.warehouse(spark, data_dir).sales_activities


def lead_funnel(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each CRM company's marketing funnel stage, product usage and MRR."""
    return options.warehouse(spark, data_dir).lead_funnel.select(
        "company_id",
        "account_id",
        "lifecycle_stage",
        "lead_status",
        "is_customer",
        "is_sql_or_beyond",
        "is_mql_or_beyond",
        "is_pql",
        "product_events_count",
        "current_mrr",
        "subscription_status",
        "became_lead_at",
        "lead_age_days",
    )


def first_touch_attribution(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each account's recurring and won revenue, attributed to its first-touch channel and campaign."""
    return options.warehouse(spark, data_dir).first_touch_attribution.drop(
        "workspace_name", "company_name"
    )
