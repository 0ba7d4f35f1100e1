"""Queries for predefined metric reports and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.functions.dates import period_start
from tidebook.functions.money import annualize
from tidebook.metrics import catalog, dashboards
from tidebook.metrics.explore import (
    Equals,
    InPastMonths,
    MetricQuery,
    build_additive_series,
    catalog_overview,
    explore,
    filtered_usage,
    with_account_attributes,
)
from tidebook.metrics.measures import evaluate, evaluate_across_tables
from tidebook.operators.joins import lookup
from tidebook.plans.marts import SHARED_MODELS, materialize_shared_models
from tidebook.queries.options import SAMPLE_OPTIONS, Options

TOP_FINTECH_FEATURE_USE = MetricQuery(
    metrics=("sum_feature_events", "avg_weekly_events", "avg_active_days"),
    by=("account_id", "feature_category"),
    filters=(Equals("industry", "fintech"), InPastMonths("usage_week", 12)),
    sort=("-sum_feature_events",),
    limit=500,
)


def named_metric_catalog(
    spark: SparkSession,
    data_dir: str,
    options: Options = SAMPLE_OPTIONS,
    query: MetricQuery | None = None,
) -> DataFrame:
    """Run `query`, or if omitted, evaluate every catalog metric by quarter and by its mart's main dimension."""
    warehouse = options.warehouse(spark, data_dir)
    if query:
        return explore(warehouse, query)
    return catalog_overview(
        spark, materialize_shared_models(spark, warehouse, *SHARED_MODELS)
    )


def metric_explore(
    spark: SparkSession,
    data_dir: str,
    options: Options = SAMPLE_OPTIONS,
    query: MetricQuery = TOP_FINTECH_FEATURE_USE,
) -> DataFrame:
    """Run an ad hoc metric query; defaults to the top 500 fintech account and feature category pairs by usage."""
    warehouse = options.warehouse(spark, data_dir)
    warehouse.use("weekly_feature_usage", filtered_usage(warehouse, query))
    return explore(warehouse, query)


def account_metrics(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return account counts, revenue and at-risk, churn, PQL and upsell-ready rates by segment and industry."""
    metrics = catalog.ACCOUNTS.pick(
        *(
            "total_accounts",
            "at_risk_accounts",
            "churned_accounts",
            "total_pqls",
            "upsell_ready_accounts",
        ),
        *("total_mrr", "total_arr", "total_active_mrr", "total_mrr_at_risk"),
        *("total_product_events", "avg_seat_utilization"),
        *catalog.ACCOUNTS.ratios,
    )
    return evaluate(
        options.warehouse(spark, data_dir).account_health,
        metrics,
        ["account_segment", "industry"],
    )


def customer_success_metrics(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return subscription counts, revenue at risk, support load and risk signals by plan and subscription status."""
    mart = catalog.CUSTOMER_SUCCESS
    metrics = mart.pick(
        subscription_count="cs_subscription_count", subscription_mrr="cs_active_mrr"
    ) | mart.pick(
        *(
            "cs_total_mrr",
            "cs_mrr_at_risk",
            "sum_open_tickets",
            "cs_total_accounts",
            "cs_at_risk_accounts",
        ),
        *(
            "churning_soon_accounts",
            "low_engagement_accounts",
            "cs_upsell_ready",
            "avg_resolution_hours",
        ),
        *mart.ratios,
    )
    subscribers = options.warehouse(spark, data_dir).customer_success_accounts
    return evaluate(subscribers, metrics, ["current_plan", "subscription_status"])


def user_metrics(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return user activation metrics by account segment and user role."""
    warehouse = options.warehouse(spark, data_dir)
    users = with_account_attributes(
        warehouse.user_accounts,
        warehouse,
        catalog.ACCOUNT_JOIN_KEY,
        ["account_segment"],
    )
    metrics = catalog.USERS.pick(
        "total_users", "activated_users", "active_users_30d", "user_activation_rate"
    )
    return evaluate(users, metrics, ["account_segment", "user_role"])


def finance_metrics(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return MRR movements (contraction is negative) and average monthly retention rates by quarter."""
    warehouse = options.warehouse(spark, data_dir)
    quarter = {"quarter_start": period_start("month_date", "quarter")}
    totals = catalog.MRR_MOVEMENTS.pick("total_mrr", "net_mrr_change")
    movements = catalog.MRR_MOVEMENTS.pick(
        "new_mrr", "expansion_mrr", "contraction_mrr", "resurrection_mrr", "churned_mrr"
    )
    rates = catalog.RETENTION.pick(
        "avg_nrr", "avg_grr", "avg_churn_rate", "avg_logo_churn"
    )
    sources = [
        (warehouse.mrr_waterfall.withColumns(quarter), totals | movements),
        (warehouse.revenue_retention.withColumns(quarter), rates),
    ]
    return evaluate_across_tables(sources, list(quarter)).select(
        *quarter,
        *totals,
        annualize("net_mrr_change").alias("net_arr_change"),
        *movements,
        *rates,
    )


def marketing_metrics(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return funnel conversion and attributed revenue by acquisition channel."""
    warehouse = options.warehouse(spark, data_dir)
    funnel = catalog.LEADS.pick(
        "total_leads", "total_mqls", "total_sqls", "total_customers", "avg_lead_age"
    )
    rates = catalog.LEADS.pick(*catalog.LEADS.ratios)
    revenue = catalog.ATTRIBUTION.pick(attributed_accounts="attributed_accounts_count")
    revenue |= catalog.ATTRIBUTION.pick(
        "attributed_mrr", "attributed_revenue", "total_won_deals"
    )
    sources = [
        (
            warehouse.funnel_positions.withColumnRenamed(
                "utm_source", "acquisition_channel"
            ),
            funnel | rates,
        ),
        (warehouse.first_touch_attribution, revenue),
    ]
    return evaluate_across_tables(sources, ["acquisition_channel"]).select(
        "acquisition_channel", *funnel, *revenue, *rates
    )


def product_metrics(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return activation, lead and trial metrics by workspace signup month."""
    warehouse = materialize_shared_models(
        spark, options.warehouse(spark, data_dir), ["product_activation"]
    )
    month = {"signup_month": period_start("workspace_created_at", "month")}
    signups = warehouse.workspaces.selectExpr(
        "workspace_id", "created_at AS workspace_created_at"
    )

    workspace_counts = catalog.ACTIVATION.pick(
        "total_workspaces", "pql_workspaces", "converted_workspaces"
    )
    rates = catalog.ACTIVATION.pick("avg_activation_rate", *catalog.ACTIVATION.ratios)
    lead_counts = catalog.PQL_SIGNALS.pick("hot_intent_count", "must_win_accounts")
    trial_counts = catalog.TRIALS.pick(
        "total_trials",
        converted_trials="converted_trials_count",
        at_risk_trials="at_risk_trials",
    )
    trial_rate = catalog.TRIALS.pick("trial_conversion_rate")
    sources = [
        (warehouse.product_activation.withColumns(month), workspace_counts | rates),
        (warehouse.pql_signals.withColumns(month), lead_counts),
        (
            warehouse.trial_conversion.join(signups, "workspace_id").withColumns(month),
            trial_counts | trial_rate,
        ),
    ]
    return evaluate_across_tables(sources, list(month)).select(
        *month, *workspace_counts, *lead_counts, *trial_counts, *rates, *trial_rate
    )


def deal_metrics(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return deal and account metrics by industry, without double-counting revenue for accounts with several deals."""
    warehouse = options.warehouse(spark, data_dir)
    deals = lookup(
        warehouse.deals_enriched,
        warehouse.companies.select("company_id", "industry"),
        "company_id",
    )
    outcomes = catalog.DEALS.pick(
        "total_deals", "won_deals", "lost_deals", "stale_deals"
    )
    deal_values = catalog.DEALS.pick(
        total_deal_value="total_pipeline_value", weighted_deal_value="weighted_pipeline"
    )
    averages = catalog.DEALS.pick(
        "avg_deal_size", "avg_sales_cycle_days", "avg_days_open", *catalog.DEALS.ratios
    )
    sources = [
        (
            warehouse.scored_accounts,
            catalog.ACCOUNTS.pick("total_accounts", "total_mrr"),
        ),
        (deals, outcomes | deal_values | averages),
    ]
    return evaluate_across_tables(sources, ["industry"])


def activity_time_series(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return sales activity counts per day, week, month, quarter and year, zero-filling periods with no activity."""
    engagements = options.warehouse(spark, data_dir).engagements.filter(
        "company_id IS NOT NULL"
    )
    activities = engagements.withColumnRenamed("engagement_type", "activity_type")
    metrics = catalog.ACTIVITIES.pick(
        "total_activities", "total_calls", "total_emails", "total_meetings"
    )
    return build_additive_series(
        activities, "created_at", metrics, ("day", "week", "month", "quarter", "year")
    )


def executive_dashboard(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the executive dashboard: total revenue, revenue at risk, revenue by segment and health distribution."""
    return dashboards.executive(options.warehouse(spark, data_dir))


def customer_success_dashboard(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the customer success dashboard: revenue at risk in total, by reason and for the top 500 accounts."""
    return dashboards.customer_success(options.warehouse(spark, data_dir))


def finance_dashboard(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the finance dashboard: monthly revenue movements and the retention trend."""
    return dashboards.finance(options.warehouse(spark, data_dir))


def product_dashboard(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the product dashboard: the activation funnel, intent tiers and trials at risk."""
    return dashboards.product(
        materialize_shared_models(
            spark, options.warehouse(spark, data_dir), ["product_activation"]
        )
    )


def sales_dashboard(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the sales dashboard: weighted value by stage, value and win rate by segment, and stale deals."""
    return dashboards.sales(options.warehouse(spark, data_dir))
