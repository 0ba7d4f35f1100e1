"""Account queries: ideal customer profile (ICP) fit, support load and health."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidebook.jobs.transform import CUSTOMER_SUCCESS_VIEW
from tidebook.ml.churn import HORIZON_MONTHS, score_churn_risk
from tidebook.models import support
from tidebook.models.accounts import filter_subscribers
from tidebook.queries.options import SAMPLE_OPTIONS, Options

# The published columns of the account dimension, grouped by subject area.
ACCOUNT_COLUMNS = (
    *(
        "account_id",
        "workspace_id",
        "company_id",
        "workspace_name",
        "company_name",
        "domain",
        "industry",
    ),
    *("account_segment", "icp_score", "icp_tier", "mrr", "arr", "subscription_status"),
    *("is_low_engagement", "health_status", "health_reason", "mrr_at_risk"),
    *(
        "seat_limit",
        "active_mrr",
        "current_plan",
        "is_payment_failing",
        "is_churning_soon",
    ),
    *("is_trial_at_risk", "first_payment_at"),
    *(
        "seats_purchased",
        "seats_used",
        "seat_utilization",
        "is_ready_for_upsell",
        "is_downsell_risk",
    ),
    "payment_failure_category",
    *(
        "total_users",
        "activated_users",
        "total_product_events",
        "last_activity_at",
        "is_pql",
    ),
    *("open_deals_count", "won_deals_count", "lifetime_revenue", "weighted_open_value"),
    *("total_activities", "last_engagement_at"),
    *("total_tickets", "open_tickets", "high_priority_tickets", "avg_resolution_hours"),
)


def icp_score(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each account row's revenue segment and its ICP score, based on industry and revenue."""
    scored_df = options.warehouse(spark, data_dir).scored_accounts
    return scored_df.select(
        "account_id", "workspace_id", "mrr", "account_segment", "icp_score", "icp_tier"
    )


def support_summary(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Summarize ticket volume, priority and resolution time per account, matching tickets by requester email."""
    return options.warehouse(spark, data_dir).support_summary


def resolution_time_quantiles(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Estimate median and tail ticket resolution hours by priority and quarter; a mean would hide the tail."""
    return support.resolution_time_quantiles(options.warehouse(spark, data_dir).tickets)


def account_health(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each account row's health status, health reason and MRR at risk.

    Rows with a subscription are also registered as the temp view `customer_success_accounts`.
    """
    health_df = options.warehouse(spark, data_dir).account_health
    filter_subscribers(health_df).createOrReplaceTempView(CUSTOMER_SUCCESS_VIEW)
    return health_df.select(
        "account_id",
        "workspace_id",
        "subscription_status",
        "mrr",
        "open_tickets",
        "open_deals_count",
        "is_low_engagement",
        "health_reason",
        "health_status",
        "mrr_at_risk",
    )


def health_signal_vote(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Classify workspace health by a two-of-three vote on payment failure, pending cancellation and inactivity."""
    return options.warehouse(spark, data_dir).health_signal_vote


def account_dimension(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Save the denormalized account dimension with the run timestamp and return its published columns."""
    dimension_df = options.warehouse(spark, data_dir).account_dimension
    return (
        options.store(spark, "marts")
        .save("account_dimension", dimension_df)
        .select(*ACCOUNT_COLUMNS)
    )


def churn_risk_model(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Backtest the churn model at the latest cutoff with known outcomes, returning predictions and actuals."""
    today = options.rules.today
    year, month = divmod(today.year * 12 + today.month - 1 - HORIZON_MONTHS, 12)
    store = options.store(spark, "churn_risk")
    return score_churn_risk(
        options.warehouse(spark, data_dir), store, date(year, month + 1, 1)
    ).drop("cut_off")
