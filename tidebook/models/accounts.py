"""The account dimension, enriched in three stages: revenue and ICP fit, health, then sales activity and payments.

Each stage preserves the rows and columns of the previous one, so a report can use the earliest stage that has the
columns it needs and avoid reading the sources of later stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import days_between
from tidebook.functions.logic import first_match, null_as_false, translate
from tidebook.functions.money import annualize
from tidebook.models.billing import with_seat_signals
from tidebook.models.product import NO_EVENT_DEFAULTS, USER_TOTAL_COLUMNS
from tidebook.models.sales import DEAL_TOTAL_COLUMNS, ENGAGEMENT_TOTAL_COLUMNS
from tidebook.models.support import TICKET_TOTAL_COLUMNS
from tidebook.operators.joins import lookup
from tidebook.rules import Rules

SEGMENTS = ("Enterprise", "Mid-Market", "SMB", "Trial/Free")

# ICP score points awarded when MRR exceeds a threshold. Only the first match applies.
REVENUE_POINTS = {1000: 20, 500: 10}

# Maps each health reason to its health status.
HEALTH_STATUS_BY_REASON = {
    "Not a Customer": "Not a Customer",
    "Churned": "Churned",
    "Payment Failing": "At Risk",
    "Support Critical": "At Risk",
    "Low Engagement": "At Risk",
    "Expansion Target": "Healthy",
    "Healthy": "Healthy",
}


def account_segment(arr: Column, rules: Rules) -> Column:
    """Map annual recurring revenue (ARR) to an account segment."""
    return first_match(
        (arr >= rules.enterprise_arr, "Enterprise"),
        (arr >= rules.mid_market_arr, "Mid-Market"),
        (arr > 0, "SMB"),
        default="Trial/Free",
    )


def workspace_segments(
    workspace_accounts: DataFrame, current_subs: DataFrame, rules: Rules
) -> DataFrame:
    """Return the `account_id` and `account_segment` for each workspace in `workspace_accounts`."""
    segment = account_segment(annualize("total_mrr"), rules).alias("account_segment")
    return workspace_accounts.join(current_subs, "workspace_id", "left").select(
        "workspace_id", "account_id", segment
    )


def score_accounts(
    accounts: DataFrame, current_subs: DataFrame, rules: Rules
) -> DataFrame:
    """Add the current subscription, segment and ideal customer profile (ICP) score and tier to each row."""
    subs = current_subs.drop(
        "subscription_id", "customer_id", "trial_end_at"
    ).withColumnRenamed("total_mrr", "mrr")
    joined = lookup(accounts, subs, "workspace_id").fillna(
        0,
        [
            "mrr",
            "active_mrr",
            "is_payment_failing",
            "is_churning_soon",
            "seats_purchased",
        ],
    )
    arr = annualize("mrr")
    default_points = F.lit(rules.unlisted_points)
    segment = account_segment(arr, rules)
    score = (
        F.coalesce(translate(F.col("industry"), rules.industry_points), default_points)
        + F.coalesce(translate(segment, rules.segment_points), default_points)
        + first_match(
            *(
                (F.col("mrr") > threshold, points)
                for threshold, points in REVENUE_POINTS.items()
            ),
            default=0,
        )
    )
    tier = first_match(
        (F.col("icp_score") >= rules.high_fit_score, "High Fit"),
        (F.col("icp_score") >= rules.medium_fit_score, "Medium Fit"),
        default="Low Fit",
    )
    return joined.withColumns(
        {"arr": arr, "account_segment": segment, "icp_score": score}
    ).withColumn("icp_tier", tier)


def with_health(accounts: DataFrame, rules: Rules) -> DataFrame:
    """Add the highest-priority `health_reason`, its `health_status` and `mrr_at_risk`."""
    reason = first_match(
        (F.isnull("workspace_id"), "Not a Customer"),
        (F.col("subscription_status") == "canceled", "Churned"),
        (F.col("is_payment_failing") == 1, "Payment Failing"),
        (F.col("open_tickets") > rules.tolerated_open_tickets, "Support Critical"),
        (F.col("is_low_engagement"), "Low Engagement"),
        (F.expr("open_deals_count > 0 AND mrr > 0"), "Expansion Target"),
        default="Healthy",
    )
    return (
        accounts.withColumn("health_reason", reason)
        .withColumn(
            "health_status", translate(F.col("health_reason"), HEALTH_STATUS_BY_REASON)
        )
        .withColumn("mrr_at_risk", F.expr("if(health_status = 'At Risk', mrr, 0)"))
    )


def account_health(
    accounts: DataFrame,
    usage: DataFrame,
    support: DataFrame,
    deal_totals: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Enrich scored accounts with product usage, seat, support and deal metrics, then derive their health.

    Each input must be pre-aggregated to one row per join key. Missing product usage counts as low engagement.
    """
    joined = lookup(
        lookup(lookup(accounts, usage, "workspace_id"), support, "account_id"),
        deal_totals,
        "company_id",
    )
    zero_defaults = dict.fromkeys(
        (*USER_TOTAL_COLUMNS, *TICKET_TOTAL_COLUMNS, *DEAL_TOTAL_COLUMNS), 0
    )
    filled = joined.fillna(
        {**zero_defaults, **NO_EVENT_DEFAULTS, "is_low_engagement": True}
    )
    with_seats = filled.withColumn(
        "seats_used", F.expr("if(subscription_status IS NULL, 0, total_users)")
    )
    return with_health(with_seat_signals(with_seats, rules), rules)


def filter_subscribers(accounts: DataFrame) -> DataFrame:
    """Filter to the accounts managed by customer success: those with a subscription in any status."""
    return accounts.filter("subscription_status IS NOT NULL")


def account_dimension(
    health: DataFrame,
    billing: DataFrame,
    failures: DataFrame,
    engagement_totals: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Build the account dimension by adding sales activity, payment history and the run time to `account_health`."""
    payment_history = billing.select(
        "workspace_id", "first_payment_at", "is_trial_at_risk"
    ).join(
        failures.select("workspace_id", "payment_failure_category"),
        "workspace_id",
        "left",
    )
    return (
        lookup(
            lookup(health, engagement_totals, "company_id"),
            payment_history,
            "workspace_id",
        )
        .fillna(
            {"is_trial_at_risk": False, **dict.fromkeys(ENGAGEMENT_TOTAL_COLUMNS, 0)}
        )
        .withColumn("last_updated_at", F.lit(rules.as_of))
    )


def health_signal_vote(
    workspaces: DataFrame, current_subs: DataFrame, milestones: DataFrame, rules: Rules
) -> DataFrame:
    """Compute a more lenient health status that requires at least two risk signals to flag a workspace as at risk.

    The signals are a failing payment, a pending cancellation and inactivity.
    """
    days_inactive = days_between("last_activity_at", F.lit(rules.today))
    signals = {
        "payment_signal": null_as_false(F.col("is_payment_failing") == 1),
        "cancel_signal": null_as_false(F.col("is_churning_soon") == 1),
        "silence_signal": ~null_as_false(days_inactive <= rules.activity_window_days),
    }
    signal_count = sum(signal.cast("int") for signal in signals.values())
    status = first_match(
        (F.col("subscription_status") == "canceled", "Churned"),
        (signal_count >= 2, "At Risk"),
        default="Healthy",
    )
    joined = workspaces.join(current_subs, "workspace_id", "left").join(
        milestones, "workspace_id", "left"
    )
    return joined.select(
        "workspace_id",
        *(signal.alias(name) for name, signal in signals.items()),
        signal_count.alias("signal_count"),
        status.alias("health_status"),
    )
