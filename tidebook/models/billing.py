"""Subscriptions, seats and payments per workspace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import days_between
from tidebook.functions.logic import categorize, first_match, null_as_false, translate
from tidebook.functions.money import MONEY, annualize, money_sum
from tidebook.operators.joins import lookup
from tidebook.operators.rows import get_latest_per_key
from tidebook.rules import Rules

# Billing failure codes by category, in descending severity. Unlisted codes map to 'other', the least severe.
FAILURE_CODES = {
    "fraud_risk": ("fraudulent", "issuer_declined", "stolen_card", "lost_card"),
    "funds_issue": ("insufficient_funds", "balance_insufficient"),
    "card_issue": ("card_declined", "expired_card", "card_velocity_exceeded"),
}
REPORTED_STATUSES = ("active", "trialing", "past_due", "canceled")
ACCOUNT_COLUMNS = ("account_id", "workspace_name", "company_name", "domain")


def subscription_mrr() -> Column:
    """Compute subscription MRR as unit price times seats, or 0 if the price is null or not positive."""
    price = F.col("unit_amount")
    return F.when(price > 0, price * F.col("seats_purchased")).otherwise(0).cast(MONEY)


def subscription_workspaces(subscriptions: DataFrame) -> DataFrame:
    """Map subscriptions to their non-null `workspace_id`, the only join key between billing and product data."""
    return subscriptions.filter("workspace_id IS NOT NULL").select(
        "subscription_id", "workspace_id"
    )


def current_subscriptions(subscriptions: DataFrame, rules: Rules) -> DataFrame:
    """Return the latest subscription for each workspace.

    `active_mrr` covers only active subscriptions; `total_mrr` also includes trials and past-due subscriptions.
    """
    linked_subs = subscriptions.filter("workspace_id IS NOT NULL")
    status = F.col("subscription_status")
    mrr = subscription_mrr()
    return get_latest_per_key(
        linked_subs, ["workspace_id"], ["created_at", "subscription_id"]
    ).select(
        "workspace_id",
        "subscription_id",
        "customer_id",
        "subscription_status",
        F.expr("plan_id AS current_plan"),
        "trial_end_at",
        F.when(status == "active", mrr).otherwise(0).alias("active_mrr"),
        F.when(~status.isin(*rules.unbilled_statuses), mrr)
        .otherwise(0)
        .alias("total_mrr"),
        null_as_false(status.isin(*rules.payment_failing_statuses))
        .cast("int")
        .alias("is_payment_failing"),
        F.expr("int(is_cancel_at_period_end) AS is_churning_soon"),
        "seats_purchased",
        "current_period_start_at",
        "current_period_end_at",
    )


def first_payments(payments: DataFrame) -> DataFrame:
    """Return the first successful payment time and the successful payment count for each billing customer."""
    succeeded = payments.filter(
        "payment_status = 'succeeded' AND customer_id IS NOT NULL"
    )
    return succeeded.groupBy("customer_id").agg(
        F.min("created_at").alias("first_payment_at"),
        F.count("*").alias("successful_payments"),
    )


def billing_summary(
    current_subs: DataFrame, payment_summary: DataFrame, rules: Rules
) -> DataFrame:
    """Join `current_subscriptions` to `first_payments` and flag unpaid trials that are about to expire as at risk."""
    days_left = days_between(F.lit(rules.today), "trial_end_at")
    is_unpaid_trial = F.expr(
        "subscription_status = 'trialing' AND successful_payments = 0"
    )
    return (
        lookup(current_subs, payment_summary, "customer_id")
        .fillna(0, ["successful_payments"])
        .withColumn(
            "is_trial_at_risk",
            null_as_false(
                is_unpaid_trial & days_left.between(0, rules.trial_warning_days)
            ),
        )
    )


def with_seat_signals(df: DataFrame, rules: Rules) -> DataFrame:
    """Add seat utilization (`seats_used` / `seats_purchased`) and the upsell and downsell flags."""
    seats_purchased = F.col("seats_purchased")
    has_seats = null_as_false(seats_purchased > 0)
    utilization = F.when(has_seats, F.col("seats_used") / seats_purchased).otherwise(
        0.0
    )
    return df.withColumns(
        {
            "seat_utilization": utilization,
            "is_ready_for_upsell": has_seats
            & (utilization >= rules.upsell_utilization),
            "is_downsell_risk": null_as_false(seats_purchased > 1)
            & (utilization < rules.downsell_utilization),
        }
    )


def seat_utilization(
    current_subs: DataFrame, users: DataFrame, rules: Rules
) -> DataFrame:
    """Add seat utilization to `current_subscriptions`. Both active and inactive users count as used seats."""
    seat_counts = users.groupBy("workspace_id").agg(F.count("*").alias("seats_used"))
    return with_seat_signals(
        current_subs.join(seat_counts, "workspace_id", "left").fillna(
            0, ["seats_used"]
        ),
        rules,
    )


def failure_category(code: Column) -> Column:
    """Map a payment failure code to its category, preserving nulls."""
    return F.when(code.isNotNull(), categorize(code, FAILURE_CODES, default="other"))


def worst_payment_failure(
    payments: DataFrame, invoices: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return the most severe payment failure category for each workspace, across all of its subscriptions."""
    categories = [*FAILURE_CODES, "other"]
    rank = translate(
        failure_category(F.col("failure_code")),
        {name: rank for rank, name in enumerate(categories)},
    )
    failed = payments.filter("failure_code IS NOT NULL").select(
        "invoice_id", "created_at", rank.alias("rank")
    )
    with_subscription = lookup(
        failed, invoices.select("invoice_id", "subscription_id"), "invoice_id", "inner"
    )
    with_workspace = lookup(
        with_subscription,
        subscription_workspaces(subscriptions),
        "subscription_id",
        "inner",
    )
    return with_workspace.groupBy("workspace_id").agg(
        F.get(F.lit(categories), F.min("rank")).alias("payment_failure_category"),
        F.count("*").alias("failed_payments"),
        F.max("created_at").alias("last_failed_at"),
    )


def reconcile_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each invoice's `amount_paid` against its successful charges.

    `was_recovered` is true when a charge succeeded after an earlier failure.
    """
    is_successful = F.col("payment_status") == "succeeded"
    is_failed = F.isnotnull("failure_code")
    charged_at = F.col("created_at")
    charge_totals = payments.groupBy("invoice_id").agg(
        money_sum(F.when(is_successful, F.col("amount"))).alias("amount_collected"),
        F.count_if(is_failed).alias("failed_attempts"),
        F.max(F.when(is_successful, charged_at)).alias("last_success_at"),
        F.min(F.when(is_failed, charged_at)).alias("first_failure_at"),
    )
    difference = (F.col("amount_collected") - F.col("amount_paid")).cast(MONEY)
    reconciliation_status = first_match(
        (difference == 0, "matched"),
        (F.isnull("last_success_at"), "no_payment"),
        (difference < 0, "short"),
        default="over",
    )
    joined = invoices.join(charge_totals, "invoice_id", "left").fillna(
        0, ["amount_collected", "failed_attempts"]
    )
    return joined.select(
        "invoice_id",
        "invoice_status",
        "amount_paid",
        "amount_collected",
        difference.alias("difference"),
        "failed_attempts",
        null_as_false(F.expr("last_success_at > first_failure_at")).alias(
            "was_recovered"
        ),
        reconciliation_status.alias("finding"),
    )


def unmatched_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return payments whose `invoice_id` is null or has no matching invoice."""
    return lookup(payments, invoices.select("invoice_id"), "invoice_id", "left_anti")


def subscription_facts(seat_usage: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the finance view of `seat_utilization`.

    Only active subscriptions contribute revenue, and seat utilization is reported as a percentage.
    """
    return seat_usage.join(
        profiles.select("workspace_id", *ACCOUNT_COLUMNS), "workspace_id", "left"
    ).select(
        "workspace_id",
        "customer_id",
        *ACCOUNT_COLUMNS,
        "subscription_status",
        F.expr("current_plan AS plan_id"),
        F.expr("active_mrr AS mrr_amount"),
        annualize("active_mrr").alias("arr_amount"),
        "seats_purchased",
        "seats_used",
        F.expr("seat_utilization * 100 AS seat_utilization_pct"),
        "is_ready_for_upsell",
        "is_downsell_risk",
        *(
            (F.col("subscription_status") == status).alias(f"is_{status}")
            for status in REPORTED_STATUSES
        ),
        "is_churning_soon",
        "current_period_start_at",
        "current_period_end_at",
        "trial_end_at",
    )


def trial_conversion(
    billing: DataFrame, profiles: DataFrame, rules: Rules
) -> DataFrame:
    """Return the outcome of each trial in `billing_summary`. A trial converts on its customer's first payment.

    Billing data has no trial start date, so the current period start is used as a proxy. As a result,
    `time_to_convert_days` is negative once a subscription has renewed.
    """
    trials = billing.filter(
        "subscription_status = 'trialing' OR trial_end_at IS NOT NULL"
    )
    is_converted = F.isnotnull("first_payment_at")
    return trials.join(
        profiles.select("workspace_id", *ACCOUNT_COLUMNS), "workspace_id", "left"
    ).select(
        "workspace_id",
        "customer_id",
        *ACCOUNT_COLUMNS,
        F.expr("current_plan AS plan_id"),
        "subscription_status",
        F.expr("current_period_start_at AS trial_started_at"),
        "trial_end_at",
        F.expr("first_payment_at AS converted_at"),
        "successful_payments",
        is_converted.alias("is_converted"),
        days_between("current_period_start_at", "first_payment_at").alias(
            "time_to_convert_days"
        ),
        days_between(F.lit(rules.today), "trial_end_at").alias("trial_days_remaining"),
        "is_trial_at_risk",
        (~is_converted & (F.col("trial_end_at") < rules.as_of)).alias(
            "is_expired_unconverted"
        ),
    )
