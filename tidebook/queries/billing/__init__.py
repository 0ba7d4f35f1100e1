"""Billing queries: subscriptions, seats and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.models.billing import reconcile_invoices, unmatched_payments
from tidebook.queries.options import SAMPLE_OPTIONS, Options

PERIOD_COLUMNS = ("current_period_start_at", "current_period_end_at")


def billing_summary(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each workspace's current subscription with its MRR, risk flags and the customer's first payment."""
    return options.warehouse(spark, data_dir).billing_summary.drop(
        "seats_purchased", *PERIOD_COLUMNS
    )


def first_payments(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each billing customer's first payment time and number of successful charges."""
    return options.warehouse(spark, data_dir).first_payments


def seat_utilization(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return seats used vs. purchased per workspace, flagging high usage for upsell and low usage as downsell risk."""
    return options.warehouse(spark, data_dir).seat_utilization.select(
        "workspace_id",
        "seats_purchased",
        "seats_used",
        "seat_utilization",
        "is_ready_for_upsell",
        "is_downsell_risk",
    )


def worst_payment_failure(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each workspace's most severe payment failure category. Suspected fraud ranks highest."""
    return options.warehouse(spark, data_dir).worst_payment_failure


def subscription_facts(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return current subscriptions for finance, with seat usage and status flags. Revenue counts only while active."""
    facts_df = options.warehouse(spark, data_dir).subscription_facts
    return facts_df.drop("workspace_name", "domain", "trial_end_at", *PERIOD_COLUMNS)


def trial_conversion(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each billing trial's status (converted, expiring soon or expired unpaid) and time to convert."""
    return options.warehouse(spark, data_dir).trial_conversion.drop(
        "workspace_name", "domain", "customer_id"
    )


def invoice_payment_reconciliation(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Reconcile each invoice's paid amount with collected payments. Payments with no invoice are saved separately."""
    warehouse = options.warehouse(spark, data_dir)
    unmatched_df = unmatched_payments(warehouse.invoices, warehouse.payments)
    options.store(spark, "reconciliation").table("unmatched_payments").replace(
        unmatched_df
    )
    return reconcile_invoices(warehouse.invoices, warehouse.payments)
