"""Queries for product usage, activation and product-qualified leads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidebook.ml.trials import score_trials
from tidebook.models.product import approximate_active_users
from tidebook.queries.options import SAMPLE_OPTIONS, Options


def event_milestones(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Summarize events and milestones for every workspace with events, including those with no user records."""
    return options.warehouse(spark, data_dir).event_milestones


def product_summary(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Summarize each workspace's users, product milestones and inactivity status."""
    return options.warehouse(spark, data_dir).product_summary


def weekly_feature_usage(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return distinct event counts and active days per workspace, feature category and week."""
    return options.warehouse(spark, data_dir).weekly_feature_usage


def active_users_approx(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return approximate counts of daily, weekly and monthly active users and workspaces."""
    return approximate_active_users(options.warehouse(spark, data_dir).events)


def product_activation(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each account's user activation, product milestones and trial conversion or expiry status."""
    return options.warehouse(spark, data_dir).product_activation.select(
        "account_id",
        "workspace_id",
        "total_users",
        "activated_users",
        "active_users_last_30d",
        "activation_rate",
        "is_pql",
        "has_connected_git",
        "has_started_sprint",
        "total_product_events",
        "workspace_created_at",
        "trial_ended_at",
        "is_converted",
        "is_trial_expired_no_convert",
    )


def pql_intent(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return unconverted accounts with an intent tier (hot, warm or cold) based on product usage."""
    return options.warehouse(spark, data_dir).pql_intent.select(
        "account_id",
        "workspace_id",
        "total_product_events",
        "is_pql",
        "is_trial_expired_no_convert",
        "intent_tier",
        "activation_milestone",
        "days_until_trial_expires",
    )


def pql_signals(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return sales outreach priorities and recommended actions based on product intent and ICP fit."""
    return options.warehouse(spark, data_dir).pql_signals.select(
        "account_id",
        "workspace_id",
        "intent_tier",
        "icp_tier",
        "gtm_priority",
        "gtm_priority_rank",
        "recommended_action",
    )


def trial_conversion_model(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Predict conversion probability for this year's trials, training on early usage from prior years' trials."""
    today = options.rules.today
    return score_trials(
        options.warehouse(spark, data_dir),
        options.store(spark, "trial_conversion"),
        scored_from=datetime(today.year, 1, 1, tzinfo=UTC),
        mature_before=datetime(today.year, today.month, 1, tzinfo=UTC),
    )
