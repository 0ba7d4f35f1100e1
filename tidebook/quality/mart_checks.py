"""Mart checks: key uniqueness, accepted values, account business rules and MRR waterfall reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.logic import first_match, null_as_false
from tidebook.functions.money import MONEY, money_sum
from tidebook.models.accounts import HEALTH_STATUS_BY_REASON, SEGMENTS
from tidebook.models.finance import MOVEMENT_TYPES
from tidebook.models.identity import MATCH_METHODS
from tidebook.models.leads import PRIORITIES, PRIORITY_MATRIX
from tidebook.plans.marts import MARTS
from tidebook.quality.checks import (
    ERROR,
    WARN,
    Check,
    RowCheck,
    TableCheck,
    accepted_values,
    not_null,
    find_row_violations,
    unique,
)
from tidebook.rules import Rules
from tidebook.session import run_concurrently
from tidebook.sources.scratch import cached
from tidebook.sources.store import Store

# Tolerances in dollars for reconciling a month's movements with its total, and ARR with 12 * MRR.
BALANCE_TOLERANCE = 100
ARR_TOLERANCE = 1

# These marts have many rows per account, and their keys include a hash digest.
HIGH_CARDINALITY_MARTS = ("weekly_feature_usage", "mrr_waterfall", "arr_movements")
KEY_CHECKS = tuple(
    unique(name, *mart.key, hashes_first=name in HIGH_CARDINALITY_MARTS)
    for name, mart in MARTS.items()
)


def build_account_checks(rules: Rules) -> list[RowCheck]:
    """Build the business rule checks for the account dimension."""
    is_healthy = "health_status = 'Healthy'"
    is_payment_failing = "is_payment_failing = 1"
    has_risk = f"{is_payment_failing} OR open_tickets > {rules.tolerated_open_tickets} OR is_low_engagement"
    check_specs = (
        (
            "churned_not_canceled",
            "health_status = 'Churned' AND subscription_status != 'canceled'",
            ERROR,
        ),
        ("healthy_with_risk", f"{is_healthy} AND ({has_risk})", ERROR),
        ("failing_but_healthy", f"{is_healthy} AND {is_payment_failing}", ERROR),
        ("icp_range", "icp_score NOT BETWEEN 0 AND 100", ERROR),
        ("mrr_arr", f"mrr < 0 OR abs(arr - mrr * 12) > {ARR_TOLERANCE}", ERROR),
        ("no_identity", "company_id IS NULL AND workspace_id IS NULL", ERROR),
        ("pql_without_events", "is_pql AND total_product_events = 0", WARN),
        ("seat_limit", "seats_used > seat_limit", WARN),
    )
    return [
        RowCheck(name, "account_dimension", violation, severity)
        for name, violation, severity in check_specs
    ]


def build_mart_checks(rules: Rules) -> list[Check]:
    """Build all mart checks except `KEY_CHECKS`, which run as part of the mart build."""
    return [
        *build_account_checks(rules),
        *(
            not_null("account_dimension", column)
            for column in ("account_id", "mrr", "arr", "health_status")
        ),
        accepted_values(
            "account_dimension", "health_reason", list(HEALTH_STATUS_BY_REASON)
        ),
        accepted_values(
            "account_dimension",
            "health_status",
            sorted(set(HEALTH_STATUS_BY_REASON.values())),
        ),
        accepted_values("account_dimension", "account_segment", SEGMENTS),
        accepted_values("account_dimension", "icp_tier", list(PRIORITY_MATRIX["HOT"])),
        not_null("user_dimension", "global_user_id"),
        accepted_values("user_dimension", "match_method", MATCH_METHODS),
        not_null("pql_signals", "gtm_priority"),
        accepted_values("pql_signals", "intent_tier", list(PRIORITY_MATRIX)),
        accepted_values("pql_signals", "gtm_priority", PRIORITIES),
        *(
            not_null("mrr_waterfall", column)
            for column in ("account_id", "month_date", "mrr")
        ),
        accepted_values("mrr_waterfall", "mrr_movement_type", MOVEMENT_TYPES),
        unique("mrr_waterfall", "waterfall_id", hashes_first=True),
        TableCheck(
            "waterfall_balance",
            "mrr_waterfall",
            lambda df: waterfall_balance(df).filter("is_imbalanced"),
        ),
    ]


def check_account_rules(
    accounts: DataFrame, rules: Rules, store: Store, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Save the rows that violate an account rule and return failure counts per rule and account.

    `group_cols` identifies each row's source table when several account tables are checked together.
    """
    failures_df = store.save(
        "account_rule_failures",
        find_row_violations(accounts, build_account_checks(rules)),
    )
    flat_df = failures_df.selectExpr("check_name AS rule_name", "severity", "record.*")
    return flat_df.groupBy(*group_cols, "rule_name", "account_id", "severity").agg(
        F.count("*").alias("failing_rows")
    )


def _aggregate_by_key(waterfall: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    movement_type = F.col("mrr_movement_type")
    movement_amount = first_match(
        (movement_type.isin("new", "resurrection"), F.col("mrr")),
        (movement_type.isin("expansion", "contraction"), F.col("mrr_change_amount")),
        (movement_type == "churn", -F.col("previous_month_mrr")),
    )
    return waterfall.groupBy(*group_cols, "month_date", "waterfall_id").agg(
        money_sum("mrr").alias("mrr"),
        money_sum(movement_amount).alias("explained"),
        F.count("*").alias("occurrences"),
    )


def _reconcile_by_month(key_totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    monthly_totals = key_totals.groupBy(*group_cols, "month_date").agg(
        money_sum("mrr").alias("total_mrr"),
        money_sum("explained").alias("explained"),
        F.expr("count_if(occurrences > 1) AS repeated_keys"),
    )
    opening_mrr = F.lag("total_mrr").over(
        Window.partitionBy(*group_cols).orderBy("month_date")
    )
    mrr_diff = F.abs(F.col("total_mrr") - F.col("calculated_mrr")).cast(MONEY)
    return monthly_totals.withColumn(
        "calculated_mrr", (opening_mrr + F.col("explained")).cast(MONEY)
    ).select(
        *group_cols,
        "month_date",
        "total_mrr",
        "calculated_mrr",
        mrr_diff.alias("mrr_diff"),
        null_as_false(mrr_diff > BALANCE_TOLERANCE).alias("is_imbalanced"),
        "repeated_keys",
    )


def waterfall_balance(
    waterfall: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Reconcile each month's total MRR with the previous month's total plus movements, and count duplicate keys."""
    return _reconcile_by_month(_aggregate_by_key(waterfall, group_cols), group_cols)


def check_waterfall(
    waterfall: DataFrame, store: Store, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Save and return `waterfall_balance`. Imbalanced months and duplicate keys are also saved as errors."""
    severity = {"severity": F.lit(ERROR)}
    with cached(_aggregate_by_key(waterfall, group_cols)) as key_totals:
        balance = store.save(
            "waterfall_balance", _reconcile_by_month(key_totals, group_cols)
        )
        run_concurrently(
            store.spark,
            lambda: store.save(
                "imbalanced_months",
                balance.filter("is_imbalanced").withColumns(severity),
            ),
            lambda: store.save(
                "repeated_waterfall_keys",
                key_totals.filter("occurrences > 1").withColumns(severity),
            ),
        )
    return balance
