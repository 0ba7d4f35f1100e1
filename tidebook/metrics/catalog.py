"""Catalog of the metrics available to reports and dashboards, grouped by mart.

Each mart defines its measures, their dashboard aliases and the ratios between them. A name can have different meanings
across marts: an unqualified name resolves to the first mart that defines it, while `mart.name` selects a specific mart.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from tidebook.functions.money import WEIGHTED_MONEY
from tidebook.metrics.measures import Metric, count, distinct, mean, money, ratio, total

# Join keys from a mart to the account table.
ACCOUNT_JOIN_KEY = ("account_id",)
WORKSPACE_JOIN_KEY = ("workspace_id",)
ACCOUNT_ROW_JOIN_KEY = ("account_id", "workspace_id")

AT_RISK, CHURNED, HEALTHY = (
    f"health_status = '{status}'" for status in ("At Risk", "Churned", "Healthy")
)


@dataclass(frozen=True)
class Mart:
    """Metric definitions for one model. Any model column or account attribute can be used as a dimension."""

    model: str
    time_column: str
    main_dimension: str | None
    account_key: tuple[str, ...] | None
    measures: Mapping[str, Metric]
    aliases: Mapping[str, str] = field(default_factory=dict)
    ratios: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    @cached_property
    def metrics(self) -> dict[str, Metric]:
        """All measures, aliases and ratios, keyed by name."""
        by_name = {
            **self.measures,
            **{alias: self.measures[name] for alias, name in self.aliases.items()},
        }
        return by_name | {
            name: ratio(by_name[num], by_name[denom])
            for name, (num, denom) in self.ratios.items()
        }

    def pick(self, *names: str, **renamed: str) -> dict[str, Metric]:
        """Select metrics by name, optionally renaming them with `output_name="metric_name"`."""
        return {
            output: self.metrics[name]
            for output, name in ({name: name for name in names} | renamed).items()
        }


ACCOUNTS = Mart(
    "account_dimension",
    time_column="last_activity_at",
    main_dimension="account_segment",
    account_key=None,
    measures={
        "total_accounts": distinct("account_id"),
        "total_mrr": money("mrr"),
        "total_active_mrr": money("active_mrr"),
        "total_arr": money("arr"),
        "total_mrr_at_risk": money("mrr_at_risk"),
        "avg_seat_utilization": mean("seat_utilization"),
        "total_product_events": total("total_product_events"),
        "total_open_deals": total("open_deals_count"),
        "total_lifetime_revenue": money("lifetime_revenue"),
        "total_tickets": total("total_tickets"),
        "open_tickets": total("open_tickets"),
        "at_risk_accounts": distinct("account_id", AT_RISK),
        "churned_accounts": distinct("account_id", CHURNED),
        "total_pqls": distinct("account_id", "is_pql"),
        "upsell_ready_accounts": distinct("account_id", "is_ready_for_upsell"),
        "avg_mrr": mean("mrr"),
        "sum_total_users": total("total_users"),
        "sum_activated_users": total("activated_users"),
    },
    aliases={"sum_product_events": "total_product_events"},
    ratios={
        "at_risk_rate": ("at_risk_accounts", "total_accounts"),
        "churn_rate_accounts": ("churned_accounts", "total_accounts"),
        "pql_rate": ("total_pqls", "total_accounts"),
        "upsell_readiness_rate": ("upsell_ready_accounts", "total_accounts"),
    },
)

USERS = Mart(
    "user_dimension",
    time_column="created_at",
    main_dimension="user_role",
    account_key=ACCOUNT_JOIN_KEY,
    measures={
        "total_users": count(),
        "activated_users": count(where="is_activated"),
        "active_users_30d": count(where="is_active_last_30d"),
    },
    ratios={"user_activation_rate": ("activated_users", "total_users")},
)

CUSTOMER_SUCCESS = Mart(
    "customer_success_accounts",
    time_column="last_activity_at",
    main_dimension="health_reason",
    account_key=WORKSPACE_JOIN_KEY,
    measures={
        "cs_total_accounts": distinct("account_id"),
        "cs_total_mrr": money("mrr"),
        "cs_total_arr": money("arr"),
        "cs_mrr_at_risk": money("mrr_at_risk"),
        "cs_at_risk_accounts": distinct("account_id", AT_RISK),
        "churned_accounts_count": distinct("account_id", CHURNED),
        "healthy_accounts_count": distinct("account_id", HEALTHY),
        "payment_failing_accounts": distinct("account_id", "is_payment_failing = 1"),
        "churning_soon_accounts": distinct("account_id", "is_churning_soon = 1"),
        "low_engagement_accounts": distinct("account_id", "is_low_engagement"),
        "cs_upsell_ready": distinct("account_id", "is_ready_for_upsell"),
        "sum_total_tickets": total("total_tickets"),
        "sum_open_tickets": total("open_tickets"),
        "sum_high_priority_tickets": total("high_priority_tickets"),
        "avg_resolution_hours": mean("avg_resolution_hours"),
        "cs_product_events": total("total_product_events"),
        "cs_avg_seat_util": mean("seat_utilization"),
        "cs_subscription_count": count(),
        "cs_active_mrr": money("active_mrr"),
    },
    aliases={
        "at_risk_accounts": "cs_at_risk_accounts",
        "total_mrr_at_risk": "cs_mrr_at_risk",
    },
    ratios={
        "cs_at_risk_rate": ("cs_at_risk_accounts", "cs_total_accounts"),
        "cs_upsell_readiness_rate": ("cs_upsell_ready", "cs_total_accounts"),
    },
)

MRR_MOVEMENTS = Mart(
    "mrr_waterfall",
    time_column="month_date",
    main_dimension="mrr_movement_type",
    account_key=ACCOUNT_JOIN_KEY,
    measures={
        "total_mrr": money("mrr"),
        # Always zero: the waterfall counts collected cash, which is never at risk.
        "waterfall_at_risk_mrr": money("0"),
        "net_mrr_change": money("mrr_change_amount"),
        "new_mrr": money("mrr_change_amount", "mrr_movement_type = 'new'"),
        "expansion_mrr": money("mrr_change_amount", "mrr_movement_type = 'expansion'"),
        "contraction_mrr": money(
            "mrr_change_amount", "mrr_movement_type = 'contraction'"
        ),
        "churned_mrr": money("abs(mrr_change_amount)", "mrr_movement_type = 'churn'"),
        "resurrection_mrr": money(
            "mrr_change_amount", "mrr_movement_type = 'resurrection'"
        ),
        "total_previous_mrr": money("previous_month_mrr"),
    },
    aliases={"total_waterfall_mrr": "total_mrr", "total_mrr_change": "net_mrr_change"},
)

SUBSCRIPTIONS = Mart(
    "subscription_facts",
    time_column="current_period_start_at",
    main_dimension="subscription_status",
    account_key=WORKSPACE_JOIN_KEY,
    measures={
        "total_subscriptions": count(),
        "total_active_mrr": money("mrr_amount"),
        "avg_active_mrr": mean("mrr_amount"),
        "total_active_arr": money("arr_amount"),
        "total_seats_purchased": total("seats_purchased"),
        "total_seats_used": total("seats_used"),
        "avg_seat_utilization_pct": mean("seat_utilization_pct"),
    },
)

ARR_MOVEMENTS = Mart(
    "arr_movements",
    time_column="month_date",
    main_dimension="arr_movement_type",
    account_key=ACCOUNT_JOIN_KEY,
    measures={
        "total_current_arr": money("current_arr"),
        "total_arr_change": money("arr_amount"),
        "total_previous_arr": money("previous_arr"),
    },
)

# Columns of the monthly retention table that dashboards sum, each exposed as `sum_<column>`.
RETENTION_AMOUNTS = (
    "starting_mrr",
    "new_mrr",
    "expansion_mrr",
    "contraction_mrr",
    "churned_mrr",
    "resurrection_mrr",
    "ending_mrr",
    "net_mrr_change",
)
RETENTION_COUNTS = ("starting_accounts", "ending_accounts", "churned_accounts")

RETENTION = Mart(
    "revenue_retention",
    time_column="month_date",
    main_dimension=None,
    account_key=None,
    measures={
        "avg_nrr": mean("nrr_pct"),
        "avg_grr": mean("grr_pct"),
        "avg_churn_rate": mean("monthly_churn_rate_pct"),
        "avg_logo_churn": mean("logo_churn_rate_pct"),
        **{f"sum_{column}": money(column) for column in RETENTION_AMOUNTS},
        **{f"sum_{column}": total(column) for column in RETENTION_COUNTS},
    },
    aliases={
        "avg_monthly_churn_rate": "avg_churn_rate",
        "avg_logo_churn_rate": "avg_logo_churn",
    },
)

UNIT_ECONOMICS = Mart(
    "unit_economics",
    time_column="snapshot_date",
    main_dimension="account_segment",
    account_key=None,
    measures={
        "avg_ltv": mean("estimated_ltv"),
        "avg_ltv_arr_ratio": mean("ltv_arr_ratio"),
        "sum_segment_mrr": money("total_segment_mrr"),
        "total_active_accounts_sum": total("active_accounts"),
        "average_mrr_per_account": mean("avg_mrr_per_account"),
        "average_arr_per_account": mean("avg_arr_per_account"),
        "unit_econ_avg_churn_rate": mean("avg_monthly_churn_rate_pct"),
        "unit_econ_avg_nrr": mean("avg_nrr_pct"),
        "sum_pct_of_total_mrr": total("pct_of_total_mrr", data_type="decimal(18,2)"),
    },
    aliases={"avg_estimated_ltv": "avg_ltv"},
)

LEADS = Mart(
    "lead_funnel",
    time_column="became_lead_at",
    main_dimension="lifecycle_stage",
    account_key=ACCOUNT_JOIN_KEY,
    measures={
        "total_leads": count(),
        "total_mqls": count(where="is_mql_or_beyond"),
        "total_sqls": count(where="is_sql_or_beyond"),
        "total_customers": count(where="is_customer"),
        "pipeline_mrr": money("current_mrr"),
        "avg_lead_age": mean("lead_age_days"),
    },
    ratios={
        "mql_to_sql_rate": ("total_sqls", "total_mqls"),
        "lead_to_customer_rate": ("total_customers", "total_leads"),
        "mql_to_customer_rate": ("total_customers", "total_mqls"),
    },
)

ATTRIBUTION = Mart(
    "first_touch_attribution",
    time_column="account_created_at",
    main_dimension="acquisition_channel",
    account_key=ACCOUNT_ROW_JOIN_KEY,
    measures={
        "attributed_mrr": money("mrr"),
        "attributed_revenue": money("lifetime_revenue"),
        "total_won_deals": total("won_deals_count"),
        "attributed_accounts_count": distinct("account_id"),
    },
    aliases={
        "attribution_total_mrr": "attributed_mrr",
        "total_lifetime_revenue": "attributed_revenue",
        "total_won_deals_sum": "total_won_deals",
    },
)

ACTIVATION = Mart(
    "product_activation",
    time_column="workspace_created_at",
    main_dimension="workspace_plan",
    account_key=ACCOUNT_ROW_JOIN_KEY,
    measures={
        "total_workspaces": count("workspace_id"),
        "pql_workspaces": count("workspace_id", "is_pql"),
        "converted_workspaces": count("workspace_id", "is_converted"),
        "total_users_sum": total("total_users"),
        "activated_users_sum": total("activated_users"),
        "sum_active_users_30d": total("active_users_last_30d"),
        "avg_activation_rate": mean("activation_rate"),
        "ws_product_events": total("total_product_events"),
    },
    aliases={"total_activated_workspaces": "total_workspaces"},
    ratios={
        "workspace_conversion_rate": ("converted_workspaces", "total_workspaces"),
        # Counts every conversion, not only those of PQLs, so it can exceed 1.
        "pql_conversion_rate": ("converted_workspaces", "pql_workspaces"),
    },
)

FEATURE_USAGE = Mart(
    "weekly_feature_usage",
    time_column="usage_week",
    main_dimension="feature_category",
    account_key=WORKSPACE_JOIN_KEY,
    measures={
        "sum_feature_events": total("total_events"),
        "avg_weekly_events": mean("total_events"),
        "avg_active_days": mean("active_days"),
        "total_feature_usage_records": count(),
    },
    aliases={"avg_feature_active_days": "avg_active_days"},
)

PQL_SIGNALS = Mart(
    "pql_signals",
    time_column="workspace_created_at",
    main_dimension="gtm_priority",
    account_key=ACCOUNT_ROW_JOIN_KEY,
    measures={
        "pql_workspaces": count("workspace_id"),
        "must_win_accounts": count("workspace_id", "gtm_priority = 'MUST WIN'"),
        "hot_intent_count": count("workspace_id", "intent_tier = 'HOT'"),
        "high_fit_count": count("workspace_id", "icp_tier = 'High Fit'"),
    },
)

TRIALS = Mart(
    "trial_conversion",
    time_column="trial_started_at",
    main_dimension="plan_id",
    account_key=WORKSPACE_JOIN_KEY,
    measures={
        "total_trials": count(),
        "converted_trials_count": count(where="is_converted"),
        "at_risk_trials": count(where="is_trial_at_risk"),
        "avg_time_to_convert": mean("time_to_convert_days"),
    },
    aliases={
        # Despite its name this counts every trial, as the dashboards that use it expect.
        "trials_at_risk": "total_trials",
    },
    ratios={"trial_conversion_rate": ("converted_trials_count", "total_trials")},
)

DEALS = Mart(
    "deal_facts",
    time_column="created_at",
    main_dimension="deal_stage",
    account_key=ACCOUNT_JOIN_KEY,
    measures={
        "total_deals": count(),
        "total_pipeline_value": money("deal_amount"),
        "weighted_pipeline": total("weighted_amount", data_type=WEIGHTED_MONEY),
        "won_deals": count(where="is_won"),
        "lost_deals": count(where="is_lost"),
        "stale_deals": count(where="is_stale"),
        "avg_deal_size": mean("deal_amount"),
        "avg_sales_cycle_days": mean("days_to_close"),
        "avg_days_open": mean("days_open"),
    },
    aliases={"weighted_pipeline_value": "weighted_pipeline"},
    # Both denominators include open deals.
    ratios={
        "win_rate": ("won_deals", "total_deals"),
        "stale_deal_rate": ("stale_deals", "total_deals"),
    },
)

ACTIVITIES = Mart(
    "sales_activities",
    time_column="activity_at",
    main_dimension="activity_type",
    account_key=ACCOUNT_JOIN_KEY,
    measures={
        "total_activities": count(),
        "total_calls": count(where="activity_type = 'CALL'"),
        "total_emails": count(where="activity_type = 'EMAIL'"),
        "total_meetings": count(where="activity_type = 'MEETING'"),
    },
)

MARTS = {
    mart.model: mart
    for mart in (
        ACCOUNTS,
        USERS,
        CUSTOMER_SUCCESS,
        MRR_MOVEMENTS,
        SUBSCRIPTIONS,
        ARR_MOVEMENTS,
        RETENTION,
        UNIT_ECONOMICS,
        LEADS,
        ATTRIBUTION,
        ACTIVATION,
        FEATURE_USAGE,
        PQL_SIGNALS,
        TRIALS,
        DEALS,
        ACTIVITIES,
    )
}


def find_metric(name: str) -> tuple[Mart, str]:
    """Resolve `name` or `mart.name` to its mart and unqualified metric name."""
    model, _, metric_name = name.rpartition(".")
    for mart in MARTS.values():
        if metric_name in mart.metrics and model in ("", mart.model):
            return mart, metric_name
    raise ValueError(f"unknown metric {name!r}")
