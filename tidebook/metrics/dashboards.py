"""Chart definitions for the five dashboards. Each dashboard is a long-format table: chart, label, metric and value."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.logic import first_match
from tidebook.metrics.catalog import (
    ACCOUNTS,
    ACTIVATION,
    CUSTOMER_SUCCESS,
    DEALS,
    PQL_SIGNALS,
    RETENTION,
    TRIALS,
)
from tidebook.metrics.measures import Metric, evaluate
from tidebook.models.sales import with_deal_accounts
from tidebook.operators.rows import create_literal_df, union_all
from tidebook.plans.warehouse import Warehouse

LABELS_PER_CHART = 500
TOTAL_LABEL = "all"
NULL_LABEL = "(none)"


@dataclass(frozen=True)
class Chart:
    """Metrics over the rows matching `where`, grouped by the SQL expression `label`, or grand totals if it is unset.

    Labels are sorted by the `sort_by` metric in descending order, with ties broken by label.
    """

    name: str
    metrics: Mapping[str, Metric]
    label: str | None = None
    sort_by: str | None = None
    where: str = "true"

    def placement(self) -> Column:
        """Return a row's (chart, label) grouping key, or null if the row doesn't match the chart's filter."""
        label = (
            f"coalesce(string({self.label}), '{NULL_LABEL}')"
            if self.label
            else f"'{TOTAL_LABEL}'"
        )
        return F.expr(
            f"if({self.where}, named_struct('chart', '{self.name}', 'label', {label}), NULL)"
        )


def render(df: DataFrame, *charts: Chart) -> DataFrame:
    """Compute the metrics for each chart's top `LABELS_PER_CHART` labels, with a 1-based `sort_position`.

    All charts share one pass over `df`. The limit is a filter on rank, which Spark also applies before the shuffle,
    so a chart with one label per deal or account never sorts all its labels in a single task.
    """
    metrics = dict.fromkeys(
        metric for chart in charts for metric in chart.metrics.values()
    )
    value_cols = {metric: f"value_{index}" for index, metric in enumerate(metrics)}
    keyed_df = df.select(
        "*", F.inline(F.array(*(chart.placement() for chart in charts)))
    ).filter("chart IS NOT NULL")
    agg_df = evaluate(
        keyed_df,
        {column: metric for metric, column in value_cols.items()},
        ["chart", "label"],
    )

    # Totals default to 0 on empty input: each gets a fallback row, kept only if the chart has no other rows.
    fallback_df = create_literal_df(
        df.sparkSession,
        {"chart": "string", "label": "string", "fallback": "double"},
        [(chart.name, TOTAL_LABEL, 0.0) for chart in charts if chart.label is None],
    )
    sort_value = first_match(
        *(
            (F.col("chart") == c.name, F.col(value_cols[c.metrics[c.sort_by]]))
            for c in charts
            if c.sort_by
        ),
        default=0,
    )
    window = Window.partitionBy("chart").orderBy(
        F.isnotnull("fallback"), sort_value.desc(), "label"
    )
    ranked_df = union_all([agg_df, fallback_df]).withColumn(
        "sort_position", F.row_number().over(window)
    )
    top_df = ranked_df.filter(F.col("sort_position") <= LABELS_PER_CHART).filter(
        "fallback IS NULL OR sort_position = 1"
    )

    def build_metric_map(chart: Chart) -> Column:
        args = (
            f"'{name}', coalesce(double({value_cols[metric]}), fallback)"
            for name, metric in chart.metrics.items()
        )
        return F.expr(f"map({', '.join(args)})")

    metric_map = first_match(
        *((F.col("chart") == chart.name, build_metric_map(chart)) for chart in charts)
    )
    unpivoted_df = top_df.select(
        "*", F.explode(metric_map).alias("metric", "metric_value")
    )
    return unpivoted_df.select(
        "chart", "label", "metric", "sort_position", "metric_value"
    )


def executive(warehouse: Warehouse) -> DataFrame:
    """Build the executive dashboard: total MRR, MRR at risk, MRR by segment and account health distribution."""
    has_subscription = "subscription_status IS NOT NULL"
    mrr = ACCOUNTS.pick(mrr="total_mrr")
    health = ACCOUNTS.pick("at_risk_accounts", accounts="total_accounts")
    return render(
        warehouse.account_health,
        Chart("total_mrr", mrr),
        Chart(
            "mrr_at_risk",
            ACCOUNTS.pick(mrr_at_risk="total_mrr_at_risk"),
            where=has_subscription,
        ),
        Chart("mrr_by_segment", mrr, label="account_segment", sort_by="mrr"),
        Chart(
            "health_distribution", health, label="health_status", where=has_subscription
        ),
    )


def customer_success(warehouse: Warehouse) -> DataFrame:
    """Build the customer success dashboard: MRR at risk, risk reasons and top accounts by MRR at risk."""
    at_risk = CUSTOMER_SUCCESS.pick(mrr_at_risk="cs_mrr_at_risk")
    return render(
        warehouse.customer_success_accounts,
        Chart("mrr_at_risk", at_risk),
        Chart(
            "risk_reasons",
            CUSTOMER_SUCCESS.pick("at_risk_accounts"),
            "health_reason",
            sort_by="at_risk_accounts",
        ),
        Chart(
            "at_risk_accounts",
            CUSTOMER_SUCCESS.pick(mrr="cs_total_mrr") | at_risk,
            label="account_id || '|' || health_reason",
            sort_by="mrr_at_risk",
        ),
    )


def finance(warehouse: Warehouse) -> DataFrame:
    """Build the finance dashboard: monthly MRR movements and the retention trend."""
    movements = {
        name: f"sum_{name}"
        for name in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")
    }
    return render(
        warehouse.revenue_retention,
        Chart("mrr_movements", RETENTION.pick(**movements), label="month_date"),
        Chart(
            "retention_trend",
            RETENTION.pick(nrr_pct="avg_nrr", grr_pct="avg_grr"),
            label="month_date",
        ),
    )


def product(warehouse: Warehouse) -> DataFrame:
    """Build the product dashboard: the activation funnel, intent tiers and trials about to expire."""
    funnel = ACTIVATION.pick(
        total_users="total_users_sum", activated_users="activated_users_sum"
    )
    tiers = Chart(
        "intent_tiers",
        PQL_SIGNALS.pick(workspaces="pql_workspaces"),
        "intent_tier",
        sort_by="workspaces",
    )
    trials = TRIALS.pick("at_risk_trials", trials="total_trials")
    return union_all(
        [
            render(warehouse.product_activation, Chart("activation_funnel", funnel)),
            render(warehouse.pql_intent, tiers),
            render(
                warehouse.trial_conversion,
                Chart("trials_at_risk", trials, "workspace_id", "at_risk_trials"),
            ),
        ]
    )


def sales(warehouse: Warehouse) -> DataFrame:
    """Build the sales dashboard: weighted pipeline by stage, deal value and win rate by segment, and stale deals."""
    weighted = DEALS.pick(weighted_amount="weighted_pipeline")
    by_segment = DEALS.pick("win_rate", deal_amount="total_pipeline_value") | weighted
    return render(
        with_deal_accounts(
            warehouse.deals_enriched, warehouse.scored_accounts, "account_segment"
        ),
        Chart("by_stage", weighted, label="deal_stage", sort_by="weighted_amount"),
        Chart("by_segment", by_segment, label="account_segment", sort_by="deal_amount"),
        Chart(
            "stale_deals",
            DEALS.pick("stale_deals"),
            label="deal_id",
            sort_by="stale_deals",
        ),
    )
