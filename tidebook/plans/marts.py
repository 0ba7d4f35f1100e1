"""The models that a build materializes, and their build order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tidebook.functions.dates import period_start
from tidebook.models.product import usage_id
from tidebook.operators.rows import union_all
from tidebook.plans.warehouse import Warehouse
from tidebook.session import map_concurrently
from tidebook.sources.scratch import materialize
from tidebook.sources.store import Store, Table


@dataclass(frozen=True)
class PublishedMart:
    """A mart's key, and the column summed as a control total for comparing builds."""

    key: tuple[str, ...]
    control_column: str | None = None


ACCOUNT_ROW = ("account_id", "workspace_id")
ACCOUNT_MONTH = ("account_id", "month_date")

MARTS = {
    "account_dimension": PublishedMart(ACCOUNT_ROW, "mrr"),
    "user_dimension": PublishedMart(("user_id",)),
    "date_dimension": PublishedMart(("date_day",)),
    "account_health": PublishedMart(ACCOUNT_ROW, "mrr_at_risk"),
    "mrr_waterfall": PublishedMart(ACCOUNT_MONTH, "mrr"),
    "arr_movements": PublishedMart(ACCOUNT_MONTH, "current_arr"),
    "revenue_retention": PublishedMart(("month_date",), "ending_mrr"),
    "subscription_facts": PublishedMart(("workspace_id",), "mrr_amount"),
    "unit_economics": PublishedMart(("account_segment",), "total_segment_mrr"),
    "first_touch_attribution": PublishedMart(ACCOUNT_ROW, "lifetime_revenue"),
    "lead_funnel": PublishedMart(("company_id",), "current_mrr"),
    "weekly_feature_usage": PublishedMart(("usage_id",), "total_events"),
    "product_activation": PublishedMart(ACCOUNT_ROW, "total_users"),
    "pql_signals": PublishedMart(ACCOUNT_ROW, "gtm_priority_rank"),
    "trial_conversion": PublishedMart(("workspace_id",), "successful_payments"),
    "deal_facts": PublishedMart(("deal_id",), "deal_amount"),
    "sales_activities": PublishedMart(("activity_id",)),
}

# Marts that grow with every event or engagement are partitioned by the week of the given column. They have no
# downstream models, so they are written concurrently with the build stages without blocking them.
WEEK_PARTITIONED_MARTS = {
    "weekly_feature_usage": "usage_week",
    "sales_activities": "activity_at",
}
# Rows in these marts can move to another week, so they maintain a key-to-partition index.
CORRECTED_MARTS = ("sales_activities",)

# Models within a stage are written concurrently and read only what earlier stages stored. Those that aren't marts
# are materialized because several marts depend on them.
BUILD_STAGES = (
    (
        "product_summary",
        "user_identity",
        "mrr_waterfall",
        "account_spine",
        "current_subscriptions",
        "date_dimension",
        "time_spine",
    ),
    (
        "account_health",
        "product_activation",
        "lead_funnel",
        "first_touch_attribution",
        "subscription_facts",
        "trial_conversion",
        "arr_movements",
        "revenue_retention",
        "user_dimension",
    ),
    ("account_dimension", "deal_facts", "pql_signals", "unit_economics"),
)

# Upstream models worth materializing when many marts are computed outside a build.
SHARED_MODELS = (
    (
        "product_summary",
        "user_identity",
        "mrr_waterfall",
        "account_spine",
        "current_subscriptions",
    ),
    ("account_health", "product_activation"),
)


def get_mart_table(store: Store, name: str) -> Table:
    """Return the table that stores a model."""
    if name in WEEK_PARTITIONED_MARTS:
        indexed_keys = MARTS[name].key if name in CORRECTED_MARTS else ()
        column_exprs = (
            {"usage_id": usage_id()} if name == "weekly_feature_usage" else None
        )
        return store.table(
            name,
            "week",
            period_start(WEEK_PARTITIONED_MARTS[name], "week"),
            indexed_keys,
            column_exprs,
        )
    return store.table(name)


def register_stored_model(
    warehouse: Warehouse, name: str, stored_df: DataFrame
) -> None:
    """Register `stored_df` as the source for a model and for the narrower models that it contains."""
    warehouse.use(name, stored_df)
    if name == "account_spine":
        warehouse.use("account_rows", stored_df.drop("is_primary"))
        warehouse.use(
            "workspace_profiles",
            warehouse.account_rows.filter("workspace_id IS NOT NULL"),
        )
    elif name == "user_identity":
        warehouse.use("user_accounts", stored_df)
    elif name == "product_activation":
        warehouse.use("trial_progress", stored_df)


def register_built_models(warehouse: Warehouse, store: Store) -> Warehouse:
    """Configure `warehouse` to read the models already built in `store` instead of recomputing them, and return it."""
    for name in chain(WEEK_PARTITIONED_MARTS, *BUILD_STAGES):
        if (table := store.table(name)).exists:
            register_stored_model(warehouse, name, table.read())
    return warehouse


def materialize_shared_models(
    spark: SparkSession, warehouse: Warehouse, *stages: Sequence[str]
) -> Warehouse:
    """Materialize the models in `stages` so downstream models don't each recompute them, and return `warehouse`."""
    for stage in stages:
        materialized_dfs = map_concurrently(
            spark, lambda name: materialize(warehouse.model(name)), stage
        )
        for name, df in zip(stage, materialized_dfs, strict=True):
            register_stored_model(warehouse, name, df)
    return warehouse


def compute_control_totals(read_mart: Callable[[str], DataFrame]) -> DataFrame:
    """Compute each mart's row count and the sum of its control column."""

    def aggregate_mart(name: str, mart: PublishedMart) -> DataFrame:
        total_expr = (
            f"coalesce(sum({mart.control_column}), 0)"
            if mart.control_column
            else "NULL"
        )
        return read_mart(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"cast({total_expr} AS decimal(24,2)) AS control_total",
        )

    return union_all(aggregate_mart(name, mart) for name, mart in MARTS.items())
