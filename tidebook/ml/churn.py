"""Churn prediction for paying workspaces over a three-month horizon.

A cut-off is the start of a month. A workspace is paying at a cut-off if it had revenue in the previous month, and it
is labelled as churned if it has no revenue in the third month from the cut-off.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.ml.scorecard import Scorecard, evaluate_predictions
from tidebook.models.billing import subscription_workspaces
from tidebook.operators.joins import lookup
from tidebook.operators.rows import union_all
from tidebook.plans.warehouse import Warehouse
from tidebook.sources.scratch import materialize
from tidebook.sources.store import Store

HORIZON_MONTHS = 3
NON_FEATURE_COLUMNS = ("workspace_id", "cut_off", "mrr", "churned")


def _month_number(timestamp: Column | str) -> Column:
    return (F.year(timestamp) * 12 + F.month(timestamp) - 1).alias("month")


def build_monthly_signals(warehouse: Warehouse) -> DataFrame:
    """Aggregate revenue, failed payments and product usage by workspace and month index."""
    revenue = warehouse.monthly_mrr.select(
        "workspace_id", _month_number("month_date"), "mrr"
    )

    failed = warehouse.payments.filter("failure_code IS NOT NULL").selectExpr(
        "invoice_id", "created_at AS failed_at"
    )
    invoiced = lookup(failed, warehouse.invoices, "invoice_id", "inner")
    # A failure can only be attributed to a workspace once its invoice exists, so use the later of the two timestamps.
    failures = lookup(
        invoiced,
        subscription_workspaces(warehouse.subscriptions),
        "subscription_id",
        "inner",
    ).select(
        "workspace_id",
        _month_number(F.greatest("failed_at", "created_at")),
        F.lit(1).alias("failure"),
    )
    usage = warehouse.events.filter("workspace_id IS NOT NULL").select(
        "workspace_id",
        _month_number("occurred_at"),
        F.expr("shiftleft(1L, dayofmonth(occurred_at)) AS day_bit"),
    )
    return (
        union_all([revenue, failures, usage])
        .groupBy("workspace_id", "month")
        .agg(
            F.zeroifnull(F.max("mrr")).alias("mrr"),
            F.count("failure").alias("failures"),
            F.count("day_bit").alias("events"),
            F.zeroifnull(F.bit_count(F.bit_or("day_bit"))).alias("active_days"),
        )
    )


def build_churn_examples(signals: DataFrame) -> DataFrame:
    """Build one example per paying workspace and `cut_off`. Only the `churned` label uses data after the cut-off."""
    workspace_window = Window.partitionBy("workspace_id").orderBy("month")

    def rolling_sum(months: int, column: Column | str) -> Column:
        return F.sum(column).over(workspace_window.rangeBetween(1 - months, 0))

    mrr = F.col("mrr").cast("double")
    is_paying = (F.col("mrr") > 0).cast("int")
    is_active = (F.col("events") > 0).cast("int")
    features = {
        "log_mrr": F.log1p(mrr),
        "mrr_growth": F.log(
            F.try_divide(
                mrr * rolling_sum(3, is_paying), rolling_sum(3, mrr * is_paying)
            )
        ),
        "paid_months_of_3": rolling_sum(3, is_paying),
        "paid_months_of_12": rolling_sum(12, is_paying),
        **{
            f"log_failures_{months}m": F.log1p(rolling_sum(months, "failures"))
            for months in (1, 3, 12)
        },
        **{
            f"log_events_{months}m": F.log1p(rolling_sum(months, "events"))
            for months in (1, 2, 3, 6, 12)
        },
        **{
            f"active_months_of_{months}": rolling_sum(months, is_active)
            for months in (1, 2, 6)
        },
        "log_active_days": F.log1p("active_days"),
    }
    is_paying_at_horizon = F.max(is_paying).over(
        workspace_window.rangeBetween(HORIZON_MONTHS, HORIZON_MONTHS)
    )
    return signals.select(
        "workspace_id",
        F.add_months(F.make_date(F.lit(0), F.lit(2), F.lit(1)), "month").alias(
            "cut_off"
        ),
        "mrr",
        (F.zeroifnull(is_paying_at_horizon) == 0).alias("churned"),
        *(column.alias(name) for name, column in features.items()),
    ).filter("mrr > 0")


def score_churn_risk(warehouse: Warehouse, store: Store, cut_off: date) -> DataFrame:
    """Score the workspaces paying at `cut_off`, training on earlier cut-offs whose labels were known by then.

    Writes the `model`, `scores` and `quality` tables and returns the scores. The `churned` label and the evaluation
    metrics are only valid once three months have passed since the cut-off.
    """
    if cut_off.day != 1:
        raise ValueError("a cut-off is the first day of a month")
    examples = materialize(build_churn_examples(build_monthly_signals(warehouse)))
    train_df = examples.filter(
        F.col("cut_off") <= F.add_months(F.lit(cut_off), -HORIZON_MONTHS)
    )
    model = Scorecard.fit(
        train_df,
        [name for name in examples.columns if name not in NON_FEATURE_COLUMNS],
        "churned",
    )
    model.save(store.table("model"))
    current = examples.filter(F.col("cut_off") == cut_off)
    scores = store.save(
        "scores",
        current.select(
            *NON_FEATURE_COLUMNS, model.probability().alias("churn_probability")
        ),
    )
    store.save(
        "quality", evaluate_predictions(model, scores, "churn_probability", "churned")
    )
    return scores
