"""Recurring revenue over time: the waterfall, retention, cohorts and lifetime value.

Revenue here is cash: what paid invoices collected in the month they were created, with no proration. Invoices are
summed per account and month before any window runs, so a window never sees more rows than the report has months.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.dates import period_start
from tidebook.functions.keys import surrogate_key
from tidebook.functions.logic import first_match, null_as_false
from tidebook.functions.money import (
    MONEY,
    MONTHS_PER_YEAR,
    annualize,
    money_sum,
    percent,
)
from tidebook.models.billing import subscription_workspaces
from tidebook.models.identity import filter_primary_rows
from tidebook.operators.joins import lookup
from tidebook.operators.series import fill_missing_months
from tidebook.rules import Rules

MOVEMENT_TYPES = (
    "new",
    "expansion",
    "contraction",
    "churn",
    "resurrection",
    "retained",
)
CONTINUING_MOVEMENT_TYPES = ("retained", "expansion", "contraction")


def _aggregate_monthly_payments(
    invoices: DataFrame, owners: DataFrame, owner_key: str
) -> DataFrame:
    paid = invoices.filter("invoice_status = 'paid'").select(
        "subscription_id", "created_at", "amount_paid"
    )
    owned = lookup(paid, owners, "subscription_id", "inner")
    return owned.groupBy(
        owner_key, period_start("created_at", "month").alias("month_date")
    ).agg(money_sum("amount_paid").alias("mrr"), F.count("*").alias("paid_invoices"))


def monthly_mrr(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Revenue per workspace and month with a paid invoice."""
    return _aggregate_monthly_payments(
        invoices, subscription_workspaces(subscriptions), "workspace_id"
    )


def _report_start(rules: Rules) -> datetime:
    return datetime(rules.today.year - rules.waterfall_years, 1, 1, tzinfo=UTC)


def filter_reported_invoices(invoices: DataFrame, rules: Rules) -> DataFrame:
    """The invoices since the report opens. Older ones add only silent months, of which the waterfall shows none."""
    return invoices.filter(F.col("created_at") >= _report_start(rules))


def account_month_grid(
    invoices: DataFrame, subscriptions: DataFrame, links: DataFrame, rules: Rules
) -> DataFrame:
    """Each account's revenue in every reported month since its first paid invoice, beside the month before.

    The report opens on a 1 January. An account that paid before then is there from the first month, even if it never
    paid again, but that older revenue is not shown.
    """
    next_month = rules.this_month + timedelta(days=31)
    opens = _report_start(rules)
    closes = datetime(next_month.year, next_month.month, 1, tzinfo=UTC)
    reported = invoices.filter(F.col("created_at") < closes).withColumns(
        {
            "created_at": F.greatest("created_at", F.lit(opens)),
            "amount_paid": F.when(
                F.col("created_at") >= opens, F.col("amount_paid")
            ).otherwise(0),
        }
    )
    owners = lookup(
        subscription_workspaces(subscriptions), links, "workspace_id", "inner"
    )
    grid = fill_missing_months(
        _aggregate_monthly_payments(reported, owners, "account_id"),
        "account_id",
        rules.this_month,
        ["mrr"],
    )
    months = Window.partitionBy("account_id").orderBy("month_date")
    return grid.withColumn("previous_month_mrr", F.lag("mrr", default=0).over(months))


def mrr_waterfall(grid: DataFrame) -> DataFrame:
    """The months of an `account_month_grid` that have revenue or just lost it, each labelled with its movement."""
    current = F.col("mrr")
    previous = F.col("previous_month_mrr")
    earlier = (
        Window.partitionBy("account_id")
        .orderBy("month_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    still_paying = F.least(current, previous) > 0
    movement = first_match(
        (previous == 0, F.when(F.col("paid_before"), "resurrection").otherwise("new")),
        (current == 0, "churn"),
        (still_paying & (current > previous), "expansion"),
        (still_paying & (current < previous), "contraction"),
        default="retained",
    )
    marked = grid.withColumn(
        "paid_before", null_as_false(F.max("mrr").over(earlier) > 0)
    )
    return marked.filter(F.greatest(current, previous) > 0).select(
        "account_id",
        "month_date",
        surrogate_key("account_id", "month_date").alias("waterfall_id"),
        "mrr",
        "previous_month_mrr",
        (current - previous).cast(MONEY).alias("mrr_change_amount"),
        movement.alias("mrr_movement_type"),
    )


def arr_movements(waterfall: DataFrame, profiles: DataFrame) -> DataFrame:
    """The waterfall in annual terms, with each account's company name from the `workspace_profiles`."""
    return lookup(
        waterfall,
        filter_primary_rows(profiles).select("account_id", "company_name"),
        "account_id",
    ).select(
        "account_id",
        "month_date",
        F.expr("waterfall_id AS arr_snapshot_id"),
        "company_name",
        F.expr("mrr_movement_type AS arr_movement_type"),
        annualize("previous_month_mrr").alias("previous_arr"),
        annualize("mrr_change_amount").alias("arr_amount"),
        annualize("mrr").alias("current_arr"),
    )


def _is_movement_type(*movements: str) -> Column:
    return F.col("mrr_movement_type").isin(*movements)


def revenue_retention(waterfall: DataFrame, rules: Rules) -> DataFrame:
    """Each month's movements as positive amounts, with gross (GRR) and net (NRR) revenue retention and churn rates.

    By default `starting_mrr` covers only the accounts that stay, which makes the rates harsh and can turn them
    negative; `Rules.churned_in_opening_mrr` gives the textbook definition.
    """
    opening = (
        (*CONTINUING_MOVEMENT_TYPES, "churn")
        if rules.churned_in_opening_mrr
        else CONTINUING_MOVEMENT_TYPES
    )
    size = F.abs("mrr_change_amount")
    months = waterfall.groupBy("month_date").agg(
        money_sum(
            F.when(_is_movement_type(*opening), F.col("previous_month_mrr"))
        ).alias("starting_mrr"),
        money_sum(F.when(_is_movement_type("new"), size)).alias("new_mrr"),
        money_sum(F.when(_is_movement_type("expansion"), size)).alias("expansion_mrr"),
        money_sum(F.when(_is_movement_type("contraction"), size)).alias(
            "contraction_mrr"
        ),
        money_sum(F.when(_is_movement_type("churn"), size)).alias("churned_mrr"),
        money_sum(F.when(_is_movement_type("resurrection"), size)).alias(
            "resurrection_mrr"
        ),
        money_sum("mrr").alias("ending_mrr"),
        money_sum(
            F.when(~_is_movement_type("retained"), F.col("mrr_change_amount"))
        ).alias("net_mrr_change"),
        F.expr("count_if(previous_month_mrr > 0) AS starting_accounts"),
        F.expr("count_if(mrr > 0) AS ending_accounts"),
        F.count_if(_is_movement_type("churn")).alias("churned_accounts"),
    )
    start = F.col("starting_mrr")
    lost = F.expr("churned_mrr + contraction_mrr")
    return months.withColumns(
        {
            "grr_pct": percent(start - lost, start),
            "nrr_pct": percent(start - lost + F.col("expansion_mrr"), start),
            "monthly_churn_rate_pct": percent(F.col("churned_mrr"), start),
            "logo_churn_rate_pct": percent(
                F.col("churned_accounts"), F.col("starting_accounts")
            ),
        }
    )


def cohort_retention(waterfall: DataFrame, rules: Rules) -> DataFrame:
    """For the accounts that were new in a month, how many pay and how much in every month since."""
    joined_in = F.min(F.when(_is_movement_type("new"), F.col("month_date"))).over(
        Window.partitionBy("account_id")
    )
    observed = (
        waterfall.withColumn("cohort_month", joined_in)
        .filter("cohort_month IS NOT NULL")
        .groupBy("cohort_month", "month_date")
        .agg(
            F.expr("count_if(mrr > 0) AS paying_accounts"),
            money_sum("mrr").alias("mrr"),
        )
    )
    cohort = Window.partitionBy("cohort_month").orderBy("month_date")
    first_accounts = F.first("paying_accounts").over(cohort)
    first_mrr = F.first("mrr").over(cohort)
    return fill_missing_months(
        observed, "cohort_month", rules.this_month, ["paying_accounts", "mrr"]
    ).select(
        "cohort_month",
        F.months_between("month_date", "cohort_month")
        .cast("int")
        .alias("months_since"),
        first_accounts.alias("cohort_accounts"),
        first_mrr.alias("cohort_mrr"),
        "paying_accounts",
        "mrr",
        (F.col("paying_accounts") / first_accounts).alias("logo_retention"),
        (F.col("mrr").cast("double") / first_mrr).alias("net_retention"),
    )


def unit_economics(
    current: DataFrame, segments: DataFrame, retention: DataFrame, rules: Rules
) -> DataFrame:
    """Revenue per active subscription in each segment, and the lifetime value (LTV) that recent churn implies.

    Means are carried as a sum and a count, so that each result is one exact division rounded once.
    """
    recent = retention.filter(
        F.col("month_date")
        >= F.add_months(F.lit(rules.this_month), -rules.churn_lookback_months)
    )
    rate_sums = F.struct(
        F.count("*").alias("months"),
        F.sum("monthly_churn_rate_pct").alias("churn"),
        F.sum("nrr_pct").alias("nrr"),
        F.sum("grr_pct").alias("grr"),
    )
    active = current.filter("subscription_status = 'active'").join(
        segments, "workspace_id", "left"
    )
    per_segment = active.groupBy("account_segment").agg(
        F.count("*").alias("active_accounts"),
        F.sum("active_mrr").cast(MONEY).alias("total_segment_mrr"),
    )
    rated = per_segment.withColumn(
        "rates",
        recent.filter("monthly_churn_rate_pct IS NOT NULL").agg(rate_sums).scalar(),
    )

    accounts = F.col("active_accounts")
    mrr = F.col("total_segment_mrr")
    months = F.col("rates.months")
    churn = F.col("rates.churn")
    return rated.select(
        "account_segment",
        "active_accounts",
        "total_segment_mrr",
        _safe_divide(mrr, accounts).alias("avg_mrr_per_account"),
        _safe_divide(mrr * MONTHS_PER_YEAR, accounts).alias("avg_arr_per_account"),
        _safe_divide(mrr * 100, F.sum(mrr).over(Window.partitionBy())).alias(
            "pct_of_total_mrr"
        ),
        _safe_divide(churn, months).alias("avg_monthly_churn_rate_pct"),
        _safe_divide(F.col("rates.nrr"), months).alias("avg_nrr_pct"),
        _safe_divide(F.col("rates.grr"), months).alias("avg_grr_pct"),
        F.when(churn > 0, _safe_divide(mrr * (months * 100), churn * accounts)).alias(
            "estimated_ltv"
        ),
        F.when(
            (churn > 0) & (mrr > 0), _safe_divide(months * 100, churn * MONTHS_PER_YEAR)
        ).alias("ltv_arr_ratio"),
        F.lit(rules.today).alias("snapshot_date"),
    )


def _safe_divide(dividend: Column, divisor: Column) -> Column:
    """An exact quotient to 2 places, null for a zero divisor. Narrow operands leave room for many decimals."""
    return F.try_divide(
        dividend.cast("decimal(22,2)"), divisor.cast("decimal(22,2)")
    ).cast(MONEY)
