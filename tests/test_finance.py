"""Test the MRR waterfall and the finance models derived from it."""

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

from tests.helpers import (
    RULES,
    collect_by_key,
    make_paying_warehouse,
    rows,
    make_warehouse,
)
from tidebook.quality.mart_checks import waterfall_balance


def test_waterfall_classifies_every_movement_type(spark):
    waterfall = make_paying_warehouse(
        spark, {"w": [0, 100, 100, 150, 120, None, None, 80]}, (2024, 11)
    ).mrr_waterfall
    assert [
        row[1:]
        for row in rows(
            waterfall, "month_date", "mrr_movement_type", "mrr_change_amount"
        )
    ] == [
        ("new", 100),
        ("retained", 0),
        ("expansion", 50),
        ("contraction", -30),
        ("churn", -120),
        ("resurrection", 80),
    ]


def test_waterfall_is_limited_to_reporting_period(spark):
    waterfall = make_paying_warehouse(spark, {"w": [10] * 36}, (2022, 10)).mrr_waterfall
    movements = rows(waterfall, "month_date", "mrr_movement_type")
    assert (movements[0], movements[-1]) == (
        (date(2023, 1, 1), "new"),
        (date(2025, 6, 1), "retained"),
    )


def test_movements_reconcile_with_monthly_mrr(spark):
    rng = random.Random(5)
    mrr_histories = {
        f"w{n}": [rng.choice([None, None, 0, 40, 40, 75]) for _ in range(18)]
        for n in range(25)
    }
    balance = waterfall_balance(
        make_paying_warehouse(spark, mrr_histories).mrr_waterfall
    )
    assert set(rows(balance, "mrr_diff", "repeated_keys")) == {(None, 0), (0, 0)}


def test_retention_with_and_without_churn_in_opening_mrr(spark):
    columns = (
        "starting_mrr",
        "nrr_pct",
        "monthly_churn_rate_pct",
        "logo_churn_rate_pct",
    )
    for includes_churned, expected in (
        (False, (100, 0, 100, 50)),
        (True, (200, 50, 50, 50)),
    ):
        rules = replace(RULES, churned_in_opening_mrr=includes_churned)
        retention = make_paying_warehouse(
            spark, {"stays": [100, 100], "leaves": [100]}, (2025, 5), rules
        ).revenue_retention
        assert collect_by_key(retention, "month_date", *columns) == {
            date(2025, 5, 1): (0, None, None, None),
            date(2025, 6, 1): expected,
        }


def test_cohorts_include_inactive_months_and_reactivated_accounts(spark):
    cohorts = make_paying_warehouse(
        spark, {"a": [30, None, None, 60], "b": [10]}, (2025, 3)
    ).cohort_retention
    assert rows(cohorts, "months_since", "logo_retention", "net_retention") == [
        (0, 1.0, 1.0),
        (1, 0.0, 0.0),
        (2, 0.0, 0.0),
        (3, 0.5, 1.5),
    ]


def test_lifetime_value_uses_unrounded_churn_rate(spark):
    economics = make_paying_warehouse(
        spark, {"stays": [100] * 4, "leaves": [10]}, (2025, 3)
    ).unit_economics
    columns = (
        "avg_mrr_per_account",
        "avg_monthly_churn_rate_pct",
        "estimated_ltv",
        "ltv_arr_ratio",
    )
    assert rows(economics, *columns) == [(100, Decimal("3.33"), 3000, Decimal("2.50"))]
    assert rows(
        make_paying_warehouse(spark, {"stays": [100] * 4}, (2025, 3)).unit_economics,
        *columns,
    ) == [(100, 0, None, None)]


def test_date_dimension_range_and_attributes(spark):
    calendar = make_warehouse(spark, billing_invoices=[{}]).date_dimension
    days = collect_by_key(
        calendar, "date_day", "year_week", "day_of_week_num", "holiday_name"
    )
    assert (min(days), max(days)) == (date(2020, 1, 1), date(2027, 6, 29))
    assert days[date(2024, 12, 30)] == ("2024-W01", 1, None)
    assert days[date(2023, 11, 23)] == ("2023-W47", 4, "Thanksgiving")


def test_account_month_grid_includes_accounts_that_paid_before_reporting_period(spark):
    warehouse = make_paying_warehouse(
        spark,
        {"only in 2022": [10], "silent in early 2023": [10, None, None, None, 7]},
        (2022, 11),
    )
    account_totals = warehouse.account_month_grid.groupBy("account_id").agg(
        {"month_date": "min", "mrr": "sum", "*": "count"}
    )
    report_start = date(2023, 1, 1)
    assert rows(account_totals, "sum(mrr)", "min(month_date)", "count(1)") == [
        (0, report_start, 30),
        (7, report_start, 30),
    ]
    assert collect_by_key(
        warehouse.mrr_waterfall, "month_date", "mrr_movement_type"
    ) == {
        date(2023, 3, 1): "new",
        date(2023, 4, 1): "churn",
    }
