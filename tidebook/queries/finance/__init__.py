"""Queries for recurring revenue, revenue retention and the reporting calendar."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidebook.queries.options import SAMPLE_OPTIONS, Options
from tidebook.sources.lookups import apply_lookups


def monthly_mrr(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """The recurring revenue that paid invoices brought per workspace and month."""
    return options.warehouse(spark, data_dir).monthly_mrr


def account_month_grid(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return current and prior-month MRR per account and month since first payment, including zero-revenue months."""
    return options.warehouse(spark, data_dir).account_month_grid


def mrr_waterfall(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Classify each account's MRR movements as new, expansion, contraction, churn, resurrection or retained."""
    return options.warehouse(spark, data_dir).mrr_waterfall


def arr_movements(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return annualized MRR waterfall movements for board and investor reporting."""
    return options.warehouse(spark, data_dir).arr_movements


def revenue_retention(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return monthly MRR movements, GRR, NRR and churn; by default, opening MRR excludes churned accounts."""
    return options.warehouse(spark, data_dir).revenue_retention


def revenue_retention_full_opening(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return `revenue_retention` with churned accounts included in opening MRR, as benchmarks define it."""
    rules = replace(options.rules, churned_in_opening_mrr=True)
    return revenue_retention(spark, data_dir, replace(options, rules=rules))


def cohort_revenue_retention(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return customer and revenue retention by month for each monthly cohort of new customers."""
    return options.warehouse(spark, data_dir).cohort_retention


def unit_economics(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each segment's revenue share and customer lifetime value at the recent churn rate."""
    return options.warehouse(spark, data_dir).unit_economics.drop("snapshot_date")


def date_dimension(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the date dimension with holidays from the lookup file. Also writes the daily time spine for metrics."""
    store = options.store(spark, "calendar")
    rules = apply_lookups(spark, f"{store.path}/lookups", options.rules, ["holidays"])
    warehouse = replace(options, rules=rules).warehouse(spark, data_dir)
    store.table("time_spine").replace(warehouse.time_spine)
    return warehouse.date_dimension.drop("fiscal_year", "fiscal_quarter")
