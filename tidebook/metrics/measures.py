"""Metric definitions. Each metric is a Spark SQL aggregate expression, so many can be computed in one aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.money import MONEY
from tidebook.operators.rows import union_all


@dataclass(frozen=True)
class Metric:
    """An aggregate expression. Counts and sums are `zero_filled` where there is no data; means and ratios stay null."""

    sql: str
    zero_filled: bool


def _apply_condition(expr: str, where: str | None) -> str:
    return f"if({where}, {expr}, NULL)" if where else expr


def count(key: str = "1", where: str | None = None) -> Metric:
    """Count rows with a non-null `key`. On a mart's primary key this is a cheaper equivalent of `distinct`."""
    return Metric(f"count({_apply_condition(key, where)})", zero_filled=True)


def distinct(key: str, where: str | None = None) -> Metric:
    """Build an exact distinct count of non-null values."""
    return Metric(f"count(DISTINCT {_apply_condition(key, where)})", zero_filled=True)


def total(expr: str, where: str | None = None, data_type: str = "bigint") -> Metric:
    """Build a sum metric cast to `data_type`."""
    return Metric(
        f"cast(coalesce(sum({_apply_condition(expr, where)}), 0) AS {data_type})",
        zero_filled=True,
    )


def money(expr: str, where: str | None = None) -> Metric:
    """Build a sum metric for dollar amounts."""
    return total(expr, where, MONEY)


def mean(expr: str) -> Metric:
    """Build a metric for the unrounded mean of non-null values."""
    return Metric(f"try_divide(double(sum({expr})), count({expr}))", zero_filled=False)


def ratio(numerator: Metric, denominator: Metric) -> Metric:
    """Divide two metrics after aggregation. The result is a fraction, or null if the denominator is zero."""
    return Metric(
        f"try_divide(double({numerator.sql}), {denominator.sql})", zero_filled=False
    )


def evaluate(
    df: DataFrame, metrics: Mapping[str, Metric], group_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by `group_by`, returning one column per metric. Null keys form their own group."""
    return df.groupBy(*group_by).agg(
        *(F.expr(f"{metric.sql} AS `{name}`") for name, metric in metrics.items())
    )


def merge_metric_results(
    dfs: Sequence[DataFrame], metrics: Mapping[str, Metric], group_by: Sequence[str]
) -> DataFrame:
    """Merge results with the same grouping columns into one row per group present in any input."""
    merged = (
        union_all(dfs)
        .groupBy(*group_by)
        .agg(*(F.expr(f"max(`{name}`) AS `{name}`") for name in metrics))
    )
    fill_values = {name: 0 for name, metric in metrics.items() if metric.zero_filled}
    return merged.fillna(fill_values) if fill_values else merged


def evaluate_across_tables(
    sources: Sequence[tuple[DataFrame, Mapping[str, Metric]]], group_by: Sequence[str]
) -> DataFrame:
    """Compute metrics from multiple tables using the same grouping columns.

    Each table is aggregated at its own grain first to avoid fan-out, such as counting account revenue once per deal.
    """
    results = [evaluate(df, metrics, group_by) for df, metrics in sources]
    all_metrics = {
        name: metric for _, metrics in sources for name, metric in metrics.items()
    }
    return (
        results[0]
        if len(results) == 1
        else merge_metric_results(results, all_metrics, group_by)
    )
