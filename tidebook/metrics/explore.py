"""Ad hoc queries against the metric catalog, defined by metrics, dimensions and filters."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.dates import period_start, explode_periods
from tidebook.functions.logic import all_of
from tidebook.metrics.catalog import ACCOUNT_JOIN_KEY, MARTS, Mart, find_metric
from tidebook.metrics.measures import (
    Metric,
    evaluate,
    evaluate_across_tables,
    merge_metric_results,
)
from tidebook.models.identity import filter_primary_rows
from tidebook.models.product import weekly_feature_usage
from tidebook.operators.joins import lookup
from tidebook.operators.rows import get_top_rows, union_all
from tidebook.operators.series import build_period_spine
from tidebook.plans.warehouse import Warehouse
from tidebook.rules import Rules
from tidebook.session import map_concurrently
from tidebook.sources.scratch import materialize

# The account tables from narrowest to widest; an attribute is taken from the first that has it.
ACCOUNT_MODELS = (
    "account_rows",
    "scored_accounts",
    "account_health",
    "account_dimension",
)


@dataclass(frozen=True)
class Equals:
    """Matches rows whose dimension, cast to a string, equals `value` case-insensitively."""

    dimension: str
    value: str

    def condition(self, rules: Rules) -> Column:
        """Return the filter predicate."""
        return F.lower(F.col(self.dimension).cast("string")) == self.value.lower()


@dataclass(frozen=True)
class InPastMonths:
    """Matches rows dated from `months` months before the run date through the run date, inclusive."""

    dimension: str
    months: int

    def condition(self, rules: Rules) -> Column:
        """Return the filter predicate."""
        return F.to_date(self.dimension).between(
            F.add_months(F.lit(rules.today), -self.months), rules.today
        )

    def holds_for_week_of(self, timestamp: Column, rules: Rules) -> Column:
        """Check whether the Monday of a timestamp's week matches, using a range predicate that can be pushed down."""
        day_before = F.date_sub(F.add_months(F.lit(rules.today), -self.months), 1)
        start, end = (
            F.next_day(day, "Monday").cast("timestamp")
            for day in (day_before, F.lit(rules.today))
        )
        return (timestamp >= start) & (timestamp < end)


@dataclass(frozen=True)
class MetricQuery:
    """A query for catalog metrics from one or more marts, grouped by the dimensions in `by`.

    Setting `grain` also groups by each mart's time column, as `period_start`; `fill_gaps` adds the missing periods to
    that time series. `sort` lists output columns, with a leading '-' for descending order; the dimensions break ties.
    If `limit` is set, rows are numbered in `sort_position`.
    """

    metrics: Sequence[str]
    by: Sequence[str] = ()
    filters: Sequence[Equals | InPastMonths] = ()
    grain: str | None = None
    fill_gaps: bool = False
    sort: Sequence[str] = ()
    limit: int | None = None

    def __post_init__(self) -> None:
        if not self.metrics:
            raise ValueError("ask for at least one metric")
        if self.fill_gaps and (self.by or not self.grain):
            raise ValueError("gaps can be filled only in a series by time alone")


def explore(warehouse: Warehouse, query: MetricQuery) -> DataFrame:
    """Run a metric query. A metric requested as `mart.name` is returned in the column `mart_name`."""
    metrics_by_model: dict[str, dict[str, Metric]] = defaultdict(dict)
    for name in query.metrics:
        mart, metric_name = find_metric(name)
        metrics_by_model[mart.model][name.replace(".", "_")] = mart.metrics[metric_name]
    sources = [
        (_load_mart_rows(warehouse, MARTS[m], query), metrics)
        for m, metrics in metrics_by_model.items()
    ]
    group_by = [*query.by, "period_start"] if query.grain else list(query.by)

    df = evaluate_across_tables(sources, group_by)
    if query.fill_gaps:
        all_metrics = {
            name: metric
            for metrics in metrics_by_model.values()
            for name, metric in metrics.items()
        }
        df = merge_metric_results(
            [df, build_period_spine(df, "period_start", query.grain)],
            all_metrics,
            group_by,
        )

    order = [
        F.desc_nulls_last(key[1:]) if key[0] == "-" else F.asc_nulls_last(key)
        for key in (*query.sort, *group_by)
    ]
    if query.limit is not None:
        return get_top_rows(df, order or [F.lit(True)], query.limit)
    return df.orderBy(*order) if query.sort else df


def _load_mart_rows(warehouse: Warehouse, mart: Mart, query: MetricQuery) -> DataFrame:
    df = warehouse.model(mart.model)
    if missing := {
        *query.by,
        *(query_filter.dimension for query_filter in query.filters),
    } - set(df.columns):
        if mart.account_key is None:
            raise ValueError(
                f"{mart.model} has no dimension {', '.join(sorted(missing))}"
            )
        df = with_account_attributes(df, warehouse, mart.account_key, missing)
    for query_filter in query.filters:
        df = df.filter(query_filter.condition(warehouse.rules))
    return (
        df.withColumn("period_start", period_start(mart.time_column, query.grain))
        if query.grain
        else df
    )


def with_account_attributes(
    df: DataFrame,
    warehouse: Warehouse,
    join_key: tuple[str, ...],
    attributes: Collection[str],
) -> DataFrame:
    """Join account attributes onto `df`, using each account's primary row if `join_key` is just the account id."""
    candidates = map(warehouse.model, ACCOUNT_MODELS)
    accounts = next(
        (table for table in candidates if set(attributes) <= set(table.columns)), None
    )
    if accounts is None:
        raise ValueError(f"unknown dimension among {', '.join(sorted(attributes))}")
    if join_key == ACCOUNT_JOIN_KEY:
        accounts = filter_primary_rows(accounts)
    # Struct fields are compared null-safely, so rows for companies without a workspace still match.
    key_expr = F.struct(*join_key) if len(join_key) > 1 else F.col(join_key[0])
    joined_df = lookup(
        df.withColumn("_link", key_expr),
        accounts.select(key_expr.alias("_link"), *attributes),
        "_link",
    )
    return joined_df.drop("_link")


def filtered_usage(warehouse: Warehouse, query: MetricQuery) -> DataFrame:
    """Compute weekly feature usage, with each workspace's company attributes, for a query that can't read the mart.

    Filters on those attributes and on the week are pushed down to the events before aggregation, which Spark can't
    do automatically.
    """
    events, profiles, rules = (
        warehouse.events,
        warehouse.workspace_profiles,
        warehouse.rules,
    )
    for query_filter in query.filters:
        if (
            isinstance(query_filter, InPastMonths)
            and query_filter.dimension == "usage_week"
        ):
            events = events.filter(
                query_filter.holds_for_week_of(F.col("occurred_at"), rules)
            )
    if conditions := [
        f.condition(rules) for f in query.filters if f.dimension in profiles.columns
    ]:
        # Materialize so Spark knows the size of the matching profiles: if small, unmatched events are never shuffled.
        profiles = materialize(profiles.filter(all_of(conditions)))
        events = lookup(
            events, profiles.select("workspace_id"), "workspace_id", "left_semi"
        )
    return weekly_feature_usage(events, profiles, rules)


def build_additive_series(
    df: DataFrame,
    time_column: str,
    metrics: Mapping[str, Metric],
    grains: Sequence[str],
) -> DataFrame:
    """Build gap-filled time series of row counts and sums at several grains by rolling up one daily aggregate."""
    daily_df = evaluate(df.withColumn("day", F.to_date(time_column)), metrics, ["day"])
    gap_filled_df = union_all(
        [daily_df, build_period_spine(df, time_column, "day").toDF("day")]
    )
    by_period = gap_filled_df.select(explode_periods("day", grains), *metrics).groupBy(
        "grain", "period_start"
    )
    return by_period.agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metrics))


def catalog_overview(
    spark: SparkSession, warehouse: Warehouse, grain: str = "quarter"
) -> DataFrame:
    """Evaluate every metric of every mart by the mart's main dimension and period, returning one row per value.

    The marts are evaluated eagerly and concurrently, because a single plan over all of them is slow to optimize.
    """

    def evaluate_mart(mart: Mart) -> DataFrame:
        by = [mart.main_dimension] if mart.main_dimension else []
        wide_df = explore(
            warehouse,
            MetricQuery(
                [f"{mart.model}.{name}" for name in mart.metrics], by, grain=grain
            ),
        )
        stack_args = ", ".join(
            f"'{name}', double({mart.model}_{name})" for name in mart.metrics
        )
        return wide_df.select(
            F.lit(mart.model).alias("mart"),
            F.lit(mart.main_dimension).cast("string").alias("dimension"),
            (F.col(by[0]) if by else F.lit(None))
            .cast("string")
            .alias("dimension_value"),
            "period_start",
            F.expr(
                f"stack({len(mart.metrics)}, {stack_args}) AS (metric, metric_value)"
            ),
        )

    return union_all(
        map_concurrently(
            spark, lambda mart: materialize(evaluate_mart(mart)), MARTS.values()
        )
    )
