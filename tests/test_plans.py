"""Query plan tests for pruning, pushdown and skew handling, which timing on small datasets cannot verify."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import written_plans
from tidebook.operators.joins import lookup
from tidebook.operators.spans import MAX_RANGES, ValueRanges
from tidebook.plans.marts import get_mart_table
from tidebook.queries import connectors, finance, identity, metrics, product, staging
from tidebook.sources.scratch import cached


@pytest.fixture
def plan_of(capsys, spark_settings):
    spark_settings({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, spark_settings, plan_of, hot_key
):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    facts = spark.range(0, 90_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 999) AS k", "hash(id) AS v"
    )
    dimension = (
        spark.range(2000)
        .groupBy(F.expr("id % 999 AS k"))
        .agg(F.max("id").alias("newest"))
    )
    result = (
        lookup(facts, dimension, "k")
        .groupBy("k")
        .agg(F.sum("v"), F.max("newest"), F.count("*").alias("n"))
    )
    assert sum(row.n for row in result.collect()) == 90_000
    assert "skew=true" in plan_of(result)


def test_batch_lookup_does_not_shuffle_stored_keys(
    spark, store, spark_settings, plan_of
):
    table = store.table("t", indexed_keys=["id"])
    table.replace(spark.range(5000).selectExpr("md5(string(id)) AS id"))
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
        }
    )
    with cached(spark.range(4700, 5300).selectExpr("md5(string(id)) AS id")) as batch:
        multi_key_df = table.locate(batch, ["id"])
        single_key_df = table.locate(batch.filter("id = md5('4999')"), ["id"])
        assert (len(multi_key_df.collect()), len(single_key_df.collect())) == (300, 1)
        plan_above_scan = plan_of(multi_key_df).split("FileScan parquet")[0]
    assert (
        re.search(r"(SortMerge|ShuffledHash)Join \[key", plan_above_scan)
        and "Exchange" not in plan_above_scan
    )
    assert "EqualTo(key," in plan_of(
        single_key_df
    ) and "hashpartitioning" not in plan_of(single_key_df)


def test_deduplication_and_chart_limits_reduce_rows_before_shuffle(
    spark, small_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* 1, Partial",
        plan_of(staging.stage_tickets(spark, small_dir)),
    )
    assert re.search(
        r"WindowGroupLimit .* 500, Partial",
        plan_of(metrics.sales_dashboard(spark, small_dir)),
    )
    assert "TakeOrderedAndProject(limit=500" in plan_of(
        metrics.metric_explore(spark, small_dir)
    )


def test_waterfall_scans_only_paid_invoices_in_period(spark, small_dir, plan_of):
    scan = next(
        line
        for line in plan_of(finance.mrr_waterfall(spark, small_dir)).splitlines()
        if "invoices" in line
    )
    assert "EqualTo(status,paid)" in scan and "GreaterThanOrEqual(created," in scan
    assert scan.endswith(
        "struct<subscription_id:string,status:string,amount_paid:bigint,created:timestamp>"
    )


def test_usage_scans_events_once_and_prunes_properties_column(
    spark, small_dir, plan_of
):
    plan = plan_of(product.weekly_feature_usage(spark, small_dir))
    assert plan.count("product_events.parquet") == 1
    assert "properties" not in plan and "Expand" not in plan


def test_page_filter_is_pushed_down_and_json_is_parsed_once(spark, small_dir, plan_of):
    plan = plan_of(connectors.crm_property_history(spark, small_dir))
    assert "EqualTo(resource,deal_changes)" in plan
    assert plan.count("parseJson") == 1
    assert (
        plan_of(connectors.crm_associations(spark, small_dir)).count("from_json") == 1
    )


def test_range_filter_covers_sparse_values_within_max_ranges(spark):
    squares = spark.range(100).selectExpr("id * id AS id")
    range_filter = ValueRanges.of(squares, "id").condition()
    assert squares.filter(range_filter).count() == 100
    assert str(range_filter).count(">=") == MAX_RANGES


def test_relative_date_filter_is_pushed_down_to_event_scan(spark, small_dir, plan_of):
    plan = plan_of(metrics.metric_explore(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "product_events" in line)
    assert (
        "GreaterThanOrEqual(occurred_at,2024-0" in scan
        and "LessThan(occurred_at,2025-07" in scan
    )


def test_product_summary_scans_events_once(spark, small_dir, spark_settings):
    spark_settings({"spark.sql.maxMetadataStringLength": "10000"})
    summary = product.product_summary(spark, small_dir)
    summary.collect()
    final_plan_lines, initial_plan_depth = [], None
    for line in summary._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            final_plan_lines.append(line)
    assert sum("product_events.parquet" in line for line in final_plan_lines) == 1


def test_only_users_without_workspace_are_joined_on_email_domain(spark, small_dir):
    plan = (
        identity.user_identity(spark, small_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    joins = [line for line in plan.splitlines() if "Join " in line]
    domain_join_index = next(
        i for i, line in enumerate(joins) if "email_domain" in line
    )
    assert "Join LeftAnti, (workspace_id" in joins[domain_join_index + 1]


def test_usage_write_aggregates_in_one_shuffle_without_shuffling_usage_ids(
    spark, small_dir, store, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    usage = product.weekly_feature_usage(spark, small_dir)
    with written_plans() as plans:
        get_mart_table(store, "weekly_feature_usage").replace(usage)
    plan = plans["weekly_feature_usage"]
    assert len(re.findall(r"Exchange .*feature_category", plan)) == 1
    assert "usage_id" not in plan.partition("Exchange")[2]
    assert sorted(store.read("weekly_feature_usage").collect()) == sorted(
        usage.collect()
    )


def test_users_are_shuffled_by_workspace_once(spark, small_dir, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    users = identity.user_identity(spark, small_dir)
    users.collect()
    assert re.search(
        r"ReusedExchange \[user_id",
        users._jdf.queryExecution().executedPlan().toString(),
    )
