"""Tests for the metric catalog, ad hoc queries and charts."""

from datetime import date

import pytest

from tests.helpers import (
    at,
    collect_by_key,
    connect_duckdb,
    rows,
    subscription,
    make_warehouse,
)
from tidebook.metrics import catalog
from tidebook.metrics.dashboards import LABELS_PER_CHART, Chart, render
from tidebook.metrics.explore import Equals, InPastMonths, MetricQuery, explore
from tidebook.metrics.measures import total
from tidebook.queries.metrics import named_metric_catalog
from tidebook.queries.specification import load_specifications


@pytest.fixture
def warehouse(spark):
    return make_warehouse(
        spark,
        crm_companies=[
            {"hs_object_id": "c", "industry": "FinTech"},
            {"hs_object_id": "lone", "industry": "Retail"},
        ],
        app_workspaces=[
            {"id": "w1", "hubspot_company_id": "c"},
            {"id": "w2", "hubspot_company_id": "c"},
        ],
        billing_subscriptions=[subscription("w1", 100), subscription("w2", 5000)],
        crm_deals=[
            {"associated_company_id": "c", "dealstage": s}
            for s in ("closedwon", "closedlost", None, None)
        ]
        + [{}],
        crm_engagements=[
            {"associated_company_id": "c", "created_at": at(day)}
            for day in ("2024-06-29", "2024-06-30", "2025-01-05")
        ],
    )


def test_all_metrics_evaluate_and_reconcile_with_mart_control_totals(spark, small_dir):
    catalog_pdf = named_metric_catalog(spark, small_dir).toPandas()
    totals = catalog_pdf.groupby(["mart", "metric"]).metric_value.sum().to_dict()
    assert totals.keys() == {
        (model, name) for model, mart in catalog.MARTS.items() for name in mart.metrics
    }

    control_totals = {
        name: values
        for name, *values in connect_duckdb(small_dir)
        .sql(load_specifications()["transform_job"])
        .fetchall()
    }
    sum_metrics = {
        "account_dimension": "total_mrr",
        "mrr_waterfall": "total_waterfall_mrr",
        "arr_movements": "total_current_arr",
        "revenue_retention": "sum_ending_mrr",
        "subscription_facts": "total_active_mrr",
        "unit_economics": "sum_segment_mrr",
        "first_touch_attribution": "attributed_revenue",
        "lead_funnel": "pipeline_mrr",
        "weekly_feature_usage": "sum_feature_events",
        "product_activation": "total_users_sum",
        "deal_facts": "total_pipeline_value",
    }
    count_metrics = {
        "user_dimension": "total_users",
        "sales_activities": "total_activities",
        "trial_conversion": "total_trials",
    }
    assert [totals[key] for key in sum_metrics.items()] == pytest.approx(
        [float(control_totals[mart][1]) for mart in sum_metrics]
    )
    assert [totals[key] for key in count_metrics.items()] == [
        control_totals[mart][0] for mart in count_metrics
    ]


def test_join_fan_out_does_not_inflate_revenue_or_deal_counts(warehouse):
    query = MetricQuery(
        ["total_accounts", "total_mrr", "total_deals", "win_rate"], by=["industry"]
    )
    assert rows(explore(warehouse, query)) == [
        (None, 0, 0, 1, 0.0),
        ("FinTech", 1, 5100, 4, 0.25),
        ("Retail", 1, 0, 0, None),
    ]


def test_account_level_rows_are_grouped_by_their_own_attributes(warehouse):
    query = MetricQuery(
        ["first_touch_attribution.attributed_accounts_count"], by=["account_segment"]
    )
    result = collect_by_key(
        explore(warehouse, query),
        "account_segment",
        "first_touch_attribution_attributed_accounts_count",
    )
    assert result == {"Enterprise": 1, "SMB": 1, "Trial/Free": 1}


def test_filters_gap_filling_and_limits(warehouse):
    filters = [Equals("industry", "FINTECH"), InPastMonths("activity_at", 12)]
    query = MetricQuery(
        ["total_activities"],
        filters=filters,
        grain="quarter",
        fill_gaps=True,
        sort=["-total_activities"],
        limit=3,
    )
    assert rows(
        explore(warehouse, query), "sort_position", "period_start", "total_activities"
    ) == [
        (1, date(2024, 4, 1), 1),
        (2, date(2025, 1, 1), 1),
        (3, date(2024, 7, 1), 0),
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"metrics": ["happiness"]}, "unknown metric"),
        ({"metrics": ["deal_facts.total_mrr"]}, "unknown metric"),
        ({"metrics": ["total_calls"], "by": ["colour"]}, "unknown dimension"),
        ({"metrics": ["avg_nrr"], "by": ["industry"]}, "no dimension industry"),
        ({"metrics": ["total_calls"], "grain": "decade"}, "unknown time grain"),
        ({"metrics": ["total_calls"], "fill_gaps": True}, "series by time"),
    ],
)
def test_invalid_query_raises_descriptive_error(warehouse, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        explore(warehouse, MetricQuery(**arguments))


def test_charts_are_limited_after_ranking_and_empty_totals_are_zero(spark):
    measures = {"value": total("id % 2")}
    charts = (
        Chart("total", measures),
        Chart("each", measures, label="1000 + id", sort_by="value"),
    )
    chart_rows = rows(
        render(spark.range(1200), *charts),
        "chart",
        "sort_position",
        "label",
        "metric_value",
    )
    assert len(chart_rows) == LABELS_PER_CHART + 1
    assert chart_rows[0] == ("each", 1, "1001", 1.0)
    assert chart_rows[-2:] == [("each", 500, "1999", 1.0), ("total", 1, "all", 600.0)]
    assert rows(render(spark.range(0), *charts)) == [("total", "all", "value", 1, 0.0)]
