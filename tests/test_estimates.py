"""Test approximate aggregations against exact results and ML models against held-out labels."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    at,
    collect_by_key,
    connect_duckdb,
    make_df,
    rows,
    subscription,
    make_warehouse,
)
from tidebook import Extract, Warehouse
from tidebook.ml.churn import score_churn_risk
from tidebook.ml.scorecard import Scorecard
from tidebook.ml.trials import score_trials
from tidebook.models.product import approximate_active_users
from tidebook.queries.accounts import resolution_time_quantiles
from tidebook.queries.options import SAMPLE_OPTIONS
from tidebook.queries.product import active_users_approx
from tidebook.queries.specification import load_specifications

CUT_OFF = date(2025, 3, 1)
SCORED_FROM = at("2025-01-01")
MATURE_BEFORE = at("2025-06-01")


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def area_under_roc(labels_and_scores):
    positives = [score for label, score in labels_and_scores if label]
    negatives = [score for label, score in labels_and_scores if not label]
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


def make_modified_warehouse(spark, data_dir, **transforms):
    extract = Extract(spark, data_dir)
    return Warehouse(
        lambda table: transforms.get(table, lambda df: df)(extract.read(table)),
        SAMPLE_OPTIONS.rules,
    )


def test_active_user_estimates_are_within_tolerance(spark, large_dir):
    exact = connect_duckdb(large_dir).sql(
        """
        SELECT grain, date_trunc(grain, occurred_at::DATE)::DATE, count(*), count(DISTINCT user_id),
               count(DISTINCT workspace_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM product_events) GROUP BY ALL ORDER BY ALL"""
    )
    for estimated, expected in zip(
        rows(active_users_approx(spark, large_dir)), exact.fetchall(), strict=True
    ):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.03, abs=1)


def test_anonymous_events_do_not_count_as_active_users(spark):
    estimates = approximate_active_users(
        make_warehouse(spark, product_events=[{}, {}]).events, ("day",)
    )
    assert rows(estimates, "event_rows", "active_users", "active_workspaces") == [
        (2, 0, 0)
    ]


def test_resolution_quantiles_are_within_one_percent_rank_error(spark, odd_dir):
    exact = connect_duckdb(odd_dir).sql(f"""
        SELECT priority, date_trunc('quarter', created_at)::DATE,
               list_sort(list(date_diff('hour', created_at::TIMESTAMP, solved_at::TIMESTAMP)))
        FROM ({load_specifications()["stage_tickets"]}) WHERE solved_at > created_at
        GROUP BY ALL ORDER BY 1 NULLS FIRST, 2""")
    for estimated, (*group_key, hours) in zip(
        rows(resolution_time_quantiles(spark, odd_dir)), exact.fetchall(), strict=True
    ):
        n = len(hours)
        assert estimated[:4] == (*group_key, n, hours[-1])
        for value, q in zip(estimated[4:], (0.5, 0.9, 0.99), strict=True):
            assert (
                value
                in hours[
                    max(math.floor((q - 0.01) * n), 1) - 1 : math.ceil((q + 0.01) * n)
                ]
            )


def test_scorecard_learns_synthetic_signal_and_round_trips_through_storage(
    spark, store
):
    rng = random.Random(2)
    signals = [rng.gauss(0, 1) for _ in range(600)]
    records = [
        {
            "signal": signal,
            "noise": rng.random(),
            "constant": 1,
            "outcome": signal + rng.gauss(0, 0.5) > 0,
        }
        for signal in signals
    ]
    schema = "signal double, noise double, constant int, outcome boolean"
    model = Scorecard.fit(
        make_df(spark, schema, records[:400]),
        ["signal", "noise", "constant"],
        "outcome",
    )
    model.save(store.table("model"))
    assert Scorecard.load(store.table("model")) == model

    outliers = [
        {"signal": signal, "noise": 0, "constant": 1, "outcome": signal > 0}
        for signal in (-1e9, 1e9)
    ]
    held_out = rows(
        make_df(spark, schema, records[400:] + outliers), "outcome", model.probability()
    )
    assert area_under_roc(held_out) > 0.9
    assert (held_out[0], held_out[-1]) == ((False, 0.0), (True, 1.0))


def test_churn_scores_are_predictive_without_leaking_future_data(
    spark, large_dir, store
):
    scores = score_churn_risk(
        SAMPLE_OPTIONS.warehouse(spark, large_dir), store, CUT_OFF
    )
    auc = area_under_roc(rows(scores, "churned", "churn_probability"))
    assert auc >= 0.65
    assert store.read("quality").first().area_under_roc == pytest.approx(auc, abs=0.005)
    assert Scorecard.load(store.table("model")).weights

    def filter_before_cut_off(column):
        return lambda df: df.filter(F.col(column) < CUT_OFF)

    truncated_warehouse = make_modified_warehouse(
        spark,
        large_dir,
        billing_invoices=filter_before_cut_off("created"),
        billing_payments=filter_before_cut_off("created"),
        product_events=filter_before_cut_off("occurred_at"),
        billing_subscriptions=lambda df: df.withColumn("status", F.lit("active")),
    )
    truncated_scores = collect_by_key(
        score_churn_risk(truncated_warehouse, store, CUT_OFF),
        "workspace_id",
        "churn_probability",
    )
    assert truncated_scores == collect_by_key(
        scores, "workspace_id", "churn_probability"
    )


def test_trial_scores_are_predictive_and_ignore_held_out_labels_and_duplicates(
    spark, large_dir, store
):
    scores = score_trials(
        SAMPLE_OPTIONS.warehouse(spark, large_dir), store, SCORED_FROM, MATURE_BEFORE
    )
    assert (
        area_under_roc(
            rows(scores.filter("is_mature"), "converted", "conversion_probability")
        )
        >= 0.65
    )

    masked_converted_at = F.when(
        F.col("trial_started_at") < SCORED_FROM, F.col("converted_at")
    )
    masked_warehouse = make_modified_warehouse(
        spark,
        large_dir,
        app_workspaces=lambda df: df.withColumn("converted_at", masked_converted_at),
        product_events=lambda df: df.union(df),
    )
    masked_scores = collect_by_key(
        score_trials(masked_warehouse, store, SCORED_FROM, MATURE_BEFORE),
        "workspace_id",
        "conversion_probability",
    )
    assert masked_scores == collect_by_key(
        scores, "workspace_id", "conversion_probability"
    )


def test_scores_are_constant_without_training_data(spark, store):
    warehouse = make_warehouse(
        spark,
        app_workspaces=[{"id": "w", "trial_started_at": at("2025-02-01")}],
        billing_subscriptions=[subscription("w", id="s")],
        billing_invoices=[
            {
                "subscription_id": "s",
                "status": "paid",
                "amount_paid": 100,
                "created": at("2025-02-01"),
            }
        ],
    )
    assert rows(
        score_churn_risk(warehouse, store, CUT_OFF), "churned", "churn_probability"
    ) == [(True, 0.5)]
    assert rows(score_trials(warehouse, store, SCORED_FROM, MATURE_BEFORE)) == [
        ("w", False, True, 0.5)
    ]
    assert rows(store.read("quality"), "area_under_roc", "is_base_rate") == [
        (None, True)
    ]
