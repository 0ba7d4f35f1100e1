"""Tests that each type of data quality check passes valid rows and detects injected violations."""

import json
from datetime import timedelta

from pyspark.sql import functions as F

from tests.helpers import (
    NOW,
    RULES,
    collect_by_key,
    make_df,
    make_page,
    make_pages_df,
    make_paying_warehouse,
    rows,
    run_time,
    make_warehouse,
)
from tidebook.jobs.quality import check_models
from tidebook.quality import checks, drift, monitors
from tidebook.quality.mart_checks import (
    check_account_rules,
    check_waterfall,
    build_mart_checks,
)
from tidebook.queries.quality import mart_quality_report


def test_run_checks_reports_every_check_and_stores_failing_rows(spark, store):
    records = [
        {"id": 1, "kind": "a"},
        {"id": 1, "kind": "A"},
        {"kind": "it's"},
        {"kind": None},
    ]
    df = make_df(
        spark,
        "id int, kind string, severity string",
        [record | {"severity": "own"} for record in records],
    )
    check_suite = [
        checks.unique("t", "id"),
        checks.unique("t", "id", "kind"),
        checks.not_null("t", "id"),
        checks.accepted_values("t", "kind", ["a", "it's"], checks.WARN),
    ]
    assert collect_by_key(
        checks.run_checks(lambda _: df, check_suite, store),
        "check_name",
        "failures",
        "status",
    ) == {
        "t.id.unique": (1, "error"),
        "t.id+kind.unique": (0, "pass"),
        "t.id.not_null": (2, "error"),
        "t.kind.accepted_values": (1, "warn"),
    }
    stored_failures = dict(rows(store.read("failures")))
    assert json.loads(stored_failures["t.id.unique"]) == {"id": 1, "occurrences": 2}
    assert json.loads(stored_failures["t.kind.accepted_values"]) == {
        "id": 1,
        "kind": "A",
        "severity": "own",
    }


def test_unique_check_with_hash_prefilter_finds_only_true_duplicates(spark):
    find_duplicates = checks.unique("t", "a", "b", hashes_first=True).violations
    # Null columns do not affect the hash, so the first two keys are distinct but their hashes collide.
    records = [{"a": "x"}, {"b": "x"}, {"a": "x", "b": "y"}, {}, {}]
    assert (
        rows(find_duplicates(make_df(spark, "a string, b string", records[1:]))) == []
    )
    assert rows(find_duplicates(make_df(spark, "a string, b string", records))) == []
    assert rows(
        find_duplicates(make_df(spark, "a string, b string", records + records[1:]))
    ) == [(None, "x", 2), ("x", "y", 2)]


def test_each_account_rule_detects_its_violation(spark, store):
    valid_account = {
        "workspace_id": "w",
        "health_status": "Healthy",
        "icp_score": 100,
        "mrr": 1,
        "arr": 13,
        "seats_used": 9,
    }
    violations = {
        "": {},
        "churned_not_canceled": {
            "health_status": "Churned",
            "subscription_status": "active",
        },
        "healthy_with_risk": {"open_tickets": 6},
        "healthy_with_risk failing_but_healthy": {"is_payment_failing": 1},
        "icp_range": {"icp_score": 101},
        "mrr_arr": {"arr": 13.01},
        "no_identity": {"workspace_id": None},
        "pql_without_events": {"is_pql": True, "total_product_events": 0},
        "seat_limit": {"seat_limit": 8},
    }
    schema = ", ".join(map(" ".join, make_warehouse(spark).account_health.dtypes))
    accounts = make_df(
        spark,
        schema,
        (
            {**valid_account, **overrides, "account_id": rules}
            for rules, overrides in violations.items()
        ),
    )
    expected = sorted((rules, rule) for rules in violations for rule in rules.split())
    assert (
        rows(check_account_rules(accounts, RULES, store), "account_id", "rule_name")
        == expected
    )
    assert store.read("account_rule_failures").count() == len(expected)


def test_duplicate_waterfall_row_causes_monthly_imbalance(spark, store):
    waterfall = make_paying_warehouse(
        spark, {"a": [500, 500], "b": [50, 50]}, (2025, 5)
    ).mrr_waterfall
    check_waterfall(
        waterfall.union(
            waterfall.filter("mrr = 500 AND mrr_movement_type = 'retained'")
        ),
        store,
    )
    assert rows(
        store.read("imbalanced_months"), F.month("month_date"), "mrr_diff", "severity"
    ) == [(6, 500, "error")]
    assert rows(store.read("repeated_waterfall_keys"), "occurrences", "severity") == [
        (2, "error")
    ]


def test_marts_pass_all_error_severity_checks(spark, small_dir):
    statuses = collect_by_key(
        mart_quality_report(spark, small_dir), "check_name", "status"
    )
    assert statuses.keys() == {check.name for check in build_mart_checks(RULES)}
    assert {name for name, status in statuses.items() if status != "pass"} <= {
        "seat_limit"
    }


def test_freshness_thresholds_are_exclusive_and_empty_source_is_error(spark):
    check_times = [
        NOW + timedelta(hours=hours, seconds=seconds)
        for hours in (2, 6)
        for seconds in (0, 1)
    ]
    freshness_df = monitors.freshness(
        make_warehouse(spark, product_events=[{}]).raw, check_times
    )
    event_statuses = rows(
        freshness_df.filter("table_name = 'product_events'"), "checked_at", "status"
    )
    assert [status for _, status in event_statuses] == ["pass", "warn", "warn", "error"]
    assert set(
        rows(freshness_df.filter("table_name = 'app_users'"), "age_hours", "status")
    ) == {(None, "error")}


def test_volume_monitor_flags_outage_and_spike(spark):
    daily_counts = [2] * 14 + [0] + [2] * 3 + [40]
    workspaces = [
        {"created_at": run_time(day)}
        for day, count in enumerate(daily_counts, 1)
        for _ in range(count)
    ]
    anomalies = monitors.volume_anomalies(
        make_warehouse(spark, app_workspaces=workspaces).raw
    )
    assert rows(anomalies, "bucket_start", "row_count", "direction") == [
        (run_time(15), 0, "low"),
        (run_time(19), 40, "high"),
    ]


def test_schema_drift_compares_each_run_with_previous_non_empty_run(spark):
    runs = [
        [{"same": 1, "gone": True, "mixed": 1, "null": None}],
        [],
        [{"same": 2.5, "mixed": "1", "new": []}, {"mixed": 1}],
    ]
    pages = make_pages_df(
        spark,
        [
            make_page("support", "tickets", items, run)
            for run, items in enumerate(runs, 1)
        ],
    )
    assert [
        row[2:]
        for row in rows(drift.detect_schema_drift(drift.infer_field_types(pages)))
    ] == [
        (run_time(3), "gone", "removed", "boolean", None),
        (run_time(3), "mixed", "retyped", "number", "number,string"),
        (run_time(3), "new", "added", None, "array"),
    ]


def test_model_report_detects_each_violation_type(spark, store):
    warehouse = make_warehouse(
        spark,
        crm_contacts=[{"hs_object_id": "versioned"}, {"hs_object_id": "versioned"}],
        crm_deals=[{"hs_object_id": "doubled"}, {"hs_object_id": "doubled"}],
        support_tickets=[{"status": "lost"}, {"status": "open", "priority": "low"}],
        billing_subscriptions=[{"status": "paused", "quantity": 1}],
    )
    assert collect_by_key(
        check_models(warehouse, store).filter("failures > 0"),
        "check_name",
        "failures",
        "status",
    ) == {
        "stage_contacts.email.not_null": (1, "error"),
        "deals_enriched.deal_id.unique": (1, "error"),
        "stage_tickets.ticket_status.accepted_values": (1, "error"),
        "stage_subscriptions.subscription_status.accepted_values": (1, "warn"),
    }
