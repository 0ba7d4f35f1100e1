"""Test the batch jobs and CLI, including interruptions, restarts and reruns."""

import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.helpers import (
    NOW,
    at,
    collect_by_key,
    connect_duckdb,
    raw_table,
    rows,
    stopping_before_commit,
    make_warehouse,
)
from tidebook import Store, cli
from tidebook.jobs.backfill import Backfill
from tidebook.jobs.daily import run_daily_pipeline
from tidebook.jobs.ingest import ingest_exports
from tidebook.jobs.layout import Lake
from tidebook.jobs.refresh import refresh_activities, refresh_feature_usage
from tidebook.jobs.transform import KEY_VIOLATIONS_TABLE
from tidebook.plans.marts import (
    WEEK_PARTITIONED_MARTS,
    compute_control_totals,
    get_mart_table,
)
from tidebook.queries.options import SAMPLE_OPTIONS
from tidebook.queries.specification import load_specifications
from tidebook.sources.lookups import seed_lookups
from tidebook.sources.raw import RAW_TABLES, Extract
from tidebook.writeback.delivery import Response


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def command(spark, tmp_path):
    def run_cli(*arguments, as_of=NOW):
        return cli.main(
            [*arguments, "--lake", str(tmp_path / "lake"), "--as-of", as_of.isoformat()]
        )

    return run_cli


def write_exports(export_dir, **tables):
    export_dir.mkdir(exist_ok=True)
    for table in RAW_TABLES:
        (export_dir / f"{table}.json").write_text(
            json.dumps(tables.get(table, []), indent=1)
        )
    return str(export_dir)


@contextmanager
def unreadable_old_weeks(store):
    """Temporarily zero out all but the latest two partitions of each weekly mart.

    This verifies that the enclosed block neither reads nor replaces the older partitions.
    """

    def list_old_partition_files():
        tables = (get_mart_table(store, name) for name in WEEK_PARTITIONED_MARTS)
        return {
            path
            for table in tables
            for path in table.read(table.partitions()[:-2]).inputFiles()
        }

    original_files = list_old_partition_files()
    contents = {
        file: file.read_bytes()
        for file in (Path(urlparse(path).path) for path in original_files)
    }
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)
    assert original_files and list_old_partition_files() == original_files


def test_ingestion_flattens_adds_load_time_and_preserves_table_on_malformed_export(
    lake, command, tmp_path
):
    export_dir = write_exports(
        tmp_path / "exports",
        billing_subscriptions=[
            {
                "id": "s",
                "metadata": {"workspace_id": " W "},
                "created": "2025-01-01T00:00:00.000001Z",
            }
        ],
        support_tickets=[
            {"id": "t", "tags": ["a", None, "a"]},
            {"id": "t", "tags": []},
            {"id": "u"},
        ],
    )
    assert command("ingest", export_dir) == 0
    subscriptions = rows(
        lake.raw.read("billing_subscriptions"),
        "metadata__workspace_id",
        "created",
        "loaded_at",
    )
    assert subscriptions == [(" W ", at("2025-01-01T00:00:00.000001"), NOW)]
    assert rows(lake.raw.read("support_tickets__tags")) == [
        ("t", 0, "a", NOW),
        ("t", 1, None, NOW),
        ("t", 2, "a", NOW),
    ]
    assert "tags" not in lake.raw.read("support_tickets").columns

    # Simulate a truncated export.
    (tmp_path / "exports" / "support_tickets.json").write_text('[{"id": "v"}, {"id": ')
    with pytest.raises(Exception, match="support_tickets"):
        ingest_exports(export_dir, lake.raw, NOW)
    assert rows(lake.raw.read("support_tickets"), "id") == [("t",), ("t",), ("u",)]


def test_interrupted_daily_run_resumes_and_supports_downstream_commands(
    spark, small_dir, lake, command, capsys
):
    seed_lookups(spark, lake.lookup_dir, SAMPLE_OPTIONS.rules)
    with stopping_before_commit("deal_facts"):
        command("daily", "--data", small_dir)
    assert not lake.writeback.table("pending_requests").exists
    assert command("daily", "--data", small_dir, "--resume") == 0

    expected = (
        connect_duckdb(small_dir).sql(load_specifications()["transform_job"]).fetchall()
    )
    assert rows(compute_control_totals(lake.marts.read)) == sorted(expected)
    assert (
        lake.marts.table("mrr_waterfall").version
        == lake.history.table("crm_deals").version
        == 1
    )
    assert lake.marts.read(KEY_VIOLATIONS_TABLE).count() == 0
    assert spark.table("stg_users").count() == lake.raw.read("app_users").count()

    capsys.readouterr()
    assert (
        command(
            "metrics",
            "total_deals",
            "--by",
            "account_segment",
            "--top-by",
            "total_deals",
            "--limit",
            "1",
        )
        == 0
    )
    assert "sort_position" in capsys.readouterr().out
    assert command("writeback", "--feed", "company", "--dry-run") == 0
    assert "company" in capsys.readouterr().out
    assert command("transform", "--only", "deal_facts") == 0
    with unreadable_old_weeks(lake.marts):
        assert command("refresh") == 0
    assert (
        lake.marts.table("deal_facts").version,
        lake.marts.table("mrr_waterfall").version,
    ) == (2, 1)
    assert rows(compute_control_totals(lake.marts.read)) == sorted(expected)


def test_second_daily_run_retries_only_failed_crm_requests(spark, small_dir, lake):
    def fail_company_requests(requests):
        """Return mock CRM responses: 500 for company requests and 200 for all others."""
        return [
            Response(500 if request.kind == "company" else 200) for request in requests
        ]

    def run_daily():
        run = run_daily_pipeline(
            Extract(spark, small_dir),
            lake,
            SAMPLE_OPTIONS.rules,
            incremental=True,
            send=fail_company_requests,
        )
        return collect_by_key(
            run.outputs.filter("stage IN ('mart', 'sync', 'send')"),
            "output_name",
            "row_count",
        )

    first_counts = run_daily()
    second_counts = run_daily()
    assert (
        first_counts["failed"] == first_counts["company"] > 0
        and first_counts["sent"] == first_counts["contact"] + first_counts["link"] > 0
    )
    assert second_counts == first_counts | {"contact": 0, "link": 0, "sent": 0}


def test_stale_sources_abort_daily_run_after_ingestion(small_dir, lake, command):
    assert command("daily", "--data", small_dir, as_of=NOW + timedelta(hours=7)) == 1
    assert lake.raw.table("product_events").exists
    assert (
        not lake.marts.table("account_spine").exists
        and not lake.history.table("crm_deals").exists
    )


def test_cli_lists_and_runs_named_queries(spark, small_dir, command, tmp_path, capsys):
    assert cli.main(["query"]) == 0
    assert "monthly_mrr: The recurring revenue" in capsys.readouterr().out
    assert (
        command(
            "query", "monthly_mrr", "--data", small_dir, "--save", str(tmp_path / "out")
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
    daily_metric_args = (
        "total_activities",
        "--grain",
        "day",
        "--fill-gaps",
        "--data",
        small_dir,
        "--show-rows",
        "5",
    )
    assert command("metrics", *daily_metric_args, "--limit", "250") == 0
    assert "|250 " in capsys.readouterr().out
    with pytest.raises(SystemExit, match="needs --lake"):
        cli.main(["refresh"])


@pytest.mark.parametrize(
    ("arguments", "table", "exit_status"),
    [
        (["connect", "--connector", "telemetry"], "connectors/telemetry/events", 0),
        (["snapshot"], "history/crm_deals", 0),
        (
            ["backfill", "support_tickets", "updated_at", "--start", "2025-05-01"],
            "backfills/support_tickets",
            0,
        ),
        (["stream", "pql-alerts", "{data}/product_events.*"], "streams/pql_alerts", 0),
        (
            ["correct", "{data}/crm_engagements.parquet", "--batch-number", "1"],
            "marts/sales_activities",
            0,
        ),
        (
            "handover t {data}/app_users.parquet --key id --position 9".split(),
            "connectors/app_db/t-snapshot",
            0,
        ),
        (["score"], "scores/churn_risk/scores", 0),
        (["check"], "quality/sources/failures", 1),
    ],
)
def test_each_command_populates_its_output_table(
    spark, small_dir, command, tmp_path, arguments, table, exit_status
):
    assert (
        command(
            *(argument.format(data=small_dir) for argument in arguments),
            "--data",
            small_dir,
        )
        == exit_status
    )
    assert Store(spark, str(tmp_path / "lake")).read(table).count() > 0


def test_activity_refresh_uses_three_day_lookback(spark, store):
    def make_engagement(engagement_id, hours_ago, owner_id="first"):
        created_at = NOW - timedelta(hours=hours_ago)
        return {
            "hs_engagement_id": engagement_id,
            "associated_company_id": "c",
            "created_at": created_at,
            "owner_id": owner_id,
        }

    next_batch = [
        make_engagement("newest", 0, "second"),
        make_engagement("in time", 72),
        make_engagement("too late", 72.01),
    ]
    for engagements in (
        [],
        [make_engagement("newest", 0), make_engagement("old", 999)],
        next_batch,
        next_batch,
    ):
        refresh_activities(make_warehouse(spark, crm_engagements=engagements), store)
    assert collect_by_key(
        store.read("sales_activities"), "activity_id", "owner_id"
    ) == {
        "newest": "second",
        "old": "first",
        "in time": "first",
    }
    refresh_activities(
        make_warehouse(
            spark, crm_engagements=[make_engagement("old", 1, "rescheduled")]
        ),
        store,
    )
    assert (
        collect_by_key(store.read("sales_activities"), "activity_id", "owner_id")["old"]
        == "rescheduled"
    )


def test_usage_refresh_does_not_overwrite_week_with_partial_data(spark, store):
    initial_days = ["2025-05-26", "2025-06-02", "2025-06-07", "2025-06-09"]
    updated_days = [*initial_days, "2025-05-27", "2025-06-03", "2025-06-10"]
    for days in (initial_days, updated_days, updated_days):
        events = [
            {"id": day, "workspace_id": "w", "occurred_at": at(day)} for day in days
        ]
        refresh_feature_usage(make_warehouse(spark, product_events=events), store)
    counts_by_week = collect_by_key(
        store.read("weekly_feature_usage"), "usage_week", "total_events"
    )
    assert counts_by_week == {
        date(2025, 5, 26): 1,
        date(2025, 6, 2): 3,
        date(2025, 6, 9): 2,
    }


def test_backfill_resumes_and_reloads_only_requested_range(spark, store):
    def make_tickets_df(*days):
        return raw_table(
            spark,
            "support_tickets",
            [{"id": "t", "updated_at": day and at(day)} for day in days],
        )

    backfill = Backfill(store, "t", "updated_at", at("2025-01-01"), at("2025-01-17"))
    days = (
        None,
        "2024-12-31",
        "2025-01-01",
        "2025-01-07T23:59",
        "2025-01-15",
        "2025-01-17",
    )
    with stopping_before_commit("t", after=1):
        backfill.run(make_tickets_df(*days), ranges_per_commit=1)
    first_range_files = store.read("t").inputFiles()
    backfill.run(make_tickets_df(*days))
    assert rows(backfill.report("id"), "range_end", "row_count", "key_count") == [
        (at("2025-01-08"), 2, 1),
        (at("2025-01-15"), 0, 0),
        (at("2025-01-17"), 1, 1),
    ]
    backfill.reload(make_tickets_df(*days, *days), [at("2025-01-15")])
    assert [
        count for _, count in rows(backfill.report("id"), "range_end", "row_count")
    ] == [2, 0, 2]
    assert set(first_range_files) < set(store.read("t").inputFiles())

    extended_backfill = replace(backfill, end=at("2025-01-20"))
    extended_backfill.run(make_tickets_df(*days))
    assert rows(extended_backfill.report("id"), "range_end", "high_water_mark")[-1] == (
        at("2025-01-20"),
        at("2025-01-17"),
    )
    with pytest.raises(ValueError, match="other ranges"):
        replace(backfill, step=timedelta(days=3)).run(make_tickets_df(*days))
    with pytest.raises(ValueError, match="no range starts"):
        backfill.reload(make_tickets_df(*days), [at("2025-01-02")])
