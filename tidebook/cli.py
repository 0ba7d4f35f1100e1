"""CLI with one subcommand per job, intended for a scheduler. A command exits with status 1 if it detects a failure."""

from __future__ import annotations

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidebook.connectors.crm import HISTORY_OBJECT_TYPES, build_history_connector
from tidebook.connectors.runner import (
    CONNECTOR_NAMES,
    LoadPlan,
    backfill_range,
    run_connectors,
)
from tidebook.connectors.support import KEYLESS_RESOURCES, VOICE_AND_LISTS
from tidebook.functions.dates import GRAINS
from tidebook.jobs import (
    backfill,
    daily,
    ingest,
    migration,
    quality,
    refresh,
    snapshots,
    transform,
    writeback,
)
from tidebook.jobs.layout import Lake
from tidebook.metrics import catalog
from tidebook.metrics.explore import Equals, InPastMonths, MetricQuery, explore
from tidebook.ml.churn import score_churn_risk
from tidebook.ml.trials import score_trials
from tidebook.plans.marts import MARTS, register_built_models, compute_control_totals
from tidebook.plans.warehouse import Warehouse
from tidebook.quality.checks import ERROR, PASS
from tidebook.queries.options import Options
from tidebook.queries.registry import discover_queries
from tidebook.replication.handover import bootstrap_replica
from tidebook.replication.replicas import (
    AUDIT_LOG,
    Publication,
    Replica,
    compact_replicas,
)
from tidebook.rules import Rules
from tidebook.session import get_session
from tidebook.sources.lookups import apply_lookups
from tidebook.sources.raw import PAGES_TABLE, RAW_TABLES, Extract, get_raw_schema
from tidebook.streaming import activities, changes, events
from tidebook.streaming.runtime import read_landing, until_committed
from tidebook.writeback.delivery import DeliveryPolicy
from tidebook.writeback.requests import REQUEST_KINDS, build_requests

TRIAL_MATURITY = timedelta(days=30)


class Context:
    """Resources shared by the commands, created lazily from the parsed arguments."""

    def __init__(self, args: Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return get_session(
            self.args.master, dict(setting.split("=", 1) for setting in self.args.conf)
        )

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.required("lake"))

    @cached_property
    def extract(self) -> Extract:
        return Extract(self.spark, self.required("data"))

    @cached_property
    def pages(self) -> DataFrame:
        """Landed pages from runs that started at or before the as-of time."""
        pages = self.extract.pages()
        return pages.filter(pages.run_at <= self.args.as_of)

    @cached_property
    def rules(self) -> Rules:
        rules = Rules(as_of=self.args.as_of)
        return (
            apply_lookups(self.spark, self.lake.lookup_dir, rules)
            if self.args.lake
            else rules
        )

    @cached_property
    def sources(self) -> Warehouse:
        """Warehouse backed by the extract if one was given, otherwise by the lake's raw tables."""
        return Warehouse(
            self.extract.read if self.args.data else self.lake.raw.read, self.rules
        )

    @cached_property
    def marts(self) -> Warehouse:
        """Like `sources`, but reads materialized marts from the lake where available."""
        warehouse = Warehouse(self.sources.raw, self.rules)
        return (
            register_built_models(warehouse, self.lake.marts)
            if self.args.lake
            else warehouse
        )

    @cached_property
    def publication(self) -> Publication:
        """The application tables selected for replication."""
        insert_only_replicas = tuple(
            Replica(name, insert_only=True) for name in self.args.insert_only
        )
        return Publication(tuple(self.args.tables), insert_only_replicas)

    def show(self, df: DataFrame) -> None:
        """Print up to the requested number of rows. Spark adds a notice if rows were omitted."""
        df.show(
            max(self.args.show_rows, getattr(self.args, "limit", None) or 0),
            truncate=False,
        )

    def required(self, option: str) -> str:
        """Return the value of a required option, or exit if it is missing."""
        if not getattr(self.args, option):
            raise SystemExit(f"tidebook {self.args.command} needs --{option}")
        return getattr(self.args, option)


def run_daily(context: Context, args: Namespace) -> bool:
    """Run the daily pipeline: load, freshness check, history, marts, quality checks and write-back."""
    source = (
        daily.Exports(args.exports, args.json_lines)
        if args.exports
        else context.extract
    )
    send = args.sender and pkgutil.resolve_name(args.sender)
    policy = DeliveryPolicy(senders=args.senders)
    result = daily.run_daily_pipeline(
        source, context.lake, context.rules, args.resume, args.incremental, send, policy
    )
    context.show(result.outputs)
    return not result.stale_sources


def run_ingest(context: Context, args: Namespace) -> bool:
    """Overwrite the lake's raw tables with JSON exports."""
    tables = ingest.ingest_exports(
        args.exports, context.lake.raw, args.as_of, args.json_lines
    )
    context.show(ingest.profile_loaded_tables(context.lake.raw.read, tables))
    return True


def run_connect(context: Context, args: Namespace) -> bool:
    """Load landed pages for the selected connectors, or for all connectors by default."""
    extensions = (
        build_history_connector(args.history),
        VOICE_AND_LISTS,
        KEYLESS_RESOURCES,
    )
    plan = LoadPlan(
        args.start, args.end, args.runs_per_commit, extensions, context.publication
    )
    if args.backfill:
        backfilled_df = backfill_range(
            context.pages,
            context.lake.backfills.area("connectors"),
            plan,
            args.connector,
        )
        context.show(backfilled_df.groupBy("connector", "resource").count())
        return True
    outcomes = run_connectors(
        context.pages, context.lake.connectors, args.as_of, args.connector, plan
    )
    for outcome in outcomes:
        print(f"{outcome.connector}: {outcome.error or 'loaded'}")
    return all(outcome.succeeded for outcome in outcomes)


def run_handover(context: Context, args: Namespace) -> bool:
    """Bootstrap a replica from a table snapshot; `connect` or `stream changes` then keeps it up to date."""
    store = (
        context.lake.streamed_replicas
        if args.streamed
        else context.lake.connectors.area("app_db")
    )
    snapshot_df = context.spark.read.parquet(args.source)
    bootstrap_replica(
        snapshot_df,
        store,
        args.table,
        args.key,
        args.position,
        args.columns,
        dict(args.type),
    )
    return True


def run_transform(context: Context, args: Namespace) -> bool:
    """Build every mart from the raw tables."""
    lake, read_raw = context.lake, context.sources.raw
    warehouse = transform.build_marts(
        read_raw, lake.marts, context.rules, lake.lookup_dir, args.resume, args.only
    )
    context.show(compute_control_totals(warehouse.model))
    return True


def run_refresh(context: Context, args: Namespace) -> bool:
    """Incrementally refresh the sales activity and weekly feature usage marts from their latest rows."""
    for refresh_mart in refresh.REFRESHES.values():
        refresh_mart(context.sources, context.lake.marts)
    return True


def run_correct(context: Context, args: Namespace) -> bool:
    """Merge edited engagements into the stored sales activities, regardless of their age."""
    edited_df = context.spark.read.schema(get_raw_schema("crm_engagements")).parquet(
        args.engagements
    )
    refresh.merge_activities(
        edited_df,
        context.sources.company_accounts,
        context.lake.marts,
        args.batch_number,
    )
    return True


def run_fold(context: Context, args: Namespace) -> bool:
    """Compact the data appended to replicas and streaming tables to speed up reads."""
    compact_replicas(context.lake.connectors.area("app_db"))
    until_committed(lambda: compact_replicas(context.lake.streamed_replicas))
    events.fold_tables(context.lake.streams)
    return True


def run_snapshot(context: Context, args: Namespace) -> bool:
    """Snapshot subscriptions, deals and companies into their history tables."""
    if args.from_pages:
        snapshots.snapshot_landed_runs(context.pages, context.lake.history)
    else:
        snapshots.snapshot_raw_tables(
            context.sources.raw, context.lake.history, args.as_of
        )
    context.show(snapshots.snapshot_report(context.lake.history))
    return True


def run_backfill(context: Context, args: Namespace) -> bool:
    """Backfill a raw table in consecutive time ranges, or reload selected ranges."""
    step = timedelta(days=args.step_days)
    job = backfill.Backfill(
        context.lake.backfills,
        args.table,
        args.time_column,
        args.start,
        args.as_of,
        step,
    )
    if args.reload:
        job.reload(context.sources.raw(args.table), args.reload)
    else:
        job.run(context.sources.raw(args.table), args.ranges_per_commit)
    return True


def run_check(context: Context, args: Namespace) -> bool:
    """Run data quality checks on the raw tables and marts, and store the results."""
    report_df = quality.run_all_checks(context.marts, context.lake.quality)
    context.show(report_df.filter(report_df.status != PASS))
    return report_df.filter(report_df.status == ERROR).isEmpty()


def run_writeback(context: Context, args: Namespace) -> bool:
    """Sync pending account metrics, lead signals and associations to the CRM."""
    requests_df = build_requests(context.marts, args.feed or REQUEST_KINDS)
    store = context.lake.writeback
    if args.dry_run:
        context.show(
            writeback.dry_run(requests_df, store).groupBy("kind", "change_type").count()
        )
        return True
    send = pkgutil.resolve_name(context.required("sender"))
    outcomes_df = writeback.write_back(
        requests_df, store, send, args.as_of, DeliveryPolicy(senders=args.senders)
    )
    context.show(outcomes_df.groupBy("kind", "outcome").count())
    return outcomes_df.filter("outcome IN ('failed', 'gave_up')").isEmpty()


def run_migrate(context: Context, args: Namespace) -> bool:
    """Migrate all companies, contacts, deals and tickets to a new system, and store the tables with their new IDs."""
    send = pkgutil.resolve_name(context.required("sender"))
    report_df = migration.migrate(
        context.sources, context.lake.migration, send, args.pause, args.senders
    )
    context.show(report_df.groupBy("kind", "outcome").count())
    return report_df.filter("outcome = 'failed'").isEmpty()


def run_stream(context: Context, args: Namespace) -> bool:
    """Run a streaming job over the Parquet files in a landing directory."""
    store = context.lake.streams
    trigger_interval = args.every

    def read_stream(table: str) -> DataFrame:
        return read_landing(context.spark, args.landing, table, args.files_per_batch)

    match args.stream:
        case "events":
            events.ingest_events(read_stream("product_events"), store, trigger_interval)
        case "feature-usage":
            events.track_feature_usage(
                read_stream("product_events"), store, context.rules, trigger_interval
            )
        case "pql-alerts":
            events.raise_pql_alerts(
                read_stream("product_events"), store, trigger_interval
            )
        case "activities":
            activities.stream_activities(
                read_stream("crm_engagements"),
                context.sources.company_accounts,
                store,
                trigger_interval,
            )
        case "changes":
            replicas = context.lake.streamed_replicas
            changes.stream_changes(
                read_stream(PAGES_TABLE),
                context.extract.pages(),
                replicas,
                context.publication,
                trigger_interval,
            )
    return True


def run_score(context: Context, args: Namespace) -> bool:
    """Retrain the churn and trial conversion models, then score this month's paying workspaces and recent trials."""
    store = context.lake.scores
    scoring_start = args.as_of - timedelta(days=args.trial_days)
    score_churn_risk(
        context.sources, store.area("churn_risk"), context.rules.this_month
    )
    score_trials(
        context.sources,
        store.area("trial_conversion"),
        scoring_start,
        args.as_of - TRIAL_MATURITY,
    )
    return True


def run_metrics(context: Context, args: Namespace) -> bool:
    """Evaluate catalog metrics, or list the available metrics if none are given."""
    if not args.metric:
        for model, mart in catalog.MARTS.items():
            print(f"{model}: {', '.join(mart.metrics)}")
        return True
    filters = [Equals(dimension, value) for dimension, value in args.where]
    filters += [
        InPastMonths(dimension, int(months)) for dimension, months in args.past_months
    ]
    sort_keys = [f"-{name}" for name in args.top_by]
    query = MetricQuery(
        args.metric, args.by, filters, args.grain, args.fill_gaps, sort_keys, args.limit
    )
    _save_or_show(context, explore(context.marts, query))
    return True


def run_query(context: Context, args: Namespace) -> bool:
    """Run a named query against an extract, or list the available queries if no name is given."""
    if not args.name:
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return True
    options = Options(context.rules, context.lake.query_dir if args.lake else None)
    _save_or_show(
        context,
        discover_queries()[args.name](context.spark, context.extract.path, options),
    )
    return True


def _save_or_show(context: Context, df: DataFrame) -> None:
    if context.args.save:
        df.write.parquet(context.args.save)
    else:
        context.show(df)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _option(*flags: str, **kwargs: Any) -> Callable[[ArgumentParser], object]:
    return lambda parser: parser.add_argument(*flags, **kwargs)


COMMON_OPTIONS = (
    _option("--lake", help="root folder of the stored tables"),
    _option(
        "--data",
        help="folder of <table>.parquet; the default input is the lake's raw tables",
    ),
    _option(
        "--as-of",
        type=_instant,
        help="the run time, in UTC unless it says otherwise; default now",
    ),
    _option("--master", help="Spark master, unless spark-submit sets it"),
    _option(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="overrides a Spark setting",
    ),
    _option(
        "--show-rows",
        type=int,
        default=2000,
        metavar="N",
        help="print at most this many rows of a result",
    ),
)
JSON_LINES_OPTION = _option(
    "--json-lines",
    action="store_true",
    help="export files hold one record per line, not an array",
)
SENDER_OPTIONS = (
    _option(
        "--sender",
        metavar="MODULE:FUNCTION",
        help="the function that makes the calls to the CRM",
    ),
    _option("--senders", type=int, help="how many tasks may call the CRM at once"),
)
REPLICATION_OPTIONS = (
    _option(
        "--tables",
        nargs="+",
        default=[],
        help="the application tables to replicate; default all",
    ),
    _option(
        "--insert-only",
        nargs="*",
        default=[AUDIT_LOG.name],
        metavar="TABLE",
        help="append these, never merge",
    ),
)
RESUME_OPTION = _option(
    "--resume",
    action="store_true",
    help="keep the marts already built for this run time",
)
SAVE_OPTION = _option(
    "--save",
    metavar="PATH",
    help="write the whole result as Parquet to this new folder",
)

COMMANDS = {
    run_daily: (
        RESUME_OPTION,
        _option(
            "--exports", help="start from this folder of JSON exports instead of --data"
        ),
        JSON_LINES_OPTION,
        _option(
            "--incremental",
            action="store_true",
            help="refresh the two largest marts instead of rebuilding them",
        ),
        *SENDER_OPTIONS,
    ),
    run_ingest: (
        _option(
            "exports",
            help="folder with <table>.json, or a folder of JSON files, per raw table",
        ),
        JSON_LINES_OPTION,
    ),
    run_connect: (
        _option("--connector", action="append", default=[], choices=CONNECTOR_NAMES),
        _option(
            "--start",
            type=_instant,
            help="take time-stamped items from here instead of the usual start",
        ),
        _option("--end", type=_instant, help="take time-stamped items up to here"),
        _option(
            "--backfill",
            action="store_true",
            help="load that range into tables of its own, ignoring cursors",
        ),
        _option(
            "--runs-per-commit",
            type=int,
            help="bounds the pages held at once; default all pending runs",
        ),
        _option(
            "--history",
            nargs="*",
            default=HISTORY_OBJECT_TYPES,
            metavar="TYPE",
            help="CRM histories to keep",
        ),
        *REPLICATION_OPTIONS,
    ),
    run_handover: (
        _option("table", help="the table's name in the change log"),
        _option("source", help="Parquet copy of the table"),
        _option(
            "--position",
            type=int,
            required=True,
            help="log position of the last commit that the copy holds",
        ),
        _option(
            "--key",
            nargs="*",
            required=True,
            metavar="COLUMN",
            help="name none for an insert-only table",
        ),
        _option(
            "--columns",
            nargs="+",
            metavar="COLUMN",
            help="the other columns to keep; default all",
        ),
        _option(
            "--type", nargs=2, action="append", default=[], metavar=("COLUMN", "TYPE")
        ),
        _option(
            "--streamed",
            action="store_true",
            help="hand over to `stream changes` rather than to `connect`",
        ),
    ),
    run_transform: (
        RESUME_OPTION,
        _option("--only", nargs="+", default=[], choices=MARTS, metavar="MART"),
    ),
    run_refresh: (),
    run_correct: (
        _option("engagements", help="Parquet rows in the shape of crm_engagements"),
        _option(
            "--batch-number", type=int, help="stored with each merged row as last_batch"
        ),
    ),
    run_fold: (),
    run_snapshot: (
        _option(
            "--from-pages",
            action="store_true",
            help="apply the landed extracts, not the raw tables",
        ),
    ),
    run_backfill: (
        _option("table", choices=RAW_TABLES),
        _option("time_column"),
        _option("--start", type=_instant, required=True),
        _option("--step-days", type=int, default=7),
        _option("--ranges-per-commit", type=int),
        _option("--reload", type=_instant, nargs="+", metavar="RANGE_START"),
    ),
    run_check: (),
    run_writeback: (
        _option("--feed", action="append", choices=REQUEST_KINDS),
        *SENDER_OPTIONS,
        _option(
            "--dry-run",
            action="store_true",
            help="count what would be sent; send and record nothing",
        ),
    ),
    run_migrate: (
        *SENDER_OPTIONS,
        _option(
            "--pause", type=float, default=0, help="seconds between a sender's requests"
        ),
    ),
    run_stream: (
        _option(
            "stream",
            choices=("events", "feature-usage", "pql-alerts", "activities", "changes"),
        ),
        _option("landing"),
        _option("--files-per-batch", type=int),
        _option(
            "--every",
            help="keep running, with a batch at this interval, such as '5 minutes'",
        ),
        *REPLICATION_OPTIONS,
    ),
    run_score: (
        _option(
            "--trial-days",
            type=int,
            default=90,
            help="score the trials started in this many days",
        ),
    ),
    run_metrics: (
        _option("metric", nargs="*"),
        _option("--by", nargs="+", default=[], metavar="DIMENSION"),
        _option(
            "--where",
            nargs=2,
            action="append",
            default=[],
            metavar=("DIMENSION", "VALUE"),
        ),
        _option(
            "--past-months",
            nargs=2,
            action="append",
            default=[],
            metavar=("DIMENSION", "MONTHS"),
        ),
        _option("--grain", choices=GRAINS),
        _option("--fill-gaps", action="store_true"),
        _option(
            "--top-by",
            nargs="+",
            default=[],
            metavar="METRIC",
            help="sort by these, descending",
        ),
        _option("--limit", type=int),
        SAVE_OPTION,
    ),
    run_query: (
        _option("name", nargs="?", choices=discover_queries(), metavar="name"),
        SAVE_OPTION,
    ),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="tidebook", description="Revenue analytics for subscription businesses."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.removeprefix("run_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for add_option in (*options, *COMMON_OPTIONS):
            add_option(subparser)
        subparser.set_defaults(run=handler, as_of=datetime.now(UTC))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(level=logging.WARNING)
    args = build_parser().parse_args(argv)
    return 0 if args.run(Context(args), args) else 1
