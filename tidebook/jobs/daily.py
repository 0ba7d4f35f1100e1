"""End-to-end daily pipeline: ingestion, freshness check, history snapshots, marts, quality checks and write-back."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.jobs.ingest import ingest_exports, ingest_extract
from tidebook.jobs.layout import Lake
from tidebook.jobs.quality import check_freshness, check_marts, check_sources
from tidebook.jobs.snapshots import HistoryTable, snapshot_raw_tables
from tidebook.jobs.transform import build_marts
from tidebook.jobs.writeback import dry_run, write_back
from tidebook.models.history import ENTITIES
from tidebook.operators.rows import union_all
from tidebook.plans.marts import MARTS
from tidebook.plans.warehouse import Warehouse
from tidebook.quality.checks import ERROR
from tidebook.rules import Rules
from tidebook.session import run_concurrently
from tidebook.sources.raw import RAW_TABLES, Extract
from tidebook.writeback.delivery import OUTCOMES, DeliveryPolicy, Sender
from tidebook.writeback.requests import REQUEST_KINDS, build_requests

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """Result of a daily run. If `stale_sources` is not empty, the run stopped after ingestion.

    `outputs` has one row per stored output, with columns `stage`, `output_name` and `row_count`.
    """

    outputs: DataFrame
    stale_sources: tuple[str, ...] = ()


@dataclass(frozen=True)
class Exports:
    """A directory of JSON exports to be read by `ingest_exports`."""

    path: str
    json_lines: bool = False


def run_daily_pipeline(
    source: Extract | Exports,
    lake: Lake,
    rules: Rules,
    resume: bool = False,
    incremental: bool = False,
    send: Sender | None = None,
    policy: DeliveryPolicy | None = None,
) -> DailyRun:
    """Run the pipeline for `rules.as_of`, reading a Parquet extract or JSON exports and writing to `lake`.

    Marts built from stale data would look current, so a freshness error aborts the run and keeps the previous marts.
    Failed quality checks do not abort it. With `incremental`, the two largest marts are refreshed instead of rebuilt.
    Unsent CRM updates are stored in `pending_requests` and, if `send` is given, delivered as the final step.
    """
    if isinstance(source, Exports):
        table_names = ingest_exports(
            source.path, lake.raw, rules.as_of, source.json_lines
        )
    else:
        table_names = RAW_TABLES
        ingest_extract(source, lake.raw)
    raw_warehouse = Warehouse(lake.raw.read, rules)
    outputs = [_count("load", name, raw_warehouse.raw(name)) for name in table_names]

    freshness_df = check_freshness(raw_warehouse, lake.quality)
    if stale_sources := tuple(
        sorted(
            row.table_name
            for row in freshness_df.filter(F.col("status") == ERROR).collect()
        )
    ):
        logger.error("not building: %s too old", ", ".join(stale_sources))
        return DailyRun(union_all(outputs), stale_sources)

    warehouse, _ = run_concurrently(
        lake.spark,
        lambda: build_marts(
            raw_warehouse.raw,
            lake.marts,
            rules,
            lake.lookup_dir,
            resume,
            incremental=incremental,
        ),
        lambda: snapshot_raw_tables(raw_warehouse.raw, lake.history, rules.as_of),
    )
    report_df, _, pending_df = run_concurrently(
        lake.spark,
        lambda: check_sources(warehouse, lake.quality),
        lambda: check_marts(warehouse, lake.quality),
        lambda: lake.writeback.save(
            "pending_requests", dry_run(build_requests(warehouse), lake.writeback)
        ),
    )

    outputs += [
        _count("history", entity.raw_table, HistoryTable(lake.history, entity).read())
        for entity in ENTITIES
    ]
    outputs += [_count("mart", name, warehouse.model(name)) for name in MARTS]
    outputs += [
        report_df.selectExpr(
            "'quality' AS stage", "check_name AS output_name", "failures AS row_count"
        )
    ]
    outputs += [
        _count("sync", kind, pending_df.filter(F.col("kind") == kind))
        for kind in REQUEST_KINDS
    ]
    if send:
        outcomes_df = write_back(pending_df, lake.writeback, send, rules.as_of, policy)
        outputs += [
            _count("send", outcome, outcomes_df.filter(F.col("outcome") == outcome))
            for outcome in OUTCOMES
        ]
    return DailyRun(union_all(outputs))


def _count(stage: str, output_name: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"'{stage}' AS stage",
        f"'{output_name}' AS output_name",
        "count(*) AS row_count",
    )
