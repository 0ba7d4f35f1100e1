"""Metadata tables maintained by every connector: a log of loaded runs and a quarantine for invalid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import from_micros
from tidebook.functions.logic import any_of
from tidebook.functions.text import folder_name
from tidebook.operators.rows import collect_bounded, create_literal_df
from tidebook.sources.pages import build_quarantine_rows, summarize_runs
from tidebook.sources.store import Store

# These names cannot collide with a resource folder, because resource names containing a hyphen get a hash suffix.
RUN_LOG_TABLE = "run-log"
QUARANTINE_TABLE = "quarantined-pages"
QUARANTINE_KEY = ("page_id", "position")
RUN_KEY = ("connector", "resource", "run_at")

RUN_LOG_COLUMNS = {
    "connector": "string",
    "resource": "string",
    "run_at": "timestamp",
    "pages": "bigint",
    "bad_pages": "bigint",
    "empty_pages": "bigint",
    "item_count": "bigint",
    "last_fetched_at": "timestamp",
    "folder": "string",
}


@dataclass(frozen=True)
class RunSummary:
    """Page and item statistics for one run of one resource. `folder` is the path-safe form of the resource name."""

    connector: str
    resource: str
    run_at: datetime
    pages: int
    bad_pages: int
    empty_pages: int
    item_count: int
    last_fetched_at: datetime
    folder: str

    @property
    def has_good_page(self) -> bool:
        """Whether the run has at least one valid page, even an empty one."""
        return self.pages > self.bad_pages


def collect_runs(entries: DataFrame) -> list[RunSummary]:
    """Summarize page entries and collect one small record per resource and run to the driver, oldest first."""
    timestamp_columns = ("run_at", "last_fetched_at")
    summary_df = summarize_runs(entries).withColumns(
        {
            "folder": folder_name(F.col("resource")),
            **{name: F.unix_micros(name) for name in timestamp_columns},
        }
    )
    rows = collect_bounded(summary_df, "pending runs")
    runs = [
        RunSummary(
            **row.asDict()
            | {name: from_micros(row[name]) for name in timestamp_columns}
        )
        for row in rows
    ]
    return sorted(runs, key=lambda run: run.run_at)


def is_after_watermarks(watermarks: Mapping[str, datetime]) -> Column:
    """Return a predicate for pages whose run is after the resource's watermark, or whose resource has no watermark."""
    resource = F.col("resource")
    conditions = (
        (resource == name) & (F.col("run_at") > watermark)
        for name, watermark in watermarks.items()
    )
    return any_of(conditions) | ~resource.isin(*watermarks)


class RunLog:
    """Log of the runs a connector has fully loaded. It is written last, so an interrupted load is retried."""

    def __init__(self, store: Store):
        self._table = store.table(RUN_LOG_TABLE)

    @property
    def marks(self) -> dict[str, datetime]:
        """The watermark for each resource: the start time of its latest loaded run."""
        return {
            name: datetime.fromisoformat(watermark)
            for name, watermark in self._table.state.get("marks", {}).items()
        }

    @property
    def folders(self) -> Mapping[str, str]:
        """The folder name of each resource seen so far."""
        return self._table.state.get("folders", {})

    def read(self) -> DataFrame:
        """Return one row per resource and loaded run."""
        log_df = (
            self._table.read()
            if self._table.exists
            else create_literal_df(self._table.spark, RUN_LOG_COLUMNS)
        )
        return log_df.drop("folder")

    def record(self, runs: Sequence[RunSummary]) -> None:
        """Upsert `runs` into the log and advance the watermarks. A reloaded run replaces its previous entry."""
        if not runs:
            return
        watermarks = self.marks
        for run in runs:
            watermarks[run.resource] = max(
                run.run_at, watermarks.get(run.resource, run.run_at)
            )
        state = {
            "marks": {
                name: watermark.isoformat() for name, watermark in watermarks.items()
            },
            "folders": {**self.folders, **{run.resource: run.folder for run in runs}},
        }
        self._table.merge(self._rows(runs), RUN_KEY, state)

    def add(self, runs: Sequence[RunSummary], ledger_version: int) -> None:
        """Add the counts from additional pages to their runs' totals. Idempotent per `ledger_version`."""

        def merge_totals(
            existing_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
        ) -> DataFrame:
            value_columns = {
                name: data_type
                for name, data_type in RUN_LOG_COLUMNS.items()
                if name not in keys
            }
            agg_exprs = (
                (F.sum if data_type == "bigint" else F.max)(name).alias(name)
                for name, data_type in value_columns.items()
            )
            return existing_df.unionByName(new_df).groupBy(*keys).agg(*agg_exprs)

        if runs and self._table.state.get("ledger_version") != ledger_version:
            self._table.merge(
                self._rows(runs),
                RUN_KEY,
                {"ledger_version": ledger_version},
                merge_totals,
            )

    def _rows(self, runs: Sequence[RunSummary]) -> DataFrame:
        return create_literal_df(self._table.spark, RUN_LOG_COLUMNS, map(astuple, runs))


def quarantine(entries: DataFrame, store: Store, item_problem: Column) -> None:
    """Append invalid pages and items with an `item_problem` to the quarantine table, skipping those already stored."""
    reason = F.when(F.isnotnull("position"), item_problem).otherwise(F.col("problem"))
    rejected_df = build_quarantine_rows(
        entries, reason, F.coalesce("body", F.to_json("item"))
    )
    store.table(QUARANTINE_TABLE).append_new(
        rejected_df, QUARANTINE_KEY, growing="page_id"
    )
