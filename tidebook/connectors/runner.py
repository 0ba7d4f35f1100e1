"""Run multiple connectors, each writing to its own folder, with failures isolated per connector."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.connectors.arrivals import LEDGER_TABLE, PageLedgerDiff
from tidebook.connectors.billing import billing_connector
from tidebook.connectors.bookkeeping import RunLog, quarantine, collect_runs
from tidebook.connectors.crm import CRM
from tidebook.connectors.support import SUPPORT
from tidebook.connectors.sync import Connector, iter_stored_tables, sync
from tidebook.connectors.telemetry import TELEMETRY
from tidebook.operators.rows import create_literal_df, union_all
from tidebook.replication.replicas import (
    ALL_TABLES,
    Publication,
    replicate,
    raise_on_replication_errors,
)
from tidebook.session import map_concurrently
from tidebook.sources.pages import parse_page_entries
from tidebook.sources.store import Store

logger = logging.getLogger(__name__)

API_CONNECTOR_NAMES = ("crm", "billing", "support", "telemetry")
CONNECTOR_NAMES = (*API_CONNECTOR_NAMES, "app_db")
# Catch-all for unrecognized connector names; their pages go straight to quarantine.
UNKNOWN = "unknown"
OUTCOMES_TABLE = "outcomes"
BACKFILLED_COLUMNS = {
    **dict.fromkeys(("connector", "resource", "id"), "string"),
    **dict.fromkeys(("cursor_at", "run_at"), "timestamp"),
    "page_id": "bigint",
}

Loader = Callable[[DataFrame, Store], None]


@dataclass(frozen=True)
class LoadOutcome:
    """The result of one connector's load."""

    connector: str
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        """Whether all of the connector's pending runs were loaded."""
        return self.error is None


@dataclass(frozen=True)
class LoadPlan:
    """Configuration options for a load.

    `start` and `end` override the bounds of cursor-based resources. Each entry in `extensions` adds resources to the
    connector with the same name, and `publication` selects the application tables to replicate.
    """

    start: datetime | None = None
    end: datetime | None = None
    runs_per_commit: int | None = None
    extensions: tuple[Connector, ...] = ()
    publication: Publication = ALL_TABLES

    def api_connectors(self, as_of: datetime) -> dict[str, Connector]:
        """Return the connectors that load API pages, keyed by name."""
        connectors = {
            connector.name: connector
            for connector in (CRM, billing_connector(as_of), SUPPORT, TELEMETRY)
        }
        for extension in self.extensions:
            connectors[extension.name] = connectors[extension.name].extended(
                extension.resources
            )
        return {
            name: connector.between(self.start, self.end)
            for name, connector in connectors.items()
        }


def build_loaders(as_of: datetime, plan: LoadPlan) -> dict[str, Loader]:
    """Map each connector name to the function that loads its pages into a store."""

    def build_sync_loader(connector: Connector) -> Loader:
        return lambda pages, store: sync(pages, connector, store, plan.runs_per_commit)

    return {
        **{
            name: build_sync_loader(connector)
            for name, connector in plan.api_connectors(as_of).items()
        },
        "app_db": lambda pages, store: raise_on_replication_errors(
            replicate(pages, store, plan.publication)
        ),
        UNKNOWN: _quarantine_unknown,
    }


def _quarantine_unknown(pages: DataFrame, store: Store) -> None:
    ledger_diff = PageLedgerDiff(
        pages.filter(~F.col("connector").isin(*CONNECTOR_NAMES)),
        store.table(LEDGER_TABLE),
    )
    entries = parse_page_entries(ledger_diff.unseen())
    if runs := collect_runs(entries):
        quarantine(entries, store, F.lit(None))
        RunLog(store).add(runs, ledger_diff.version)
        ledger_diff.note()


def _select_connectors(names: Iterable[str], available: Collection[str]) -> list[str]:
    selected = list(names) or list(available)
    if unknown := [name for name in selected if name not in available]:
        raise ValueError(
            f"unknown connector {', '.join(unknown)}; choose from {', '.join(available)}"
        )
    return selected


def run_connectors(
    pages: DataFrame,
    store: Store,
    as_of: datetime,
    names: Iterable[str] = (),
    plan: LoadPlan = LoadPlan(),
) -> list[LoadOutcome]:
    """Run the named connectors (default: all) concurrently, append to the `outcomes` table and return the outcomes."""
    loaders = build_loaders(as_of, plan)
    selected = _select_connectors(names, loaders)
    outcomes = map_concurrently(
        store.spark,
        lambda name: _try_load_connector(name, loaders, pages, store),
        selected,
    )
    schema = {
        "connector": "string",
        "as_of": "timestamp",
        "succeeded": "boolean",
        "error": "string",
    }
    rows = [
        (outcome.connector, as_of, outcome.succeeded, outcome.error)
        for outcome in outcomes
    ]
    store.table(OUTCOMES_TABLE).append(create_literal_df(store.spark, schema, rows))
    return outcomes


def _try_load_connector(
    name: str, loaders: Mapping[str, Loader], pages: DataFrame, store: Store
) -> LoadOutcome:
    try:
        loaders[name](pages, store.area(name))
    except Exception as error:
        logger.exception("connector %s failed", name)
        return LoadOutcome(name, f"{type(error).__name__}: {error}")
    return LoadOutcome(name)


def read_loaded_runs(store: Store) -> DataFrame:
    """Return a summary of each loaded run per resource, across all connectors."""
    return union_all(
        RunLog(store.area(name)).read() for name in (*CONNECTOR_NAMES, UNKNOWN)
    )


def backfill_range(
    pages: DataFrame, store: Store, plan: LoadPlan, names: Iterable[str] = ()
) -> DataFrame:
    """Backfill cursor-based resources from all runs between the plan's start and end, and return the stored items.

    This recovers what regular runs miss: items before a connector's default start and late items behind the watermark.
    Each range is written to its own folder in `store`, so regular tables and cursors are unaffected. Rerunning a range
    only loads data that has arrived since.
    """
    if not (plan.start and plan.end and plan.start < plan.end):
        raise ValueError("a backfill needs a start before its end")
    connectors = plan.api_connectors(plan.end)
    backfill_store = store.area(
        "-".join(
            f"{bound.astimezone(UTC):%Y%m%dT%H%M%S%f}"
            for bound in (plan.start, plan.end)
        )
    )

    def backfill_connector(name: str) -> list[DataFrame]:
        connector = connectors[name].for_backfill(plan.start, plan.end)
        sync(pages, connector, backfill_store.area(name), plan.runs_per_commit)
        return [
            table.read().select(
                F.lit(name),
                F.lit(resource),
                *load.keys,
                load.cursor.column,
                "run_at",
                "page_id",
            )
            for resource, load, table in iter_stored_tables(
                connector, backfill_store.area(name)
            )
        ]

    stored_dfs = chain.from_iterable(
        map_concurrently(
            store.spark, backfill_connector, _select_connectors(names, connectors)
        )
    )
    renamed_dfs = (df.toDF(*BACKFILLED_COLUMNS) for df in stored_dfs)
    return union_all([create_literal_df(store.spark, BACKFILLED_COLUMNS), *renamed_dfs])
