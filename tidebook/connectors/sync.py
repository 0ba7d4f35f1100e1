"""Load logic shared by all API connectors. A connector only declares how its resources are stored."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence, Set
from dataclasses import dataclass, replace
from datetime import datetime
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.connectors.arrivals import (
    LEDGER_TABLE,
    PageLedgerDiff,
    RunKey,
    in_runs,
    get_run_resources,
)
from tidebook.connectors.bookkeeping import (
    RunSummary,
    RunLog,
    is_after_watermarks,
    quarantine,
    collect_runs,
)
from tidebook.functions import payload
from tidebook.functions.dates import to_micros
from tidebook.functions.logic import column_named, first_match
from tidebook.functions.text import to_folder_name
from tidebook.operators.cursors import Cursor, WatermarkHistory
from tidebook.operators.fields import FieldColumnMapping, get_other_field
from tidebook.operators.merge import union_with_schema_evolution, semi_join, anti_join
from tidebook.operators.rows import create_literal_df, union_all, conform_to_schema
from tidebook.operators.series import collect_distinct_timestamps
from tidebook.session import run_concurrently
from tidebook.sources.pages import (
    ARRIVAL_ORDER,
    earliest_arrival,
    filter_item_entries,
    latest_arrival,
    parse_page_entries,
    filter_pages,
    extract_item_ids,
)
from tidebook.sources.scratch import cached
from tidebook.sources.store import State, Store, Table

logger = logging.getLogger(__name__)

# Estimated size of a stored item, used to partition a merged table on its initial load.
ITEM_BYTES = 200


class WriteMode(Enum):
    """How a run's rows are written to the target table."""

    REPLACE = auto()  # Overwrite the table with the latest run that has a valid page.
    MERGE = (
        auto()
    )  # Upsert the entire latest row per key; keys missing from a run are retained.
    APPEND = auto()  # Keep the earliest row per key, or every row if there are no keys.


class LoadReason(Enum):
    """The reason pages are being loaded."""

    ONWARD = auto()  # Incremental load of runs that a table may not have yet.
    LATE = auto()  # Late-arriving pages of runs that are already loaded.
    ANEW = (
        auto()
    )  # Full reload of all of a resource's pages, replacing the stored data.


def item_rows(items: DataFrame, **columns: Column) -> DataFrame:
    """Select each item's `id`, the given columns and the arrival order columns."""
    return items.select(
        "id", *(column.alias(name) for name, column in columns.items()), *ARRIVAL_ORDER
    )


def whole_items(items: DataFrame) -> DataFrame:
    """Convert items to rows, keeping all fields."""
    return item_rows(items, fields=F.col("item"))


@dataclass(frozen=True)
class TableLoad:
    """Configuration for loading one table from a resource's items.

    `shape` transforms items into rows with the `keys` and arrival order columns. A `fields` column, if present, is
    flattened into one column per field. The table name defaults to the resource name unless `table` is set. With
    `needs_items`, a run whose pages are all empty is skipped rather than treated as an empty snapshot.
    """

    mode: WriteMode
    shape: Callable[[DataFrame], DataFrame] = whole_items
    keys: tuple[str, ...] = ("id",)
    cursor: Cursor | None = None
    fields: FieldColumnMapping = FieldColumnMapping(omit=("id",))
    table: str | None = None
    partition_by: str | None = None
    needs_items: bool = False

    @property
    def moves_cursor(self) -> bool:
        """Whether a page can advance the cursor and so affect which rows later runs load."""
        return bool(self.cursor and self.cursor.advances)

    def telling(self, runs: Sequence[RunSummary]) -> list[datetime]:
        """Return the timestamps of runs with a valid page, or with at least one item if `needs_items` is set."""
        return [
            run.run_at
            for run in runs
            if (run.item_count if self.needs_items else run.has_good_page)
        ]

    def rows_of(self, items: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
        """Return the candidate rows for the ascending `run_times`. REPLACE mode uses only the last run."""
        start = run_times[-1] if self.mode is WriteMode.REPLACE else run_times[0]
        return self.shape(items.filter(F.col("run_at").between(start, run_times[-1])))

    def open(self, store: Store, resource_folder: str) -> Table:
        """Open the target table for reading."""
        return store.table(self.table or resource_folder)

    def open_to_write(self, store: Store, runs: Sequence[RunSummary]) -> Table:
        """Open the table hash-partitioned for merges or indexed for appends, so write cost scales with batch size."""
        name = self.table or runs[0].folder
        if self.mode is WriteMode.MERGE and not self.partition_by:
            return store.hashed_table(
                name, self.keys, ITEM_BYTES * max(run.item_count for run in runs)
            )
        return store.table(
            name,
            self.partition_by,
            indexed_keys=() if self.mode is WriteMode.REPLACE else self.keys,
        )


@dataclass(frozen=True)
class Resource:
    """A resource's table loads. `id_field` becomes the `id` column; items missing it are quarantined.

    `list_key` overrides the connector's default key for the item list in a page. With `may_be_single`, a single
    object under that key is treated as a one-element list.
    """

    loads: tuple[TableLoad, ...]
    id_field: str | None = "id"
    list_key: str | None = None
    may_be_single: bool = False

    def item_problem(self) -> Column:
        """Return an item's validation error, or null if it is valid."""
        if self.id_field is None:
            return F.lit(None).cast("string")
        return F.when(
            payload.text(F.col("item"), self.id_field).isNull(),
            f"item without {self.id_field}",
        )


@dataclass(frozen=True)
class Connector:
    """Storage configuration for a source system's resources. Unlisted ones use `other`, or are ignored if unset."""

    name: str
    resources: Mapping[str, Resource]
    other: Resource | None = None
    ignored: tuple[str, ...] = ()

    def only(self, *names: str) -> Connector:
        """Return a copy restricted to the given declared resources."""
        return replace(
            self, resources={name: self.resources[name] for name in names}, other=None
        )

    def without(self, *names: str) -> Connector:
        """Return a copy that excludes the given resources."""
        return replace(self, ignored=self.ignored + names)

    def extended(self, resources: Mapping[str, Resource]) -> Connector:
        """Return a copy with additional resources. An existing resource keeps its loads alongside the new ones."""
        merged_resources = {
            name: replace(resource, loads=self.resources[name].loads + resource.loads)
            for name, resource in resources.items()
            if name in self.resources
        }
        return replace(
            self, resources={**self.resources, **resources, **merged_resources}
        )

    def between(self, start: datetime | None, end: datetime | None) -> Connector:
        """Return a copy with the cursor bounds overridden by `start` and `end`, where given."""

        def override_bounds(load: TableLoad) -> TableLoad:
            cursor = load.cursor
            return replace(
                load,
                cursor=cursor
                and replace(cursor, start=start or cursor.start, end=end or cursor.end),
            )

        return self._with_loads(override_bounds)

    def for_backfill(self, start: datetime, end: datetime) -> Connector:
        """Return a copy with only cursor-based resources, loading all items from `start` up to `end` in every run."""

        def to_backfill_load(load: TableLoad) -> TableLoad | None:
            mode = (
                WriteMode.APPEND if load.mode is WriteMode.APPEND else WriteMode.MERGE
            )
            cursor = load.cursor and Cursor(
                load.cursor.column, start, end, advances=False
            )
            return cursor and replace(load, mode=mode, cursor=cursor)

        return self._with_loads(to_backfill_load)

    def _with_loads(
        self, transform: Callable[[TableLoad], TableLoad | None]
    ) -> Connector:
        def transform_resource(resource: Resource | None) -> Resource | None:
            loads = resource and tuple(filter(None, map(transform, resource.loads)))
            return replace(resource, loads=loads) if loads else None

        retained = {
            name: resource
            for name in self.resources
            if (resource := transform_resource(self.resources[name]))
        }
        return Connector(
            self.name,
            retained,
            transform_resource(self.other),
            (*self.ignored, *sorted(self.resources.keys() - retained)),
        )

    def loads_of(self, resource: str) -> tuple[TableLoad, ...]:
        """Return the table loads configured for a resource."""
        config = self.resources.get(resource, self.other)
        return config.loads if config and resource not in self.ignored else ()

    def own_pages(self, pages: DataFrame) -> DataFrame:
        """Filter to the pages that this connector loads."""
        connector_pages = filter_pages(
            pages, self.name, *(() if self.other else self.resources)
        )
        return connector_pages.filter(~F.col("resource").isin(*self.ignored))


def sync(
    pages: DataFrame,
    connector: Connector,
    store: Store,
    runs_per_commit: int | None = None,
) -> None:
    """Load pending runs into `store`, oldest first.

    Each table is committed together with its cursor and latest run, so after an interruption it resumes from its
    first unloaded run. The result is independent of `runs_per_commit`. By default all pending runs go into one
    commit, so catching up rewrites a table only once; a smaller value limits the work lost to an interruption.

    Late-arriving pages are detected by page id and produce the same tables as if they had arrived on time. With a
    cursor, a late page can affect every later run, so this requires replaying all of the resource's pages. If some have
    been purged, its rows are filtered by the watermark its run started from, and later runs keep all their rows.
    """
    connector_pages = connector.own_pages(pages)
    ledger_diff = PageLedgerDiff(connector_pages, store.table(LEDGER_TABLE))
    late_runs = ledger_diff.late(partial(_get_latest_run_time, connector, store))
    # Record pages before loading them, so a page that arrives between an interruption and the restart is detected.
    ledger_diff.note(but=late_runs)
    _load_late_pages(connector_pages, late_runs, ledger_diff, connector, store)
    run_log = RunLog(store)
    for batch in _iter_run_batches(
        connector_pages.filter(
            is_after_watermarks(_get_resource_watermarks(connector, store, run_log))
        ),
        runs_per_commit,
    ):
        run_log.record(_load_pages(batch, connector, store, LoadReason.ONWARD))


def iter_stored_tables(
    connector: Connector, store: Store
) -> Iterator[tuple[str, TableLoad, Table]]:
    """Yield each loaded resource's name, its first load and that load's table."""
    for name, folder in RunLog(store).folders.items():
        for load in connector.loads_of(name)[:1]:
            if (table := load.open(store, folder)).exists:
                yield name, load, table


def union_stored_resources(
    connector: Connector, store: Store, columns: Mapping[str, str]
) -> DataFrame:
    """Union the first table of each resource, selecting `resource` and the given columns (name to type)."""
    resource_dfs = (
        conform_to_schema(_add_missing_fields(table.read(), columns), columns).select(
            F.lit(name).alias("resource"), "*"
        )
        for name, _, table in iter_stored_tables(connector, store)
    )
    return union_all(
        [
            create_literal_df(store.spark, {"resource": "string", **columns}),
            *resource_dfs,
        ]
    )


def _add_missing_fields(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    return rows.withColumns(
        {
            name: get_other_field(rows, name)
            for name in names
            if name not in rows.columns
        }
    )


def _get_latest_run_time(
    connector: Connector, store: Store, resource: str
) -> datetime | None:
    """Return the timestamp of the latest run loaded into any of a resource's tables."""
    tables = (
        load.open(store, to_folder_name(resource))
        for load in connector.loads_of(resource)
    )
    return max(
        filter(None, (table.time_in_state("run_at") for table in tables)), default=None
    )


def _load_late_pages(
    pages: DataFrame,
    late_runs: Set[RunKey],
    ledger_diff: PageLedgerDiff,
    connector: Connector,
    store: Store,
) -> None:
    """Load new pages of `late_runs`: by full replay if order matters and no pages were purged, else incrementally."""
    order_dependent = {
        name
        for name in get_run_resources(late_runs)
        if any(load.moves_cursor for load in connector.loads_of(name))
    }
    replay_resources = sorted(order_dependent - get_run_resources(ledger_diff.purged))
    if purged_resources := sorted(order_dependent.difference(replay_resources)):
        logger.warning(
            "adding late pages of %s without a replay, as earlier pages are gone",
            ", ".join(purged_resources),
        )
    if incremental_runs := {run for run in late_runs if run[0] not in replay_resources}:
        runs = _load_pages(
            ledger_diff.unseen().filter(in_runs(incremental_runs)),
            connector,
            store,
            LoadReason.LATE,
        )
        RunLog(store).add(runs, ledger_diff.version)
        ledger_diff.note(only=incremental_runs)
    if replay_resources:
        logger.warning(
            "loading %s anew, as pages have landed late", ", ".join(replay_resources)
        )
        RunLog(store).record(
            _load_pages(
                pages.filter(F.col("resource").isin(replay_resources)),
                connector,
                store,
                LoadReason.ANEW,
            )
        )
        ledger_diff.note(only=late_runs - incremental_runs)


def _get_resource_watermarks(
    connector: Connector, store: Store, run_log: RunLog
) -> dict[str, datetime]:
    """Return the latest run loaded into all tables of each resource. A new table has none, triggering a backfill."""
    watermarks = {}
    for name, logged_run_at in run_log.marks.items():
        table_watermarks = [
            load.open(store, run_log.folders[name]).time_in_state("run_at")
            for load in connector.loads_of(name)
        ]
        if all(table_watermarks):
            watermarks[name] = min([logged_run_at, *table_watermarks])
    return watermarks


def _iter_run_batches(
    pages: DataFrame, runs_per_commit: int | None
) -> Iterator[DataFrame]:
    if runs_per_commit is None:
        yield pages
        return
    run_times = collect_distinct_timestamps(pages, "run_at")
    for start in range(0, len(run_times), runs_per_commit):
        batch = run_times[start : start + runs_per_commit]
        yield pages.filter(F.col("run_at").between(batch[0], batch[-1]))


def _load_pages(
    pages: DataFrame, connector: Connector, store: Store, why: LoadReason
) -> list[RunSummary]:
    list_keys = {
        name: resource.list_key
        for name, resource in connector.resources.items()
        if resource.list_key
    }
    single_object_resources = [
        name for name, resource in connector.resources.items() if resource.may_be_single
    ]
    with cached(
        parse_page_entries(pages, list_keys, single_object_resources)
    ) as entries:
        if not (runs := collect_runs(entries)):
            return runs
        load_tasks, error_cases = [], []
        for name in dict.fromkeys(run.resource for run in runs):
            resource = connector.resources.get(name, connector.other)
            resource_runs = [run for run in runs if run.resource == name]
            items = filter_item_entries(entries.filter(F.col("resource") == name))
            if resource.id_field:
                items = extract_item_ids(items, resource.id_field)
            error_cases.append((F.col("resource") == name, resource.item_problem()))
            load_tasks += [
                partial(_load_table, items, resource_runs, load, store, why)
                for load in resource.loads
            ]
        run_concurrently(
            store.spark,
            partial(quarantine, entries, store, first_match(*error_cases)),
            *load_tasks,
        )
    return runs


def _load_table(
    items: DataFrame,
    runs: Sequence[RunSummary],
    load: TableLoad,
    store: Store,
    why: LoadReason,
) -> None:
    table = load.open_to_write(store, runs)
    if why is LoadReason.LATE:
        _merge_late_items(items, runs, load, table)
        return
    last_run_at, watermark = (
        map(table.time_in_state, ("run_at", "cursor"))
        if why is LoadReason.ONWARD
        else (None, None)
    )
    if last_run_at and last_run_at >= runs[-1].run_at:
        return
    state = {"run_at": runs[-1].run_at.isoformat()}
    if why is LoadReason.ANEW:
        state["replayed_in"] = table.version + 1
    if not (
        valid_run_times := [
            run_at
            for run_at in load.telling(runs)
            if last_run_at is None or run_at > last_run_at
        ]
    ):
        table.record(state)
        return

    rows = load.rows_of(items, valid_run_times)
    state["told_at"] = valid_run_times[-1].isoformat()
    if load.cursor:
        rows, watermark_history = load.cursor.take(rows, watermark)
        state |= {
            "cursor": watermark_history.reached.isoformat(),
            "trail": list(watermark_history),
        }
    batch, column_state = _prepare_batch(rows, load, table)
    state |= column_state

    if why is LoadReason.ANEW or load.mode is WriteMode.REPLACE:
        table.replace(batch, state)
    elif load.mode is WriteMode.MERGE:
        _merge(batch, load, table, state)
    elif load.keys:
        table.append_new(batch, load.keys, state)
    else:
        table.append(batch, state)
        table.fold()


def _merge_late_items(
    items: DataFrame, runs: Sequence[RunSummary], load: TableLoad, table: Table
) -> None:
    """Merge late items of already loaded runs, respecting arrival order. This operation is idempotent."""
    last_run_at = table.time_in_state("run_at")
    # The latest valid run for the resource. In REPLACE mode, this is the run the table currently holds.
    last_valid_run_at = table.time_in_state("told_at") or (
        last_run_at if table.exists else None
    )
    valid_run_times = [
        run_at for run_at in load.telling(runs) if last_run_at and run_at <= last_run_at
    ]
    if not valid_run_times or (
        load.mode is WriteMode.REPLACE
        and last_valid_run_at
        and valid_run_times[-1] < last_valid_run_at
    ):
        return

    rows = load.rows_of(items, valid_run_times)
    state = {
        "told_at": max(
            valid_run_times[-1], last_valid_run_at or valid_run_times[-1]
        ).isoformat()
    }
    if load.moves_cursor:
        rows, max_cursor = load.cursor.take_late(
            rows, partial(_read_watermark_history, table, load.cursor)
        )
        state["cursor"] = max(
            max_cursor, table.time_in_state("cursor") or max_cursor
        ).isoformat()
    elif load.cursor:
        rows, _ = load.cursor.take(rows)
    batch, column_state = _prepare_batch(rows, load, table)
    state |= column_state

    if not table.exists or (
        load.mode is WriteMode.REPLACE and valid_run_times[-1] > last_valid_run_at
    ):
        table.replace(batch, state)
    elif load.keys:
        _merge(batch, load, table, state)
    else:
        loaded_page_ids = (
            table.read()
            .filter(F.col("run_at").between(valid_run_times[0], valid_run_times[-1]))
            .select("page_id")
            .distinct()
        )
        table.append(anti_join(batch, loaded_page_ids, ["page_id"]), state)
        table.fold()


def _read_watermark_history(table: Table, cursor: Cursor, run: int) -> WatermarkHistory:
    """Read watermarks from the commit that loaded `run`. To stay small, a commit stores only those of its own runs."""

    def has_run(state: State) -> bool:
        return (
            "run_at" in state
            and to_micros(datetime.fromisoformat(state["run_at"])) >= run
        )

    state = table.first_state(has_run, since=table.state.get("replayed_in", 1))
    return WatermarkHistory(*state.get("trail", ([], [to_micros(cursor.start)])))


def _prepare_batch(
    rows: DataFrame, load: TableLoad, table: Table
) -> tuple[DataFrame, State]:
    """Deduplicate by key and flatten `fields` into columns. Return the batch and the state recording those columns."""
    batch = (
        rows.withColumn("first_run_at", F.col("run_at"))
        if load.mode is WriteMode.MERGE
        else rows
    )
    if load.keys:
        batch = _deduplicate_by_key(batch, load)
    if "fields" not in rows.columns:
        return batch, {}
    batch, columns = load.fields.spread(batch, rows, table.state.get("columns", {}))
    return batch, {"columns": columns}


def _merge(rows: DataFrame, load: TableLoad, table: Table, state: State) -> None:
    def merge_by_arrival_order(
        target_df: DataFrame, batch: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Merge the batch into the target, deduplicating only the keys present in the batch."""
        candidates_df = union_with_schema_evolution(
            semi_join(target_df, batch, keys), batch
        )
        return union_with_schema_evolution(
            anti_join(target_df, batch, keys), _deduplicate_by_key(candidates_df, load)
        )

    if load.mode is WriteMode.APPEND:
        table.amend(rows, load.keys, state, merge_by_arrival_order)
    else:
        table.merge(
            rows,
            load.keys,
            state,
            merge_by_arrival_order,
            keys_move=load.partition_by is not None,
        )


def _deduplicate_by_key(rows: DataFrame, load: TableLoad) -> DataFrame:
    deduplicate = {
        WriteMode.REPLACE: latest_arrival,
        WriteMode.MERGE: _get_latest_records,
        WriteMode.APPEND: earliest_arrival,
    }[load.mode]
    return deduplicate(rows, load.keys)


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key by arrival order, preserving the key's earliest `first_run_at`."""
    values = F.struct(
        *(
            column_named(name)
            for name in rows.columns
            if name not in (*keys, "first_run_at")
        )
    )
    aggregated_df = rows.groupBy(*keys).agg(
        F.max_by(values, F.struct(*ARRIVAL_ORDER)).alias("newest"),
        F.min("first_run_at").alias("first_run_at"),
    )
    return aggregated_df.select(*keys, "newest.*", "first_run_at")
