"""Maintain SCD Type 2 history tables for subscriptions, deals and companies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.connectors.arrivals import PageLedgerDiff
from tidebook.models.history import ENTITIES, Entity
from tidebook.operators.rows import create_literal_df, union_all
from tidebook.operators.series import collect_distinct_timestamps
from tidebook.operators.versions import (
    amend_snapshot,
    apply_snapshot,
    build_initial_history,
    insert_snapshot,
    summarize_snapshot_changes,
)
from tidebook.session import map_concurrently
from tidebook.sources.pages import filter_pages
from tidebook.sources.scratch import cached
from tidebook.sources.store import State, Store


class HistoryTable:
    """An entity's SCD Type 2 table. Closed versions have their own partition, which new snapshots never rewrite."""

    def __init__(self, store: Store, entity: Entity):
        self.entity = entity
        self._table = store.table(entity.raw_table, partition_by="is_current")
        self._ledger = store.table(f"{entity.raw_table}-pages")

    @property
    def snapshot_times(self) -> list[datetime]:
        """Timestamps of the snapshots applied so far, oldest first."""
        return [
            datetime.fromisoformat(time)
            for time in self._table.state.get("snapshots", [])
        ]

    def read(self) -> DataFrame:
        """Return all versions, both current and closed."""
        if self._table.exists:
            return self._table.read().drop("is_current")
        scd_schema = {
            "valid_from": "timestamp",
            "valid_to": "timestamp",
            "version_id": "string",
        }
        tracked_schema = {
            name: data_type for name, (_, data_type) in self.entity.tracked.items()
        }
        return create_literal_df(
            self._table.spark,
            {self.entity.key: "string", **scd_schema, **tracked_schema},
        )

    def apply(self, snapshot_df: DataFrame, taken_at: datetime) -> None:
        """Merge a full snapshot, unless one taken at or after `taken_at` has already been applied."""
        applied_times = self.snapshot_times
        if applied_times and applied_times[-1] >= taken_at:
            return
        key = self.entity.key
        tracked_columns = list(self.entity.tracked)
        state = _build_snapshot_state([*applied_times, taken_at])

        def merge_snapshot(current_df: DataFrame) -> DataFrame:
            return _with_is_current(
                apply_snapshot(current_df, snapshot_df, key, tracked_columns, taken_at)
            )

        if applied_times:
            self._table.update(["true"], merge_snapshot, state)
        else:
            self._table.replace(
                _with_is_current(
                    build_initial_history(snapshot_df, key, tracked_columns, taken_at)
                ),
                state,
            )

    def backdate(self, df: DataFrame, taken_at: datetime) -> None:
        """Merge late-arriving rows observed at `taken_at`, which may precede the latest snapshot. Idempotent.

        If a snapshot exists for that time, the rows are upserted into it by key. Otherwise they are treated as a new
        full snapshot, so any key missing from `df` has no version until the next snapshot.
        """
        applied_times = self.snapshot_times
        interval = taken_at, min(
            (time for time in applied_times if time > taken_at), default=None
        )
        merge_fn = amend_snapshot if taken_at in applied_times else insert_snapshot
        history_df = merge_fn(
            self.read(), df, self.entity.key, list(self.entity.tracked), interval
        )
        self._table.replace(
            _with_is_current(history_df),
            _build_snapshot_state([*applied_times, taken_at]),
        )

    def catch_up(self, pages_df: DataFrame) -> None:
        """Apply each landed full extract that is not yet in the history, oldest first, committing after each.

        If a page arrives after its snapshot was applied, its ids appear deleted, so the history is rebuilt. Once
        earlier pages have been purged, a rebuild would lose versions, so the late page is backdated instead.
        """
        entity = self.entity
        ledger_diff = PageLedgerDiff(
            filter_pages(pages_df, entity.connector, entity.resource), self._ledger
        )
        high_water_mark = max(self.snapshot_times, default=None)
        reset_state = partial(self._table.record, _build_snapshot_state([]))
        ledger_diff.replay_if_late(
            self._table,
            high_water_mark,
            reset_state,
            self.snapshot_times,
            partial(self._take, self.backdate),
        )
        applied_times = self.snapshot_times
        self._take(
            self.apply,
            (
                pages_df.filter(F.col("run_at") > applied_times[-1])
                if applied_times
                else pages_df
            ),
        )

    def _take(
        self, apply_fn: Callable[[DataFrame, datetime], None], pages_df: DataFrame
    ) -> None:
        with cached(self.entity.landed_snapshots(pages_df)) as snapshots_df:
            for taken_at in collect_distinct_timestamps(snapshots_df, "taken_at"):
                apply_fn(
                    snapshots_df.filter(
                        (F.col("taken_at") == taken_at) & F.isnotnull(self.entity.key)
                    ),
                    taken_at,
                )


def _with_is_current(history_df: DataFrame) -> DataFrame:
    return history_df.withColumn("is_current", F.isnull("valid_to"))


def _build_snapshot_state(snapshot_times: Sequence[datetime]) -> State:
    return {"snapshots": [time.isoformat() for time in sorted(set(snapshot_times))]}


def snapshot_landed_runs(
    pages_df: DataFrame, store: Store, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Update the history tables from the landed full extracts, including late-arriving pages."""
    map_concurrently(
        store.spark,
        lambda entity: HistoryTable(store, entity).catch_up(pages_df),
        entities,
    )


def snapshot_raw_tables(
    read_raw: Callable[[str], DataFrame], store: Store, as_of: datetime
) -> None:
    """Apply the current contents of the raw tables as a snapshot taken at `as_of`."""

    def snapshot_entity(entity: Entity) -> None:
        HistoryTable(store, entity).apply(
            entity.raw_snapshot(read_raw(entity.raw_table)), as_of
        )

    map_concurrently(store.spark, snapshot_entity, ENTITIES)


def snapshot_report(store: Store, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Summarize the changes that each applied snapshot made to its entity's history."""

    def summarize_entity(entity: Entity) -> DataFrame:
        history = HistoryTable(store, entity)
        times_df = create_literal_df(
            store.spark, {"taken_at": "timestamp"}, zip(history.snapshot_times)
        )
        return summarize_snapshot_changes(history.read(), entity.key, times_df).select(
            F.lit(entity.name).alias("entity"), "*"
        )

    return union_all(map(summarize_entity, entities)).withColumnRenamed(
        "taken_at", "run_at"
    )
