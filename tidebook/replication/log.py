"""Persistent change log that buffers changes until their commit and table schema arrive.

Most transactions arrive complete and are never read again. Messages that a later batch may need are stored in separate
partitions for lookup by transaction id: `open` holds uncommitted changes, and `commit` holds the commits that a
late-arriving change may belong to. Lateness is unbounded, so neither can expire the way streaming state would have to.
Instead, each write records its LSN and transaction id ranges, and a batch reads only the writes that overlap its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidebook.connectors.bookkeeping import quarantine
from tidebook.functions.logic import first_match
from tidebook.operators.joins import lookup
from tidebook.operators.rows import collect_bounded
from tidebook.operators.spans import ValueRanges
from tidebook.replication.messages import (
    CHANGE_OPS,
    INTERNAL_PREFIX,
    committed_changes,
    decode_messages,
    deduplicate_messages,
    get_message_error,
    get_relation_schemas,
)
from tidebook.session import run_concurrently
from tidebook.sources.pages import ARRIVAL_ORDER
from tidebook.sources.scratch import cached
from tidebook.sources.store import State, Store

# Relation schemas are collected to the driver to derive the replicas' schemas, so their count is capped.
MAX_RELATION_SCHEMAS = 10_000
OPEN, COMMIT, CLOSED = "open", "commit", "closed"


class ChangeLog:
    """All ingested messages, each with its batch's `log_version`. Relation messages are also stored separately."""

    def __init__(self, store: Store):
        self._store = store
        # Most of the log is in one section, so shuffling by section would skew the data into a few tasks.
        self._table = store.table("change-log", partition_by="section", rebalance=False)
        self._definitions = store.table("table-definitions")
        if self._table.exists and not self.version:
            raise ValueError(
                f"{self._table.path} has an older layout; replicate into a new folder"
            )

    @property
    def version(self) -> int:
        """The number of batches added."""
        return self._table.state.get("batches", 0)

    @property
    def last_commit_lsn(self) -> int:
        """The LSN of the latest commit."""
        return self._table.state.get("last_commit_lsn", 0)

    def revision(self, schemas: Sequence[Row]) -> int:
        """Return how often a table's transactions had a message replaced by an earlier, conflicting duplicate."""
        revisions = self._table.state.get("revisions", {})
        return sum(
            revisions.get(relation_id, 0)
            for relation_id in {schema.relation_id for schema in schemas}
        )

    def read(self) -> DataFrame:
        """Return the deduplicated log, keeping the earliest delivery of each message."""
        return deduplicate_messages(self._table.read())

    def committed_changes(self) -> DataFrame:
        """Return all committed inserts, updates and deletes, joined to their relation schema and commit."""
        return committed_changes(
            self.read(), get_relation_schemas(self._definitions.read())
        )

    def layouts(self) -> dict[str, list[Row]]:
        """Return the `get_relation_schemas` rows for each application table, oldest first."""
        schemas = collect_bounded(
            get_relation_schemas(self._definitions.read()),
            "table definitions",
            MAX_RELATION_SCHEMAS,
        )
        schemas_by_table = defaultdict(list)
        for schema in sorted(schemas, key=lambda row: row.layout_from):
            if (
                schema.relation_name is not None
                and not schema.relation_name.startswith(INTERNAL_PREFIX)
            ):
                schemas_by_table[schema.relation_name].append(schema)
        return dict(schemas_by_table)

    def transactions_since(self, version: int) -> DataFrame:
        """Return the messages added after `version`, plus the open changes and commits of their transactions."""
        new_df = self._table.read(
            near=ValueRanges("log_version", [(version + 1, self.version)])
        )
        xid_ranges = ValueRanges.of(new_df.filter(_is_transactional()), "xid")
        buffered_df = self._table.read([OPEN, COMMIT], xid_ranges).filter(
            F.col("log_version") <= version
        )
        return deduplicate_messages(
            new_df.unionByName(_filter_by_matching_values("xid", buffered_df, new_df))
        )

    def add(self, entries_df: DataFrame) -> None:
        """Store the messages from `parse_log_entries`, dropping later duplicates and quarantining invalid entries."""
        run_concurrently(
            self._store.spark,
            lambda: self._add_messages(
                deduplicate_messages(decode_messages(entries_df))
            ),
            lambda: quarantine(entries_df, self._store, get_message_error()),
        )
        self._table.fold()

    def _add_messages(self, messages_df: DataFrame) -> None:
        version = self.version + 1
        arrival_order = F.struct(*ARRIVAL_ORDER)
        content_hash = F.md5(
            F.to_json(F.struct(*messages_df.drop(*ARRIVAL_ORDER).columns))
        )
        with cached(messages_df.withColumn("log_version", F.lit(version))) as batch_df:
            max_commit_lsn, has_relation_messages, value_ranges = _summarize_batch(
                batch_df
            )
            state = {
                "batches": version,
                "last_commit_lsn": max(self.last_commit_lsn, max_commit_lsn or 0),
            }
            if not self._table.exists:
                write_first_batch = partial(
                    self._table.append, _assign_sections(batch_df), state, value_ranges
                )
                run_concurrently(
                    self._store.spark,
                    write_first_batch,
                    partial(self._define, batch_df),
                )
                return
            if not self._definitions.exists:
                # Recover from a first batch that was interrupted between its two writes.
                self._define(self._table.read().drop("section"))
            lsn_ranges = ValueRanges.of(batch_df, "lsn")
            stored_by_lsn = _filter_by_matching_values(
                "lsn", self._table.read(near=lsn_ranges), batch_df
            ).groupBy("lsn")
            delivery = F.struct(
                arrival_order.alias("order"), content_hash.alias("content"), "xid"
            )
            joined_df = batch_df.join(
                stored_by_lsn.agg(F.min(delivery).alias("stored")), "lsn", "left"
            )
            with cached(
                joined_df.filter(
                    F.isnull("stored") | (arrival_order < F.col("stored.order"))
                )
            ) as earliest_df:
                new_df = earliest_df.select(batch_df.columns)
                conflicts_df = earliest_df.filter(
                    content_hash != F.col("stored.content")
                )
                if not conflicts_df.isEmpty():
                    self._revise(
                        new_df,
                        conflicts_df.selectExpr(
                            "explode(array(xid, stored.xid)) AS xid"
                        ),
                        lsn_ranges,
                        state,
                    )
                    return
                if has_relation_messages:
                    self._define(new_df)
                self._table.append(_assign_sections(new_df), state, value_ranges)

    def _define(self, new_df: DataFrame) -> None:
        """Merge `new_df` into the stored relation messages, dropping superseded ones. Idempotent, so it runs first."""
        merged_df = (
            self._definitions.read().unionByName(new_df)
            if self._definitions.exists
            else new_df.filter("op = 'R'")
        )
        self._definitions.replace(deduplicate_messages(merged_df).filter("op = 'R'"))

    def _revise(
        self,
        new_df: DataFrame,
        xids_df: DataFrame,
        lsn_ranges: ValueRanges,
        state: State,
    ) -> None:
        """Rewrite the LSN ranges that conflict with `new_df`, and bump the revision of each table `xids_df` affects."""
        candidates_df = self._table.read(near=ValueRanges.of(xids_df, "xid"))
        relation_ids_df = (
            _filter_by_matching_values("xid", candidates_df, xids_df)
            .select("relation_id")
            .dropna()
            .distinct()
        )
        revision_increments = Counter(
            relation_id for (relation_id,) in collect_bounded(relation_ids_df, "tables")
        )
        self._define(new_df)
        self._table.update(
            None,
            lambda stored_df: _assign_sections(
                deduplicate_messages(stored_df.drop("section").unionByName(new_df))
            ),
            {
                **state,
                "revisions": dict(
                    Counter(self._table.state.get("revisions")) + revision_increments
                ),
            },
            near=lsn_ranges,
        )


def _is_transactional() -> Column:
    return F.col("op").isin(*CHANGE_OPS, "C")


def _summarize_batch(
    messages_df: DataFrame,
) -> tuple[int | None, bool, list[ValueRanges]]:
    """Return a batch's latest commit LSN, whether it has a relation message, and its value ranges for data skipping."""
    range_columns = {
        "lsn": "lsn",
        "xid": F.when(_is_transactional(), F.col("xid")),
        "log_version": "log_version",
    }
    range_aggs = (
        F.array_compact(F.array(F.min(column), F.max(column)))
        for column in range_columns.values()
    )
    summary_aggs = map(F.expr, ("max(if(op = 'C', lsn, NULL))", "any(op = 'R')"))
    max_commit_lsn, has_relation_messages, *column_bounds = messages_df.agg(
        *summary_aggs, *range_aggs
    ).first()
    return (
        max_commit_lsn,
        bool(has_relation_messages),
        [
            ValueRanges(name, [bounds] if bounds else [])
            for name, bounds in zip(range_columns, column_bounds, strict=True)
        ],
    )


def _filter_by_matching_values(
    join_key: str, stored_df: DataFrame, other_df: DataFrame
) -> DataFrame:
    return lookup(
        stored_df, other_df.select(join_key).distinct(), join_key, "left_semi"
    )


def _assign_sections(messages_df: DataFrame) -> DataFrame:
    commits_df = (
        messages_df.filter("op = 'C'")
        .selectExpr("xid", "true AS is_committed")
        .distinct()
    )
    is_open = F.col("op").isin(*CHANGE_OPS) & F.isnull("is_committed")
    section = first_match((is_open, OPEN), (F.col("op") == "C", COMMIT), default=CLOSED)
    return (
        lookup(messages_df, commits_df, "xid")
        .withColumn("section", section)
        .drop("is_committed")
    )
