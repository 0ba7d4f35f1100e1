"""Slowly changing dimension (SCD) type 2 history built from full snapshots.

A history has one row per version of a key, valid from `valid_from` (inclusive) to `valid_to` (exclusive), which is null
while the version is current. A version opens when a key is added, reappears or changes in a tracked column, and closes
when it changes or is deleted. Comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.keys import surrogate_key
from tidebook.operators.joins import lookup
from tidebook.operators.rows import create_literal_df, union_all
from tidebook.operators.series import collect_distinct_timestamps

# The timestamp of a snapshot and that of the next snapshot, if any.
ValidityInterval = tuple[datetime, datetime | None]


def _select_version_columns(
    df: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    return df.select(
        key,
        "valid_from",
        "valid_to",
        surrogate_key(key, "valid_from").alias("version_id"),
        *tracked,
    )


def build_initial_history(
    snapshot: DataFrame, key: str, tracked: Sequence[str], taken_at: datetime
) -> DataFrame:
    """Build the initial history, with one open version per row of `snapshot`."""
    validity = {
        "valid_from": F.lit(taken_at),
        "valid_to": F.lit(None).cast("timestamp"),
    }
    return _select_version_columns(snapshot.withColumns(validity), key, tracked)


def apply_snapshot(
    current: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked: Sequence[str],
    taken_at: datetime,
) -> DataFrame:
    """Apply a snapshot to a history's `current` versions; return the unchanged, closed and newly opened versions."""
    before_df = current.select(key, "valid_from", F.struct(*tracked).alias("before"))
    after_df = snapshot.select(key, F.struct(*tracked).alias("after"))
    snapshot_ts = F.lit(taken_at)
    changed = ~F.equal_null("before", "after")

    def build_version(column: str, valid_from: Column, valid_to: Column) -> Column:
        return F.struct(
            F.col(column).alias("values"),
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
        )

    old = F.when(
        F.isnotnull("before"),
        build_version("before", F.col("valid_from"), F.when(changed, snapshot_ts)),
    )
    new = F.when(
        F.isnotnull("after") & changed,
        build_version("after", snapshot_ts, F.lit(None).cast("timestamp")),
    )
    versions = before_df.join(after_df, key, "full").select(
        key, F.inline(F.array_compact(F.array(old, new)))
    )
    return _select_version_columns(versions.select("*", "values.*"), key, tracked)


def build_history_from_snapshots(
    snapshots: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Build the full history from many snapshots in one shuffle; equivalent to applying them sequentially.

    `snapshots` has at most one row per key and `taken_at`, so a key's window partition has no more rows than there are
    snapshots. A row with a null key only records that its snapshot was taken, which matters for empty snapshots.
    The snapshot timestamps are collected first, so pass a DataFrame that is cheap to scan twice.
    """
    schema = {"taken_at": "timestamp", "valid_to": "timestamp"}
    intervals = create_literal_df(
        snapshots.sparkSession,
        schema,
        pairwise([*collect_distinct_timestamps(snapshots, "taken_at"), None]),
    )
    return _merge_adjacent_versions(
        snapshots.filter(F.isnotnull(key)).join(F.broadcast(intervals), "taken_at"),
        key,
        tracked,
    )


def insert_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked: Sequence[str],
    span: ValidityInterval,
) -> DataFrame:
    """Insert a full `snapshot` into the history, valid for `span`: from its own time until the next snapshot, if any.

    The interval is removed from every version and filled from the snapshot, then adjacent identical versions are
    merged. No other snapshot is needed, and a key's window partition has at most two more rows than it has versions.
    """
    start, end = (F.lit(bound).cast("timestamp") for bound in span)
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")

    def build_interval(lower: Column, upper: Column) -> Column:
        return F.struct(lower.alias("taken_at"), upper.alias("valid_to"))

    extends_past_end = end.isNotNull() & (valid_to.isNull() | (valid_to > end))
    earlier = F.when(
        valid_from < start, build_interval(valid_from, F.least(valid_to, start))
    )
    later = F.when(
        extends_past_end, build_interval(F.greatest(valid_from, end), valid_to)
    )
    trimmed_df = history.select(
        key, *tracked, F.inline(F.array_compact(F.array(earlier, later)))
    )
    inserted_df = snapshot.select(
        key, *tracked, start.alias("taken_at"), end.alias("valid_to")
    )
    return _merge_adjacent_versions(trimmed_df.unionByName(inserted_df), key, tracked)


def amend_snapshot(
    history: DataFrame,
    missed: DataFrame,
    key: str,
    tracked: Sequence[str],
    span: ValidityInterval,
) -> DataFrame:
    """Backfill the history as if the snapshot for `span` had included the `missed` rows. Other keys are unchanged."""
    amended_df = insert_snapshot(
        history.join(missed, key, "left_semi"), missed, key, tracked, span
    )
    return (
        history.join(missed, key, "left_anti")
        .select(amended_df.columns)
        .unionByName(amended_df)
    )


def _merge_adjacent_versions(
    df: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Merge consecutive rows of a key whose intervals are contiguous and whose tracked values are equal."""
    taken_at = F.col("taken_at")
    window = Window.partitionBy(key).orderBy(taken_at)
    start_state, end_state = (
        F.struct(F.col(bound).alias("at"), *tracked)
        for bound in ("taken_at", "valid_to")
    )
    flagged_df = df.withColumns(
        {
            "opens": ~F.equal_null(start_state, F.lag(end_state).over(window)),
            "closes": ~F.equal_null(end_state, F.lead(start_state).over(window)),
        }
    )
    version_start = F.max(F.when(F.col("opens"), taken_at)).over(window)
    return _select_version_columns(
        flagged_df.withColumn("valid_from", version_start).filter("closes"),
        key,
        tracked,
    )


def _is_valid_at(timestamp: Column) -> Column:
    return (F.col("valid_from") <= timestamp) & (
        F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    )


def get_versions_as_of(
    history: DataFrame, timestamp: datetime | None = None
) -> DataFrame:
    """Return the versions valid at `timestamp`, or the current versions if it is None."""
    return history.filter(
        F.isnull("valid_to") if timestamp is None else _is_valid_at(F.lit(timestamp))
    )


def join_version_as_of(
    facts: DataFrame, history: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Join each fact to the version of its key valid at `time_column` (a point-in-time join); nulls if unmatched."""
    return lookup(facts, history, key, where=_is_valid_at(F.col(time_column)))


def get_transitions(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per version and each of `columns` that changed since the previous version, even across a gap."""
    values = F.struct(*(F.col(name).cast("string").alias(name) for name in columns))
    lagged_df = history.withColumns(
        {
            "after": values,
            "before": F.lag(values).over(Window.partitionBy(key).orderBy("valid_from")),
        }
    )
    changes = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(key).alias("object_id"),
            F.col("valid_from").alias("changed_at"),
            F.col("before")[name].alias("from_value"),
            F.col("after")[name].alias("to_value"),
        )
        for name in columns
    )
    return (
        lagged_df.filter("before IS NOT NULL")
        .select(F.inline(F.array(*changes)))
        .filter("NOT from_value <=> to_value")
    )


def summarize_snapshot_changes(
    history: DataFrame, key: str, snapshot_times: DataFrame
) -> DataFrame:
    """Count the keys added, changed and removed at each `taken_at` in `snapshot_times`, with running version totals."""
    events_df = history.selectExpr(
        key, "stack(2, valid_from, 1, 0, valid_to, 0, 1) AS (taken_at, opened, closed)"
    )
    key_events_df = (
        events_df.filter("taken_at IS NOT NULL")
        .groupBy(key, "taken_at")
        .agg(F.max("opened").alias("opened"), F.max("closed").alias("closed"))
    )
    counts_df = (
        union_all([key_events_df, snapshot_times])
        .groupBy("taken_at")
        .agg(
            F.expr("count_if(opened > closed) AS new_ids"),
            F.expr("count_if(opened = closed) AS changed_ids"),
            F.expr("count_if(opened < closed) AS removed_ids"),
        )
    )
    cumulative_window = Window.orderBy("taken_at")
    return counts_df.withColumns(
        {
            "open_versions": F.sum(F.expr("new_ids - removed_ids")).over(
                cumulative_window
            ),
            "total_versions": F.sum(F.expr("new_ids + changed_ids")).over(
                cumulative_window
            ),
        }
    )
