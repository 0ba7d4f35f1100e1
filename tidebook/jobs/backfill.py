"""Backfill a long period in consecutive time ranges that can be restarted or reloaded independently."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.operators.series import get_range_start, build_time_ranges
from tidebook.sources.store import Store, Table

PARTITION_COLUMN = "range_name"


def _range_name(start: datetime) -> str:
    return start.astimezone(UTC).strftime("%Y%m%dT%H%M%S")


@dataclass(frozen=True)
class Backfill:
    """Loads rows with `time_column` in `[start, end)` into `table_name`, with one partition per `step`-sized range."""

    store: Store
    table_name: str
    time_column: str
    start: datetime
    end: datetime
    step: timedelta = timedelta(days=7)

    def __post_init__(self) -> None:
        if self.start >= self.end or self.step < timedelta(seconds=1):
            raise ValueError(
                "a backfill needs a start before its end, and a step of at least a second"
            )

    def ranges(self) -> dict[datetime, datetime]:
        """Return a mapping of range start to range end. The last range is truncated at `end`."""
        start_utc = self.start.astimezone(UTC)
        starts = (
            start_utc + index * self.step
            for index in range(-((start_utc - self.end) // self.step))
        )
        return {start: min(start + self.step, self.end) for start in starts}

    def run(self, df: DataFrame, ranges_per_commit: int | None = None) -> None:
        """Load the pending ranges, by default in one scan and one commit. An interruption loses one commit's work."""
        finished = self._table().state.get("finished", {})
        pending = [
            start
            for start, end in self.ranges().items()
            if finished.get(_range_name(start)) != end.isoformat()
        ]
        batch_size = ranges_per_commit or len(self.ranges())
        for offset in range(0, len(pending), batch_size):
            self.reload(df, pending[offset : offset + batch_size])

    def reload(self, df: DataFrame, starts: Sequence[datetime]) -> None:
        """Overwrite the ranges that begin at `starts`, leaving all other partitions untouched."""
        table = self._table()
        range_ends = self.ranges()
        time_col = F.col(self.time_column)
        layout = [self.time_column, _range_name(self.start), self.step.total_seconds()]
        if table.state.get("layout", layout) != layout:
            raise ValueError(
                f"{self.table_name} was cut into other ranges; loading these would store rows twice"
            )
        if invalid_starts := set(starts) - range_ends.keys():
            raise ValueError(f"no range starts at {min(invalid_starts).isoformat()}")

        ranges_to_load = {
            _range_name(start): range_ends[start].isoformat() for start in starts
        }
        ranged_df = (
            df.filter((time_col >= min(starts)) & (time_col < range_ends[max(starts)]))
            .withColumn("range_start", get_range_start(time_col, self.start, self.step))
            .withColumn(
                PARTITION_COLUMN, F.date_format("range_start", "yyyyMMdd'T'HHmmss")
            )
            .filter(F.col(PARTITION_COLUMN).isin(*ranges_to_load))
        )
        state = {
            "layout": layout,
            "finished": {**table.state.get("finished", {}), **ranges_to_load},
        }
        if table.exists:
            table.update(ranges_to_load, lambda _: ranged_df, state)
        else:
            table.replace(ranged_df, state)

    def report(self, key: str) -> DataFrame:
        """Return the row count, distinct key count and high-water mark of each range, including empty ranges."""
        grouped = self._table().read().groupBy("range_start")
        stats_df = grouped.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("key_count"),
            F.max(self.time_column).alias("high_water_mark"),
        )
        ranges_df = build_time_ranges(self.store.spark, self.start, self.end, self.step)
        return ranges_df.join(stats_df, "range_start", "left").fillna(
            0, ["row_count", "key_count"]
        )

    def _table(self) -> Table:
        return self.store.table(self.table_name, PARTITION_COLUMN)
