"""Incremental loading from a high watermark."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import from_micros, to_micros
from tidebook.functions.logic import translate
from tidebook.operators.rows import collect_bounded


class WatermarkHistory(NamedTuple):
    """The watermarks of a load, in microseconds: one before each of its `runs`, followed by the final watermark."""

    runs: list[int]
    marks: list[int]

    @property
    def reached(self) -> datetime:
        """The watermark after the last run."""
        return from_micros(self.marks[-1])

    def before(self, run: int) -> int:
        """Return the watermark that a run started from, or would have started from if it had contained any rows."""
        return self.marks[bisect_left(self.runs, run)]


@dataclass(frozen=True)
class Cursor:
    """An incremental cursor that selects the rows whose `column` has reached the watermark.

    The watermark is the maximum value loaded so far, or `start` initially. An inclusive cursor reloads rows equal to
    the watermark and relies on the table's key to deduplicate them. Rows below the watermark, at or after `end`, or
    with a null value are skipped. If `advances` is false, the watermark stays at `start`, so every run loads the same
    fixed range.
    """

    column: str
    start: datetime
    end: datetime | None = None
    inclusive: bool = True
    advances: bool = True

    def take(
        self, df: DataFrame, watermark: datetime | None = None
    ) -> tuple[DataFrame, WatermarkHistory]:
        """Filter each run (`run_at`) in order, starting from `watermark`; return the rows and the watermark history.

        A run's maximum value is either loaded or below the watermark, so the watermark before each run is a running
        maximum over one value per run. Any number of runs can therefore be filtered in a single pass.
        """
        if not self.advances:
            return self._from(df, F.lit(to_micros(self.start))), WatermarkHistory(
                [], [to_micros(self.start)]
            )
        max_by_run = self._peaks(df)
        initial = to_micros(max(self.start, watermark or self.start))
        history = WatermarkHistory(
            list(max_by_run),
            list(accumulate(max_by_run.values(), max, initial=initial)),
        )
        return self._from(df, _watermark_by_run(max_by_run, history.before)), history

    def take_late(
        self, df: DataFrame, get_history: Callable[[int], WatermarkHistory]
    ) -> tuple[DataFrame, datetime]:
        """Filter late-arriving rows of already loaded runs by the watermark that each run started from.

        Returns the filtered rows and the maximum cursor value. `get_history` maps a run's time, in microseconds, to
        the watermark history recorded when that run was loaded.
        """
        max_by_run = self._peaks(df)
        max_value = max([to_micros(self.start), *max_by_run.values()])
        return self._from(
            df, _watermark_by_run(max_by_run, lambda run: get_history(run).before(run))
        ), from_micros(max_value)

    def _from(self, df: DataFrame, threshold: Column) -> DataFrame:
        value = F.unix_micros(self.column)
        return self._before_end(df).filter(
            value >= threshold if self.inclusive else value > threshold
        )

    def _before_end(self, df: DataFrame) -> DataFrame:
        return df.filter(
            F.col(self.column) < self.end if self.end else F.isnotnull(self.column)
        )

    def _peaks(self, df: DataFrame) -> dict[int, int]:
        """Return the maximum cursor value of each run, oldest run first."""
        run_max_df = (
            self._before_end(df)
            .groupBy(F.unix_micros("run_at"))
            .agg(F.max(F.unix_micros(self.column)))
        )
        return dict(sorted(collect_bounded(run_max_df, "pending runs")))


def _watermark_by_run(
    runs: Iterable[int], get_watermark: Callable[[int], int]
) -> Column:
    return translate(F.unix_micros("run_at"), {run: get_watermark(run) for run in runs})
