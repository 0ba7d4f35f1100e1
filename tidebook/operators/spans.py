"""The value ranges that a batch covers in an increasing column, such as a log position or a load time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tidebook.functions.logic import any_of

MAX_RANGES = 32
# Number of equal-width buckets used to detect gaps in a batch's value range.
NUM_SLICES = 4096

Bounds = Sequence[Sequence[int]]


@dataclass(frozen=True)
class ValueRanges:
    """A small set of closed ranges that tightly cover all values of a column. Timestamps are in microseconds."""

    column: str
    bounds: Bounds
    is_time: bool = False

    @classmethod
    def of(cls, batch: DataFrame, column: str) -> ValueRanges:
        """Compute the ranges of a cached batch. An old outlier gets its own narrow range instead of widening others."""
        is_timestamp = batch.schema[column].dataType == TimestampType()
        values_df = batch.select(
            (F.unix_micros(column) if is_timestamp else F.col(column)).alias("value")
        ).dropna()
        min_max = (F.min("value"), F.max("value"))
        low, high, count = values_df.agg(*min_max, F.count("*")).first()
        if count < 2 or high - low < 2 * count:
            return cls(column, [(low, high)] if count else [], is_timestamp)
        buckets = (
            values_df.groupBy(F.expr(f"value div {(high - low) // NUM_SLICES + 1}"))
            .agg(*min_max)
            .collect()
        )
        return cls(column, merge_ranges(row[1:] for row in buckets), is_timestamp)

    @property
    def highest(self) -> int | None:
        """The maximum value, or None if there are no ranges."""
        return self.bounds[-1][1] if self.bounds else None

    def condition(self) -> Column:
        """Build a range predicate that can be pushed down and evaluated against Parquet statistics."""
        to_literal = (
            (lambda micros: F.timestamp_micros(F.lit(micros)))
            if self.is_time
            else F.lit
        )
        return any_of(
            F.col(self.column).between(to_literal(low), to_literal(high))
            for low, high in self.bounds
        )

    def overlaps(self, others: Bounds | None) -> bool:
        """Return whether any range overlaps one in `others`. None is treated as unbounded."""
        return any(
            others is None or any(low <= end and start <= high for start, end in others)
            for low, high in self.bounds
        )


def merge_ranges(bounds: Iterable[Sequence[int]]) -> Bounds:
    """Merge `bounds` into at most `MAX_RANGES` sorted ranges that cover them all, preserving the widest gaps."""
    starts, ends = (
        sorted(endpoints) for endpoints in (list(zip(*bounds, strict=True)) or ((), ()))
    )
    gaps = {i: starts[i] - ends[i - 1] for i in range(1, len(starts))}
    split_indices = sorted(
        sorted((i for i in gaps if gaps[i] > 1), key=gaps.get)[1 - MAX_RANGES :]
    )
    segments = (
        zip([0, *split_indices], [*split_indices, len(starts)], strict=True)
        if starts
        else ()
    )
    return [(starts[first], ends[stop - 1]) for first, stop in segments]
