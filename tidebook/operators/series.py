"""Time series helpers for gap filling, period spines and time ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.dates import bucket_number, from_micros, interval, period_start
from tidebook.operators.rows import collect_bounded

STEPS_PER_BLOCK = 10_000


def collect_distinct_timestamps(df: DataFrame, column: str) -> list[datetime]:
    """Collect the distinct values of a low-cardinality timestamp column, such as run times, oldest first."""
    rows = collect_bounded(
        df.select(F.unix_micros(column)).distinct(), f"values of {column}"
    )
    return sorted(from_micros(micros) for (micros,) in rows)


def fill_missing_months(
    df: DataFrame, key: str, last_month: date, measures: Sequence[str]
) -> DataFrame:
    """Return a row per key for every month from its first `month_date` to `last_month`, filling gaps with 0.

    `df` must have one row per key and month, and none after `last_month`. Each row is exploded over the gap that
    follows it, which avoids joining the keys to a calendar.
    """
    next_month_date = F.lead("month_date").over(
        Window.partitionBy(key).orderBy("month_date")
    )
    gap_end = F.coalesce(F.add_months(next_month_date, -1), F.lit(last_month))
    months = F.posexplode(
        F.sequence("month_date", "_gap_end", F.expr("INTERVAL 1 MONTH"))
    )
    is_original = F.col("_offset") == 0
    return (
        df.withColumn("_gap_end", gap_end)
        .select(key, *measures, months.alias("_offset", "month_date"))
        .select(
            key,
            "month_date",
            *(
                F.when(is_original, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def build_period_spine(df: DataFrame, time_column: str, grain: str) -> DataFrame:
    """Return one `period_start` per period from the earliest timestamp to the latest; empty if there are none."""
    start = period_start(time_column, grain)
    bounds = df.agg(
        F.min(start).alias("first"),
        F.timestamp_diff(grain, F.min(start), F.max(start)).alias("last_step"),
    )
    # Generate steps in blocks, so an outlier date centuries away can't produce one huge array.
    blocks = bounds.withColumn(
        "block", F.explode(F.sequence(F.lit(0), "last_step", F.lit(STEPS_PER_BLOCK)))
    )
    block_end = F.least(F.col("block") + (STEPS_PER_BLOCK - 1), F.col("last_step"))
    steps = blocks.withColumn("step", F.explode(F.sequence("block", block_end)))
    return steps.select(
        period_start(F.timestamp_add(grain, "step", "first"), grain).alias(
            "period_start"
        )
    )


def build_time_ranges(
    spark: SparkSession, start: datetime, end: datetime, step: timedelta
) -> DataFrame:
    """Return consecutive `[range_start, range_end)` ranges of length `step`; the last one is truncated at `end`."""
    range_start = F.lit(start) + interval(step) * F.col("id")
    return spark.range(0, -((start - end) // step), numPartitions=1).select(
        range_start.alias("range_start"),
        F.least(range_start + interval(step), F.lit(end)).alias("range_end"),
    )


def get_range_start(timestamp: Column, start: datetime, step: timedelta) -> Column:
    """Return the start of the `build_time_ranges` range that contains `timestamp`."""
    return F.lit(start) + interval(step) * bucket_number(timestamp, step, start)
