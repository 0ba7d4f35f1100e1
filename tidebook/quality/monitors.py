"""Source freshness monitoring and volume anomaly detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.dates import MICROSECOND, bucket_number
from tidebook.functions.logic import first_match
from tidebook.operators.rows import union_all
from tidebook.quality.checks import ERROR, PASS, WARN
from tidebook.sources.raw import LOAD_TIMESTAMP_COLUMN

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


@dataclass(frozen=True)
class FreshnessThreshold:
    """Maximum age, in hours, of the latest timestamp in `column` before a warning or an error is reported."""

    warn_hours: int
    error_hours: int
    column: str = LOAD_TIMESTAMP_COLUMN


FRESHNESS_THRESHOLDS = {
    "crm_companies": FreshnessThreshold(25, 49),
    "crm_contacts": FreshnessThreshold(25, 49),
    "crm_deals": FreshnessThreshold(25, 49),
    "billing_subscriptions": FreshnessThreshold(25, 49),
    "app_workspaces": FreshnessThreshold(7, 13),
    "app_users": FreshnessThreshold(7, 13),
    "product_events": FreshnessThreshold(2, 6),
    "support_tickets": FreshnessThreshold(12, 24, "updated_at"),
}

# The timestamp column and bucket interval used to monitor each table's row count.
VOLUME_MONITORS = {
    "crm_companies": ("createdate", DAY),
    "billing_subscriptions": ("created", DAY),
    "app_workspaces": ("created_at", DAY),
    "product_events": ("occurred_at", HOUR),
}
BASELINE_BUCKETS = 14
MAX_STANDARD_DEVIATIONS = 3


def freshness(
    read_raw: Callable[[str], DataFrame], check_times: Sequence[datetime]
) -> DataFrame:
    """Return each source's age and status at each check time, assuming no new loads. Empty sources report an error."""
    latest_df = union_all(
        read_raw(table).selectExpr(
            f"'{table}' AS table_name",
            f"max({threshold.column}) AS newest_at",
            f"{threshold.warn_hours} AS warn_hours",
            f"{threshold.error_hours} AS error_hours",
        )
        for table, threshold in FRESHNESS_THRESHOLDS.items()
    )
    age = (F.unix_micros("checked_at") - F.unix_micros("newest_at")) / (
        HOUR // MICROSECOND
    )
    status = first_match(
        (age <= F.col("warn_hours"), PASS),
        (age <= F.col("error_hours"), WARN),
        default=ERROR,
    )
    return latest_df.withColumn(
        "checked_at", F.explode(F.lit(list(check_times)))
    ).select(
        "table_name",
        "checked_at",
        "newest_at",
        age.alias("age_hours"),
        status.alias("status"),
    )


def volume_anomalies(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Return the daily or hourly buckets whose row count is more than `MAX_STANDARD_DEVIATIONS` from the trailing mean.

    Empty buckets count as 0. Each non-empty bucket is exploded into the baselines of the buckets that follow it,
    which covers every empty bucket that could be anomalous without generating a full time spine.
    """
    bucketed_df = union_all(
        read_raw(table).select(
            F.lit(table).alias("table_name"),
            F.lit(interval // MICROSECOND).alias("bucket_micros"),
            bucket_number(F.col(column), interval).alias("bucket"),
        )
        for table, (column, interval) in VOLUME_MONITORS.items()
    )
    window = Window.partitionBy("table_name")
    counts_df = bucketed_df.groupBy(*bucketed_df.columns).agg(
        F.count("*").cast("decimal(15,0)").alias("size")
    )
    bounds_df = counts_df.withColumns(
        {"first": F.min("bucket").over(window), "last": F.max("bucket").over(window)}
    )
    stats_df = (
        bounds_df.selectExpr("*", f"explode(sequence(0, {BASELINE_BUCKETS})) AS age")
        .filter(f"bucket + age BETWEEN first + {BASELINE_BUCKETS} AND last")
        .groupBy(
            "table_name",
            F.expr("timestamp_micros((bucket + age) * bucket_micros) AS bucket_start"),
        )
        .agg(
            F.expr("sum(if(age = 0, size, 0)) AS own"),
            F.expr("sum(if(age > 0, size, 0)) AS total"),
            F.expr("sum(if(age > 0, size * size, 0)) AS squares"),
        )
    )
    # Scale the deviation and variance to integers so rounding errors never flag a count exactly at the threshold.
    n = BASELINE_BUCKETS
    row_count = F.col("own")
    baseline_sum = F.col("total")
    scaled_dev = row_count * n - baseline_sum
    scaled_var = F.col("squares") * n - baseline_sum * baseline_sum
    return stats_df.filter(
        scaled_dev * scaled_dev * (n - 1)
        > scaled_var * (n * MAX_STANDARD_DEVIATIONS**2)
    ).select(
        "table_name",
        "bucket_start",
        row_count.cast("bigint").alias("row_count"),
        (baseline_sum.cast("double") / n).alias("baseline_mean"),
        F.sqrt(scaled_var.cast("double") / (n * (n - 1))).alias("baseline_stddev"),
        F.when(scaled_dev > 0, "high").otherwise("low").alias("direction"),
    )
