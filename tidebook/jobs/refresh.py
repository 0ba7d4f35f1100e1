"""Incremental refresh of the two largest marts.

Both are partitioned by week and use a lookback window of a few days before the latest stored data to pick up
late-arriving rows. Only the partitions within that window are read and rewritten. Rows that arrive even later are
missed until the next full build; the jobs in `tidebook.streaming` do not have this limitation.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import from_micros
from tidebook.models import product, staging
from tidebook.models.sales import sales_activities
from tidebook.operators.rows import get_latest_per_key
from tidebook.plans.marts import get_mart_table
from tidebook.plans.warehouse import Warehouse
from tidebook.sources.raw import LOAD_TIMESTAMP_COLUMN, get_id_column
from tidebook.sources.store import State, Store

LOOKBACK = timedelta(days=3)


def refresh_activities(
    warehouse: Warehouse,
    store: Store,
    state: State | None = None,
    lookback: timedelta = LOOKBACK,
) -> None:
    """Upsert sales activities from `lookback` before the high-water mark onward, or all if the mart is empty."""
    table = get_mart_table(store, "sales_activities")
    activities_df = warehouse.sales_activities
    if weeks := table.partitions():
        high_water_mark = from_micros(
            table.read(weeks[-1:]).agg(F.unix_micros(F.max("activity_at"))).first()[0]
        )
        activities_df = activities_df.filter(
            F.col("activity_at") >= high_water_mark - lookback
        )
    table.merge(activities_df, ["activity_id"], state)


def merge_activities(
    batch_df: DataFrame,
    company_accounts_df: DataFrame,
    store: Store,
    batch_number: int | None = None,
) -> None:
    """Upsert new or updated raw engagements of any age by id, looking up their accounts in `company_accounts_df`.

    An incoming row replaces the entire stored row. A rescheduled activity moves from its old weekly partition to the
    new one, and no other partition is rewritten. If given, `batch_number` is stored as `last_batch`. Idempotent.
    """
    engagements_df = staging.engagements(
        get_latest_per_key(
            batch_df, [get_id_column("crm_engagements")], [LOAD_TIMESTAMP_COLUMN]
        )
    )
    activities_df = sales_activities(engagements_df, company_accounts_df)
    if batch_number is not None:
        activities_df = activities_df.withColumn("last_batch", F.lit(batch_number))
    get_mart_table(store, "sales_activities").merge(activities_df, ["activity_id"])


def refresh_feature_usage(
    warehouse: Warehouse,
    store: Store,
    state: State | None = None,
    lookback: timedelta = LOOKBACK,
) -> None:
    """Recompute and upsert usage from `lookback` before the latest stored week onward, or all if the mart is empty.

    The cutoff is truncated to a Monday so that a full week is never overwritten by a partial-week aggregate.
    """
    table = get_mart_table(store, "weekly_feature_usage")
    events_df = warehouse.events
    if weeks := table.partitions():
        cutoff = datetime.fromisoformat(weeks[-1]).replace(tzinfo=UTC) - lookback
        events_df = events_df.filter(
            F.col("occurred_at") >= F.date_trunc("week", F.lit(cutoff))
        )
    usage_df = product.weekly_feature_usage(
        events_df, warehouse.workspace_segments, warehouse.rules
    )
    table.merge(usage_df, ["usage_id"], state, keys_move=False)


REFRESHES = {
    "sales_activities": refresh_activities,
    "weekly_feature_usage": refresh_feature_usage,
}
