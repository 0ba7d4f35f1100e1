"""Product usage: milestones, activation and weekly feature usage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import interval, period_start, explode_periods
from tidebook.functions.keys import surrogate_key
from tidebook.functions.logic import categorize, null_as_false
from tidebook.operators.joins import lookup
from tidebook.rules import Rules

GIT_CONNECTED = "git_integration_connected"
SPRINT_STARTED = "sprint_started"
MILESTONES = {
    "has_connected_git": GIT_CONNECTED,
    "has_started_sprint": SPRINT_STARTED,
    "has_used_ai": "ai_prioritization_used",
}
NO_EVENT_DEFAULTS = {
    "total_product_events": 0,
    "is_pql": False,
    **dict.fromkeys(MILESTONES, False),
}
USER_TOTAL_COLUMNS = (
    "total_users",
    "activated_users",
    "active_users_last_30d",
    "activation_rate",
)
USAGE_KEY = ("workspace_id", "feature_category", "usage_week")

# 2^14 sketch buckets give a standard error of about 0.8%.
SKETCH_BITS = 14


def _activity_window_start(df: DataFrame, time_column: str, rules: Rules) -> Column:
    """Return the window start relative to the data's latest timestamp, so a late load doesn't mark users inactive."""
    return df.agg(F.max(time_column)).scalar() - interval(
        timedelta(days=rules.activity_window_days)
    )


def with_activity_flags(users: DataFrame, rules: Rules) -> DataFrame:
    """Add `is_activated` and `is_active_last_30d`. The latter is null for a user who was never seen."""
    return users.withColumns(
        {
            "is_activated": F.isnotnull("activated_at"),
            "is_active_last_30d": F.col("last_seen_at")
            >= _activity_window_start(users, "last_seen_at", rules),
        }
    )


def count_users(flagged_users: DataFrame, key: str) -> DataFrame:
    """Count total, activated and recently active users per non-null `key`."""
    total = F.count("*")
    activated = F.count_if("is_activated")
    by_key = flagged_users.filter(F.isnotnull(key)).groupBy(key)
    return by_key.agg(
        total.alias("total_users"),
        activated.alias("activated_users"),
        F.count_if("is_active_last_30d").alias("active_users_last_30d"),
        (activated / total).alias("activation_rate"),
    )


def _aggregate_activity(events: DataFrame) -> DataFrame:
    activity = events.groupBy("workspace_id").agg(
        F.count("*").alias("total_product_events"),
        F.max("occurred_at").alias("last_activity_at"),
        *(
            F.bool_or(F.col("event_name").eqNullSafe(event)).alias(flag)
            for flag, event in MILESTONES.items()
        ),
    )
    return activity.selectExpr(
        "*", "has_connected_git AND has_started_sprint AS is_pql"
    )


def event_milestones(events: DataFrame) -> DataFrame:
    """Aggregate event counts (including duplicate deliveries) and milestone flags per workspace.

    A workspace that has connected Git and started a sprint is a product-qualified lead (PQL).
    """
    return _aggregate_activity(events.filter("workspace_id IS NOT NULL"))


def product_summary(
    flagged_users: DataFrame, events: DataFrame, rules: Rules
) -> DataFrame:
    """Summarize user counts, milestones and engagement for each workspace that has users.

    The latest event time, including events without a workspace, comes from the same aggregate as the milestones.
    Wrapping that aggregate in a struct opaque to the optimizer keeps both subplans identical, so events are scanned once.
    """
    activity = (
        _aggregate_activity(events)
        .select(F.greatest(F.struct("*"), F.struct("*")).alias("all"))
        .select("all.*")
    )
    is_engaged = null_as_false(
        F.col("last_activity_at")
        >= _activity_window_start(activity, "last_activity_at", rules)
    )
    return (
        count_users(flagged_users, "workspace_id")
        .join(activity, "workspace_id", "left")
        .fillna(NO_EVENT_DEFAULTS)
        .withColumn("is_low_engagement", ~is_engaged)
    )


def trial_progress(
    accounts: DataFrame, product_metrics: DataFrame, rules: Rules
) -> DataFrame:
    """Add workspace milestones and trial conversion and expiry flags to an account-level table."""
    milestones = product_metrics.drop(*USER_TOTAL_COLUMNS, "is_low_engagement")
    is_converted = F.isnotnull("converted_at")
    is_expired = ~is_converted & null_as_false(F.col("trial_ended_at") < rules.as_of)
    return (
        lookup(accounts, milestones, "workspace_id")
        .fillna(NO_EVENT_DEFAULTS)
        .withColumns(
            {"is_converted": is_converted, "is_trial_expired_no_convert": is_expired}
        )
    )


def product_activation(progress: DataFrame, stitched_users: DataFrame) -> DataFrame:
    """Add user counts to `trial_progress`. Counts are per account, so they include users matched by email domain."""
    return lookup(
        progress, count_users(stitched_users, "account_id"), "account_id"
    ).fillna(0, USER_TOTAL_COLUMNS)


def compute_usage_counters(
    events: DataFrame, rules: Rules, deduplicate: bool = True
) -> DataFrame:
    """Count distinct events per workspace, feature category and week, with a bitmask of active weekdays.

    The bitmask replaces a second distinct count, which would double the rows shuffled, and lets counters of disjoint
    event sets be merged later. Deduplication is the only shuffle of all events, so rows are kept narrow and the category
    is encoded as an integer. Partitioning by the aggregation key avoids a second shuffle for the counts and reduces
    skew by spreading a high-volume workspace across its weeks and categories.
    """
    usage_events = select_usage_days(events, rules).withColumn(
        "usage_week", period_start("day", "week")
    )
    return count_by_week(
        (
            usage_events.repartition(*USAGE_KEY).distinct()
            if deduplicate
            else usage_events
        ),
        rules,
    )


def select_usage_days(
    events: DataFrame, rules: Rules, *extra_columns: Column
) -> DataFrame:
    """Select `event_id`, `workspace_id`, integer-encoded `feature_category` and `day` for events with a workspace."""
    categories = rules.feature_categories
    category_index = categorize(
        F.col("event_name"),
        dict(enumerate(categories.values())),
        default=len(categories),
    )
    return events.filter("workspace_id IS NOT NULL").select(
        "event_id",
        "workspace_id",
        category_index.alias("feature_category"),
        F.to_date("occurred_at").alias("day"),
        *extra_columns,
    )


def count_by_week(usage_events: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate deduplicated `select_usage_days` rows into weekly usage counters.

    The input must have a `usage_week` column and can be a batch or streaming DataFrame.
    """
    counters = usage_events.groupBy(*USAGE_KEY).agg(
        F.count("*").alias("total_events"),
        F.expr("bit_or(shiftleft(1, weekday(day))) AS weekday_bits"),
    )
    category_names = F.lit([*rules.feature_categories, "General Usage"])
    return counters.withColumn(
        "feature_category", F.get(category_names, "feature_category")
    )


def with_active_days(counters: DataFrame) -> DataFrame:
    """Replace the weekday bitmask from `compute_usage_counters` with a count of active days."""
    return counters.select(
        *USAGE_KEY,
        "total_events",
        F.bit_count("weekday_bits").cast("bigint").alias("active_days"),
    )


def usage_id() -> Column:
    """Return the surrogate key for a `weekly_feature_usage` row."""
    return surrogate_key(*USAGE_KEY)


def weekly_feature_usage(
    events: DataFrame, segments: DataFrame, rules: Rules
) -> DataFrame:
    """Count events and active days per workspace, feature category and week, and join `workspace_segments`."""
    usage = lookup(
        with_active_days(compute_usage_counters(events, rules)),
        segments,
        "workspace_id",
    )
    return usage.select(usage_id().alias("usage_id"), "*")


def approximate_active_users(
    events: DataFrame, grains: tuple[str, ...] = ("day", "week", "month")
) -> DataFrame:
    """Estimate distinct users and workspaces per period.

    Events are read once into a HyperLogLog sketch per day; longer periods are unions of those sketches.
    """
    daily_sketches = events.groupBy(F.to_date("occurred_at").alias("day")).agg(
        F.count("*").alias("event_rows"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("active_users"),
        F.hll_sketch_agg("workspace_id", SKETCH_BITS).alias("active_workspaces"),
    )
    by_period = daily_sketches.select("*", explode_periods("day", grains)).groupBy(
        "grain", "period_start"
    )
    return by_period.agg(
        F.sum("event_rows").alias("event_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("active_users", "active_workspaces")
        ),
    )
