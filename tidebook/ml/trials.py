"""Trial conversion prediction based on seat limit and first-week product usage."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import interval
from tidebook.ml.scorecard import Scorecard, evaluate_predictions
from tidebook.models.product import SPRINT_STARTED
from tidebook.operators.joins import lookup
from tidebook.plans.warehouse import Warehouse
from tidebook.rules import Rules
from tidebook.sources.scratch import materialize
from tidebook.sources.store import Store

OBSERVATION_WINDOW = timedelta(days=7)
NON_FEATURE_COLUMNS = ("workspace_id", "trial_started_at", "converted")


def build_trial_examples(
    workspaces: DataFrame, events: DataFrame, rules: Rules
) -> DataFrame:
    """Build one example per trial, with features from its seat limit and deduplicated first-week events."""
    trials = workspaces.filter("trial_started_at IS NOT NULL")
    started_at = F.col("trial_started_at")
    occurred_at = F.col("occurred_at")
    first_week_events = lookup(
        events.select("event_id", "workspace_id", "event_name", "occurred_at"),
        trials.select("workspace_id", "trial_started_at"),
        "workspace_id",
        "inner",
        where=(occurred_at >= started_at)
        & (occurred_at < started_at + interval(OBSERVATION_WINDOW)),
    ).distinct()

    key_events = sorted(
        {name for names in rules.feature_categories.values() for name in names}
        | {SPRINT_STARTED}
    )
    day_bit = F.expr("shiftleft(1, timestampdiff(DAY, trial_started_at, occurred_at))")
    usage_features = first_week_events.groupBy("workspace_id").agg(
        F.log1p(F.count("*")).alias("log_events"),
        F.bit_count(F.bit_or(day_bit)).alias("active_days"),
        *(
            F.max(F.col("event_name").eqNullSafe(name).cast("int")).alias(
                f"used_{name}"
            )
            for name in key_events
        ),
    )
    labelled_trials = trials.selectExpr(
        "workspace_id",
        "trial_started_at",
        "converted_at IS NOT NULL AS converted",
        "log1p(greatest(seat_limit, 0)) AS log_seat_limit",
    )
    return labelled_trials.join(usage_features, "workspace_id", "left").fillna(0)


def score_trials(
    warehouse: Warehouse, store: Store, scored_from: datetime, mature_before: datetime
) -> DataFrame:
    """Score trials started at or after `scored_from`, training on earlier trials.

    Writes the `model`, `scores` and `quality` tables and returns the scores. The model is evaluated on scored trials
    started before `mature_before`, which have had time to convert.
    """
    examples = materialize(
        build_trial_examples(warehouse.workspaces, warehouse.events, warehouse.rules)
    )
    started_at = F.col("trial_started_at")
    feature_cols = [
        name for name in examples.columns if name not in NON_FEATURE_COLUMNS
    ]
    model = Scorecard.fit(
        examples.filter(started_at < scored_from), feature_cols, "converted"
    )
    model.save(store.table("model"))
    predictions = examples.filter(started_at >= scored_from).select(
        "workspace_id",
        "converted",
        (started_at < mature_before).alias("is_mature"),
        model.probability().alias("conversion_probability"),
    )
    scores = store.save("scores", predictions)
    store.save(
        "quality",
        evaluate_predictions(
            model, scores.filter("is_mature"), "conversion_probability", "converted"
        ),
    )
    return scores
