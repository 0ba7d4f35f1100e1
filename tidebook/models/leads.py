"""Lead prioritization: rank unconverted accounts for sales outreach by product usage intent and customer fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import days_between
from tidebook.functions.logic import first_match, translate
from tidebook.rules import Rules

# Go-to-market priorities, most urgent first, and the priority for each combination of intent tier and fit tier.
PRIORITIES = (
    "MUST WIN",
    "ACTIVE",
    "NOTIFY",
    "HIGH POTENTIAL",
    "NURTURE",
    "MONITOR",
    "INCUBATE",
)
PRIORITY_MATRIX = {
    "HOT": {"High Fit": "MUST WIN", "Medium Fit": "ACTIVE", "Low Fit": "NOTIFY"},
    "WARM": {
        "High Fit": "HIGH POTENTIAL",
        "Medium Fit": "NURTURE",
        "Low Fit": "MONITOR",
    },
    "COLD": {"High Fit": "INCUBATE", "Medium Fit": "INCUBATE", "Low Fit": "MONITOR"},
}


def pql_intent(activation: DataFrame, rules: Rules) -> DataFrame:
    """Classify the unconverted rows of `trial_progress` as HOT, WARM or COLD by event count and milestones."""
    event_count = F.col("total_product_events")
    has_git = F.col("has_connected_git")
    has_sprint = F.col("has_started_sprint")
    days_left = days_between(F.lit(rules.today), "trial_ended_at")
    return activation.filter("NOT is_converted").withColumns(
        {
            "intent_tier": first_match(
                (has_git & (event_count >= rules.hot_intent_events), "HOT"),
                (has_sprint & (event_count >= rules.warm_intent_events), "WARM"),
                default="COLD",
            ),
            "activation_milestone": first_match(
                (has_git, "Activated (Git Connected)"),
                (has_sprint, "Started (Sprint Started)"),
                default="Signed Up",
            ),
            "days_until_trial_expires": F.when(days_left < 0, 0).otherwise(days_left),
        }
    )


def pql_signals(intent: DataFrame) -> DataFrame:
    """Add a priority, its rank and a recommended action to rows that have an `intent_tier` and an `icp_tier`."""
    priority_map = {
        f"{tier}/{fit}": priority
        for tier, row in PRIORITY_MATRIX.items()
        for fit, priority in row.items()
    }
    priority = F.col("gtm_priority")
    action = first_match(
        (priority == "MUST WIN", "Immediate Executive Outreach"),
        (F.col("intent_tier") == "HOT", "Sales Qualification Call"),
        (
            F.expr("is_trial_expired_no_convert AND icp_tier != 'Low Fit'"),
            "High-Priority CS Recovery",
        ),
        (priority == "HIGH POTENTIAL", "Personalized Demo Invite"),
        default="Automated Nurture Sequence",
    )
    prioritized = intent.withColumn(
        "gtm_priority",
        translate(F.concat_ws("/", "intent_tier", "icp_tier"), priority_map),
    )
    rank = F.array_position(F.lit(list(PRIORITIES)), priority).cast("int")
    return prioritized.withColumns(
        {"gtm_priority_rank": rank, "recommended_action": action}
    )
