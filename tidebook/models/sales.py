"""Deals and sales activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import days_between
from tidebook.functions.logic import first_match
from tidebook.functions.money import WEIGHTED_MONEY, money_sum
from tidebook.models.identity import filter_primary_rows
from tidebook.operators.joins import lookup
from tidebook.rules import Rules

# CRM deal stages in pipeline order, and CRM engagement types.
DEAL_STAGES = (
    "appointmentscheduled",
    "qualifiedtobuy",
    "presentationscheduled",
    "decisionmakerboughtin",
    "contractsent",
    "closedwon",
    "closedlost",
)
WON, LOST = DEAL_STAGES[-2:]
ENGAGEMENT_TYPES = ("CALL", "EMAIL", "MEETING")

# Age bucket labels for open deals, keyed by inclusive upper bound in days.
AGE_BUCKETS = {30: "0-30 days", 60: "31-60 days", 90: "61-90 days"}
OLDEST_BUCKET = "90+ days (Stale)"

# Rollup counts and sums, which default to 0 for a company with no matching rows.
DEAL_TOTAL_COLUMNS = (
    "total_deals",
    "open_deals_count",
    "won_deals_count",
    "lost_deals_count",
    "stale_deals_count",
    "lifetime_revenue",
    "weighted_open_value",
)
ENGAGEMENT_TOTAL_COLUMNS = (
    "total_activities",
    "call_count",
    "email_count",
    "meeting_count",
)


def enrich_deals(deals: DataFrame, rules: Rules) -> DataFrame:
    """Add weighted amount, outcome flags, cycle time and age to each deal. A null stage produces null outcome flags."""
    stage = F.col("deal_stage")
    is_open = ~stage.isin(WON, LOST)
    age = days_between("created_at", F.lit(rules.today))
    weighted_amount = F.expr("deal_amount * win_probability") / rules.probability_scale
    age_bucket = first_match(
        (~is_open, "Closed"),
        *((age <= max_days, label) for max_days, label in AGE_BUCKETS.items()),
        default=OLDEST_BUCKET,
    )
    return (
        deals.fillna(0, ["amount", "probability"])
        .withColumnsRenamed({"amount": "deal_amount", "probability": "win_probability"})
        .withColumns(
            {
                "weighted_amount": weighted_amount.cast(WEIGHTED_MONEY),
                "is_won": stage == WON,
                "is_lost": stage == LOST,
                "is_open": is_open,
                "days_to_close": F.when(
                    F.expr("closed_at > created_at"),
                    days_between("created_at", "closed_at"),
                ),
                "days_open": F.when(is_open, age),
                "is_stale": is_open & (age > rules.stale_deal_days),
                "deal_age_bucket": age_bucket,
            }
        )
    )


def deal_rollup(enriched_deals: DataFrame) -> DataFrame:
    """Aggregate enriched deals per company."""
    is_won = F.col("is_won")
    by_company = enriched_deals.filter("company_id IS NOT NULL").groupBy("company_id")
    return by_company.agg(
        F.count("*").alias("total_deals"),
        *(
            F.count_if(f"is_{status}").alias(f"{status}_deals_count")
            for status in ("open", "won", "lost", "stale")
        ),
        money_sum(F.when(is_won, F.col("deal_amount"))).alias("lifetime_revenue"),
        F.max(F.when(is_won, F.col("closed_at"))).alias("last_won_at"),
        F.avg(F.when(is_won, F.col("days_to_close"))).alias("avg_days_to_close_won"),
        money_sum(
            F.when(F.col("is_open"), F.col("weighted_amount")), WEIGHTED_MONEY
        ).alias("weighted_open_value"),
    )


def engagement_rollup(engagements: DataFrame) -> DataFrame:
    """Count calls, emails and meetings per company."""
    by_company = engagements.filter("company_id IS NOT NULL").groupBy("company_id")
    return by_company.agg(
        F.count("*").alias("total_activities"),
        *(
            F.count_if(F.col("engagement_type") == kind).alias(f"{kind.lower()}_count")
            for kind in ENGAGEMENT_TYPES
        ),
        F.max("created_at").alias("last_engagement_at"),
    )


def crm_summary(deal_totals: DataFrame, engagement_totals: DataFrame) -> DataFrame:
    """Full outer join the deal and engagement rollups on company, filling missing totals with 0."""
    return deal_totals.join(engagement_totals, "company_id", "full").fillna(
        0, [*DEAL_TOTAL_COLUMNS, *ENGAGEMENT_TOTAL_COLUMNS]
    )


def with_deal_accounts(
    enriched_deals: DataFrame, accounts: DataFrame, *account_columns: str
) -> DataFrame:
    """Add `account_columns` to each deal from its company's primary row in an account-level table."""
    return lookup(
        enriched_deals,
        filter_primary_rows(accounts).selectExpr("company_id", *account_columns),
        "company_id",
    )


def deal_facts(enriched_deals: DataFrame, account_health: DataFrame) -> DataFrame:
    """Enrich deals with account segment, revenue and health, plus the overall average days to win as a benchmark."""
    avg_days_to_win = (
        enriched_deals.filter("is_won").agg(F.avg("days_to_close")).scalar()
    )
    with_accounts = with_deal_accounts(
        enriched_deals,
        account_health,
        "account_id",
        "workspace_name",
        "company_name",
        "domain",
        "account_segment",
        "mrr AS account_current_mrr",
        "health_status AS account_health_status",
    )
    return with_accounts.withColumn("avg_won_days_to_close", avg_days_to_win)


def sales_activities(engagements: DataFrame, known_companies: DataFrame) -> DataFrame:
    """Return engagements that have a company id, left joined to their account in `company_accounts`."""
    return lookup(
        engagements.filter("company_id IS NOT NULL"), known_companies, "company_id"
    ).selectExpr(
        "engagement_id AS activity_id",
        "company_id",
        "account_id",
        "company_name",
        "owner_id",
        "engagement_type AS activity_type",
        "created_at AS activity_at",
        "to_date(created_at) AS activity_date",
    )
