"""Support ticket volume and resolution times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.dates import hour_boundaries_between, period_start
from tidebook.functions.text import normalize_email
from tidebook.operators.joins import lookup
from tidebook.rules import Rules

OPEN_STATUSES = ("new", "open", "pending")
HIGH_PRIORITIES = ("urgent", "high")
TICKET_TOTAL_COLUMNS = ("total_tickets", "open_tickets", "high_priority_tickets")

PERCENTILES = (50, 90, 99)
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def resolution_hours() -> Column:
    """Return a ticket's resolution time as hour boundaries crossed; null unless it was solved after it was created."""
    created_at = F.col("created_at")
    solved_at = F.col("solved_at")
    return F.when(
        solved_at > created_at, hour_boundaries_between(created_at, solved_at)
    )


def support_summary(
    tickets: DataFrame, stitched_users: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate tickets per account by requester email. A ticket counts toward every account with a matching user.

    Tickets are pre-aggregated per email to avoid a many-to-many join, so the cost for each address is the sum of its
    ticket and account counts rather than their product.
    """
    hours = resolution_hours()
    per_email = tickets.groupBy(
        normalize_email("requester_email", rules.trim_emails).alias("normalized_email")
    ).agg(
        F.count("*").alias("total_tickets"),
        F.count_if(F.col("ticket_status").isin(*OPEN_STATUSES)).alias("open_tickets"),
        F.count_if(F.col("priority").isin(*HIGH_PRIORITIES)).alias(
            "high_priority_tickets"
        ),
        F.sum(hours).alias("hours"),
        F.count(hours).alias("resolved"),
        F.max("created_at").alias("last_ticket_at"),
    )
    account_emails = stitched_users.filter("account_id IS NOT NULL").select(
        "normalized_email", "account_id"
    )
    by_account = (
        lookup(account_emails, per_email, "normalized_email", "inner")
        .distinct()
        .groupBy("account_id")
    )
    return by_account.agg(
        *(F.sum(name).alias(name) for name in TICKET_TOTAL_COLUMNS),
        F.try_divide(F.sum("hours"), F.sum("resolved")).alias("avg_resolution_hours"),
        F.max("last_ticket_at").alias("last_ticket_at"),
    )


def resolution_time_quantiles(tickets: DataFrame) -> DataFrame:
    """Estimate median and tail resolution hours per priority and creation quarter using mergeable quantile sketches."""
    solved_tickets = tickets.withColumn("hours", resolution_hours()).filter(
        "hours IS NOT NULL"
    )
    quantiles = F.percentile_approx(
        "hours", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return solved_tickets.groupBy(
        "priority", period_start("created_at", "quarter").alias("quarter_start")
    ).agg(
        F.count("*").alias("solved_tickets"),
        F.max("hours").alias("max_hours"),
        *(
            quantiles[index].alias(f"p{percentile}_hours")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )
