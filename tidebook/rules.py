"""Configurable business rules, and the as-of timestamp used in place of the system clock."""

from __future__ import annotations

import calendar
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

# Public email providers: these domains can't be used to identify a user's company.
PUBLIC_MAIL_DOMAINS = (
    "gmail.com",
    "yahoo.com",
    "hotmail.com",
    "outlook.com",
    "icloud.com",
    "me.com",
    "aol.com",
    "protonmail.com",
)

# Points towards the ideal customer profile (ICP) score, by industry and by revenue segment.
INDUSTRY_POINTS = {
    "SaaS": 40,
    "Technology": 40,
    "Fintech": 40,
    "Software": 40,
    "Ecommerce": 20,
    "Healthcare": 20,
    "Consulting": 20,
}
SEGMENT_POINTS = {"Enterprise": 40, "Mid-Market": 20}

# Event names per feature category; every other event is general usage.
FEATURE_CATEGORIES = {
    "Core Features": ("project_created", "task_completed"),
    "Advanced Features": (
        "git_integration_connected",
        "api_key_generated",
        "ai_prioritization_used",
    ),
    "Admin Features": ("user_invited", "role_changed"),
}


def company_holidays(first_year: int = 2020, last_year: int = 2026) -> dict[date, str]:
    """Return the four company holidays for each year. Thanksgiving is the fourth Thursday of November."""
    holidays = {}
    for year in range(first_year, last_year + 1):
        earliest_date = date(year, 11, 22)
        thanksgiving = earliest_date + timedelta(
            days=(calendar.THURSDAY - earliest_date.weekday()) % 7
        )
        holidays[date(year, 1, 1)] = "New Year's Day"
        holidays[date(year, 7, 4)] = "Independence Day"
        holidays[thanksgiving] = "Thanksgiving"
        holidays[date(year, 12, 25)] = "Christmas"
    return holidays


@dataclass(frozen=True)
class Rules:
    """Run parameters. Models use `as_of` instead of the system clock, so any date can be backfilled."""

    as_of: datetime

    # Lookups; `tidebook.sources.lookups` reads them from CSV files.
    generic_domains: tuple[str, ...] = PUBLIC_MAIL_DOMAINS
    industry_points: Mapping[str, int] = field(default_factory=INDUSTRY_POINTS.copy)
    segment_points: Mapping[str, int] = field(default_factory=SEGMENT_POINTS.copy)
    holidays: Mapping[date, str] = field(default_factory=company_holidays)

    # Identity resolution: whether to trim emails when matching users, contacts and tickets.
    trim_emails: bool = False

    # Billing
    payment_failing_statuses: tuple[str, ...] = ("past_due",)
    unbilled_statuses: tuple[str, ...] = ("canceled",)
    upsell_utilization: float = 0.9
    downsell_utilization: float = 0.3
    trial_warning_days: int = 3

    # Sales: deal probabilities are divided by `probability_scale`; use 1 to read them as fractions.
    probability_scale: int = 100
    stale_deal_days: int = 90

    # Product usage
    feature_categories: Mapping[str, tuple[str, ...]] = field(
        default_factory=FEATURE_CATEGORIES.copy
    )
    activity_window_days: int = 30
    hot_intent_events: int = 50
    warm_intent_events: int = 10

    # Scoring and health
    enterprise_arr: int = 50_000
    mid_market_arr: int = 10_000
    unlisted_points: int = 5
    high_fit_score: int = 70
    medium_fit_score: int = 30
    tolerated_open_tickets: int = 5

    # Finance: the waterfall starts on 1 January, `waterfall_years` before the run. Retention measures churn against
    # the revenue of retained accounts only, unless `churned_in_opening_mrr` also includes churned accounts.
    waterfall_years: int = 2
    churned_in_opening_mrr: bool = False
    churn_lookback_months: int = 3

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")

    @property
    def today(self) -> date:
        """The UTC date of the run."""
        return self.as_of.astimezone(UTC).date()

    @property
    def this_month(self) -> date:
        """The first day of the run's month."""
        return self.today.replace(day=1)
