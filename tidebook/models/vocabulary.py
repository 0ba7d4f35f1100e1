"""Map free-text values to the controlled vocabularies that a target system accepts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.text import listed_value, overlapping_value


@dataclass(frozen=True)
class Vocabulary:
    """The allowed values for a raw column and the default for unmatched values."""

    table: str
    column: str
    allowed: tuple[str, ...]
    default: str
    match: Callable[[Column, Sequence[str]], Column] = listed_value

    def conform(self, value: Column) -> Column:
        """Map `value` to an allowed value, falling back to the default."""
        return F.coalesce(self.match(value, self.allowed), F.lit(self.default))


# The industry codes that the CRM accepts.
INDUSTRY_CODES = (
    "COMPUTER_SOFTWARE",
    "FINANCIAL_SERVICES",
    "HOSPITAL_HEALTH_CARE",
    "INFORMATION_TECHNOLOGY_AND_SERVICES",
    "INSURANCE",
    "LOGISTICS_AND_SUPPLY_CHAIN",
    "MANAGEMENT_CONSULTING",
    "MEDIA_PRODUCTION",
    "ONLINE_MEDIA",
    "RETAIL",
)
VOCABULARIES = (
    Vocabulary(
        "crm_companies",
        "industry",
        INDUSTRY_CODES,
        "COMPUTER_SOFTWARE",
        overlapping_value,
    ),
    Vocabulary(
        "crm_deals", "dealstage", ("closedwon", "closedlost"), "appointmentscheduled"
    ),
    Vocabulary(
        "support_tickets",
        "status",
        ("new", "open", "pending", "hold", "solved", "closed"),
        "new",
    ),
    Vocabulary(
        "support_tickets", "priority", ("low", "normal", "high", "urgent"), "normal"
    ),
)


def build_conformance_report(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """List each distinct raw value with its conformed value and row count, for review before an export."""
    value = F.col("raw_value")
    value_counts = raw.groupBy(F.col(vocabulary.column).alias("raw_value")).agg(
        F.count("*").alias("row_count")
    )
    return value_counts.select(
        F.lit(vocabulary.column).alias("field_name"),
        value,
        vocabulary.conform(value).alias("conformed_value"),
        vocabulary.match(value, vocabulary.allowed).isNull().alias("used_default"),
        "row_count",
    )
