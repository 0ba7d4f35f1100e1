"""Version history of subscriptions, deals and companies, and the stage and plan metrics derived from it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.dates import days_between
from tidebook.functions.logic import null_as_false
from tidebook.functions.text import convert_text
from tidebook.models.sales import DEAL_STAGES, LOST, WON
from tidebook.models.staging import TRUTHY_STRINGS
from tidebook.operators.joins import lookup
from tidebook.operators.versions import get_transitions, join_version_as_of
from tidebook.rules import Rules
from tidebook.sources.pages import ARRIVAL_ORDER, latest_arrival, parse_typed_items
from tidebook.sources.raw import get_id_column


@dataclass(frozen=True)
class Entity:
    """A record type whose version history is tracked.

    `tracked` maps each versioned column to its source field and data type. Full snapshots come either from
    the landed pages of a connector's resource or from a raw table.
    """

    name: str
    tracked: Mapping[str, tuple[str, str]]
    watched: tuple[str, ...]
    connector: str
    resource: str
    raw_table: str

    @property
    def key(self) -> str:
        """Name of the entity's id column in the history table."""
        return f"{self.name}_id"

    def landed_snapshots(self, pages: DataFrame) -> DataFrame:
        """Return one snapshot per run with a valid page of unarchived objects, for `build_history_from_snapshots`."""
        fields_ddl = ", ".join(f"{field}: string" for field, _ in self.tracked.values())
        if self.connector == "crm":
            # Only the CRM archives objects, and it nests their fields under `properties`.
            active_pages = pages.filter("NOT archived")
            item_schema = f"id: string, properties: struct<{fields_ddl}>"
            items = parse_typed_items(
                active_pages, self.connector, self.resource, item_schema
            ).select("*", "properties.*")
        else:
            items = parse_typed_items(
                pages, self.connector, self.resource, f"id: string, {fields_ddl}"
            )
        columns = (
            convert_text(F.col(field), data_type).alias(name)
            for name, (field, data_type) in self.tracked.items()
        )
        latest = latest_arrival(
            items.select("id", *columns, *ARRIVAL_ORDER), ["id", "run_at"]
        )
        return latest.selectExpr(
            f"id AS {self.key}", "run_at AS taken_at", *self.tracked
        )

    def raw_snapshot(self, raw: DataFrame) -> DataFrame:
        """Return a snapshot of the key and tracked columns from the entity's raw table."""
        columns = (
            (
                F.lower(field).isin(*TRUTHY_STRINGS)
                if data_type == "boolean"
                else F.col(field).cast(data_type)
            ).alias(name)
            for name, (field, data_type) in self.tracked.items()
        )
        return raw.select(
            F.col(get_id_column(self.raw_table)).alias(self.key), *columns
        )


SUBSCRIPTION = Entity(
    "subscription",
    tracked={
        "status": ("status", "string"),
        "plan_id": ("plan_id", "string"),
        "unit_amount": ("unit_amount", "bigint"),
        "quantity": ("quantity", "int"),
        "cancel_at_period_end": ("cancel_at_period_end", "boolean"),
    },
    watched=("plan_id", "status"),
    connector="billing",
    resource="Subscription",
    raw_table="billing_subscriptions",
)
DEAL = Entity(
    "deal",
    tracked={
        "dealstage": ("dealstage", "string"),
        "amount": ("amount", "decimal(18,2)"),
        "closedate": ("closedate", "timestamp"),
        "probability": ("hs_deal_stage_probability", "decimal(5,2)"),
    },
    watched=("dealstage",),
    connector="crm",
    resource="deals",
    raw_table="crm_deals",
)
COMPANY = Entity(
    "company",
    tracked={
        "lifecyclestage": ("lifecyclestage", "string"),
        "hs_lead_status": ("hs_lead_status", "string"),
    },
    watched=("lifecyclestage",),
    connector="crm",
    resource="companies",
    raw_table="crm_companies",
)
ENTITIES = (SUBSCRIPTION, DEAL, COMPANY)

# Lead lifecycle stages keyed by short name, and the stage pairs for which conversion time is measured.
LEAD_STAGES = {
    "lead": "lead",
    "mql": "marketingqualifiedlead",
    "sql": "salesqualifiedlead",
    "customer": "customer",
}
LEAD_STEPS = (
    ("lead", "mql"),
    ("mql", "sql"),
    ("sql", "customer"),
    ("lead", "customer"),
)


def time_in_stage(
    history: DataFrame, entity: Entity, stage_column: str, rules: Rules
) -> DataFrame:
    """Compute each version's duration in days (up to the run date if current) and the object's total in that stage."""
    duration_days = days_between(
        "valid_from", F.coalesce(F.to_date("valid_to"), F.lit(rules.today))
    )
    return history.select(
        F.lit(entity.name).alias("entity"),
        F.col(entity.key).alias("object_id"),
        "valid_from",
        F.col(stage_column).alias("stage"),
        duration_days.alias("days_in_version"),
        F.isnull("valid_to").alias("is_current"),
        F.sum(duration_days)
        .over(Window.partitionBy(entity.key, stage_column))
        .alias("total_days_in_stage"),
    )


def find_watched_transitions(history: DataFrame, entity: Entity) -> DataFrame:
    """Return changes to watched columns, flagging deal regressions: moves to an earlier stage or from won to lost."""
    from_value = F.col("from_value")
    to_value = F.col("to_value")
    stages = F.lit(list(DEAL_STAGES))
    is_backward = F.array_position(stages, to_value).between(
        1, F.array_position(stages, from_value)
    )
    is_regression = (F.col("field_name") == "dealstage") & null_as_false(
        is_backward | ((from_value == WON) & (to_value == LOST))
    )
    return get_transitions(history, entity.key, entity.watched).withColumn(
        "is_regression", is_regression
    )


def invoices_with_subscription_version(
    invoices: DataFrame, subscription_history: DataFrame
) -> DataFrame:
    """Join each invoice to its subscription's version as of the invoice's creation time."""
    invoice_keys = invoices.select("invoice_id", "subscription_id", "created_at")
    return join_version_as_of(
        invoice_keys, subscription_history, "subscription_id", "created_at"
    ).selectExpr(
        *invoice_keys.columns,
        "valid_from",
        "status AS subscription_status",
        "plan_id",
        "quantity",
        "if(valid_from IS NULL, NULL, valid_to IS NULL) AS is_current_version",
    )


def summarize_forecast_revisions(deal_history: DataFrame) -> DataFrame:
    """Compute the revision count and net change of each deal's amount and close date, from first to last version."""
    version_window = Window.partitionBy("deal_id").orderBy("valid_from")

    def is_revised(name: str) -> Column:
        return (F.row_number().over(version_window) > 1) & ~F.equal_null(
            name, F.lag(name).over(version_window)
        )

    def build_revision_aggs(name: str) -> list[Column]:
        return [
            F.min_by(name, "valid_from").alias(f"first_{name}"),
            F.max_by(name, "valid_from").alias(f"last_{name}"),
            F.count_if(f"is_{name}_revised").alias(f"{name}_revisions"),
        ]

    flagged_history = deal_history.withColumns(
        {f"is_{name}_revised": is_revised(name) for name in ("amount", "closedate")}
    )
    deals = flagged_history.groupBy("deal_id").agg(
        F.max_by("dealstage", "valid_from").alias("last_stage"),
        *build_revision_aggs("amount"),
        *build_revision_aggs("closedate"),
    )
    return deals.select(
        "deal_id",
        "last_stage",
        "first_amount",
        "last_amount",
        F.expr("last_amount - first_amount AS amount_change"),
        "amount_revisions",
        "first_closedate",
        "last_closedate",
        days_between("first_closedate", "last_closedate").alias("slip_days"),
        "closedate_revisions",
    )


def compute_conversion_times(
    company_history: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each company's first recorded time in each lead stage, days between stages and first-touch attribution.

    Skipped stages and backward transitions produce nulls.
    """
    stage_entry_times = (
        F.min(F.when(F.col("lifecyclestage") == stage, F.col("valid_from"))).alias(
            f"{name}_at"
        )
        for name, stage in LEAD_STAGES.items()
    )
    step_durations = (
        F.when(
            F.expr(f"{end}_at >= {start}_at"), days_between(f"{start}_at", f"{end}_at")
        ).alias(f"days_{start}_to_{end}")
        for start, end in LEAD_STEPS
    )
    first_touches = companies.select("company_id", "utm_source", "utm_campaign")
    company_stages = lookup(
        company_history.groupBy("company_id").agg(*stage_entry_times),
        first_touches,
        "company_id",
    )
    return company_stages.select(
        *first_touches.columns, *(f"{name}_at" for name in LEAD_STAGES), *step_durations
    )


def compute_churn_warnings(subscription_history: DataFrame) -> DataFrame:
    """Compute when each subscription was first past due or flagged to cancel, and the days of notice before churn.

    A signal counts as a warning only if it was recorded before the cancellation. A subscription that no longer appears
    in the extracts has a null `current_status` and a false `is_warning_now`.
    """
    status = F.col("status")
    has_cancel_flag = F.col("cancel_at_period_end")
    is_current = F.isnull("valid_to")
    signals = {
        "past_due_at": status == "past_due",
        "cancel_flag_at": has_cancel_flag,
        "canceled_at": status == "canceled",
    }
    is_warning = (status == "past_due") | (
        has_cancel_flag & ~status.eqNullSafe("canceled")
    )
    signal_summary = subscription_history.groupBy("subscription_id").agg(
        *(
            F.min(F.when(signal, F.col("valid_from"))).alias(name)
            for name, signal in signals.items()
        ),
        F.max(F.when(is_current, status)).alias("current_status"),
        F.bool_or(null_as_false(is_current & is_warning)).alias("is_warning_now"),
    )
    first_signal_at = F.least("past_due_at", "cancel_flag_at")
    warned_at = F.when(
        ~null_as_false(first_signal_at >= F.col("canceled_at")), first_signal_at
    )
    return signal_summary.select(
        "subscription_id",
        *signals,
        warned_at.alias("warned_at"),
        days_between(warned_at, "canceled_at").alias("notice_days"),
        "current_status",
        "is_warning_now",
    )
