"""Migrate to a new CRM and help desk: create each record in the target system, then remap tables to the new ids."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.logic import first_match
from tidebook.jobs.writeback import (
    OUTCOMES_TABLE,
    REQUESTS_PER_BATCH,
    iter_request_batches,
)
from tidebook.operators.joins import remap_ids
from tidebook.operators.merge import anti_join
from tidebook.operators.rows import union_all
from tidebook.plans.warehouse import Warehouse
from tidebook.session import map_concurrently
from tidebook.sources.raw import get_id_column
from tidebook.sources.store import Store
from tidebook.writeback import creation
from tidebook.writeback.delivery import DeliveryPolicy, Sender, deliver_requests
from tidebook.writeback.requests import REQUEST_KEY

CREATED, ALREADY_EXISTS = 201, 409
REPORT_TABLE = "migration-report"


@dataclass(frozen=True)
class RecordKind:
    """A record type to migrate: its raw `table`, staging `model` (one row per record) and optional `create` spec."""

    name: str
    table: str
    model: str
    company_reference: str | None = None
    create: Callable[[], creation.CreateRequestSpec] | None = None


COMPANY = RecordKind("company", "crm_companies", "companies", None, creation.company)
KINDS = (
    COMPANY,
    RecordKind(
        "contact", "crm_contacts", "contacts", "associated_company_id", creation.contact
    ),
    RecordKind("deal", "crm_deals", "deals", "associated_company_id", creation.deal),
    RecordKind("ticket", "support_tickets", "tickets", None, creation.ticket),
    RecordKind("workspace", "app_workspaces", "workspaces", "hubspot_company_id"),
    RecordKind(
        "subscription",
        "billing_subscriptions",
        "subscriptions",
        "metadata__hubspot_company_id",
    ),
)


def migrate(
    warehouse: Warehouse,
    store: Store,
    send: Sender,
    pause_seconds: float = 0,
    senders: int | None = None,
    requests_per_batch: int = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Create companies, then contacts, deals and tickets; write the six tables with remapped ids; return a report.

    A 201 response with a `record_id` marks a record as 'created'. A 409 with a `record_id` marks a contact as
    'existing', and the contact takes that id. Any other response marks the record as 'failed'; it keeps its old id
    and the job continues. Company foreign keys are remapped only for companies that were created.

    Each of the `senders` waits `pause_seconds` between requests. Requests are not retried, and a restarted job sends
    only the records without a stored outcome. A Spark task retry does resend its requests, so the sender should pass
    `kind` and `object_id` as an idempotency key.
    """
    outcomes_table = store.table(OUTCOMES_TABLE)
    policy = DeliveryPolicy(senders=senders, pause_seconds=pause_seconds)

    def get_id_mapping(kind: RecordKind) -> DataFrame:
        return _classify_responses(outcomes_table.read(), kind).select(
            "old_id", "new_id"
        )

    def get_records(kind: RecordKind) -> DataFrame:
        df = warehouse.model(kind.model).withColumnRenamed(f"{kind.name}_id", "old_id")
        if kind.company_reference:
            return remap_ids(
                df, "company_id", get_id_mapping(COMPANY)
            ).withColumnRenamed("was_remapped", "is_relinked")
        return df.selectExpr("*", "string(NULL) AS company_id", "false AS is_relinked")

    def write_remapped_table(kind: RecordKind) -> None:
        df = warehouse.raw(kind.table)
        if kind.create:
            df = remap_ids(df, get_id_column(kind.table), get_id_mapping(kind))
        if kind.company_reference:
            df = remap_ids(df, kind.company_reference, get_id_mapping(COMPANY))
        store.table(kind.table).replace(df.drop("was_remapped"))

    for stage in (
        [COMPANY],
        [kind for kind in KINDS if kind.create and kind is not COMPANY],
    ):
        requests_df = union_all(
            kind.create().requests(get_records(kind), kind.name) for kind in stage
        )
        pending_df = (
            anti_join(requests_df, outcomes_table.read(), REQUEST_KEY)
            if outcomes_table.exists
            else requests_df
        )
        for batch_df in iter_request_batches(pending_df, store, requests_per_batch):
            outcomes_table.append(
                deliver_requests(batch_df, send, policy).drop("outcome")
            )
    map_concurrently(store.spark, write_remapped_table, KINDS)
    return store.save(
        REPORT_TABLE,
        union_all(
            _build_report(get_records(kind), outcomes_table.read(), kind)
            for kind in KINDS
        ),
    )


def _classify_responses(responses_df: DataFrame, kind: RecordKind) -> DataFrame:
    status = F.when(F.isnotnull("record_id"), F.col("last_status"))
    is_existing_contact = (status == ALREADY_EXISTS) & (F.col("kind") == "contact")
    outcome = first_match(
        (status == CREATED, "created"),
        (is_existing_contact, "existing"),
        default="failed",
    )
    classified_df = responses_df.filter(F.col("kind") == kind.name).withColumn(
        "outcome", outcome
    )
    return classified_df.selectExpr(
        "object_id AS old_id",
        "outcome",
        "if(outcome = 'failed', NULL, record_id) AS new_id",
    )


def _build_report(
    records_df: DataFrame, responses_df: DataFrame, kind: RecordKind
) -> DataFrame:
    return records_df.join(
        _classify_responses(responses_df, kind), "old_id", "left"
    ).select(
        F.lit(kind.name).alias("kind"),
        "old_id",
        "outcome",
        F.coalesce("new_id", "old_id").alias("record_id"),
        (kind.create().label if kind.create else F.lit(None))
        .cast("string")
        .alias("sent_label"),
        "company_id",
        "is_relinked",
    )
