"""Convert feeds to CRM requests and detect which have not been sent yet. Every request is idempotent."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.money import money_text
from tidebook.operators.rows import create_literal_df, union_all
from tidebook.plans.warehouse import Warehouse
from tidebook.sources.store import State, Table
from tidebook.writeback import feeds

REQUEST_KINDS = ("company", "contact", "link")
# Expensive models that are read by more than one feed.
SHARED_INPUTS = ("product_summary", "user_identity")
REQUEST_KEY = ("kind", "object_id")
REQUEST_COLUMNS = (*REQUEST_KEY, "method", "path", "body")
# The CRM's type id for contact-to-company associations.
CONTACT_TO_COMPANY_TYPE_ID = "0-1"


def _cast_to_strings(*columns: str) -> list[Column]:
    return [F.expr(f"coalesce(string({name}), '') AS {name}") for name in columns]


def _build_request_columns(
    kind: str, id_column: str, method: str, path: Column, body: Column, urgency: Column
) -> list[Column]:
    values = (
        F.lit(kind),
        F.col(id_column),
        F.lit(method),
        path,
        body.cast("string"),
        urgency.cast("double"),
    )
    return [
        value.alias(name)
        for name, value in zip((*REQUEST_COLUMNS, "urgency"), values, strict=True)
    ]


def _build_properties_json(*columns: Column) -> Column:
    return F.to_json(
        F.struct(F.struct(*columns).alias("properties")), {"ignoreNullFields": "false"}
    )


def build_company_requests(feed_df: DataFrame) -> DataFrame:
    """Build one PATCH request per company, prioritizing those with higher MRR."""
    body = _build_properties_json(
        F.col("workspace_name").alias("name"),
        F.col("domain"),
        *(money_text(F.col(column)).alias(column) for column in ("mrr", "arr")),
        *_cast_to_strings(
            "account_segment", "health_status", "health_reason", "subscription_status"
        ),
        *_cast_to_strings("is_ready_for_upsell", "is_churning_soon"),
    )
    path = F.concat(F.lit("/companies/"), "company_id")
    return feed_df.select(
        _build_request_columns(
            "company", "company_id", "PATCH", path, body, F.col("mrr")
        )
    )


def build_contact_requests(feed_df: DataFrame) -> DataFrame:
    """Build one PATCH request per contact, prioritized by its lead's `gtm_priority_rank`."""
    body = _build_properties_json(
        *_cast_to_strings(
            "intent_tier",
            "recommended_action",
            "gtm_priority",
            "icp_tier",
            "gtm_priority_rank",
        )
    )
    path = F.concat(F.lit("/contacts/"), "contact_id")
    return feed_df.select(
        _build_request_columns(
            "contact", "contact_id", "PATCH", path, body, -F.col("gtm_priority_rank")
        )
    )


def build_link_requests(feed_df: DataFrame) -> DataFrame:
    """Build one PUT request, with no body, per missing contact-to-company association."""
    path = F.format_string(
        f"/contacts/%s/associations/companies/%s/{CONTACT_TO_COMPANY_TYPE_ID}",
        "contact_id",
        "company_id",
    )
    return feed_df.select(
        _build_request_columns("link", "contact_id", "PUT", path, F.lit(None), F.lit(0))
    )


def build_requests(
    warehouse: Warehouse, kinds: Iterable[str] = REQUEST_KINDS
) -> DataFrame:
    """Build the requests for the selected feeds. The `urgency` column sets the delivery order within each kind."""
    builders = {
        "company": lambda: build_company_requests(
            feeds.build_company_feed(warehouse.account_health, warehouse.rules)
        ),
        "contact": lambda: build_contact_requests(
            feeds.build_contact_feed(warehouse.user_identity, warehouse.pql_signals)
        ),
        "link": lambda: build_link_requests(
            feeds.build_link_feed(warehouse.user_identity)
        ),
    }
    selected_kinds = list(kinds)
    if unknown := [kind for kind in selected_kinds if kind not in builders]:
        raise ValueError(
            f"unknown feed {', '.join(unknown)}; choose from {', '.join(REQUEST_KINDS)}"
        )
    return union_all(builders[kind]() for kind in selected_kinds)


def _add_digest(requests_df: DataFrame) -> DataFrame:
    return requests_df.withColumn(
        "digest", F.sha2(F.to_json(F.struct("path", "body")), 256)
    )


def get_unsent_requests(requests_df: DataFrame, sent_table: Table) -> DataFrame:
    """Return requests that differ from the last one sent for their object, with `change_type` 'new' or 'changed'."""
    schema = dict.fromkeys((*REQUEST_KEY, "digest"), "string")
    sent_df = (
        sent_table.read()
        if sent_table.exists
        else create_literal_df(sent_table.spark, schema)
    )
    joined_df = _add_digest(requests_df).join(
        sent_df.withColumnRenamed("digest", "sent_digest"), list(REQUEST_KEY), "left"
    )
    return (
        joined_df.filter("NOT digest <=> sent_digest")
        .withColumn("change_type", F.expr("if(sent_digest IS NULL, 'new', 'changed')"))
        .drop("digest", "sent_digest")
    )


def record_sent(
    requests_df: DataFrame, sent_table: Table, state: State | None = None
) -> None:
    """Upsert each request's digest into `sent_table` as the last one sent for its object."""
    sent_table.merge(
        _add_digest(requests_df).select(*REQUEST_KEY, "digest"), REQUEST_KEY, state
    )
