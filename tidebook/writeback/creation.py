"""Build requests that create staged records in a new CRM or help desk, conforming fields to its accepted values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.money import money_text
from tidebook.models.vocabulary import VOCABULARIES

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}


class CreateRequestSpec(NamedTuple):
    """The endpoint `path` and request `body` for a record type, plus the conformed `label` used in reports."""

    path: str
    body: Column
    label: Column

    def requests(self, records_df: DataFrame, kind: str) -> DataFrame:
        """Build one POST request per record, keyed by `old_id`. Null values are omitted from the body."""
        return records_df.select(
            F.lit(kind).alias("kind"),
            F.col("old_id").alias("object_id"),
            F.lit("POST").alias("method"),
            F.lit(self.path).alias("path"),
            F.to_json(self.body, JSON_OPTIONS).alias("body"),
            F.lit(0.0).alias("urgency"),
        )


def company() -> CreateRequestSpec:
    """Return the company request spec: name, domain, industry, lifecycle stage and lead status."""
    industry = _conform_to_vocabulary("industry", "industry")
    properties = _named_struct(
        name=F.col("company_name"),
        domain=F.col("domain"),
        industry=industry,
        lifecyclestage=F.col("lifecycle_stage"),
        hs_lead_status=F.col("lead_status"),
    )
    return CreateRequestSpec(
        "/companies", _named_struct(properties=properties), industry
    )


def contact() -> CreateRequestSpec:
    """Return the contact request spec: email, names, job title and, if its company was created, the association."""
    properties = _named_struct(
        email=F.col("email"),
        firstname=F.col("first_name"),
        lastname=F.col("last_name"),
        jobtitle=F.col("job_title"),
    )
    return CreateRequestSpec(
        "/contacts",
        _named_struct(properties=properties, associations=_build_company_association()),
        F.lit(None),
    )


def deal() -> CreateRequestSpec:
    """Return the deal request spec: name, stage, amount, close date, default pipeline and company association."""
    stage = _conform_to_vocabulary("dealstage", "deal_stage")
    properties = _named_struct(
        dealname=F.col("deal_name"),
        dealstage=stage,
        amount=F.when(F.isnotnull("amount"), money_text(F.col("amount"))),
        closedate=F.col("closed_at"),
        pipeline=F.lit("default"),
    )
    return CreateRequestSpec(
        "/deals",
        _named_struct(properties=properties, associations=_build_company_association()),
        stage,
    )


def ticket() -> CreateRequestSpec:
    """Return the ticket request spec: subject, requester, status and priority."""
    status = _conform_to_vocabulary("status", "ticket_status")
    requester = F.when(
        F.isnotnull("requester_email"), _named_struct(email=F.col("requester_email"))
    )
    priority = _conform_to_vocabulary("priority", "priority")
    fields = _named_struct(
        subject=F.col("subject"), requester=requester, status=status, priority=priority
    )
    return CreateRequestSpec("/tickets", _named_struct(ticket=fields), status)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _build_company_association() -> Column:
    return F.when(
        F.col("is_relinked"),
        F.array(
            _named_struct(
                to=_named_struct(id=F.col("company_id")), type=F.lit("company")
            )
        ),
    )


def _conform_to_vocabulary(field: str, column: str) -> Column:
    return next(
        vocabulary for vocabulary in VOCABULARIES if vocabulary.column == field
    ).conform(F.col(column))
