"""Staging queries that clean and standardize the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.models.vocabulary import VOCABULARIES, build_conformance_report
from tidebook.operators.nested import explode_to_child_table
from tidebook.operators.rows import union_all
from tidebook.queries.options import SAMPLE_OPTIONS, Options


def stage_companies(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return CRM companies with standardized column names."""
    return options.warehouse(spark, data_dir).companies


def stage_contacts(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the latest version of each CRM contact, with its email trimmed and lowercased for matching."""
    return options.warehouse(spark, data_dir).contacts.drop("linkedin_url")


def stage_deals(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return sales deals with standardized column names."""
    return options.warehouse(spark, data_dir).deals


def stage_engagements(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return logged calls, emails and meetings with standardized column names."""
    return options.warehouse(spark, data_dir).engagements


def stage_workspaces(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return workspaces with their CRM and billing foreign keys, seat limit and trial dates."""
    return options.warehouse(spark, data_dir).workspaces


def stage_users(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return product users with their emails trimmed and lowercased."""
    return options.warehouse(spark, data_dir).users


def stage_events(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return product event deliveries without the large properties payload."""
    return options.warehouse(spark, data_dir).events


def stage_subscriptions(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return subscriptions with foreign keys extracted from metadata, prices in dollars and a boolean cancel flag."""
    return options.warehouse(spark, data_dir).subscriptions


def stage_invoices(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return invoices with amounts in dollars."""
    return options.warehouse(spark, data_dir).invoices


def stage_payments(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return charge attempts with amounts in dollars."""
    return options.warehouse(spark, data_dir).payments


def stage_tickets(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the latest version of each support ticket."""
    return options.warehouse(spark, data_dir).tickets


def ticket_tags(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Explode the tags of every raw ticket row into a child table for filtering and aggregation."""
    return explode_to_child_table(
        options.warehouse(spark, data_dir).raw("support_tickets"),
        "id",
        "tags",
        "ticket_id",
    )


def conform_vocabulary(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Report how each industry, deal stage, ticket status and priority maps to a target system's accepted values."""
    read_raw = options.warehouse(spark, data_dir).raw
    return union_all(
        build_conformance_report(read_raw(vocabulary.table), vocabulary)
        for vocabulary in VOCABULARIES
    )
