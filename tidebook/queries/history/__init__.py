"""Queries for the SCD Type 2 history of subscriptions, deals and companies, built from full extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.jobs.snapshots import snapshot_landed_runs, snapshot_report
from tidebook.models import history
from tidebook.models.history import COMPANY, DEAL, ENTITIES, SUBSCRIPTION, Entity
from tidebook.operators.rows import union_all
from tidebook.operators.versions import build_history_from_snapshots
from tidebook.queries.options import SAMPLE_OPTIONS, Options
from tidebook.session import map_concurrently
from tidebook.sources.raw import Extract
from tidebook.sources.scratch import materialize


def _build_entity_history(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    snapshots = materialize(entity.landed_snapshots(Extract(spark, data_dir).pages()))
    return build_history_from_snapshots(snapshots, entity.key, list(entity.tracked))


def subscription_history(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the version history of each subscription's status, plan, price, seats and cancel flag."""
    return _build_entity_history(spark, data_dir, SUBSCRIPTION)


def deal_history(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the version history of each deal's stage, amount, close date and probability."""
    return _build_entity_history(spark, data_dir, DEAL)


def company_history(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the version history of each company's lifecycle stage and lead status."""
    return _build_entity_history(spark, data_dir, COMPANY)


def invoice_subscription_as_of(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Join each invoice to the subscription version that was valid at invoice time (point-in-time join)."""
    invoices = options.warehouse(spark, data_dir).invoices
    return history.invoices_with_subscription_version(
        invoices, _build_entity_history(spark, data_dir, SUBSCRIPTION)
    )


def time_in_stage(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the days that deals and companies spent in each recorded stage, to identify funnel bottlenecks."""
    deals, companies = map_concurrently(
        spark,
        lambda entity: _build_entity_history(spark, data_dir, entity),
        (DEAL, COMPANY),
    )
    return history.time_in_stage(deals, DEAL, "dealstage", options.rules).unionByName(
        history.time_in_stage(companies, COMPANY, "lifecyclestage", options.rules)
    )


def history_transitions(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return plan, status and stage transitions, flagging deals that moved to an earlier stage."""

    def find_transitions(entity: Entity) -> DataFrame:
        return history.find_watched_transitions(
            _build_entity_history(spark, data_dir, entity), entity
        )

    return union_all(map_concurrently(spark, find_transitions, ENTITIES))


def deal_forecast_revisions(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the size and number of each deal's amount and close date revisions, to assess forecast reliability."""
    return history.summarize_forecast_revisions(
        _build_entity_history(spark, data_dir, DEAL)
    )


def lead_conversion_times(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each lead's days to qualification and to conversion, with its acquisition campaign."""
    return history.compute_conversion_times(
        _build_entity_history(spark, data_dir, COMPANY),
        options.warehouse(spark, data_dir).companies,
    )


def subscription_churn_warnings(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the time of each subscription's first churn signal and its lead time in days."""
    return history.compute_churn_warnings(
        _build_entity_history(spark, data_dir, SUBSCRIPTION)
    )


def history_snapshot_job(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Apply each new full extract to the three history tables, and report the changes per extract."""
    store = options.store(spark, "history")
    snapshot_landed_runs(Extract(spark, data_dir).pages(), store)
    return snapshot_report(store)
