"""Reverse ETL queries that build the feeds written back to the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.plans.marts import materialize_shared_models
from tidebook.queries.options import SAMPLE_OPTIONS, Options
from tidebook.writeback import feeds
from tidebook.writeback.requests import REQUEST_COLUMNS, SHARED_INPUTS, build_requests


def company_sync_feed(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return revenue, health and seat metrics for each live CRM company, ordered by MRR descending."""
    feed_df = feeds.build_company_feed(
        options.warehouse(spark, data_dir).account_health, options.rules
    )
    return feed_df.orderBy(F.desc("mrr"), "company_id")


def contact_sync_feed(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return lead signals for the CRM contacts who own hot or warm workspaces."""
    warehouse = options.warehouse(spark, data_dir)
    return feeds.build_contact_feed(warehouse.user_identity, warehouse.pql_signals)


def association_sync_feed(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return contacts with no company association in the CRM, each with the company it should be linked to."""
    return feeds.build_link_feed(options.warehouse(spark, data_dir).user_identity)


def sync_requests(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Build the CRM API requests (method, path and JSON body) for all three feeds."""
    warehouse = materialize_shared_models(
        spark, options.warehouse(spark, data_dir), SHARED_INPUTS
    )
    return build_requests(warehouse).select(*REQUEST_COLUMNS)
