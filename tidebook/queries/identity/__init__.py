"""Queries for identity resolution across the CRM, the application and billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.connectors.crm import resolve_company_merges
from tidebook.models.identity import build_identity_clusters
from tidebook.operators.joins import remap_ids
from tidebook.operators.rows import union_all
from tidebook.queries.options import SAMPLE_OPTIONS, Options
from tidebook.session import map_concurrently
from tidebook.sources.raw import Extract, get_id_column

COMPANY_ID_COLUMNS = {
    "crm_deals": "associated_company_id",
    "crm_engagements": "associated_company_id",
    "app_workspaces": "hubspot_company_id",
}


def account_spine(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Map every workspace, and every company without one, to an account ID, with one primary row per account."""
    return options.warehouse(spark, data_dir).account_spine.select(
        "account_id",
        "workspace_id",
        "company_id",
        "workspace_name",
        "company_name",
        "domain",
        "account_domain",
        "industry",
        "is_primary",
    )


def primary_contacts(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return CRM contacts deduplicated to one primary contact per normalized email address."""
    contacts = options.warehouse(spark, data_dir).primary_contacts
    return contacts.select("normalized_email", "contact_id", "company_id", "updated_at")


def user_identity(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Match each user to a CRM contact by email, and to an account by workspace with a fallback to email domain."""
    return options.warehouse(spark, data_dir).user_identity.select(
        "user_id",
        "workspace_id",
        "normalized_email",
        "contact_id",
        "crm_company_id",
        "account_id",
        "stitched_company_id",
        "match_method",
        "is_link_pending",
    )


def user_dimension(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return users with their account and activity flags. PII is masked to allow unrestricted access."""
    return options.warehouse(spark, data_dir).user_dimension.drop(
        "created_at", "activated_at", "last_seen_at"
    )


def account_identity_clusters(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Cluster transitively linked companies, workspaces and billing customers; multi-company clusters need review."""
    warehouse = options.warehouse(spark, data_dir)
    return build_identity_clusters(
        warehouse.companies,
        warehouse.workspaces,
        warehouse.subscriptions,
        options.rules,
    )


def merged_company_resolution(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Map each merged CRM company ID to the surviving ID at the end of its merge chain."""
    return resolve_company_merges(Extract(spark, data_dir).pages())


def remap_company_ids(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Write deals, engagements and workspaces with surviving company IDs; return each record's old and new ID."""
    extract = Extract(spark, data_dir)
    store = options.store(spark, "remapped")
    surviving_ids = merged_company_resolution(spark, data_dir).selectExpr(
        "old_id", "surviving_id AS new_id"
    )
    id_map = store.save("company_id_map", surviving_ids)

    def remap_table(table: str) -> DataFrame:
        df = extract.read_nested(table)
        column = COMPANY_ID_COLUMNS[table]
        remapped = remap_ids(
            df.withColumn("old_company_id", F.col(column)), column, id_map
        )
        store.table(table).replace(remapped.select(*df.columns))
        return remapped.select(
            F.lit(table).alias("table_name"),
            F.col(get_id_column(table)).alias("record_id"),
            "old_company_id",
            F.col(column).alias("company_id"),
            "was_remapped",
        )

    return union_all(map_concurrently(spark, remap_table, COMPANY_ID_COLUMNS))
