"""Identity resolution for accounts and users across the CRM and the application.

An account is a CRM company with all its workspaces, or a workspace without a company id. Account-level tables have
one row per workspace, plus one for each company without a workspace: `(account_id, workspace_id)` is their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.text import (
    company_domain,
    email_domain,
    normalize_email,
    mask_email,
    mask_name,
)
from tidebook.operators.graph import connected_components
from tidebook.operators.joins import lookup
from tidebook.operators.rows import get_first_per_key, get_latest_per_key, union_all
from tidebook.rules import Rules

ACCOUNT_ID = "md5(coalesce(company_id, workspace_id)) AS account_id"
MATCH_METHODS = DIRECT_MATCH, DOMAIN_MATCH, UNMATCHED = (
    "direct_match",
    "domain_match",
    "unmatched",
)


def workspace_accounts(workspaces: DataFrame) -> DataFrame:
    """Map each workspace to its `account_id`. The id is a hash, so deriving it needs no join."""
    return workspaces.selectExpr("workspace_id", "company_id", ACCOUNT_ID)


def _select_company_profiles(companies: DataFrame) -> DataFrame:
    return companies.selectExpr(
        "company_id",
        "company_name",
        "domain",
        "lower(domain) AS account_domain",
        "industry",
        "employee_count",
        "lifecycle_stage",
        "utm_source",
        "utm_campaign",
    )


def workspace_profiles(workspaces: DataFrame, companies: DataFrame) -> DataFrame:
    """Enrich workspaces with their account id and company attributes, preferring the company name as `workspace_name`."""
    workspace_attributes = workspaces.selectExpr(
        ACCOUNT_ID,
        "workspace_id",
        "company_id",
        "workspace_name",
        "plan AS workspace_plan",
        "seat_limit",
        "created_at AS workspace_created_at",
        "trial_started_at",
        "trial_ended_at",
        "converted_at",
    )
    joined = lookup(
        workspace_attributes, _select_company_profiles(companies), "company_id"
    )
    return joined.withColumn(
        "workspace_name", F.coalesce("company_name", "workspace_name")
    )


def account_rows(
    profiles: DataFrame, workspaces: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return `workspace_profiles` plus a row with a null `workspace_id` for each company without a workspace."""
    linked_company_ids = workspaces.select("company_id").distinct()
    unlinked_companies = _select_company_profiles(companies).join(
        linked_company_ids, "company_id", "left_anti"
    )
    prospects = unlinked_companies.selectExpr(
        "*", "md5(company_id) AS account_id", "company_name AS workspace_name"
    )
    return union_all([profiles, prospects])


def account_spine(accounts: DataFrame, account_mapping: DataFrame) -> DataFrame:
    """Add `is_primary` to `account_rows`, marking the row with each account's lowest workspace id."""
    primary_workspaces = account_mapping.groupBy("account_id").agg(
        F.min("workspace_id").alias("lowest_workspace_id")
    )
    joined = lookup(accounts, primary_workspaces, "account_id")
    return joined.withColumn(
        "is_primary", F.equal_null("workspace_id", "lowest_workspace_id")
    ).drop("lowest_workspace_id")


def filter_primary_rows(accounts: DataFrame) -> DataFrame:
    """Deduplicate an account-level table to one row per account to prevent join fan-out."""
    return get_first_per_key(
        accounts, ["account_id"], [F.asc_nulls_last("workspace_id")]
    )


def company_accounts(companies: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Return one row per company id found in the CRM or on a workspace, with its `account_id` and `company_name`."""
    company_refs = union_all(
        [
            companies.select("company_id", "company_name"),
            workspaces.select("company_id"),
        ]
    )
    by_company = company_refs.filter("company_id IS NOT NULL").groupBy("company_id")
    return by_company.agg(
        F.md5("company_id").alias("account_id"),
        F.max("company_name").alias("company_name"),
    )


def user_accounts(
    users: DataFrame, account_mapping: DataFrame, companies: DataFrame, rules: Rules
) -> DataFrame:
    """Match each user to an account by workspace, falling back to the company that owns their email domain.

    When companies share a domain, the lowest account id is chosen so that users are never duplicated. Only the few
    users without a known workspace go through the domain join.
    """
    domain_owners = (
        companies.groupBy(
            company_domain(F.col("domain"), rules.generic_domains).alias("email_domain")
        )
        .agg(F.min_by("company_id", F.md5("company_id")).alias("stitched_company_id"))
        .filter("email_domain IS NOT NULL")
    )
    normalized = users.withColumn(
        "normalized_email", normalize_email("email", rules.trim_emails)
    )
    direct_matches = lookup(
        normalized,
        account_mapping.withColumnRenamed("company_id", "stitched_company_id"),
        "workspace_id",
        "inner",
    )
    # The inner join drops null keys before its shuffle. Doing so here too lets both joins share that shuffle.
    orphaned = lookup(
        normalized.filter("workspace_id IS NOT NULL"),
        account_mapping,
        "workspace_id",
        "left_anti",
    )
    unmatched = orphaned.unionByName(normalized.filter("workspace_id IS NULL"))
    by_domain = lookup(
        unmatched.withColumn("email_domain", email_domain("normalized_email")),
        domain_owners,
        "email_domain",
    )
    method = F.when(F.isnotnull("stitched_company_id"), DOMAIN_MATCH).otherwise(
        UNMATCHED
    )
    return direct_matches.withColumn("match_method", F.lit(DIRECT_MATCH)).unionByName(
        by_domain.withColumns(
            {"account_id": F.md5("stitched_company_id"), "match_method": method}
        ).drop("email_domain")
    )


def primary_contacts(contacts: DataFrame, rules: Rules) -> DataFrame:
    """Return the most recently updated CRM contact for each `normalized_email`."""
    normalized = contacts.filter("email IS NOT NULL").withColumn(
        "normalized_email", normalize_email("email", rules.trim_emails)
    )
    return get_latest_per_key(
        normalized, ["normalized_email"], ["updated_at", "contact_id"]
    )


def user_identity(users: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join `user_accounts` to `primary_contacts` on normalized email.

    `is_link_pending` marks contacts that have no company in the CRM although their user was stitched to one.
    """
    contact_details = contacts.selectExpr(
        "normalized_email",
        "contact_id",
        "company_id AS crm_company_id",
        "first_name",
        "last_name",
        "job_title",
    )
    is_pending = (
        F.isnotnull("contact_id")
        & F.isnotnull("stitched_company_id")
        & F.isnull("crm_company_id")
    )
    return lookup(users, contact_details, "normalized_email").withColumn(
        "is_link_pending", is_pending
    )


def user_dimension(identity: DataFrame) -> DataFrame:
    """Build the user dimension for reporting, with masked names and emails and an email hash for matching."""
    return identity.select(
        "user_id",
        F.md5("user_id").alias("global_user_id"),
        "account_id",
        "contact_id",
        "match_method",
        mask_email(F.col("email")).alias("masked_email"),
        F.md5(normalize_email("email", trim=True)).alias("hashed_email"),
        mask_name("first_name").alias("first_name"),
        mask_name("last_name").alias("last_name"),
        "job_title",
        "user_role",
        "is_activated",
        "is_active_last_30d",
        "created_at",
        "activated_at",
        "last_seen_at",
    )


def build_identity_clusters(
    companies: DataFrame, workspaces: DataFrame, subscriptions: DataFrame, rules: Rules
) -> DataFrame:
    """Cluster companies, workspaces and billing customers linked transitively by shared keys or company domains.

    A cluster with more than one company indicates a conflict between source systems. Companies that share a domain are
    linked through a domain node, which needs one edge per company instead of one per pair. Unlike the other
    models, this one is iterative and triggers Spark jobs when called.
    """
    company, workspace, customer = (
        F.concat(F.lit(f"{node_type}:"), f"{node_type}_id")
        for node_type in ("company", "workspace", "customer")
    )
    domain = F.concat(
        F.lit("domain:"), company_domain(F.col("domain"), rules.generic_domains)
    )
    records = union_all(
        table.select(F.array_compact(F.array(*nodes)).alias("nodes"))
        for table, nodes in (
            (companies, (company, domain)),
            (workspaces, (workspace, company, customer)),
            (subscriptions, (customer, workspace, company)),
        )
    )
    edges = records.select(
        F.array_min("nodes").alias("source"), F.explode("nodes").alias("target")
    )
    members = connected_components(edges).filter(~F.col("node").startswith("domain:"))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_if(F.col("node").startswith("company:")).alias("company_count"),
    )
    return lookup(members, clusters, "component").drop("component")
