"""Test staging and identity resolution with handwritten test cases."""

from dataclasses import replace
from hashlib import md5

from tests.helpers import RULES, at, collect_by_key, rows, make_warehouse


def account(key):
    return md5(key.encode()).hexdigest()


def test_deduplication_keeps_latest_record_with_nulls_last(spark):
    contacts = [
        {"hs_object_id": "1", "email": "undated@x"},
        {
            "hs_object_id": "1",
            "email": " B@X ",
            "lastmodifieddate": at("2025-01-01"),
            "firstname": "Z",
        },
        {"hs_object_id": "1", "email": "tied@x", "lastmodifieddate": at("2025-01-01")},
    ]
    assert rows(
        make_warehouse(spark, crm_contacts=contacts * 2).contacts, "normalized_email"
    ) == [("b@x",)]


def test_account_spine_has_one_primary_row_per_account(spark):
    warehouse = make_warehouse(
        spark,
        crm_companies=[
            {"hs_object_id": "c", "name": "Co"},
            {"hs_object_id": "lone", "name": "Lone"},
        ],
        app_workspaces=[
            {"id": "w2", "hubspot_company_id": "c", "name": "two"},
            {"id": "w1", "hubspot_company_id": "c", "name": "one"},
            {"id": "w3", "hubspot_company_id": "unknown", "name": "three"},
            {"id": "w4", "name": "four"},
        ],
    )
    assert rows(
        warehouse.account_spine,
        "workspace_id",
        "account_id",
        "workspace_name",
        "is_primary",
    ) == [
        (None, account("lone"), "Lone", True),
        ("w1", account("c"), "Co", True),
        ("w2", account("c"), "Co", False),
        ("w3", account("unknown"), "three", True),
        ("w4", account("w4"), "four", True),
    ]


def test_users_match_by_workspace_then_by_company_domain(spark):
    emails = {
        "domain": "a@CO.example@else",
        "generic": "a@gmail.com",
        "padded": "a@co.example ",
        "bare": "nobody",
    }
    warehouse = make_warehouse(
        spark,
        crm_companies=[
            *(
                {"hs_object_id": company_id, "domain": "Co.example"}
                for company_id in ("c1", "c2")
            ),
            {"hs_object_id": "c3", "domain": "gmail.com"},
            {"hs_object_id": "c4", "domain": ""},
        ],
        app_workspaces=[{"id": "w"}],
        app_users=[
            {"id": "direct", "workspace_id": "w", "email": "a@co.example"},
            *(
                {"id": user_id, "workspace_id": "gone", "email": email}
                for user_id, email in emails.items()
            ),
        ],
    )
    assert collect_by_key(
        warehouse.user_identity, "user_id", "match_method", "stitched_company_id"
    ) == {
        "direct": ("direct_match", None),
        "domain": ("domain_match", min("c1", "c2", key=account)),
        **dict.fromkeys(["generic", "padded", "bare"], ("unmatched", None)),
    }


def test_contact_matching_is_case_insensitive_with_optional_trimming(spark):
    tables = {
        "app_workspaces": [{"id": "w", "hubspot_company_id": "c"}],
        "app_users": [
            {"id": email, "workspace_id": "w", "email": email}
            for email in ("A@x", " a@x")
        ],
        "crm_contacts": [
            {"hs_object_id": "9", "email": "a@x", "associated_company_id": "c"},
            {"hs_object_id": "1", "email": "a@X", "lastmodifieddate": at("2025-01-01")},
        ],
    }
    untrimmed_df = make_warehouse(spark, **tables).user_identity
    assert collect_by_key(untrimmed_df, "user_id", "contact_id", "is_link_pending") == {
        "A@x": ("1", True),
        " a@x": (None, False),
    }
    trimmed_df = make_warehouse(
        spark, replace(RULES, trim_emails=True), **tables
    ).user_identity
    assert collect_by_key(trimmed_df, "user_id", "contact_id") == {
        "A@x": "1",
        " a@x": "1",
    }
