"""Tests for page parsing and validation. Malformed bodies are synthetic."""

from pyspark.sql import functions as F

from tests.helpers import NOW, collect_by_key, make_page, make_pages_df, rows, run_time
from tidebook import Extract
from tidebook.functions import payload
from tidebook.sources.pages import (
    parse_page_entries,
    summarize_runs,
    parse_typed_entries,
    parse_typed_items,
)

VALID_BODY = '{"results": [{"id": 1}]}'
EXPECTED_ERRORS = {
    VALID_BODY: None,
    f" \n{VALID_BODY}\n": None,
    '{"results": []}': None,
    '{"results": 1, "results": [null]}': None,
    None: "no body",
    **dict.fromkeys(
        [
            "",
            "null",
            "<html>",
            VALID_BODY[:-1],
            VALID_BODY[:-9],
            f"[{VALID_BODY}]",
            "{'results': []}",
        ],
        "not one JSON object",
    ),
    **dict.fromkeys(
        [
            VALID_BODY + suffix
            for suffix in (" x", "}", "]", "]}", VALID_BODY, f",{VALID_BODY}", ',"a":1')
        ],
        "not one JSON object",
    ),
    **dict.fromkeys(
        [
            '{"Results": []}',
            '{"results": {}}',
            '{"results": "[1]"}',
            '{"results": null}',
        ],
        "no item list",
    ),
}


def test_valid_page_requires_single_json_object_with_item_list(spark):
    pages = make_pages_df(
        spark, [make_page("crm", "deals", body) for body in EXPECTED_ERRORS]
    )
    for entries in (
        parse_page_entries(pages),
        parse_typed_entries(pages, "crm", "deals", "id: string"),
    ):
        assert collect_by_key(entries, "page_id", "problem") == dict(
            enumerate(EXPECTED_ERRORS.values())
        )
    assert rows(
        parse_typed_items(pages, "crm", "deals", "id: string"), "page_id", "id"
    ) == [
        (0, "1"),
        (1, "1"),
        (2, None),
        (3, None),
    ]


def test_typed_and_untyped_parsers_agree_on_edge_case_pages(spark, odd_dir):
    pages = (
        Extract(spark, odd_dir)
        .pages()
        .filter("connector = 'crm' AND resource = 'deals'")
    )
    typed_items = parse_typed_items(
        pages, "crm", "deals", "id: string, properties: struct<amount: string>"
    )
    item = F.col("item")
    valid_entries = parse_page_entries(pages).filter("problem IS NULL")
    assert rows(typed_items, "page_id", "position", "id", "properties.amount") == rows(
        valid_entries,
        "page_id",
        "position",
        payload.text(item, "id"),
        payload.text(item, "properties", "amount"),
    )


def test_run_summary_counts_pages_and_items(spark):
    pages = [
        make_page("support", "groups", items) for items in ([1, 2, 3], [], None)
    ] + [make_page("fax", "sheets", [1])]
    assert rows(summarize_runs(parse_page_entries(make_pages_df(spark, pages)))) == [
        ("fax", "sheets", run_time(1), 1, 1, 0, 0, NOW),
        ("support", "groups", run_time(1), 3, 1, 1, 3, NOW),
    ]
