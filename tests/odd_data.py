"""Write a fuzzed copy of an extract with realistic data quality issues. All injected issues are synthetic."""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tidebook.sources.raw import PAGES_TABLE, RAW_TABLES

EDGE_CASE_RATE = 0.02
NON_NULL_COLUMNS = {
    *("created", "created_at", "createdate", "occurred_at", "currency"),
    *("amount_due", "amount_paid", "amount_remaining"),
    *(
        "billing_subscriptions.customer_id",
        "billing_subscriptions.status",
        "billing_invoices.customer_id",
    ),
    *("billing_payments.status", "billing_payments.amount"),
}
EDGE_CASE_TEXTS = (
    "",
    " ",
    "None",
    "@",
    "a@b@c",
    "😀@x.example",
    'quote " and \\ slash',
    "two\nlines",
    "Ünï",
    "(none)",
)
EDGE_CASE_JSON_VALUES = (None, "", "n/a", 7, [], {})


def write_fuzzed_extract(source_dir, target_dir, seed=7):
    rng = random.Random(seed)
    for name in (*RAW_TABLES, PAGES_TABLE):
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        rows = (
            _fuzz_pages(rows, rng)
            if name == PAGES_TABLE
            else _fuzz_rows(name, rows, rng)
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _fuzz_rows(table, rows, rng):
    key_column, *columns, _ = rows[0]
    for row in rows:
        for column in columns:
            if rng.random() < EDGE_CASE_RATE:
                row[column] = rng.choice(rows[:20])[column]
            elif rng.random() < EDGE_CASE_RATE:
                row[column] = _fuzz_value(row[column], rng)
            elif (
                rng.random() < EDGE_CASE_RATE
                and not {column, f"{table}.{column}"} & NON_NULL_COLUMNS
            ):
                row[column] = None
    if table == "product_events":
        first_row_by_key = {}
        rows = [first_row_by_key.setdefault(row[key_column], row) for row in rows]
    if table in ("product_events", "crm_contacts", "support_tickets"):
        rows += rng.choices(rows, k=len(rows) // 20)
    return rows


def _fuzz_value(value, rng):
    if isinstance(value, str):
        return rng.choice((value.upper(), f" {value} ", *EDGE_CASE_TEXTS))
    if isinstance(value, int | Decimal) and not isinstance(value, bool):
        return rng.choice((-value, value * 0, value + 1))
    if hasattr(value, "tzinfo"):
        return value - timedelta(
            days=rng.randrange(400), microseconds=rng.randrange(10**6)
        )
    return value


def _fuzz_pages(pages, rng):
    for page in pages:
        try:
            document = json.loads(page["body"])
            items = next(
                value
                for key, value in document.items()
                if isinstance(value, list) and key != "columns"
            )
        except (TypeError, ValueError, StopIteration):
            continue
        if page["resource"] == "deal_properties":
            continue
        items[:] = (
            [_fuzz_item(item, rng) for item in items]
            if rng.random() > EDGE_CASE_RATE
            else []
        )
        page["body"] = json.dumps(
            document, indent=rng.choice((None, 1)), ensure_ascii=rng.random() < 0.5
        )
        if rng.random() < EDGE_CASE_RATE:
            body = page["body"]
            page["body"] = rng.choice(
                (
                    body + " x",
                    body + body,
                    body + "]}",
                    body[:-1],
                    f"[{body}]",
                    "",
                    "null",
                )
            )
    next_id = max(page["page_id"] for page in pages) + 1
    duplicates = [
        {**page, "page_id": next_id + n}
        for n, page in enumerate(rng.choices(pages, k=len(pages) // 20))
    ]
    for page in duplicates[::2]:
        page["run_at"] = rng.choice(pages)["run_at"]
    duplicates[1]["connector"] = "fax"
    return pages + duplicates


def _fuzz_item(item, rng):
    if isinstance(item, dict) and item.get("op") == "R":
        return item
    if rng.random() < EDGE_CASE_RATE / 2:
        return rng.choice(EDGE_CASE_JSON_VALUES)
    if isinstance(item, dict):
        return {
            name: _fuzz_item(value, rng)
            for name, value in item.items()
            if rng.random() > EDGE_CASE_RATE / 2
        }
    if isinstance(item, list):
        return [_fuzz_item(value, rng) for value in item]
    return str(item) if type(item) is int and rng.random() < EDGE_CASE_RATE else item
