"""Tests comparing anchor-based PII detection with a full-text regex search.

All addresses, numbers and secrets are synthetic.
"""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows
from tests.llm.corpora import documents, edge_case_rows
from tidebook.llm.pii import PiiScanner, find_pii, mask_pii
from tidebook.llm.pii_parsers import BASE_PII_TYPES
from tidebook.llm.queries import personal_data

SCANNER = PiiScanner()
BASE_SCANNER = PiiScanner(BASE_PII_TYPES)
FRAGMENTS = [
    *"@.+-( )0_é😀İ٣",
    "a",
    "x.y",
    "1.2",
    "255",
    "256",
    "007",
    "+49 ",
    "555 0100",
    "4111111111111111",
    "4111 ",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        digit if n % 2 == 0 else sum(divmod(digit * 2, 10))
        for n, digit in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_base_pii_types_match_full_text_regex_search(text):
    assert BASE_SCANNER.spans(text) == [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("İ😀 mailto:jo.doe+x@mail.example.com.", "İ😀 mailto:[EMAIL]."),
        ("a@b.example_c@d.example", "[EMAIL][EMAIL]"),
        ("from 192.0.2.007.5", "from [IP].5"),
        ("pay 4111-1111 1111-1111 now", "pay [CARD] now"),
        ("+1 (202) 555-0100 or +1.2.3.4 555 0100", "[PHONE] or [PHONE]"),
        ("jo [AT] example [dot] com", "[SPELLED_EMAIL]"),
        ("host 2001:db8::8a2e:370 is up", "host [IPV6] is up"),
        ("ftp://jo:hunter2@localhost/x", "ftp://[URL_CREDENTIALS]@localhost/x"),
        ("at 221B Made Up Street, upstairs", "at [STREET], upstairs"),
        ("Telephone: (202) 555-0100.", "Telephone: [LOCAL_PHONE]."),
        ("IBAN GB82 WEST 1234 5698 7654 32", "IBAN [IBAN]"),
        ("account no. 0012-345678", "account no. [ACCOUNT]"),
        (
            "SSN: 078-05-1120, passport number X1234567",
            "SSN: [SSN], passport number [PASSPORT]",
        ),
        ('API_KEY = "made0up0for0test"', 'API_KEY = "[SECRET]"'),
    ],
)
def test_masks_pii_with_type_placeholders(text, masked):
    assert SCANNER.mask(text) == masked


@pytest.mark.parametrize(
    "text",
    [
        "@handle and a@b",
        "version 1.2.3 and 999.1.2.3.4",
        "order 4111111111111112 and 9 4111111111111111",
        "+1 555 and 12:30:45 and std::vec",
        "https://example.com:8080/a@b",
        "the hotel 12345678 has 3 Main Streets",
        "IBAN GB00 WEST 1234 5698 7654 32",
        "SSN 000-12-3456, token = something",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit",
    ["9", "9" * 5000 + ".", "a@", "+1 ", ":", "://", "token=", " street"],
    ids=len,
)
def test_long_runs_of_anchors_yield_no_spans(unit):
    assert SCANNER.spans(unit * (100_000 // len(unit))) == []


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, edge_case_rows("jo@example.com"))
    counts = rows(find_pii(docs).selectExpr("doc_id", "size(spans)"))
    assert counts == [
        (None, 0),
        (None, 1),
        (9000, 0),
        (9001, 0),
        (9002, 0),
        (9003, 1),
        (9004, 1),
        (9004, 1),
    ]
    masked_df = mask_pii(docs)
    assert masked_df.columns == docs.columns
    assert rows(masked_df.selectExpr("right(text, 7)")) == [
        (None,),
        (None,),
        ("",),
        (" \t\n",),
        *[("[EMAIL]",)] * 4,
    ]
    assert find_pii(documents(spark, [])).collect() == []


def test_query_counts_and_hashes_base_types_and_lists_all_spans(spark, tmp_path):
    texts = [(1, "é 10.0.0.1 a@b.example token=made0up0x"), (2, None)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "email:11:22,ip:2:10"
    assert rows(personal_data(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},secret:29:38",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("pay with 4111 1111 1111 1111 12/27", "pay with [ADJOINED_CARD] 12/27"),
        ("4111111111111111 3782-822463-10005", "[ADJOINED_CARD] [ADJOINED_CARD]"),
        ("item 4002 5555 5555 5555 4444", "item 4002 [ADJOINED_CARD]"),
        ("+1 (202) 555-0143 192.0.2.17", "[ADJOINED_PHONE] [IP]"),
        ("Call +1 202 555 0143. 250000 did.", "Call [ADJOINED_PHONE]. 250000 did."),
        ("4111111111111112 123456", "4111111111111112 123456"),
        ("2019 2020 2021 2022 2023 2024", "2019 2020 2021 2022 2023 2024"),
        ("+3.14159265358979323846 or so", "+3.14159265358979323846 or so"),
    ],
)
def test_masks_cards_and_phones_adjacent_to_other_numbers(text, masked):
    assert SCANNER.mask(text) == masked
