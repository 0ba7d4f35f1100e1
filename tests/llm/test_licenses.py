"""Tests for patience alignment and the license scanner built on it."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import collect_by_key, rows
from tests.llm.corpora import documents, edge_case_rows, random_text
from tidebook.llm.license_templates import MIT, LICENSE_TEMPLATES, FULL_TEXT_LICENSES
from tidebook.llm.licenses import LicenseScanner, scan_licenses
from tidebook.llm.patience import align, longest_increasing_subsequence

SCANNER = LicenseScanner()


def scan(text):
    return SCANNER.scan(pa.array(["an earlier text, é", text]))[1].as_py()


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    increasing = [
        subseq
        for size in range(9)
        for subseq in combinations(values, size)
        if list(subseq) == sorted(subseq)
    ]
    actual = tuple(
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    )
    assert actual in increasing and len(actual) == len(increasing[-1])


@given(st.text("abcdef"), st.text("abcdef"))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(template + text, template)) == len(template)


def test_align_uses_repeated_words_as_anchors_within_gaps():
    assert align("1x2A3x4B5x6", "7x8A9x0BxC") == [
        (1, 1),
        (3, 3),
        (5, 5),
        (7, 7),
        (9, 8),
    ]


def test_detects_every_template_with_correct_span():
    for template in LICENSE_TEMPLATES:
        text = f"Größe 😀 the {random_text(1, 30)}\n{template.text.upper()}\n{random_text(2, 30)}"
        (match,) = scan(text)
        assert (match["license"], match["coverage"]) == (template.license, 1)
        assert text[match["start"] : match["end"]] == template.text.upper().strip(
            " \n."
        )


def test_detects_every_license_by_spdx_identifier():
    for name in {template.license for template in LICENSE_TEMPLATES}:
        assert [
            match["license"] for match in scan(f"// SPDX-License-Identifier: {name}")
        ] == [name]


@pytest.mark.parametrize(
    ("notice", "licenses"),
    [
        ("Licensed under GPLv3.", ["GPL-3.0"]),
        ("the GNU LGPL v2.1 or later", ["LGPL-2.1"]),
        ('{"license": "MIT"}', ["MIT"]),
        ("released under the MIT Licence", ["MIT"]),
        ("Licenced under Apache-2.0", ["Apache-2.0"]),
        ("Creative Commons Attribution-NoDerivs 3.0 Unported", ["CC-BY-ND-3.0"]),
        ("Creative Commons Attribution Non-Commercial 4.0", ["CC-BY-NC-4.0"]),
        ("Creative Commons Attribution-Share Alike 3.0", ["CC-BY-SA-3.0"]),
        ("Creative Commons Attribution-Unheard-Of 3.0", []),
        ("CC BY-NC 2.0", ["CC-BY-NC-2.0"]),
        ("https://creativecommons.org/licenses/by-nc-nd/2.5/", ["CC-BY-NC-ND-2.5"]),
        ("MIT driving license", []),
        ("She studied at MIT, and ran Apache 2.0 on the ISC servers.", []),
    ],
)
def test_detects_short_notices_without_false_positives(notice, licenses):
    assert [match["license"] for match in scan(notice)] == licenses


def test_coverage_is_fraction_of_template_words_matched():
    words = MIT.replace("/", " ").split()
    edited = [*words[:20], "Example", "Holdings", *words[20:60], *words[75:]]
    (match,) = scan("\n * ".join(edited))
    assert (match["license"], match["coverage"]) == (
        "MIT",
        (len(words) - 15) / len(words),
    )
    assert scan(" ".join(words[:90])) == scan(" ".join(sorted(words))) == []
    assert scan(f" {random_text(1, 3)} ".join(words)) == []


def test_edited_full_text_license_coverage_approximates_longest_common_subsequence():
    def compute_lcs_length(text, template):
        lengths = np.zeros(len(template) + 1, int)
        word_hashes = np.array(list(map(hash, template)))
        for word in text:
            lengths[1:] = np.maximum.accumulate(
                np.maximum(lengths[1:], lengths[:-1] + (word_hashes == hash(word)))
            )
        return lengths[-1]

    rng = random.Random(0)
    full_templates = [
        template
        for template in LICENSE_TEMPLATES
        if len(template.text) > 2000 or template.text == MIT
    ]
    assert {template.license for template in full_templates} == {
        *FULL_TEXT_LICENSES,
        "MIT",
    }
    for template in full_templates * 2:
        words = re.findall("[a-z0-9]+", template.text.lower())
        edited = [
            token
            for word in words
            for token in rng.choices([[word], [], ["zz"], [word, "zz"]], [85, 5, 5, 5])[
                0
            ]
        ]
        matches = scan(
            f"{random_text(1, 50)} the {' '.join(edited)} {random_text(2, 50)}"
        )
        match = max(matches, key=lambda match: match["end"] - match["start"])
        assert match["license"] == template.license
        assert (
            0
            <= compute_lcs_length(edited, words) / len(words) - match["coverage"]
            < 0.01
        )


def test_reports_every_license_occurrence():
    assert [
        match["coverage"] for match in scan(MIT * 3 + " All rights reserved." * 2)
    ] == [1] * 5


def test_most_restrictive_grant_takes_precedence(spark):
    expected_by_text = {
        "Released under the MIT License. Figures: CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"Copyright Example Ltd. All rights reserved. {MIT}": "MIT",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Either the ISC License or the MIT License": "ISC",
        "All of the rights that MIT has reserved need a license": None,
    }
    actual = collect_by_key(
        scan_licenses(documents(spark, list(enumerate(expected_by_text)))),
        "doc_id",
        "license",
    )
    assert actual == dict(enumerate(expected_by_text.values()))


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = rows(
        scan_licenses(documents(spark, edge_case_rows("CC0 1.0"))),
        "doc_id",
        "family",
        "coverage",
    )
    assert [row[0] for row in actual if row[1:] == ("public_domain", 1)] == [
        None,
        9003,
        9004,
        9004,
    ]
    assert [row[0] for row in actual if row[1:] == (None, 0)] == [
        None,
        9000,
        9001,
        9002,
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
