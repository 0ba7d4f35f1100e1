"""Tests comparing substring deduplication with a brute-force reference that stores every word window."""

import random
import re

import numpy as np
import pytest

from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import (
    MANY_PARTITIONS,
    documents,
    edge_case_rows,
    random_text,
    run_reference_sql,
)
from tidebook.llm import queries
from tidebook.llm.substrings import _is_repeat, remove_repeated_passages


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_brute_force(corpus, width):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(corpus), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        results[doc_id, text] = (
            doc_id,
            [w for n, w in enumerate(words) if n not in removed],
            len(words),
            len(removed),
        )
    return sorted((results[row] for row in corpus), key=repr)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    passages = [
        random_text(f"passage{n}", size).split()
        for n, size in enumerate([19, 20, 21, 60, 200])
    ]
    texts = []
    for n in range(150):
        passage = rng.choice([" ", "\t\n"]).join(
            rng.choice(passages)[rng.choice([0, 0, 7]) :]
        )
        texts.append(
            f"{random_text(n, rng.randrange(40))} {passage} {random_text(-n, 5)} é\xa0😀"
        )
    texts += [
        random_text("binary", 3000, 2),
        "la " * 500,
        "a b c " * 30,
        "La " * 20,
        *texts[:1] * 60,
    ]
    ids = rng.sample(range(-100, 1000), len(texts))
    return [*zip(ids, texts, strict=True), *edge_case_rows(random_text("odd", 30))]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"bucket_windows": 30, "slice_bytes": 3000},
        {"window_words": 7, "slice_bytes": 500},
        {"window_words": 1},
    ],
)
def test_passage_removal_matches_brute_force(spark, spark_settings, corpus, options):
    spark_settings(MANY_PARTITIONS)
    actual = rows(remove_repeated_passages(documents(spark, corpus), **options))
    actual = sorted(
        ((doc_id, split_words(text), *counts) for doc_id, text, *counts in actual),
        key=repr,
    )
    assert actual == deduplicate_brute_force(corpus, options.get("window_words", 20))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, "a b c"), (2, " x\n\na\tb  c y\tz "), (3, "a b c")])
    assert rows(remove_repeated_passages(docs, 3), "doc_id", "text") == [
        (1, "a b c"),
        (2, " x\n\ny\tz "),
        (3, ""),
    ]


def test_keeps_one_occurrence_across_documents_with_duplicate_ids(spark):
    docs = documents(spark, [(1, "a b c d"), (1, "x a b c")])
    assert rows(remove_repeated_passages(docs, 3), "n_removed") == [(0,), (3,)]


def test_hash_collisions_are_not_treated_as_repeats():
    word_ids = np.array([1, 2, 3, 1, 2, 4], np.int32)
    starts = np.arange(5)
    assert np.flatnonzero(
        _is_repeat(word_ids, starts, np.zeros(5, np.uint64), starts, 2)
    ).tolist() == [3]


@pytest.mark.parametrize(
    "corpus", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_removes_nothing_when_corpus_has_no_full_window(spark, corpus):
    assert rows(remove_repeated_passages(documents(spark, corpus)), "n_removed") == [
        (0,)
    ] * len(corpus)


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_reference_sql("repeated_passages", small_dir)
    assert_same_rows(queries.repeated_passages(spark, small_dir).toArrow(), expected)
