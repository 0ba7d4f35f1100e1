"""Tests for the report of quality rule violations by source and rule."""

from tests.helpers import make_df, rows
from tidebook.llm.quality_rules import QualityRule, rule_report

RULES = [
    QualityRule("short", "n_words", at_least=3),
    QualityRule("symbols", "n_symbols", "word_chars", at_most=0.5),
]


def test_report_counts_total_and_exclusive_violations_per_rule(spark):
    texts_by_source = {
        "web": ["a b c", "a b", "a b", "# #", "# # # a", "# " * 50_000],
        None: [None, "", "a b c"],
    }
    records = (
        {"source": source, "text": text, "rule": 1, "n": 1}
        for source, texts in texts_by_source.items()
        for text in texts
    )
    docs = make_df(
        spark, "source string, text string, rule int, n int, broken_rules int", records
    )
    assert rows(
        rule_report(docs, RULES),
        "source",
        "rule",
        "n_docs",
        "n_broken",
        "n_only",
        "words_only",
    ) == [
        (None, "short", 3, 2, 2, 0),
        (None, "symbols", 3, 0, 0, 0),
        ("web", "short", 6, 3, 2, 4),
        ("web", "symbols", 6, 3, 2, 50_004),
    ]
    assert rows(rule_report(docs.limit(0), RULES)) == rows(rule_report(docs, [])) == []
