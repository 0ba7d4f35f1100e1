"""Tests comparing the compiled quality rules with a pure-Python reference implementation."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_by_key, make_df, rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_physical_plan,
    random_text,
    run_reference_sql,
)
from tidebook.llm import queries
from tidebook.llm.documents import read_table
from tidebook.llm.quality_rules import (
    COUNT_COLUMNS,
    STOP_WORDS,
    QualityRule,
    check_quality,
    drop_low_quality,
    read_rules,
)

CLEAN_TEXT = f"The {random_text(1, 10)} of\n{random_text(2, 10)} and"


def compute_reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, window in enumerate(windows)
                if window_counts[window] > 1
                for offset in range(5)
            }
        ),
        sum(
            word.lower() in STOP_WORDS
            and word in (word.lower(), word.upper(), word.title())
            for word in words
        ),
        sum(not any(map(str.isalpha, word)) for word in words),
        len(lines),
        sum(bool(re.match(r"\s*[-*•]\s", line, re.ASCII)) for line in lines),
        sum(line.rstrip(" \r").endswith(("...", "…")) for line in lines),
    )


def test_counts_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "The\n",
        "tHe ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        " ",
        "😀é",
        "• ",
        "*",
        "…\n",
        "7 ",
    ]
    texts = [
        "".join(
            rng.choices(
                fragments[: rng.randint(3, len(fragments))], k=rng.randrange(60)
            )
        )
        for _ in range(400)
    ]
    input_rows = [
        *enumerate([*texts, "x " * 50_000, "a b c d e\x00 a b c d e"]),
        *edge_case_rows(CLEAN_TEXT),
    ]
    actual = rows(check_quality(documents(spark, input_rows)), "doc_id", *COUNT_COLUMNS)
    assert Counter(actual) == Counter(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in input_rows
    )


def test_each_rule_flags_only_its_target_defect(spark):
    lines = [f"the {random_text(seed, 6)}" for seed in range(6)]
    failing_text_by_rule = {
        "too_short": "the end of the story",
        "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "word_length": f"{CLEAN_TEXT} {'x' * 500}",
        "symbols": f"{CLEAN_TEXT} x{'#' * 20}",
        "letterless_words": f"{CLEAN_TEXT} {' '.join(map(str, range(100, 120)))}",
        "stop_words": random_text(3, 40),
        "repeated_lines": "\n".join(
            f"Home\nMenu\nHelp\nthe{random_text(seed, 1)}" for seed in range(4)
        )
        + " the",
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    docs = documents(
        spark, list(enumerate([*failing_text_by_rule.values(), CLEAN_TEXT]))
    )
    actual = collect_by_key(check_quality(docs), "doc_id", "broken_rules", "kept")
    assert list(actual.values()) == [
        *(([name], False) for name in failing_text_by_rule),
        ([], True),
    ]
    assert rows(drop_low_quality(docs)) == rows(
        docs.filter(F.col("text") == CLEAN_TEXT)
    )


def test_rules_read_from_table_have_exact_thresholds(spark):
    rule_rows = [
        {"name": "signs", "of": "n_symbols", "per": "n_words", "at_most": "0.57"}
    ]
    rules = read_rules(
        make_df(
            spark,
            "name string, of string, per string, at_least string, at_most string",
            rule_rows,
        )
    )
    docs = documents(
        spark, [(1, "# " * 57 + "w " * 43), (2, "# " * 58 + "w " * 42), (3, None)]
    )
    assert collect_by_key(check_quality(docs, rules), "doc_id", "kept") == {
        1: True,
        2: False,
        3: True,
    }
    assert drop_low_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="names n_vowels"):
        check_quality(docs, [QualityRule("typo", "n_vowels")])


def test_handles_empty_input_and_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    assert rows(check_quality(documents(spark, []))) == []
    plan = get_physical_plan(queries.rule_verdicts(spark, small_dir))
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    assert (
        plan.count("regexp_extract_all(text")
        + plan.count("regexp_extract_all(coalesce(text")
        <= 2
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.rule_verdicts(spark, small_dir).toArrow(),
        run_reference_sql("rule_verdicts", small_dir),
    )


def test_additional_rules_drop_low_quality_and_keep_high_quality_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    labeled_df = queries.rule_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates_df = (
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept)) AS kept"))
    )
    pass_rates = collect_by_key(pass_rates_df, "quality", "kept")
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.1
