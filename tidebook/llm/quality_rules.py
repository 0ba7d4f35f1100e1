"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in Spark expressions.

Each rule sets bounds on a text count or on the ratio of two counts. The default rules follow the filters of Rae et al.
(2021), relaxed so that short documents and documents containing a menu or a table pass.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.documents import select_id_and_text
from tidebook.llm.expressions import let
from tidebook.operators.rows import collect_bounded

WHITESPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
BULLETS = "-*•‣◦▪●"
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by are this at have
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour par avec qui dans pas sur au
    el y los se las del por con no una para su es al lo""".split()

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_letterless_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


class QualityRule(NamedTuple):
    """A rule that requires the count `of`, optionally divided by the count `per`, to lie within the given bounds.

    Bounds are inclusive. A ratio with a zero denominator is undefined and passes.
    """

    name: str
    of: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether a `text_counts` struct violates the rule. Decimals keep comparisons exact at the bounds."""
        if unknown := {self.of, self.per or self.of} - set(COUNT_COLUMNS):
            raise ValueError(
                f"rule {self.name} names {unknown.pop()}; choose from {', '.join(COUNT_COLUMNS)}"
            )
        divisor = F.nullif(counts[self.per], F.lit(0)) if self.per else F.lit(1)
        lower, upper = (
            F.lit(bound).cast("decimal(17,7)") * divisor
            for bound in (self.at_least, self.at_most)
        )
        return F.coalesce(
            (counts[self.of] < lower) | (counts[self.of] > upper), F.lit(False)
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", "word_chars", at_most=0.1),
    QualityRule("letterless_words", "n_letterless_words", "n_words", at_most=0.3),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.02, at_most=0.8),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def read_rules(table: DataFrame) -> list[QualityRule]:
    """Load rules, sorted by name, from a table with the `QualityRule` fields, such as a team-maintained CSV file."""
    bounds = (F.col(name).cast("double") for name in ("at_least", "at_most"))
    rows = collect_bounded(table.select("name", "of", "per", *bounds), "quality rules")
    return sorted(map(QualityRule._make, rows), key=lambda rule: rule.name)


def check_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS`, the names of the `broken_rules` and a `kept` flag for each row.

    Each result depends only on the row's full text, so no shuffle is required and duplicate rows get the same result.
    All counts are zero for a null or empty text. Other columns are ignored, and empty input produces empty output.
    """
    evaluated = select_id_and_text(docs).select(
        "doc_id", _evaluate_rules(F.col("text"), rules, stop_words).alias("found")
    )
    return evaluated.select(
        "doc_id", "found.counts.*", "found.broken_rules"
    ).withColumn("kept", F.size("broken_rules") == 0)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `check_quality`, preserving all columns."""
    return docs.filter(
        F.size(
            _evaluate_rules(F.col("text").cast("string"), rules, stop_words)[
                "broken_rules"
            ]
        )
        == 0
    )


def rule_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Report violations per `source` and `rule`, for tuning thresholds before dropping any rows.

    Of the source's `n_docs` rows, `n_broken` violate the rule and `n_only` violate only that rule. Removing it would
    keep those `n_only` rows, which contain `words_only` words. A null source forms its own group, and counts are
    computed as in `check_quality`. Rows are pre-aggregated by their set of violated rules before the shuffle, so a
    large source does not become a hot key. Empty input produces empty output.
    """
    evaluation = _evaluate_rules(F.col("text").cast("string"), rules, stop_words)
    evaluated = docs.select(
        F.col("source").cast("string"), F.inline(F.array(evaluation))
    )
    size_aggs = F.count("*").alias("n"), F.sum("counts.n_words").alias("words")
    grouped = evaluated.groupBy("source", "broken_rules").agg(*size_aggs)
    names = F.lit(sorted({rule.name for rule in rules})).cast("array<string>")
    is_violation = F.array_contains("broken_rules", F.col("rule"))
    is_only_violation = is_violation & (F.size(F.array_distinct("broken_rules")) == 1)
    metrics = {
        "n_broken": (is_violation, "n"),
        "n_only": (is_only_violation, "n"),
        "words_only": (is_only_violation, "words"),
    }
    sums = (
        F.sum(F.when(cond, F.col(column)).otherwise(0)).alias(name)
        for name, (cond, column) in metrics.items()
    )
    return (
        grouped.withColumn("rule", F.explode(names))
        .groupBy("source", "rule")
        .agg(F.sum("n").alias("n_docs"), *sums)
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Compute the `COUNT_COLUMNS` as a struct. Words are split on ASCII whitespace, and blank lines are ignored.

    `word_chars` counts code points, `n_dup_lines` counts lines that duplicate an earlier one, and `n_repeat_words`
    counts words covered by a repeated 5-gram. Stop words match in lowercase, uppercase or capitalised form.
    """
    text = F.coalesce(text, F.lit(""))
    case_variants = sorted(
        {
            to_case(word)
            for word in stop_words
            for to_case in (str.lower, str.upper, str.capitalize)
        }
    )

    def build_counts(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            let(_word_ngrams(words), _count_repeated_words),
            F.size(F.filter(words, lambda word: word.isin(case_variants))),
            F.size(F.filter(words, _is_letterless)),
            F.size(lines),
            F.size(F.filter(lines, lambda line: line.rlike(rf"\A\s*[{BULLETS}]\s"))),
            F.size(F.filter(lines, _ends_in_ellipsis)),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values, strict=True)
            )
        )

    words = F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE}]+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    return let(
        words, lambda words: let(lines, lambda lines: build_counts(words, lines))
    )


def _evaluate_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return F.struct(
            counts.alias("counts"), F.array_compact(violations).alias("broken_rules")
        )

    return let(text_counts(text, stop_words), apply_rules)


def _is_letterless(word: Column) -> Column:
    """Return whether a word has no letters. Most words start with a-z, so a range check skips the slower regex."""
    return ~((word >= "a") & (word < "{")) & ~word.rlike(r"\p{L}")


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(F.replace(line, F.lit("\r"), F.lit(" ")))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _word_ngrams(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, start: F.concat_ws(
            " ", word, *(words[start + i] for i in range(1, REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent, so this takes `O(n log n)` time even for a text that repeats a single word.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.words.isin(
                F.get(sorted_ngrams, index - 1).words,
                F.get(sorted_ngrams, index + 1).words,
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    indexed = F.transform(
        windows,
        lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
