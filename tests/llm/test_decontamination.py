"""Finding benchmark items as they are and with other parameters."""

import random

import pytest

from tests.helpers import collect_by_key, make_df, rows
from tests.llm.corpora import documents, edge_case_rows, get_physical_plan, random_text
from tidebook.llm import decontamination
from tidebook.llm.decontamination import (
    MatchConfig,
    contamination_report,
    drop_contaminated,
)
from tidebook.llm.documents import read_table
from tidebook.llm.queries import benchmark_contamination

QUESTION_TEMPLATE = "{} walks {} {} to school while {} walks {} {} to work. How much farther than {} must {} walk?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 3, "miles", "Boris", 5, "miles", "Ada", "Boris"
)
BENCHMARK_ITEMS = {
    1: ORIGINAL_QUESTION,
    2: "which planet has the tallest volcano",
    3: "Continue 2 4 8 16 32 64 128 256 512 1024 2048 4096 8192",
    4: "too short",
    5: None,
    6: "",
}
# Each case is (text, expected item ids, is_reparameterised).
CASES = [
    (ORIGINAL_QUESTION, [1], False),
    (ORIGINAL_QUESTION.lower(), [1], False),
    (ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), [1], False),
    (ORIGINAL_QUESTION.replace("while Boris", "while his friend Boris"), [1], False),
    (
        QUESTION_TEMPLATE.format(
            "Émile", "1,200.5", "km", "Zoe", "seven", "km", "Émile", "Zoe"
        ),
        [1],
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Carl", 3, "km", "Dora", 5, "feet", "Emma", "Fred"),
        [],
        False,
    ),
    (
        QUESTION_TEMPLATE.format("Carl", 3, "km", "Carl", 5, "km", "Carl", "Carl"),
        [],
        False,
    ),
    (QUESTION_TEMPLATE.format(1, "Ada", "miles", 2, "Boris", "miles", 1, 2), [], False),
    ("Ada walks 3 miles to school while Boris walks", [], False),
    (f"Which planet has the tallest volcano? {ORIGINAL_QUESTION}", [1, 2], False),
    ("which planet has the tallest mountain", [], False),
    (BENCHMARK_ITEMS[3], [3], False),
    ("Continue 1 2 3 4 5 6 7 8 9 10 11 12 13", [], False),
    ("too short", [], False),
]


@pytest.fixture
def items(spark):
    records = [
        {"item_id": item_id, "text": text} for item_id, text in BENCHMARK_ITEMS.items()
    ]
    return make_df(
        spark, "item_id long, text string, tokens int", records + records[:1]
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(max_broadcast_windows=0)]
)
def test_items_match_only_with_consistent_slot_bindings(
    spark, spark_settings, items, matching
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(
        spark,
        [
            (n, f"{random_text(n, 20)} {case[0]} {random_text(-n, 20)}")
            for n, case in enumerate(CASES)
        ],
    )
    report = contamination_report(docs, items, matching)
    expected = {
        n: (bool(item_ids), item_ids, is_reparameterised)
        for n, (_, item_ids, is_reparameterised) in enumerate(CASES)
    }
    assert (
        collect_by_key(
            report, "doc_id", "contaminated", "item_ids", "is_reparameterised"
        )
        == expected
    )
    assert ("BroadcastHashJoin [window_hash" in get_physical_plan(report)) == bool(
        matching.max_broadcast_windows
    )
    assert ("sieve_bits" in get_physical_plan(report)) == (
        not matching.max_broadcast_windows
    )
    assert "Python" not in get_physical_plan(report)


def test_handles_edge_case_rows(spark, items):
    docs = documents(spark, [*edge_case_rows(ORIGINAL_QUESTION), (1, "1." * 50_000)])
    contaminated_df = contamination_report(docs, items).filter("contaminated")
    assert rows(contaminated_df, "doc_id", "coverage") == [
        (None, 1),
        (9003, 1),
        (9004, 1),
        (9004, 1),
    ]
    clean_df = drop_contaminated(docs, items)
    assert (clean_df.columns, rows(clean_df, "doc_id")) == (
        docs.columns,
        [(None,), (1,), (9000,), (9001,), (9002,)],
    )


def test_handles_empty_tables_and_null_item_ids(spark, items):
    docs = documents(spark, [(1, ORIGINAL_QUESTION)])
    assert contamination_report(documents(spark, []), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 1
    assert rows(
        contamination_report(docs, items.selectExpr("bigint(NULL) AS item_id", "text"))
    ) == [(1, True, [], 1, False)]


def test_matches_short_items_and_unspaced_scripts(spark):
    item_texts = ["Who wrote Pale Fire?", "太阳系中哪一颗行星拥有最高的火山？"]
    benchmark = make_df(
        spark,
        "item_id long, text string",
        ({"item_id": n, "text": t} for n, t in enumerate(item_texts)),
    )
    expected_by_text = {
        item_texts[0]: [0],
        "Question: who wrote PALE FIRE? Think first.": [0],
        "Nobody who wrote Pale Fire off has read it": [],
        f"我们想知道{item_texts[1]}答案是火星。": [1],
        "太阳系中有八颗行星。": [],
    }
    report = contamination_report(
        documents(spark, list(enumerate(expected_by_text))), benchmark
    )
    assert collect_by_key(report, "doc_id", "item_ids") == dict(
        enumerate(expected_by_text.values())
    )


@pytest.mark.parametrize("stem_words", [10, 20])
def test_shared_prefix_does_not_join_clean_documents_to_items(
    spark, monkeypatch, stem_words
):
    prefix = random_text("stem", stem_words)
    joined_dfs = []
    original_join = decontamination._join_windows
    monkeypatch.setattr(
        decontamination,
        "_join_windows",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[0],
    )
    item_records = [
        {"item_id": n, "text": f"{prefix} {random_text(n, 9, 10**9)}"}
        for n in range(200)
    ]
    docs = documents(
        spark,
        [
            (0, item_records[7]["text"]),
            *((n, f"{prefix} {random_text(f'doc {n}', 30)}") for n in range(1, 100)),
        ],
    )
    report = contamination_report(
        docs, make_df(spark, "item_id long, text string", item_records)
    )
    assert rows(report.filter("contaminated"), "doc_id", "item_ids", "coverage") == [
        (0, [7], 1)
    ]
    assert rows(joined_dfs[0].select("doc_id", "item.item_id").distinct()) == [(0, 7)]


def test_generated_variants_match_reference_implementation(spark):
    rng = random.Random(0)
    values_by_kind = {
        "name": ["Ada", "Boris", "Carl"],
        "number": ["3", "12.5", "seven"],
        "unit": ["km", "miles"],
    }
    slots = [rng.choices(list(values_by_kind), k=3) for _ in range(20)]

    def generate_variant(n):
        values = [rng.choice(values_by_kind[kind]) for kind in slots[n]]
        return values, " ".join(
            f"{random_text(f'{n} {position}', 4)} {value}"
            for position, value in enumerate([*values, ""])
        )

    def matches_item(n, values):
        """Check every window of the 19 tokens, once treating names as slots and once as literal words."""
        bindings = dict(
            zip(
                (4, 9, 14),
                zip(slots[n], originals[n][0], values, strict=True),
                strict=True,
            )
        )
        windows = {
            start: {bindings[pos] for pos in bindings if start <= pos < start + 8}
            for start in range(12)
        }
        changed_kinds = {
            start: {kind for kind, old, new in window if old != new}
            for start, window in windows.items()
        }
        matched_starts = {start for start in windows if not changed_kinds[start]}
        for starts in (
            set(windows),
            {start for start in windows if "name" not in changed_kinds[start]},
        ):
            substitutions = set().union(*(windows[start] for start in starts))
            names = [new for kind, _, new in substitutions if kind == "name"]
            if len(substitutions) == len({old for _, old, _ in substitutions}) and len(
                names
            ) == len(set(names)):
                matched_starts |= starts
        return (
            len({start + offset for start in matched_starts for offset in range(8)})
            >= 13
        )

    originals = list(map(generate_variant, range(20)))
    variants = [(n % 20, *generate_variant(n % 20)) for n in range(600)]
    item_records = (
        {"item_id": n, "text": text} for n, (_, text) in enumerate(originals)
    )
    docs = documents(
        spark,
        [(doc_id, f"Quiz. {text}.") for doc_id, (_, _, text) in enumerate(variants)],
    )
    expected = [[n] if matches_item(n, values) else [] for n, values, _ in variants]
    assert 50 < sum(map(len, expected)) < len(expected) - 50
    report = contamination_report(
        docs, make_df(spark, "item_id long, text string", item_records)
    )
    assert collect_by_key(report, "doc_id", "item_ids") == dict(enumerate(expected))


def test_sample_corpus_matches_substring_search(spark, data_root):
    sf_dir = str(data_root / "sf0.01")

    def normalize_text(text):
        return "".join(filter(str.isalpha, text.upper()))

    passages = [
        normalize_text(row.text)
        for row in read_table(spark, sf_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize_text(row.text)
        for row in read_table(spark, sf_dir, "documents").collect()
    }
    expected = {
        doc_id: any(passage in text for passage in passages)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_key(benchmark_contamination(spark, sf_dir), "doc_id", "contaminated")
        == expected
    )
