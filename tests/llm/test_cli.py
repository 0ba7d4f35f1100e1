"""End-to-end tests for the corpus CLI commands."""

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import make_df, rows
from tests.llm.plain_merkle import build_reference_manifest
from tidebook.llm.cli import main
from tidebook.llm.merkle import LEAF_FIELDS

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that writes records as Parquet and returns the output path."""

    def write_parquet(name, schema, records):
        columns = [column.split()[0] for column in schema.split(", ")]
        make_df(
            spark, schema, (dict(zip(columns, r, strict=True)) for r in records)
        ).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_parquet


def test_custom_rules_filter_and_report_without_overwriting_output(
    spark, stored, tmp_path
):
    docs_path = stored(
        "docs",
        DOCUMENT_SCHEMA,
        [(n, "web", "en", 0, t) for n, t in enumerate(["a b c", "a", "# # a", None])],
    )
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text(
        "name,of,per,at_least,at_most\nshort,n_words,,3,\nsymbols,n_symbols,word_chars,,0.5\n"
    )
    filter_args = ["rules", docs_path, f"{tmp_path}/kept", "--rules", str(rules_path)]
    assert (
        main(filter_args)
        == main(
            [
                "rules",
                docs_path,
                f"{tmp_path}/report",
                "--rules",
                str(rules_path),
                "--report",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/kept"), *LEAF_FIELDS) == [
        (0, "web", "en", 0, "a b c")
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/report"), "rule", "n_broken") == [
        ("short", 2),
        ("symbols", 1),
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(filter_args)


def test_negatives_are_within_requested_score_window(spark, stored, tmp_path):
    schema = "vec_id long, label int, embedding array<double>"
    records = [
        (0, 0, [1]),
        (1, 0, [100]),
        (2, 1, [90]),
        (3, 1, [80]),
        (4, 1, [20]),
        (5, 1, [19]),
    ]
    paths = (
        stored("anchors", schema, records[:1]),
        stored("embeddings", schema, records),
        f"{tmp_path}/triples",
    )
    assert main(["negatives", *paths, "--scale", "1", "--window", "20", "80"]) == 0
    triples = rows(
        spark.read.parquet(paths[-1]), "anchor_id", "positive_id", "rank", "negative_id"
    )
    assert triples == [(0, 1, 1, 3), (0, 1, 2, 4)]


def test_manifest_verifies_original_dataset_and_detects_changes(
    spark, stored, tmp_path, capsys
):
    records = [(n, "web" if n else None, "en", 1, str(n)) for n in range(5)]
    # Simulate corruption by removing one row and editing another.
    corrupted_records = [*records[1:4], (4, "web", "en", 1, "x")]
    original_path = stored("original", DOCUMENT_SCHEMA, records)
    copy_path = stored("copy", DOCUMENT_SCHEMA, corrupted_records)
    main(["manifest", original_path, f"{original_path}-manifest"])
    root = capsys.readouterr().out.strip()
    assert root == build_reference_manifest(records)[0][4]

    assert (
        main(
            [
                "verify",
                original_path,
                f"{original_path}-manifest",
                root.upper(),
                f"{tmp_path}/none",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "verify",
                copy_path,
                f"{original_path}-manifest",
                root,
                f"{tmp_path}/failed",
            ]
        )
        == 1
    )
    assert rows(spark.read.parquet(f"{tmp_path}/failed")) == [("web", 4)]

    main(["manifest", copy_path, f"{copy_path}-manifest"])
    main(
        [
            "changes",
            f"{original_path}-manifest",
            f"{copy_path}-manifest",
            f"{tmp_path}/changes",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/changes")) == [
        (None, 0, "removed"),
        ("web", 4, "edited"),
    ]
