"""Queries that run the corpus operators with production settings on the full tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm import (
    decontamination,
    licenses,
    merkle,
    mixing,
    pii,
    quality,
    quality_rules,
    simhash,
    substrings,
    top_k,
    toxicity,
)
from tidebook.llm.documents import read_table
from tidebook.llm.examples import in_fold
from tidebook.llm.hard_negatives import mine_hard_negatives
from tidebook.llm.pii_parsers import BASE_PII_TYPES
from tidebook.llm.vectors import quantize

# (number of folds, held-out fold). The held-out labels are excluded from training and reserved for evaluation.
QUALITY_HOLD_OUT = (3, 1)
TOXICITY_HOLD_OUT = (4, 2)
QUALITY_THRESHOLD = 0.5
QUERY_SPACING = 100
ANCHOR_SPACING = 50
MINING_SCALE = 256


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality, based on its nearest labelled neighbours."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, _load_training_labels(spark, data_dir, "quality", QUALITY_HOLD_OUT)
    )
    return _with_predictions(
        quality.score_quality(docs, model), QUALITY_HOLD_OUT, QUALITY_THRESHOLD
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the corpus labels, excluding the held-out fold."""
    labels = _load_training_labels(spark, data_dir, "toxic", TOXICITY_HOLD_OUT)
    return toxicity.fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic, with the terms and labelled examples that explain the score."""
    scores = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _with_predictions(scores, TOXICITY_HOLD_OUT, toxicity.THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds benchmark items, as they are or with other numbers, names and units."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten neighbours by inner product for each embedding whose id is divisible by 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), vectors
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by passage deduplication, and a digest of the remaining words."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all PII spans per document, with counts and a digest of the email, IP address, card and phone spans."""
    detected = pii.find_pii(read_table(spark, data_dir, "documents"))
    base_types = [pii_type.name for pii_type in BASE_PII_TYPES]

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*type_names))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detected.select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_types
        ),
        F.sha2(format_spans(filter_spans(*base_types)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a training order that weights each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.compute_temperature_weights(docs))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's governing license and every license text or notice it contains."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, line and repetition counts, and whether it passes the quality rules."""
    checked = quality_rules.check_quality(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    first_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    other_cols = checked.drop(*first_cols, "broken_rules").columns
    return checked.withColumn("base_failed", base_failed).select(
        *first_cols, *other_cols
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives, each with three hard negatives, for every embedding whose id is divisible by 50."""
    vectors = quantize(embeddings, MINING_SCALE, "label")
    return mine_hard_negatives(
        vectors.filter(F.col("vec_id") % ANCHOR_SPACING == 0), vectors
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest, the Merkle roots of its source and the corpus, and its inclusion proof."""
    return merkle.build_manifest(
        merkle.compute_document_leaves(read_table(spark, data_dir, "documents"))
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, hold_out: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*hold_out))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _with_predictions(
    scores: DataFrame, hold_out: tuple[int, int], threshold: float
) -> DataFrame:
    return scores.select(
        "doc_id",
        in_fold(*hold_out).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *scores.drop("doc_id", "score").columns,
    )
