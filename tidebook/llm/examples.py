"""Sample a bounded set of labelled documents for training the classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import make_text_udf
from tidebook.llm.documents import select_id_and_text
from tidebook.llm.shingles import shingle_hashes
from tidebook.operators.rows import get_first_per_key
from tidebook.sources.scratch import materialize

SKETCH_SHINGLE_WORDS = 5
# Odd multipliers, each of which permutes the shingle hashes for one component of the MinHash sketch.
SKETCH_MULTIPLIERS = np.array(
    [pow(0x9E3779B97F4A7C15, power, 2**64) for power in range(16)], np.uint64
)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return at most `max_examples` rows of `doc_id`, `label` and `text`, sampled by a hash of the id.

    `labels` has `doc_id` and a `label` of 0 or 1. Other labels and null ids are ignored. Conflicting labels resolve
    to 1, and an id with several texts uses the one that sorts first.

    The sample is deduplicated so that heavily copied pages are not overweighted. An example is kept only if most of
    its MinHash components occur in no example with a smaller id, which removes exact and near duplicates.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(label) IN (0, 1)")
    valid_labels = valid_labels.groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    ).agg(F.expr("max(int(label)) AS label"))
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = get_first_per_key(
        select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id"),
        ["doc_id"],
        ["text"],
    )
    minhash_udf = make_text_udf(
        docs.sparkSession, _compute_minhash_sketches, "array<long>"
    )
    sample = materialize(examples.withColumn("sketch", minhash_udf("text")))

    min_id_per_hash = (
        sample.select("doc_id", F.posexplode("sketch"))
        .groupBy("pos", "col")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    deduplicated_ids = (
        min_id_per_hash.groupBy("doc_id")
        .count()
        .filter(F.col("count") > len(SKETCH_MULTIPLIERS) / 2)
    )
    return sample.join(
        F.broadcast(materialize(deduplicated_ids)), "doc_id", "left_semi"
    ).select("doc_id", "label", "text")


def _compute_minhash_sketches(texts: pa.Array) -> pa.Array:
    hashes = (
        shingle_hashes(text, SKETCH_SHINGLE_WORDS)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    max_hash = np.iinfo(np.uint64).max
    sketches = [
        np.outer(SKETCH_MULTIPLIERS, row).min(axis=1, initial=max_hash).view(np.int64)
        for row in hashes
    ]
    return pa.array(sketches, pa.list_(pa.int64()))
