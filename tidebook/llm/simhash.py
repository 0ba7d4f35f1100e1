"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.batches import make_text_udf
from tidebook.llm.documents import (
    MAX_DOC_ID,
    document_key,
    select_id_and_text,
    unique_column_name,
)
from tidebook.llm.gray_index import PAGE_SIZE, find_near_links
from tidebook.llm.shingles import shingle_hashes
from tidebook.operators.graph import connected_components
from tidebook.operators.joins import lookup
from tidebook.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of a graph linking fingerprints within Hamming distance `max_distance`. Null,
    empty and blank texts have fingerprint zero and are linked like any other. `component_id` is null only if no
    document in the group has an id.
    """
    return _assign_group_representatives(
        docs, shingle_words, max_distance, page_size
    ).select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("leader.id") < MAX_DOC_ID, F.col("leader.id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the row with the smallest id, or one such row if several tie.

    Documents are anti-joined against only the keys to drop, which are materialized first so Spark knows their size.
    No text is shuffled if those keys are few enough to broadcast and no retained row has an exact duplicate;
    otherwise the texts are shuffled once.
    """
    *key_cols, row_number_col = (
        unique_column_name(docs, name) for name in ("id", "text_hash", "copy")
    )
    grouped = _assign_group_representatives(
        docs, shingle_words, max_distance, PAGE_SIZE
    ).groupBy("key.id", "key.text_hash")
    key_stats = grouped.agg(
        F.expr("any(key = leader) AS leads"), F.count("*").alias("n_rows")
    )
    duplicate_keys = materialize(
        key_stats.filter("NOT leads OR n_rows > 1").drop("n_rows")
    )
    keys_to_drop = duplicate_keys.filter("NOT leads").drop("leads")

    # Splitting the join key into two plain columns avoids a cast, so the join reuses the window's shuffle.
    keyed_docs = docs.withColumns(
        dict(
            zip(
                key_cols,
                (document_key()[field] for field in keys_to_drop.columns),
                strict=True,
            )
        )
    )
    if not duplicate_keys.filter("leads").isEmpty():
        numbered_docs = keyed_docs.withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(*key_cols).orderBy("doc_id")),
        )
        keyed_docs = numbered_docs.filter(F.col(row_number_col) == 1).drop(
            row_number_col
        )
    return keyed_docs.join(keys_to_drop.toDF(*key_cols), key_cols, "left_anti").drop(
        *key_cols
    )


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's 64-bit SimHash: a bit is set if it is set in more than half of the shingle hashes."""
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        bits = np.unpackbits(
            shingle_hashes(text, shingle_words).view(np.uint8)
        ).reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _assign_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return each row's `doc_id`, `key` and fingerprint `bits`, with its group representative's key as `leader`.

    Fingerprints are deduplicated before the first shuffle, so exact duplicates add no work to the index or the graph.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "long"
    )
    doc_fingerprints = materialize(
        select_id_and_text(docs).select(
            "doc_id", document_key().alias("key"), fingerprint_udf("text").alias("bits")
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("bits").agg(F.min("key").alias("first"))
    )
    components = connected_components(
        find_near_links(distinct_fingerprints.select("bits"), max_distance, page_size)
    )
    members = materialize(
        distinct_fingerprints.join(components.withColumnRenamed("node", "bits"), "bits")
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = lookup(members, representatives, "component").select("bits", "leader")
    groups = distinct_fingerprints.join(assignments, "bits", "left").select(
        "bits", F.coalesce("leader", "first").alias("leader")
    )
    return lookup(doc_fingerprints, groups, "bits")
