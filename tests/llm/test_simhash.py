"""Tests comparing SimHash near-duplicate groups with a brute-force all-pairs search."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import rows
from tests.llm.corpora import (
    MANY_PARTITIONS,
    documents,
    edge_case_rows,
    get_physical_plan,
    random_text,
)
from tidebook.llm.gray_index import gray_rank, find_near_links
from tidebook.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_near_pairs(codes, max_distance):
    return [
        (a, b)
        for a in codes
        for b in codes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def corpus():
    base_words = random_text("base", 400).split()
    edited_texts = [
        " ".join([f"edit{n}" for n in range(size)] + base_words[size:])
        for size in range(40)
    ]
    short_texts = [
        "one",
        "ONE",
        "two Words",
        "two\twords ",
        "École",
        "école",
        "a\xa0b",
        "x y z w",
    ]
    unrelated_texts = [random_text(n, 50) for n in range(30)]
    return [
        *enumerate(
            edited_texts + short_texts + unrelated_texts + unrelated_texts[:1] * 40, -3
        ),
        *edge_case_rows("some copied text"),
        (None, "no id"),
    ]


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in corpus]
    codes = {code for _, code in fingerprints}
    groups = find_reference_components(codes, brute_force_near_pairs(codes, 3))
    assert any((a ^ b).bit_count() > 3 for a in codes for b in groups[a])
    expected = [
        (
            doc_id,
            f"{code:016x}",
            min(
                (i for i, c in fingerprints if c in groups[code] and i is not None),
                default=None,
            ),
        )
        for doc_id, code in fingerprints
    ]
    assert sorted(
        rows(find_near_duplicate_groups(documents(spark, corpus))), key=repr
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_index_preserves_connected_components_across_pages_levels_and_partitions(
    spark, spark_settings, distance
):
    spark_settings(MANY_PARTITIONS)
    rng = random.Random(distance)
    codes = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(900):
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    codes += [codes[5] ^ mask << 28 for mask in range(256)]
    signed_codes = np.unique(np.array(codes, np.uint64)).view(np.int64).tolist()
    edges = rows(
        find_near_links(
            spark.createDataFrame(pa.table({"bits": signed_codes})),
            distance,
            page_size=37,
            fan_out=8,
        )
    )
    assert find_reference_components(signed_codes, edges) == find_reference_components(
        signed_codes, brute_force_near_pairs(signed_codes, distance)
    )


def test_gray_rank_sorts_in_gray_code_order(spark):
    ordered = [
        row.id
        for row in spark.range(64).orderBy(gray_rank(F.shiftleft("id", 58))).collect()
    ]
    assert ordered == [n ^ n >> 1 for n in range(64)]


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    spark, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(
        spark,
        [
            (7, "a b c"),
            (5, "A b  c"),
            (5, "other text"),
            (None, "no id"),
            *edge_case_rows("copied"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert (
        get_physical_plan(deduped_df).partition("LocalTableScan")[0].count("Exchange")
        == 1
    )
    assert rows(deduped_df, "doc_id", "key") == [
        (doc_id, "key") for doc_id in (None, 5, 5, 9000, 9003, 9004)
    ]


def test_deduplication_avoids_shuffling_text_when_few_rows_are_dropped(spark):
    docs = documents(
        spark,
        [
            (7, "a b c"),
            (7, "a b c"),
            (5, "A b  c"),
            (None, "no id"),
            (8, None),
            (9, ""),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id") == [(None,), (5,), (8,)]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
