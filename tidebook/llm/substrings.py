"""Substring deduplication: remove passages that occur earlier in the corpus, using super-k-mer partitioning.

A window's minimiser is the smallest hash of its word n-grams. Equal windows have equal minimisers, as do most adjacent
windows. A run of windows sharing a minimiser (a super-k-mer) is therefore shuffled to that minimiser's bucket as a
single packed string, at about a seventh of the cost of shuffling each window (Li et al., 2013). Within a bucket,
windows are sorted by their words, so hash collisions affect only partitioning and never produce false duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import (
    strings_to_buffers,
    map_slices,
    lengths_to_offsets,
    ranges,
    iter_slices,
    buffers_to_strings,
)
from tidebook.llm.documents import document_key, select_id_and_text
from tidebook.llm.tokens import split_on_whitespace
from tidebook.llm.word_codes import WordCodebook, pack, unpack
from tidebook.operators.joins import lookup
from tidebook.sources.scratch import materialize, releasing_shuffles

WINDOW_WORDS = 20
MINIMISER_WORDS = 4
BUCKET_WINDOWS = 200_000
MAX_HOT_MINIMISERS = 1_000_000
CODED_WORDS = 131_072
SLICE_BYTES = 4_000_000
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

RUN_SCHEMA = "id long, text_hash long, start int, n_windows int"


class _Windows(NamedTuple):
    """Sliding word windows over a slice of texts."""

    words: pa.DictionaryArray
    word_hashes: np.ndarray
    # Per window: its text index, its word position in that text, and the index of its first word in `words`.
    owners: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    minimisers: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    bucket_windows: int = BUCKET_WINDOWS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, input word count `n_words` and removed word count `n_removed`.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are removed if it lies
    in a window of `window_words` words that also starts earlier, either in a document with a smaller id or in the same
    document. Windows are compared on the input, before any removal. Documents that share an id are ordered by text
    hash. Null texts become empty strings, and invalid UTF-8 bytes become the replacement character.

    Duplicates within a slice of `slice_bytes` are resolved before the shuffle, so a frequent passage is shuffled once
    per slice. To limit skew, a minimiser with more than `bucket_windows` windows is spread across buckets by the hash
    of each full window. Neither setting changes the result.
    """
    texts = (
        select_id_and_text(docs)
        .withColumn("text", F.make_valid_utf8("text"))
        .withColumn("key", document_key())
    )
    with releasing_shuffles(docs.sparkSession):
        codebook, hot_minimisers = _profile_corpus(
            texts.select("text"), window_words, bucket_windows, slice_bytes
        )
        build_super_kmers = partial(
            _build_super_kmers, width=window_words, code=codebook, hot=hot_minimisers
        )
        super_kmer_schema = f"{RUN_SCHEMA}, bucket long, packed binary"
        # Slice boundaries determine which windows are shuffled, so a retried task must produce the same slices.
        sorted_texts = texts.select("key.*", "text").sortWithinPartitions(
            "id", "text_hash"
        )
        repeats = materialize(
            map_slices(sorted_texts, build_super_kmers, super_kmer_schema, slice_bytes)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(
                    _find_repeats_in_buckets,
                    width=window_words,
                    slice_bytes=slice_bytes,
                ),
                RUN_SCHEMA,
            )
        )
    runs_by_doc = repeats.groupBy(F.struct("id", "text_hash").alias("key")).agg(
        F.collect_set(F.struct("start", "n_windows")).alias("runs")
    )
    texts_with_runs = lookup(texts, runs_by_doc, "key").drop("key")
    remove_runs = partial(_remove_repeated_runs, width=window_words)
    return map_slices(
        texts_with_runs,
        remove_runs,
        "doc_id long, text string, n_words long, n_removed long",
        slice_bytes,
    )


def _profile_corpus(
    texts: DataFrame, width: int, bucket_windows: int, slice_bytes: int
) -> tuple[WordCodebook, np.ndarray]:
    """Return a codebook of the most frequent words, and the top hot minimisers. Both affect only performance."""
    counts = map_slices(
        texts,
        partial(_count, width=width),
        "word string, minimiser long, n long",
        slice_bytes,
    )
    totals = counts.groupBy("word", "minimiser").agg(F.sum("n").alias("n"))
    totals = materialize(
        totals.filter(F.col("word").isNotNull() | (F.col("n") > bucket_windows))
    )

    def collect_most_frequent(column: str, limit: int) -> pa.Array:
        top = (
            totals.filter(F.col(column).isNotNull())
            .orderBy(F.desc("n"), column)
            .limit(limit)
        )
        return top.select(column).toArrow()[column].combine_chunks()

    return (
        WordCodebook.of(collect_most_frequent("word", CODED_WORDS)),
        collect_most_frequent("minimiser", MAX_HOT_MINIMISERS).to_numpy(),
    )


def _count(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    windows = _build_windows(batch["text"], width)
    words = windows.words.dictionary
    word_counts = np.bincount(windows.words.indices.to_numpy(), minlength=len(words))
    is_codebook_candidate = (word_counts > 1) & (
        pc.binary_length(words).to_numpy() <= 64
    )
    words = words.filter(is_codebook_candidate)
    minimisers, minimiser_counts = np.unique(windows.minimisers, return_counts=True)
    return pa.record_batch(
        {
            "word": pa.concat_arrays([words, pa.nulls(len(minimisers), pa.string())]),
            "minimiser": pa.concat_arrays(
                [pa.nulls(len(words), pa.int64()), pa.array(minimisers)]
            ),
            "n": np.concatenate([word_counts[is_codebook_candidate], minimiser_counts]),
        }
    )


def _build_windows(texts: pa.Array, width: int) -> _Windows:
    tokens = split_on_whitespace(texts)
    words = tokens.values.dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        words.indices.to_numpy()
    ]
    row_indices, positions = _expand_counts(
        np.maximum(np.diff(tokens.bounds) - width + 1, 0)
    )
    starts = tokens.bounds[row_indices] + positions

    ngram_size = min(MINIMISER_WORDS, width)
    minima = _rolling_hashes(word_hashes, ngram_size)
    span = 1
    while step := min(span, width - ngram_size + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return _Windows(
        words,
        word_hashes,
        row_indices,
        positions,
        starts,
        minima[starts].view(np.int64),
    )


def _build_super_kmers(
    batch: pa.RecordBatch, width: int, code: WordCodebook, hot: np.ndarray
) -> pa.RecordBatch:
    """Group consecutive windows with the same bucket into runs. Runs of known duplicates omit their words."""
    windows = _build_windows(batch["text"], width)
    word_ids = windows.words.indices.to_numpy()
    window_hashes = _rolling_hashes(windows.word_hashes, width)[windows.starts]
    sort_keys = _corpus_sort_keys(batch, windows.owners, windows.places)
    is_repeat = _is_repeat(word_ids, windows.starts, window_hashes, sort_keys, width)
    buckets = np.where(
        np.isin(windows.minimisers, hot),
        window_hashes.view(np.int64),
        windows.minimisers,
    )
    buckets[is_repeat] = (batch["id"].to_numpy() ^ batch["text_hash"].to_numpy())[
        windows.owners[is_repeat]
    ]

    run_starts, n_windows = _find_runs(windows.owners, buckets, is_repeat)
    n_words = np.where(is_repeat[run_starts], 0, n_windows + width - 1)
    word_codes = code.encode(windows.words.dictionary).take(
        word_ids[ranges(windows.starts[run_starts], n_words)]
    )
    runs = _build_run_batch(
        batch, windows.owners[run_starts], windows.places[run_starts], n_windows
    )
    runs = runs.append_column("bucket", pa.array(buckets[run_starts])).append_column(
        "packed", pack(word_codes, n_words)
    )
    return runs.take(np.unique(sort_keys[run_starts], return_index=True)[1])


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], width: int, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows from super-k-mers sorted by bucket.

    A slice may end mid-bucket. That bucket's super-k-mers that still contain a first occurrence are carried over to
    the next slice, so memory scales with the bucket's distinct windows rather than its duplicates. As a result, a
    duplicate may be reported more than once.
    """
    carryover = []
    for batch in batches:
        is_known_repeat = pc.equal(pc.binary_length(batch["packed"]), 0)
        yield batch.filter(is_known_repeat).drop_columns(["bucket", "packed"])
        batch = batch.filter(pc.invert(is_known_repeat))
        for row_slice in iter_slices(batch["packed"], slice_bytes):
            super_kmers = pa.concat_batches([*carryover, batch[row_slice]])
            n_windows = super_kmers["n_windows"].to_numpy()
            buckets = super_kmers["bucket"].to_numpy()
            words = unpack(super_kmers["packed"]).dictionary_encode()
            word_ids = words.indices.to_numpy()
            word_hashes = np.random.default_rng(0).integers(
                2**64, size=len(words.dictionary), dtype=np.uint64
            )
            row_indices, window_offsets = _expand_counts(n_windows)
            starts = (
                lengths_to_offsets(n_windows + width - 1)[row_indices] + window_offsets
            )
            positions = super_kmers["start"].to_numpy()[row_indices] + window_offsets
            window_hashes = _rolling_hashes(word_hashes[word_ids], width)[starts]
            is_repeat = _is_repeat(
                word_ids,
                starts,
                window_hashes,
                _corpus_sort_keys(super_kmers, row_indices, positions),
                width,
            )

            run_starts, run_lengths = _find_runs(row_indices, is_repeat)
            yield _build_run_batch(
                super_kmers, row_indices[run_starts], positions[run_starts], run_lengths
            ).filter(is_repeat[run_starts])
            first_occurrence_rows = np.unique(
                row_indices[run_starts][~is_repeat[run_starts]]
            )
            carryover = [
                super_kmers.take(
                    first_occurrence_rows[buckets[first_occurrence_rows] == buckets[-1]]
                )
            ]


def _is_repeat(
    word_ids: np.ndarray,
    starts: np.ndarray,
    window_hashes: np.ndarray,
    sort_keys: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a mask of the windows that have the same words as a window with a smaller sort key.

    Windows with a unique hash cannot be duplicates and are skipped. The rest are compared exactly by sorting on words.
    """
    hash_order = np.argsort(window_hashes)
    is_hash_match = np.pad(np.diff(window_hashes[hash_order]) == 0, 1)
    candidates = hash_order[
        (is_hash_match[1:] | is_hash_match[:-1])[: len(window_hashes)]
    ]
    is_repeat = np.zeros(len(starts), bool)
    if len(candidates):
        words = sliding_window_view(word_ids, width)[starts[candidates]]
        _, group_ids = np.unique(
            words.view(f"V{words[0].nbytes}").ravel(), return_inverse=True
        )
        min_sort_keys = np.full(len(candidates), sort_keys.max())
        np.minimum.at(min_sort_keys, group_ids, sort_keys[candidates])
        is_repeat[candidates] = sort_keys[candidates] > min_sort_keys[group_ids]
    return is_repeat


def _remove_repeated_runs(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    data, offsets = strings_to_buffers(batch["text"])
    tokens = split_on_whitespace(batch["text"])
    row_indices = pc.list_parent_indices(batch["runs"]).to_numpy()
    positions, n_windows = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    run_starts = tokens.bounds[row_indices] + positions
    count_per_token = partial(np.bincount, minlength=len(tokens.starts) + 1)
    is_removed = (
        np.cumsum(
            count_per_token(run_starts)
            - count_per_token(run_starts + n_windows + width - 1)
        )[:-1]
        > 0
    )

    # A word's byte range extends to the next word or the end of its text. Bytes between removed ranges are kept.
    ends = np.minimum(
        np.append(tokens.starts, len(data))[1:], offsets[tokens.owners() + 1]
    )
    boundaries = np.concatenate(
        [[0], np.stack([tokens.starts, ends], axis=1)[is_removed].ravel(), [len(data)]]
    )
    retained_data = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    removed_bytes = lengths_to_offsets((ends - tokens.starts) * is_removed)[
        tokens.bounds
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": buffers_to_strings(retained_data, offsets - removed_bytes),
            "n_words": np.diff(tokens.bounds),
            "n_removed": np.diff(lengths_to_offsets(is_removed)[tokens.bounds]),
        }
    )


def _rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every `length` consecutive values by recursive doubling."""
    if length == 1:
        return hashes
    half = length // 2
    half_hashes = _rolling_hashes(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(HASH_MULTIPLIER, half, 2**64))
        + half_hashes[half:]
    )
    return (
        combined[:-1] * np.uint64(HASH_MULTIPLIER) + hashes[length - 1 :]
        if length % 2
        else combined
    )


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each row `n` into `counts[n]` elements and return their row indices and positions within the row."""
    return np.repeat(np.arange(len(counts)), counts), ranges(
        np.zeros(len(counts), np.int64), counts
    )


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run over which all columns are constant."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def _corpus_sort_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return keys that sort windows by document, then position. Duplicate rows of a document get equal keys."""
    id_ranks, hash_ranks = (
        np.unique(batch[name].to_numpy(), return_inverse=True)[1]
        for name in ("id", "text_hash")
    )
    return (
        np.unique(id_ranks << 32 | hash_ranks, return_inverse=True)[1][row_indices]
        << 32
        | positions
    )


def _build_run_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
) -> pa.RecordBatch:
    runs = (
        batch.select(["id", "text_hash"])
        .take(row_indices)
        .append_column("start", pa.array(starts.astype(np.int32)))
    )
    return runs.append_column("n_windows", pa.array(n_windows.astype(np.int32)))
