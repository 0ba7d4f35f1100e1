"""TF-IDF vectorization with a bounded vocabulary that still accounts for out-of-vocabulary (OOV) terms."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import (
    map_slices,
    lengths_to_offsets,
    ranges,
    release_memory_after,
    iter_slices,
    make_text_udf,
)
from tidebook.llm.documents import select_id_and_text
from tidebook.llm.tokens import lookup_indices, split_words


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format. Row `n` has `weights` at `columns`, both sliced by `bounds[n]:bounds[n + 1]`."""

    bounds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(self.height), np.diff(self.bounds))

    def rows(self, start: int, stop: int) -> SparseRows:
        """Return the rows from `start` (inclusive) to `stop` (exclusive)."""
        bounds = self.bounds[start : stop + 1]
        entries = slice(bounds[0], bounds[-1])
        return SparseRows(
            bounds - bounds[0], self.columns[entries], self.weights[entries]
        )

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        lengths = np.diff(self.bounds)[row_indices]
        entries = ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[entries], self.weights[entries]
        )

    def only(self, mask: np.ndarray) -> SparseRows:
        """Filter entries by a boolean mask, preserving the number of rows."""
        return SparseRows(
            lengths_to_offsets(mask)[self.bounds],
            self.columns[mask],
            self.weights[mask],
        )

    def dense(self, width: int) -> np.ndarray:
        """Convert to a dense matrix with `width` columns."""
        matrix = np.zeros((self.height, width))
        matrix[self.owners(), self.columns] = self.weights
        return matrix


class TermSpace(NamedTuple):
    """A feature space with one dimension per entry in `terms`, followed by `tail_buckets` hash buckets for OOV terms.

    Without buckets, each OOV term is assumed to occur in only one document. It cannot match any other document, so it
    contributes only to the vector's norm. `idf` has one entry per dimension, plus a final entry for such terms.
    """

    terms: pa.Array
    idf: np.ndarray
    with_style: bool
    tail_buckets: int

    @property
    def width(self) -> int:
        """The number of dimensions."""
        return len(self.terms) + self.tail_buckets

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return TF-IDF vectors of `(1 + ln(count)) * idf`, L2-normalized over all terms, including OOV terms."""
        _, columns, counts = term_counts = self.counts(texts)
        weights = (1 + np.log(counts)) * self.idf[np.minimum(columns, self.width)]
        row_indices = term_counts.owners()
        weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
        return term_counts._replace(weights=weights).only(columns < self.width)

    def counts(self, texts: pa.Array) -> SparseRows:
        """Return term counts for each text. Terms without a dimension get column indices of `width` or higher."""
        row_indices, terms = _extract_terms(texts, self.with_style)
        encoded = terms.dictionary_encode()
        columns = lookup_indices(self.terms, encoded.dictionary).copy()
        oov_indices = np.flatnonzero(columns < 0)
        columns[oov_indices] = len(self.terms) + (
            self._buckets(encoded.dictionary.take(oov_indices))
            if self.tail_buckets
            else oov_indices
        )
        row_indices, columns, counts = _count_pairs(
            row_indices, columns[encoded.indices.to_numpy()]
        )
        return SparseRows(
            lengths_to_offsets(np.bincount(row_indices, minlength=len(texts))),
            columns,
            counts,
        )

    def _buckets(self, terms: pa.Array) -> np.ndarray:
        term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return (
            np.fromiter(map(zlib.crc32, term_bytes), np.int64, len(terms))
            % self.tail_buckets
        )


def fit_term_space(
    docs: DataFrame,
    vocabulary: list[str] | pa.Array,
    with_style: bool = False,
    tail_buckets: int = 0,
) -> TermSpace:
    """Build a `TermSpace` with smoothed inverse document frequencies computed over all `docs`."""
    space = TermSpace(
        pa.array(vocabulary, pa.string()).sort(), np.zeros(0), with_style, tail_buckets
    )

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's document frequency per dimension, with its document count at index `space.width`."""
        totals = np.zeros(space.width + 1, np.int64)
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            totals += np.append(
                np.bincount(space.counts(texts).columns, None, space.width)[
                    : space.width
                ],
                len(texts),
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    texts = select_id_and_text(docs).select("text")
    partial_counts = texts.mapInArrow(
        lambda batches: release_memory_after(count_doc_frequencies(batches)),
        "place long, n long",
    )
    totals = partial_counts.groupBy("place").sum("n")
    indices, sums = (column.to_numpy() for column in totals.toArrow().columns)
    doc_frequencies = np.zeros(space.width + 1)
    doc_frequencies[indices] = sums
    n_docs, doc_frequencies[-1] = max(doc_frequencies[-1], 1), 1
    return space._replace(idf=1 + np.log((1 + n_docs) / (1 + doc_frequencies)))


def count_term_labels(examples: DataFrame, with_style: bool = False) -> DataFrame:
    """Count the examples (`holders`) and the positive examples (`positives`) that contain each `term`."""
    counts = map_slices(
        examples,
        partial(_count_batch_term_labels, with_style=with_style),
        "term string, n long, ones long",
    )
    return counts.groupBy("term").agg(
        F.sum("n").alias("holders"), F.sum("ones").alias("positives")
    )


def collect_example_vectors(
    examples: DataFrame, space: TermSpace
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """Collect the ids, labels and vectors of a bounded sample to the driver, sorted by id."""
    return_type = "struct<columns array<int>, weights array<double>>"
    vectorize_udf = make_text_udf(
        examples.sparkSession, partial(_vectorize_to_structs, space=space), return_type
    )
    table = (
        examples.select("doc_id", "label", vectorize_udf("text").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    columns, weights = table["vector"].combine_chunks().flatten()
    bounds = lengths_to_offsets(columns.value_lengths().to_numpy())
    vectors = SparseRows(
        bounds, columns.flatten().to_numpy(), weights.flatten().to_numpy()
    )
    return table["doc_id"].to_numpy(), table["label"].to_numpy(), vectors


def _extract_terms(texts: pa.Array, with_style: bool) -> tuple[np.ndarray, pa.Array]:
    """Split texts into lowercased words and symbol runs, returning parallel arrays of row indices and terms.

    A bag of words does not capture writing style, so `with_style` adds a marker term for each all-caps word,
    each number, and each word that occurs three times in a row.
    """
    tokens = split_words(texts, keep_symbols=True)
    row_indices = tokens.owners()
    terms = pc.utf8_lower(tokens.values)
    if not with_style:
        return row_indices, terms
    is_repeat = pc.equal(terms[1:], terms[:-1])
    marker_masks = {
        "<capitals>": pc.and_(
            pc.utf8_is_upper(tokens.values), pc.greater(pc.binary_length(terms), 2)
        ),
        "<number>": pc.ascii_is_decimal(terms),
        "<stutter>": pc.and_(is_repeat[1:], is_repeat[:-1]),
    }
    marker_indices = {
        marker: np.flatnonzero(mask.to_numpy(zero_copy_only=False))
        for marker, mask in marker_masks.items()
    }
    return (
        np.concatenate(
            [
                row_indices,
                *(row_indices[indices] for indices in marker_indices.values()),
            ]
        ),
        pa.concat_arrays(
            [
                terms,
                *(
                    pa.repeat(marker, len(indices))
                    for marker, indices in marker_indices.items()
                ),
            ]
        ),
    )


def _count_pairs(
    row_indices: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(row_indices << 32 | columns, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts


def _count_batch_term_labels(batch: pa.RecordBatch, with_style: bool) -> pa.RecordBatch:
    row_indices, terms = _extract_terms(batch["text"], with_style)
    encoded = terms.dictionary_encode()
    row_indices, columns, _ = _count_pairs(row_indices, encoded.indices.to_numpy())
    count_per_term = partial(np.bincount, minlength=len(encoded.dictionary))
    is_positive = batch["label"].to_numpy()[row_indices] == 1
    return pa.record_batch(
        {
            "term": encoded.dictionary,
            "n": count_per_term(columns),
            "ones": count_per_term(columns[is_positive]),
        }
    )


def _vectorize_to_structs(texts: pa.Array, space: TermSpace) -> pa.Array:
    bounds, *flat_arrays = space.vectors(texts)
    list_arrays = [
        pa.ListArray.from_arrays(bounds.astype(np.int32), values)
        for values in flat_arrays
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "weights"])
