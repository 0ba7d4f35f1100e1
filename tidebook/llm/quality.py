"""Score document quality with weighted k-nearest neighbours (k-NN) in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import make_text_udf
from tidebook.llm.documents import select_id_and_text
from tidebook.llm.examples import sample_labelled_examples
from tidebook.llm.terms import (
    SparseRows,
    TermSpace,
    collect_example_vectors,
    count_term_labels,
    fit_term_space,
)

BLOCK_ROWS = 128
# Longer tokens are encoded data rather than words. They are hashed into the tail buckets to bound the vocabulary size.
MAX_TERM_LENGTH = 64
POWER_ITERATIONS = 3
# Similarities this close count as tied, so that rounding cannot make a score depend on a text's position in its block.
TIE_MARGIN = 1e-9


class QualityModel(NamedTuple):
    """A k-NN model holding the latent space and the unit-length embeddings of the labelled examples."""

    space: TermSpace
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors in the latent space. A text with no terms maps to the zero vector."""
        return _project(self.space.vectors(texts), self.basis)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the fraction of positive labels among each text's neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return pa.array(np.full(len(texts), 0.5))
        embeddings = self.embed(texts)
        block_scores = [
            self._vote(embeddings[i : i + BLOCK_ROWS])
            for i in range(0, len(embeddings), BLOCK_ROWS)
        ]
        return pa.array(np.concatenate(block_scores).round(9))

    def _vote(self, embeddings: np.ndarray) -> np.ndarray:
        similarities = embeddings @ self.examples.T
        k = min(self.neighbours, len(self.labels))
        thresholds = np.maximum(
            np.partition(similarities, -k, axis=1)[:, -k] - TIE_MARGIN, TIE_MARGIN
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(self.labels)
        )
        weights = similarities[rows, neighbour_indices]
        totals = np.bincount(rows, weights, len(embeddings))
        positive_totals = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(embeddings)
        )
        return np.divide(
            positive_totals,
            totals,
            out=np.full(len(embeddings), self.labels.mean()),
            where=totals > 0,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_terms: int = 4096,
    tail_buckets: int = 1024,
    dimensions: int = 32,
    neighbours: int = 7,
) -> QualityModel:
    """Fit a quality model on `labels` (`doc_id`, `label`), where 1 marks a high-quality document.

    The `max_terms` most frequent terms in up to `max_examples` labelled documents each get their own feature. All other
    terms are hashed into `tail_buckets` additional features. The latent space is spanned by the top singular vectors of
    the examples' TF-IDF matrix. Document frequencies are computed over all `docs`. The model stores `dimensions` values
    per example, term and bucket, so it is small enough to broadcast.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    term_counts = count_term_labels(examples, with_style=True).filter(
        F.length("term") <= MAX_TERM_LENGTH
    )
    vocabulary = [
        row.term
        for row in term_counts.orderBy(F.desc("holders"), "term").take(max_terms)
    ]
    space = fit_term_space(docs, vocabulary, with_style=True, tail_buckets=tail_buckets)
    _, example_labels, vectors = collect_example_vectors(examples, space)
    basis = _compute_latent_basis(vectors, space.width, dimensions)
    return QualityModel(
        space, basis, _project(vectors, basis), example_labels, neighbours
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1 that depends only on its text. No shuffle is required.

    Every document is compared with every example. Examples tied with the k-th neighbour are included, and those with
    non-positive cosine similarity are excluded. A text with no neighbours, such as a null or empty one, gets the
    fraction of positive labels across all examples, or 0.5 if there are no examples.
    """
    score_udf = make_text_udf(docs.sparkSession, model.scores, "double")
    return select_id_and_text(docs).select("doc_id", score_udf("text").alias("score"))


def _iter_dense_blocks(vectors: SparseRows, width: int) -> Iterator[np.ndarray]:
    return (
        vectors.rows(start, start + BLOCK_ROWS).dense(width)
        for start in range(0, vectors.height, BLOCK_ROWS)
    )


def _compute_latent_basis(
    vectors: SparseRows, width: int, dimensions: int
) -> np.ndarray:
    """Compute the top right singular vectors by randomised subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    dimensions = min(dimensions, vectors.height, width)
    if not dimensions:
        return np.zeros((width, 0))
    sketch = np.random.default_rng(0).standard_normal(
        (width, min(2 * dimensions, width))
    )
    for _ in range(POWER_ITERATIONS):
        subspace = np.linalg.qr(sketch).Q
        sketch = sum(
            block.T @ (block @ subspace) for block in _iter_dense_blocks(vectors, width)
        )
    return subspace @ np.linalg.eigh(subspace.T @ sketch).eigenvectors[:, -dimensions:]


def _project(vectors: SparseRows, basis: np.ndarray) -> np.ndarray:
    projected = np.vstack(
        [
            basis[:0],
            *(block @ basis for block in _iter_dense_blocks(vectors, len(basis))),
        ]
    )
    norms = np.linalg.norm(projected, axis=1, keepdims=True)
    return np.divide(
        projected, norms, out=np.zeros_like(projected), where=norms > TIE_MARGIN
    )
