"""Toxicity scoring by a k-nearest-neighbour vote on TF-IDF cosine similarity, with the neighbours as evidence."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import lengths_to_offsets, make_text_udf
from tidebook.llm.block_max import BlockMaxIndex, build_index
from tidebook.llm.documents import select_id_and_text
from tidebook.llm.examples import sample_labelled_examples
from tidebook.llm.terms import (
    SparseRows,
    TermSpace,
    collect_example_vectors,
    count_term_labels,
    fit_term_space,
)
from tidebook.llm.tokens import lookup_indices
from tidebook.sources.scratch import materialize

THRESHOLD = 0.3
# Added to every cosine distance, so that an identical example has a large weight rather than an infinite one.
DISTANCE_FLOOR = 0.1
# Upper bound on the expected fraction of indicative terms that are associated with the label by chance.
FALSE_DISCOVERY_RATE = 0.2
# TF-IDF multiplier for indicative terms, so that a single one outweighs the topic of a long text.
INDICATIVE_TERM_WEIGHT = 100

ASSESSMENT_SCHEMA = """struct<score double, terms array<string>,
    evidence array<struct<example_id long, label int, similarity double>>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model: labelled example vectors and a calibration curve that maps their votes to probabilities."""

    space: TermSpace
    is_telling: np.ndarray
    examples: SparseRows
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: tuple[np.ndarray, np.ndarray]

    @cached_property
    def index(self) -> BlockMaxIndex:
        """The search index. It is several times the size of the examples, so it is built per task, not broadcast."""
        return build_index(self.examples, self.space.width)

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return each text's score, indicative terms and nearest examples."""
        vectors = self.space.vectors(texts)
        nearest = self.index.nearest(vectors, self.neighbours)
        indicative = vectors.only(self.is_telling[vectors.columns])
        evidence_arrays = (
            self.example_ids[nearest.columns],
            self.labels[nearest.columns],
            nearest.weights,
        )
        evidence = pa.StructArray.from_arrays(
            evidence_arrays, ["example_id", "label", "similarity"]
        )
        fields = {
            "score": pa.array(
                np.interp(_weighted_votes(nearest, self.labels), *self.calibration)
            ),
            "terms": pa.ListArray.from_arrays(
                indicative.bounds.astype(np.int32),
                self.space.terms.take(indicative.columns),
            ),
            "evidence": pa.ListArray.from_arrays(
                nearest.bounds.astype(np.int32), evidence
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_indexed: int = 3072,
    neighbours: int = 9,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` rows of `labels` (`doc_id`, `label`), where 1 marks a toxic document.

    Every term contributes to the vectors, with document frequencies computed over all `docs`. Plain cosine similarity
    measures topic, whereas toxicity depends on a few words, so indicative terms (those significantly associated with
    label 1) are upweighted.

    At most `max_indexed` examples, sampled by id hash, are broadcast for indexing. Votes are calibrated by isotonic
    regression on the leave-one-out votes of those examples.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    sampled_ids = (
        examples.select("doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_indexed)
    )
    indexed_examples = materialize(
        examples.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    )
    indicative_terms = pa.array(_select_indicative_terms(examples), pa.string())
    indexed_terms = count_term_labels(indexed_examples).select("term").toArrow()["term"]
    space = fit_term_space(
        docs, pa.concat_arrays([indicative_terms, *indexed_terms.chunks]).unique()
    )
    is_indicative = lookup_indices(indicative_terms, space.terms) >= 0
    space = space._replace(
        idf=space.idf
        * np.where(np.append(is_indicative, False), INDICATIVE_TERM_WEIGHT, 1)
    )

    example_ids, example_labels, vectors = collect_example_vectors(
        indexed_examples, space
    )
    model = ToxicityModel(
        space,
        is_indicative,
        vectors,
        example_ids,
        example_labels,
        neighbours,
        calibration=(np.arange(2),) * 2,
    )
    return replace(
        model,
        calibration=fit_isotonic_curve(
            _leave_one_out_votes(indexed_examples, model), example_labels
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, its indicative `terms` and its nearest examples as `evidence`.

    Scores depend only on the text and require no shuffle. Ties between neighbours go to the smaller id. A text that
    shares no term with any example, such as a null or empty one, has no evidence and scores as if all its neighbours
    were non-toxic. A model without examples scores everything 0.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", _assess_toxicity(docs, model).alias("found"))
        .select("doc_id", "found.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is below `threshold`."""
    return docs.filter(_assess_toxicity(docs, model)["score"] < threshold)


def fit_isotonic_curve(
    votes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of `labels` on `votes` by pooling adjacent violators, and return its breakpoints."""
    if not len(votes):
        return np.zeros(1), np.zeros(1)
    unique_votes, vote_indices = np.unique(votes, return_inverse=True)
    pools: list[tuple[float, float, float, float]] = []
    for vote, positives, count in zip(
        unique_votes,
        np.bincount(vote_indices, labels),
        np.bincount(vote_indices),
        strict=True,
    ):
        min_vote = vote
        while pools and pools[-1][2] / pools[-1][3] >= positives / count:
            min_vote, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((min_vote, vote, positives, count))
    pool_stats = np.array(pools)
    return pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)


def _assess_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(docs.sparkSession, model.assess, ASSESSMENT_SCHEMA)(
        F.col("text").cast("string")
    )


def _select_indicative_terms(examples: DataFrame) -> list[str]:
    """Select the terms that occur mostly in toxic examples and are significant under the Benjamini-Hochberg procedure.

    `exp(-surprise)` is the Chernoff bound on the probability that a term independent of the label has at least that
    many positives.
    """
    base_rate = examples.agg(F.avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return []
    candidates = materialize(count_term_labels(examples).filter("holders > 1"))

    def weighted_log_ratio(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.ln(count / F.col("holders") / expected_rate)
        ).otherwise(0.0)

    log_likelihood_ratio = weighted_log_ratio(
        F.col("positives"), base_rate
    ) + weighted_log_ratio(F.expr("holders - positives"), 1 - base_rate)
    mostly_toxic_terms = candidates.filter(
        F.col("positives") > F.col("holders") * max(0.5, base_rate)
    )
    ranked = (
        mostly_toxic_terms.select("term", log_likelihood_ratio.alias("surprise"))
        .orderBy(F.desc("surprise"), "term")
        .collect()
    )
    expected_false_positives = candidates.count() * np.exp(
        [-row.surprise for row in ranked]
    )
    significant_indices = np.flatnonzero(
        expected_false_positives <= FALSE_DISCOVERY_RATE * np.arange(1, len(ranked) + 1)
    )
    return [row.term for row in ranked[: significant_indices.max(initial=-1) + 1]]


def _leave_one_out_votes(
    indexed_examples: DataFrame, model: ToxicityModel
) -> np.ndarray:
    """Compute the vote for each indexed example, excluding the example from its own neighbours."""
    scored = score_toxicity(
        indexed_examples, replace(model, neighbours=model.neighbours + 1)
    )
    evidence = scored.toArrow().sort_by("doc_id")["evidence"].combine_chunks()
    ids, _, similarities = (field.to_numpy() for field in evidence.flatten().flatten())
    nearest = SparseRows(
        lengths_to_offsets(evidence.value_lengths().to_numpy()),
        model.example_ids.searchsorted(ids),
        similarities,
    )
    return _weighted_votes(
        nearest.only(nearest.columns != nearest.owners()), model.labels
    )


def _weighted_votes(nearest: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Return the weighted fraction of each text's neighbours with label 1, or 0 if it has no neighbours."""
    row_indices = nearest.owners()
    weights = nearest.weights / (1 - nearest.weights + DISTANCE_FLOOR)
    normalized_weights = weights / np.bincount(row_indices, weights)[row_indices]
    return np.bincount(
        row_indices, normalized_weights * labels[nearest.columns], nearest.height
    ).round(9)
