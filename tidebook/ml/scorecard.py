"""Logistic regression stored as a human-readable table of weights and scored with a single column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.operators.rows import create_literal_df
from tidebook.sources.store import Table

INTERCEPT = "(intercept)"
# If either class has fewer examples than this, fall back to an intercept-only (base rate) model.
MIN_EXAMPLES_PER_OUTCOME = 10
# The L2 penalty is this value divided by the example count, so it stabilizes small samples and shrinks on large ones.
PRIOR_STRENGTH = 20.0
# Round weights for reproducibility: their last digits depend on the order in which partitions are summed.
WEIGHT_DIGITS = 6

QUALITY_COLUMNS = {
    "examples": "bigint",
    "positives": "bigint",
    "mean_probability": "double",
    "brier_score": "double",
    "area_under_roc": "double",
    "is_base_rate": "boolean",
}


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression model whose log-odds are `intercept` plus the weighted sum of the feature columns."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> Scorecard:
        """Fit the model on rows with non-null numeric `feature_cols` and a boolean `label_col`."""
        total, positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
        if min(positives, total - positives) < MIN_EXAMPLES_PER_OUTCOME:
            return cls(math.log((positives + 1) / (total - positives + 1)), {})
        vectors = train_df.select(
            array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
                "features"
            ),
            F.col(label_col).cast("double").alias("label"),
        )
        # With few features, this Newton (IRLS) solver converges in a few passes, while gradient methods need dozens.
        model = GeneralizedLinearRegression(
            family="binomial", regParam=PRIOR_STRENGTH / total
        ).fit(vectors)
        weights = (
            round(float(weight), WEIGHT_DIGITS)
            for weight in model.coefficients.toArray()
        )
        return cls(
            round(model.intercept, WEIGHT_DIGITS),
            dict(zip(feature_cols, weights, strict=True)),
        )

    @classmethod
    def load(cls, table: Table) -> Scorecard:
        """Load a model written by `save`."""
        weights = dict(map(tuple, table.read().collect()))
        return cls(weights.pop(INTERCEPT), weights)

    def save(self, table: Table) -> None:
        """Overwrite `table` with one row per weight, including the intercept."""
        rows = [(INTERCEPT, self.intercept), *self.weights.items()]
        table.replace(
            create_literal_df(
                table.spark, {"feature": "string", "weight": "double"}, rows
            )
        )

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))


def evaluate_predictions(
    model: Scorecard, scores: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Return one row of evaluation metrics, including whether the model fell back to the base rate.

    ROC AUC is null unless both classes are present.
    """
    eval_df = scores.select(
        F.col(score_col).alias("rawPrediction"),
        F.col(label_col).cast("double").alias("label"),
    )
    total, positives, mean_probability, brier_score = eval_df.selectExpr(
        "count(*)",
        "count_if(label = 1)",
        "avg(rawPrediction)",
        "avg(pow(rawPrediction - label, 2))",
    ).first()
    auc = (
        BinaryClassificationEvaluator().evaluate(eval_df)
        if 0 < positives < total
        else None
    )
    metrics = (total, positives, mean_probability, brier_score, auc, not model.weights)
    return create_literal_df(scores.sparkSession, QUALITY_COLUMNS, [metrics])
