"""Logistic regression on named numeric columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit

from tillworks.sources.scratch import materialize, scratch_scope

# A small ridge (L2) penalty keeps the weights finite when the classes are perfectly separable.
RIDGE = 1e-4
WEIGHT_TOLERANCE = 0.01


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model that scores rows with a native column expression."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label_col: str
) -> LogisticModel:
    """Fit a model to binary `label_col`, using the smoothed base rate if a class is missing."""
    with scratch_scope():
        train = materialize(
            df.select(*features, col(label_col).cast("double").alias("label"))
        )
        total, positives = train.agg(count("*"), count_if(col("label") == 1)).first()
        if positives in (0, total):
            return LogisticModel(log((positives + 1) / (total - positives + 1)), {})
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train)
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=RIDGE, tol=WEIGHT_TOLERANCE
        )
        model = regression.fit(vectors)
        return LogisticModel(
            model.intercept, dict(zip(features, map(float, model.coefficients)))
        )


def log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
