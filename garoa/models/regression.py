"""Linear models that are fitted with Spark ML and applied as plain column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit, zeroifnull

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """An intercept and per-feature weights. Nulls are treated as 0, so centre features on zero."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        terms = (weight * zeroifnull(name) for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.score()))


def _fit(
    estimator: Estimator, df: DataFrame, features: Sequence[str], target: Column
) -> LinearModel:
    train_df = df.filter(target.isNotNull()).select(
        array_to_vector(array(*map(zeroifnull, features))).alias("features"),
        target.cast("double").alias("label"),
    )
    if train_df.isEmpty():
        return LinearModel()
    model = estimator.fit(train_df)
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights)))


def fit_linear(df: DataFrame, features: Sequence[str], target: Column) -> LinearModel:
    """Fit least squares in one pass over the labelled rows. If there are none, the score is 0."""
    return _fit(
        GeneralizedLinearRegression(regParam=_RIDGE_PENALTY), df, features, target
    )


def fit_logistic(df: DataFrame, features: Sequence[str], target: Column) -> LinearModel:
    """Fit logistic regression on the labelled rows. If there are none, the probability is 0.5."""
    estimator = LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4)
    return _fit(estimator, df, features, target)
