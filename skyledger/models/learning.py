"""Shared helpers for supervised models: missing-feature handling and a time-based split."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    make_date,
    when,
    zeroifnull,
)

from skyledger.sources.scratch import stash

# Models are trained on earlier years and score this year onwards.
FIRST_SCORED_YEAR = 2019

# Minimal L2 regularisation to keep the fit stable with constant or collinear features.
_RIDGE_PENALTY = 1e-4


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to [`low`, `high`], preserving nulls, to limit the influence of outliers."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def predict_value(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    first_year: int,
    default: float,
) -> DataFrame:
    """Train a linear model on rows before `first_year` and return the rest with a `prediction`.

    If there is no training data, the prediction is `default`.
    """
    regression = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    return _fit_and_predict(
        examples, features, label, first_year, default, regression, lambda x: x
    )


def predict_probability(
    examples: DataFrame, features: Sequence[Column], label: Column, first_year: int
) -> DataFrame:
    """Like `predict_value`, but use logistic regression for the probability that `label` is true."""

    def sigmoid(log_odds: Column) -> Column:
        return 1 / (1 + exp(-log_odds))

    regression = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
    return _fit_and_predict(
        examples, features, label, first_year, 0.5, regression, sigmoid
    )


def _fit_and_predict(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    first_year: int,
    default: float,
    estimator: Estimator,
    inverse_link: Callable[[Column], Column],
) -> DataFrame:
    feature_names = [f"feature_{i}" for i in range(len(features))]
    columns = {**dict(zip(feature_names, features)), "label": label}
    dataset = stash(
        examples.withColumns({name: c.cast("double") for name, c in columns.items()})
    )
    is_scored = col("obs_date") >= make_date(lit(first_year), lit(1), lit(1))
    training = dataset.filter(~is_scored & isnotnull("label"))

    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        prediction = lit(default if min_label is None else min_label)
    else:
        # Impute nulls with zero and add indicators so the model can learn from missingness.
        inputs = [
            *map(zeroifnull, feature_names),
            *[isnull(name).cast("double") for name in feature_names],
        ]
        vector = array_to_vector(array(*inputs))
        model = estimator.fit(training.select(vector.alias("features"), "label"))
        # Score with column arithmetic to stay within whole-stage codegen.
        terms = [
            term * float(weight) for term, weight in zip(inputs, model.coefficients)
        ]
        prediction = inverse_link(sum(terms, lit(model.intercept)))
    return dataset.filter(is_scored).withColumn("prediction", prediction)
