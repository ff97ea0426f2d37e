"""Logistic regression on named feature columns."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from tallyvault.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)

# A small L2 penalty keeps the weights finite when a predictor perfectly separates the classes.
RIDGE = 1e-3

# Training normally converges in tens of iterations. This limit only stops a fit that fails to converge.
MAX_PASSES = 1_000


def warn_if_not_converged(name: str, iterations: int) -> None:
    if iterations >= MAX_PASSES:
        log.warning("%s has not converged after %d passes", name, iterations)


def assemble_features(predictors: Sequence[str]) -> Column:
    return array_to_vector(
        array(*[col(name).cast("double") for name in predictors])
    ).alias("features")


def linear_predictor(
    intercept: float, weights: Sequence[float], predictors: Sequence[str]
) -> Column:
    """Express a fitted linear model as a native column expression, so that scoring stays in whole-stage codegen."""
    terms = [
        float(weight) * col(name)
        for weight, name in zip(weights, predictors, strict=True)
    ]
    return sum(terms, lit(intercept))


def fit(
    df: DataFrame, label: Column, predictors: Sequence[str]
) -> LogisticRegressionModel:
    """Fit a model for the boolean `label`. One all-zero example per class is added so that any input yields a model."""
    labeled_df = df.select(label.cast("long").alias("label"), *predictors)
    classes_df = df.sparkSession.range(0, 2, numPartitions=1).toDF("label")
    dummy_df = classes_df.withColumns(dict.fromkeys(predictors, lit(0)))
    estimator = LogisticRegression(
        family="binomial", regParam=RIDGE, maxIter=MAX_PASSES, tol=1e-6
    )
    with ScratchSpace(df.sparkSession) as scratch:
        training_df = scratch.store(labeled_df.unionByName(dummy_df))
        model = estimator.fit(
            training_df.select("label", assemble_features(predictors))
        )
    warn_if_not_converged("the logistic regression", model.summary.totalIterations)
    return model


def predict_probability(
    model: LogisticRegressionModel, predictors: Sequence[str]
) -> Column:
    """Return the predicted probability of the positive class."""
    return 1 / (
        1
        + exp(
            -linear_predictor(model.intercept, model.coefficients.toArray(), predictors)
        )
    )
