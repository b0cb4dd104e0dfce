"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

_REG_PARAM = 1e-3
# Floating-point sums across tasks vary slightly between runs, so round the coefficients for reproducibility.
_COEFFICIENT_DIGITS = 4


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as an expression over ``features``.

    If either class is missing from the examples, return the Laplace-smoothed positive rate instead.
    """
    [(num_examples, num_positives)] = examples.agg(
        count("*"), count_if(label_col)
    ).collect()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    training_df = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REG_PARAM, family="binomial").fit(training_df)
    weights = model.coefficients.toArray().round(_COEFFICIENT_DIGITS).tolist()
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, _COEFFICIENT_DIGITS)))))
