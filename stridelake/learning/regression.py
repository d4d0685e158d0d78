"""Linear models trained with MLlib and returned as column expressions, so scoring needs no UDF."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.session import checkpoint_rows


def fit_linear(
    training: DataFrame, features: Sequence[str], label: str
) -> Column | None:
    """Fit a least-squares model and return its prediction column, or None if `training` is empty."""
    if training.isEmpty():
        return None
    model = LinearRegression(solver="normal").fit(
        _assemble_features(training, features, label)
    )
    return _linear_predictor(model, features)


def fit_logistic(
    training: DataFrame, features: Sequence[str], label: str
) -> Column | None:
    """Return the fitted probability that `label` is true, or None if either class is missing.

    Duplicate examples are first aggregated into weighted rows. When the features are small counts,
    the cost of each solver iteration is then independent of the number of users.
    """
    weighted = checkpoint_rows(
        training.groupBy(*features, label).agg(F.count("*").alias("weight"))
    )
    if weighted.select(label).distinct().count() < 2:
        return None
    # Light regularization keeps the coefficients finite when the classes are perfectly separable.
    estimator = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4)
    model = estimator.fit(_assemble_features(weighted, features, label))
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def _assemble_features(
    training: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(
        training.withColumn("label", F.col(label).cast("double"))
    )


def _linear_predictor(model, features: Sequence[str]) -> Column:
    terms = (
        f"{float(weight)!r}D * {name}"
        for weight, name in zip(model.coefficients, features)
    )
    return F.expr(" + ".join([f"{float(model.intercept)!r}D", *terms]))
