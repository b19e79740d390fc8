"""Classifier fits on ``pyspark.ml``, parameterised the way the modelling work states them.

* ``logistic``: the penalty is given as C, the inverse strength on the *summed* log-loss
  (objective  penalty(w) + C * sum(loss)).  Spark minimises  mean(loss) + regParam * penalty(w),
  so regParam = 1 / (C * n) with n the rows of that fit; ``standardization=False`` keeps the
  penalty on the raw coefficients, and the intercept is never penalised.
* ``majority_class``: always the most frequent label, ties to the smaller value.
* Trees and forests: Gini impurity, seeded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "features"


def assembler(cols: Sequence[str], output: str = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error")


def logistic(C: float = 1.0, penalty: str = "l2", n: int = 1, tol: float = 1e-6,
             max_iter: int = 200, label: str = "label", features: str = FEATURES,
             weight: str | None = None) -> LogisticRegression:
    """Binary logistic regression with an unpenalised intercept and C given per summed loss."""
    if penalty not in ("l1", "l2"):
        raise ValueError("penalty must be 'l1' or 'l2'")
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, regParam=1.0 / (C * max(1, n)),
        elasticNetParam=1.0 if penalty == "l1" else 0.0, standardization=False,
        fitIntercept=True, tol=tol, maxIter=max_iter, family="binomial")
    if weight:
        lr.setWeightCol(weight)
    return lr


def fit_logistic_pipeline(df: DataFrame, feature_cols: Sequence[str], label: str, *,
                          C: float = 1.0, penalty: str = "l2", tol: float = 1e-6,
                          max_iter: int = 200, n: int | None = None) -> PipelineModel:
    """Assemble ``feature_cols`` and fit ``logistic``; n is counted when not given."""
    if n is None:
        n = df.count()
    pipe = Pipeline(stages=[assembler(feature_cols),
                            logistic(C, penalty, n, tol, max_iter, label=label)])
    return pipe.fit(df)


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a probability vector column."""
    return vector_to_array(F.col(col))[1]


def decision_tree(label: str = "label", features: str = FEATURES, seed: int = 0,
                  max_depth: int = 30, max_bins: int = 32, min_instances: int = 1) -> DecisionTreeClassifier:
    """Gini tree grown to ``max_depth`` (30 is Spark's ceiling, deep enough to be unlimited in practice)."""
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins,
                                  minInstancesPerNode=min_instances, seed=seed)


def random_forest(label: str = "label", features: str = FEATURES, trees: int = 10, seed: int = 0,
                  max_depth: int = 12) -> RandomForestClassifier:
    """Bootstrapped Gini forest considering sqrt(features) per split."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees,
                                  featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True,
                                  maxDepth=max_depth, seed=seed)


def majority_class(df: DataFrame, label: str) -> DataFrame:
    """One row: the most frequent label value, ties to the smaller value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by(F.col(label), F.struct(-F.col("n"), F.col(label))).alias("predicted"))
