"""Mushroom edibility: one-hot encoding of the 22 attributes, a full-depth Gini decision tree
and its most important features, an approximate RBF-kernel classifier, and a validation
curve over the kernel width with the underfit / overfit / best width it implies.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.models.classifiers import FEATURES, decision_tree
from ledgerline.models.kernel import fit_kernel_classifier, fit_on_features, random_fourier_features
from ledgerline.operators.features import long_one_hot, one_hot_vector
from ledgerline.operators.sampling import exact_holdout, exact_sample, split_frames, stratified_folds
from ledgerline.selection.crossval import diagnose_fit, mean_score, fold_scores
from ledgerline.sources.schemas import FUNGI_ATTRIBUTES
from ledgerline.session import right_size
from ledgerline.sources.tables import read_table

TABLE = "fungi"
KEY = "specimen_id"
ONE_HOT = "one_hot"
GAMMAS = (1e-4, 1e-3, 1e-2, 1e-1, 1.0, 10.0)


def specimens(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TABLE)


def fungi_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Long one-hot: (specimen_id, attribute_value feature, indicator) over every observed pair."""
    return long_one_hot(specimens(spark, base), KEY, FUNGI_ATTRIBUTES)


FUNGI_ONE_HOT_SQL = """
WITH p AS (
  SELECT specimen_id, a.attribute, a.value FROM fungi,
  LATERAL (SELECT unnest([""" + ", ".join(f"'{c}'" for c in FUNGI_ATTRIBUTES) + """]) AS attribute,
                  unnest([""" + ", ".join(FUNGI_ATTRIBUTES) + """]) AS value) a
), v AS (SELECT DISTINCT attribute, value AS term FROM p WHERE value IS NOT NULL)
SELECT p.specimen_id, v.attribute || '_' || v.term AS feature,
  CAST(coalesce(p.value = v.term, false) AS INTEGER) AS indicator
FROM p JOIN v ON p.attribute = v.attribute
"""


def encoded(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    """Specimens with the one-hot ``features`` vector, the same as the array ``one_hot``, a ``label``
    (poisonous = 1), and the names of the features."""
    wide, names = one_hot_vector(specimens(spark, base), FUNGI_ATTRIBUTES, FEATURES)
    return wide.select(KEY, "class", FEATURES, vector_to_array(FEATURES).alias(ONE_HOT),
                       (F.col("class") == "p").cast("double").alias("label")), names


def _tree_split(spark: SparkSession, base: str, seed: int):
    wide, names = encoded(spark, base)
    train, test = split_frames(exact_holdout(wide.drop(ONE_HOT), KEY, 0.25, seed))
    model = decision_tree(label="label", seed=seed, max_depth=30).fit(train)
    return model, test, names


def fungi_decision_tree(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Full-depth Gini tree on 75% of specimens; predicted class of each held-out specimen."""
    model, test, _ = _tree_split(spark, base, seed)
    return model.transform(test).select(
        KEY, "class", F.when(F.col("prediction") == 1.0, "p").otherwise("e").alias("predicted"))


def fungi_top_features(spark: SparkSession, base: str, seed: int = 0, k: int = 5) -> DataFrame:
    """The five one-hot features with the largest Gini importance in the fitted tree, 0 for those it doesn't use."""
    model, _, names = _tree_split(spark, base, seed)
    imp = model.featureImportances.toArray()
    ranked = sorted(((float(v), n) for v, n in zip(imp, names)), key=lambda t: (-t[0], t[1]))[:k]
    return spark.createDataFrame([(i + 1, n, v) for i, (v, n) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def fungi_rbf_svm(spark: SparkSession, base: str, seed: int = 0, gamma: float | None = None) -> DataFrame:
    """Approximate RBF-kernel classifier (C = 1) on 75% of specimens; margin and class of the rest."""
    wide, _ = encoded(spark, base)
    train, test = split_frames(exact_holdout(wide.drop(FEATURES), KEY, 0.25, seed))
    clf = fit_kernel_classifier(train, ONE_HOT, "label", C=1.0, gamma=gamma, seed=seed)
    out = clf.transform(test.select(KEY, "class", ONE_HOT))
    return out.select(KEY, "class", "margin",
                      F.when(F.col("margin") > 0, "p").otherwise("e").alias("predicted"))


def _svc_fit(train: DataFrame, params: dict):
    return fit_on_features(train, "label", C=1.0, n=params["rows"])


def fungi_gamma_validation_curve(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Mean 3-fold train and validation accuracy of the kernel classifier for six widths,
    on a seeded 25% sample of specimens."""
    wide, _ = encoded(spark, base)
    sample = exact_sample(wide, KEY, 0.25, seed).select(KEY, "label", ONE_HOT)
    curve = _validation(sample, seed)
    return curve.select(F.col("gamma"), F.col("train_score").alias("train_accuracy"),
                        F.col("validation_score").alias("validation_accuracy"))


def _validation(sample: DataFrame, seed: int) -> DataFrame:
    """The fold loop over kernel widths.  The feature map depends on gamma but not on the
    training rows, so it is computed once per gamma for the whole sample and cached; the
    three folds of every gamma then fit and score on those cached features."""
    spark = sample.sparkSession
    n = sample.count()
    folded = right_size(stratified_folds(sample, KEY, "label", 3, seed, n=n), n).cache()
    frames = [random_fourier_features(folded, ONE_HOT, g, seed=seed).select("fold", "label", "rff").cache()
              for g in GAMMAS]
    settings = [{"gamma": g} for g in GAMMAS]
    try:
        scores = fold_scores(frames, "label", settings, _svc_fit, "accuracy", 3, train_scores=True)
    finally:
        for f in frames:
            f.unpersist()
        folded.unpersist()
    rows = [(float(g), mean_score(scores, i, "train"), mean_score(scores, i, "validation"))
            for i, g in enumerate(GAMMAS)]
    return spark.createDataFrame(rows, "gamma double, train_score double, validation_score double")


def gamma_fit_diagnosis(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Underfit, overfit and best kernel width from the validation curve (ties to the smallest)."""
    curve = fungi_gamma_validation_curve(spark, base, seed)
    return diagnose_fit(curve, "gamma", "train_accuracy", "validation_accuracy")


__all__ = ["fungi_one_hot", "fungi_decision_tree", "fungi_top_features", "fungi_rbf_svm",
           "fungi_gamma_validation_curve", "gamma_fit_diagnosis"]
