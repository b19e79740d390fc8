"""Rare-class evaluation on card payments: fraud rate, majority baseline, thresholded
predictions, confusion matrix, ROC and precision-recall curves, operating points, a logistic
fraud model and a cross-validated recall grid.

The curve jobs evaluate a fixed stand-in score, (V4 - V14) - V12, so their output is fully
determined by the table; ``fraud_detection_study`` supplies model probabilities instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.metrics.binary import (
    apply_threshold,
    confusion_matrix,
    operating_points,
    point_near_threshold,
    pr_curve,
    precision_recall,
    roc_auc,
    roc_curve,
)
from ledgerline.models.classifiers import fit_logistic_pipeline, majority_class, positive_probability
from ledgerline.models.kernel import fit_kernel_classifier
from ledgerline.operators.sampling import exact_holdout, split_frames
from ledgerline.selection.crossval import grid_search
from ledgerline.session import new_run_path, write_reports
from ledgerline.sources.schemas import CARD_FEATURES
from ledgerline.sources.tables import read_table

TABLE = "card_txns"
KEY = "txn_id"
LABEL = "Class"
THRESHOLD = 2.0


def card_payments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TABLE)


def fraud_positive_rate(spark: SparkSession, base: str) -> DataFrame:
    """Payments, frauds and the fraud rate."""
    df = card_payments(spark, base).select(LABEL)
    return df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("frauds")).select(
        "n", "frauds", F.when(F.col("n") > 0, F.col("frauds") / F.col("n")).alias("rate"))


FRAUD_POSITIVE_RATE_SQL = """
SELECT count(*) AS n, count(*) FILTER (WHERE Class = 1) AS frauds,
  (count(*) FILTER (WHERE Class = 1)) / count(*) AS rate FROM card_txns
"""


def fraud_majority_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and fraud recall of always predicting the most frequent class."""
    df = card_payments(spark, base).select(LABEL)
    mode = F.broadcast(majority_class(df, LABEL))  # one row
    return df.crossJoin(mode).agg(
        F.first("predicted").cast("int").alias("predicted"),
        F.avg((F.col(LABEL) == F.col("predicted")).cast("double")).alias("accuracy"),
        F.count_if((F.col(LABEL) == 1) & (F.col("predicted") == 1)).alias("tp"),
        F.count_if(F.col(LABEL) == 1).alias("p"),
    ).select("predicted", "accuracy",
             F.when(F.col("p") > 0, F.col("tp") / F.col("p")).otherwise(0.0).alias("recall"))


FRAUD_MAJORITY_BASELINE_SQL = """
WITH m AS (SELECT Class AS predicted FROM card_txns GROUP BY Class
           ORDER BY count(*) DESC, Class LIMIT 1)
SELECT CAST(m.predicted AS INTEGER) AS predicted,
  avg(CAST(c.Class = m.predicted AS DOUBLE)) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE c.Class = 1) > 0
       THEN (count(*) FILTER (WHERE c.Class = 1 AND m.predicted = 1)) / (count(*) FILTER (WHERE c.Class = 1))
       ELSE 0.0 END AS recall
FROM card_txns c, m GROUP BY m.predicted
"""


def stand_in_score(df: DataFrame) -> DataFrame:
    """Rows with ``score`` = (V4 - V14) - V12, a fixed linear score of the payment."""
    return df.withColumn("score", (F.col("V4") - F.col("V14")) - F.col("V12"))


def fraud_threshold_predictions(spark: SparkSession, base: str, t: float = THRESHOLD) -> DataFrame:
    """Per payment: Class, the stand-in score and pred = 1 when score > t strictly."""
    df = stand_in_score(card_payments(spark, base).select(KEY, LABEL, "V4", "V12", "V14"))
    return df.select(KEY, LABEL, "score", apply_threshold("score", t).alias("pred"))


FRAUD_THRESHOLD_PREDICTIONS_SQL = """
SELECT txn_id, Class, (V4 - V14) - V12 AS score, CAST((V4 - V14) - V12 > 2.0 AS INTEGER) AS pred
FROM card_txns
"""

_SCORED_SQL = "(SELECT txn_id, Class, (V4 - V14) - V12 AS score, CAST((V4 - V14) - V12 > 2.0 AS INTEGER) AS pred FROM card_txns)"


def fraud_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Counts of actual against predicted class, all four cells present."""
    return confusion_matrix(spark, fraud_threshold_predictions(spark, base), LABEL, "pred")


FRAUD_CONFUSION_MATRIX_SQL = f"""
WITH g AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
  (SELECT count(*) FROM {_SCORED_SQL} s WHERE s.Class = g.actual AND s.pred = g.predicted) AS n
FROM g
"""


def fraud_precision_recall(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, precision and recall of the fraud class for the thresholded predictions."""
    return precision_recall(fraud_threshold_predictions(spark, base), LABEL, "pred")


FRAUD_PRECISION_RECALL_SQL = f"""
SELECT avg(CAST(pred = Class AS DOUBLE)) AS accuracy,
  coalesce((count(*) FILTER (WHERE pred = 1 AND Class = 1)) / nullif(count(*) FILTER (WHERE pred = 1), 0), 0.0) AS precision,
  coalesce((count(*) FILTER (WHERE pred = 1 AND Class = 1)) / nullif(count(*) FILTER (WHERE Class = 1), 0), 0.0) AS recall
FROM {_SCORED_SQL}
"""


def fraud_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of the stand-in score at every distinct threshold, plus the start row."""
    return roc_curve(fraud_threshold_predictions(spark, base), LABEL, "score")


_CUM_SQL = f"""cum AS (
  SELECT score AS threshold, pos, neg,
    sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
  FROM (SELECT score, count(*) FILTER (WHERE Class = 1) AS pos, count(*) FILTER (WHERE Class <> 1) AS neg
        FROM {_SCORED_SQL} GROUP BY score)
), tot AS (SELECT count(*) FILTER (WHERE Class = 1) AS P, count(*) FILTER (WHERE Class <> 1) AS N
           FROM {_SCORED_SQL})"""

FRAUD_ROC_CURVE_SQL = f"""
WITH {_CUM_SQL}
SELECT threshold, CAST(fp AS BIGINT) AS fp, CAST(tp AS BIGINT) AS tp,
  CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM cum, tot
UNION ALL
SELECT NULL, 0, 0, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM tot
"""


def fraud_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Area under the stand-in score's ROC curve."""
    return roc_auc(fraud_threshold_predictions(spark, base), LABEL, "score")


FRAUD_ROC_AUC_SQL = f"""
WITH {_CUM_SQL}
SELECT CASE WHEN max(P) > 0 AND max(N) > 0
  THEN sum(pos * (N - fp + 0.5 * neg)) / (max(P) * max(N)) END AS auc
FROM cum, tot
"""


def fraud_pr_curve(spark: SparkSession, base: str) -> DataFrame:
    """Precision-recall points of the stand-in score up to full recall, plus the end row."""
    return pr_curve(fraud_threshold_predictions(spark, base), LABEL, "score")


FRAUD_PR_CURVE_SQL = f"""
WITH {_CUM_SQL}
SELECT threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall
FROM cum, tot WHERE tp - pos < P
UNION ALL SELECT NULL, 1.0, 0.0
"""


def pr_point_near_zero(spark: SparkSession, base: str, t: float = 0.0) -> DataFrame:
    """The precision-recall point whose threshold is closest to ``t`` (ties to the smaller)."""
    return point_near_threshold(fraud_pr_curve(spark, base), t)


PR_POINT_NEAR_ZERO_SQL = f"""
WITH {_CUM_SQL}, pr AS (
  SELECT threshold, tp / (tp + fp) AS precision, tp / P AS recall FROM cum, tot WHERE tp - pos < P)
SELECT threshold, precision, recall FROM pr ORDER BY abs(threshold), threshold LIMIT 1
"""


def fraud_operating_points(spark: SparkSession, base: str) -> DataFrame:
    """Best recall at precision >= 0.75 and best TPR at FPR <= 0.16 of the stand-in score."""
    return operating_points(fraud_roc_curve(spark, base), fraud_pr_curve(spark, base), 0.75, 0.16)


FRAUD_OPERATING_POINTS_SQL = f"""
WITH {_CUM_SQL},
pr AS (SELECT tp / (tp + fp) AS precision, tp / P AS recall FROM cum, tot WHERE tp - pos < P
       UNION ALL SELECT 1.0, 0.0),
roc AS (SELECT fp / N AS fpr, tp / P AS tpr FROM cum, tot UNION ALL SELECT 0.0, 0.0)
SELECT (SELECT max(recall) FROM pr WHERE precision >= 0.75) AS recall_at_precision,
       (SELECT max(tpr) FROM roc WHERE fpr <= 0.16) AS tpr_at_fpr
"""


def fraud_split(spark: SparkSession, base: str, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(train, test) card payments: exactly ceil(0.25 n) in test, by a seeded hash of txn_id."""
    df = card_payments(spark, base).withColumn("label", F.col(LABEL).cast("double"))
    return split_frames(exact_holdout(df, KEY, 0.25, seed))


def fraud_detection_study(spark: SparkSession, base: str, seed: int = 0, C: float = 1.0,
                          target: str | None = None) -> DataFrame:
    """Logistic fraud model (L2, C = 1) on 75% of payments; fraud probability of each test payment.

    Returns the table ``scores`` that it writes under ``target`` (a new folder under the output
    root when not given).  Beside it stand the study's reports: ``fraud_rate``,
    ``majority_baseline``, ``kernel_confusion_matrix``, ``roc_curve``, ``pr_curve``,
    ``operating_points`` and ``recall_grid``.
    """
    target = target or new_run_path(spark, "fraud_study")
    train, test = fraud_split(spark, base, seed)
    model = fit_logistic_pipeline(train, CARD_FEATURES, "label", C=C, penalty="l2")
    write_reports({"scores": model.transform(test).select(KEY, LABEL, positive_probability().alias("score"))}, target)
    scores = spark.read.parquet(f"{target}/scores")
    write_reports({"roc_curve": roc_curve(scores, LABEL, "score"), "pr_curve": pr_curve(scores, LABEL, "score")}, target)
    roc, pr = (spark.read.parquet(f"{target}/{name}") for name in ("roc_curve", "pr_curve"))
    write_reports({"fraud_rate": fraud_positive_rate(spark, base),
                   "majority_baseline": fraud_majority_baseline(spark, base),
                   "kernel_confusion_matrix": fraud_kernel_confusion_matrix(spark, base, seed),
                   "operating_points": operating_points(roc, pr, 0.75, 0.16),
                   "recall_grid": fraud_recall_grid_search(spark, base, seed)}, target)
    return scores


def fraud_recall_grid_search(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Mean 3-fold fraud recall of logistic models over C x penalty on the training split."""
    train, _ = fraud_split(spark, base, seed)
    grid = [{"C": c, "penalty": p} for c in (0.01, 0.1, 1.0, 10.0, 100.0) for p in ("l1", "l2")]
    scores = grid_search(train, KEY, "label", CARD_FEATURES, grid, metric="recall", k=3, seed=seed)
    return scores.select(F.col("C").cast("double"), F.col("penalty"),
                         F.col("mean_score").alias("mean_recall"), "best")


def fraud_kernel_confusion_matrix(spark: SparkSession, base: str, seed: int = 0, C: float = 100.0,
                                  gamma: float = 0.01, threshold: float | None = None) -> DataFrame:
    """Confusion matrix of an approximate RBF-kernel classifier on the held-out payments,
    predicting fraud when its margin is strictly above ``threshold``.

    ``Amount`` is scaled by its spread in training, as the kernel would otherwise see little else.
    Without a threshold, the one is taken above which the share of training payments is that of
    training frauds.
    """
    train, test = fraud_split(spark, base, seed)
    stats = train.agg(F.stddev_pop("Amount").alias("spread"), F.avg("label").alias("rate")).first()
    train, test = (df.withColumn("Amount", F.col("Amount") / (stats["spread"] or 1.0)) for df in (train, test))
    clf = fit_kernel_classifier(train, CARD_FEATURES, "label", C=C, gamma=gamma, seed=seed)
    if threshold is None:
        threshold = clf.transform(train).approxQuantile("margin", [1.0 - (stats["rate"] or 0.0)], 1e-4)[0]
    scored = clf.transform(test).withColumn("pred", apply_threshold("margin", threshold))
    return confusion_matrix(spark, scored, LABEL, "pred")


def fraud_model_report(spark: SparkSession, base: str, seed: int = 0, target: str | None = None) -> DataFrame:
    """A majority baseline, the logistic model and a kernel classifier on the held-out payments, one row each.

    The baseline always predicts the commonest training class.  The logistic model predicts fraud above
    a probability of 0.5, the kernel classifier (C = 1, width 1 / features) above a margin of 0.  Under
    ``target`` (a new folder under the output root when not given) stand each fitted model's
    ``<model>_scores``, ``<model>_roc_curve`` and ``<model>_pr_curve``, and ``recall_grid``.
    """
    target = target or new_run_path(spark, "fraud_models")
    train, test = fraud_split(spark, base, seed)
    logistic = fit_logistic_pipeline(train, CARD_FEATURES, "label", C=1.0, penalty="l2")
    kernel = fit_kernel_classifier(train, CARD_FEATURES, "label", C=1.0, seed=seed)
    write_reports({
        "logistic_scores": logistic.transform(test).select(KEY, LABEL, positive_probability().alias("score")),
        "kernel_scores": kernel.transform(test).select(KEY, LABEL, F.col("margin").alias("score")),
        "recall_grid": fraud_recall_grid_search(spark, base, seed)}, target)
    scores = {name: spark.read.parquet(f"{target}/{name}_scores") for name in ("logistic", "kernel")}
    write_reports({f"{name}_{curve.__name__}": curve(rows, LABEL, "score")
                   for name, rows in scores.items() for curve in (roc_curve, pr_curve)}, target)
    commonest = majority_class(train, LABEL).first()["predicted"]
    baseline = scores["logistic"].withColumn("score", F.lit(float(commonest)))
    reports = [_model_row("majority", baseline, 0.5, roc_curve(baseline, LABEL, "score"), pr_curve(baseline, LABEL, "score"))]
    for name, threshold in (("logistic", 0.5), ("kernel", 0.0)):
        roc, pr = (spark.read.parquet(f"{target}/{name}_{curve}_curve") for curve in ("roc", "pr"))
        reports.append(_model_row(name, scores[name], threshold, roc, pr))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def _model_row(model: str, scored: DataFrame, threshold: float, roc: DataFrame, pr: DataFrame) -> DataFrame:
    """One row: counts and rates at the threshold, and what the curves give; the latter null if a class is absent."""
    fraud, flagged = F.col(LABEL) == 1, F.col("score") > threshold
    counts = scored.agg(F.count("*").alias("n"), F.count_if(~fraud & ~flagged).alias("tn"), F.count_if(~fraud & flagged).alias("fp"),
                        F.count_if(fraud & ~flagged).alias("fn"), F.count_if(fraud & flagged).alias("tp"))

    def rate(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.expr(part), F.expr(whole)), F.lit(0.0))

    both = F.expr("tp + fn > 0 and tn + fp > 0")
    joined = counts.crossJoin(roc_auc(scored, LABEL, "score")).crossJoin(operating_points(roc, pr))   # one row each
    return joined.select(F.lit(model).alias("model"), "n", "tn", "fp", "fn", "tp", rate("tn + tp", "n").alias("accuracy"),
                         rate("tp", "tp + fn").alias("recall"), rate("tp", "tp + fp").alias("precision"),
                         *(F.when(both, F.col(c)).alias(c) for c in ("auc", "recall_at_precision", "tpr_at_fpr")))
