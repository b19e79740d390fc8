"""Metrics of scored DataFrames: accuracy, precision and recall, confusion matrices, R2, and
ROC / precision-recall curves with their areas.

Curves first collapse rows to one per distinct score (a partial aggregate, so ties and hot
scores cost one row per task), then take running sums in descending score order with the
bucketed ``running_totals`` helper, never a single-task window over all scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ranking import running_totals


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ratio(num: Column, den: Column, zero=None) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(zero).cast("double"))


def accuracy(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Fraction of rows with pred equal to label, per ``by`` group; n included."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy"))


def precision_recall(df: DataFrame, label: str, pred: str, positive=1) -> DataFrame:
    """Accuracy, precision and recall of the positive class; a zero denominator gives 0."""
    pos_label = F.col(label) == F.lit(positive)
    pos_pred = F.col(pred) == F.lit(positive)
    agg = df.agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col(label) == F.col(pred)).alias("correct"),
                 F.count_if(pos_label & pos_pred).alias("tp"),
                 F.count_if(pos_pred).alias("pp"),
                 F.count_if(pos_label).alias("ap"))
    return agg.select(_ratio(F.col("correct"), F.col("n"), 0.0).alias("accuracy"),
                      _ratio(F.col("tp"), F.col("pp"), 0.0).alias("precision"),
                      _ratio(F.col("tp"), F.col("ap"), 0.0).alias("recall"))


def confusion_matrix(spark: SparkSession, df: DataFrame, label: str, pred: str,
                     classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts of (actual, predicted) over the full class grid, zero cells included."""
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes],
                                 "actual int, predicted int")
    counts = df.groupBy(F.col(label).cast("int").alias("actual"),
                        F.col(pred).cast("int").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")))


def apply_threshold(score: str | Column, t: float) -> Column:
    """1 when the score is strictly above ``t``, else 0."""
    return (_col(score) > F.lit(t)).cast("int")


def r2_score(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """1 - SSE / (sum of squared deviations of the label from its own mean), per group."""
    err = F.col(label) - F.col(pred)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(1.0) - F.sum(err * err) / (F.var_pop(label) * F.count(F.lit(1)))).alias("r2"))


def score_counts(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """One row per distinct score: positives and negatives holding it."""
    is_pos = (F.col(label) == F.lit(positive))
    return df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(is_pos).alias("pos"), F.count_if(~is_pos).alias("neg"))


def _cumulative(counts: DataFrame) -> DataFrame:
    """Add tp / fp: positives and negatives scoring at or above each threshold."""
    n = counts.count()
    return running_totals(counts, "threshold", {"tp": F.col("pos"), "fp": F.col("neg")},
                          descending=True, n=n)


def _totals(counts: DataFrame) -> DataFrame:
    return counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"),
                      F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))


def roc_curve(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """False and true positive rates at every distinct score, plus the (0, 0) start row.

    Collinear points are kept; tied scores form one point.  Rates past the start row are NULL when
    their denominator is 0.
    """
    counts = score_counts(df, label, score, positive)
    cum = _cumulative(counts)
    totals = F.broadcast(_totals(counts))  # one row
    points = cum.select("threshold", F.col("fp").cast("long").alias("fp"),
                        F.col("tp").cast("long").alias("tp"))
    start = totals.select(F.lit(None).cast("double").alias("threshold"),
                          F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("tp"))
    curve = points.unionByName(start).crossJoin(totals)
    is_start = F.col("threshold").isNull()
    return curve.select("threshold", "fp", "tp",
                        F.when(is_start, 0.0).otherwise(_ratio(F.col("fp"), F.col("N"))).alias("fpr"),
                        F.when(is_start, 0.0).otherwise(_ratio(F.col("tp"), F.col("P"))).alias("tpr"))


def roc_auc(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """Area under the ROC curve by trapezoids: P(random positive outscores a random negative),
    ties counting one half.  NULL when either class is absent."""
    counts = score_counts(df, label, score, positive)
    cum = _cumulative(counts)
    totals = F.broadcast(_totals(counts))
    # Negatives strictly below a threshold: N - fp (fp counts those at or above it).
    area = cum.crossJoin(totals).agg(
        F.sum(F.col("pos") * (F.col("N") - F.col("fp") + F.lit(0.5) * F.col("neg"))).alias("u"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return area.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                              F.col("u") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))


def pr_curve(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """Precision and recall at each distinct score from the highest down to the first at which
    recall reaches 1, plus the end row (NULL threshold, precision 1, recall 0)."""
    counts = score_counts(df, label, score, positive)
    cum = _cumulative(counts)
    totals = F.broadcast(_totals(counts))
    points = (cum.crossJoin(totals)
              .where((F.col("tp") - F.col("pos")) < F.col("P"))
              .select("threshold",
                      (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      _ratio(F.col("tp"), F.col("P")).alias("recall")))
    end = totals.select(F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(end)


def point_near_threshold(curve: DataFrame, t: float = 0.0) -> DataFrame:
    """The curve row whose non-null threshold is closest to ``t``; ties to the smaller threshold."""
    pts = curve.where(F.col("threshold").isNotNull())
    best = pts.agg(F.min_by(F.struct(*[F.col(c) for c in curve.columns]),
                            F.struct(F.abs(F.col("threshold") - F.lit(t)), F.col("threshold"))).alias("b"))
    return best.select("b.*")


def operating_points(roc: DataFrame, pr: DataFrame, min_precision: float = 0.75,
                     max_fpr: float = 0.16) -> DataFrame:
    """Best recall at precision >= ``min_precision``; best TPR at FPR <= ``max_fpr``."""
    r = pr.agg(F.max(F.when(F.col("precision") >= F.lit(min_precision), F.col("recall")))
               .alias("recall_at_precision"))
    t = roc.agg(F.max(F.when(F.col("fpr") <= F.lit(max_fpr), F.col("tpr"))).alias("tpr_at_fpr"))
    return r.crossJoin(t)
