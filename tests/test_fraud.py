"""Card-payment jobs: SQL cross-checks for the curve and count jobs, and quality laws for
the fitted models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from ledgerline.metrics.binary import pr_curve, roc_auc, roc_curve
from ledgerline.plans import fraud

CASES = [
    (fraud.fraud_positive_rate, fraud.FRAUD_POSITIVE_RATE_SQL, None),
    (fraud.fraud_majority_baseline, fraud.FRAUD_MAJORITY_BASELINE_SQL, None),
    (fraud.fraud_threshold_predictions, fraud.FRAUD_THRESHOLD_PREDICTIONS_SQL, ["txn_id"]),
    (fraud.fraud_confusion_matrix, fraud.FRAUD_CONFUSION_MATRIX_SQL, ["actual", "predicted"]),
    (fraud.fraud_precision_recall, fraud.FRAUD_PRECISION_RECALL_SQL, None),
    (fraud.fraud_roc_curve, fraud.FRAUD_ROC_CURVE_SQL, ["threshold"]),
    (fraud.fraud_roc_auc, fraud.FRAUD_ROC_AUC_SQL, None),
    (fraud.fraud_pr_curve, fraud.FRAUD_PR_CURVE_SQL, ["threshold"]),
    (fraud.pr_point_near_zero, fraud.PR_POINT_NEAR_ZERO_SQL, None),
    (fraud.fraud_operating_points, fraud.FRAUD_OPERATING_POINTS_SQL, None),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base).execute(sql).df(), key)


def test_auc_worked_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert roc_auc(df, "y", "s").first()["auc"] == pytest.approx(0.875)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.5)], "y int, s double")
    assert roc_auc(df, "y", "s").first()["auc"] is None


def test_curves_across_buckets_match_single_task(spark):
    """The bucketed running sums give the same curve as the one-task computation."""
    from ledgerline.operators import ranking
    rows = [(i % 7 == 0 and 1 or 0, float((i * 37) % 101)) for i in range(3000)]
    df = spark.createDataFrame(rows, "y int, s double")
    one = sorted(map(tuple, roc_curve(df, "y", "s").collect()), key=lambda r: (r[0] is None, r[0]))
    old = ranking._bucket_count
    ranking._bucket_count = lambda n, per: 7
    try:
        many = sorted(map(tuple, roc_curve(df, "y", "s").collect()), key=lambda r: (r[0] is None, r[0]))
        pr_many = pr_curve(df, "y", "s").count()
    finally:
        ranking._bucket_count = old
    assert one == many
    assert pr_many == pr_curve(df, "y", "s").count()


def test_detection_study_quality(spark, sf001):
    out = fraud.fraud_detection_study(spark, sf001)
    n = out.count()
    total = spark.read.parquet(sf001 + "/card_txns.parquet").count()
    assert n == -(-total // 4)
    assert out.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    frauds = out.where("Class = 1").count()
    auc = roc_auc(out, "Class", "score").first()["auc"]
    if frauds >= 30:
        assert auc >= 0.9
    else:
        assert auc is None or auc > 0.5


def test_recall_grid_shape(spark, tiny):
    out = fraud.fraud_recall_grid_search(spark, tiny).collect()
    assert len(out) == 10
    assert sum(r["best"] for r in out) == 1
    assert all(0.0 <= r["mean_recall"] <= 1.0 for r in out)


def test_curve_starts_at_zero_when_a_class_is_absent(spark):
    from ledgerline.metrics.binary import roc_curve
    df = spark.createDataFrame([(0, 0.1), (0, 0.7)], "label int, score double")
    start = roc_curve(df, "label", "score").where("threshold is null").first()
    assert (start["fpr"], start["tpr"]) == (0.0, 0.0)


def test_detection_study_reports(spark, tiny, tmp_path):
    fraud.fraud_detection_study(spark, tiny, target=str(tmp_path))
    reports = {name: spark.read.parquet(f"{tmp_path}/{name}").collect() for name in (
        "fraud_rate", "majority_baseline", "kernel_confusion_matrix", "roc_curve", "pr_curve",
        "operating_points", "recall_grid")}
    assert len(reports["kernel_confusion_matrix"]) == 4 and len(reports["recall_grid"]) == 10
    assert all(reports.values())


def test_kernel_classifier_finds_frauds(spark, sf01):
    cells = {(r["actual"], r["predicted"]): r["n"] for r in fraud.fraud_kernel_confusion_matrix(spark, sf01).collect()}
    flagged = cells[0, 1] + cells[1, 1]
    rate = (cells[1, 0] + cells[1, 1]) / sum(cells.values())
    assert cells[1, 1] / flagged >= 10 * rate
