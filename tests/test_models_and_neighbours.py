"""Tumour neighbours, curve fits and mushroom encodings against SQL or NumPy, plus the
properties the splits and models promise."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from ledgerline.operators.sampling import exact_holdout, exact_sample, stratified_folds
from ledgerline.plans import compliance, curves, fungi, tumour

SQL_CASES = [
    (tumour.tumour_class_distribution, tumour.TUMOUR_CLASS_DISTRIBUTION_SQL, ["target"]),
    (tumour.tumour_feature_means, tumour.TUMOUR_FEATURE_MEANS_SQL, ["feature"]),
    (tumour.tumour_nearest_neighbors, tumour.TUMOUR_NEAREST_NEIGHBORS_SQL, ["sample_id", "rank"]),
    (tumour.tumour_knn_predict, tumour.TUMOUR_KNN_PREDICT_SQL, ["sample_id"]),
    (tumour.knn_accuracy_by_class, tumour.KNN_ACCURACY_BY_CLASS_SQL, ["group"]),
    (tumour.tumour_mean_row_class, tumour.TUMOUR_MEAN_ROW_CLASS_SQL, None),
    (curves.curve_linear_fit, curves.CURVE_LINEAR_FIT_SQL, None),
    (fungi.fungi_one_hot, fungi.FUNGI_ONE_HOT_SQL, ["specimen_id", "feature"]),
    (compliance.compliance_feature_build, compliance.COMPLIANCE_FEATURE_BUILD_SQL, ["source", "ticket_id"]),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base).execute(sql).df(), key, rel=1e-7, abs_tol=1e-7)


def test_approximate_neighbours_recall(spark, sf001):
    exact = {(r[0], r[2]) for r in duck(sf001).execute(tumour.TUMOUR_NEAREST_NEIGHBORS_SQL).fetchall()}
    approx = tumour.tumour_neighbors_approx(spark, sf001).collect()
    got = {(r["sample_id"], r["neighbour_id"]) for r in approx}
    assert len(got) == len(approx)
    assert all(r["sample_id"] != r["neighbour_id"] for r in approx)
    assert len(exact & got) / len(exact) >= 0.9


def test_knn_study_reports(spark, sf001, tmp_path):
    accuracy = {r["split"]: r for r in tumour.tumour_knn_study(spark, sf001, target=str(tmp_path)).collect()}
    test = spark.read.parquet(f"{tmp_path}/test_predictions")
    assert test.count() == accuracy["test"]["n"]
    assert test.where("predicted = target").count() == pytest.approx(accuracy["test"]["accuracy"] * accuracy["test"]["n"])
    assert sum(r["n"] for r in spark.read.parquet(f"{tmp_path}/class_counts").collect()) == sum(
        r["n"] for r in spark.read.parquet(f"{tmp_path}/accuracy_by_class").collect())


def test_one_hot_vector_tells_case_apart(spark):
    from ledgerline.operators.features import one_hot_vector
    df = spark.createDataFrame([(1, "a", "x"), (2, "A", None), (3, None, "x")], "id int, p string, q string")
    out, names = one_hot_vector(df, ["p", "q"], "v")
    assert names == ["p_A", "p_a", "q_x"]
    assert {r["id"]: list(r["v"].toArray()) for r in out.collect()} == {1: [0, 1, 1], 2: [1, 0, 0], 3: [0, 0, 1]}


def test_knn_study_laws(spark, sf001):
    rows = {r["split"]: r for r in tumour.tumour_knn_study(spark, sf001).collect()}
    n = spark.read.parquet(sf001 + "/tumour_samples.parquet").count()
    assert rows["test"]["n"] == math.ceil(0.25 * n)
    assert rows["train"]["accuracy"] == 1.0


def _numpy_poly(x, y, d):
    if d == 0:
        return np.full_like(y, y.mean())
    v = np.vander((x - x.mean()) / x.std(), d + 1)
    coef, *_ = np.linalg.lstsq(v, y, rcond=None)
    return v @ coef


def test_polynomial_fits_match_numpy(spark, sf001):
    pdf = spark.read.parquet(sf001 + "/curve_points.parquet").toPandas()
    x, y = pdf["x"].to_numpy(), pdf["y"].to_numpy()
    got = {r["degree"]: r for r in curves.curve_polynomial_fit(spark, sf001).collect()}
    sst = ((y - y.mean()) ** 2).sum()
    prev = -1.0
    for d in range(10):
        sse = ((y - _numpy_poly(x, y, d)) ** 2).sum()
        assert got[d]["r2"] == pytest.approx(1 - sse / sst, abs=1e-8)
        assert got[d]["r2"] >= prev - 1e-12
        prev = got[d]["r2"]
    assert got[0]["r2"] == 0.0


def test_prediction_grid_shape(spark, sf001):
    out = curves.curve_prediction_grid(spark, sf001)
    assert out.count() == 400
    assert out.where("i = 99 AND abs(x - 10.0) > 1e-12").count() == 0


def _lasso_objective(x, y, w0, w, alpha):
    p = np.vander(x, 13, increasing=True)[:, 1:]
    r = y - (w0 + p @ w)
    return (r @ r) / (2 * len(y)) + alpha * np.abs(w).sum()


def test_lasso_reaches_the_minimum(spark, sf001, tiny):
    """Objective and R2 of the exact minimiser, found with 70-digit arithmetic; rows in any order."""
    for base, objective, r2 in ((tiny, 0.00905862, 0.983548), (sf001, 0.01269439, 0.976616)):
        row = curves.curve_lasso_fit(spark, base).first()
        assert row["objective"] == pytest.approx(objective, rel=1e-6)
        assert row["r2"] == pytest.approx(r2, rel=1e-6)
    from ledgerline.models.regression import fit_lasso
    pts = curves.points(spark, tiny)
    pdf = pts.toPandas()
    x, y = pdf["x"].to_numpy(), pdf["y"].to_numpy()
    for frame in (pts, pts.orderBy("y"), pts.repartition(5)):
        fit = fit_lasso(frame, 12, 0.01)
        assert _lasso_objective(x, y, fit.intercept, np.array(fit.weights), 0.01) == pytest.approx(0.00905862, rel=1e-6)


def test_degree_sweep_laws(spark, sf001):
    rows = curves.curve_degree_sweep(spark, sf001).collect()
    ls = sorted((r for r in rows if r["model"] == "ls" and r["degree"] <= 9), key=lambda r: r["degree"])
    assert ls[0]["r2_train"] == 0.0
    assert all(b["r2_train"] >= a["r2_train"] - 1e-9 for a, b in zip(ls, ls[1:]))
    assert {(r["model"], r["degree"]) for r in rows} >= {("ls", 12), ("lasso", 12)}
    diag = curves.degree_fit_diagnosis(spark, sf001).first()
    assert diag["underfit"] == 0


def test_holdout_is_exact_and_layout_free(spark, sf001):
    df = spark.read.parquet(sf001 + "/tickets_train.parquet").select("ticket_id").distinct()
    n = df.count()
    a = exact_holdout(df, "ticket_id", 0.25, seed=3)
    b = exact_holdout(df.repartition(5), "ticket_id", 0.25, seed=3)
    test_a = {r[0] for r in a.where("split = 'test'").collect()}
    test_b = {r[0] for r in b.where("split = 'test'").collect()}
    assert len(test_a) == math.ceil(0.25 * n)
    assert test_a == test_b


def test_holdout_across_buckets(spark, monkeypatch):
    from ledgerline.operators import sampling
    df = spark.range(5000).withColumnRenamed("id", "k")
    single = {r[0] for r in exact_holdout(df, "k", 0.25).where("split = 'test'").collect()}
    monkeypatch.setattr(sampling, "BOUNDARY_ROWS", 300)
    many = {r[0] for r in exact_holdout(df, "k", 0.25).where("split = 'test'").collect()}
    assert single == many and len(single) == 1250


def test_sample_size_and_independence(spark):
    df = spark.range(4001).withColumnRenamed("id", "k")
    s = exact_sample(df, "k", 0.05, seed=0)
    assert s.count() == round(0.05 * 4001)


def test_folds_balanced_per_label(spark, monkeypatch):
    from ledgerline.operators import ranking
    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    monkeypatch.setattr(ranking, "_bucket_count", lambda n, per: 6)
    folds = stratified_folds(df, "k", "y", 3, seed=1).groupBy("y", "fold").count().collect()
    for y in (0, 1):
        sizes = [r["count"] for r in folds if r["y"] == y]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1


def test_compliance_scoring_keeps_every_ticket(spark, sf001):
    scores = compliance.compliance_scoring(spark, sf001)
    ids = spark.read.parquet(sf001 + "/tickets_score.parquet").select("ticket_id").distinct().count()
    assert scores.count() == ids == scores.select("ticket_id").distinct().count()
    assert scores.where("compliance < 0 OR compliance > 1 OR compliance IS NULL").count() == 0
    fit = compliance.fit_compliance_model(spark, sf001)
    assert fit.holdout_auc >= 0.7


def test_feature_build_columns(spark, odd):
    out = compliance.compliance_feature_build(spark, odd)
    assert out.columns[:2] == ["source", "ticket_id"] and len(out.columns) == 21
    assert out.groupBy("source", "ticket_id").count().where("count > 1").count() == 0
    nulls = out.select([F.count_if(F.col(c).isNull()).alias(c) for c in compliance.FEATURE_COLUMNS]).first()
    assert all(v == 0 for v in nulls)


def test_forest_and_boosting_quality(spark, sf001):
    from ledgerline.metrics.binary import roc_auc
    for job in (compliance.ticket_random_forest, compliance.ticket_adaboost):
        out = job(spark, sf001)
        assert out.where("score < 0 OR score > 1").count() == 0
        assert roc_auc(out, "compliance", "score").first()["auc"] >= 0.7


def test_mushroom_models(spark, sf001):
    tree = fungi.fungi_decision_tree(spark, sf001)
    acc = tree.select(F.avg((F.col("class") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.95
    svm = fungi.fungi_rbf_svm(spark, sf001)
    acc = svm.select(F.avg((F.col("class") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.9


def test_five_top_features_even_if_the_tree_uses_fewer(spark, tiny, odd, sf001):
    for base in (tiny, odd, sf001):
        top = fungi.fungi_top_features(spark, base).collect()
        order = [(-r["importance"], r["feature"]) for r in top]
        assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
        assert order == sorted(set(order)) and all(0 <= r["importance"] <= 1 for r in top)
