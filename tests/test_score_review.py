"""Calibration and reasons of ticket scores, and the comparison of fraud models, against what must hold for any model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.ranking import consecutive_groups
from ledgerline.plans import compliance, fraud, model_review


@pytest.mark.parametrize("n,sizes", [(0, []), (3, [1, 1, 1]), (10, [3, 3, 2, 2]), (12, [3, 3, 3, 3])])
def test_consecutive_groups(spark, n, sizes):
    rows = spark.range(n).select((F.lit(n) - F.col("id")).alias("x"))
    got = sorted((r["x"], r["g"]) for r in consecutive_groups(rows, [F.asc("x")], 4, "g", rows_per_part=3).collect())
    assert [g for _, g in got] == [g for g, size in enumerate(sizes, start=1) for _ in range(size)]


def test_calibration(spark, sf01):
    got = sorted(model_review.compliance_calibration(spark, sf01).collect())
    held = compliance.holdout_split(spark, sf01).where("split = 'test'").count()
    sizes = [r["n"] for r in got]
    assert [r["score_group"] for r in got] == list(range(1, 11))
    assert sum(sizes) == held and sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
    assert all(a["max_score"] <= b["min_score"] for a, b in zip(got, got[1:]))
    assert all(r["min_score"] <= r["mean_score"] <= r["max_score"] for r in got)
    assert sum(r["n"] * abs(r["mean_score"] - r["paid_share"]) for r in got) / held <= 0.05


def test_reasons_add_up_to_the_score(spark, sf001):
    got = model_review.compliance_score_reasons(spark, sf001).collect()
    tickets = spark.read.parquet(f"{sf001}/tickets_score.parquet").select("ticket_id").distinct().count()
    assert len(got) == len({r["ticket_id"] for r in got}) == tickets
    assert len({r["base"] for r in got}) == 1
    for r in got:
        effects = {name: r[f"{name}_effect"] for name in model_review.REASONS}
        p = r["compliance"]
        assert r["base"] + sum(effects.values()) == pytest.approx(math.log(p / (1 - p)), abs=1e-6)
        assert r["main_reason"] == min(effects, key=lambda name: (-abs(effects[name]), name))
    scores = {r["ticket_id"]: r["compliance"] for r in compliance.compliance_scoring(spark, sf001).collect()}
    assert scores == pytest.approx({r["ticket_id"]: r["compliance"] for r in got}, abs=1e-6)


def test_fraud_models_side_by_side(spark, sf001, tmp_path):
    got = {r["model"]: r for r in fraud.fraud_model_report(spark, sf001, target=str(tmp_path)).collect()}
    assert set(got) == {"majority", "logistic", "kernel"}
    scores = spark.read.parquet(f"{tmp_path}/logistic_scores")
    frauds, n = scores.where("Class = 1").count(), scores.count()
    for r in got.values():
        assert (r["n"], r["tp"] + r["fn"], r["tn"] + r["fp"]) == (n, frauds, n - frauds)
        assert r["accuracy"] == pytest.approx((r["tp"] + r["tn"]) / n)
    assert (got["majority"]["tp"], got["majority"]["fp"], got["majority"]["recall"], got["majority"]["precision"]) == (0, 0, 0, 0)
    if 0 < frauds:
        assert got["majority"]["auc"] == 0.5
        assert got["logistic"]["auc"] >= (0.9 if frauds >= 30 else 0.5)
    for model in ("logistic", "kernel"):
        assert all(spark.read.parquet(f"{tmp_path}/{model}_{curve}_curve").count() > 1 for curve in ("roc", "pr"))
    assert spark.read.parquet(f"{tmp_path}/recall_grid").count() == 10
