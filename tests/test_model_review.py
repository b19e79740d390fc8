"""The backtest by year, the feature report and boosted stumps against direct computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from ledgerline.operators.profile import describe
from ledgerline.plans import compliance, model_review, ticket_prep


def test_backtest_learns_from_earlier_years_only(spark, sf001):
    got = sorted(model_review.compliance_yearly_backtest(spark, sf001).collect())
    tickets = ticket_prep.labelled_training_tickets(spark, sf001).groupBy(F.year("issued").alias("year")).agg(
        F.count("*").alias("n"), F.sum("compliance").alias("paid"), F.count_if(F.col("compliance") == 0).alias("unpaid"))
    years = sorted(tickets.collect())
    assert [r["year"] for r in got] == [y["year"] for y in years[1:]]
    for i, r in enumerate(got, start=1):
        before = years[:i]
        assert (r["n_train"], r["n_test"]) == (sum(y["n"] for y in before), years[i]["n"])
        assert r["paid_share"] == pytest.approx(years[i]["paid"] / years[i]["n"])
        enough = min(years[i]["paid"], years[i]["unpaid"], sum(y["paid"] for y in before), sum(y["unpaid"] for y in before))
        assert enough < 100 or r["auc"] >= 0.7


def test_backtest_is_blind_to_later_years(spark, sf001, tmp_path):
    """Turning all labels from 2009 on around changes no result before that year."""
    train = spark.read.parquet(f"{sf001}/tickets_train.parquet")
    turned = train.withColumn("compliance", F.when(F.col("ticket_issued_date") >= "2009", 1 - F.col("compliance"))
                              .otherwise(F.col("compliance")))
    turned.write.parquet(f"{tmp_path}/tickets_train.parquet")
    a, b = (sorted(model_review.compliance_yearly_backtest(spark, base).where("year < 2009").collect())
            for base in (sf001, str(tmp_path)))
    assert len(a) >= 3 and [r[:4] for r in a] == [r[:4] for r in b]
    assert [r["auc"] for r in a] == pytest.approx([r["auc"] for r in b], abs=1e-6)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feature_report_matches_direct_computation(spark, request, which):
    base = request.getfixturevalue(which)
    train, score = (df.toPandas() for df in compliance.compliance_feature_frames(spark, base))
    got = {r["feature"]: r for r in model_review.compliance_feature_report(spark, base).collect()}
    assert set(got) == set(compliance.FEATURE_COLUMNS)
    for name, r in got.items():
        a, b = np.sort(train[name].to_numpy(float)), np.sort(score[name].to_numpy(float))
        at = np.union1d(a, b)
        drift = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        ones, zeros = (train.loc[train["compliance"] == c, name].to_numpy(float) for c in (1, 0))
        zeros.sort()
        auc = (np.searchsorted(zeros, ones, "left") + np.searchsorted(zeros, ones, "right")).sum() / 2 / len(ones) / len(zeros)
        assert (r["mean_train"], r["mean_score"], r["drift"], r["auc"]) == pytest.approx((a.mean(), b.mean(), drift, auc))


def test_feature_report_of_an_empty_table(spark):
    train = spark.createDataFrame([(1.0, 1), (2.0, 1)], "x double, y int")
    row = model_review.feature_report(train, train.select("x").where("false"), ["x"], "y").first()
    assert tuple(row) == ("x", 1.5, None, None, None)


def test_quartiles_without_values(spark):
    df = spark.createDataFrame([(None, 7.0), (None, 8.0)], "a double, b double")
    got = {r["column"]: r for r in describe(df, ["a", "b"]).collect()}
    assert tuple(got["a"])[1:] == (0, *[None] * 7)
    assert (got["b"]["q25"], got["b"]["q50"], got["b"]["q75"]) == (7.25, 7.5, 7.75)


def test_model_comparison_lists_five_models(spark, sf001):
    got = compliance.ticket_model_comparison(spark, sf001).collect()
    assert {r["model"] for r in got} == {"logistic", "neighbours", "kernel", "forest", "boosting"} and len(got) == 25


class _FirstFeature:
    """Scores a row by its first feature, and counts how often rows are prepared and scored."""

    def __init__(self):
        self.prepared, self.scored = 0, 0

    def prepare(self, df, rows):
        self.prepared += 1
        return df.withColumn("score", vector_to_array("features")[0])

    def __call__(self, train, params):
        return self

    def transform(self, df):
        self.scored += 1
        return df
