"""Nearest-neighbour study of tumour samples: class counts, feature means, exact and
approximate neighbours, leave-one-out votes, a 75/25 split study, and the class of the
average sample.  Distances are Euclidean over the 30 raw measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.neighbors import (
    approximate_neighbors,
    as_vector_column,
    euclidean,
    majority_vote,
    nearest_neighbors,
)
from ledgerline.operators.sampling import exact_holdout
from ledgerline.operators.summarize import class_distribution
from ledgerline.session import new_run_path, write_reports
from ledgerline.sources.schemas import TUMOUR_FEATURES
from ledgerline.sources.tables import read_table

TABLE = "tumour_samples"
KEY = "sample_id"
LABEL = "target"
CLASS_NAMES = {0: "malignant", 1: "benign"}


def samples(spark: SparkSession, base: str) -> DataFrame:
    """Samples as (id, vec, target)."""
    df = read_table(spark, base, TABLE)
    return as_vector_column(df, TUMOUR_FEATURES).select(F.col(KEY).alias("id"), "vec", F.col(LABEL).alias("target"))


def tumour_class_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Samples per target value with its name and share."""
    dist = class_distribution(read_table(spark, base, TABLE).select(LABEL), LABEL, name=LABEL)
    name = F.when(F.col(LABEL) == 0, "malignant").when(F.col(LABEL) == 1, "benign")
    return dist.select(LABEL, name.alias("label"), "n", "share")


TUMOUR_CLASS_DISTRIBUTION_SQL = """
SELECT target, CASE target WHEN 0 THEN 'malignant' WHEN 1 THEN 'benign' END AS label,
  count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM tumour_samples GROUP BY target
"""


def tumour_feature_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each measure column, one row per column."""
    df = read_table(spark, base, TABLE)
    wide = df.agg(*[F.avg(c).alias(c) for c in TUMOUR_FEATURES])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean")) for c in TUMOUR_FEATURES
    ])).alias("m")).select("m.feature", "m.mean")


TUMOUR_FEATURE_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean FROM tumour_samples" for c in TUMOUR_FEATURES)

_DIST_SQL = "sqrt(" + " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in TUMOUR_FEATURES) + ")"


def tumour_nearest_neighbors(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The five nearest other samples of every sample (ties by neighbour id)."""
    s = samples(spark, base)
    nb = nearest_neighbors(s, s, k, exclude_self=True)
    return nb.select(F.col("query_id").alias(KEY), "rank", "neighbour_id", "distance")


TUMOUR_NEAREST_NEIGHBORS_SQL = f"""
WITH d AS (
  SELECT a.sample_id, b.sample_id AS neighbour_id, {_DIST_SQL} AS distance
  FROM tumour_samples a JOIN tumour_samples b ON a.sample_id <> b.sample_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sample_id ORDER BY distance, neighbour_id) AS INTEGER) AS rank
  FROM d
)
SELECT sample_id, rank, neighbour_id, distance FROM r WHERE rank <= 5
"""


def _loo_votes(spark: SparkSession, base: str) -> DataFrame:
    s = samples(spark, base)
    nb = nearest_neighbors(s, s, 5, exclude_self=True)
    k1 = nb.where(F.col("rank") == 1).select("query_id", F.col("neighbour_target").alias("pred_k1"))
    k5 = majority_vote(nb, k=5).withColumnRenamed("vote", "pred_k5")
    return (s.select(F.col("id").alias("query_id"), "target")
            .join(k1, "query_id", "left").join(k5, "query_id", "left"))


def tumour_knn_predict(spark: SparkSession, base: str) -> DataFrame:
    """Leave-one-out class of each sample by its nearest and by a vote of its 5 nearest others."""
    v = _loo_votes(spark, base)
    return v.select(F.col("query_id").alias(KEY), "target", F.col("pred_k1").cast("int"),
                    F.col("pred_k5").cast("int"))


_NB_SQL = TUMOUR_NEAREST_NEIGHBORS_SQL.strip().rsplit("SELECT sample_id, rank", 1)[0]

TUMOUR_KNN_PREDICT_SQL = f"""
{_NB_SQL}, nb AS (SELECT r.sample_id, r.rank, t.target FROM r JOIN tumour_samples t
                  ON r.neighbour_id = t.sample_id WHERE r.rank <= 5),
v AS (SELECT sample_id, target, count(*) AS votes FROM nb GROUP BY sample_id, target),
k5 AS (SELECT sample_id, arg_min(target, (-votes, target)) AS pred_k5 FROM v GROUP BY sample_id),
k1 AS (SELECT sample_id, target AS pred_k1 FROM nb WHERE rank = 1)
SELECT s.sample_id, s.target, k1.pred_k1, k5.pred_k5
FROM tumour_samples s LEFT JOIN k1 USING (sample_id) LEFT JOIN k5 USING (sample_id)
"""


def knn_accuracy_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Leave-one-out 1-NN accuracy for malignant samples, benign samples and all samples."""
    v = _loo_votes(spark, base).withColumn("ok", (F.col("pred_k1") == F.col("target")).cast("double"))
    groups = v.select(F.explode(F.array(
        F.when(F.col("target") == 0, F.lit("malignant")).when(F.col("target") == 1, F.lit("benign")),
        F.lit("all"))).alias("group"), "ok").where(F.col("group").isNotNull())
    fixed = spark.createDataFrame([("malignant",), ("benign",), ("all",)], "group string")
    acc = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.avg("ok").alias("accuracy"))
    return (fixed.join(acc, "group", "left")
            .select("group", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"), "accuracy"))


KNN_ACCURACY_BY_CLASS_SQL = f"""
WITH p AS ({TUMOUR_KNN_PREDICT_SQL}),
g AS (SELECT 'malignant' AS "group", 0 AS t UNION ALL SELECT 'benign', 1 UNION ALL SELECT 'all', NULL)
SELECT g."group", count(p.sample_id) AS n, avg(CAST(p.pred_k1 = p.target AS DOUBLE)) AS accuracy
FROM g LEFT JOIN p ON (g.t IS NULL OR p.target = g.t) GROUP BY g."group"
"""


def tumour_mean_row_class(spark: SparkSession, base: str) -> DataFrame:
    """Class of the average sample (vector of measure means) by its 1 and 5 nearest samples.

    One query point against every sample: the 1-row query is broadcast, the samples stream.
    """
    s = samples(spark, base)
    mean = read_table(spark, base, TABLE).agg(F.array(*[F.avg(c) for c in TUMOUR_FEATURES]).alias("qvec"))
    d = s.crossJoin(F.broadcast(mean)).select("id", "target", euclidean("qvec", "vec").alias("distance"))
    top = d.orderBy("distance", "id").limit(5)
    return top.agg(
        F.min_by("id", F.struct("distance", "id")).alias("nearest_id"),
        F.min_by("target", F.struct("distance", "id")).cast("int").alias("pred_k1"),
        F.collect_list("target").alias("t5"),
    ).select("nearest_id", "pred_k1", F.expr(
        "aggregate(array_distinct(t5), cast(null as int), (best, v) -> "
        "case when best is null then v "
        "when size(filter(t5, x -> x = v)) > size(filter(t5, x -> x = best)) then v "
        "when size(filter(t5, x -> x = v)) = size(filter(t5, x -> x = best)) and v < best then v "
        "else best end)").cast("int").alias("pred_k5"))


TUMOUR_MEAN_ROW_CLASS_SQL = """
WITH m AS (SELECT """ + ", ".join(f"avg({c}) AS {c}" for c in TUMOUR_FEATURES) + """ FROM tumour_samples),
d AS (SELECT b.sample_id, b.target, sqrt(""" + " + ".join(
    f"(m.{c} - b.{c}) * (m.{c} - b.{c})" for c in TUMOUR_FEATURES) + """) AS distance
      FROM tumour_samples b, m),
t AS (SELECT * FROM d ORDER BY distance, sample_id LIMIT 5),
v AS (SELECT target, count(*) AS votes FROM t GROUP BY target)
SELECT (SELECT sample_id FROM t ORDER BY distance, sample_id LIMIT 1) AS nearest_id,
       CAST((SELECT target FROM t ORDER BY distance, sample_id LIMIT 1) AS INTEGER) AS pred_k1,
       CAST((SELECT target FROM v ORDER BY votes DESC, target LIMIT 1) AS INTEGER) AS pred_k5
"""


def _study_predictions(spark: SparkSession, base: str, seed: int) -> DataFrame:
    """Every sample with its split and the target of its nearest training sample."""
    s = samples(spark, base)
    split = exact_holdout(s, "id", 0.25, seed)
    train = split.where(F.col("split") == "train")
    nb = nearest_neighbors(split, train, 1, exclude_self=False)
    pred = nb.select("query_id", F.col("neighbour_target").cast("int").alias("predicted"))
    return split.join(pred, split["id"] == pred["query_id"], "left").select(
        F.col("id").alias(KEY), "split", "target", "predicted")


def _accuracy(scored: DataFrame, *by: str) -> DataFrame:
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("target")).cast("double")).alias("accuracy"))


def tumour_knn_study(spark: SparkSession, base: str, seed: int = 0, target: str | None = None) -> DataFrame:
    """75/25 split by sample id; every sample labelled by its nearest training sample;
    accuracy per split.

    The search runs once.  Its ``predictions`` are written under ``target`` (a new folder under the
    output root when not given), beside the reports ``class_counts``, ``test_predictions`` and
    ``accuracy_by_class``.
    """
    target = target or new_run_path(spark, "tumour_study")
    write_reports({"predictions": _study_predictions(spark, base, seed)}, target)
    scored = spark.read.parquet(f"{target}/predictions")
    write_reports({"class_counts": tumour_class_distribution(spark, base),
                   "test_predictions": scored.where(F.col("split") == "test").drop("split"),
                   "accuracy_by_class": _accuracy(scored, "split", "target")}, target)
    return _accuracy(scored, "split")


def tumour_knn_test_predictions(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """The study's predictions for the held-out samples: target and nearest-training-sample class."""
    return (_study_predictions(spark, base, seed).where(F.col("split") == "test")
            .select(KEY, "target", "predicted"))


def tumour_knn_accuracy_by_split_class(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """The study's accuracy per split and true class (malignant 0, benign 1)."""
    return _accuracy(_study_predictions(spark, base, seed), "split", "target")


def tumour_neighbors_approx(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Approximate five nearest other samples (from the nearest groups), exact distances."""
    s = samples(spark, base)
    nb = approximate_neighbors(s, s, k, exclude_self=True)
    return nb.select(F.col("query_id").alias(KEY), "rank", "neighbour_id", "distance")
