"""Ticket compliance modelling: the 18 ticket features, repeatable splits, samples and folds,
the logistic compliance model and its bulk scoring, a random forest, boosted stumps, and a
cross-validated AUC grid.

Features of a ticket (identical code for training, held-out and scoring rows):

* the seven money columns as read, a missing fine as 0;
* agency indicators (Public Work, Buildings, Police) from the agency keyword rules;
* disposition indicators (admission, default, other, determination);
* time_gap: floor(days from issue to hearing) + 1, negatives kept, missing as 0;
* compliance_by_inspector_0/1: inspector deviation flags learned from the fitting rows only
  (inspectors lower-cased; unseen inspectors get 0);
* from_home_city: the lower-cased mailing city equals the home city.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import day_gap, parse_timestamp
from ledgerline.functions.text import agency_category, disposition_category, home_city_flag
from ledgerline.metrics.binary import roc_auc
from ledgerline.models.boosting import fit_boosted_stumps
from ledgerline.models.classifiers import (
    assembler,
    fit_logistic_pipeline,
    positive_probability,
    random_forest,
)
from ledgerline.operators.features import apply_flags, fit_deviation_flags
from ledgerline.operators.sampling import exact_holdout, exact_sample, split_frames, stratified_folds
from ledgerline.plans.ticket_prep import KEY, LABEL, SINCE, score_tickets, train_tickets
from ledgerline.selection.crossval import grid_search
from ledgerline.session import new_run_path

log = logging.getLogger(__name__)

MONEY = ["fine_amount", "admin_fee", "state_fee", "late_fee", "discount_amount",
         "clean_up_cost", "judgment_amount"]
AGENCY_FLAGS = {"agency_public_work": "Public Work", "agency_buildings": "Buildings",
                "agency_police": "Police"}
DISPOSITION_FLAGS = {"disp_admission": "admission", "disp_default": "default",
                     "disp_other": "other", "disp_determination": "determination"}
INSPECTOR_FLAGS = ["compliance_by_inspector_0", "compliance_by_inspector_1"]
FEATURE_COLUMNS = (MONEY + list(AGENCY_FLAGS) + list(DISPOSITION_FLAGS) + ["time_gap"]
                   + INSPECTOR_FLAGS + ["from_home_city"])
RAW_COLUMNS = ["ticket_issued_date", "hearing_date", "agency_name", "disposition",
               "inspector_name", "city"] + MONEY
INSPECTOR = "inspector"
INSPECTOR_PREFIX = "compliance_by_inspector_"


def labelled_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Distinct training tickets labelled 0/1 and issued since 2004, with the raw feature columns."""
    return train_tickets(spark, base, RAW_COLUMNS + [LABEL], since=SINCE, labelled=True)


def fit_inspector_flags(fit_rows: DataFrame) -> DataFrame:
    """Per lower-cased inspector, deviation flags of the paid (1) and unpaid (0) shares."""
    return fit_deviation_flags(fit_rows, F.lower("inspector_name"), F.col(LABEL), [0, 1],
                               prefix=INSPECTOR_PREFIX, key_name=INSPECTOR)


def ticket_features(df: DataFrame, inspector_flags: DataFrame) -> DataFrame:
    """The 18 features of each ticket (plus ticket_id, and the label when present)."""
    agency = agency_category("agency_name")
    disp = disposition_category("disposition")
    gap = day_gap(parse_timestamp("ticket_issued_date"), parse_timestamp("hearing_date"))
    cols = [F.col(KEY)]
    cols += [F.coalesce(F.col("fine_amount"), F.lit(0.0)).alias("fine_amount")]
    cols += [F.col(c) for c in MONEY[1:]]
    cols += [F.coalesce((agency == F.lit(v)).cast("int"), F.lit(0)).alias(k) for k, v in AGENCY_FLAGS.items()]
    cols += [(disp == F.lit(v)).cast("int").alias(k) for k, v in DISPOSITION_FLAGS.items()]
    cols += [F.coalesce(gap, F.lit(0).cast("long")).alias("time_gap"),
             F.lower("inspector_name").alias("__inspector"),
             home_city_flag("city").alias("from_home_city")]
    if LABEL in df.columns:
        cols.append(F.col(LABEL))
    feats = df.select(*cols)
    feats = apply_flags(feats, inspector_flags, "__inspector", INSPECTOR, INSPECTOR_FLAGS).drop("__inspector")
    return feats.select(KEY, *FEATURE_COLUMNS, *([LABEL] if LABEL in df.columns else []))


def compliance_feature_frames(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(training, scoring) feature tables; inspector flags from all labelled training tickets."""
    labelled = labelled_tickets(spark, base)
    flags = fit_inspector_flags(labelled)
    train = ticket_features(labelled, flags)
    score = ticket_features(score_tickets(spark, base, RAW_COLUMNS), flags).withColumn(
        LABEL, F.lit(None).cast("int"))
    return train, score


def compliance_feature_build(spark: SparkSession, base: str) -> DataFrame:
    """Write the training and scoring feature tables (same columns) and return both, tagged."""
    train, score = compliance_feature_frames(spark, base)
    run = new_run_path(spark, "compliance_features")
    train.write.mode("overwrite").parquet(f"{run}/train")
    score.write.mode("overwrite").parquet(f"{run}/score")
    out_cols = ["source", KEY] + FEATURE_COLUMNS + [LABEL]
    return (spark.read.parquet(f"{run}/train").withColumn("source", F.lit("train")).select(*out_cols)
            .unionByName(spark.read.parquet(f"{run}/score").withColumn("source", F.lit("score"))
                         .select(*out_cols)))


def _feature_sql() -> str:
    from ledgerline.plans.ticket_prep import AGENCY_CASE_SQL, DISPOSITION_CASE_SQL
    fmt = "'%Y-%m-%d %H:%M:%S'"
    raw = ", ".join(["ticket_id", "agency_name", "disposition", "ticket_issued_date", "hearing_date",
                     "inspector_name", "city"] + MONEY)
    agency = AGENCY_CASE_SQL.replace("agency_name", "u.agency_name")
    disp = DISPOSITION_CASE_SQL.replace("disposition", "u.disposition")
    us = (f"epoch_us(try_strptime(u.hearing_date, {fmt})) - "
          f"epoch_us(try_strptime(u.ticket_issued_date, {fmt}))")
    flags = ",\n  ".join(
        f"CAST(n{c} > 0 AND (n{c} / n >= 1.3 * p{c} OR n{c} / n <= 0.7 * p{c}) AS INTEGER) "
        f"AS compliance_by_inspector_{c}" for c in (0, 1))
    return f"""
WITH tr AS (SELECT DISTINCT * FROM tickets_train WHERE compliance IN (0, 1)
            AND try_strptime(ticket_issued_date, {fmt}) >= TIMESTAMP '2004-01-01'),
w AS (SELECT lower(inspector_name) AS inspector, count(*) AS n,
        count(*) FILTER (WHERE compliance = 0) AS n0, count(*) FILTER (WHERE compliance = 1) AS n1
      FROM tr GROUP BY 1),
p AS (SELECT sum(n0) / sum(n) AS p0, sum(n1) / sum(n) AS p1 FROM w),
f AS (SELECT inspector,
  {flags}
  FROM w, p),
u AS (SELECT 'train' AS source, {raw}, compliance FROM tr
      UNION ALL SELECT DISTINCT 'score', {raw}, CAST(NULL AS INTEGER) FROM tickets_score)
SELECT u.source, u.ticket_id, coalesce(u.fine_amount, 0.0) AS fine_amount,
  {", ".join("u." + c for c in MONEY[1:])},
  {", ".join(f"CAST(coalesce(({agency}) = '{v}', false) AS INTEGER) AS {k}" for k, v in AGENCY_FLAGS.items())},
  {", ".join(f"CAST(({disp}) = '{v}' AS INTEGER) AS {k}" for k, v in DISPOSITION_FLAGS.items())},
  coalesce(CAST(floor(({us}) / 86400000000.0) + 1 AS BIGINT), 0) AS time_gap,
  coalesce(f.compliance_by_inspector_0, 0) AS compliance_by_inspector_0,
  coalesce(f.compliance_by_inspector_1, 0) AS compliance_by_inspector_1,
  CAST(coalesce(lower(u.city) = 'lakemont', false) AS INTEGER) AS from_home_city,
  u.compliance
FROM u LEFT JOIN f ON lower(u.inspector_name) = f.inspector
"""


COMPLIANCE_FEATURE_BUILD_SQL = _feature_sql()


def holdout_split(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Labelled training tickets split 75/25: exactly ceil(0.25 n) 'test' rows, by ticket_id hash."""
    from ledgerline.plans.ticket_prep import labelled_training_tickets
    return exact_holdout(labelled_training_tickets(spark, base).select(KEY), KEY, 0.25, seed)


def tuning_sample(spark: SparkSession, base: str, seed: int = 0, fraction: float = 0.05) -> DataFrame:
    """round(0.05 n) labelled tickets, chosen by a hash independent of the holdout split."""
    from ledgerline.plans.ticket_prep import labelled_training_tickets
    return exact_sample(labelled_training_tickets(spark, base).select(KEY, LABEL), KEY, fraction, seed)


def ticket_stratified_folds(spark: SparkSession, base: str, seed: int = 0, k: int = 3) -> DataFrame:
    """Labelled tickets dealt into k folds, balanced within each label."""
    from ledgerline.plans.ticket_prep import labelled_training_tickets
    return stratified_folds(labelled_training_tickets(spark, base).select(KEY, LABEL), KEY, LABEL, k, seed)


@dataclass
class ComplianceFit:
    """A fitted compliance model with the state needed to score new tickets."""
    model: PipelineModel
    inspector_flags: DataFrame
    holdout_auc: float | None
    fit_rows: int
    holdout_rows: int

    def score(self, tickets: DataFrame) -> DataFrame:
        """(ticket_id, compliance): probability of class 1 for each ticket row given."""
        feats = ticket_features(tickets, self.inspector_flags)
        return self.model.transform(feats).select(KEY, positive_probability().alias(LABEL))


def split_labelled(spark: SparkSession, base: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """(fitting, held-out) labelled tickets with their raw feature columns, 75/25."""
    labelled = labelled_tickets(spark, base)
    return split_frames(exact_holdout(labelled, KEY, 0.25, seed))


def fit_compliance_model(spark: SparkSession, base: str, seed: int = 0, C: float = 0.01,
                         tol: float = 1e-4) -> ComplianceFit:
    """Split labelled tickets 75/25, learn inspector flags and an L2 logistic model (C = 0.01)
    on the 75%, and measure AUC on the held-out 25%."""
    fit_rows, held = split_labelled(spark, base, seed)
    fit_rows = fit_rows.cache()
    n_fit = fit_rows.count()
    # One row per inspector; cached because every scoring pass joins it.
    flags = fit_inspector_flags(fit_rows).cache()
    train = ticket_features(fit_rows, flags).withColumn("label", F.col(LABEL).cast("double"))
    model = fit_logistic_pipeline(train, FEATURE_COLUMNS, "label", C=C, penalty="l2", tol=tol,
                                  max_iter=500, n=n_fit)
    fit_rows.unpersist()
    held_scored = model.transform(ticket_features(held, flags)).select(
        F.col(LABEL), positive_probability().alias("p")).cache()
    n_held = held_scored.count()
    auc = roc_auc(held_scored, LABEL, "p").first()["auc"]
    held_scored.unpersist()
    log.info("compliance model: %d fit rows, holdout AUC %s on %d rows", n_fit, auc, n_held)
    return ComplianceFit(model, flags, auc, n_fit, n_held)


def save_fit(spark: SparkSession, fit: ComplianceFit, path: str) -> None:
    """Keep a fitted model for later scoring: pipeline, inspector flags and holdout metrics."""
    fit.model.write().overwrite().save(f"{path}/model")
    fit.inspector_flags.write.mode("overwrite").parquet(f"{path}/inspector_flags")
    spark.createDataFrame([(fit.holdout_auc, fit.fit_rows, fit.holdout_rows)],
                          "holdout_auc double, fit_rows long, holdout_rows long").write.mode(
        "overwrite").parquet(f"{path}/metrics")


def load_fit(spark: SparkSession, path: str) -> ComplianceFit:
    m = spark.read.parquet(f"{path}/metrics").first()
    return ComplianceFit(PipelineModel.load(f"{path}/model"),
                         spark.read.parquet(f"{path}/inspector_flags"),
                         m["holdout_auc"], m["fit_rows"], m["holdout_rows"])


def compliance_scoring(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Fit the compliance model, keep it, and write one probability per distinct scoring ticket.

    Returns the written scores table (ticket_id, compliance).
    """
    fit = fit_compliance_model(spark, base, seed)
    run = new_run_path(spark, "compliance_scoring")
    save_fit(spark, fit, run)
    scores = fit.score(score_tickets(spark, base, RAW_COLUMNS))
    scores.write.mode("overwrite").parquet(f"{run}/scores")
    return spark.read.parquet(f"{run}/scores")


def _split_features(spark: SparkSession, base: str, seed: int) -> tuple[DataFrame, DataFrame]:
    fit_rows, held = split_labelled(spark, base, seed)
    flags = fit_inspector_flags(fit_rows).cache()
    prep = assembler(FEATURE_COLUMNS)
    train = prep.transform(ticket_features(fit_rows, flags)).withColumn("label", F.col(LABEL).cast("double"))
    test = prep.transform(ticket_features(held, flags))
    return train, test


def ticket_random_forest(spark: SparkSession, base: str, seed: int = 0, trees: int = 10) -> DataFrame:
    """Ten-tree bootstrapped Gini forest on the ticket features; class-1 probability of each
    held-out ticket."""
    train, test = _split_features(spark, base, seed)
    model = random_forest(label="label", trees=trees, seed=seed).fit(train)
    return model.transform(test).select(KEY, LABEL, positive_probability().alias("score"))


def ticket_adaboost(spark: SparkSession, base: str, seed: int = 0, rounds: int = 50) -> DataFrame:
    """Fifty rounds of boosted stumps on the ticket features; P(class 1) of each held-out ticket."""
    train, test = _split_features(spark, base, seed)
    return fit_boosted_stumps(train, rounds=rounds).transform(test).select(KEY, LABEL, "score")


def compliance_auc_grid_search(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Mean 3-fold AUC of L2 logistic models over C x tol on the 5% tuning sample.

    Inspector flags are learned once from all labelled tickets, as in the feature table.
    """
    feats = _tuning_features(spark, base, seed)
    grid = [{"C": c, "tol": t} for c in (0.01, 0.1, 1.0, 10.0, 100.0) for t in (1e-2, 1e-4, 1e-6, 1e-8)]
    scores = grid_search(feats, KEY, "label", FEATURE_COLUMNS, grid, metric="auc", k=3, seed=seed)
    return scores.select("C", "tol", F.col("mean_score").alias("mean_auc"), "best")


def _tuning_features(spark: SparkSession, base: str, seed: int) -> DataFrame:
    # Drawing the sample takes several passes over the labelled tickets, the fits many over the sample.
    labelled = labelled_tickets(spark, base).cache()
    flags = fit_inspector_flags(labelled).cache()
    sample = exact_sample(labelled, KEY, 0.05, seed)
    feats = ticket_features(sample, flags).withColumn("label", F.col(LABEL).cast("double")).cache()
    feats.count()
    labelled.unpersist()
    return feats


def ticket_learning_curve(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Train and validation AUC of the logistic ticket model (C = 1) against training size
    (10 to 100% of each training fold), 3 folds on the 5% tuning sample."""
    from ledgerline.selection.crossval import learning_curve
    from ledgerline.selection.fitters import logistic_model
    feats = _tuning_features(spark, base, seed)
    return learning_curve(feats, KEY, "label", FEATURE_COLUMNS, logistic_model(1.0), seed=seed)


def ticket_model_comparison(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Learning curves of logistic, nearest-neighbour (k = 5), approximate kernel, forest and boosted
    models on the same folds of the 5% tuning sample, by AUC."""
    from ledgerline.selection.crossval import compare_models
    from ledgerline.selection.fitters import KernelModel, boosting_model, forest_model, logistic_model, neighbour_model
    feats = _tuning_features(spark, base, seed)
    fits = {"logistic": logistic_model(1.0), "neighbours": neighbour_model(KEY, 5),
            "kernel": KernelModel(1.0, seed=seed), "forest": forest_model(10, seed),
            "boosting": boosting_model(50)}
    return compare_models(feats, KEY, "label", FEATURE_COLUMNS, fits, seed=seed)
