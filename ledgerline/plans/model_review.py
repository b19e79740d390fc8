"""How far the ticket payment model can be trusted: on years it hasn't seen, by the chances it gives, feature
by feature, and for each ticket that it scores.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_timestamp
from ledgerline.metrics.binary import roc_auc
from ledgerline.models.classifiers import fit_logistic_pipeline, positive_probability
from ledgerline.operators.features import class_counts, deviation_flags
from ledgerline.operators.profile import number_counts
from ledgerline.operators.ranking import consecutive_groups, running_totals
from ledgerline.plans.compliance import (AGENCY_FLAGS, DISPOSITION_FLAGS, FEATURE_COLUMNS, INSPECTOR, INSPECTOR_FLAGS,
                                         INSPECTOR_PREFIX, MONEY, RAW_COLUMNS, compliance_feature_frames,
                                         fit_compliance_model, labelled_tickets, split_labelled, ticket_features)
from ledgerline.plans.ticket_prep import KEY, LABEL, score_tickets
from ledgerline.session import cut_lineage


def compliance_yearly_backtest(spark: SparkSession, base: str, C: float = 0.01, parallelism: int = 4) -> DataFrame:
    """For each calendar year but the first: the payment model of all earlier years, tested on that year.

    Inspectors are counted once, by year; the flags for a test year add up the counts of the years
    before it, so nothing is learnt from the test year or later ones.  ``auc`` is null where the rows
    of either side hold only one class.
    """
    tickets = labelled_tickets(spark, base).withColumn("year", F.year(parse_timestamp("ticket_issued_date"))).cache()
    inspectors = cut_lineage(class_counts(tickets, LABEL, [0, 1], F.lower("inspector_name").alias(INSPECTOR), F.col("year")))
    # One row per calendar year.
    years = sorted(tickets.groupBy("year").agg(F.count("*").alias("n"), F.sum(LABEL).alias("paid")).collect())

    def test(i: int) -> tuple:
        year, n_test, paid = years[i]
        n_train, paid_before = sum(y["n"] for y in years[:i]), sum(y["paid"] for y in years[:i])
        auc = None
        if 0 < paid < n_test and 0 < paid_before < n_train:
            flags = deviation_flags(inspectors.where(F.col("year") < year), [INSPECTOR], [0, 1], prefix=INSPECTOR_PREFIX)
            train = ticket_features(tickets.where(F.col("year") < year), flags)
            model = fit_logistic_pipeline(train.withColumn("label", F.col(LABEL).cast("double")), FEATURE_COLUMNS,
                                          "label", C=C, tol=1e-4, max_iter=500, n=n_train)
            scored = model.transform(ticket_features(tickets.where(F.col("year") == year), flags))
            auc = roc_auc(scored.select(LABEL, positive_probability().alias("p")), LABEL, "p").first()["auc"]
        return year, n_train, n_test, paid / n_test, auc

    try:
        with ThreadPoolExecutor(parallelism) as pool:
            rows = list(pool.map(test, range(1, len(years))))
    finally:
        tickets.unpersist()
    return spark.createDataFrame(rows, "year int, n_train long, n_test long, paid_share double, auc double")


def feature_report(train: DataFrame, score: DataFrame, features: list[str], label: str) -> DataFrame:
    """One row per feature: its mean in both tables, how far they have drifted apart, and what it tells of the label.

    ``drift`` is the largest gap between the two distributions; ``auc`` is the chance that a row of class
    1 has the larger value, ties counting half.  Both come from one pass that counts the rows of each
    distinct value.  A measure is null when a table or class that it needs has no rows.
    """
    one = {"train": F.col("__train"), "score": ~F.col("__train"), "ones": F.col(label) == 1, "zeros": F.col(label) == 0}
    both = (train.withColumn("__train", F.lit(True))
            .unionByName(score.withColumns({"__train": F.lit(False), label: F.lit(None).cast("int")})))
    counts = number_counts(both, features, {n: F.coalesce(c, F.lit(False)).cast("long") for n, c in one.items()})
    sums = counts.groupBy("column").agg(   # one row per feature
        *(F.nullif(F.sum(n), F.lit(0)).alias(f"all_{n}") for n in one),
        *(F.sum(F.col("value") * F.col(n)).alias(f"sum_{n}") for n in ("train", "score")))
    upto = running_totals(counts, "value", {f"upto_{n}": F.col(n) for n in ("train", "score", "zeros")}, by=["column"])
    gap = F.abs(F.col("upto_train") / F.col("all_train") - F.col("upto_score") / F.col("all_score"))
    # Pairs that a value's ones win against lesser zeros, and half of those with equal ones.
    won = F.col("ones") * (F.col("upto_zeros") - F.col("zeros") / 2)
    measures = upto.join(F.broadcast(sums), "column").groupBy("column").agg(
        F.max(gap).alias("drift"), (F.sum(won) / F.max("all_ones") / F.max("all_zeros")).alias("auc"))
    names = train.sparkSession.createDataFrame([(f,) for f in features], "column string")
    return names.join(sums, "column", "left").join(measures, "column", "left").select(
        F.col("column").alias("feature"), (F.col("sum_train") / F.col("all_train")).alias("mean_train"),
        (F.col("sum_score") / F.col("all_score")).alias("mean_score"), "drift", "auc")


def compliance_feature_report(spark: SparkSession, base: str) -> DataFrame:
    """Drift and separating power of each of the payment model's 18 features."""
    train, score = compliance_feature_frames(spark, base)
    return feature_report(train, score, FEATURE_COLUMNS, LABEL)


def compliance_calibration(spark: SparkSession, base: str, seed: int = 0, groups: int = 10) -> DataFrame:
    """Held-out tickets in ten groups by their predicted chance of payment, with the share that was paid."""
    fit = fit_compliance_model(spark, base, seed)
    _, held = split_labelled(spark, base, seed)
    scored = fit.model.transform(ticket_features(held, fit.inspector_flags)).select(KEY, LABEL, positive_probability().alias("score"))
    return (consecutive_groups(scored, [F.asc("score"), F.asc(KEY)], groups, "score_group")
            .groupBy("score_group").agg(
                F.count("*").alias("n"), F.min("score").alias("min_score"), F.avg("score").alias("mean_score"),
                F.max("score").alias("max_score"), F.avg(LABEL).alias("paid_share")))


# Features that depend on each other are explained together.
REASONS = {"amount": MONEY, "agency": list(AGENCY_FLAGS), "disposition": list(DISPOSITION_FLAGS), "hearing": ["time_gap"],
           "inspector": INSPECTOR_FLAGS, "city": ["from_home_city"]}


def compliance_score_reasons(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """For every scoring ticket: its chance of payment, and what each group of features adds to its log-odds.

    Effects are measured from ``base``, the log-odds of a ticket that is average in all features;
    ``main_reason`` names the group with the largest one.
    """
    fit = fit_compliance_model(spark, base, seed)
    fitted, _ = split_labelled(spark, base, seed)
    means = ticket_features(fitted, fit.inspector_flags).agg(*(F.avg(c).alias(c) for c in FEATURE_COLUMNS)).first()
    model = fit.model.stages[-1]
    weights = dict(zip(FEATURE_COLUMNS, map(float, model.coefficients)))
    average = float(model.intercept) + sum(weights[c] * means[c] for c in FEATURE_COLUMNS)
    effects = {name: sum((F.lit(weights[c]) * (F.col(c) - F.lit(means[c])) for c in columns), F.lit(0.0))
               for name, columns in REASONS.items()}
    scored = fit.model.transform(ticket_features(score_tickets(spark, base, RAW_COLUMNS), fit.inspector_flags)).select(
        KEY, positive_probability().alias(LABEL), F.lit(average).alias("base"),
        *(effect.alias(f"{name}_effect") for name, effect in effects.items()))
    largest = F.array_min(F.array(*(F.struct((-F.abs(f"{name}_effect")).alias("size"), F.lit(name).alias("name")) for name in REASONS)))
    return scored.withColumn("main_reason", largest["name"])
