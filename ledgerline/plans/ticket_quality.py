"""The field rules that a ticket must keep before it is used for modelling.

All rules are checked in one pass.  Tickets that keep them go to an accepted table, the others to a
quarantine table with the names of the rules they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_timestamp
from ledgerline.plans.ticket_prep import KEY, LABEL, score_tickets, train_tickets
from ledgerline.session import new_run_path

# First and last calendar year that each table covers.
PERIODS = {"train": (2004, 2011), "score": (2012, 2016)}
ADMIN_FEE, STATE_FEE, LATE_SHARE = 20.0, 10.0, 0.1
# Amounts may differ by half a cent; the last digits allow for binary fractions.
TOLERANCE = 0.005 + 1e-9


def broken_rules() -> dict[str, Column]:
    """Each rule by the name of the problem it finds; a condition that is null finds none."""
    issued, hearing = parse_timestamp("ticket_issued_date"), parse_timestamp("hearing_date")
    in_period = F.lit(False)
    for source, (first, last) in PERIODS.items():
        in_period = in_period | ((F.col("source") == source) & F.year(issued).between(first, last))
    fine = F.coalesce("fine_amount", F.lit(0.0))
    # Fees are settled once the owner is found responsible.
    settled = (F.col("source") == "score") | F.col(LABEL).isin(0, 1)

    def differ(amount: Column, due: Column | float) -> Column:
        return F.abs(amount - due) > TOLERANCE

    due = fine + F.col("admin_fee") + F.col("state_fee") + F.col("late_fee") + F.col("clean_up_cost") - F.col("discount_amount")
    return {
        "outside_period": ~F.coalesce(in_period, F.lit(False)),
        "missing_hearing": hearing.isNull(),
        "hearing_before_issue": hearing < issued,
        "date_as_code": ~F.contains("violation_code", F.lit("-")),
        "missing_fine": F.isnull("fine_amount"),
        "wrong_fee": settled & (differ(F.col("admin_fee"), ADMIN_FEE) | differ(F.col("state_fee"), STATE_FEE)
                                | differ(F.col("late_fee"), fine * LATE_SHARE)),
        "wrong_judgment": settled & differ(F.col("judgment_amount"), due),
    }


def ticket_quality_gate(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Split all tickets into accepted and quarantined ones; return one row per ticket and problem.

    Both tables are written in one pass under ``target`` (a new folder under the output root when not
    given): ``gate=accepted`` and ``gate=quarantine``, each ticket once with all its columns and its
    ``problems``.  A rerun replaces them.
    """
    tickets = (train_tickets(spark, base).withColumn("source", F.lit("train"))
               .unionByName(score_tickets(spark, base).withColumn("source", F.lit("score")), allowMissingColumns=True))
    problems = F.array_compact(F.array(*(F.when(broken, name) for name, broken in broken_rules().items())))
    target = target or new_run_path(spark, "ticket_quality")
    (tickets.withColumn("problems", problems)
     .withColumn("gate", F.when(F.size("problems") == 0, "accepted").otherwise("quarantine"))
     .write.mode("overwrite").partitionBy("gate").parquet(target))
    return (spark.read.parquet(target).where("gate = 'quarantine'")
            .select("source", KEY, F.explode("problems").alias("problem")))


_DATES = "try_strptime({}, '%Y-%m-%d %H:%M:%S')"
TICKET_QUALITY_GATE_SQL = f"""
WITH raw AS (
  SELECT DISTINCT 'train' AS source, ticket_id, ticket_issued_date, hearing_date, violation_code, fine_amount, admin_fee,
    state_fee, late_fee, clean_up_cost, discount_amount, judgment_amount, compliance IN (0, 1) AS settled FROM tickets_train
  UNION ALL
  SELECT DISTINCT 'score', ticket_id, ticket_issued_date, hearing_date, violation_code, fine_amount, admin_fee,
    state_fee, late_fee, clean_up_cost, discount_amount, judgment_amount, true FROM tickets_score
), t AS (
  SELECT *, {_DATES.format("ticket_issued_date")} AS issued, {_DATES.format("hearing_date")} AS hearing,
    coalesce(fine_amount, 0) AS fine FROM raw
)
SELECT source, ticket_id, 'outside_period' AS problem FROM t
WHERE issued IS NULL OR NOT year(issued) BETWEEN CASE source WHEN 'train' THEN 2004 ELSE 2012 END
                                             AND CASE source WHEN 'train' THEN 2011 ELSE 2016 END
UNION ALL SELECT source, ticket_id, 'missing_hearing' FROM t WHERE hearing IS NULL
UNION ALL SELECT source, ticket_id, 'hearing_before_issue' FROM t WHERE hearing < issued
UNION ALL SELECT source, ticket_id, 'date_as_code' FROM t WHERE violation_code NOT LIKE '%-%'
UNION ALL SELECT source, ticket_id, 'missing_fine' FROM t WHERE fine_amount IS NULL
UNION ALL SELECT source, ticket_id, 'wrong_fee' FROM t
WHERE settled AND (abs(admin_fee - 20) > 0.005000001 OR abs(state_fee - 10) > 0.005000001 OR abs(late_fee - fine / 10) > 0.005000001)
UNION ALL SELECT source, ticket_id, 'wrong_judgment' FROM t
WHERE settled AND abs(judgment_amount - (fine + admin_fee + state_fee + late_fee + clean_up_cost - discount_amount)) > 0.005000001
"""
