"""Fined owners over time: what was on record about each when a ticket was issued, and what they owe.

A violator is the lower-cased name on the ticket, blanks as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_timestamp
from ledgerline.operators.ranking import ordered_totals
from ledgerline.operators.timeline import attach_totals, totals_before
from ledgerline.plans.ticket_prep import KEY, score_tickets, train_tickets

_HISTORY = ["violator_name", "ticket_issued_date", "fine_amount"]


def violator_ticket_history(spark: SparkSession, base: str) -> DataFrame:
    """For every ticket, the violator's tickets, fines, payments and last issue date before it.

    Two kinds of events run along a violator's time: a ticket is issued, and a ticket that is on
    record is paid.  Only events strictly before a ticket's issue date count for it.
    """
    train = train_tickets(spark, base, [*_HISTORY, "payment_date"]).withColumn("source", F.lit("train"))
    score = score_tickets(spark, base, _HISTORY).withColumn("source", F.lit("score"))
    tickets = train.unionByName(score, allowMissingColumns=True).select(
        "source", KEY, F.lower("violator_name").alias("violator"), parse_timestamp("ticket_issued_date").alias("issued"),
        parse_timestamp("payment_date").alias("paid"), "fine_amount")
    issues = tickets.select("violator", F.col("issued").alias("at"), F.lit(1).alias("issue"), F.lit(0).alias("payment"),
                            "fine_amount", "issued")
    # A payment dated before its own ticket counts from the issue on.
    payments = tickets.where("paid is not null and issued is not null").select(
        "violator", F.greatest("issued", "paid").alias("at"), F.lit(0).alias("issue"), F.lit(1).alias("payment"),
        F.lit(None).cast("double").alias("fine_amount"), F.lit(None).cast("timestamp_ntz").alias("issued"))
    totals = totals_before(
        issues.unionByName(payments), "violator", "at",
        {"prior_tickets": F.col("issue").cast("long"), "prior_fines": F.col("fine_amount"),
         "prior_paid": F.col("payment").cast("long")},
        {"last_issued": F.col("issued")})
    return attach_totals(tickets.withColumnRenamed("issued", "at"), totals, "violator", "at",
                         ["prior_tickets", "prior_fines", "prior_paid"]).select(
        "source", KEY, "prior_tickets", "prior_fines", "prior_paid", "last_issued")


VIOLATOR_TICKET_HISTORY_SQL = """
WITH raw AS (
  SELECT DISTINCT 'train' AS source, ticket_id, violator_name, ticket_issued_date, fine_amount, payment_date FROM tickets_train
  UNION ALL
  SELECT DISTINCT 'score', ticket_id, violator_name, ticket_issued_date, fine_amount, NULL FROM tickets_score
), t AS (
  SELECT source, ticket_id, lower(violator_name) AS violator, fine_amount,
    try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') AS issued, try_strptime(payment_date, '%Y-%m-%d %H:%M:%S') AS paid
  FROM raw
)
SELECT a.source, a.ticket_id, count(b.ticket_id) AS prior_tickets, coalesce(sum(b.fine_amount), 0.0) AS prior_fines,
  count(CASE WHEN b.paid < a.issued THEN 1 END) AS prior_paid, max(b.issued) AS last_issued
FROM t a LEFT JOIN t b ON a.violator = b.violator AND b.issued < a.issued
GROUP BY a.source, a.ticket_id
"""


def violator_debt_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Every violator who owes money, largest debt first, with the share of all debt held down to their rank."""
    cents = F.round(F.col("balance_due") * 100).cast("long")
    owed = (train_tickets(spark, base, ["violator_name", "balance_due"]).where("violator_name is not null")
            .groupBy(F.lower("violator_name").alias("violator"))
            .agg(F.count_if(F.col("balance_due") > 0).alias("tickets"), F.sum(cents).alias("owed_cents"))
            .where("owed_cents > 0"))
    ranked = ordered_totals(owed, [F.desc("owed_cents"), F.asc("violator")],
                            {"rank": F.lit(1).cast("long"), "owed_so_far": F.col("owed_cents")})
    total = ranked.agg(F.max("owed_so_far").alias("total"))   # one row
    return ranked.crossJoin(F.broadcast(total)).select(
        "rank", "violator", "tickets", "owed_cents", (F.col("owed_so_far") / F.col("total")).alias("cumulative_share"))


VIOLATOR_DEBT_RANKING_SQL = """
WITH t AS (SELECT DISTINCT ticket_id, violator_name, balance_due FROM tickets_train WHERE violator_name IS NOT NULL),
v AS (
  SELECT lower(violator_name) AS violator, count(CASE WHEN balance_due > 0 THEN 1 END) AS tickets,
    CAST(sum(CAST(round(balance_due * 100) AS BIGINT)) AS BIGINT) AS owed_cents
  FROM t GROUP BY 1
)
SELECT row_number() OVER (ORDER BY owed_cents DESC, violator) AS rank, violator, tickets, owed_cents,
  sum(owed_cents) OVER (ORDER BY owed_cents DESC, violator) / sum(owed_cents) OVER () AS cumulative_share
FROM v WHERE owed_cents > 0
"""
