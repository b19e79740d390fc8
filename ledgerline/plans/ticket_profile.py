"""Profiles of the raw ticket tables: shape and types, missing values, money statistics,
category values, date ranges, anomaly counts, leakage and near-empty columns, and sketches
(approximate quantiles and distinct counts) that stay cheap at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_timestamp
from ledgerline.operators.clean import leaky_columns as _leaky_columns
from ledgerline.operators.profile import (
    approx_distinct,
    approx_quantiles,
    describe,
    null_profile,
    table_info,
    top_value_share,
    value_counts,
    value_range,
)
from ledgerline.plans.ticket_prep import KEY, LABEL, SCORE, SINCE, TRAIN, score_tickets, train_tickets
from ledgerline.sources.tables import read_stored, read_table

MONEY_COLUMNS = ["fine_amount", "admin_fee", "state_fee", "late_fee", "discount_amount",
                 "clean_up_cost", "judgment_amount", "payment_amount", "balance_due"]
CATEGORY_COLUMNS = ["agency_name", "disposition", "violation_code"]


def ticket_table_info(spark: SparkSession, base: str) -> DataFrame:
    """Per (table, column): stored position and type, non-null count, table rows and columns."""
    return (table_info(read_stored(spark, base, TRAIN), TRAIN)
            .unionByName(table_info(read_stored(spark, base, SCORE), SCORE)))


def ticket_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per (table, column): rows missing a value (NULL, or NaN in doubles) and their fraction."""
    return (null_profile(read_table(spark, base, TRAIN), TRAIN)
            .unionByName(null_profile(read_table(spark, base, SCORE), SCORE)))


def _null_profile_sql() -> str:
    from ledgerline.sources.schemas import TICKETS_SCORE, TICKETS_TRAIN
    parts = []
    for table, schema in ((TRAIN, TICKETS_TRAIN), (SCORE, TICKETS_SCORE)):
        for f in schema.fields:
            cond = f"{f.name} IS NULL"
            if f.dataType.simpleString() == "double":
                cond += f" OR isnan({f.name})"
            parts.append(f"""SELECT '{table}' AS "table", '{f.name}' AS "column",
  count(*) FILTER (WHERE {cond}) AS missing,
  (count(*) FILTER (WHERE {cond})) / count(*) AS fraction FROM {table}""")
    return "\nUNION ALL\n".join(parts)


TICKET_NULL_PROFILE_SQL = _null_profile_sql()


def _table_info_sql() -> str:
    from ledgerline.sources.schemas import TICKETS_SCORE, TICKETS_TRAIN
    parts = []
    for table, schema in ((TRAIN, TICKETS_TRAIN), (SCORE, TICKETS_SCORE)):
        for i, f in enumerate(schema.fields):
            parts.append(f"""SELECT '{table}' AS "table", '{f.name}' AS "column",
  CAST({i + 1} AS INTEGER) AS position, '{f.dataType.simpleString()}' AS type,
  count({f.name}) AS non_null, count(*) AS "rows", CAST({len(schema.fields)} AS INTEGER) AS "columns"
FROM {table}""")
    return "\nUNION ALL\n".join(parts)


TICKET_TABLE_INFO_SQL = _table_info_sql()


def amount_describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of each money column."""
    return describe(train_tickets(spark, base, MONEY_COLUMNS), MONEY_COLUMNS)


AMOUNT_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min,
  quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
  max({c}) AS max FROM (SELECT DISTINCT * FROM tickets_train)"""
    for c in MONEY_COLUMNS)


def issue_date_range(spark: SparkSession, base: str) -> DataFrame:
    """Earliest and latest parsed issue and hearing dates of each table, and rows missing them."""
    def one(name: str) -> DataFrame:
        df = read_table(spark, base, name).select("ticket_issued_date", "hearing_date")
        return value_range(df, {c: parse_timestamp(c) for c in ("ticket_issued_date", "hearing_date")}, name)
    return one(TRAIN).unionByName(one(SCORE))


ISSUE_DATE_RANGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column",
  min(try_strptime({c}, '%Y-%m-%d %H:%M:%S')) AS earliest,
  max(try_strptime({c}, '%Y-%m-%d %H:%M:%S')) AS latest,
  count(*) FILTER (WHERE try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NULL) AS missing
FROM {t}""" for t in (TRAIN, SCORE) for c in ("ticket_issued_date", "hearing_date"))


def ticket_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stored values (NULL included) with ticket counts of the main category columns."""
    return (value_counts(train_tickets(spark, base, CATEGORY_COLUMNS), CATEGORY_COLUMNS, TRAIN)
            .unionByName(value_counts(score_tickets(spark, base, CATEGORY_COLUMNS), CATEGORY_COLUMNS, SCORE)))


TICKET_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column", {c} AS value, count(*) AS n
FROM (SELECT DISTINCT ticket_id, {c} FROM {t}) GROUP BY {c}"""
    for t in (TRAIN, SCORE) for c in CATEGORY_COLUMNS)


def inspector_distinct_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct inspector names per table, as stored and after lower-casing."""
    def one(name: str) -> DataFrame:
        df = read_table(spark, base, name).select("inspector_name")
        return df.agg(F.count_distinct("inspector_name").alias("raw_names"),
                      F.count_distinct(F.lower("inspector_name")).alias("lowered_names")).select(
            F.lit(name).alias("table"), "raw_names", "lowered_names")
    return one(TRAIN).unionByName(one(SCORE))


INSPECTOR_DISTINCT_COUNT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", count(DISTINCT inspector_name) AS raw_names,
  count(DISTINCT lower(inspector_name)) AS lowered_names FROM {t}""" for t in (TRAIN, SCORE))


def ticket_anomaly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per table: fines of exactly 10000, missing fines, hearings before issue, missing hearings."""
    cols = ["ticket_issued_date", "hearing_date", "fine_amount"]

    def counts(df: DataFrame, name: str) -> DataFrame:
        issued = parse_timestamp("ticket_issued_date")
        hearing = parse_timestamp("hearing_date")
        return df.agg(
            F.count_if(F.col("fine_amount") == 10000).alias("fine_10000"),
            F.count_if(F.col("fine_amount").isNull()).alias("missing_fine"),
            F.count_if(hearing < issued).alias("hearing_before_issue"),
            F.count_if(hearing.isNull()).alias("missing_hearing"),
        ).select(F.lit(name).alias("table"), "*")

    return (counts(train_tickets(spark, base, cols, since=SINCE), TRAIN)
            .unionByName(counts(score_tickets(spark, base, cols), SCORE)))


def _anomaly_sql(t: str, where: str) -> str:
    return f"""SELECT '{t}' AS "table",
  count(*) FILTER (WHERE fine_amount = 10000) AS fine_10000,
  count(*) FILTER (WHERE fine_amount IS NULL) AS missing_fine,
  count(*) FILTER (WHERE try_strptime(hearing_date, '%Y-%m-%d %H:%M:%S')
                       < try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S')) AS hearing_before_issue,
  count(*) FILTER (WHERE try_strptime(hearing_date, '%Y-%m-%d %H:%M:%S') IS NULL) AS missing_hearing
FROM (SELECT DISTINCT * FROM {t} {where})"""


TICKET_ANOMALY_COUNTS_SQL = (
    _anomaly_sql(TRAIN, "WHERE try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2004-01-01'")
    + "\nUNION ALL\n" + _anomaly_sql(SCORE, ""))


def leaky_columns(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the training table that the scoring table lacks, apart from the label.

    Only the two stored schemas are compared; no rows are read.
    """
    cols = _leaky_columns(read_stored(spark, base, TRAIN), read_stored(spark, base, SCORE), LABEL)
    return spark.createDataFrame([(c,) for c in cols], "column string")


def uninformative_columns(spark: SparkSession, base: str, max_null: float = 0.9,
                          max_top: float = 0.99) -> DataFrame:
    """Per training column: NULL fraction and top-value share, flagged for dropping when
    near-empty (``max_null``) or near-constant (``max_top``)."""
    df = train_tickets(spark, base, None, since=SINCE)
    cols = [c for c in df.columns if c != KEY]
    n = df.count()
    shares = top_value_share(df, cols)
    return shares.select(
        "column",
        (F.col("null_n") / F.lit(n)).alias("null_fraction"),
        (F.coalesce(F.col("top_n"), F.lit(0)) / F.lit(n)).alias("top_share"),
    ).withColumn("drop", (F.col("null_fraction") >= max_null) | (F.col("top_share") >= max_top))


def fine_quantiles_approx(spark: SparkSession, base: str,
                          probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)) -> DataFrame:
    """Approximate percentiles of fine and judgment amounts (rank error under 0.1%)."""
    df = train_tickets(spark, base, ["fine_amount", "judgment_amount"])
    return approx_quantiles(df, ["fine_amount", "judgment_amount"], probs, accuracy=10_000)


def distinct_names_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct violator and inspector names per table (HyperLogLog++, 1% error)."""
    cols = ["violator_name", "inspector_name"]
    return (approx_distinct(read_table(spark, base, TRAIN).select(*cols), cols, TRAIN)
            .unionByName(approx_distinct(read_table(spark, base, SCORE).select(*cols), cols, SCORE)))
