"""Loading and preparing the ticket tables: scopes, repeated records, derived categories.

Every ticket job starts from ``train_tickets`` / ``score_tickets``: the declared-schema scan,
projected to the columns the job needs, filtered (filters on row values run before the
de-duplication, which is safe because repeated rows of a ticket are exact copies), then one
row kept per ticket_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_timestamp
from ledgerline.functions.text import (
    agency_category,
    code_chapter,
    code_prefix,
    disposition_category,
    equals_flag,
    GRAFFITI_STATUS,
    home_city_flag,
)
from ledgerline.operators.clean import dedupe_by_key, gap_policies, since_text
from ledgerline.sources.tables import read_table

TRAIN = "tickets_train"
SCORE = "tickets_score"
KEY = "ticket_id"
LABEL = "compliance"
SINCE = "2004-01-01 00:00:00"


def _scoped(df: DataFrame, cols: Sequence[str] | None, since: str | None,
            labelled: bool) -> DataFrame:
    if since is not None:
        df = df.where(since_text("ticket_issued_date", since)).where(
            parse_timestamp("ticket_issued_date") >= F.lit(since).cast("timestamp_ntz"))
    if labelled:
        df = df.where(F.col(LABEL).isin(0, 1))
    if cols is not None:
        keep = [KEY] + [c for c in cols if c != KEY]
        df = df.select(*keep)
    return dedupe_by_key(df, KEY)


def train_tickets(spark: SparkSession, base: str, cols: Sequence[str] | None = None, *,
                  since: str | None = None, labelled: bool = False) -> DataFrame:
    """Distinct training tickets, optionally issued on or after ``since`` and labelled 0/1."""
    return _scoped(read_table(spark, base, TRAIN), cols, since, labelled)


def score_tickets(spark: SparkSession, base: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct scoring tickets."""
    return _scoped(read_table(spark, base, SCORE), cols, None, False)


def both_tables(spark: SparkSession, base: str, cols: Sequence[str]) -> DataFrame:
    """Distinct tickets of both tables with a ``source`` column ('train' or 'score')."""
    return (train_tickets(spark, base, cols).withColumn("source", F.lit("train"))
            .unionByName(score_tickets(spark, base, cols).withColumn("source", F.lit("score"))))


def labelled_training_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Training tickets labelled 0 or 1 and issued on or after 2004-01-01, one per ticket_id."""
    df = train_tickets(spark, base, ["ticket_issued_date", LABEL], since=SINCE, labelled=True)
    return df.select(KEY, parse_timestamp("ticket_issued_date").alias("issued"), LABEL)


LABELLED_TRAINING_TICKETS_SQL = """
SELECT DISTINCT ticket_id,
       try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') AS issued, compliance
FROM tickets_train
WHERE compliance IN (0, 1)
  AND try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2004-01-01 00:00:00'
"""


def ticket_time_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Issue-to-hearing day gaps of every ticket under the keep, fill and drop policies."""
    df = both_tables(spark, base, ["ticket_issued_date", "hearing_date"])
    return gap_policies(df, "ticket_issued_date", "hearing_date").select(
        "source", KEY, "gap_keep", "gap_fill", "kept")


TICKET_TIME_GAPS_SQL = """
WITH t AS (
  SELECT DISTINCT 'train' AS source, ticket_id, ticket_issued_date, hearing_date FROM tickets_train
  UNION ALL
  SELECT DISTINCT 'score', ticket_id, ticket_issued_date, hearing_date FROM tickets_score
), g AS (
  SELECT source, ticket_id,
    CAST(floor(epoch_us(try_strptime(hearing_date, '%Y-%m-%d %H:%M:%S'))
             - epoch_us(try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS us
  FROM t
)
SELECT source, ticket_id,
  CAST(floor(us / 86400000000.0) + 1 AS BIGINT) AS gap_keep,
  coalesce(CAST(floor(us / 86400000000.0) + 1 AS BIGINT), 0) AS gap_fill,
  coalesce(floor(us / 86400000000.0) + 1 >= 0, false) AS kept
FROM g
"""


def violation_code_chapters(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct violation code with its two-part prefix, chapter and ticket counts."""
    df = both_tables(spark, base, ["violation_code"])
    counts = df.groupBy("violation_code").agg(
        F.count_if(F.col("source") == "train").alias("n_train"),
        F.count_if(F.col("source") == "score").alias("n_score"))
    prefix = code_prefix("violation_code")
    return counts.select("violation_code", prefix.alias("prefix"),
                         code_chapter(prefix).alias("chapter"), "n_train", "n_score")


VIOLATION_CODE_CHAPTERS_SQL = """
WITH t AS (
  SELECT DISTINCT 'train' AS source, ticket_id, violation_code FROM tickets_train
  UNION ALL
  SELECT DISTINCT 'score', ticket_id, violation_code FROM tickets_score
), c AS (
  SELECT violation_code,
    count(*) FILTER (WHERE source = 'train') AS n_train,
    count(*) FILTER (WHERE source = 'score') AS n_score,
    split_part(array_to_string(list_slice(string_split(violation_code, '-'), 1, 2), '-'), '.', 1) AS prefix
  FROM t GROUP BY violation_code
)
SELECT violation_code, prefix,
  CASE WHEN length(prefix) > 4 THEN 'other' ELSE split_part(prefix, '-', 1) END AS chapter,
  n_train, n_score
FROM c
"""


def agency_categories(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct agency name with its keyword category and ticket counts per table."""
    df = both_tables(spark, base, ["agency_name"])
    counts = df.groupBy("agency_name").agg(
        F.count_if(F.col("source") == "train").alias("n_train"),
        F.count_if(F.col("source") == "score").alias("n_score"))
    return counts.select("agency_name", agency_category("agency_name").alias("category"),
                         "n_train", "n_score")


AGENCY_CASE_SQL = """CASE
    WHEN contains(lower(agency_name), 'buildings') THEN 'Buildings'
    WHEN contains(lower(agency_name), 'health') THEN 'Health'
    WHEN contains(lower(agency_name), 'public') THEN 'Public Work'
    WHEN contains(lower(agency_name), 'police') THEN 'Police'
    WHEN contains(lower(agency_name), 'halls') THEN 'Neighborhood'
  END"""

DISPOSITION_CASE_SQL = """CASE
    WHEN contains(lower(disposition), 'fine waved') THEN 'fine_waved'
    WHEN contains(lower(disposition), 'determination') THEN 'determination'
    WHEN contains(lower(disposition), 'default') THEN 'default'
    WHEN contains(lower(disposition), 'admission') THEN 'admission'
    ELSE 'other'
  END"""

AGENCY_CATEGORIES_SQL = f"""
WITH t AS (
  SELECT DISTINCT 'train' AS source, ticket_id, agency_name FROM tickets_train
  UNION ALL
  SELECT DISTINCT 'score', ticket_id, agency_name FROM tickets_score
)
SELECT agency_name, {AGENCY_CASE_SQL} AS category,
  count(*) FILTER (WHERE source = 'train') AS n_train,
  count(*) FILTER (WHERE source = 'score') AS n_score
FROM t GROUP BY agency_name
"""


def home_city_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per ticket: lower-cased mailing city, home-city flag and graffiti flag."""
    train = train_tickets(spark, base, ["city", "grafitti_status"]).withColumn("source", F.lit("train"))
    score = score_tickets(spark, base, ["city", "grafitti_status"]).withColumn("source", F.lit("score"))
    df = train.unionByName(score)
    return df.select("source", KEY, F.lower("city").alias("city_lower"),
                     home_city_flag("city").alias("from_home_city"),
                     equals_flag("grafitti_status", GRAFFITI_STATUS).alias("graffiti"))


HOME_CITY_FLAGS_SQL = """
WITH t AS (
  SELECT DISTINCT 'train' AS source, ticket_id, city, grafitti_status FROM tickets_train
  UNION ALL
  SELECT DISTINCT 'score', ticket_id, city, grafitti_status FROM tickets_score
)
SELECT source, ticket_id, lower(city) AS city_lower,
  CAST(coalesce(lower(city) = 'lakemont', false) AS INTEGER) AS from_home_city,
  CAST(coalesce(grafitti_status = 'GRAFFITI TICKET', false) AS INTEGER) AS graffiti
FROM t
"""


def _categories(spark: SparkSession, base: str) -> DataFrame:
    train = train_tickets(spark, base, ["ticket_issued_date", LABEL, "agency_name", "disposition"],
                          since=SINCE, labelled=True).withColumn("source", F.lit("train"))
    score = score_tickets(spark, base, ["agency_name", "disposition"]).withColumn("source", F.lit("score"))
    df = train.select(KEY, "agency_name", "disposition", "source").unionByName(
        score.select(KEY, "agency_name", "disposition", "source"))
    return df.select("source", KEY, agency_category("agency_name").alias("agency"),
                     disposition_category("disposition").alias("disposition"))


def shared_category_values(spark: SparkSession, base: str) -> DataFrame:
    """Agency and disposition categories present in both labelled training and scoring tickets."""
    cats = _categories(spark, base)
    long = cats.select("source", F.explode(F.array(
        F.struct(F.lit("agency").alias("column"), F.col("agency").alias("value")),
        F.struct(F.lit("disposition").alias("column"), F.col("disposition").alias("value")),
    )).alias("kv")).select("source", "kv.column", "kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(
        F.count_if(F.col("source") == "train").alias("n_train"),
        F.count_if(F.col("source") == "score").alias("n_score"))
    return counts.where((F.col("n_train") > 0) & (F.col("n_score") > 0))


SHARED_CATEGORY_VALUES_SQL = f"""
WITH t AS (
  SELECT DISTINCT 'train' AS source, ticket_id, agency_name, disposition FROM tickets_train
  WHERE compliance IN (0, 1)
    AND try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2004-01-01'
  UNION ALL
  SELECT DISTINCT 'score', ticket_id, agency_name, disposition FROM tickets_score
), c AS (
  SELECT source, {AGENCY_CASE_SQL} AS agency, {DISPOSITION_CASE_SQL} AS disposition FROM t
), l AS (
  SELECT source, 'agency' AS "column", agency AS value FROM c
  UNION ALL SELECT source, 'disposition', disposition FROM c
)
SELECT "column", value,
  count(*) FILTER (WHERE source = 'train') AS n_train,
  count(*) FILTER (WHERE source = 'score') AS n_score
FROM l WHERE value IS NOT NULL
GROUP BY "column", value
HAVING count(*) FILTER (WHERE source = 'train') > 0 AND count(*) FILTER (WHERE source = 'score') > 0
"""


def disposition_common_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Long one-hot of disposition categories shared by both tables, per ticket of either table.

    The vocabulary is at most the five categories of the keyword rules, so its broadcast
    size is bounded by construction.
    """
    cats = _categories(spark, base).select("source", KEY, "disposition")
    vocab = (cats.groupBy("disposition").agg(
        F.count_if(F.col("source") == "train").alias("nt"),
        F.count_if(F.col("source") == "score").alias("ns"))
        .where((F.col("nt") > 0) & (F.col("ns") > 0)).select(F.col("disposition").alias("category")))
    return (cats.crossJoin(F.broadcast(vocab))
            .select("source", KEY, "category",
                    (F.col("disposition") == F.col("category")).cast("int").alias("indicator")))


DISPOSITION_COMMON_INDICATORS_SQL = f"""
WITH t AS (
  SELECT DISTINCT 'train' AS source, ticket_id, disposition FROM tickets_train
  WHERE compliance IN (0, 1)
    AND try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2004-01-01'
  UNION ALL
  SELECT DISTINCT 'score', ticket_id, disposition FROM tickets_score
), c AS (SELECT source, ticket_id, {DISPOSITION_CASE_SQL} AS cat FROM t),
v AS (
  SELECT cat FROM c GROUP BY cat
  HAVING count(*) FILTER (WHERE source = 'train') > 0 AND count(*) FILTER (WHERE source = 'score') > 0
)
SELECT c.source, c.ticket_id, v.cat AS category, CAST(c.cat = v.cat AS INTEGER) AS indicator
FROM c CROSS JOIN v
"""


def ticket_raw_frame(spark: SparkSession, base: str) -> DataFrame:
    """Both ticket tables, one row per (source, ticket_id), dates parsed, other columns as stored."""
    cols = ["ticket_issued_date", "hearing_date", "agency_name", "inspector_name", "city",
            "disposition", "violation_code", "fine_amount", "judgment_amount"]
    train = train_tickets(spark, base, cols + [LABEL]).withColumn("source", F.lit("train"))
    score = (score_tickets(spark, base, cols).withColumn(LABEL, F.lit(None).cast("int"))
             .withColumn("source", F.lit("score")))
    df = train.unionByName(score)
    return df.select(
        "source", KEY,
        parse_timestamp("ticket_issued_date").alias("issued"),
        parse_timestamp("hearing_date").alias("hearing"),
        "agency_name", "inspector_name", "city", "disposition", "violation_code",
        "fine_amount", "judgment_amount", LABEL,
        "ticket_issued_date", "hearing_date")


TICKET_RAW_LOAD_SQL = """
WITH t AS (
  SELECT DISTINCT 'train' AS source, ticket_id, ticket_issued_date, hearing_date, agency_name,
    inspector_name, city, disposition, violation_code, fine_amount, judgment_amount, compliance
  FROM tickets_train
  UNION ALL
  SELECT DISTINCT 'score', ticket_id, ticket_issued_date, hearing_date, agency_name,
    inspector_name, city, disposition, violation_code, fine_amount, judgment_amount,
    CAST(NULL AS INTEGER)
  FROM tickets_score
)
SELECT source, ticket_id,
  try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') AS issued,
  try_strptime(hearing_date, '%Y-%m-%d %H:%M:%S') AS hearing,
  agency_name, inspector_name, city, disposition, violation_code, fine_amount, judgment_amount,
  compliance
FROM t
"""

__all__ = [
    "KEY", "LABEL", "SINCE", "train_tickets", "score_tickets", "both_tables",
    "labelled_training_tickets", "ticket_time_gaps", "violation_code_chapters",
    "agency_categories", "home_city_flags", "shared_category_values",
    "disposition_common_indicators", "ticket_raw_frame", "ticket_csv_round_trip",
]


def ticket_raw_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Read both ticket tables with declared schemas, report unparseable dates, drop repeated
    records, and write the typed training and scoring tables.

    The tables are written in one pass with ``overwrite`` into ``target`` (a new folder under
    the output root when not given), partitioned by ``source``, so a rerun after a stop
    replaces a partial write instead of adding rows.  Returns the written rows.  Dates that don't
    parse are listed in a table of their own, ``target`` with ``_unparsed_dates`` behind it: source,
    ticket_id, the column and its text.
    """
    from ledgerline.functions.dates import parse_failed
    from ledgerline.session import new_run_path

    frame = ticket_raw_frame(spark, base)
    target = target or new_run_path(spark, "tickets_typed")
    failed = F.array(*[F.when(parse_failed(c), F.struct(F.lit(c).alias("column"), F.col(c).alias("text")))
                       for c in ("ticket_issued_date", "hearing_date")])
    (frame.select("source", KEY, F.explode(F.array_compact(failed)).alias("bad")).select("source", KEY, "bad.*")
     .write.mode("overwrite").parquet(target.rstrip("/") + "_unparsed_dates"))
    # One pass writes both tables: source=train/ and source=score/ under the target folder.
    (frame.drop("ticket_issued_date", "hearing_date")
     .write.mode("overwrite").partitionBy("source").parquet(target))
    return spark.read.parquet(target).select(
        "source", KEY, "issued", "hearing", "agency_name", "inspector_name", "city",
        "disposition", "violation_code", "fine_amount", "judgment_amount", LABEL)


def ticket_csv_round_trip(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Export both ticket tables as ISO-8859-1 text and load them again, one row per stored row.

    Under ``target`` (a new folder under the output root when not given) stand the exports
    ``train`` and ``score``, and the report ``differences``: per table, the rows loaded, and how many
    rows stand only in the export or only in the stored table.
    """
    from ledgerline.session import new_run_path, write_reports
    from ledgerline.sources.exports import as_latin1, read_export, row_differences, write_export

    target = target or new_run_path(spark, "ticket_exports")
    loaded, reports = [], []
    for source, name in (("train", "tickets_train"), ("score", "tickets_score")):
        stored = read_table(spark, base, name)
        write_export(stored, f"{target}/{source}")
        rows = read_export(spark, f"{target}/{source}", stored.schema)
        reports.append(row_differences(rows, as_latin1(stored)).select(F.lit(source).alias("source"), "rows", "different"))
        loaded.append(rows.select(F.lit(source).alias("source"), "*"))
    write_reports({"differences": reports[0].unionByName(reports[1])}, target)
    return loaded[0].unionByName(loaded[1], allowMissingColumns=True)
