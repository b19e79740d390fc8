"""Exploratory summaries of the ticket tables: outcome shares, fines by agency and class,
calendar series, inspector behaviour, mailing cities and the coordinates behind the map.

Scope of every summary: distinct training tickets issued on or after 2004-01-01 unless a
function says otherwise.  Outcome class: compliance, with NULL (not responsible) as 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_timestamp
from ledgerline.functions.text import MALFORMED_CODE, agency_category, code_prefix
from ledgerline.operators.clean import dedupe_by_key, label_with_missing
from ledgerline.operators.features import fit_deviation_flags
from ledgerline.operators.profile import histogram
from ledgerline.operators.summarize import (
    class_distribution,
    first_distinct,
    group_share,
    pivot_shares,
    top_groups,
    yearly_calendar,
    yearly_mean_of_means,
)
from ledgerline.plans.ticket_prep import (
    AGENCY_CASE_SQL,
    KEY,
    LABEL,
    SINCE,
    train_tickets,
)
from ledgerline.sources.tables import read_table

_SCOPE_SQL = """SELECT DISTINCT * FROM tickets_train
  WHERE try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2004-01-01'"""


def _since(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    return train_tickets(spark, base, ["ticket_issued_date"] + cols, since=SINCE)


def agency_outcome_shares(spark: SparkSession, base: str) -> DataFrame:
    """Per agency category: tickets and the share paid, unpaid and not owed (NULL if never seen)."""
    df = _since(spark, base, ["agency_name", LABEL]).select(
        agency_category("agency_name").alias("agency"),
        F.when(F.col(LABEL) == 1, "paid").when(F.col(LABEL) == 0, "unpaid")
        .when(F.col(LABEL).isNull(), "not_owed").alias("outcome"))
    df = df.where(F.col("agency").isNotNull())
    return pivot_shares(df, "agency", "outcome", ["paid", "unpaid", "not_owed"], prefix="")


AGENCY_OUTCOME_SHARES_SQL = f"""
WITH t AS (SELECT {AGENCY_CASE_SQL} AS agency, compliance FROM ({_SCOPE_SQL}))
SELECT agency, count(*) AS n,
  nullif(count(*) FILTER (WHERE compliance = 1), 0) / count(*) AS paid,
  nullif(count(*) FILTER (WHERE compliance = 0), 0) / count(*) AS unpaid,
  nullif(count(*) FILTER (WHERE compliance IS NULL), 0) / count(*) AS not_owed
FROM t WHERE agency IS NOT NULL GROUP BY agency
"""


def agency_class_fines(spark: SparkSession, base: str) -> DataFrame:
    """Per (agency category, outcome class): tickets, non-null fines, their mean and sum."""
    df = _since(spark, base, ["agency_name", LABEL, "fine_amount"]).select(
        agency_category("agency_name").alias("agency"), label_with_missing(LABEL).alias("class"),
        "fine_amount").where(F.col("agency").isNotNull())
    return df.groupBy("agency", "class").agg(
        F.count(F.lit(1)).alias("n"), F.count("fine_amount").alias("fine_count"),
        F.avg("fine_amount").alias("fine_mean"),
        F.coalesce(F.sum("fine_amount"), F.lit(0.0)).alias("fine_sum"))


AGENCY_CLASS_FINES_SQL = f"""
WITH t AS (SELECT {AGENCY_CASE_SQL} AS agency, CAST(coalesce(compliance, 2) AS INTEGER) AS class,
                  fine_amount FROM ({_SCOPE_SQL}))
SELECT agency, class, count(*) AS n, count(fine_amount) AS fine_count,
  avg(fine_amount) AS fine_mean, coalesce(sum(fine_amount), 0.0) AS fine_sum
FROM t WHERE agency IS NOT NULL GROUP BY agency, class
"""


def agency_fine_by_outcome_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Wide table: mean non-null fine per agency category (rows) and outcome class (columns)."""
    df = _since(spark, base, ["agency_name", LABEL, "fine_amount"]).select(
        agency_category("agency_name").alias("agency"), label_with_missing(LABEL).alias("class"),
        "fine_amount").where(F.col("agency").isNotNull())
    # Known classes: conditional means in one aggregate instead of a two-phase pivot.
    return df.groupBy("agency").agg(*[
        F.avg(F.when(F.col("class") == c, F.col("fine_amount"))).alias(f"class_{c}") for c in (0, 1, 2)])


AGENCY_FINE_BY_OUTCOME_PIVOT_SQL = f"""
WITH t AS (SELECT {AGENCY_CASE_SQL} AS agency, coalesce(compliance, 2) AS class, fine_amount
           FROM ({_SCOPE_SQL}))
SELECT agency,
  avg(fine_amount) FILTER (WHERE class = 0) AS class_0,
  avg(fine_amount) FILTER (WHERE class = 1) AS class_1,
  avg(fine_amount) FILTER (WHERE class = 2) AS class_2
FROM t WHERE agency IS NOT NULL GROUP BY agency
"""


def code_chapter_outcome_shares(spark: SparkSession, base: str) -> DataFrame:
    """Share of each outcome class per violation-code key; hyphen-less codes marked as dates."""
    df = _since(spark, base, ["violation_code", LABEL]).select(
        F.when(F.col("violation_code").contains("-"), code_prefix("violation_code"))
        .otherwise(F.lit(MALFORMED_CODE)).alias("code_key"),
        label_with_missing(LABEL).alias("class"))
    return pivot_shares(df, "code_key", "class", [0, 1, 2], prefix="share_")


CODE_CHAPTER_OUTCOME_SHARES_SQL = f"""
WITH t AS (
  SELECT CASE WHEN contains(violation_code, '-')
    THEN split_part(array_to_string(list_slice(string_split(violation_code, '-'), 1, 2), '-'), '.', 1)
    ELSE 'date_in_violation_code' END AS code_key,
    coalesce(compliance, 2) AS class
  FROM ({_SCOPE_SQL}))
SELECT code_key, count(*) AS n,
  nullif(count(*) FILTER (WHERE class = 0), 0) / count(*) AS share_0,
  nullif(count(*) FILTER (WHERE class = 1), 0) / count(*) AS share_1,
  nullif(count(*) FILTER (WHERE class = 2), 0) / count(*) AS share_2
FROM t GROUP BY code_key
"""


def compliance_class_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each outcome class (NULL label as 2)."""
    df = _since(spark, base, [LABEL])
    return class_distribution(df, label_with_missing(LABEL), name="class")


COMPLIANCE_CLASS_DISTRIBUTION_SQL = f"""
SELECT CAST(coalesce(compliance, 2) AS INTEGER) AS class, count(*) AS n,
  count(*) / sum(count(*)) OVER () AS share
FROM ({_SCOPE_SQL}) GROUP BY 1
"""


def top_mailing_cities(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` lower-cased mailing cities with most tickets (ties by city)."""
    df = _since(spark, base, ["city"]).where(F.col("city").isNotNull())
    return top_groups(df, F.lower("city"), k, key_name="city")


TOP_MAILING_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, lower(city)) AS INTEGER) AS rank,
  lower(city) AS city, count(*) AS n
FROM ({_SCOPE_SQL}) WHERE city IS NOT NULL
GROUP BY lower(city) ORDER BY n DESC, city LIMIT 20
"""


def earliest_tickets(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` earliest-issued training tickets (ties by ticket_id), any date.

    Repeated tickets are exact copies, so the distinct first k come from a per-task top-m
    (no shuffle of the whole table for the de-duplication).
    """
    df = read_table(spark, base, "tickets_train").select(
        KEY, parse_timestamp("ticket_issued_date").alias("issued"), "agency_name", "fine_amount")
    return first_distinct(df.where(F.col("issued").isNotNull()), ["issued", KEY], KEY, k)


EARLIEST_TICKETS_SQL = """
SELECT DISTINCT ticket_id, try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') AS issued,
  agency_name, fine_amount
FROM tickets_train
WHERE try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
ORDER BY issued, ticket_id LIMIT 5
"""


def fine_histogram(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of non-null fines, empty bins included."""
    df = _since(spark, base, ["fine_amount"])
    return histogram(spark, df, "fine_amount", bins)


FINE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT fine_amount AS v FROM ({_SCOPE_SQL}) WHERE fine_amount IS NOT NULL),
r0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
e AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 20) AS "left",
             CASE WHEN i = 19 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 20) END AS "right"
      FROM r, range(20) t(i))
SELECT e.bin, e."left", e."right",
  (SELECT count(*) FROM v WHERE v.v >= e."left" AND (v.v < e."right" OR (e.bin = 19 AND v.v <= e."right"))) AS n
FROM e
"""


def ticket_yearly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per calendar year of issue: tickets, fine total and mean, payments in thousands.

    Years without tickets between the first and last year appear with zero counts.  The
    calendar is at most a few hundred rows, so it joins by broadcast.
    """
    df = _since(spark, base, ["fine_amount", "payment_amount"]).withColumn(
        "year", F.year(parse_timestamp("ticket_issued_date")))
    per_year = df.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fine_amount").alias("fine_total"),
        F.avg("fine_amount").alias("fine_mean"), F.sum("payment_amount").alias("paid"))
    calendar = yearly_calendar(spark, per_year)
    out = F.broadcast(calendar).join(per_year, "year", "left")
    return out.select(
        F.make_date(F.col("year"), F.lit(12), F.lit(31)).alias("year_end"),
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
        F.coalesce(F.col("fine_total"), F.lit(0.0)).alias("fine_total"),
        F.col("fine_mean"),
        (F.coalesce(F.col("paid"), F.lit(0.0)) / 1000.0).alias("paid_thousands"))


TICKET_YEARLY_TOTALS_SQL = f"""
WITH t AS (SELECT year(try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S')) AS y, fine_amount,
                  payment_amount FROM ({_SCOPE_SQL})),
g AS (SELECT y, count(*) AS n, sum(fine_amount) AS ft, avg(fine_amount) AS fm,
             sum(payment_amount) AS p FROM t GROUP BY y),
c AS (SELECT unnest(range((SELECT min(y) FROM g), (SELECT max(y) FROM g) + 1)) AS y)
SELECT make_date(CAST(c.y AS INTEGER), 12, 31) AS year_end, coalesce(g.n, 0) AS n,
  coalesce(g.ft, 0.0) AS fine_total, g.fm AS fine_mean, coalesce(g.p, 0.0) / 1000 AS paid_thousands
FROM c LEFT JOIN g ON c.y = g.y
"""


def inspector_deviation_flags(spark: SparkSession, base: str, low: float = 0.7,
                              high: float = 1.3) -> DataFrame:
    """Per lower-cased inspector: tickets and, for each outcome class, a flag when the
    inspector's class share is at least ``high`` or at most ``low`` times the overall share.

    A class the inspector never had is not flagged.  The per-inspector counts are a partial
    aggregate (so the busiest inspector is combined map-side); the overall shares come from
    that small table.
    """
    df = _since(spark, base, ["inspector_name", LABEL]).select(
        F.lower("inspector_name").alias("inspector"), label_with_missing(LABEL).alias("class"))
    return fit_deviation_flags(df, "inspector", "class", (0, 1, 2), low, high, key_name="inspector", count_name="n")


INSPECTOR_DEVIATION_FLAGS_SQL = f"""
WITH t AS (SELECT lower(inspector_name) AS inspector, coalesce(compliance, 2) AS class
           FROM ({_SCOPE_SQL})),
w AS (SELECT inspector, count(*) AS n,
        count(*) FILTER (WHERE class = 0) AS n0, count(*) FILTER (WHERE class = 1) AS n1,
        count(*) FILTER (WHERE class = 2) AS n2 FROM t GROUP BY inspector),
p AS (SELECT sum(n0) / sum(n) AS p0, sum(n1) / sum(n) AS p1, sum(n2) / sum(n) AS p2 FROM w)
SELECT inspector, n,
  CAST(n0 > 0 AND (n0 / n >= 1.3 * p0 OR n0 / n <= 0.7 * p0) AS INTEGER) AS flag_0,
  CAST(n1 > 0 AND (n1 / n >= 1.3 * p1 OR n1 / n <= 0.7 * p1) AS INTEGER) AS flag_1,
  CAST(n2 > 0 AND (n2 / n >= 1.3 * p2 OR n2 / n <= 0.7 * p2) AS INTEGER) AS flag_2
FROM w, p
"""


def inspector_class_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each lower-cased inspector's share of paid and unpaid tickets among their labelled ones."""
    df = train_tickets(spark, base, ["ticket_issued_date", "inspector_name", LABEL],
                       since=SINCE, labelled=True)
    return group_share(df, F.lower("inspector_name"), F.col(LABEL).cast("int"),
                       key_name="inspector", label_name="class")


INSPECTOR_CLASS_SHARES_SQL = """
WITH t AS (SELECT DISTINCT ticket_id, lower(inspector_name) AS inspector, compliance AS class
           FROM tickets_train WHERE compliance IN (0, 1)
           AND try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2004-01-01')
SELECT inspector, class, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY inspector) AS share
FROM t GROUP BY inspector, class
"""


def ticket_map_points(spark: SparkSession, base: str) -> DataFrame:
    """Each labelled ticket with its address and geocoded coordinates (NULL where unknown).

    Tickets join addresses on ticket_id (both large: shuffle join on a uniform key).  The
    many tickets without an address are spread by their id, so that they don't meet in one task.
    """
    tickets = train_tickets(spark, base, ["ticket_issued_date", LABEL], since=SINCE,
                            labelled=True).select(KEY, LABEL)
    addresses = dedupe_by_key(read_table(spark, base, "ticket_addresses"), KEY)
    coords = dedupe_by_key(read_table(spark, base, "address_coords"), "address")
    located = tickets.join(addresses, KEY, "left")
    located = located.withColumns({"known": F.col("address").isNotNull(),
                                   "place": F.coalesce("address", F.col(KEY).cast("string"))})
    coords = coords.where(F.col("address").isNotNull()).select(
        F.lit(True).alias("known"), F.col("address").alias("place"), "lat", "lon")
    return located.join(coords, ["known", "place"], "left").select(KEY, LABEL, "address", "lat", "lon")


TICKET_MAP_POINTS_SQL = """
WITH t AS (SELECT DISTINCT ticket_id, compliance FROM tickets_train WHERE compliance IN (0, 1)
           AND try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2004-01-01'),
a AS (SELECT DISTINCT ticket_id, address FROM ticket_addresses),
c AS (SELECT DISTINCT address, lat, lon FROM address_coords)
SELECT t.ticket_id, t.compliance, a.address, c.lat, c.lon
FROM t LEFT JOIN a ON t.ticket_id = a.ticket_id LEFT JOIN c ON a.address = c.address
"""


def yearly_fine_by_agency(spark: SparkSession, base: str) -> DataFrame:
    """Per year and agency category: the yearly mean of the mean fine at each issue timestamp.

    Tickets issued at the same instant count once together, so busy batches of tickets do not
    outweigh single ones.  Years are labelled by 31 December, as in the yearly totals.
    """
    df = _since(spark, base, ["agency_name", "fine_amount"]).select(
        parse_timestamp("ticket_issued_date").alias("issued"),
        agency_category("agency_name").alias("agency"), "fine_amount")
    out = yearly_mean_of_means(df, "issued", "agency", "fine_amount")
    return out.select(F.make_date(F.col("year"), F.lit(12), F.lit(31)).alias("year_end"), "agency",
                      F.col("mean_of_means").alias("fine_mean"))


YEARLY_FINE_BY_AGENCY_SQL = f"""
WITH t AS (SELECT try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') AS issued,
                  {AGENCY_CASE_SQL} AS agency, fine_amount FROM ({_SCOPE_SQL})),
m AS (SELECT issued, agency, avg(fine_amount) AS m FROM t WHERE agency IS NOT NULL GROUP BY issued, agency)
SELECT make_date(CAST(year(issued) AS INTEGER), 12, 31) AS year_end, agency, avg(m) AS fine_mean
FROM m GROUP BY year(issued), agency
"""
