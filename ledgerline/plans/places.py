"""Where tickets were issued: how long properties stay in violation, where unpaid tickets cluster, and
coordinates for addresses that the geocoded list spells differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_timestamp
from ledgerline.operators.clean import dedupe_by_key
from ledgerline.operators.similar_text import within_one_edit
from ledgerline.plans.ticket_prep import KEY, LABEL, both_tables
from ledgerline.plans.ticket_summaries import TICKET_MAP_POINTS_SQL, ticket_map_points
from ledgerline.sources.tables import read_table

PROPERTY = ["street_number", "street_name"]


def property_violation_episodes(spark: SparkSession, base: str, days: int = 365) -> DataFrame:
    """Each property's tickets joined into episodes: a ticket belongs to the one before it if issued at most ``days`` later.

    Tickets are summed up by day first.  Only the first ticket of a day can start an episode, so a
    property's window runs over days and not over its tickets, however many it has.
    """
    tickets = both_tables(spark, base, ["violation_street_number", "violation_street_name", "ticket_issued_date", "fine_amount"])
    known = tickets.select(F.col("violation_street_number").alias("street_number"), F.lower("violation_street_name").alias("street_name"),
                           parse_timestamp("ticket_issued_date").alias("issued"), "fine_amount").dropna(subset=[*PROPERTY, "issued"])
    by_day = known.groupBy(*PROPERTY, F.to_date("issued").alias("day")).agg(
        F.min("issued").alias("first"), F.max("issued").alias("last"), F.count("*").alias("n"), F.sum("fine_amount").alias("fined"))
    along = Window.partitionBy(*PROPERTY).orderBy("day")
    starts = F.col("first") > F.lag("last").over(along) + F.make_dt_interval(F.lit(days))
    return (by_day.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("long"))
            .withColumn("episode", F.sum("starts").over(along))
            .groupBy(*PROPERTY, "episode").agg(
                F.min("first").alias("first_issued"), F.max("last").alias("last_issued"), F.sum("n").alias("tickets"),
                F.coalesce(F.sum("fined"), F.lit(0.0)).alias("fines")))


PROPERTY_VIOLATION_EPISODES_SQL = """
WITH raw AS (
  SELECT DISTINCT ticket_id, violation_street_number, violation_street_name, ticket_issued_date, fine_amount FROM tickets_train
  UNION ALL
  SELECT DISTINCT ticket_id, violation_street_number, violation_street_name, ticket_issued_date, fine_amount FROM tickets_score
), t AS (
  SELECT ticket_id, violation_street_number AS street_number, lower(violation_street_name) AS street_name, fine_amount,
    try_strptime(ticket_issued_date, '%Y-%m-%d %H:%M:%S') AS issued FROM raw
), g AS (
  SELECT *, coalesce(issued - lag(issued) OVER w > INTERVAL 8760 HOUR, true) AS starts FROM t
  WHERE street_number IS NOT NULL AND street_name IS NOT NULL AND issued IS NOT NULL
  WINDOW w AS (PARTITION BY street_number, street_name ORDER BY issued, ticket_id)
), e AS (
  SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY street_number, street_name ORDER BY issued, ticket_id
    ROWS UNBOUNDED PRECEDING) AS BIGINT) AS episode FROM g
)
SELECT street_number, street_name, episode, min(issued) AS first_issued, max(issued) AS last_issued, count(*) AS tickets,
  coalesce(sum(fine_amount), 0.0) AS fines
FROM e GROUP BY street_number, street_name, episode
"""


def unpaid_ticket_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Per map cell of 0.01 degrees: how far unpaid tickets in it and around it exceed the city's share.

    ``excess`` counts standard deviations of the number that chance would give the cell and its eight
    neighbours.  Tickets are counted by cell first; each cell then adds its counts to its neighbours.
    """
    def cell(degrees: str):
        return F.floor(F.col(degrees).try_cast("decimal(12,6)") * 100).cast("int").alias(f"cell_{degrees}")

    cells = (ticket_map_points(spark, base).select(cell("lat"), cell("lon"), LABEL).dropna(subset=["cell_lat", "cell_lon"])
             .groupBy("cell_lat", "cell_lon").agg(F.count("*").alias("n"), F.count_if(F.col(LABEL) == 0).alias("unpaid")))
    around = F.array(*(F.struct(F.lit(a).alias("north"), F.lit(b).alias("east")) for a in (-1, 0, 1) for b in (-1, 0, 1)))
    own = (F.col("to.north") == 0) & (F.col("to.east") == 0)
    areas = (cells.withColumn("to", F.explode(around))
             .groupBy((F.col("cell_lat") + F.col("to.north")).alias("cell_lat"), (F.col("cell_lon") + F.col("to.east")).alias("cell_lon"))
             .agg(F.sum(F.when(own, F.col("n"))).alias("n"), F.sum(F.when(own, F.col("unpaid"))).alias("unpaid"),
                  F.sum("n").alias("area_n"), F.sum("unpaid").alias("area_unpaid"))
             .where("n is not null"))
    share = cells.agg((F.sum("unpaid") / F.sum("n")).alias("p"))   # one row
    spread = F.sqrt(F.col("area_n") * F.col("p") * (1 - F.col("p")))
    return areas.crossJoin(F.broadcast(share)).select(
        "cell_lat", "cell_lon", "n", "unpaid", "area_n", "area_unpaid",
        F.when(spread > 0, (F.col("area_unpaid") - F.col("area_n") * F.col("p")) / spread).alias("excess"))


UNPAID_TICKET_HOTSPOTS_SQL = f"""
WITH c AS (
  SELECT CAST(floor(CAST(lat AS DECIMAL(12, 6)) * 100) AS INTEGER) AS cell_lat,
    CAST(floor(CAST(lon AS DECIMAL(12, 6)) * 100) AS INTEGER) AS cell_lon, count(*) AS n, count(*) FILTER (WHERE compliance = 0) AS unpaid
  FROM ({TICKET_MAP_POINTS_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
), p AS (SELECT sum(unpaid) / sum(n) AS p FROM c),
a AS (
  SELECT c.cell_lat, c.cell_lon, c.n, c.unpaid, CAST(sum(o.n) AS BIGINT) AS area_n, CAST(sum(o.unpaid) AS BIGINT) AS area_unpaid
  FROM c JOIN c o ON abs(c.cell_lat - o.cell_lat) <= 1 AND abs(c.cell_lon - o.cell_lon) <= 1 GROUP BY ALL
)
SELECT a.*, CASE WHEN p > 0 AND p < 1 THEN (area_unpaid - area_n * p) / sqrt(area_n * p * (1 - p)) END AS excess FROM a, p
"""


def address_geocode_repair(spark: SparkSession, base: str) -> DataFrame:
    """Ticket addresses without coordinates, each with those of the geocoded address that is spelt most alike.

    Case and repeated blanks never count.  The house number must agree, and the rest may differ by one
    character.  Several candidates are fine as long as they lie at the same place.
    """
    form = F.trim(F.regexp_replace(F.lower("address"), " +", " "))
    located = dedupe_by_key(read_table(spark, base, "address_coords").where("lat is not null and lon is not null"), "address")
    missing = (read_table(spark, base, "ticket_addresses").select("address", KEY).distinct()
               .groupBy("address").agg(F.count("*").alias("tickets"))
               .join(located, "address", "left_anti").withColumn("form", form))
    place = F.struct("lat", "lon")
    known = located.groupBy(form.alias("other")).agg(
        F.count("*").alias("places"), F.min(F.struct("address", "lat", "lon")).alias("first"),
        F.min(place).alias("low"), F.max(place).alias("high"))
    pairs = within_one_edit(missing.select("form").distinct(), "form", known.select("other"), "other",
                            lambda text: F.substring_index(text, " ", 1))
    best = (pairs.join(known, "other").groupBy("form", "edits")
            .agg(F.sum("places").alias("candidates"), F.min("first").alias("first"), F.min("low").alias("low"), F.max("high").alias("high"))
            .groupBy("form").agg(F.min(F.struct("edits", "candidates", "first", "low", "high")).alias("best")))
    agreed = F.col("best.low") == F.col("best.high")
    return missing.join(best, "form", "left").select(
        "address", "tickets", F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
        *(F.when(agreed, F.col(f"best.{c}")).alias(name) for c, name in (
            ("edits", "edits"), ("first.address", "matched_address"), ("first.lat", "lat"), ("first.lon", "lon"))))


ADDRESS_GEOCODE_REPAIR_SQL = r"""
WITH l AS (SELECT DISTINCT address, lat, lon, trim(regexp_replace(lower(address), ' +', ' ', 'g')) AS form
           FROM address_coords WHERE lat IS NOT NULL AND lon IS NOT NULL),
m AS (SELECT address, count(DISTINCT ticket_id) AS tickets, trim(regexp_replace(lower(address), ' +', ' ', 'g')) AS form
      FROM ticket_addresses WHERE address NOT IN (SELECT address FROM l) GROUP BY address),
c AS (SELECT m.address, l.address AS other, l.lat, l.lon, levenshtein(m.form, l.form) AS edits
      FROM m JOIN l ON split_part(m.form, ' ', 1) = split_part(l.form, ' ', 1) AND levenshtein(m.form, l.form) <= 1),
b AS (SELECT address, min(edits) AS edits FROM c GROUP BY address),
r AS (SELECT c.address, count(*) AS candidates, CAST(min(c.edits) AS INTEGER) AS edits, min(c.other) AS matched_address,
        min(c.lat) AS lat, min(c.lon) AS lon, min(c.lat) = max(c.lat) AND min(c.lon) = max(c.lon) AS agreed
      FROM c JOIN b ON c.address = b.address AND c.edits = b.edits GROUP BY c.address)
SELECT m.address, m.tickets, coalesce(r.candidates, 0) AS candidates, CASE WHEN agreed THEN r.edits END AS edits,
  CASE WHEN agreed THEN matched_address END AS matched_address, CASE WHEN agreed THEN r.lat END AS lat, CASE WHEN agreed THEN r.lon END AS lon
FROM m LEFT JOIN r ON m.address = r.address
"""
