"""Episodes, hotspots and repaired addresses against reference SQL, and the text join against all pairs."""

from __future__ import annotations

import random

import pytest

from conftest import assert_same_rows, duck
from ledgerline.operators.similar_text import within_one_edit
from ledgerline.plans import places


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (places.property_violation_episodes, places.PROPERTY_VIOLATION_EPISODES_SQL, ["street_number", "street_name", "episode"]),
    (places.unpaid_ticket_hotspots, places.UNPAID_TICKET_HOTSPOTS_SQL, ["cell_lat", "cell_lon"]),
    (places.address_geocode_repair, places.ADDRESS_GEOCODE_REPAIR_SQL, ["address"]),
], ids=["episodes", "hotspots", "repair"])
def test_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base).execute(sql).df(), key)


def test_episode_limits(spark, tmp_path):
    """365 days to the second still belong together; one second more, or another blank in the name, doesn't."""
    base = str(tmp_path)
    rows = [(1, 5.0, "Elm St", "2010-01-01 08:00:00", 10.0), (2, 5.0, "ELM ST", "2011-01-01 08:00:00", None),
            (3, 5.0, "elm st", "2012-01-01 08:00:01", None), (4, 5.0, "elm  st", "2010-05-01 00:00:00", 7.0),
            (5, None, "elm st", "2010-05-01 00:00:00", 7.0), (6, 5.0, "elm st", "not a date", 7.0)]
    for name, part in (("tickets_train", rows[:2] + rows[:1] + rows[3:]), ("tickets_score", rows[2:3])):
        spark.createDataFrame(part, "ticket_id long, violation_street_number double, violation_street_name string, "
                              "ticket_issued_date string, fine_amount double").write.parquet(f"{base}/{name}.parquet")
    got = {(r["street_name"], r["episode"]): (r["tickets"], r["fines"]) for r in places.property_violation_episodes(spark, base).collect()}
    assert got == {("elm st", 1): (2, 10.0), ("elm st", 2): (1, 0.0), ("elm  st", 1): (1, 7.0)}


def test_repair_keeps_apart_what_lies_apart(spark, tmp_path):
    """Fewest edits win; candidates at different places give no coordinates; house numbers must agree."""
    base = str(tmp_path)
    known = [("12 oak st", 1.0, 2.0), ("12 oat st", 3.0, 4.0), ("13 elm", 5.0, 6.0), ("7 fir", None, None)]
    asked = [(1, "12 OAK  st"), (2, "12 oa st"), (2, "12 oa st"), (3, "14 elm"), (4, "7 fir"), (5, "13 elms"), (6, "13 elm"), (7, "")]
    spark.createDataFrame(known, "address string, lat double, lon double").write.parquet(f"{base}/address_coords.parquet")
    spark.createDataFrame(asked, "ticket_id long, address string").write.parquet(f"{base}/ticket_addresses.parquet")
    got = {r["address"]: tuple(r)[1:] for r in places.address_geocode_repair(spark, base).collect()}
    nothing = (None, None, None, None)
    assert got == {"12 OAK  st": (1, 1, 0, "12 oak st", 1.0, 2.0), "12 oa st": (1, 2, *nothing), "14 elm": (1, 0, *nothing),
                   "7 fir": (1, 0, *nothing), "13 elms": (1, 1, 1, "13 elm", 5.0, 6.0), "": (1, 0, *nothing)}


def test_texts_one_edit_apart(spark):
    """Short words over three letters, among them the empty one and one outside ASCII, against all pairs."""
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(5))) for _ in range(150)} | {""})

    def edits(a: str, b: str) -> int | None:
        if a == b:
            return 0
        longer, shorter = sorted((a, b), key=len, reverse=True)
        if len(longer) == len(shorter):
            return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
        return 1 if any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer))) else None

    left = spark.createDataFrame([(w,) for w in [*words, None]], "a string")
    got = sorted(tuple(r) for r in within_one_edit(left, "a", left.withColumnRenamed("a", "b"), "b").collect())
    assert got == sorted((a, b, edits(a, b)) for a in words for b in words if edits(a, b) is not None)
