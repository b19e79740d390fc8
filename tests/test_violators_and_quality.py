"""Violator histories, debts and the quality gate against reference SQL and hand-made cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from ledgerline.operators.ranking import ordered_totals
from ledgerline.operators.timeline import totals_before
from ledgerline.plans import ticket_quality, violators


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (violators.violator_ticket_history, violators.VIOLATOR_TICKET_HISTORY_SQL, ["source", "ticket_id"]),
    (violators.violator_debt_ranking, violators.VIOLATOR_DEBT_RANKING_SQL, ["violator"]),
    (ticket_quality.ticket_quality_gate, ticket_quality.TICKET_QUALITY_GATE_SQL, ["source", "ticket_id", "problem"]),
], ids=["history", "debts", "gate"])
def test_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base).execute(sql).df(), key)


def test_totals_before_skip_equal_moments(spark):
    """One busy key with many ties, missing dates and a missing key, against plain sums."""
    rng = random.Random(5)
    start = datetime(2010, 1, 1)
    rows = [("busy" if rng.random() < 0.8 else rng.choice(["a", "b", None]),
             None if rng.random() < 0.05 else start + timedelta(hours=rng.randrange(600)), rng.randrange(9))
            for _ in range(3000)]
    events = spark.createDataFrame(rows, "k string, at timestamp_ntz, v long")
    got = totals_before(events, "k", "at", {"n": F.lit(1), "total": F.col("v")}, {"last": F.col("at")}).collect()
    assert len(got) == len({(k, t) for k, t, _ in rows if k and t})
    for r in got:
        earlier = [(t, v) for k, t, v in rows if k == r["k"] and t and t < r["at"]]
        assert (r["n"], r["total"]) == (len(earlier), sum(v for _, v in earlier))
        assert r["last"] == max((t for t, _ in earlier), default=None)


def test_equal_debts_spread_over_tasks(spark):
    """Half of all rows are equal in the leading column, and no range holds them all."""
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 100).otherwise(F.col("id")).alias("owed"),
                                      F.sha1(F.col("id").cast("string")).alias("name"))
    ranked = ordered_totals(rows, [F.desc("owed"), F.asc("name")], {"rank": F.lit(1).cast("long"), "sum": F.col("owed")},
                            rows_per_part=2_000)
    got = [tuple(r) for r in ranked.orderBy("rank").collect()]
    total = 0
    for i, (r, (owed, name)) in enumerate(zip(got, sorted(((r[0], r[1]) for r in rows.collect()), key=lambda x: (-x[0], x[1])))):
        total += owed
        assert r == (owed, name, i + 1, total)
    sizes = ranked.groupBy(F.spark_partition_id()).count().collect()
    assert len(got) == 20_000 and max(r["count"] for r in sizes) < 10_000


def test_gate_keeps_every_ticket_once(spark, odd, tmp_path):
    target = str(tmp_path / "gate")
    ticket_quality.ticket_quality_gate(spark, odd, target)
    faulty = ticket_quality.ticket_quality_gate(spark, odd, target).select("source", "ticket_id").distinct().count()
    both = spark.read.parquet(target)
    ids = sum(spark.read.parquet(f"{odd}/{t}.parquet").select("ticket_id").distinct().count()
              for t in ("tickets_train", "tickets_score"))
    assert both.count() == both.select("source", "ticket_id").distinct().count() == ids
    assert both.where("gate = 'quarantine'").count() == faulty == both.where("size(problems) > 0").count()
