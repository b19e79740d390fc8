"""Stream scoring: equal to batch scoring, one score per ticket, and no loss or doubling
across a stop and restart from the checkpoint."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import compliance
from ledgerline.streaming.scoring import compliance_stream_scoring, read_scores, score_stream


def test_stream_matches_batch_and_survives_restart(spark, sf001):
    fit = compliance.fit_compliance_model(spark, sf001)
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{scratch}/arrivals"
    raw = spark.read.parquet(sf001 + "/tickets_score.parquet")
    # Arrivals in three files; the last repeats tickets of the first to test re-arrival.
    parts = raw.randomSplit([0.5, 0.5], seed=7)
    parts[0].write.parquet(f"{src}/a")
    q = score_stream(spark, fit, f"{src}/*", f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    first = read_scores(spark, f"{scratch}/out").count()
    # Restart after a stop: new files arrive, including repeats of tickets already scored.
    parts[1].write.parquet(f"{src}/b")
    parts[0].limit(20).write.parquet(f"{src}/c")
    q = score_stream(spark, fit, f"{src}/*", f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    streamed = read_scores(spark, f"{scratch}/out")
    ids = raw.select("ticket_id").distinct().count()
    assert first > 0
    assert streamed.count() == ids == streamed.select("ticket_id").distinct().count()
    batch = fit.score(raw.dropDuplicates(["ticket_id"])).withColumnRenamed("compliance", "b")
    joined = streamed.join(batch, "ticket_id").collect()
    assert len(joined) == ids
    for r in joined:
        assert r["compliance"] == pytest.approx(r["b"], rel=1e-9)


def test_every_ticket_is_scored_from_a_file_or_a_folder(spark, tiny):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    for table in ("tickets_train", "tickets_score", "ticket_addresses", "address_coords"):
        spark.read.parquet(f"{tiny}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    ids = spark.read.parquet(f"{tiny}/tickets_score.parquet").select("ticket_id").distinct().count()
    for base in (tiny, scratch):
        assert compliance_stream_scoring(spark, base).select("ticket_id").distinct().count() == ids


def test_second_call_scores_only_what_is_new(spark, tiny):
    """A stopped run keeps its model and scores; only tickets that arrived since are scored."""
    base = tempfile.mkdtemp(prefix="stream-test-")
    for table in ("tickets_train", "tickets_score"):
        spark.read.parquet(f"{tiny}/{table}.parquet").write.parquet(f"{base}/{table}.parquet")
    first = {r["ticket_id"]: r["compliance"] for r in compliance_stream_scoring(spark, base).collect()}
    tickets = spark.read.parquet(f"{tiny}/tickets_score.parquet")
    new = tickets.limit(5).withColumn("ticket_id", F.col("ticket_id") + 10**9)
    # With other training tickets a new fit would give other scores.
    spark.read.parquet(f"{tiny}/tickets_train.parquet").limit(400).write.mode("overwrite").parquet(f"{base}/tickets_train.parquet")
    new.union(tickets.limit(5)).write.mode("append").parquet(f"{base}/tickets_score.parquet")
    second = compliance_stream_scoring(spark, base)
    scores = {r["ticket_id"]: r["compliance"] for r in second.collect()}
    assert second.count() == len(scores) == len(first) + new.select("ticket_id").distinct().count()
    assert {i: scores[i] for i in first} == first
    fresh = compliance_stream_scoring(spark, base, run="another")
    assert fresh.count() == len(scores)
