"""Graph search against brute force."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import neighbour_graph as ng


def _brute(rows, k):
    usable = [(i, np.array(v, "f4").astype(float)) for i, v in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    ids, x = np.array([i for i, _ in usable]), np.array([v for _, v in usable])
    out = {}
    for i, v in usable:
        if i % 20 == 0:
            ranked = sorted((-s, int(j)) for j, s in zip(ids, x @ v) if j != i)[:k]
            out[i] = [j for _, j in ranked], [-s for s, _ in ranked]
    return out


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(ng, "_CELL_NODES", 200)
    monkeypatch.setattr(ng, "_SHARD_NODES", 700)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 32)).astype("f4")
    x[500:560] = x[500]                         # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(4000, None), (4020, [0.0] * 32), (4040, [float("nan")] + [1.0] * 31), (None, rows[0][1]),
             (4060, [None] + [1.0] * 31), (4080, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = {}
    for r in ng.nearest_neighbours(table, lambda i: i % 20 == 0).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, ([], []))[0].append(r.vec_id)
        out[r.query_id][1].append(r.score)
    expected = _brute(rows, 20)
    assert out.keys() == expected.keys() and all(len(v[0]) == 20 for v in out.values())
    hits = sum(len(set(out[q][0]) & set(expected[q][0])) for q in expected)
    assert hits >= 0.95 * 20 * len(expected)
    assert out[500][0] == expected[500][0] and out[520][0] == expected[520][0]
    for q, (ids, scores) in out.items():
        assert np.allclose(scores, [float(x[q].astype(float) @ x[j].astype(float)) for j in ids], rtol=1e-12, atol=1e-12)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    out = ng.nearest_neighbours(table, lambda i: i % 20 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in out] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert ng.nearest_neighbours(table.limit(0), lambda i: i % 20 == 0).count() == 0


def test_vectors_are_sent_once_and_queries_once_a_shard(spark, monkeypatch):
    monkeypatch.setattr(ng, "_SHARD_NODES", 50)
    for rows in (200, 400):
        table = spark.range(rows).selectExpr("id", "array(float(id), 1f) as vector")
        held, asked = ng.deal(table, table.where("id % 20 = 0"))
        assert held.count() == rows and held.select("shard").distinct().count() == rows // 50
        assert asked.count() == asked.distinct().count() == rows // 20 * (rows // 50)


def test_very_large_numbers(spark):
    table = spark.createDataFrame([(0, [1e30, 1.0]), (1, [1e30, 0.0]), (2, [-1e30, 5.0]), (3, [1.0, 2.0])],
                                  "vec_id long, embedding array<float>")
    out = ng.nearest_neighbours(table, lambda i: i % 20 == 0).orderBy("rank").collect()
    assert [r.vec_id for r in out] == [1, 3, 2]


def test_recall_stays_as_the_table_grows():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(12_000, 64)).astype("f4")
    members = ng.neighbour_lists(x)
    asked = np.arange(0, len(x), 60)
    found = ng._walk(x, members, x[asked], asked)
    scores = x[asked] @ x.T
    scores[np.arange(len(asked)), asked] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([np.isin(t, f).mean() for t, f in zip(true, found)]) >= 0.95
