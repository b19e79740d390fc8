"""The quality classifier by its accuracy on texts that it did not learn from (all made up)."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import quality


def _rows(n=900):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(5, 300))]
        good = rng.random() < 0.8
        if good:
            text = " ".join(w + (". " if rng.random() < 0.1 else "") for w in words).capitalize()
        else:
            text = rng.choice([lambda: "!! ".join(words).upper(), lambda: " | ".join(words), lambda: f"{words[0]} " * 50])()
        rows.append((i, text, int(good)))
    return rows


def test_held_out_accuracy(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels, lambda i: i % 3 != 1)
    out = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    held = [(out[i] >= 0.5) == q for i, _, q in rows if i % 3 == 1]
    assert sum(held) / len(held) > 0.97
    assert all(0 <= s <= 1 for s in out.values())


def test_nulls_empty_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, "a"), (1, ""), (2, "x" * 100000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 0)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels, lambda i: i % 3 != 1)
    assert quality.score_quality(docs, model).where(F.col("score").between(0, 1)).count() == 4
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_a_bad_passage_shows_in_a_long_text():
    good = "some quiet words in a row " * 300
    plain, mixed = quality.text_features(pa.array([good, good + "| x " * 150]))
    assert abs(mixed - plain).max() > 0.1
