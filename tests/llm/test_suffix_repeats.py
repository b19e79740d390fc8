"""Repeated passages against all windows compared."""

from __future__ import annotations

import random

from ledgerline.llm import suffix_repeats as sr


def _expected(rows, least):
    """Words of each document that some repeated window covers."""
    seen, cover = {}, {}
    for i, text in rows:
        words = (text or "").split()
        for p in range(len(words) - least + 1):
            seen.setdefault(tuple(words[p:p + least]), set()).add((i, p))
    for places in seen.values():
        if len(places) > 1:
            for i, p in places:
                cover.setdefault(i, set()).update(range(p, p + least))
    return cover


def test_covers_what_all_windows_cover(spark, monkeypatch):
    rng = random.Random(12)
    passages = [[f"w{rng.randrange(300)}" for _ in range(rng.randint(20, 90))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(0, 4)):
            words += rng.choice(passages) if rng.random() < 0.5 else [f"w{rng.randrange(300)}" for _ in range(rng.randrange(70))]
        rows.append((i, " ".join(words)))
    rows += [(800, None), (801, ""), (802, "a b c"), (803, "x y " * 60), (804, "p " * 39)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    for size in (1 << 24, 4000):
        monkeypatch.setattr(sr, "_PARTITION_BYTES", size)
        out = sr.repeated_passages(docs).collect()
        cover = {}
        for r in out:
            assert r.first_doc_id <= r.doc_id
            cover.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
        assert cover == _expected(rows, 40)


def test_ids_and_empty_table(spark):
    text = " ".join(f"t{i}" for i in range(50))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text)], "doc_id long, text string")
    assert sr.repeated_passages(docs).count() == 0
    both = docs.union(spark.createDataFrame([(7, "lead " + text)], "doc_id long, text string"))
    assert sorted(map(tuple, sr.repeated_passages(both).collect())) == [(4, 0, 50, 4), (7, 1, 51, 4)]
    assert sr.repeated_passages(docs.limit(0)).count() == 0
