"""Passage removal against a direct comparison of all windows."""

from __future__ import annotations

import random
import re

from ledgerline.llm import block_dedup, shards


def _expected(rows, window):
    """Kept words per row; ids are distinct and not null here."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    seen, gone = set(), {i: set() for i in words}
    for i in sorted(words):
        for p in range(len(words[i]) - window + 1):
            key = tuple(words[i][p:p + window])
            if key in seen:
                gone[i].update(range(p, p + window))
            seen.add(key)
    return {i: (len(w), len(gone[i]), " ".join(x for p, x in enumerate(w) if p not in gone[i]))
            for i, w in words.items()}


def _rows(seed):
    rng = random.Random(seed)
    passages = [[f"w{rng.randrange(60)}" for _ in range(rng.randrange(6, 45))] for _ in range(8)]
    rows = []
    for i in range(90):
        words = []
        for _ in range(rng.randrange(0, 5)):
            words += rng.choice(passages)[rng.randrange(4):] if rng.random() < 0.6 \
                else [f"w{rng.randrange(60)}" for _ in range(rng.randrange(25))]
        rows.append((i * 7 % 90, "".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words)))
    return rows + [(900, None), (901, ""), (902, " \n "), (903, "é" * 3000 + "   x")]


def test_matches_all_windows_compared(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", 1500)   # many shards and buckets, so passages cross them
    monkeypatch.setattr(shards, "bucket_bits", lambda total: 3)
    for seed, window in ((1, 20), (2, 20), (3, 7), (4, 2)):
        rows = _rows(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        out = block_dedup.remove_repeated_passages(docs, window=window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in out} == _expected(rows, window)
        assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in out)


def test_shared_and_missing_ids_and_clashing_columns(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(None, passage, 1, "a"), (5, passage, 2, "b"), (5, passage, 2, "b"), (9, passage, 3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, doc string")
    out = sorted(((r.doc_id is None, r.doc_id, r.n_removed)
                  for r in block_dedup.remove_repeated_passages(docs).collect()), key=str)
    assert out == [(False, 5, 0), (False, 5, 0), (False, 9, 30), (True, None, 30)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert block_dedup.remove_repeated_passages(docs).count() == 0
