"""Benchmark overlaps against every item laid over every text."""

from __future__ import annotations

import random
import re

from ledgerline.llm import decontamination as dc


def _words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def _data():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 4)))
    items = [(i, " ".join(word() for _ in range(rng.randint(8, 40)))) for i in range(30)] + [(90, "too short"), (91, None)]
    docs = []
    for i in range(200):
        text = [word() for _ in range(rng.randint(0, 80))]
        if i % 3 == 0:
            item = items[rng.randrange(30)][1].split()
            if i % 2:
                item = [word() if rng.random() < 0.1 else w.upper() + "," for w in item]
            at = rng.randint(0, len(text))
            text[at:at] = item
        docs.append((i, " ".join(text)))
    return docs + [(500, None), (501, ""), (None, items[3][1]), (7, items[4][1]), (7, items[4][1])], items


def test_finds_what_a_full_search_finds(spark):
    docs, items = _data()
    expected = set()
    for d, text in docs:
        have = _words(text)
        for i, item in items:
            want = _words(item)
            if len(want) >= 8 and max((sum(a == b for a, b in zip(want, have[o:])) for o in range(len(have))),
                                      default=0) >= 0.6 * len(want):
                expected.add((d, i))
    frame = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = dc.benchmark_overlaps(frame, bench).collect()
    found = {(r.doc_id, r.item_id) for r in out}
    assert len(expected) > 60 and found >= {e for e in expected if e[0] is None or e[0] == 7}
    assert not found - expected and len(expected - found) <= 0.03 * len(expected)
    clean = dc.without_benchmark_texts(frame, bench)
    assert clean.columns == frame.columns
    hit = {t for (d, t) in docs if any((d, i) in found for i, _ in items) and d not in (7, None)} | {items[3][1], items[4][1]}
    assert clean.count() == sum(t not in hit for _, t in docs)


def test_empty_tables(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f g h i")], "item_id long, text string")
    assert dc.benchmark_overlaps(frame, bench).count() == 0
    full = spark.createDataFrame([(1, "a b c d e f g h i")], "doc_id long, text string")
    assert dc.without_benchmark_texts(full, bench.limit(0)).count() == 1


def test_finds_part_of_a_long_item(spark):
    """A third of an item counts if it is long enough; a replaced word costs four; all items of a text are found."""
    item = [f"w{i}" for i in range(90)]
    other = [f"v{i}" for i in range(30)]
    changed = item[30:55]
    changed[12] = "else"
    texts = [(1, item[30:50]), (2, item[30:49]), (3, changed), (4, changed[:-2]), (5, item[60:85] + other + item[:25]), (6, item[::2])]
    docs = spark.createDataFrame([(i, "before " + " ".join(t) + " after") for i, t in texts], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.matched, r.stretch) for r in dc.benchmark_overlaps(docs, bench).collect()}
    assert found == {(1, 1): (20, 20), (3, 1): (24, 20), (5, 1): (50, 25), (5, 2): (30, 30)}
