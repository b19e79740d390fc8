"""Near-duplicate classes against all pairs compared."""

from __future__ import annotations

import random

import numpy as np

from ledgerline.llm import near_duplicates as nd


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _classes(rows, similarity=0.8):
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [(i, _shingles(t)) for i, t in rows]
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if (not a and not b) or (a and b and len(a & b) / len(a | b) >= similarity):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: root(i) for i in parent}


def _edited(rng, words, share):
    return [f"e{rng.randrange(10 ** 6)}" if rng.random() < share else w for w in words if rng.random() > share / 4]


def test_same_classes_as_all_pairs(spark):
    rng = random.Random(11)
    passage = [f"p{i}" for i in range(60)]
    rows = []
    for g in range(60):
        base = [f"g{g}w{rng.randrange(400)}" for _ in range(rng.randrange(40, 300))]
        if g % 3 == 0:
            base[10:10] = passage        # shared by texts that are not duplicates
        rows += [base] + [_edited(rng, base, 0.008) for _ in range(rng.choice([0, 0, 1, 3, 12]))]
    rng.shuffle(rows)
    rows = [(i, " ".join(w)) for i, w in enumerate(rows)]
    rows += [(900, None), (901, ""), (902, "one two"), (903, "one two"), (904, "one  two\n"), (905, "one three"),
             (906, "z " * 9000), (907, "z " * 9000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class string")
    out = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(docs).collect()}
    expected = _classes(rows)
    differ = [i for i in expected if expected[i] != out[i]]
    assert len(out) == len(rows) and len(differ) <= 0.01 * len(rows), differ


def test_variants_meet_through_their_original(spark):
    """Made-up variants, each like one original with a middle id but hardly like one another."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(300):
        words = list(base)
        for at in rng.sample(range(0, 400, 5), 8 if i != 150 else 0):
            words[at] = f"v{i}at{at}"
        rows.append((i, " ".join(words)))
    sets = [_shingles(t) for _, t in rows]
    alike = [len(sets[0] & x) / len(sets[0] | x) >= 0.8 for x in sets[1:]]
    assert alike[149] and sum(alike) < 30
    out = nd.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(out) == 300 and {r.class_id for r in out} == {0}


def test_every_pair_of_a_large_group_meets(spark, monkeypatch):
    """Made-up texts that all share one sketch and no other, alike by twos."""
    rng = random.Random(9)
    rows = []
    for i in range(0, 60, 2):
        words = [f"g{i}w{n}" for n in range(200)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:rng.randrange(185, 199)]))]
    texts = spark.createDataFrame(rows, "doc long, text string")
    sketched = texts.mapInArrow(
        nd._sketch_batches, "doc long, c1 long, c2 long, sketches array<long>, size long, outline array<long>")
    own = ", ".join(f"xxhash64(doc, {n})" for n in range(1, nd.SKETCHES))
    contents = sketched.selectExpr("doc as first", f"array(5L, {own}) as s", "size", "outline")
    for blocks_of in (5_000, 13):
        monkeypatch.setattr(nd, "_BLOCK_OUTLINES", blocks_of, raising=False)
        links = {(min(r), max(r)) for r in nd._verified_links(contents, texts, 0.8).collect()}
        assert links == {(i, i + 1) for i in range(0, 60, 2)}


def test_shared_and_missing_ids(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (8, "a b c d e f"), (9, "q r s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted(((r.doc_id, r.class_id) for r in nd.near_duplicate_classes(docs).collect()), key=str)
    assert out == [(3, 3), (3, 3), (8, 3), (9, 9), (None, None)]


def test_empty_table(spark):
    assert nd.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_edits_equal_the_full_table():
    rng = random.Random(2)
    for _ in range(400):
        a = [rng.randrange(4) for _ in range(rng.randrange(0, 14))]
        b = [rng.randrange(4) for _ in range(rng.randrange(0, 14))]
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
        for most in (0, 2, 20):
            got = nd.banded_edits(np.array(a, "u8"), np.array(b, "u8"), most)
            assert got == (row[-1] if row[-1] <= most else None)


def test_units_with_the_same_texts_give_the_same_pairs():
    """A chain, in which each text is like its neighbours only, is joined to its first text."""
    pairs = nd._spanning_pairs(6, lambda i, rest: (np.abs(rest - i) == 1) & (np.maximum(rest, i) != 4))
    assert sorted(pairs) == [(0, 1), (0, 2), (0, 3), (4, 5)]
