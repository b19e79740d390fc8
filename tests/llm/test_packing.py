"""Packing: exact round trips, and sequence counts against the best possible."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fewest(lengths, capacity):
    """By trying every partition."""
    @lru_cache(None)
    def go(rest, rooms):
        if not rest:
            return len(rooms)
        first, rest = rest[0], rest[1:]
        return min([go(rest, tuple(sorted(rooms[:i] + (r - first,) + rooms[i + 1:])))
                    for i, r in enumerate(rooms) if r >= first] + [go(rest, tuple(sorted(rooms + (capacity - first,))))])
    return go(tuple(sorted(lengths, reverse=True)), ())


def test_plans_are_smallest_and_whole():
    rng = random.Random(5)
    for _ in range(150):
        capacity = rng.choice([10, 17, 30])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        counts = {n: lengths.count(n) for n in lengths}
        plan = packing.plan_sequences(counts, capacity)
        held = [n for filling, copies in plan for n in filling * copies]
        assert sorted(held) == sorted(lengths) and all(sum(f) <= capacity for f, _ in plan)
        assert sum(copies for _, copies in plan) == _fewest(tuple(lengths), capacity)


def test_round_trip(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "_RANK_ROWS", 40)
    monkeypatch.setattr(packing, "_MOST_WORDS", 30)
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(["tree", "Haus,", "x1", "a<|endoftext|>b", "ß'll", "…"]) + str(rng.randrange(99))
                         for _ in range(int(rng.paretovariate(0.7))  % 400))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, " \n"), (903, "same"), (903, "same"), (None, "no id")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, length string")
    out = packing.pack_documents(docs, path, capacity=64).collect()

    library = Tokenizer.from_file(path)
    expected = sorted((d if d is not None else -1, tuple(library.encode(t or "", add_special_tokens=False).ids) + (0,))
                      for d, t in rows)
    texts = defaultdict(list)
    for r in sorted(out, key=lambda r: (r.doc_id if r.doc_id is not None else -1, r.piece)):
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length <= 64 and r.start == 64 * r.piece
        texts[r.doc_id if r.doc_id is not None else -1].append(ids)
    assert len(texts[903]) == 2 and texts[903][0] == texts[903][1]
    texts[903] = texts[903][:1]
    assert {d: tuple(sum(p, [])) for d, p in texts.items()} == dict(expected)

    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r.length for r in out) // 64) + 1


def test_ids_are_those_of_the_library(path):
    """Case, final sigmas, ligatures and marks behind words, made up for the test."""
    library = Tokenizer.from_file(path)
    encoder = packing._Encoder(library.to_str())
    for text in ("Tree, TREE tree. tree?! x1. IT'S it's", "\u03a3\u0391\u03a3 \u03a3. \u03c3\u03b1\u03c2 \u212b \u2126 \u212a", "\u0130stanbul \u01c5 J\u030ca. \ufb01n!",
                 "\ud55c\uad6d. \u1100\u1161 \u2167 \u00aa", "...", ""):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, path).count() == 0


def test_memory_is_bounded(spark, path, monkeypatch):
    """The encoder forgets words, and token ids don't go through Python again to get their places."""
    monkeypatch.setattr(packing, "_MOST_WORDS", 50)
    monkeypatch.setattr(packing, "_MOST_STEMS", 100)
    with open(path, encoding="utf-8") as file:
        encoder = packing._Encoder(file.read())
    letters = "abcdefghij"
    for a in letters:
        for b in letters:
            encoder.encode(" ".join(a + b + c for c in letters))
            assert len(encoder.known) <= 60 and len(encoder.stems) <= 160
    pieces = spark.createDataFrame([(i, 0, 30 + i % 3) for i in range(20)], "doc_id long, piece int, length long")
    placed = packing.place_pieces(pieces, 64)
    assert placed.count() == 20 and "MapInArrow" not in placed._jdf.queryExecution().toString()
