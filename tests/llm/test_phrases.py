"""Phrase counts and scores against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerline.llm import phrases


def _plain(rows, minimum, longest, percent):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= minimum}
    covered = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and 100 * a >= percent * counts[(p[0], *p[i:j])]}
    out = set()
    for p, a in found.items():
        if p not in covered:
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k in range(1, len(p) - 1)
                                        for x, y in [(counts[p[:k + 1]], counts[(p[0], *p[k + 1:])])])
            out.add((p[0], " ".join(p[1:]), a, left, right, totals[p[0]], score))
    return out


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_matches_plain_counting(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 4000)
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 2000)
    rng = random.Random(longest)
    words = ["New", "york", "new", "YORK", "café", "Été", "a", "b|", "c d", "of", "the", "x" * 300]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".", "\r\n"]) for _ in range(60)),
             rng.choice(["en", "en", "fr", None])) for i in range(150)]
    rows += [(None, "new york city " * 30, "en"), (3, "new york city " * 30, "en"), (3, None, "en"), (4, "", "fr"), (5, " ., ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = [tuple(r) for r in phrases.collocations(docs, 10, longest).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, 10, longest, 50)
    assert any(len(r[1].split(" ")) == longest for r in got)


def test_scores_stay_exact_beyond_64_bits(spark):
    df = spark.createDataFrame([(10**12 - 1, 10**12, 10**12 + 7)], "a long, l long, r long")
    a, left, right = df.first()
    assert df.select(phrases._score(df.a, df.l, df.r)).first()[0] == 1_000_000 * a * a // (left * right)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.collocations(docs).count() == 0


def test_ranks_break_ties_by_occurrences_and_text(spark):
    rows = [("en", p, a, s) for p, a, s in [("b a", 12, 5), ("a b", 12, 5), ("z z", 13, 5), ("é a", 12, 5), ("q q", 10, 9)]]
    df = spark.createDataFrame(rows, "lang string, phrase string, a long, score long")
    got = [(r["rank"], r["phrase"]) for r in phrases.top_phrases(df, 4).orderBy("rank").collect()]
    assert got == [(1, "q q"), (2, "z z"), (3, "a b"), (4, "b a")]
