"""Cross-parsing against a plain longest-match parse, and languages of held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language_id as lid


def _plain_phrases(text: str, sample: str) -> int:
    n, i = 0, 0
    while i < len(text):
        end = i + 1
        while end < len(text) and text[i:end + 1] in sample:
            end += 1
        n, i = n + 1, end
    return n


def test_phrases_match_plain_longest_matches():
    rng = random.Random(1)
    sample = "".join(rng.choice("abcd ") for _ in range(400)).strip()
    model = lid.build_model({"x": [sample]})
    folded = " ".join(sample.split())
    texts = ["".join(rng.choice("abcde ") for _ in range(rng.randrange(1, 200))).strip() for _ in range(60)] + ["", "zz", "a"]
    row, letter = lid._letters(pa.array(texts))
    got = lid._phrases(model, row, lid._symbols(model.letters)[letter], len(texts))[0]
    # "e" and "z" aren't in the sample, so they are read as one and the same rare letter.
    assert got.tolist() == [_plain_phrases(" ".join(t.split()).replace("z", "e"), folded) for t in texts]


def test_long_texts_are_parsed_whole():
    model = lid.build_model({"x": ["abc"], "y": ["xyz"]})
    row, letter = lid._letters(pa.array(["abc" * 5000 + "q" * 100]))
    phrases = lid._phrases(model, row, lid._symbols(model.letters)[letter], 1)
    assert phrases[1, 0] == 15_100 and 5_100 <= phrases[0, 0] <= 5_100 + 15_100 / lid.STRETCH + 1


def test_odd_texts(spark):
    rows = [(1, "ab ba", "a"), (2, None, "a"), (3, "", None), (4, "12 !?", "a"), (None, "ÄB", "b"), (1, "ab ba", "a"), (5, "漢字", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("old")).withColumn(
        "a.b", F.lit(1))
    model = lid.fit_languages(docs, lambda i: F.lit(True))
    assert model.languages == ("a", "b")
    got = lid.identify_languages(docs, model)
    assert got.columns == ["doc_id", "text", "lang", "a.b", "lang_pred", "score"]
    by_text = {r["text"]: (r["lang_pred"], r["score"]) for r in got.collect()}
    assert by_text[None] == by_text[""] == by_text["12 !?"] == ("und", 0.0)
    assert by_text["ab ba"][0] == "a" and by_text["ÄB"][0] == by_text["漢字"][0] == "b" and got.count() == len(rows)
    empty = lid.fit_languages(docs.where("false"), lambda i: F.lit(True))
    assert {r["lang_pred"] for r in lid.identify_languages(docs, empty).collect()} == {"und"}
    assert lid.identify_languages(docs.where("false"), model).count() == 0


def test_sample_is_bounded_and_skips_held_out_rows(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.when(
        F.col("id") % 2 == 0, F.concat(F.lit("b"), F.repeat(F.sha1(F.col("id").cast("string")), 100))).otherwise(
        F.lit("q" * 5000)).alias("text"))
    model = lid.fit_languages(docs, lambda i: i % 2 == 0, pieces=50)
    assert model.lengths[0] <= 50 * (lid.PIECE_CHARS + 1) and ord("q") not in model.letters


@pytest.mark.parametrize("share", [0.98])
def test_held_out_accuracy(spark, sf001, share):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = lid.fit_languages(docs, lambda i: i % 5 != 0)
    held = lid.identify_languages(docs.where("doc_id % 5 = 0 and lang is not null").drop("source"), model).toPandas()
    assert np.mean(held["lang"] == held["lang_pred"]) >= share and len(held) > 100
