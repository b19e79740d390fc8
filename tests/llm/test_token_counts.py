"""Token counts against the tokenizer library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerline.llm import transducer
from ledgerline.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    rng = random.Random(3)
    letters = "abcdefghijklmnoprstuvwy'<|>019 ÀéßΣİ!?._-  \n\x1c\x85"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 120))) for _ in range(1500)]
    return texts + [None, "", " ", "x" * 700, "it's they'll 'S", "a<|endoftext|>B <|startoftext|> <|endoftext",
                    "漢字かな 🙂🙂 é ́", "\x00\x01"]


def test_counts_equal_the_library(spark, path):
    library = Tokenizer.from_file(path)
    rows = [(i % 1400 if i % 50 else None, t) for i, t in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = sorted(((d, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                       for d, t in rows), key=str)
    for chunk in (1 << 20, 13):   # whole texts, then texts cut at any place
        out = [(r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(docs, path, chunk_chars=chunk).collect()]
        assert sorted(out, key=str) == expected


def test_tables_are_built_anew_when_full(path, monkeypatch):
    monkeypatch.setattr(transducer, "_MOST_STATES", 40)
    monkeypatch.setattr(transducer, "_MOST_WORDS", 10)
    small = transducer.Transducer(*transducer.read_tokenizer(path))
    library = Tokenizer.from_file(path)
    for text in filter(None, _texts()[:200]):
        assert small.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_empty_table(spark, path):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
