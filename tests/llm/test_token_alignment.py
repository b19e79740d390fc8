"""Token groups and links against a plain comparison of every pair of tokens."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import token_alignment
from ledgerline.llm.storage import written

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = [None, "", " ", "  ", "a", "Hello world", "It's  the\tend.\n\n next   line \n", "naïve café, 漢字 𝄞 ﬁ", "<|endoftext|> <s></s> x",
         "spaces at end   ", "one at end ", "and. ", "▁ lower block", " lead", "x" * 3000, "1234567890 12,5 %%%", "Straße breit \r\n ok", "a\x00b \x1c c",
         "unbelievable internationalization of tokenizers", "the cat the cat the cat"]


def _plain(texts):
    """Groups, and all links, of each text."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    code = {c: i for c, i in token_alignment._byte_letters().items()}
    out = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        first = [(i, bytes(code[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        second = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                  for i in b.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != whole for side in (first, second)):
            out.append(([], []))
            continue
        spans = []
        for side in (first, second):
            at, found = 0, []
            for i, data in side:
                found.append((at, at + len(data), i))
                at += len(data)
            spans.append(found)
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [[[i for s, e, i in side if low <= s and e <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
        out.append((groups, [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]))
    return out


@pytest.mark.parametrize("chunk", [1, 1 << 16])
def test_matches_plain_alignment(spark, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", chunk)
    aligner = token_alignment._Aligner(open(A, encoding="utf-8").read(), open(B, "rb").read())
    assert aligner.by_word
    for got, (groups, links) in zip(aligner.align(TEXTS), _plain(TEXTS), strict=True):
        spelt = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert got[:5] == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), spelt)


def test_link_counts_over_the_corpus(spark):
    rows = list(enumerate(TEXTS)) + [(3, "the cat"), (None, "the cat"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = token_alignment.weigh_links(written(token_alignment.align_tokens(docs, A, B), "aligned")).collect()
    plain = _plain([t for _, t in rows])
    counts = Counter(link for _, links in plain for link in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    want = sorted((i if i is not None else -1, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
                  for (i, _), (_, links) in zip(rows, plain))
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["n_links"], r["n_best"], r["count_sum"]) for r in got) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.weigh_links(written(token_alignment.align_tokens(docs, A, B), "aligned")).count() == 0
