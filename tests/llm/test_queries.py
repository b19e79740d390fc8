"""The corpus jobs over a small folder of tables, against plain Python that states what each returns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import queries

SECRET = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(35)
    # The credentials below are made up for the test.
    return {1: None, 2: "", 3: " \t\n", 4: prose(4000), 5: f"{prose(10)} {passage}\n{prose(8)}", 6: f"é {passage} {prose(3)} {passage}",
            7: f'été PassWord = "hunter2hunter2" and token:abc api_key=AKIA{"Z9" * 9} {"0f" * 13}', 8: f"secret: {'ab12' * 7} x",
            9: prose(60), 10: prose(60), 12: passage, 13: passage, 14: "AKIA" + "Q" * 15 + " AKIA" + "Q" * 16}


@pytest.fixture(scope="module")
def base(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", 7) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_secrets(spark, base, texts):
    got = {r.doc_id: r for r in queries.document_secrets(spark, base).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        found = [("assign", m) for m in SECRET.finditer(text or "") if len(m[2]) >= 6]
        found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        found += [("hex", m) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        found.sort(key=lambda f: f[1].start())   # kinds stay in order where starts are equal
        spans = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in found)
        counts = tuple(sum(kind == k for kind, _ in found) for k in ("assign", "access", "hex"))
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex, got[i].base_sha256) == (*counts, _sha256(spans)), (i, spans, got[i])


def test_repeats_removed(spark, base, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for a in range(len(words) - 19):
            window = tuple(words[a:a + 20])
            if window in seen:
                gone[a:a + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), _sha256(" ".join(w for w, g in zip(words, gone) if not g)))
    assert sum(n for _, n, _ in expected.values()) >= 4 * 35
    assert {r.doc_id: tuple(r)[1:] for r in queries.document_repeats_removed(spark, base).collect()} == expected


def test_token_counts(spark, base, texts, tokenizer):
    counts = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    expected = {i: (len((t or "").encode()), counts[i], counts[i] > 2048) for i, t in texts.items()}
    assert any(over for *_, over in expected.values())
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.document_token_counts(spark, base).collect()} == expected


def test_sequences(spark, base, texts, tokenizer):
    got = queries.document_sequences(spark, base).collect()
    expected = set()
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start:start + 2048], dtype="<u4")
            expected.add((i, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert len(got) == len(expected) and {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got} == expected
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) == -(-sum(r.length for r in got) // 2048)   # these texts fit without waste to spare
