"""How two tokenizers cut the same texts, and which of their tokens go together.

Tokens of both are intervals of a text's bytes.  Sorted by start, they fall into groups: a new one opens
where a token starts at or after the furthest end so far, which is where a token of either tokenizer ends.
Within a group, tokens that overlap are linked.

Neither tokenizer joins the end of a word to the blank after it (their vocabularies are checked for that),
so every such place is a border of groups, and each different word is aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm.shards import pack, unpack
from ledgerline.llm.storage import written
from ledgerline.llm.words import row_slices

MOST_WORDS = 120_000     # words that a task remembers at a time
CHUNK_BYTES = 1 << 14    # text of new words that is aligned at a time
SLICE_BYTES = 1 << 19    # text whose results are held at a time

_WORD_END = re.compile(r"(?<=\S)(?= )")
_CUT = re.compile(r"(?<=\S)(?= (?!\Z))")   # a single blank at the end stays: a piece tokenizer reads no text but that as none
_SPACE = "▁"


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Aligner:
    """Both tokenizers, and the words aligned so far."""

    def __init__(self, first: str, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(first), SentencePieceProcessor(model_proto=second)
        self.a.encode_special_tokens = True   # their strings in a text are plain text
        letters, vocabulary = _byte_letters(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(_SPACE, " ").encode()
                        for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        self.sizes = [np.array([len(t) for t in table], dtype=np.int64) for table in (self.a_bytes, self.b_bytes)]
        self.spelt = np.array([[f"{i}{m}" for i in range(max(len(self.a_bytes), len(self.b_bytes)))] for m in ",|;"], dtype=object)
        self.by_word = not any(_WORD_END.search(t.decode(errors="replace")) for t in (*self.a_bytes, *self.b_bytes))
        self.known: dict[str, int] = {}
        self.texts: list[str] = []        # groups of each known word
        self.links: list[bytes] = []      # its links, as 64-bit numbers
        self.fresh: list[tuple[int, int, int, int]] = []
        self.counts = np.zeros((0, 4), dtype=np.int64)   # tokens of either kind, groups, links; or all -1
        self.again = np.zeros(0, dtype=bool)             # whether it came up again after it was learnt

    def forget(self) -> None:
        """Keep the words that came up again, unless they are many themselves."""
        kept = np.flatnonzero(self.again)
        kept = kept[:0] if len(kept) > MOST_WORDS // 2 else kept
        names = list(self.known)
        self.known = {names[i]: n for n, i in enumerate(kept.tolist())}
        self.texts, self.links = [self.texts[i] for i in kept], [self.links[i] for i in kept]
        self.counts, self.again = self.counts[kept], np.zeros(len(kept), dtype=bool)

    def words(self, text: str) -> list[str]:
        """The text behind a blank, in parts that both tokenizers treat apart; none if it is empty."""
        return (_CUT.split(" " + text) if self.by_word else [" " + text]) if text else []

    def learn(self, words: list[str]) -> None:
        """Align words that aren't known yet, many at a time."""
        chunk, size = [], 0
        for word in words:
            # A blank at the end would run into the next word.
            if word[-1].isspace():
                self._align([word])
                continue
            chunk.append(word)
            size += len(word)
            if size >= CHUNK_BYTES:
                self._align(chunk)
                chunk, size = [], 0
        if chunk:
            self._align(chunk)
        self.counts = np.concatenate([self.counts, np.array(self.fresh, dtype=np.int64).reshape(-1, 4)])
        self.again = np.concatenate([self.again, np.zeros(len(self.fresh), dtype=bool)])
        self.fresh = []

    def _align(self, words: list[str]) -> None:
        text = "".join(words)
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids   # leaves out the places in the text
        b = self.b.encode(text[1:], num_threads=1)   # it puts a blank in front itself
        data = text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            if len(words) > 1:
                self._align(words[:len(words) // 2])
                self._align(words[len(words) // 2:])
            else:
                self._keep(words[0], "", b"", (-1, -1, -1, -1))
            return
        ids = np.array(a + b, dtype=np.int64)
        side = np.repeat([0, 1], [len(a), len(b)])
        length = np.concatenate([self.sizes[0][ids[:len(a)]], self.sizes[1][ids[len(a):]]])
        end = np.concatenate([np.cumsum(length[:len(a)]), np.cumsum(length[len(a):])])
        start = end - length

        order = np.lexsort((side, start))
        reach = np.maximum.accumulate(end[order])
        group = np.empty(len(ids), dtype=np.int64)
        group[order] = np.cumsum(np.concatenate([[0], start[order][1:] >= reach[:-1]]))

        # Each token of A overlaps a run of tokens of B.
        b_start, b_end = start[len(a):], end[len(a):]
        low = np.searchsorted(b_end, start[:len(a)], side="right")
        many = np.searchsorted(b_start, end[:len(a)], side="left") - low
        left = np.repeat(np.arange(len(a)), many)
        right = np.arange(len(left)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        links = (ids[left] << 32 | ids[len(a) + right]).astype(np.uint64)

        order = np.lexsort((start, side, group))
        g, s = group[order], side[order]
        mark = np.where(np.diff(g, append=-1) != 0, 2, np.where(np.diff(s, append=0) != 0, 1, 0))
        spelt = self.spelt[mark, ids[order]].tolist()

        ends = np.cumsum([len(w.encode()) for w in words])
        cuts = np.cumsum(np.bincount(np.searchsorted(ends, start, side="right"), minlength=len(words))).tolist()
        link_cuts = np.searchsorted(start[:len(a)][left], ends, side="left").tolist()
        per_side = [np.diff(np.searchsorted(x, ends, side="left"), prepend=0).tolist() for x in (start[:len(a)], b_start)]
        groups = np.diff([int(g[c - 1]) + 1 for c in cuts], prepend=0).tolist()
        at = link_at = 0
        for i, word in enumerate(words):
            self._keep(word, "".join(spelt[at:cuts[i]])[:-1], links[link_at:link_cuts[i]].tobytes(),
                       (per_side[0][i], per_side[1][i], groups[i], link_cuts[i] - link_at))
            at, link_at = cuts[i], link_cuts[i]

    def _keep(self, word: str, text: str, links: bytes, counts: tuple[int, int, int, int]) -> None:
        self.known[word] = len(self.texts)
        self.texts.append(text)
        self.links.append(links)
        self.fresh.append(counts)

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, str, bytes]]:
        """Tokens of A and B, groups and links of each text, its groups spelt out, and its links packed."""
        split = [self.words(t or "") for t in texts]
        new = {w for words in split for w in words if w not in self.known}
        if len(self.known) + len(new) > MOST_WORDS and self.known:
            self.forget()
            new = {w for words in split for w in words if w not in self.known}
        before = len(self.known)
        self.learn(sorted(new))
        at = [self.known[w] for words in split for w in words]
        places = np.array(at, dtype=np.int64)
        self.again[places[places < before]] = True
        cuts = np.cumsum([0, *map(len, split)])
        sums = np.vstack([np.zeros(4, np.int64), np.cumsum(self.counts[places], axis=0)])[cuts]
        lost = np.concatenate([[0], np.cumsum(self.counts[places, 0] < 0)])[cuts]
        whole = (np.diff(lost) == 0) & (np.diff(cuts) > 0)
        for a, b, counts, ok in zip(cuts.tolist(), cuts[1:].tolist(), np.diff(sums, axis=0).tolist(), whole.tolist()):
            if not ok:
                yield 0, 0, 0, 0, "", b""
                continue
            links = np.frombuffer(b"".join([self.links[i] for i in at[a:b]]), dtype=np.uint64)
            yield *counts, ";".join([self.texts[i] for i in at[a:b]]), pack(np.sort(links))


def align_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the groups of tokens that two tokenizers cut its text into.

    ``first`` is the path of a byte-level tokenizer (A, .json), ``second`` that of a sentencepiece model (B); the
    text is read behind one blank.  ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``; ``n_a``, ``n_b``, ``n_groups``
    and ``n_links`` count tokens, groups and overlapping pairs.  ``links`` holds these pairs for
    ``weigh_links``, and ``block`` the batch a row was read in.  Texts that are null or empty, or that a tokenizer
    doesn't give back byte for byte, have no tokens: zeros and an empty text.  Repeated rows and ids are
    kept as they are.
    """
    with open(first, encoding="utf-8") as a, open(second, "rb") as b:
        definitions = a.read(), b.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(*definitions)
        for batch in batches:
            block = int.from_bytes(os.urandom(8), "little", signed=True)
            for a, n in row_slices(batch["text"], SLICE_BYTES):
                found = list(zip(*aligner.align(batch["text"].slice(a, n).to_pylist())))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(a, n), pa.array(np.full(n, block)), *(pa.array(c, pa.int64()) for c in found[:4]),
                     pa.array(found[4], pa.string()), pa.array(found[5], pa.binary())],
                    ["doc", "block", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    found = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        align, "doc long, block long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary")
    return found.withColumnRenamed("doc", "doc_id")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different links of each block in a batch, with their numbers."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for a, b in zip(cuts, cuts[1:]):
            pair, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            for i in range(a, b, 500):
                links = [unpack(x, np.uint64) for x in batch["links"].slice(i, min(500, b - i)).to_pylist() if x]
                more, times = np.unique(np.concatenate(links), return_counts=True) if links else (pair[:0], n[:0])
                pair, entry = np.unique(np.concatenate([pair, more]), return_inverse=True)
                n = np.bincount(entry, weights=np.concatenate([n, times]), minlength=len(pair)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), blocks[a] if b > a else 0)), pa.array(pair.view(np.int64)),
                                              pa.array(n)], ["block", "pair", "n"])


def _weigh(counts: pa.Table, docs: pa.Table) -> pa.Table:
    pair = counts["pair"].to_numpy().view(np.uint64)
    order = np.argsort(pair)
    pair, total, best = pair[order], counts["total"].to_numpy()[order], counts["best"].to_numpy(zero_copy_only=False)[order]
    sums, bests = [], []
    for links in docs["links"].to_pylist():
        at = np.searchsorted(pair, unpack(links, np.uint64)) if links else np.zeros(0, np.int64)
        sums.append(int(total[at].sum()) if len(at) else 0)
        bests.append(int(best[at].sum()) if len(at) else 0)
    return docs.drop_columns(["links", "block"]).append_column("n_best", pa.array(bests, pa.int64())).append_column(
        "count_sum", pa.array(sums, pa.int64()))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``aligned`` with the corpus-wide frequency of their links, in place of ``links`` and ``block``.

    ``aligned`` comes from ``align_tokens`` and must be stored, for it is read twice and names its blocks anew
    each time it is computed.  A pair's count is how many links of the corpus join it.  ``count_sum`` adds it up over
    a document's links; ``n_best`` is the number of links whose pair is the most frequent of its token of B, ties
    included.  A block sends each different pair once.
    """
    pairs = written(aligned.select("block", "links").mapInArrow(_pairs, "block long, pair long, n long"), "token-links")
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total"))
    token = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = totals.groupBy(token.alias("b")).agg(F.max("total").alias("most"))   # one row per token of B at most
    judged = totals.join(F.broadcast(most), token == F.col("b")).select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    told = pairs.select("block", "pair").join(judged, "pair")
    kept = [f for f in aligned.schema if f.name not in ("links", "block")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return told.groupBy("block").cogroup(aligned.groupBy("block")).applyInArrow(_weigh, f"{schema}, n_best long, count_sum long")
