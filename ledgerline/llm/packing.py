"""Packing of tokenized documents into as few training sequences as possible.

Only whole lengths matter to a packing, so the search runs on how many pieces there are of each
length, which is a small table however large the corpus.  Bin completion: the longest piece left
opens a sequence, the ways to fill its room that no other way dominates are enumerated, and a
branch is given up once its waste shows that it can't beat the best packing so far.  Best-fit
decreasing gives the first such packing.  Spark then ranks the pieces of each length and deals
them into the places that the plan has for it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.storage import written
from ledgerline.llm.transducer import words

Plan = list[tuple[tuple[int, ...], int]]   # lengths of a sequence, longest first, and its copies

_MOST_WORDS = 100_000      # words known with their marks and case: soon made again from their stems
_MOST_STEMS = 500_000
_MOST_MARKS = 10_000
_RANK_ROWS = 100_000
_BATCH_ROWS = 500          # documents whose token ids a task holds at a time


class _Encoder:
    """Token ids of texts; each distinct word is given to the tokenizer once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.stop, self.stop_id = next(((t.content, i) for i, t in
                                        self.tokenizer.get_added_tokens_decoder().items() if t.special), ("", -1))
        vocabulary = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}
        # Does the tokenizer ignore case, and end a word between letters and the marks behind them?
        ids = self._ids("Ab.")
        self.has_stems = self.is_end[ids].sum() == 2 and ids.tolist() == [*self._ids("ab"), *self._ids(".")]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn_stems(self, stems: list[str]) -> None:
        """Ids of words of lower-case letters, told apart by their end-of-word tokens."""
        ids = self._ids(" ".join(stems))
        at = np.flatnonzero(self.is_end[ids])
        if len(at) == len(stems):
            data = ids.tobytes()
            cuts = [0, *(4 * at + 4).tolist()]
            self.stems.update((stem, data[a:b]) for stem, a, b in zip(stems, cuts, cuts[1:]))
        else:
            self.stems.update((stem, self._ids(stem).tobytes()) for stem in stems)

    def _learn(self, new: list[str]) -> None:
        # A plain word then has the ids of its stem in lower case and those of its marks.
        plain, other = [], []
        for word in new:
            letters = word.rstrip(".,;:!?")
            stem = letters.lower()
            if self.has_stems and stem.isalpha() and "\u03a3" not in letters:   # a final sigma has a lower case of its own
                plain.append((word, stem, word[len(letters):]))
            else:
                other.append(word)
        if unknown := {stem for _, stem, _ in plain}.difference(self.stems):
            self._learn_stems(list(unknown))
        for word, stem, marks in plain:
            if marks not in self.marks:
                if len(self.marks) > _MOST_MARKS:
                    self.marks = {"": b""}
                self.marks[marks] = self._ids(marks).tobytes()
            self.known[word] = self.stems[stem] + self.marks[marks]
        if not other:
            return

        # All others go with a special token between them: tokens never reach across it.
        joined = [w for w in other if self.stop and "<" not in w]
        for word in set(other).difference(joined):
            self.known[word] = self._ids(word).tobytes()
        ids = self._ids(self.stop.join(joined))
        cuts = [-1, *np.flatnonzero(ids == self.stop_id).tolist(), len(ids)]
        data = ids.tobytes()
        for word, a, b in zip(joined, cuts, cuts[1:]):
            self.known[word] = data[4 * a + 4:4 * b]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers."""
        pieces = words(text)
        if new := set(pieces).difference(self.known):
            if len(self.known) > _MOST_WORDS:
                self.known.clear()
                if len(self.stems) > _MOST_STEMS:
                    self.stems.clear()
                new = set(pieces)
            self._learn(list(new))
        return b"".join([self.known[w] for w in pieces])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> _Encoder:
    """One encoder a worker process, kept between tasks with the words that it knows."""
    return _Encoder(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token ids with ``end_id`` behind them, cut where longer than ``capacity``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``token_ids`` (binary, little-endian 32-bit).  A null text is an empty document, of one
    id.  Rows that share an id stay apart.  Other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in (whole.slice(a, _BATCH_ROWS) for whole in batches for a in range(0, whole.num_rows, _BATCH_ROWS)):
            row, piece, ids = [], [], []
            for i, text in enumerate(batch["text"]):
                data = encoder.encode(text.as_py() or "") + end
                for k, a in enumerate(range(0, len(data), 4 * capacity)):
                    row.append(i)
                    piece.append(k)
                    ids.append(data[a:a + 4 * capacity])
            place = np.array(piece, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(place),
                 pa.array(place.astype(np.int64) * capacity),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "token_ids"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, token_ids binary")


def _take(counts: dict[int, int], filling: tuple[int, ...]) -> int:
    """Take the filling as often as the pieces last; how often that was."""
    need = {n: filling.count(n) for n in set(filling)}
    copies = min(counts[n] // k for n, k in need.items())
    for n, k in need.items():
        counts[n] -= k * copies
        if not counts[n]:
            del counts[n]
    return copies


def _best_fit(room: int, counts: dict[int, int], lengths: list[int]) -> tuple[int, ...]:
    """Always the longest piece that still fits."""
    out: list[int] = []
    for n in lengths:
        k = min(counts[n], room // n)
        out += [n] * k
        room -= n * k
    return tuple(out)


def _completions(room: int, counts: dict[int, int], most_nodes: int, most: int = 3) -> list[tuple[int, ...]]:
    """Undominated ways to fill the room, the least wasteful first; best fit is among the contenders."""
    lengths = sorted((n for n in counts if n <= room), reverse=True)
    supply = [0]
    for n in reversed(lengths):
        supply.append(supply[-1] + n * counts[n])
    supply.reverse()                                   # what the lengths from i on add up to
    first = _best_fit(room, counts, lengths)
    found = {first: room - sum(first)}
    nodes = 0
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
    while stack and nodes < most_nodes and sum(w == 0 for w in found.values()) < most:
        i, left, chosen = stack.pop()
        nodes += 1
        worst = sorted(found.values())[:most][-1] if len(found) >= most else room + 1
        if left - supply[i] >= worst:                  # even all that is left wastes more
            continue
        while i < len(lengths) and lengths[i] > left:
            i += 1
        if i == len(lengths):
            # A longer piece in place of a chosen one would fit: that filling dominates this one.
            spare = (n for n in lengths if chosen.count(n) < counts[n])
            if not left or not any(0 < n - c <= left for n in spare for c in set(chosen)):
                found[chosen] = left
            continue
        stack.append((i + 1, left, chosen))
        for k in range(1, min(counts[lengths[i]], left // lengths[i]) + 1):
            stack.append((i + 1, left - k * lengths[i], chosen + (lengths[i],) * k))
    return sorted(found, key=found.get)[:most]


def plan_sequences(counts: dict[int, int], capacity: int, most_nodes: int = 2_000,
                   most_branches: int = 20_000) -> Plan:
    """Sequences that hold ``counts[n]`` pieces of each length n, as few as the search finds.

    The search ends when no packing can be smaller, or after ``most_branches`` openings of a
    sequence; every result holds all pieces.
    """
    total = sum(n * k for n, k in counts.items())
    fewest = math.ceil(total / capacity)

    left, best = dict(counts), []
    while left:
        filling = _best_fit(capacity, left, sorted(left, reverse=True))
        best.append((filling, _take(left, filling)))
    best_size = sum(copies for _, copies in best)

    branches = 0
    stack: list[tuple[dict[int, int], Plan, int, int]] = [(dict(counts), [], 0, total)]
    while stack and best_size > fewest and branches < most_branches:
        left, plan, size, tokens = stack.pop()
        if not left:
            if size < best_size:
                best, best_size = plan, size
            continue
        if size + math.ceil(tokens / capacity) >= best_size:
            continue
        branches += 1
        longest = max(left)
        others = dict(left)
        others[longest] -= 1
        options = _completions(capacity - longest, {n: k for n, k in others.items() if k}, most_nodes)
        for filling in reversed(options):
            after = dict(left)
            copies = _take(after, (longest, *filling))
            stack.append((after, plan + [((longest, *filling), copies)], size + copies,
                          tokens - copies * (longest + sum(filling))))
    return best


def _places(plan: Plan) -> list[tuple[int, int, int, int, int, int]]:
    """For runs of ranks of one length, from ``first`` to before ``end``: how many of them a sequence
    holds, the first of their sequences and what lies before them there."""
    rows, used, sequence = [], {}, 0
    for filling, copies in plan:
        offset = 0
        for n in dict.fromkeys(filling):
            per = filling.count(n)
            first = used.get(n, 0)
            used[n] = first + per * copies
            rows.append((n, first, used[n], per, sequence, offset))
            offset += n * per
        sequence += copies
    return rows


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row gets a place of its own, rows that are equal too.  Sequences have no gaps and hold
    at most ``capacity``.  Further columns are passed on.  No rows give no sequences.
    """
    names, stored = pieces.columns, written(pieces, "pieces")
    counts = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = stored.sparkSession.createDataFrame(
        _places(plan_sequences(counts, capacity)),
        "_length long, _first long, _end long, _per long, _sequence long, _before long")
    groups = max(1, math.ceil(sum(counts.values()) / _RANK_ROWS))

    # The rank of a piece among those of its length: counted within groups, then shifted by the
    # groups before.  So no task ranks all pieces of a common length.
    grouped = stored.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    within = Window.partitionBy("_group", "length").orderBy("doc_id", "piece")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (grouped.groupBy("_group", "length").agg(F.count("*").alias("_n"))
              .select("_group", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    ranked = (grouped.withColumn("_rank", F.row_number().over(within) - 1)
              .join(shifts, ["_group", "length"])
              .select(*names, (F.col("_rank") + F.col("_shift")).alias("_rank")))

    # The token ids stay where they are: only ranks are looked up, in a table as small as the plan.
    in_run = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    nth = F.col("_rank") - F.col("_first")
    return ranked.join(F.broadcast(places), in_run).select(
        *names, (F.col("_sequence") + F.expr("(_rank - _first) div _per")).alias("sequence_id"),
        (F.col("_before") + nth % F.col("_per") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Training sequences of all documents: the rows of ``token_pieces`` with their places."""
    return place_pieces(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), capacity)
