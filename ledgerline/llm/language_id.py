"""Languages of texts by cross-parsing against labelled text.

For each language, a sample of its text becomes a suffix automaton, which knows every string that
occurs in the sample.  A text is read as phrases, each the longest that the sample holds from there on.
Its own language needs the fewest.  A phrase costs as many bits as it takes to point into the sample, so
samples of unlike length compare.

Only letters count: case is folded, and anything between letters is one gap.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerline.llm.words import row_slices

ALPHABET = 64            # a gap, rare letters, and the most frequent letters of all samples
STRETCH = 256            # letters that are parsed in one go; a new phrase begins after them
PIECE_CHARS = 200
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """The lower-case letter of every code point, 0 for what is no letter."""
    out = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, letter) in text order; each run of other characters is one 0, except at a text's ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    codes = np.frombuffer("\n".join([*texts.to_pylist(), ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum(np.array([len(t) + 1 for t in texts.to_pylist()], dtype=np.int64))
    letter = _folded()[codes]
    row = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    keep = (letter != 0) | np.concatenate([[False], (letter[:-1] != 0) & (row[1:] == row[:-1])]) if len(codes) else letter != 0
    last = np.zeros(len(codes), dtype=bool)
    last[ends - 1] = True    # the line feed between two texts
    keep &= ~last
    return row[keep], letter[keep]


@dataclass(frozen=True)
class LanguageModel:
    """Suffix automata of one sample per language, as edge lists over a common alphabet."""

    languages: tuple[str, ...]
    letters: tuple[int, ...]                          # code points with a symbol of their own
    edges: tuple[tuple[bytes, bytes, bytes], ...]     # from state, symbol, to state; state 0 is the start
    states: tuple[int, ...]
    lengths: tuple[int, ...]                          # letters in each sample


def _automaton(symbols: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Edges and number of states of the least automaton that accepts every substring."""
    moves: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            after = moves[at][symbol]
            if longest[after] != longest[at] + 1:
                # The strings that end here part from the longer ones that end in the same places.
                part = len(moves)
                moves.append(dict(moves[after]))
                longest.append(longest[at] + 1)
                link.append(link[after])
                link[after] = part
                while at >= 0 and moves[at].get(symbol) == after:
                    moves[at][symbol] = part
                    at = link[at]
                after = part
            link[new] = after
        last = new
    edges = np.array([(s, c, t) for s, m in enumerate(moves) for c, t in m.items()], dtype=np.int32).reshape(-1, 3)
    return edges[:, 0], edges[:, 1], edges[:, 2], len(moves)


def build_model(samples: dict[str, list[str]]) -> LanguageModel:
    """A model of ``samples``, some pieces of text for each language."""
    read = {lang: _letters(pa.array(pieces, pa.large_string())) for lang, pieces in sorted(samples.items())}
    seen = Counter()
    for _, letter in read.values():
        seen.update(dict(zip(*(x.tolist() for x in np.unique(letter[letter > 0], return_counts=True)))))
    letters = tuple(sorted(c for c, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:ALPHABET - 2]))
    symbol = _symbols(letters)
    built = []
    for row, letter in read.values():
        # A gap between pieces.
        text = np.insert(symbol[letter], np.flatnonzero(np.diff(row)) + 1, 0)
        built.append((*_automaton(text.tolist()), len(text)))
    return LanguageModel(tuple(read), letters, tuple((a.tobytes(), b.tobytes(), c.tobytes()) for a, b, c, _, _ in built),
                         tuple(b[3] for b in built), tuple(b[4] for b in built))


@lru_cache(maxsize=4)
def _symbols(letters: tuple[int, ...]) -> np.ndarray:
    out = np.ones(0x110000, dtype=np.int64)
    out[0] = 0
    out[list(letters)] = np.arange(2, len(letters) + 2)
    return out


@lru_cache(maxsize=2)
def _tables(model: LanguageModel) -> list[np.ndarray]:
    """For each language, where each state and symbol lead: twice the entry of the next state, plus 1 if a new
    phrase begins there."""
    out = []
    for (a, b, c), states in zip(model.edges, model.states):
        source, symbol, target = (np.frombuffer(x, dtype=np.int32) for x in (a, b, c))
        start = np.full(ALPHABET, 1, dtype=np.int32)      # a letter that the sample lacks is a phrase by itself
        first = source == 0
        start[symbol[first]] = target[first] * (2 * ALPHABET) + 1
        table = np.tile(start, (states, 1))
        table[source[~first], symbol[~first]] = target[~first] * (2 * ALPHABET)
        out.append(table.ravel())
    return out


def _phrases(model: LanguageModel, row: np.ndarray, symbol: np.ndarray, rows: int) -> np.ndarray:
    """Phrases of every row (across) under every language (down).

    All stretches of all texts are parsed side by side, one letter of each at a time.
    """
    out = np.zeros((len(model.languages), rows))
    if not len(row):
        return out
    opens = np.flatnonzero(np.diff(row, prepend=-1))
    place = np.arange(len(row)) - np.repeat(opens, np.diff(opens, append=len(row)))
    starts = np.flatnonzero(place % STRETCH == 0)
    sizes = np.diff(starts, append=len(row))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(STRETCH), side="left")   # stretches longer than each place
    for k, table in enumerate(_tables(model)):
        state, count = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        for step in range(int(sizes[0])):
            n = active[step]
            to = table[state[:n] + symbol[starts[:n] + step]]
            count[:n] += to & 1
            state[:n] = to >> 1
        out[k] = np.bincount(row[starts], weights=count, minlength=rows)
    return out


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    row, letter = _letters(texts)
    rows = len(texts)
    size = np.bincount(row, minlength=rows)
    lettered = np.bincount(row[letter > 0], minlength=rows) > 0
    if not model.languages:
        return [UNDETERMINED] * rows, np.zeros(rows)
    bits = _phrases(model, row, _symbols(model.letters)[letter], rows) * np.log2(np.array(model.lengths) + 1.0)[:, None]
    cost = bits / np.maximum(size, 1)
    best = cost.argmin(axis=0)
    ranked = np.sort(cost, axis=0)
    lead = 1 - ranked[0] / np.maximum(ranked[1], 1e-12) if len(cost) > 1 else np.ones(rows)
    return ([model.languages[b] if ok else UNDETERMINED for b, ok in zip(best.tolist(), lettered.tolist())],
            np.where(lettered, np.clip(lead, 0, 1), 0.0))


def fit_languages(docs: DataFrame, learn_from: Callable[[Column], Column], pieces: int = 200, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from ``pieces`` pieces of 200 characters for each language.

    ``learn_from`` makes a condition of the id column; rows that fail it are not learnt from.  The pieces are cut
    from different texts, picked by a hash, each at a place that the hash names.  This bounds the sample
    whatever the size of the table; a language with fewer texts gives what it has.  Null texts and
    languages are left out.  A language takes about 10 MB of a task's memory.
    """
    key = F.xxhash64(F.lit("language sample"), text_col)
    known = docs.where(learn_from(F.col(id_col)) & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), key.alias("key"), F.col(text_col).alias("text"))
    # One row per language.
    counts = known.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, 2 * pieces / r["n"])))) if counts else None
    if share is None:
        return build_model({})
    span = F.greatest(F.length("text") - PIECE_CHARS, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(F.shiftright("key", 20), span) + 1).cast("int"), F.lit(PIECE_CHARS))
    picked = (known.where(F.pmod("key", F.lit(1 << 20)) <= share[F.col("lang")] * (1 << 20))
              .select("lang", "key", piece.alias("piece")).distinct())
    samples: dict[str, list[str]] = {}
    for r in sorted(picked.collect(), key=lambda r: (r["lang"], r["key"])):
        samples.setdefault(r["lang"], []).append(r["piece"])
    return build_model({lang: found[:pieces] for lang, found in samples.items()})


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred",
                       score_col: str = "score") -> DataFrame:
    """All rows and columns with the language of the whole text and how clear it is.

    The score, from 0 to 1, is the share of bits that the language saves against the second best.  A text
    that is null or has no letter is ``und`` with score 0, and so is every text if the model has no
    language.  Ties go to the first language by name.  Columns already named ``lang_col`` or ``score_col``
    are replaced.
    """
    kept = ["`" + c.replace("`", "``") + "`" for c in docs.columns if c not in (lang_col, score_col)]
    whole = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_predict(model, batch["text"].slice(a, n)) for a, n in row_slices(batch["text"])]
            lang = [x for part, _ in found for x in part]
            score = np.concatenate([s for _, s in found]) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(lang, pa.string()), pa.array(score)],
                                             ["row", "lang", "score"])

    schema = StructType([whole.schema["row"], StructField("lang", StringType()), StructField("score", DoubleType())])
    return whole.mapInArrow(identify, schema).select("row.*", F.col("lang").alias(lang_col), F.col("score").alias(score_col))
