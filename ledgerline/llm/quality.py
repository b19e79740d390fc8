"""A text quality classifier learnt from trusted good texts and unlabelled ones.

Positive-unlabelled learning: labelled good texts are the positives; all else, good and bad, is
unlabelled.  With the share of good texts (the class prior) estimated, the risk of calling bad
texts good can be written as the unlabelled risk less the positives' part of it.  That difference
is kept from falling below zero, where a flexible model would only be fitting noise.

Texts are measured by how kinds of characters follow each other and how words repeat; nothing
depends on a language's vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import row_slices, split_words

_SEGMENT_WORDS = 100
_KINDS = 8
FEATURES = 3 * (_KINDS ** 2 + 5)


def _character_kinds() -> np.ndarray:
    """Per byte: capital, small letter, digit, blank, line end, usual mark, other mark, non-ASCII."""
    kinds = np.full(256, 6, dtype=np.int64)
    kinds[128:] = 7
    for kind, characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz",
                                       b"0123456789", b" \t", b"\n\r", b".,;:?'\"()-")):
        kinds[list(characters)] = kind
    return kinds


_KIND_OF = _character_kinds()


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of measures per text: their mean over its segments, and their largest deviation up.

    A segment is 100 words, so a bad passage shows in a long text too.  An empty text has zeros.
    """
    words = split_words(texts)
    n, width = len(words.per_row), FEATURES // 3
    first = np.concatenate([[0], np.cumsum(words.per_row)])
    place = np.arange(len(words.row)) - first[words.row]
    per_text = np.maximum(1, words.per_row // _SEGMENT_WORDS)     # a short rest joins the segment before
    segment_of = np.minimum(place // _SEGMENT_WORDS, per_text[words.row] - 1)
    base = np.concatenate([[0], np.cumsum(per_text)])
    segment = base[words.row] + segment_of
    count = int(base[-1])

    size = np.bincount(segment, minlength=count).astype(float)
    safe = np.maximum(size, 1)
    out = np.zeros((count, width))
    if len(words.start):
        opens = np.flatnonzero(np.diff(segment, prepend=-1))
        a, b = words.start[opens], words.end[np.append(opens[1:], len(segment)) - 1]
        kinds = _KIND_OF[words.data]
        pairs = kinds[:-1] * _KINDS + kinds[1:]
        owner = np.full(len(words.data), -1)
        owner[a] = segment[opens]
        owner = np.maximum.accumulate(owner)[:-1]
        tally = np.bincount(np.maximum(owner, 0) * _KINDS ** 2 + pairs, minlength=count * _KINDS ** 2)
        out[:, :_KINDS ** 2] = tally.reshape(count, -1) / np.maximum(1, tally.reshape(count, -1).sum(1))[:, None]
        length = (words.end - words.start).astype(float)
        out[:, -5] = np.bincount(segment, length, count) / safe / 10
        out[:, -4] = np.sqrt(np.bincount(segment, length ** 2, count) / safe) / 10
        again = (words.hash[1:] == words.hash[:-1]) & (segment[1:] == segment[:-1])
        out[:, -3] = np.bincount(segment[1:][again], minlength=count) / safe
        order = np.lexsort((words.hash, segment))
        h, s = words.hash[order], segment[order]
        new = np.concatenate([[True], (h[1:] != h[:-1]) | (s[1:] != s[:-1])])
        out[:, -2] = np.bincount(s[new], minlength=count) / safe
        out[:, -1] = np.log1p(size) / 10
    mean = np.add.reduceat(out, base[:-1]) / per_text[:, None] if n else np.zeros((0, width))
    top = np.maximum.reduceat(out, base[:-1]) - mean if n else mean
    low = mean - np.minimum.reduceat(out, base[:-1]) if n else mean
    return np.hstack([mean, top, low])


@dataclass(frozen=True)
class QualityModel:
    """A logistic model on standardised features."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Estimated probability that each text is good."""
        z = np.clip((features - self.center) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 600, rate: float = 0.02, penalty: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss.

    ``prior`` is the share of good texts among the unlabelled.  Where the estimated risk on bad
    texts falls below zero, a step goes the other way, which undoes the overfit behind it.
    """
    rows = len(good) + len(unlabelled)
    center = sum(x.sum(0, dtype=float) for x in (good, unlabelled)) / rows
    spread = sum(np.einsum("ij,ij->j", x, x, dtype=float) for x in (good, unlabelled)) / rows - center ** 2
    scale = np.sqrt(np.maximum(spread, 0)) + 1e-3
    g, u = (np.clip((x - center.astype(x.dtype)) / scale.astype(x.dtype), -8, 8) for x in (good, unlabelled))
    w, moment, speed = np.zeros(good.shape[1] + 1), 0.0, 0.0
    w[-1] = np.log(prior / (1 - prior))

    def slope(x: np.ndarray, residual: np.ndarray) -> np.ndarray:
        return np.append(residual.astype(x.dtype) @ x, residual.sum()) / len(x)

    for step in range(1, steps + 1):
        zg, zu = (x @ w[:-1].astype(x.dtype) + w[-1] for x in (g, u))
        pg, pu = 1 / (1 + np.exp(-np.clip(zg, -30, 30))), 1 / (1 + np.exp(-np.clip(zu, -30, 30)))
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zg).mean()
        bad_slope = slope(u, pu) - prior * slope(g, pg)
        gradient = prior * slope(g, pg - 1) + bad_slope if bad_risk >= 0 else -bad_slope
        gradient[:-1] += penalty * w[:-1]
        moment, speed = 0.9 * moment + 0.1 * gradient, 0.99 * speed + 0.01 * gradient ** 2
        w = w - rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(center, scale, w[:-1], float(w[-1]))


def _features_of(batch: pa.RecordBatch, column: str) -> np.ndarray:
    parts = [text_features(batch[column].slice(a, n)) for a, n in row_slices(batch[column])]
    return np.vstack(parts) if parts else text_features(pa.array([], pa.string()))


def _sampled(texts: DataFrame, rows: int, most: int) -> np.ndarray:
    """Features of about ``most`` of the texts, or of all if they are fewer."""
    if rows > most:
        texts = texts.where(F.pmod(F.xxhash64(F.lit("quality sample"), "id"), F.lit(1 << 30))
                            < int((1 << 30) * most / rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in _features_of(batch, "text").astype(np.float32)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["features"])

    found = texts.select("text").mapInArrow(measure, "features binary").toArrow()["features"].to_pylist()
    return np.frombuffer(b"".join(found), dtype=np.float32).reshape(-1, FEATURES)


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Callable[[Column], Column], sample_rows: int = 10_000,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from texts labelled 1 and from unlabelled ones.

    ``learn_from`` makes a condition of the id column; rows that fail it are not learnt from at all.  The
    class prior is the share of 1 among their labels.  ``sample_rows`` bounds the number of texts
    of each kind that the model is fitted on.  Null ids, texts and labels are left out.  With no
    text labelled 1, the model gives every text the prior.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    allowed = learn_from(F.col("id"))
    marks = marks.where(allowed & F.col("label").isNotNull())
    seen = marks.agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("good")).first()
    prior = float(np.clip((seen["good"] + 1) / (seen["n"] + 2), 0.02, 0.98))

    positives = marks.where("label = 1").select("id").distinct()
    good = _sampled(texts.join(positives, "id", "left_semi"), seen["good"], sample_rows)
    unlabelled = texts.where(allowed)
    rest = _sampled(unlabelled, unlabelled.select("id").count(), sample_rows)
    if not len(good) or not len(rest):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES),
                            float(np.log(prior / (1 - prior))))
    return fit_positive_unlabelled(good, rest, prior)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """All rows and columns with the probability that the whole text is good.

    An empty or null text is scored too, by its lack of words.  A column that is already named
    ``score_col`` is replaced.
    """
    kept = [c for c in docs.columns if c != score_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(_features_of(batch, text_col)), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), scores], [*kept, score_col])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != score_col)
    return docs.mapInArrow(score, f"{schema}`{score_col}` double")
