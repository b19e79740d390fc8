"""Near-duplicate texts by Order MinHash.

A sketch takes a text's few smallest five-word shingles under a hash, the repeats of a shingle
told apart by their number, and keeps them in text order.  Two texts agree on a sketch about as
often as their shingles agree in content and in order.  Outlines of a few bytes tell which texts
with a common sketch may be similar, and those form neighbourhoods.  Within one, all texts are compared
by their whole shingle sets, confirmed by a banded alignment; only texts that are joined already are
not compared again.  Similar texts are joined into classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import written
from ledgerline.llm.words import Words, mix, row_slices, split_words, whole_windows, window_hashes

SHINGLE_WORDS = 5
SKETCHES = 16
PER_SKETCH = 4
ANY_REPEAT = 1   # of these, so many may be a repeat of a shingle; else a phrase said over and over
                 # would decide every sketch of the texts that hold it
OUTLINE_BITS = 256

# A task compares the texts of two blocks. Larger groups and neighbourhoods have more blocks, and each two meet.
_BLOCK_OUTLINES = 5_000
_BLOCK_SHINGLES = 500_000

_NONE = np.uint64(2 ** 64 - 1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every shingle in text order; a shorter text is one shingle."""
    hashes = window_hashes(words.hash, SHINGLE_WORDS)
    whole = whole_windows(words.row, SHINGLE_WORDS)
    row, value = words.row[:len(hashes)][whole], hashes[whole]
    first = np.concatenate([[0], np.cumsum(words.per_row)])
    brief = np.flatnonzero((words.per_row > 0) & (words.per_row < SHINGLE_WORDS))
    if len(brief):
        extra = [window_hashes(words.hash[first[i]:first[i + 1]], int(words.per_row[i]))[0] for i in brief]
        row, value = np.append(row, brief), np.append(value, np.array(extra, dtype=np.uint64))
        order = np.argsort(row, kind="stable")
        row, value = row[order], value[order]
    return row, value


def _label_repeats(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes in which the first, second, ... occurrence within a row differ; where any but
    the first stands."""
    order = np.lexsort((value, row))
    r, v = row[order], value[order]
    new = np.concatenate([[True], (v[1:] != v[:-1]) | (r[1:] != r[:-1])]) if len(v) else np.zeros(0, bool)
    opens = np.flatnonzero(new)
    number = np.arange(len(v)) - np.repeat(opens, np.diff(opens, append=len(v)))
    out, again = np.empty_like(value), np.empty(len(value), dtype=bool)
    out[order] = mix(v + number.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    again[order] = number > 0
    return out, again


def _sketches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row of ``SKETCHES`` hashes per text that has words, in row order; each text's number of
    different shingles, and its outline."""
    row, value = _shingles(words)
    label, again = _label_repeats(row, value)
    opens = np.flatnonzero(np.diff(row, prepend=-1))
    size = np.diff(opens, append=len(row))
    out = np.empty((len(opens), SKETCHES), dtype=np.uint64)
    for k in range(SKETCHES):
        order = label * (mix(np.array([k + 1], dtype=np.uint64)) | np.uint64(1))
        chosen = np.full((PER_SKETCH, len(opens)), len(row))
        for n in range(PER_SKETCH):
            if n == ANY_REPEAT:
                order[again] = _NONE
            least = np.minimum.reduceat(order, opens)
            at = np.flatnonzero((order == np.repeat(least, size)) & (order != _NONE))
            chosen[n, np.searchsorted(opens, at, side="right") - 1] = at
            order[at] = _NONE
        chosen.sort(axis=0)
        sketch = np.full(len(opens), k, dtype=np.uint64)
        for at in chosen:
            sketch = mix(sketch * np.uint64(31) + np.append(label, np.uint64(7))[at])
        out[:, k] = sketch
    rows = len(words.per_row)
    return out, np.bincount(row[~again], minlength=rows), _outlines(row[~again], value[~again], rows)


def _outlines(row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """``OUTLINE_BITS`` bits per row: one of the least hash among the shingles in each of as many bins.

    Two texts differ in about half the share of bits in which their shingle sets differ.
    """
    spread = mix(value ^ np.uint64(0x8EBC6AF09C88C6E3))
    cell = row.astype(np.uint64) * np.uint64(OUTLINE_BITS) + spread % np.uint64(OUTLINE_BITS)
    least = np.sort((cell << np.uint64(32)) | (spread >> np.uint64(32)))
    least = least[np.diff(least >> np.uint64(32), prepend=_NONE) != 0]
    bits = np.zeros(rows * OUTLINE_BITS, dtype=np.uint8)
    bits[least >> np.uint64(32)] = least & np.uint64(1)
    return np.packbits(bits).view(np.int64)


def _content(words: Words) -> np.ndarray:
    """Two independent hashes of each row's whole word sequence."""
    first = np.concatenate([[0], np.cumsum(words.per_row)])
    place = (np.arange(len(words.row)) - first[words.row]).astype(np.uint64)
    out = np.zeros((2, len(words.per_row)), dtype=np.uint64)
    full = np.flatnonzero(words.per_row)
    for k, odd in enumerate((0xA0761D6478BD642F, 0xE7037ED1A0B428DB)):
        terms = mix(words.hash ^ mix(place * np.uint64(odd) + np.uint64(k)))
        if len(full):
            out[k, full] = np.add.reduceat(terms, first[full])
    return out


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, n in row_slices(batch["text"]):
            words = split_words(batch["text"].slice(a, n))
            content = _content(words).view(np.int64)
            found, size, outline = _sketches(words) if len(words.row) else (
                np.zeros(0, np.uint64), np.zeros(n, np.int64), np.zeros(n * OUTLINE_BITS // 64, np.int64))
            ends = np.concatenate([[0], np.cumsum(words.per_row > 0)]) * SKETCHES
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].slice(a, n), pa.array(content[0]), pa.array(content[1]),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.view(np.int64).ravel())),
                 pa.array(size),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * (OUTLINE_BITS // 64)), pa.array(outline))],
                ["doc", "c1", "c2", "sketches", "size", "outline"])


def _common_run(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries are equal."""
    n, done, step = min(len(a), len(b)), 0, 32
    while done < n:
        differ = a[done:done + step] != b[done:done + step] if done + step <= n else a[done:n] != b[done:n]
        at = int(differ.argmax())
        if differ[at]:
            return done + at
        done, step = done + len(differ), step * 4
    return n


def banded_edits(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Word insertions, deletions and replacements between a and b; None if more than ``most``.

    Only diagonals within ``most`` of the main one are entered, and along each the alignment runs
    on to the next difference.
    """
    reach = {0: _common_run(a, b)}
    for edits in range(most + 1):
        if reach.get(len(a) - len(b), -1) >= len(a):
            return edits
        grown = {}
        for d in range(-edits - 1, edits + 2):       # d: place in a less place in b
            i = max(reach.get(d, -2) + 1, reach.get(d - 1, -2) + 1, reach.get(d + 1, -1))
            i = min(i, len(a), len(b) + d)
            if i >= max(0, d):
                grown[d] = i + _common_run(a[i:], b[i - d:])
        reach = grown
    return None


def _spanning_pairs(count: int, like: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs that join all of ``count`` texts that are alike, directly or through others.

    ``like`` tells which of several texts are like one. Texts that are joined already don't meet again.
    Each is paired with the first text of its class, so that units with the same texts give the same pairs.
    """
    pairs, reached, rest = [], [], np.arange(count)
    while len(rest):
        if reached:
            i = reached.pop()
        else:
            i = first = int(rest[0])
            rest = rest[1:]
        alike = like(i, rest)
        found = rest[alike].tolist()
        pairs += [(first, j) for j in found]
        reached += found
        rest = rest[~alike]
    return pairs


def _by_unit(table: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
    """The rows in order of their unit and text, and where each unit begins and ends."""
    unit = table["unit"].to_numpy()
    order = np.lexsort((table["first"].to_numpy(), unit))
    cuts = np.flatnonzero(np.diff(unit[order])) + 1
    return table.take(pa.array(order)), list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(unit)]))


def _pair_table(doc: np.ndarray, pairs: list[tuple[int, int]]) -> pa.Table:
    at = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": doc[at[:, 0]], "b": doc[at[:, 1]]})


def _near_outlines(similarity: float):
    """Joins the texts of each unit that may be similar, by their sizes and outlines.

    Sets of too different size can't be similar enough.  Outlines of similar texts hardly ever differ
    in more bits than five standard deviations above the mean.
    """
    differ = (1 - similarity) / 2

    def join(table: pa.Table) -> pa.Table:
        table, units = _by_unit(table)
        sizes = table["size"].to_numpy()
        outlines = table["outline"].combine_chunks().flatten().to_numpy().reshape(len(sizes), -1)
        pairs = []
        for first, end in units:
            size, outline = sizes[first:end], outlines[first:end]

            def like(i: int, rest: np.ndarray) -> np.ndarray:
                n = size[rest]
                filled = np.minimum(OUTLINE_BITS, (n + size[i]) / (1 + similarity))
                most = filled * differ + 5 * np.sqrt(filled * differ * (1 - differ)) + 1
                bits = np.bitwise_count((outline[rest] ^ outline[i]).view(np.uint64)).sum(axis=1)
                return (np.minimum(n, size[i]) >= similarity * np.maximum(n, size[i])) & (bits <= most)

            pairs += [(first + i, first + j) for i, j in _spanning_pairs(end - first, like)]
        return _pair_table(table["first"].to_numpy(), pairs)
    return join


def _similar_texts(similarity: float):
    """Joins the texts of each unit that are similar, by all their shingles and an alignment."""
    def join(table: pa.Table) -> pa.Table:
        table, units = _by_unit(table)
        words = split_words(table["text"])
        word_at = np.concatenate([[0], np.cumsum(words.per_row)])
        row, value = _shingles(words)
        names, name = np.unique(value, return_inverse=True)
        row, name = np.divmod(np.unique(row * max(1, len(names)) + name), max(1, len(names)))
        at = np.searchsorted(row, np.arange(table.num_rows + 1))
        marked = np.zeros(len(names), dtype=bool)
        pairs = []
        for first, end in units:
            start, size = at[first:end + 1] - at[first], np.diff(at[first:end + 1])
            held = name[at[first]:at[end]]

            def like(i: int, rest: np.ndarray) -> np.ndarray:
                own = held[start[i]:start[i + 1]]
                marked[own] = True
                common = np.concatenate([[0], np.cumsum(marked[held])])
                marked[own] = False
                both = common[start[rest + 1]] - common[start[rest]]
                alike = both / np.maximum(1, size[rest] + size[i] - both) >= similarity
                x = words.hash[word_at[first + i]:word_at[first + i + 1]]
                for k in np.flatnonzero(alike):
                    y = words.hash[word_at[first + rest[k]]:word_at[first + rest[k] + 1]]
                    alike[k] = banded_edits(x, y, int((1 - similarity) * max(len(x), len(y)))) is not None
                return alike

            pairs += [(first + i, first + j) for i, j in _spanning_pairs(end - first, like)]
        return _pair_table(table["first"].to_numpy(), pairs)
    return join


def connected_classes(links: DataFrame) -> DataFrame:
    """(node, class) for every node of the links ``a``-``b``; a class is named by its least node.

    Each step takes over the least class among neighbours and then that class's own class, so the
    number of steps follows the logarithm of the longest chain.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    classes = written(edges.groupBy("a").agg(F.min("b").alias("least"))
                      .select(F.col("a").alias("node"), F.least("a", "least").alias("class")), "classes")
    while True:
        heard = (edges.join(classes.select(F.col("node").alias("b"), "class"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("class").alias("heard")))
        lower = classes.join(heard, "node").select("node", F.least("class", "heard").alias("next"),
                                                   F.col("class").alias("old"))
        jump = classes.select(F.col("node").alias("next"), F.col("class").alias("beyond"))
        step = written(lower.join(jump, "next", "left").select(
            "node", F.least("next", "beyond").alias("class"), "old"), "classes")
        changed = step.where("class <> old").limit(1).count()
        classes = step.select("node", "class")
        if not changed:
            return classes


def _in_units(rows: DataFrame, group: str) -> DataFrame:
    """Rows (``group``, first, blocks) with the ``unit`` of work, once for each that they take part in.

    Any two texts of a group share a unit, and a unit holds two of the group's ``blocks`` at most.
    """
    own = F.pmod(F.xxhash64("first"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: (x != F.col("own")) | (F.col("blocks") == 1))
    return (rows.withColumn("own", own).withColumn("other", F.explode(others))
            .withColumn("unit", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
            .drop("own", "other", "blocks", group))


def _joined(units: DataFrame, load: int, most: int, join: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """The pairs that ``join`` finds; tasks take several small units at once, up to a load of about ``most``."""
    shards = max(1, math.ceil(load / most))
    dealt = units.withColumn("shard", F.pmod("unit", F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(join, "a long, b long")


def _verified_links(contents: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``-``b`` that connect each class of similar texts (first, s, size, outline).

    Whatever two texts share a sketch and may be similar by their outlines are in one neighbourhood, and
    all texts of a neighbourhood are compared, so no link is lost.  No more pairs are returned than
    there are texts in a unit of work, however many are alike.
    """
    def load(groups: DataFrame, size: str) -> int:
        return groups.agg(F.sum(F.col(size) * F.greatest(F.lit(1), F.col("blocks") - 1)).alias("n")).first()["n"] or 0

    keyed = contents.select("first", F.explode("s").alias("key"))
    groups = written(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
                     .withColumn("blocks", F.ceil(F.col("n") / _BLOCK_OUTLINES)), "sketch-groups")
    common = keyed.join(groups.select("key", "blocks"), "key").join(contents.select("first", "size", "outline"), "first")
    near = _joined(_in_units(common, "key"), load(groups, "n"), 10 * _BLOCK_OUTLINES, _near_outlines(similarity))

    members = written(connected_classes(near).join(contents.groupBy(F.col("first").alias("node")).agg(
        F.sum("size").alias("size")), "node"), "neighbourhoods")
    around = written(members.groupBy("class").agg(F.sum("size").alias("size"))
                     .withColumn("blocks", F.ceil(F.col("size") / _BLOCK_SHINGLES)), "neighbourhood-sizes")
    placed = members.select(F.col("node").alias("first"), "class").join(around.select("class", "blocks"), "class")
    held = _in_units(placed, "class").join(texts.select(F.col("doc").alias("first"), "text"), "first")
    return _joined(held, load(around, "size"), 2 * _BLOCK_SHINGLES, _similar_texts(similarity))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: near-duplicates share the least id among them.

    Two texts are near-duplicates if the share of common five-word shingles is ``similarity`` or
    more and a word alignment confirms it; classes join them through others as well.  Texts of the
    same words are always one class, and so are all null and empty ones.  Rows that share an id
    count as one document.  Rows without an id are returned with a null class.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    named = texts.where("doc is not null")
    sketches = written(named.mapInArrow(
        _sketch_batches, "doc long, c1 long, c2 long, sketches array<long>, size long, outline array<long>"), "sketches")

    # Copies are settled here: from now on one text stands for all with the same words.
    contents = written(sketches.groupBy("c1", "c2").agg(
        F.min("doc").alias("first"), F.min_by(F.struct("sketches", "size", "outline"), "doc").alias("of")), "contents")
    links = _verified_links(contents.select("first", F.col("of.sketches").alias("s"), "of.size", "of.outline"), named, similarity)

    members = sketches.select("doc", "c1", "c2").join(contents.select("c1", "c2", "first"), ["c1", "c2"])
    members = members.join(connected_classes(links), F.col("first") == F.col("node"), "left")
    members = members.select("doc", F.coalesce("class", "first").alias("class"))
    unnamed = texts.where("doc is null").select("doc", F.lit(None).cast("long").alias("class"))
    return members.union(unnamed).toDF("doc_id", "class_id")


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each near-duplicate class: its least id.

    Of rows that share an id one stays; rows without an id all stay.
    """
    classes = near_duplicate_classes(docs, id_col=id_col, text_col=text_col)
    others = classes.where("doc_id <> class_id").select(F.col("doc_id").alias(id_col)).distinct()
    named = docs.where(F.col(id_col).isNotNull())
    return (named.join(others, id_col, "left_anti").dropDuplicates([id_col]).select(*docs.columns)
            .union(docs.where(F.col(id_col).isNull())))
