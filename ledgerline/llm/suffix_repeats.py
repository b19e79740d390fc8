"""Long passages that occur more than once, by a sparse suffix array.

Of all suffixes of all texts only those are kept that begin at a minimiser: the smallest hash of 16
words within reach.  A copied passage has its minimisers at the same words as the original, so the
choice needs no common start.  The kept suffixes are sorted, which brings equal passages together;
each is compared with its neighbours, and matches are extended to both sides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shards import text_bytes
from ledgerline.llm.storage import written
from ledgerline.llm.words import mix, row_slices, split_words, whole_windows, window_hashes

ANCHOR_WORDS = 16
_PARTITION_BYTES = 16 << 20     # of text; its suffixes take about 1.6 times as much

_COLUMNS = "anchor long, after binary, before binary, doc long, place int"
_FOUND = "doc long, start int, end int, first long"


def _sliding(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values."""
    pick, reach = (np.minimum if least else np.maximum), 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:]) if len(values) > reach else values[:0]
        reach *= 2
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest and len(values) > rest else values if not rest else values[:0]


def _minimisers(hashes: np.ndarray, row: np.ndarray, least_words: int) -> np.ndarray:
    """Places whose 16 words hash lowest in some window of ``least_words`` words of one text."""
    width = least_words - ANCHOR_WORDS + 1
    lowest = _sliding(hashes, width, True)
    if not len(lowest):
        return np.zeros(0, dtype=np.int64)
    lowest = np.where(whole_windows(row, least_words), lowest, 0)     # 0: no window starts here
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(_sliding(padded, width, False) == hashes)


def _context(words: np.ndarray, row: np.ndarray, at: np.ndarray, steps: np.ndarray) -> list[bytes]:
    """Two bytes for each word at the given steps from each place; zero outside its text."""
    index = at[:, None] + steps
    inside = (index >= 0) & (index < len(row))
    index = np.where(inside, index, 0)
    short = (words[index] >> np.uint64(48)).astype(">u2") | np.uint16(1)
    short = np.where(inside & (row[index] == row[at][:, None]), short, 0).astype(">u2")
    return [x.tobytes() for x in short]


def _suffixes(least_words: int):
    reach = least_words - ANCHOR_WORDS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, n in row_slices(batch["text"], 1 << 20):
                words = split_words(batch["text"].slice(a, n))
                hashes = mix(window_hashes(words.hash, ANCHOR_WORDS)) | np.uint64(1)
                at = _minimisers(hashes, words.row, least_words)
                first = np.concatenate([[0], np.cumsum(words.per_row)])
                spread = mix(words.hash)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[at].view(np.int64)),
                     pa.array(_context(spread, words.row, at, np.arange(reach) + ANCHOR_WORDS), pa.binary()),
                     pa.array(_context(spread, words.row, at, -1 - np.arange(reach)), pa.binary()),
                     batch["doc"].slice(a, n).take(pa.array(words.row[at])),
                     pa.array((at - first[words.row[at]]).astype(np.int32))],
                    ["anchor", "after", "before", "doc", "place"])
    return cut


def _agree(context: np.ndarray) -> np.ndarray:
    """How many leading words each row shares with the next; the zero outside a text matches none."""
    differ = (context[1:] != context[:-1]) | (context[1:] == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), context.shape[1])


def _neighbours(table: pa.Table, least_words: int) -> tuple[pa.Table, np.ndarray]:
    """Matches between neighbours of the sorted suffixes, and that order."""
    reach = least_words - ANCHOR_WORDS
    anchor, doc, place = (table[c].to_numpy() for c in ("anchor", "doc", "place"))
    after, before = (np.frombuffer(b"".join(table[c].to_pylist()), ">u2").reshape(-1, reach).astype(np.uint16)
                     for c in ("after", "before"))
    # Every match of a suffix holds its anchor, so all of them together are one stretch.
    start, end, first, orders = place.copy(), np.zeros_like(place), doc.copy(), []
    for major, minor in ((after, before), (before, after)):     # longest match to the right, then to the left
        keys = [place, doc, *minor.T[::-1], *major.T[::-1], anchor]
        order = np.lexsort(keys)
        orders.append(order)
        right, left = _agree(after[order]), _agree(before[order])
        same = (anchor[order][1:] == anchor[order][:-1]) & (left + ANCHOR_WORDS + right >= least_words) \
            & ((doc[order][1:] != doc[order][:-1]) | (place[order][1:] != place[order][:-1]))
        # Neighbours that match on and on are copies of one passage; the least document has the first.
        run = np.concatenate([[0], np.cumsum(~same)])
        least = np.minimum.reduceat(doc[order], np.flatnonzero(np.diff(run, prepend=-1)))[run]
        for side in (slice(0, -1), slice(1, None)):
            own = order[side][same]
            start[own] = np.minimum(start[own], place[own] - left[same])
            end[own] = np.maximum(end[own], place[own] + ANCHOR_WORDS + right[same])
            first[own] = np.minimum(first[own], least[side][same])
    hit = end > 0
    return pa.table({"doc": doc[hit], "start": start[hit], "end": end[hit], "first": first[hit]}), orders[0]


def repeated_passages(docs: DataFrame, least_words: int = 40, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Stretches of texts that repeat ``least_words`` or more words found elsewhere.

    One row per maximal stretch: ``doc_id``, ``start_word``, ``end_word`` (exclusive) and
    ``first_doc_id``, the least document known to hold one of its passages; where that is the
    document itself, the stretch is the original.  Words are runs of anything but ASCII white
    space.  Repeats within one document count as well.  Rows that share an id count as one document;
    rows without an id, null texts and shorter texts have no repeats.  Other columns are not read.
    """
    if least_words <= ANCHOR_WORDS:
        raise ValueError(f"passages must be longer than {ANCHOR_WORDS} words")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    count = max(1, math.ceil(text_bytes(texts, "text") / _PARTITION_BYTES))
    suffixes = texts.mapInArrow(_suffixes(least_words), _COLUMNS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        found, order = _neighbours(table, least_words)
        edges = table.take(pa.array(np.unique(order[[0, -1]])))
        yield from pa.concat_tables([found, edges], promote_options="default").select(names).to_batches()

    # Sorted by all columns, so suffixes that very many texts share spread over several partitions.
    # The outermost suffixes of each partition are handed on and compared with each other.
    names = ["doc", "start", "end", "first", "anchor", "after", "before", "place"]
    ordered = suffixes.repartitionByRange(count, "anchor", "after", "before", "doc", "place")
    compared = written(ordered.mapInArrow(
        compare, f"{_FOUND}, anchor long, after binary, before binary, place int"), "passages")
    inner = compared.where("anchor is null").select("doc", "start", "end", "first")
    edges = compared.where("anchor is not null").select("anchor", "after", "before", "doc", "place")
    across = edges.coalesce(1).mapInArrow(compare, f"{_FOUND}, anchor long, after binary, before binary, place int")
    found = inner.union(across.where("anchor is null").select("doc", "start", "end", "first"))

    # Overlapping and adjoining matches of a document are one stretch.
    in_text = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    parted = (found.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
              .withColumn("stretch", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0))))
    return (parted.groupBy("doc", "stretch")
            .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("first").alias("first_doc_id"))
            .select(F.col("doc").alias("doc_id"), "start_word", "end_word", "first_doc_id"))
