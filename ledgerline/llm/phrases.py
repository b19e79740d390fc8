"""Phrases whose words stand together more often than their frequencies explain, for each language.

Counting follows SON.  The corpus is dealt into a few equal parts.  A phrase that occurs often enough in
the whole corpus must reach its share of that in one part at least, so each part is mined in full at the
lowered support, the phrases frequent in any part are united, and these candidates are counted over all
parts.  Phrases are dealt to tasks by hash; all counts of a phrase meet in one task, which mines its
phrases part by part and then adds up the candidates, so the texts aren't counted a second time.

Text is compared in lower case (A-Z only).  Phrases don't cross the marks ``.,;:!?`` or line breaks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shards import bucket_bits, one_of, pack, text_bytes, unpack
from ledgerline.llm.storage import written
from ledgerline.llm.words import Words, mix, split_words, whole_windows, window_hashes

PARTS = 4
SHARD_BYTES = 4 << 20    # text that one task holds at a time
BUCKET_BYTES = 4 << 20   # text whose phrases one task counts
NO_LANGUAGE = "und"
SCALE = 1_000_000

# Lower case, and every byte that ends a piece as a line feed.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[[ord(c) for c in ".,;:!?\v\f\r"]] = ord("\n")

_LENGTH_BITS = np.uint64(7)   # the last bits of a key: the number of words; 0 marks a language's total
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class _Phrases:
    """All phrases of a batch by length; entry i of a length starts at word i."""

    words: Words
    key: list[np.ndarray]      # uint64, different in each language
    bucket: list[np.ndarray]   # from a second hash, so both together tell phrases apart
    whole: list[np.ndarray]    # whether the phrase stays inside a piece

    @classmethod
    def of(cls, texts: pa.Array, tongue: np.ndarray, longest: int, bits: int) -> _Phrases:
        texts = texts.cast(pa.large_string()).fill_null("")
        n = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
        raw = texts.buffers()[2]
        data = _FOLD[np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]]] if raw else np.zeros(0, np.uint8)
        words = split_words(pa.Array.from_buffers(pa.large_string(), n, [
            None, pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(data.tobytes())]))
        piece = np.cumsum(data == ord("\n"))[words.start] + words.row if len(words.row) else words.row
        own = tongue[words.row]
        out = cls(words, [], [], [])
        for size in range(1, longest + 1):
            first, second = window_hashes(words.hash, size), window_hashes(mix(words.hash ^ _OTHER), size)
            salt = own[:len(first)]
            out.key.append(mix(first ^ salt) & ~_LENGTH_BITS | np.uint64(size))
            out.bucket.append((mix(second ^ salt) >> np.uint64(64 - bits)).astype(np.int32) if bits else
                              np.zeros(len(first), np.int32))
            out.whole.append(whole_windows(piece, size))
        return out


def _small(counts: np.ndarray) -> bytes:
    """Counts as byte planes: most are 1, so the shuffle compresses them to almost nothing."""
    return counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _large(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _count_shard(longest: int, bits: int) -> Callable[[pa.Table], pa.Table]:
    """Lists of a shard's phrases with their counts, one list for each bucket."""
    def count(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        tongue = table["tongue"].to_numpy().astype(np.int64).view(np.uint64)
        found = _Phrases.of(table["text"].combine_chunks(), tongue, longest, bits)
        key = np.concatenate([k[w] for k, w in zip(found.key, found.whole)])
        bucket = np.concatenate([b[w] for b, w in zip(found.bucket, found.whole)])
        order = np.argsort(key)
        key, bucket = key[order], bucket[order]
        opens = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (bucket[1:] != bucket[:-1])])
                               ) if len(key) else np.zeros(0, np.int64)
        counts = np.diff(opens, append=len(key))
        # A language's words in this shard travel as one more entry.
        langs, of_row = np.unique(tongue & ~_LENGTH_BITS, return_inverse=True)
        key = np.concatenate([langs, key[opens]])
        bucket = np.concatenate([np.full(len(langs), shard % (1 << bits)), bucket[opens]])
        counts = np.concatenate([np.bincount(of_row, weights=found.words.per_row).astype(np.int64), counts])
        order = np.lexsort((key, bucket))
        key, bucket, counts = key[order], bucket[order], counts[order]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(key)]])
        spans = list(zip(cuts[:-1], cuts[1:]))
        return pa.table({"bucket": pa.array(bucket[cuts[:-1]].astype(np.int32)),
                         "shard": pa.array(np.full(len(spans), shard, np.int32)),
                         "keys": pa.array([pack(key[a:b]) for a, b in spans], pa.binary()),
                         "counts": pa.array([_small(counts[a:b]) for a, b in spans], pa.binary())})
    return count


def _mine_bucket(minimum: int) -> Callable[[pa.Table], pa.Table]:
    """The bucket's phrases that occur ``minimum`` times or more, each with a shard that holds it."""
    support = math.ceil(minimum / PARTS)

    def mine(table: pa.Table) -> pa.Table:
        keys = [unpack(k, np.uint64) for k in table["keys"].to_pylist()]
        shard = np.repeat(table["shard"].to_numpy(), [len(k) for k in keys])
        counts = np.concatenate([_large(c) for c in table["counts"].to_pylist()])
        key = np.concatenate(keys)
        order = np.argsort(key)
        key, shard, counts = key[order], shard[order], counts[order]
        opens = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        entry = np.repeat(np.arange(len(opens)), np.diff(opens, append=len(key)))
        by_part = [np.bincount(entry, weights=np.where(shard % PARTS == p, counts, 0)).astype(np.int64) for p in range(PARTS)]
        candidate = np.logical_or.reduce([c >= support for c in by_part])
        total = sum(by_part)
        size = key[opens] & _LENGTH_BITS
        keep = candidate & (total >= minimum) | (size == 0)
        return pa.table({"bucket": pa.array(np.full(keep.sum(), table["bucket"][0].as_py(), np.int32)),
                         "key": pa.array(key[opens][keep].view(np.int64)), "size": pa.array(size[keep].astype(np.int32)),
                         "n": pa.array(total[keep]), "shard": pa.array(np.minimum.reduceat(shard, opens)[keep])})
    return mine


_SPELT = pa.schema([("lang", pa.string()), ("tongue", pa.int64()), ("phrase", pa.string()), ("size", pa.int32()),
                    ("bucket", pa.int32()), ("key", pa.int64()),
                    ("parts", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("bucket", pa.int32()),
                                                  ("key", pa.int64())])))])


def _spell(longest: int, bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The words of the phrases asked for, and the keys of the shorter phrases inside them."""
    def spell(asked: pa.Table, docs: pa.Table) -> pa.Table:
        if not asked.num_rows or not docs.num_rows:
            return _SPELT.empty_table()
        asked = asked.sort_by("key")
        wanted = asked["key"].to_numpy()
        tongue = docs["tongue"].to_numpy().astype(np.int64)
        found = _Phrases.of(docs["text"].combine_chunks(), tongue.view(np.uint64), longest, bits)
        words, out = found.words, []
        keys = [k.view(np.int64) for k in found.key]
        for size in range(2, longest + 1):
            key, bucket = keys[size - 1], found.bucket[size - 1]
            at = np.flatnonzero(found.whole[size - 1])
            at = at[one_of(key[at], wanted)]
            # A phrase of another bucket may have the same key.
            at = at[asked["bucket"].to_numpy()[np.searchsorted(wanted, key[at])] == bucket[at]]
            at = at[np.unique(key[at], return_index=True)[1]]
            parts = [(s, n) for n in range(1, size) for s in range(size - n + 1) if n > 1 or s in (0, size - 1)]
            inner = pa.StructArray.from_arrays(
                [pa.array(np.tile(np.array([p[i] for p in parts], np.int32), len(at))) for i in (0, 1)]
                + [pa.array(np.stack([table[n - 1][at + s] for s, n in parts], axis=1).ravel()) for table in (found.bucket, keys)],
                ["start", "length", "bucket", "key"])
            row = words.row[at]
            spelt = [b" ".join(words.data[a:b].tobytes() for a, b in zip(starts, ends)).decode() for starts, ends in
                     zip(*(np.stack([x[at + i] for i in range(size)], axis=1).tolist() for x in (words.start, words.end)))]
            out.append(pa.Table.from_arrays(
                [docs["lang"].take(pa.array(row)).combine_chunks(), pa.array(tongue[row]), pa.array(spelt, pa.string()),
                 pa.array(np.full(len(at), size, np.int32)), pa.array(bucket[at]), pa.array(key[at]),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * len(parts)), inner)], schema=_SPELT))
        return pa.concat_tables(out)
    return spell


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(a * a / (left * right)) in millionths, in whole numbers of up to 38 digits."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(SCALE).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, minimum: int = 10, longest: int = 3, covered_percent: int = 50,
                 id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Phrases of 2 to ``longest`` (7 at most) words that occur ``minimum`` times or more in a language.

    Returns ``lang``, ``phrase``, its occurrences ``a``, ``score`` and the counts ``l`` and ``r`` behind it, and
    the language's ``n`` words.  A phrase is cut where that scores lowest, on ties as early as possible:
    ``score`` is a * a / (l * r) in millionths, rounded down, for the occurrences of both sides.  A phrase
    is left out if ``covered_percent`` of its occurrences or more stand inside one longer phrase that is
    frequent too.  Rows without a text count as empty, those without a language as ``und``.  Every row
    counts, also if it repeats another or its id; an empty table gives no rows.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE))
    size = text_bytes(docs, text_col)
    shards, bits = max(1, math.ceil(size / SHARD_BYTES)), bucket_bits(size, BUCKET_BYTES)
    dealt = docs.select(F.pmod(F.xxhash64(id_col, F.when(F.col(id_col).isNull(), F.col(text_col))), F.lit(shards))
                        .cast("int").alias("shard"), F.xxhash64(lang).alias("tongue"), lang.alias("lang"),
                        F.col(text_col).alias("text")).where("text <> ''")
    spread = dealt.repartition(shards, "shard")
    lists = spread.groupBy("shard").applyInArrow(_count_shard(longest, bits), "bucket int, shard int, keys binary, counts binary")
    frequent = written(lists.repartition(1 << bits, "bucket").groupBy("bucket").applyInArrow(
        _mine_bucket(minimum), "bucket int, key long, size int, n long, shard int"), "frequent-phrases")

    asked = frequent.where("size > 1").select("shard", "bucket", "key").repartition(shards, "shard")
    spelt = written(asked.groupBy("shard").cogroup(spread.groupBy("shard")).applyInArrow(
        _spell(longest, bits), "lang string, tongue long, phrase string, size int, bucket int, key long, "
        "parts array<struct<start:int,length:int,bucket:int,key:long>>"), "phrases")

    counts = frequent.where("size > 0").select("bucket", "key", "n")
    parts = spelt.select("size", F.struct("bucket", "key").alias("whole"), F.inline("parts")).join(
        counts.withColumnRenamed("n", "f"), ["bucket", "key"])
    sides = parts.groupBy("whole").agg(*(
        F.max(F.when((F.col("start") == start) & (F.col("length") == length), F.col("f"))).alias(f"{side}{k}")
        for k in range(1, longest) for side, start, length in (("l", F.lit(0), F.lit(k)), ("r", F.lit(k), F.col("size") - k))))
    counted = spelt.drop("parts").join(counts.withColumnRenamed("n", "a"), ["bucket", "key"])
    scored = counted.join(sides, F.struct("bucket", "key") == F.col("whole")).withColumn("cut", F.array_min(F.array(*(
        F.when(F.col("size") > k, F.struct(_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"),
                                           F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))) for k in range(1, longest)))))
    inside = (parts.where("length > 1").join(counted.select(F.struct("bucket", "key").alias("whole"), "a"), "whole")
              .where(F.col("a") * 100 >= F.col("f") * covered_percent).select("bucket", "key").distinct())
    totals = frequent.where("size = 0").groupBy("key").agg(F.sum("n").alias("n")).withColumnRenamed("key", "total")
    return (scored.join(inside, ["bucket", "key"], "left_anti")
            .join(totals, F.col("tongue").bitwiseAND(F.lit(~7)) == F.col("total"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def top_phrases(phrases: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, occurrences and text, with their ``rank``.

    Each language is ranked in many shares first, so no task sees more than the best of each share.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = phrases.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(
        F.col("place") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", *(c for c in phrases.columns if c != "lang"))
