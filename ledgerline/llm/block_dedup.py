"""Removal of passages that an earlier document already holds word for word.

Fixed-block anchors find them: every document is cut into blocks of ``window // 2`` words that do
not overlap, and every rolling window of that length, of every document, is looked up among the
blocks.  A repeat of ``window`` words or more holds at least one whole block of its other copy, so
none is missed.  Hits are then extended: the full windows around them are compared, and adjoining
ones add up to maximal exact repeats.

Documents are worked on in shards.  Between shards go only hashes, each once a shard.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm import shards
from ledgerline.llm.words import Words, covered, split_words, whole_windows, window_hashes

_FINGERPRINT_BITS = 31
_NO_ID = np.iinfo(np.int64).max   # rows without an id come after all others

RESULT_SCHEMA = ("doc_id long, n_words long, n_removed long, kept_text string, "
                 "removed array<struct<start:int,end:int>>")


def _doc_order(table: pa.Table) -> np.ndarray:
    return table["doc"].combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The leading bits that the block lookup compares: the bucket's and a fingerprint's."""
    return hashes >> np.uint64(64 - bits - _FINGERPRINT_BITS)


def _blocks_and_probes(words: Words, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the rolling window at each word, whether it is whole, whether it is a block."""
    hashes = window_hashes(words.hash, block)
    whole = whole_windows(words.row, block)
    first = np.concatenate([[0], np.cumsum(words.per_row)])
    place = np.arange(len(hashes)) - first[words.row[:len(hashes)]]
    return hashes, whole, whole & (place % block == 0)


def _send_probes(table: pa.Table, block: int, bits: int) -> pa.Table:
    words = split_words(table["text"])
    hashes, whole, is_block = _blocks_and_probes(words, block)
    probes, blocks = np.unique(hashes[whole]), np.unique(hashes[is_block])
    marks = shards.one_of(probes, blocks)
    rows = []
    for bucket, a, b in shards.bucket_slices(probes, bits):
        inner = (probes[a:b] << np.uint64(bits)) >> np.uint64(64 - _FINGERPRINT_BITS)
        sent = (inner.astype(np.uint32) << np.uint32(1)) | marks[a:b].astype(np.uint32)
        rows.append((bucket, shards.pack(np.sort(sent))))
    return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()),
                     "shard": pa.array([table["shard"][0].as_py()] * len(rows), pa.int32()),
                     "sent": pa.array([r[1] for r in rows], pa.binary())})


def _match_blocks(table: pa.Table, bits: int) -> pa.Table:
    """Of one bucket: to each shard, the windows that are a block here or in another shard."""
    lists = [shards.unpack(x.as_py(), np.uint32) for x in table["sent"]]
    sent = np.concatenate(lists)
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    order = np.argsort(sent, kind="stable")
    value, is_block = sent[order] >> np.uint32(1), (sent[order] & np.uint32(1)).astype(bool)
    opens = np.flatnonzero(np.diff(value, prepend=value[:1] ^ np.uint32(1)))
    size = np.diff(opens, append=len(value))
    hit = np.repeat((size > 1) & np.logical_or.reduceat(is_block, opens), size)
    top = np.uint64(table["bucket"][0].as_py()) << np.uint64(_FINGERPRINT_BITS)
    found, owner = value[hit].astype(np.uint64) | top, owner[order][hit]
    by_shard = np.argsort(owner, kind="stable")
    found, cuts = found[by_shard], np.searchsorted(owner[by_shard], np.arange(len(lists) + 1))
    return pa.table({"shard": table["shard"].combine_chunks(),
                     "found": pa.array([shards.pack(np.unique(found[a:b])) for a, b in zip(cuts, cuts[1:])],
                                       pa.binary())})


def _received(table: pa.Table) -> np.ndarray:
    lists = [shards.unpack(x.as_py(), np.uint64) for x in table["found"]]
    return np.sort(np.concatenate(lists)) if lists else np.zeros(0, dtype=np.uint64)


def _send_windows(table: pa.Table, hits: pa.Table, window: int, block: int, bits: int) -> pa.Table:
    """The full windows around each hit, each with the first document of the shard that holds it."""
    words = split_words(table["text"])
    hashes, whole, _ = _blocks_and_probes(words, block)
    hit = whole & shards.one_of(_short(hashes, bits), _received(hits))
    full = window_hashes(words.hash, window)
    before = np.concatenate([[0], np.cumsum(hit)])
    reach = np.arange(len(full))
    near = before[reach + window - block + 1] > before[reach]
    at = np.flatnonzero(near & whole_windows(words.row, window))
    doc = _doc_order(table)[words.row[at]]
    order = np.lexsort((doc, full[at]))
    value, doc = full[at][order], doc[order]
    first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else []
    value, doc = value[first], doc[first]
    slices = shards.bucket_slices(value, bits)
    return pa.table({"bucket": pa.array([s[0] for s in slices], pa.int32()),
                     "shard": pa.array([table["shard"][0].as_py()] * len(slices), pa.int32()),
                     "sent": pa.array([shards.pack(value[a:b]) for _, a, b in slices], pa.binary()),
                     "first": pa.array([shards.pack(doc[a:b]) for _, a, b in slices], pa.binary())})


def _later_windows(table: pa.Table) -> pa.Table:
    """Of one bucket: to each shard, the windows that a document of another shard holds earlier."""
    lists = [shards.unpack(x.as_py(), np.uint64) for x in table["sent"]]
    value = np.concatenate(lists)
    doc = np.concatenate([shards.unpack(x.as_py(), np.int64) for x in table["first"]])
    order = np.argsort(value, kind="stable")
    opens = np.flatnonzero(np.concatenate([[True], np.diff(value[order]) != 0]))
    earliest = np.empty(len(value), dtype=np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(doc[order], opens), np.diff(opens, append=len(value)))
    later = doc > earliest
    cuts = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
    return pa.table({"shard": table["shard"].combine_chunks(),
                     "found": pa.array([shards.pack(value[a:b][later[a:b]]) for a, b in zip(cuts, cuts[1:])],
                                       pa.binary())})


def _repeated_here(value: np.ndarray, doc: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Windows that start earlier in the same shard: in a smaller document or further up in the row."""
    order = np.lexsort((row, doc, value))
    v, d, r = value[order], doc[order], row[order]
    opens = np.flatnonzero(np.concatenate([[True], v[1:] != v[:-1]])) if len(v) else np.zeros(0, int)
    smallest = np.repeat(d[opens], np.diff(opens, append=len(v)))
    again = np.zeros(len(v), dtype=bool)
    again[1:] = (v[1:] == v[:-1]) & (r[1:] == r[:-1])
    out = np.zeros(len(v), dtype=bool)
    out[order] = again | (d > smallest)
    return out


def _spans(mask: np.ndarray, row: np.ndarray, first: np.ndarray, rows: int) -> pa.Array:
    """Runs of removed words per row, as word positions with an exclusive end."""
    edge = np.concatenate([[True], row[1:] != row[:-1]]) if len(row) else np.zeros(0, bool)
    before = np.concatenate([[False], mask[:-1]]) & ~edge if len(mask) else mask
    after = np.concatenate([mask[1:] & ~edge[1:], [False]]) if len(mask) else mask
    a, b = np.flatnonzero(mask & ~before), np.flatnonzero(mask & ~after)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row[a], minlength=rows))])
    structs = pa.StructArray.from_arrays([pa.array((a - first[row[a]]).astype(np.int32)),
                                          pa.array((b + 1 - first[row[b]]).astype(np.int32))], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), structs)


def _remove(table: pa.Table, later: pa.Table, window: int) -> pa.Table:
    words = split_words(table["text"])
    full = window_hashes(words.hash, window)
    at = np.flatnonzero(whole_windows(words.row, window))
    repeated = shards.one_of(full[at], _received(later)) \
        | _repeated_here(full[at], _doc_order(table)[words.row[at]], words.row[at])
    gone = covered(at[repeated], window, len(words.row))
    first = np.concatenate([[0], np.cumsum(words.per_row)])
    removed = np.bincount(words.row[gone], minlength=table.num_rows)
    kept = []
    for i, text in enumerate(table["text"]):
        pieces = (text.as_py() or "").encode().split()
        if removed[i]:
            pieces = compress(pieces, ~gone[first[i]:first[i + 1]])
        kept.append(b" ".join(pieces))
    return pa.table({"doc_id": table["doc"], "n_words": words.per_row, "n_removed": removed.astype(np.int64),
                     "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                     "removed": _spans(gone, words.row, first, table.num_rows)})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20) -> DataFrame:
    """Every document without the words that repeat ``window`` or more words of an earlier place.

    Words are runs of anything but ASCII white space, compared unchanged.  A place is earlier if
    its document has a smaller id, or lies further up in the same document.  Windows are judged on
    the input, not on what is left.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_text`` (kept words joined by one blank) and ``removed`` (word spans, end
    exclusive).  A null text has no words; rows without an id come after all others, and neither
    they nor rows that share an id are earlier than each other.  Other columns are not read.

    Passages are compared by 64-bit hashes of their words.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    block, total = window // 2, shards.text_bytes(docs, text_col)
    bits = shards.bucket_bits(total)
    dealt = shards.with_shard(docs, id_col, text_col, total)

    probes = dealt.groupBy("shard").applyInArrow(
        lambda t: _send_probes(t, block, bits), "bucket int, shard int, sent binary")
    hits = probes.groupBy("bucket").applyInArrow(
        lambda t: _match_blocks(t, bits), "shard int, found binary")
    # Repeats within one shard need no message: they are found when its windows are compared.
    windows = dealt.groupBy("shard").cogroup(hits.groupBy("shard")).applyInArrow(
        lambda t, h: _send_windows(t, h, window, block, bits),
        "bucket int, shard int, sent binary, first binary")
    later = windows.groupBy("bucket").applyInArrow(_later_windows, "shard int, found binary")
    return dealt.groupBy("shard").cogroup(later.groupBy("shard")).applyInArrow(
        lambda t, x: _remove(t, x, window), RESULT_SCHEMA)
