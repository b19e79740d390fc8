"""Whole documents dealt into shards of bounded size, and compact number lists between them.

Operators that compare passages across a corpus work on a shard of documents at a time.  A shard
sends each number (a window's hash) once, however many of its documents hold it, so a passage that
a third of all documents share costs one entry a shard, not one a document.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 8 << 20


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text_col).cast("long")).alias("n")).first()["n"] or 0


def with_shard(docs: DataFrame, id_col: str, text_col: str, total_bytes: int) -> DataFrame:
    """(shard, doc, text): rows with one id share a shard; a null id is dealt by its text."""
    count = max(1, math.ceil(total_bytes / SHARD_BYTES))
    dealt = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    return docs.select(F.pmod(dealt, F.lit(count)).cast("int").alias("shard"),
                       F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))


def pack(ascending: np.ndarray) -> bytes:
    """Sorted numbers as their differences, byte planes apart: the shuffle compresses that well."""
    steps = np.diff(ascending, prepend=ascending.dtype.type(0))
    return steps.view(np.uint8).reshape(len(steps), steps.itemsize).T.tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, dtype=np.uint8).reshape(size, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)


def bucket_bits(total_bytes: int, bytes_per_bucket: int = 12 << 20) -> int:
    """Leading hash bits that name a bucket, so that a bucket's size does not grow with the data."""
    return max(0, math.ceil(math.log2(max(1, total_bytes / bytes_per_bucket))))


def bucket_slices(ascending: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(bucket, from, to) of the runs of sorted 64-bit hashes that share their first ``bits`` bits."""
    if not len(ascending):
        return []
    if not bits:
        return [(0, 0, len(ascending))]
    top = (ascending >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(top)) + 1
    return [(int(top[a]), int(a), int(b)) for a, b in zip([0, *cuts], [*cuts, len(top)])]


def one_of(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array."""
    if not len(ascending):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return ascending[at] == values
