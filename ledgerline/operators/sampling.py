"""Repeatable splits, samples and cross-validation folds decided by seeded hashes of row ids.

Exact-size selections ("exactly ceil(0.25 n) rows in test") need the m-th smallest hash.
``kth_smallest`` finds it without sorting the table: range buckets from a quantile sketch,
a per-bucket count (a small table), then a sort of the one bucket that holds the m-th row.
Membership is then a plain column predicate ``(hash, id) <= cutoff``, so the split adds no
shuffle to the jobs that use it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.hashing import seeded_hash
from ledgerline.operators.ranking import global_rank, with_range_buckets

_H = "__h"
_BUCKET = "__bucket"
BOUNDARY_ROWS = 200_000


def kth_smallest(df: DataFrame, order: str, tiebreak: str, k: int, n: int) -> tuple | None:
    """The k-th smallest (order, tiebreak) pair (1-based) of ``df``, or None when k < 1.

    Only the bucket holding the k-th pair is sorted; other rows are just counted.
    """
    if k < 1 or n < 1:
        return None
    k = min(k, n)
    buckets = max(1, math.ceil(n / BOUNDARY_ROWS))
    staged = with_range_buckets(df.select(order, tiebreak), order, buckets)
    before = 0
    target = None
    if buckets > 1:
        # At most `buckets` rows reach the driver.
        counts = sorted((r[_BUCKET], r["n"]) for r in
                        staged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("n")).collect())
        for b, cnt in counts:
            if before + cnt >= k:
                target = b
                break
            before += cnt
        staged = staged.where(F.col(_BUCKET) == F.lit(target))
    w = Window.partitionBy(_BUCKET).orderBy(order, tiebreak)
    row = (staged.withColumn("__rn", F.row_number().over(w))
           .where(F.col("__rn") == k - before).select(order, tiebreak).first())
    return (row[0], row[1])


def _at_or_below(order: str, tiebreak: str, cutoff: tuple | None):
    if cutoff is None:
        return F.lit(False)
    h, t = cutoff
    return (F.col(order) < F.lit(h)) | ((F.col(order) == F.lit(h)) & (F.col(tiebreak) <= F.lit(t)))


def exact_holdout(df: DataFrame, id_col: str, test_fraction: float = 0.25, seed: int = 0,
                  salt: str = "holdout", n: int | None = None) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exactly ceil(test_fraction * n) test rows.

    The test rows are those with the smallest seeded hashes of their id, so a row's split
    depends only on its id, the seed and the set of ids.
    """
    if n is None:
        n = df.count()
    m = math.ceil(test_fraction * n - 1e-9)
    hashed = df.withColumn(_H, seeded_hash(id_col, salt, seed))
    cutoff = kth_smallest(hashed, _H, id_col, m, n)
    return hashed.withColumn(
        "split", F.when(_at_or_below(_H, id_col, cutoff), F.lit("test")).otherwise(F.lit("train"))
    ).drop(_H)


def exact_sample(df: DataFrame, id_col: str, fraction: float, seed: int = 0,
                 salt: str = "sample", n: int | None = None) -> DataFrame:
    """Exactly round(fraction * n) rows (half to even), chosen by a seeded hash of the id.

    A different salt from ``exact_holdout`` makes membership independent of the split.
    """
    if n is None:
        n = df.count()
    m = int(round(fraction * n))
    hashed = df.withColumn(_H, seeded_hash(id_col, salt, seed))
    cutoff = kth_smallest(hashed, _H, id_col, m, n)
    return hashed.where(_at_or_below(_H, id_col, cutoff)).drop(_H)


def hash_fraction(df: DataFrame, id_col: str, fraction: float, seed: int = 0,
                  salt: str = "fraction") -> DataFrame:
    """About ``fraction`` of rows, by a seeded hash threshold (no count, no sort)."""
    from ledgerline.functions.hashing import unit_hash
    return df.where(unit_hash(id_col, salt, seed) < F.lit(fraction))


def stratified_folds(df: DataFrame, id_col: str, label: str, k: int = 3, seed: int = 0,
                     salt: str = "folds", n: int | None = None) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each label value, rows ranked by a seeded hash of the
    id are dealt to folds in turn, so per label the fold sizes differ by at most one.

    The rank is a distributed global rank (range buckets plus offsets), never a
    single-task window over the label.
    """
    hashed = df.withColumn(_H, seeded_hash(id_col, salt, seed))
    ranked = global_rank(hashed, _H, tiebreak=[id_col], by=[label], n=n, rank_col="__rank")
    return ranked.withColumn("fold", ((F.col("__rank") - 1) % k).cast("int")).drop(_H, "__rank")


def split_frames(df: DataFrame, split_col: str = "split") -> tuple[DataFrame, DataFrame]:
    """(train, test) frames of a table carrying a split column."""
    return (df.where(F.col(split_col) == "train").drop(split_col),
            df.where(F.col(split_col) == "test").drop(split_col))


__all__: Sequence[str] = ["kth_smallest", "exact_holdout", "exact_sample", "hash_fraction",
                          "stratified_folds", "split_frames"]
