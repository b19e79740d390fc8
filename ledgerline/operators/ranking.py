"""Global ranks and running sums without a single-task window.

A window with no partition key (or one keyed by a two-valued label) sends every row to
one task.  ``running_totals`` instead cuts the ordering key into range buckets taken from
an approximate quantile sketch, totals each bucket (a small table), turns those totals into
per-bucket offsets, and runs the window inside each bucket only.  Each task then sorts about
``rows_per_bucket`` rows, however large the table.

The result is exact: buckets only decide which task sorts which rows; the offsets carry
everything that came before.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

_BUCKET = "__bucket"
_KEY = "__order_key"


def _bucket_count(n: int, rows_per_bucket: int) -> int:
    return max(1, math.ceil(n / max(1, rows_per_bucket)))


def with_range_buckets(df: DataFrame, key: str | Column, n_buckets: int,
                       rel_err: float | None = None) -> DataFrame:
    """Add ``__bucket``: a range bucket of ``key`` whose order follows the key's order.

    Boundaries come from ``approxQuantile`` (a distributed sketch; only ``n_buckets`` numbers
    reach the driver).  Equal key values always share a bucket.
    """
    keyed = df.withColumn(_KEY, (F.col(key) if isinstance(key, str) else key).cast("double"))
    if n_buckets <= 1:
        return keyed.withColumn(_BUCKET, F.lit(0.0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    err = rel_err if rel_err is not None else 1.0 / (4 * n_buckets)
    cuts = sorted({c for c in keyed.approxQuantile(_KEY, probs, err) if c is not None and not math.isnan(c)})
    splits = [-math.inf] + cuts + [math.inf]
    if len(splits) < 3:
        return keyed.withColumn(_BUCKET, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=_KEY, outputCol=_BUCKET,
                      handleInvalid="keep").transform(keyed)


def running_totals(df: DataFrame, order: str, values: dict[str, Column], *,
                   tiebreak: Sequence[str] = (), by: Sequence[str] = (),
                   descending: bool = False, n: int | None = None,
                   rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Inclusive running sums of ``values`` in the order of ``order`` (then ascending ``tiebreak``).

    Sums restart for each combination of ``by``.  ``order`` must be numeric and non-NULL.
    ``n`` (row count) may be given to save a count.  Output: the input columns plus one
    column per ``values`` entry.
    """
    by = list(by)
    tiebreak = list(tiebreak)
    sign = -1.0 if descending else 1.0
    if n is None:
        n = df.count()
    buckets = _bucket_count(n, rows_per_bucket)
    staged = df.withColumns({f"__v_{name}": expr for name, expr in values.items()})
    staged = with_range_buckets(staged, F.col(order) * F.lit(sign), buckets)

    order_cols = [F.col(order).desc() if descending else F.col(order)] + [F.col(c) for c in tiebreak]
    inner = (Window.partitionBy(*by, _BUCKET).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = staged.withColumns({name: F.sum(f"__v_{name}").over(inner) for name in values})

    if buckets > 1:
        totals = staged.groupBy(*by, _BUCKET).agg(
            *[F.sum(f"__v_{name}").alias(f"__t_{name}") for name in values])
        before = (Window.partitionBy(*by).orderBy(_BUCKET)
                  .rowsBetween(Window.unboundedPreceding, -1))
        # One row per group and bucket, a millionth of the table.
        offsets = totals.select(*by, _BUCKET, *[
            F.coalesce(F.sum(f"__t_{name}").over(before), F.lit(0)).alias(f"__o_{name}")
            for name in values])
        summed = summed.join(F.broadcast(offsets), on=[*by, _BUCKET], how="inner")
        summed = summed.withColumns({name: F.col(name) + F.col(f"__o_{name}") for name in values})
    return summed.select(*df.columns, *values.keys())


def global_rank(df: DataFrame, order: str, *, tiebreak: Sequence[str] = (),
                by: Sequence[str] = (), descending: bool = False, n: int | None = None,
                rank_col: str = "rank", rows_per_bucket: int = 2_000_000) -> DataFrame:
    """1-based row rank in the order of ``order`` then ``tiebreak``, restarting per ``by``."""
    return running_totals(df, order, {rank_col: F.lit(1).cast("long")}, tiebreak=tiebreak,
                          by=by, descending=descending, n=n, rows_per_bucket=rows_per_bucket)


def ordered_totals(df: DataFrame, order: Sequence[Column], values: dict[str, Column],
                   rows_per_part: int = 1_000_000) -> DataFrame:
    """Running sums of ``values`` in any sort order of several columns, texts among them.

    The table is sorted into ranges of the whole order, so rows that are equal in the first column
    spread over tasks too.  Which row is in which range is stored once: ranges are drawn from a
    sample, and another run might cut them elsewhere.  Rows equal in the whole order come in any order.
    """
    part = "__part"
    count = _bucket_count(df.count(), rows_per_part)
    ranged = cut_lineage(df.withColumns({f"__v_{n}": c for n, c in values.items()})
                         .repartitionByRange(count, *order).withColumn(part, F.spark_partition_id()))
    sums = ranged.groupBy(part).agg(*(F.sum(f"__v_{n}").alias(f"__o_{n}") for n in values))
    # One row per range.
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(part, *(F.coalesce(F.sum(f"__o_{n}").over(earlier), F.lit(0)).alias(f"__o_{n}") for n in values))
    running = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({n: F.sum(f"__v_{n}").over(running) for n in values})
    return summed.join(F.broadcast(offsets), part).select(
        *df.columns, *((F.col(n) + F.col(f"__o_{n}")).alias(n) for n in values))


def consecutive_groups(df: DataFrame, order: Sequence[Column], groups: int, name: str = "group",
                       rows_per_part: int = 1_000_000) -> DataFrame:
    """Cut the rows, in the given order, into ``groups`` groups (from 1) whose sizes differ by at most one.

    Larger groups come first.  With fewer rows than groups, the last groups stay empty.
    """
    ranked = ordered_totals(df, order, {"__rank": F.lit(1).cast("long")}, rows_per_part)
    size, larger = divmod(ranked.count(), groups)
    place = F.col("__rank") - 1
    in_larger = larger * (size + 1)
    number = F.when(place < in_larger, F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - in_larger) / max(size, 1)))
    return ranked.withColumn(name, (number + 1).cast("int")).drop("__rank")
