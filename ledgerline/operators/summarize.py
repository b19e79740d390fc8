"""Grouped, pivoted and calendar summaries.

Grouping keys with NULL values are kept by Spark; the operators here say per argument
whether to drop them.  Shares are computed by aggregating first and then dividing by a
group total taken over the (small) aggregated table, never by windowing raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def class_distribution(df: DataFrame, label: str | Column, name: str = "class") -> DataFrame:
    """Count and share of each label value; shares sum to 1."""
    lab = F.col(label) if isinstance(label, str) else label
    counts = df.groupBy(lab.alias(name)).agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    # The window runs over the grouped table (one row per class), not over the raw rows.
    return counts.select(name, "n", (F.col("n") / F.sum("n").over(total)).alias("share"))


def group_share(df: DataFrame, key: str | Column, label: str | Column,
                key_name: str = "key", label_name: str = "class") -> DataFrame:
    """count(key, label) / count(key) for observed (key, label) pairs only.

    A partial aggregate shrinks each task's rows to one per pair before the shuffle, so a
    key holding a third of the rows costs no more network than any other.
    """
    k = F.col(key) if isinstance(key, str) else key
    lab = F.col(label) if isinstance(label, str) else label
    pairs = df.groupBy(k.alias(key_name), lab.alias(label_name)).agg(F.count(F.lit(1)).alias("n"))
    per_key = Window.partitionBy(key_name)
    return pairs.select(key_name, label_name, "n",
                        (F.col("n") / F.sum("n").over(per_key)).alias("share"))


def pivot_shares(df: DataFrame, key: str, label: str, classes: Sequence, prefix: str) -> DataFrame:
    """Wide per-key table: n and the share of each class in ``classes`` (NULL for an unseen class).

    The classes are known up front, so each is a conditional count in one aggregate (one
    shuffle) rather than a two-phase ``pivot``.
    """
    counts = [F.count_if(F.col(label) == F.lit(c)).alias(str(c)) for c in classes]
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *counts)
    return counted.select(
        key, "n",
        *[(F.when(F.col(str(c)) > 0, F.col(str(c))) / F.col("n")).alias(f"{prefix}{c}")
          for c in classes])


def yearly_calendar(spark: SparkSession, years: DataFrame, year_col: str = "year") -> DataFrame:
    """One row per calendar year from the first to the last year present in ``years``."""
    bounds = years.agg(F.min(year_col).alias("lo"), F.max(year_col).alias("hi"))
    return bounds.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias(year_col)).where(
        F.col(year_col).isNotNull())


def top_groups(df: DataFrame, key: str | Column, k: int, key_name: str = "key") -> DataFrame:
    """The ``k`` keys with most rows, ties by key ascending; rank 1..k.

    The limit is the report itself (a top-k).  ``orderBy(...).limit`` plans a
    TakeOrderedAndProject: each task keeps its own k best, so no full sort runs.
    """
    col = F.col(key) if isinstance(key, str) else key
    counts = df.groupBy(col.alias(key_name)).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(key_name).asc()).limit(k)
    ranked = Window.orderBy(F.col("n").desc(), F.col(key_name).asc())
    # The window runs over at most k rows.
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), key_name, "n")


def first_distinct(df: DataFrame, order: Sequence[str], key: str, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` after keeping one row per ``key``, for tables whose
    repeated keys are exact copies (so copies sort next to each other).

    Instead of de-duplicating the whole table (a full shuffle), take the first m rows with
    a per-task top-m (TakeOrderedAndProject) and grow m until they hold k distinct keys.  Any
    key outside the first m rows sorts after all of them, so the answer is exact.
    """
    m = max(4 * k, 16)
    total = None
    while True:
        head = df.orderBy(*order).limit(m).cache()
        if head.select(key).distinct().count() >= k:
            break
        total = df.count() if total is None else total
        if m >= total:
            break
        head.unpersist()
        m *= 4
    return head.dropDuplicates([key]).orderBy(*order).limit(k)


def yearly_mean_of_means(df: DataFrame, ts: str, category: str, value: str) -> DataFrame:
    """Per calendar year and category: the mean, over distinct timestamps, of the mean value
    at each timestamp (a resampled time series of per-instant means).

    Two partial aggregates: per (timestamp, category), then per (year, category).
    """
    per_instant = df.where(F.col(category).isNotNull()).groupBy(ts, category).agg(
        F.avg(value).alias("__m"))
    return per_instant.groupBy(F.year(ts).alias("year"), category).agg(F.avg("__m").alias("mean_of_means"))
