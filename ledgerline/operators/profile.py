"""Profiling aggregates: shapes, missing values, descriptive statistics, value counts,
histograms, and approximate quantiles and distinct counts.

Each profile is one aggregate pass over the input (column statistics are computed side by
side in one ``agg``), then reshaped to a long table by exploding an array of per-column structs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ledgerline.operators.ranking import running_totals
from ledgerline.session import cut_lineage


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def table_info(df: DataFrame, table: str) -> DataFrame:
    """Per column: 1-based position, stored type name, non-null count, and the table's
    row and column counts.  One aggregate pass."""
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("__rows"),
                   *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f"__nn{i}").alias("non_null"))
        for i, f in enumerate(fields)]
    return (stats.select(F.col("__rows").alias("rows"), F.explode(F.array(*rows)).alias("c"))
            .select(F.lit(table).alias("table"), F.col("c.column").alias("column"),
                    F.col("c.position").cast("int").alias("position"), F.col("c.type").alias("type"),
                    F.col("c.non_null").alias("non_null"), F.col("rows"),
                    F.lit(len(fields)).cast("int").alias("columns")))


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Missing count (NULL, or NaN in floating columns) and fraction for every column."""
    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if _is_float(df, c):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond)

    stats = df.agg(F.count(F.lit(1)).alias("__rows"),
                   *[missing(c).alias(f"__m{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"__m{i}").alias("missing"))
            for i, c in enumerate(df.columns)]
    return (stats.select(F.col("__rows"), F.explode(F.array(*rows)).alias("c"))
            .select(F.lit(table).alias("table"), F.col("c.column").alias("column"),
                    F.col("c.missing").alias("missing"),
                    F.when(F.col("__rows") > 0, F.col("c.missing") / F.col("__rows"))
                    .alias("fraction")))


def number_counts(df: DataFrame, cols: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """One row per column and distinct non-null number in it, with the sums of ``measures`` over its rows.

    All columns are counted in one pass, and equal numbers are combined before the shuffle.  The
    result is stored once in the shared checkpoint folder, for the several passes of a global order.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols)))
    long = df.select(*(m.alias(n) for n, m in measures.items()), cells.alias("cell")).where("cell.value is not null")
    return cut_lineage(long.groupBy("cell.column", "cell.value").agg(*(F.sum(n).alias(n) for n in measures)))


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column.

    Quartiles interpolate linearly between order statistics (1, 2, 3, 4 give 1.75, 2.5, 3.25).  They
    are read off running counts over the distinct values, so no task holds all values of a column.
    """
    wide = df.agg(*(F.struct(
        F.lit(c).alias("column"), F.count(c).alias("count"), F.avg(c).cast("double").alias("mean"),
        F.when(F.count(c) >= 2, F.stddev_samp(c)).alias("std"), F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max")).alias(f"__d{i}") for i, c in enumerate(cols)))
    stats = wide.select(F.inline(F.array(*(F.col(f"__d{i}") for i in range(len(cols))))))   # one row per column

    counted = running_totals(number_counts(df, cols, {"n": F.lit(1).cast("long")}), "value", {"upto": F.col("n")}, by=["column"])
    placed = counted.join(F.broadcast(stats.select("column", "count")), "column")

    def place(q: str) -> Column:
        return F.lit(QUARTILES[q]) * (F.col("count") - 1)

    def value_at(position: Column) -> Column:
        """The value at a place, from 0, of the ascending values."""
        return F.max(F.when((position < F.col("upto")) & (position >= F.col("upto") - F.col("n")), F.col("value")))

    ends = placed.groupBy("column").agg(*(value_at(f(place(q))).alias(f"{q}_{end}") for q in QUARTILES
                                          for end, f in (("low", F.floor), ("high", F.ceil))))
    between = {q: F.col(f"{q}_low") + (F.col(f"{q}_high") - F.col(f"{q}_low")) * (place(q) - F.floor(place(q)))
               for q in QUARTILES}
    return stats.join(ends, "column", "left").select(
        "column", "count", "mean", "std", "min", *(c.alias(q) for q, c in between.items()), "max")


def value_counts(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Rows per distinct stored value (NULL included) of each column in ``cols``.

    The columns are unpivoted to (column, value) first so one shuffle counts them all;
    the count is a partial aggregate, so frequent values are combined before the shuffle.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.column", "kv.value")
    return (long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table"), "column", "value", "n"))


def value_range(df: DataFrame, cols: dict[str, Column], table: str) -> DataFrame:
    """Earliest and latest value and NULL count of each expression in ``cols``."""
    aggs = [F.struct(F.lit(name).alias("column"), F.min(expr).alias("earliest"),
                     F.max(expr).alias("latest"), F.count_if(expr.isNull()).alias("missing"))
            .alias(f"__r{i}") for i, (name, expr) in enumerate(cols.items())]
    wide = df.agg(*aggs)
    return (wide.select(F.explode(F.array(*[F.col(f"__r{i}") for i in range(len(cols))])).alias("r"))
            .select(F.lit(table).alias("table"), "r.column", "r.earliest", "r.latest", "r.missing"))


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max of non-null ``col``; the last bin also holds the max.

    When min equals max the range widens to min - 0.5 .. max + 0.5.  Every bin appears,
    empty ones with n = 0.  The 1-row range table is joined by broadcast (size fixed at 1).
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    edges = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
             .crossJoin(F.broadcast(rng))
             .select("bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("left"),
                     F.when(F.col("bin") == bins - 1, F.col("hi"))
                     .otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("right")))
    # First estimate by division, then correct by the exact edge comparison.
    est = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int")
    left_of = F.col("lo") + est * F.col("w")
    right_of = F.col("lo") + (est + 1) * F.col("w")
    fixed = (F.when(F.col("v") < left_of, est - 1)
             .when(F.col("v") >= right_of, est + 1).otherwise(est))
    binned = (vals.crossJoin(F.broadcast(rng))
              .select(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    return (edges.join(binned, "bin", "left")
            .select("bin", "left", "right", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per (column, p): a value from the ``percentile_approx`` sketch (rank error 1/accuracy).

    The sketch merges per task, so the cost is one pass with bounded memory.
    """
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"__q{i}")
            for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    items = []
    for i, c in enumerate(cols):
        for j, p in enumerate(probs):
            items.append(F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("p"),
                                  F.col(f"__q{i}")[j].cast("double").alias("value")))
    return wide.select(F.explode(F.array(*items)).alias("q")).select("q.column", "q.p", "q.value")


def approx_distinct(df: DataFrame, cols: Sequence[str], table: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column (relative error ``rsd``)."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"__a{i}") for i, c in enumerate(cols)])
    items = [F.struct(F.lit(c).alias("column"), F.col(f"__a{i}").alias("approx_distinct"))
             for i, c in enumerate(cols)]
    return (wide.select(F.explode(F.array(*items)).alias("a"))
            .select(F.lit(table).alias("table"), "a.column", "a.approx_distinct"))


def top_value_share(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows holding its most frequent non-null value, and NULL count.

    One shuffle for all columns: the table is unpivoted to (column, value) and counted,
    then the per-column maximum is taken over that (bounded by distinct values).
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.column", "kv.value")
    counted = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("column").agg(
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("top_n"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_n"))


def drop_uninformative(df: DataFrame, max_null: float = 0.9, max_top: float = 0.99,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Remove near-empty (NULL fraction >= ``max_null``) or near-constant (top-value share
    >= ``max_top``) columns, except those in ``keep``.

    One counting pass decides; only column names reach the driver.
    """
    cols = [c for c in df.columns if c not in keep]
    n = df.count()
    if n == 0:
        return df
    stats = top_value_share(df, cols).collect()
    drop = [r["column"] for r in stats
            if (r["null_n"] or 0) / n >= max_null or (r["top_n"] or 0) / n >= max_top]
    return df.drop(*drop)
