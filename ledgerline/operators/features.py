"""Feature encoders learned from data: long one-hot encodings over a vocabulary, indicators
restricted to values two tables share, and per-key class-share deviation flags.

Learned state (a vocabulary, a per-key flag table) is a small DataFrame computed once by
``fit``-style functions and applied by a join, so the same state scores new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_one_hot(df: DataFrame, id_col: str, cols: Sequence[str], sep: str = "_") -> DataFrame:
    """Long-form one-hot: one row per (id, feature) over the vocabulary of observed
    (column, value) pairs, feature = column + sep + value, indicator 1 or 0.

    The vocabulary is one distinct over the unpivoted table; each row's (attribute, value) pairs
    then meet the vocabulary of their attribute.  A NULL value gives zeros for that attribute.
    """
    pairs = df.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select(id_col, "kv.attribute", "kv.value")
    vocab = (pairs.where(F.col("value").isNotNull())
             .select("attribute", F.col("value").alias("term")).distinct())
    return (pairs.join(vocab, "attribute")
            .select(id_col, F.concat(F.col("attribute"), F.lit(sep), F.col("term")).alias("feature"),
                    F.coalesce((F.col("value") == F.col("term")).cast("int"), F.lit(0)).alias("indicator")))


def one_hot_vector(df: DataFrame, cols: Sequence[str], output: str,
                   sep: str = "_") -> tuple[DataFrame, list[str]]:
    """Add ``output``, a sparse vector with one place for each observed (column, value) pair.

    Also returns the name of each place, column + sep + value.  Values that differ by case only
    stay apart.  A NULL value gives zeros for that column.
    """
    codes, hots = [f"__code_{c}" for c in cols], [f"__hot_{c}" for c in cols]
    # "keep" gives NULL a place of its own behind the others, which the encoder then drops.
    indexer = StringIndexer(inputCols=list(cols), outputCols=codes, stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(df)
    coded = indexer.transform(df)
    encoded = OneHotEncoder(inputCols=codes, outputCols=hots).fit(coded).transform(coded)
    names = [f"{c}{sep}{value}" for c, values in zip(cols, indexer.labelsArray) for value in values]
    return VectorAssembler(inputCols=hots, outputCol=output).transform(encoded).drop(*codes, *hots), names


def shared_values(a: DataFrame, b: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` present in both tables."""
    return (a.select(col).where(F.col(col).isNotNull()).distinct()
            .intersect(b.select(col).where(F.col(col).isNotNull()).distinct()))


def fit_deviation_flags(df: DataFrame, key: str | Column, label: str | Column,
                        classes: Sequence[int], low: float = 0.7, high: float = 1.3,
                        prefix: str = "flag_", key_name: str = "key", count_name: str | None = None) -> DataFrame:
    """Per key and class: 1 when the key has rows of that class and its class share is at
    least ``high`` or at most ``low`` times the overall share, else 0.

    Returns one row per key (a small table: the state to apply to new rows).  Counting is a
    partial aggregate, so a key holding a third of the rows is combined map-side.  With
    ``count_name`` the rows of each key are given too.
    """
    k = F.col(key) if isinstance(key, str) else key
    return deviation_flags(class_counts(df, label, classes, k.alias(key_name)), [key_name], classes, low, high, prefix,
                           count_name)


def class_counts(df: DataFrame, label: str | Column, classes: Sequence[int], *by: Column) -> DataFrame:
    """Rows of each class, as columns ``__n<class>``, for each combination of ``by``."""
    lab = F.col(label) if isinstance(label, str) else label
    return df.groupBy(*by).agg(*(F.count_if(lab == F.lit(c)).alias(f"__n{c}") for c in classes))


def deviation_flags(counts: DataFrame, keys: Sequence[str], classes: Sequence[int], low: float = 0.7,
                    high: float = 1.3, prefix: str = "flag_", count_name: str | None = None) -> DataFrame:
    """The flags of ``fit_deviation_flags`` from counts that ``class_counts`` made, summed up by ``keys``."""
    counted = counts.groupBy(*keys).agg(*(F.sum(f"__n{c}").alias(f"__n{c}") for c in classes))
    total = sum((F.col(f"__n{c}") for c in classes[1:]), F.col(f"__n{classes[0]}"))
    counted = counted.withColumn("__n", total)
    sums = counted.agg(F.sum("__n").alias("__all"), *[F.sum(f"__n{c}").alias(f"__all{c}") for c in classes])
    counted = counted.crossJoin(F.broadcast(sums))   # one row
    flags = []
    for c in classes:
        share = F.col(f"__n{c}") / F.col("__n")
        overall = F.col(f"__all{c}") / F.col("__all")
        flags.append(F.when((F.col(f"__n{c}") > 0) & ((share >= F.lit(high) * overall)
                                                      | (share <= F.lit(low) * overall)), 1)
                     .otherwise(0).alias(f"{prefix}{c}"))
    rows = [F.col("__n").alias(count_name)] if count_name else []
    return counted.select(*keys, *rows, *flags)


def apply_flags(df: DataFrame, flags: DataFrame, key: str | Column, key_name: str,
                flag_cols: Sequence[str]) -> DataFrame:
    """Attach learned per-key flags to rows; keys unseen when fitting get 0.

    The flag table has one row per key.  Spark broadcasts it when its bytes allow that, and splits
    skewed partitions otherwise (one key may hold a third of the rows).
    """
    k = F.col(key) if isinstance(key, str) else key
    keyed = df.withColumn(key_name, k)
    joined = keyed.join(flags, key_name, "left")
    return joined.fillna(0, subset=list(flag_cols)).drop(key_name)


def array_to_columns(df: DataFrame, col: str, names: Sequence[str], keep: bool = False) -> DataFrame:
    """Spread an array (or ml vector) column into one named column per element."""
    from pyspark.ml.linalg import VectorUDT
    from pyspark.ml.functions import vector_to_array

    src = F.col(col)
    if isinstance(df.schema[col].dataType, VectorUDT):
        src = vector_to_array(src)
    others = [c for c in df.columns if keep or c != col]
    return df.select(*others, *[src[i].alias(n) for i, n in enumerate(names)])
