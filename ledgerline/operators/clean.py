"""Row and column cleaning: repeated records, label and date scopes, fills, column pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import day_gap, parse_timestamp


def dedupe_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables where rows with equal keys are copies.

    Runs as a partial (map-side) aggregate before the shuffle, so a key repeated many
    times costs one row per task on the wire.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def since_text(ts_text: str, start: str) -> Column:
    """Text form of ``parsed(ts_text) >= start`` that Parquet can use for row-group skipping.

    For fixed-width 'YYYY-MM-DD HH:MM:SS' text, string order is time order, so this is
    implied by the parsed comparison and never removes a row that passes it.
    """
    return F.col(ts_text) >= F.lit(start)


def filter_since(df: DataFrame, ts_text: str, start: str) -> DataFrame:
    """Rows whose parsed timestamp is on or after ``start``; NULL or unparseable dates drop."""
    return df.where(since_text(ts_text, start)).where(
        parse_timestamp(ts_text) >= F.lit(start).cast("timestamp_ntz"))


def filter_labelled(df: DataFrame, label: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Rows whose label is one of ``classes`` (NULL labels drop)."""
    return df.where(F.col(label).isin(list(classes)))


def label_with_missing(label: str, missing_class: int = 2) -> Column:
    """The label with NULL recoded as its own class."""
    return F.coalesce(F.col(label), F.lit(missing_class)).cast("int")


def fill_missing(df: DataFrame, value, cols: Sequence[str] | None = None) -> DataFrame:
    """Constant fill of NULLs in ``cols`` (all compatible columns when omitted)."""
    return df.fillna(value, subset=list(cols) if cols is not None else None)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows missing a value in any of ``cols``."""
    return df.dropna(subset=list(cols))


def gap_policies(df: DataFrame, start_text: str, end_text: str) -> DataFrame:
    """Day gap from ``start_text`` to ``end_text`` under the keep, fill and drop policies.

    gap_keep: floor(elapsed 24-hour days) + 1, NULL when a date is missing;
    gap_fill: gap_keep with NULL as 0; kept: True where the drop policy keeps the row
    (gap present and not negative).
    """
    gap = day_gap(parse_timestamp(start_text), parse_timestamp(end_text))
    return (df.withColumn("gap_keep", gap)
              .withColumn("gap_fill", F.coalesce(F.col("gap_keep"), F.lit(0).cast("long")))
              .withColumn("kept", F.col("gap_keep").isNotNull() & (F.col("gap_keep") >= 0)))


def leaky_columns(train: DataFrame, scoring: DataFrame, label: str) -> list[str]:
    """Columns of ``train`` that ``scoring`` lacks, apart from the label (schema only)."""
    have = set(scoring.columns)
    return [c for c in train.columns if c not in have and c != label]


def drop_leaky_columns(train: DataFrame, scoring: DataFrame, label: str) -> DataFrame:
    """Remove from ``train`` the columns unavailable at scoring time, keeping the label."""
    return train.drop(*leaky_columns(train, scoring, label))
