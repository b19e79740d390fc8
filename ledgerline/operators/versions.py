"""Stored tables that are replaced as a whole: readers see the old rows or the new ones, never a mix.

A table is a folder.  Every version of its rows lies in a folder of its own that is never written to
again, and ``versions`` lists the complete ones.  A version is listed by one added row once all its rows
are written, so a run that stops midway leaves the table as it was.  One job at a time may write a
table.  Old versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def store_version(rows: DataFrame, table: str, version: int = 1) -> None:
    """Write ``rows`` as a version of the table and make it the current one."""
    name = f"rows-{uuid.uuid4().hex}"
    rows.write.parquet(f"{table}/{name}")
    listed = rows.sparkSession.createDataFrame([(version, name)], "version long, name string")
    listed.coalesce(1).write.mode("append").parquet(f"{table}/versions")


def _current(spark: SparkSession, table: str) -> Row:
    return spark.read.parquet(f"{table}/versions").orderBy(F.desc("version")).first()


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the table's newest complete version."""
    return spark.read.parquet(f"{table}/{_current(spark, table)['name']}")


def changed_rows(before: DataFrame, after: DataFrame, key: str, show: Sequence[str] = ()) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values; both hold each key once.

    ``change`` is 'new' or 'changed', ``columns_changed`` the number of columns that differ (null for a
    new row).  Two nulls are equal.  Each column of ``show`` comes as ``<column>_before`` and ``_after``.
    """
    joined = after.alias("a").join(before.alias("b"), F.col(f"a.`{key}`") == F.col(f"b.`{key}`"), "left")
    different = [(~F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`"))).cast("int") for c in after.columns if c != key]
    known = F.col(f"b.`{key}`").isNotNull()
    return joined.select(
        F.col(f"a.`{key}`").alias(key), F.when(known, "changed").otherwise("new").alias("change"),
        F.when(known, sum(different, F.lit(0))).alias("columns_changed"),
        *(F.col(f"{side}.`{c}`").alias(f"{c}_{when}") for c in show for side, when in (("b", "before"), ("a", "after")))
    ).where("change = 'new' or columns_changed > 0")


def update_table(export: DataFrame, table: str, key: str, show: Sequence[str] = ()) -> DataFrame:
    """Make the stored table equal to a newer export; returns the rows that this adds or alters (``changed_rows``)."""
    spark = export.sparkSession
    last = _current(spark, table)
    store_version(export, table, last["version"] + 1)
    return changed_rows(spark.read.parquet(f"{table}/{last['name']}"), read_current(spark, table), key, show)
