"""Delimited ISO-8859-1 exports that give back every row as it was.

One record is one line, so Spark can split large files.  A null number is ``NA``.  In text columns,
a null is ``\\N``, an empty text ``\\E``, and a backslash, line feed or carriage return is written
as ``\\\\``, ``\\n`` or ``\\r``.  A character that ISO-8859-1 lacks becomes ``?``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_FORMAT = {"header": True, "encoding": "ISO-8859-1", "escape": '"', "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False}
_MARKS = (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"))


def _latin1(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\x{00}-\x{FF}]", "?")


def as_latin1(df: DataFrame) -> DataFrame:
    """The table with ``?`` for each character that ISO-8859-1 lacks."""
    return df.select([_latin1(F.col(f.name)).alias(f.name) if f.dataType == StringType() else f.name
                      for f in df.schema])


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` (texts and numbers) as delimited text with a header line in each file."""
    def written(name: str, text: bool) -> Column:
        value = F.col(name).cast("string")
        if not text:
            return F.coalesce(value, F.lit("NA"))
        value = _latin1(value)
        for plain, mark in _MARKS:
            value = F.replace(value, F.lit(plain), F.lit(mark))
        return F.when(value.isNull(), "\\N").when(value == "", "\\E").otherwise(value)

    (df.select([written(f.name, f.dataType == StringType()).alias(f.name) for f in df.schema])
     .write.mode("overwrite").options(**_FORMAT).csv(path))


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load an export with the declared ``schema``."""
    def loaded(name: str) -> Column:
        # Marks are told apart from left to right: an escaped backslash may stand before an "n".
        parts = F.transform(F.split(F.col(name), r"\\\\"), lambda part: F.replace(
            F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
        return (F.when(F.col(name) == "\\N", F.lit(None)).when(F.col(name) == "\\E", "")
                .otherwise(F.array_join(parts, "\\")))

    texts = StructType([type(f)(f.name, StringType()) for f in schema])
    return spark.read.schema(texts).options(**_FORMAT).csv(path).select([
        loaded(f.name).alias(f.name) if f.dataType == StringType()
        else F.nullif(F.col(f.name), F.lit("NA")).cast(f.dataType).alias(f.name) for f in schema])


def row_differences(loaded: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: ``rows`` of ``loaded``, and how many rows stand only there or only in ``stored`` (``different``).

    Repeats count as often as they stand.  Tables of the same columns are compared by a SHA-256 digest of each
    whole row, so that each row is shuffled once and as 32 bytes.
    """
    def digests(df: DataFrame, is_loaded: int) -> DataFrame:
        # Nulls are left out of the JSON text, which tells them from any value.
        row = F.to_json(F.struct(*loaded.columns))
        return df.select(F.unhex(F.sha2(row, 256)).alias("row"), F.lit(is_loaded).alias("loaded"))

    counts = digests(loaded, 1).unionAll(digests(stored, 0)).groupBy("row").agg(
        F.sum("loaded").alias("loaded"), F.sum(1 - F.col("loaded")).alias("stored"))
    return counts.agg(F.coalesce(F.sum("loaded"), F.lit(0)).alias("rows"),
                      F.coalesce(F.sum(F.abs(F.col("loaded") - F.col("stored"))), F.lit(0)).alias("different"))
