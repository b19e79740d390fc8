"""Readers for the input tables.

``read_table`` reads one Parquet table from a data folder with its declared schema, so
Catalyst prunes columns and pushes filters into the scan.  ``read_stored`` reads a table
with the schema stored in its files, for jobs that report what is stored.
``read_csv`` covers delimited text exports of the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from ledgerline.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_stored(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` with the schema stored in its files (for reporting on storage)."""
    return spark.read.parquet(table_path(base, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, *,
             sep: str = ",", encoding: str = "UTF-8", null_values: tuple[str, ...] = (),
             multiline: bool = False) -> DataFrame:
    """Read a delimited file with a header row.

    With ``schema`` the types are declared; without it they are inferred (one extra pass).
    Tokens in ``null_values`` (such as ``NA``) become NULL.  ``multiline`` allows quoted
    newlines but stops Spark from splitting a file across tasks, so it is opt-in.
    """
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("encoding", encoding).option("escape", '"')
              .option("multiLine", multiline))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    if null_values:
        tokens = list(null_values)
        df = df.select([
            F.when(F.col(f.name).cast("string").isin(tokens), F.lit(None).cast(f.dataType))
            .otherwise(F.col(f.name)).alias(f.name)
            for f in df.schema.fields])
    return df


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL so comparisons and counts treat it as missing."""
    return df.select([
        F.when(F.isnan(F.col(f.name)), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        for f in df.schema.fields])
