"""Secrets in every version of every text, scanned once per distinct content.

Versions are addressed by the SHA-256 of their text.  A ledger table remembers which content was
scanned under which version of the rules, and what was found.  A run scans only pairs that the
ledger lacks, adds them to it, and joins the findings back to all versions and paths that hold
the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES_VERSION = "2"

# Kinds of secrets in the order that breaks ties. An assignment counts if its value, group 2, has
# at least 6 characters.
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

_SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER_SCHEMA = f"content string, rules string, findings {_SPANS}"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, then kind; code points, end exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), f)) for f in find_secrets(t.as_py())] for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["content"], batch["rules"], pa.array(found, kind)],
                                         ["content", "rules", "findings"])


def scan_versions(versions: DataFrame, ledger_path: str, text_col: str = "text",
                  keys: tuple[str, ...] = ("doc_id",), rules: str = RULES_VERSION) -> DataFrame:
    """The key columns of every version, its ``content`` address and its ``findings``.

    ``ledger_path`` names the ledger, a Parquet folder made when missing; keep it between runs so
    that each run scans only what is new.  A change of the rules needs a new ``rules`` version, and
    then all content is scanned once more.  One row per input row, repeated ones too; a null text
    counts as empty.  Columns other than the keys and the text are not read.
    """
    spark = versions.sparkSession
    texts = versions.select(*keys, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    addressed = texts.withColumn("content", F.sha2("_text", 256))

    # An append of no rows makes the folder where there is none and changes nothing else.
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("rules") == rules)
    unseen = (addressed.select("content", F.col("_text").alias("text")).dropDuplicates(["content"])
              .join(ledger.select("content"), "content", "left_anti")
              .select("content", F.lit(rules).alias("rules"), "text"))
    unseen.mapInArrow(_scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)

    # Two runs at the same time may both have scanned a content; their findings are the same.
    known = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("rules") == rules)
             .dropDuplicates(["content"]).select("content", "findings"))
    return addressed.select(*keys, "content").join(known, "content").select(*keys, "content", "findings")
