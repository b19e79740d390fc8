"""Removal of lines that are written from the same template in many documents.

Lines are sorted into a log-template tree of fixed depth: first by their number of tokens, then by
their leading tokens, where a token with a digit counts as variable.  In each leaf, lines that
agree in most places form a template; the places where they differ are its variable fields.  A
template found in many documents is boilerplate, and is dropped from all but the first of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import written

LEADING_TOKENS = 3
_LEAF_LINES = 2_000        # distinct lines that one task compares
_MERGE_ROUNDS = 8          # meetings of the templates of a crowded leaf, each by two other places in the line


def _masked(line: Column) -> Column:
    """The line with its blank-separated tokens that hold a digit as ``<*>``."""
    plain = F.trim(line)
    # Most lines hold no digit, and looking for one is much cheaper than the full pattern.
    return F.when(plain.rlike(r"\d"), F.regexp_replace(plain, r"(?<!\S)[^\s\d]*+\d\S*+", "<*>")).otherwise(plain)


def _templates(table: pa.Table, agreement: float) -> pa.Table:
    """The first line of its template, for each line of one leaf."""
    lines = sorted(set(table["line"].to_pylist()))
    codes: dict[str, int] = {}
    tokens = np.array([[codes.setdefault(t, len(codes)) for t in line.split(" ")] for line in lines])
    template, heads, known = np.empty(len(lines), dtype=int), [], np.empty_like(tokens)
    for i, line in enumerate(tokens):
        same = (known[:len(heads)] == line).mean(axis=1) if heads else np.zeros(1)
        best = int(same.argmax())
        if same[best] < agreement:
            best = len(heads)
            known[best] = line
            heads.append(i)
        template[i] = heads[best]
    return pa.table({"line": lines, "template": [lines[t] for t in template]})


def _merged(heads: DataFrame, agreement: float) -> DataFrame:
    """(template, merged): the template that each of ``heads`` (leaf, line) ends up in; both as hashes.

    Lines of one template agree in most places.  In each round, heads meet that have the same tokens at
    two places, chosen anew for each round and leaf, so nobody compares all heads of a leaf.
    """
    mapping = heads.select(F.xxhash64("line").alias("template"), F.xxhash64("line").alias("merged"))
    if heads.isEmpty():
        return mapping
    for r in range(_MERGE_ROUNDS):
        tokens = F.split("line", " ")
        two = [F.get(tokens, F.pmod(F.xxhash64("leaf", F.lit(2 * r + i)), F.size(tokens)).cast("int")) for i in (0, 1)]
        met = heads.withColumn("group", F.xxhash64("leaf", *two))
        sizes = met.groupBy("group").agg(F.ceil(F.count("*") / _LEAF_LINES).alias("blocks"))
        dealt = met.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("line", F.lit(r)), "blocks"))

        def by_template(table: pa.Table) -> pa.Table:
            return _templates(table, agreement).append_column("leaf", table["leaf"])

        out = written(dealt.select("leaf", "line", "group", "block").groupBy("group", "block").applyInArrow(
            by_template, "line string, template string, leaf long"), "merged-heads")
        moved = out.where("line <> template").select(F.xxhash64("line").alias("merged"), F.xxhash64("template").alias("next"))
        mapping = written(mapping.join(moved, "merged", "left").select("template", F.coalesce("next", "merged").alias("merged")),
                          "merged-templates")
        heads = out.where("line = template").select("leaf", "line")
    return mapping


def drop_recurring_lines(docs: DataFrame, least_docs: int = 10, agreement: float = 0.7, least_tokens: int = 3,
                         most_lost: float = 0.95, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, the text without lines whose template recurs in ``least_docs`` documents.

    The document with the smallest id keeps such lines.  So does a document in which recurring lines
    hold more than ``most_lost`` of the text: it is a copy of others as a whole, which is for document
    de-duplication to judge.  Lines of fewer than ``least_tokens`` tokens always stay.  Rows that
    share an id count as one document; rows without an id, and null texts, stay as they are.
    """
    masked = F.transform(F.split(text_col, "\n"), _masked)
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_key"), F.posexplode(masked).alias("place", "line"))
    blanks = F.length("line") - F.length(F.replace(F.col("line"), F.lit(" "), F.lit("")))

    def leaf(depth: int) -> Column:
        return F.xxhash64(blanks, F.substring_index("line", " ", depth))

    # Only leaves that enough lines reach can hold a recurring template.
    placed = lines.where("line <> ''").withColumns(
        {"leaf": leaf(LEADING_TOKENS), "long": blanks >= least_tokens - 1})
    busy = placed.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= least_docs).select("leaf")
    candidates = written(placed.join(busy, "leaf", "left_semi")
                         .select("doc", "text_key", "place", "line", "long", F.xxhash64("line").alias("line_key")), "lines")

    # Crowded leaves are dealt out in blocks, and the templates of the blocks then meet.
    distinct = candidates.where("long").select("line").distinct().withColumn("leaf", leaf(LEADING_TOKENS))
    crowded = (distinct.groupBy("leaf").agg(F.ceil(F.count("*") / _LEAF_LINES).alias("blocks"))
               .where(F.col("blocks") > 1))
    blocks = distinct.join(crowded, "leaf", "left").select(
        "leaf", F.coalesce(F.pmod(F.xxhash64("line"), "blocks"), F.lit(-1)).alias("block"), "line")

    def by_template(table: pa.Table) -> pa.Table:
        out = _templates(table, agreement)
        return out.append_column("leaf", table["leaf"]).append_column("block", table["block"])

    first = written(blocks.groupBy("leaf", "block").applyInArrow(
        by_template, "line string, template string, leaf long, block long").select(
        F.xxhash64("line").alias("line_key"), F.xxhash64("template").alias("template"), "leaf",
        F.when((F.col("block") >= 0) & (F.col("line") == F.col("template")), F.col("line")).alias("head")), "blocks")
    merged = _merged(first.where("head is not null").select("leaf", F.col("head").alias("line")), agreement)
    templates = first.join(merged, "template", "left").select(
        "line_key", F.coalesce("merged", "template").alias("template"))

    # Short lines are never dropped, but tell whether a document is a copy: each is its own template.
    found = written(candidates.drop("line").join(templates, "line_key", "left")
                    .withColumn("template", F.coalesce("template", "line_key")), "templates")
    recurring = (found.groupBy("template", "doc").agg(F.lit(1).alias("one"))
                 .groupBy("template").agg(F.count("*").alias("n"), F.min("doc").alias("keeper"))
                 .where(F.col("n") >= least_docs).select("template", "keeper"))
    dropped = F.when(F.col("long") & (F.col("doc") != F.col("keeper")), F.col("place"))
    gone = (found.join(recurring, "template").groupBy("doc", "text_key")
            .agg(F.collect_set(dropped).alias("places"), F.collect_set("place").alias("recurring"))
            .where(F.size("places") > 0))

    split = F.split(F.col(text_col), "\n")

    def letters(of: Column) -> Column:
        return F.length(F.array_join(F.transform(of, F.trim), ""))

    own = letters(F.filter(split, lambda x, i: ~F.array_contains(F.col("_recurring"), i)))
    kept = F.array_join(F.filter(split, lambda x, i: ~F.array_contains(F.col("_places"), i)), "\n")
    marked = (docs.withColumns({"_doc": F.col(id_col), "_key": F.xxhash64(text_col)})
              .join(gone.toDF("_doc", "_key", "_places", "_recurring"), ["_doc", "_key"], "left"))
    is_copy = own < (1 - most_lost) * letters(split)
    new_text = F.when(F.col("_places").isNotNull() & ~is_copy, kept).otherwise(F.col(text_col))
    return marked.withColumn("_new", new_text).select(
        *(F.col("_new").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns))
