"""Joining texts that are nearly spelt alike, without comparing all with all."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def within_one_edit(left: DataFrame, text: str, right: DataFrame, other: str,
                    same: Callable[[Column], Column] | None = None) -> DataFrame:
    """Pairs of ``text`` and ``other`` that differ by at most one inserted, deleted or replaced character.

    Two such texts become equal when at most one character is left out of each, so both sides are
    joined on what remains.  One remainder belongs to few different texts, so no key grows with the
    table.  ``same`` names a part of the text that must agree, such as a house number.  Each side must
    hold a text once; a null has no partner.  Returns both texts and ``edits``, 0 or 1.
    """
    def remainders(side: DataFrame, column: str) -> DataFrame:
        c = F.col(column)
        shorter = F.transform(F.sequence(F.lit(0), F.length(c)),   # position 0 leaves the text whole
                              lambda i: F.when(i == 0, c).otherwise(F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c)))))
        part = same(c) if same else F.lit("")
        return (side.where(c.isNotNull()).select(column, part.alias("__same"), F.explode(F.array_distinct(shorter)).alias("__rest"))
                .select(column, F.xxhash64("__same", "__rest").alias("__key")))

    pairs = remainders(left, text).join(remainders(right, other), "__key").select(text, other).distinct()
    alike = pairs.withColumn("edits", F.levenshtein(text, other, 1)).where("edits >= 0")
    return alike.where(same(F.col(text)) == same(F.col(other))) if same else alike
