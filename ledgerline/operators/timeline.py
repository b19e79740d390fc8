"""Running totals along time within a key, where equal moments don't count for each other.

A key may hold a third of all events.  Its events are first summed up by moment, then by day.  Totals
run over the days of a key and over the moments of a day, so the work of one task is bounded by the
calendar and not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(events: DataFrame, key: str, at: str, sums: dict[str, Column],
                  latest: dict[str, Column]) -> DataFrame:
    """For every key and moment of ``events``: what its events at strictly earlier moments add up to.

    ``sums`` are added (0 where nothing came before), of ``latest`` the greatest value is kept (null
    then).  Events without a key or moment are left out.  Returns ``key``, ``at`` and one column for
    each measure.
    """
    known = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        key, at, F.to_date(at).alias("__day"), *(c.alias(n) for n, c in (sums | latest).items()))

    def together(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(*(F.sum(n).alias(n) for n in sums), *(F.max(n).alias(n) for n in latest))

    def before(rows: DataFrame, order: str, *by: str) -> dict[str, Column]:
        window = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return {n: F.sum(n).over(window) for n in sums} | {n: F.max(n).over(window) for n in latest}

    moments = together(known, key, "__day", at)
    within = moments.select(key, "__day", at, *(c.alias(n) for n, c in before(moments, at, key, "__day").items()))
    days = together(known, key, "__day")
    earlier = days.select(key, "__day", *(c.alias(f"__{n}") for n, c in before(days, "__day", key).items()))
    joined = within.join(earlier, [key, "__day"])
    return joined.select(
        key, at, *((F.coalesce(n, F.lit(0)) + F.coalesce(f"__{n}", F.lit(0))).alias(n) for n in sums),
        *(F.coalesce(n, f"__{n}").alias(n) for n in latest))


def attach_totals(rows: DataFrame, totals: DataFrame, key: str, at: str, sums: list[str]) -> DataFrame:
    """``rows`` with the totals of their key and moment; rows that lack either have nothing before them."""
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    measures = [c for c in totals.columns if c not in (key, at)]
    types = {f.name: f.dataType for f in totals.schema}
    none = rows.where(~known).select("*", *(F.lit(0 if c in sums else None).cast(types[c]).alias(c) for c in measures))
    return rows.where(known).join(totals, [key, at]).unionByName(none)
