"""Timestamp parsing and elapsed-day arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored text form of ticket timestamps: local time, no zone.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' text as a timestamp without zone.

    NULL stays NULL; text that does not have the form, or names no real instant
    (such as 30 February), becomes NULL instead of failing the job.
    """
    text = _col(c)
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_failed(c: str | Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """True when the text is present but does not parse."""
    text = _col(c)
    return text.isNotNull() & parse_timestamp(text, pattern).isNull()


def day_gap(start: str | Column, end: str | Column) -> Column:
    """floor(elapsed time from ``start`` to ``end`` in whole 24-hour units) + 1, as bigint.

    Exact integer arithmetic on microseconds: +2 h across midnight gives 1, -3 h gives 0 and
    -27 h gives -1.  Calendar-day differences are not used.  NULL when either side is NULL.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    floor_days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))).cast("long") / F.lit(MICROS_PER_DAY)
    return (floor_days.cast("long") + F.lit(1)).cast("long")


def year_end(ts: str | Column) -> Column:
    """31 December of the timestamp's calendar year."""
    return F.make_date(F.year(_col(ts)), F.lit(12), F.lit(31))
