"""String column expressions: keyword categories, code prefixes and indicator flags.

All are built-in Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Agency keyword rules, first match wins: keyword in the lower-cased name -> category.
AGENCY_RULES = [
    ("buildings", "Buildings"),
    ("health", "Health"),
    ("public", "Public Work"),
    ("police", "Police"),
    ("halls", "Neighborhood"),
]

# Disposition keyword rules, first match wins; anything else is 'other'.
DISPOSITION_RULES = [
    ("fine waved", "fine_waved"),
    ("determination", "determination"),
    ("default", "default"),
    ("admission", "admission"),
]
DISPOSITION_DEFAULT = "other"

# The program's home city, compared with the lower-cased mailing city.
HOME_CITY = "lakemont"

GRAFFITI_STATUS = "GRAFFITI TICKET"

# Marker for violation codes without a hyphen (mistyped dates and similar).
MALFORMED_CODE = "date_in_violation_code"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def categorize_keywords(c: str | Column, rules: Sequence[tuple[str, str]],
                        default: str | None = None) -> Column:
    """Category of the first rule whose keyword occurs in the lower-cased text.

    NULL text, or text matching no rule, gives ``default``.
    """
    low = F.lower(_col(c))
    expr = None
    for keyword, value in rules:
        cond = low.contains(keyword)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default).cast("string"))


def agency_category(c: str | Column = "agency_name") -> Column:
    return categorize_keywords(c, AGENCY_RULES)


def disposition_category(c: str | Column = "disposition") -> Column:
    return categorize_keywords(c, DISPOSITION_RULES, DISPOSITION_DEFAULT)


def code_prefix(c: str | Column, parts: int = 2) -> Column:
    """The first ``parts`` hyphen-separated parts of a code, then cut before the first dot."""
    return F.substring_index(F.substring_index(_col(c), "-", parts), ".", 1)


def code_chapter(prefix: str | Column, max_len: int = 4) -> Column:
    """'other' for a prefix longer than ``max_len`` characters, else its part before the first hyphen."""
    p = _col(prefix)
    return F.when(F.length(p) > max_len, F.lit("other")).otherwise(F.substring_index(p, "-", 1))


def mark_malformed(c: str | Column, token: str = "-", marker: str = MALFORMED_CODE) -> Column:
    """Keep values that contain ``token``; replace the others (NULL included) by ``marker``."""
    v = _col(c)
    return F.when(v.contains(token), v).otherwise(F.lit(marker))


def equals_flag(c: str | Column, value: str) -> Column:
    """1 when the value equals ``value`` exactly, else 0 (NULL gives 0)."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def home_city_flag(city: str | Column = "city", home: str = HOME_CITY) -> Column:
    """1 when the lower-cased city equals the home city exactly, else 0."""
    return equals_flag(F.lower(_col(city)), home)
