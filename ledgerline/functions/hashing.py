"""Seeded hashes of row ids.

Random splits, samples and folds are decided by a hash of the row id, a purpose salt and
a seed, so the assignment of a row does not depend on file layout, partitioning or task
order, and a rerun after a lost executor reproduces it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = float(2 ** 53)


def seeded_hash(id_col: str | Column, salt: str, seed: int = 0) -> Column:
    """A 64-bit hash of ``id_col``; different ``salt`` values give independent orders."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.xxhash64(F.lit(f"{salt}:{seed}"), col)


def unit_hash(id_col: str | Column, salt: str, seed: int = 0) -> Column:
    """The seeded hash mapped to a double uniform on [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(id_col, salt, seed), 11).cast("double") / F.lit(_UNIT)
