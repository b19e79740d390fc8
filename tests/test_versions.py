"""Stored tables: what an update reports, and what readers see when it stops midway."""

from __future__ import annotations

import pytest

from ledgerline.operators import versions

SCHEMA = "id long, a string, b double"


def test_update_reports_and_replaces(spark, tmp_path):
    table = str(tmp_path / "table")
    old = spark.createDataFrame([(1, "x", 1.0), (2, None, 2.0), (3, "z", None), (5, "gone", 0.0)], SCHEMA)
    new = spark.createDataFrame([(1, "x", 1.0), (2, None, 2.5), (3, "Z", 3.0), (4, None, None)], SCHEMA)
    versions.store_version(old, table)
    got = {tuple(r) for r in versions.update_table(new, table, "id", ["b"]).collect()}
    assert got == {(2, "changed", 1, 2.0, 2.5), (3, "changed", 2, None, 3.0), (4, "new", None, None, None)}
    assert sorted(versions.read_current(spark, table).collect()) == sorted(new.collect())
    assert versions.update_table(new, table, "id").isEmpty()


def test_a_stopped_update_leaves_the_old_table(spark, tmp_path):
    table = str(tmp_path / "table")
    old = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0)], SCHEMA)
    versions.store_version(old, table)
    failing = spark.range(100).selectExpr("id", "if(id = 99, raise_error('stopped'), 'new') as a", "0.5D as b")
    with pytest.raises(Exception, match="stopped"):
        versions.update_table(failing, table, "id")
    assert sorted(versions.read_current(spark, table).collect()) == sorted(old.collect())
    versions.update_table(old.limit(1), table, "id")
    assert versions.read_current(spark, table).count() == 1
