"""Readers, column functions and small operators on inputs the tests build, odd rows included."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.ml.linalg import Vectors

from ledgerline.functions.dates import day_gap, parse_timestamp
from ledgerline.functions.text import (
    agency_category,
    code_chapter,
    code_prefix,
    disposition_category,
    home_city_flag,
)
from ledgerline.operators.features import array_to_columns, fit_deviation_flags, long_one_hot, shared_values
from ledgerline.operators.profile import describe, histogram
from ledgerline.operators.summarize import yearly_calendar
from ledgerline.sources.tables import read_csv


def test_read_csv_declared_schema_latin1(spark):
    # Made-up rows for the test: an accented name, a doubled quote and a quoted newline.
    text = ('ticket_id,violator_name,fine_amount\n'
            '1,"José ""Pepe"" Ruiz",250.0\n'
            '2,"two\nlines",NA\n')
    folder = tempfile.mkdtemp(prefix="csv-test-")
    with open(os.path.join(folder, "t.csv"), "wb") as fh:
        fh.write(text.encode("iso-8859-1"))
    df = read_csv(spark, folder, "ticket_id long, violator_name string, fine_amount double",
                  encoding="ISO-8859-1", null_values=("NA",), multiline=True)
    rows = sorted(df.collect())
    assert rows[0]["violator_name"] == 'José "Pepe" Ruiz'
    assert rows[1]["violator_name"] == "two\nlines" and rows[1]["fine_amount"] is None


def test_day_gap_edges(spark):
    base = dt.datetime(2010, 5, 1, 23, 0, 0)
    rows = [(base, base + dt.timedelta(hours=2)), (base, base - dt.timedelta(hours=3)),
            (base, base - dt.timedelta(hours=27)), (base, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(day_gap("a", "b")).collect()] == [1, 0, -1, None]


def test_parse_timestamp_lenient(spark):
    df = spark.createDataFrame([("2009-02-30 10:00:00",), ("2009-02-03 10:00:00",), ("garbage",), (None,)], "s string")
    out = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert out == [None, dt.datetime(2009, 2, 3, 10, 0), None, None]


def test_keyword_categories_and_codes(spark):
    df = spark.createDataFrame([("Public Health", "Responsible (Fine Waived) by Determination", "9-1-36(a)"),
                                ("Unlisted Office", "Responsible (Fine Waved) by Admission", "61-63.0600"),
                                (None, "PENDING JUDGMENT", "20130901")], "a string, d string, c string")
    rows = df.select(agency_category("a").alias("a"), disposition_category("d").alias("d"),
                     code_prefix("c").alias("p"), code_chapter(code_prefix("c")).alias("ch")).collect()
    assert [tuple(r) for r in rows] == [("Health", "determination", "9-1", "9"),
                                        (None, "fine_waved", "61-63", "other"),
                                        (None, "other", "20130901", "other")]


def test_home_city_flag(spark):
    df = spark.createDataFrame([("LAKEMONT",), ("Lakemont",), ("LAKEMONT ",), ("LKMT",), (None,)], "c string")
    assert [r[0] for r in df.select(home_city_flag("c")).collect()] == [1, 1, 0, 0, 0]


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = describe(df, ["v"]).first()
    assert (r["count"], r["q25"], r["q50"], r["q75"]) == (4, 1.75, 2.5, 3.25)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    assert [r["n"] for r in histogram(spark, df, "v", 2).orderBy("bin").collect()] == [1, 2]
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    out = histogram(spark, same, "v", 20).collect()
    assert len(out) == 20 and sum(r["n"] for r in out) == 2


def test_calendar_fills_gaps(spark):
    years = spark.createDataFrame([(2004,), (2006,)], "year int")
    assert [r[0] for r in yearly_calendar(spark, years).orderBy("year").collect()] == [2004, 2005, 2006]


def test_deviation_flags_unseen_class_not_flagged(spark):
    rows = [("A", 0)] * 4 + [("B", 0)] + [("B", 1)] * 3 + [("C", 0)] * 2 + [("C", 1)] * 2 + [("D", 0)] + [("D", 1)] * 3
    df = spark.createDataFrame(rows, "k string, y int")
    flags = {r["key"]: (r["flag_0"], r["flag_1"]) for r in fit_deviation_flags(df, "k", "y", [0, 1]).collect()}
    assert flags == {"A": (1, 0), "B": (1, 1), "C": (0, 0), "D": (1, 1)}


def test_shared_values_and_one_hot(spark):
    a = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    b = spark.createDataFrame([("b",), ("c",)], "v string")
    assert [r[0] for r in shared_values(a, b, "v").collect()] == ["b"]
    df = spark.createDataFrame([(1, "x", "?"), (2, "y", None)], "id long, p string, q string")
    out = {(r["id"], r["feature"]): r["indicator"] for r in long_one_hot(df, "id", ["p", "q"]).collect()}
    assert out == {(1, "p_x"): 1, (1, "p_y"): 0, (1, "q_?"): 1, (2, "p_x"): 0, (2, "p_y"): 1, (2, "q_?"): 0}


def test_array_to_columns(spark):
    df = spark.createDataFrame([(1, Vectors.dense([0.5, 2.0]))], ["id", "v"])
    r = array_to_columns(df, "v", ["mean radius", "target"]).first()
    assert (r["id"], r["mean radius"], r["target"]) == (1, 0.5, 2.0)


def test_threshold_strict(spark):
    from ledgerline.metrics.binary import apply_threshold
    df = spark.createDataFrame([(-220.0,), (-219.9,)], "s double")
    assert [r[0] for r in df.select(apply_threshold("s", -220.0)).collect()] == [0, 1]


def test_first_distinct_with_many_copies(spark):
    from ledgerline.operators.summarize import first_distinct
    # The earliest key has 100 exact copies, more than the first probe holds.
    rows = [(1, 1.0)] * 100 + [(k, float(k)) for k in range(2, 50)] + [(3, 3.0)] * 10
    df = spark.createDataFrame(rows, "k long, t double")
    out = [r["k"] for r in first_distinct(df, ["t", "k"], "k", 5).collect()]
    assert out == [1, 2, 3, 4, 5]


def test_yearly_mean_of_means(spark):
    from ledgerline.operators.summarize import yearly_mean_of_means
    t1, t2 = dt.datetime(2005, 3, 1, 10), dt.datetime(2005, 6, 1, 9)
    df = spark.createDataFrame([(t1, "a", 10.0), (t1, "a", 30.0), (t2, "a", 50.0)],
                               "ts timestamp_ntz, c string, v double")
    assert yearly_mean_of_means(df, "ts", "c", "v").first()["mean_of_means"] == 35.0


def test_drop_uninformative(spark):
    from ledgerline.operators.profile import drop_uninformative
    rows = [(i, None, "x", str(i % 3)) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, empty string, constant string, useful string")
    assert drop_uninformative(df, keep=["id"]).columns == ["id", "useful"]
