"""Ticket jobs compared with their reference SQL, run by DuckDB over the same Parquet files.

Each job runs on the sf0.01 tables and on the odd tables (nulls, repeated rows, repeated
keys, case variants).
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from ledgerline.plans import ticket_prep as prep
from ledgerline.plans import ticket_profile as prof
from ledgerline.plans import ticket_summaries as summ

CASES = [
    (prep.labelled_training_tickets, prep.LABELLED_TRAINING_TICKETS_SQL, ["ticket_id"]),
    (prep.ticket_time_gaps, prep.TICKET_TIME_GAPS_SQL, ["source", "ticket_id"]),
    (prep.violation_code_chapters, prep.VIOLATION_CODE_CHAPTERS_SQL, ["violation_code"]),
    (prep.agency_categories, prep.AGENCY_CATEGORIES_SQL, ["agency_name"]),
    (prep.home_city_flags, prep.HOME_CITY_FLAGS_SQL, ["source", "ticket_id"]),
    (prep.shared_category_values, prep.SHARED_CATEGORY_VALUES_SQL, ["column", "value"]),
    (prep.disposition_common_indicators, prep.DISPOSITION_COMMON_INDICATORS_SQL,
     ["source", "ticket_id", "category"]),
    (summ.agency_outcome_shares, summ.AGENCY_OUTCOME_SHARES_SQL, ["agency"]),
    (summ.agency_class_fines, summ.AGENCY_CLASS_FINES_SQL, ["agency", "class"]),
    (summ.agency_fine_by_outcome_pivot, summ.AGENCY_FINE_BY_OUTCOME_PIVOT_SQL, ["agency"]),
    (summ.code_chapter_outcome_shares, summ.CODE_CHAPTER_OUTCOME_SHARES_SQL, ["code_key"]),
    (summ.compliance_class_distribution, summ.COMPLIANCE_CLASS_DISTRIBUTION_SQL, ["class"]),
    (summ.top_mailing_cities, summ.TOP_MAILING_CITIES_SQL, ["rank"]),
    (summ.earliest_tickets, summ.EARLIEST_TICKETS_SQL, ["ticket_id"]),
    (summ.fine_histogram, summ.FINE_HISTOGRAM_SQL, ["bin"]),
    (summ.ticket_yearly_totals, summ.TICKET_YEARLY_TOTALS_SQL, ["year_end"]),
    (summ.yearly_fine_by_agency, summ.YEARLY_FINE_BY_AGENCY_SQL, ["year_end", "agency"]),
    (summ.inspector_deviation_flags, summ.INSPECTOR_DEVIATION_FLAGS_SQL, ["inspector"]),
    (summ.inspector_class_shares, summ.INSPECTOR_CLASS_SHARES_SQL, ["inspector", "class"]),
    (summ.ticket_map_points, summ.TICKET_MAP_POINTS_SQL, ["ticket_id"]),
    (prof.amount_describe, prof.AMOUNT_DESCRIBE_SQL, ["column"]),
    (prof.ticket_null_profile, prof.TICKET_NULL_PROFILE_SQL, ["table", "column"]),
    (prof.ticket_table_info, prof.TICKET_TABLE_INFO_SQL, ["table", "column"]),
    (prof.issue_date_range, prof.ISSUE_DATE_RANGE_SQL, ["table", "column"]),
    (prof.ticket_value_counts, prof.TICKET_VALUE_COUNTS_SQL, ["table", "column", "value"]),
    (prof.inspector_distinct_count, prof.INSPECTOR_DISTINCT_COUNT_SQL, ["table"]),
    (prof.ticket_anomaly_counts, prof.TICKET_ANOMALY_COUNTS_SQL, ["table"]),
    (prep.ticket_raw_frame, prep.TICKET_RAW_LOAD_SQL, ["source", "ticket_id"]),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    got = job(spark, base)
    expected = duck(base).execute(sql).df()
    if job is prep.ticket_raw_frame:
        got = got.drop("ticket_issued_date", "hearing_date")
    assert_same_rows(got, expected, key)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_quantiles_within_rank_error(spark, request, which):
    from ledgerline.plans import ticket_profile
    base = request.getfixturevalue(which)
    con = duck(base)
    for r in ticket_profile.fine_quantiles_approx(spark, base).collect():
        col, p, v = r["column"], r["p"], r["value"]
        vals = sorted(x[0] for x in con.execute(
            f"SELECT {col} FROM (SELECT DISTINCT * FROM tickets_train) WHERE {col} IS NOT NULL").fetchall())
        n = len(vals)
        # 1-based ranks holding the value; the answer must be a stored value near rank p * n.
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert ranks, (col, p, v)
        slack = max(0.001 * n, 1.0)
        assert min(abs(k - p * n) for k in ranks) <= slack + 1, (col, p, v)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_distinct_within_five_percent(spark, request, which):
    from ledgerline.plans import ticket_profile
    base = request.getfixturevalue(which)
    con = duck(base)
    for r in ticket_profile.distinct_names_approx(spark, base).collect():
        exact = con.execute(f'SELECT count(DISTINCT {r["column"]}) FROM {r["table"]}').fetchone()[0]
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact


def test_raw_load_rerun_does_not_duplicate(spark, odd):
    import tempfile
    target = tempfile.mkdtemp(prefix="typed-test-") + "/typed"
    first = prep.ticket_raw_load(spark, odd, target).count()
    again = prep.ticket_raw_load(spark, odd, target)
    expected = duck(odd).execute(prep.TICKET_RAW_LOAD_SQL).df()
    assert first == again.count() == len(expected)
    assert again.groupBy("source", "ticket_id").count().where("count > 1").count() == 0


def test_leaky_columns(spark, sf001):
    from ledgerline.plans import ticket_profile
    got = {r[0] for r in ticket_profile.leaky_columns(spark, sf001).collect()}
    assert got == {"payment_amount", "balance_due", "payment_date", "payment_status",
                   "collection_status", "compliance_detail"}


def test_raw_load_lists_unparsed_dates(spark, tmp_path):
    """Tickets made up for the test: one hearing date can't be parsed."""
    from ledgerline.sources.schemas import SCHEMAS
    base = str(tmp_path)
    for name in ("tickets_train", "tickets_score"):
        schema = SCHEMAS[name]
        row = dict.fromkeys(schema.names) | {"ticket_id": 7, "ticket_issued_date": "2010-01-02 03:04:05",
                                             "hearing_date": "soon" if name == "tickets_score" else None}
        spark.createDataFrame([tuple(row[c] for c in schema.names)], schema).write.parquet(f"{base}/{name}.parquet")
    prep.ticket_raw_load(spark, base, base + "/typed")
    bad = spark.read.parquet(base + "/typed_unparsed_dates").collect()
    assert [tuple(r) for r in bad] == [("score", 7, "hearing_date", "soon")]


def test_csv_round_trip_keeps_every_row(spark, odd, tmp_path):
    """Stored rows come back from the text exports, with odd texts made up for the test."""
    from collections import Counter
    base = str(tmp_path / "in")
    train = spark.read.parquet(odd + "/tickets_train.parquet")
    texts = [None, "", "NA", "\\N", "\\E", " a, \"b\" ", "a\nb\r\nc", "x\\n", "\\\\n\n", "caf\u00e9", '"', "007", "\t", "#"]
    odd_rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "ticket_id long, violator_name string")
    rows = train.unionByName(odd_rows, allowMissingColumns=True)
    rows.write.parquet(base + "/tickets_train.parquet")
    spark.read.parquet(odd + "/tickets_score.parquet").write.parquet(base + "/tickets_score.parquet")
    out = str(tmp_path / "out")
    got = prep.ticket_csv_round_trip(spark, base, out)
    want = rows.selectExpr("'train' AS source", "*").unionByName(
        spark.read.parquet(odd + "/tickets_score.parquet").selectExpr("'score' AS source", "*"), allowMissingColumns=True)
    assert got.columns == want.columns
    assert Counter(map(str, got.collect())) == Counter(map(str, want.collect()))
    assert [r["different"] for r in spark.read.parquet(out + "/differences").collect()] == [0, 0]


def test_csv_report_counts_lost_rows(spark, odd, tmp_path, monkeypatch):
    """An export that lost three rows of each table is reported as such."""
    from ledgerline.sources import exports
    read = exports.read_export
    monkeypatch.setattr(exports, "read_export", lambda spark, path, schema: read(spark, path, schema).orderBy("ticket_id").offset(3))
    prep.ticket_csv_round_trip(spark, odd, str(tmp_path))
    assert [r["different"] for r in spark.read.parquet(str(tmp_path / "differences")).collect()] == [3, 3]


def test_row_differences_shuffle_each_row_once(spark):
    """Repeats and nulls count, and only digests are dealt out."""
    from ledgerline.sources.exports import row_differences
    schema = "id long, text string, amount double"
    stored = spark.createDataFrame([(1, "a", 1.5), (1, "a", 1.5), (2, None, 0.1), (3, "", None), (4, "b", 2.0)], schema)
    loaded = spark.createDataFrame([(1, "a", 1.5), (2, None, 0.1), (3, None, None), (4, "b", 2.0), (4, "b", 2.0)], schema)
    found = row_differences(loaded, stored)
    assert found.first().asDict() == {"rows": 5, "different": 4}
    assert row_differences(stored, stored).first().asDict() == {"rows": 5, "different": 0}
    assert row_differences(stored.limit(0), stored.limit(0)).first().asDict() == {"rows": 0, "different": 0}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1
