"""The stored-table jobs agree with their plain SQL statements."""

import pytest

from spendflow.plans import runs
from tests.oracle import assert_same_rows

CASES = {
    "landing_scan": (runs.landing_scan, runs.LANDING_SCAN_ORACLE_SQL),
    "raw_ingest": (runs.raw_ingest, runs.RAW_INGEST_SQL),
    "curate_any": (runs.curate_any, runs.CURATE_ANY_SQL),
    "curate_all": (runs.curate_all, runs.CURATE_ALL_SQL),
    "monthly_summary": (runs.monthly_summary, runs.MONTHLY_SUMMARY_SQL),
    "monthly_summary_calendar": (runs.monthly_summary_calendar,
                                 runs.MONTHLY_SUMMARY_CALENDAR_SQL),
    "summary_full_replace": (runs.summary_full_replace, runs.SUMMARY_FULL_REPLACE_SQL),
    "end_to_end_run": (runs.end_to_end_run, runs.END_TO_END_RUN_SQL),
    "summary_for_month": (runs.summary_for_month, runs.SUMMARY_FOR_MONTH_SQL),
    "latest_by_trans_num": (runs.latest_by_trans_num, runs.LATEST_BY_TRANS_NUM_SQL),
    "raw_upsert_by_trans_num": (runs.raw_upsert_by_trans_num, runs.RAW_UPSERT_BY_TRANS_NUM_SQL),
    "ingest_by_arrival": (runs.ingest_by_arrival, runs.INGEST_BY_ARRIVAL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), sql, tables_dir)
