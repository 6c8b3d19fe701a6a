"""The history of a card's holder details."""

import datetime as dt

from spendflow.plans.holder_history import DETAILS, holder_periods


def rows(spark, lines):
    """Cleaned landing rows (card, time, city) of one file, the other details missing."""
    lines = [("f.csv", i, card, dt.datetime.fromisoformat(at), city) for i, (card, at, city) in enumerate(lines)]
    found = spark.createDataFrame(lines, "landing_file string, line_no long, cc_num string, trans_date_trans_time "
                                         "timestamp, city string")
    return found.selectExpr("*", *[f"cast(null as {'date' if d == 'dob' else 'string'}) as {d}"
                                   for d in DETAILS if d != "city"])


def test_periods_over_days_and_within_them(spark):
    got = holder_periods(rows(spark, [
        ("1", "2024-01-01 10:00:00", "A"), ("1", "2024-01-01 11:00:00", "B"), ("1", "2024-01-02 10:00:00", None),
        ("1", "2024-01-03 10:00:00", "b "), ("1", "2024-01-05 10:00:00", "C"), ("1", "2024-01-05 10:00:01", "A"),
        ("1", "2024-01-06 10:00:00", "A"), ("2", "2024-01-02 10:00:00", None)]))
    assert sorted((r.cc_num, f"{r.valid_from:%d %H:%M:%S}", r.valid_to and f"{r.valid_to:%d %H:%M:%S}", r.city, r.lines)
                  for r in got.collect()) == [
        ("1", "01 10:00:00", "01 11:00:00", "A", 1), ("1", "01 11:00:00", "05 10:00:00", "B", 3),
        ("1", "05 10:00:00", "05 10:00:01", "C", 1), ("1", "05 10:00:01", None, "A", 2),
        ("2", "02 10:00:00", None, None, 1)]
