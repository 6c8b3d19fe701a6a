"""Corrections, reruns and values that once went wrong.  All rows are made up for the tests."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, TimestampType

from spendflow.functions.measures import count_rows
from spendflow.functions.parsing import parse_field
from spendflow.plans import layers, pipeline, quality, runs
from spendflow.schemas import LANDING_FIELDS
from spendflow.session import new_database
from spendflow.sources.tables import replace_table
from tests.oracle import assert_rows_equal

CLOCK = "2024-06-15 02:00:00"


@pytest.mark.parametrize("text, kind, want", [
    ("10:00:00", TimestampType(), None), ("2024", TimestampType(), None), ("T10:00", TimestampType(), None),
    ("2024-01-02", TimestampType(), dt.datetime(2024, 1, 2)),
    ("2024-01-02T03:04:05-03:00", TimestampType(), dt.datetime(2024, 1, 2, 6, 4, 5)),
    ("1990-05-03 junk", DateType(), None), ("1990", DateType(), None), ("1990-5-3", DateType(), dt.date(1990, 5, 3))])
def test_times_and_dates_need_a_full_date(spark, text, kind, want):
    assert spark.range(1).select(parse_field(F.lit(text), kind).alias("v")).first().v == want


@pytest.mark.parametrize("text, kind", [
    ("3", IntegerType()), ("7.00", DecimalType(18, 2)), ("1990-5-3", DateType()), ("2024-01-02", TimestampType()),
    ("2024-01-02 10:00:00", TimestampType()), ("2024-01-02T03:04:05-03:00", TimestampType())])
def test_a_final_line_break_is_no_part_of_a_value(spark, text, kind):
    row = spark.range(1).select(parse_field(F.lit(text), kind).alias("plain"),
                                *[parse_field(F.lit(text + end), kind) for end in ("\n", "\r\n", "\u2028")]).first()
    assert row.plain is not None and list(row)[1:] == [None] * 3


def test_a_card_with_a_line_break_is_reported(spark):
    lines = landing(spark, [("a", 2, None, None, None)]).withColumn("cc_num", F.lit("4111111111111111\n"))
    assert [r.issue for r in quality.card_number_checks(lines).collect()] == ["not_digits"]


def test_a_group_with_more_rows_than_an_int_holds_has_no_count(spark):
    assert spark.range(2**31).agg(count_rows()).first()[0] is None
    assert spark.range(2**31 - 1).agg(count_rows()).first()[0] == 2**31 - 1


def landing(spark, rows):
    """Landing lines from (file, line, time, transaction number, amount)."""
    names = ["landing_file", "line_no", *LANDING_FIELDS]
    given = [{"landing_file": f, "line_no": n, "trans_date_trans_time": t, "trans_num": k, "amt": a, "cc_num": "1"}
             for f, n, t, k, a in rows]
    schema = ", ".join(f"`{c}` {'long' if c == 'line_no' else 'string'}" for c in names)
    return spark.createDataFrame([tuple(g.get(c) for c in names) for g in given], schema)


def test_upsert_moves_a_correction_and_can_be_rerun(spark, small):
    files = spark.createDataFrame([("a", dt.datetime(2024, 1, 1)), ("b", dt.datetime(2024, 2, 1))],
                                  "landing_file string, arrived_at timestamp")
    table = runs.start_tables(spark, small, new_database(spark, "upsert"), layers=("raw",)).raw
    first = landing(spark, [("a", 2, "2020-01-05 10:00:00", "moved", "5.00"), ("a", 3, None, "kept", "1.00")])
    before = spark.table(table).count()
    pipeline.upsert_by_trans_num(first, files, table, "2024-06-14 02:00:00")
    second = landing(spark, [("b", 2, "2020-03-05 10:00:00", "moved", "6.00"), ("b", 3, None, None, "2.00"),
                             ("b", 4, None, None, "2.00"), ("a", 9, "2020-04-01 00:00:00", "moved", "7.00")])
    once = pipeline.upsert_by_trans_num(second, files, table, CLOCK).collect()
    assert len(once) == before + 4
    assert [(r.anomes, str(r.amt)) for r in once if r.trans_num == "moved"] == [(202003, "6.00")]
    again = pipeline.upsert_by_trans_num(second, files, table, CLOCK).collect()
    assert sorted(map(str, again)) == sorted(map(str, once))


def test_lines_without_a_number_stay_when_another_batch_has_the_same_clock(spark, small):
    files = spark.createDataFrame([], "landing_file string, arrived_at timestamp")
    table = runs.start_tables(spark, small, new_database(spark, "upsert"), layers=("raw",)).raw
    before = spark.table(table).count()
    batches = [landing(spark, [("a", n, "2020-01-05 10:00:00", None, f"{n}.00")] * 2) for n in (1, 2)]
    for batch in [*batches, batches[0]]:
        pipeline.upsert_by_trans_num(batch, files, table, CLOCK)
    assert sorted(str(r.amt) for r in spark.table(table).where("anomes = 202001").collect()) == ["1.00"] * 2 + ["2.00"] * 2
    assert spark.table(table).count() == before + 4


def test_a_full_replace_drops_other_months(spark, small):
    table = runs.start_tables(spark, small, new_database(spark, "replace"), layers=("summary",)).summary
    month = F.col("ano_mes_transacoes")
    rows = spark.table(table).where(month == 202302).withColumn("qtd_transacoes", F.lit(7))
    rows = rows.unionByName(rows.limit(1).withColumn("ano_mes_transacoes", F.lit(None).cast("int"))).checkpoint()
    replace_table(rows, table)
    assert_rows_equal(spark.table(table), rows)
    replace_table(rows.where(month.isNotNull()), table)
    assert_rows_equal(spark.table(table), rows.where(month.isNotNull()))


def test_an_overflowing_sum_is_null_in_both_summaries(spark, small):
    curated = runs.read_snapshot(spark, small, "curated_tx_existing").limit(1)
    most = curated.withColumn("amt", F.lit("9999999999999999.99").cast("decimal(18,2)"))
    for rule in ("days_365", "calendar_year"):
        assert layers.summary_for_rule(most.union(most), rule, CLOCK).first().soma_valor_transacoes is None


def test_owner_clocks_do_not_depend_on_the_machine(spark, small, monkeypatch):
    clocks = []
    monkeypatch.setattr(runs, "start_tables", lambda *a, **k: None)
    monkeypatch.setattr(runs.pipeline, "run_pipeline",
                        lambda lines, tables, mode, rule, now: clocks.append(now) or spark.range(0))
    want = {r[0] for r in runs.read_snapshot(spark, small, "owner_settings").select(F.unix_seconds("run_at")).collect()}
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        runs.owner_runs(spark, small)
    finally:
        monkeypatch.setenv("TZ", "UTC")
        time.tzset()
    assert {int(c.timestamp()) for c in clocks} == want
