"""Loads that are checked first, can be undone, or leave closed months alone."""

import pytest
from pyspark.sql import functions as F

from spendflow.plans import closing, gates, pipeline, runs, undo
from spendflow.session import new_database
from tests.oracle import assert_rows_equal, assert_same_rows

CASES = {"gated": (gates.run_gated_load, gates.GATED_LOAD_SQL), "close": (closing.run_month_close, closing.MONTH_CLOSE_SQL)}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), sql, tables_dir)


def test_held_files_are_reported_with_every_failed_check(spark, small):
    lines, files = runs.landing_lines(spark, small), runs.landing_files(spark, small)
    names = [r.landing_file for r in files.orderBy("landing_file").limit(3).collect()]
    files = (files.where(F.col("landing_file") != names[0]).withColumn("declared_rows", F.when(
        F.col("landing_file") == names[1], -1)))
    lines = lines.withColumn("amt", F.when(F.col("landing_file").isin(names[:2]), "x").otherwise("1"))
    lines = lines.withColumns({c: F.lit(None).cast("string") for c in lines.columns[2:] if c != "amt"})
    failed = {r.landing_file: r.failed for r in gates.file_checks(lines, files).collect()}
    assert failed[names[0]] == ["not_listed", "bad_lines"] and failed[names[1]] == ["line_count", "bad_lines"]
    assert failed[names[2]] == []


def layers(spark, tables):
    return [spark.table(t).checkpoint() for t in (tables.raw, tables.curated, tables.summary)]


@pytest.mark.parametrize("reached", [1, 3])
def test_undoing_gives_back_what_the_load_replaced(spark, odd, monkeypatch, reached):
    tables = runs.start_tables(spark, odd, new_database(spark, "undo"))
    log = f"{tables.raw}_loads"
    before = layers(spark, tables)
    written = []

    def stopping(rows, name, **options):
        if len(written) == reached:
            raise RuntimeError("stopped")
        written.append(name)
        pipeline.replace_months(rows, name, **options)

    monkeypatch.setattr(undo, "replace_months", stopping)
    try:
        undo.load_with_undo(runs.landing_lines(spark, odd), tables, log, now=runs.SNAPSHOT_CLOCK)
    except RuntimeError:
        assert reached < 3
    assert spark.table(tables.raw).count() != before[0].count()
    assert tables.raw in undo.undo_last_load(spark, log)
    for now, then in zip(layers(spark, tables), before):
        assert_rows_equal(now, then)
    assert undo.undo_last_load(spark, log) == []


def test_the_rollback_report_shows_the_first_load(spark, small):
    got = {(r.layer, r.month): r for r in undo.run_load_rollback(spark, small).collect()}
    tables = runs.start_tables(spark, small, new_database(spark, "first"))
    early = runs.landing_files(spark, small).where("arrived_at < timestamp '2024-01-01 00:00:00'")
    pipeline.run_pipeline(runs.landing_lines(spark, small).join(early, "landing_file", "left_semi"), tables,
                          now="2024-01-01 02:00:00")
    for layer, table in (("raw", tables.raw), ("curated", tables.curated), ("summary", tables.summary)):
        month = spark.table(table).columns[-1]
        rows = {r[0]: r for r in spark.table(table).groupBy(month).agg(F.count(F.lit(1)), F.max("dt_carga")).collect()}
        restored = {m: r for (name, m), r in got.items() if name == layer and r.rows_restored}
        assert {m: (r.rows_restored, r.stamp_restored) for m, r in restored.items()} == {
            m: tuple(r)[1:] for m, r in rows.items()}
    assert any(r.rows_restored == 0 and r.amount_restored is None for r in got.values())


def test_closed_months_are_not_written_again(spark, small):
    lines, files = runs.landing_lines(spark, small), runs.landing_files(spark, small)
    table = f"{new_database(spark, 'closing')}.booked"
    early = files.where("arrived_at < timestamp '2024-01-01 00:00:00'")
    closing.close_months(lines, early, table, f"{table}_files")
    written = lambda: {r[0]: r[1] for r in spark.table(table).groupBy("month").agg(
        F.max(F.col("_metadata.file_modification_time"))).collect()}
    first = written()
    assert_rows_equal(closing.close_months(lines, files, table, f"{table}_files"), closing.booked_totals(lines, files))
    second = written()
    assert all(second[m] == t for m, t in first.items() if m is not None and m < 202312)
    assert any(m is not None and m >= 202401 for m in second)
