"""Stored-table runs: per-owner settings, arrival order with restarts, table isolation."""

import pytest
from pyspark.sql import functions as F

from spendflow.plans import pipeline, runs
from spendflow.plans.layers import curated_rows, raw_rows, summary_for_rule
from spendflow.schemas import LANDING_FIELDS
from spendflow.session import new_database
from tests.oracle import assert_rows_equal


def _in_memory_summary(spark, tables_dir, mode, rule, clock):
    """The three layers computed without tables, replacing months as the loads do."""
    def replace(existing, new, month):
        months = new.select(F.col(month).alias("_m")).distinct()
        kept = existing.join(months, existing[month].eqNullSafe(months["_m"]), "left_anti")
        return kept.unionByName(new)

    def snap(name):
        return runs.read_snapshot(spark, tables_dir, name)

    raw = replace(snap("raw_tx_existing"), raw_rows(runs.landing_lines(spark, tables_dir), clock),
                  "anomes")
    cur = replace(snap("curated_tx_existing"), curated_rows(raw, mode, clock), "anomes")
    return replace(snap("summary_existing"), summary_for_rule(cur, rule, clock),
                   "ano_mes_transacoes")


def test_owner_runs_match_in_memory_layers(spark, small):
    got = runs.owner_runs(spark, small)
    settings = runs.read_snapshot(spark, small, "owner_settings").collect()
    assert {r.owner for r in got.select("owner").distinct().collect()} == {s.owner for s in settings}
    for s in settings:
        if s.owner not in ("owner_02", "owner_07", "owner_01"):
            continue
        want = _in_memory_summary(spark, small, s.filter_mode, s.age_rule,
                                  s.run_at.replace(microsecond=0))
        assert_rows_equal(got.where(F.col("owner") == s.owner).drop("owner"), want)


def test_owners_share_lines_that_are_typed_once(spark, small, monkeypatch):
    # Made-up lines: padded, blank, empty, missing and untypable fields.
    texts = ["12,50", " 7 ", "   ", "", None, "2024-01-31 10:00:00", "2024-1-3"]
    lines = spark.createDataFrame([("f", n, *[texts[(n + k) % 7] for k in range(len(LANDING_FIELDS))]) for n in range(7)],
                                  "landing_file string, line_no long, "
                                  + ", ".join(f"`{name}` string" for name in LANDING_FIELDS))
    given = []

    def spy(lines, tables, *rules):
        given.append(lines)
        return spark.table(tables.summary)

    monkeypatch.setattr(runs, "landing_lines", lambda *_: lines)
    monkeypatch.setattr(pipeline, "run_pipeline", spy)
    runs.owner_runs(spark, small)
    assert {dict(g.dtypes)["amt"] for g in given} == {"decimal(18,2)"}
    assert len({tuple(g.inputFiles()) for g in given}) == 1
    assert_rows_equal(raw_rows(given[0], runs.SNAPSHOT_CLOCK), raw_rows(lines, runs.SNAPSHOT_CLOCK))


def test_arrival_restart_equals_uninterrupted(spark, small):
    lines, files = runs.landing_lines(spark, small), runs.landing_files(spark, small)
    results = []
    for stops in ([None], [5, 3, None]):
        tables = runs.start_tables(spark, small, new_database(spark, "arrival"))
        progress = f"{tables.summary}_loaded_files"
        for stop in stops:
            out = pipeline.run_by_arrival(lines, files, tables, progress, "any", "days_365",
                                          runs.SNAPSHOT_CLOCK, stop_after=stop)
        assert spark.table(progress).count() == files.count()
        results.append(out)
    assert_rows_equal(results[0], results[1])


def test_ingest_restart_redoes_partial_file(spark, small):
    lines, files = runs.landing_lines(spark, small), runs.landing_files(spark, small)
    whole = runs.ingest_by_arrival(spark, small)
    tables = runs.start_tables(spark, small, new_database(spark, "partial"))
    progress = f"{tables.raw}_loaded_files"
    pipeline.ingest_by_arrival(lines, files, tables.raw, progress, runs.SNAPSHOT_CLOCK,
                               stop_after=4)
    name = pipeline.pending_files(spark, files, progress)[0]
    # The fifth file's write happened but was not recorded: a restart redoes it.
    pipeline.ingest(lines.where(F.col("landing_file") == name), tables.raw, runs.SNAPSHOT_CLOCK)
    again = pipeline.ingest_by_arrival(lines, files, tables.raw, progress, runs.SNAPSHOT_CLOCK)
    assert_rows_equal(again, whole)


def test_rerun_with_same_clock_changes_nothing(spark, small):
    tables = runs.start_tables(spark, small, new_database(spark, "rerun"))
    lines = runs.landing_lines(spark, small)
    first = pipeline.run_pipeline(lines, tables, now=runs.SNAPSHOT_CLOCK)
    snapshot = [spark.table(t).collect() for t in (tables.raw, tables.curated, tables.summary)]
    pipeline.run_pipeline(lines, tables, now=runs.SNAPSHOT_CLOCK)
    after = [spark.table(t).collect() for t in (tables.raw, tables.curated, tables.summary)]
    for a, b in zip(snapshot, after):
        assert sorted(map(repr, a)) == sorted(map(repr, b))
    assert first.count() == len(after[2])


def test_two_table_sets_do_not_interfere(spark, small):
    a = runs.start_tables(spark, small, new_database(spark, "iso_a"))
    b = runs.start_tables(spark, small, new_database(spark, "iso_b"))
    before = spark.table(b.summary).count()
    pipeline.run_pipeline(runs.landing_lines(spark, small), a, now=runs.SNAPSHOT_CLOCK)
    assert spark.table(b.summary).count() == before


def test_layer_tables_must_differ():
    import pytest

    with pytest.raises(ValueError):
        pipeline.LayerTables("db.t", "db.u", "DB.T")


def test_catch_up_equals_one_by_one(spark, odd):
    lines, files = runs.landing_lines(spark, odd), runs.landing_files(spark, odd)
    whole = runs.ingest_by_arrival(spark, odd)
    tables = runs.start_tables(spark, odd, new_database(spark, "catch_up"), layers=("raw",))
    progress = f"{tables.raw}_loaded_files"
    pipeline.ingest_by_arrival(lines, files, tables.raw, progress, runs.SNAPSHOT_CLOCK,
                               stop_after=7)
    caught = pipeline.ingest_by_arrival(lines, files, tables.raw, progress, runs.SNAPSHOT_CLOCK,
                                        catch_up=True)
    assert_rows_equal(caught, whole)
    assert spark.table(progress).count() == files.count()


@pytest.mark.parametrize("mode", ["any", "all"])
def test_pipeline_catch_up_equals_file_by_file(spark, odd, mode):
    lines, files = runs.landing_lines(spark, odd), runs.landing_files(spark, odd)
    got = []
    for catch_up, stops in ((False, [None]), (True, [6, None])):
        tables = runs.start_tables(spark, odd, new_database(spark, "arrival_catch_up"))
        progress = f"{tables.summary}_loaded_files"
        for stop in stops:
            pipeline.run_by_arrival(lines, files, tables, progress, mode, "days_365",
                                    runs.SNAPSHOT_CLOCK, stop_after=stop, catch_up=catch_up)
        got.append([spark.table(t) for t in (tables.raw, tables.curated, tables.summary)])
    for a, b in zip(*got):
        assert_rows_equal(a, b)
