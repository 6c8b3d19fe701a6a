"""Loads in order of arrival read each file, and derive each month, only where they must."""

from spendflow.plans import pipeline
from spendflow.plans.runs import SNAPSHOT_CLOCK, landing_files, landing_lines, start_tables
from spendflow.schemas import LANDING_FIELDS, RAW_PARTITION, RAW_SCHEMA
from spendflow.session import new_database
from spendflow.sources.tables import create_table


def test_lines_kept_by_file_are_as_they_were_sent(spark):
    # Made up: a blank card number is no missing one.
    rows = [("a/1.csv", 2, "  "), ("a/1.csv", 3, None), ("b 2.csv", 2, ""), ("", 2, "x")]
    lines = spark.createDataFrame(rows, "landing_file string, line_no long, cc_num string")
    lines_of = pipeline.lines_by_file(lines, ["a/1.csv", "b 2.csv", ""])
    for name in ("a/1.csv", "b 2.csv", ""):
        assert sorted(map(tuple, lines_of(name).collect())) == [r for r in rows if r[0] == name]


def test_each_load_takes_its_own_file_and_months_only(spark, data_root, monkeypatch):
    tables_dir = str(data_root / "sf0.001")
    tables, runs, run = start_tables(spark, tables_dir, new_database(spark, "arrival")), [], pipeline.run_pipeline

    def spy(lines, tables, mode, age_rule, now, months=None):
        runs.append((lines._jdf.queryExecution().executedPlan().toString(), months))
        return run(lines, tables, mode, age_rule, now, months)

    monkeypatch.setattr(pipeline, "run_pipeline", spy)
    pipeline.run_by_arrival(landing_lines(spark, tables_dir), landing_files(spark, tables_dir), tables,
                            f"{tables.summary}_loaded", now=SNAPSHOT_CLOCK, stop_after=3)
    assert all("PartitionFilters: [isnotnull(_file" in plan for plan, _ in runs)
    assert [months is None for _, months in runs] == [True, False, False]
    held = {r[0] for r in spark.table(tables.raw).select("anomes").distinct().collect()}
    assert all(0 < len(months) and set(months) <= held for _, months in runs[1:])


def test_waiting_files_are_typed_in_one_pass_and_put_in_place_one_by_one(spark, monkeypatch):
    # Made up: both files hold May, one a line without a time, whose month is NULL.
    sent = [("b.csv", 2, "1", "2023-05-01 10:00:00"), ("b.csv", 3, "2", None),
            ("a 'x'.csv", 2, "3", "2023-05-02 10:00:00"), ("a 'x'.csv", 3, "4", "2023-06-02 10:00:00")]
    rows = [(file, at, number, time, *[None] * (len(LANDING_FIELDS) - 2)) for file, at, number, time in sent]
    lines = spark.createDataFrame(rows, ", ".join(["landing_file string", "line_no long",
                                                   *[f"`{f}` string" for f in LANDING_FIELDS]]))
    files = spark.sql("SELECT * FROM VALUES ('b.csv', timestamp'2023-06-01'), (\"a 'x'.csv\", timestamp'2023-06-03'), "
                      "('none.csv', timestamp'2023-06-04') AS t (landing_file, arrived_at)")
    table = f"{new_database(spark, 'waiting')}.raw"
    create_table(spark, table, RAW_SCHEMA, RAW_PARTITION)
    pipeline.ingest(lines.limit(1), table, SNAPSHOT_CLOCK)
    load, single = pipeline.ingest, []
    monkeypatch.setattr(pipeline, "ingest", lambda *args: single.append(args))
    pipeline.ingest_by_arrival(lines, files, table, f"{table}_loaded", SNAPSHOT_CLOCK)
    held = lambda: sorted((r.id, r.anomes) for r in spark.table(table).collect())
    assert not single and held() == [(2, None), (3, 202305), (4, 202306)]
    assert spark.table(f"{table}_loaded").count() == 3
    # Later loads replace such months like any other.
    load(lines.where("landing_file = 'b.csv'"), table, SNAPSHOT_CLOCK)
    assert held() == [(1, 202305), (2, None), (4, 202306)]
