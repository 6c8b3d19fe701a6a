"""CSV files load one by one from the command line, and a stopped load resumes."""

import datetime as dt

from spendflow.__main__ import main
from spendflow.plans import csv_feed, pipeline
from spendflow.schemas import LANDING_FIELDS
from spendflow.session import new_database, stored
from tests.test_golden import EDGE_CSV, HEADER


def test_interrupted_feed_ends_like_an_uninterrupted_one(spark, tmp_path, monkeypatch):
    feed, manifest = tmp_path / "feed", str(tmp_path / "manifest.parquet")
    (feed / "june").mkdir(parents=True)
    for name, rows in (("b.csv", EDGE_CSV), ("june/a.csv", EDGE_CSV[:3]), ("extra.csv", EDGE_CSV[:2])):
        (feed / name).write_text("\n".join([HEADER, *rows]) + "\n")
    spark.createDataFrame([("b.csv", dt.datetime(2024, 6, 1)), ("june/a.csv", dt.datetime(2024, 6, 2)),
                           ("gone.csv", dt.datetime(2024, 6, 3))], "landing_file string, arrived_at timestamp") \
        .write.parquet(manifest)
    db = new_database(spark, "feed")
    clock = "2024-06-15 02:00:00"
    load = lambda table: main(["--landing", str(feed), "--manifest", manifest, "--raw", f"{db}.{table}",
                               "--clock", clock])
    load("whole")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # stopped after the rows are written, before the file is recorded
        m.setattr(pipeline, "record_loaded", stop)
        try:
            load("resumed")
        except KeyboardInterrupt:
            pass
    load("resumed")
    load("resumed")
    files = spark.read.parquet(manifest)
    found = csv_feed.feed_files(spark, str(feed))
    logs = [sorted(csv_feed.feed_log(spark, found, files, csv_feed.FeedTables(f"{db}.{t}"), clock).collect())
            for t in ("whole", "resumed")]
    assert logs[0] == logs[1]
    assert {r.landing_file: (r.status, r.lines) for r in logs[0]} == {
        "b.csv": ("loaded", len(EDGE_CSV)), "june/a.csv": ("loaded", 3), "gone.csv": ("missing", 0),
        "extra.csv": ("unlisted", 2)}
    whole, resumed = spark.table(f"{db}.whole"), spark.table(f"{db}.resumed")
    assert whole.exceptAll(resumed).isEmpty() and resumed.exceptAll(whole).isEmpty()
    assert whole.count() == next(r.rows_after for r in logs[0] if r.landing_file == "june/a.csv")


def test_rows_of_the_last_files_are_picked_in_one_pass_without_a_shuffle(spark):
    # Made up: a month without a date, a line sent twice and a file that is not listed.
    sent = [("a", 2, "1", "2023-05-01 10:00:00"), ("a", 3, "2", None), ("a", 4, "3", "2023-06-01 10:00:00"),
            ("b", 2, "4", "2023-05-02 10:00:00"), ("b", 2, "4", "2023-05-02 10:00:00"), ("c", 2, "5", None)]
    lines = stored(spark.createDataFrame(
        [(file, at, number, time, *[None] * (len(LANDING_FIELDS) - 2)) for file, at, number, time in sent],
        ", ".join(["landing_file string", "line_no long", *[f"`{f}` string" for f in LANDING_FIELDS]])), "lines")
    files = stored(spark.sql("SELECT * FROM VALUES ('a', timestamp'2023-06-02'), ('b', timestamp'2023-06-03') "
                             "AS t (landing_file, arrived_at)"), "files")
    months = stored(csv_feed._months(lines, None), "months")
    for held in (None, months):
        rows = pipeline.last_file_per_month(lines, files, ["a", "b"], "2024-06-15 02:00:00", held)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and plan.count("FileScan") == 3
        assert sorted((r.id, r.anomes) for r in rows.collect()) == [(2, None), (3, 202306), (4, 202305), (4, 202305)]
