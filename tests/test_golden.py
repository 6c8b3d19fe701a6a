"""Golden cases: a small edge-case CSV through every layer, parsing rules, write semantics."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendflow.plans import pipeline
from spendflow.plans.layers import curated_rows, raw_rows, summary_rows, summary_rows_by_load
from spendflow.schemas import LANDING_FIELDS, RAW_SCHEMA, SUMMARY_PARTITION, SUMMARY_SCHEMA
from spendflow.session import new_database
from spendflow.sources.landing import read_landing_csv, type_landing
from spendflow.sources.tables import create_table, replace_months, replace_table

CLOCK = "2024-06-15 02:00:00"
HEADER = ",".join(LANDING_FIELDS)
# Made-up cardholders and transactions for the test.
EDGE_CSV = [
    '1,2020-01-05 10:00:00,0001,"Shop, One",food,10.00,Ana,Lima,F,1 A St,Town,SP,01001,'
    '-23.5505,-46.6333,1000,cook,1984-06-20,t01,1578218400,-23.5,-46.6,0',
    '1,2020-01-05 10:00:00,0001,"Shop, One",food,10.00,Ana,Lima,F,1 A St,Town,SP,01001,'
    '-23.5505,-46.6333,1000,cook,1984-06-20,t01,1578218400,-23.5,-46.6,0',
    "2,2020-01-31 23:59:59, 0001 ,m,food,5.255, Ana ,Lima ,F,,,,,,,,,1984-06-20,t02,,,,0",
    "3,2020-02-01 00:00:00,0001,m,fuel,7.00,Ana,Lima,F,,,,,,,,,1984-06-20,t03,,,,1",
    "4,2020-01-10 09:00:00,0001,m,food,-3.00,Ana,Lima,F,,,,,,,,,1984-06-20,t04,,,,0",
    "5,2020-01-11 09:00:00,0002,m,food,0.00,Bo,Reis,M,,,,,,,,,2000-12-31,t05,,,,0",
    "6,2020-02-11 09:00:00,0002,m,food,abc,Bo,Reis,M,,,,,,,,,2000-12-31,t06,,,,0",
    "7,2020-01-12 09:00:00,,m,food,20.00,Cy,Melo,F,,,,,,,,,1996-02-29,t07,,,,0",
    "8,2020-01-13 09:00:00,,m,food,-1.00,Cy,Melo,F,,,,,,,,,1996-02-29,t08,,,,0",
    "9,2020-01-14 09:00:00,,m,food,,Cy,Melo,F,,,,,,,,,1996-02-29,t09,,,,0",
    "10,2020-01-15 09:00:00,  ,m,food,4.00,Cy,Melo,F,,,,,,,,,1996-02-29,t10,,,,0",
    "11,not-a-time,0003,m,food,9.00,Di,Paz,M,,,,,,,,,,t11,,,,0",
]


@pytest.fixture(scope="module")
def edge_csv(tmp_path_factory):
    path = tmp_path_factory.mktemp("landing") / "edge.csv"
    path.write_text("\n".join([HEADER, *EDGE_CSV]) + "\n")
    return str(path)


@pytest.fixture(scope="module")
def raw(spark, edge_csv):
    return raw_rows(read_landing_csv(spark, edge_csv).drop("landing_file"), CLOCK).cache()


def test_raw_keeps_every_row(raw):
    assert raw.count() == 12
    months = {r.anomes: r.n for r in raw.groupBy("anomes").agg(F.count("*").alias("n")).collect()}
    assert months == {202001: 9, 202002: 2, None: 1}
    row2 = raw.where(F.col("trans_num") == "t02").first()
    assert row2.cc_num == "0001" and row2.first == "Ana" and row2.amt == Decimal("5.26")
    assert raw.where(F.col("trans_num") == "t10").first().cc_num == ""
    assert raw.first().dt_carga == dt.datetime(2024, 6, 14, 23, 0, 0)


def test_curated_counts_by_rule(raw):
    assert curated_rows(raw, "any", CLOCK).count() == 10
    assert curated_rows(raw, "all", CLOCK).count() == 6


def _summary(rows):
    return sorted(((r.numero_cartao_credito_cliente, r.idade_cliente, r.soma_valor_transacoes,
                    r.qtd_transacoes, r.ano_mes_transacoes) for r in rows.collect()), key=repr)


def test_standard_summary_any(raw):
    got = _summary(summary_rows(curated_rows(raw, "any", CLOCK), CLOCK))
    want = sorted([("0001", 40, Decimal("22.26"), 4, 202001), ("0001", 40, Decimal("7.00"), 1, 202002),
                   ("0002", 23, Decimal("0.00"), 1, 202001), ("0002", 23, None, 1, 202002),
                   (None, 28, Decimal("20.00"), 1, 202001), ("", 28, Decimal("4.00"), 1, 202001),
                   ("0003", None, Decimal("9.00"), 1, None)], key=repr)
    assert got == want


def test_standard_summary_all(raw):
    got = _summary(summary_rows(curated_rows(raw, "all", CLOCK), CLOCK))
    want = sorted([("0001", 40, Decimal("25.26"), 3, 202001), ("0001", 40, Decimal("7.00"), 1, 202002),
                   ("", 28, Decimal("4.00"), 1, 202001), ("0003", None, Decimal("9.00"), 1, None)],
                  key=repr)
    assert got == want


def test_variant_summary_any(raw):
    got = _summary(summary_rows_by_load(curated_rows(raw, "any", CLOCK), CLOCK))
    want = sorted([("0001", 40, Decimal("22.26"), 4, 202001), ("0001", 40, Decimal("7.00"), 1, 202002),
                   ("0002", 24, Decimal("0.00"), 1, 202001), ("0002", 24, None, 1, 202002),
                   (None, 28, Decimal("20.00"), 0, 202001), ("", 28, Decimal("4.00"), 1, 202001),
                   ("0003", None, Decimal("9.00"), 1, None)], key=repr)
    assert got == want


def test_variant_splits_by_input_stamp(spark, raw):
    cur = curated_rows(raw, "all", CLOCK).where(F.col("id") == 1)
    other = cur.withColumn("dt_carga", F.lit("2024-01-01 00:00:00").cast("timestamp"))
    two = cur.limit(1).unionByName(other.limit(1))
    assert summary_rows_by_load(two, CLOCK).count() == 2
    assert summary_rows(two, CLOCK).count() == 1


def _quote(v: str) -> str:
    """Quote a CSV field the way the reader expects (backslash escapes quotes)."""
    if "," in v or '"' in v:
        return '"' + v.replace('"', '\\"') + '"'
    return v


def test_text_typing_equals_csv_reader(spark, edge_csv, tmp_path):
    """Typing field texts gives what the CSV reader gives, value for value."""
    # Made-up awkward values for the test.
    odd = [
        ["12a4", "2020-01-31T23:30:00-03:00", " 7 ", 'say, "hi"', "HOME ", " 7.00", "\tAna", "X",
         "f", "", "", "", "007", "1.0005", "-1.0005", " 5", "", "1990-1-2", "t", "", "", "", "1"],
        ["3.0", "2020-01-01", "", "m", "", "1,234.50", "", "", "", "", "", "", "", "", "", "", "",
         "01/02/1990", "", "", "", "", ""],
        ["9999999999", "31/12/2023 10:00", "", "m", "", "12345678901234567.00", "", "", "", "",
         "", "", "", "", "", "", "", "1990-13-45", "", "", "", "", "x"],
        ["+5", "2020-01-05", "", "m", "", "12,50", "", "", "", "", "", "", "", "", "", "", "",
         "", "", "", "", "", ""],
    ]
    path = tmp_path / "odd.csv"
    path.write_text("\n".join([HEADER] + [",".join(_quote(v) for v in r) for r in odd]) + "\n")
    from_csv = read_landing_csv(spark, str(path)).drop("landing_file")
    texts = spark.createDataFrame([[v if v != "" else None for v in r] for r in odd],
                                  ", ".join(f"`{c}` string" for c in LANDING_FIELDS))
    typed = type_landing(texts, keep=[])
    assert sorted(map(repr, from_csv.collect())) == sorted(map(repr, typed.collect()))


def test_write_semantics(spark, raw):
    db = new_database(spark, "writes")
    t = f"{db}.raw"
    create_table(spark, t, RAW_SCHEMA, "anomes")
    replace_months(raw, t)
    assert spark.table(t).count() == 12
    replace_months(raw, t)
    assert spark.table(t).count() == 12
    replace_months(raw.where(F.col("id") == 3), t)
    left = spark.table(t)
    assert left.count() == 11 and left.where(F.col("id") == 6).isEmpty()
    march = raw.where(F.col("id") == 3).withColumn("anomes", F.lit(202003))
    replace_months(march, t)
    assert spark.table(t).count() == 12
    replace_months(raw.limit(0), t)
    assert spark.table(t).count() == 12
    replace_months(raw.select(*reversed(raw.columns)), t)
    assert spark.table(t).count() == 13
    assert spark.table(t).where(F.col("anomes") == 202003).count() == 1
    with pytest.raises(ValueError):
        replace_months(raw.drop("city"), t)
    with pytest.raises(ValueError):
        replace_months(raw.withColumn("extra", F.lit(1)), t)


def test_full_replace_in_any_session_mode(spark, raw):
    for mode in ("static", "dynamic"):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        db = new_database(spark, "replace")
        t = f"{db}.summary"
        create_table(spark, t, SUMMARY_SCHEMA, SUMMARY_PARTITION)
        summary = summary_rows(curated_rows(raw, "any", CLOCK), CLOCK)
        replace_months(summary, t)
        replace_table(summary.where(F.col("ano_mes_transacoes") == 202002), t)
        assert spark.table(t).count() == 2
        replace_months(summary.where(F.col("ano_mes_transacoes") == 202001), t)
        assert spark.table(t).count() == 2 + 4
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")


def test_summary_sum_overflow_is_null(spark):
    rows = spark.createDataFrame(
        [("c", "a", "b", "F", dt.date(1990, 1, 1), Decimal("9999999999999999.99"), 202001,
          dt.datetime(2024, 1, 1)),
         ("c", "a", "b", "F", dt.date(1990, 1, 1), Decimal("1.00"), 202001, dt.datetime(2024, 1, 1))],
        "cc_num string, first_name string, last_name string, gender string, dob date, "
        "amt decimal(18,2), anomes int, dt_carga timestamp")
    assert summary_rows(rows, CLOCK).first().soma_valor_transacoes is None
    wide = summary_rows_by_load(rows, CLOCK).first().soma_valor_transacoes
    assert wide == Decimal("10000000000000000.99")


def test_pipeline_rejects_reused_table_names():
    with pytest.raises(ValueError):
        pipeline.LayerTables("a.raw", "a.raw", "a.summary")


def test_refuses_table_storing_static_overwrite(spark, raw):
    db = new_database(spark, "static_table")
    t = f"{db}.raw"
    raw.write.option("partitionOverwriteMode", "static").partitionBy("anomes").saveAsTable(t)
    with pytest.raises(ValueError):
        replace_months(raw.where(F.col("id") == 3), t)
    assert spark.table(t).count() == 12


def test_table_without_stored_mode_keeps_other_months(spark, raw):
    db = new_database(spark, "plain_table")
    t = f"{db}.raw"
    raw.write.partitionBy("anomes").saveAsTable(t)
    replace_months(raw.where(F.col("id") == 3), t)
    assert spark.table(t).count() == 11


def test_file_reconciliation_statuses(spark):
    from spendflow.plans.quality import landing_file_reconciliation

    # Made-up manifest: a file announced with no lines, one without a count, one unlisted.
    files = spark.createDataFrame(
        [("a.csv", dt.datetime(2024, 1, 1), 0), ("b.csv", dt.datetime(2024, 1, 2), None),
         ("c.csv", dt.datetime(2024, 1, 3), 5)],
        "landing_file string, arrived_at timestamp, declared_rows bigint")
    lines = spark.createDataFrame([("b.csv", 2), ("c.csv", 2), ("d.csv", 2)],
                                  "landing_file string, line_no bigint")
    got = {r.landing_file: (r.lines, r.status)
           for r in landing_file_reconciliation(lines, files).collect()}
    assert got == {"a.csv": (0, "ok"), "b.csv": (1, "undeclared"), "c.csv": (1, "mismatch"),
                   "d.csv": (1, "unlisted")}
