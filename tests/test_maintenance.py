"""Repairs, previews and exports of the stored tables."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from spendflow.plans import exports, maintenance, pipeline, quality, runs
from spendflow.schemas import LANDING_FIELDS, RAW_PARTITION, RAW_SCHEMA
from spendflow.session import new_database
from spendflow.sources import tables as tables_module
from tests.oracle import assert_rows_equal


def test_erased_card_is_in_no_file_and_other_rows_stay(spark, small):
    tables = runs.start_tables(spark, small, new_database(spark, "erasure"))
    card = spark.table(tables.raw).where("cc_num <> ''").groupBy("cc_num").count().orderBy(
        F.desc("count"), "cc_num").first().cc_num
    before = spark.table(tables.raw).where(~F.coalesce(F.trim("cc_num") == card.strip(), F.lit(False)))
    before = before.checkpoint()
    maintenance.erase_cards(spark, tables, [card])
    assert_rows_equal(spark.table(tables.raw), before)
    for table, column in ((tables.raw, "cc_num"), (tables.curated, "cc_num"),
                          (tables.summary, "numero_cartao_credito_cliente")):
        files = spark.read.parquet(*spark.table(table).inputFiles())
        assert files.where(F.trim(column) == card.strip()).isEmpty()
    again = maintenance.erase_cards(spark, tables, [card])
    assert again.where("rows_removed > 0").isEmpty()


def test_tokens_are_keyed_hashes_that_keep_cards_apart(spark):
    # Card numbers made up for the test.
    cards = ["4000000000000002", "4000000000000002", "", " 4000000000000002", None]
    rows = spark.createDataFrame([(c,) for c in cards], "cc_num string")
    for secret in ("a", "b" * 100):
        got = [r[0] for r in rows.select(exports.card_token(F.col("cc_num"), secret)).collect()]
        want = [c if c is None else hmac.new(secret.encode(), c.encode(), hashlib.sha256).hexdigest().translate(
            str.maketrans(exports.HEX, exports.LETTERS)) for c in cards]
        assert got == want
    with pytest.raises(ValueError):
        exports.card_token(F.col("cc_num"), "")


def test_export_keeps_rows_and_spend_per_card_and_month(spark, odd):
    def totals(df, card):
        return df.groupBy(card, "anomes").agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("a")).select(
            "anomes", "n", "a")

    curated = runs.read_snapshot(spark, odd, "curated_tx_existing")
    assert_rows_equal(totals(runs.pseudonymized_export(spark, odd), "card_token"), totals(curated, "cc_num"))


def test_owners_with_the_standard_rules_do_not_drift(spark, small):
    drift = runs.owner_summary_drift(spark, small).collect()
    assert len({(r.owner, r.month) for r in drift}) == len(drift) > 0
    standard = [r for r in drift if (r.filter_mode, r.age_rule) == ("any", "days_365")]
    assert standard and all(r.transactions_change == 0 and r.amount_change == 0 for r in standard)
    assert any(r.transactions_change < 0 for r in drift if r.filter_mode == "all")


def test_loading_again_repeats_no_quarantined_value(spark, odd):
    lines = runs.landing_lines(spark, odd)
    tables = runs.start_tables(spark, odd, new_database(spark, "quarantine"), layers=("raw",))
    errors = f"{tables.raw}_quarantine"
    for _ in range(2):
        pipeline.ingest(lines, tables.raw, runs.SNAPSHOT_CLOCK, errors)
        assert_rows_equal(quality.landing_parse_errors(lines), spark.table(errors))


@pytest.mark.parametrize("writes", [0, 1, 2, 3])
def test_refresh_stopped_between_writes_ends_like_one_that_was_not(spark, odd, monkeypatch, writes):
    lines, files = runs.landing_lines(spark, odd), runs.landing_files(spark, odd)

    def started(name):
        tables = runs.start_tables(spark, odd, new_database(spark, name))
        return tables, lambda: maintenance.refresh_months(lines, files, tables, f"{tables.summary}_log",
                                                          now=runs.SNAPSHOT_CLOCK)

    whole, refresh = started("whole")
    refresh()
    stopped, refresh = started("stopped")
    done = []

    def stopping(rows, name, months):
        if len(done) == writes:
            raise RuntimeError("stopped")
        done.append(name)
        tables_module.set_months(rows, name, months)

    if writes < 3:
        monkeypatch.setattr(maintenance, "set_months", stopping)
        with pytest.raises(RuntimeError):
            refresh()
        monkeypatch.undo()
    for _ in range(2):  # a restart, then a rerun
        refresh()
        for layer in ("raw", "curated", "summary"):
            assert_rows_equal(spark.table(getattr(stopped, layer)), spark.table(getattr(whole, layer)))


def test_a_corrected_file_leaves_no_quarantined_value(spark, odd):
    lines = runs.landing_lines(spark, odd)
    table = f"{new_database(spark, 'corrected')}.quarantine"
    pipeline.quarantine(lines, table)
    file = spark.table(table).agg(F.min("landing_file")).first()[0]
    others = spark.table(table).where(F.col("landing_file") != file).checkpoint()
    corrected = lines.where(F.col("landing_file") == file).withColumns(
        {f: F.lit(None).cast("string") for f in LANDING_FIELDS})
    pipeline.quarantine(corrected, table)
    assert others.count() > 0
    assert_rows_equal(spark.table(table), others)


def test_months_can_be_set_from_rows_of_the_table_itself(spark):
    table = f"{new_database(spark, 'itself')}.months"
    rows = spark.createDataFrame([(1, 202301), (2, 202301), (3, 202302), (4, None), (5, 202303)], "n int, month int")
    tables_module.load_table(spark, table, rows, "month")
    chosen = [202301, 202302, None]
    tables_module.set_months(spark.table(table).where("(month = 202301 or month is null) and n <> 1"), table, chosen)
    assert sorted((r.n, r.month) for r in spark.table(table).collect()) == [(2, 202301), (4, None), (5, 202303)]
    tables_module.set_months(spark.table(table).where("false"), table, chosen)
    assert [(r.n, r.month) for r in spark.table(table).collect()] == [(5, 202303)]


def test_merge_keeps_lines_without_a_number_apart(spark):
    # Made up: numbers that are missing, empty or blank, and a correction that moves to another month.
    sent = [(2, "1", "2023-05-01 10:00:00", None), (3, "2", "2023-05-01 10:00:00", ""), (4, "3", None, " "),
            (5, "4", None, " "), (6, "5", "2023-06-01 10:00:00", "x")]

    def lines(rows):
        return spark.createDataFrame(
            [("a", at, *[{"id": number, "trans_date_trans_time": time, "trans_num": key}.get(f) for f in LANDING_FIELDS])
             for at, number, time, key in rows],
            ", ".join(["landing_file string", "line_no long", *[f"`{f}` string" for f in LANDING_FIELDS]]))

    files = spark.sql("SELECT 'a' AS landing_file, timestamp'2023-06-02' AS arrived_at")
    table = f"{new_database(spark, 'numbers')}.raw"
    tables_module.create_table(spark, table, RAW_SCHEMA, RAW_PARTITION)
    pipeline.ingest(lines([(2, "8", "2023-01-01 10:00:00", "x"), (3, "9", "2023-01-01 10:00:00", None)] * 2), table,
                    "2023-02-01 02:00:00")
    for _ in range(2):
        pipeline.upsert_by_trans_num(lines(sent), files, table, runs.SNAPSHOT_CLOCK)
        held = sorted((r.id, r.anomes or 0) for r in spark.table(table).collect())
        assert held == [(1, 202305), (2, 202305), (4, 0), (5, 202306), (9, 202301), (9, 202301)]
