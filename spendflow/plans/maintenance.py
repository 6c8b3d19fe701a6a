"""Repairs of the stored raw, curated and summary tables, and previews of loads.

Each job rewrites only the months it must.  Every write replaces whole months
once all their rows are written aside, so a stopped job is simply run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.plans.layers import Clock, curated_rows, raw_rows, summary_for_rule
from spendflow.plans.pipeline import LayerTables, merged_months
from spendflow.schemas import CURATED_PARTITION, RAW_PARTITION, SUMMARY_PARTITION
from spendflow.session import stored
from spendflow.sources.tables import drop_months, in_months, replace_months, set_months

#: Stands for the NULL month where sets of months are collected, which leave NULL out.
NO_MONTH = -1


def backfill_months(lines: DataFrame, tables: LayerTables, months: Sequence[int], mode: str = "any",
                    age_rule: str = "days_365", now: Clock = None) -> DataFrame:
    """Rebuild ``months`` of the three tables from the landing lines that hold them.

    In each layer a chosen month with new rows is replaced whole and one without
    keeps its rows; no other month is read or written.  Returns the summary table.
    """
    spark = lines.sparkSession
    replace_months(raw_rows(lines, now).where(F.col(RAW_PARTITION).isin(list(months))), tables.raw)
    raw = spark.table(tables.raw).where(F.col(RAW_PARTITION).isin(list(months)))
    replace_months(curated_rows(raw, mode, now), tables.curated)
    curated = spark.table(tables.curated).where(F.col(CURATED_PARTITION).isin(list(months)))
    replace_months(summary_for_rule(curated, age_rule, now), tables.summary, balance_by=SUMMARY_PARTITION)
    return spark.table(tables.summary)


def refresh_months(lines: DataFrame, files: DataFrame, tables: LayerTables, log_table: str, mode: str = "any",
                   age_rule: str = "days_365", now: Clock = None) -> DataFrame:
    """Merge a landing batch into the raw table by trans_num and rebuild only what it affects.

    The months in which the merge adds or replaces rows are rebuilt in the
    curated table from the raw one, then in the summary table; a month left
    without rows disappears, all others are not read.  The months are noted in
    ``log_table`` before the first write and signed off after the last, so a run
    after a stop also rebuilds what the stopped one left open, months that lost a
    row to another month included.  Returns the summary table.
    """
    spark = lines.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log_table} (run long, month int, done boolean) USING parquet")
    months, raw = merged_months(lines, files, tables.raw, now)
    log = spark.table(log_table)
    runs = log.groupBy("run").agg(F.max("done").alias("done"), F.collect_set(
        F.coalesce("month", F.lit(NO_MONTH))).alias("months")).orderBy("run").collect()  # one row per run
    run = runs[-1].run + 1 if runs else 1
    opened = {None if m == NO_MONTH else m for r in runs if not r.done for m in r.months} | set(months)

    def note(entries: list[tuple]) -> None:
        spark.createDataFrame(entries, log.schema).coalesce(1).write.insertInto(log_table)

    if not opened:
        return spark.table(tables.summary)
    note([(run, m, False) for m in opened])
    set_months(raw, tables.raw, months)
    affected = list(opened)
    curated = curated_rows(spark.table(tables.raw).where(in_months(RAW_PARTITION, affected)), mode, now)
    set_months(curated, tables.curated, affected)
    summary = summary_for_rule(spark.table(tables.curated).where(in_months(CURATED_PARTITION, affected)), age_rule, now)
    set_months(summary, tables.summary, affected)
    note([(r.run, None, True) for r in runs if not r.done] + [(run, None, True)])
    return spark.table(tables.summary)


def erase_cards(spark: SparkSession, tables: LayerTables, cards: Sequence[str]) -> DataFrame:
    """Delete every row of ``cards`` from the three tables; outer spaces do not matter.

    Only months that hold such a card are rewritten, and their old files go with
    them; a month left without rows is dropped.  Returns one row per layer and
    month with the rows removed, the rows left and their amount.
    """
    listed = [card.strip(" ") for card in cards]
    layers = [("raw", tables.raw, RAW_PARTITION, "cc_num", "amt"),
              ("curated", tables.curated, CURATED_PARTITION, "cc_num", "amt"),
              ("summary", tables.summary, SUMMARY_PARTITION, "numero_cartao_credito_cliente",
               "soma_valor_transacoes")]
    reports = []
    for layer, table, month, card, amount in layers:
        gone = F.coalesce(F.trim(F.col(card)).isin(listed), F.lit(False))
        report = stored(spark.table(table).groupBy(F.lit(layer).alias("layer"), F.col(month).alias("month")).agg(
            F.count(F.when(gone, 1)).alias("rows_removed"), F.count(F.when(~gone, 1)).alias("rows_left"),
            F.sum(F.when(~gone, F.col(amount))).cast("decimal(28,2)").alias("amount_left")), f"erased-{layer}")
        # One row per month of the table.
        touched = report.where("rows_removed > 0").select("month", "rows_left").collect()
        if touched:
            left = spark.table(table).where(in_months(month, [r.month for r in touched])).where(~gone)
            replace_months(stored(left, f"left-{layer}"), table)
            drop_months(spark, table, [r.month for r in touched if r.rows_left == 0])
        reports.append(report)
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def _with_replaced_months(existing: DataFrame, new: DataFrame, month: str) -> DataFrame:
    """What a table holding ``existing`` would hold after ``new`` replaced its months."""
    new = stored(new, "preview")
    months = [r[0] for r in new.select(month).distinct().collect()]
    return existing.where(~in_months(month, months)).unionByName(new)


def preview_summary_changes(lines: DataFrame, raw: DataFrame, curated: DataFrame, summary: DataFrame,
                            mode: str = "any", age_rule: str = "days_365", now: Clock = None) -> DataFrame:
    """Cards' months that loading ``lines`` would add to, remove from or change in the summary.

    Computes the three layers beside the given ones, which stay as they are.  A
    card's month is compared by its transactions and amount over all its rows; a
    different age, name or stamp alone is no change.
    """
    new_raw = _with_replaced_months(raw, raw_rows(lines, now), RAW_PARTITION)
    new_curated = _with_replaced_months(curated, curated_rows(new_raw, mode, now), CURATED_PARTITION)
    new_summary = _with_replaced_months(summary, summary_for_rule(new_curated, age_rule, now), SUMMARY_PARTITION)

    def side(table: DataFrame, is_new: bool) -> DataFrame:
        return table.select(F.col("numero_cartao_credito_cliente").alias("card"),
                            F.col(SUMMARY_PARTITION).alias("month"), F.lit(is_new).alias("is_new"),
                            "qtd_transacoes", "soma_valor_transacoes")

    is_new = F.col("is_new")
    totals = []
    for name, one in (("old", ~is_new), ("new", is_new)):
        totals += [F.sum(F.when(one, F.col("qtd_transacoes"))).alias(f"{name}_transactions"),
                   F.sum(F.when(one, F.col("soma_valor_transacoes"))).cast("decimal(28,2)").alias(f"{name}_amount")]
    both = side(summary, False).unionByName(side(new_summary, True)).groupBy("card", "month").agg(
        F.bool_or(~is_new).alias("was"), F.bool_or(is_new).alias("will"), *totals)
    same = (F.col("old_transactions").eqNullSafe(F.col("new_transactions"))
            & F.col("old_amount").eqNullSafe(F.col("new_amount")))
    change = F.when(~F.col("was"), "added").when(~F.col("will"), "removed").when(~same, "changed")
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("card", "month", "change", "old_transactions", "new_transactions", "old_amount", "new_amount"))
