"""Loads that can be undone: each keeps what it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.plans import runs
from spendflow.plans.layers import Clock, curated_rows, raw_rows, stored_summary, summary_for_rule
from spendflow.plans.pipeline import LayerTables
from spendflow.schemas import CURATED_PARTITION, RAW_PARTITION, SUMMARY_PARTITION
from spendflow.session import new_database, stored
from spendflow.sources.tables import conform, in_months, load_table, replace_months, set_months


def _log(spark: SparkSession, log_table: str) -> DataFrame:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log_table} (load long, table_name string, kept_in string, month int, "
              "undone boolean) USING parquet")
    return spark.table(log_table)


def _note(spark: SparkSession, log_table: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, spark.table(log_table).schema).coalesce(1).write.insertInto(log_table)


def load_with_undo(lines: DataFrame, tables: LayerTables, log_table: str, mode: str = "any",
                   age_rule: str = "days_365", now: Clock = None) -> None:
    """Raw, curated and summary loads in order, as ``run_pipeline`` does them, but so that they can be undone.

    Before a table is written, the months that the load replaces are copied
    to a table beside it and noted in ``log_table``.  The copies stay until they
    are dropped by whoever needs no undoing that far back.
    """
    spark = lines.sparkSession
    load = (_log(spark, log_table).agg(F.max("load")).first()[0] or 0) + 1

    def replace(rows: DataFrame, table: str, partition: str) -> None:
        rows = stored(conform(rows, spark.table(table).schema), "load")
        months = [r[0] for r in rows.select(partition).distinct().collect()]  # one row per month
        kept_in = f"{table}_before_{load}"
        load_table(spark, kept_in, spark.table(table).where(in_months(partition, months)), partition)
        _note(spark, log_table, [(load, table, kept_in, m, False) for m in months])
        replace_months(rows, table, balance_by=partition)

    replace(raw_rows(lines, now), tables.raw, RAW_PARTITION)
    replace(curated_rows(spark.table(tables.raw), mode, now), tables.curated, CURATED_PARTITION)
    replace(stored_summary(summary_for_rule(spark.table(tables.curated), age_rule, now)), tables.summary,
            SUMMARY_PARTITION)


def undo_last_load(spark: SparkSession, log_table: str) -> list[str]:
    """Put back what the latest load that is not undone yet replaced; returns the tables that it had reached.

    Months that the load brought are dropped, those it did not touch are not
    written.  A load that stopped between two tables is undone as far as it
    came, and an undoing that stopped is simply run again.
    """
    log = _log(spark, log_table)
    undone = log.where("undone").select("load")
    last = log.join(undone, "load", "left_anti").agg(F.max("load")).first()[0]
    if last is None:
        return []
    entries = log.where(F.col("load") == last).collect()  # a row per table and month
    reached = sorted({(e.table_name, e.kept_in) for e in entries})
    for table, kept_in in reached:
        set_months(spark.table(kept_in), table, [e.month for e in entries if e.table_name == table])
    _note(spark, log_table, [(last, None, None, None, True)])
    return [table for table, _ in reached]


def run_load_rollback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two loads of the landing lines, by arrival, of which the second is undone: what each month held and holds again."""
    tables = runs.start_tables(spark, tables_dir, new_database(spark, "load_rollback"))
    lines, log = runs.landing_lines(spark, tables_dir), f"{tables.raw}_loads"
    early = runs.landing_files(spark, tables_dir).where("arrived_at < timestamp '2024-01-01 00:00:00 UTC'")
    load_with_undo(lines.join(early, "landing_file", "left_semi"), tables, log, now="2024-01-01 02:00:00")
    load_with_undo(lines.join(early, "landing_file", "left_anti"), tables, log, now=runs.SNAPSHOT_CLOCK)

    layers = (("raw", tables.raw, RAW_PARTITION, "amt"), ("curated", tables.curated, CURATED_PARTITION, "amt"),
              ("summary", tables.summary, SUMMARY_PARTITION, "soma_valor_transacoes"))

    def totals(layer: str, table: str, month: str, amount: str) -> DataFrame:
        return stored(spark.table(table).groupBy(F.lit(layer).alias("layer"), F.col(month).alias("month")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(amount).cast("decimal(28,2)").alias("amount"),
            F.max("dt_carga").alias("stamp")), f"totals-{layer}")

    loaded = [totals(*layer) for layer in layers]
    undo_last_load(spark, log)
    compared = []
    for before, layer in zip(loaded, layers):
        after = totals(*layer).select(F.col("month").alias("_month"), F.col("rows").alias("_rows"),
                                      F.col("amount").alias("amount_restored"), F.col("stamp").alias("stamp_restored"))
        compared.append(before.join(after, F.col("month").eqNullSafe(F.col("_month")), "left").select(
            "layer", "month", F.col("rows").alias("rows_loaded"), F.coalesce("_rows", F.lit(0).cast("long"))
            .alias("rows_restored"), "amount_restored", "stamp_restored"))
    return compared[0].unionByName(compared[1]).unionByName(compared[2])
