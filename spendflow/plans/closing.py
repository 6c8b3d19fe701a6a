"""Monthly card spend whose closed months never change: later lines are booked as adjustments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.stamps import month_key
from spendflow.plans import runs
from spendflow.plans.layers import kept_rows
from spendflow.plans.oracle_sql import KEPT_ROWS_SQL
from spendflow.plans.pipeline import pending_files, record_loaded
from spendflow.session import new_database, stored, use_utc
from spendflow.sources.tables import create_table, replace_months

#: Day of the next month at whose start (UTC) a month closes.
CLOSING_DAY = 6


def closes_at(month: Column) -> Column:
    """When a ``yyyyMM`` month closes; NULL, and so never, for NULL."""
    day = F.make_date(F.floor(month / 100).cast("int"), (month % 100).cast("int"), F.lit(CLOSING_DAY))
    return F.add_months(day, 1).cast("timestamp")


def booked_totals(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Transactions and amount per card and the month they are booked in, and the adjustments among them.

    A line is booked in the month of its transaction if its file arrived before
    that month closed, else in the month its file arrived.  Lines without a
    time are booked in the NULL month.  Only listed files count.
    """
    rows = kept_rows(lines).join(files.select("landing_file", "arrived_at"), "landing_file")
    late = F.coalesce(F.col("arrived_at") >= closes_at(F.col("anomes")), F.lit(False))
    booked = rows.select("cc_num", "amt", late.alias("late"),
                         F.when(late, month_key(F.col("arrived_at"))).otherwise(F.col("anomes")).alias("month"))
    adjusted = F.when(F.col("late"), F.col("amt"))
    return booked.groupBy("cc_num", "month").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amt").cast("decimal(28,2)").alias("amount"),
        F.count_if("late").alias("adjustments"), F.sum(adjusted).cast("decimal(28,2)").alias("adjustment_amount"))


def close_months(lines: DataFrame, files: DataFrame, table: str, progress_table: str) -> DataFrame:
    """Bring the booked totals in ``table`` up to date with newly arrived files; returns the table.

    New files can only change months that were open when the first of them
    arrived.  Those are rewritten, closed ones are not.  The files are noted in
    ``progress_table`` after the write, so a stopped run is simply run again.
    """
    spark = lines.sparkSession
    pending = pending_files(spark, files, progress_table)
    totals = booked_totals(lines, files)
    totals = totals.select(*[c for c in totals.columns if c != "month"], "month")
    create_table(spark, table, totals.schema, "month")
    if pending:
        first = files.where(F.col("landing_file") == pending[0]).agg(F.unix_micros(F.min("arrived_at"))).first()[0]
        is_open = F.col("month").isNull() | (F.unix_micros(closes_at(F.col("month"))) > first)
        replace_months(stored(totals.where(is_open), "booked"), table, balance_by="month")
        record_loaded(spark, progress_table, pending)
    return spark.table(table)


def run_month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing feed's spend per card and month booked, closed months kept apart from later adjustments."""
    use_utc(spark)
    table = f"{new_database(spark, 'month_close')}.booked"
    return close_months(runs.landing_lines(spark, tables_dir), runs.landing_files(spark, tables_dir), table,
                        f"{table}_files").select("cc_num", "month", "transactions", "amount", "adjustments",
                                                 "adjustment_amount")


MONTH_CLOSE_SQL = (
    "WITH b AS (SELECT cc_num, amt, anomes, CAST(arrived_at AS TIMESTAMP) AS arrived, coalesce(CAST(arrived_at AS "
    "TIMESTAMP) >= make_date(anomes // 100, anomes % 100, 6) + INTERVAL 1 MONTH, false) AS late FROM "
    f"({KEPT_ROWS_SQL}) JOIN landing_files USING (landing_file)) SELECT cc_num, CASE WHEN late THEN CAST(year(arrived) * "
    "100 + month(arrived) AS INTEGER) ELSE anomes END AS month, count(*) AS transactions, CAST(sum(amt) AS DECIMAL(28,2)) "
    "AS amount, count(*) FILTER (WHERE late) AS adjustments, CAST(sum(amt) FILTER (WHERE late) AS DECIMAL(28,2)) AS "
    "adjustment_amount FROM b GROUP BY 1, 2")
