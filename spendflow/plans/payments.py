"""How payments of a card belong together: refunds with their purchases, and payments that recur."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendflow.plans.pipeline import latest_versions
from spendflow.plans.runs import LATEST_BY_TRANS_NUM_SQL, landing_files, landing_lines
from spendflow.session import use_utc

#: Days between two payments of a series, by how often they recur.
INTERVALS = {"weekly": (6, 8), "monthly": (27, 34)}
LEAST_PAYMENT_DAYS = 3

_NAMED = "cc_num <> '' and merchant <> '' and trans_date_trans_time is not null"


def refund_matches(transactions: DataFrame) -> DataFrame:
    """Every refund with the purchase it pays back.

    ``transactions`` holds one row per ``trans_num``.  Refunds (``amt`` < 0)
    choose in order of time, then ``trans_num``: each takes the smallest
    purchase that is earlier, of the same card and merchant and at least as
    large, and that no other refund took; ties go to the latest.  Refunds
    without such a purchase, a card, a merchant or a time stay unmatched.

    Only purchases that a refund could take are compared: those of a card and
    merchant with refunds, not after the last nor smaller than the least of
    them.  They pass a task in order of time, which holds those still open.
    """
    cents = (F.col("amt") * 100).cast("long").alias("cents")
    at = F.unix_micros("trans_date_trans_time").alias("at")
    rows = transactions.select("trans_num", "cc_num", "merchant", "trans_date_trans_time", "amt", at, cents)
    refunds, purchases = rows.where("amt < 0"), rows.where("amt > 0").where(_NAMED)
    pairs = refunds.where(_NAMED).groupBy("cc_num", "merchant").agg(
        F.max("at").alias("last"), F.min(-F.col("cents")).alias("least"))
    columns = ["cc_num", "merchant", "at", "cents", "trans_num"]
    open_to_refunds = purchases.join(pairs, ["cc_num", "merchant"]).where("at < last and cents >= least")

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, arrived = None, {}
        available: list[tuple[int, int]] = []  # (cents, -arrival), so that the latest of equal amounts comes first
        for batch in batches:
            found = []
            for card, merchant, at, cents, number in batch[columns].itertuples(index=False, name=None):
                if (card, merchant) != pair:
                    pair, arrived, available = (card, merchant), {}, []
                    count = 0
                if cents > 0:
                    count += 1
                    arrived[count] = (number, at)
                    insort(available, (cents, -count))
                    continue
                place = bisect_left(available, (-cents,))
                if place < len(available):
                    paid, order = available.pop(place)
                    found.append((number, *arrived.pop(-order), paid))
            yield pd.DataFrame(found, columns=["trans_num", "purchase_trans_num", "purchase_at", "purchase_cents"])

    # At one time refunds come first, as a purchase must be earlier.
    ordered = (refunds.where(_NAMED).select(columns).unionByName(open_to_refunds.select(columns))
               .repartition("cc_num", "merchant")
               .sortWithinPartitions("cc_num", "merchant", "at", F.col("cents") > 0, "trans_num"))
    matches = ordered.mapInPandas(
        match, "trans_num string, purchase_trans_num string, purchase_at long, purchase_cents long")
    return refunds.join(matches, "trans_num", "left").select(
        "trans_num", "cc_num", "merchant", F.col("trans_date_trans_time").alias("refunded_at"),
        (-F.col("amt")).cast("decimal(18,2)").alias("refund_amount"), "purchase_trans_num",
        F.timestamp_micros("purchase_at").alias("purchased_at"),
        (F.col("purchase_cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("purchase_amount"))


def recurring_payments(transactions: DataFrame) -> DataFrame:
    """Series of payments that a card makes to a merchant every week or month.

    A series is a longest run of at least ``LEAST_PAYMENT_DAYS`` neighbouring
    payment days (UTC) whose distances all fit one of ``INTERVALS``.  Payments
    of one day count as one date, and add up.  The payments are first added up
    per day, so a card and merchant have at most one row per day to put in order.
    """
    days = transactions.where("amt > 0").where(_NAMED).groupBy(
        "cc_num", "merchant", F.to_date("trans_date_trans_time").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amt").cast("decimal(28,2)").alias("sum"), F.min("amt").alias("min"),
        F.max("amt").alias("max"))
    in_order = Window.partitionBy("cc_num", "merchant").orderBy("date")
    totals = F.struct("date", "n", "sum", "min", "max")
    gap = F.datediff("date", "before.date")
    frequency = F.coalesce(*[F.when(gap.between(*limits), name) for name, limits in INTERVALS.items()])
    steps = (days.withColumn("before", F.lag(totals).over(in_order)).withColumn("frequency", frequency)
             .withColumn("new", (~F.col("frequency").eqNullSafe(F.lag("frequency").over(in_order))).cast("int"))
             .withColumn("series", F.sum("new").over(in_order)).where("frequency is not null"))
    first = F.min("before")  # the day before the first step; its date is unique, so nothing else is compared
    return steps.groupBy("cc_num", "merchant", "frequency", "series").agg(
        first.alias("first"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("steps"),
        F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.min("min").alias("min"), F.max("max").alias("max")
    ).where(F.col("steps") >= LEAST_PAYMENT_DAYS - 1).select(
        "cc_num", "merchant", "frequency", F.col("first.date").alias("first_date"), "last_date",
        (F.col("n") + F.col("first.n")).alias("payments"),
        (F.col("sum") + F.col("first.sum")).cast("decimal(28,2)").alias("amount"),
        F.least("min", "first.min").alias("min_amount"), F.greatest("max", "first.max").alias("max_amount"))


def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing feed typed, with one row per transaction: the version sent last."""
    use_utc(spark)
    return latest_versions(landing_lines(spark, tables_dir), landing_files(spark, tables_dir))


def run_refund_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds in the landing feed with their purchases; copies and resends count once."""
    return refund_matches(latest_transactions(spark, tables_dir))


def run_recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly payments in the landing feed; copies and resends count once."""
    return recurring_payments(latest_transactions(spark, tables_dir))


RECURRING_PAYMENTS_SQL = (
    f"WITH p AS (SELECT cc_num, merchant, CAST(trans_date_trans_time AS DATE) AS d, amt FROM "
    f"({LATEST_BY_TRANS_NUM_SQL}) WHERE amt > 0 AND cc_num <> '' AND merchant <> '' AND trans_date_trans_time IS NOT "
    "NULL), days AS (SELECT DISTINCT cc_num, merchant, d FROM p), g AS (SELECT *, lag(d) OVER w AS b, CASE WHEN d - "
    "lag(d) OVER w BETWEEN 6 AND 8 THEN 'weekly' WHEN d - lag(d) OVER w BETWEEN 27 AND 34 THEN 'monthly' END AS f, "
    "row_number() OVER w AS i FROM days WINDOW w AS (PARTITION BY cc_num, merchant ORDER BY d)), r AS (SELECT *, i - "
    "row_number() OVER (PARTITION BY cc_num, merchant, f ORDER BY d) AS k FROM g), s AS (SELECT cc_num, merchant, f, "
    "min(b) AS a, max(d) AS z FROM r WHERE f IS NOT NULL GROUP BY cc_num, merchant, f, k HAVING count(*) >= 2) "
    "SELECT s.cc_num, s.merchant, f AS frequency, a AS first_date, z AS last_date, count(*) AS payments, "
    "CAST(sum(amt) AS DECIMAL(28,2)) AS amount, min(amt) AS min_amount, max(amt) AS max_amount FROM s JOIN p ON "
    "p.cc_num = s.cc_num AND p.merchant = s.merchant AND p.d BETWEEN a AND z GROUP BY ALL")
