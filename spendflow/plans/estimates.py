"""Cheap estimates for dashboards: distinct cards, amount percentiles, heavy merchants.

Each is one grouped aggregate whose per-group state is a fixed-size sketch
(HyperLogLog++ for distinct counts, a Greenwald-Khanna summary for
percentiles), so memory per group stays bounded however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.plans.layers import kept_rows
from spendflow.plans.oracle_sql import KEPT_ROWS_SQL
from spendflow.plans.runs import landing_lines
from spendflow.session import use_utc


def approx_distinct_cards_per_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL cards per month (relative standard deviation ``rsd``)."""
    return kept_rows(lines).groupBy("anomes").agg(
        F.approx_count_distinct("cc_num", rsd).cast("double").alias("approx_cards"))


def approx_amount_percentiles_by_category(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per category.

    The rank error is at most n / ``accuracy``, and each value is an amount
    of the category.
    """
    q = F.percentile_approx(F.col("amt"), [0.5, 0.9, 0.99], accuracy)
    return (kept_rows(lines).where(F.col("amt").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def approx_heavy_merchants(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants with more than ``share`` of their month's rows.

    Counts are exact: a grouped count with partial aggregation holds one
    counter per merchant and month per task and spills when that exceeds
    memory, so it is bounded per task and the answer carries no estimation
    error.  Only merchants over the share are returned.
    """
    kept = kept_rows(lines).where(F.col("anomes").isNotNull())
    totals = kept.groupBy("anomes").agg(F.count(F.lit(1)).alias("month_rows"))
    per = (kept.where(F.col("merchant").isNotNull())
           .groupBy("anomes", "merchant").agg(F.count(F.lit(1)).alias("n")))
    return (per.join(totals, "anomes")
            .where(F.col("n") > F.lit(share) * F.col("month_rows"))
            .select("anomes", "merchant", F.col("n").cast("double").alias("approx_rows")))


def _run(report, spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return report(landing_lines(spark, tables_dir))


def run_approx_distinct_cards_per_month(spark, tables_dir):
    return _run(approx_distinct_cards_per_month, spark, tables_dir)


def run_approx_amount_percentiles_by_category(spark, tables_dir):
    return _run(approx_amount_percentiles_by_category, spark, tables_dir)


def run_approx_heavy_merchants(spark, tables_dir):
    return _run(approx_heavy_merchants, spark, tables_dir)


# Exact counterparts, for testing the estimates against their stated error.
EXACT_DISTINCT_CARDS_SQL = (
    f"SELECT anomes, count(DISTINCT cc_num) AS cards FROM ({KEPT_ROWS_SQL}) GROUP BY 1")
EXACT_CATEGORY_AMOUNTS_SQL = (
    f"SELECT category, amt::DOUBLE AS amt FROM ({KEPT_ROWS_SQL}) WHERE amt IS NOT NULL")
EXACT_MERCHANT_SHARES_SQL = (
    f"WITH k AS (SELECT * FROM ({KEPT_ROWS_SQL}) WHERE anomes IS NOT NULL) SELECT anomes, "
    f"merchant, count(*) AS n, (SELECT count(*) FROM k k2 WHERE k2.anomes = k.anomes) AS "
    f"month_rows FROM k WHERE merchant IS NOT NULL GROUP BY anomes, merchant")
