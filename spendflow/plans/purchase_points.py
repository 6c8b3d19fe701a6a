"""Merchants where cards were probably copied: unusually many of their cards had fraud later."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spendflow.plans.layers import clean_landing
from spendflow.plans.oracle_sql import CLEAN_LANDING_SQL
from spendflow.plans.runs import landing_lines
from spendflow.session import stored, use_utc


def _log_factorial(n: int) -> np.longdouble:
    """log n!, exact enough that differences of large ones keep their digits."""
    if n < 64:
        return np.log(np.arange(1, n + 1, dtype=np.longdouble)).sum()
    x = np.longdouble(n + 1)
    return ((x - 0.5) * np.log(x) - x + np.log(2 * np.pi * np.longdouble(1)) / 2
            + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5))


def _log_ways(n: int, k: int) -> np.longdouble:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def chance_of_as_many(victims: int, drawn: int, all_victims: int, population: int) -> float:
    """Chance that ``drawn`` of ``population`` cards, taken at random, hold at least ``victims`` of ``all_victims``."""
    least, most = max(0, drawn + all_victims - population), min(drawn, all_victims)
    if victims <= least:
        return 1.0

    def chance(k: int) -> float:
        return float(np.exp(_log_ways(all_victims, k) + _log_ways(population - all_victims, drawn - k)
                            - _log_ways(population, drawn)))

    # The terms shrink away from the mean, so the side that does not hold it is added up.
    above = victims > drawn * all_victims / population
    k = victims if above else victims - 1
    term = total = chance(k)
    while (k < most if above else k > least) and term > total * 1e-17:
        if above:
            term *= (all_victims - k) * (drawn - k) / ((k + 1) * (population - all_victims - drawn + k + 1))
            k += 1
        else:
            term *= k * (population - all_victims - drawn + k) / ((all_victims - k + 1) * (drawn - k + 1))
            k -= 1
        total += term
    return min(1.0, total) if above else max(0.0, 1.0 - total)


def common_purchase_points(rows: DataFrame) -> DataFrame:
    """Per merchant, how many cards visited it, how many of them had fraud later, and how likely that is by chance.

    ``rows`` are cleaned landing rows.  A visit is a purchase not marked as
    fraud; of cards with fraud only visits before the first fraud count.  Rows
    without card, merchant or time are left out.  Each card and merchant is
    reduced to its first visit before anything is joined.
    """
    known = rows.where("cc_num <> '' and merchant is not null and trans_date_trans_time is not null")
    time, fraud = F.col("trans_date_trans_time"), F.coalesce(F.col("is_fraud") == 1, F.lit(False))
    pairs = stored(known.groupBy("cc_num", "merchant").agg(
        F.min(F.when(fraud, time)).alias("fraud_at"), F.min(F.when(~fraud & (F.col("amt") > 0), time)).alias("visit_at")),
        "first-visits")
    first_fraud = pairs.groupBy("cc_num").agg(F.min("fraud_at").alias("first_fraud"))
    visits = stored(pairs.where("visit_at is not null").select("cc_num", "merchant", "visit_at")
                    .join(first_fraud, "cc_num").where("first_fraud is null or visit_at < first_fraud")
                    .select("cc_num", "merchant", F.col("first_fraud").isNotNull().alias("victim")), "visits")
    cards = visits.groupBy("cc_num").agg(F.max("victim").alias("victim"))
    population, victims = cards.agg(F.count(F.lit(1)), F.count_if("victim")).first()

    @F.pandas_udf(DoubleType())
    def p_value(found: pd.Series, drawn: pd.Series) -> pd.Series:
        return pd.Series([chance_of_as_many(v, n, victims, population) for v, n in zip(found, drawn)], dtype=float)

    return visits.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if("victim").alias("victims")).select(
        "merchant", "cards", "victims", (F.col("cards") * victims / (population or 1)).alias("expected"),
        p_value("victims", "cards").alias("p_value"))


def run_common_purchase_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants of the landing feed by how many of their cards had fraud later."""
    use_utc(spark)
    return common_purchase_points(clean_landing(landing_lines(spark, tables_dir)))


# The counts, without the p-value.
PURCHASE_POINT_COUNTS_SQL = (
    f"WITH r AS (SELECT * FROM ({CLEAN_LANDING_SQL}) WHERE cc_num <> '' AND merchant IS NOT NULL AND "
    "trans_date_trans_time IS NOT NULL), f AS (SELECT cc_num, min(trans_date_trans_time) AS t FROM r WHERE is_fraud = 1 "
    "GROUP BY cc_num), v AS (SELECT DISTINCT r.cc_num, merchant, t IS NOT NULL AS victim FROM r LEFT JOIN f USING "
    "(cc_num) WHERE amt > 0 AND is_fraud IS DISTINCT FROM 1 AND (t IS NULL OR trans_date_trans_time < t)) SELECT merchant, "
    "count(*) AS cards, count(*) FILTER (WHERE victim) AS victims, count(*) * (SELECT count(DISTINCT cc_num) FILTER "
    "(WHERE victim) / count(DISTINCT cc_num) FROM v) AS expected FROM v GROUP BY merchant")
