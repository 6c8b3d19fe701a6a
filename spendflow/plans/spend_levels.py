"""When a card's usual spending changed: its weekly spend, split where the level shifts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.plans.payments import latest_transactions

#: Fewest weeks for which a level must hold.
LEAST_WEEKS = 4
#: What a further level must explain, in variances of the noise times the logarithm of the weeks.
PENALTY = 3.0
#: Least spread of weekly spend (as a logarithm) that counts as noise, so that steady cards have no tiny shifts.
LEAST_NOISE = 0.1


def levels(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Starts of the stretches, of ``least`` values or more, with the least squared error plus ``penalty`` for each.

    Every last stretch is tried for every prefix, so the result is the best
    there is; of equal ones the last stretch is the longest.
    """
    n = len(values)
    sums, squares = (np.r_[0, np.cumsum(v)] for v in (values, values**2))
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = 0
    for stop in range(min(least, n), n + 1):
        at = np.arange(max(1, stop - least + 1))
        errors = squares[stop] - squares[at] - (sums[stop] - sums[at]) ** 2 / np.maximum(1, stop - at)
        total = best[at] + errors + penalty
        start[stop] = total.argmin()
        best[stop] = total[start[stop]]
    found, stop = [], n
    while stop > 0:
        stop = int(start[stop])
        found.append(stop)
    return found[::-1]


def noise(values: np.ndarray) -> float:
    """Variance of a series around its level: half the mean square of its steps, which a few shifts hardly move."""
    steps = np.diff(values)
    return max(LEAST_NOISE**2, float((steps**2).mean()) / 2 if len(steps) else 0.0)


def spend_change_points(transactions: DataFrame) -> DataFrame:
    """(cc_num, changed_on, weeks_before, weekly_before, weeks_after, weekly_after): shifts of a card's weekly spend.

    Purchases (``amt`` > 0) add up by week from Monday, UTC; weeks without any
    between a card's first and last count as 0.  Levels are found in the
    logarithm of the spend, so that one large purchase is no new level; the
    amounts returned are plain means.  Rows without card, time or amount are
    left out, and cards seen for fewer than 2 * ``LEAST_WEEKS`` weeks have no shifts.

    Sums are made before a card's weeks come together, so a card is one row with
    at most one entry per week, however much it is used.
    """
    weeks = transactions.where("cc_num <> '' and amt > 0 and trans_date_trans_time is not null").groupBy(
        "cc_num", F.to_date(F.date_trunc("week", "trans_date_trans_time")).alias("week")).agg(
        F.sum("amt").cast("double").alias("spent"))
    number = F.floor(F.datediff("week", F.lit("1970-01-05").cast("date")) / 7).cast("int")
    cards = weeks.groupBy("cc_num").agg(F.collect_list(F.struct(number.alias("week"), "spent")).alias("w")).select(
        "cc_num", "w.week", "w.spent")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for card, week, spent in zip(batch["cc_num"], batch["week"], batch["spent"]):
                series = np.zeros(week.max() - week.min() + 1)
                series[week - week.min()] = spent
                logs = np.log1p(series)
                starts = levels(logs, LEAST_WEEKS, PENALTY * noise(logs) * np.log(len(logs) + 1))
                parts = np.split(series, starts[1:])
                rows += [(card, int(week.min()) + at, len(a), a.mean(), len(b), b.mean())
                         for at, a, b in zip(starts[1:], parts, parts[1:])]
            yield pd.DataFrame(rows, columns=["cc_num", "week", "weeks_before", "weekly_before", "weeks_after",
                                              "weekly_after"])

    found = cards.mapInPandas(split, "cc_num string, week int, weeks_before int, weekly_before double, "
                                     "weeks_after int, weekly_after double")
    return found.select("cc_num", F.date_add(F.lit("1970-01-05").cast("date"), F.col("week") * 7).alias("changed_on"),
                        "weeks_before", "weekly_before", "weeks_after", "weekly_after")


def run_spend_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts in the weekly spend of the landing feed's cards; copies and resends count once."""
    return spend_change_points(latest_transactions(spark, tables_dir))
