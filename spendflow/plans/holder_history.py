"""A history of each card's holder details, and purchases read with the details of their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendflow.plans.layers import clean_landing
from spendflow.plans.oracle_sql import CLEAN_LANDING_SQL
from spendflow.plans.runs import landing_lines
from spendflow.session import stored, use_utc

DETAILS = ["first", "last", "gender", "street", "city", "state", "zip", "job", "dob"]
_SPACES = " \t\n\x0b\x0c\r"


def _known(name: str) -> Column:
    """A detail without outer white space; NULL if nothing is left."""
    if name == "dob":
        return F.col(name)
    text = F.btrim(F.col(name), F.lit(_SPACES))
    return F.when(text != "", text)


def holder_periods(rows: DataFrame) -> DataFrame:
    """Periods in which a card's holder details stayed the same, with the lines in them.

    ``rows`` are cleaned landing rows with their line keys; those without card or
    time are left out.  Of lines at one time the last (by file, then line) gives
    the details, and a missing one keeps its last known value.  Letter case and
    outer white space make no difference.  ``valid_to`` is the start of the next
    period, NULL for the last.

    A card may hold a large share of all lines, so its lines are put in order
    day by day.  Only what was known at the end of each day, and the pieces of
    periods within days, are put in order per card.
    """
    times = rows.where("cc_num <> '' and trans_date_trans_time is not null").groupBy(
        "cc_num", F.col("trans_date_trans_time").alias("at")).agg(
        F.max(F.struct("landing_file", "line_no", *[_known(d).alias(d) for d in DETAILS])).alias("r"),
        F.count(F.lit(1)).alias("lines"))
    times = stored(times.select("cc_num", F.to_date("at").alias("day"), "at", "lines",
                                *[f"r.{d}" for d in DETAILS]), "holder-times")
    known = times.groupBy("cc_num", "day").agg(
        *[F.max_by(d, F.when(F.col(d).isNotNull(), F.col("at"))).alias(d) for d in DETAILS])
    before = Window.partitionBy("cc_num").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.select("cc_num", "day", F.count(F.lit(1)).over(before).alias("earlier_days"),
                           F.struct(*[F.last(d, True).over(before).alias(d) for d in DETAILS]).alias("carried"))

    day = Window.partitionBy("cc_num", "day").orderBy("at")
    filled = times.join(carried, ["cc_num", "day"]).select(
        "cc_num", "day", "at", "lines", "earlier_days", "carried",
        F.struct(*[F.coalesce(F.last(d, True).over(day), f"carried.{d}").alias(d) for d in DETAILS]).alias("now"))
    previous = filled.withColumn("previous", F.coalesce(F.lag("now").over(day), "carried"))
    differs = F.lit(False)
    for d in DETAILS:
        differs |= ~F.lower(F.col(f"now.{d}").cast("string")).eqNullSafe(F.lower(F.col(f"previous.{d}").cast("string")))
    first = (F.col("earlier_days") == 0) & (F.row_number().over(day) == 1)
    marked = previous.withColumn("starts", (first | differs).cast("int"))
    pieces = marked.withColumn("piece", F.sum("starts").over(day)).groupBy("cc_num", "day", "piece").agg(
        F.min(F.struct("at", "starts", "now")).alias("head"), F.sum("lines").alias("lines"))

    card = Window.partitionBy("cc_num").orderBy("head.at")
    periods = pieces.withColumn("period", F.sum("head.starts").over(card)).groupBy("cc_num", "period").agg(
        F.min("head").alias("head"), F.sum("lines").alias("lines"))
    return periods.select("cc_num", F.col("head.at").alias("valid_from"), F.lead("head.at").over(card).alias("valid_to"),
                          "head.now.*", "lines")


def run_cardholder_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holder details of every card in the landing feed over time."""
    use_utc(spark)
    return holder_periods(clean_landing(landing_lines(spark, tables_dir)))


_STRIPPED = "nullif(trim({0}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')"
_NOW = ", ".join(f'last_value("{d}" IGNORE NULLS) OVER w AS "{d}"' for d in DETAILS)
_SAME = " AND ".join(f'lower(CAST("{d}" AS VARCHAR)) IS NOT DISTINCT FROM lower(CAST(lag("{d}") OVER w AS VARCHAR))'
                     for d in DETAILS)
CARDHOLDER_HISTORY_SQL = (
    "WITH r AS (SELECT cc_num, trans_date_trans_time AS t, count(*) OVER (PARTITION BY cc_num, trans_date_trans_time) AS n, "
    + ", ".join(f'"{d}"' if d == "dob" else _STRIPPED.format(f'"{d}"') + f' AS "{d}"' for d in DETAILS)
    + f" FROM ({CLEAN_LANDING_SQL}) WHERE cc_num <> '' AND trans_date_trans_time IS NOT NULL QUALIFY row_number() OVER "
      "(PARTITION BY cc_num, trans_date_trans_time ORDER BY landing_file DESC, line_no DESC) = 1), "
      f"f AS (SELECT cc_num, t, n, {_NOW} FROM r WINDOW w AS (PARTITION BY cc_num ORDER BY t)), "
      f"s AS (SELECT *, row_number() OVER w = 1 OR NOT ({_SAME}) AS starts FROM f WINDOW w AS (PARTITION BY cc_num ORDER BY "
      "t)), p AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY cc_num ORDER BY t) AS k FROM s), "
      "q AS (SELECT cc_num, min(t) AS valid_from, "
    + ", ".join(f'arg_min_null("{d}", t) AS "{d}"' for d in DETAILS)
    + ", CAST(sum(n) AS BIGINT) AS lines FROM p GROUP BY cc_num, k) SELECT cc_num, valid_from, lead(valid_from) OVER "
      "(PARTITION BY cc_num ORDER BY valid_from) AS valid_to, "
    + ", ".join(f'"{d}"' for d in DETAILS) + ", lines FROM q")
