"""Load a folder of landing CSV files into the raw table, each as a load of its own in order of arrival.

Files that wait are loaded in batches that leave what loading them one after the
other would: a month ends with the rows of the last file that holds it.  Before
rows are written, the files' figures (lines, untypable values, raw rows each one
replaces) go to a log table; once they are written, the files are recorded as
loaded.  A restart skips recorded files and redoes an interrupted batch with the
figures already logged, so table and log end as after an uninterrupted run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spendflow.plans import pipeline
from spendflow.plans.layers import Clock, raw_rows
from spendflow.schemas import RAW_PARTITION, RAW_SCHEMA
from spendflow.session import stored
from spendflow.sources.landing import bad_fields, feed_files, read_feed_file
from spendflow.sources.tables import create_table, replace_months

#: Waiting files that are loaded together.
FILES_AT_ONCE = 50

LOG_SCHEMA = StructType([StructField(name, LongType()) for name in (
    "lines", "bad_values", "months", "rows_removed", "rows_after")] + [StructField("landing_file", StringType())])


@dataclass(frozen=True)
class FeedTables:
    """The raw table and, beside it, what each load leaves about its files."""

    raw: str

    @property
    def quarantine(self) -> str:
        return f"{self.raw}_quarantine"

    @property
    def loaded(self) -> str:
        return f"{self.raw}_loaded_files"

    @property
    def log(self) -> str:
        return f"{self.raw}_feed_log"


def load_feed(spark: SparkSession, folder: str, files: DataFrame, tables: FeedTables,
              now: Clock = None, stop_after: int | None = None) -> DataFrame:
    """Load the CSV files below ``folder`` that ``files`` lists, in arrival order; returns the log.

    ``stop_after`` ends the run after that many files, as a stop would.  Listed
    files that are not there, and files that are not listed, are never recorded
    as loaded, so they load once they are both.  See :func:`feed_log` for the result.
    """
    create_table(spark, tables.raw, RAW_SCHEMA, RAW_PARTITION)
    create_table(spark, tables.log, LOG_SCHEMA, "landing_file")
    found = feed_files(spark, folder)
    waiting = [n for n in dict.fromkeys(pipeline.pending_files(spark, files, tables.loaded)) if n in found]
    waiting = waiting[:stop_after]
    logged = {r[0] for r in spark.table(tables.log).select("landing_file").collect()}
    # An interrupted batch is finished first, as its figures are those of files loaded next.
    started = [n for n in waiting if n in logged]
    others = [n for n in waiting if n not in logged]
    for names in [started, *[others[i:i + FILES_AT_ONCE] for i in range(0, len(others), FILES_AT_ONCE)]]:
        if not names:
            continue
        lines = stored(reduce(DataFrame.unionByName, [read_feed_file(spark, found[n], n) for n in names]), "feed-files")
        months = stored(_months(lines, now), "feed-months")
        errors = pipeline.quarantine(lines, tables.quarantine, months)
        if names is not started:
            before = {r[0]: r[1] for r in spark.table(tables.raw).groupBy(RAW_PARTITION).count().collect()}
            figures = spark.createDataFrame(_figures(months, errors, names, before), LOG_SCHEMA)
            replace_months(figures.coalesce(1), tables.log)
        replace_months(pipeline.last_file_per_month(lines, files, names, now, months), tables.raw)
        pipeline.record_loaded(spark, tables.loaded, names)
    return feed_log(spark, found, files, tables, now)


def _months(lines: DataFrame, now: Clock) -> DataFrame:
    """The months that each landing file holds, with their lines."""
    return raw_rows(lines, now, keep_line_keys=True).groupBy("landing_file", RAW_PARTITION).count()


def _figures(held: DataFrame, errors: DataFrame, names: list[str], before: dict[int | None, int] | None) -> list[tuple]:
    """The log rows of files that are loaded in this order over a table with ``before`` rows per month.

    ``held`` has their months (see :func:`_months`) and ``errors`` the values that
    do not type.  Without ``before`` (files that are not loaded) no raw rows are counted.
    """
    months: dict[str, dict[int | None, int]] = {n: {} for n in names}
    # One row per file and month.
    for r in held.collect():
        months[r[0]][r[1]] = r[2]
    bad = {r[0]: r[1] for r in errors.groupBy("landing_file").count().collect()}
    rows = []
    for name in names:
        total, removed, after = sum(months[name].values()), None, None
        if before is not None:
            removed = sum(before.get(m, 0) for m in months[name])
            before = before | months[name]
            after = sum(before.values())
        rows.append((total, bad.get(name, 0), len(months[name]), removed, after, name))
    return rows


def feed_log(spark: SparkSession, found: dict[str, str], files: DataFrame, tables: FeedTables,
             now: Clock = None) -> DataFrame:
    """One row per file that is listed or there: arrival, status and figures.

    ``status`` is ``loaded``, ``waiting`` (listed and there, not loaded yet),
    ``missing`` (listed, not there) or ``unlisted`` (there, not listed).
    """
    listed = files.groupBy("landing_file").agg(F.min("arrived_at").alias("arrived_at"))
    there = spark.createDataFrame([(n,) for n in found], "landing_file string").coalesce(1)
    unlisted = [r[0] for r in there.join(listed, "landing_file", "left_anti").collect()]
    lines_of = {n: read_feed_file(spark, found[n], n) for n in unlisted}
    figures = spark.table(tables.log).unionByName(spark.createDataFrame(
        [row for n, lines in lines_of.items() for row in _figures(_months(lines, now), bad_fields(lines), [n], None)],
        LOG_SCHEMA))
    done = spark.table(tables.loaded).select("landing_file", F.lit(True).alias("_loaded")).distinct()
    rows = (listed.withColumn("_listed", F.lit(True))
            .join(there.withColumn("_there", F.lit(True)), "landing_file", "full")
            .join(done, "landing_file", "left").join(figures, "landing_file", "left"))
    status = (F.when(F.col("_listed").isNull(), "unlisted").when(F.col("_loaded"), "loaded")
              .when(F.col("_there"), "waiting").otherwise("missing"))
    count = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return rows.select("landing_file", "arrived_at", status.alias("status"), count("lines"), count("bad_values"),
                       count("months"), *[F.when(F.col("_loaded"), F.col(c)).alias(c)
                                          for c in ("rows_removed", "rows_after")])
