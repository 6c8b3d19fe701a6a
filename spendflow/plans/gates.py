"""Check landing files before they are loaded, and hold back those that fail."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendflow.functions.parsing import is_bad
from spendflow.plans import runs
from spendflow.plans.layers import Clock
from spendflow.plans.pipeline import LayerTables, run_pipeline
from spendflow.plans.quality import LANDING_PARSE_ERRORS_SQL
from spendflow.schemas import LANDING_SCHEMA
from spendflow.session import new_database, stored

#: Lines in a thousand that may hold values that do not type.
MOST_BAD_LINES = 3


def file_checks(lines: DataFrame, files: DataFrame, most_bad: int = MOST_BAD_LINES) -> DataFrame:
    """One row per landing file, listed or received, with the checks it fails (none: it passes).

    ``not_listed``: the manifest does not name it.  ``line_count``: it has another
    number of lines than declared.  ``bad_lines``: more than ``most_bad`` lines
    in a thousand hold a value that does not type.
    """
    bad = reduce(or_, [is_bad(F.col(f.name), f.dataType) for f in LANDING_SCHEMA.fields
                       if not isinstance(f.dataType, StringType)])
    received = lines.groupBy("landing_file").agg(F.count(F.lit(1)).alias("lines"), F.count_if(bad).alias("bad_lines"))
    both = (received.join(files.select("landing_file", "declared_rows", F.lit(True).alias("listed")), "landing_file",
                          "full").fillna(0, ["lines", "bad_lines"]))
    return both.select("landing_file", "declared_rows", "lines", "bad_lines", F.array_compact(F.array(
        F.when(F.col("listed").isNull(), "not_listed"), F.when(F.col("declared_rows") != F.col("lines"), "line_count"),
        F.when(F.col("bad_lines") * 1000 > F.col("lines") * most_bad, "bad_lines"))).alias("failed"))


def gated_load(lines: DataFrame, files: DataFrame, tables: LayerTables, held_table: str, mode: str = "any",
               age_rule: str = "days_365", now: Clock = None, most_bad: int = MOST_BAD_LINES) -> DataFrame:
    """Load the files that pass all checks as one batch through the three tables; returns the summary table.

    All files are checked before any table is written.  ``held_table`` is
    replaced with the files held back and every check each of them failed.
    """
    checks = stored(file_checks(lines, files, most_bad), "file-checks")
    checks.where(F.size("failed") > 0).write.mode("overwrite").saveAsTable(held_table)
    passed = checks.where(F.size("failed") == 0).select("landing_file")
    return run_pipeline(lines.join(passed, "landing_file", "left_semi"), tables, mode, age_rule, now)


def run_gated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing files that pass their checks loaded over the stored tables; returns the summary."""
    tables = runs.start_tables(spark, tables_dir, new_database(spark, "gated_load"))
    return gated_load(runs.landing_lines(spark, tables_dir), runs.landing_files(spark, tables_dir), tables,
                      f"{tables.raw}_held_files", now=runs.SNAPSHOT_CLOCK)


# The three loads over the lines of files that pass; line keys repeat only in copies of a line.
GATED_LOAD_SQL = (
    f"WITH bad AS (SELECT DISTINCT landing_file, line_no FROM ({LANDING_PARSE_ERRORS_SQL})), passing AS MATERIALIZED (SELECT landing_file FROM landing_files f JOIN (SELECT landing_file, "
    "count(*) AS n, count(b.line_no) AS k FROM main.landing_tx LEFT JOIN bad b USING (landing_file, line_no) GROUP BY "
    "landing_file) USING (landing_file) WHERE coalesce(declared_rows, n) = n AND 1000 * k <= 3 * n), landing_tx AS "
    "MATERIALIZED (SELECT * FROM main.landing_tx WHERE landing_file IN (SELECT landing_file FROM passing)) SELECT * FROM "
    f"({runs.END_TO_END_RUN_SQL})")
