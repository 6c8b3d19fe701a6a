"""Stored-table jobs: each layer load, and pipelines that chain them.

Every write replaces only the months present in its new rows (see
:mod:`spendflow.sources.tables`).  Table names, validity rule, age rule and
clock are parameters, so one pipeline serves every owner's set of tables.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.validity import is_valid
from spendflow.plans.layers import Clock, curated_rows, raw_rows, summary_for_rule, summary_rows
from spendflow.schemas import (
    CURATED_PARTITION,
    CURATED_SCHEMA,
    LINE_KEYS,
    RAW_COLUMNS,
    RAW_PARTITION,
    RAW_SCHEMA,
    SUMMARY_PARTITION,
    SUMMARY_SCHEMA,
)
from spendflow.session import scratch_path, stored
from spendflow.sources.landing import bad_fields
from spendflow.sources.tables import (
    adopt_months,
    create_table,
    drop_months,
    in_months,
    managed_folder,
    noting_months,
    replace_months,
    replace_table,
    set_months,
)


@dataclass(frozen=True)
class LayerTables:
    """Names of one owner's raw, curated and summary tables.

    The three must differ: a load that read and rewrote the same table would
    silently corrupt it.
    """

    raw: str
    curated: str
    summary: str

    def __post_init__(self) -> None:
        names = [self.raw.lower(), self.curated.lower(), self.summary.lower()]
        if len(set(names)) != 3:
            raise ValueError(f"raw, curated and summary tables must be distinct: {names}")


def create_layer_tables(spark: SparkSession, tables: LayerTables) -> None:
    """Create any of the three tables that does not exist yet."""
    create_table(spark, tables.raw, RAW_SCHEMA, RAW_PARTITION)
    create_table(spark, tables.curated, CURATED_SCHEMA, CURATED_PARTITION)
    create_table(spark, tables.summary, SUMMARY_SCHEMA, SUMMARY_PARTITION)


def quarantine(lines: DataFrame, table: str, files: DataFrame | None = None) -> DataFrame:
    """Store the field values that do not type in ``table``, created if missing, and return them.

    The table is partitioned by landing file and a file's values replace those
    of an earlier load of it, so loading a file again repeats nothing and a
    corrected file leaves none.  ``files`` names the landing files of ``lines``,
    if they are known, and spares reading the lines for them.
    """
    errors = bad_fields(lines).select("line_no", "field", "raw_value", "landing_file")
    create_table(lines.sparkSession, table, errors.schema, "landing_file")
    errors = stored(errors, "quarantine")
    replace_months(errors, table, balance_by="landing_file")
    # Names of files that have no errors any more.
    corrected = (lines.sparkSession.table(table).select("landing_file").distinct()
                 .join((lines if files is None else files).select("landing_file"), "landing_file", "left_semi")
                 .join(errors.select("landing_file"), "landing_file", "left_anti").collect())
    drop_months(lines.sparkSession, table, [r.landing_file for r in corrected])
    return errors


def ingest(lines: DataFrame, raw_table: str, now: Clock = None, quarantine_table: str | None = None) -> None:
    """Raw load: type, trim and stamp a landing batch; replace its months.

    With ``quarantine_table``, values that the load turns into NULL are kept there.
    """
    if quarantine_table is not None:
        quarantine(lines, quarantine_table)
    replace_months(raw_rows(lines, now), raw_table)


def _rows_in(spark: SparkSession, table: str, months: Sequence[int | None] | None) -> DataFrame:
    rows = spark.table(table)
    return rows if months is None else rows.where(in_months(rows.columns[-1], months))


def curate(spark: SparkSession, raw_table: str, curated_table: str, mode: str = "any",
           now: Clock = None, months: Sequence[int | None] | None = None) -> None:
    """Curated load: the whole raw table (or its ``months``), filtered and renamed; replaces its months."""
    replace_months(curated_rows(_rows_in(spark, raw_table, months), mode, now), curated_table)


def summarize(spark: SparkSession, curated_table: str, summary_table: str,
              age_rule: str = "days_365", now: Clock = None, months: Sequence[int | None] | None = None) -> None:
    """Summary load: the whole curated table (or its ``months``) summarized; replaces its months."""
    replace_months(summary_for_rule(_rows_in(spark, curated_table, months), age_rule, now), summary_table,
                   balance_by=SUMMARY_PARTITION)


def run_pipeline(lines: DataFrame, tables: LayerTables, mode: str = "any",
                 age_rule: str = "days_365", now: Clock = None,
                 months: Sequence[int | None] | None = None) -> DataFrame:
    """Raw, curated and summary loads in order, through the stored tables.

    Returns the summary table.  Rerunning with the same clock and batch
    leaves all three tables unchanged.  With ``months``, those of the batch, the
    other months are taken to be curated and summarized already.
    """
    spark = lines.sparkSession
    ingest(lines, tables.raw, now)
    curate(spark, tables.raw, tables.curated, mode, now, months)
    summarize(spark, tables.curated, tables.summary, age_rule, now, months)
    return spark.table(tables.summary)


def rebuild_summary(spark: SparkSession, curated_table: str, summary_table: str,
                    now: Clock = None, location: str | None = None) -> DataFrame:
    """Recompute the summary from the curated table and replace it whole.

    The summary table is created, partitioned by month, if it is missing
    (managed, or at ``location``).  No earlier row survives, whatever the
    session's overwrite mode; later month loads still replace only their
    months.
    """
    create_table(spark, summary_table, SUMMARY_SCHEMA, SUMMARY_PARTITION, location)
    replace_table(summary_rows(spark.table(curated_table), now), summary_table)
    return spark.table(summary_table)


# --- loads in arrival order, with a record of committed files -------------------

def _progress_table(spark: SparkSession, name: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (landing_file string, loaded_at timestamp) "
        "USING parquet"
    )


def pending_files(spark: SparkSession, files: DataFrame, progress_table: str) -> list[str]:
    """Listed landing files not yet recorded as loaded, in arrival order.

    Ties in arrival time go by file name.  Only file names reach the driver.
    """
    _progress_table(spark, progress_table)
    done = spark.table(progress_table).select("landing_file")
    rows = (files.join(done, "landing_file", "left_anti")
            .orderBy("arrived_at", "landing_file").select("landing_file").collect())
    return [r.landing_file for r in rows]


def record_loaded(spark: SparkSession, progress_table: str, names: list[str]) -> None:
    rows = spark.range(0, 1, 1, 1).select(F.explode(F.lit(names)).alias("landing_file"),
                                          F.current_timestamp().alias("loaded_at"))
    rows.write.insertInto(progress_table)


def lines_by_file(lines: DataFrame, names: list[str]) -> Callable[[str], DataFrame]:
    """The lines of each of the files ``names``, stored by file in one pass.

    A load then reads its own file only, however many others wait.
    """
    if len(names) < 2:
        return lambda name: lines.where(F.col("landing_file") == F.lit(name))
    path = scratch_path(lines.sparkSession, "waiting-files")
    # By checksum, as names can be empty or too long for a folder.
    waiting = lines.where(F.col("landing_file").isin(names)).withColumn("_file", F.md5("landing_file"))
    waiting.repartition("_file").write.partitionBy("_file").parquet(path)
    kept = lines.sparkSession.read.schema(waiting.schema).parquet(path)
    return lambda name: kept.where(F.col("_file") == hashlib.md5(name.encode()).hexdigest()).drop("_file")


def raw_months_by_file(lines: DataFrame, names: list[str], raw_table: str, folder: str,
                       now: Clock) -> dict[str, dict[int | None, str]]:
    """Raw rows of the files ``names``, written below the table's ``folder`` in one pass.

    Returns the folder of every month by file.
    """
    path = f"{folder}/_loads-{uuid.uuid4().hex[:12]}"  # not read as part of the table
    waiting = lines.where(F.col("landing_file").isin(names))
    # By checksum, as names can be empty or too long for a folder.
    rows = raw_rows(waiting, now, keep_line_keys=True).select(
        F.md5("landing_file").alias("_file"),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in lines.sparkSession.table(raw_table).schema])
    rows.hint("rebalance", "_file", RAW_PARTITION).write.partitionBy("_file", RAW_PARTITION).parquet(path)
    # One row per file and month.
    written = lines.sparkSession.read.schema(rows.schema).parquet(path).select("_file", RAW_PARTITION).distinct()
    months: dict[str, dict[int | None, str]] = {}
    for file, month in written.collect():
        value = "__HIVE_DEFAULT_PARTITION__" if month is None else month
        months.setdefault(file, {})[month] = f"{path}/_file={file}/{RAW_PARTITION}={value}"
    return {n: months.get(hashlib.md5(n.encode()).hexdigest(), {}) for n in names}


def ingest_by_arrival(lines: DataFrame, files: DataFrame, raw_table: str,
                      progress_table: str, now: Clock = None,
                      stop_after: int | None = None, catch_up: bool = False) -> DataFrame:
    """Load landing files one at a time in arrival order into the raw table.

    Each file is its own load and replaces the months it contains.  A file is
    recorded in ``progress_table`` once its write has committed, so a restart
    skips committed files and redoes one whose write was interrupted (a month
    rewrite is idempotent).  With a fixed clock and a table that owns its files,
    the rows of all pending files are typed and written in one pass; a load then
    only puts its file's months in place.  ``stop_after`` ends the run after that many files,
    as a stop would.  With ``catch_up`` a backlog of pending files is loaded
    in one job and one write that leaves exactly what the one-by-one loads
    would, then all of them are recorded: one distributed job instead of one
    per file when many files wait.  Returns the raw table.
    """
    spark = lines.sparkSession
    pending = pending_files(spark, files, progress_table)[:stop_after]
    if catch_up and pending:
        replace_months(last_file_per_month(lines, files, pending, now), raw_table)
        record_loaded(spark, progress_table, pending)
        return spark.table(raw_table)
    folder = managed_folder(spark, raw_table) if now is not None and len(pending) > 1 else None
    if folder is not None:
        months = raw_months_by_file(lines, pending, raw_table, folder, now)
        for name in pending:
            adopt_months(spark, raw_table, months.pop(name, {}))
            record_loaded(spark, progress_table, [name])
        return spark.table(raw_table)
    lines_of = lines_by_file(lines, pending)
    for name in pending:
        ingest(lines_of(name), raw_table, now)
        record_loaded(spark, progress_table, [name])
    return spark.table(raw_table)


def last_file_per_month(lines: DataFrame, files: DataFrame, names: list[str],
                         now: Clock, held: DataFrame | None = None) -> DataFrame:
    """Raw rows that loading ``names`` one by one, in arrival order, would leave.

    Each month ends with the rows of the last of those files that holds it,
    so one month-replacing write of these rows equals the per-file loads.
    ``held`` has the months of each ``landing_file``, if they are known, and
    spares reading the lines for them.  The last files are stored first: Spark
    then knows how few they are and joins them without shuffling the rows.
    """
    arrived = files.select("landing_file", "arrived_at").where(F.col("landing_file").isin(names))
    rows = raw_rows(lines, now, keep_line_keys=True).join(arrived, "landing_file")
    final = stored((rows if held is None else held.join(arrived, "landing_file")).groupBy(
        F.col("anomes").alias("_month")).agg(F.max(F.struct("arrived_at", "landing_file")).alias("_final")), "last-files")
    keep = rows.join(final, F.col("anomes").eqNullSafe(F.col("_month"))).where(
        F.col("landing_file") == F.col("_final.landing_file"))
    return keep.select(*RAW_COLUMNS)


def run_by_arrival(lines: DataFrame, files: DataFrame, tables: LayerTables,
                   progress_table: str, mode: str = "any", age_rule: str = "days_365",
                   now: Clock = None, stop_after: int | None = None,
                   catch_up: bool = False) -> DataFrame:
    """The three-layer pipeline once per landing file, in arrival order.

    After each file the raw, curated and summary tables are written, then the
    file is recorded; a restart skips recorded files and redoes a partial one.
    The first file's run curates and summarizes all months.  After it only the
    months a file replaces can change, so later runs take just those, unless the
    clock moves on and every run stamps all months anew.
    With ``catch_up`` a backlog of pending files is applied in one pass that
    leaves the same three tables as the file-by-file runs.  Returns the
    summary table.
    """
    spark = lines.sparkSession
    pending = pending_files(spark, files, progress_table)[:stop_after]
    if catch_up and pending:
        _catch_up_layers(lines, pending, tables, mode, age_rule, now)
        record_loaded(spark, progress_table, pending)
        return spark.table(tables.summary)
    lines_of = lines_by_file(lines, pending)
    for name in pending:
        batch, months = lines_of(name), None
        if now is not None and name != pending[0]:
            months = [r[0] for r in raw_rows(batch, now).select(RAW_PARTITION).distinct().collect()]
        run_pipeline(batch, tables, mode, age_rule, now, months)
        record_loaded(spark, progress_table, [name])
    return spark.table(tables.summary)


def _catch_up_layers(lines: DataFrame, names: list[str], tables: LayerTables, mode: str,
                     age_rule: str, now: Clock) -> None:
    """Leave the three tables as running the pipeline once per file of ``names`` would.

    Per month, the raw table ends with the rows of the last file holding it.
    The curated month ends as the curation of the latest raw version of that
    month that had valid rows while it was current: a file's rows, or the
    stored raw rows if they were still current after the first file; if no
    version had valid rows the curated month is untouched.  The summary is
    then rebuilt from the whole curated table, as the last file's run does.
    """
    spark = lines.sparkSession
    ranks = spark.createDataFrame([(n, i) for i, n in enumerate(names, 1)],
                                  "landing_file string, _rank int")
    batch = raw_rows(lines, now, keep_line_keys=True).join(ranks, "landing_file")
    valid = F.coalesce(is_valid(mode), F.lit(False))
    versions = batch.groupBy("anomes", "_rank").agg(F.max(valid).alias("_ok")).groupBy(
        F.col("anomes").alias("_m")).agg(
        F.max("_rank").alias("_last"), F.min("_rank").alias("_first"),
        F.max(F.when(F.col("_ok"), F.col("_rank"))).alias("_last_ok"))
    month = F.col("anomes").eqNullSafe(F.col("_m"))
    stored_raw = spark.table(tables.raw)
    from_files = (batch.join(versions, month)
                  .where(F.col("_rank") == F.col("_last_ok")).select(*RAW_COLUMNS))
    stored_current = (stored_raw.join(versions, month, "left")
                      .where(F.col("_m").isNull() | (F.col("_first") > 1))
                      .where(F.col("_last_ok").isNull()).select(*RAW_COLUMNS))
    curated = curated_rows(from_files.unionByName(stored_current), mode, now).checkpoint(
        eager=True)
    final_raw = (batch.join(versions, month).where(F.col("_rank") == F.col("_last"))
                 .select(*RAW_COLUMNS))
    # Curated first: it derives from the stored raw rows, which a rerun after a stop must still find.
    replace_months(curated, tables.curated)
    replace_months(final_raw, tables.raw)
    summarize(spark, tables.curated, tables.summary, age_rule, now)


# --- one current row per transaction number ------------------------------------

def _arrival_order(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines with the arrival time of their file (NULL for unlisted files)."""
    return lines.join(files.select("landing_file", "arrived_at"), "landing_file", "left")


def latest_versions(lines: DataFrame, files: DataFrame, now: Clock = None) -> DataFrame:
    """One row per non-NULL trans_num: the last version sent.

    The latest line is the one from the file that arrived last (unlisted files
    count as oldest; ties go to the larger file name), then the larger line
    number.  ``max_by`` over the whole typed row is a partial aggregate, so a
    transaction number sent very many times is reduced map-side before the
    shuffle.
    """
    typed = raw_rows(lines, now, keep_line_keys=True)
    ordered = _arrival_order(typed, files).where(F.col("trans_num").isNotNull())
    row_cols = [*LINE_KEYS, *RAW_COLUMNS]
    best = ordered.groupBy("trans_num").agg(
        F.max_by(F.struct(*row_cols),
                 F.struct(F.col("arrived_at"), F.col("landing_file"), F.col("line_no"))).alias("r")
    )
    return best.select("r.*")


def merged_months(lines: DataFrame, files: DataFrame, raw_table: str,
                  now: Clock = None) -> tuple[list[int | None], DataFrame]:
    """The months of the raw table that merging a batch by trans_num changes, and all their rows after it.

    Nothing is written to the table, and the rows are still to be read from it.
    A month changes if a row is added to it or replaced in it.
    """
    stored_rows, number = lines.sparkSession.table(raw_table), F.col("trans_num")
    # Said of the text sent too, so that Parquet files skip what has no such lines.
    no_key = raw_rows(lines.where(number.isNull() | (number == "")), now).where(number.isNull())
    incoming, months_in = noting_months(
        latest_versions(lines, files, now).select(*RAW_COLUMNS).unionByName(no_key))
    incoming = stored(incoming, "merge")
    leaving, months_out = noting_months(stored_rows.join(
        incoming.where(number.isNotNull()), "trans_num", "left_semi").select("trans_num", RAW_PARTITION))
    leaving = stored(leaving, "replaced")
    months = list(months_in() | months_out())
    here = stored_rows.where(in_months(RAW_PARTITION, months))
    added = incoming.where(number.isNull()).distinct().alias("added")
    same = [F.col(f"here.{c}").eqNullSafe(F.col(f"added.{c}")) for c in RAW_COLUMNS]
    kept = here.where(number.isNotNull()).join(leaving, "trans_num", "left_anti").unionByName(
        here.where(number.isNull()).alias("here").join(added, same, "left_anti"))
    return months, kept.select(*RAW_COLUMNS).unionByName(incoming)


def upsert_by_trans_num(lines: DataFrame, files: DataFrame, raw_table: str,
                        now: Clock = None) -> DataFrame:
    """Merge a landing batch into the raw table keyed by trans_num.

    The latest version of each incoming trans_num replaces every stored row
    with that trans_num, whatever its month, or is added; stored rows with no
    incoming trans_num stay, repeats included.  Lines without a trans_num are
    added once: stored rows without one that equal them in every column, the
    load stamp included, are from an earlier run of the batch and replaced.
    Only the months that gain or lose rows are read and rewritten; a month left
    without rows is dropped.  Returns the raw table.
    """
    months, rows = merged_months(lines, files, raw_table, now)
    set_months(rows, raw_table, months)
    return lines.sparkSession.table(raw_table)
