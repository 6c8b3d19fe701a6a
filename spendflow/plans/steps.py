"""Single steps of the loads, each run alone over the snapshot tables.

These let a user see what one step does to real rows: a scan, a write, a
projection, a filter, a grouping, a measure or a scalar function.  The full
loads chain the same steps (see :mod:`spendflow.plans.layers`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.measures import count_present, count_rows, sum_money, sum_wide
from spendflow.functions.stamps import (
    age_calendar,
    age_days365,
    load_stamp_of,
    month_key,
    run_date,
)
from spendflow.functions.validity import card_present, positive_amount
from spendflow.operators.transforms import keep_valid, trim_strings
from spendflow.plans.layers import summary_rows, summary_rows_by_load
from spendflow.plans.oracle_sql import AS_OF, CLEAN_LANDING_SQL, LANDING_SCAN_SQL, stored
from spendflow.plans.runs import (
    SNAPSHOT_CLOCK,
    summary_by_load_sql,
    summary_sql,
    landing_lines,
    read_snapshot,
)
from spendflow.schemas import (
    CURATED_COLUMNS,
    LANDING_FIELDS,
    LINE_KEYS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SUMMARY_COLUMNS,
    SUMMARY_PARTITION,
)
from spendflow.session import new_database, scratch_path, use_utc
from spendflow.sources.landing import type_landing
from spendflow.sources.tables import conform, load_table, read_table


def _snap(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_snapshot(spark, tables_dir, name)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All partitions of a stored curated table, partition column included."""
    use_utc(spark)
    name = f"{new_database(spark, 'table_scan')}.curated_tx"
    load_table(spark, name, read_snapshot(spark, tables_dir, "curated_tx_existing"), "anomes")
    return read_table(spark, name)


def partitioned_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A summary table created at a given location, partitioned by month, then filled."""
    use_utc(spark)
    name = f"{new_database(spark, 'table_create')}.summary"
    load_table(spark, name, read_snapshot(spark, tables_dir, "summary_existing"),
               SUMMARY_PARTITION, location=scratch_path(spark, "summary-table"))
    return read_table(spark, name)


def project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven curated columns the summary reads."""
    return _snap(spark, tables_dir, "curated_tx_existing").select(
        "cc_num", "first_name", "last_name", "gender", "dob", "amt", "anomes")


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw columns kept for curation, with first and last renamed while projecting."""
    return _snap(spark, tables_dir, "raw_tx_existing").select(
        "id", "trans_date_trans_time", "cc_num", "category", "amt",
        F.col("first").alias("first_name"), F.col("last").alias("last_name"), "gender", "dob",
        "anomes")


def rename_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw columns in order, first and last renamed."""
    return _snap(spark, tables_dir, "raw_tx_existing").withColumnsRenamed(
        {"first": "first_name", "last": "last_name"})


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, trimmed landing lines with the load stamp and month key appended."""
    from spendflow.plans.runs import typed_raw_batch

    return typed_raw_batch(spark, tables_dir)


def trim_strings_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed landing lines with outer spaces stripped from every text column."""
    use_utc(spark)
    return trim_strings(type_landing(landing_lines(spark, tables_dir)), only=LANDING_FIELDS)


def conform_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with their columns shuffled, put back in the table's order by name."""
    raw = _snap(spark, tables_dir, "raw_tx_existing")
    return conform(raw.select(*reversed(raw.columns)), RAW_SCHEMA)


def positive_amount_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw rows with a positive amount."""
    return _snap(spark, tables_dir, "raw_tx_existing").where(positive_amount())


def card_present_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw rows with a card (an empty card counts)."""
    return _snap(spark, tables_dir, "raw_tx_existing").where(card_present())


def filter_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw rows kept by the lenient rule."""
    return keep_valid(_snap(spark, tables_dir, "raw_tx_existing"), "any")


def filter_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw rows kept by the strict rule."""
    return keep_valid(_snap(spark, tables_dir, "raw_tx_existing"), "all")


def group_customer_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly summary groups of the stored curated table, computed in memory."""
    return summary_rows(_snap(spark, tables_dir, "curated_tx_existing"), SNAPSHOT_CLOCK)


def group_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variant groups (split by input load stamp) of the stored curated table."""
    return summary_rows_by_load(_snap(spark, tables_dir, "curated_tx_existing"), SNAPSHOT_CLOCK)


def _per_month(spark, tables_dir, measure, name) -> DataFrame:
    return _snap(spark, tables_dir, "curated_tx_existing").groupBy("anomes").agg(
        measure.alias(name))


def sum_money_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated spend per month, narrowed to decimal(18,2)."""
    return _per_month(spark, tables_dir, sum_money("amt"), "amount")


def sum_wide_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated spend per month at widened precision."""
    return _per_month(spark, tables_dir, sum_wide("amt"), "amount")


def count_rows_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows per month."""
    return _per_month(spark, tables_dir, count_rows(), "rows")


def count_present_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows with a card per month."""
    return _per_month(spark, tables_dir, count_present("cc_num"), "rows")


def load_stamp_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's load stamp: its run clock shown as São Paulo wall time."""
    return _snap(spark, tables_dir, "owner_settings").select(
        "owner", F.date_trunc("second", "run_at").alias("run_at"),
        load_stamp_of(F.col("run_at")).alias("dt_carga"))


def month_key_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing line's transaction time and its month key."""
    use_utc(spark)
    typed = type_landing(landing_lines(spark, tables_dir))
    return typed.select(*LINE_KEYS, "trans_date_trans_time",
                        month_key(F.col("trans_date_trans_time")).alias("anomes"))


def age_days365_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct curated birth dates with their age by whole days over 365."""
    dobs = _snap(spark, tables_dir, "curated_tx_existing").select("dob").distinct()
    return dobs.select("dob", age_days365(F.col("dob"), run_date(SNAPSHOT_CLOCK)).alias("age"))


def age_calendar_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct curated birth dates with their calendar-year age."""
    dobs = _snap(spark, tables_dir, "curated_tx_existing").select("dob").distinct()
    return dobs.select("dob", age_calendar(F.col("dob"), run_date(SNAPSHOT_CLOCK)).alias("age"))


def casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The casts the loads use, per curated month: text to int, double to int, narrowing."""
    cur = _snap(spark, tables_dir, "curated_tx_existing")
    return cur.groupBy(
        F.date_format("trans_date_trans_time", "yyyyMM").cast("int").alias("month_from_text"),
    ).agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.sum("amt").try_cast("decimal(18,2)").alias("amount"),
        F.max((F.datediff(run_date(SNAPSHOT_CLOCK), F.col("dob")) / 365).cast("int"))
        .alias("oldest_age"),
        F.max(F.col("dt_carga").cast("timestamp")).alias("last_stamp"))


# --- DuckDB statements, for tests ------------------------------------------------

_RAW = stored("raw_tx_existing", RAW_COLUMNS, ("trans_date_trans_time", "dt_carga"))
_CUR = stored("curated_tx_existing", CURATED_COLUMNS, ("trans_date_trans_time", "dt_carga"))
_SUM = stored("summary_existing", SUMMARY_COLUMNS, ("dt_carga",))
_AGE = f"CAST(trunc(({AS_OF} - dob) / 365) AS INTEGER)"
_FIELDS = ", ".join(f'"{c}"' for c in LANDING_FIELDS)

TABLE_SCAN_SQL = _CUR
PARTITIONED_TABLE_CREATE_SQL = _SUM
PROJECT_SQL = f"SELECT cc_num, first_name, last_name, gender, dob, amt, anomes FROM ({_CUR})"
PROJECT_RENAME_SQL = (f"SELECT id, trans_date_trans_time, cc_num, category, amt, \"first\" AS "
                      f"first_name, \"last\" AS last_name, gender, dob, anomes FROM ({_RAW})")
RENAME_IN_PLACE_SQL = _RAW.replace('"first"', '"first" AS first_name', 1).replace(
    '"last"', '"last" AS last_name', 1)
TRIM_STRINGS_SQL = (
    f"SELECT landing_file, line_no, {_FIELDS} FROM ({CLEAN_LANDING_SQL})")
CONFORM_LAYOUT_SQL = _RAW
POSITIVE_AMOUNT_SQL = f"SELECT * FROM ({_RAW}) WHERE amt > 0"
CARD_PRESENT_SQL = f"SELECT * FROM ({_RAW}) WHERE cc_num IS NOT NULL"
FILTER_ANY_SQL = f"SELECT * FROM ({_RAW}) WHERE amt > 0 OR cc_num IS NOT NULL"
FILTER_ALL_SQL = f"SELECT * FROM ({_RAW}) WHERE amt > 0 AND cc_num IS NOT NULL"
GROUP_CUSTOMER_MONTH_SQL = summary_sql(_CUR)
GROUP_BY_LOAD_SQL = summary_by_load_sql(_CUR)
SUM_MONEY_SQL = f"SELECT anomes, TRY_CAST(sum(amt) AS DECIMAL(18,2)) AS amount FROM ({_CUR}) GROUP BY 1"
SUM_WIDE_SQL = f"SELECT anomes, sum(amt) AS amount FROM ({_CUR}) GROUP BY 1"
COUNT_ROWS_SQL = f"SELECT anomes, CAST(count(*) AS INTEGER) AS rows FROM ({_CUR}) GROUP BY 1"
COUNT_PRESENT_SQL = f"SELECT anomes, count(cc_num) AS rows FROM ({_CUR}) GROUP BY 1"
LOAD_STAMP_SQL = (
    "SELECT owner, CAST(date_trunc('second', run_at) AS TIMESTAMP) AS run_at, "
    "timezone('America/Sao_Paulo', date_trunc('second', run_at)) AS dt_carga FROM owner_settings")
MONTH_KEY_SQL = (
    f"SELECT landing_file, line_no, trans_date_trans_time, CAST(year(trans_date_trans_time) * "
    f"100 + month(trans_date_trans_time) AS INTEGER) AS anomes FROM ({LANDING_SCAN_SQL})")
AGE_DAYS365_SQL = f"SELECT DISTINCT dob, {_AGE} AS age FROM curated_tx_existing"
AGE_CALENDAR_SQL = ("SELECT DISTINCT dob, CAST(2024 - year(dob) AS INTEGER) AS age "
                    "FROM curated_tx_existing")
CASTS_SQL = (
    f"SELECT CAST(strftime(trans_date_trans_time, '%Y%m') AS INTEGER) AS month_from_text, "
    f"CAST(count(*) AS INTEGER) AS rows, TRY_CAST(sum(amt) AS DECIMAL(18,2)) AS amount, "
    f"max({_AGE}) AS oldest_age, max(dt_carga) AS last_stamp FROM ({_CUR}) GROUP BY 1")
