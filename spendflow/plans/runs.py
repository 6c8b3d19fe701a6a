"""Runs of the stored-table jobs against snapshots of the stored tables.

Each run reads its inputs from a folder of Parquet snapshots (the landing
lines, the landing file manifest and the raw, curated and summary tables as
stored before the load), starts its own tables as copies of the snapshots in
a fresh catalog database below the cluster's checkpoint folder, runs the load
and returns the resulting table.  Runs are isolated from each other, and all
use one fixed clock so their results are reproducible.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.plans import exports, maintenance, pipeline
from spendflow.plans.layers import raw_rows
from spendflow.plans.oracle_sql import (
    AS_OF,
    CLEAN_LANDING_SQL,
    LANDING_SCAN_SQL,
    RAW_COLS,
    STAMP,
    stored,
)
from spendflow.plans.pipeline import LayerTables
from spendflow.schemas import (
    CURATED_COLUMNS,
    CURATED_PARTITION,
    LANDING_FIELDS,
    LINE_KEYS,
    RAW_COLUMNS,
    RAW_PARTITION,
    SUMMARY_COLUMNS,
    SUMMARY_PARTITION,
)
from spendflow.session import checkpoint_root, new_database, use_utc
from spendflow.session import stored as stored_rows
from spendflow.sources.landing import type_landing
from spendflow.sources.tables import load_table, read_month

# Run clock of the snapshot runs (UTC).
SNAPSHOT_CLOCK = "2024-06-15 02:00:00"


def read_snapshot(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One snapshot table from the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing lines: line keys and the 23 field texts."""
    return read_snapshot(spark, tables_dir, "landing_tx").select(*LINE_KEYS, *LANDING_FIELDS)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_snapshot(spark, tables_dir, "landing_files")


ALL_LAYERS = ("raw", "curated", "summary")


def start_tables(spark: SparkSession, tables_dir: str, database: str,
                 names: tuple[str, str, str] = ("raw_tx", "curated_tx", "summary"),
                 layers: tuple[str, ...] = ALL_LAYERS) -> LayerTables:
    """Create the layer tables in ``database`` as copies of the snapshots.

    Only the ``layers`` a run reads or writes are copied.
    """
    use_utc(spark)
    tables = LayerTables(*(f"{database}.{n}" for n in names))
    seeds = {"raw": (tables.raw, "raw_tx_existing", RAW_PARTITION),
             "curated": (tables.curated, "curated_tx_existing", CURATED_PARTITION),
             "summary": (tables.summary, "summary_existing", SUMMARY_PARTITION)}
    for layer in layers:
        name, snapshot, partition = seeds[layer]
        load_table(spark, name, read_snapshot(spark, tables_dir, snapshot), partition)
    return tables


def _fresh(spark: SparkSession, tables_dir: str, prefix: str,
           layers: tuple[str, ...] = ALL_LAYERS) -> LayerTables:
    use_utc(spark)
    return start_tables(spark, tables_dir, new_database(spark, prefix), layers=layers)


def raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landing lines as one raw load into the stored raw table; returns the table."""
    tables = _fresh(spark, tables_dir, "raw_ingest", ("raw",))
    pipeline.ingest(landing_lines(spark, tables_dir), tables.raw, SNAPSHOT_CLOCK)
    return spark.table(tables.raw)


def curate_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the stored raw table with the lenient rule; returns the curated table."""
    tables = _fresh(spark, tables_dir, "curate_any", ("raw", "curated"))
    pipeline.curate(spark, tables.raw, tables.curated, "any", SNAPSHOT_CLOCK)
    return spark.table(tables.curated)


def curate_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the stored raw table with the strict rule; returns the curated table."""
    tables = _fresh(spark, tables_dir, "curate_all", ("raw", "curated"))
    pipeline.curate(spark, tables.raw, tables.curated, "all", SNAPSHOT_CLOCK)
    return spark.table(tables.curated)


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the stored curated table into the summary table; returns it."""
    tables = _fresh(spark, tables_dir, "monthly_summary", ("curated", "summary"))
    pipeline.summarize(spark, tables.curated, tables.summary, "days_365", SNAPSHOT_CLOCK)
    return spark.table(tables.summary)


def monthly_summary_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variant summary (calendar-year age, card count, split by load stamp)."""
    tables = _fresh(spark, tables_dir, "monthly_summary_calendar", ("curated", "summary"))
    pipeline.summarize(spark, tables.curated, tables.summary, "calendar_year", SNAPSHOT_CLOCK)
    return spark.table(tables.summary)


def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, curated and summary loads in order through stored tables."""
    tables = _fresh(spark, tables_dir, "end_to_end_run")
    return pipeline.run_pipeline(landing_lines(spark, tables_dir), tables, "any", "days_365",
                                 SNAPSHOT_CLOCK)


def owner_runs(spark: SparkSession, tables_dir: str, max_parallel: int = 4) -> DataFrame:
    """The three-layer load once per owner, each with its own settings and tables.

    Owner settings are read as parameters (a few rows per owner, collected to
    the driver); each owner's tables live in that owner's own database.  The
    landing lines are typed once for all owners, as their rules only differ later.
    """
    use_utc(spark)
    checkpoint_root(spark)
    # As seconds, since collected timestamps are shown in the zone of the driver's machine.
    settings = (read_snapshot(spark, tables_dir, "owner_settings")
                .withColumn("run_seconds", F.unix_seconds("run_at")).orderBy("owner").collect())
    lines = stored_rows(type_landing(landing_lines(spark, tables_dir)), "typed-lines")

    def run_owner(s) -> DataFrame:
        database = new_database(spark, "owner_runs")
        tables = start_tables(spark, tables_dir, database,
                              (s.raw_table, s.curated_table, s.summary_table))
        clock = dt.datetime.fromtimestamp(s.run_seconds, dt.timezone.utc)
        summary = pipeline.run_pipeline(lines, tables, s.filter_mode, s.age_rule, clock)
        return summary.select(F.lit(s.owner).alias("owner"), "*")

    # Owners share no table and writes never touch session settings, so their
    # runs can go concurrently as separate Spark jobs.
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        results = list(pool.map(run_owner, settings))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def owner_summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's monthly totals next to those of the standard run.

    One row per owner and month that either summary holds, with the owner's rows,
    transactions and amount and their difference to the standard run.
    """
    month = F.col("ano_mes_transacoes").alias("month")
    totals = [F.count(F.lit(1)).alias("summary_rows"), F.sum("qtd_transacoes").alias("transactions"),
              F.sum("soma_valor_transacoes").cast("decimal(28,2)").alias("amount")]
    own = owner_runs(spark, tables_dir).groupBy("owner", month).agg(*totals)
    standard = end_to_end_run(spark, tables_dir).groupBy(month).agg(*totals)
    settings = read_snapshot(spark, tables_dir, "owner_settings").select("owner", "filter_mode", "age_rule")
    # A handful of owners, each of which is compared with every standard month.
    owners = F.array(*[F.lit(r.owner) for r in settings.select("owner").collect()])
    names = ["summary_rows", "transactions", "amount"]
    both = own.select("owner", "month", F.struct(*names).alias("own"), F.lit(None).alias("std")).unionByName(
        standard.select(F.explode(owners).alias("owner"), "month", F.lit(None).alias("own"),
                        F.struct(*names).alias("std")))
    joined = both.groupBy("owner", "month").agg(F.max("own").alias("own"), F.max("std").alias("std"))

    def value(side: str, name: str) -> F.Column:
        return F.coalesce(F.col(f"{side}.{name}"), F.lit(0))

    changes = [(value("own", n) - value("std", n)).cast("decimal(28,2)" if n == "amount" else "bigint")
               .alias(f"{n}_change") for n in names]
    return joined.join(settings, "owner").select(
        "owner", "month", "filter_mode", "age_rule", value("own", "summary_rows").alias("summary_rows"),
        value("own", "transactions").alias("transactions"), F.col("own.amount").alias("amount"), *changes)


def month_backfill(spark: SparkSession, tables_dir: str,
                   months: tuple[int, ...] = (202307, 202309, 202312)) -> DataFrame:
    """Chosen months rebuilt in all three tables from the landing lines; returns the summary."""
    tables = _fresh(spark, tables_dir, "month_backfill")
    return maintenance.backfill_months(landing_lines(spark, tables_dir), tables, months, "any",
                                       "days_365", SNAPSHOT_CLOCK)


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing lines merged by transaction number, and the affected months rebuilt; returns the summary."""
    tables = _fresh(spark, tables_dir, "incremental_refresh")
    return maintenance.refresh_months(landing_lines(spark, tables_dir), landing_files(spark, tables_dir), tables,
                                      f"{tables.summary}_refreshes", "any", "days_365", SNAPSHOT_CLOCK)


def card_erasure(spark: SparkSession, tables_dir: str,
                 cards: tuple[str, ...] = ("8800417355120096",)) -> DataFrame:
    """Cards erased from the stored raw, curated and summary tables; returns the report."""
    return maintenance.erase_cards(spark, _fresh(spark, tables_dir, "card_erasure"), cards)


def summary_change_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading all landing lines would change in the summary table, without loading them."""
    use_utc(spark)
    raw, curated, summary = (read_snapshot(spark, tables_dir, n)
                             for n in ("raw_tx_existing", "curated_tx_existing", "summary_existing"))
    return maintenance.preview_summary_changes(landing_lines(spark, tables_dir), raw, curated, summary,
                                               "any", "days_365", SNAPSHOT_CLOCK)


def pseudonymized_export(spark: SparkSession, tables_dir: str, secret: str = "demonstration") -> DataFrame:
    """The stored curated transactions for analysts, under a demonstration secret."""
    use_utc(spark)
    return exports.pseudonymized(read_snapshot(spark, tables_dir, "curated_tx_existing"), secret)


def summary_full_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the summary from the curated table and replace the summary whole."""
    tables = _fresh(spark, tables_dir, "summary_full_replace", ("curated", "summary"))
    return pipeline.rebuild_summary(spark, tables.curated, tables.summary, SNAPSHOT_CLOCK)


def ingest_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files loaded one at a time in arrival order into the raw table."""
    tables = _fresh(spark, tables_dir, "ingest_by_arrival", ("raw",))
    return pipeline.ingest_by_arrival(
        landing_lines(spark, tables_dir), landing_files(spark, tables_dir), tables.raw,
        f"{tables.raw}_loaded_files", SNAPSHOT_CLOCK)


def end_to_end_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-layer pipeline once per landing file, in arrival order."""
    tables = _fresh(spark, tables_dir, "end_to_end_by_arrival")
    return pipeline.run_by_arrival(
        landing_lines(spark, tables_dir), landing_files(spark, tables_dir), tables,
        f"{tables.summary}_loaded_files", "any", "days_365", SNAPSHOT_CLOCK)


def raw_upsert_by_trans_num(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landing lines into the stored raw table by transaction number."""
    tables = _fresh(spark, tables_dir, "raw_upsert", ("raw",))
    return pipeline.upsert_by_trans_num(landing_lines(spark, tables_dir),
                                        landing_files(spark, tables_dir), tables.raw,
                                        SNAPSHOT_CLOCK)


def latest_by_trans_num(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per transaction number: the last version sent."""
    use_utc(spark)
    return pipeline.latest_versions(landing_lines(spark, tables_dir),
                                    landing_files(spark, tables_dir), SNAPSHOT_CLOCK)


def landing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing lines typed by position, with no cleaning."""
    use_utc(spark)
    return type_landing(landing_lines(spark, tables_dir))


def summary_for_month(spark: SparkSession, tables_dir: str, month: int = 202305) -> DataFrame:
    """One month of the stored summary table, read from that month's partition only."""
    use_utc(spark)
    database = new_database(spark, "summary_for_month")
    name = f"{database}.summary"
    load_table(spark, name, read_snapshot(spark, tables_dir, "summary_existing"),
               SUMMARY_PARTITION)
    return read_month(spark, name, SUMMARY_PARTITION, month)


def typed_raw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing lines as raw-layer rows (typed, trimmed, stamped, month keyed)."""
    use_utc(spark)
    return raw_rows(landing_lines(spark, tables_dir), SNAPSHOT_CLOCK)


# --- DuckDB statements of the results, for tests ---------------------------------

_RAW_STORED = stored("raw_tx_existing", RAW_COLUMNS, ("trans_date_trans_time", "dt_carga"))
_CURATED_STORED = stored("curated_tx_existing", CURATED_COLUMNS,
                         ("trans_date_trans_time", "dt_carga"))
_SUMMARY_STORED = stored("summary_existing", SUMMARY_COLUMNS, ("dt_carga",))
_BATCH = f"SELECT {RAW_COLS}, {STAMP} AS dt_carga, anomes FROM ({CLEAN_LANDING_SQL})"


def replace_months_sql(existing: str, new: str, month: str) -> str:
    return (f"WITH e AS ({existing}), n AS ({new}) "
            f"SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.{month} IS NOT DISTINCT "
            f"FROM e.{month}) UNION ALL SELECT * FROM n")


def curated_sql(raw: str, rule: str) -> str:
    return (f"SELECT id, trans_date_trans_time, cc_num, category, amt, \"first\" AS first_name, "
            f"\"last\" AS last_name, gender, dob, {STAMP} AS dt_carga, anomes FROM ({raw}) "
            f"WHERE amt > 0 {rule} cc_num IS NOT NULL")


def summary_sql(curated: str) -> str:
    return (f"SELECT cc_num AS numero_cartao_credito_cliente, first_name AS nome_cliente, "
            f"last_name AS sobrenome_cliente, gender AS genero_pessoa, "
            f"CAST(trunc(({AS_OF} - dob) / 365) AS INTEGER) AS idade_cliente, "
            f"TRY_CAST(sum(amt) AS DECIMAL(18,2)) AS soma_valor_transacoes, "
            f"CAST(count(*) AS INTEGER) AS qtd_transacoes, {STAMP} AS dt_carga, "
            f"anomes AS ano_mes_transacoes FROM ({curated}) GROUP BY ALL")


def summary_by_load_sql(curated: str) -> str:
    return (f"SELECT numero_cartao_credito_cliente, nome_cliente, sobrenome_cliente, "
            f"genero_pessoa, idade_cliente, soma_valor_transacoes, qtd_transacoes, {STAMP} AS "
            f"dt_carga, ano_mes_transacoes FROM (SELECT cc_num AS numero_cartao_credito_cliente, "
            f"first_name AS nome_cliente, last_name AS sobrenome_cliente, gender AS "
            f"genero_pessoa, CAST(2024 - year(dob) AS INTEGER) AS idade_cliente, dt_carga AS d, "
            f"CAST(sum(amt) AS DECIMAL(18,2)) AS soma_valor_transacoes, "
            f"CAST(count(cc_num) AS INTEGER) AS qtd_transacoes, anomes AS ano_mes_transacoes "
            f"FROM ({curated}) GROUP BY ALL)")


# The raw table after one load of all landing lines.
RAW_INGEST_SQL = replace_months_sql(_RAW_STORED, _BATCH, "anomes")
# The curated table after curating the stored raw table, lenient and strict.
CURATE_ANY_SQL = replace_months_sql(_CURATED_STORED, curated_sql(_RAW_STORED, "OR"), "anomes")
CURATE_ALL_SQL = replace_months_sql(_CURATED_STORED, curated_sql(_RAW_STORED, "AND"), "anomes")
# The summary table after summarizing the stored curated table.
MONTHLY_SUMMARY_SQL = replace_months_sql(_SUMMARY_STORED, summary_sql(_CURATED_STORED),
                                         "ano_mes_transacoes")
MONTHLY_SUMMARY_CALENDAR_SQL = replace_months_sql(
    _SUMMARY_STORED, summary_by_load_sql(_CURATED_STORED), "ano_mes_transacoes")
# The summary rebuilt whole from the stored curated table.
SUMMARY_FULL_REPLACE_SQL = summary_sql(_CURATED_STORED)
# Raw, curated, summary in order through the stored tables.
_E2E_RAW = RAW_INGEST_SQL
_E2E_CURATED = replace_months_sql(_CURATED_STORED, curated_sql(_E2E_RAW, "OR"), "anomes")
END_TO_END_RUN_SQL = replace_months_sql(_SUMMARY_STORED, summary_sql(_E2E_CURATED),
                                        "ano_mes_transacoes")
LANDING_SCAN_ORACLE_SQL = LANDING_SCAN_SQL
SUMMARY_FOR_MONTH_SQL = f"SELECT * FROM ({_SUMMARY_STORED}) WHERE ano_mes_transacoes = 202305"
LATEST_BY_TRANS_NUM_SQL = (
    f"SELECT landing_file, line_no, {RAW_COLS}, dt_carga, anomes FROM ("
    f"SELECT b.*, row_number() OVER (PARTITION BY b.trans_num ORDER BY "
    f"f.arrived_at DESC NULLS LAST, b.landing_file DESC, b.line_no DESC) AS rn "
    f"FROM (SELECT landing_file, line_no, {RAW_COLS}, {STAMP} AS dt_carga, anomes "
    f"FROM ({CLEAN_LANDING_SQL})) b LEFT JOIN landing_files f USING (landing_file) "
    f"WHERE b.trans_num IS NOT NULL) WHERE rn = 1"
)
RAW_UPSERT_BY_TRANS_NUM_SQL = (
    f"WITH latest AS ({LATEST_BY_TRANS_NUM_SQL}), e AS ({_RAW_STORED}) "
    f"SELECT * FROM e WHERE e.trans_num IS NULL OR e.trans_num NOT IN "
    f"(SELECT trans_num FROM latest) "
    f"UNION ALL SELECT {RAW_COLS}, dt_carga, anomes FROM latest "
    f"UNION ALL SELECT {RAW_COLS}, {STAMP}, anomes FROM ({CLEAN_LANDING_SQL}) "
    f"WHERE trans_num IS NULL"
)
_ARRIVAL_RAW = (
    f"WITH b AS (SELECT f.arrived_at, f.landing_file AS lf, c.* FROM ({CLEAN_LANDING_SQL}) c "
    f"JOIN landing_files f USING (landing_file)), "
    f"last_file AS (SELECT anomes, arg_max(lf, (arrived_at, lf)) AS lf FROM b GROUP BY anomes), "
    f"e AS ({_RAW_STORED}) "
    f"SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.anomes IS NOT DISTINCT FROM "
    f"e.anomes) UNION ALL SELECT {RAW_COLS}, {STAMP} AS dt_carga, b.anomes FROM b "
    f"JOIN last_file l ON b.lf = l.lf AND b.anomes IS NOT DISTINCT FROM l.anomes"
)
# Files loaded one at a time: each month ends with the rows of the last file holding it.
INGEST_BY_ARRIVAL_SQL = _ARRIVAL_RAW

# Typed, trimmed, stamped and month keyed landing lines (one raw load batch).
RAW_BATCH_SQL = _BATCH
_CHOSEN = "(202307, 202309, 202312)"
_BACKFILL_RAW = replace_months_sql(_RAW_STORED, f"SELECT * FROM ({_BATCH}) WHERE anomes IN {_CHOSEN}", "anomes")
_BACKFILL_CURATED = replace_months_sql(_CURATED_STORED, curated_sql(
    f"SELECT * FROM ({_BACKFILL_RAW}) WHERE anomes IN {_CHOSEN}", "OR"), "anomes")
# The summary after three months were rebuilt in every layer.
MONTH_BACKFILL_SQL = replace_months_sql(_SUMMARY_STORED, summary_sql(
    f"SELECT * FROM ({_BACKFILL_CURATED}) WHERE anomes IN {_CHOSEN}"), "ano_mes_transacoes")
# Rows that erasing one card removes and leaves, per layer and month.
CARD_ERASURE_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, {month} AS month, count(*) FILTER (WHERE gone) AS rows_removed, count(*) "
    f"FILTER (WHERE NOT gone) AS rows_left, CAST(sum({amount}) FILTER (WHERE NOT gone) AS DECIMAL(28,2)) AS "
    f"amount_left FROM (SELECT *, coalesce(trim({card}, ' ') = '8800417355120096', false) AS gone FROM {table}) "
    f"GROUP BY {month}"
    for layer, table, month, card, amount in (
        ("raw", "raw_tx_existing", "anomes", "cc_num", "amt"),
        ("curated", "curated_tx_existing", "anomes", "cc_num", "amt"),
        ("summary", "summary_existing", "ano_mes_transacoes", "numero_cartao_credito_cliente",
         "soma_valor_transacoes")))
# Cards' months whose totals differ between the stored summary and the one a full load leaves.
SUMMARY_CHANGE_PREVIEW_SQL = (
    "WITH " + ", ".join(
        f"{side} AS (SELECT numero_cartao_credito_cliente AS card, ano_mes_transacoes AS month, "
        f"CAST(sum(qtd_transacoes) AS BIGINT) AS t, CAST(sum(soma_valor_transacoes) AS DECIMAL(28,2)) AS a, "
        f"true AS here FROM ({table}) GROUP BY ALL)"
        for side, table in (("o", _SUMMARY_STORED), ("n", END_TO_END_RUN_SQL)))
    + " SELECT CASE WHEN o.here THEN o.card ELSE n.card END AS card, CASE WHEN o.here THEN o.month ELSE "
      "n.month END AS month, CASE WHEN o.here IS NULL THEN 'added' WHEN n.here IS NULL THEN 'removed' ELSE "
      "'changed' END AS change, o.t AS old_transactions, n.t AS new_transactions, o.a AS old_amount, n.a AS "
      "new_amount FROM o FULL JOIN n ON o.card IS NOT DISTINCT FROM n.card AND o.month IS NOT DISTINCT FROM "
      "n.month WHERE o.here IS NULL OR n.here IS NULL OR o.t <> n.t OR o.a IS DISTINCT FROM n.a")
# Months that a merge by transaction number adds rows to or replaces rows in (as m), and the summary after
# only those were rebuilt in the curated and summary tables.
_AFFECTED = (
    f"SELECT anomes AS m FROM ({LATEST_BY_TRANS_NUM_SQL}) UNION SELECT anomes FROM ({CLEAN_LANDING_SQL}) WHERE "
    f"trans_num IS NULL UNION SELECT anomes FROM raw_tx_existing WHERE trans_num IN (SELECT trans_num FROM "
    f"({LATEST_BY_TRANS_NUM_SQL}))")


def _refreshed_sql(existing: str, new: str, month: str) -> str:
    affected = f"EXISTS (SELECT 1 FROM affected WHERE m IS NOT DISTINCT FROM {month})"
    return f"SELECT * FROM ({existing}) WHERE NOT {affected} UNION ALL SELECT * FROM ({new}) WHERE {affected}"


INCREMENTAL_REFRESH_SQL = (
    f"WITH affected AS MATERIALIZED ({_AFFECTED}), merged AS MATERIALIZED ({RAW_UPSERT_BY_TRANS_NUM_SQL}), "
    f"refreshed AS MATERIALIZED ({_refreshed_sql(_CURATED_STORED, curated_sql('SELECT * FROM merged', 'OR'), 'anomes')}) "
    + _refreshed_sql(_SUMMARY_STORED, summary_sql("SELECT * FROM refreshed"), "ano_mes_transacoes"))
