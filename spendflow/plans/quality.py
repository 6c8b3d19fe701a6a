"""Data-quality checks on the landing feed and the stored tables.

They find what the loads silently absorb: untypable values, repeated lines,
resends with changed content, malformed cards, holder details that vary, and
manifests that disagree with what arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.parsing import is_bad, parse_field, present
from spendflow.functions.stamps import month_key
from spendflow.functions.validity import is_valid
from spendflow.plans.layers import clean_landing
from spendflow.plans.oracle_sql import CLEAN_LANDING_SQL, LANDING_SCAN_SQL
from spendflow.plans.pipeline import ingest
from spendflow.plans.runs import SNAPSHOT_CLOCK, landing_files, landing_lines, read_snapshot, start_tables
from spendflow.schemas import LANDING_FIELDS, LANDING_SCHEMA, LINE_KEYS, MONEY
from spendflow.session import new_database, use_utc
from spendflow.sources.landing import bad_fields


def _typed_amt() -> F.Column:
    return parse_field(F.col("amt"), MONEY)


def _content() -> F.Column:
    """Digest of a line's 23 field texts: 32 bytes to shuffle instead of the texts.

    Each text is preceded by its length and NULL has none, so borders between
    fields and missing fields stay distinct.
    """
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in LANDING_FIELDS]), 256))


def landing_field_profile(lines: DataFrame) -> DataFrame:
    """Per landing field: lines, missing, blank, untypable, distinct texts, lengths.

    The fields are unpivoted into (field, value) pairs, so one grouped
    aggregate over 23 groups profiles them all; the distinct count is a
    second, partially aggregated pass over (field, value).
    """
    cells = lines.select(*[
        F.struct(present(F.col(f.name)).alias("text"),
                 is_bad(F.col(f.name), f.dataType).alias("bad")).alias(f.name)
        for f in LANDING_SCHEMA.fields
    ]).unpivot([], LANDING_FIELDS, "field", "cell")
    text = F.col("cell.text")
    blank = text.isNotNull() & (F.length(F.trim(text)) == 0)
    return cells.groupBy("field").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(text.isNull(), 1)).alias("nulls"),
        F.count(F.when(blank, 1)).alias("blanks"),
        F.count(F.when(F.col("cell.bad"), 1)).alias("bad"),
        F.countDistinct(text).alias("distinct_values"),
        F.min(F.length(text)).cast("int").alias("min_length"),
        F.max(F.length(text)).cast("int").alias("max_length"),
    )


def landing_parse_errors(lines: DataFrame) -> DataFrame:
    """One row per line and field whose present text does not type."""
    return bad_fields(lines)


def landing_file_reconciliation(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Announced against received line counts per file, and files never announced."""
    received = lines.groupBy("landing_file").agg(F.count(F.lit(1)).alias("lines"))
    listed = files.select("landing_file", "arrived_at", "declared_rows")
    got = F.coalesce(F.col("lines"), F.lit(0))
    status = (F.when(~F.col("_listed"), "unlisted")
              .when(F.col("declared_rows").isNull(), "undeclared")
              .when(F.col("declared_rows") == got, "ok")
              .otherwise("mismatch"))
    marked = listed.withColumn("_listed", F.lit(True))
    joined = marked.join(received, "landing_file", "full").fillna({"_listed": False})
    return joined.select("landing_file", "arrived_at", "declared_rows", got.alias("lines"),
                         status.alias("status"))


def landing_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Groups of two or more lines whose 23 field texts are all equal."""
    return (lines.select(*LINE_KEYS, "trans_num", "id", _content().alias("content")).groupBy("content").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("landing_file").alias("files"),
        F.min(F.struct("landing_file", "line_no", "trans_num", "id")).alias("first"))
        .where(F.col("copies") >= 2)
        .select(F.col("first.trans_num").alias("trans_num"), F.col("first.id").alias("id"), "copies",
                "files", F.col("first.landing_file").alias("first_file"),
                F.col("first.line_no").alias("first_line")))


def trans_num_conflicts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Transaction numbers sent more than once with different content.

    First the distinct versions per trans_num are counted in one grouped pass,
    then per trans_num; both are partial aggregates.
    """
    with_amt = lines.where(F.col("trans_num").isNotNull()).select(
        "trans_num", "landing_file", _typed_amt().alias("amt_typed"), _content().alias("content"))
    arrived = with_amt.join(files.select("landing_file", "arrived_at"), "landing_file", "left")
    versions = arrived.groupBy("trans_num", "content").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("amt_typed").alias("lo"), F.max("amt_typed").alias("hi"),
        F.max(F.struct("arrived_at", "landing_file")).alias("late_key"))
    per_num = versions.groupBy("trans_num").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("lines"),
        F.min("lo").alias("min_amt"), F.max("hi").alias("max_amt"),
        F.max("late_key").alias("late_key")).where(F.col("versions") > 1)
    file_counts = (with_amt.select("trans_num", "landing_file").distinct()
                   .groupBy("trans_num").agg(F.count(F.lit(1)).alias("files")))
    return per_num.join(file_counts, "trans_num").select(
        "trans_num", "versions", "lines", "files", "min_amt", "max_amt",
        F.col("late_key.landing_file").alias("latest_file"))


def card_number_checks(lines: DataFrame) -> DataFrame:
    """Lines whose card is missing, blank, not all digits or of a bad length."""
    raw = present(F.col("cc_num"))
    card = F.trim(raw)
    issue = (F.when(raw.isNull(), "missing")
             .when(F.length(card) == 0, "blank")
             .when(~card.rlike(r"^[0-9]+\z"), "not_digits")
             .when((F.length(card) < 13) | (F.length(card) > 19), "bad_length"))
    return (lines.select(*LINE_KEYS, raw.alias("cc_num_raw"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def card_identity_conflicts(lines: DataFrame) -> DataFrame:
    """Cards seen with more than one (first, last, gender, dob) combination."""
    rows = clean_landing(lines).where(F.col("cc_num").isNotNull())
    ident = F.struct("first", "last", "gender", "dob")
    per_identity = rows.groupBy("cc_num", ident.alias("who")).agg(
        F.count(F.lit(1)).alias("n"))
    conflicts = (per_identity.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("identities"), F.sum("n").alias("rows"))
        .where(F.col("identities") > 1))
    months = (rows.where(F.col("anomes").isNotNull()).select("cc_num", "anomes").distinct()
              .groupBy("cc_num").agg(F.count(F.lit(1)).alias("months")))
    return (conflicts.join(months, "cc_num", "left")
            .select("cc_num", "identities", "rows",
                    F.coalesce("months", F.lit(0)).alias("months")))


def duplicate_spend_inflation(lines: DataFrame) -> DataFrame:
    """Extra curated rows and spend per month caused by exactly repeated lines."""
    rows = lines.select(
        _content().alias("content"), _typed_amt().alias("a"),
        F.trim(present(F.col("cc_num"))).alias("card"),
        month_key(parse_field(F.col("trans_date_trans_time"),
                              LANDING_SCHEMA["trans_date_trans_time"].dataType)).alias("m"))
    kept = rows.where(is_valid("any", "a", "card"))
    groups = kept.groupBy("content").agg(
        F.count(F.lit(1)).alias("n"), F.first("a").alias("amt"),
        F.first("m").alias("anomes"))
    extra = groups.groupBy("anomes").agg(
        F.sum(F.col("n") - 1).alias("extra_rows"),
        F.sum(F.when(F.col("n") > 1, F.col("amt") * (F.col("n") - 1))).alias("extra_amount"),
        F.sum("n").alias("kept"))
    return (extra.where(F.col("extra_rows") > 0)
            .select("anomes", "extra_rows",
                    F.col("extra_amount").cast("decimal(28,2)").alias("extra_amount"),
                    (F.col("extra_rows") / F.col("kept")).cast("double").alias("extra_share")))


def summary_reconciliation(summary: DataFrame, curated: DataFrame) -> DataFrame:
    """Per month, stored summary totals against the stored curated rows."""
    c = curated.groupBy(F.col("anomes").alias("month")).agg(
        F.count(F.lit(1)).alias("curated_rows"), F.sum("amt").alias("curated_amount"))
    s = summary.groupBy(F.col("ano_mes_transacoes").alias("s_month")).agg(
        F.sum("qtd_transacoes").alias("summary_rows"),
        F.sum("soma_valor_transacoes").alias("summary_amount"))
    j = c.join(s, c["month"].eqNullSafe(s["s_month"]), "full")
    crows = F.coalesce("curated_rows", F.lit(0))
    srows = F.coalesce("summary_rows", F.lit(0))
    same_amount = F.col("curated_amount").eqNullSafe(F.col("summary_amount"))
    return j.select(
        F.when(F.col("curated_rows").isNotNull(), F.col("month"))
        .otherwise(F.col("s_month")).alias("month"),
        crows.alias("curated_rows"), F.col("curated_amount").cast("decimal(28,2)")
        .alias("curated_amount"), srows.cast("bigint").alias("summary_rows"),
        F.col("summary_amount").cast("decimal(28,2)").alias("summary_amount"),
        F.when((crows == srows) & same_amount, "match").otherwise("mismatch").alias("status"))


def load_lineage(raw: DataFrame, curated: DataFrame, summary: DataFrame) -> DataFrame:
    """Rows per layer, month and load stamp."""
    def per(df: DataFrame, layer: str, month: str) -> DataFrame:
        return df.groupBy(F.lit(layer).alias("layer"), F.col(month).alias("month"),
                          "dt_carga").agg(F.count(F.lit(1)).alias("rows"))
    return (per(raw, "raw", "anomes").unionByName(per(curated, "curated", "anomes"))
            .unionByName(per(summary, "summary", "ano_mes_transacoes")))


def file_month_impact(lines: DataFrame, files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per file and month: lines, whether they are late, stored raw rows a load would remove."""
    typed = clean_landing(lines).select("landing_file", "anomes")
    per = typed.groupBy("landing_file", "anomes").agg(F.count(F.lit(1)).alias("lines"))
    arrived = files.select("landing_file",
                           (F.year("arrived_at") * 100 + F.month("arrived_at")).alias("am"))
    existing = raw.groupBy(F.col("anomes").alias("e_month")).agg(
        F.count(F.lit(1)).alias("existing_rows"))
    j = (per.join(arrived, "landing_file", "left")
         .join(existing, per["anomes"].eqNullSafe(existing["e_month"]), "left"))
    return j.select("landing_file", "anomes", "lines",
                    (F.col("anomes") < F.col("am")).alias("late"),
                    F.coalesce("existing_rows", F.lit(0)).alias("existing_rows"))


# --- runs over the snapshot tables ----------------------------------------------

def run_landing_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return landing_field_profile(landing_lines(spark, tables_dir))


def run_landing_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table that one raw load of the landing lines leaves."""
    tables = start_tables(spark, tables_dir, new_database(spark, "landing_parse_errors"), layers=("raw",))
    table = f"{tables.raw}_quarantine"
    ingest(landing_lines(spark, tables_dir), tables.raw, SNAPSHOT_CLOCK, table)
    return spark.table(table).select(*LINE_KEYS, "field", "raw_value")


def run_landing_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return landing_file_reconciliation(landing_lines(spark, tables_dir),
                                       landing_files(spark, tables_dir))


def run_landing_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return landing_exact_duplicates(landing_lines(spark, tables_dir))


def run_trans_num_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return trans_num_conflicts(landing_lines(spark, tables_dir), landing_files(spark, tables_dir))


def run_card_number_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return card_number_checks(landing_lines(spark, tables_dir))


def run_card_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return card_identity_conflicts(landing_lines(spark, tables_dir))


def run_duplicate_spend_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return duplicate_spend_inflation(landing_lines(spark, tables_dir))


def run_summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return summary_reconciliation(read_snapshot(spark, tables_dir, "summary_existing"),
                                  read_snapshot(spark, tables_dir, "curated_tx_existing"))


def run_load_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_lineage(read_snapshot(spark, tables_dir, "raw_tx_existing"),
                        read_snapshot(spark, tables_dir, "curated_tx_existing"),
                        read_snapshot(spark, tables_dir, "summary_existing"))


def run_file_month_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return file_month_impact(landing_lines(spark, tables_dir), landing_files(spark, tables_dir),
                             read_snapshot(spark, tables_dir, "raw_tx_existing"))


# --- DuckDB statements, for tests ------------------------------------------------

_SCAN = f"({LANDING_SCAN_SQL})"
_C = f"({CLEAN_LANDING_SQL})"
_FIELDS = ", ".join(f'"{c}"' for c in LANDING_FIELDS)
_BAD = {f.name: f.dataType.simpleString() != "string" for f in LANDING_SCHEMA.fields}

LANDING_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count(*) AS lines, count(*) FILTER (WHERE nullif(l.\"{c}\", '') IS "
    f"NULL) AS nulls, count(*) FILTER (WHERE l.\"{c}\" <> '' AND trim(l.\"{c}\", ' ') = '') AS "
    f"blanks, "
    + (f"count(*) FILTER (WHERE nullif(l.\"{c}\", '') IS NOT NULL AND s.\"{c}\" IS NULL)"
       if _BAD[c] else "CAST(0 AS BIGINT)")
    + f" AS bad, count(DISTINCT nullif(l.\"{c}\", '')) AS distinct_values, CAST(min(length("
    f"nullif(l.\"{c}\", ''))) AS INTEGER) AS min_length, CAST(max(length(nullif(l.\"{c}\", "
    f"''))) AS INTEGER) AS max_length FROM landing_tx l JOIN {_SCAN} s USING (landing_file, "
    f"line_no)"
    for c in LANDING_FIELDS)
LANDING_PARSE_ERRORS_SQL = " UNION ALL ".join(
    f"SELECT l.landing_file, l.line_no, '{c}' AS field, l.\"{c}\" AS raw_value FROM landing_tx "
    f"l JOIN {_SCAN} s USING (landing_file, line_no) WHERE nullif(l.\"{c}\", '') IS NOT NULL "
    f"AND s.\"{c}\" IS NULL" for c in LANDING_FIELDS if _BAD[c])
LANDING_FILE_RECONCILIATION_SQL = (
    "WITH r AS (SELECT landing_file, count(*) AS lines FROM landing_tx GROUP BY 1) "
    "SELECT f.landing_file, CAST(f.arrived_at AS TIMESTAMP) AS arrived_at, f.declared_rows, "
    "coalesce(r.lines, 0) AS lines, CASE WHEN f.declared_rows IS NULL THEN 'undeclared' WHEN "
    "f.declared_rows = coalesce(r.lines, 0) THEN 'ok' ELSE 'mismatch' END AS status "
    "FROM landing_files f LEFT JOIN r USING (landing_file) UNION ALL SELECT r.landing_file, "
    "NULL, NULL, r.lines, 'unlisted' FROM r WHERE r.landing_file NOT IN (SELECT landing_file "
    "FROM landing_files)")
LANDING_EXACT_DUPLICATES_SQL = (
    f"SELECT trans_num, id, count(*) AS copies, count(DISTINCT landing_file) AS files, "
    f"min(landing_file) AS first_file, arg_min(line_no, (landing_file, line_no)) AS "
    f"first_line FROM landing_tx GROUP BY {_FIELDS} HAVING count(*) >= 2")
TRANS_NUM_CONFLICTS_SQL = (
    f"WITH l AS (SELECT l.*, s.amt AS amt_typed, f.arrived_at FROM landing_tx l JOIN {_SCAN} s "
    f"USING (landing_file, line_no) LEFT JOIN landing_files f USING (landing_file) WHERE "
    f"l.trans_num IS NOT NULL) SELECT trans_num, count(DISTINCT ({_FIELDS})) "
    f"AS versions, count(*) AS lines, count(DISTINCT landing_file) AS files, min(amt_typed) AS "
    f"min_amt, max(amt_typed) AS max_amt, arg_max(landing_file, (arrived_at, landing_file)) AS "
    f"latest_file FROM l GROUP BY trans_num HAVING count(DISTINCT ({_FIELDS})) > 1")
CARD_NUMBER_CHECKS_SQL = (
    "SELECT * FROM (SELECT landing_file, line_no, nullif(cc_num, '') AS cc_num_raw, CASE WHEN "
    "nullif(cc_num, '') IS NULL THEN 'missing' WHEN trim(cc_num, ' ') = '' THEN 'blank' WHEN "
    "NOT regexp_full_match(trim(cc_num, ' '), '[0-9]+') THEN 'not_digits' WHEN "
    "length(trim(cc_num, ' ')) NOT BETWEEN 13 AND 19 THEN 'bad_length' END AS issue FROM "
    "landing_tx) WHERE issue IS NOT NULL")
CARD_IDENTITY_CONFLICTS_SQL = (
    f"SELECT cc_num, count(DISTINCT (\"first\", \"last\", gender, dob)) AS identities, count(*) "
    f"AS rows, count(DISTINCT anomes) AS months FROM {_C} WHERE cc_num IS NOT NULL GROUP BY 1 "
    f"HAVING count(DISTINCT (\"first\", \"last\", gender, dob)) > 1")
DUPLICATE_SPEND_INFLATION_SQL = (
    f"WITH k AS (SELECT l.*, c.amt AS a, c.anomes AS m FROM landing_tx l JOIN {_C} c USING "
    f"(landing_file, line_no) WHERE c.amt > 0 OR c.cc_num IS NOT NULL), g AS (SELECT "
    f"any_value(m) AS m, any_value(a) AS a, count(*) AS n FROM k GROUP BY {_FIELDS}) "
    f"SELECT m AS anomes, sum(n - 1) AS extra_rows, CAST(sum(a * (n - 1)) FILTER (WHERE n > 1) "
    f"AS DECIMAL(28,2)) AS extra_amount, CAST(sum(n - 1) AS DOUBLE) / sum(n) AS extra_share "
    f"FROM g GROUP BY m HAVING sum(n - 1) > 0")
SUMMARY_RECONCILIATION_SQL = (
    "WITH c AS (SELECT anomes AS month, count(*) AS cr, sum(amt) AS ca FROM curated_tx_existing "
    "GROUP BY 1), s AS (SELECT ano_mes_transacoes AS month, sum(qtd_transacoes) AS sr, "
    "sum(soma_valor_transacoes) AS sa FROM summary_existing GROUP BY 1) "
    "SELECT coalesce(c.month, s.month) AS month, coalesce(cr, 0) AS curated_rows, "
    "CAST(ca AS DECIMAL(28,2)) AS curated_amount, CAST(coalesce(sr, 0) AS BIGINT) AS "
    "summary_rows, CAST(sa AS DECIMAL(28,2)) AS summary_amount, CASE WHEN coalesce(cr, 0) = "
    "coalesce(sr, 0) AND ca IS NOT DISTINCT FROM sa THEN 'match' ELSE 'mismatch' END AS status "
    "FROM c FULL JOIN s ON c.month IS NOT DISTINCT FROM s.month")
LOAD_LINEAGE_SQL = (
    "SELECT 'raw' AS layer, anomes AS month, CAST(dt_carga AS TIMESTAMP) AS dt_carga, count(*) "
    "AS rows FROM raw_tx_existing GROUP BY ALL UNION ALL SELECT 'curated', anomes, "
    "CAST(dt_carga AS TIMESTAMP), count(*) FROM curated_tx_existing GROUP BY ALL UNION ALL "
    "SELECT 'summary', ano_mes_transacoes, CAST(dt_carga AS TIMESTAMP), count(*) FROM "
    "summary_existing GROUP BY ALL")
FILE_MONTH_IMPACT_SQL = (
    f"WITH p AS (SELECT landing_file, anomes, count(*) AS lines FROM {_C} GROUP BY ALL), "
    f"e AS (SELECT anomes, count(*) AS n FROM raw_tx_existing GROUP BY 1) "
    f"SELECT p.landing_file, p.anomes, p.lines, p.anomes < CAST(year(f.arrived_at) * 100 + "
    f"month(f.arrived_at) AS INTEGER) AS late, coalesce(e.n, 0) AS existing_rows FROM p LEFT "
    f"JOIN landing_files f USING (landing_file) LEFT JOIN e ON e.anomes IS NOT DISTINCT FROM "
    f"p.anomes")

