"""Spend reports over the landing feed.

Unless said otherwise a report reads the cleaned landing rows (typed and
trimmed as the raw load types them) that pass the lenient validity rule, with
repeated lines all counted, as the curated layer would hold them.  Each is a
grouped aggregate with map-side partial aggregation, so a card or merchant
that holds a large share of all rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendflow.functions.stamps import age_days365, run_date
from spendflow.operators.topk import top_k_with_ties
from spendflow.plans.layers import clean_landing, kept_rows
from spendflow.plans.oracle_sql import AS_OF, CLEAN_LANDING_SQL, KEPT_ROWS_SQL
from spendflow.plans.runs import SNAPSHOT_CLOCK, landing_lines
from spendflow.session import use_utc

# The merchant categories of the feed, each given its own column in the card pivot.
CATEGORIES = [
    "grocery_pos", "gas_transport", "home", "shopping_pos", "kids_pets", "shopping_net",
    "entertainment", "food_dining", "personal_care", "health_fitness", "misc_pos", "misc_net",
    "grocery_net", "travel",
]


def _amount() -> F.Column:
    return F.sum("amt").alias("amount")


def _rows() -> F.Column:
    return F.count(F.lit(1)).alias("rows")


def _cards() -> F.Column:
    return F.countDistinct("cc_num").alias("cards")


def category_month_spend(lines: DataFrame) -> DataFrame:
    """Spend, rows, cards and fraud-flagged rows per month and category."""
    return kept_rows(lines).groupBy("anomes", "category").agg(
        _rows(), _amount(), _cards(),
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("fraud_rows"))


def merchant_month_spend(lines: DataFrame) -> DataFrame:
    """Spend, rows and cards per month and merchant."""
    return kept_rows(lines).groupBy("anomes", "merchant").agg(_rows(), _amount(), _cards())


def state_month_spend(lines: DataFrame) -> DataFrame:
    """Spend, rows, cards and average ticket per month and cardholder state."""
    return kept_rows(lines).groupBy("anomes", "state").agg(
        _rows(), _amount(), _cards(), F.avg("amt").cast("double").alias("avg_amount"))


def gender_age_band_spend(lines: DataFrame, now=SNAPSHOT_CLOCK) -> DataFrame:
    """Spend, rows and cards per month, gender and ten-year age band."""
    age = age_days365(F.col("dob"), run_date(now))
    return (kept_rows(lines)
            .withColumn("age_band", (F.floor(age / 10) * 10).cast("int"))
            .groupBy("anomes", "gender", "age_band").agg(_rows(), _amount(), _cards()))


def hourly_spend_profile(lines: DataFrame) -> DataFrame:
    """Rows and spend by weekday (1 Monday .. 7 Sunday) and hour, in UTC."""
    ts = F.col("trans_date_trans_time")
    return (kept_rows(lines).where(ts.isNotNull())
            .groupBy((F.weekday(ts) + 1).cast("int").alias("weekday"),
                     F.hour(ts).cast("int").alias("hour"))
            .agg(_rows(), _amount(), F.avg("amt").cast("double").alias("avg_amount")))


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Headline numbers per month: rows, spend, active cards, new cards, refunds."""
    kept = kept_rows(lines)
    first_month = (kept.where(F.col("cc_num").isNotNull() & F.col("anomes").isNotNull())
                   .groupBy("cc_num").agg(F.min("anomes").alias("anomes"))
                   .groupBy("anomes").agg(F.count(F.lit(1)).alias("new_cards")))
    totals = kept.groupBy("anomes").agg(
        _rows(), _amount(), _cards(),
        F.count(F.when(F.col("amt") < 0, 1)).alias("refunds"),
        F.sum(F.when(F.col("amt") < 0, F.col("amt"))).alias("refund_amount"))
    return (totals.join(first_month, totals["anomes"].eqNullSafe(first_month["anomes"]), "left")
            .select(totals["anomes"], "rows", "amount", "cards",
                    F.coalesce("new_cards", F.lit(0)).alias("new_cards"),
                    "refunds", "refund_amount"))


def spend_rollup(lines: DataFrame) -> DataFrame:
    """Rows and spend per (month, state, category), with subtotals and a grand total.

    ``level`` tells a subtotal (NULL because rolled up) from a NULL group value.
    """
    agg = kept_rows(lines).rollup("anomes", "state", "category").agg(
        _rows(), _amount(), F.grouping_id().alias("_gid"))
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return agg.select(level.alias("level"), "anomes", "state", "category", "rows", "amount")


def card_category_pivot(lines: DataFrame) -> DataFrame:
    """One row per card: rows, spend, and spend per category as columns.

    Categories match case-insensitively; any other text or NULL goes to
    ``other``.  Conditional sums over a fixed list need no pass to find the
    pivot values.
    """
    cat = F.lower(F.col("category"))
    known = cat.isin(CATEGORIES)
    per_category = [F.sum(F.when(cat == c, F.col("amt"))).alias(c) for c in CATEGORIES]
    other = F.sum(F.when(~known | cat.isNull(), F.col("amt"))).alias("other")
    return (kept_rows(lines).where(F.col("cc_num").isNotNull())
            .groupBy("cc_num").agg(_rows(), _amount(), *per_category, other))


def _card_months(lines: DataFrame) -> DataFrame:
    """Per card and month (both non-NULL): spend and rows."""
    return (kept_rows(lines)
            .where(F.col("cc_num").isNotNull() & F.col("anomes").isNotNull())
            .groupBy("cc_num", "anomes").agg(_amount(), _rows()))


def top_cards_per_month(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k biggest-spending cards of each month, ties at the cut included."""
    per_card = _card_months(lines)
    top = top_k_with_ties(per_card, ["anomes"], "amount", k, "cc_num")
    return top.select("anomes", "rank", "cc_num", "amount", "rows")


def card_month_over_month(lines: DataFrame) -> DataFrame:
    """Each card's monthly spend beside its previous active month's spend.

    The window runs over per-card monthly totals, so even the busiest card
    contributes only one row per month to it.
    """
    w = Window.partitionBy("cc_num").orderBy("anomes")
    return (_card_months(lines)
            .withColumn("prev_month", F.lag("anomes").over(w))
            .withColumn("prev_amount", F.lag("amount").over(w))
            .withColumn("change", F.col("amount") - F.col("prev_amount"))
            .select("cc_num", "anomes", "amount", "rows", "prev_month", "prev_amount", "change"))


def card_cumulative_spend(lines: DataFrame) -> DataFrame:
    """Each card's running spend and row count, month by month."""
    w = Window.partitionBy("cc_num").orderBy("anomes").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (_card_months(lines)
            .select("cc_num", "anomes", "amount",
                    F.sum("amount").over(w).cast("decimal(28,2)").alias("running_amount"),
                    F.sum("rows").over(w).alias("running_rows")))


def cardholder_lifetime(lines: DataFrame) -> DataFrame:
    """One profile row per card: activity span, months active, rows, spend."""
    ts = F.col("trans_date_trans_time")
    return (kept_rows(lines).where(F.col("cc_num").isNotNull())
            .groupBy("cc_num").agg(
                F.min("anomes").alias("first_month"), F.max("anomes").alias("last_month"),
                F.countDistinct("anomes").alias("months_active"), _rows(), _amount(),
                F.max("amt").alias("max_amt"), F.min(ts).alias("first_seen"),
                F.max(ts).alias("last_seen")))


def hot_card_share(lines: DataFrame) -> DataFrame:
    """Per month, the card with the most rows and its share of the month's rows."""
    kept = kept_rows(lines).where(F.col("anomes").isNotNull())
    per_card = (kept.where(F.col("cc_num").isNotNull())
                .groupBy("anomes", "cc_num").agg(F.count(F.lit(1)).alias("n")))
    top = per_card.groupBy("anomes").agg(
        F.min_by(F.struct("cc_num", "n"), F.struct(-F.col("n"), F.col("cc_num"))).alias("t"))
    totals = kept.groupBy("anomes").agg(_rows())
    return (totals.join(top, "anomes", "left")
            .select("anomes", "rows", F.col("t.cc_num").alias("top_card"),
                    F.col("t.n").alias("top_rows"),
                    (F.col("t.n") / F.col("rows")).cast("double").alias("top_share")))


def card_cohort_retention(lines: DataFrame) -> DataFrame:
    """Of the cards first active in a month, how many are active in each later month."""
    from spendflow.functions.stamps import months_between_keys

    active = (kept_rows(lines).where(F.col("cc_num").isNotNull() & F.col("anomes").isNotNull())
              .select("cc_num", "anomes").distinct())
    cohort = active.groupBy("cc_num").agg(F.min("anomes").alias("cohort"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_cards"))
    return (active.join(cohort, "cc_num")
            .groupBy("cohort", "anomes").agg(F.count(F.lit(1)).alias("active_cards"))
            .join(sizes, "cohort")
            .select("cohort", "anomes",
                    months_between_keys(F.col("anomes"), F.col("cohort")).alias("months_since"),
                    "cohort_cards", "active_cards"))


def age_rule_disagreement(lines: DataFrame, now=SNAPSHOT_CLOCK) -> DataFrame:
    """Card and birth date pairs whose two age rules give different ages."""
    from spendflow.functions.stamps import age_calendar

    as_of = run_date(now)
    pairs = (kept_rows(lines).where(F.col("cc_num").isNotNull() & F.col("dob").isNotNull())
             .select("cc_num", "dob").distinct())
    return (pairs.select("cc_num", "dob",
                         age_days365(F.col("dob"), as_of).alias("age_days_365"),
                         age_calendar(F.col("dob"), as_of).alias("age_calendar"))
            .where(F.col("age_days_365") != F.col("age_calendar")))


def fraud_rate_by_category_month(lines: DataFrame) -> DataFrame:
    """Fraud rate and fraud amount per month and category over all typed rows."""
    fraud = F.col("is_fraud") == 1
    agg = clean_landing(lines).groupBy("anomes", "category").agg(
        _rows(), F.count("is_fraud").alias("labeled"),
        F.count(F.when(fraud, 1)).alias("fraud_rows"),
        F.sum(F.when(fraud, F.col("amt"))).alias("fraud_amount"))
    rate = F.when(F.col("labeled") > 0, F.col("fraud_rows") / F.col("labeled"))
    return agg.select("anomes", "category", "rows", "labeled", "fraud_rows",
                      rate.cast("double").alias("fraud_rate"), "fraud_amount")


def fraud_in_curated_totals(lines: DataFrame) -> DataFrame:
    """Fraud-flagged rows and spend that each validity rule lets into curation."""
    fraud = F.col("is_fraud") == 1
    pos = F.col("amt") > 0
    card = F.col("cc_num").isNotNull()
    any_ok = fraud & (pos | card)
    all_ok = fraud & pos & card
    return clean_landing(lines).groupBy("anomes").agg(
        F.count(F.when(any_ok, 1)).alias("any_fraud_rows"),
        F.sum(F.when(any_ok, F.col("amt"))).alias("any_fraud_amount"),
        F.count(F.when(all_ok, 1)).alias("all_fraud_rows"),
        F.sum(F.when(all_ok, F.col("amt"))).alias("all_fraud_amount"))


def filter_drop_reasons(lines: DataFrame) -> DataFrame:
    """Rows and money the strict rule drops per month, by reason.

    The lenient rule drops only the ``both`` rows.
    """
    card_missing = F.col("cc_num").isNull()
    positive = F.coalesce(F.col("amt") > 0, F.lit(False))
    reason = (F.when(card_missing & positive, "card_missing")
              .when(~card_missing & ~positive, "amount_not_positive")
              .when(card_missing & ~positive, "both"))
    return (clean_landing(lines).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("anomes", "reason").agg(_rows(), _amount()))


def layer_row_counts(lines: DataFrame, now=SNAPSHOT_CLOCK) -> DataFrame:
    """Per month, the rows each layer would hold under both validity rules.

    Summary rows are distinct (card, names, gender, age, month) groups,
    counted in two grouped passes so NULL key values count as values.
    """
    age = age_days365(F.col("dob"), run_date(now)).alias("age")
    pos = F.coalesce(F.col("amt") > 0, F.lit(False))
    card = F.col("cc_num").isNotNull()
    groups = clean_landing(lines).groupBy(
        "anomes", "cc_num", "first", "last", "gender", age).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(pos | card, 1)).alias("n_any"),
        F.count(F.when(pos & card, 1)).alias("n_all"))
    return groups.groupBy("anomes").agg(
        F.sum("n").alias("raw_rows"), F.sum("n_any").alias("curated_any"),
        F.sum("n_all").alias("curated_all"),
        F.count(F.when(F.col("n_any") > 0, 1)).alias("summary_any"),
        F.count(F.when(F.col("n_all") > 0, 1)).alias("summary_all"))


# --- runs over the snapshot tables ----------------------------------------------

def _run(report, spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return report(landing_lines(spark, tables_dir))


def run_category_month_spend(spark, tables_dir):
    return _run(category_month_spend, spark, tables_dir)


def run_merchant_month_spend(spark, tables_dir):
    return _run(merchant_month_spend, spark, tables_dir)


def run_state_month_spend(spark, tables_dir):
    return _run(state_month_spend, spark, tables_dir)


def run_gender_age_band_spend(spark, tables_dir):
    return _run(gender_age_band_spend, spark, tables_dir)


def run_hourly_spend_profile(spark, tables_dir):
    return _run(hourly_spend_profile, spark, tables_dir)


def run_monthly_totals(spark, tables_dir):
    return _run(monthly_totals, spark, tables_dir)


def run_spend_rollup(spark, tables_dir):
    return _run(spend_rollup, spark, tables_dir)


def run_card_category_pivot(spark, tables_dir):
    return _run(card_category_pivot, spark, tables_dir)


def run_top_cards_per_month(spark, tables_dir):
    return _run(top_cards_per_month, spark, tables_dir)


def run_card_month_over_month(spark, tables_dir):
    return _run(card_month_over_month, spark, tables_dir)


def run_card_cumulative_spend(spark, tables_dir):
    return _run(card_cumulative_spend, spark, tables_dir)


def run_cardholder_lifetime(spark, tables_dir):
    return _run(cardholder_lifetime, spark, tables_dir)


def run_hot_card_share(spark, tables_dir):
    return _run(hot_card_share, spark, tables_dir)


def run_card_cohort_retention(spark, tables_dir):
    return _run(card_cohort_retention, spark, tables_dir)


def run_age_rule_disagreement(spark, tables_dir):
    return _run(age_rule_disagreement, spark, tables_dir)


def run_fraud_rate_by_category_month(spark, tables_dir):
    return _run(fraud_rate_by_category_month, spark, tables_dir)


def run_fraud_in_curated_totals(spark, tables_dir):
    return _run(fraud_in_curated_totals, spark, tables_dir)


def run_filter_drop_reasons(spark, tables_dir):
    return _run(filter_drop_reasons, spark, tables_dir)


def run_layer_row_counts(spark, tables_dir):
    return _run(layer_row_counts, spark, tables_dir)


# --- DuckDB statements of the reports, for tests ---------------------------------

_K = f"({KEPT_ROWS_SQL})"
_C = f"({CLEAN_LANDING_SQL})"
_AGE = f"CAST(trunc(({AS_OF} - dob) / 365) AS INTEGER)"

CATEGORY_MONTH_SPEND_SQL = (
    f"SELECT anomes, category, count(*) AS rows, sum(amt) AS amount, count(DISTINCT cc_num) AS "
    f"cards, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows FROM {_K} GROUP BY ALL")
MERCHANT_MONTH_SPEND_SQL = (
    f"SELECT anomes, merchant, count(*) AS rows, sum(amt) AS amount, count(DISTINCT cc_num) AS "
    f"cards FROM {_K} GROUP BY ALL")
STATE_MONTH_SPEND_SQL = (
    f"SELECT anomes, state, count(*) AS rows, sum(amt) AS amount, count(DISTINCT cc_num) AS "
    f"cards, CAST(avg(amt) AS DOUBLE) AS avg_amount FROM {_K} GROUP BY ALL")
GENDER_AGE_BAND_SPEND_SQL = (
    f"SELECT anomes, gender, CAST(floor({_AGE} / 10) * 10 AS INTEGER) AS age_band, count(*) AS "
    f"rows, sum(amt) AS amount, count(DISTINCT cc_num) AS cards FROM {_K} GROUP BY ALL")
HOURLY_SPEND_PROFILE_SQL = (
    f"SELECT CAST(isodow(trans_date_trans_time) AS INTEGER) AS weekday, "
    f"CAST(hour(trans_date_trans_time) AS INTEGER) AS hour, count(*) AS rows, sum(amt) AS "
    f"amount, CAST(avg(amt) AS DOUBLE) AS avg_amount FROM {_K} "
    f"WHERE trans_date_trans_time IS NOT NULL GROUP BY ALL")
MONTHLY_TOTALS_SQL = (
    f"WITH k AS {_K}, f AS (SELECT cc_num, min(anomes) AS m FROM k WHERE cc_num IS NOT NULL "
    f"AND anomes IS NOT NULL GROUP BY 1) "
    f"SELECT anomes, count(*) AS rows, sum(amt) AS amount, count(DISTINCT cc_num) AS cards, "
    f"(SELECT count(*) FROM f WHERE f.m IS NOT DISTINCT FROM k.anomes) AS new_cards, "
    f"count(*) FILTER (WHERE amt < 0) AS refunds, sum(amt) FILTER (WHERE amt < 0) AS "
    f"refund_amount FROM k GROUP BY anomes")
SPEND_ROLLUP_SQL = (
    f"SELECT CAST(3 - (grouping(anomes) + grouping(state) + grouping(category)) AS INTEGER) AS "
    f"level, anomes, state, category, count(*) AS rows, sum(amt) AS amount FROM {_K} "
    f"GROUP BY ROLLUP (anomes, state, category)")
_PIVOT_COLS = ", ".join(f"sum(amt) FILTER (WHERE lower(category) = '{c}') AS {c}"
                        for c in CATEGORIES)
_PIVOT_LIST = ", ".join(f"'{c}'" for c in CATEGORIES)
CARD_CATEGORY_PIVOT_SQL = (
    f"SELECT cc_num, count(*) AS rows, sum(amt) AS amount, {_PIVOT_COLS}, sum(amt) FILTER "
    f"(WHERE category IS NULL OR lower(category) NOT IN ({_PIVOT_LIST})) AS other "
    f"FROM {_K} WHERE cc_num IS NOT NULL GROUP BY cc_num")
_CARD_MONTHS = (f"SELECT cc_num, anomes, sum(amt) AS amount, count(*) AS rows FROM {_K} "
                f"WHERE cc_num IS NOT NULL AND anomes IS NOT NULL GROUP BY ALL")
TOP_CARDS_PER_MONTH_SQL = (
    f"SELECT anomes, rank, cc_num, amount, rows FROM (SELECT *, CAST(rank() OVER (PARTITION BY "
    f"anomes ORDER BY amount DESC) AS INTEGER) AS rank FROM ({_CARD_MONTHS}) WHERE amount IS "
    f"NOT NULL) WHERE rank <= 10")
CARD_MONTH_OVER_MONTH_SQL = (
    f"SELECT cc_num, anomes, amount, rows, lag(anomes) OVER w AS prev_month, lag(amount) OVER w "
    f"AS prev_amount, amount - lag(amount) OVER w AS change FROM ({_CARD_MONTHS}) "
    f"WINDOW w AS (PARTITION BY cc_num ORDER BY anomes)")
CARD_CUMULATIVE_SPEND_SQL = (
    f"SELECT cc_num, anomes, amount, sum(amount) OVER w AS running_amount, sum(rows) OVER w AS "
    f"running_rows FROM ({_CARD_MONTHS}) WINDOW w AS (PARTITION BY cc_num ORDER BY anomes)")
CARDHOLDER_LIFETIME_SQL = (
    f"SELECT cc_num, min(anomes) AS first_month, max(anomes) AS last_month, count(DISTINCT "
    f"anomes) AS months_active, count(*) AS rows, sum(amt) AS amount, max(amt) AS max_amt, "
    f"min(trans_date_trans_time) AS first_seen, max(trans_date_trans_time) AS last_seen "
    f"FROM {_K} WHERE cc_num IS NOT NULL GROUP BY cc_num")
HOT_CARD_SHARE_SQL = (
    f"WITH k AS (SELECT * FROM {_K} WHERE anomes IS NOT NULL), c AS (SELECT anomes, cc_num, "
    f"count(*) AS n FROM k WHERE cc_num IS NOT NULL GROUP BY ALL), t AS (SELECT anomes, "
    f"arg_min(cc_num, (-n, cc_num)) AS top_card, max(n) AS top_rows FROM c GROUP BY anomes) "
    f"SELECT anomes, count(*) AS rows, any_value(top_card) AS top_card, any_value(top_rows) AS "
    f"top_rows, CAST(any_value(top_rows) / count(*) AS DOUBLE) AS top_share FROM k LEFT JOIN t "
    f"USING (anomes) GROUP BY anomes")
CARD_COHORT_RETENTION_SQL = (
    f"WITH a AS (SELECT DISTINCT cc_num, anomes FROM {_K} WHERE cc_num IS NOT NULL AND anomes "
    f"IS NOT NULL), c AS (SELECT cc_num, min(anomes) AS cohort FROM a GROUP BY 1), "
    f"s AS (SELECT cohort, count(*) AS cohort_cards FROM c GROUP BY 1) "
    f"SELECT cohort, anomes, CAST((anomes // 100 - cohort // 100) * 12 + anomes % 100 - cohort "
    f"% 100 AS INTEGER) AS months_since, any_value(cohort_cards) AS cohort_cards, count(*) AS "
    f"active_cards FROM a JOIN c USING (cc_num) JOIN s USING (cohort) GROUP BY cohort, anomes")
AGE_RULE_DISAGREEMENT_SQL = (
    f"SELECT * FROM (SELECT DISTINCT cc_num, dob, {_AGE} AS age_days_365, CAST(2024 - year(dob) "
    f"AS INTEGER) AS age_calendar FROM {_K} WHERE cc_num IS NOT NULL AND dob IS NOT NULL) "
    f"WHERE age_days_365 <> age_calendar")
FRAUD_RATE_BY_CATEGORY_MONTH_SQL = (
    f"SELECT anomes, category, count(*) AS rows, count(is_fraud) AS labeled, count(*) FILTER "
    f"(WHERE is_fraud = 1) AS fraud_rows, CASE WHEN count(is_fraud) > 0 THEN CAST(count(*) "
    f"FILTER (WHERE is_fraud = 1) AS DOUBLE) / count(is_fraud) END AS fraud_rate, sum(amt) "
    f"FILTER (WHERE is_fraud = 1) AS fraud_amount FROM {_C} GROUP BY ALL")
FRAUD_IN_CURATED_TOTALS_SQL = (
    f"SELECT anomes, count(*) FILTER (WHERE is_fraud = 1 AND (amt > 0 OR cc_num IS NOT NULL)) "
    f"AS any_fraud_rows, sum(amt) FILTER (WHERE is_fraud = 1 AND (amt > 0 OR cc_num IS NOT "
    f"NULL)) AS any_fraud_amount, count(*) FILTER (WHERE is_fraud = 1 AND amt > 0 AND cc_num IS "
    f"NOT NULL) AS all_fraud_rows, sum(amt) FILTER (WHERE is_fraud = 1 AND amt > 0 AND cc_num "
    f"IS NOT NULL) AS all_fraud_amount FROM {_C} GROUP BY anomes")
FILTER_DROP_REASONS_SQL = (
    f"SELECT anomes, reason, count(*) AS rows, sum(amt) AS amount FROM (SELECT *, CASE WHEN "
    f"cc_num IS NULL AND coalesce(amt > 0, false) THEN 'card_missing' WHEN cc_num IS NOT NULL "
    f"AND NOT coalesce(amt > 0, false) THEN 'amount_not_positive' WHEN cc_num IS NULL THEN "
    f"'both' END AS reason FROM {_C}) WHERE reason IS NOT NULL GROUP BY ALL")
LAYER_ROW_COUNTS_SQL = (
    f"WITH g AS (SELECT anomes, cc_num, \"first\", \"last\", gender, {_AGE} AS age, count(*) AS "
    f"n, count(*) FILTER (WHERE amt > 0 OR cc_num IS NOT NULL) AS n_any, count(*) FILTER "
    f"(WHERE amt > 0 AND cc_num IS NOT NULL) AS n_all FROM {_C} GROUP BY ALL) "
    f"SELECT anomes, sum(n) AS raw_rows, sum(n_any) AS curated_any, sum(n_all) AS curated_all, "
    f"count(*) FILTER (WHERE n_any > 0) AS summary_any, count(*) FILTER (WHERE n_all > 0) AS "
    f"summary_all FROM g GROUP BY anomes")
